"""Source mixing against targets worked out step by step, on made-up texts."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hangar.llm import mixing

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def stepwise_targets(sizes: dict, weights=(5, 2, 1), share=1.5, most=2) -> dict:
    """Share by weight, hold sources at their limit, and share the excess again."""
    names = sorted((name for name in sizes if name is not None), key=lambda name: name.encode()) + [None] * (None in sizes)
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    held: dict = {}
    while True:
        free = [name for name in names if name not in held]
        left = share * sum(sizes.values()) - sum(held.values())
        targets = held | {name: left * weight[name] / sum(weight[n] for n in free) for name in free}
        over = {name: most * sizes[name] for name in free if targets[name] > most * sizes[name]}
        if not over:
            return targets
        held |= over


def made_up_rows():
    rows = [(i, "w é\t" * (i % 40 + 1), ["big", "big", "big", "b", "é", "Z", None][i % 7]) for i in range(600)]
    # A source with one long text, one without any words, an empty and a missing text, and a row without id.
    return [*rows, (900, "long " * 5000, "one"), (901, " \n", "blank"), (902, "", "b"), (903, None, "b"), (None, "no id here", "b")]


@pytest.fixture(scope="module")
def documents(spark):
    frame = spark.createDataFrame(made_up_rows(), "doc_id long, text string, source string").repartition(5)
    return frame.withColumns({name: F.lit("other") for name in ("rank", "size", "range", "of", "row", "target", "copies")})


def test_targets_are_met(documents):
    rows = mixing.plan_mixture(documents).collect()
    assert sorted(r["doc_id"] or -1 for r in rows) == sorted(r[0] or -1 for r in made_up_rows())
    sizes, taken, texts = defaultdict(int), defaultdict(int), {r[0]: r[1] for r in made_up_rows()}
    for row in rows:
        assert row["size"] == len(WORD.findall(texts[row["doc_id"]] or ""))
        assert 0 <= row["taken"] <= 2 * row["size"]
        sizes[row["source"]] += row["size"]
        taken[row["source"]] += row["taken"]
    targets = stepwise_targets(sizes)
    assert any(targets[s] == 2 * sizes[s] > 0 for s in sizes) and any(sizes[s] < targets[s] < 2 * sizes[s] for s in sizes)
    for row in rows:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
    for source in sizes:
        assert taken[source] == round(targets[source])
    cut = [r["source"] for r in rows if r["size"] and r["taken"] % r["size"]]
    assert len(cut) == len(set(cut))


def test_reruns_agree_whatever_the_order(documents):
    first, again = (mixing.plan_mixture(d.where("doc_id is not null")).select("doc_id", "taken") for d in (documents, documents.repartition(3)))
    assert sorted(first.collect()) == sorted(again.collect())


def test_texts_hold_the_words_taken(documents):
    known = documents.where("doc_id is not null")
    plan = mixing.plan_mixture(known)
    words = defaultdict(int)
    originals = {r[0]: r[1] for r in made_up_rows()}
    for row in mixing.mixed_texts(known, plan).collect():
        assert originals[row["doc_id"]].startswith(row["text"])
        words[row["doc_id"]] += len(WORD.findall(row["text"]))
    assert words == {r["doc_id"]: r["taken"] for r in plan.collect() if r["taken"]}


def test_preference_raises_the_odds(spark):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.lit("s").alias("source"),
                                    F.when(F.col("id") < 2000, 4.0).alias("liking"))
    taken = mixing.plan_mixture(rows, total_share=0.3, preference="liking").where("taken > 0")
    liked, others = taken.where("doc_id < 2000").count(), taken.where("doc_id >= 2000").count()
    assert liked + others == 1200 and liked > 2 * others > 0


def test_empty_table(documents):
    assert mixing.plan_mixture(documents.limit(0)).collect() == []
