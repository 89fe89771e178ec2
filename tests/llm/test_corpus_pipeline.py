"""The corpus pipeline and its stages, on documents without an id, with a repeated one, and with clashing columns."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def stage_input(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, n_chars long").repartition(3)


def prose(seed: int, words: int = 120) -> str:
    """Made-up prose that the quality rules accept."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(3, 9))) for _ in range(words))


def kept(frame):
    return sorted(((r["doc_id"], r["text"]) for r in frame.collect()), key=str)


def test_quality_judges_each_row(spark):
    good, other = prose(1), prose(2)
    docs = stage_input(spark, [(None, good, 1), (None, "short", 1), (5, other, 1), (5, "bad", 1)])
    assert kept(corpus_pipeline.good_quality(spark, docs, "")) == sorted([(None, good), (5, other)], key=str)


def test_dedup_keeps_one_row_of_each_group(spark):
    same, other, near = prose(1), prose(2), prose(3)
    rows = [(7, same, 1), (7, same, 1), (3, same, 1), (None, same, 1), (None, other, 1), (None, other, 1), (9, near, 1), (9, near + " end", 1)]
    docs = corpus_pipeline.distinct_texts(spark, stage_input(spark, rows), "")
    assert kept(docs) == sorted([(7, same), (None, other), (9, near), (9, near + " end")], key=str)
    rows = corpus_pipeline.distinct_contents(spark, stage_input(spark, rows), "").collect()
    assert sorted((r["doc_id"] for r in rows), key=str) == [3, 9, None]


def test_secrets_are_replaced(spark):
    # The key is invented for the test.
    rows = [(1, prose(1), 1), (None, "the api_key=abcdefgh12345678 é", 1), (None, None, 1), (2, "", 1)]
    cleaned = corpus_pipeline.without_secrets(spark, stage_input(spark, rows), "").collect()
    expected = [(1, prose(1), len(prose(1))), (None, "the [secret] é", 14), (None, None, None), (2, "", 0)]
    assert sorted(((r["doc_id"], r["text"], r["n_chars"]) for r in cleaned), key=str) == sorted(expected, key=str)


def test_packing_takes_every_row(spark):
    packed = corpus_pipeline.packed(spark, stage_input(spark, [(1, prose(1), 1), (None, "two words", 1), (1, prose(1), 1), (3, None, 1)]), "").collect()
    ends = [row["doc_id"] for row in packed if row["start"] + row["length"] == row["doc_tokens"]]
    assert sorted(ends, key=str) == [1, 1, 3, None]


@pytest.fixture(scope="module")
def clashing(spark):
    """Good documents, copies and rejects, with columns named like those that the stages make."""
    texts = [(1, prose(1)), (2, prose(1)), (3, prose(2)), (4, prose(2) + " end"), (None, prose(3)), (6, "short"), (7, None), (8, prose(4) + " token=abcdefgh12345678")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    return docs.withColumns({name: F.lit("other") for name in ("lang", "corpus_row", "row", "group", "base_spans", "added_spans", "kept", "carried")})


def test_whole_run(spark, clashing, scratch):
    clashing.write.parquet(f"{scratch}/documents.parquet")
    docs = clashing
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert set(clashing.columns) <= set(docs.columns), name
        assert docs.select("corpus_row", "base_spans").distinct().collect() == [("other", "other")]
    assert kept(docs) == sorted([(2, prose(1)), (3, prose(2)), (None, prose(3)), (8, prose(4) + " [secret]")], key=str)
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert {piece["doc_id"] for piece in pieces} == {2, 3, 8, None}


def test_empty_table(spark, clashing, scratch):
    clashing.limit(0).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
