"""Source divergences against a version in plain integers, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hangar.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, least, top):
    groups, within, found = defaultdict(Counter), defaultdict(Counter), []
    for _, text, lang, source in rows:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        groups[lang or "", source or ""].update(terms)
        within[lang or ""].update(set(terms))
    for lang, documents in within.items():
        kept = [term for term, n in documents.items() if n >= least]
        counts = {source: counter for (of, source), counter in groups.items() if of == lang}
        whole = sum(counts.values(), Counter())

        def shares(counter, kept=kept):
            size = sum(counter[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 1_000_000_000 * (counter[t] + 2) // size for t in kept}

        p = {source: shares(counter) for source, counter in counts.items()}
        q = shares(whole)
        for source in counts:
            pairs = [(sum((p[source][t] - p[o][t]) ** 2 // (p[source][t] + p[o][t]) for t in kept), o) for o in counts if o != source]
            terms = [((p[source][t] - q[t]) ** 2 // (p[source][t] + q[t]), t) for t in kept if counts[source][t] and p[source][t] > q[t]]
            for part, items, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                items = sorted(items, key=lambda item: (-item[0], item[1].encode()))[:most]
                found += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(found)


def made_up_rows():
    rng = random.Random(5)
    words = ["Tea", "tea", "coffee", "É", "é", "x2y", "漢字", "a-b", "ﬁ", "don't", *(f"w{chr(97 + i)}" for i in range(26))]
    rows = []
    for i in range(500):
        lang, source = rng.choice(["en", "en", "de", None]), rng.choice(["s1", "s1", "s1", "s2", "s3", "", None, "ß"])
        picked = rng.choices(words, weights=[1 + ((source or "").startswith("s") + k) % 5 for k in range(len(words))], k=rng.randrange(12))
        rows.append((i, rng.choice([" ", ", ", "\n"]).join(picked), lang, source))
    # Languages without any kept term; a source without text; a repeated row; a long term.
    rows += [(600, "only once", "fr", "s1"), (601, None, "fr", "s2"), (602, "", "en", "empty"), (603, "z" * 100_000, "en", "s1")]
    return [*rows, rows[0], rows[0]]


@pytest.fixture(scope="module")
def documents(spark):
    frame = spark.createDataFrame(made_up_rows(), "doc_id long, text string, lang string, source string").repartition(4)
    return frame.withColumns({name: F.lit("other") for name in ("term", "n", "total", "block", "item", "value", "share")})


@pytest.mark.parametrize(("sources", "terms"), [(32, 4096), (2, 7)])
def test_equals_plain_integers(documents, monkeypatch, sources, terms):
    # Small blocks make many cells; the result must not depend on them.
    monkeypatch.setattr(divergence, "SOURCES_PER_BLOCK", sources)
    monkeypatch.setattr(divergence, "TERMS_PER_BLOCK", terms)
    found = divergence.source_divergences(documents, 10, 3).collect()
    assert sorted(tuple(row) for row in found) == expected(made_up_rows(), 10, 3)


def test_empty_table(documents):
    assert divergence.source_divergences(documents.limit(0)).collect() == []
