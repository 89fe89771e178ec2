"""Fill-in-the-middle examples against a version that uses regular expressions, on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from hangar.llm import fill_middle

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    assert "".join(units) == text
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text, text
    if h4 % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}", text
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}", text


def made_up_rows():
    rng = random.Random(3)
    signs = ["a", "b", " ", " ", "\t", "\n", "\r", "\x0b", "\x0c", "é", " ", "\x85", "漢", "😀", "\x00", "\x7f", "\x1f", "!", "<", "P", ">"]
    rows = [(i, "".join(rng.choices(signs, k=rng.randrange(30)))) for i in range(900)]
    return [*rows, (None, "no id at all"), (1000, None), (1001, ""), (1002, "a <M> b"), (1003, "word " * 200_000), (1004, "é" * 300_000),
            (5, "the same id again"), (5, "the same id again")]


@pytest.fixture(scope="module")
def documents(spark):
    frame = spark.createDataFrame(made_up_rows(), "doc_id long, text string").repartition(4)
    return frame.withColumns({name: F.lit("other") for name in ("n", "form", "first", "second", "output")})


def test_equals_regular_expressions(documents):
    found = fill_middle.fill_in_middle(documents).withColumn("restored", fill_middle.restored()).collect()
    key = str
    assert sorted((tuple(row) for row in found), key=key) == sorted(((i, *expected(i, text)) for i, text in made_up_rows()), key=key)
    assert {row["form"] for row in found} == {"plain", "psm", "spm"}


def test_empty_table(documents):
    assert fill_middle.fill_in_middle(documents.limit(0)).collect() == []
