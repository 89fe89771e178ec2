"""Secret spans and redaction against versions in plain Python, on made-up texts. All keys here are invented."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from hangar.llm import secrets


@pytest.fixture(scope="module")
def model(spark):
    words = spark.createDataFrame([(word, False) for word in ("configuration_of_identifiers", "the_message_handler", "user/home/index")] * 40, "token string, random boolean")
    return secrets.train(secrets.random_strings(spark, 2000).union(words))


def ratio(token: str, model: np.ndarray) -> float:
    places = [secrets.ALPHABET.index(c) for c in token]
    return sum(model[a, b] for a, b in zip(places, places[1:])) / (len(token) - 1)


def expected(text: str | None, model: np.ndarray):
    text, base = text or "", []
    for place, (kind, pattern, group, least) in enumerate(secrets.BASE_PATTERNS):
        base += [(m.start(), place, m.end(), kind) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    added = [(m.start(), 3, m.end(), "random") for m in re.finditer(secrets.TOKEN_PATTERN, text)
             if ratio(m[0], model) >= secrets.THRESHOLD and not any(b[0] < m.end() and m.start() < b[2] for b in base)]
    return sorted(base), added


def redacted(text: str, spans) -> str:
    out, at = [], 0
    for start, _, end, _ in spans:
        if start >= at:
            out += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def made_up_texts():
    rng = random.Random(11)
    parts = ["password=", "PassWD\": 'x", "token : ", "api_key=", "secret=short ", "AKIA", "akia", " ", "\n", "é😀", "word/with/slash", "deadbeef01" * 2, "0123456789abcde"]

    def key():
        return "".join(rng.choices(secrets.ALPHABET, k=rng.randrange(8, 40)))

    texts = ["".join(rng.choice([*parts, key(), key()]) for _ in range(rng.randrange(25))) for _ in range(300)]
    # More spans than one part of a list holds, and a text longer than many blocks.
    return [*texts, None, "", " ".join(f"token={key()}" for _ in range(900)), "x" * 3000 + " AKIA" + "Q" * 20 + " " + "é" * 3000]


def test_equals_plain_python(spark, model):
    texts = made_up_texts()
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secrets.find_secrets(documents, model).orderBy("doc_id").collect()
    spans = [expected(text, model) for text in texts]
    assert [([tuple(s) for s in row["base_spans"]], [tuple(s) for s in row["added_spans"]]) for row in found] == spans
    assert sum(len(added) for _, added in spans) > 100
    # Columns with the names that the scan uses itself, and one of every kind it carries.
    clashing = documents.withColumns({name: F.lit("other") for name in ("base_spans", "added_spans", "carried", "spans")})
    cleaned = secrets.redact_secrets(clashing, model).orderBy("doc_id").collect()
    assert [row["text"] for row in cleaned] == [None if t is None else redacted(t, sorted(b + a)) for t, (b, a) in zip(texts, spans)]
    assert {row["base_spans"] for row in cleaned} == {"other"}


def test_time_grows_with_length_only(spark, model):
    rng = random.Random(2)
    token = "".join(rng.choices(secrets.ALPHABET, k=300_000))
    many = " ".join("".join(rng.choices(secrets.ALPHABET, k=24)) for _ in range(40_000))
    documents = spark.createDataFrame([(1, token), (2, many)], "doc_id long, text string")
    started = time.perf_counter()
    rows = secrets.find_secrets(documents, model).select(F.size("added_spans").alias("n")).collect()
    assert rows[0]["n"] == 1 and rows[1]["n"] > 35_000
    assert secrets.redact_secrets(documents, model).agg(F.max(F.length("text"))).first()[0] < 600_000
    assert secrets.train(documents.select(F.col("text").alias("token"), (F.col("doc_id") == 1).alias("random"))).shape == (66, 66)
    # Quadratic time would take hours.
    assert time.perf_counter() - started < 120


def test_sample_takes_ids_once(spark):
    rows = [(i % 5, f"identifier_number_{'abcde'[i % 5]}") for i in range(50)] + [(None, "never_sampled_text")]
    words = secrets.ordinary_words(spark.createDataFrame(rows, "doc_id long, text string"), 3)
    assert words.count() == 3
