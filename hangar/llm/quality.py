"""Quality rules with a ledger of failure bits.

Each document is measured once. Every rule turns the measurements into one
bit of ``failures``, so the ledger holds what each rule said. A policy is a
versioned choice of rules; applying one, comparing versions and counting what
a single rule removes are bit operations on the ledger, without reading a
text again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangar.llm import text as tx

# Name and failure condition of each rule, in bit order. New rules go to the
# end so that stored ledgers keep their meaning.
RULES = (
    ("few_words", "n_words < 50"),
    ("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    ("symbol_heavy", "10 * n_symbols > 3 * n_words"),
    ("upper_case", "n_letters >= 50 and 2 * n_upper > n_letters"),
    ("long_words", "word_chars > 25 * n_words"),
    ("repeated_lines", "n_dup_lines >= 5 and 2 * n_dup_lines > n_lines"),
)
BASE_RULES = ("few_words", "repeated_phrases")

# Rules in force by policy version.
POLICIES = {
    1: BASE_RULES,
    2: tuple(name for name, _ in RULES),
}
CURRENT_POLICY = 2

_MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_upper",
)
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_LETTER = _UPPER | np.isin(np.arange(256), np.arange(ord("a"), ord("z") + 1))


def _repeats(keys: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Mark the entries whose (key, text) occurs more than once."""
    keys = tx.mix(keys ^ tx.mix(texts.astype(np.uint64)))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


def measure(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Measure every text of a block."""
    count = len(bounds) - 1
    separator = tx.separators(data)
    starts, ends, owner = tx.spans(~separator, bounds)
    letters = ~separator & ((data & 0xC0) != 0x80)
    hasher = tx.byte_hasher(data)
    words = tx.RangeHasher(hasher(starts, ends))

    first = np.flatnonzero(owner[2:] == owner[:-2]) if len(owner) > 2 else np.zeros(0, np.int64)
    repeated = first[_repeats(words(first, first + 3), owner[first])]
    covered = np.zeros(len(owner), bool)
    for step in range(3):
        covered[repeated + step] = True

    line_starts, line_ends, line_owner = tx.spans(data != 10, bounds)
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, line_owner = line_starts[with_word], line_ends[with_word], line_owner[with_word]
    keys = tx.mix(hasher(line_starts, line_ends) ^ tx.mix(line_owner.astype(np.uint64)))
    order = np.argsort(keys)
    again = order[1:][keys[order[1:]] == keys[order[:-1]]]

    return {
        "n_words": np.bincount(owner, minlength=count),
        "word_chars": tx.per_text(letters, bounds),
        "n_symbols": tx.per_text(_SYMBOL[data], bounds),
        "n_dup_lines": np.bincount(line_owner[again], minlength=count),
        "n_repeat_words": np.bincount(owner[covered], minlength=count),
        "n_lines": np.bincount(line_owner, minlength=count),
        "n_letters": tx.per_text(_LETTER[data], bounds),
        "n_upper": tx.per_text(_UPPER[data], bounds),
    }


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in tx.blocks(batches):
        measures = measure(*tx.column_bytes(block.column("text")))
        columns = [block.column("doc_id"), *(pa.array(measures[name].astype(np.int64)) for name in _MEASURES)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", *_MEASURES])


def rule_mask(names: tuple[str, ...]) -> int:
    """Bits of the named rules."""
    bits = {name: 1 << position for position, (name, _) in enumerate(RULES)}
    return sum(bits[name] for name in names)


def ledger(documents: DataFrame) -> DataFrame:
    """Measure each document and store one failure bit per rule.

    A row per row of ``documents``: ``doc_id``, the measurements and
    ``failures``. Words are runs of characters other than space and the five
    ASCII control separators. A null or empty text has no words and fails
    ``few_words``. Repeated rows are measured each for itself; other columns
    are not read.
    """
    schema = "doc_id long, " + ", ".join(f"{name} long" for name in _MEASURES)
    measured = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_measure_batches, schema)
    failures = F.lit(0).cast("long")
    for position, (_, condition) in enumerate(RULES):
        failures = failures.bitwiseOR(F.when(F.expr(condition), F.lit(1 << position)).otherwise(0).cast("long"))
    return measured.withColumn("failures", failures)


def apply_policy(rows: DataFrame, version: int = CURRENT_POLICY) -> DataFrame:
    """Add ``kept``: whether a ledger row passes every rule of the policy version."""
    return rows.withColumn("kept", F.col("failures").bitwiseAND(F.lit(rule_mask(POLICIES[version]))) == 0)


def ablations(rows: DataFrame, version: int = CURRENT_POLICY) -> DataFrame:
    """Count per rule of a policy the documents it rejects, and those that it alone rejects.

    The ledger is first counted by failure bits, which makes at most one row
    for each combination of rules, however many documents there are.
    """
    mask = rule_mask(POLICIES[version])
    patterns = rows.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    names = [F.struct(F.lit(name).alias("rule"), F.lit(rule_mask((name,))).cast("long").alias("bit")) for name in POLICIES[version]]
    return (
        patterns.select("bits", "n", F.explode(F.array(*names)).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("rejected"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("rejected_alone"),
        )
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measurements, failure bits and the current policy's verdict for every document."""
    rows = apply_policy(ledger(spark.read.parquet(f"{source_dir}/documents.parquet")))
    base = F.col("failures").bitwiseAND(F.lit(rule_mask(BASE_RULES))) != 0
    return rows.withColumn("base_failed", base)
