"""Fill-in-the-middle examples: texts cut into prefix, middle and suffix, in a new order.

Cuts fall behind whole words. To find them, a task views the UTF-8 bytes of
many texts as 64-bit integers and works on eight bytes at once: arithmetic
marks the bytes that end a unit, a bit count per integer and their running
total lead to the integer that holds the n-th end, and only that integer is
looked at more closely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hangar.llm import text as tx

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
RATE_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80
SEED = 42

_EVERY = 0x0101010101010101
_HIGH = np.uint64(0x80 * _EVERY)


def _bytes(value: int) -> np.uint64:
    return np.uint64(value * _EVERY)


def separator_marks(words: np.ndarray) -> np.ndarray:
    """Set the high bit of each byte that separates words (tab to carriage return, and space)."""
    low = words & ~_HIGH
    controls = (low + _bytes(0x80 - 0x09)) & ~(low + _bytes(0x80 - 0x0E))
    spaces = ~((low ^ _bytes(0x20)) + _bytes(0x7F))
    return (controls | spaces) & ~words & _HIGH


def unit_end_marks(words: np.ndarray, last_bytes: np.ndarray) -> np.ndarray:
    """Set the high bit of each byte that ends a unit.

    A unit is a word with the separators before it, or the separators at a
    text's end. ``last_bytes`` are the places of the texts' last bytes.
    """
    separators = separator_marks(words)
    following = separators >> np.uint64(8)
    following[:-1] |= separators[1:] << np.uint64(56)
    marks = ~separators & following & _HIGH
    np.bitwise_or.at(marks, last_bytes >> 3, np.uint64(0x80) << ((last_bytes & 7) << 3).astype(np.uint64))
    return marks


def character_marks(words: np.ndarray) -> np.ndarray:
    """Set the high bit of each byte that begins a character."""
    return ~(words & ~(words << np.uint64(1))) & _HIGH


class Marks:
    """Counts marked bytes, and finds the n-th one."""

    def __init__(self, marks: np.ndarray):
        self._marks = marks
        self._totals = np.append(0, np.cumsum(np.bitwise_count(marks), dtype=np.int64))

    def before(self, places: np.ndarray) -> np.ndarray:
        """Number of marked bytes before each place."""
        below = (np.uint64(1) << ((places & 7) << 3).astype(np.uint64)) - np.uint64(1)
        return self._totals[places >> 3] + np.bitwise_count(self._marks[places >> 3] & below)

    def find(self, numbers: np.ndarray) -> np.ndarray:
        """Places of the marked bytes with these numbers, counted from 0."""
        spot = np.searchsorted(self._totals, numbers, side="right") - 1
        skip, word = numbers - self._totals[spot], self._marks[spot]
        for step in range(7):
            word = np.where(skip > step, word & (word - np.uint64(1)), word)
        lowest = word & (~word + np.uint64(1))
        return (spot << 3) + (np.bitwise_count(lowest - np.uint64(1)) >> 3)


def cut_texts(data: np.ndarray, bounds: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts that lie back to back in ``data`` behind two random units each.

    ``draws`` holds two random numbers per text. Returns the texts' numbers of
    units, the two cuts of each (places in ``data``), and the numbers of
    characters before the first cut and between both.
    """
    words = np.zeros(len(data) // 8 + 1, "<u8")
    words.view(np.uint8)[:len(data)] = data
    ends = Marks(unit_end_marks(words, bounds[1:][bounds[1:] > bounds[:-1]] - 1))
    first = ends.before(bounds[:-1])
    units = ends.before(bounds[1:]) - first
    chosen = np.sort(draws % (units + 1), axis=0)
    cuts = np.repeat(bounds[None, :-1], 2, axis=0)
    inside = chosen > 0
    cuts[inside] = ends.find((first + chosen - 1)[inside]) + 1
    characters = Marks(character_marks(words))
    return units, cuts, np.diff([characters.before(place) for place in (bounds[:-1], *cuts)], axis=0)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    prefix, suffix, middle = (mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))
    for block in tx.blocks(batches):
        data, bounds = tx.column_bytes(block.column("text"))
        draws = np.stack([block.column(name).to_numpy() for name in ("first", "second")])
        units, (left, right), (before, between) = cut_texts(data, bounds, draws)
        raw, forms, outputs = data.tobytes(), [], []
        rows = zip(block.column("form").to_pylist(), bounds.tolist(), bounds[1:].tolist(), left.tolist(), right.tolist(), strict=False)
        for form, begin, end, a, b in rows:
            whole = raw[begin:end]
            if not whole or prefix in whole or suffix in whole or middle in whole:
                form = "plain"
            if form == "psm":
                whole = b"".join([prefix, raw[begin:a], suffix, raw[b:end], middle, raw[a:b]])
            elif form == "spm":
                whole = b"".join([suffix, raw[b:end], prefix, raw[begin:a], middle, raw[a:b]])
            forms.append(form)
            outputs.append(whole)
        plain = np.array([form == "plain" for form in forms])
        yield pa.RecordBatch.from_arrays(
            [
                block.column("doc_id"), pa.array(units, pa.int64()), pa.array(forms), pa.array(before, pa.int64(), mask=plain),
                pa.array(between, pa.int64(), mask=plain), pa.array(outputs, pa.binary()).cast(pa.string()),
            ],
            ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
        )


def fill_in_middle(
    documents: DataFrame, rate_percent: int = RATE_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT, seed: int = SEED
) -> DataFrame:
    """Rewrite ``rate_percent`` of the texts so that a model learns to fill in their middle.

    Returns per row: ``doc_id``, ``n`` (the text's units), ``form``,
    ``prefix_chars`` and ``middle_chars`` (null if plain), and ``output``. The
    form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle)
    or ``plain``, the text as it was. Each part stands behind its mark. Empty
    texts and those that hold a mark already stay plain.

    The choices follow from ``seed`` and ``doc_id`` alone; rows without a
    ``doc_id`` share theirs. A null text counts as empty. Columns other than
    ``doc_id`` and ``text`` are not read.
    """
    number = F.col("doc_id").cast("long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(number.cast("string"), F.lit(""))), 256)

    def draw(place: int) -> Column:
        return F.conv(F.substring(digest, 8 * place + 1, 8), 16, 10).cast("long")

    form = F.when(draw(2) % 100 >= rate_percent, "plain").when(draw(3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    rows = documents.select(number.alias("doc_id"), "text", draw(0).alias("first"), draw(1).alias("second"), form.alias("form"))
    return rows.mapInArrow(_examples, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(form: str = "form", output: str = "output") -> Column:
    """The original text of an example."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)), -1)
    prefix_first = F.concat(parts[1], parts[3], parts[2])
    suffix_first = F.concat(parts[2], parts[3], parts[1])
    return F.when(F.col(form) == "psm", prefix_first).when(F.col(form) == "spm", suffix_first).otherwise(F.col(output))


def fill_in_middle_examples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill-in-the-middle example of every document: its cuts, and digests of the example and of the text rebuilt from it."""
    examples = fill_in_middle(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return examples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256"),
    )
