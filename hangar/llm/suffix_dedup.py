"""Removing repeated byte strings with suffix arrays.

Stretches of text that may hold a repeat meet in one task, by the content they
share. There a suffix array orders all positions by the bytes that follow. For
each position, the nearest smaller positions before and behind it in that
order give its longest previous factor: the longest string starting here that
also starts earlier. Positions whose factor is long enough begin a later copy.
Content with too many different surroundings for one task is compared by the
hashes of whole windows, which are dealt out to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangar.llm import repeats
from hangar.llm import text as tx
from hangar.llm.storage import parallelism

LENGTH_BYTES = 400
# Length of the byte strings whose hashes choose anchors.
GRAM_BYTES = 64
# Windows in a fragment at most; its windows share all but so many bytes.
FRAGMENT_WINDOWS = 128
# The suffix order compares this many blocks of a string one after the other.
BLOCKS = 4
BLOCK_BYTES = 1 << 20
_PLACE_BITS = np.uint64(28)
OPENED_SCHEMA = "part long, data binary, windows binary, spans binary"
OPENED_ARROW = pa.schema([("part", pa.int64()), ("data", pa.binary()), ("windows", pa.binary()), ("spans", pa.binary())])


def read_bytes(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[tx.RangeHasher, np.ndarray, np.ndarray, None]:
    """Give every string of ``length`` bytes the place of its substring with the smallest hash."""
    hasher = tx.byte_hasher(data)
    anchors = np.arange(len(data))
    gram = min(GRAM_BYTES, length)
    width = length - gram + 1
    if len(data) >= length:
        least = (hasher.every(gram) >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(data) - gram + 1, dtype=np.uint64)
        size = 1
        while 2 * size <= width:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if width > size:
            least = np.minimum(least[:size - width], least[width - size:])
        anchors[: len(least)] = least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))
    return hasher, bounds, anchors, None


def suffix_order(hasher: tx.RangeHasher, places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order ``places`` by the ``length`` bytes that follow each, equal ones by their rank in ``places``.

    Blocks of bytes are the letters of this order, ranked by their hashes.
    Also returns how many bytes each place shares with its predecessor in the
    order, in whole blocks.
    """
    edges = np.linspace(0, length, BLOCKS + 1).astype(np.int64)
    letters = [hasher(places + a, places + b) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    order = np.lexsort(letters[::-1])
    shared, alike = np.zeros(len(order), np.int64), np.ones(max(len(order) - 1, 0), bool)
    for letter, end in zip(letters, edges[1:], strict=True):
        alike &= letter[order[1:]] == letter[order[:-1]]
        shared[1:][alike] = end
    return order, shared


def _nearest_smaller(order: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """What each entry shares with the nearest smaller one before it in the order (0 without one)."""
    size = len(order)
    nearest, least = np.arange(size) - 1, shared.copy()
    open_ = np.flatnonzero((nearest >= 0) & (least > 0))
    while len(open_):
        open_ = open_[order[nearest[open_]] > order[open_]]
        # All entries between another one and its candidate are larger, so they can be skipped together.
        skipped = nearest[open_]
        least[open_] = np.minimum(least[open_], least[skipped])
        nearest[open_] = nearest[skipped]
        least[open_[nearest[open_] < 0]] = 0
        open_ = open_[least[open_] > 0]
    return np.where(nearest >= 0, least, 0)


def longest_previous_factors(order: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Length of the longest string at each place that also starts at an earlier one."""
    before = _nearest_smaller(order, shared)
    behind = _nearest_smaller(order[::-1], np.append(0, shared[1:][::-1]))[::-1] if len(order) else before
    factors = np.zeros(len(order), np.int64)
    factors[order] = np.maximum(before, behind)
    return factors


def _windows(asked: np.ndarray, begins: np.ndarray, hasher: tx.RangeHasher, length: int) -> np.ndarray:
    """Each window of the fragments as a fragment of its own; ``begins`` says where the fragments' texts begin."""
    rows = np.repeat(asked, asked["count"])
    rows["start"] += np.arange(len(rows)) - np.repeat(np.cumsum(asked["count"]) - asked["count"], asked["count"])
    place = np.repeat(begins, asked["count"]) + rows["start"]
    rows["print"], rows["count"], rows["many"] = hasher(place, place + length), 1, 0
    return rows


def _open(length: int, keep_first: bool, parts: int):
    """Send the text of the asked fragments to the owner of their shared content.

    Where that content has very many surroundings, each window goes to the
    owner of its own content instead, equal ones of a block only once.
    """
    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in tx.blocks([batch], size=BLOCK_BYTES):
                sent: list[list[bytes]] = [[] for _ in range(parts)]
                texts, bounds = tx.column_bytes(block.column("text"))
                blobs = block.column("asked").to_pylist()
                asked = repeats.unpack(blobs, repeats.FRAGMENT)
                begins = np.repeat(bounds[:-1], [len(blob) // repeats.FRAGMENT.itemsize for blob in blobs])
                common = asked["many"] > 0
                few = asked[~common]
                places = (begins[~common] + few["start"]).tolist()
                for row, place, part in zip(few, places, (few["key"] % np.uint64(parts)).tolist(), strict=True):
                    sent[part].append(row.tobytes() + texts[place:place + int(row["count"]) - 1 + length].tobytes())
                windows = gone = asked[:0]
                if common.any():
                    windows = _windows(asked[common], begins[common], tx.byte_hasher(texts), length)
                    windows, gone = repeats.settle_equal(windows, keep_first)
                yield pa.RecordBatch.from_pydict(repeats.filled(
                    data=[b"".join(x) for x in sent],
                    windows=repeats.by_key(windows, parts, "print"),
                    spans=repeats.by_document(repeats.covered(gone, length), parts),
                ), OPENED_ARROW)

    return stretches


def _copies(blobs: list[bytes | None], length: int, keep_first: bool) -> np.ndarray:
    """Windows that begin a copy in the stretches that ``_open`` has sent."""
    rows, texts = [np.empty(0, repeats.FRAGMENT)], []
    for blob in blobs:
        at = 0
        while blob and at < len(blob):
            row = np.frombuffer(blob, repeats.FRAGMENT, 1, at)
            at += repeats.FRAGMENT.itemsize
            size = int(row["count"][0]) - 1 + length
            rows.append(row)
            texts.append(blob[at:at + size])
            at += size
    rows = np.concatenate(rows)
    if not len(rows):
        return rows
    begins = np.cumsum([0, *map(len, texts[:-1])])
    # Positions in the order of the corpus, so that a smaller one is an earlier one.
    corpus = np.lexsort((rows["start"], rows["doc"]))
    rows, begins = rows[corpus], begins[corpus]
    # Rows that share a doc_id send the same place more than once; it is no copy of itself.
    new = np.append(True, (rows["doc"][1:] != rows["doc"][:-1]) | (rows["start"][1:] != rows["start"][:-1]))
    rows, begins = rows[new], begins[new]
    step = np.arange(rows["count"].sum()) - np.repeat(np.cumsum(rows["count"]) - rows["count"], rows["count"])
    places = np.repeat(begins, rows["count"]) + step
    order, shared = suffix_order(tx.byte_hasher(np.frombuffer(b"".join(texts), np.uint8)), places, length)
    copies = longest_previous_factors(order, shared) >= length
    if not keep_first:
        copied = np.flatnonzero(shared == length)
        copies[order[copied - 1]] = True
    found = np.repeat(rows, rows["count"])[copies]
    found["start"] += step[copies]
    found["count"] = 1
    return found


def _resolve(length: int, keep_first: bool, parts: int):
    def resolve(received: pd.DataFrame) -> pd.DataFrame:
        found = _copies(list(received["data"]), length, keep_first)
        _, gone = repeats.settle_equal(repeats.unpack(list(received["windows"]), repeats.FRAGMENT), keep_first)
        known = repeats.unpack(list(received["spans"]), repeats.SPAN)
        return repeats.found_spans(np.concatenate([known, repeats.covered(found, length), repeats.covered(gone, length)]), parts)

    return resolve


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, spans_found, kept_texts = [], [], [], []
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        for text, *blobs in zip(texts, batch.column("spans").to_pylist(), batch.column("more_spans").to_pylist(), strict=True):
            text, kept, at = text or b"", [], 0
            spans = repeats.merge(repeats.unpack(blobs, repeats.SPAN))
            for _, start, end in spans.tolist():
                kept.append(text[at:start])
                at = end
            kept_texts.append(b"".join([*kept, text[at:]]))
            sizes.append(len(text))
            removed.append(len(text) - len(kept_texts[-1]))
            spans_found.append(len(spans))
        columns = [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans_found)), pa.array(kept_texts, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes"])


def remove_repeated_strings(documents: DataFrame, length: int = LENGTH_BYTES, keep_first: bool = True) -> DataFrame:
    """Remove repeated strings of at least ``length`` bytes from the UTF-8 texts.

    With ``keep_first`` the first copy (smallest ``doc_id``, then earliest
    start) stays; without it every copy goes. Returns per row: ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and
    ``kept_bytes``, which may hold part of a character where a copy began or
    ended inside it. A null text counts as empty. Rows that share a ``doc_id``
    must be copies and count as one document; rows without one stay whole.
    Columns other than ``doc_id`` and ``text`` are not read.
    """
    parts = parallelism(documents.sparkSession)
    read = partial(read_bytes, length=length)
    search = repeats.Search(length, read, min(FRAGMENT_WINDOWS, length), keep_first, BLOCK_BYTES)
    found = repeats.find_repeats(
        documents, search, _open(length, keep_first, parts), _resolve(length, keep_first, parts), OPENED_SCHEMA
    )
    return found.mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_bytes binary")


def string_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes that strings occurring more than once cost each document when no copy stays, and the text that is left.

    Parts of characters that were cut read as U+FFFD in ``text``; ``kept_sha256`` is of the exact bytes.
    """
    cleaned = remove_repeated_strings(spark.read.parquet(f"{source_dir}/documents.parquet"), keep_first=False)
    text = F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    return cleaned.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"), text.alias("text")
    )
