"""Removing long repeated passages, found by recompression.

Each text is read as a sequence of word symbols. In every round, runs of one
symbol and then pairs of neighbouring symbols get a new name. A name is a hash
of what it stands for, so all tasks give equal runs and pairs the same name.
Whether two neighbours merge depends on their names alone. So inside equal
passages the same symbol borders survive, whatever stands around them. Borders
that passages share reveal repeats; the words around them verify each one.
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

WINDOW_WORDS = 20
ROUNDS = 3
# Runs on either side of a border that decide whether it survives all rounds.
CONTEXT = 1 << (ROUNDS - 1)
_PLACE_BITS = np.uint64(28)


def surviving_borders(symbols: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Compress pairs of symbols for ``ROUNDS`` rounds; return where the remaining symbols begin.

    Each name falls on the left or right side of its round by one bit. A left
    name and the right name behind it merge.
    """
    places, names = np.arange(len(symbols)), symbols.copy()
    for number in range(ROUNDS):
        right = (tx.mix(names + np.uint64(number)) & np.uint64(1)).astype(bool)
        merged = ~right[:-1] & right[1:] & (owner[places[1:]] == owner[places[:-1]])
        pair = np.flatnonzero(merged)
        names[pair] = tx.mix(names[pair] * np.uint64(3) + names[pair + 1])
        left = np.append(True, ~merged)[: len(places)]
        places, names = places[left], names[left]
    return places


def _least(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Smallest value in each range ``[low, high)``; ranges are not empty."""
    result = np.empty(len(low), values.dtype)
    size, width = high - low, 1
    while len(low) and width <= size.max(initial=0):
        fits = (size >= width) & (size < 2 * width)
        result[fits] = np.minimum(values[low[fits]], values[high[fits] - width])
        values = np.minimum(values[:-width], values[width:]) if len(values) > width else values[:0]
        width *= 2
    return result


def read_words(data: np.ndarray, bounds: np.ndarray, window: int) -> tuple[tx.RangeHasher, np.ndarray, np.ndarray, np.ndarray]:
    """Give every window of words the surviving border with the smallest name inside it.

    Runs of one word count as a single symbol here, because a window may see
    only part of a run. A window with too few runs is its own anchor.
    """
    starts, ends, owner = tx.spans(~tx.separators(data), bounds)
    words = tx.byte_hasher(data)(starts, ends)
    hasher = tx.RangeHasher(words)
    word_bounds = np.searchsorted(starts, bounds)
    place = np.arange(len(words))
    anchors, names = place.copy(), np.zeros(len(words), np.uint64)
    if len(words) < window:
        return hasher, word_bounds, anchors, names

    runs = np.flatnonzero(np.append(True, (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])))
    border = surviving_borders(words[runs], owner[runs])
    border = border[(border >= CONTEXT) & (border + CONTEXT <= len(runs))]
    border = border[owner[runs[border - CONTEXT]] == owner[runs[border + CONTEXT - 1]]]
    context = tx.RangeHasher(words[runs])(border - CONTEXT, border + CONTEXT)
    low = np.searchsorted(runs[border - CONTEXT + 1] - 1, place)
    high = np.searchsorted(runs[border + CONTEXT - 1], place + window - 1, side="right")
    alone = np.flatnonzero(high <= low)
    names[alone] = hasher(alone, np.minimum(alone + window, len(words)))
    seen = np.flatnonzero(high > low)
    ranked = (context >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(border), dtype=np.uint64)
    chosen = (_least(ranked, low[seen], high[seen]) & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    anchors[seen] = runs[border[chosen]]
    names[seen] = context[chosen]
    return hasher, word_bounds, anchors, names


def _open(window: int, parts: int):
    """Send every window of the asked fragments to the owner of its words."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, repeats.FRAGMENT)]
            for block in tx.blocks([batch]):
                data, bounds = tx.column_bytes(block.column("text"))
                starts, ends, _ = tx.spans(~tx.separators(data), bounds)
                hasher = tx.RangeHasher(tx.byte_hasher(data)(starts, ends))
                blobs = block.column("asked").to_pylist()
                asked = repeats.unpack(blobs, repeats.FRAGMENT)
                first = np.searchsorted(starts, bounds[:-1])
                first = np.repeat(first, [len(blob) // repeats.FRAGMENT.itemsize for blob in blobs])
                rows = np.repeat(asked, asked["count"])
                step = np.arange(len(rows)) - np.repeat(np.cumsum(asked["count"]) - asked["count"], asked["count"])
                rows["start"] += step
                place = np.repeat(first, asked["count"]) + rows["start"]
                rows["print"], rows["count"], rows["many"] = hasher(place, place + window), 1, 0
                found.append(rows)
            kinds, gone = repeats.settle_equal(np.concatenate(found), keep_first=True)
            sent = repeats.filled(
                data=repeats.by_key(kinds, parts, "print"), spans=repeats.by_document(repeats.covered(gone, window), parts)
            )
            yield pa.RecordBatch.from_pydict(sent, repeats.OPENED_ARROW)

    return windows


def _resolve(window: int, parts: int):
    def resolve(received: pd.DataFrame) -> pd.DataFrame:
        _, gone = repeats.settle_equal(repeats.unpack(list(received["data"]), repeats.FRAGMENT), keep_first=True)
        known = repeats.unpack(list(received["spans"]), repeats.SPAN)
        return repeats.found_spans(np.concatenate([known, repeats.covered(gone, window)]), parts)

    return resolve


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, removed, kept_texts = [], [], []
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        for text, *blobs in zip(texts, batch.column("spans").to_pylist(), batch.column("more_spans").to_pylist(), strict=True):
            words = (text or b"").split()
            kept, at = [], 0
            for _, start, end in repeats.merge(repeats.unpack(blobs, repeats.SPAN)).tolist():
                kept += words[at:start]
                at = end
            kept += words[at:]
            counts.append(len(words))
            removed.append(len(words) - len(kept))
            kept_texts.append(b" ".join(kept))
        columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept_texts, pa.binary()).cast(pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove the words of every passage that an earlier document, or an earlier place, already has.

    A word goes when a window of ``window`` consecutive words covers it whose
    words also start earlier: in a document with a smaller ``doc_id``, or
    further ahead in the same one. Returns per row: ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept_text``, the remaining words joined by single
    spaces. A null text has no words. Rows that share a ``doc_id`` must be
    copies and count as one document; rows without one stay whole. Columns
    other than ``doc_id`` and ``text`` are not read.
    """
    parts = parallelism(documents.sparkSession)
    search = repeats.Search(window, partial(read_words, window=window), step=window, keep_first=True)
    found = repeats.find_repeats(documents, search, _open(window, parts), _resolve(window, parts))
    return found.mapInArrow(_remove, "doc_id long, n_words long, n_removed long, kept_text string")


def passage_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that repeated passages cost each document, and a digest of what remains."""
    cleaned = remove_repeated_passages(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
