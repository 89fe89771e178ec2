"""Finding repeated windows of a fixed length across a corpus.

A window is ``window`` consecutive units (words or bytes) of one document.
Each window picks an anchor inside itself by its content alone, so equal
windows pick the same one. Neighbouring windows with one anchor form a
fragment. Fragments meet at the owner of the content that all their windows
share. Equal fragments settle all of their windows at once; where fragments
differ, one of each kind is looked at again window by window.

Tables between the steps hold packed arrays: a row per sender and receiver
instead of a row per fragment.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangar.llm import text as tx
from hangar.llm.storage import parallelism, settle

FRAGMENT = np.dtype([("key", "<u8"), ("print", "<u8"), ("doc", "<i8"), ("start", "<i8"), ("count", "<i4"), ("many", "<i1")])
SPAN = np.dtype([("doc", "<i8"), ("start", "<i8"), ("end", "<i8")])
SENT_SCHEMA = "part long, fragments binary, asked binary, spans binary"
FOUND_SCHEMA = "part long, asked binary, spans binary"
OPENED_SCHEMA = "part long, data binary, spans binary"
OPENED_ARROW = pa.schema([("part", pa.int64()), ("data", pa.binary()), ("spans", pa.binary())])

# A batch sends at most so many different fragments with one key to the key's owner. Beyond that
# all are looked at window by window, so a key that very many documents share never gathers them.
# The same holds for the different fragments that all batches together send to the owner.
KINDS_PER_KEY = 64
_MARKER = np.iinfo(np.int64).min


class Search(NamedTuple):
    """What to look for, and how to read it from a block of texts."""

    window: int
    # From a block's bytes and text bounds: a hasher over units, each text's bounds in units, for each
    # unit the anchor of the window that starts there, and the anchors' names (None: named by content).
    read: Callable[[np.ndarray, np.ndarray], tuple[tx.RangeHasher, np.ndarray, np.ndarray, np.ndarray | None]]
    # Windows whose anchors lie further apart than this from their starts form separate fragments.
    step: int
    # Keep the first occurrence (smallest doc_id, then earliest start), or remove them all.
    keep_first: bool
    block_bytes: int = tx.BLOCK_BYTES


def pack(rows: np.ndarray) -> bytes:
    """Write the columns of a structured array one after the other, which compresses well."""
    return b"".join(np.ascontiguousarray(rows[name]).tobytes() for name in rows.dtype.names)


def unpack(blobs: list[bytes | None], kind: np.dtype) -> np.ndarray:
    """Join arrays written by ``pack``."""
    parts = []
    for blob in blobs:
        if blob:
            count, at = len(blob) // kind.itemsize, 0
            rows = np.empty(count, kind)
            for name in kind.names:
                rows[name] = np.frombuffer(blob, kind[name], count, at)
                at += count * kind[name].itemsize
            parts.append(rows)
    return np.concatenate(parts) if parts else np.empty(0, kind)


def fragments(search: Search, data: np.ndarray, bounds: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Cut each text's windows into fragments with one anchor."""
    hasher, bounds, anchors, names = search.read(data, bounds)
    window, step = search.window, search.step
    counts = np.maximum(np.diff(bounds) - window + 1, 0)
    owner = np.repeat(np.arange(len(docs)), counts)
    start = np.arange(len(owner)) + np.repeat(bounds[:-1] - (np.cumsum(counts) - counts), counts)
    anchor = anchors[start]
    part = (anchor - start) // step
    new = np.ones(len(start), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    rows = np.empty(len(first), FRAGMENT)
    rows["count"] = np.diff(first, append=len(start))
    start, anchor, part = start[first], anchor[first], part[first]
    if names is None:
        # What all windows that see the anchor this far in have in common.
        shared = anchor - part * step
        rows["key"] = hasher(shared, shared - step + 1 + window)
    else:
        rows["key"] = names[start]
    rows["print"] = hasher(start, start + rows["count"] - 1 + window) ^ tx.mix((anchor - start).astype(np.uint64))
    rows["doc"] = docs[owner[first]]
    rows["start"] = start - bounds[owner[first]]
    rows["many"] = 0
    return rows


def covered(rows: np.ndarray, window: int) -> np.ndarray:
    """Units covered by the windows of fragments."""
    spans = np.empty(len(rows), SPAN)
    spans["doc"], spans["start"] = rows["doc"], rows["start"]
    spans["end"] = rows["start"] + rows["count"] - 1 + window
    return merge(spans)


def merge(spans: np.ndarray) -> np.ndarray:
    """Join overlapping and touching spans of the same document."""
    if not len(spans):
        return spans
    spans = spans[np.lexsort((spans["start"], spans["doc"]))]
    # Documents are laid out one behind the other, so that one running maximum serves all.
    place = np.cumsum(np.append(False, spans["doc"][1:] != spans["doc"][:-1]), dtype=np.int64) * (int(spans["end"].max()) + 2)
    reach = np.maximum.accumulate(spans["end"] + place)
    new = np.append(True, spans["start"][1:] + place[1:] > reach[:-1])
    first = np.flatnonzero(new)
    merged = spans[first]
    merged["end"] = reach[np.append(first[1:], len(spans)) - 1] - place[first]
    return merged


def settle_equal(rows: np.ndarray, keep_first: bool) -> tuple[np.ndarray, np.ndarray]:
    """Split fragments into one of each kind, and those whose windows must go.

    Equal fragments have equal ``key`` and ``print``. Of each kind the first
    occurrence represents it; ``many`` says that there were others.
    """
    rows = rows[np.lexsort((rows["start"], rows["doc"], rows["print"], rows["key"]))]
    same = np.zeros(len(rows), bool)
    same[1:] = (rows["key"][1:] == rows["key"][:-1]) & (rows["print"][1:] == rows["print"][:-1])
    kind = np.cumsum(~same) - 1
    first = np.flatnonzero(~same)
    here = (rows["doc"] == rows["doc"][first][kind]) & (rows["start"] == rows["start"][first][kind])
    many = np.zeros(len(first), bool)
    many[kind[~here | (rows["many"] > 0)]] = True
    kinds = rows[first]
    kinds["many"] = many
    gone = ~here if keep_first else many[kind]
    return kinds, rows[gone]


def _cut(rows: np.ndarray, part: np.ndarray, parts: int) -> list[bytes]:
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    return [pack(rows[order[a:b]]) for a, b in zip(edges[:-1], edges[1:], strict=True)]


def by_document(rows: np.ndarray, parts: int) -> list[bytes]:
    return _cut(rows, (tx.mix(rows["doc"].astype(np.uint64)) % np.uint64(parts)).astype(np.int64), parts)


def by_key(rows: np.ndarray, parts: int, field: str = "key") -> list[bytes]:
    """Pack rows for each owner of a hash range."""
    return _cut(rows, (rows[field] % np.uint64(parts)).astype(np.int64), parts)


def filled(**columns: list[bytes]) -> dict[str, list]:
    """Name the parts and leave out those without content."""
    used = [i for i, blobs in enumerate(zip(*columns.values(), strict=True)) if any(blobs)]
    return {"part": used} | {name: [blobs[i] for i in used] for name, blobs in columns.items()}


def _send(search: Search, parts: int):
    schema = pa.schema([("part", pa.int64()), ("fragments", pa.binary()), ("asked", pa.binary()), ("spans", pa.binary())])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, FRAGMENT)]
            for block in tx.blocks([batch], size=search.block_bytes):
                found.append(fragments(search, *tx.column_bytes(block.column("text")), block.column("doc_id").to_numpy()))
            kinds, gone = settle_equal(np.concatenate(found), search.keep_first)
            _, first, key, sizes = np.unique(kinds["key"], return_index=True, return_inverse=True, return_counts=True)
            common = (sizes > KINDS_PER_KEY)[key]
            marks = kinds[first[sizes > KINDS_PER_KEY]]
            marks["doc"], marks["start"], marks["print"] = _MARKER, 0, 0
            asked = kinds[common]
            asked["many"] = 1
            yield pa.RecordBatch.from_pydict(filled(
                fragments=by_key(np.concatenate([kinds[~common], marks]), parts),
                asked=by_document(asked, parts),
                spans=by_document(covered(gone, search.window), parts),
            ), schema)

    return send


def _compare(search: Search, parts: int):
    """Settle equal fragments of all senders; ask for those that share content with different ones."""
    def compare(received: pd.DataFrame) -> pd.DataFrame:
        kinds, gone = settle_equal(unpack(list(received["fragments"]), FRAGMENT), search.keep_first)
        alike = np.zeros(len(kinds), bool)
        alike[1:] = kinds["key"][1:] == kinds["key"][:-1]
        alike[:-1] |= alike[1:]
        _, key, sizes = np.unique(kinds["key"], return_inverse=True, return_counts=True)
        common = sizes > KINDS_PER_KEY
        common[key[kinds["doc"] == _MARKER]] = True
        kinds["many"] = common[key]
        asked = np.concatenate([unpack(list(received["asked"]), FRAGMENT), kinds[alike & (kinds["doc"] != _MARKER)]])
        spans = np.concatenate([unpack(list(received["spans"]), SPAN), covered(gone[gone["doc"] != _MARKER], search.window)])
        return pd.DataFrame(filled(asked=by_document(asked, parts), spans=by_document(merge(spans), parts)))

    return compare


def found_spans(spans: np.ndarray, parts: int) -> pd.DataFrame:
    """Rows that hand a resolver's spans to their documents."""
    spans = by_document(merge(spans), parts)
    return pd.DataFrame(filled(asked=[b""] * parts, spans=spans))


def _gather(received: pd.DataFrame) -> pd.DataFrame:
    """One row per document with its open fragments and the spans found so far."""
    asked = unpack(list(received["asked"]), FRAGMENT)
    spans = merge(unpack(list(received["spans"]), SPAN))
    asked = asked[np.lexsort((asked["start"], asked["doc"]))]
    docs = np.union1d(asked["doc"], spans["doc"])

    def of(rows: np.ndarray) -> list[bytes]:
        edges = np.searchsorted(rows["doc"], docs), np.searchsorted(rows["doc"], docs, side="right")
        return [pack(rows[a:b]) for a, b in zip(*edges, strict=True)]

    return pd.DataFrame({"part": docs, "asked": of(asked), "spans": of(spans)})


def find_repeats(
    documents: DataFrame,
    search: Search,
    open_fragments: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    resolve: Callable[[pd.DataFrame], pd.DataFrame],
    opened: str = OPENED_SCHEMA,
) -> DataFrame:
    """Find what repeated windows cover.

    ``open_fragments`` reads rows of ``doc_id``, ``text`` and ``asked`` and
    writes rows of the schema ``opened``: what to compare, and spans that it has
    settled itself. In ``asked``, ``many`` says that the fragment's key has more
    kinds than one task may gather. ``resolve`` receives those of a part and returns
    ``found_spans``. Returns ``doc_id`` and ``text`` of every row
    with the covered units in ``spans`` and ``more_spans`` (packed). Rows that
    share a ``doc_id`` must be copies and count as one; rows without one are
    not searched.
    """
    parts = parallelism(documents.sparkSession)
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    sent = rows.where("doc_id is not null").mapInArrow(_send(search, parts), SENT_SCHEMA)
    compared = sent.groupBy("part").applyInPandas(_compare(search, parts), FOUND_SCHEMA)
    gathered = settle(compared.groupBy("part").applyInPandas(_gather, FOUND_SCHEMA), "repeats")
    gathered = gathered.withColumnRenamed("part", "doc_id")

    asked = gathered.where("length(asked) > 0").select("doc_id", "asked")
    resolved = rows.join(asked, "doc_id").mapInArrow(open_fragments, opened).groupBy("part").applyInPandas(resolve, FOUND_SCHEMA)
    more = resolved.groupBy("part").applyInPandas(_gather, FOUND_SCHEMA)
    known = gathered.where("length(spans) > 0").select("doc_id", "spans")
    more = more.select(F.col("part").alias("doc_id"), F.col("spans").alias("more_spans"))
    return rows.join(known, "doc_id", "left").join(more, "doc_id", "left")
