"""Exact duplicate detection by an exchange of compressed fingerprints.

Each batch of documents sends its sorted fingerprints, Golomb-coded, to the
owners of their hash ranges. An owner answers with a bitmap of the
fingerprints that it received more than once. Only documents that such a bit
marks are compared by their full text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from hangar.llm import text as tx
from hangar.llm.storage import parallelism, settle

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()
_LOWERED = bytes.maketrans(UPPER.encode(), LOWER.encode())


def golomb_encode(values: np.ndarray) -> bytes:
    """Code a sorted array of integers below 2**63 as Golomb-Rice coded gaps.

    Quotients are written in unary, remainders with a fixed number of bits
    that fits the mean gap.
    """
    if not len(values):
        return b""
    gaps = np.diff(values.astype(np.int64), prepend=0)
    width = max(0, int(np.log2(max(1.0, 0.69 * float(values[-1]) / len(values)))))
    quotients = gaps >> width
    unary = np.zeros(int(quotients.sum()) + len(gaps), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    remainders = ((gaps[:, None] >> np.arange(width)) & 1).astype(np.uint8)
    head = np.array([len(gaps), width, len(unary)], "<i8").tobytes()
    return head + np.packbits(unary).tobytes() + np.packbits(remainders).tobytes()


def golomb_decode(blob: bytes) -> np.ndarray:
    """Return the sorted integers that ``golomb_encode`` coded."""
    if not blob:
        return np.zeros(0, np.int64)
    count, width, length = np.frombuffer(blob, "<i8", 3)
    middle = 24 + (length + 7) // 8
    unary = np.unpackbits(np.frombuffer(blob[24:middle], np.uint8), count=length)
    quotients = np.diff(np.flatnonzero(unary), prepend=-1) - 1
    remainders = np.unpackbits(np.frombuffer(blob[middle:], np.uint8), count=count * width).reshape(count, width)
    return np.cumsum((quotients << width) + remainders.astype(np.int64) @ (1 << np.arange(width, dtype=np.int64)))


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per batch: its id, its documents' ids and the SHA-256 digests of their normalised texts."""
    for number, batch in enumerate(batches):
        sender = (TaskContext.get().partitionId() << 32) + number
        texts = batch.column("text").cast(pa.binary())
        digests = b"".join(hashlib.sha256((x.as_py() or b"").translate(_LOWERED)).digest() for x in texts)
        yield pa.RecordBatch.from_pydict({
            "sender": [sender], "ids": pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())), "digests": [digests],
        })


def _fingerprints(digests: bytes, owners: int, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner and fingerprint of each digest, and the order that sorts them by both."""
    words = np.frombuffer(digests, ">u8").reshape(-1, 4)
    owner = (words[:, 0] % np.uint64(owners)).astype(np.int64)
    prints = (words[:, 1] >> np.uint64(64 - bits)).astype(np.int64)
    return owner, prints, np.lexsort((prints, owner))


def _send(owners: int, bits: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sender, digests in zip(batch.column("sender").to_pylist(), batch.column("digests").to_pylist(), strict=True):
                owner, prints, order = _fingerprints(digests, owners, bits)
                cuts = np.searchsorted(owner[order], np.arange(owners + 1))
                used = np.flatnonzero(np.diff(cuts))
                blobs = [golomb_encode(prints[order[cuts[k]:cuts[k + 1]]]) for k in used]
                yield pa.RecordBatch.from_pydict({
                    "owner": pa.array(used, pa.int64()), "sender": pa.array([sender] * len(used), pa.int64()),
                    "prints": pa.array(blobs, pa.binary()),
                })

    return send


def _answer(received: pd.DataFrame) -> pd.DataFrame:
    """Mark for each sender which of its fingerprints this owner has seen more than once."""
    parts = [golomb_decode(blob) for blob in received["prints"]]
    every = np.sort(np.concatenate(parts))
    repeated = np.unique(every[1:][every[1:] == every[:-1]])
    received["seen"] = [np.packbits(np.isin(part, repeated)).tobytes() for part in parts]
    return received[["owner", "sender", "seen"]]


def _mark(owners: int, bits: int):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                owner, _, order = _fingerprints(row["digests"], owners, bits)
                suspect = np.zeros(len(owner), bool)
                cuts = np.searchsorted(owner[order], np.arange(owners + 1))
                for answer in row["answers"]:
                    own = order[cuts[answer["owner"]]:cuts[answer["owner"] + 1]]
                    suspect[own] = np.unpackbits(np.frombuffer(answer["seen"], np.uint8), count=len(own)).astype(bool)
                digests = pa.FixedSizeBinaryArray.from_buffers(pa.binary(32), len(owner), [None, pa.py_buffer(row["digests"])])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["ids"], pa.int64()), digests.cast(pa.binary()), pa.array(suspect)],
                    ["doc_id", "digest", "suspect"],
                )

    return mark


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z.

    Returns a row per row of ``documents``: ``doc_id``, ``keep_id`` (the
    largest ``doc_id`` of its group), ``group_size``, ``kept`` and
    ``text_sha256`` of the lower-cased text. A null text equals an empty one.
    Rows that share a ``doc_id`` each count in ``group_size``; a row without
    ``doc_id`` forms a group of its own and is kept. Columns other than
    ``doc_id`` and ``text`` are not read.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    batches = settle(rows.mapInArrow(_digest_batches, "sender long, ids array<long>, digests binary"), "digests")
    total = batches.agg(F.sum(F.size("ids"))).first()[0] or 0
    # Ten bits beyond the number of documents leave about one false suspect in a thousand.
    bits = min(62, int(total).bit_length() + 10)
    owners = parallelism(spark)

    sent = batches.select("sender", "digests").mapInArrow(_send(owners, bits), "owner long, sender long, prints binary")
    answers = sent.groupBy("owner").applyInPandas(_answer, "owner long, sender long, seen binary")
    answers = answers.groupBy("sender").agg(F.collect_list(F.struct("owner", "seen")).alias("answers"))
    marked = settle(
        batches.join(answers, "sender").select("ids", "digests", "answers")
        .mapInArrow(_mark(owners, bits), "doc_id long, digest binary, suspect boolean"),
        "marked",
    )

    suspects = marked.where("suspect").select("doc_id", "digest").distinct()
    same_text = F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER)
    groups = (
        rows.join(suspects, "doc_id")
        .select("doc_id", "digest", same_text.alias("text"))
        .where(F.unhex(F.sha2("text", 256)) == F.col("digest"))
        .groupBy("digest", "text")
        .agg(F.max("doc_id").alias("group_keep"), F.count("*").alias("copies"))
        .select(F.col("digest").alias("group_digest"), "group_keep", "copies")
    )
    grouped = (F.col("digest") == F.col("group_digest")) & F.col("doc_id").isNotNull()
    joined = marked.join(groups, grouped, "left")
    keep = F.coalesce("group_keep", "doc_id")
    return joined.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicate group of every document."""
    return exact_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
