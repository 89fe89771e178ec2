"""Packing tokenised documents into training sequences of fixed length.

Documents are cut at the sequence length. The pieces are dealt at random into
groups, and each group is packed by itself: first-fit decreasing, with a
tournament tree over the free room of the open sequences, which finds the
first sequence that has room in logarithmic time.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangar.llm import text as tx
from hangar.llm.storage import settle

SEQUENCE_LENGTH = 2048
END_ID = 1
# Pieces packed together. Larger groups waste less in their last sequence.
GROUP_PIECES = 50_000
TOKENIZE_BYTES = 4 << 20

PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
# The split pattern of byte-level BPE vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoding(path: str) -> tiktoken.Encoding:
    """Read a byte-level BPE vocabulary in the ``tokenizers`` JSON format.

    Such files spell each byte as a printable character. Ids rise with the
    order of merges, so they serve as merge ranks.
    """
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    spelled = {chr(byte): byte for byte in printable} | {chr(256 + place): byte for place, byte in enumerate(others)}
    ranks = {bytes(map(spelled.__getitem__, piece)): number for piece, number in vocabulary.items() if all(c in spelled for c in piece)}
    ranks = {piece: number for piece, number in ranks.items() if piece != b"<|endoftext|>"}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def load_added_tokens(path: str) -> dict[bytes, int]:
    """Tokens that the vocabulary file at ``path`` adds to those made by merging, with their ids."""
    with open(path, encoding="utf-8") as file:
        added = json.load(file).get("added_tokens") or []
    return {token["content"].encode(): token["id"] for token in added}


class Tokenizer:
    """Tokenise many texts at once, each distinct word only once per block.

    A token never spans a space that follows a letter, digit or mark, so the
    text falls there into chunks whose ids don't depend on their neighbours.
    Added tokens of the vocabulary stand for themselves wherever a text holds
    their spelling.
    """

    def __init__(self, path: str):
        self._encoding = load_encoding(path)
        self._added = load_added_tokens(path)
        # The longest one wins where several begin.
        self._spelled = re.compile(b"|".join(map(re.escape, sorted(self._added, key=len, reverse=True))) or b"(?!)")
        self._sizes = np.array([len(self._encoding.decode_single_token_bytes(i)) if self._known(i) else 0 for i in range(self._encoding.n_vocab)])

    def _known(self, number: int) -> bool:
        try:
            self._encoding.decode_single_token_bytes(number)
        except KeyError:
            return False
        return True

    @staticmethod
    def _cuts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chunk starts, and whether each begins with a space that is safe to cut at."""
        closed = (data > 32) & (data < 127)
        closed[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80)
        safe = np.zeros(len(data), bool)
        safe[1:] = (data[1:] == 32) & closed[:-1]
        first = np.zeros(len(data), bool)
        first[bounds[:-1][bounds[1:] > bounds[:-1]]] = True
        starts = np.flatnonzero(safe | first)
        return starts, (safe & ~first)[starts]

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts back to back, and the offsets at which each text's ids begin and end."""
        raw = data.tobytes()
        if not self._spelled.search(raw):
            return self._encode_plain(data, bounds)
        found = [
            (begin + match.start(), begin + match.end(), self._added[match.group()])
            for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)
            for match in self._spelled.finditer(raw[begin:end])
        ]
        starts, ends, numbers = np.array(found, np.int64).reshape(-1, 3).T
        # Added tokens and what lies between them are encoded as texts of their own.
        edges = np.unique(np.concatenate([bounds, starts, ends]))
        ids, offsets = self._encode_plain(data, edges)
        begins, counts = offsets[:-1].copy(), np.diff(offsets)
        added = np.searchsorted(edges, starts)
        begins[added], counts[added] = len(ids) + np.arange(len(added)), 1
        ids = np.concatenate([ids, numbers.astype(np.uint32)])
        return tx.take_runs(ids, begins, counts), np.append(0, np.cumsum(counts))[np.searchsorted(edges, bounds)]

    def _encode_plain(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        starts, inner = self._cuts(data, bounds)
        ends = np.append(starts[1:], len(data))
        # A chunk can be joined to others when it begins at a safe space and is followed by one.
        joined = inner & np.append(inner[1:], False)
        _, firsts, number = np.unique(tx.byte_hasher(data)(starts, ends) ^ joined.astype(np.uint64), return_index=True, return_inverse=True)
        raw = data.tobytes()
        together = firsts[joined[firsts]]
        text = b"".join([raw[a:b] for a, b in zip(starts[together].tolist(), ends[together].tolist(), strict=True)])
        ids = np.array(self._encoding.encode_ordinary(text.decode()), np.uint32)
        borders = np.searchsorted(np.cumsum(self._sizes[ids]), np.cumsum(ends[together] - starts[together]), side="left") + 1
        counts = np.zeros(len(firsts), np.int64)
        counts[joined[firsts]] = np.diff(borders, prepend=0)
        alone = np.flatnonzero(~joined[firsts])
        rest = [self._encoding.encode_ordinary(raw[starts[i]:ends[i]].decode()) for i in firsts[alone].tolist()]
        counts[alone] = [len(x) for x in rest]
        begins = np.zeros(len(firsts), np.int64)
        begins[joined[firsts]] = np.append(0, borders[:-1]) if len(borders) else []
        begins[alone] = len(ids) + np.cumsum(counts[alone]) - counts[alone]
        ids = np.concatenate([ids, np.array([i for x in rest for i in x], np.uint32)])

        length = counts[number]
        total = np.append(0, np.cumsum(length))
        return tx.take_runs(ids, begins[number], length), total[np.searchsorted(starts, bounds)]


def _cut(path: str, length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(path)
        for block in tx.blocks(batches, size=TOKENIZE_BYTES):
            ids, bounds = tokenizer.encode(*tx.column_bytes(block.column("text")))
            rows = []
            for document, begin, end in zip(block.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                own = np.append(ids[begin:end], END_ID).astype("<u4")
                for start in range(0, len(own), length):
                    piece = own[start:start + length]
                    rows.append((document, start, len(piece), zlib.crc32(piece.tobytes()), len(own)))
            columns = list(zip(*rows, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return cut


class RoomTree:
    """A tournament tree over the free room of sequences; all start with the full room."""

    def __init__(self, bins: int, room: int):
        self._leaves = 1 << max(0, bins - 1).bit_length()
        self._best = [room] * (2 * self._leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Put ``size`` into the first sequence with enough room; return its number and the room before."""
        best, node = self._best, 1
        while node < self._leaves:
            node *= 2
            if best[node] < size:
                node += 1
        before = best[node]
        best[node] = before - size
        leaf = node - self._leaves
        node //= 2
        while node:
            best[node] = max(best[2 * node], best[2 * node + 1])
            node //= 2
        return leaf, before


def first_fit_decreasing(sizes: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece."""
    tree = RoomTree(len(sizes), room)
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for i in np.argsort(-sizes, kind="stable").tolist():
        bins[i], before = tree.place(int(sizes[i]))
        offsets[i] = room - before
    return bins, offsets


def _pack(length: int):
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "start", "ids_crc32"], kind="stable")
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), length)
        first = int(group["part"].iloc[0]) << 32
        return group.assign(sequence_id=first + bins, offset=offsets).drop(columns="part")

    return pack


def pack_documents(
    documents: DataFrame, tokenizer_path: str, length: int = SEQUENCE_LENGTH, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """Tokenise ``documents`` and pack them into sequences of at most ``length`` tokens.

    Each document ends with id 1. Returns a row per piece: ``doc_id``,
    ``start`` (tokens of its document before it), ``length``, ``ids_crc32``
    (of the ids as little-endian 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence. A null or empty text
    makes a piece with the end id alone. Repeated rows are packed each for
    itself. Columns other than ``doc_id`` and ``text`` are not read.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    pieces = settle(rows.mapInArrow(_cut(tokenizer_path, length), PIECE_SCHEMA), "pieces")
    groups = -(-pieces.count() // group_pieces) or 1
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("part").applyInPandas(_pack(length), f"{PIECE_SCHEMA}, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents with the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), path)
