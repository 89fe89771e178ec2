"""Encoding texts with a SentencePiece BPE vocabulary, and decoding them again.

The ids are those that replaying the vocabulary's merges gives. The encoder
finds them as a stream, like Viterbi's algorithm: of each position it keeps the
last piece of the text up to there, which leads back to the position where that
piece begins. Only positions within the longest piece's reach can still be
built on. As soon as the paths from all of them pass through one boundary, the
ids before it are final and leave the window. Texts fall into chunks that no
merge crosses; short ones take the same steps side by side, as arrays.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangar.llm import text as tx

SPACE = "▁"
BLOCK_BYTES = 2 << 20
# Chunks of up to so many bytes run through the encoder side by side.
SHORT_BYTES = 64
# Answers about neighbouring pieces that the encoder of longer chunks remembers.
REMEMBERED = 1 << 17
SLOT_BITS = 20
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


class KeyIndex:
    """Finds the places of 64-bit keys in a fixed array of distinct ones."""

    def __init__(self, keys: np.ndarray):
        self._keys = keys
        # Hash tables from keys to places; each holds the keys that the ones before had no free slot for.
        self._slots: list[np.ndarray] = []
        left = np.arange(len(keys))
        while len(left):
            table = np.zeros(1 << SLOT_BITS, np.int32)
            slot = self._slot(keys[left], len(self._slots))
            table[slot] = left
            self._slots.append(table)
            left = left[table[slot] != left]

    @staticmethod
    def _slot(keys: np.ndarray, table: int) -> np.ndarray:
        return ((keys + np.uint64(table)) * _HASH_BASE >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key, or -1."""
        place = self._slots[0][self._slot(keys, 0)]
        wrong = np.flatnonzero(self._keys[place] != keys)
        for number, table in enumerate(self._slots[1:], 1):
            place[wrong] = table[self._slot(keys[wrong], number)]
            wrong = wrong[self._keys[place[wrong]] != keys[wrong]]
        place[wrong] = -1
        return place


def _rolling(codes: np.ndarray) -> np.uint64:
    """Key of a string. Codes count from 1, so that a leading NUL changes it."""
    total = np.zeros(1, np.uint64)
    for code in codes:
        total = total * _HASH_BASE + np.uint64(code) + np.uint64(1)
    return total[0]


class Merges:
    """Answers for many pairs of pieces at once whether the merges leave them as they are side by side."""

    def __init__(self, pieces: dict[str, int], scores: dict[str, float], size: int):
        # The number after the last piece stands for no piece at all.
        self.none, self._scores = size, np.full(size + 1, -np.inf)
        self._characters = np.full((size + 1, max(map(len, pieces))), -1, np.int32)
        self._lengths = np.zeros(size + 1, np.int64)
        pairs, results = [], []
        for piece, number in pieces.items():
            self._scores[number], self._lengths[number] = scores[piece], len(piece)
            self._characters[number, :len(piece)] = [pieces.get(c, -1) for c in piece]
            for cut in range(1, len(piece)):
                if piece[:cut] in pieces and piece[cut:] in pieces:
                    pairs.append((pieces[piece[:cut]] << 32) + pieces[piece[cut:]])
                    results.append(number)
        self._pairs, self._results = KeyIndex(np.array(pairs, np.uint64)), np.array([*results, -1], np.int64)
        # Answers given lately, each in the slot of its pair.
        self._asked = np.full(1 << SLOT_BITS, np.iinfo(np.uint64).max, np.uint64)
        self._answers = np.zeros(1 << SLOT_BITS, bool)

    def _replay(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Merge the characters of each pair: the best pair of parts first, of equal ones the leftmost."""
        own = self._lengths[first]
        column = np.arange((own + self._lengths[second]).max() + 1)
        behind = column[None, :] - own[:, None]
        last = self._characters.shape[1] - 1
        parts = np.where(
            behind < 0, self._characters[first][:, np.minimum(column, last)],
            np.where(behind <= last, np.take_along_axis(self._characters[second], np.clip(behind, 0, last), 1), -1),
        ).astype(np.int64)
        parts[behind >= self._lengths[second][:, None]] = -1
        going = np.arange(len(parts))
        while len(going):
            rows = parts[going]
            results = np.full((len(rows), len(column) - 1), -1)
            both = (rows[:, :-1] >= 0) & (rows[:, 1:] >= 0)
            results[both] = self._results[self._pairs.find((rows[:, :-1][both].astype(np.uint64) << np.uint64(32)) + rows[:, 1:][both].astype(np.uint64))]
            scores = np.where(results >= 0, self._scores[results], -np.inf)
            best = scores.argmax(axis=1)
            merging = np.flatnonzero(scores[np.arange(len(rows)), best] > -np.inf)
            going, best, rows, results = going[merging], best[merging], rows[merging], results[merging]
            rows = np.take_along_axis(rows, np.minimum(column + (column > best[:, None]), len(column) - 1), 1)
            rows[np.arange(len(rows)), best] = results[np.arange(len(rows)), best]
            parts[going] = rows
        alone = first == self.none
        parts = np.pad(parts, ((0, 0), (0, 2)), constant_values=-1)
        return np.where(alone, (parts[:, 0] == second) & (parts[:, 1] < 0), (parts[:, 0] == first) & (parts[:, 1] == second) & (parts[:, 2] < 0))

    def stay_apart(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether each pair stays as it is."""
        keys = (first.astype(np.uint64) << np.uint64(32)) + second.astype(np.uint64)
        slot = (keys * _HASH_BASE >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        answers = self._answers[slot]
        new = np.flatnonzero(self._asked[slot] != keys)
        if len(new):
            unique, one, place = np.unique(keys[new], return_index=True, return_inverse=True)
            found = self._replay(first[new[one]], second[new[one]])
            answers[new] = found[place]
            self._asked[slot[new[one]]], self._answers[slot[new[one]]] = unique, found
        return answers


class PieceCodec:
    """Encoder and decoder for the BPE vocabulary in a SentencePiece model file."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        numbers = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self._pieces = {model.id_to_piece(i): i for i in numbers}
        # Merges that make a piece with a higher score come first.
        self._scores = {model.id_to_piece(i): model.get_score(i) for i in numbers}
        self._bytes = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        self._unknown = model.unk_id()
        self._fallback = model.is_byte(self._bytes[0])
        self.longest = max(map(len, self._pieces))
        # Without a piece that has a space behind another character, no merge crosses such a place.
        self.splits_at_spaces = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self._pieces)
        self._raw = [b""] * model.get_piece_size()
        for piece, number in self._pieces.items():
            self._raw[number] = piece.replace(SPACE, " ").encode()
        if self._fallback:
            for value, number in enumerate(self._bytes):
                self._raw[number] = bytes([value])
        self._raw[self._unknown] = " ⁇ ".encode()
        self._neighbours: dict[tuple[str, str], bool] = {}
        # ASCII characters that no piece holds, such as line breaks; no merge crosses them.
        used = set("".join(self._pieces)) | {" "}
        self._apart = np.array([value < 128 and chr(value) not in used for value in range(256)])
        self._keys = KeyIndex(np.array([_rolling(np.frombuffer(piece.encode("utf-32-le"), np.uint32)) for piece in self._pieces], np.uint64))
        self._ids = np.array(list(self._pieces.values()))
        # Merging by numbers needs a number for every character that pieces are made of.
        self._numbered = all(character in self._pieces for piece in self._pieces for character in piece)
        self._merges = Merges(self._pieces, self._scores, model.get_piece_size())

    def _merged(self, text: str) -> list[str]:
        """Pieces that the merges leave of a short string: the best pair first, of equal ones the leftmost."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self._scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            place = scores.index(best)
            parts[place:place + 2] = [parts[place] + parts[place + 1]]
        return parts

    def _stay_apart(self, before: str, piece: str) -> bool:
        """Whether the merges leave these two pieces as they are when they stand side by side.

        A text's pieces are right exactly when this holds for all neighbours,
        since every merge changes only pieces next to each other.
        """
        pair = (before, piece)
        found = self._neighbours.get(pair)
        if found is None:
            if len(self._neighbours) >= REMEMBERED:
                self._neighbours.clear()
            found = self._neighbours[pair] = self._merged(before + piece) == [part for part in pair if part]
        return found

    def _numbers(self, piece: str) -> list[int]:
        if piece in self._pieces:
            return [self._pieces[piece]]
        return [self._bytes[value] for value in piece.encode()] if self._fallback else [self._unknown]

    def segment(self, text: str) -> list[int]:
        """Ids of a text whose spaces are already written as ``SPACE``."""
        pieces, longest, ids = self._pieces, self.longest, []
        # Positions in the window: the last piece up to each, how many others build on it, and the sum of their positions.
        last, users, places = {0: ""}, {0: 0}, {0: 0}
        border = 0
        for end in range(1, len(text) + 1):
            for begin in range(max(0, end - longest), end):
                piece = text[begin:end]
                if (piece in pieces or end - begin == 1) and self._stay_apart(last[begin], piece):
                    break
            last[end], users[end], places[end] = piece, 0, 0
            users[begin] += 1
            places[begin] += end
            # This position is out of reach now. If nothing builds on it, its path ends here.
            closed = old = end - longest
            while old > border and not users[old]:
                begin = old - len(last.pop(old))
                del users[old], places[old]
                users[begin] -= 1
                places[begin] -= old
                old = begin
            while border <= closed and users[border] == 1:
                following = places.pop(border)
                del users[border], last[border]
                ids += self._numbers(last[following])
                border = following
        path, end = [], len(text)
        while end > border:
            path.append(last[end])
            end -= len(last[end])
        return ids + [number for piece in reversed(path) for number in self._numbers(piece)]

    def encode(self, text: str) -> list[int]:
        """Ids of one text; a space is put before it, as the vocabulary expects."""
        return self.segment((" " + text).replace(" ", SPACE)) if text else []

    def decode(self, ids: list[int] | np.ndarray) -> bytes:
        """UTF-8 text of the ids. The vocabulary writes spaces as U+2581, so that character reads back as a space."""
        return b"".join([self._raw[i] for i in ids])[1:]

    def _side_by_side(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the encoder over many short texts at once, one position of each per step.

        Returns their ids back to back, the number of ids of each text, and
        which texts hold a character that is no piece; those have no ids yet.
        """
        codes = np.frombuffer(b"".join(texts).decode().replace(" ", SPACE).encode("utf-32-le"), np.uint32)
        raw = np.frombuffer(b"".join(texts), np.uint8)
        edges = np.cumsum([0, *map(len, texts)])
        starts = np.append(0, np.cumsum((raw & 0xC0) != 0x80))[edges]
        sizes = np.diff(starts)
        order = np.argsort(-sizes, kind="stable")
        # Texts are sorted by falling size, so those still running at a step come first.
        running = np.searchsorted(-sizes[order], -np.arange(sizes.max()), side="left")
        column = [codes[starts[order[:count]] + step].astype(np.uint64) + np.uint64(1) for step, count in enumerate(running)]
        ends = [len(texts), *running]
        # The last piece up to each position, and its length; -1 while there is none.
        last = [np.full(count, -1) for count in ends]
        length = [np.zeros(count, np.int64) for count in ends]
        last[0][:] = self._merges.none
        for step in range(len(running)):
            keys, found = np.zeros(running[step], np.uint64), []
            for size in range(1, min(self.longest, len(running) - step) + 1):
                keys = keys[:running[step + size - 1]] * _HASH_BASE + column[step + size - 1]
                place = self._keys.find(keys)
                hit = np.flatnonzero((place >= 0) & (last[step][:len(keys)] >= 0))
                found.append((hit, self._ids[place[hit]]))
            hits, ids = (np.concatenate(parts) for parts in zip(*found, strict=True))
            fits = self._merges.stay_apart(last[step][hits], ids) if len(hits) else np.zeros(0, bool)
            at = 0
            for size, (hit, numbers) in enumerate(found, 1):
                good = fits[at:at + len(hit)]
                at += len(hit)
                last[step + size][hit[good]], length[step + size][hit[good]] = numbers[good], size
        flat_length, flat_last, offset = np.concatenate(length), np.concatenate(last), np.cumsum([0, *ends[:-1]])
        text, at, found = np.arange(len(texts)), sizes[order], []
        lacking = flat_last[offset[at] + text] < 0
        text, at = text[~lacking], at[~lacking]
        while len(text):
            place = offset[at] + text
            found.append((text, flat_last[place]))
            at = at - flat_length[place]
            text, at = text[at > 0], at[at > 0]
        if not found:
            return np.zeros(0, np.int64), np.zeros(len(texts), np.int64), np.ones(len(texts), bool)
        owner, ids = order[np.concatenate([f[0] for f in found])], np.concatenate([f[1] for f in found])
        turn = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
        without = np.zeros(len(texts), bool)
        without[order[lacking]] = True
        return ids[np.lexsort((-turn, owner))], np.bincount(owner, minlength=len(texts)), without

    def encode_block(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many texts back to back, and the offsets at which each text's ids begin and end.

        Texts fall into chunks at places that no merge crosses, and equal
        chunks are encoded once.
        """
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(bounds), np.int64)
        first = np.zeros(len(data), bool)
        first[bounds[:-1][bounds[1:] > bounds[:-1]]] = True
        cut = first.copy()
        if self.splits_at_spaces:
            # 0x81 ends the character that stands for a space itself.
            cut[1:] |= (data[1:] == 32) & (data[:-1] != 32) & (data[:-1] != 0x81)
        apart = self._apart[data]
        cut[1:] |= apart[1:] | apart[:-1]
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        keys = tx.byte_hasher(data)(starts, ends) ^ first[starts].astype(np.uint64)
        _, one, number = np.unique(keys, return_index=True, return_inverse=True)
        raw = data.tobytes()
        chunks = [
            b" " + raw[begin:end] if opening else raw[begin:end]
            for begin, end, opening in zip(starts[one].tolist(), ends[one].tolist(), first[starts[one]].tolist(), strict=True)
        ]
        alone = np.array([len(chunk) > SHORT_BYTES or not self._numbered for chunk in chunks])
        counts, begins, values = np.zeros(len(chunks), np.int64), np.zeros(len(chunks), np.int64), np.zeros(0, np.int64)
        short = np.flatnonzero(~alone)
        if len(short):
            values, counts[short], alone[short] = self._side_by_side([chunks[i] for i in short])
            begins[short] = np.cumsum(counts[short]) - counts[short]
        rest = np.flatnonzero(alone)
        found = [self.segment(chunks[i].decode().replace(" ", SPACE)) for i in rest]
        counts[rest] = list(map(len, found))
        begins[rest] = len(values) + np.cumsum(counts[rest]) - counts[rest]
        values = np.concatenate([values, np.fromiter(chain.from_iterable(found), np.int64)]).astype(np.int32)
        total = np.append(0, np.cumsum(counts[number]))
        return tx.take_runs(values, begins[number], counts[number]), total[np.searchsorted(starts, bounds)]


def _encode(path: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(path)
        for block in tx.blocks(batches, size=BLOCK_BYTES):
            ids, bounds = codec.encode_block(*tx.column_bytes(block.column("text")))
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), lists], ["doc_id", "ids"])

    return encode


def encode_documents(documents: DataFrame, model_path: str) -> DataFrame:
    """Encode every text: ``doc_id`` and ``ids``, a row per row of ``documents``.

    A null or empty text has no ids. Columns other than ``doc_id`` and
    ``text`` are not read. Each task reads the model at ``model_path``.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(_encode(model_path), "doc_id long, ids array<int>")


def _decode(path: str):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(path)
        for batch in batches:
            ids = batch.column("ids").fill_null([]) if batch.column("ids").null_count else batch.column("ids")
            values, edges = ids.values.to_numpy(), ids.offsets.to_numpy()
            lists = [values[a:b] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]
            texts = [codec.decode(own.tolist()) for own in lists]
            crcs = [zlib.crc32(own.astype("<u4").tobytes()) for own in lists]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(edges), pa.int64()), pa.array(crcs, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_ids", "ids_crc32", "text"],
            )

    return decode


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids``; adds the number of ids and their CRC-32 (as little-endian 32-bit integers)."""
    return encoded.select("doc_id", "ids").mapInArrow(_decode(model_path), "doc_id long, n_ids long, ids_crc32 long, text string")


def piece_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document and decode it again: sizes and digests of the ids and of the decoded text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = decode_documents(encode_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), path), path)
    return decoded.select("doc_id", "n_ids", "ids_crc32", F.sha2("text", 256).alias("decoded_sha256"))
