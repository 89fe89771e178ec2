"""Joining documents whose sets of word n-grams are similar, through a token-group matrix.

Documents with similar sets are put into groups. The matrix says which tokens
(hashed n-grams) occur in any document of a group. How many of a document's
tokens a group has is the most it can share with one member, so only groups
with enough of them are opened and compared member by member.

Before that, a part of every set's tokens decides which documents can have a
partner at all. The matrix covers those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hangar.llm import text as tx
from hangar.llm.components import components, local_labels
from hangar.llm.repeats import pack, unpack
from hangar.llm.storage import parallelism, settle

SHINGLE_WORDS = 5
# Similarity from which two documents are linked, in percent.
SIMILARITY = 75
# Documents in a group at most.
GROUP_SIZE = 64
# Queries that one task compares with a group at most.
QUERY_SLICE = 2048
# Sets' tokens that one owner of the matrix receives, about.
OWNER_TOKENS = 1 << 19
# A token that more groups have than this is common. Common tokens are not counted group by group.
COMMON_GROUPS = 64
# Documents in a group of those that consist mostly of common tokens, about.
COMMON_GROUP_SIZE = 512
# Pairs of documents and groups, or of documents, that are counted at once.
PAIRS_AT_ONCE = 1 << 19

TOKEN = np.dtype([("token", "<u8"), ("name", "<u8")])
COUNT = np.dtype([("name", "<u8"), ("count", "<i4")])
CELL = np.dtype([("token", "<u8"), ("doc", "<i8"), ("group", "<i8"), ("component", "<i8")])
OVERLAP = np.dtype([("doc", "<i8"), ("group", "<i8"), ("count", "<i4")])
# Stands for all groups where a document's common tokens are counted.
ANY_GROUP = np.iinfo(np.int64).min

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def shingle_sets(batch: pa.RecordBatch, words: int) -> Iterator[np.ndarray]:
    """The sorted set of hashed n-grams of each text; a shorter text is a single n-gram."""
    for block in tx.blocks([batch]):
        data, bounds = tx.column_bytes(block.column("text"))
        data = _LOWER[data]
        starts, ends, _ = tx.spans(~tx.separators(data), bounds)
        hasher = tx.RangeHasher(tx.byte_hasher(data)(starts, ends))
        edges = np.searchsorted(starts, bounds)
        first = np.arange(len(starts))
        last = np.minimum(first + words, np.repeat(edges[1:], np.diff(edges)))
        tokens = hasher(first, last)
        for begin, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            yield np.unique(tokens[begin:max(end - words + 1, min(begin + 1, end))])


def _least_shared(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Tokens that a set of this size shares with any partner at least."""
    return -(-size * percent // 100)


def _describe(words: int):
    """Size and 128-bit name of each document's set."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch, words))
            names = [(int(s.sum()), int(tx.mix(s).sum())) for s in sets]
            name = [pa.array(np.array([n[i] for n in names], np.uint64).view(np.int64)) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(list(map(len, sets)), pa.int64()), *name], ["doc_id", "size", "name", "name2"])

    return describe


def _extra(size: int) -> int:
    return max(1, size // 12)


def _send_prefixes(words: int, percent: int, parts: int):
    """Send the smallest tokens of each set.

    Two similar sets have at least ``_extra`` tokens of the smaller one in
    common among so many of their smallest ones.
    """
    schema = pa.schema([("part", pa.int64()), ("tokens", pa.binary())])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for tokens in shingle_sets(batch, words):
                chosen = tokens[:len(tokens) - _least_shared(len(tokens), percent) + _extra(len(tokens))] if len(tokens) else tokens
                rows = np.empty(len(chosen), TOKEN)
                rows["token"], rows["name"] = chosen, tokens.sum()
                found.append(rows)
            # Documents with equal sets count as one.
            yield _dealt(_distinct(np.concatenate(found)), parts, schema)

    return send


def _distinct(rows: np.ndarray) -> np.ndarray:
    """Rows without repetitions, sorted by all fields."""
    rows = rows[np.lexsort([rows[name] for name in reversed(rows.dtype.names)])]
    return rows[np.append(True, rows[1:] != rows[:-1])[:len(rows)]]


def _dealt(rows: np.ndarray, parts: int, schema: pa.Schema) -> pa.RecordBatch:
    part = (tx.mix(rows[rows.dtype.names[0]].astype(np.uint64)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    used = np.flatnonzero(np.diff(edges))
    return pa.RecordBatch.from_arrays([pa.array(used), pa.array([pack(rows[order[edges[i]:edges[i + 1]]]) for i in used], pa.binary())], schema=schema)


def _count_shared(parts: int):
    """Count for each set how many of its tokens here another set has too."""
    def count(received: pd.DataFrame) -> pd.DataFrame:
        rows = _distinct(unpack(list(received["tokens"]), TOKEN))
        same = rows["token"][1:] == rows["token"][:-1]
        shared = np.append(same, False) | np.append(False, same)
        names, counts = np.unique(rows["name"][shared], return_counts=True)
        found = np.empty(len(names), COUNT)
        found["name"], found["count"] = names, counts
        return _dealt(found, parts, pa.schema([("part", pa.int64()), ("counts", pa.binary())])).to_pandas()

    return count


def _sum_shared(received: pd.DataFrame) -> pd.DataFrame:
    rows = unpack(list(received["counts"]), COUNT)
    names, place = np.unique(rows["name"], return_inverse=True)
    return pd.DataFrame({"name": names.view(np.int64), "shared": np.bincount(place, rows["count"]).astype(np.int64)})


def _make_sets(words: int):
    """Tokens of each document, and the smallest ones in two orders, which similar sets often share."""
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch, words))
            low = [pa.array([int(tx.mix(s + np.uint64(k)).min().view(np.int64)) for s in sets], pa.int64()) for k in (1, 2)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([s.tobytes() for s in sets], pa.binary()), *low], ["doc_id", "tokens", "low1", "low2"])

    return make


def shared_counts(queries: list[np.ndarray], members: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of a query and a member that share tokens, and how many."""
    tokens = np.concatenate(members)
    owner = np.repeat(np.arange(len(members)), [len(m) for m in members])
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    step = max(1, PAIRS_AT_ONCE // max(1, len(members) * max(len(q) for q in queries)))
    for first in range(0, len(queries), step):
        some = queries[first:first + step]
        asked = np.concatenate(some)
        asker = np.repeat(np.arange(len(some)), [len(q) for q in some])
        low = np.searchsorted(tokens, asked)
        count = np.searchsorted(tokens, asked, side="right") - low
        hit = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        table = np.bincount(np.repeat(asker, count) * len(members) + owner[hit], minlength=1)
        pair = np.flatnonzero(table)
        yield pair // len(members) + first, pair % len(members), table[pair]


def _links(ids: np.ndarray, queries: list[int], members: list[int], sets: list[np.ndarray], percent: int) -> pd.DataFrame:
    """Compare queries with members; return a link from each document to the smallest in its component here."""
    sizes = np.array(list(map(len, sets)))
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for query, member, shared in shared_counts([sets[i] for i in queries], [sets[i] for i in members]):
        a, b = np.array(queries)[query], np.array(members)[member]
        linked = 100 * shared >= percent * (sizes[a] + sizes[b] - shared)
        left.append(a[linked])
        right.append(b[linked])
    order = np.argsort(ids, kind="stable")
    rank = np.argsort(order, kind="stable")
    label = local_labels(len(ids), rank[np.concatenate(left)], rank[np.concatenate(right)])
    linked = np.flatnonzero(label != np.arange(len(label)))
    return pd.DataFrame({"a": ids[order[linked]], "b": ids[order[label[linked]]]})


def _open_group(percent: int):
    """Compare a group's queries with its members. A group without queries is compared with itself."""
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(tokens, np.uint64) for tokens in group["tokens"]]
        members = np.flatnonzero(~group["query"].to_numpy()).tolist()
        queries = np.flatnonzero(group["query"].to_numpy()).tolist() or members
        if not members:
            return pd.DataFrame({"a": [], "b": []})
        return _links(group["doc_id"].to_numpy(), queries, members, sets, percent)

    return compare


def _group(low: str) -> Column:
    """Group of a document among ``size`` that share their smallest token."""
    return F.xxhash64(F.lit(low), low, F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("size") / GROUP_SIZE)))


def _grouped(sets: DataFrame, low: str) -> DataFrame:
    """Groups with more than one document, and the first document of all that share the smallest token."""
    sizes = sets.groupBy(low).agg(F.count("*").alias("size"), F.min("doc_id").alias("first")).where("size > 1")
    return sets.join(sizes, low).select("doc_id", "tokens", _group(low).alias("group"), "size", "first", low)


def _first_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links inside groups, and between the parts of a split group through its first document."""
    found = None
    for low in ("low1", "low2"):
        groups = _grouped(sets, low)
        firsts = groups.where((F.col("doc_id") == F.col("first")) & (F.col("size") > GROUP_SIZE))
        parts = F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("size") / GROUP_SIZE) - 1)).alias("part")
        firsts = firsts.select("doc_id", "tokens", low, parts).select("doc_id", "tokens", F.xxhash64(F.lit(low), low, "part").alias("group"))
        rows = groups.select("doc_id", "tokens", "group").unionByName(firsts).withColumn("query", F.lit(False))
        links = rows.groupBy("group").applyInPandas(_open_group(percent), "a long, b long")
        found = links if found is None else found.union(links)
    return found


def _send_cells(parts: int):
    """Send each set's tokens with its group to the owners of the matrix."""
    schema = pa.schema([("part", pa.int64()), ("cells", pa.binary())])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.frombuffer(tokens, np.uint64) for tokens in batch.column("tokens").to_pylist()]
            sizes = list(map(len, sets))
            if sizes:
                rows = np.empty(sum(sizes), CELL)
                rows["token"] = np.concatenate(sets)
                for name in ("doc", "group", "component"):
                    rows[name] = np.repeat(batch.column("doc_id" if name == "doc" else name).to_numpy(), sizes)
                yield _dealt(rows, parts, schema)

    return send


def _overlaps(parts: int, common: int | None):
    """Count the tokens here that a document shares with each group.

    Groups whose documents with the token all lie in the document's own
    component are left out. With ``common``, so is its own group, and tokens
    with more than ``common`` groups count for ``ANY_GROUP`` instead.
    """
    def overlaps(received: pd.DataFrame) -> pd.DataFrame:
        rows = unpack(list(received["cells"]), CELL)
        order = np.lexsort((rows["group"], rows["token"]))
        tokens, docs, groups, component = (rows[name][order] for name in CELL.names)
        del rows, order
        new = np.append(True, tokens[1:] != tokens[:-1])
        token = np.cumsum(new) - 1
        cells = np.flatnonzero(new | np.append(True, groups[1:] != groups[:-1]))
        lowest, highest = (f.reduceat(component, cells) for f in (np.minimum, np.maximum))
        edges = np.searchsorted(token[cells], np.arange(token[-1] + 2))
        width = np.diff(edges)
        many = width > (common or len(docs))
        often = docs[many[token]]
        found = np.empty(len(often), OVERLAP)
        found["doc"], found["group"], found["count"] = often, ANY_GROUP, 1
        found, waiting, begin = [_summed(found)], 0, 0
        asked = np.flatnonzero(~many[token])
        count = width[token[asked]]
        ends = np.cumsum(count)
        while begin < len(asked):
            done = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, done + PAIRS_AT_ONCE, side="right")))
            some, times = asked[begin:end], count[begin:end]
            cell = np.repeat(edges[token[some]] - np.cumsum(times) + times, times) + np.arange(times.sum())
            query = np.repeat(some, times)
            own = component[query]
            other = (lowest[cell] != own) | (highest[cell] != own)
            if common:
                other &= groups[query] != groups[cells[cell]]
            pairs = np.empty(int(other.sum()), OVERLAP)
            pairs["doc"], pairs["group"], pairs["count"] = docs[query[other]], groups[cells[cell[other]]], 1
            found.append(_summed(pairs))
            waiting += len(found[-1])
            if waiting > PAIRS_AT_ONCE:
                found, waiting = [_summed(np.concatenate(found))], 0
            begin = end
        schema = pa.schema([("part", pa.int64()), ("overlaps", pa.binary())])
        return _dealt(_summed(np.concatenate(found)), parts, schema).to_pandas()

    return overlaps


def _summed(rows: np.ndarray) -> np.ndarray:
    """Add up the counts of equal (document, group) pairs."""
    if not len(rows):
        return rows
    rows = rows[np.lexsort((rows["group"], rows["doc"]))]
    first = np.flatnonzero(np.append(True, (rows["doc"][1:] != rows["doc"][:-1]) | (rows["group"][1:] != rows["group"][:-1])))
    result = rows[first]
    result["count"] = np.add.reduceat(rows["count"], first)
    return result


def _sum_overlaps(received: pd.DataFrame) -> pd.DataFrame:
    """Most tokens that each document can share with a member of each group."""
    rows = _summed(unpack(list(received["overlaps"]), OVERLAP))
    everywhere = rows["group"] == ANY_GROUP
    docs, place = np.unique(rows["doc"], return_inverse=True)
    common = np.bincount(place[everywhere], rows["count"][everywhere], len(docs)).astype(np.int64)
    count = np.where(everywhere, 0, rows["count"]) + common[place]
    return pd.DataFrame({"doc_id": rows["doc"], "group": rows["group"], "count": count})


def _bounds(rows: DataFrame, percent: int, common: int | None) -> DataFrame:
    """Documents and groups that may hold a partner for them, by the token-group matrix of ``rows``."""
    tokens = rows.agg(F.sum(F.length("tokens") / 8)).first()[0] or 0
    parts = 1 + int(tokens) // OWNER_TOKENS
    cells = rows.mapInArrow(_send_cells(parts), "part long, cells binary")
    overlaps = cells.groupBy("part").applyInPandas(_overlaps(parts, common), "part long, overlaps binary")
    counted = overlaps.groupBy("part").applyInPandas(_sum_overlaps, "doc_id long, group long, count long")
    needed = F.ceil(F.length("tokens") / 8 * percent / 100)
    return counted.join(rows.select("doc_id", "tokens"), "doc_id").where(F.col("count") >= needed).select("doc_id", "tokens", "group")


def _remaining_links(sets: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """Links between groups, as far as the first links have not connected their documents."""
    sizes = sets.groupBy("low1").agg(F.count("*").alias("size"))
    rows = settle(
        sets.join(known, F.col("doc_id") == F.col("node"), "left").join(sizes, "low1")
        .select("doc_id", "tokens", F.coalesce("label", "doc_id").alias("component"), _group("low1").alias("group")),
        "matrix",
    )
    queries = settle(_bounds(rows, percent, COMMON_GROUPS), "queries")
    # A partner without any rarer token in common shares common tokens only. Then both consist
    # mostly of those. Such documents are counted among themselves, in larger groups.
    ordinary = queries.where(F.col("group") == ANY_GROUP).select("doc_id")
    groups = F.lit(1 + ordinary.count() // COMMON_GROUP_SIZE)
    merged = F.xxhash64(F.lit("common"), F.pmod(F.xxhash64("group"), groups))
    ordinary = settle(rows.join(ordinary, "doc_id", "left_semi").withColumn("group", merged), "common")
    queries = settle(queries.where(F.col("group") != ANY_GROUP).union(_bounds(ordinary, percent, None)), "queries")
    slices = queries.groupBy("group").agg(F.ceil(F.count("*") / QUERY_SLICE).alias("slices"))
    queries = queries.join(slices, "group").select("doc_id", "tokens", "group", F.pmod(F.xxhash64("doc_id"), "slices").alias("slice"), F.lit(True).alias("query"))
    members = rows.union(ordinary.select(rows.columns)).join(slices, "group").select(
        "doc_id", "tokens", "group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"), F.lit(False).alias("query")
    )
    return queries.unionByName(members).groupBy("group", "slice").applyInPandas(_open_group(percent), "a long, b long")


def similar_documents(documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY) -> DataFrame:
    """Connect documents whose sets of word n-grams have a Jaccard similarity of ``percent`` or more.

    Words are runs of characters other than space and the five ASCII control
    separators, with A-Z lower-cased. A text with fewer than ``words`` words is
    one n-gram. Returns per row: ``doc_id``, ``n_shingles`` (size of the set)
    and ``component_id``, the smallest ``doc_id`` that links lead to. A text
    without words, or null, is linked with nothing. Rows that share a
    ``doc_id`` must be copies; a row without one is in no component. Columns
    other than ``doc_id`` and ``text`` are not read.
    """
    parts = parallelism(documents.sparkSession)
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    described = settle(rows.mapInArrow(_describe(words), "doc_id long, size long, name long, name2 long"), "sets")
    classes = described.where("size > 0 and doc_id is not null").groupBy("size", "name", "name2").agg(F.min("doc_id").alias("first"))

    sent = rows.mapInArrow(_send_prefixes(words, percent, parts), "part long, tokens binary")
    shared = sent.groupBy("part").applyInPandas(_count_shared(parts), "part long, counts binary")
    shared = shared.groupBy("part").applyInPandas(_sum_shared, "name long, shared long")
    partner_size = F.ceil(F.col("size") * percent / 100)
    needed = F.greatest(F.lit(1), F.floor(partner_size / 12))
    hopeful = classes.join(shared, "name").where(F.col("shared") >= needed).select(F.col("first").alias("doc_id"))
    sets = settle(rows.join(hopeful, "doc_id").dropDuplicates(["doc_id"]).mapInArrow(_make_sets(words), "doc_id long, tokens binary, low1 long, low2 long"), "tokens")

    first = settle(_first_links(sets, percent), "links")
    known = components(first)
    everything = first.union(_remaining_links(sets, known, percent))
    labels = components(everything)

    found = described.join(classes, ["size", "name", "name2"], "left").join(labels, F.col("first") == F.col("node"), "left")
    return found.select("doc_id", F.col("size").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("label", "first", "doc_id")).alias("component_id"))


def similarity_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return similar_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
