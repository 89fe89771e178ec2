"""Source divergence audit: how differently the sources of a language use its terms.

Comparing all pairs of sources over all terms is a cube of source, source and
term. Each task owns one cell of it: two blocks of sources and one block of
terms. It gets only the shares that belong there, computes the divergences over
its terms, and these partial sums are added up along the terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hangar.llm import text as tx
from hangar.llm.storage import settle

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
# Shares are whole billionths.
UNIT = 1_000_000_000
SOURCES_PER_BLOCK = 32
TERMS_PER_BLOCK = 4096

_IN_TERM = np.zeros(256, bool)
_IN_TERM[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True
_LOWERED = np.arange(256, dtype=np.uint8)
_LOWERED[ord("A"):ord("Z") + 1] += 32


def _terms(block: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct terms of a block's texts, and for each occurrence the term's place among them and its text."""
    data, bounds = tx.column_bytes(block.column("text"))
    inside = _IN_TERM[data]
    starts, ends, owner = tx.spans(inside, bounds)
    offsets = np.append(0, np.cumsum(ends - starts))
    values = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(_LOWERED[data[inside]])]
    )
    coded = values.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy().astype(np.int64), owner


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term, and documents with it, by language and source within a block."""
    for block in tx.blocks(batches):
        terms, number, owner = _terms(block)
        if not len(number):
            continue
        numbers: dict[tuple[str, str], int] = {}
        places = zip(block.column("lang").to_pylist(), block.column("source").to_pylist(), strict=True)
        group = np.array([numbers.setdefault(place, len(numbers)) for place in places])
        in_texts, repeats = np.unique(owner * len(terms) + number, return_counts=True)
        keys, place = np.unique(group[in_texts // len(terms)] * len(terms) + in_texts % len(terms), return_inverse=True)
        names = list(numbers)
        owners = (keys // len(terms)).tolist()
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([names[i][0] for i in owners]), pa.array([names[i][1] for i in owners]),
                terms.take(pa.array(keys % len(terms))).cast(pa.large_string()).cast(pa.string()),
                pa.array(np.bincount(place, repeats).astype(np.int64)), pa.array(np.bincount(place).astype(np.int64)),
            ],
            ["lang", "source", "term", "n", "documents"],
        )


def _share(count: Column, total: str, terms: str) -> Column:
    """Smoothed share of a term in billionths, from exact whole numbers; above 0 even without any terms."""
    whole = "decimal(38,0)"
    amount = F.lit(UNIT).cast("decimal(10,0)") * (count + 2).cast("decimal(20,0)")
    size = F.greatest(F.col(total) + 2 * F.col(terms), F.lit(1)).cast("decimal(20,0)")
    return 1 + F.call_function("div", amount.cast(whole), size)


def _divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _compare(cell: pd.DataFrame) -> pd.DataFrame:
    """Divergences between the sources of two blocks over the terms of one block."""
    is_source = cell["term"].isna().to_numpy()
    sources, rows = cell[is_source].reset_index(drop=True), cell[~is_source]
    column, seen = pd.factorize(rows["term"])
    # One column per term that some source here has, and one for all terms that none has.
    shares = np.repeat(sources["share"].to_numpy(np.int64)[:, None], len(seen) + 1, axis=1)
    shares[pd.Index(sources["source"]).get_indexer(rows["source"]), column] = rows["share"]
    times = np.ones(len(seen) + 1, np.int64)
    times[-1] = (sources["block_terms"].iloc[0] if len(sources) else 0) - len(seen)
    low, high = cell["low"].iloc[0], cell["high"].iloc[0]
    right = np.flatnonzero(sources["block"] == high)
    names, found = sources["source"].to_numpy(), []
    for left in np.flatnonzero(sources["block"] == low):
        others = right[right > left] if low == high else right
        gap = shares[others] - shares[left]
        values = gap * gap // (shares[others] + shares[left]) @ times
        found.append(pd.DataFrame({"source": names[left], "item": names[others], "value": values}))
        found.append(pd.DataFrame({"source": names[others], "item": names[left], "value": values}))
    result = pd.concat(found) if found else pd.DataFrame({"source": [], "item": [], "value": []})
    return result.assign(lang=cell["lang"].iloc[0])[["lang", "source", "item", "value"]]


def _pairs(counts: DataFrame, sources: DataFrame) -> DataFrame:
    """Divergence of every source from every other one of its language."""
    blocks = sources.groupBy("lang").agg(
        F.ceil(F.count("*") / SOURCES_PER_BLOCK).alias("source_blocks"),
        F.greatest(F.ceil(F.max("terms") / TERMS_PER_BLOCK), F.lit(1)).alias("term_blocks"),
    )
    block = F.pmod(F.xxhash64("source"), "source_blocks")
    term_block = F.pmod(F.xxhash64("term"), "term_blocks")

    shares = counts.join(sources, ["lang", "source"]).join(blocks, "lang").select(
        "lang", "source", block.alias("block"), "source_blocks", "term", term_block.alias("term_block"),
        _share(F.col("n"), "total", "terms").alias("share"), F.lit(0).cast("long").alias("block_terms"),
    )
    sizes = counts.select("lang", "term").distinct().join(blocks, "lang").groupBy("lang", term_block.alias("term_block"))
    sizes = sizes.agg(F.count("*").alias("block_terms"))
    # What each cell must know of its sources: their share of a term that they don't have.
    without = sources.join(blocks, "lang").withColumn("term_block", F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1)))
    without = without.join(sizes, ["lang", "term_block"], "left").select(
        "lang", "source", block.alias("block"), "source_blocks", F.lit(None).cast("string").alias("term"), "term_block",
        _share(F.lit(0), "total", "terms").alias("share"), F.coalesce("block_terms", F.lit(0)).alias("block_terms"),
    )
    slices = shares.unionByName(without).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("source_blocks") - 1)))
    slices = slices.select(
        "lang", "source", "block", "term", "share", "block_terms", "term_block",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
    )
    cells = slices.groupBy("lang", "low", "high", "term_block")
    partial = cells.applyInPandas(_compare, "lang string, source string, item string, value long")
    return partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def source_divergences(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the term shares of each language's sources with each other and with the whole language.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z
    lower-cased; those in fewer than ``least_documents`` documents of the
    language are left out. Returns ``lang``, ``source``, ``part``, ``item``,
    ``value`` and ``rank``. In part ``pair`` the item is another source of the
    language, and the value their divergence. In part ``term`` it is a term
    that the source uses more than the language does, and how much that adds to
    their divergence; ``top_terms`` of them are given.

    Null text, language and source count as empty. Each row counts as a
    document, repeated or not. A source without terms is compared like any
    other. Other columns are not read.
    """
    rows = documents.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    counted = rows.mapInArrow(_count_terms, "lang string, source string, term string, n long, documents long")
    counted = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    in_lang = Window.partitionBy("lang", "term")
    counted = counted.withColumns({"lang_n": F.sum("n").over(in_lang), "lang_documents": F.sum("documents").over(in_lang)})
    counts = settle(counted.where(F.col("lang_documents") >= least_documents).select("lang", "source", "term", "n", "lang_n"), "terms")

    languages = counts.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_distinct("term").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
    sources = settle(sources.fillna(0, ["total", "lang_total", "terms"]), "sources")

    own, whole = _share(F.col("n"), "total", "terms"), _share(F.col("lang_n"), "lang_total", "terms")
    terms = counts.join(sources, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), own.alias("p"), whole.alias("q"))
    terms = terms.where("p > q").select("lang", "source", "item", _divergence(F.col("p"), F.col("q")).alias("value"))
    return _ranked(_pairs(counts, sources), "pair").unionByName(_ranked(terms, "term").where(F.col("rank") <= top_terms))


def source_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Divergence of every document source from the others of its language, and the terms that set it apart."""
    return source_divergences(spark.read.parquet(f"{source_dir}/documents.parquet"))
