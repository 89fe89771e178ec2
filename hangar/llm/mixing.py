"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words. Whole copies of its documents fill
the target as far as they go. For what is left, documents are ranked by random
odds divided by the odds that they should be included, and taken in that order
until the target is reached. Everything runs as Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hangar.llm.storage import settle

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"

# A source's ranking is summed over so many equal ranges first, so that only
# the range in which its target is reached needs its documents in order.
RANGES = 1 << 16


def word_count(text: str) -> Column:
    """Number of words in a text; a null text has none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, most_copies: int) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per ``source`` with its ``source_size``. Sources in
    code point order, null last, weigh ``weights``, repeating. They share
    ``total_share`` times all words by weight. No target exceeds
    ``most_copies`` times its source's size; the excess is shared again among
    the others. The table of sources, not of documents, passes through one task.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), place % len(weights) + 1)
    all_sources = Window.partitionBy()
    rows = sizes.withColumns({"weight": weight, "limit": F.col("source_size") * most_copies})
    # Targets are weight times one common level, or the source's limit where that is lower. Sources reach
    # their limits in the order of limit / weight. Were exactly the first k at their limits, the others would
    # share the rest at a level that is highest for the right k.
    earlier = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    spent = F.coalesce(F.sum("limit").over(earlier), F.lit(0))
    weight_left = F.sum("weight").over(all_sources) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    rows = rows.withColumn("level", (F.sum("source_size").over(all_sources) * total_share - spent) / weight_left)
    target = F.least(F.col("limit").cast("double"), F.col("weight") * F.max("level").over(all_sources))
    return rows.select("source", "source_size", target.alias("target"))


def plan_mixture(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    total_share: float = 1.5,
    most_copies: int = 2,
    preference: str | None = None,
    seed: int = 42,
) -> DataFrame:
    """How many words to take of each document, so that every source reaches its target.

    Targets are those of :func:`source_targets`. Returns per row of
    ``documents``: ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` and ``taken``: the words to take, repeats counted. That is a
    whole number of copies, except for one document per source, which is cut
    where the target is reached. The column ``preference`` multiplies a
    document's odds of an extra copy; null counts as 1, and values must be
    positive.

    The same documents and seed give the same mixture. Null is a source of its
    own. A text without words takes part with size 0. Rows that share a
    ``doc_id`` share their random number; rows without one get a number by
    their place in the table.
    """
    liking = F.lit(1.0) if preference is None else F.coalesce(F.col(preference).cast("double"), F.lit(1.0))
    rows = settle(
        documents.select(
            F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
            word_count("text").alias("size"), liking.alias("liking"), F.monotonically_increasing_id().alias("row"),
        ),
        "sizes",
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    wanted = F.round("target").cast("long")
    shares = settle(
        source_targets(sizes, weights, total_share, most_copies).select(
            F.col("source").alias("of"), "source_size", "target",
            F.when(F.col("source_size") > 0, F.floor(wanted / F.col("source_size"))).otherwise(0).cast("long").alias("copies"),
            F.when(F.col("source_size") > 0, wanted % F.col("source_size")).otherwise(0).alias("rest"),
        ),
        "targets",
    )

    # The upper 53 bits of the hash, as a number between 0 and 1.
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.coalesce("doc_id", "row")), 11)
    chance = (draw.cast("double") + 0.5) / float(1 << 53)
    share = F.col("rest") / F.col("source_size")
    odds = chance / (1 - chance) / (share / (1 - share) * F.col("liking"))
    rank = F.when(F.col("rest") > 0, odds / (1 + odds))
    ranked = rows.join(shares, F.col("source").eqNullSafe(F.col("of"))).withColumn("rank", rank)
    ranked = ranked.withColumn("range", F.least(F.floor(F.col("rank") * RANGES), F.lit(RANGES - 1)))

    in_order = Window.partitionBy("of").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    filled = ranked.where("rest > 0").groupBy("of", "rest", "range").agg(F.sum("size").alias("words"))
    filled = filled.withColumn("before", F.coalesce(F.sum("words").over(in_order), F.lit(0)))
    last = filled.where("before < rest AND before + words >= rest").select(F.col("of").alias("ends"), F.col("range").alias("last"), "before")
    ranked = ranked.join(last, F.col("of").eqNullSafe(F.col("ends")), "left")

    at_end = F.coalesce(F.col("range") == F.col("last"), F.lit(False))
    one_by_one = Window.partitionBy("of").orderBy("rank", "doc_id", "row").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("rest") - F.col("before") - F.coalesce(F.sum("size").over(one_by_one), F.lit(0))
    closing = ranked.where(at_end).withColumn("extra", F.least("size", F.greatest(left, F.lit(0))))
    others = ranked.where(~at_end).withColumn("extra", F.when(F.col("range") < F.col("last"), F.col("size")).otherwise(0))
    return closing.unionByName(others).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size") + F.col("extra")).alias("taken")
    )


def mixed_texts(documents: DataFrame, mixture: DataFrame) -> DataFrame:
    """The texts of a planned mixture: ``doc_id``, ``copy`` (from 0) and ``text``.

    A copy that is cut keeps its first words with the space between them.
    ``doc_id`` must be unique. Documents without words are in no mixture.
    """
    chosen = mixture.where("taken > 0").select(F.col("doc_id").alias("chosen"), "size", "taken")
    rows = documents.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("chosen"))
    whole, part = F.floor(F.col("taken") / F.col("size")).cast("int"), (F.col("taken") % F.col("size")).cast("int")
    beginning = F.array_join(F.slice(F.split("text", _WORD_END), F.lit(1), part), "")
    copies = F.concat(F.array_repeat("text", whole), F.when(part > 0, F.array(beginning)).otherwise(F.array().cast("array<string>")))
    return rows.select("doc_id", F.posexplode(copies).alias("copy", "text"))


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mixture of all sources takes from each document."""
    return plan_mixture(spark.read.parquet(f"{source_dir}/documents.parquet"))
