"""Interval operators per key: merged periods, overlap clusters and overlapping pairs.

All three stay balanced when one key holds a large share of the rows: islands
use the day-bucketed scan of :mod:`hangar.operators.sequence`, and the
overlap join pairs rows only within (key, day) bins, never across a whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangar.functions.timespan import MICROS_PER_DAY, MICROS_PER_MINUTE, micros_between, per_unit
from hangar.operators.sequence import interval_islands


def merged_periods(
    df: DataFrame, key: str, start: str, end: str, order_extra: Sequence[str] = (), all_true: str | None = None
) -> DataFrame:
    """Merge each key's overlapping or touching intervals into maximal disjoint periods.

    Rows need non-NULL key and times with ``end >= start``. Returns key,
    period_start, period_end, rows (merged row count), days and, with
    ``all_true``, whether that boolean column is true for every merged row.
    """
    islands = interval_islands(df, key, start, end, [start, end, *order_extra], merge_touching=True, out="_island")
    aggregations = [
        F.min(start).alias("period_start"),
        F.max(end).alias("period_end"),
        F.count(F.lit(1)).alias("rows"),
    ]
    if all_true is not None:
        aggregations.append(F.bool_and(F.coalesce(F.col(all_true), F.lit(False))).alias("all_true"))
    merged = islands.groupBy(key, "_island").agg(*aggregations).drop("_island")
    return merged.withColumn("days", per_unit(micros_between("period_start", "period_end"), MICROS_PER_DAY))


def overlap_clusters(df: DataFrame, key: str, start: str, end: str, order_extra: Sequence[str] = ()) -> DataFrame:
    """Label rows with ``cluster``: connected groups of strictly overlapping intervals per key."""
    return interval_islands(df, key, start, end, [start, end, *order_extra], merge_touching=False, out="cluster")


def _binned(df: DataFrame, start: str, end: str, period: tuple[Column, Column] | None = None) -> DataFrame:
    first, last = F.to_date(F.col(start)), F.to_date(F.col(end))
    if period is not None:
        df = df.where((first <= period[1]) & (last >= period[0]))
        first, last = F.greatest(first, period[0]), F.least(last, period[1])
    days = F.when(first <= last, F.sequence(first, F.greatest(first, last)))
    return df.withColumn("_bin", F.explode(days))


def overlapping_pairs(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_times: tuple[str, str],
    right_times: tuple[str, str],
    period: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Pairs of rows with equal keys whose intervals overlap strictly (touching is no overlap).

    Both sides are binned by the days their interval covers and joined on
    (key, day); a pair is kept only in the bin of its overlap's start, so each
    pair appears once. Adds ``overlap_minutes``. Rows need ``end >= start``.
    ``period``, the first and last day of any left row, keeps right rows that
    reach far beyond it (a mistyped year) from being binned by days without partners.
    """
    (ls, le), (rs, re) = left_times, right_times
    left_binned = _binned(left, ls, le)
    right_binned = _binned(right, rs, re, period)
    joined = left_binned.join(
        right_binned,
        (left_binned[left_key] == right_binned[right_key])
        & (left_binned["_bin"] == right_binned["_bin"])
        & (F.col(ls) < F.col(re))
        & (F.col(rs) < F.col(le)),
    )
    overlap_start = F.greatest(F.col(ls), F.col(rs))
    overlap_end = F.least(F.col(le), F.col(re))
    return joined.where(left_binned["_bin"] == F.to_date(overlap_start)).withColumn(
        "overlap_minutes", per_unit(micros_between(overlap_start, overlap_end), MICROS_PER_MINUTE)
    ).drop("_bin")
