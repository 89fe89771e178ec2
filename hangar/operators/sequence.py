"""Ordered scans per key that stay balanced when one key holds a large share of rows.

A window partitioned by the key alone sends every row of a key to one task;
one aircraft may fly a third of all flights. These operators instead
partition by (key, day of the interval start). Within a day an ordinary window
does the work; what crosses a day boundary is carried through a small table
with one row per (key, day), whose size is bounded by the number of days a key
is active, not by its row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_day_bucket"


def _bucket(start: str, unit: str) -> Column:
    return F.to_date(F.col(start)) if unit == "day" else F.date_trunc(unit, F.col(start))


def _with_bucket(df: DataFrame, start: str, unit: str = "day") -> DataFrame:
    """Bucket rows by the day (or, for extreme skew, the hour) of their start."""
    return df.withColumn(_BUCKET, _bucket(start, unit))


def next_start(
    df: DataFrame,
    key: str,
    start: str,
    order: Sequence[str | Column],
    out: str = "next_start",
    all_rows: DataFrame | None = None,
    unit: str = "day",
    spread_by: str | None = None,
) -> DataFrame:
    """Add ``out``: the ``start`` of the following row of the same key.

    Rows are ordered by ``order``, whose first column must be ``start``. The
    last row of a key gets NULL. Rows without a ``start`` take no part and get
    NULL; they travel with the others, spread over tasks by the day of
    ``spread_by``. ``key`` must not be NULL.

    ``df`` may hold only some whole days of each key when ``all_rows`` holds
    every row: the rows of those days are then ordered among themselves and
    the day boundaries come from ``all_rows`` (only its key and start are read).
    ``unit`` ('day' or 'hour') sets the bucket width; hours split a key that
    flies very many flights a day into more tasks.
    """
    bucketed = _with_bucket(df, start, unit)
    if spread_by is not None:
        bucketed = bucketed.withColumn(_BUCKET, F.coalesce(_BUCKET, _bucket(spread_by, unit)))
    in_day = Window.partitionBy(key, _BUCKET).orderBy(F.col(start).asc_nulls_last(), *order[1:])
    with_next = bucketed.withColumn(out, F.lead(F.col(start)).over(in_day))

    source = _with_bucket((df if all_rows is None else all_rows).select(key, start), start, unit)
    day_firsts = source.where(F.col(start).isNotNull()).groupBy(key, _BUCKET).agg(F.min(start).alias("_first_start"))
    by_day = Window.partitionBy(key).orderBy(_BUCKET)
    carried = day_firsts.select(
        key, _BUCKET, F.lead("_first_start").over(by_day).alias("_following_day_start")
    )
    return (
        with_next.join(carried, [key, _BUCKET], "left")
        .withColumn(out, F.when(F.col(start).isNotNull(), F.coalesce(F.col(out), F.col("_following_day_start"))))
        .drop(_BUCKET, "_following_day_start")
    )


def interval_islands(
    df: DataFrame,
    key: str,
    start: str,
    end: str,
    order: Sequence[str | Column],
    merge_touching: bool,
    out: str = "island",
    unit: str = "day",
) -> DataFrame:
    """Add ``out``: an identifier of the island each interval belongs to.

    Islands are the connected groups of a key's intervals, linked when they
    overlap (or, with ``merge_touching``, also when one ends exactly where the
    next begins). In ``order`` (which must start with ``start, end``) a row
    opens a new island when it starts after (or, for strict overlap, at or
    after) the latest end of every earlier row of its key. The identifier is
    the (day, position within the day) of the island's opening row, so it is
    unique per key even when two islands open at the same instant. ``unit``
    sets the bucket width as in :func:`next_start`.
    """
    bucketed = _with_bucket(df, start, unit)
    in_day = Window.partitionBy(key, _BUCKET).orderBy(*order)
    before_in_day = in_day.rowsBetween(Window.unboundedPreceding, -1)
    earlier_days = Window.partitionBy(key).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    bucketed = bucketed.withColumn("_position", F.row_number().over(in_day))

    day_ends = bucketed.groupBy(key, _BUCKET).agg(F.max(end).alias("_day_end"))
    carried_end = day_ends.select(key, _BUCKET, F.max("_day_end").over(earlier_days).alias("_carried_end"))

    reach = F.greatest(F.max(F.col(end)).over(before_in_day), F.col("_carried_end"))
    opens = F.col(start) > reach if merge_touching else F.col(start) >= reach
    flagged = (
        bucketed.join(carried_end, [key, _BUCKET], "left")
        .withColumn("_opens", F.coalesce(opens, F.lit(True)))
        .drop("_carried_end")
    )

    # Openings are numbered in order, so an island's identifier is the
    # greatest opening identifier at or before the row.
    opening = F.when(F.col("_opens"), F.struct(F.col(_BUCKET).alias("day"), F.col("_position").alias("position")))
    up_to_row = in_day.rowsBetween(Window.unboundedPreceding, 0)
    day_openings = flagged.groupBy(key, _BUCKET).agg(F.max(opening).alias("_day_opening"))
    carried_opening = day_openings.select(
        key, _BUCKET, F.max("_day_opening").over(earlier_days).alias("_carried_opening")
    )
    return (
        flagged.join(carried_opening, [key, _BUCKET], "left")
        .withColumn(out, F.greatest(F.max(opening).over(up_to_row), F.col("_carried_opening")))
        .drop(_BUCKET, "_opens", "_carried_opening", "_position")
    )


def next_row(
    df: DataFrame,
    key: str,
    start: str,
    order: Sequence[str],
    columns: Sequence[str],
    prefix: str = "next_",
    unit: str = "day",
) -> DataFrame:
    """Add ``columns`` of the following row of the same key, each prefixed with ``prefix``.

    Rows are ordered by the column names ``order`` (first ``start``), bucketed
    as in :func:`next_start`: within a bucket a window supplies the next row;
    the last row of a bucket takes the first row of the key's next non-empty
    bucket from a per-(key, bucket) table. The last row of a key gets NULLs.
    """
    payload = F.struct(*[F.col(c).alias(c) for c in columns])
    bucketed = _with_bucket(df, start, unit).withColumn("_payload", payload)
    in_day = Window.partitionBy(key, _BUCKET).orderBy(*order)
    with_next = bucketed.withColumn("_next", F.lead("_payload").over(in_day))
    rank = F.struct(*[F.col(c) for c in order])
    firsts = bucketed.groupBy(key, _BUCKET).agg(F.min_by("_payload", rank).alias("_first"))
    by_day = Window.partitionBy(key).orderBy(_BUCKET)
    carried = firsts.select(key, _BUCKET, F.lead("_first").over(by_day).alias("_following"))
    joined = with_next.join(carried, [key, _BUCKET], "left").withColumn(
        "_next", F.coalesce(F.col("_next"), F.col("_following"))
    )
    return joined.select(*df.columns, *[F.col("_next").getField(c).alias(prefix + c) for c in columns])


def latest_value(
    df: DataFrame, key: str, start: str, order: Sequence[str], value: Column, out: str, inclusive: bool = True, unit: str = "day"
) -> DataFrame:
    """Add ``out``: the latest non-NULL ``value`` among the rows of the same key up to this one.

    Without ``inclusive`` only earlier rows count. Rows are ordered by the
    column names ``order`` (first ``start``) and bucketed as in
    :func:`next_start`; what a bucket lacks comes from the key's latest earlier
    bucket with a value. Stack two tables first to look up, for each row of one,
    the latest row of the other.
    """
    bucketed = _with_bucket(df, start, unit).withColumn("_value", value)
    up_to_row = Window.partitionBy(key, _BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    rank = F.when(F.col("_value").isNotNull(), F.struct(*order))
    day_values = bucketed.groupBy(key, _BUCKET).agg(F.max_by("_value", rank).alias("_day_value"))
    earlier_days = Window.partitionBy(key).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = day_values.select(key, _BUCKET, F.last("_day_value", ignorenulls=True).over(earlier_days).alias("_carried_value"))
    found = bucketed.withColumn(out, F.last("_value", ignorenulls=True).over(up_to_row))
    return (
        found.join(carried, [key, _BUCKET])
        .withColumn(out, F.coalesce(F.col(out), F.col("_carried_value")))
        .drop(_BUCKET, "_value", "_carried_value")
    )
