"""Time spans as exact integer microseconds.

Durations are summed as whole microseconds and only turned into hours, days
or minutes at the end, so every sum is exact and independent of row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """``end - start`` in whole microseconds (negative when end precedes start)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def exact_sum(micros: ColumnOrName) -> Column:
    """Sum of microsecond counts over any number of rows; 64-bit sums end at 2.6 billion hours."""
    return F.sum(_col(micros).cast("decimal(38,0)"))


def per_unit(micros: ColumnOrName, unit_micros: int) -> Column:
    """A microsecond count as a fractional number of units (hours, days, minutes)."""
    return _col(micros).cast("double") / F.lit(float(unit_micros))


def ntz_literal(value) -> Column:
    """A timestamp without zone from a ``datetime`` or ISO text, with no time-zone arithmetic."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")
