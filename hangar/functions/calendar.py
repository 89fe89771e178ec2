"""Calendar keys of the warehouse: day, ``YYYY-MM`` month code and year."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: ColumnOrName) -> Column:
    """Day of a timestamp or date."""
    return F.to_date(_col(c))


def month_code(c: ColumnOrName) -> Column:
    """Zero-padded ``YYYY-MM`` month of a timestamp or date."""
    return F.date_format(_col(c), "yyyy-MM")


def year_of(c: ColumnOrName) -> Column:
    """Calendar year as an integer."""
    return F.year(_col(c))


def year_text(c: ColumnOrName) -> Column:
    """Calendar year as text, the way the KPI results label it."""
    return F.year(_col(c)).cast("string")


def month_start(code: ColumnOrName) -> Column:
    """First day of a ``YYYY-MM`` month code."""
    return F.to_date(F.concat(_col(code), F.lit("-01")))


def month_length(code: ColumnOrName) -> Column:
    """Number of days of a ``YYYY-MM`` month."""
    return F.dayofmonth(F.last_day(month_start(code)))
