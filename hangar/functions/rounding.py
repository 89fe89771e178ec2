"""Exact decimal rounding of ratios.

KPIs are ratios of sums, rounded to a few decimal places. Dividing decimals
with ``/`` keeps only six fractional digits and then rounds again, which can
move a value that lies just below a half up to the next step. These helpers
round the exact rational number instead: for integers ``a`` and ``b > 0``,
``round(a / b, k)`` with halves away from zero is
``(2 * a * 10^k + b) div (2 * b)``, computed with exact decimal remainders.
All inputs must be integral (long or ``decimal(p, 0)``); scale decimals to
whole hundredths or microseconds first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

ColumnOrName = Column | str

_WIDE = "decimal(38,0)"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _integral(c: ColumnOrName) -> Column:
    return _col(c).cast(_WIDE)


def _quotient(a: Column, b: Column) -> Column:
    """Exact ``a div b`` for non-negative integral decimals, ``b > 0``."""
    return ((a - a % b) / b).cast(_WIDE)


def rounded_ratio(num: ColumnOrName, den: ColumnOrName, scale: int, precision: int = 10) -> Column:
    """``num / den`` rounded to ``scale`` places, halves away from zero.

    Returns ``decimal(precision, scale)``; NULL when ``den`` is 0 or either side is NULL.
    """
    a, b = _integral(num), _integral(den)
    factor = 10**scale
    magnitude = _quotient(F.abs(a) * F.lit(2 * factor) + F.abs(b), F.abs(b) * F.lit(2))
    signed = F.when((a < 0) != (b < 0), -magnitude).otherwise(magnitude)
    return F.when(b != 0, (signed / F.lit(factor)).cast(DecimalType(precision, scale)))


def round_half_even_ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den`` rounded to a whole number, halves to even, as a long."""
    a, b = _integral(num), _integral(den)
    abs_a, abs_b = F.abs(a), F.abs(b)
    q = _quotient(abs_a, abs_b)
    twice_rest = (abs_a - q * abs_b) * F.lit(2)
    up = (twice_rest > abs_b) | ((twice_rest == abs_b) & (q % F.lit(2) == F.lit(1)))
    magnitude = F.when(up, q + F.lit(1)).otherwise(q)
    signed = F.when((a < 0) != (b < 0), -magnitude).otherwise(magnitude)
    return F.when(b != 0, signed.cast("long"))


def decimal_hundredths(c: ColumnOrName) -> Column:
    """A two-place decimal as an integral count of hundredths."""
    return (_col(c) * F.lit(100)).cast(_WIDE)


def scaled(value: Column, factor: int, precision: int, scale: int) -> Column:
    """``factor * value`` as ``decimal(precision, scale)`` (exact for decimals); NULL when it has too many digits for that type."""
    return (F.lit(factor) * value).try_cast(DecimalType(precision, scale))


def sql_rounded_ratio(num: str, den: str, scale: int, precision: int = 10) -> str:
    """SQL text (DuckDB dialect) of :func:`rounded_ratio` over integral expressions."""
    a, b = f"CAST(({num}) AS HUGEINT)", f"CAST(({den}) AS HUGEINT)"
    factor = 10**scale
    magnitude = f"((2 * abs({a}) * {factor} + abs({b})) // (2 * abs({b})))"
    signed = f"(CASE WHEN ({a} < 0) <> ({b} < 0) THEN -1 ELSE 1 END) * {magnitude}"
    unit = f"CAST('{1 / factor:.{scale}f}' AS DECIMAL(18,{scale}))" if scale else "1"
    return (
        f"(CASE WHEN {b} = 0 THEN NULL ELSE "
        f"CAST(CAST({signed} AS DECIMAL(18,0)) * {unit} AS DECIMAL({precision},{scale})) END)"
    )


def sql_round_half_even_ratio(num: str, den: str) -> str:
    """SQL text (DuckDB dialect) of :func:`round_half_even_ratio` for ``num >= 0``, ``den > 0``."""
    a, b = f"CAST(({num}) AS HUGEINT)", f"CAST(({den}) AS HUGEINT)"
    q = f"({a} // {b})"
    twice_rest = f"(2 * ({a} - {q} * {b}))"
    return (
        f"(CASE WHEN {twice_rest} > {b} OR ({twice_rest} = {b} AND {q} % 2 = 1) "
        f"THEN {q} + 1 ELSE {q} END)"
    )


def floor_ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """Truncating integer division ``num div den`` of non-negative integers, exact; NULL for ``den = 0``."""
    a, b = _integral(num), _integral(den)
    return F.when(b != 0, _quotient(a, b).cast("long"))
