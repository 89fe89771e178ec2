"""Column expressions shared by every job: time spans, exact rounding and calendar keys."""

from hangar.functions.calendar import date_key, month_code, month_length, year_of, year_text
from hangar.functions.rounding import (
    decimal_hundredths,
    floor_ratio,
    round_half_even_ratio,
    rounded_ratio,
    scaled,
)
from hangar.functions.timespan import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    micros_between,
    ntz_literal,
    per_unit,
)

__all__ = [
    "MICROS_PER_DAY",
    "MICROS_PER_HOUR",
    "MICROS_PER_MINUTE",
    "date_key",
    "decimal_hundredths",
    "floor_ratio",
    "micros_between",
    "month_code",
    "month_length",
    "ntz_literal",
    "per_unit",
    "round_half_even_ratio",
    "rounded_ratio",
    "scaled",
    "year_of",
    "year_text",
]
