"""Flight cleaning: reversed-time repair, loadability checks, measures and the overlap rule.

Rules applied to flights, in order:

1. Reversed times: a flown flight whose actual departure is later than its
   actual arrival gets the two values exchanged.
2. Overlaps: per aircraft, flown flights are ordered by actual departure,
   actual arrival, scheduled departure and scheduled arrival; a flight is
   rejected when the next one departs strictly before it arrives. Touching
   flights stay, and cancelled flights are never rejected.

A flight belongs wholly to the day and month of its scheduled departure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangar.functions.calendar import month_code
from hangar.functions.timespan import MICROS_PER_HOUR, MICROS_PER_MINUTE, micros_between, per_unit
from hangar.operators.sequence import next_start

# Warehouse delay rule: a flown flight is delayed when its arrival delay lies
# strictly between these bounds, in minutes.
DELAY_FLOOR_MINUTES = 15
DELAY_CEILING_MINUTES = 360


def flown() -> Column:
    """True for a flight that was not cancelled (NULL when the flag is NULL)."""
    return F.col("cancelled") == F.lit(False)


# Columns that break ties among flights equal in all four times, when present.
_TIE_BREAKERS = ("flight_id", "recorded_at")


def swap_reversed_times(flights: DataFrame) -> DataFrame:
    """Exchange actual departure and arrival of flown flights that depart after they arrive.

    Adds ``swapped``. Equal times, cancelled flights and NULL times are left alone,
    so a second application exchanges nothing.
    """
    swapped = F.coalesce(flown() & (F.col("actualdeparture") > F.col("actualarrival")), F.lit(False))
    return flights.withColumns(
        {
            "actualdeparture": F.when(swapped, F.col("actualarrival")).otherwise(F.col("actualdeparture")),
            "actualarrival": F.when(swapped, F.col("actualdeparture")).otherwise(F.col("actualarrival")),
            "swapped": swapped,
        }
    )


def flight_problems(flights: DataFrame) -> DataFrame:
    """Flight rows the warehouse cannot take, one row per offending source row.

    ``problem`` is ``null_cancelled`` or ``missing_actual_time`` (a flown flight
    without an actual departure or arrival). Rows without registration are ignored.
    """
    flight_id = F.col("flight_id") if "flight_id" in flights.columns else F.lit(None).cast("string")
    problem = (
        F.when(F.col("cancelled").isNull(), F.lit("null_cancelled"))
        .when(flown() & (F.col("actualdeparture").isNull() | F.col("actualarrival").isNull()), F.lit("missing_actual_time"))
    )
    return (
        flights.where(F.col("aircraftregistration").isNotNull())
        .select(problem.alias("problem"), flight_id.alias("flight_id"), "aircraftregistration", "scheduleddeparture")
        .where(F.col("problem").isNotNull())
    )


def without_problems(flights: DataFrame) -> DataFrame:
    """Flights with a registration that the warehouse can take; the others are those of :func:`flight_problems`."""
    complete = F.col("actualdeparture").isNotNull() & F.col("actualarrival").isNotNull()
    return flights.where(F.col("aircraftregistration").isNotNull() & (F.col("cancelled") | (flown() & complete)))


def kept_flown_flights(flights: DataFrame) -> DataFrame:
    """Repaired flown flights that the overlap rule keeps, after leaving out rows the warehouse can't take."""
    return mark_overlaps(swap_reversed_times(without_problems(flights))).where(F.col("kept") & flown())


def _row_label(flights: DataFrame) -> Column:
    label = F.coalesce(F.col("aircraftregistration"), F.lit("NULL"))
    if "flight_id" in flights.columns:
        label = F.concat_ws(" ", F.col("flight_id"), label)
    return F.concat_ws(" at ", label, F.col("scheduleddeparture").cast("string"))


def require_loadable(flights: DataFrame) -> DataFrame:
    """Fail the job on the first flight row that :func:`flight_problems` would report.

    The check is part of the plan, so it costs no extra pass over the data.
    """
    label = _row_label(flights)
    missing = flown() & (F.col("actualdeparture").isNull() | F.col("actualarrival").isNull())
    return flights.withColumns(
        {
            "cancelled": F.when(
                F.col("cancelled").isNull(),
                F.raise_error(F.concat(F.lit("flight with NULL cancelled flag: "), label)),
            ).otherwise(F.col("cancelled")),
            "actualdeparture": F.when(
                missing, F.raise_error(F.concat(F.lit("flown flight without actual time: "), label))
            ).otherwise(F.col("actualdeparture")),
        }
    )


def delay_micros() -> Column:
    """Arrival delay of a flight: actual minus scheduled arrival, in microseconds."""
    return micros_between("scheduledarrival", "actualarrival")


def is_warehouse_delay(delay_us: Column) -> Column:
    """The warehouse delay rule: strictly between 15 and 360 minutes late."""
    return (delay_us > F.lit(DELAY_FLOOR_MINUTES * MICROS_PER_MINUTE)) & (
        delay_us < F.lit(DELAY_CEILING_MINUTES * MICROS_PER_MINUTE)
    )


def with_measures(flights: DataFrame) -> DataFrame:
    """Add exact per-flight measures in whole microseconds and 0/1 counters.

    ``hours_us`` (0 when cancelled), ``take_off``, ``cancellation``,
    ``arrival_delay_us`` (NULL when cancelled), ``delayed`` by the warehouse rule
    and ``delay_us`` (the delay when delayed, else 0), plus ``aircraft_id``,
    ``flight_date`` and ``month_code`` of the scheduled departure.
    """
    cancelled = F.col("cancelled")
    arrival_delay = F.when(~cancelled, delay_micros())
    delayed = F.coalesce(~cancelled & is_warehouse_delay(arrival_delay), F.lit(False))
    return flights.withColumns(
        {
            "aircraft_id": F.col("aircraftregistration"),
            "flight_date": F.to_date("scheduleddeparture"),
            "month_code": month_code("scheduleddeparture"),
            "hours_us": F.when(cancelled, F.lit(0)).otherwise(micros_between("actualdeparture", "actualarrival")),
            "take_off": (~cancelled).cast("int"),
            "cancellation": cancelled.cast("int"),
            "arrival_delay_us": arrival_delay,
            "delayed": delayed.cast("int"),
            "delay_us": F.when(delayed, arrival_delay).otherwise(F.lit(0)),
        }
    )


def stage_flights(flights: DataFrame) -> DataFrame:
    """Every flight with a registration, repaired and measured; overlaps are not removed.

    Fails on a NULL cancelled flag or a flown flight missing an actual time.
    """
    staged = with_measures(require_loadable(swap_reversed_times(flights.where(F.col("aircraftregistration").isNotNull()))))
    return staged.select(
        "aircraft_id",
        "flight_date",
        "month_code",
        per_unit("hours_us", MICROS_PER_HOUR).alias("flight_hours"),
        "take_off",
        "cancellation",
        per_unit("arrival_delay_us", MICROS_PER_MINUTE).alias("arrival_delay_minutes"),
        "delayed",
        per_unit("delay_us", MICROS_PER_MINUTE).alias("delay_minutes"),
    )


def sequenced() -> Column:
    """Rows that take part in the overlap rule: flown, with both actual times."""
    return flown() & F.col("actualdeparture").isNotNull() & F.col("actualarrival").isNotNull()


def mark_overlaps(flights: DataFrame, all_flights: DataFrame | None = None, bucket: str = "day") -> DataFrame:
    """Apply the overlap rule to repaired flights with a registration.

    Adds ``next_departure`` (actual departure of the following flown flight of
    the same aircraft) and ``kept``. Only flown flights with both actual times
    take part; all other rows are kept. Among rows equal in the four ordering
    times and lasting longer than zero, all but one are rejected.

    ``flights`` may hold only whole departure days of each aircraft when
    ``all_flights`` holds every repaired flight; see :func:`next_start`, which
    also explains ``bucket``.
    """
    order = ["_start", "actualarrival", "scheduleddeparture", "scheduledarrival"]
    order += [c for c in _TIE_BREAKERS if c in flights.columns]
    start = F.when(sequenced(), F.col("actualdeparture"))
    every = None if all_flights is None else all_flights.withColumn("_start", start)
    marked = next_start(
        flights.withColumn("_start", start),
        "aircraftregistration",
        "_start",
        order,
        out="next_departure",
        all_rows=every,
        unit=bucket,
        spread_by="scheduleddeparture",
    )
    return marked.drop("_start").withColumn(
        "kept", F.coalesce(F.col("next_departure") >= F.col("actualarrival"), F.lit(True))
    )


def annotate_flights(flights: DataFrame, strict: bool = True, bucket: str = "day") -> DataFrame:
    """Repair, check and mark every flight with a registration (``kept``, ``next_departure``, ``swapped``).

    With ``strict`` the job fails on rows the warehouse cannot take.
    """
    with_registration = flights.where(F.col("aircraftregistration").isNotNull())
    repaired = swap_reversed_times(with_registration)
    if strict:
        repaired = require_loadable(repaired)
    return mark_overlaps(repaired, bucket=bucket)


def drop_overlapping_flights(repaired: DataFrame) -> DataFrame:
    """Split repaired flights into kept flights and overlap rejects, one row per input row."""
    marked = mark_overlaps(repaired.where(F.col("aircraftregistration").isNotNull()))
    return marked.select(
        "flight_id",
        F.col("aircraftregistration").alias("aircraft_id"),
        F.col("actualdeparture").alias("actual_departure"),
        F.col("actualarrival").alias("actual_arrival"),
        "cancelled",
        "kept",
    )


def clean_flights(annotated: DataFrame) -> DataFrame:
    """The kept flights in the warehouse's cleaned-flight layout."""
    return annotated.where(F.col("kept")).select(
        F.col("aircraftregistration").alias("aircraft_id"),
        F.to_date("scheduleddeparture").alias("flight_date"),
        F.col("scheduleddeparture").alias("scheduled_departure"),
        F.col("scheduledarrival").alias("scheduled_arrival"),
        F.col("actualdeparture").alias("actual_departure"),
        F.col("actualarrival").alias("actual_arrival"),
        "cancelled",
    )


def overlap_rejects(annotated: DataFrame) -> DataFrame:
    """Reject-log rows of the overlap rule."""
    return annotated.where(~F.col("kept")).select(
        F.lit("overlap").alias("rule"),
        F.col("aircraftregistration").alias("aircraft_id"),
        F.col("actualdeparture").alias("departure"),
        F.col("next_departure"),
        F.lit(None).cast("long").alias("reporteur_id"),
    )


def daily_totals(annotated: DataFrame) -> DataFrame:
    """Exact per aircraft-day sums over kept flights, in microseconds and counts.

    Columns: aircraft_id, flight_date, hours_us, take_offs, cancellations,
    delays, delay_us. Monthly and yearly sums add these up exactly.
    """
    measured = with_measures(annotated.where(F.col("kept")))
    return measured.groupBy("aircraft_id", "flight_date").agg(
        F.sum("hours_us").alias("hours_us"),
        F.sum("take_off").cast("long").alias("take_offs"),
        F.sum("cancellation").cast("long").alias("cancellations"),
        F.sum("delayed").cast("long").alias("delays"),
        F.sum("delay_us").alias("delay_us"),
    )


def monthly_totals(daily: DataFrame) -> DataFrame:
    """Exact per aircraft-month sums, added up from :func:`daily_totals`."""
    return daily.groupBy("aircraft_id", month_code("flight_date").alias("month_code")).agg(
        F.sum("hours_us").alias("hours_us"),
        F.sum("take_offs").alias("take_offs"),
        F.sum("cancellations").alias("cancellations"),
        F.sum("delays").alias("delays"),
        F.sum("delay_us").alias("delay_us"),
    )


def as_flight_sums(totals: DataFrame, period: str) -> DataFrame:
    """Unrounded sums in hours and fractional minutes, for reporting."""
    return totals.select(
        "aircraft_id",
        period,
        per_unit("hours_us", MICROS_PER_HOUR).alias("flight_hours"),
        "take_offs",
        "cancellations",
        "delays",
        per_unit("delay_us", MICROS_PER_MINUTE).alias("delay_minutes"),
    )


# Reference SQL (DuckDB dialect) over the flight_legs table.

VALIDATE_FLIGHT_SOURCES_SQL = """
SELECT problem, flight_id, aircraftregistration, scheduleddeparture FROM (
  SELECT CASE WHEN cancelled IS NULL THEN 'null_cancelled'
      WHEN cancelled = false AND (actualdeparture IS NULL OR actualarrival IS NULL) THEN 'missing_actual_time' END AS problem,
    flight_id, aircraftregistration, scheduleddeparture
  FROM flight_legs WHERE aircraftregistration IS NOT NULL)
WHERE problem IS NOT NULL"""

STAGE_FLIGHTS_SQL = """
WITH repaired AS (
  SELECT * REPLACE (
      CASE WHEN cancelled = false AND actualdeparture > actualarrival THEN actualarrival ELSE actualdeparture END AS actualdeparture,
      CASE WHEN cancelled = false AND actualdeparture > actualarrival THEN actualdeparture ELSE actualarrival END AS actualarrival)
  FROM flight_legs WHERE aircraftregistration IS NOT NULL
),
measured AS (
  SELECT *, CASE WHEN cancelled THEN NULL ELSE epoch_us(actualarrival) - epoch_us(scheduledarrival) END AS d FROM repaired
)
SELECT aircraftregistration AS aircraft_id, CAST(scheduleddeparture AS DATE) AS flight_date,
  strftime(scheduleddeparture, '%Y-%m') AS month_code,
  CASE WHEN cancelled THEN 0.0 ELSE CAST(epoch_us(actualarrival) - epoch_us(actualdeparture) AS DOUBLE) / 3600000000 END AS flight_hours,
  CASE WHEN cancelled THEN 0 ELSE 1 END AS take_off,
  CASE WHEN cancelled THEN 1 ELSE 0 END AS cancellation,
  CAST(d AS DOUBLE) / 60000000 AS arrival_delay_minutes,
  CASE WHEN d > 900000000 AND d < 21600000000 THEN 1 ELSE 0 END AS delayed,
  CASE WHEN d > 900000000 AND d < 21600000000 THEN CAST(d AS DOUBLE) / 60000000 ELSE 0.0 END AS delay_minutes
FROM measured"""
