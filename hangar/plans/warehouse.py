"""The fleet warehouse: four dimensions, three facts and the reject log, built lazily from the sources.

``build_warehouse`` returns every candidate table as a DataFrame without
running anything. Flights are cleaned once, reduced to exact per aircraft-day
sums, and every flight-side table (daily and monthly facts, day and month
dimensions, the fleet's flight period) is derived from those sums, so the
flight window runs once however many tables are built.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangar.functions.calendar import month_code, year_of
from hangar.functions.rounding import (
    round_half_even_ratio,
    rounded_ratio,
    sql_round_half_even_ratio,
    sql_rounded_ratio,
)
from hangar.functions.timespan import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE
from hangar.operators import flights as fl
from hangar.operators import maintenance as mx
from hangar.operators import reports as rp
from hangar.session import written
from hangar.sources.readers import FleetSources

WAREHOUSE_TABLE_NAMES = (
    "dim_aircraft",
    "dim_reporteur",
    "dim_month",
    "dim_date",
    "fact_flight_daily",
    "fact_flight_monthly",
    "fact_logbook",
)


@dataclass
class Warehouse:
    """The seven warehouse tables and the reject log."""

    dim_aircraft: DataFrame
    dim_reporteur: DataFrame
    dim_month: DataFrame
    dim_date: DataFrame
    fact_flight_daily: DataFrame
    fact_flight_monthly: DataFrame
    fact_logbook: DataFrame
    reject_log: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


# Columns of the flagged flights that the warehouse tables and the reject log need.
CORE_FLIGHT_COLUMNS = [
    "aircraftregistration",
    "scheduleddeparture",
    "scheduledarrival",
    "actualdeparture",
    "actualarrival",
    "cancelled",
    "kept",
    "next_departure",
]


@dataclass
class WarehouseBuild:
    """A lazily built warehouse plus the intermediate results other jobs reuse.

    ``flight_core`` is the narrow projection of the flagged flights from which
    every flight-side table and the overlap rejects derive; a refresh stores it
    so the flight window runs once.
    """

    warehouse: Warehouse
    annotated_flights: DataFrame
    flight_core: DataFrame
    daily_totals: DataFrame
    monthly_totals: DataFrame
    monthly_maintenance: DataFrame
    kept_reports: DataFrame
    report_counts: DataFrame
    first_day: Column
    last_day: Column


def dim_aircraft(aircraft: DataFrame) -> DataFrame:
    """Registration with model and manufacturer, values unchanged."""
    return aircraft.select(
        F.col("aircraft_reg_code").alias("aircraft_id"),
        F.col("aircraft_model").alias("model"),
        F.col("aircraft_manufacturer").alias("manufacturer"),
    )


def dim_date(daily: DataFrame) -> DataFrame:
    """Every day with a kept flight, with its month."""
    return daily.select(
        F.col("flight_date").alias("date_code"), month_code("flight_date").alias("month_code")
    ).distinct()


def dim_month(daily: DataFrame) -> DataFrame:
    """Every month with a kept flight, with its year."""
    return daily.select(
        month_code("flight_date").alias("month_code"), year_of("flight_date").alias("year")
    ).distinct()


def flight_period(daily: DataFrame) -> tuple[Column, Column]:
    """First and last kept flight day of the fleet, as scalar-subquery columns."""
    bounds = daily.select(
        F.struct(F.min("flight_date").alias("first_day"), F.max("flight_date").alias("last_day"))
    ).scalar()
    return bounds.getField("first_day"), bounds.getField("last_day")


def fact_flight_daily(daily: DataFrame) -> DataFrame:
    """Flight hours (exact sum, rounded to 2 places, halves up) and take-offs per aircraft-day."""
    return daily.select(
        "aircraft_id",
        F.col("flight_date").alias("date_code"),
        rounded_ratio("hours_us", F.lit(MICROS_PER_HOUR), 2).alias("flight_hours"),
        F.col("take_offs").cast("int").alias("flight_cycles"),
    )


def fact_flight_monthly(monthly_flights: DataFrame, monthly_slots: DataFrame) -> DataFrame:
    """Flight sums and out-of-service days per aircraft-month; a missing side counts as zero."""
    joined = monthly_flights.join(monthly_slots, ["aircraft_id", "month_code"], "full_outer")

    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0))

    return joined.select(
        "aircraft_id",
        "month_code",
        rounded_ratio(zero("hours_us"), F.lit(MICROS_PER_HOUR), 2).alias("flight_hours"),
        zero("take_offs").cast("int").alias("flight_cycles"),
        rounded_ratio(zero("scheduled_us"), F.lit(MICROS_PER_DAY), 2).alias("adoss"),
        rounded_ratio(zero("unscheduled_us"), F.lit(MICROS_PER_DAY), 2).alias("adosu"),
        zero("delays").cast("int").alias("delays"),
        zero("cancellations").cast("int").alias("cancellations"),
        round_half_even_ratio(zero("delay_us"), F.lit(MICROS_PER_MINUTE)).cast("int").alias("total_delay_minutes"),
    )


def dim_reporteur(counts: DataFrame, staff: DataFrame) -> DataFrame:
    """Each (reporteur, role) with a kept report and its listed airport, or ''."""
    people = counts.select("reporteur_id", F.col("role").alias("type")).distinct()
    listed = staff.select(F.col("reporteurid").alias("reporteur_id"), F.col("airport"))
    return people.join(listed, "reporteur_id", "left").select(
        "reporteur_id", "type", F.coalesce(F.col("airport"), F.lit("")).alias("airport_code")
    )


def fact_logbook(counts: DataFrame) -> DataFrame:
    """Kept reports per aircraft, month and reporteur (the role is dropped)."""
    return counts.select(
        "aircraft_id",
        "month_code",
        "reporteur_id",
        F.col("reports").cast("int").alias("logbook_entries"),
    )


def build_warehouse(
    sources: FleetSources, strict: bool = True, bucket: str = "day", store: Collection[str] = ()
) -> WarehouseBuild:
    """Plan every warehouse table from the five sources.

    Nothing runs yet, except that the intermediate results named in ``store``
    (``flight_core``, ``daily_totals``, ``report_counts``) are written to the
    shared folder at once, for jobs that use them more than once.

    With ``strict`` the plan fails on flight rows the warehouse cannot take.
    ``bucket`` ('day' or 'hour') sets how finely the overlap rule splits each
    aircraft's flights across tasks.
    """
    annotated = fl.annotate_flights(sources.flights, strict=strict, bucket=bucket)

    def stored(df: DataFrame, name: str) -> DataFrame:
        return written(df, name) if name in store else df

    core = stored(annotated.select(*CORE_FLIGHT_COLUMNS), "flight_core")
    daily = stored(fl.daily_totals(core), "daily_totals")
    monthly = fl.monthly_totals(daily)
    slots = mx.monthly_out_of_service(sources.slots)
    first_day, last_day = flight_period(daily)
    kept = rp.reports_in_range(sources.reports, sources.aircraft, first_day, last_day)
    counts = stored(rp.report_counts(kept), "report_counts")
    warehouse = Warehouse(
        dim_aircraft=dim_aircraft(sources.aircraft),
        dim_reporteur=dim_reporteur(counts, sources.staff),
        dim_month=dim_month(daily),
        dim_date=dim_date(daily),
        fact_flight_daily=fact_flight_daily(daily),
        fact_flight_monthly=fact_flight_monthly(monthly, slots),
        fact_logbook=fact_logbook(counts),
        reject_log=fl.overlap_rejects(core).unionByName(
            rp.unknown_aircraft_rejects(sources.reports, sources.aircraft)
        ),
    )
    return WarehouseBuild(
        warehouse=warehouse,
        annotated_flights=annotated,
        flight_core=core,
        daily_totals=daily,
        monthly_totals=monthly,
        monthly_maintenance=slots,
        kept_reports=kept,
        report_counts=counts,
        first_day=first_day,
        last_day=last_day,
    )


def monthly_star(warehouse: Warehouse) -> DataFrame:
    """The monthly fact widened with model, manufacturer and year (inner joins).

    ``dim_month`` holds one row per calendar month with flights, a size bounded
    by the time span rather than the data volume, so it is broadcast.
    """
    return (
        warehouse.fact_flight_monthly.join(warehouse.dim_aircraft, "aircraft_id")
        .join(F.broadcast(warehouse.dim_month), "month_code")
        .select(
            "aircraft_id",
            "month_code",
            "model",
            "manufacturer",
            "year",
            "flight_hours",
            "flight_cycles",
            "adoss",
            "adosu",
            "delays",
            "cancellations",
            "total_delay_minutes",
        )
    )


def logbook_star(warehouse: Warehouse, with_reporteur: bool = False) -> DataFrame:
    """The logbook fact widened with aircraft and month attributes (and the reporteur's)."""
    star = warehouse.fact_logbook.join(warehouse.dim_aircraft, "aircraft_id").join(
        F.broadcast(warehouse.dim_month), "month_code"
    )
    if with_reporteur:
        star = star.join(warehouse.dim_reporteur, "reporteur_id")
    return star


# Reference SQL (DuckDB dialect) over the five source tables, used by the tests
# to check the Spark plans above. Each constant is a self-contained statement;
# WAREHOUSE_SQL_CTES is the common chain of named steps they build on.

_SEQUENCED = "cancelled = false AND actualdeparture IS NOT NULL AND actualarrival IS NOT NULL"
_DELAY_US = "(epoch_us(actualarrival) - epoch_us(scheduledarrival))"
_IS_DELAY = f"(NOT cancelled AND {_DELAY_US} > 900000000 AND {_DELAY_US} < 21600000000)"

WAREHOUSE_SQL_CTES = f"""
repaired_flights AS (
  SELECT * REPLACE (
      CASE WHEN cancelled = false AND actualdeparture > actualarrival THEN actualarrival ELSE actualdeparture END AS actualdeparture,
      CASE WHEN cancelled = false AND actualdeparture > actualarrival THEN actualdeparture ELSE actualarrival END AS actualarrival),
    coalesce(cancelled = false AND actualdeparture > actualarrival, false) AS swapped
  FROM flight_legs
),
annotated_flights AS (
  SELECT *, coalesce(next_departure >= actualarrival, true) AS kept
  FROM (
    SELECT *, CASE WHEN {_SEQUENCED} THEN lead(actualdeparture) OVER (
        PARTITION BY aircraftregistration, ({_SEQUENCED})
        ORDER BY actualdeparture, actualarrival, scheduleddeparture, scheduledarrival, flight_id, recorded_at) END
      AS next_departure
    FROM repaired_flights WHERE aircraftregistration IS NOT NULL)
),
kept_flight_measures AS (
  SELECT aircraftregistration AS aircraft_id, CAST(scheduleddeparture AS DATE) AS flight_date,
    CASE WHEN cancelled THEN 0 ELSE epoch_us(actualarrival) - epoch_us(actualdeparture) END AS hours_us,
    CASE WHEN cancelled THEN 0 ELSE 1 END AS take_off,
    CASE WHEN cancelled THEN 1 ELSE 0 END AS cancellation,
    CASE WHEN {_IS_DELAY} THEN 1 ELSE 0 END AS delayed,
    CASE WHEN {_IS_DELAY} THEN {_DELAY_US} ELSE 0 END AS delay_us
  FROM annotated_flights WHERE kept
),
daily_totals AS (
  SELECT aircraft_id, flight_date, sum(hours_us) AS hours_us, sum(take_off) AS take_offs,
    sum(cancellation) AS cancellations, sum(delayed) AS delays, sum(delay_us) AS delay_us
  FROM kept_flight_measures GROUP BY aircraft_id, flight_date
),
monthly_totals AS (
  SELECT aircraft_id, strftime(flight_date, '%Y-%m') AS month_code, sum(hours_us) AS hours_us,
    sum(take_offs) AS take_offs, sum(cancellations) AS cancellations, sum(delays) AS delays,
    sum(delay_us) AS delay_us
  FROM daily_totals GROUP BY 1, 2
),
monthly_slots AS (
  SELECT aircraftregistration AS aircraft_id, strftime(scheduleddeparture, '%Y-%m') AS month_code,
    sum(CASE WHEN programmed THEN epoch_us(scheduledarrival) - epoch_us(scheduleddeparture) ELSE 0 END) AS scheduled_us,
    sum(CASE WHEN programmed THEN 0 ELSE epoch_us(scheduledarrival) - epoch_us(scheduleddeparture) END) AS unscheduled_us
  FROM maintenance_slots WHERE aircraftregistration IS NOT NULL GROUP BY 1, 2
),
flight_period AS (SELECT min(flight_date) AS first_day, max(flight_date) AS last_day FROM daily_totals),
kept_reports AS (
  SELECT workorderid, aircraftregistration AS aircraft_id, reporteurclass, reporteurid, reportingdate, ata_chapter,
    strftime(reportingdate, '%Y-%m') AS month_code
  FROM postflight_reports
  WHERE aircraftregistration IN (SELECT aircraft_reg_code FROM aircraft_registry)
    AND reportingdate BETWEEN (SELECT first_day FROM flight_period) AND (SELECT last_day FROM flight_period)
),
report_counts AS (
  SELECT aircraft_id, reporteurid AS reporteur_id, reporteurclass AS role, month_code, count(*) AS reports
  FROM kept_reports WHERE reporteurclass IS NOT NULL AND reporteurid IS NOT NULL GROUP BY 1, 2, 3, 4
),
dim_aircraft AS (
  SELECT aircraft_reg_code AS aircraft_id, aircraft_model AS model, aircraft_manufacturer AS manufacturer
  FROM aircraft_registry
),
dim_month AS (
  SELECT DISTINCT strftime(flight_date, '%Y-%m') AS month_code, CAST(year(flight_date) AS INTEGER) AS year
  FROM daily_totals
),
dim_date AS (SELECT DISTINCT flight_date AS date_code, strftime(flight_date, '%Y-%m') AS month_code FROM daily_totals),
fact_flight_daily AS (
  SELECT aircraft_id, flight_date AS date_code, {sql_rounded_ratio('hours_us', '3600000000', 2)} AS flight_hours,
    CAST(take_offs AS INTEGER) AS flight_cycles
  FROM daily_totals
),
fact_flight_monthly AS (
  SELECT coalesce(f.aircraft_id, s.aircraft_id) AS aircraft_id, coalesce(f.month_code, s.month_code) AS month_code,
    {sql_rounded_ratio('coalesce(f.hours_us, 0)', '3600000000', 2)} AS flight_hours,
    CAST(coalesce(f.take_offs, 0) AS INTEGER) AS flight_cycles,
    {sql_rounded_ratio('coalesce(s.scheduled_us, 0)', '86400000000', 2)} AS adoss,
    {sql_rounded_ratio('coalesce(s.unscheduled_us, 0)', '86400000000', 2)} AS adosu,
    CAST(coalesce(f.delays, 0) AS INTEGER) AS delays,
    CAST(coalesce(f.cancellations, 0) AS INTEGER) AS cancellations,
    CAST({sql_round_half_even_ratio('coalesce(f.delay_us, 0)', '60000000')} AS INTEGER) AS total_delay_minutes
  FROM monthly_totals f FULL OUTER JOIN monthly_slots s
    ON f.aircraft_id = s.aircraft_id AND f.month_code = s.month_code
),
dim_reporteur AS (
  SELECT p.reporteur_id, p.type, coalesce(m.airport, '') AS airport_code
  FROM (SELECT DISTINCT reporteur_id, role AS type FROM report_counts) p
  LEFT JOIN maintenance_staff m ON m.reporteurid = p.reporteur_id
),
fact_logbook AS (
  SELECT aircraft_id, month_code, reporteur_id, CAST(reports AS INTEGER) AS logbook_entries FROM report_counts
),
monthly_star AS (
  SELECT f.aircraft_id, f.month_code, a.model, a.manufacturer, m.year, f.flight_hours, f.flight_cycles,
    f.adoss, f.adosu, f.delays, f.cancellations, f.total_delay_minutes
  FROM fact_flight_monthly f JOIN dim_aircraft a ON a.aircraft_id = f.aircraft_id
  JOIN dim_month m ON m.month_code = f.month_code
)"""


def _over_warehouse(select: str) -> str:
    return f"WITH {WAREHOUSE_SQL_CTES}\n{select}"


DIM_AIRCRAFT_SQL = _over_warehouse("SELECT * FROM dim_aircraft")
DIM_MONTH_SQL = _over_warehouse("SELECT * FROM dim_month")
DIM_DATE_SQL = _over_warehouse("SELECT * FROM dim_date")
DIM_REPORTEUR_SQL = _over_warehouse("SELECT * FROM dim_reporteur")
FACT_FLIGHT_DAILY_SQL = _over_warehouse("SELECT * FROM fact_flight_daily")
FACT_FLIGHT_MONTHLY_SQL = _over_warehouse("SELECT * FROM fact_flight_monthly")
FACT_LOGBOOK_SQL = _over_warehouse("SELECT * FROM fact_logbook")
STAR_JOIN_SQL = _over_warehouse("SELECT * FROM monthly_star")
FLIGHT_DATE_RANGE_SQL = _over_warehouse("SELECT first_day, last_day FROM flight_period")
REPORTS_IN_FLIGHT_RANGE_SQL = _over_warehouse(
    "SELECT workorderid, aircraft_id, reporteurclass, reporteurid, month_code FROM kept_reports"
)
REPORT_COUNTS_SQL = _over_warehouse("SELECT aircraft_id, reporteur_id, role, month_code, reports FROM report_counts")
FLIGHTS_BY_DAY_SQL = _over_warehouse(
    "SELECT aircraft_id, flight_date, CAST(hours_us AS DOUBLE) / 3600000000 AS flight_hours, "
    "CAST(take_offs AS BIGINT) AS take_offs, CAST(cancellations AS BIGINT) AS cancellations, "
    "CAST(delays AS BIGINT) AS delays, CAST(delay_us AS DOUBLE) / 60000000 AS delay_minutes FROM daily_totals"
)
FLIGHTS_BY_MONTH_SQL = _over_warehouse(
    "SELECT aircraft_id, month_code, CAST(hours_us AS DOUBLE) / 3600000000 AS flight_hours, "
    "CAST(take_offs AS BIGINT) AS take_offs, CAST(cancellations AS BIGINT) AS cancellations, "
    "CAST(delays AS BIGINT) AS delays, CAST(delay_us AS DOUBLE) / 60000000 AS delay_minutes FROM monthly_totals"
)
CLEAN_FLIGHTS_SQL = _over_warehouse(
    "SELECT aircraftregistration AS aircraft_id, CAST(scheduleddeparture AS DATE) AS flight_date, "
    "scheduleddeparture AS scheduled_departure, scheduledarrival AS scheduled_arrival, "
    "actualdeparture AS actual_departure, actualarrival AS actual_arrival, cancelled "
    "FROM annotated_flights WHERE kept"
)
DROP_OVERLAPPING_FLIGHTS_SQL = _over_warehouse(
    "SELECT flight_id, aircraftregistration AS aircraft_id, actualdeparture AS actual_departure, "
    "actualarrival AS actual_arrival, cancelled, kept FROM annotated_flights"
)
SWAP_REVERSED_TIMES_SQL = _over_warehouse("SELECT * FROM repaired_flights")
