"""Fleet composition: registrations per manufacturer and the aircraft counts KPIs divide by."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangar.operators.flights import flown
from hangar.operators.intervals import merged_periods
from hangar.plans.warehouse import WAREHOUSE_SQL_CTES, Warehouse, monthly_star


def fleet_by_manufacturer(aircraft: DataFrame) -> DataFrame:
    """Each manufacturer name as stored, with its sorted, distinct registrations and their number.

    The list of one manufacturer is a single value of the result, so it is
    gathered per manufacturer with a partial (map-side) set aggregation.
    """
    grouped = aircraft.groupBy(F.col("aircraft_manufacturer").alias("manufacturer")).agg(
        F.sort_array(F.collect_set("aircraft_reg_code")).alias("registrations")
    )
    return grouped.withColumn("aircraft", F.size("registrations").cast("long"))


def fleet_size_by_year(warehouse: Warehouse) -> DataFrame:
    """Aircraft per manufacturer and year: all of them, those that flew, and maintenance-only ones."""
    per_aircraft = monthly_star(warehouse).groupBy("manufacturer", "year", "aircraft_id").agg(
        F.sum("flight_cycles").alias("_cycles"), F.sum("cancellations").alias("_cancellations")
    )
    return per_aircraft.groupBy("manufacturer", "year").agg(
        F.count(F.lit(1)).alias("aircraft"),
        F.count(F.when(F.col("_cycles") > 0, F.lit(1))).alias("flying_aircraft"),
        F.count(F.when((F.col("_cycles") == 0) & (F.col("_cancellations") == 0), F.lit(1))).alias("maintenance_only"),
    )


def daily_fleet_status(flights: DataFrame, slots: DataFrame, aircraft: DataFrame) -> DataFrame:
    """How many aircraft of each model flew, stood in maintenance or were idle, for every day of the flight period.

    An aircraft with a flight that day is flying, whatever its slots; one that
    a slot keeps on the ground for part of the day is in maintenance. Flights
    are counted as recorded, on their scheduled day. Days without flights appear too.
    """
    fleet = aircraft.select(F.col("aircraft_reg_code").alias("aircraftregistration"), F.col("aircraft_model").alias("model"))
    flying = flights.where(flown()).join(fleet, "aircraftregistration", "left_semi")
    flying = flying.select("aircraftregistration", F.to_date("scheduleddeparture").alias("day"), F.lit(True).alias("flew"))
    first, last = flying.select(F.min("day")).scalar(), flying.select(F.max("day")).scalar()

    covering = slots.where(F.col("scheduledarrival") > F.col("scheduleddeparture")).join(fleet, "aircraftregistration", "left_semi")
    periods = merged_periods(covering, "aircraftregistration", "scheduleddeparture", "scheduledarrival", ["slotid"])
    # A period that ends at midnight covers nothing of the day that begins then.
    begin = F.greatest(F.to_date("period_start"), first)
    end = F.least(F.to_date(F.col("period_end") - F.expr("INTERVAL 1 MICROSECOND")), last)
    days = F.when(begin <= end, F.sequence(begin, F.greatest(begin, end)))
    grounded = periods.select("aircraftregistration", F.explode(days).alias("day"), F.lit(False).alias("flew"))

    states = flying.unionByName(grounded).groupBy("aircraftregistration", "day").agg(F.bool_or("flew").alias("flew"))
    busy = states.join(fleet, "aircraftregistration").groupBy("model", "day").agg(
        F.count_if("flew").alias("flying"), F.count_if(~F.col("flew")).alias("in_maintenance")
    )
    models = fleet.groupBy("model").agg(F.count("*").alias("aircraft"))
    calendar = models.withColumn("day", F.explode(F.sequence(first, last)))
    flying, in_maintenance = (F.coalesce(name, F.lit(0)) for name in ("flying", "in_maintenance"))
    return calendar.join(busy, ["model", "day"], "left").select(
        "day", "model", "aircraft", flying.alias("flying"), in_maintenance.alias("in_maintenance"),
        (F.col("aircraft") - flying - in_maintenance).alias("idle"),
    )


# Reference SQL (DuckDB dialect).
DAILY_FLEET_STATUS_SQL = """
WITH flying AS (
  SELECT DISTINCT aircraftregistration AS a, CAST(scheduleddeparture AS DATE) AS day FROM flight_legs
  WHERE cancelled = false AND aircraftregistration IN (SELECT aircraft_reg_code FROM aircraft_registry)
),
days AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM flying
),
states AS (
  SELECT day, aircraft_model AS model, EXISTS (SELECT 1 FROM flying f WHERE f.a = aircraft_reg_code AND f.day = days.day) AS flew,
    EXISTS (SELECT 1 FROM maintenance_slots WHERE aircraftregistration = aircraft_reg_code AND scheduledarrival > scheduleddeparture
      AND scheduleddeparture < days.day + INTERVAL 1 DAY AND scheduledarrival > days.day) AS grounded
  FROM days, aircraft_registry
)
SELECT day, model, count(*) AS aircraft, count(*) FILTER (WHERE flew) AS flying,
  count(*) FILTER (WHERE grounded AND NOT flew) AS in_maintenance, count(*) FILTER (WHERE NOT grounded AND NOT flew) AS idle
FROM states GROUP BY day, model"""

FLEET_BY_MANUFACTURER_SQL = """
SELECT aircraft_manufacturer AS manufacturer, list_sort(list_distinct(list(aircraft_reg_code))) AS registrations,
  CAST(count(DISTINCT aircraft_reg_code) AS BIGINT) AS aircraft
FROM aircraft_registry GROUP BY 1"""


def _fleet_size_sql() -> str:
    return f"""WITH {WAREHOUSE_SQL_CTES},
per_aircraft AS (
  SELECT manufacturer, year, aircraft_id, sum(flight_cycles) AS cycles, sum(cancellations) AS cancelled
  FROM monthly_star GROUP BY 1, 2, 3
)
SELECT manufacturer, year, count(*) AS aircraft, count(*) FILTER (WHERE cycles > 0) AS flying_aircraft,
  count(*) FILTER (WHERE cycles = 0 AND cancelled = 0) AS maintenance_only
FROM per_aircraft GROUP BY 1, 2"""


FLEET_SIZE_BY_YEAR_SQL = _fleet_size_sql()
