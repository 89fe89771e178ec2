"""How yearly flight figures change after their first report, because records arrive late.

The same flights are cleaned as they were known at the end of each year and as
they are known now. All views go through the overlap rule in one pass: a row
takes part once for the present and once for each year it can matter to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangar.functions.timespan import MICROS_PER_HOUR, per_unit
from hangar.operators import flights as fl
from hangar.plans.warehouse import WAREHOUSE_SQL_CTES

# The view that knows every row; the others are named by the year they report.
PRESENT = 0


def _year() -> Column:
    return F.year("scheduleddeparture")


def known_at_year_ends(flights: DataFrame) -> DataFrame:
    """Repeat repaired flights for each ``view`` they belong to: the present, and years as first reported.

    A year's view needs the year's own flights and those of other years that
    depart while it still has flights in the air, if recorded before the year ended.
    """
    years = flights.groupBy(_year().alias("year")).agg(F.min("actualdeparture").alias("first"), F.max("actualarrival").alias("last"))
    # One entry per calendar year.
    every = years.select(F.collect_list(F.struct("year", "first", "last"))).scalar()
    belongs = F.filter("every_year", lambda y: (
        (F.col("recorded_at") < F.make_date(y["year"] + 1, F.lit(1), F.lit(1)).cast("timestamp_ntz"))
        & ((_year() == y["year"]) | F.col("actualdeparture").between(y["first"], y["last"]))
    ))
    views = F.concat(F.array(F.lit(PRESENT)), F.transform(belongs, lambda y: y["year"]))
    return flights.withColumn("every_year", every).withColumn("view", F.explode(views)).drop("every_year")


def kpi_restatements(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Flight hours, take-offs, delays and cancellations per manufacturer and year: first reported, and now."""
    makers = aircraft.select(F.col("aircraft_reg_code").alias("aircraftregistration"), F.col("aircraft_manufacturer").alias("manufacturer"))
    repaired = fl.swap_reversed_times(fl.without_problems(flights)).join(makers, "aircraftregistration")
    viewed = known_at_year_ends(repaired)
    # The overlap rule compares flights of one registration; here, of one registration in one view.
    viewed = viewed.withColumn("aircraftregistration", F.concat_ws(" ", "view", "aircraftregistration"))
    measured = fl.with_measures(fl.mark_overlaps(viewed).where("kept")).withColumn("year", _year())
    counted = measured.where((F.col("view") == PRESENT) | (F.col("view") == F.col("year")))

    def total(column: str, present: bool) -> Column:
        return F.sum(F.when((F.col("view") == PRESENT) == F.lit(present), F.col(column)).otherwise(0))

    columns = []
    for name, column in {"hours": "hours_us", "take_offs": "take_off", "delays": "delayed", "cancellations": "cancellation"}.items():
        for prefix, present in (("first", False), ("now", True)):
            value = total(column, present)
            columns.append((per_unit(value, MICROS_PER_HOUR) if name == "hours" else value.cast("long")).alias(f"{prefix}_{name}"))
    return counted.groupBy("manufacturer", "year").agg(*columns)


# Reference SQL (DuckDB dialect): one cleaning per year end, over the flights recorded by then.
_VIEW_FLIGHTS = """
  SELECT y.year AS view, f.*, CASE WHEN NOT cancelled THEN lead(actualdeparture) OVER (
      PARTITION BY y.year, aircraftregistration, cancelled
      ORDER BY actualdeparture, actualarrival, scheduleddeparture, scheduledarrival, flight_id, recorded_at) END AS next_departure
  FROM usable f JOIN years y ON y.year = 0 OR recorded_at < make_timestamp(y.year + 1, 1, 1, 0, 0, 0)"""

KPI_RESTATEMENTS_SQL = f"""
WITH {WAREHOUSE_SQL_CTES},
usable AS (
  SELECT * FROM repaired_flights
  WHERE cancelled OR (NOT cancelled AND actualdeparture IS NOT NULL AND actualarrival IS NOT NULL)
),
years AS (SELECT DISTINCT year(scheduleddeparture) AS year FROM flight_legs UNION ALL SELECT 0),
viewed AS ({_VIEW_FLIGHTS}),
measured AS (
  SELECT aircraft_manufacturer AS manufacturer, CAST(year(scheduleddeparture) AS INTEGER) AS year, view = 0 AS present,
    CASE WHEN cancelled THEN 0 ELSE epoch_us(actualarrival) - epoch_us(actualdeparture) END AS us, cancelled,
    CASE WHEN cancelled THEN 0 ELSE epoch_us(actualarrival) - epoch_us(scheduledarrival) END AS late
  FROM viewed JOIN aircraft_registry ON aircraftregistration = aircraft_reg_code
  WHERE coalesce(next_departure >= actualarrival, true) AND view IN (0, year(scheduleddeparture))
)
SELECT manufacturer, year,
  CAST(coalesce(sum(us) FILTER (WHERE NOT present), 0) AS DOUBLE) / 3600000000 AS first_hours,
  CAST(coalesce(sum(us) FILTER (WHERE present), 0) AS DOUBLE) / 3600000000 AS now_hours,
  count(*) FILTER (WHERE NOT present AND NOT cancelled) AS first_take_offs, count(*) FILTER (WHERE present AND NOT cancelled) AS now_take_offs,
  count(*) FILTER (WHERE NOT present AND late > 900000000 AND late < 21600000000) AS first_delays,
  count(*) FILTER (WHERE present AND late > 900000000 AND late < 21600000000) AS now_delays,
  count(*) FILTER (WHERE NOT present AND cancelled) AS first_cancellations, count(*) FILTER (WHERE present AND cancelled) AS now_cancellations
FROM measured GROUP BY manufacturer, year"""
