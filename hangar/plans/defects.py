"""Defects over an aircraft's life: those that keep coming back, and how their rate grows after a revision.

Reports and flights are first summed per aircraft and day. Only these day rows
are put in order, so what one task orders is bounded by the calendar and not by
the number of reports or flights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hangar.functions.rounding import floor_ratio
from hangar.functions.timespan import MICROS_PER_HOUR, exact_sum, micros_between, per_unit
from hangar.operators import flights as fl
from hangar.operators.reports import known_reports
from hangar.plans.warehouse import WAREHOUSE_SQL_CTES


def _each_order_once(reports: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``columns`` of every work order, once however often its report was delivered."""
    content = F.struct(*[column.alias(name) for name, column in columns.items()])
    return reports.groupBy("workorderid").agg(F.min(content).alias("report")).select("report.*")


def recurring_defects(reports: DataFrame, aircraft: DataFrame, longest_gap: int = 10, fewest_reports: int = 3) -> DataFrame:
    """Series of reports on one system of one aircraft, each at most ``longest_gap`` days after the one before.

    The first two digits of the ATA chapter name the system; reports without
    them are left out. Series of fewer than ``fewest_reports`` reports don't count.
    """
    dated = known_reports(reports, aircraft).where(F.col("ata_chapter").rlike(r"\A[0-9]{2}") & F.col("reportingdate").isNotNull())
    defects = _each_order_once(dated, {
        "aircraft_id": F.col("aircraftregistration"), "system": F.substring("ata_chapter", 1, 2),
        "day": F.col("reportingdate"), "reporteurid": F.col("reporteurid"),
    })
    per_reporteur = defects.groupBy("aircraft_id", "system", "day", "reporteurid").agg(F.count("*").alias("reports"))
    in_order = Window.partitionBy("aircraft_id", "system").orderBy("day")
    gap = F.date_diff("day", F.lag("day").over(in_order))
    series = (
        per_reporteur.select("aircraft_id", "system", "day").distinct()
        .withColumn("opens", F.when(gap.isNull() | (gap > longest_gap), F.col("day")))
        .withColumn("first_day", F.last("opens", ignorenulls=True).over(in_order))
        .drop("opens")
    )
    return (
        per_reporteur.join(series, ["aircraft_id", "system", "day"])
        .groupBy("aircraft_id", "system", "first_day")
        .agg(F.max("day").alias("last_day"), F.sum("reports").alias("reports"), F.count_distinct("reporteurid").alias("reporteurs"))
        .where(F.col("reports") >= fewest_reports)
    )


def defects_since_revision(flights: DataFrame, slots: DataFrame, reports: DataFrame, aircraft: DataFrame, band_hours: int = 100) -> DataFrame:
    """Reports per 1,000 flight hours of each model, by the hours flown since the aircraft's last revision.

    Each day belongs wholly to the band of ``band_hours`` that the aircraft had
    reached when the day began; hours count from the day after the one on which
    the revision ended. Days before an aircraft's first revision are left out.
    """
    fleet = aircraft.select(F.col("aircraft_reg_code").alias("aircraft_id"), F.col("aircraft_model").alias("model"))
    kept = fl.annotate_flights(fl.without_problems(flights), strict=False).where("kept")
    period = kept.select(F.struct(F.min(F.to_date("scheduleddeparture")).alias("first"), F.max(F.to_date("scheduleddeparture")).alias("last"))).scalar()

    flown = kept.where(fl.flown()).groupBy(F.col("aircraftregistration").alias("aircraft_id"), F.to_date("scheduleddeparture").alias("day")).agg(
        F.sum(micros_between("actualdeparture", "actualarrival")).alias("hours_us")
    )
    dated = reports.where(F.col("reportingdate").between(period.getField("first"), period.getField("last")))
    defects = _each_order_once(dated, {"aircraft_id": F.col("aircraftregistration"), "day": F.col("reportingdate")})
    reported = defects.groupBy("aircraft_id", "day").agg(F.count("*").alias("reports"))
    revised = slots.where((F.col("kind") == "Revision") & (F.col("scheduledarrival") >= F.col("scheduleddeparture"))).select(
        F.col("aircraftregistration").alias("aircraft_id"), F.to_date("scheduledarrival").alias("day"), F.lit(True).alias("revised")
    )
    events = flown.unionByName(reported, allowMissingColumns=True).unionByName(revised, allowMissingColumns=True)
    days = events.join(fleet, "aircraft_id").groupBy("model", "aircraft_id", "day").agg(
        F.coalesce(F.sum("hours_us"), F.lit(0)).alias("hours_us"), F.coalesce(F.sum("reports"), F.lit(0)).alias("reports"),
        F.count("hours_us").alias("flew"), F.bool_or("revised").alias("revised"),
    )

    in_order = Window.partitionBy("model", "aircraft_id").orderBy("day")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("total_us", F.sum("hours_us").over(in_order))
    at_revision = F.last(F.when(F.col("revised"), F.col("total_us")), ignorenulls=True).over(earlier)
    days = days.withColumn("since_us", F.col("total_us") - F.col("hours_us") - at_revision)
    band = floor_ratio("since_us", F.lit(band_hours * MICROS_PER_HOUR)) * F.lit(band_hours)
    hours = per_unit(exact_sum("hours_us"), MICROS_PER_HOUR)
    return (
        days.where(F.col("since_us").isNotNull() & ((F.col("flew") > 0) | (F.col("reports") > 0)))
        .groupBy("model", band.alias("band_start"))
        .agg(hours.alias("flight_hours"), F.sum("reports").alias("reports"))
        .withColumn("rate", F.when(F.col("flight_hours") > 0, F.lit(1000) * F.col("reports") / F.col("flight_hours")))
    )


# Reference SQL (DuckDB dialect) over the source tables.

RECURRING_DEFECTS_SQL = """
WITH defects AS (
  SELECT DISTINCT ON (workorderid) aircraftregistration AS aircraft_id, ata_chapter[1:2] AS system, reportingdate AS day, reporteurid
  FROM postflight_reports
  WHERE aircraftregistration IN (SELECT aircraft_reg_code FROM aircraft_registry) AND regexp_matches(ata_chapter, '^[0-9][0-9]')
),
opened AS (
  SELECT *, coalesce(day - lag(day) OVER (PARTITION BY aircraft_id, system ORDER BY day) > 10, true) AS opens FROM defects
),
numbered AS (SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY aircraft_id, system ORDER BY day) AS series FROM opened)
SELECT aircraft_id, system, min(day) AS first_day, max(day) AS last_day, count(*) AS reports, count(DISTINCT reporteurid) AS reporteurs
FROM numbered GROUP BY aircraft_id, system, series HAVING count(*) >= 3"""

DEFECTS_SINCE_REVISION_SQL = f"""
WITH {WAREHOUSE_SQL_CTES},
sound AS (
  SELECT aircraftregistration AS aircraft_id, CAST(scheduleddeparture AS DATE) AS day, cancelled,
    epoch_us(actualarrival) - epoch_us(actualdeparture) AS us
  FROM annotated_flights WHERE kept AND (cancelled OR (cancelled = false AND actualdeparture IS NOT NULL AND actualarrival IS NOT NULL))
),
flown AS (SELECT aircraft_id, day, sum(us) AS us FROM sound WHERE NOT cancelled GROUP BY 1, 2),
defects AS (
  SELECT aircraftregistration AS aircraft_id, reportingdate AS day, count(DISTINCT workorderid) AS reports FROM postflight_reports
  WHERE reportingdate BETWEEN (SELECT min(day) FROM sound) AND (SELECT max(day) FROM sound) GROUP BY 1, 2
),
active AS (
  SELECT aircraft_model AS model, aircraft_id, day, coalesce(us, 0) AS us, coalesce(reports, 0) AS reports
  FROM flown FULL JOIN defects USING (aircraft_id, day) JOIN aircraft_registry ON aircraft_reg_code = aircraft_id
),
located AS (
  SELECT *, (SELECT max(CAST(scheduledarrival AS DATE)) FROM maintenance_slots s
    WHERE s.aircraftregistration = a.aircraft_id AND s.kind = 'Revision' AND s.scheduledarrival >= s.scheduleddeparture
      AND CAST(s.scheduledarrival AS DATE) < a.day) AS revised
  FROM active a
),
banded AS (
  SELECT l.model, l.us, l.reports, 100 * (coalesce(sum(f.us), 0) // 360000000000) AS band_start
  FROM located l LEFT JOIN flown f ON f.aircraft_id = l.aircraft_id AND f.day > l.revised AND f.day < l.day
  WHERE l.revised IS NOT NULL GROUP BY l.model, l.aircraft_id, l.day, l.us, l.reports
)
SELECT model, CAST(band_start AS BIGINT) AS band_start, CAST(sum(us) AS DOUBLE) / 3600000000 AS flight_hours,
  CAST(sum(reports) AS BIGINT) AS reports,
  CASE WHEN sum(us) > 0 THEN 1000 * CAST(sum(reports) AS DOUBLE) / (CAST(sum(us) AS DOUBLE) / 3600000000) END AS rate
FROM banded GROUP BY 1, 2"""
