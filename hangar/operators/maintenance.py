"""Maintenance slots as out-of-service days.

A slot belongs wholly to the month of its start, even when it runs into later
months; its length in days may be negative when it ends before it starts
(slots are never repaired). ``programmed`` true is scheduled maintenance;
false or NULL is unscheduled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangar.functions.calendar import month_code
from hangar.functions.timespan import MICROS_PER_DAY, micros_between, per_unit


def scheduled() -> Column:
    """True for scheduled maintenance; false or NULL ``programmed`` is unscheduled."""
    return F.coalesce(F.col("programmed"), F.lit(False))


def with_slot_measures(slots: DataFrame) -> DataFrame:
    """Add ``aircraft_id``, ``month_code``, ``length_us``, ``scheduled_us`` and ``unscheduled_us``."""
    length = micros_between("scheduleddeparture", "scheduledarrival")
    return slots.withColumns(
        {
            "aircraft_id": F.col("aircraftregistration"),
            "month_code": month_code("scheduleddeparture"),
            "length_us": length,
            "scheduled_us": F.when(scheduled(), length).otherwise(F.lit(0)),
            "unscheduled_us": F.when(scheduled(), F.lit(0)).otherwise(length),
        }
    )


def out_of_service_days(slots: DataFrame) -> DataFrame:
    """Every slot with its month and its length as scheduled or unscheduled days."""
    measured = with_slot_measures(slots)
    return measured.select(
        "slotid",
        "aircraft_id",
        "month_code",
        per_unit("length_us", MICROS_PER_DAY).alias("days"),
        per_unit("scheduled_us", MICROS_PER_DAY).alias("adoss"),
        per_unit("unscheduled_us", MICROS_PER_DAY).alias("adosu"),
    )


def monthly_out_of_service(slots: DataFrame) -> DataFrame:
    """Exact per aircraft-month sums of scheduled and unscheduled slot time (microseconds)."""
    measured = with_slot_measures(slots.where(F.col("aircraftregistration").isNotNull()))
    return measured.groupBy("aircraft_id", "month_code").agg(
        F.sum("scheduled_us").alias("scheduled_us"),
        F.sum("unscheduled_us").alias("unscheduled_us"),
    )


def maintenance_by_month(slots: DataFrame) -> DataFrame:
    """Scheduled (adoss) and unscheduled (adosu) out-of-service days per aircraft and month."""
    return monthly_out_of_service(slots).select(
        "aircraft_id",
        "month_code",
        per_unit("scheduled_us", MICROS_PER_DAY).alias("adoss"),
        per_unit("unscheduled_us", MICROS_PER_DAY).alias("adosu"),
    )


# Reference SQL (DuckDB dialect) over the maintenance_slots table.

OUT_OF_SERVICE_DAYS_SQL = """
SELECT slotid, aircraftregistration AS aircraft_id, strftime(scheduleddeparture, '%Y-%m') AS month_code,
  CAST(epoch_us(scheduledarrival) - epoch_us(scheduleddeparture) AS DOUBLE) / 86400000000 AS days,
  CASE WHEN programmed THEN CAST(epoch_us(scheduledarrival) - epoch_us(scheduleddeparture) AS DOUBLE) / 86400000000 ELSE 0.0 END AS adoss,
  CASE WHEN programmed THEN 0.0 ELSE CAST(epoch_us(scheduledarrival) - epoch_us(scheduleddeparture) AS DOUBLE) / 86400000000 END AS adosu
FROM maintenance_slots"""

MAINTENANCE_BY_MONTH_SQL = """
SELECT aircraftregistration AS aircraft_id, strftime(scheduleddeparture, '%Y-%m') AS month_code,
  CAST(sum(CASE WHEN programmed THEN epoch_us(scheduledarrival) - epoch_us(scheduleddeparture) ELSE 0 END) AS DOUBLE) / 86400000000 AS adoss,
  CAST(sum(CASE WHEN programmed THEN 0 ELSE epoch_us(scheduledarrival) - epoch_us(scheduleddeparture) END) AS DOUBLE) / 86400000000 AS adosu
FROM maintenance_slots WHERE aircraftregistration IS NOT NULL GROUP BY 1, 2"""
