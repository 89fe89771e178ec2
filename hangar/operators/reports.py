"""Post-flight reports: the unknown-aircraft rule, the flight-period filter and counts.

A report is on a known aircraft when its registration equals a registry code
exactly, byte for byte. Unknown-aircraft reports are logged whatever their
date; known reports outside the fleet's flight period are dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangar.functions.calendar import month_code


def registry_codes(aircraft: DataFrame) -> DataFrame:
    """Distinct registrations of the registry, as ``_registered``."""
    return aircraft.select(F.col("aircraft_reg_code").alias("_registered")).distinct()


def mark_known(reports: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Add ``known``: the registration is a registry code (NULL is unknown)."""
    codes = registry_codes(aircraft)
    joined = reports.join(codes, reports["aircraftregistration"] == codes["_registered"], "left")
    return joined.withColumn("known", F.col("_registered").isNotNull()).drop("_registered")


def known_reports(reports: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Reports on registered aircraft."""
    codes = registry_codes(aircraft)
    return reports.join(codes, reports["aircraftregistration"] == codes["_registered"], "left_semi")


def unknown_reports(reports: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Reports on aircraft missing from the registry, NULL registrations included."""
    codes = registry_codes(aircraft)
    return reports.join(codes, reports["aircraftregistration"] == codes["_registered"], "left_anti")


def validate_report_aircraft(reports: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Every report with ``known`` telling whether its aircraft is registered."""
    return mark_known(reports, aircraft).select(
        "workorderid", "aircraftregistration", "reporteurid", "reportingdate", "known"
    )


def unknown_aircraft_rejects(reports: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Reject-log rows of the unknown-aircraft rule."""
    return unknown_reports(reports, aircraft).select(
        F.lit("unknown_aircraft").alias("rule"),
        F.col("aircraftregistration").alias("aircraft_id"),
        F.lit(None).cast("timestamp_ntz").alias("departure"),
        F.lit(None).cast("timestamp_ntz").alias("next_departure"),
        F.col("reporteurid").alias("reporteur_id"),
    )


def reports_in_range(reports: DataFrame, aircraft: DataFrame, first_day: Column, last_day: Column) -> DataFrame:
    """Known reports dated within ``[first_day, last_day]``, with their month.

    The bounds are typically scalar subqueries over the cleaned flights, which
    Spark evaluates once and pushes into the report scan.
    """
    in_range = reports.where(F.col("reportingdate").between(first_day, last_day))
    return known_reports(in_range, aircraft).select(
        F.col("workorderid") if "workorderid" in reports.columns else F.lit(None).cast("long").alias("workorderid"),
        F.col("aircraftregistration").alias("aircraft_id"),
        "reporteurclass",
        "reporteurid",
        "reportingdate",
        *[c for c in ("ata_chapter",) if c in reports.columns],
        month_code("reportingdate").alias("month_code"),
    )


def countable(kept: DataFrame) -> DataFrame:
    """Kept reports with a class and a reporteur id (the registration is known already)."""
    return kept.where(F.col("reporteurclass").isNotNull() & F.col("reporteurid").isNotNull())


def report_counts(kept: DataFrame) -> DataFrame:
    """Kept reports per aircraft, reporteur, role and month."""
    return (
        countable(kept)
        .groupBy(
            "aircraft_id",
            F.col("reporteurid").alias("reporteur_id"),
            F.col("reporteurclass").alias("role"),
            "month_code",
        )
        .agg(F.count(F.lit(1)).alias("reports"))
    )


# Reference SQL (DuckDB dialect) over the report and registry tables.

VALIDATE_REPORT_AIRCRAFT_SQL = """
SELECT workorderid, aircraftregistration, reporteurid, reportingdate,
  coalesce(aircraftregistration IN (SELECT aircraft_reg_code FROM aircraft_registry), false) AS known
FROM postflight_reports"""
