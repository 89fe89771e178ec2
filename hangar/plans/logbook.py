"""The logbook: kept post-flight reports per aircraft, month and reporteur, with the reporteur's role and airport.

A reporteur files under one class only. Reports that break this fail the job
with the number of offenders and the table that lists them all. Both functions
read ``counts`` more than once, so callers store it first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangar.operators.integrity import require_empty
from hangar.plans.warehouse import WAREHOUSE_SQL_CTES, fact_logbook


def reporteur_roles(counts: DataFrame, staff: DataFrame) -> DataFrame:
    """One row per reporteur of the counted reports: role and airport ('' when unlisted).

    Fails when reporteurs have kept reports under two classes.
    """
    people = counts.groupBy("reporteur_id").agg(F.min("role").alias("role"), F.max("role").alias("other_role"))
    require_empty(people.where(F.col("role") != F.col("other_role")), "reporteurs filed under two classes")
    listed = staff.select(F.col("reporteurid").alias("reporteur_id"), "airport")
    return people.join(listed, "reporteur_id", "left").select(
        "reporteur_id", "role", F.coalesce(F.col("airport"), F.lit("")).alias("airport_code")
    )


def logbook_build(counts: DataFrame, staff: DataFrame) -> DataFrame:
    """The logbook fact joined to its reporteur dimension."""
    roles = reporteur_roles(counts, staff)
    return fact_logbook(counts).join(roles, "reporteur_id").select(
        "aircraft_id", "month_code", "reporteur_id", "role", "airport_code", "logbook_entries"
    )


def checked_fact_logbook(counts: DataFrame) -> DataFrame:
    """The logbook fact; fails when reporteurs have two roles in one aircraft-month."""
    keys = ["aircraft_id", "month_code", "reporteur_id"]
    repeated = counts.groupBy(*keys).agg(F.count(F.lit(1)).alias("roles")).where(F.col("roles") > 1)
    require_empty(repeated, "logbook keys repeated under two roles")
    return fact_logbook(counts)


def _logbook_sql() -> str:
    return f"""WITH {WAREHOUSE_SQL_CTES},
roles AS (
  SELECT reporteurid AS reporteur_id, min(reporteurclass) AS role FROM kept_reports
  WHERE reporteurclass IS NOT NULL AND reporteurid IS NOT NULL GROUP BY 1
)
SELECT l.aircraft_id, l.month_code, l.reporteur_id, r.role, coalesce(m.airport, '') AS airport_code,
  CAST(l.entries AS INTEGER) AS logbook_entries
FROM (SELECT aircraft_id, month_code, reporteur_id, sum(reports) AS entries FROM report_counts GROUP BY 1, 2, 3) l
JOIN roles r ON r.reporteur_id = l.reporteur_id
LEFT JOIN maintenance_staff m ON m.reporteurid = l.reporteur_id"""


# Reference SQL (DuckDB dialect) of the logbook build over the source tables.
LOGBOOK_BUILD_SQL = _logbook_sql()
