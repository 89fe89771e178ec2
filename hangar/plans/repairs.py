"""Repair suggestions for registrations that no aircraft has.

A mistyped registration differs from the right one by white space, case, or
one character. Codes that differ by one character become equal when each loses
at most one: they meet in an index of every code with one character left out,
so no registration is compared with the whole registry.
"""

from __future__ import annotations

import functools
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangar.sources.readers import FleetSources

_WHITE_SPACE = " \t\n\r"


def plain_code(code: str) -> Column:
    """A registration without spaces, tabs and line breaks, with a-z as capitals."""
    return F.translate(code, string.ascii_lowercase + _WHITE_SPACE, string.ascii_uppercase)


def shortened(code: str) -> Column:
    """The code itself and every string it becomes by leaving out one character."""
    size = F.length(code)

    def without(place: Column) -> Column:
        return F.concat(F.substr(code, F.lit(1), place - 1), F.substr(code, place + 1, size))

    places = F.when(size > 0, F.sequence(F.lit(1), size)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.concat(F.array(code), F.transform(places, without)))


def unknown_registrations(sources: FleetSources) -> DataFrame:
    """Registrations that are not exactly a registry code, with their rows in each operational table."""
    tables = {"flights": sources.flights, "slots": sources.slots, "reports": sources.reports}
    rows = functools.reduce(
        DataFrame.unionByName, [df.select(F.col("aircraftregistration").alias("registration"), F.lit(name).alias("table")) for name, df in tables.items()]
    )
    counted = rows.where(F.col("registration").isNotNull()).groupBy("registration").agg(
        *(F.count_if(F.col("table") == name).alias(name) for name in tables)
    )
    return counted.join(sources.aircraft, F.col("registration") == F.col("aircraft_reg_code"), "left_anti")


def suggest_registration_repairs(sources: FleetSources) -> DataFrame:
    """Which aircraft each unknown registration may mean.

    Candidates are the registry codes equal to it but for white space and case
    (``format``), or else those that then differ by one character replaced,
    added or left out (``typo``). ``suggestion`` is the candidate if there is
    only one. ``flights``, ``slots`` and ``reports`` count the rows to repair.
    """
    unknown = unknown_registrations(sources).withColumn("plain", plain_code("registration"))
    codes = sources.aircraft.select("aircraft_reg_code", plain_code("aircraft_reg_code").alias("plain_code"))

    # A text much longer than any code can't be one typo away, and would have very many shortened forms.
    longest = codes.select(F.max(F.length("plain_code"))).scalar()
    asked = unknown.where(F.length("plain") <= longest + 1).select("registration", "plain", F.explode(shortened("plain")).alias("form"))
    index = codes.select("aircraft_reg_code", "plain_code", F.explode(shortened("plain_code")).alias("form"))
    edits = F.levenshtein("plain", "plain_code")
    near = asked.join(index, "form").withColumn("edits", edits).where("edits <= 1")
    near = near.select("registration", "aircraft_reg_code", "edits").distinct()

    found = near.groupBy("registration", "edits").agg(F.count("*").alias("candidates"), F.min("aircraft_reg_code").alias("only"))
    best = found.groupBy("registration").agg(F.min_by(F.struct("edits", "candidates", "only"), "edits").alias("best"))
    candidates = F.coalesce(F.col("best.candidates"), F.lit(0))
    match = F.when(F.col("best.edits") == 0, "format").when(F.col("best.edits") == 1, "typo").otherwise("none")
    return unknown.join(best, "registration", "left").select(
        "registration", match.alias("match"), candidates.alias("candidates"),
        F.when(candidates == 1, F.col("best.only")).alias("suggestion"), "flights", "slots", "reports",
    )


def _plain_sql(code: str) -> str:
    return f"translate({code}, '{string.ascii_lowercase}' || ' ' || chr(9) || chr(10) || chr(13), '{string.ascii_uppercase}')"


# Reference SQL (DuckDB dialect): every registration against every code.
SUGGEST_REGISTRATION_REPAIRS_SQL = f"""
WITH used AS (
  SELECT aircraftregistration AS registration, 1 AS f, 0 AS s, 0 AS r FROM flight_legs
  UNION ALL SELECT aircraftregistration, 0, 1, 0 FROM maintenance_slots
  UNION ALL SELECT aircraftregistration, 0, 0, 1 FROM postflight_reports
),
unknown AS (
  SELECT registration, CAST(sum(f) AS BIGINT) AS flights, CAST(sum(s) AS BIGINT) AS slots, CAST(sum(r) AS BIGINT) AS reports
  FROM used WHERE registration IS NOT NULL AND registration NOT IN (SELECT aircraft_reg_code FROM aircraft_registry)
  GROUP BY registration
),
compared AS (
  SELECT registration, aircraft_reg_code, levenshtein({_plain_sql('registration')}, {_plain_sql('aircraft_reg_code')}) AS edits
  FROM unknown, aircraft_registry
),
best AS (
  SELECT registration, edits, count(*) AS candidates, min(aircraft_reg_code) AS only_one FROM compared WHERE edits <= 1
  GROUP BY registration, edits QUALIFY edits = min(edits) OVER (PARTITION BY registration)
)
SELECT registration, CASE edits WHEN 0 THEN 'format' WHEN 1 THEN 'typo' ELSE 'none' END AS match,
  coalesce(candidates, 0) AS candidates, CASE WHEN candidates = 1 THEN only_one END AS suggestion, flights, slots, reports
FROM unknown LEFT JOIN best USING (registration)"""
