"""Audit of business rules that neither the source systems nor the warehouse enforce.

Rules and what breaks them:

- BR-2: a work order id on several report rows.
- BR-6: an ATA chapter that isn't two digits, hyphen, two digits.
- BR-7: a delay code that isn't two digits.
- BR-8: a reporteur class other than PIREP and MAREP.
- BR-10: a maintenance slot without airport.
- BR-13-airport: a Maintenance slot within a Revision slot of the same aircraft, at another airport.
- BR-13-overlap: a Maintenance slot during which a Revision slot of the same aircraft starts or ends.
- BR-14: a Maintenance slot of more than 24 hours, or a Revision slot of more than 31 days.

Missing values break no rule except BR-10. Slots that end before they start
take no part in BR-13 and BR-14.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangar.functions.timespan import MICROS_PER_DAY, micros_between
from hangar.operators.sequence import latest_value
from hangar.sources.readers import FleetSources

LONGEST_DAYS = {"Maintenance": 1, "Revision": 31}


def _broken(rows: DataFrame, key: str, rules: dict[str, Column]) -> DataFrame:
    """Rows of each record that break each of the rules; a rule is a count over the record's rows."""
    counted = rows.groupBy(F.col(key).cast("string").alias("record_id")).agg(*(count.alias(name) for name, count in rules.items()))
    stacked = F.explode(F.array(*(F.struct(F.lit(name).alias("rule"), F.col(f"`{name}`").alias("source_rows")) for name in rules)))
    return counted.select("record_id", stacked.alias("found")).select("found.rule", "record_id", "found.source_rows").where("source_rows > 0")


def _report_rules(reports: DataFrame) -> DataFrame:
    count = F.count("*")
    return _broken(reports, "workorderid", {
        "BR-2": F.when(count > 1, count).otherwise(0),
        "BR-6": F.count_if(~F.col("ata_chapter").rlike(r"^[0-9]{2}-[0-9]{2}\z")),
        "BR-8": F.count_if(~F.col("reporteurclass").isin("PIREP", "MAREP")),
    })


def _flight_rules(flights: DataFrame) -> DataFrame:
    wrong = ~F.col("delaycode").rlike(r"^[0-9]{2}\z")
    return _broken(flights.where(wrong), "flight_id", {"BR-7": F.count("*")})


def _slot_rules(slots: DataFrame) -> DataFrame:
    length = micros_between("scheduleddeparture", "scheduledarrival")
    too_long = functools.reduce(Column.__or__, [(F.col("kind") == kind) & (length > days * MICROS_PER_DAY) for kind, days in LONGEST_DAYS.items()])
    return _broken(slots, "slotid", {
        "BR-10": F.count_if(F.coalesce(F.col("airport") == "", F.lit(True))),
        "BR-14": F.count_if(too_long),
    })


def _of_kind(slots: DataFrame, kind: str) -> DataFrame:
    """Slots of one kind with an aircraft that don't end before they start."""
    usable = (F.col("kind") == kind) & (F.col("scheduledarrival") >= F.col("scheduleddeparture")) & F.col("aircraftregistration").isNotNull()
    return slots.where(usable).select(
        "slotid", F.col("aircraftregistration").alias("aircraft"), F.col("scheduleddeparture").alias("start"), F.col("scheduledarrival").alias("end"), "airport"
    )


def at_other_airport(slots: DataFrame) -> DataFrame:
    """Maintenance slots within a Revision slot of the same aircraft, equal bounds included, at another airport.

    Revisions are repeated for the days they cover, so that slots meet only
    within an aircraft's day.
    """
    inner = _of_kind(slots, "Maintenance").withColumn("day", F.to_date("start"))
    # A revision with a mistyped year covers very many days, but only those with maintenance matter.
    first, last = inner.select(F.min("day")).scalar(), inner.select(F.max("day")).scalar()
    begin, finish = F.greatest(F.to_date("start"), first), F.least(F.to_date("end"), last)
    days = F.when(begin <= finish, F.sequence(begin, F.greatest(begin, finish)))
    outer = _of_kind(slots, "Revision").withColumn("day", F.explode(days))
    m, r = inner.alias("m"), outer.alias("r")
    within = (F.col("r.start") <= F.col("m.start")) & (F.col("r.end") >= F.col("m.end"))
    same_day = (F.col("m.aircraft") == F.col("r.aircraft")) & (F.col("m.day") == F.col("r.day"))
    return m.join(r, same_day & within & (F.col("m.airport") != F.col("r.airport")), "left_semi")


def partly_overlapping(slots: DataFrame) -> DataFrame:
    """Maintenance slots strictly within which a Revision slot of the same aircraft starts or ends.

    That is so when the latest such time before the slot's end lies after its start.
    """
    revisions = _of_kind(slots, "Revision")
    times = revisions.select("aircraft", F.explode(F.array("start", "end")).alias("at"), F.lit(1).alias("is_time")).withColumn("time", F.col("at"))
    # At equal times the slot comes first, as a revision that starts at its end doesn't count.
    inner = _of_kind(slots, "Maintenance").select("slotid", "aircraft", "start", F.col("end").alias("at"), F.lit(0).alias("is_time"))
    events = inner.unionByName(times, allowMissingColumns=True)
    located = latest_value(events, "aircraft", "at", ["at", "is_time"], F.col("time"), "latest")
    return located.where((F.col("is_time") == 0) & (F.col("latest") > F.col("start")))


def audit_business_rules(sources: FleetSources) -> DataFrame:
    """Every record that breaks a rule: ``rule``, ``record_id`` and the number of its rows that break it."""
    parts = [_report_rules(sources.reports), _flight_rules(sources.flights), _slot_rules(sources.slots)]
    for rule, slots in (("BR-13-airport", at_other_airport(sources.slots)), ("BR-13-overlap", partly_overlapping(sources.slots))):
        parts.append(_broken(slots, "slotid", {rule: F.count("*")}))
    return functools.reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB dialect) over the source tables.
_SLOT_PAIRS = """FROM maintenance_slots m WHERE m.kind = 'Maintenance' AND m.scheduledarrival >= m.scheduleddeparture AND EXISTS (
    SELECT 1 FROM maintenance_slots r WHERE r.kind = 'Revision' AND r.aircraftregistration = m.aircraftregistration
      AND r.scheduledarrival >= r.scheduleddeparture AND"""

AUDIT_BUSINESS_RULES_SQL = f"""
WITH broken AS (
  SELECT 'BR-2' AS rule, CAST(workorderid AS VARCHAR) AS id FROM postflight_reports QUALIFY count(*) OVER (PARTITION BY workorderid) > 1
  UNION ALL SELECT 'BR-6', CAST(workorderid AS VARCHAR) FROM postflight_reports WHERE NOT regexp_full_match(ata_chapter, '[0-9][0-9]-[0-9][0-9]')
  UNION ALL SELECT 'BR-7', flight_id FROM flight_legs WHERE NOT regexp_full_match(delaycode, '[0-9][0-9]')
  UNION ALL SELECT 'BR-8', CAST(workorderid AS VARCHAR) FROM postflight_reports WHERE reporteurclass NOT IN ('PIREP', 'MAREP')
  UNION ALL SELECT 'BR-10', CAST(slotid AS VARCHAR) FROM maintenance_slots WHERE coalesce(airport, '') = ''
  UNION ALL SELECT 'BR-13-airport', CAST(slotid AS VARCHAR) {_SLOT_PAIRS} r.airport <> m.airport
      AND r.scheduleddeparture <= m.scheduleddeparture AND r.scheduledarrival >= m.scheduledarrival)
  UNION ALL SELECT 'BR-13-overlap', CAST(slotid AS VARCHAR) {_SLOT_PAIRS} (
      (r.scheduleddeparture > m.scheduleddeparture AND r.scheduleddeparture < m.scheduledarrival)
      OR (r.scheduledarrival > m.scheduleddeparture AND r.scheduledarrival < m.scheduledarrival)))
  UNION ALL SELECT 'BR-14', CAST(slotid AS VARCHAR) FROM maintenance_slots
    WHERE (kind = 'Maintenance' AND scheduledarrival - scheduleddeparture > INTERVAL 24 HOURS)
      OR (kind = 'Revision' AND scheduledarrival - scheduleddeparture > INTERVAL 31 DAYS)
)
SELECT rule, id AS record_id, count(*) AS source_rows FROM broken GROUP BY rule, id"""
