"""Logbook checks list every offender, and cleaning jobs publish what they set aside."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from fleet_data import REPORTS, make_sources
from hangar import jobs
from hangar.operators.integrity import IntegrityError
from hangar.plans import logbook, refresh
from hangar.plans.analytics import flight_maintenance_conflicts, merged_availability
from hangar.plans.warehouse import build_warehouse
from hangar.session import warehouse_root


def _save(sources, folder):
    for name, df in {
        "flight_legs": sources.flights,
        "maintenance_slots": sources.slots,
        "postflight_reports": sources.reports,
        "aircraft_registry": sources.aircraft,
        "maintenance_staff": sources.staff,
    }.items():
        df.write.parquet(f"{folder}/{name}.parquet")


def test_both_reporteurs_with_two_classes_are_listed(spark):
    reports = REPORTS + [(7, "XY-AAA", "PIREP", 1, "01-16"), (8, "XY-BBB", "PIREP", 3, "02-05")]
    sources = make_sources(spark, reports=reports)
    counts = build_warehouse(sources).report_counts
    with pytest.raises(IntegrityError, match="offenders: 2") as error:
        logbook.logbook_build(counts, sources.staff)
    assert {row.reporteur_id for row in spark.read.parquet(error.value.problems_path).collect()} == {1, 3}
    with pytest.raises(IntegrityError, match="offenders: 2") as error:
        logbook.checked_fact_logbook(counts)
    listed = spark.read.parquet(error.value.problems_path).collect()
    assert {(r.aircraft_id, r.month_code, r.reporteur_id) for r in listed} == {("XY-AAA", "2024-01", 1), ("XY-BBB", "2024-02", 3)}


def test_cleaning_jobs_publish_their_rejects(spark, scratch):
    _save(make_sources(spark), scratch)
    assert jobs.clean_flights(spark, scratch).count() == 7
    assert jobs.logbook_build(spark, scratch).count() == 3
    log = refresh.open_table(spark, warehouse_root(spark, scratch), "reject_log").collect()
    assert sorted((r.rule, r.aircraft_id) for r in log) == [
        ("overlap", "XY-BBB"),
        ("overlap", "XY-BBB"),
        ("unknown_aircraft", "XY-ZZZ"),
    ]


def test_slot_with_a_mistyped_year_conflicts_once(spark):
    """The slot that ends in the year 9999 is made up for the test."""
    sources = make_sources(spark)
    endless = sources.slots.where("slotid = 1").withColumns(
        {"scheduleddeparture": F.lit("2024-01-11 15:00").cast("timestamp_ntz"), "scheduledarrival": F.lit("9999-01-01").cast("timestamp_ntz")}
    )
    changed = replace(sources, slots=endless)
    conflicts = flight_maintenance_conflicts(build_warehouse(changed), changed).collect()
    assert sorted((r.flight_id, r.overlap_minutes) for r in conflicts) == [("f3", 60.0), ("f5", 90.0)]
