"""Publishing: full and incremental refresh, all-or-nothing versions, schema checks on read."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleet_data import FLIGHTS, REPORTS, SLOTS, make_sources
from hangar.operators.integrity import IntegrityError
from hangar.plans import refresh
from hangar.sources.readers import FleetSources, SchemaMismatch, read_table
from hangar import schemas

TABLES = [*schemas.WAREHOUSE_TABLES, "reject_log"]


def table_rows(spark, root):
    return {name: sorted(map(tuple, refresh.open_table(spark, root, name).collect()), key=repr) for name in TABLES}


def test_full_refresh_publishes_all_tables(spark, scratch):
    counts = {r.table_name: r.row_count for r in refresh.full_refresh(spark, make_sources(spark), scratch).collect()}
    assert counts == {
        "dim_aircraft": 3,
        "dim_reporteur": 3,
        "dim_month": 2,
        "dim_date": 5,
        "fact_flight_daily": 5,
        "fact_flight_monthly": 3,
        "fact_logbook": 3,
        "reject_log": 3,
    }


def test_second_refresh_publishes_identical_tables(spark, scratch):
    refresh.full_refresh(spark, make_sources(spark), scratch)
    first = table_rows(spark, scratch)
    refresh.full_refresh(spark, make_sources(spark), scratch)
    assert table_rows(spark, scratch) == first


def test_failed_checks_leave_previous_warehouse(spark, scratch):
    refresh.full_refresh(spark, make_sources(spark), scratch)
    before = refresh.current_tables(spark, scratch)
    orphan = FLIGHTS + [("f10", "XY-ZZZ", "01-15 08:00", "01-15 09:00", "01-15 08:00", "01-15 09:00", False)]
    with pytest.raises(IntegrityError, match="XY-ZZZ"):
        refresh.full_refresh(spark, make_sources(spark, flights=orphan), scratch)
    assert refresh.current_tables(spark, scratch) == before


def test_unpublished_version_is_invisible(spark, scratch):
    refresh.full_refresh(spark, make_sources(spark), scratch)
    before = refresh.current_tables(spark, scratch)
    # A run stopped before its manifest: table files exist, no manifest names them.
    spark.range(3).write.parquet(f"{scratch}/versions/99999999T000000000000-stopped/dim_month")
    assert refresh.current_tables(spark, scratch) == before


def test_stored_schema_mismatch_is_an_error(spark, scratch):
    spark.range(2).withColumnRenamed("id", "month_code").write.parquet(f"{scratch}/bad")
    with pytest.raises(SchemaMismatch):
        read_table(spark, f"{scratch}/bad", schemas.DIM_MONTH)


def _late(sources: FleetSources, late_ids: set[str]) -> FleetSources:
    recorded = F.when(F.col("flight_id").isin(list(late_ids)), F.lit(dt.datetime(2024, 6, 1))).otherwise(F.col("recorded_at"))
    return FleetSources(sources.flights.withColumn("recorded_at", recorded), sources.slots, sources.reports, sources.aircraft, sources.staff)


def test_incremental_refresh_equals_full_refresh(spark, scratch):
    late = [
        # Departs before f1 lands: f1 becomes an overlap reject.
        ("late1", "XY-AAA", "01-10 07:00", "01-10 09:00", "01-10 07:00", "01-10 08:30", False),
        # A new first day of the fleet widens the report period to 01-05.
        ("late2", "XY-BBB", "01-05 08:00", "01-05 09:00", "01-05 08:00", "01-05 09:00", False),
    ]
    reports = REPORTS + [(7, "XY-AAA", "PIREP", 2, "01-06")]
    slots = SLOTS + [(3, "XY-BBB", "02-05 20:00", "02-06 04:00", True)]
    current = _late(make_sources(spark, flights=FLIGHTS + late, reports=reports, slots=slots), {"late1", "late2"})
    cutoff = dt.datetime(2024, 3, 1)
    earlier = FleetSources(
        current.flights.where(F.col("recorded_at") <= F.lit(cutoff)), current.slots, current.reports, current.aircraft, current.staff
    )
    full_root, incremental_root = f"{scratch}/full", f"{scratch}/incremental"
    refresh.full_refresh(spark, current, full_root)
    refresh.full_refresh(spark, earlier, incremental_root)
    refresh.incremental_refresh(spark, current, incremental_root, cutoff)
    assert table_rows(spark, incremental_root) == table_rows(spark, full_root)
    rejected = {r.departure for r in refresh.open_table(spark, incremental_root, "reject_log").collect()}
    assert dt.datetime(2024, 1, 10, 7, 0) in rejected


def test_incremental_refresh_keeps_unchanged_months_where_they_are(spark, scratch):
    # Late flights in January and in June; the slot in March was added without any flight.
    late = [
        ("late1", "XY-AAA", "01-10 07:00", "01-10 09:00", "01-10 07:00", "01-10 08:30", False),
        ("late2", "XY-BBB", "06-05 08:00", "06-05 09:00", "06-05 08:00", "06-05 09:00", False),
    ]
    history = [
        ("old1", "XY-AAA", "03-10 07:00", "03-10 09:00", "03-10 07:00", "03-10 09:00", False),
        ("old2", "XY-AAA", "04-10 07:00", "04-10 09:00", "04-10 07:00", "04-10 09:00", False),
        # Scheduled for one month, departs in the next.
        ("old3", "XY-BBB", "04-30 23:00", "05-01 02:00", "05-01 01:00", "05-01 04:00", False),
    ]
    current = _late(make_sources(spark, flights=FLIGHTS + history + late, slots=SLOTS + [(3, "XY-BBB", "03-05 20:00", "03-06 04:00", True)]), {"late1", "late2"})
    cutoff = dt.datetime(2024, 5, 20)
    earlier = FleetSources(
        current.flights.where(F.col("recorded_at") <= F.lit(cutoff)), make_sources(spark).slots, current.reports, current.aircraft, current.staff
    )
    root, full_root = f"{scratch}/incremental", f"{scratch}/full"
    refresh.full_refresh(spark, earlier, root)
    before = {name: {entry["month"]: entry["path"] for entry in rows} for name, rows in refresh.current_entries(spark, root).items()}
    refresh.incremental_refresh(spark, current, root, cutoff)
    after = {name: {entry["month"]: entry["path"] for entry in rows} for name, rows in refresh.current_entries(spark, root).items()}
    refresh.full_refresh(spark, current, full_root)
    assert table_rows(spark, root) == table_rows(spark, full_root)

    def kept(name):
        return {month for month, path in after[name].items() if before[name].get(month) == path}

    # XY-BBB's flight before the new one in June is scheduled for April, so that month is computed again.
    assert kept("fact_flight_daily") == {202402, 202403} & set(before["fact_flight_daily"])
    assert kept("fact_flight_monthly") == {202402} & set(before["fact_flight_monthly"])
    assert {202403, 202404, 202405} <= kept("flight_days")


def test_a_table_stored_by_month_may_be_empty(spark, scratch):
    refresh.publish(spark, scratch, {"reject_log": spark.createDataFrame([], schemas.REJECT_LOG)})
    assert refresh.current_tables(spark, scratch)["reject_log"][1] == 0
    assert refresh.open_table(spark, scratch, "reject_log").collect() == []
