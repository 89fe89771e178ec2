"""Landing the operational tables: whole rows, only the needed columns, all tables or none."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fleet_data import make_sources
from hangar.plans import refresh
from hangar.sources import landing
from hangar.sources.readers import WAREHOUSE_COLUMNS, SchemaMismatch


def tables(spark):
    sources = make_sources(spark)
    return {"flight_legs": sources.flights, "maintenance_slots": sources.slots, "postflight_reports": sources.reports}


def test_summary_of_landed_tables(spark, scratch):
    rows = {row[0]: tuple(map(str, row[1:])) for row in landing.land(spark, tables(spark), scratch).collect()}
    assert rows == {
        "flight_legs": ("9", "2", "2024-01-10", "2024-02-05"),
        "maintenance_slots": ("2", "2", "2024-01-20", "2024-01-31"),
        "postflight_reports": ("6", "3", "2024-01-10", "2024-03-01"),
    }


def test_rows_stay_unchanged_and_build_the_same_warehouse(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    landing.land(spark, landing.tables_from_files(spark, folder), scratch)
    for name, df in landing.open_landed(spark, scratch).items():
        source = spark.read.parquet(f"{folder}/{name}.parquet").select(df.columns)
        assert df.exceptAll(source).isEmpty() and source.exceptAll(df).isEmpty()
    sources = make_sources(spark)
    landing.land(spark, tables(spark), f"{scratch}/small")
    landed = landing.landed_sources(spark, f"{scratch}/small", sources.aircraft, sources.staff)
    built = [sorted(map(tuple, refresh.full_refresh(spark, s, f"{scratch}/{n}").collect())) for n, s in enumerate((sources, landed))]
    assert built[0] == built[1]


@pytest.mark.parametrize("broken", ["missing", "mistyped"])
def test_failed_run_leaves_earlier_tables(spark, scratch, broken):
    good = {name: df.select(*WAREHOUSE_COLUMNS[name]) for name, df in tables(spark).items()}
    landing.land(spark, good, scratch)
    before = refresh.current_tables(spark, scratch)
    reports = good["postflight_reports"]
    bad = reports.drop("reporteurid") if broken == "missing" else reports.withColumn("reporteurid", F.lit("1"))
    with pytest.raises(SchemaMismatch, match="reporteurid"):
        landing.land(spark, good | {"postflight_reports": bad}, scratch)
    failing = good["flight_legs"].withColumn("delaycode", F.raise_error(F.lit("source lost")).cast("string"))
    with pytest.raises(Exception, match="source lost"):
        landing.land(spark, good | {"flight_legs": failing}, scratch)
    assert refresh.current_tables(spark, scratch) == before


def test_empty_tables(spark, scratch):
    empty = {name: df.limit(0) for name, df in tables(spark).items()}
    assert {tuple(row[1:]) for row in landing.land(spark, empty, scratch).collect()} == {(0, 0, None, None)}
