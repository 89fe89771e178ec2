"""Hand-made edge cases of the cleaning rules, the warehouse and the KPIs."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fleet_data import FLIGHTS, REPORTS, SLOTS, make_sources
from hangar.operators import flights as fl
from hangar.operators.integrity import foreign_key_problems, primary_key_problems
from hangar.plans.warehouse import build_warehouse


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()] if order else [tuple(r) for r in df.collect()]


def test_monthly_fact(spark):
    wh = build_warehouse(make_sources(spark)).warehouse
    got = rows(wh.fact_flight_monthly, "aircraft_id", "month_code")
    assert got == [
        ("XY-AAA", "2024-01", D("7.50"), 4, D("1.50"), D("0.00"), 2, 1, 50),
        ("XY-AAB", "2024-01", D("0.00"), 0, D("0.00"), D("2.00"), 0, 0, 0),
        ("XY-BBB", "2024-02", D("2.50"), 2, D("0.00"), D("0.00"), 0, 0, 0),
    ]


def test_daily_fact_keeps_cancelled_days(spark):
    wh = build_warehouse(make_sources(spark)).warehouse
    daily = {(r.aircraft_id, str(r.date_code)): (r.flight_hours, r.flight_cycles) for r in wh.fact_flight_daily.collect()}
    assert daily[("XY-AAA", "2024-01-12")] == (D("0.00"), 0)
    assert daily[("XY-AAA", "2024-01-31")] == (D("1.50"), 1)
    assert daily[("XY-BBB", "2024-02-05")] == (D("2.50"), 2)


def test_overlap_rule_drops_earlier_flights_of_a_chain(spark):
    marked = fl.annotate_flights(make_sources(spark).flights)
    rejected = sorted(r.flight_id for r in marked.where(~F.col("kept")).collect())
    assert rejected == ["f6", "f7"]


def test_reject_log(spark):
    wh = build_warehouse(make_sources(spark)).warehouse
    got = sorted((r.rule, r.aircraft_id, r.reporteur_id) for r in wh.reject_log.collect())
    assert got == [("overlap", "XY-BBB", None), ("overlap", "XY-BBB", None), ("unknown_aircraft", "XY-ZZZ", 2)]
    nexts = sorted((str(r.departure), str(r.next_departure)) for r in wh.reject_log.where("rule = 'overlap'").collect())
    assert nexts == [("2024-02-05 08:00:00", "2024-02-05 09:00:00"), ("2024-02-05 09:00:00", "2024-02-05 10:30:00")]


def test_dim_reporteur_and_range(spark):
    wh = build_warehouse(make_sources(spark)).warehouse
    assert rows(wh.dim_reporteur, "reporteur_id") == [(1, "MAREP", "BCN"), (2, "PIREP", ""), (3, "MAREP", "")]
    assert rows(wh.dim_month, "month_code") == [("2024-01", 2024), ("2024-02", 2024)]


def test_unknown_aircraft_flight_is_an_orphan(spark):
    flights = FLIGHTS + [("f10", "XY-ZZZ", "01-15 08:00", "01-15 09:00", "01-15 08:00", "01-15 09:00", False)]
    wh = build_warehouse(make_sources(spark, flights=flights)).warehouse
    orphans = {(r.child_table, r.reference, r.key_value) for r in foreign_key_problems(wh.tables()).collect()}
    assert ("fact_flight_daily", "dim_aircraft", "XY-ZZZ") in orphans
    assert ("fact_flight_monthly", "dim_aircraft", "XY-ZZZ") in orphans


def test_slot_in_a_month_without_flights_is_an_orphan(spark):
    slots = SLOTS + [(3, "XY-AAA", "06-01 00:00", "06-02 00:00", True)]
    wh = build_warehouse(make_sources(spark, slots=slots)).warehouse
    orphans = {(r.child_table, r.reference, r.key_value) for r in foreign_key_problems(wh.tables()).collect()}
    assert orphans == {("fact_flight_monthly", "dim_month", "2024-06")}


def test_reporteur_with_two_classes_is_a_duplicate(spark):
    reports = REPORTS + [(7, "XY-AAA", "PIREP", 1, "01-16")]
    wh = build_warehouse(make_sources(spark, reports=reports)).warehouse
    problems = {(r.table_name, r.problem, r.key_value, r.rows) for r in primary_key_problems(wh.tables()).collect()}
    assert problems == {
        ("dim_reporteur", "duplicate", "1", 2),
        ("fact_logbook", "duplicate", "XY-AAA|2024-01|1", 2),
    }


def test_equal_departures_reject_the_earlier_arrival(spark):
    flights = FLIGHTS + [("f10", "XY-BBB", "02-05 12:00", "02-05 13:30", "02-05 12:00", "02-05 13:30", False)]
    marked = fl.annotate_flights(make_sources(spark, flights=flights).flights)
    rejected = sorted(r.flight_id for r in marked.where(~F.col("kept")).collect())
    assert rejected == ["f6", "f7", "f9"]


def test_one_second_over_fifteen_minutes_is_a_delay(spark):
    flights = [("f1", "XY-AAA", "01-10 08:00", "01-10 10:00", "01-10 08:15", "01-10 10:15:01", False)] + FLIGHTS[1:]
    wh = build_warehouse(make_sources(spark, flights=flights)).warehouse
    jan = wh.fact_flight_monthly.where("aircraft_id = 'XY-AAA'").first()
    assert jan.delays == 3


def test_null_cancelled_fails_and_names_the_row(spark):
    flights = [("f1", "XY-AAA", "01-10 08:00", "01-10 10:00", "01-10 08:15", "01-10 10:15", None)] + FLIGHTS[1:]
    sources = make_sources(spark, flights=flights)
    problems = [tuple(r) for r in fl.flight_problems(sources.flights).collect()]
    assert [p[:3] for p in problems] == [("null_cancelled", "f1", "XY-AAA")]
    with pytest.raises((PySparkException, Py4JJavaError), match="f1"):
        build_warehouse(sources).warehouse.fact_flight_daily.collect()


def test_reject_on_identical_rows_keeps_one(spark):
    flights = FLIGHTS + [FLIGHTS[8]]
    marked = fl.annotate_flights(make_sources(spark, flights=flights).flights)
    assert marked.where("flight_id = 'f9' AND kept").count() == 1
    assert marked.where("flight_id = 'f9' AND NOT kept").count() == 1
