"""Stretches between groundings, delay chains, restatements, fleet status and rule audits, worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleet_data import AIRCRAFT, day, make_sources, ts
from hangar import schemas
from hangar.operators.sequence import latest_value
from hangar.plans import audit, fleet, reliability, restatements


def leg(name, aircraft, scheduled, actual, cancelled=False):
    """A flight of 'MM-DD HH:MM' to 'HH:MM' on the same day, or given in full."""
    def span(text):
        if text is None:
            return None, None
        start, end = text.split(" to ")
        return start, end if " " in end else f"{start.split(' ')[0]} {end}"

    return (name, aircraft, *span(scheduled), *span(actual), cancelled)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_latest_value_crosses_days(spark):
    data = [("a", ts("01-01 10:00"), 1), ("a", ts("01-01 11:00"), None), ("a", ts("01-05 09:00"), None), ("a", ts("01-05 10:00"), 2),
            ("a", ts("01-06 10:00"), None), ("b", ts("01-06 10:00"), None)]
    df = spark.createDataFrame(data, "k string, at timestamp_ntz, v int")
    for inclusive, expected in ((True, [1, 1, 1, 2, 2, None]), (False, [None, 1, 1, 1, 2, None])):
        got = latest_value(df, "k", "at", ["at"], F.col("v"), "found", inclusive).orderBy("k", "at").collect()
        assert [row["found"] for row in got] == expected


def test_hours_between_groundings(spark):
    flights = [
        leg("before", "XY-AAA", "01-01 08:00 to 09:00", "01-01 08:00 to 09:00"),
        leg("starts with the grounding", "XY-AAA", "01-02 00:00 to 01:00", "01-02 00:00 to 01:00"),
        leg("during", "XY-AAA", "01-03 08:00 to 09:00", "01-03 08:00 to 09:00"),
        leg("at the end", "XY-AAA", "01-05 00:00 to 02:00", "01-05 00:00 to 02:00"),
        leg("weeks later", "XY-AAA", "02-20 08:00 to 08:30", "02-20 08:00 to 08:30"),
        leg("never grounded", "XY-BBB", "02-20 08:00 to 09:00", "02-20 08:00 to 09:00"),
        leg("cancelled", "XY-BBB", "02-21 08:00 to 09:00", None, True),
        leg("incomplete", "XY-BBB", "02-22 08:00 to 09:00", None),
    ]
    slots = [
        (1, "XY-AAA", "01-02 00:00", "01-03 00:00", False), (2, "XY-AAA", "01-03 00:00", "01-05 00:00", None),
        (3, "XY-AAA", "01-20 00:00", "01-25 00:00", True), (4, "XY-AAA", "03-01 00:00", "03-01 00:00", False),
        (5, "XY-AAA", "02-02 00:00", "02-01 00:00", False), (6, "XY-ZZZ", "02-02 00:00", "02-03 00:00", False),
    ]
    s = make_sources(spark, flights=flights, slots=slots)
    assert rows(reliability.hours_between_groundings(s.flights, s.slots, s.aircraft)) == sorted([
        ("XY-AAA", "A320", None, ts("01-02 00:00"), 1, 1.0),
        ("XY-AAA", "A320", ts("01-05 00:00"), ts("03-01 00:00"), 2, 2.5),
        ("XY-AAA", "A320", ts("03-01 00:00"), None, 0, 0.0),
        ("XY-AAB", "A321", None, None, 0, 0.0),
        ("XY-BBB", "B737", None, None, 1, 1.0),
    ], key=repr)


def test_delay_chains(spark):
    flights = [
        # A root whose delay is carried over midnight and then for two days.
        leg("root", "XY-AAA", "01-01 20:00 to 21:00", "01-01 22:00 to 23:00"),
        leg("knock-on", "XY-AAA", "01-01 22:30 to 23:30", "01-01 23:30 to 01-02 00:30"),
        leg("next day", "XY-AAA", "01-02 00:20 to 01:00", "01-03 08:00 to 09:00"),
        leg("day after", "XY-AAA", "01-03 08:30 to 09:30", "01-04 10:00 to 11:00"),
        # Late, but the flight before had landed by its scheduled departure.
        leg("new root", "XY-AAA", "01-04 11:00 to 12:00", "01-04 11:30 to 12:30"),
        leg("15 minutes are on time", "XY-AAA", "01-04 12:00 to 13:00", "01-04 12:30 to 13:15"),
        leg("after a flight on time", "XY-AAA", "01-04 13:00 to 14:00", "01-04 13:30 to 14:30"),
        leg("lasts no time", "XY-AAA", "01-04 14:10 to 14:20", "01-04 14:40 to 14:40"),
        leg("follows it", "XY-AAA", "01-04 14:20 to 15:00", "01-04 15:00 to 16:00"),
    ]
    assert rows(reliability.delay_chains(make_sources(spark, flights=flights).flights)) == sorted([
        ("XY-AAA", ts("01-01 22:00"), ts("01-04 11:00"), 4, 120.0, 60.0 + 32 * 60 + 25.5 * 60),
        ("XY-AAA", ts("01-04 11:30"), ts("01-04 12:30"), 1, 30.0, 0.0),
        ("XY-AAA", ts("01-04 13:30"), ts("01-04 16:00"), 2, 30.0, 60.0),
    ], key=repr)


def test_a_late_record_rejects_an_earlier_flight_only_now(spark):
    flights = [
        leg("first", "XY-AAA", "06-01 08:00 to 10:00", "06-01 08:00 to 10:30"),
        leg("arrived late", "XY-AAA", "06-01 10:00 to 11:00", "06-01 10:00 to 11:00"),
        leg("cancelled", "XY-AAA", "06-02 10:00 to 11:00", None, True),
        leg("unknown aircraft", "XY-ZZZ", "06-02 10:00 to 11:00", "06-02 10:00 to 11:00"),
        leg("other maker", "XY-BBB", "06-02 10:00 to 11:00", "06-02 10:00 to 11:00"),
    ]
    s = make_sources(spark, flights=flights)
    late = F.col("flight_id").isin("arrived late", "other maker")
    # The first moment of the next year is too late for the first report.
    recorded = F.when(late, F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz")).otherwise(F.col("recorded_at"))
    got = restatements.kpi_restatements(s.flights.withColumn("recorded_at", recorded), s.aircraft)
    assert rows(got) == [("Airbus", 2024, 2.5, 1.0, 1, 1, 1, 0, 1, 1), ("Boeing", 2024, 0.0, 1.0, 0, 1, 0, 0, 0, 0)]


def test_daily_fleet_status(spark):
    flights = [
        leg("first day", "XY-AAA", "01-01 08:00 to 09:00", "01-01 08:00 to 09:00"),
        leg("again", "XY-AAA", "01-01 10:00 to 11:00", "01-01 10:00 to 11:00"),
        leg("last day", "XY-BBB", "01-04 08:00 to 09:00", "01-04 08:00 to 09:00"),
        leg("cancelled", "XY-BBB", "01-06 08:00 to 09:00", None, True),
    ]
    slots = [
        (1, "XY-AAA", "01-01 12:00", "01-03 00:00", True), (2, "XY-AAA", "01-02 06:00", "01-02 07:00", False),
        (3, "XY-BBB", "01-04 07:00", "01-09 00:00", True), (4, "XY-AAC", "01-03 07:00", "01-03 07:00", True),
    ]
    s = make_sources(spark, flights=flights, slots=slots, aircraft=[*AIRCRAFT, ("XY-AAC", "MSN", "A320", "Airbus")])
    got = {(row["day"].day, row["model"]): tuple(row)[2:] for row in fleet.daily_fleet_status(s.flights, s.slots, s.aircraft).collect()}
    assert len(got) == 12
    assert [got[n, "A320"] for n in range(1, 5)] == [(2, 1, 0, 1), (2, 0, 1, 1), (2, 0, 0, 2), (2, 0, 0, 2)]
    assert [got[n, "B737"] for n in range(1, 5)] == [(1, 0, 0, 1)] * 3 + [(1, 1, 0, 0)]


def test_business_rules(spark):
    def slot(number, start, end, kind, airport="BCN", aircraft="XY-AAA"):
        return (number, aircraft, ts(start), ts(end), True, kind, airport)

    slots = [
        slot(1, "01-10 00:00", "01-20 00:00", "Revision"),
        slot(2, "01-10 00:00", "01-10 05:00", "Maintenance", "LIS"),   # within, equal start, other airport
        slot(3, "01-19 20:00", "01-20 00:00", "Maintenance"),          # within, equal end, same airport
        slot(4, "01-09 20:00", "01-10 00:00", "Maintenance", "LIS"),   # only touches
        slot(5, "01-19 20:00", "01-20 04:00", "Maintenance", "LIS"),   # the revision ends during it
        slot(6, "01-12 00:00", "01-12 01:00", "Maintenance", None),    # no airport
        slot(7, "01-12 00:00", "01-12 01:00", "Maintenance", "LIS", "XY-AAB"),
        slot(8, "02-01 00:00", "02-02 00:00", "Maintenance", ""),      # 24 hours are allowed
        slot(9, "02-01 00:00", "02-02 00:00:01", "Maintenance"),
        slot(10, "03-01 00:00", "04-01 00:00:01", "Revision"),
        slot(11, "03-02 00:00", "03-01 00:00", "Maintenance", "LIS"),  # ends before it starts
    ]
    reports = [
        (1, "XY-AAA", "PIREP", 1, day("01-01"), "21-10", None), (1, "XY-AAA", "pirep", 1, day("01-01"), "21-1", None),
        (2, "XY-AAA", None, 1, day("01-01"), None, None), (3, "XY-AAA", "MAREP", 1, day("01-01"), "21-10\n", None),
    ]
    s = make_sources(spark, flights=[leg(n, "XY-AAA", "01-01 08:00 to 09:00", None, True) for n in ("a", "a", "b", "c", "d")])
    code = F.when(F.col("flight_id") == "a", "9").when(F.col("flight_id") == "b", "93").when(F.col("flight_id") == "c", "٣٤")
    s = type(s)(
        s.flights.withColumn("delaycode", code), spark.createDataFrame(slots, schemas.MAINTENANCE_SLOTS),
        spark.createDataFrame(reports, schemas.POSTFLIGHT_REPORTS), s.aircraft, s.staff,
    )
    assert rows(audit.audit_business_rules(s)) == sorted([
        ("BR-2", "1", 2), ("BR-6", "1", 1), ("BR-6", "3", 1), ("BR-7", "a", 2), ("BR-7", "c", 1), ("BR-8", "1", 1),
        ("BR-10", "6", 1), ("BR-10", "8", 1), ("BR-13-airport", "2", 1), ("BR-13-overlap", "5", 1), ("BR-14", "9", 1), ("BR-14", "10", 1),
    ], key=repr)
