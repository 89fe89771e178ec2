"""Recurring defects, defect rates after revisions, delay causes, hangar space and spare aircraft, worked out by hand."""

from __future__ import annotations

from fleet_data import AIRCRAFT, day, make_sources, ts
from hangar import schemas
from hangar.plans import capacity, defects, reliability


def flight(name, aircraft, start, end, origin="BCN", target="LIS", cancelled=False, code=None, scheduled=None):
    """A flight on time, unless ``scheduled`` gives other times than the actual ones."""
    planned = scheduled or (start, end)
    actual = (None, None) if cancelled else (ts(start), ts(end))
    return (name, aircraft, ts(planned[0]), ts(planned[1]), *actual, origin, target, code, cancelled, 100, ts(start))


def slot(number, aircraft, start, end, kind="Maintenance", airport="BCN"):
    return (number, aircraft, ts(start), ts(end), True, kind, airport)


def report(number, aircraft, date, chapter="21-10", reporteur=1):
    return (number, aircraft, "MAREP", reporteur, day(date), chapter, "made-up text")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_recurring_defects(spark):
    reports = [
        report(1, "XY-AAA", "01-01"), report(2, "XY-AAA", "01-11", "21-99", 2), report(2, "XY-AAA", "01-11", "21-99", 2),
        report(3, "XY-AAA", "01-21", "2110", None), report(4, "XY-AAA", "01-21"),
        # Eleven days later a new series begins, too short to count.
        report(5, "XY-AAA", "02-01"), report(6, "XY-AAA", "02-02"),
        # Another system, another aircraft, an unknown aircraft, no system.
        report(7, "XY-AAA", "01-02", "32-10"), report(8, "XY-BBB", "01-02"),
        *[report(n, "XY-ZZZ", "01-02") for n in (10, 11, 12)], *[report(n, "XY-AAA", "01-02", "x21") for n in (13, 14, 15)],
        report(16, "XY-AAA", "01-02", None),
    ]
    s = make_sources(spark)
    table = spark.createDataFrame(reports, schemas.POSTFLIGHT_REPORTS)
    assert rows(defects.recurring_defects(table, s.aircraft)) == [("XY-AAA", "21", day("01-01"), day("01-21"), 4, 2)]
    longer = rows(defects.recurring_defects(table, s.aircraft, longest_gap=11))
    assert longer == [("XY-AAA", "21", day("01-01"), day("02-02"), 6, 2)]
    assert rows(defects.recurring_defects(table.limit(0), s.aircraft)) == []


def test_defects_since_revision(spark):
    flights = [
        flight("before any revision", "XY-AAA", "01-01 08:00", "01-01 10:00"),
        flight("on its last day", "XY-AAA", "01-05 20:00", "01-05 23:00"),
        flight("first day after", "XY-AAA", "01-06 08:00", "01-06 12:00"),
        flight("the same day", "XY-AAA", "01-06 12:00", "01-06 18:00"),
        flight("at ten hours", "XY-AAA", "01-07 08:00", "01-07 09:00"),
        flight("second revision ends", "XY-AAA", "01-09 08:00", "01-09 10:00"),
        flight("starts again", "XY-AAA", "01-10 08:00", "01-10 09:00"),
        flight("cancelled", "XY-AAA", "01-20 08:00", "01-20 09:00", cancelled=True),
        flight("never revised", "XY-BBB", "01-10 08:00", "01-10 09:00"),
    ]
    slots = [
        slot(1, "XY-AAA", "01-02 00:00", "01-05 12:00", "Revision"), slot(2, "XY-AAA", "01-08 00:00", "01-09 06:00", "Revision"),
        slot(3, "XY-AAA", "01-07 00:00", "01-06 06:00", "Revision"), slot(4, "XY-AAA", "01-05 00:00", "01-06 06:00"),
    ]
    reports = [
        report(1, "XY-AAA", "01-05"), report(2, "XY-AAA", "01-06"), report(2, "XY-AAA", "01-06"), report(3, "XY-AAA", "01-08"),
        # The cancelled flight still belongs to the flights' period; the day after it doesn't.
        report(4, "XY-AAA", "01-20"), report(5, "XY-AAA", "01-21"),
    ]
    s = make_sources(spark)
    tables = [
        spark.createDataFrame(data, schema)
        for data, schema in ((flights, schemas.FLIGHT_LEGS), (slots, schemas.MAINTENANCE_SLOTS), (reports, schemas.POSTFLIGHT_REPORTS))
    ]
    got = rows(defects.defects_since_revision(*tables, s.aircraft, band_hours=5))
    # Band 0: 10 h on 6 January and 1 h on the 10th; band 10: 1 h on the 7th, 2 h on the 9th and the report of the 8th.
    assert got == [("A320", 0, 11.0, 2, 2000 / 11), ("A320", 10, 3.0, 1, 1000 / 3)]


def test_delay_causes(spark):
    def late(name, aircraft, planned, actual, code):
        return flight(name, aircraft, *actual, code=code, scheduled=planned)

    root = (("01-01 08:00", "01-01 09:00"), ("01-01 09:00", "01-01 10:00"))
    flights = [
        late("root", "XY-AAA", *root, "93"), late("delivered again", "XY-AAA", *root, "41"), late("no code", "XY-AAA", *root, "4"),
        late("knock-on", "XY-AAA", ("01-01 09:30", "01-01 10:30"), ("01-01 10:00", "01-01 11:00"), "11"),
        late("new root", "XY-AAA", ("01-02 09:30", "01-02 10:30"), ("01-02 10:00", "01-02 11:00"), "41\n"),
        late("other maker", "XY-BBB", ("01-02 09:30", "01-02 10:30"), ("01-02 10:00", "01-02 11:00"), "41"),
        late("unregistered", "XY-ZZZ", ("01-02 09:30", "01-02 10:30"), ("01-02 10:00", "01-02 11:00"), "41"),
    ]
    got = reliability.delay_causes(spark.createDataFrame(flights, schemas.FLIGHT_LEGS), make_sources(spark).aircraft)
    assert rows(got) == [
        ("Airbus", 2024, "41", 1, 1, 60.0, 30.0), ("Airbus", 2024, "unknown", 1, 0, 30.0, 0.0), ("Boeing", 2024, "41", 1, 0, 30.0, 0.0),
    ]


def test_hangar_occupancy(spark):
    slots = [
        # Two aircraft over the turn of the month; the second leaves as the third comes.
        slot(1, "XY-AAA", "01-30 00:00", "02-03 00:00"), slot(2, "XY-AAB", "01-31 12:00", "02-02 00:00"),
        slot(3, "XY-BBB", "02-02 00:00", "02-02 12:00"),
        # The first aircraft again: overlapping, then touching.
        slot(4, "XY-AAA", "01-31 00:00", "02-01 00:00"), slot(5, "XY-AAA", "02-03 00:00", "02-04 00:00"),
        slot(6, "unregistered", "03-31 00:00", "04-01 00:00", airport="LIS"),
        slot(7, "XY-AAA", "05-01 00:00", "05-01 00:00"), slot(8, "XY-AAA", "05-01 00:00", "05-02 00:00", airport=""),
        slot(9, None, "05-01 00:00", "05-02 00:00"), slot(10, "XY-AAA", "05-01 00:00", "05-02 00:00", airport=None),
    ]
    table = spark.createDataFrame(slots, schemas.MAINTENANCE_SLOTS)
    assert rows(capacity.hangar_occupancy(table)) == [
        ("BCN", "2024-01", 2, 2, ts("01-31 12:00"), 2.5),
        ("BCN", "2024-02", 3, 2, ts("02-01 00:00"), 4.5),
        ("LIS", "2024-03", 1, 1, ts("03-31 00:00"), 1.0),
    ]
    assert rows(capacity.hangar_occupancy(table.limit(0))) == []


def test_avoidable_cancellations(spark):
    fleet = [*AIRCRAFT, *[(f"XY-S{n}", "MSN", "A320", "Airbus") for n in range(1, 10)]]
    arrives = ("01-01 08:00", "01-01 10:00", "LIS", "BCN")
    flights = [
        flight("cancelled", "XY-AAA", "01-03 10:00", "01-03 12:00", cancelled=True),
        flight("cancelled", "XY-AAA", "01-03 10:00", "01-03 12:00", cancelled=True),
        flight("other model", "XY-BBB", "01-03 10:00", "01-03 12:00", cancelled=True),
        flight("its own aircraft", "XY-AAA", *arrives),
        # Spares: idle for days without a later flight; away again just in time; landed just in time, after an overlapping flight.
        flight("1", "XY-S1", *arrives),
        flight("2", "XY-S2", *arrives), flight("2 leaves", "XY-S2", "01-03 12:00", "01-03 13:00"),
        flight("3", "XY-S3", "01-03 08:00", "01-03 10:00", "LIS", "BCN"), flight("3 overlaps", "XY-S3", "01-03 07:00", "01-03 09:00", "BCN", "LIS"),
        # No spares: busy a minute too long, in maintenance, elsewhere, place unknown, never flown, other model.
        flight("4", "XY-S4", *arrives), flight("4 leaves", "XY-S4", "01-03 11:59", "01-03 13:00"),
        flight("5", "XY-S5", *arrives), flight("6", "XY-S6", *arrives), flight("6 leaves", "XY-S6", "01-02 11:00", "01-02 13:00"),
        flight("7", "XY-S7", *arrives), flight("7 lands nowhere", "XY-S7", "01-02 11:00", "01-02 13:00", "BCN", None),
        flight("other", "XY-AAB", *arrives),
        # Maintenance that is over doesn't move an aircraft.
        flight("9", "XY-S9", *arrives),
    ]
    slots = [
        slot(1, "XY-S5", "01-03 11:00", "01-05 00:00"), slot(2, "XY-S8", "01-01 00:00", "01-02 00:00"),
        slot(3, "XY-S9", "01-02 00:00", "01-03 10:00", airport="LIS"), slot(4, "XY-S1", "01-04 00:00", "01-03 11:00"),
    ]
    s = make_sources(spark, aircraft=fleet)
    legs = spark.createDataFrame(flights, schemas.FLIGHT_LEGS)
    got = capacity.avoidable_cancellations(legs, spark.createDataFrame(slots, schemas.MAINTENANCE_SLOTS), s.aircraft)
    span = ("BCN", ts("01-03 10:00"), ts("01-03 12:00"))
    assert rows(got) == [("cancelled", "XY-AAA", *span, 4), ("other model", "XY-BBB", *span, 0)]
