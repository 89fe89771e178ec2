"""Small hand-made fleet tables for the tests.

Every row here is made up for the tests. Times are in 2024; aircraft are
XY-AAA and XY-AAB (Airbus) and XY-BBB (Boeing); staff 1 works at BCN and 9 at
LIS. Expected values were worked out by hand from the business rules.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hangar import schemas
from hangar.sources.readers import FleetSources


def ts(text: str | None) -> dt.datetime | None:
    """'MM-DD HH:MM[:SS]' in 2024."""
    if text is None:
        return None
    day, clock = text.split(" ")
    month, dom = (int(x) for x in day.split("-"))
    parts = [int(x) for x in clock.split(":")] + [0]
    return dt.datetime(2024, month, dom, parts[0], parts[1], parts[2])


def day(text: str) -> dt.date:
    month, dom = (int(x) for x in text.split("-"))
    return dt.date(2024, month, dom)


# (id, aircraft, scheduled dep, scheduled arr, actual dep, actual arr, cancelled)
FLIGHTS = [
    ("f1", "XY-AAA", "01-10 08:00", "01-10 10:00", "01-10 08:15", "01-10 10:15", False),
    ("f2", "XY-AAA", "01-10 12:00", "01-10 14:00", "01-10 14:30", "01-10 12:30", False),
    ("f3", "XY-AAA", "01-11 08:00", "01-11 10:00", "01-11 14:00", "01-11 16:00", False),
    ("f4", "XY-AAA", "01-12 08:00", "01-12 10:00", None, None, True),
    ("f5", "XY-AAA", "01-31 23:50", "02-01 01:20", "02-01 00:10", "02-01 01:40", False),
    ("f6", "XY-BBB", "02-05 08:00", "02-05 10:00", "02-05 08:00", "02-05 10:00", False),
    ("f7", "XY-BBB", "02-05 09:00", "02-05 11:00", "02-05 09:00", "02-05 11:00", False),
    ("f8", "XY-BBB", "02-05 10:30", "02-05 12:00", "02-05 10:30", "02-05 12:00", False),
    ("f9", "XY-BBB", "02-05 12:00", "02-05 13:00", "02-05 12:00", "02-05 13:00", False),
]

# (slot id, aircraft, start, end, programmed)
SLOTS = [
    (1, "XY-AAA", "01-20 00:00", "01-21 12:00", True),
    (2, "XY-AAB", "01-31 12:00", "02-02 12:00", False),
]

# (work order, aircraft, class, reporteur, date)
REPORTS = [
    (1, "XY-AAA", "MAREP", 1, "01-10"),
    (2, "XY-AAA", "MAREP", 1, "01-15"),
    (3, "XY-AAA", "PIREP", 2, "01-20"),
    (4, "XY-BBB", "MAREP", 3, "02-05"),
    (5, "XY-BBB", "PIREP", 2, "02-06"),
    (6, "XY-ZZZ", "PIREP", 2, "03-01"),
]

AIRCRAFT = [
    ("XY-AAA", "MSN 0001", "A320", "Airbus"),
    ("XY-AAB", "MSN 0002", "A321", "Airbus"),
    ("XY-BBB", "MSN 0003", "B737", "Boeing"),
]

STAFF = [(1, "BCN"), (9, "LIS")]


def flight_rows(flights=FLIGHTS):
    rows = []
    for fid, reg, sdep, sarr, adep, aarr, cancelled in flights:
        rows.append(
            (fid, reg, ts(sdep), ts(sarr), ts(adep), ts(aarr), "AAA", "BBB", None, cancelled, 100, ts(sdep))
        )
    return rows


def make_sources(spark: SparkSession, flights=FLIGHTS, slots=SLOTS, reports=REPORTS, aircraft=AIRCRAFT, staff=STAFF) -> FleetSources:
    def frame(rows, schema) -> DataFrame:
        return spark.createDataFrame(rows, schema)

    slot_rows = [(sid, reg, ts(a), ts(b), prog, "Maintenance", "BCN") for sid, reg, a, b, prog in slots]
    report_rows = [(wo, reg, cls, rid, day(d) if d else None, "21-10", "made-up text") for wo, reg, cls, rid, d in reports]
    return FleetSources(
        flights=frame(flight_rows(flights), schemas.FLIGHT_LEGS),
        slots=frame(slot_rows, schemas.MAINTENANCE_SLOTS),
        reports=frame(report_rows, schemas.POSTFLIGHT_REPORTS),
        aircraft=frame(list(aircraft), schemas.AIRCRAFT_REGISTRY),
        staff=frame(list(staff), schemas.MAINTENANCE_STAFF),
    )
