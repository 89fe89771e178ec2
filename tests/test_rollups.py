"""Roll-ups of the made-up fleet against values worked out by hand.

Airbus flew 7.5 hours in 4 flights in January; XY-AAB only stood in
maintenance, but counts as an aircraft. Boeing kept 2.5 hours in 2 flights.
"""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from fleet_data import make_sources
from hangar.plans import olap
from hangar.plans.warehouse import build_warehouse


@pytest.fixture()
def warehouse(spark):
    return build_warehouse(make_sources(spark)).warehouse


def _row(rollup, member, period):
    rows = [r.asDict() for r in rollup.where((F.col("member") == member) & (F.col("period") == period)).collect()]
    assert len(rows) == 1
    return rows[0]


def test_hours_and_cycles(warehouse):
    row = _row(olap.rollup_hours_cycles(warehouse), "Airbus", "2024")
    assert (row["total_hours"], row["total_cycles"], row["aircraft"]) == (D("7.50"), 4, 2)
    assert (row["fh"], row["to"]) == (D("3.75"), D("2.00"))


def test_availability(warehouse):
    """1.5 scheduled and 2 unscheduled days over two aircraft, in a month of 31 days."""
    row = _row(olap.rollup_availability(warehouse), "Airbus", "2024-01")
    assert [row[k] for k in ("ADOSS", "ADOSU", "ADOS", "ADIS")] == [D("0.75"), D("1.00"), D("1.75"), D("29.25")]


def test_report_rates(warehouse):
    """Two maintenance reports and one pilot report in January."""
    row = _row(olap.rollup_report_rates(warehouse), "Airbus", "2024-01")
    assert [row[k] for k in olap.RATE_COLUMNS] == [400, 75, 133, 25, 267, 50]


# Made up: XY-AAA flies for 36 seconds, 0.01 hours, and has 120 reports; 12,000,000 reports per 1,000 hours don't fit decimal(10,3).
BARELY_FLOWN = [
    ("f1", "XY-AAA", "01-10 08:00", "01-10 08:01", "01-10 08:00:00", "01-10 08:00:36", False),
    ("f2", "XY-BBB", "01-11 08:00", "01-11 10:00", "01-11 08:00", "01-11 10:00", False),
]
BUSY_REPORTS = [(i, "XY-AAA", "MAREP", 1, "01-10") for i in range(120)] + [(200, "XY-BBB", "MAREP", 1, "01-11")]


@pytest.fixture()
def barely_flown(spark):
    return build_warehouse(make_sources(spark, flights=BARELY_FLOWN, slots=[(1, "XY-BBB", "01-20 00:00", "01-21 00:00", True)], reports=BUSY_REPORTS)).warehouse


def test_airport_rates_of_an_aircraft_that_barely_flew(barely_flown):
    """The hourly rate too large for its column is NULL; the row, its cycle rate and all other rows stay."""
    rates = olap.maintenance_rates_by_airport(barely_flown)
    assert dict(rates.dtypes)["MRRh"] == "decimal(10,3)"
    rows = {r.member: (r.MRRh, r.MRRc) for r in rates.where("aircraft_level = 'aircraft'").collect()}
    assert rows == {"XY-AAA": (None, D("12000.00")), "XY-BBB": (D("500.000"), D("100.00"))}


def test_report_rates_of_an_aircraft_that_barely_flew(barely_flown):
    """By month and year the same holds, and the rates that fit stay."""
    rollup = olap.rollup_report_rates(barely_flown)
    for period in ("2024-01", "2024"):
        row = _row(rollup, "XY-AAA", period)
        assert [row[k] for k in olap.RATE_COLUMNS] == [None, 12000, 0, 0, None, 12000]
        row = _row(rollup, "XY-BBB", period)
        assert [row[k] for k in olap.RATE_COLUMNS] == [500, 100, 0, 0, 500, 100]
