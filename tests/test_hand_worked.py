"""Delay classes, manufacturer labels and engineers' report rates of the made-up fleet, worked out by hand."""

from __future__ import annotations

from fleet_data import REPORTS, make_sources
from hangar.plans import olap
from hangar.plans.warehouse import build_warehouse


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_maintenance_rates_by_airport(spark):
    """Airbus flew 7.5 hours in 4 flights, all by XY-AAA; Boeing 2.5 hours in 2. One engineer has no known airport."""
    reports = [*REPORTS, (7, "XY-AAB", "MAREP", 9, "01-12")]
    warehouse = build_warehouse(make_sources(spark, reports=reports)).warehouse
    found = {tuple(row)[:3]: tuple(row)[3:] for row in olap.maintenance_rates_by_airport(warehouse).collect()}
    assert found == {
        ("BCN", "aircraft", "XY-AAA"): (267, 50),
        ("BCN", "model", "A320"): (267, 50),
        ("BCN", "manufacturer", "Airbus"): (267, 50),
        ("LIS", "aircraft", "XY-AAB"): (None, None),
        ("LIS", "model", "A321"): (None, None),
        ("LIS", "manufacturer", "Airbus"): (133, 25),
        ("", "aircraft", "XY-BBB"): (400, 50),
        ("", "model", "B737"): (400, 50),
        ("", "manufacturer", "Boeing"): (400, 50),
    }
