"""Repair suggestions against an edit distance worked out for every pair."""

from __future__ import annotations

import random
from collections import Counter

from fleet_data import make_sources
from hangar import schemas
from hangar.plans import repairs

CODES = ["XY-AAA", "XY-AAB", "xy-bbb", "XY -BBB", "ÉY-CC", "Q", "XY-DDDD"]


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(code: str) -> str:
    return "".join(c.upper() if "a" <= c <= "z" else c for c in code if c not in " \t\n\r")


def test_equals_edit_distance_to_every_code(spark):
    rng = random.Random(1)
    # Made-up registrations: codes with up to two random changes, and a few odd texts.
    found = ["", " ", "\t", "XY-AAA", "é", "Z" * 3000, "XY-AAA\n", None]
    for _ in range(400):
        code = list(rng.choice(CODES))
        for _ in range(rng.randrange(3)):
            place = rng.randrange(len(code) + 1)
            code[place:place + rng.randrange(2)] = rng.choice(["", "A", "b", " ", "É", "-"])
        found.append("".join(code))
    aircraft = [(code, "MSN", "model", "maker") for code in CODES]
    sources = make_sources(spark, slots=[], reports=[], aircraft=aircraft)
    slots = spark.createDataFrame([(i, r, None, None, None, None, None) for i, r in enumerate(found)], schemas.MAINTENANCE_SLOTS)
    sources = type(sources)(sources.flights.limit(0), slots, sources.reports, sources.aircraft, sources.staff)

    expected = set()
    for registration, rows in Counter(r for r in found if r is not None and r not in CODES).items():
        distance = {code: edits(plain(registration), plain(code)) for code in CODES}
        least = min(distance.values())
        candidates = [code for code in CODES if distance[code] == least] if least <= 1 else []
        match = {0: "format", 1: "typo"}.get(least, "none")
        expected.add((registration, match, len(candidates), candidates[0] if len(candidates) == 1 else None, 0, rows, 0))
    got = [tuple(row) for row in repairs.suggest_registration_repairs(sources).collect()]
    assert len(got) == len(expected) and set(got) == expected
    assert {row[1] for row in got} == {"format", "typo", "none"}
