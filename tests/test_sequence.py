"""The day-bucketed ordered scans against brute-force answers."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from hangar.operators.intervals import merged_periods, overlapping_pairs
from hangar.operators.sequence import interval_islands, next_row, next_start

SCHEMA = StructType(
    [
        StructField("k", StringType()),
        StructField("id", LongType()),
        StructField("s", TimestampNTZType()),
        StructField("e", TimestampNTZType()),
    ]
)


def random_intervals(seed: int, n: int = 400):
    """Made-up intervals; key 'hot' holds most rows and many cross midnight."""
    rng = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        key = "hot" if rng.random() < 0.6 else rng.choice(["a", "b", "c"])
        start = base + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 20, 15))
        length = dt.timedelta(minutes=rng.choice([0, 15, 30, 90, 300, 1500]))
        rows.append((key, i, start, start + length))
    rows += [rows[0], rows[1]]  # repeated rows
    return rows


def brute_next(rows):
    out = {}
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[2], r[3], r[1]))
        for i, r in enumerate(ordered):
            out.setdefault(r[1], []).append(ordered[i + 1][2] if i + 1 < len(ordered) else None)
    return {k: sorted(v, key=lambda x: (x is None, x)) for k, v in out.items()}


def brute_islands(rows, touching: bool):
    """Connected components by pairwise links (union-find), returned as sorted membership."""
    parent = list(range(len(rows)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, a in enumerate(rows):
        for j, b in enumerate(rows):
            if i < j and a[0] == b[0]:
                linked = (a[2] <= b[3] and b[2] <= a[3]) if touching else (a[2] < b[3] and b[2] < a[3])
                if linked:
                    parent[find(i)] = find(j)
    groups = {}
    for i, r in enumerate(rows):
        groups.setdefault(find(i), []).append(r)
    return sorted((g[0][0], min(r[2] for r in g), max(r[3] for r in g), len(g)) for g in groups.values())


def test_next_start_matches_brute_force(spark):
    rows = random_intervals(1)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {}
    for r in next_start(df, "k", "s", ["s", "e", "id"], out="nxt").collect():
        got.setdefault(r.id, []).append(r.nxt)
    got = {k: sorted(v, key=lambda x: (x is None, x)) for k, v in got.items()}
    assert got == brute_next(rows)


def test_islands_match_brute_force(spark):
    rows = random_intervals(2)
    df = spark.createDataFrame(rows, SCHEMA)
    for touching in (True, False):
        labelled = interval_islands(df, "k", "s", "e", ["s", "e", "id"], merge_touching=touching, out="isl")
        got = sorted(
            (r.k, r.start, r.end, r.n)
            for r in labelled.groupBy("k", "isl").agg({"s": "min", "e": "max", "*": "count"})
            .toDF("k", "isl", "start", "end", "n").collect()
        )
        assert got == brute_islands(rows, touching)


def test_merged_periods_are_disjoint_and_not_longer(spark):
    rows = random_intervals(3)
    df = spark.createDataFrame(rows, SCHEMA)
    periods = sorted(tuple(r) for r in merged_periods(df, "k", "s", "e", ["id"]).select("k", "period_start", "period_end", "rows").collect())
    for (k1, _, e1, _), (k2, s2, _, _) in zip(periods, periods[1:]):
        if k1 == k2:
            assert s2 > e1
    assert sum(p[3] for p in periods) == len(rows)


def test_overlapping_pairs_match_brute_force(spark):
    left_rows = random_intervals(4, 150)
    right_rows = [(k, i + 10_000, s, e) for k, i, s, e in random_intervals(5, 60)]
    left = spark.createDataFrame(left_rows, SCHEMA).toDF("lk", "lid", "ls", "le")
    right = spark.createDataFrame(right_rows, SCHEMA).toDF("rk", "rid", "rs", "re")
    got = sorted((r.lid, r.rid) for r in overlapping_pairs(left, right, "lk", "rk", ("ls", "le"), ("rs", "re")).collect())
    want = sorted(
        (a[1], b[1]) for a in left_rows for b in right_rows if a[0] == b[0] and a[2] < b[3] and b[2] < a[3]
    )
    assert got == want


def test_next_start_on_some_days_uses_all_rows_for_boundaries(spark):
    rows = random_intervals(6)
    df = spark.createDataFrame(rows, SCHEMA)
    chosen_days = {r[2].date() for r in rows[::7]}
    subset = df.where(F.to_date("s").isin(sorted(chosen_days)))
    got = {}
    for r in next_start(subset, "k", "s", ["s", "e", "id"], out="nxt", all_rows=df).collect():
        got.setdefault(r.id, []).append(r.nxt)
    want = brute_next(rows)
    for key, values in got.items():
        assert sorted(values, key=lambda x: (x is None, x)) == want[key]


def test_hour_buckets_give_the_same_answers(spark):
    rows = random_intervals(8)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {}
    for r in next_start(df, "k", "s", ["s", "e", "id"], out="nxt", unit="hour").collect():
        got.setdefault(r.id, []).append(r.nxt)
    assert {k: sorted(v, key=lambda x: (x is None, x)) for k, v in got.items()} == brute_next(rows)
    labelled = interval_islands(df, "k", "s", "e", ["s", "e", "id"], merge_touching=False, out="isl", unit="hour")
    islands = sorted(
        (r.k, r.start, r.end, r.n)
        for r in labelled.groupBy("k", "isl").agg({"s": "min", "e": "max", "*": "count"})
        .toDF("k", "isl", "start", "end", "n").collect()
    )
    assert islands == brute_islands(rows, False)


def test_next_row_carries_the_following_row(spark):
    rows = random_intervals(9)
    df = spark.createDataFrame(rows, SCHEMA).dropDuplicates(["k", "id"])
    unique = sorted({(r[0], r[1]): r for r in rows}.values(), key=lambda r: (r[0], r[2], r[3], r[1]))
    want = {}
    for i, r in enumerate(unique):
        nxt = unique[i + 1] if i + 1 < len(unique) and unique[i + 1][0] == r[0] else None
        want[r[1]] = (nxt[1], nxt[3]) if nxt else (None, None)
    got = {
        r.id: (r.next_id, r.next_e)
        for r in next_row(df, "k", "s", ["s", "e", "id"], ["id", "e"]).collect()
    }
    assert got == want
