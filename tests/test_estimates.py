"""Sketch-based estimates stay within their promised error of the exact answers."""

from __future__ import annotations

import os

from hangar import jobs
from hangar.plans.warehouse import WAREHOUSE_SQL_CTES
from sql_compare import duckdb_result

EXACT_ENGINEERS_SQL = f"""WITH {WAREHOUSE_SQL_CTES}
SELECT coalesce(m.airport, ''), CAST(year(k.reportingdate) AS INTEGER), count(*), count(DISTINCT k.reporteurid)
FROM kept_reports k LEFT JOIN maintenance_staff m ON m.reporteurid = k.reporteurid
WHERE k.reporteurclass = 'MAREP' AND k.reporteurid IS NOT NULL GROUP BY 1, 2"""

DELAYS_SQL = f"""WITH {WAREHOUSE_SQL_CTES}
SELECT a.manufacturer, CAST(year(f.scheduleddeparture) AS INTEGER),
  CAST(epoch_us(f.actualarrival) - epoch_us(f.scheduledarrival) AS DOUBLE) / 60000000
FROM annotated_flights f JOIN dim_aircraft a ON a.aircraft_id = f.aircraftregistration
WHERE f.kept AND f.cancelled = false"""


def test_engineers_per_airport_within_five_percent(spark, data_dir):
    table_dir = os.path.join(data_dir, "sf0.01")
    exact = {(a, y): (r, n) for a, y, r, n in duckdb_result(EXACT_ENGINEERS_SQL, table_dir)[1]}
    got = {(r.airport_code, r.year): (r.reports, r.reporteur_estimate) for r in jobs.approx_reporteurs_per_airport(spark, table_dir).collect()}
    assert set(got) == set(exact)
    for key, (reports, n) in exact.items():
        assert got[key][0] == reports
        assert abs(got[key][1] - n) <= 0.05 * n


def test_delay_percentiles_have_close_ranks(spark, data_dir):
    table_dir = os.path.join(data_dir, "sf0.01")
    groups: dict = {}
    for manufacturer, year, d in duckdb_result(DELAYS_SQL, table_dir)[1]:
        groups.setdefault((manufacturer, year), []).append(d)
    for row in jobs.approx_delay_percentiles(spark, table_dir).collect():
        values = sorted(groups[(row.manufacturer, row.year)])
        n = len(values)
        assert row.flights == n
        assert row.p50 <= row.p90 <= row.p99
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, f"{value} is not a delay of the group"
            assert min(abs(r - q * n) for r in ranks) <= max(1.0, 0.01 * n)
