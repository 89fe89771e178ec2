"""OLAP roll-ups of the warehouse by aircraft, model or manufacturer and by day, month or year.

Each roll-up is one ``groupingSets`` aggregation over a star join, labelled
with its aircraft level and time level. Ratios do not add up across levels,
so every KPI is recomputed at every level from exact sums and an exact
distinct aircraft count; the manufacturer-year rows therefore equal the
manufacturer-year KPI queries.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from hangar.functions.calendar import month_length
from hangar.functions.rounding import decimal_hundredths, rounded_ratio, sql_rounded_ratio
from hangar.plans.kpis import DAYS_PER_YEAR, punctuality, report_rates, with_availability
from hangar.plans.warehouse import WAREHOUSE_SQL_CTES, Warehouse, logbook_star, monthly_star

AIRCRAFT_LEVELS = {"aircraft": "aircraft_id", "model": "model", "manufacturer": "manufacturer"}
TIME_COLUMNS = {"day": "period_day", "month": "period_month", "year": "period_year"}
LEVEL_KEYS = ["aircraft_level", "time_level", "member", "period"]


def _with_periods(df: DataFrame, day: str | None, month: str) -> DataFrame:
    periods = {"period_month": F.col(month), "period_year": F.substring(F.col(month), 1, 4)}
    if day is not None:
        periods["period_day"] = F.date_format(F.col(day), "yyyy-MM-dd")
    return df.withColumns(periods)


def _flags(columns: Sequence[str]) -> list[Column]:
    """Grouping flags (0 when the column is grouped in the row's set), computed inside the aggregation."""
    return [F.grouping(c).alias(f"_g_{c}") for c in columns]


def _label(levels: dict[str, str]) -> tuple[Column, Column]:
    """(level name, member value) of the one level whose column is grouped in the row's set."""
    name = value = None
    for level, column in levels.items():
        grouped = F.col(f"_g_{column}") == 0
        name = F.when(grouped, F.lit(level)) if name is None else name.when(grouped, F.lit(level))
        value = F.when(grouped, F.col(column)) if value is None else value.when(grouped, F.col(column))
    return name, value


def level_rollup(df: DataFrame, time_levels: Sequence[str], aggregations: Sequence[Column]) -> DataFrame:
    """Aggregate ``df`` for every (aircraft level, time level) pair, labelled with LEVEL_KEYS."""
    aircraft_cols = list(AIRCRAFT_LEVELS.values())
    time_cols = [TIME_COLUMNS[t] for t in time_levels]
    sets = [[a, t] for a, t in itertools.product(aircraft_cols, time_cols)]
    grouped = df.groupingSets(sets, *aircraft_cols, *time_cols).agg(
        *aggregations, *_flags(aircraft_cols + time_cols)
    )
    aircraft_level, member = _label(AIRCRAFT_LEVELS)
    time_level, period = _label({t: TIME_COLUMNS[t] for t in time_levels})
    measures = [c for c in grouped.columns if c not in aircraft_cols and c not in time_cols and not c.startswith("_g_")]
    return grouped.select(
        aircraft_level.alias("aircraft_level"),
        time_level.alias("time_level"),
        member.alias("member"),
        period.alias("period"),
        *measures,
    )


def _hours_cycles(df: DataFrame, time_levels: Sequence[str]) -> DataFrame:
    sums = level_rollup(
        df,
        time_levels,
        [
            F.sum(decimal_hundredths("flight_hours")).alias("_h"),
            F.sum("flight_cycles").cast("long").alias("total_cycles"),
            F.count_distinct("aircraft_id").alias("aircraft"),
        ],
    )
    return sums.select(
        *LEVEL_KEYS,
        (F.col("_h") / F.lit(100)).cast(DecimalType(20, 2)).alias("total_hours"),
        "total_cycles",
        "aircraft",
        rounded_ratio("_h", F.col("aircraft") * F.lit(100), 2).alias("fh"),
        rounded_ratio("total_cycles", "aircraft", 2).alias("to"),
    )


def rollup_hours_cycles(warehouse: Warehouse) -> DataFrame:
    """Flight hours and take-offs as totals and per-aircraft averages at every level.

    Day rows come from the daily fact, month and year rows from the monthly fact.
    """
    daily = (
        warehouse.fact_flight_daily.join(warehouse.dim_aircraft, "aircraft_id")
        .join(F.broadcast(warehouse.dim_date), "date_code")
    )
    days = _hours_cycles(_with_periods(daily, "date_code", "month_code"), ["day"])
    months = _hours_cycles(_with_periods(monthly_star(warehouse), None, "month_code"), ["month", "year"])
    return days.unionByName(months)


AVAILABILITY_COLUMNS = ["ADIS", "ADOS", "ADOSS", "ADOSU", "DYR", "CNR", "TDR", "ADD"]


def rollup_availability(warehouse: Warehouse) -> DataFrame:
    """Availability and punctuality KPIs at every aircraft level, by month and by year.

    ADIS uses 365 days for a year and the calendar length for a month; a long
    slot counts wholly in its start month, so a month's ADIS may be negative.
    """
    star = _with_periods(monthly_star(warehouse), None, "month_code")
    sums = level_rollup(
        star,
        ["month", "year"],
        [
            F.count_distinct("aircraft_id").alias("n"),
            F.sum("flight_cycles").cast("long").alias("c"),
            F.sum(decimal_hundredths("adoss")).alias("s"),
            F.sum(decimal_hundredths("adosu")).alias("u"),
            F.sum("delays").cast("long").alias("d"),
            F.sum("cancellations").cast("long").alias("x"),
            F.sum("total_delay_minutes").cast("long").alias("m"),
        ],
    )
    period_days = F.when(F.col("time_level") == "year", F.lit(DAYS_PER_YEAR)).otherwise(month_length("period"))
    staged = sums.withColumns({"_n100": F.col("n") * F.lit(100), "_days": period_days})
    staged = with_availability(staged, "s", "u", "_n100", F.col("_days")).withColumns(punctuality("d", "x", "c", "m"))
    return staged.select(*LEVEL_KEYS, *AVAILABILITY_COLUMNS)


RATE_COLUMNS = ["RRh", "RRc", "PRRh", "PRRc", "MRRh", "MRRc"]


def _utilization_totals(warehouse: Warehouse) -> DataFrame:
    star = _with_periods(monthly_star(warehouse), None, "month_code")
    return level_rollup(
        star,
        ["month", "year"],
        [F.sum(decimal_hundredths("flight_hours")).alias("h"), F.sum("flight_cycles").cast("long").alias("c")],
    )


def rollup_report_rates(warehouse: Warehouse) -> DataFrame:
    """All, pilot (PIREP) and maintenance (MAREP) report rates at every aircraft level, by month and year."""
    logbook = _with_periods(logbook_star(warehouse, with_reporteur=True), None, "month_code")
    reports = level_rollup(
        logbook,
        ["month", "year"],
        [
            F.sum("logbook_entries").cast("long").alias("r"),
            F.sum(F.when(F.col("type") == "PIREP", F.col("logbook_entries")).otherwise(F.lit(0))).cast("long").alias("p"),
            F.sum(F.when(F.col("type") == "MAREP", F.col("logbook_entries")).otherwise(F.lit(0))).cast("long").alias("mr"),
        ],
    )
    joined = reports.join(_utilization_totals(warehouse), LEVEL_KEYS)
    rates = {
        **report_rates("r", "h", 100, "c"),
        **report_rates("p", "h", 100, "c", prefix="P"),
        **report_rates("mr", "h", 100, "c", prefix="M"),
    }
    return joined.select(*LEVEL_KEYS, *[rates[name].alias(name) for name in RATE_COLUMNS])


def maintenance_rates_by_airport(warehouse: Warehouse) -> DataFrame:
    """MAREP report rates per engineer airport and aircraft level, over all time.

    The denominators are the aircraft group's whole flight totals, not split by airport.
    """
    marep = logbook_star(warehouse, with_reporteur=True).where(F.col("type") == "MAREP")
    aircraft_cols = list(AIRCRAFT_LEVELS.values())
    level, member = _label(AIRCRAFT_LEVELS)

    numerators = (
        marep.groupingSets([["airport_code", c] for c in aircraft_cols], "airport_code", *aircraft_cols)
        .agg(F.sum("logbook_entries").cast("long").alias("mr"), *_flags(aircraft_cols))
        .select("airport_code", level.alias("aircraft_level"), member.alias("member"), "mr")
    )
    flights = warehouse.fact_flight_monthly.join(warehouse.dim_aircraft, "aircraft_id")
    denominators = (
        flights.groupingSets([[c] for c in aircraft_cols], *aircraft_cols)
        .agg(
            F.sum(decimal_hundredths("flight_hours")).alias("h"),
            F.sum("flight_cycles").cast("long").alias("c"),
            *_flags(aircraft_cols),
        )
        .select(level.alias("aircraft_level"), member.alias("member"), "h", "c")
    )
    joined = numerators.join(denominators, ["aircraft_level", "member"])
    rates = report_rates("mr", "h", 100, "c", prefix="M")
    return joined.select("airport_code", "aircraft_level", "member", rates["MRRh"].alias("MRRh"), rates["MRRc"].alias("MRRc"))


# Reference SQL (DuckDB dialect) over the source tables. DuckDB's GROUPING SETS
# and GROUPING() mirror the Spark plans; period labels are built the same way.


def _r(num: str, den: str, scale: int, precision: int = 10) -> str:
    return sql_rounded_ratio(num, den, scale, precision)


_SQL_LEVEL_LABELS = """
  CASE WHEN GROUPING(aircraft_id) = 0 THEN 'aircraft' WHEN GROUPING(model) = 0 THEN 'model' ELSE 'manufacturer' END AS aircraft_level,
  CASE WHEN GROUPING(aircraft_id) = 0 THEN aircraft_id WHEN GROUPING(model) = 0 THEN model ELSE manufacturer END AS member"""


def _sql_rollup(source: str, time_levels: Sequence[str], aggregates: str) -> str:
    time_cols = [TIME_COLUMNS[t] for t in time_levels]
    sets = ", ".join(f"({a}, {t})" for a, t in itertools.product(AIRCRAFT_LEVELS.values(), time_cols))
    time_label = " ".join(f"WHEN GROUPING({TIME_COLUMNS[t]}) = 0 THEN '{t}'" for t in time_levels)
    period = " ".join(f"WHEN GROUPING({TIME_COLUMNS[t]}) = 0 THEN {TIME_COLUMNS[t]}" for t in time_levels)
    return f"""SELECT {_SQL_LEVEL_LABELS},
  CASE {time_label} END AS time_level, CASE {period} END AS period, {aggregates}
FROM {source}
GROUP BY GROUPING SETS ({sets})"""


_SQL_PERIODS = """
monthly_periods AS (
  SELECT *, month_code AS period_month, substr(month_code, 1, 4) AS period_year FROM monthly_star
),
daily_periods AS (
  SELECT f.*, a.model, a.manufacturer, strftime(f.date_code, '%Y-%m-%d') AS period_day
  FROM fact_flight_daily f JOIN dim_aircraft a ON a.aircraft_id = f.aircraft_id
  JOIN dim_date d ON d.date_code = f.date_code
),
logbook_periods AS (
  SELECT l.*, a.model, a.manufacturer, p.type, p.airport_code, l.month_code AS period_month,
    substr(l.month_code, 1, 4) AS period_year
  FROM fact_logbook l JOIN dim_aircraft a ON a.aircraft_id = l.aircraft_id
  JOIN dim_month m ON m.month_code = l.month_code JOIN dim_reporteur p ON p.reporteur_id = l.reporteur_id
)"""

_HOURS_CYCLES_AGG = (
    "sum(CAST(flight_hours * 100 AS HUGEINT)) AS h, CAST(sum(flight_cycles) AS BIGINT) AS total_cycles, "
    "count(DISTINCT aircraft_id) AS aircraft"
)

ROLLUP_HOURS_CYCLES_SQL = f"""WITH {WAREHOUSE_SQL_CTES}, {_SQL_PERIODS},
sums AS (
  {_sql_rollup('daily_periods', ['day'], _HOURS_CYCLES_AGG)}
  UNION ALL
  {_sql_rollup('monthly_periods', ['month', 'year'], _HOURS_CYCLES_AGG)}
)
SELECT aircraft_level, time_level, member, period, CAST(CAST(h AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS total_hours,
  total_cycles, aircraft, {_r('h', 'aircraft * 100', 2)} AS fh, {_r('total_cycles', 'aircraft', 2)} AS "to"
FROM sums"""

ROLLUP_AVAILABILITY_SQL = f"""WITH {WAREHOUSE_SQL_CTES}, {_SQL_PERIODS},
sums AS (
  {_sql_rollup('monthly_periods', ['month', 'year'], '''count(DISTINCT aircraft_id) AS n, sum(flight_cycles) AS c,
    sum(CAST(adoss * 100 AS HUGEINT)) AS s, sum(CAST(adosu * 100 AS HUGEINT)) AS u, sum(delays) AS d,
    sum(cancellations) AS x, sum(total_delay_minutes) AS m''')}
),
k1 AS (
  SELECT *, {_r('s', '100 * n', 2)} AS ADOSS, {_r('u', '100 * n', 2)} AS ADOSU, {_r('s + u', '100 * n', 2)} AS ADOS,
    CASE WHEN time_level = 'year' THEN 365 ELSE dayofmonth(last_day(CAST(period || '-01' AS DATE))) END AS days
  FROM sums
)
SELECT aircraft_level, time_level, member, period, CAST(days - ADOS AS DECIMAL(10,2)) AS ADIS, ADOS, ADOSS, ADOSU,
  TRY_CAST(100 * {_r('d', 'c', 4, 18)} AS DECIMAL(10,4)) AS DYR,
  TRY_CAST(100 * {_r('x', 'c', 4, 18)} AS DECIMAL(10,4)) AS CNR,
  CAST(100 - {_r('100 * (d + x)', 'c', 2, 18)} AS DECIMAL(10,2)) AS TDR,
  TRY_CAST(100 * {_r('m', 'd', 2, 18)} AS DECIMAL(10,2)) AS "ADD"
FROM k1"""


def _rates_sql(prefix: str, r: str) -> str:
    return (
        f"TRY_CAST(1000 * {_r(f'100 * {r}', 'h', 3, 18)} AS DECIMAL(10,3)) AS {prefix}RRh, "
        f"TRY_CAST(100 * {_r(r, 'c', 2, 18)} AS DECIMAL(10,2)) AS {prefix}RRc"
    )


ROLLUP_REPORT_RATES_SQL = f"""WITH {WAREHOUSE_SQL_CTES}, {_SQL_PERIODS},
rep AS (
  {_sql_rollup('logbook_periods', ['month', 'year'], '''sum(logbook_entries) AS r,
    sum(CASE WHEN type = 'PIREP' THEN logbook_entries ELSE 0 END) AS p,
    sum(CASE WHEN type = 'MAREP' THEN logbook_entries ELSE 0 END) AS mr''')}
),
util AS (
  {_sql_rollup('monthly_periods', ['month', 'year'], 'sum(CAST(flight_hours * 100 AS HUGEINT)) AS h, sum(flight_cycles) AS c')}
)
SELECT aircraft_level, time_level, member, period, {_rates_sql('', 'r')}, {_rates_sql('P', 'p')}, {_rates_sql('M', 'mr')}
FROM rep JOIN util USING (aircraft_level, time_level, member, period)"""

MAINTENANCE_RATES_BY_AIRPORT_SQL = f"""WITH {WAREHOUSE_SQL_CTES}, {_SQL_PERIODS},
num AS (
  SELECT airport_code, {_SQL_LEVEL_LABELS}, sum(logbook_entries) AS mr
  FROM logbook_periods WHERE type = 'MAREP'
  GROUP BY GROUPING SETS ((airport_code, aircraft_id), (airport_code, model), (airport_code, manufacturer))
),
den AS (
  SELECT {_SQL_LEVEL_LABELS}, sum(CAST(flight_hours * 100 AS HUGEINT)) AS h, sum(flight_cycles) AS c
  FROM (SELECT f.*, a.model, a.manufacturer FROM fact_flight_monthly f JOIN dim_aircraft a ON a.aircraft_id = f.aircraft_id)
  GROUP BY GROUPING SETS ((aircraft_id), (model), (manufacturer))
)
SELECT airport_code, aircraft_level, member, {_rates_sql('M', 'mr')}
FROM num JOIN den USING (aircraft_level, member)"""
