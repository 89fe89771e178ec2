"""Warehouse KPIs beside their source-direct twins, keeping only disagreements.

Each KPI value becomes one row keyed by query pair, manufacturer, year, role
and KPI name; the two sides are matched NULL-safely with a full outer join, so
a group present on one side only shows a NULL on the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from hangar.plans import kpis, source_kpis
from hangar.plans.kpis import UTILIZATION_COLUMNS

VALUE = DecimalType(14, 4)
KEYS = ["query_pair", "manufacturer", "year", "role", "kpi"]


def kpi_rows(result: DataFrame, pair: str, kpi_names: list[str], value_name: str) -> DataFrame:
    """One row per (group, KPI) of a KPI result, values as decimal(14,4)."""
    role = F.col("role") if "role" in result.columns else F.lit(None).cast("string")
    wide = result.select(
        F.lit(pair).alias("query_pair"),
        "manufacturer",
        "year",
        role.alias("role"),
        *[F.col(k).cast(VALUE).alias(k) for k in kpi_names],
    )
    return wide.unpivot(["query_pair", "manufacturer", "year", "role"], kpi_names, "kpi", value_name)


def reconcile(pairs: list[tuple[str, DataFrame, DataFrame, list[str]]]) -> DataFrame:
    """Disagreements between warehouse and source results for each (pair, warehouse, source, kpis)."""
    warehouse = None
    source = None
    for pair, wh_result, src_result, names in pairs:
        w = kpi_rows(wh_result, pair, names, "warehouse_value")
        s = kpi_rows(src_result, pair, names, "source_value")
        warehouse = w if warehouse is None else warehouse.unionByName(w)
        source = s if source is None else source.unionByName(s)
    w, s = warehouse.alias("w"), source.alias("s")
    condition = None
    for k in KEYS:
        c = F.col(f"w.{k}").eqNullSafe(F.col(f"s.{k}"))
        condition = c if condition is None else condition & c
    joined = w.join(s, condition, "full_outer")
    out = joined.select(
        *[F.coalesce(F.col(f"w.{k}"), F.col(f"s.{k}")).alias(k) for k in KEYS],
        F.col("w.warehouse_value").alias("warehouse_value"),
        F.col("s.source_value").alias("source_value"),
    )
    return out.where(~F.col("warehouse_value").eqNullSafe(F.col("source_value"))).withColumn(
        "delta", (F.col("source_value") - F.col("warehouse_value")).cast(DecimalType(15, 4))
    )


UTILIZATION_KPIS = list(UTILIZATION_COLUMNS)
RATE_KPIS = ["RRh", "RRc"]


def _reconcile_sql() -> str:
    def side(pair: str, source: str, names: list[str], with_role: bool) -> str:
        role = "role" if with_role else "CAST(NULL AS VARCHAR) AS role"
        casts = ", ".join(f'CAST("{n}" AS DECIMAL(14,4)) AS "{n}"' for n in names)
        columns = ", ".join(f'"{n}"' for n in names)
        return (
            f"SELECT '{pair}' AS query_pair, manufacturer, year, role, kpi, value FROM "
            f"(SELECT manufacturer, year, {role}, {casts} FROM {source}) "
            f"UNPIVOT INCLUDE NULLS (value FOR kpi IN ({columns}))"
        )

    util, rates = UTILIZATION_KPIS, RATE_KPIS
    return f"""WITH
wu AS ({kpis.KPI_UTILIZATION_SQL}),
su AS ({source_kpis.SOURCE_UTILIZATION_SQL}),
wr AS ({kpis.KPI_REPORTING_SQL}),
sr AS ({source_kpis.SOURCE_REPORTING_SQL}),
wp AS ({kpis.KPI_REPORTING_PER_ROLE_SQL}),
sp AS ({source_kpis.SOURCE_REPORTING_PER_ROLE_SQL}),
w AS (
  {side('utilization', 'wu', util, False)}
  UNION ALL {side('reporting', 'wr', rates, False)}
  UNION ALL {side('reporting_per_role', 'wp', rates, True)}
),
s AS (
  {side('utilization', 'su', util, False)}
  UNION ALL {side('reporting', 'sr', rates, False)}
  UNION ALL {side('reporting_per_role', 'sp', rates, True)}
)
SELECT coalesce(w.query_pair, s.query_pair) AS query_pair, coalesce(w.manufacturer, s.manufacturer) AS manufacturer,
  coalesce(w.year, s.year) AS year, coalesce(w.role, s.role) AS role, coalesce(w.kpi, s.kpi) AS kpi,
  w.value AS warehouse_value, s.value AS source_value, CAST(s.value - w.value AS DECIMAL(15,4)) AS delta
FROM w FULL OUTER JOIN s
  ON w.query_pair IS NOT DISTINCT FROM s.query_pair AND w.manufacturer IS NOT DISTINCT FROM s.manufacturer
  AND w.year IS NOT DISTINCT FROM s.year AND w.role IS NOT DISTINCT FROM s.role AND w.kpi IS NOT DISTINCT FROM s.kpi
WHERE w.value IS DISTINCT FROM s.value"""


# Reference SQL (DuckDB dialect) of the reconciliation over the source tables.
RECONCILE_KPIS_SQL = _reconcile_sql()
