"""Landing the operational tables once, so that later jobs need not read the source again.

Only the columns that the warehouse needs are copied. The three tables are
written first and then published together; a failed run publishes nothing and
leaves the earlier landed tables in place.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangar import schemas
from hangar.plans import refresh
from hangar.sources.readers import WAREHOUSE_SCHEMAS, FleetSources, conform, read_jdbc, read_table

_DAYS = {"flight_legs": "scheduleddeparture", "maintenance_slots": "scheduleddeparture", "postflight_reports": "reportingdate"}


def tables_from_files(spark: SparkSession, directory: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The operational tables in ``<directory>/<table>.<fmt>``; they need hold only the landed columns."""
    base = directory.rstrip("/")
    return {name: read_table(spark, f"{base}/{name}.{fmt}", schema, fmt, name) for name, schema in WAREHOUSE_SCHEMAS.items()}


def tables_from_jdbc(
    spark: SparkSession,
    url: str,
    properties: dict[str, str] | None = None,
    tables: Mapping[str, str] | None = None,
    partitioning: Mapping[str, dict] | None = None,
) -> dict[str, DataFrame]:
    """The operational tables of a database; they need hold only the landed columns.

    ``tables`` maps ``flight_legs``, ``maintenance_slots`` and
    ``postflight_reports`` to other table names. ``partitioning`` gives, per
    table, the ``partition_column``, ``lower_bound``, ``upper_bound`` and
    ``num_partitions`` of :func:`read_jdbc`, by numbers or by times; without
    it one task reads the whole table. The column must be among the landed ones.
    """
    return {
        name: read_jdbc(spark, url, (tables or {}).get(name, name), schema, properties, **(partitioning or {}).get(name, {}))
        for name, schema in WAREHOUSE_SCHEMAS.items()
    }


def land(spark: SparkSession, tables: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Copy the operational tables to ``root`` and publish them together; returns :func:`landing_summary`.

    Every row is copied with its values unchanged. A missing table, or a missing
    or mistyped column, fails the run before anything is written.
    """
    missing = [name for name in WAREHOUSE_SCHEMAS if name not in tables]
    if missing:
        raise ValueError(f"tables to land are missing: {', '.join(missing)}")
    refresh.publish(spark, root, {name: conform(tables[name], schema, name) for name, schema in WAREHOUSE_SCHEMAS.items()})
    return landing_summary(spark, root)


def open_landed(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The landed tables, checked against their declared schemas."""
    current = refresh.current_tables(spark, root)
    missing = [name for name in WAREHOUSE_SCHEMAS if name not in current]
    if missing:
        raise FileNotFoundError(f"tables not landed under {root}: {', '.join(missing)}")
    return {name: read_table(spark, current[name][0], schema, name=name) for name, schema in WAREHOUSE_SCHEMAS.items()}


def landed_sources(spark: SparkSession, root: str, aircraft: DataFrame, staff: DataFrame) -> FleetSources:
    """Sources for the warehouse build: the landed tables and the two lookups."""
    landed = open_landed(spark, root)
    return FleetSources(
        flights=landed["flight_legs"], slots=landed["maintenance_slots"], reports=landed["postflight_reports"],
        aircraft=conform(aircraft, schemas.AIRCRAFT_REGISTRY, "aircraft_registry"),
        staff=conform(staff, schemas.MAINTENANCE_STAFF, "maintenance_staff"),
    )


def landing_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, aircraft and period of each landed table, computed from what was landed."""
    parts = [
        df.agg(
            F.count("*").alias("row_count"), F.count_distinct("aircraftregistration").alias("aircraft"),
            F.to_date(F.min(_DAYS[name])).alias("first_day"), F.to_date(F.max(_DAYS[name])).alias("last_day"),
        ).select(F.lit(name).alias("table_name"), "*")
        for name, df in open_landed(spark, root).items()
    ]
    return functools.reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB dialect) of the summary, over the source tables.
EXTRACT_SOURCES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT aircraftregistration) AS aircraft, "
    f"CAST(min({day}) AS DATE) AS first_day, CAST(max({day}) AS DATE) AS last_day FROM {name}"
    for name, day in _DAYS.items()
)
