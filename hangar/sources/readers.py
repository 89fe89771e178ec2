"""Readers for the operational sources with declared schemas.

Every reader checks the stored schema against the declared one before any
data is read: a missing column or a column of another type is an error, never
a silent cast or a column of NULLs. Column pruning and filters still reach the
scan, because the check only looks at the schema.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hangar import schemas

# What the warehouse reads of each operational table.
WAREHOUSE_COLUMNS = {
    "flight_legs": schemas.FLIGHT_COLUMNS,
    "maintenance_slots": schemas.SLOT_COLUMNS,
    "postflight_reports": schemas.REPORT_COLUMNS,
}


# The parts of the operational tables' schemas that the warehouse reads.
WAREHOUSE_SCHEMAS = {
    table: StructType([field for field in schemas.SOURCE_SCHEMAS[table] if field.name in columns])
    for table, columns in WAREHOUSE_COLUMNS.items()
}


class SchemaMismatch(ValueError):
    """A source does not carry the declared columns and types."""


def conform(
    df: DataFrame, schema: StructType, name: str = "source", required: Collection[str] | None = None
) -> DataFrame:
    """Select the declared columns of ``df`` after checking their types.

    With ``required``, the other declared columns may be missing.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            if required is not None and field.name not in required:
                continue
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[field.name for field in schema.fields if field.name in stored])


def read_table(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    fmt: str = "parquet",
    name: str | None = None,
    **options: str,
) -> DataFrame:
    """Read a file-based table (Parquet, ORC, ...), in one folder or several, and check it against ``schema``."""
    df = spark.read.format(fmt).options(**options).load(path)
    return conform(df, schema, name or str(path))


def _time_ranges(column: str, lower: dt.datetime, upper: dt.datetime, parts: int) -> list[str]:
    """SQL conditions that deal all rows out by time; the outer ranges are open, the first takes NULLs."""
    edges = [f"{{ts '{lower + (upper - lower) * n / parts:%Y-%m-%d %H:%M:%S}'}}" for n in range(1, parts)]
    if not edges:
        return ["1 = 1"]
    inner = [f"{column} >= {low} AND {column} < {high}" for low, high in zip(edges, edges[1:])]
    return [f"{column} < {edges[0]} OR {column} IS NULL", *inner, f"{column} >= {edges[-1]}"]


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    schema: StructType,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | dt.datetime | None = None,
    upper_bound: int | dt.datetime | None = None,
    num_partitions: int | None = None,
    required: Collection[str] | None = None,
) -> DataFrame:
    """Read a database table over JDBC and check it against ``schema``.

    Give ``partition_column`` with bounds and a partition count to read in
    parallel ranges; otherwise one task reads the whole table. With ``datetime``
    bounds the column goes into the database's SQL as given, quotes included.
    ``required`` is that of :func:`conform`. Timestamps
    without zone are read as ``timestamp_ntz``. Connection properties (user,
    password) are passed through and never echoed in errors.
    """
    reader = spark.read.option("preferTimestampNTZ", "true")
    if isinstance(lower_bound, dt.datetime):
        ranges = _time_ranges(partition_column, lower_bound, upper_bound, num_partitions)
        return conform(reader.jdbc(url, table, predicates=ranges, properties=properties), schema, table, required)
    reader = reader.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return conform(reader.load(), schema, table, required)


def read_csv_lookup(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a comma-separated lookup with a header.

    The header must name the declared columns, and a malformed line (wrong
    column count, a value that does not parse) fails the read instead of being
    skipped or turned into NULLs.
    """
    lines = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .option("columnPruning", "false")
        .csv(path)
    )
    # Always true, but it needs every column, so that all values are parsed whatever a query reads.
    return lines.where(F.xxhash64(*lines.columns).bitwiseOR(F.lit(1)) != 0)


@dataclass(frozen=True)
class FleetSources:
    """The five inputs of the warehouse, each checked against its declared schema."""

    flights: DataFrame
    slots: DataFrame
    reports: DataFrame
    aircraft: DataFrame
    staff: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, directory: str, fmt: str = "parquet") -> FleetSources:
        """Read ``<directory>/<table>.<fmt>`` for the five tables."""
        base = directory.rstrip("/")

        def load(table: str) -> DataFrame:
            return read_table(spark, f"{base}/{table}.{fmt}", schemas.SOURCE_SCHEMAS[table], fmt, table)

        return cls(
            flights=load("flight_legs"),
            slots=load("maintenance_slots"),
            reports=load("postflight_reports"),
            aircraft=load("aircraft_registry"),
            staff=load("maintenance_staff"),
        )

    @classmethod
    def from_jdbc(
        cls,
        spark: SparkSession,
        url: str,
        properties: dict[str, str] | None = None,
        tables: dict[str, str] | None = None,
        lookups: FleetSources | None = None,
        partitioning: dict[str, dict] | None = None,
    ) -> FleetSources:
        """Read the operational tables over JDBC.

        ``tables`` maps the logical names (``flight_legs``, ``maintenance_slots``,
        ``postflight_reports``, ``aircraft_registry``, ``maintenance_staff``) to
        database table names; the lookups may instead come from ``lookups``.
        ``partitioning`` gives, per logical name, the ``partition_column``,
        ``lower_bound``, ``upper_bound`` and ``num_partitions`` of
        :func:`read_jdbc`. Flights, slots and reports need only the columns that
        the warehouse reads; jobs on other columns need those as well.
        """
        names = {name: name for name in schemas.SOURCE_SCHEMAS}
        names.update(tables or {})

        def load(table: str) -> DataFrame:
            ranges = (partitioning or {}).get(table, {})
            required = WAREHOUSE_COLUMNS.get(table)
            return read_jdbc(spark, url, names[table], schemas.SOURCE_SCHEMAS[table], properties, required=required, **ranges)

        return cls(
            flights=load("flight_legs"),
            slots=load("maintenance_slots"),
            reports=load("postflight_reports"),
            aircraft=lookups.aircraft if lookups else load("aircraft_registry"),
            staff=lookups.staff if lookups else load("maintenance_staff"),
        )

    def with_lookups_from_csv(self, spark: SparkSession, aircraft_csv: str, staff_csv: str) -> FleetSources:
        """Replace the two lookups with comma-separated files."""
        return FleetSources(
            flights=self.flights,
            slots=self.slots,
            reports=self.reports,
            aircraft=read_csv_lookup(spark, aircraft_csv, schemas.AIRCRAFT_REGISTRY),
            staff=read_csv_lookup(spark, staff_csv, schemas.MAINTENANCE_STAFF),
        )


def scan_flights(sources: FleetSources) -> DataFrame:
    """The seven flight columns the warehouse needs, unfiltered."""
    return sources.flights.select(*schemas.FLIGHT_COLUMNS)


def scan_maintenance(sources: FleetSources) -> DataFrame:
    """The four maintenance-slot columns the warehouse needs, unfiltered."""
    return sources.slots.select(*schemas.SLOT_COLUMNS)


def scan_reports(sources: FleetSources) -> DataFrame:
    """The four post-flight report columns the warehouse needs, unfiltered."""
    return sources.reports.select(*schemas.REPORT_COLUMNS)


def scan_aircraft_lookup(sources: FleetSources) -> DataFrame:
    """The aircraft registry, unchanged; it also defines the valid registrations."""
    return sources.aircraft.select(*schemas.AIRCRAFT_REGISTRY.fieldNames())


def scan_personnel_lookup(sources: FleetSources) -> DataFrame:
    """The maintenance staff lookup of employee ids and home airports."""
    return sources.staff.select(*schemas.MAINTENANCE_STAFF.fieldNames())


# Reference SQL (DuckDB dialect) of the scans: the declared columns, unchanged.
SCAN_FLIGHTS_SQL = f"SELECT {', '.join(schemas.FLIGHT_COLUMNS)} FROM flight_legs"
SCAN_MAINTENANCE_SQL = f"SELECT {', '.join(schemas.SLOT_COLUMNS)} FROM maintenance_slots"
SCAN_REPORTS_SQL = f"SELECT {', '.join(schemas.REPORT_COLUMNS)} FROM postflight_reports"
SCAN_AIRCRAFT_LOOKUP_SQL = f"SELECT {', '.join(schemas.AIRCRAFT_REGISTRY.fieldNames())} FROM aircraft_registry"
SCAN_PERSONNEL_LOOKUP_SQL = f"SELECT {', '.join(schemas.MAINTENANCE_STAFF.fieldNames())} FROM maintenance_staff"
