"""Publishing the warehouse: full refresh, partial loads and reading it back.

Layout under a warehouse root::

    <root>/versions/<version>/<table>/      Parquet files of one table
    <root>/_manifests/version=<version>/    JSON rows (table_name, path, row_count, month)

Tables that grow with the flight history are stored by month, in folders
``stored_month=<yyyymm>``. A refresh writes the months that changed, and its
manifest lists the other months where earlier versions wrote them.

A publish writes its tables into a fresh version folder and then writes one
manifest listing them. Spark's output committer makes the manifest appear
whole or not at all, and readers ignore versions without a manifest, so a run
stopped part-way publishes nothing and the previous warehouse stays readable;
re-running simply writes a new version. The current warehouse is, per table,
what the newest manifest that lists it names. Old versions stay until
:mod:`hangar.plans.retention` removes them; this module never deletes anything.
"""

from __future__ import annotations

import datetime as dt
import functools
import uuid
from collections.abc import Collection, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from hangar import schemas
from hangar.operators import flights as fl
from hangar.operators.integrity import (
    IntegrityError,
    foreign_key_problems,
    primary_key_problems,
    require_empty,
)
from hangar.functions.calendar import month_code
from hangar.functions.rounding import rounded_ratio
from hangar.functions.timespan import MICROS_PER_DAY, ntz_literal
from hangar.operators import maintenance as mx
from hangar.operators import reports as rp
from hangar.plans import warehouse as wh
from hangar.plans.warehouse import (
    CORE_FLIGHT_COLUMNS,
    WAREHOUSE_SQL_CTES,
    Warehouse,
    WarehouseBuild,
    build_warehouse,
)
from hangar.session import written
from hangar.sources.readers import FleetSources, read_table

MANIFEST_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("path", StringType()),
        StructField("row_count", LongType()),
        StructField("month", IntegerType()),
    ]
)

# Tables stored by month, and the number (yyyymm) of the month a row belongs to; 0 where it has none.
STORED_MONTH = {
    "fact_flight_daily": "year(date_code) * 100 + month(date_code)",
    "fact_flight_monthly": "cast(replace(month_code, '-', '') as int)",
    "reject_log": "year(departure) * 100 + month(departure)",
    "flight_days": "year(departure_day) * 100 + month(departure_day)",
}

# Stored for the next incremental refresh; not part of what the warehouse shows.
WORKING_TABLES = ("flight_days",)

# Table folders that this process has written.
written_folders: set[str] = set()

_MANIFEST_READ_SCHEMA = StructType([*MANIFEST_SCHEMA.fields, StructField("version", StringType())])

TABLE_SCHEMAS = {name: schema for name, (schema, _) in schemas.WAREHOUSE_TABLES.items()}
TABLE_SCHEMAS["reject_log"] = schemas.REJECT_LOG

# Columns each table is sorted by inside its files, so that Parquet min/max
# statistics let scans skip row groups by aircraft and period.
_SORT_KEYS = {name: key for name, (_, key) in schemas.WAREHOUSE_TABLES.items()}
_SORT_KEYS["reject_log"] = ["rule", "aircraft_id"]


def _new_version() -> str:
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def _write_table(name: str, df: DataFrame, path: str) -> None:
    schema = TABLE_SCHEMAS.get(name)
    out = df.select(*schema.fieldNames()) if schema else df
    keys = _SORT_KEYS.get(name, [])
    if name in STORED_MONTH:
        month = F.coalesce(F.expr(STORED_MONTH[name]), F.lit(0)).alias("stored_month")
        # Gathers each month in few files, and splits months that are too large for one task.
        out = out.select("*", month).hint("rebalance", "stored_month").sortWithinPartitions("stored_month", *keys)
        out.write.mode("errorifexists").partitionBy("stored_month").parquet(path)
        return
    if keys:
        out = out.sortWithinPartitions(*keys)
    out.write.mode("errorifexists").parquet(path)


def _stored_parts(spark: SparkSession, name: str, df: DataFrame, path: str) -> DataFrame:
    """Manifest rows of a table just written."""
    month = F.lit(None).cast("int")
    if name in STORED_MONTH:
        stored = spark.read.schema(StructType([StructField("stored_month", IntegerType())])).parquet(path)
        month = F.col("stored_month")
        counted = stored.groupBy("stored_month").agg(F.count(F.lit(1)).alias("row_count"))
        folder = F.concat(F.lit(f"{path}/stored_month="), month)
    else:
        counted = spark.read.schema(df.schema).parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
        folder = F.lit(path)
    return counted.select(F.lit(name).alias("table_name"), folder.alias("path"), "row_count", month.alias("month"))


def publish(
    spark: SparkSession, root: str, tables: Mapping[str, DataFrame], parallelism: int = 4, unchanged: Iterable[Row] = ()
) -> DataFrame:
    """Write ``tables`` as one new version and publish them together.

    The tables are independent Spark jobs and are submitted concurrently, so
    small dimensions do not wait behind large facts. ``unchanged`` names months
    of these tables, as manifest rows, that stay where earlier versions wrote
    them. Returns the rows (table_name, row_count) of this publish.
    """
    version = _new_version()
    paths = {name: f"{root}/versions/{version}/{name}" for name in tables}
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tables)))) as pool:
        for future in [pool.submit(_write_table, name, df, paths[name]) for name, df in tables.items()]:
            future.result()
    counted = [_stored_parts(spark, name, tables[name], path) for name, path in paths.items()]
    entries = functools.reduce(DataFrame.unionByName, counted).collect()
    written_folders.update(entry["path"] for entry in entries)
    entries += unchanged
    for name in set(tables) - {entry["table_name"] for entry in entries}:
        # A table without rows has no months; one empty part holds its columns.
        path = f"{paths[name]}/stored_month=0"
        spark.createDataFrame([], TABLE_SCHEMAS.get(name, tables[name].schema)).write.parquet(path)
        written_folders.add(path)
        entries.append(Row(table_name=name, path=path, row_count=0, month=0))
    rows = [tuple(entry[field] for field in MANIFEST_SCHEMA.fieldNames()) for entry in entries]
    manifest = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("errorifexists").json(f"{root}/_manifests/version={version}")
    shown: dict[str, int] = {name: 0 for name in tables if name not in WORKING_TABLES}
    for name, _, count, _ in rows:
        if name in shown:
            shown[name] += count
    return spark.createDataFrame(list(shown.items()), "table_name string, row_count long")


def read_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """JSON records under ``path``; no rows when none were ever written."""
    try:
        return spark.read.schema(schema).json(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def manifest_entries(spark: SparkSession, root: str) -> DataFrame:
    """Everything that published versions list: table_name, path, row_count, month and version."""
    return read_records(spark, f"{root}/_manifests", _MANIFEST_READ_SCHEMA)


def current_entries(spark: SparkSession, root: str) -> dict[str, list[Row]]:
    """Manifest rows of the published warehouse by table (empty when none); one row per month at most."""
    entries = manifest_entries(spark, root)
    latest = entries.groupBy("table_name").agg(F.max("version").alias("version"))
    current: dict[str, list[Row]] = {}
    for row in entries.join(latest, ["table_name", "version"]).orderBy("table_name", "path").collect():
        current.setdefault(row["table_name"], []).append(row)
    return current


def current_tables(spark: SparkSession, root: str) -> dict[str, tuple[list[str], int]]:
    """``{table_name: (paths, row_count)}`` of the published warehouse (empty when none)."""
    return {
        name: ([row["path"] for row in rows], sum(row["row_count"] for row in rows))
        for name, rows in current_entries(spark, root).items()
    }


def open_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one published table, checked against its declared schema."""
    current = current_tables(spark, root)
    if name not in current:
        raise FileNotFoundError(f"table {name} is not published under {root}")
    return read_table(spark, current[name][0], TABLE_SCHEMAS[name], "parquet", name)


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The published warehouse, every table checked against its declared schema."""
    current = current_tables(spark, root)
    missing = [n for n in TABLE_SCHEMAS if n not in current]
    if missing:
        raise FileNotFoundError(f"tables not published under {root}: {', '.join(missing)}")
    return Warehouse(**{n: read_table(spark, current[n][0], TABLE_SCHEMAS[n], "parquet", n) for n in TABLE_SCHEMAS})


def check_candidate(
    tables: Mapping[str, DataFrame], flights: DataFrame | None = None, only: Collection[str] | None = None
) -> None:
    """Fail, naming the offenders, on unloadable flights, duplicate or NULL keys and orphan references.

    ``only`` limits the key and reference checks to these tables. All checks run
    as one Spark job; flight problems are listed first.
    """
    checked = schemas.WAREHOUSE_TABLES if only is None else only
    parts = []
    if flights is not None:
        parts.append(
            fl.flight_problems(flights).select(
                F.lit(0).alias("_rank"),
                F.lit("flight").alias("check"),
                F.lit("flight_legs").alias("table_name"),
                F.col("problem").alias("kind"),
                F.concat_ws(" ", "flight_id", "aircraftregistration", F.col("scheduleddeparture").cast("string")).alias("detail"),
                F.lit(1).cast("long").alias("rows"),
            )
        )
    parts.append(
        primary_key_problems(tables, {name: schemas.WAREHOUSE_TABLES[name][1] for name in checked}).select(
            F.lit(1).alias("_rank"),
            F.lit("key").alias("check"),
            "table_name",
            F.col("problem").alias("kind"),
            F.coalesce("key_value", F.lit("NULL")).alias("detail"),
            "rows",
        )
    )
    references = [reference for reference in schemas.FOREIGN_KEYS if reference[0] in checked]
    if references:
        parts.append(
            foreign_key_problems(tables, references).select(
                F.lit(2).alias("_rank"),
                F.lit("reference").alias("check"),
                F.col("child_table").alias("table_name"),
                F.concat_ws(" ", F.lit("no"), "reference").alias("kind"),
                F.col("key_value").alias("detail"),
                F.col("orphan_rows").alias("rows"),
            )
        )
    problems = functools.reduce(DataFrame.unionByName, parts).orderBy("_rank", "table_name", "detail").drop("_rank")
    require_empty(problems, "flights, warehouse keys or references refused", kinds=("check", "table_name", "kind"))


def full_refresh(spark: SparkSession, sources: FleetSources, root: str) -> DataFrame:
    """Rebuild and publish all seven warehouse tables and the reject log.

    Checks flight loadability and the keys and references of the candidate
    tables in one job; any offender fails the run before anything is published.
    The flagged flights (narrow projection), the exact daily sums and the report
    counts are stored first, so the flight window and the report scan run once
    for checks and writes alike; the candidate tables are cheap aggregates of them.
    """
    build = build_warehouse(sources, strict=False, store=("flight_core", "daily_totals", "report_counts"))
    tables = build.warehouse.tables()
    check_candidate(tables, sources.flights)
    return publish(spark, root, tables | {"flight_days": flight_days(build.flight_core)})


def publish_rejects(spark: SparkSession, root: str, rule: str, rejects: DataFrame) -> None:
    """Replace the rows of one rule in the published reject log; other rules' rows stay."""
    if "reject_log" in current_tables(spark, root):
        others = open_table(spark, root, "reject_log").where(F.col("rule") != rule)
        rejects = others.unionByName(rejects)
    publish(spark, root, {"reject_log": rejects})


def _departure_day() -> Column:
    return F.to_date("actualdeparture")


def flight_days(repaired: DataFrame) -> DataFrame:
    """Days on which each aircraft departs: the first departure, and the months its flights were scheduled for.

    One row per aircraft and day is all that a later refresh needs to know
    about flights outside the months it recomputes.
    """
    return repaired.where(fl.sequenced()).groupBy(
        F.col("aircraftregistration").alias("aircraft_id"), _departure_day().alias("departure_day")
    ).agg(F.min("actualdeparture").alias("first_departure"), F.collect_set(month_code("scheduleddeparture")).alias("months"))


def affected_months(days: DataFrame, new_rows: DataFrame) -> DataFrame:
    """(aircraft_id, month_code) whose flight sums new rows can change.

    A new flight changes its own flag and at most that of the flight just
    before it, which departs on the same day or on the aircraft's previous
    active day. The affected months are the scheduled months of every flight
    departing on those days, plus the scheduled months of the new rows.
    ``days`` are the :func:`flight_days` of all flights, new ones included.
    """
    aircraft = F.col("aircraftregistration").alias("aircraft_id")
    new_days = new_rows.where(fl.sequenced()).select(
        aircraft, _departure_day().alias("departure_day"), F.lit(True).alias("is_new")
    ).distinct()
    marked = days.join(new_days, ["aircraft_id", "departure_day"], "left")
    next_new = F.lead("is_new").over(Window.partitionBy("aircraft_id").orderBy("departure_day"))
    touched = marked.withColumn("next_new", next_new).where("is_new OR next_new")
    months = touched.select("aircraft_id", F.explode("months").alias("month_code")).unionByName(
        new_rows.select(aircraft, month_code("scheduleddeparture").alias("month_code"))
    )
    return months.where("aircraft_id IS NOT NULL").distinct()


def days_of_months(days: DataFrame, months: DataFrame) -> DataFrame:
    """Those of the :func:`flight_days` on which a flight scheduled in ``months`` departs."""
    single = days.select("aircraft_id", "departure_day", F.explode("months").alias("month_code"))
    departing = single.join(months, ["aircraft_id", "month_code"], "left_semi").select("aircraft_id", "departure_day").distinct()
    return days.join(departing, ["aircraft_id", "departure_day"], "left_semi")


def _scheduled_in(repaired: DataFrame, months: DataFrame) -> DataFrame:
    return repaired.join(
        months,
        (repaired["aircraftregistration"] == months["aircraft_id"])
        & (month_code(repaired["scheduleddeparture"]) == months["month_code"]),
        "left_semi",
    )


def reflag_months(repaired: DataFrame, months: DataFrame, days: DataFrame, whole_days: DataFrame) -> DataFrame:
    """Overlap flags of the flights scheduled in ``months`` and of every flight departing on their days.

    ``whole_days`` are those days (see :func:`days_of_months`), which are
    ordered again. What follows a day comes from ``days``, the
    :func:`flight_days` of all flights. ``repaired`` needs to hold only the
    flights scheduled in ``months`` or departing on ``whole_days``.
    """
    again = whole_days.select(F.col("aircraft_id").alias("aircraftregistration"), F.col("departure_day").alias("dep_day"))
    on_days = repaired.where(fl.sequenced()).withColumn("dep_day", _departure_day()).join(
        again, ["aircraftregistration", "dep_day"], "left_semi"
    ).select(*repaired.columns)
    others = _scheduled_in(repaired, months).where(~F.coalesce(fl.sequenced(), F.lit(False)))
    firsts = days.select(
        F.col("aircraft_id").alias("aircraftregistration"),
        F.lit(False).alias("cancelled"),
        F.col("first_departure").alias("actualdeparture"),
        F.col("first_departure").alias("actualarrival"),
    )
    return fl.mark_overlaps(on_days.unionByName(others), all_flights=firsts)


def month_totals(core: DataFrame, months: DataFrame) -> DataFrame:
    """Exact daily sums of the flagged flights scheduled in ``months``."""
    return fl.daily_totals(_scheduled_in(core, months))


def _month_numbers(months: DataFrame, sql: str) -> set[int]:
    """The calendar months among ``months`` as numbers; as many as the history has months, however many rows it has."""
    return {row[0] for row in months.select(F.expr(sql)).distinct().collect() if row[0] is not None}


def _scheduled_between(numbers: set[int]) -> Column:
    """Condition on the scheduled departure that file statistics can decide: one range per run of adjoining months."""
    def first_day(place: int) -> Column:
        return ntz_literal(dt.datetime(place // 12, place % 12 + 1, 1))

    places = {number // 100 * 12 + number % 100 - 1 for number in numbers}
    starts = sorted(place for place in places if place - 1 not in places)
    ends = sorted(place + 1 for place in places if place + 1 not in places)
    scheduled = F.col("scheduleddeparture")
    ranges = [(scheduled >= first_day(start)) & (scheduled < first_day(end)) for start, end in zip(starts, ends, strict=True)]
    return functools.reduce(Column.__or__, ranges, F.lit(False))


def incremental_refresh(spark: SparkSession, sources: FleetSources, root: str, cutoff) -> DataFrame:
    """Bring the published warehouse up to date with flight rows recorded after ``cutoff``.

    The published warehouse must have been built from the same sources
    restricted to flight rows recorded at or before ``cutoff`` (the other
    tables may have grown since). Only the aircraft-months that new rows can
    change are recomputed (see :func:`affected_months`). Flights are read for
    their months alone; the stored :func:`flight_days` tell what surrounds
    them. Months of the facts and of the reject log in which nothing changed
    are neither read nor written, except that the monthly fact's slot days are
    compared with the slots, which don't say when they were recorded. The day
    and month dimensions follow from the changed months; the logbook and the
    unknown-aircraft rejects are rebuilt from the reports. The result equals a
    full refresh of the current sources and is published as a new version; the
    previous version stays readable until then. A warehouse that isn't stored
    by month yet is refreshed in full.
    """
    stored = current_entries(spark, root)
    absent = [name for name in TABLE_SCHEMAS if name not in stored]
    if absent:
        raise FileNotFoundError(f"tables not published under {root}: {', '.join(absent)}")
    if any(name not in stored or stored[name][0]["month"] is None for name in STORED_MONTH):
        return full_refresh(spark, sources, root)

    def published(name: str, schema: StructType, numbers: Collection[int] | None = None) -> DataFrame:
        """A stored table, or only some months of it."""
        paths = [e["path"] for e in stored[name] if numbers is None or e["month"] is None or e["month"] in numbers]
        return read_table(spark, paths, schema, name=name) if paths else spark.createDataFrame([], schema)

    flights = sources.flights.where(F.col("aircraftregistration").isNotNull())
    new_rows = written(fl.swap_reversed_times(flights.where(F.col("recorded_at") > ntz_literal(cutoff))), "new_flights")
    new_days = flight_days(new_rows)
    earlier_days = published("flight_days", schemas.FLIGHT_DAYS)

    def merged(days: DataFrame) -> DataFrame:
        return days.unionByName(new_days).groupBy("aircraft_id", "departure_day").agg(
            F.min("first_departure").alias("first_departure"),
            F.array_distinct(F.flatten(F.collect_list("months"))).alias("months"),
        )

    renewed = new_rows.select(F.col("aircraftregistration").alias("aircraft_id")).distinct()
    days = written(merged(earlier_days.join(renewed, "aircraft_id", "left_semi")), "flight_days")
    months = written(affected_months(days, new_rows), "affected_months")
    whole_days = written(days_of_months(days, months), "whole_days")

    # Flights that depart on those days may be scheduled for further months.
    needed = whole_days.select("aircraft_id", F.explode("months").alias("month_code")).unionByName(months).distinct()
    month_number = STORED_MONTH["fact_flight_monthly"]
    near = _scheduled_in(flights.where(_scheduled_between(_month_numbers(needed, month_number))), needed)
    core = written(reflag_months(fl.swap_reversed_times(near), months, days, whole_days).select(*CORE_FLIGHT_COLUMNS), "flight_core")
    daily_new = written(month_totals(core, months), "daily_totals")

    def unaffected(df: DataFrame, month: Column) -> DataFrame:
        return df.join(
            months, (df["aircraft_id"] == months["aircraft_id"]) & (month == months["month_code"]), "left_anti"
        )

    changed = {"fact_flight_daily": _month_numbers(months, month_number)}
    old_daily = published("fact_flight_daily", schemas.FACT_FLIGHT_DAILY, changed["fact_flight_daily"])
    fact_daily = unaffected(old_daily, month_code(old_daily["date_code"])).unionByName(wh.fact_flight_daily(daily_new))

    slot_sums = written(mx.monthly_out_of_service(sources.slots), "slot_sums")
    every_month = published("fact_flight_monthly", schemas.FACT_FLIGHT_MONTHLY)
    changed["fact_flight_monthly"] = changed["fact_flight_daily"] | _month_numbers(_changed_slots(every_month, slot_sums), month_number)
    flight_columns = ["aircraft_id", "month_code", "flight_hours", "flight_cycles", "delays", "cancellations", "total_delay_minutes"]
    new_months = wh.fact_flight_monthly(fl.monthly_totals(daily_new), _no_slots(spark)).select(*flight_columns)
    old_monthly = published("fact_flight_monthly", schemas.FACT_FLIGHT_MONTHLY, changed["fact_flight_monthly"])
    flight_side = unaffected(old_monthly, old_monthly["month_code"]).select(*flight_columns).unionByName(new_months)
    of_changed = F.expr(month_number).isin(list(changed["fact_flight_monthly"]))
    fact_monthly = _with_slot_days(flight_side, slot_sums.where(of_changed))

    # One row per calendar day.
    old_dates = published("dim_date", schemas.DIM_DATE).where(~F.expr(month_number).isin(list(changed["fact_flight_daily"])))
    dates = written(
        old_dates.select(F.col("date_code").alias("flight_date")).unionByName(
            fact_daily.select(F.col("date_code").alias("flight_date")).distinct()
        ), "flight_dates",
    )
    first_day, last_day = wh.flight_period(dates)
    counts = written(rp.report_counts(rp.reports_in_range(sources.reports, sources.aircraft, first_day, last_day)), "report_counts")

    day_number = STORED_MONTH["flight_days"]
    changed["reject_log"] = _month_numbers(whole_days, day_number) | {0}
    old_overlaps = published("reject_log", schemas.REJECT_LOG, changed["reject_log"]).where(F.col("rule") == "overlap")
    rejects = (
        old_overlaps.withColumn("departure_day", F.to_date("departure"))
        .join(whole_days, ["aircraft_id", "departure_day"], "left_anti")
        .drop("departure_day")
        .unionByName(fl.overlap_rejects(core))
        .unionByName(rp.unknown_aircraft_rejects(sources.reports, sources.aircraft))
    )
    changed["flight_days"] = _month_numbers(new_days, day_number)
    warehouse = Warehouse(
        dim_aircraft=wh.dim_aircraft(sources.aircraft),
        dim_reporteur=wh.dim_reporteur(counts, sources.staff),
        dim_month=wh.dim_month(dates),
        dim_date=wh.dim_date(dates),
        fact_flight_daily=fact_daily,
        fact_flight_monthly=fact_monthly,
        fact_logbook=wh.fact_logbook(counts),
        reject_log=rejects,
    )
    tables = warehouse.tables()
    # Keys hold their month and dimensions only grow, so what was checked in other months still holds.
    check_candidate(tables, new_rows)
    tables["flight_days"] = merged(published("flight_days", schemas.FLIGHT_DAYS, changed["flight_days"]))
    unchanged = [entry for name in STORED_MONTH for entry in stored[name] if entry["month"] not in changed[name]]
    return publish(spark, root, tables, unchanged=unchanged)


def _changed_slots(published: DataFrame, slot_sums: DataFrame) -> DataFrame:
    """Aircraft-months whose published out-of-service days differ from those of the slots."""
    current = wh.fact_flight_monthly(_no_flights(published.sparkSession), slot_sums)
    measures = ["aircraft_id", "month_code", "adoss", "adosu"]
    compared = published.select(*measures, F.lit(True).alias("known")).unionByName(
        current.select("aircraft_id", "month_code", (-F.col("adoss")).alias("adoss"), (-F.col("adosu")).alias("adosu"), F.lit(False).alias("known"))
    )
    sums = compared.groupBy("aircraft_id", "month_code").agg(F.sum("adoss").alias("adoss"), F.sum("adosu").alias("adosu"), F.max("known").alias("known"))
    return sums.where("adoss <> 0 OR adosu <> 0 OR NOT known")


def _no_flights(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "aircraft_id string, month_code string, hours_us bigint, take_offs bigint, cancellations bigint, delays bigint, delay_us bigint"
    )


def _no_slots(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "aircraft_id string, month_code string, scheduled_us bigint, unscheduled_us bigint")


def _with_slot_days(flight_side: DataFrame, slot_sums: DataFrame) -> DataFrame:
    """Monthly fact rows from rounded flight measures and exact slot sums (missing sides as zero)."""
    joined = flight_side.join(slot_sums, ["aircraft_id", "month_code"], "full_outer")

    def zero(c: str):
        return F.coalesce(F.col(c), F.lit(0))

    return joined.select(
        "aircraft_id",
        "month_code",
        F.coalesce(F.col("flight_hours"), F.lit(0).cast(schemas.HOURS)).cast(schemas.HOURS).alias("flight_hours"),
        zero("flight_cycles").cast("int").alias("flight_cycles"),
        rounded_ratio(zero("scheduled_us"), F.lit(MICROS_PER_DAY), 2).alias("adoss"),
        rounded_ratio(zero("unscheduled_us"), F.lit(MICROS_PER_DAY), 2).alias("adosu"),
        zero("delays").cast("int").alias("delays"),
        zero("cancellations").cast("int").alias("cancellations"),
        zero("total_delay_minutes").cast("int").alias("total_delay_minutes"),
    )


def table_health(spark: SparkSession, root: str) -> DataFrame:
    """Per published table: rows, distinct primary-key values and rows with a NULL key part."""
    warehouse = open_warehouse(spark, root)
    parts = []
    for name, (_, key) in schemas.WAREHOUSE_TABLES.items():
        df = getattr(warehouse, name)
        any_null = F.lit(False)
        for c in key:
            any_null = any_null | F.col(c).isNull()
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_distinct(F.struct(*key)).alias("distinct_keys"),
                F.sum(any_null.cast("long")).alias("null_keys"),
            ).select(F.lit(name).alias("table_name"), "row_count", "distinct_keys", F.coalesce("null_keys", F.lit(0)).alias("null_keys"))
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def load_dimensions(spark: SparkSession, build: WarehouseBuild, root: str) -> DataFrame:
    """Check and publish dim_aircraft and dim_reporteur; return them read back as members."""
    tables = {"dim_aircraft": build.warehouse.dim_aircraft, "dim_reporteur": build.warehouse.dim_reporteur}
    check_candidate(tables, only=tuple(tables))
    publish(spark, root, tables)
    aircraft = open_table(spark, root, "dim_aircraft").select(
        F.lit("aircraft").alias("dimension"),
        F.col("aircraft_id").alias("member"),
        F.col("model").alias("attribute_1"),
        F.col("manufacturer").alias("attribute_2"),
    )
    reporteurs = open_table(spark, root, "dim_reporteur").select(
        F.lit("reporteur").alias("dimension"),
        F.col("reporteur_id").cast("string").alias("member"),
        F.col("type").alias("attribute_1"),
        F.col("airport_code").alias("attribute_2"),
    )
    return aircraft.unionByName(reporteurs)


def load_date_snowflake(spark: SparkSession, build: WarehouseBuild, root: str) -> DataFrame:
    """Publish dim_month, then dim_date after checking that each day's month exists."""
    months, dates = build.warehouse.dim_month, build.warehouse.dim_date
    require_empty(
        foreign_key_problems({"dim_date": dates, "dim_month": months}, [("dim_date", ["month_code"], "dim_month", ["month_code"])]),
        "days whose month is missing",
    )
    publish(spark, root, {"dim_month": months})
    publish(spark, root, {"dim_date": dates})
    return open_table(spark, root, "dim_date").join(open_table(spark, root, "dim_month"), "month_code").select(
        "date_code", "month_code", "year"
    )


def load_facts(spark: SparkSession, build: WarehouseBuild, root: str) -> DataFrame:
    """Check keys and references of the three facts, publish them together, and summarize them."""
    facts = ("fact_flight_daily", "fact_flight_monthly", "fact_logbook")
    tables = build.warehouse.tables()
    check_candidate(tables, only=facts)
    publish(spark, root, {n: tables[n] for n in facts})
    summaries = []
    for name in facts:
        df = open_table(spark, root, name)
        is_flight = name != "fact_logbook"
        summaries.append(
            df.agg(
                F.count(F.lit(1)).alias("row_count"),
                (F.sum("flight_hours") if is_flight else F.lit(None)).cast("decimal(20,2)").alias("total_hours"),
                (F.sum("flight_cycles") if is_flight else F.lit(None)).cast("long").alias("total_cycles"),
                (F.lit(None) if is_flight else F.sum("logbook_entries")).cast("long").alias("total_entries"),
            ).select(F.lit(name).alias("fact"), "row_count", "total_hours", "total_cycles", "total_entries")
        )
    return summaries[0].unionByName(summaries[1]).unionByName(summaries[2])


__all__ = [
    "IntegrityError",
    "current_tables",
    "full_refresh",
    "affected_months",
    "flight_days",
    "incremental_refresh",
    "load_date_snowflake",
    "load_dimensions",
    "load_facts",
    "open_table",
    "open_warehouse",
    "publish",
    "reflag_months",
    "table_health",
]


# Reference SQL (DuckDB dialect) of what a refresh publishes, over the source tables.

def _refresh_sql() -> dict[str, str]:
    reject_ctes = f"""{WAREHOUSE_SQL_CTES},
reject_log AS (
  SELECT 'overlap' AS rule, aircraftregistration AS aircraft_id, actualdeparture AS departure, next_departure,
    CAST(NULL AS BIGINT) AS reporteur_id
  FROM annotated_flights WHERE NOT kept
  UNION ALL
  SELECT 'unknown_aircraft', aircraftregistration, CAST(NULL AS TIMESTAMP), CAST(NULL AS TIMESTAMP), reporteurid
  FROM postflight_reports
  WHERE aircraftregistration IS NULL OR aircraftregistration NOT IN (SELECT aircraft_reg_code FROM aircraft_registry)
)"""
    names = [*schemas.WAREHOUSE_TABLES, "reject_log"]
    counts = " UNION ALL ".join(f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in names)
    health = " UNION ALL ".join(
        f"SELECT '{n}' AS table_name, count(*) AS row_count, "
        f"count(DISTINCT ({', '.join(key)})) AS distinct_keys, "
        f"count(*) FILTER (WHERE {' OR '.join(f'{k} IS NULL' for k in key)}) AS null_keys FROM {n}"
        for n, (_, key) in schemas.WAREHOUSE_TABLES.items()
    )
    facts = """
SELECT 'fact_flight_daily' AS fact, count(*) AS row_count, CAST(sum(flight_hours) AS DECIMAL(20,2)) AS total_hours,
  CAST(sum(flight_cycles) AS BIGINT) AS total_cycles, CAST(NULL AS BIGINT) AS total_entries FROM fact_flight_daily
UNION ALL
SELECT 'fact_flight_monthly', count(*), CAST(sum(flight_hours) AS DECIMAL(20,2)), CAST(sum(flight_cycles) AS BIGINT),
  NULL FROM fact_flight_monthly
UNION ALL
SELECT 'fact_logbook', count(*), NULL, NULL, CAST(sum(logbook_entries) AS BIGINT) FROM fact_logbook"""
    return {
        "full_refresh": f"WITH {reject_ctes}\n{counts}",
        "reject_log": f"WITH {reject_ctes}\nSELECT * FROM reject_log",
        "warehouse_tables": f"WITH {WAREHOUSE_SQL_CTES}\n{health}",
        "load_facts": f"WITH {WAREHOUSE_SQL_CTES}\n{facts}",
        "load_date_snowflake": f"WITH {WAREHOUSE_SQL_CTES}\nSELECT d.date_code, d.month_code, m.year FROM dim_date d JOIN dim_month m USING (month_code)",
        "load_dimensions": f"""WITH {WAREHOUSE_SQL_CTES}
SELECT 'aircraft' AS dimension, aircraft_id AS member, model AS attribute_1, manufacturer AS attribute_2 FROM dim_aircraft
UNION ALL
SELECT 'reporteur', CAST(reporteur_id AS VARCHAR), type, airport_code FROM dim_reporteur""",
    }


_SQL = _refresh_sql()
FULL_REFRESH_SQL = _SQL["full_refresh"]
REJECT_LOG_SQL = _SQL["reject_log"]
WAREHOUSE_TABLES_SQL = _SQL["warehouse_tables"]
LOAD_FACTS_SQL = _SQL["load_facts"]
LOAD_DATE_SNOWFLAKE_SQL = _SQL["load_date_snowflake"]
LOAD_DIMENSIONS_SQL = _SQL["load_dimensions"]
