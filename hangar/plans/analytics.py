"""Operational analytics over the cleaned flights, the warehouse and the raw sources.

Delay distributions and percentiles, top delayed aircraft, monthly trends,
report-rate anomalies, reporteur activity, data-quality counts, merged
maintenance periods, overlap clusters and flight/maintenance conflicts.
Estimates (distinct counts, percentiles) use Spark's mergeable sketches, so
they aggregate partially before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from hangar.functions.calendar import year_of, year_text
from hangar.functions.rounding import decimal_hundredths, rounded_ratio, sql_rounded_ratio
from hangar.functions.calendar import month_code
from hangar.functions.timespan import MICROS_PER_DAY, MICROS_PER_MINUTE, exact_sum, micros_between, per_unit
from hangar.operators import flights as fl
from hangar.operators import intervals
from hangar.operators import reports as rp
from hangar.operators.sequence import next_row
from hangar.plans.source_kpis import ACCEPTED_MANUFACTURERS, with_manufacturer_label
from hangar.plans.warehouse import WAREHOUSE_SQL_CTES, Warehouse, WarehouseBuild
from hangar.sources.readers import FleetSources

# Relative standard deviation of the distinct-count sketches (1%), and the
# accuracy of the percentile sketch (rank error at most 1/10000 of the group).
DISTINCT_RSD = 0.01
PERCENTILE_ACCURACY = 10000

# Arrival-delay histogram buckets: (label, upper bound in minutes, bound inclusive).
DELAY_BUCKETS = [
    ("early", 0, True),
    ("0-15", 15, True),
    ("15-60", 60, True),
    ("60-180", 180, True),
    ("180-360", 360, False),
]
LAST_DELAY_BUCKET = "360+"


def flown_kept_with_manufacturer(build: WarehouseBuild) -> DataFrame:
    """Non-cancelled kept flights on registered aircraft, with manufacturer, year and delay in microseconds."""
    kept = build.annotated_flights.where(F.col("kept") & (F.col("cancelled") == F.lit(False)))
    return kept.join(
        build.warehouse.dim_aircraft, kept["aircraftregistration"] == build.warehouse.dim_aircraft["aircraft_id"]
    ).select(
        "aircraft_id",
        "manufacturer",
        year_of("scheduleddeparture").alias("year"),
        fl.delay_micros().alias("delay_us"),
    )


def delay_distribution(build: WarehouseBuild) -> DataFrame:
    """Histogram of arrival delays of flown, cleaned flights per manufacturer and year, with shares."""
    flights = flown_kept_with_manufacturer(build)
    bucket = None
    for label, bound, inclusive in DELAY_BUCKETS:
        limit = F.lit(bound * MICROS_PER_MINUTE)
        test = F.col("delay_us") <= limit if inclusive else F.col("delay_us") < limit
        bucket = F.when(test, F.lit(label)) if bucket is None else bucket.when(test, F.lit(label))
    bucket = bucket.otherwise(F.lit(LAST_DELAY_BUCKET))
    counts = flights.groupBy("manufacturer", "year", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("flights"))
    group_total = F.sum("flights").over(Window.partitionBy("manufacturer", "year"))
    return counts.withColumn("share", F.col("flights") / group_total)


def approx_delay_percentiles(build: WarehouseBuild) -> DataFrame:
    """Exact flight counts and estimated 50th, 90th and 99th percentile arrival delays in minutes."""
    flights = flown_kept_with_manufacturer(build).withColumn("d", per_unit("delay_us", MICROS_PER_MINUTE))
    summary = flights.groupBy("manufacturer", "year").agg(
        F.count(F.lit(1)).alias("flights"),
        F.percentile_approx("d", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY).alias("_p"),
    )
    return summary.select(
        "manufacturer",
        "year",
        "flights",
        F.col("_p")[0].alias("p50"),
        F.col("_p")[1].alias("p90"),
        F.col("_p")[2].alias("p99"),
    )


def approx_fleet_size(sources: FleetSources, accepted: Sequence[str] = ACCEPTED_MANUFACTURERS) -> DataFrame:
    """Estimated distinct registrations per manufacturer label and year, from raw flights.

    An aircraft of another manufacturer is its own label, which needs no sketch.
    """
    flights = sources.flights.where(F.col("aircraftregistration").isNotNull())
    labelled = with_manufacturer_label(flights, "aircraftregistration", sources.aircraft, accepted)
    labelled = labelled.select("manufacturer", year_text("scheduleddeparture").alias("year"), "aircraftregistration")
    known = F.col("manufacturer").isin(list(accepted))
    estimated = labelled.where(known).groupBy("manufacturer", "year").agg(
        F.approx_count_distinct("aircraftregistration", DISTINCT_RSD).cast("double").alias("aircraft_estimate")
    )
    single = labelled.where(~known).select("manufacturer", "year").distinct()
    return estimated.unionByName(single.withColumn("aircraft_estimate", F.lit(1.0)))


def _staff_airport(df: DataFrame, staff: DataFrame, id_col: str) -> DataFrame:
    listed = staff.select(F.col("reporteurid").alias("_staff_id"), F.col("airport").alias("_staff_airport"))
    joined = df.join(listed, df[id_col] == listed["_staff_id"], "left")
    return joined.withColumn("airport_code", F.coalesce(F.col("_staff_airport"), F.lit(""))).drop(
        "_staff_id", "_staff_airport"
    )


def approx_reporteurs_per_airport(build: WarehouseBuild, staff: DataFrame) -> DataFrame:
    """Exact MAREP report counts and estimated distinct engineers per airport and year."""
    marep = build.kept_reports.where((F.col("reporteurclass") == "MAREP") & F.col("reporteurid").isNotNull())
    located = _staff_airport(marep, staff, "reporteurid")
    return located.groupBy("airport_code", year_of("reportingdate").alias("year")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.approx_count_distinct("reporteurid", DISTINCT_RSD).cast("double").alias("reporteur_estimate"),
    )


def top_delayed_aircraft(warehouse: Warehouse, top: int = 10) -> DataFrame:
    """The ``top`` aircraft with the highest delay rate in each year (ties by cycles, then id)."""
    yearly = (
        warehouse.fact_flight_monthly.join(F.broadcast(warehouse.dim_month), "month_code")
        .groupBy("year", "aircraft_id")
        .agg(F.sum("flight_cycles").cast("long").alias("cycles"), F.sum("delays").cast("long").alias("delays"))
        .where(F.col("cycles") > 0)
        .withColumn("delay_rate", F.col("delays") / F.col("cycles"))
    )
    order = Window.partitionBy("year").orderBy(F.desc("delay_rate"), F.desc("cycles"), F.asc("aircraft_id"))
    ranked = yearly.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("year", "rank", "aircraft_id", "cycles", "delays", "delay_rate")


def monthly_kpi_trend(warehouse: Warehouse) -> DataFrame:
    """Flight hours per aircraft by manufacturer and month, with the change from the previous month."""
    monthly = warehouse.fact_flight_monthly.join(warehouse.dim_aircraft, "aircraft_id")
    sums = monthly.groupBy("manufacturer", "month_code").agg(
        F.count_distinct("aircraft_id").alias("aircraft"), F.sum(decimal_hundredths("flight_hours")).alias("_h")
    )
    with_fh = sums.withColumn("fh", rounded_ratio("_h", F.col("aircraft") * F.lit(100), 2))
    previous = F.lag("fh").over(Window.partitionBy("manufacturer").orderBy("month_code"))
    return with_fh.withColumn("previous_fh", previous).select(
        "manufacturer",
        "month_code",
        "aircraft",
        "fh",
        "previous_fh",
        (F.col("fh") - F.col("previous_fh")).cast(DecimalType(11, 2)).alias("change"),
    )


def overlap_reject_summary(build: WarehouseBuild) -> DataFrame:
    """Flown flights and overlap rejects per aircraft and year of scheduled departure."""
    flown = build.annotated_flights.where(F.col("cancelled") == F.lit(False))
    return (
        flown.groupBy(F.col("aircraftregistration").alias("aircraft_id"), year_of("scheduleddeparture").alias("year"))
        .agg(F.count(F.lit(1)).alias("flown"), F.count(F.when(~F.col("kept"), F.lit(1))).alias("rejected"))
        .withColumn("reject_share", F.col("rejected") / F.col("flown"))
    )


def overlap_clusters(build: WarehouseBuild) -> DataFrame:
    """Clusters of two or more strictly overlapping flown flights per aircraft, with their overlap rejects."""
    flown = build.annotated_flights.where(
        (F.col("cancelled") == F.lit(False)) & F.col("actualdeparture").isNotNull() & F.col("actualarrival").isNotNull()
    )
    labelled = intervals.overlap_clusters(
        flown,
        "aircraftregistration",
        "actualdeparture",
        "actualarrival",
        ["scheduleddeparture", "scheduledarrival", "flight_id", "recorded_at"],
    )
    clusters = labelled.groupBy(F.col("aircraftregistration").alias("aircraft_id"), "cluster").agg(
        F.min("actualdeparture").alias("cluster_start"),
        F.max("actualarrival").alias("cluster_end"),
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(~F.col("kept"), F.lit(1))).alias("rejected"),
    )
    return clusters.where(F.col("flights") >= 2).select(
        "aircraft_id", "cluster_start", "cluster_end", "flights", "rejected"
    )


def merged_out_of_service(sources: FleetSources) -> DataFrame:
    """Each aircraft's overlapping or touching maintenance slots merged into maximal periods."""
    slots = sources.slots.where(
        F.col("aircraftregistration").isNotNull() & (F.col("scheduledarrival") >= F.col("scheduleddeparture"))
    )
    merged = intervals.merged_periods(
        slots, "aircraftregistration", "scheduleddeparture", "scheduledarrival", ["slotid"], all_true="programmed"
    )
    return merged.select(
        F.col("aircraftregistration").alias("aircraft_id"),
        "period_start",
        "period_end",
        F.col("rows").alias("slots"),
        "days",
        F.col("all_true").alias("scheduled"),
    )


def flight_maintenance_conflicts(build: WarehouseBuild, sources: FleetSources) -> DataFrame:
    """Kept flown flights that overlap a maintenance slot of the same aircraft, one row per pair."""
    flights = build.annotated_flights.where(F.col("kept") & (F.col("cancelled") == F.lit(False))).select(
        "flight_id",
        F.col("aircraftregistration").alias("_f_reg"),
        F.col("actualdeparture").alias("_f_start"),
        F.col("actualarrival").alias("_f_end"),
    )
    booked = sources.slots.where(F.col("scheduledarrival") >= F.col("scheduleddeparture")).select(
        "slotid",
        F.col("aircraftregistration").alias("_s_reg"),
        F.col("scheduleddeparture").alias("_s_start"),
        F.col("scheduledarrival").alias("_s_end"),
        "programmed",
    )
    bounds = sources.flights.select(
        F.struct(
            F.to_date(F.min(F.least("actualdeparture", "actualarrival"))).alias("first_day"),
            F.to_date(F.max(F.greatest("actualdeparture", "actualarrival"))).alias("last_day"),
        )
    ).scalar()
    pairs = intervals.overlapping_pairs(
        flights,
        booked,
        "_f_reg",
        "_s_reg",
        ("_f_start", "_f_end"),
        ("_s_start", "_s_end"),
        period=(bounds.getField("first_day"), bounds.getField("last_day")),
    )
    return pairs.select("flight_id", "slotid", F.col("_f_reg").alias("aircraft_id"), "programmed", "overlap_minutes")


def reporteur_activity(build: WarehouseBuild, staff: DataFrame) -> DataFrame:
    """Yearly activity of each reporting person: reports, aircraft covered, first and last day."""
    kept = rp.countable(build.kept_reports)
    roles = kept.groupBy(F.col("reporteurid").alias("_role_id")).agg(F.min("reporteurclass").alias("role"))
    yearly = kept.groupBy(F.col("reporteurid").alias("reporteur_id"), year_of("reportingdate").alias("year")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("aircraft_id").alias("aircraft"),
        F.min("reportingdate").alias("first_day"),
        F.max("reportingdate").alias("last_day"),
    )
    with_role = yearly.join(roles, yearly["reporteur_id"] == roles["_role_id"]).drop("_role_id")
    return _staff_airport(with_role, staff, "reporteur_id").select(
        "reporteur_id", "year", "role", "airport_code", "reports", "aircraft", "first_day", "last_day"
    )


def report_rate_anomalies(warehouse: Warehouse, threshold: float = 3.0) -> DataFrame:
    """Aircraft-months whose reports per cycle lie more than ``threshold`` standard deviations from their model-year mean.

    Peer statistics are one aggregation per (model, year), joined back, so no
    window holds a whole model-year.
    """
    entries = warehouse.fact_logbook.groupBy("aircraft_id", "month_code").agg(
        F.sum("logbook_entries").cast("long").alias("_entries")
    )
    months = (
        warehouse.fact_flight_monthly.where(F.col("flight_cycles") > 0)
        .join(entries, ["aircraft_id", "month_code"], "left")
        .join(warehouse.dim_aircraft, "aircraft_id")
        .select(
            "aircraft_id",
            "month_code",
            "model",
            F.substring("month_code", 1, 4).alias("_year"),
            (F.coalesce(F.col("_entries"), F.lit(0)) / F.col("flight_cycles")).alias("rate"),
        )
    )
    peers = months.groupBy("model", "_year").agg(F.avg("rate").alias("mean"), F.stddev_pop("rate").alias("std"))
    scored = months.join(peers, ["model", "_year"]).withColumn("z", (F.col("rate") - F.col("mean")) / F.col("std"))
    return scored.where((F.col("std") > 0) & (F.abs(F.col("z")) > F.lit(threshold))).select(
        "aircraft_id", "month_code", "model", "rate", "mean", "std", "z"
    )


def ata_chapter_report_rates(build: WarehouseBuild) -> DataFrame:
    """Kept reports per 1,000 flight hours by ATA system (first two digits of the chapter), model and year.

    Reports are those of the logbook's flight period on registered aircraft
    with a chapter; hours are the model-year totals of the monthly fact. Shows
    which aircraft systems drive the logbook.
    """
    warehouse = build.warehouse
    reports = (
        build.kept_reports.where(F.col("ata_chapter").isNotNull())
        .join(warehouse.dim_aircraft, "aircraft_id")
        .groupBy(
            F.substring("ata_chapter", 1, 2).alias("ata_system"),
            "model",
            F.substring("month_code", 1, 4).alias("year"),
        )
        .agg(F.count(F.lit(1)).alias("reports"))
    )
    hours = (
        warehouse.fact_flight_monthly.join(warehouse.dim_aircraft, "aircraft_id")
        .groupBy("model", F.substring("month_code", 1, 4).alias("year"))
        .agg(F.sum(decimal_hundredths("flight_hours")).alias("_h"))
    )
    joined = reports.join(hours, ["model", "year"])
    rate = rounded_ratio(F.col("reports") * F.lit(100), "_h", 3, 38)
    return joined.select(
        "ata_system", "model", "year", "reports", (F.lit(1000) * rate).cast(DecimalType(12, 3)).alias("RRh")
    )


def merged_availability(sources: FleetSources) -> DataFrame:
    """Out-of-service days per aircraft model and month, as summed slots and as merged periods.

    ``slot_days`` adds slot lengths (overlapping slots count twice, as in
    ADOS); ``merged_days`` adds the lengths of each aircraft's merged periods,
    attributed like slots to the month they start in; ``double_counted_days``
    is the difference. ``aircraft`` counts aircraft with a slot starting in
    the month. Slots on unregistered aircraft or ending before they start are left out.
    """
    slots = sources.slots.where(
        F.col("aircraftregistration").isNotNull() & (F.col("scheduledarrival") >= F.col("scheduleddeparture"))
    )
    models = sources.aircraft.select(F.col("aircraft_reg_code").alias("aircraftregistration"), F.col("aircraft_model").alias("model"))
    slot_sums = slots.join(models, "aircraftregistration").groupBy(
        "model", month_code("scheduleddeparture").alias("month_code")
    ).agg(
        F.count_distinct("aircraftregistration").alias("aircraft"),
        exact_sum(micros_between("scheduleddeparture", "scheduledarrival")).alias("_slot_us"),
    )
    periods = intervals.merged_periods(slots, "aircraftregistration", "scheduleddeparture", "scheduledarrival", ["slotid"])
    merged_sums = periods.join(models, "aircraftregistration").groupBy(
        "model", month_code("period_start").alias("month_code")
    ).agg(exact_sum(micros_between("period_start", "period_end")).alias("_merged_us"))
    joined = slot_sums.join(merged_sums, ["model", "month_code"], "left")
    merged_us = F.coalesce(F.col("_merged_us"), F.lit(0))
    return joined.select(
        "model",
        "month_code",
        "aircraft",
        per_unit("_slot_us", MICROS_PER_DAY).alias("slot_days"),
        per_unit(merged_us, MICROS_PER_DAY).alias("merged_days"),
        per_unit(F.col("_slot_us") - merged_us, MICROS_PER_DAY).alias("double_counted_days"),
    )


def turnaround_times(build: WarehouseBuild) -> DataFrame:
    """Ground time between an aircraft's consecutive kept flights, per arrival airport and year.

    For each kept flown flight the next kept flown flight of the same aircraft
    (in actual departure order) gives the turnaround: minutes from arrival to
    the next departure, counted at the arrival airport when the next flight
    leaves from that airport (a consistent rotation). ``broken_rotations``
    counts next flights that leave from another airport. Year is that of the
    arriving flight's scheduled departure.
    """
    flown = build.annotated_flights.where(F.col("kept") & fl.sequenced())
    order = ["actualdeparture", "actualarrival", "scheduleddeparture", "scheduledarrival", "flight_id", "recorded_at"]
    paired = next_row(flown, "aircraftregistration", "actualdeparture", order, ["actualdeparture", "departureairport"])
    ground_us = micros_between("actualarrival", "next_actualdeparture")
    consistent = F.col("next_departureairport") == F.col("arrivalairport")
    return (
        paired.where(F.col("next_actualdeparture").isNotNull() & F.col("arrivalairport").isNotNull())
        .groupBy(F.col("arrivalairport").alias("airport"), year_of("scheduleddeparture").alias("year"))
        .agg(
            F.count(F.when(consistent, F.lit(1))).alias("turnarounds"),
            F.count(F.when(~consistent, F.lit(1))).alias("broken_rotations"),
            exact_sum(F.when(consistent, ground_us)).alias("_ground_us"),
            F.min(F.when(consistent, ground_us)).alias("_min_us"),
            F.max(F.when(consistent, ground_us)).alias("_max_us"),
        )
        .select(
            "airport",
            "year",
            "turnarounds",
            "broken_rotations",
            (F.col("_ground_us").cast("double") / F.lit(float(MICROS_PER_MINUTE)) / F.col("turnarounds")).alias("avg_ground_minutes"),
            per_unit("_min_us", MICROS_PER_MINUTE).alias("min_ground_minutes"),
            per_unit("_max_us", MICROS_PER_MINUTE).alias("max_ground_minutes"),
        )
    )


FLIGHT_RECORD_COLUMNS = [
    "flight_id",
    "aircraftregistration",
    "scheduleddeparture",
    "scheduledarrival",
    "actualdeparture",
    "actualarrival",
    "departureairport",
    "arrivalairport",
    "delaycode",
    "cancelled",
    "passengers",
]

DATA_QUALITY_ISSUES = [
    ("flight_legs", "null_registration"),
    ("flight_legs", "cancelled"),
    ("flight_legs", "swapped"),
    ("flight_legs", "overlap_rejected"),
    ("flight_legs", "redelivered"),
    ("maintenance_slots", "ends_before_start"),
    ("maintenance_slots", "null_programmed"),
    ("maintenance_slots", "crosses_month_end"),
    ("maintenance_slots", "unknown_aircraft"),
    ("postflight_reports", "unknown_aircraft"),
    ("postflight_reports", "out_of_range"),
    ("postflight_reports", "null_class"),
    ("postflight_reports", "null_reporteur"),
    ("postflight_reports", "repeated"),
]


def _counts(df: DataFrame, source: str, issues: dict[str, object]) -> DataFrame:
    """One row per issue from a single aggregation of conditional counts."""
    wide = df.agg(*[F.count(F.when(cond, F.lit(1))).alias(name) for name, cond in issues.items()])
    return wide.unpivot([], list(issues), "issue", "rows").select(F.lit(source).alias("source"), "issue", "rows")


def _extra_copies(df: DataFrame, columns: Sequence[str], source: str, issue: str) -> DataFrame:
    """Rows beyond the first of each group of rows equal in ``columns`` (NULLs compare equal)."""
    groups = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("rows")).select(
        F.lit(source).alias("source"), F.lit(issue).alias("issue"), "rows"
    )


def data_quality_profile(sources: FleetSources, build: WarehouseBuild) -> DataFrame:
    """Rows hit by each data-quality issue of each operational table; zero counts included."""
    flights = fl.swap_reversed_times(sources.flights)
    flight_counts = _counts(
        flights,
        "flight_legs",
        {
            "null_registration": F.col("aircraftregistration").isNull(),
            "cancelled": F.col("cancelled") == F.lit(True),
            "swapped": F.col("swapped"),
        },
    )
    overlap = build.annotated_flights.agg(F.count(F.when(~F.col("kept"), F.lit(1))).alias("rows")).select(
        F.lit("flight_legs").alias("source"), F.lit("overlap_rejected").alias("issue"), "rows"
    )
    redelivered = _extra_copies(sources.flights, FLIGHT_RECORD_COLUMNS, "flight_legs", "redelivered")

    codes = sources.aircraft.select(F.col("aircraft_reg_code").alias("_code")).distinct()
    slots = sources.slots.join(codes, sources.slots["aircraftregistration"] == codes["_code"], "left")
    slot_counts = _counts(
        slots,
        "maintenance_slots",
        {
            "ends_before_start": F.col("scheduledarrival") < F.col("scheduleddeparture"),
            "null_programmed": F.col("programmed").isNull(),
            "crosses_month_end": F.date_trunc("month", "scheduledarrival") > F.date_trunc("month", "scheduleddeparture"),
            "unknown_aircraft": F.col("_code").isNull(),
        },
    )

    marked = rp.mark_known(sources.reports, sources.aircraft)
    in_range = F.col("reportingdate").between(build.first_day, build.last_day)
    report_counts = _counts(
        marked,
        "postflight_reports",
        {
            "unknown_aircraft": ~F.col("known"),
            "out_of_range": F.col("known") & ~in_range,
            "null_class": F.col("reporteurclass").isNull(),
            "null_reporteur": F.col("reporteurid").isNull(),
        },
    )
    # Reports with one work order are copies, so their long descriptions needn't be read.
    repeated = _extra_copies(sources.reports, ["workorderid"], "postflight_reports", "repeated")

    parts = [flight_counts, overlap, redelivered, slot_counts, report_counts, repeated]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.withColumn("rows", F.col("rows").cast("long"))


# Reference SQL (DuckDB dialect) over the source tables, for the jobs with exact results.

_FLOWN_KEPT_SQL = """
flown_kept AS (
  SELECT f.*, a.manufacturer, CAST(year(f.scheduleddeparture) AS INTEGER) AS year,
    epoch_us(f.actualarrival) - epoch_us(f.scheduledarrival) AS delay_us
  FROM annotated_flights f JOIN dim_aircraft a ON a.aircraft_id = f.aircraftregistration
  WHERE f.kept AND f.cancelled = false
)"""

DELAY_DISTRIBUTION_SQL = f"""WITH {WAREHOUSE_SQL_CTES}, {_FLOWN_KEPT_SQL},
bucketed AS (
  SELECT manufacturer, year, CASE WHEN delay_us <= 0 THEN 'early' WHEN delay_us <= 900000000 THEN '0-15'
      WHEN delay_us <= 3600000000 THEN '15-60' WHEN delay_us <= 10800000000 THEN '60-180'
      WHEN delay_us < 21600000000 THEN '180-360' ELSE '360+' END AS bucket
  FROM flown_kept
),
counts AS (SELECT manufacturer, year, bucket, count(*) AS flights FROM bucketed GROUP BY 1, 2, 3)
SELECT manufacturer, year, bucket, flights,
  CAST(flights AS DOUBLE) / sum(flights) OVER (PARTITION BY manufacturer, year) AS share
FROM counts"""

TOP_DELAYED_AIRCRAFT_SQL = f"""WITH {WAREHOUSE_SQL_CTES},
yearly AS (
  SELECT m.year, f.aircraft_id, CAST(sum(f.flight_cycles) AS BIGINT) AS cycles, CAST(sum(f.delays) AS BIGINT) AS delays
  FROM fact_flight_monthly f JOIN dim_month m ON m.month_code = f.month_code GROUP BY 1, 2
),
ranked AS (
  SELECT *, CAST(delays AS DOUBLE) / cycles AS delay_rate,
    CAST(row_number() OVER (PARTITION BY year ORDER BY CAST(delays AS DOUBLE) / cycles DESC, cycles DESC, aircraft_id) AS INTEGER) AS rank
  FROM yearly WHERE cycles > 0
)
SELECT year, rank, aircraft_id, cycles, delays, delay_rate FROM ranked WHERE rank <= 10"""

MONTHLY_KPI_TREND_SQL = f"""WITH {WAREHOUSE_SQL_CTES},
sums AS (
  SELECT a.manufacturer, f.month_code, count(DISTINCT f.aircraft_id) AS aircraft,
    sum(CAST(f.flight_hours * 100 AS HUGEINT)) AS h
  FROM fact_flight_monthly f JOIN dim_aircraft a ON a.aircraft_id = f.aircraft_id GROUP BY 1, 2
),
with_fh AS (SELECT manufacturer, month_code, aircraft, {sql_rounded_ratio('h', 'aircraft * 100', 2)} AS fh FROM sums),
with_prev AS (
  SELECT *, lag(fh) OVER (PARTITION BY manufacturer ORDER BY month_code) AS previous_fh FROM with_fh
)
SELECT manufacturer, month_code, aircraft, fh, previous_fh, CAST(fh - previous_fh AS DECIMAL(11,2)) AS change
FROM with_prev"""

OVERLAP_REJECT_SUMMARY_SQL = f"""WITH {WAREHOUSE_SQL_CTES}
SELECT aircraftregistration AS aircraft_id, CAST(year(scheduleddeparture) AS INTEGER) AS year, count(*) AS flown,
  count(*) FILTER (WHERE NOT kept) AS rejected,
  CAST(count(*) FILTER (WHERE NOT kept) AS DOUBLE) / count(*) AS reject_share
FROM annotated_flights WHERE cancelled = false GROUP BY 1, 2"""

OVERLAP_CLUSTERS_SQL = f"""WITH {WAREHOUSE_SQL_CTES},
ordered AS (
  SELECT *, max(actualarrival) OVER (PARTITION BY aircraftregistration
      ORDER BY actualdeparture, actualarrival, scheduleddeparture, scheduledarrival, flight_id, recorded_at
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM annotated_flights
  WHERE cancelled = false AND actualdeparture IS NOT NULL AND actualarrival IS NOT NULL
),
numbered AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR actualdeparture >= reach THEN 1 ELSE 0 END) OVER (
      PARTITION BY aircraftregistration
      ORDER BY actualdeparture, actualarrival, scheduleddeparture, scheduledarrival, flight_id, recorded_at
      ROWS UNBOUNDED PRECEDING) AS cluster
  FROM ordered
)
SELECT aircraftregistration AS aircraft_id, min(actualdeparture) AS cluster_start, max(actualarrival) AS cluster_end,
  count(*) AS flights, count(*) FILTER (WHERE NOT kept) AS rejected
FROM numbered GROUP BY aircraftregistration, cluster HAVING count(*) >= 2"""

MERGED_OUT_OF_SERVICE_SQL = """WITH slots AS (
  SELECT * FROM maintenance_slots
  WHERE aircraftregistration IS NOT NULL AND scheduledarrival >= scheduleddeparture
),
ordered AS (
  SELECT *, max(scheduledarrival) OVER (PARTITION BY aircraftregistration
      ORDER BY scheduleddeparture, scheduledarrival, slotid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM slots
),
numbered AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR scheduleddeparture > reach THEN 1 ELSE 0 END) OVER (
      PARTITION BY aircraftregistration ORDER BY scheduleddeparture, scheduledarrival, slotid ROWS UNBOUNDED PRECEDING) AS period
  FROM ordered
)
SELECT aircraftregistration AS aircraft_id, min(scheduleddeparture) AS period_start, max(scheduledarrival) AS period_end,
  count(*) AS slots,
  CAST(epoch_us(max(scheduledarrival)) - epoch_us(min(scheduleddeparture)) AS DOUBLE) / 86400000000 AS days,
  bool_and(coalesce(programmed, false)) AS scheduled
FROM numbered GROUP BY aircraftregistration, period"""

FLIGHT_MAINTENANCE_CONFLICTS_SQL = f"""WITH {WAREHOUSE_SQL_CTES}
SELECT f.flight_id, s.slotid, f.aircraftregistration AS aircraft_id, s.programmed,
  CAST(epoch_us(least(f.actualarrival, s.scheduledarrival)) - epoch_us(greatest(f.actualdeparture, s.scheduleddeparture)) AS DOUBLE)
    / 60000000 AS overlap_minutes
FROM annotated_flights f JOIN maintenance_slots s
  ON s.aircraftregistration = f.aircraftregistration
  AND f.actualdeparture < s.scheduledarrival AND s.scheduleddeparture < f.actualarrival
WHERE f.kept AND f.cancelled = false AND s.scheduledarrival >= s.scheduleddeparture"""

REPORTEUR_ACTIVITY_SQL = f"""WITH {WAREHOUSE_SQL_CTES},
kept AS (SELECT * FROM kept_reports WHERE reporteurclass IS NOT NULL AND reporteurid IS NOT NULL),
roles AS (SELECT reporteurid, min(reporteurclass) AS role FROM kept GROUP BY 1)
SELECT k.reporteurid AS reporteur_id, CAST(year(k.reportingdate) AS INTEGER) AS year, r.role,
  coalesce(any_value(m.airport), '') AS airport_code, count(*) AS reports, count(DISTINCT k.aircraft_id) AS aircraft,
  min(k.reportingdate) AS first_day, max(k.reportingdate) AS last_day
FROM kept k JOIN roles r ON r.reporteurid = k.reporteurid
LEFT JOIN maintenance_staff m ON m.reporteurid = k.reporteurid
GROUP BY k.reporteurid, year(k.reportingdate), r.role"""

REPORT_RATE_ANOMALIES_SQL = f"""WITH {WAREHOUSE_SQL_CTES},
entries AS (SELECT aircraft_id, month_code, sum(logbook_entries) AS e FROM fact_logbook GROUP BY 1, 2),
months AS (
  SELECT f.aircraft_id, f.month_code, a.model, substr(f.month_code, 1, 4) AS y,
    CAST(coalesce(e.e, 0) AS DOUBLE) / f.flight_cycles AS rate
  FROM fact_flight_monthly f LEFT JOIN entries e ON e.aircraft_id = f.aircraft_id AND e.month_code = f.month_code
  JOIN dim_aircraft a ON a.aircraft_id = f.aircraft_id
  WHERE f.flight_cycles > 0
),
peers AS (SELECT model, y, avg(rate) AS mean, stddev_pop(rate) AS std FROM months GROUP BY 1, 2),
scored AS (SELECT m.*, p.mean, p.std, (m.rate - p.mean) / p.std AS z FROM months m JOIN peers p USING (model, y) WHERE p.std > 0)
SELECT aircraft_id, month_code, model, rate, mean, std, z FROM scored WHERE abs(z) > 3"""


def _data_quality_sql() -> str:
    record = ", ".join(FLIGHT_RECORD_COLUMNS)
    return f"""WITH {WAREHOUSE_SQL_CTES},
counts AS (
  SELECT 'flight_legs' AS source, 'null_registration' AS issue, count(*) FILTER (WHERE aircraftregistration IS NULL) AS rows FROM flight_legs
  UNION ALL SELECT 'flight_legs', 'cancelled', count(*) FILTER (WHERE cancelled) FROM flight_legs
  UNION ALL SELECT 'flight_legs', 'swapped', count(*) FILTER (WHERE swapped) FROM repaired_flights
  UNION ALL SELECT 'flight_legs', 'overlap_rejected', count(*) FILTER (WHERE NOT kept) FROM annotated_flights
  UNION ALL SELECT 'flight_legs', 'redelivered', coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM flight_legs GROUP BY {record})
  UNION ALL SELECT 'maintenance_slots', 'ends_before_start', count(*) FILTER (WHERE scheduledarrival < scheduleddeparture) FROM maintenance_slots
  UNION ALL SELECT 'maintenance_slots', 'null_programmed', count(*) FILTER (WHERE programmed IS NULL) FROM maintenance_slots
  UNION ALL SELECT 'maintenance_slots', 'crosses_month_end',
    count(*) FILTER (WHERE date_trunc('month', scheduledarrival) > date_trunc('month', scheduleddeparture)) FROM maintenance_slots
  UNION ALL SELECT 'maintenance_slots', 'unknown_aircraft',
    count(*) FILTER (WHERE aircraftregistration IS NULL OR aircraftregistration NOT IN (SELECT aircraft_reg_code FROM aircraft_registry)) FROM maintenance_slots
  UNION ALL SELECT 'postflight_reports', 'unknown_aircraft',
    count(*) FILTER (WHERE aircraftregistration IS NULL OR aircraftregistration NOT IN (SELECT aircraft_reg_code FROM aircraft_registry)) FROM postflight_reports
  UNION ALL SELECT 'postflight_reports', 'out_of_range',
    count(*) FILTER (WHERE aircraftregistration IN (SELECT aircraft_reg_code FROM aircraft_registry)
      AND NOT reportingdate BETWEEN (SELECT first_day FROM flight_period) AND (SELECT last_day FROM flight_period)) FROM postflight_reports
  UNION ALL SELECT 'postflight_reports', 'null_class', count(*) FILTER (WHERE reporteurclass IS NULL) FROM postflight_reports
  UNION ALL SELECT 'postflight_reports', 'null_reporteur', count(*) FILTER (WHERE reporteurid IS NULL) FROM postflight_reports
  UNION ALL SELECT 'postflight_reports', 'repeated', coalesce(sum(n - 1), 0)
    FROM (SELECT count(*) AS n FROM postflight_reports GROUP BY ALL_COLUMNS_PLACEHOLDER)
)
SELECT source, issue, CAST(rows AS BIGINT) AS rows FROM counts"""


DATA_QUALITY_PROFILE_SQL = _data_quality_sql().replace(
    "ALL_COLUMNS_PLACEHOLDER",
    "workorderid, aircraftregistration, reporteurclass, reporteurid, reportingdate, ata_chapter, description",
)


ATA_CHAPTER_REPORT_RATES_SQL = f"""WITH {WAREHOUSE_SQL_CTES},
rep AS (
  SELECT substr(k.ata_chapter, 1, 2) AS ata_system, a.model, substr(k.month_code, 1, 4) AS year, count(*) AS reports
  FROM kept_reports k JOIN dim_aircraft a ON a.aircraft_id = k.aircraft_id
  WHERE k.ata_chapter IS NOT NULL GROUP BY 1, 2, 3
),
hrs AS (
  SELECT a.model, substr(f.month_code, 1, 4) AS year, sum(CAST(f.flight_hours * 100 AS HUGEINT)) AS h
  FROM fact_flight_monthly f JOIN dim_aircraft a ON a.aircraft_id = f.aircraft_id GROUP BY 1, 2
)
SELECT ata_system, model, year, reports, CAST(1000 * {sql_rounded_ratio('100 * reports', 'h', 3, 18)} AS DECIMAL(12,3)) AS RRh
FROM rep JOIN hrs USING (model, year)"""


MERGED_AVAILABILITY_SQL = f"""WITH slots AS (
  SELECT s.*, a.aircraft_model AS model FROM maintenance_slots s
  JOIN aircraft_registry a ON a.aircraft_reg_code = s.aircraftregistration
  WHERE s.scheduledarrival >= s.scheduleddeparture
),
periods AS ({MERGED_OUT_OF_SERVICE_SQL}),
slot_sums AS (
  SELECT model, strftime(scheduleddeparture, '%Y-%m') AS month_code, count(DISTINCT aircraftregistration) AS aircraft,
    sum(epoch_us(scheduledarrival) - epoch_us(scheduleddeparture)) AS slot_us
  FROM slots GROUP BY 1, 2
),
merged_sums AS (
  SELECT a.aircraft_model AS model, strftime(p.period_start, '%Y-%m') AS month_code,
    sum(epoch_us(p.period_end) - epoch_us(p.period_start)) AS merged_us
  FROM periods p JOIN aircraft_registry a ON a.aircraft_reg_code = p.aircraft_id GROUP BY 1, 2
)
SELECT s.model, s.month_code, s.aircraft, CAST(s.slot_us AS DOUBLE) / 86400000000 AS slot_days,
  CAST(coalesce(m.merged_us, 0) AS DOUBLE) / 86400000000 AS merged_days,
  CAST(s.slot_us - coalesce(m.merged_us, 0) AS DOUBLE) / 86400000000 AS double_counted_days
FROM slot_sums s LEFT JOIN merged_sums m ON m.model = s.model AND m.month_code = s.month_code"""


TURNAROUND_TIMES_SQL = f"""WITH {WAREHOUSE_SQL_CTES},
flown AS (
  SELECT *, lead(actualdeparture) OVER w AS next_dep, lead(departureairport) OVER w AS next_airport
  FROM annotated_flights
  WHERE kept AND cancelled = false AND actualdeparture IS NOT NULL AND actualarrival IS NOT NULL
  WINDOW w AS (PARTITION BY aircraftregistration
    ORDER BY actualdeparture, actualarrival, scheduleddeparture, scheduledarrival, flight_id, recorded_at)
),
paired AS (
  SELECT arrivalairport AS airport, CAST(year(scheduleddeparture) AS INTEGER) AS year,
    next_airport = arrivalairport AS consistent, epoch_us(next_dep) - epoch_us(actualarrival) AS g
  FROM flown WHERE next_dep IS NOT NULL AND arrivalairport IS NOT NULL
)
SELECT airport, year, count(*) FILTER (WHERE consistent) AS turnarounds,
  count(*) FILTER (WHERE NOT consistent) AS broken_rotations,
  CAST(sum(g) FILTER (WHERE consistent) AS DOUBLE) / 60000000 / count(*) FILTER (WHERE consistent) AS avg_ground_minutes,
  CAST(min(g) FILTER (WHERE consistent) AS DOUBLE) / 60000000 AS min_ground_minutes,
  CAST(max(g) FILTER (WHERE consistent) AS DOUBLE) / 60000000 AS max_ground_minutes
FROM paired GROUP BY 1, 2"""
