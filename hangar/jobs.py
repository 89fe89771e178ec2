"""Named jobs, one function per job, each taking ``(spark, source_dir)``.

``source_dir`` holds the five operational tables as ``<name>.parquet``:
flight_legs, maintenance_slots, postflight_reports, aircraft_registry and
maintenance_staff. Every job returns a DataFrame and leaves it uncollected,
except the refresh jobs, which write the warehouse and return a summary.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangar import sources as src
from hangar.operators import flights as fl
from hangar.operators import integrity
from hangar.operators import maintenance as mx
from hangar.operators import reports as rp
from hangar.plans import analytics, audit, capacity, defects, fleet, grounding, kpis, logbook, models, olap, reconcile, refresh, reliability, repairs, restatements, source_kpis
from hangar.plans import warehouse as wh
from hangar.session import warehouse_root
from hangar.sources import landing
from hangar.streaming import jobs as streams


def load(spark: SparkSession, source_dir: str) -> src.FleetSources:
    """The five sources of ``source_dir``, checked against their declared schemas."""
    return src.FleetSources.from_dir(spark, source_dir)


def build(spark: SparkSession, source_dir: str, strict: bool = True, store: Collection[str] = ()) -> wh.WarehouseBuild:
    """The lazily built warehouse of ``source_dir``; intermediate results in ``store`` are written at once."""
    return wh.build_warehouse(load(spark, source_dir), strict=strict, store=store)


# Scans -----------------------------------------------------------------------------------------


def scan_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seven flight columns the warehouse reads, unfiltered."""
    return src.scan_flights(load(spark, source_dir))


def scan_maintenance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four maintenance-slot columns the warehouse reads, unfiltered."""
    return src.scan_maintenance(load(spark, source_dir))


def scan_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four report columns the warehouse reads, unfiltered."""
    return src.scan_reports(load(spark, source_dir))


def scan_aircraft_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The aircraft registry lookup, unchanged."""
    return src.scan_aircraft_lookup(load(spark, source_dir))


def scan_personnel_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The maintenance staff lookup."""
    return src.scan_personnel_lookup(load(spark, source_dir))


# Cleaning --------------------------------------------------------------------------------------


def swap_reversed_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every flight row with reversed actual times of flown flights exchanged, and ``swapped``."""
    return fl.swap_reversed_times(load(spark, source_dir).flights)


def validate_flight_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flight rows the warehouse cannot take (NULL cancelled, flown without actual time)."""
    return fl.flight_problems(load(spark, source_dir).flights)


def stage_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every flight with its day, month and measures, before the overlap rule."""
    return fl.stage_flights(load(spark, source_dir).flights)


def drop_overlapping_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repaired flights with ``kept`` telling whether the overlap rule keeps them."""
    return fl.drop_overlapping_flights(fl.swap_reversed_times(load(spark, source_dir).flights))


def clean_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned flight set that feeds the warehouse; overlapping flights go to the published reject log."""
    flagged = build(spark, source_dir, store=("flight_core",)).flight_core
    refresh.publish_rejects(spark, warehouse_root(spark, source_dir), "overlap", fl.overlap_rejects(flagged))
    return fl.clean_flights(flagged)


def out_of_service_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every maintenance slot with its month and out-of-service days."""
    return mx.out_of_service_days(load(spark, source_dir).slots)


def validate_report_aircraft(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every report with ``known`` telling whether its aircraft is registered."""
    sources = load(spark, source_dir)
    return rp.validate_report_aircraft(sources.reports, sources.aircraft)


def flight_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last kept flight day of the fleet."""
    daily = build(spark, source_dir).daily_totals
    return daily.agg(F.min("flight_date").alias("first_day"), F.max("flight_date").alias("last_day"))


def reports_in_flight_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Known reports inside the fleet's flight period, with their month."""
    return build(spark, source_dir).kept_reports.select(
        "workorderid", "aircraft_id", "reporteurclass", "reporteurid", "month_code"
    )


# Aggregates ------------------------------------------------------------------------------------


def flights_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unrounded daily sums per aircraft over kept flights."""
    return fl.as_flight_sums(build(spark, source_dir).daily_totals, "flight_date")


def flights_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unrounded monthly sums per aircraft over kept flights."""
    return fl.as_flight_sums(build(spark, source_dir).monthly_totals, "month_code")


def maintenance_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scheduled and unscheduled out-of-service days per aircraft and month."""
    return mx.maintenance_by_month(load(spark, source_dir).slots)


def report_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept reports per aircraft, reporteur, role and month."""
    return build(spark, source_dir).report_counts.select(
        "aircraft_id", "reporteur_id", "role", "month_code", "reports"
    )


# Warehouse tables ------------------------------------------------------------------------------


def dim_aircraft(spark: SparkSession, source_dir: str) -> DataFrame:
    """The aircraft dimension."""
    return wh.dim_aircraft(load(spark, source_dir).aircraft)


def dim_reporteur(spark: SparkSession, source_dir: str) -> DataFrame:
    """The reporteur dimension."""
    return build(spark, source_dir).warehouse.dim_reporteur


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The day dimension."""
    return build(spark, source_dir).warehouse.dim_date


def dim_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The month dimension."""
    return build(spark, source_dir).warehouse.dim_month


def fact_flight_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily flight fact."""
    return build(spark, source_dir).warehouse.fact_flight_daily


def fact_flight_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly flight and maintenance fact."""
    return build(spark, source_dir).warehouse.fact_flight_monthly


def star_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly fact widened with model, manufacturer and year."""
    return wh.monthly_star(build(spark, source_dir).warehouse)


# KPIs ------------------------------------------------------------------------------------------


def kpi_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twelve utilization KPIs per manufacturer and year, from the warehouse."""
    return kpis.kpi_utilization(build(spark, source_dir).warehouse)


def kpi_reporting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report rates per manufacturer and year, from the warehouse."""
    return kpis.kpi_reporting(build(spark, source_dir).warehouse)


def kpi_reporting_per_role(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report rates per manufacturer, year and role, from the warehouse."""
    return kpis.kpi_reporting_per_role(build(spark, source_dir).warehouse)


def fact_logbook(spark: SparkSession, source_dir: str) -> DataFrame:
    """The logbook fact; fails, listing the keys, when reporteurs have two roles in one aircraft-month."""
    return logbook.checked_fact_logbook(build(spark, source_dir, store=("report_counts",)).report_counts)


def logbook_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The logbook fact joined to its reporteur's role and airport; unknown aircraft go to the published reject log."""
    sources = load(spark, source_dir)
    unknown = rp.unknown_aircraft_rejects(sources.reports, sources.aircraft)
    refresh.publish_rejects(spark, warehouse_root(spark, source_dir), "unknown_aircraft", unknown)
    counts = wh.build_warehouse(sources, store=("report_counts",)).report_counts
    return logbook.logbook_build(counts, sources.staff)


def fleet_by_manufacturer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The registrations of each manufacturer name in the registry."""
    return fleet.fleet_by_manufacturer(load(spark, source_dir).aircraft)


def fleet_size_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aircraft counted by the per-aircraft KPIs, per manufacturer and year."""
    return fleet.fleet_size_by_year(build(spark, source_dir).warehouse)


# Source-direct KPIs ----------------------------------------------------------------------------


def manufacturer_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every registration seen in the operational tables with its source-side manufacturer label."""
    return source_kpis.manufacturer_lookup(load(spark, source_dir))


def activity_union(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw flights and slots stacked into one activity table."""
    return source_kpis.activity_union(load(spark, source_dir))


def source_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Utilization KPIs straight from the raw flights and slots."""
    return source_kpis.source_utilization(load(spark, source_dir))


def source_reporting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report rates straight from the raw reports and flights."""
    return source_kpis.source_reporting(load(spark, source_dir))


def source_reporting_per_role(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-class report rates straight from the raw reports and flights."""
    return source_kpis.source_reporting_per_role(load(spark, source_dir))


def classify_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights per manufacturer, year and warehouse delay class."""
    return source_kpis.classify_delays(load(spark, source_dir))


def classify_delays_uncapped(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights and source-rule delays per manufacturer label and year."""
    return source_kpis.classify_delays_uncapped(load(spark, source_dir))


def reconcile_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse KPIs beside their source-direct twins, where the two disagree."""
    sources = load(spark, source_dir)
    warehouse = wh.build_warehouse(sources).warehouse
    return reconcile.reconcile(
        [
            ("utilization", kpis.kpi_utilization(warehouse), source_kpis.source_utilization(sources), reconcile.UTILIZATION_KPIS),
            ("reporting", kpis.kpi_reporting(warehouse), source_kpis.source_reporting(sources), reconcile.RATE_KPIS),
            (
                "reporting_per_role",
                kpis.kpi_reporting_per_role(warehouse),
                source_kpis.source_reporting_per_role(sources),
                reconcile.RATE_KPIS,
            ),
        ]
    )


# Checks, reject log and publishing ----------------------------------------------------------


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicate or NULL keys of the seven candidate warehouse tables."""
    return integrity.primary_key_problems(build(spark, source_dir, strict=False).warehouse.tables())


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidate warehouse rows whose aircraft, month, date or reporteur has no parent."""
    return integrity.foreign_key_problems(build(spark, source_dir, strict=False).warehouse.tables())


def reject_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the reject log of the overlap and unknown-aircraft rules, replacing the previous one."""
    root = warehouse_root(spark, source_dir)
    refresh.publish(spark, root, {"reject_log": build(spark, source_dir).warehouse.reject_log})
    return refresh.open_table(spark, root, "reject_log")


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild and publish the whole warehouse; one row per published table with its row count."""
    return refresh.full_refresh(spark, load(spark, source_dir), warehouse_root(spark, source_dir))


def warehouse_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the warehouse, then read its seven tables back with their key health."""
    root = warehouse_root(spark, source_dir)
    refresh.full_refresh(spark, load(spark, source_dir), root)
    return refresh.table_health(spark, root)


def load_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check and publish the aircraft and reporteur dimensions; return them read back."""
    return refresh.load_dimensions(spark, build(spark, source_dir, store=("report_counts",)), warehouse_root(spark, source_dir))


def load_date_snowflake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the month and then the day dimension; return days with month and year."""
    return refresh.load_date_snowflake(spark, build(spark, source_dir, store=("daily_totals",)), warehouse_root(spark, source_dir))


def load_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check and publish the three facts; return a summary per fact."""
    return refresh.load_facts(spark, build(spark, source_dir, store=("daily_totals", "report_counts")), warehouse_root(spark, source_dir))


# OLAP roll-ups -------------------------------------------------------------------------------


def rollup_hours_cycles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flight hours and take-offs by aircraft, model or manufacturer and by day, month or year."""
    return olap.rollup_hours_cycles(build(spark, source_dir).warehouse)


def rollup_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Availability and punctuality KPIs by aircraft level and by month or year."""
    return olap.rollup_availability(build(spark, source_dir).warehouse)


def rollup_report_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """All, pilot and maintenance report rates by aircraft level and by month or year."""
    return olap.rollup_report_rates(build(spark, source_dir).warehouse)


def maintenance_rates_by_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintenance report rates per engineer airport and aircraft level, over all time."""
    return olap.maintenance_rates_by_airport(build(spark, source_dir).warehouse)


# Analytics -------------------------------------------------------------------------------------


def delay_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Histogram of arrival delays of flown, cleaned flights per manufacturer and year."""
    return analytics.delay_distribution(build(spark, source_dir))


def approx_delay_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile arrival delay per manufacturer and year."""
    return analytics.approx_delay_percentiles(build(spark, source_dir))


def approx_fleet_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct active aircraft per manufacturer label and year."""
    return analytics.approx_fleet_size(load(spark, source_dir))


def approx_reporteurs_per_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct maintenance engineers reporting from each airport per year."""
    sources = load(spark, source_dir)
    return analytics.approx_reporteurs_per_airport(wh.build_warehouse(sources), sources.staff)


def top_delayed_aircraft(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten aircraft with the highest delay rate in each year."""
    return analytics.top_delayed_aircraft(build(spark, source_dir).warehouse)


def monthly_kpi_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly flight hours per aircraft by manufacturer, with the change from the previous month."""
    return analytics.monthly_kpi_trend(build(spark, source_dir).warehouse)


def overlap_reject_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flown flights and overlap rejects per aircraft and year."""
    return analytics.overlap_reject_summary(build(spark, source_dir, strict=False))


def overlap_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clusters of mutually overlapping flown flights per aircraft."""
    return analytics.overlap_clusters(build(spark, source_dir, strict=False))


def merged_out_of_service(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintenance slots merged into maximal out-of-service periods per aircraft."""
    return analytics.merged_out_of_service(load(spark, source_dir))


def flight_maintenance_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept flights flown while the same aircraft was booked for maintenance."""
    sources = load(spark, source_dir)
    return analytics.flight_maintenance_conflicts(wh.build_warehouse(sources, strict=False), sources)


def reporteur_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly activity of each reporting person."""
    sources = load(spark, source_dir)
    return analytics.reporteur_activity(wh.build_warehouse(sources), sources.staff)


def report_rate_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aircraft-months whose report rate lies over three standard deviations from their model-year mean."""
    return analytics.report_rate_anomalies(build(spark, source_dir).warehouse)


def ata_chapter_report_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reports per 1,000 flight hours by ATA system, aircraft model and year."""
    return analytics.ata_chapter_report_rates(build(spark, source_dir))


def merged_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Out-of-service days per model and month, summed per slot and as merged periods."""
    return analytics.merged_availability(load(spark, source_dir))


def turnaround_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ground time between consecutive kept flights per arrival airport and year."""
    return analytics.turnaround_times(build(spark, source_dir))


def data_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows hit by each data-quality issue of each operational table."""
    sources = load(spark, source_dir)
    return analytics.data_quality_profile(sources, wh.build_warehouse(sources, strict=False))


# Streaming ------------------------------------------------------------------------------------
# Each job streams the table of ``source_dir``, waits until everything there is
# consumed, and returns the job's result. Its state lies beside the warehouse of
# ``source_dir``: a later call resumes there and reads only files that are new.


def _stream_folder(spark: SparkSession, source_dir: str, name: str) -> str:
    return f"{warehouse_root(spark, source_dir)}-streams/{name}"


def _flights_path(source_dir: str) -> str:
    return f"{source_dir.rstrip('/')}/flight_legs*.parquet"


def _reports_path(source_dir: str) -> str:
    return f"{source_dir.rstrip('/')}/postflight_reports*.parquet"


def stream_flight_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop re-delivered flight rows from the flight stream, keeping each record's first delivery."""
    base = _stream_folder(spark, source_dir, "flight_dedup")
    query = streams.run_flight_dedup(streams.flight_stream(spark, _flights_path(source_dir)), f"{base}/out", f"{base}/checkpoint")
    query.awaitTermination()
    return streams.read_flight_dedup(spark, f"{base}/out")


def stream_report_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log reports on unknown aircraft as they arrive."""
    base = _stream_folder(spark, source_dir, "report_rejects")
    aircraft = load(spark, source_dir).aircraft
    query = streams.run_report_rejects(
        streams.report_stream(spark, _reports_path(source_dir)), aircraft, f"{base}/out", f"{base}/checkpoint"
    )
    query.awaitTermination()
    return streams.read_report_rejects(spark, f"{base}/out")


def stream_report_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running logbook counts per aircraft, month, class and reporteur."""
    base = _stream_folder(spark, source_dir, "report_counts")
    aircraft = load(spark, source_dir).aircraft
    query = streams.run_report_counts(
        streams.report_stream(spark, _reports_path(source_dir)), aircraft, f"{base}/out", f"{base}/checkpoint"
    )
    query.awaitTermination()
    return streams.read_report_counts(spark, f"{base}/out")


def stream_delay_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running daily flown and delayed flight counts per manufacturer."""
    base = _stream_folder(spark, source_dir, "delay_monitor")
    aircraft = load(spark, source_dir).aircraft
    query = streams.run_delay_monitor(
        streams.flight_stream(spark, _flights_path(source_dir)), aircraft, f"{base}/out", f"{base}/seen", f"{base}/checkpoint"
    )
    query.awaitTermination()
    return streams.read_delay_monitor(spark, f"{base}/out")


def stream_fact_flight_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily flight fact maintained from the flight stream."""
    base = _stream_folder(spark, source_dir, "fact_flight_daily")
    query = streams.run_fact_flight_daily(
        streams.flight_stream(spark, _flights_path(source_dir)), f"{base}/out", f"{base}/arrived", f"{base}/checkpoint"
    )
    query.awaitTermination()
    return streams.read_fact_flight_daily(spark, f"{base}/out")


# Source quality and reliability ---------------------------------------------------------------


def extract_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the columns the warehouse needs from the operational tables, and summarize what was landed."""
    root = f"{warehouse_root(spark, source_dir)}-landed"
    return landing.land(spark, landing.tables_from_files(spark, source_dir), root)


def suggest_registration_repairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which aircraft each unknown registration in the operational tables may mean."""
    return repairs.suggest_registration_repairs(load(spark, source_dir))


def audit_business_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source records that break business rules nobody enforces."""
    return audit.audit_business_rules(load(spark, source_dir))


def hours_between_groundings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take-offs and flight hours of every aircraft between its unscheduled maintenance periods."""
    sources = load(spark, source_dir)
    return reliability.hours_between_groundings(sources.flights, sources.slots, sources.aircraft)


def delay_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late flights grouped into root delays and the knock-on delays that follow them."""
    return reliability.delay_chains(load(spark, source_dir).flights)


def delay_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each delay code costs, knock-on delays included, per manufacturer and year."""
    sources = load(spark, source_dir)
    return reliability.delay_causes(sources.flights, sources.aircraft)


def recurring_defects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Defects of one system that are reported on the same aircraft again and again within days."""
    sources = load(spark, source_dir)
    return defects.recurring_defects(sources.reports, sources.aircraft)


def defects_since_revision(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each model's defect rate by the hours flown since the last revision."""
    sources = load(spark, source_dir)
    return defects.defects_since_revision(sources.flights, sources.slots, sources.reports, sources.aircraft)


def kpi_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each year's flight figures as first reported and as they are known now."""
    sources = load(spark, source_dir)
    return restatements.kpi_restatements(sources.flights, sources.aircraft)


def daily_fleet_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aircraft flying, in maintenance and idle, per day and model."""
    sources = load(spark, source_dir)
    return fleet.daily_fleet_status(sources.flights, sources.slots, sources.aircraft)


def hangar_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aircraft in maintenance at each airport and month, and the most at one moment."""
    return capacity.hangar_occupancy(load(spark, source_dir).slots)


def avoidable_cancellations(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many idle aircraft of the same model could have flown each cancelled flight."""
    sources = load(spark, source_dir)
    return capacity.avoidable_cancellations(sources.flights, sources.slots, sources.aircraft)


# Models ---------------------------------------------------------------------------------------


def delay_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learn the chance that a flight arrives late from past flights and score the last year's flights."""
    sources = load(spark, source_dir)
    return models.delay_risk_model(wh.build_warehouse(sources), sources.aircraft)


def grounding_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learn which aircraft will need unscheduled maintenance in the coming week and score the last 26 weeks."""
    path = f"{warehouse_root(spark, source_dir)}-models/grounding-{uuid.uuid4().hex}"
    return grounding.grounding_risk_model(load(spark, source_dir), path)


def unscheduled_maintenance_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast the next three months of unscheduled out-of-service days per aircraft model."""
    return models.unscheduled_maintenance_forecast(build(spark, source_dir).warehouse)
