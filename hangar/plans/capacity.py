"""Where aircraft stand and when: hangar space per airport, and spare aircraft for cancelled flights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hangar.functions.calendar import month_code
from hangar.functions.timespan import MICROS_PER_DAY, exact_sum, micros_between, per_unit
from hangar.operators import flights as fl
from hangar.operators.intervals import merged_periods
from hangar.operators.sequence import latest_value, next_row


def _midnight(day: Column) -> Column:
    return day.cast("timestamp_ntz")


def hangar_occupancy(slots: DataFrame) -> DataFrame:
    """How many aircraft stand in maintenance at each airport, month by month, and the most at one moment.

    An aircraft leaves at the very moment its slot ends, and overlapping or
    touching slots at one airport are one stay. A peak that lasts from the month
    before starts with the month.

    Arrivals and departures are summed per moment, then per day, so that no task
    orders more than the moments of one day and airport.
    """
    stays = slots.where(F.col("aircraftregistration").isNotNull() & (F.col("airport") != "") & (F.col("scheduledarrival") > F.col("scheduleddeparture")))
    stays = stays.withColumn("place", F.struct("aircraftregistration", "airport"))
    periods = merged_periods(stays, "place", "scheduleddeparture", "scheduledarrival", ["slotid"])

    first_month, last_month = F.trunc("period_start", "month"), F.trunc("period_end", "month")
    months = periods.select("place.*", "period_start", "period_end", F.explode(F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    month_end = _midnight(F.add_months("month", 1))
    parts = months.select(
        "airport", "month", "aircraftregistration",
        F.greatest("period_start", _midnight(F.col("month"))).alias("start"), F.least("period_end", month_end).alias("end"),
    ).where(F.col("start") < F.col("end"))

    per_aircraft = parts.groupBy("airport", "month", "aircraftregistration").agg(exact_sum(micros_between("start", "end")).alias("stay_us"))
    totals = per_aircraft.groupBy("airport", "month").agg(
        F.count("*").alias("aircraft"), per_unit(exact_sum("stay_us"), MICROS_PER_DAY).alias("aircraft_days")
    )

    arrivals = parts.select("airport", "month", F.col("start").alias("at"), F.lit(1).alias("change"))
    departures = parts.select("airport", "month", F.col("end").alias("at"), F.lit(-1).alias("change"))
    changes = arrivals.unionByName(departures).groupBy("airport", "month", "at").agg(F.sum("change").alias("change")).withColumn("day", F.to_date("at"))
    by_day = Window.partitionBy("airport", "month").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = changes.groupBy("airport", "month", "day").agg(F.sum("change").alias("change")).select(
        "airport", "month", "day", F.coalesce(F.sum("change").over(by_day), F.lit(0)).alias("standing")
    )
    within_day = Window.partitionBy("airport", "month", "day").orderBy("at")
    counts = changes.withColumn("present", F.sum("change").over(within_day)).join(carried, ["airport", "month", "day"])
    present = F.col("present") + F.col("standing")
    peaks = counts.groupBy("airport", "month").agg(
        F.max(present).alias("peak_aircraft"), F.min_by("at", F.struct(-present, F.col("at"))).alias("peak_start")
    )
    return totals.join(peaks, ["airport", "month"]).select(
        "airport", month_code("month").alias("month_code"), "aircraft", "peak_aircraft", "peak_start", "aircraft_days"
    )


def idle_stretches(flights: DataFrame, slots: DataFrame) -> DataFrame:
    """When and where each aircraft stands idle: aircraft_id, airport, idle_from, idle_until.

    An aircraft is busy during its flights, overlapping ones included, and its
    maintenance slots. It stands where its last flight ended; before its first
    flight its place is unknown, and so is that of a flight without arrival
    airport. ``idle_until`` is NULL after the last entry.
    """
    flown = fl.swap_reversed_times(flights).where(fl.sequenced() & F.col("aircraftregistration").isNotNull())
    flown = flown.select(F.col("aircraftregistration").alias("aircraft_id"), F.col("actualdeparture").alias("start"), F.col("actualarrival").alias("end"), "arrivalairport")
    grounded = slots.where(F.col("aircraftregistration").isNotNull() & (F.col("scheduledarrival") >= F.col("scheduleddeparture"))).select(
        F.col("aircraftregistration").alias("aircraft_id"), F.col("scheduleddeparture").alias("start"), F.col("scheduledarrival").alias("end")
    )
    busy = merged_periods(flown.drop("arrivalairport").unionByName(grounded), "aircraft_id", "start", "end")
    following = next_row(busy, "aircraft_id", "period_start", ["period_start", "period_end"], ["period_start"])
    idle = following.select("aircraft_id", F.col("period_end").alias("at"), F.lit(1).alias("is_idle"), F.col("next_period_start").alias("idle_until"))

    landings = flown.groupBy("aircraft_id", F.col("end").alias("at")).agg(F.min("arrivalairport").alias("landed"))
    events = idle.unionByName(landings.withColumn("is_idle", F.lit(0)), allowMissingColumns=True)
    place = F.when(F.col("is_idle") == 0, F.struct("landed"))
    located = latest_value(events, "aircraft_id", "at", ["at", "is_idle"], place, "place")
    return located.where((F.col("is_idle") == 1) & F.col("place.landed").isNotNull()).select(
        "aircraft_id", F.col("place.landed").alias("airport"), F.col("at").alias("idle_from"), "idle_until"
    )


def avoidable_cancellations(flights: DataFrame, slots: DataFrame, aircraft: DataFrame) -> DataFrame:
    """For every cancelled flight, the idle aircraft of its model that stood at its airport and could have flown it.

    Each cancelled flight is judged alone, so one aircraft may be a spare for several.

    Flights meet idle aircraft by model, airport and day. A flight is compared
    only with the aircraft of its model that stood there on that day, however
    long the history is. Idle stretches are spread over days only where and
    while flights of their model were cancelled.
    """
    fleet = aircraft.select(F.col("aircraft_reg_code").alias("aircraft_id"), F.col("aircraft_model").alias("model"))
    keys = ["flight_id", "aircraft_id", "departure_airport", "scheduled_departure", "scheduled_arrival"]
    cancelled = flights.where(F.col("cancelled") & F.col("departureairport").isNotNull() & (F.col("scheduledarrival") > F.col("scheduleddeparture"))).select(
        "flight_id", F.col("aircraftregistration").alias("aircraft_id"), F.col("departureairport").alias("departure_airport"),
        F.col("scheduleddeparture").alias("scheduled_departure"), F.col("scheduledarrival").alias("scheduled_arrival"),
    ).distinct().join(fleet, "aircraft_id").withColumn("day", F.to_date("scheduled_departure"))

    needed = cancelled.groupBy("model", F.col("departure_airport").alias("airport")).agg(F.min("day").alias("first"), F.max("day").alias("last"))
    idle = idle_stretches(flights, slots).join(fleet, "aircraft_id").join(needed, ["model", "airport"])
    first = F.greatest(F.to_date("idle_from"), F.col("first"))
    last = F.least(F.to_date("idle_until"), F.col("last"))
    days = F.when(first <= last, F.sequence(first, F.greatest(first, last)))
    spare = idle.select(
        "model", F.col("airport").alias("departure_airport"), F.col("aircraft_id").alias("spare"), "idle_from", "idle_until", F.explode(days).alias("day")
    ).alias("s")
    c = cancelled.alias("c")
    could_fly = (
        (F.col("c.model") == F.col("s.model")) & (F.col("c.departure_airport") == F.col("s.departure_airport")) & (F.col("c.day") == F.col("s.day"))
        & (F.col("aircraft_id") != F.col("spare")) & (F.col("idle_from") <= F.col("scheduled_departure"))
        & (F.col("idle_until").isNull() | (F.col("idle_until") >= F.col("scheduled_arrival")))
    )
    return c.join(spare, could_fly, "left").groupBy(*[F.col(f"c.{k}") for k in keys]).agg(F.count("spare").alias("spares"))


# Reference SQL (DuckDB dialect) over the source tables.

HANGAR_OCCUPANCY_SQL = """
WITH stays AS (
  SELECT aircraftregistration AS aircraft, airport, scheduleddeparture AS s, scheduledarrival AS e FROM maintenance_slots
  WHERE aircraftregistration IS NOT NULL AND airport <> '' AND scheduledarrival > scheduleddeparture
),
parts AS (
  SELECT aircraft, airport, month, greatest(s, month) AS s, least(e, month + INTERVAL 1 MONTH) AS e
  FROM (SELECT *, unnest(generate_series(date_trunc('month', s)::TIMESTAMP, e, INTERVAL 1 MONTH)) AS month FROM stays) WHERE month < e
),
moments AS (
  SELECT m.airport, m.month, m.s AS moment, count(DISTINCT p.aircraft) AS present
  FROM (SELECT DISTINCT airport, month, s FROM parts) m JOIN parts p ON p.airport = m.airport AND p.month = m.month AND p.s <= m.s AND p.e > m.s
  GROUP BY 1, 2, 3
),
peaks AS (
  SELECT airport, month, present, moment FROM moments
  QUALIFY row_number() OVER (PARTITION BY airport, month ORDER BY present DESC, moment) = 1
),
reached AS (
  SELECT *, max(e) OVER (PARTITION BY airport, month, aircraft ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM parts
)
SELECT airport, strftime(month, '%Y-%m') AS month_code, count(DISTINCT aircraft) AS aircraft, any_value(present) AS peak_aircraft,
  any_value(moment) AS peak_start, CAST(sum(greatest(0, epoch_us(e) - epoch_us(greatest(s, coalesce(reach, s))))) AS DOUBLE) / 86400000000 AS aircraft_days
FROM reached JOIN peaks USING (airport, month) GROUP BY airport, month"""

AVOIDABLE_CANCELLATIONS_SQL = """
WITH cancelled_flights AS (
  SELECT DISTINCT flight_id, aircraftregistration AS aircraft_id, departureairport AS departure_airport,
    scheduleddeparture AS scheduled_departure, scheduledarrival AS scheduled_arrival, aircraft_model AS model
  FROM flight_legs JOIN aircraft_registry ON aircraft_reg_code = aircraftregistration
  WHERE cancelled AND departureairport IS NOT NULL AND scheduledarrival > scheduleddeparture
),
flown AS (
  SELECT aircraftregistration AS aircraft, least(actualdeparture, actualarrival) AS s, greatest(actualdeparture, actualarrival) AS e, arrivalairport
  FROM flight_legs WHERE cancelled = false AND actualdeparture IS NOT NULL AND actualarrival IS NOT NULL
),
busy AS (
  SELECT aircraft, s, e FROM flown UNION ALL
  SELECT aircraftregistration, scheduleddeparture, scheduledarrival FROM maintenance_slots WHERE scheduledarrival >= scheduleddeparture
),
landings AS (SELECT aircraft, e, min(arrivalairport) AS airport FROM flown GROUP BY 1, 2),
others AS (
  SELECT c.*, aircraft_reg_code AS other FROM cancelled_flights c JOIN aircraft_registry ON aircraft_model = model AND aircraft_reg_code <> aircraft_id
),
standing AS (SELECT o.* FROM others o ASOF JOIN landings l ON l.aircraft = o.other AND o.scheduled_departure >= l.e WHERE l.airport = departure_airport),
spare AS (
  SELECT * FROM standing WHERE NOT EXISTS (
    SELECT 1 FROM busy WHERE busy.aircraft = other AND busy.s < scheduled_arrival AND busy.e > scheduled_departure)
)
SELECT c.flight_id, c.aircraft_id, c.departure_airport, c.scheduled_departure, c.scheduled_arrival, count(other) AS spares
FROM cancelled_flights c LEFT JOIN spare s ON s.flight_id = c.flight_id AND s.aircraft_id = c.aircraft_id
  AND s.departure_airport = c.departure_airport AND s.scheduled_departure = c.scheduled_departure AND s.scheduled_arrival = c.scheduled_arrival
GROUP BY ALL"""
