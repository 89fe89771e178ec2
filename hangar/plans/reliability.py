"""Reliability and punctuality of single aircraft: time between groundings, and delays that cause further delays.

Both follow each aircraft through time with the day-bucketed scans of
:mod:`hangar.operators.sequence`, so a very busy aircraft is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangar.functions.timespan import MICROS_PER_HOUR, MICROS_PER_MINUTE, exact_sum, micros_between, per_unit
from hangar.operators import flights as fl
from hangar.operators.intervals import merged_periods
from hangar.operators.maintenance import scheduled
from hangar.operators.sequence import latest_value, next_row
from hangar.plans.warehouse import WAREHOUSE_SQL_CTES

# A flight is late when it arrives more than this many minutes after its scheduled arrival.
LATE_MINUTES = 15


def groundings(slots: DataFrame) -> DataFrame:
    """Each aircraft's unscheduled maintenance as disjoint periods: aircraft_id, period_start, period_end."""
    unplanned = slots.where(~scheduled() & (F.col("scheduledarrival") >= F.col("scheduleddeparture")) & F.col("aircraftregistration").isNotNull())
    merged = merged_periods(unplanned, "aircraftregistration", "scheduleddeparture", "scheduledarrival", ["slotid"])
    return merged.select(F.col("aircraftregistration").alias("aircraft_id"), "period_start", "period_end")


def hours_between_groundings(flights: DataFrame, slots: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Take-offs and flight hours of every registered aircraft between its groundings.

    One row per stretch: before the first grounding, between consecutive ones
    and after the last; an aircraft never grounded has one stretch. A flight
    counts where it departs; one that departs during a grounding counts nowhere.
    """
    fleet = aircraft.select(F.col("aircraft_reg_code").alias("aircraft_id"), F.col("aircraft_model").alias("model"))
    periods = groundings(slots).join(fleet, "aircraft_id", "left_semi")
    following = next_row(periods, "aircraft_id", "period_start", ["period_start", "period_end"], ["period_start"])
    after = following.select("aircraft_id", F.col("period_end").alias("previous_end"), F.col("next_period_start").alias("next_start"))
    first = periods.groupBy("aircraft_id").agg(F.min("period_start").alias("next_start"))
    before = fleet.select("aircraft_id").join(first, "aircraft_id", "left").withColumn("previous_end", F.lit(None).cast("timestamp_ntz"))
    stretches = after.unionByName(before).join(fleet, "aircraft_id")

    flown = fl.kept_flown_flights(flights).select(
        F.col("aircraftregistration").alias("aircraft_id"), F.col("actualdeparture").alias("at"), F.lit(1).alias("is_flight"),
        micros_between("actualdeparture", "actualarrival").alias("hours_us"),
    )
    starts = periods.select("aircraft_id", F.col("period_start").alias("at"), F.lit(0).alias("is_flight"), F.col("period_end"))
    events = flown.join(fleet, "aircraft_id", "left_semi").unionByName(starts, allowMissingColumns=True)
    located = latest_value(events, "aircraft_id", "at", ["at", "is_flight"], F.col("period_end"), "grounded_until")
    in_service = located.where((F.col("is_flight") == 1) & (F.col("grounded_until").isNull() | (F.col("at") >= F.col("grounded_until"))))
    sums = in_service.groupBy(F.col("aircraft_id").alias("flown_by"), "grounded_until").agg(
        F.count("*").alias("take_offs"), F.sum("hours_us").alias("hours_us")
    )
    same = (F.col("aircraft_id") == F.col("flown_by")) & F.col("previous_end").eqNullSafe(F.col("grounded_until"))
    return stretches.join(sums, same, "left").select(
        "aircraft_id", "model", "previous_end", "next_start", F.coalesce("take_offs", F.lit(0)).alias("take_offs"),
        per_unit(F.coalesce("hours_us", F.lit(0)), MICROS_PER_HOUR).alias("flight_hours"),
    )


def _late_legs(flights: DataFrame) -> DataFrame:
    """Late flights with ``delay_us``, whether each is a ``root`` delay, and ``chain_start``, the root's actual departure."""
    order = ["actualdeparture", "actualarrival"]
    delay = micros_between("scheduledarrival", "actualarrival")
    legs = fl.kept_flown_flights(flights).where(F.col("actualarrival") > F.col("actualdeparture")).select(
        F.col("aircraftregistration").alias("aircraft_id"), "scheduleddeparture", "scheduledarrival", *order,
        delay.alias("delay_us"), (delay > LATE_MINUTES * MICROS_PER_MINUTE).alias("late"),
    )
    legs = latest_value(legs, "aircraft_id", "actualdeparture", order, F.struct("late", "actualarrival"), "previous", inclusive=False)
    knock_on = F.col("previous.late") & (F.col("previous.actualarrival") > F.col("scheduleddeparture"))
    legs = legs.withColumn("root", F.col("late") & ~F.coalesce(knock_on, F.lit(False)))
    # Knock-on delays directly follow a late flight, so the latest root is always theirs.
    legs = latest_value(legs, "aircraft_id", "actualdeparture", order, F.when(F.col("root"), F.col("actualdeparture")), "chain_start")
    return legs.where("late").drop("previous", "late")


def _delay_sum(of_root: bool) -> Column:
    """Summed delay of the root, or of the knock-on flights, in microseconds."""
    return F.sum(F.when(F.col("root") == F.lit(of_root), F.col("delay_us")).otherwise(0))


def delay_chains(flights: DataFrame) -> DataFrame:
    """Late flights grouped into a root delay and the knock-on delays that follow it without a break.

    A late flight is a knock-on when the aircraft's flight just before it was
    late too and landed after this one should have departed; otherwise it is a
    root. Flights that last no time are left out.
    """
    return _late_legs(flights).groupBy("aircraft_id", "chain_start").agg(
        F.max("actualarrival").alias("chain_end"), F.count("*").alias("flights"),
        per_unit(_delay_sum(True), MICROS_PER_MINUTE).alias("root_minutes"),
        per_unit(_delay_sum(False), MICROS_PER_MINUTE).alias("knock_on_minutes"),
    )


def delay_causes(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """What each delay code costs per manufacturer and year, with the knock-on delays charged to the code that started them.

    A chain of :func:`delay_chains` counts in the year its root should have
    departed. A code of other than two digits is ``unknown``. Of flight rows
    equal in all four times the overlap rule keeps one; the smallest code among
    them counts, so the result doesn't depend on which one that is.
    """
    times = ["scheduleddeparture", "scheduledarrival", "actualdeparture", "actualarrival"]
    chains = _late_legs(flights).groupBy("aircraft_id", "chain_start").agg(
        F.max(F.when(F.col("root"), F.struct(*times))).alias("first"), F.count_if(~F.col("root")).alias("knock_ons"),
        _delay_sum(True).alias("root_us"), _delay_sum(False).alias("knock_on_us"),
    )
    chains = chains.select("aircraft_id", "first.*", "knock_ons", "root_us", "knock_on_us")
    coded = flights.where(fl.flown() & F.col("delaycode").rlike(r"\A[0-9]{2}\z"))
    codes = fl.swap_reversed_times(coded).groupBy(F.col("aircraftregistration").alias("aircraft_id"), *times).agg(F.min("delaycode").alias("code"))
    makers = aircraft.select(F.col("aircraft_reg_code").alias("aircraft_id"), F.col("aircraft_manufacturer").alias("manufacturer"))
    return chains.join(makers, "aircraft_id").join(codes, ["aircraft_id", *times], "left").groupBy(
        "manufacturer", F.year("scheduleddeparture").alias("year"), F.coalesce("code", F.lit("unknown")).alias("cause")
    ).agg(
        F.count("*").alias("root_flights"), F.sum("knock_ons").alias("knock_on_flights"),
        per_unit(exact_sum("root_us"), MICROS_PER_MINUTE).alias("root_minutes"),
        per_unit(exact_sum("knock_on_us"), MICROS_PER_MINUTE).alias("knock_on_minutes"),
    )


# Reference SQL (DuckDB dialect) over the source tables.

_KEPT_FLOWN_SQL = f"""{WAREHOUSE_SQL_CTES},
kept_flown AS (
  SELECT * FROM annotated_flights
  WHERE kept AND cancelled = false AND actualdeparture IS NOT NULL AND actualarrival IS NOT NULL
)"""

HOURS_BETWEEN_GROUNDINGS_SQL = f"""
WITH {_KEPT_FLOWN_SQL},
unplanned AS (
  SELECT aircraftregistration AS aircraft_id, scheduleddeparture AS s, scheduledarrival AS e,
    max(scheduledarrival) OVER (PARTITION BY aircraftregistration ORDER BY scheduleddeparture, scheduledarrival, slotid
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach, slotid
  FROM maintenance_slots
  WHERE programmed IS DISTINCT FROM true AND scheduledarrival >= scheduleddeparture
    AND aircraftregistration IN (SELECT aircraft_reg_code FROM aircraft_registry)
),
numbered AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR s > reach THEN 1 ELSE 0 END) OVER (PARTITION BY aircraft_id ORDER BY s, e, slotid) AS n
  FROM unplanned
),
periods AS (SELECT aircraft_id, min(s) AS s, max(e) AS e FROM numbered GROUP BY aircraft_id, n),
stretches AS (
  SELECT aircraft_id, e AS previous_end, lead(s) OVER (PARTITION BY aircraft_id ORDER BY s) AS next_start FROM periods
  UNION ALL
  SELECT aircraft_reg_code, NULL, (SELECT min(s) FROM periods p WHERE p.aircraft_id = aircraft_reg_code) FROM aircraft_registry
)
SELECT st.aircraft_id, any_value(aircraft_model) AS model, previous_end, next_start, count(f.aircraftregistration) AS take_offs,
  CAST(coalesce(sum(epoch_us(f.actualarrival) - epoch_us(f.actualdeparture)), 0) AS DOUBLE) / 3600000000 AS flight_hours
FROM stretches st JOIN aircraft_registry ON st.aircraft_id = aircraft_reg_code
LEFT JOIN kept_flown f ON f.aircraftregistration = st.aircraft_id AND (previous_end IS NULL OR f.actualdeparture >= previous_end)
  AND (next_start IS NULL OR f.actualdeparture < next_start)
GROUP BY st.aircraft_id, previous_end, next_start"""

_CHAINED_SQL = f"""{_KEPT_FLOWN_SQL},
legs AS (
  SELECT aircraftregistration AS aircraft_id, scheduleddeparture, scheduledarrival, actualdeparture, actualarrival,
    epoch_us(actualarrival) - epoch_us(scheduledarrival) AS d, d > 900000000 AS late,
    lag(late) OVER w AS before_late, lag(actualarrival) OVER w AS before_arrival
  FROM kept_flown WHERE actualarrival > actualdeparture
  WINDOW w AS (PARTITION BY aircraftregistration ORDER BY actualdeparture)
),
marked AS (SELECT *, late AND NOT coalesce(before_late AND before_arrival > scheduleddeparture, false) AS root FROM legs),
chained AS (SELECT *, sum(CAST(root AS INTEGER)) OVER (PARTITION BY aircraft_id ORDER BY actualdeparture) AS chain FROM marked)"""

DELAY_CHAINS_SQL = f"""
WITH {_CHAINED_SQL}
SELECT aircraft_id, min(actualdeparture) AS chain_start, max(actualarrival) AS chain_end, count(*) AS flights,
  CAST(sum(CASE WHEN root THEN d ELSE 0 END) AS DOUBLE) / 60000000 AS root_minutes,
  CAST(sum(CASE WHEN root THEN 0 ELSE d END) AS DOUBLE) / 60000000 AS knock_on_minutes
FROM chained WHERE late GROUP BY aircraft_id, chain"""

DELAY_CAUSES_SQL = f"""
WITH {_CHAINED_SQL},
causes AS (
  SELECT aircraft_id, chain, year(c.scheduleddeparture) AS year, coalesce((
      SELECT min(delaycode) FROM repaired_flights r
      WHERE r.cancelled = false AND r.aircraftregistration = c.aircraft_id AND regexp_full_match(delaycode, '[0-9][0-9]')
        AND r.scheduleddeparture = c.scheduleddeparture AND r.scheduledarrival = c.scheduledarrival
        AND r.actualdeparture = c.actualdeparture AND r.actualarrival = c.actualarrival), 'unknown') AS cause
  FROM chained c WHERE root
)
SELECT aircraft_manufacturer AS manufacturer, CAST(year AS INTEGER) AS year, cause, count(*) FILTER (root) AS root_flights,
  count(*) FILTER (NOT root) AS knock_on_flights,
  CAST(sum(CASE WHEN root THEN d ELSE 0 END) AS DOUBLE) / 60000000 AS root_minutes,
  CAST(sum(CASE WHEN root THEN 0 ELSE d END) AS DOUBLE) / 60000000 AS knock_on_minutes
FROM chained JOIN causes USING (aircraft_id, chain) JOIN aircraft_registry ON aircraft_reg_code = aircraft_id
WHERE late GROUP BY 1, 2, 3"""
