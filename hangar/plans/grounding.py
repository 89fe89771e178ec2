"""Risk that an aircraft needs unscheduled maintenance in the coming week.

Every aircraft and week is one example. Its features count what was known when
the week began: flights already flown and recorded, reports filed, and earlier
maintenance. A logistic regression learns from the weeks before the scored ones
and is saved, so that later weeks can be scored without training again.
"""

from __future__ import annotations

import functools

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hangar.operators.maintenance import scheduled
from hangar.session import written
from hangar.sources.readers import FleetSources

SCORED_WEEKS = 26
# Counts per aircraft and week, each summed over the last weeks before the one to judge.
COUNTS = ("groundings", "planned_slots", "flights", "reports")
SPANS = (1, 4, 26)
FEATURES = (*(f"{name}_{span}" for name in COUNTS for span in SPANS), "grounded_share", "weeks_since")


def week_start(moment: str | Column) -> Column:
    """The Monday of a day's or time's week."""
    return F.to_date(F.date_trunc("week", moment))


def last_whole_week(flights: DataFrame) -> Column:
    """Monday of the last week that ends on or before the day of the latest scheduled departure."""
    latest = flights.select(F.max(F.to_date("scheduleddeparture"))).scalar()
    return F.date_sub(week_start(F.date_add(latest, 1)), 7)


def weekly_counts(sources: FleetSources) -> DataFrame:
    """What became known of each aircraft in each week.

    A flight counts in the week in which it had both departed and been recorded.
    """
    known = F.greatest("scheduleddeparture", "recorded_at")
    slots = sources.slots.withColumn("kind", F.when(scheduled(), "planned_slots").otherwise("groundings"))
    events = [
        sources.flights.select("aircraftregistration", week_start(known).alias("week"), F.lit("flights").alias("kind")),
        sources.reports.select("aircraftregistration", week_start("reportingdate").alias("week"), F.lit("reports").alias("kind")),
        slots.select("aircraftregistration", week_start("scheduleddeparture").alias("week"), "kind"),
    ]
    return functools.reduce(DataFrame.unionByName, events).where("aircraftregistration IS NOT NULL").groupBy("aircraftregistration", "week").agg(
        *(F.count_if(F.col("kind") == name).alias(name) for name in COUNTS)
    )


def weekly_examples(sources: FleetSources) -> DataFrame:
    """One row per registered aircraft and week: features known at its start, and ``grounded``.

    Weeks run from the fleet's first flight to its last whole week.
    """
    first = sources.flights.select(F.min(F.to_date("scheduleddeparture"))).scalar()
    weeks = F.sequence(F.least(week_start(first), last_whole_week(sources.flights)), last_whole_week(sources.flights), F.expr("INTERVAL 7 DAYS"))
    grid = sources.aircraft.select(F.col("aircraft_reg_code").alias("aircraft_id"), F.explode(weeks).alias("week_start"))
    counts = weekly_counts(sources)
    same = (F.col("aircraft_id") == F.col("aircraftregistration")) & (F.col("week_start") == F.col("week"))
    rows = grid.join(counts, same, "left").fillna(0, list(COUNTS)).withColumn("grounded", F.col("groundings") > 0)

    by_week = Window.partitionBy("aircraft_id").orderBy("week_start")
    before = by_week.rowsBetween(Window.unboundedPreceding, -1)
    features = {
        f"{name}_{span}": F.log1p(F.coalesce(F.sum(name).over(by_week.rowsBetween(-span, -1)), F.lit(0)))
        for name in COUNTS for span in SPANS
    }
    number = F.row_number().over(by_week)
    last = F.max(F.when(F.col("grounded"), F.col("week_start"))).over(before)
    features["grounded_share"] = F.coalesce(F.count_if("grounded").over(before), F.lit(0)) / (number + 3.0)
    features["weeks_since"] = F.log1p(F.coalesce(F.date_diff("week_start", last) / 7.0, number.cast("double")))
    return rows.withColumns(features).select("aircraft_id", "week_start", "grounded", *FEATURES)


def split_weeks(examples: DataFrame, scored_weeks: int = SCORED_WEEKS) -> tuple[DataFrame, DataFrame]:
    """Examples to learn from, and those of the last ``scored_weeks`` weeks."""
    first_scored = F.date_sub(examples.select(F.max("week_start")).scalar(), 7 * (scored_weeks - 1))
    return examples.where(F.col("week_start") < first_scored), examples.where(F.col("week_start") >= first_scored)


def fit_grounding_model(examples: DataFrame, path: str) -> PipelineModel:
    """Learn from past weeks and save the model to the new folder ``path``."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    regression = LogisticRegression(labelCol="label", regParam=0.001, maxIter=50)
    model = Pipeline(stages=[assembler, regression]).fit(examples.withColumn("label", F.col("grounded").cast("double")))
    model.save(path)
    return model


def grounding_risks(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Risk of each example with a model from :func:`fit_grounding_model` or ``PipelineModel.load``."""
    return model.transform(examples).select(
        "aircraft_id", "week_start", "grounded", vector_to_array("probability")[1].alias("risk")
    )


def grounding_risk_model(sources: FleetSources, path: str, scored_weeks: int = SCORED_WEEKS) -> DataFrame:
    """Train on all but the last ``scored_weeks`` weeks, save the model to ``path``, and score those last weeks."""
    past, recent = split_weeks(written(weekly_examples(sources), "grounding_examples"), scored_weeks)
    return grounding_risks(fit_grounding_model(past, path), recent)
