"""Grounding risks: better than a constant, blind to the future, and scored again from the saved model."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from fleet_data import make_sources
from hangar.plans import grounding
from hangar.sources.readers import FleetSources


@pytest.fixture(scope="module")
def sources(spark, data_dir):
    return FleetSources.from_dir(spark, os.path.join(data_dir, "sf0.01"))


def test_scores_the_fleet_better_than_a_constant(spark, sources, scratch):
    examples = grounding.weekly_examples(sources)
    past, recent = grounding.split_weeks(examples)
    rows = grounding.grounding_risk_model(sources, f"{scratch}/model").collect()
    latest = sources.flights.agg(F.max("scheduleddeparture")).first()[0].date()
    weeks = {row["week_start"] for row in rows}
    assert len(weeks) == 26 and all(week.weekday() == 0 for week in weeks)
    assert dt.timedelta(0) <= latest - (max(weeks) + dt.timedelta(6)) < dt.timedelta(7)
    assert len(rows) == 26 * sources.aircraft.count() == len({tuple(row)[:2] for row in rows})

    slots = sources.slots.where("programmed IS DISTINCT FROM true").select("aircraftregistration", F.to_date("scheduleddeparture")).collect()
    grounded = {(slot[0], slot[1] - dt.timedelta(slot[1].weekday())) for slot in slots}
    assert all(row["grounded"] == ((row["aircraft_id"], row["week_start"]) in grounded) for row in rows)
    share = past.agg(F.avg(F.col("grounded").cast("int"))).first()[0]
    error = sum((row["risk"] - row["grounded"]) ** 2 for row in rows)
    assert error <= sum((share - row["grounded"]) ** 2 for row in rows)

    loaded = PipelineModel.load(f"{scratch}/model")
    again = {tuple(row)[:2]: row["risk"] for row in grounding.grounding_risks(loaded, recent).collect()}
    assert again == {tuple(row)[:2]: row["risk"] for row in rows}


def test_features_ignore_what_came_later(spark, sources):
    # A week in the middle of the data: nothing dated or recorded from its start on may matter.
    week = dt.date(2022, 3, 7)
    start = F.lit(dt.datetime(2022, 3, 7)).cast("timestamp_ntz")
    keep_period = F.col("flight_id") == sources.flights.agg(F.max_by("flight_id", "scheduleddeparture")).first()[0]
    known = FleetSources(
        flights=sources.flights.where(((F.col("recorded_at") < start) & (F.col("scheduleddeparture") < start)) | keep_period),
        slots=sources.slots.where(F.col("scheduleddeparture") < start), reports=sources.reports.where(F.col("reportingdate") < week),
        aircraft=sources.aircraft, staff=sources.staff,
    )
    features = [
        grounding.weekly_examples(s).where(F.col("week_start") == week).drop("grounded").orderBy("aircraft_id").collect() for s in (sources, known)
    ]
    assert features[0] == features[1] and len(features[0]) == sources.aircraft.count()


def test_aircraft_without_history(spark):
    rows = grounding.weekly_examples(make_sources(spark)).where("aircraft_id = 'XY-AAB'").orderBy("week_start").collect()
    # The fleet's flights run from a Wednesday to a Monday, so the last whole week is the fourth.
    assert [row["week_start"] for row in rows] == [dt.date(2024, 1, 8) + dt.timedelta(7 * n) for n in range(4)]
    assert [row["grounded"] for row in rows] == [False, False, False, True]
    assert rows[0]["flights_4"] == rows[0]["grounded_share"] == 0
