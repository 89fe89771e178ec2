"""Removing old versions: what goes, what stays, and what a stopped removal leaves."""

from __future__ import annotations

import os

import pytest

from fleet_data import make_sources
from hangar.plans import refresh, retention


def publish(spark, root, **tables):
    refresh.publish(spark, root, {name: spark.range(rows).toDF("id") for name, rows in tables.items()})


def retained(spark, root, keep):
    return [tuple(row)[1:] for row in retention.retain_versions(spark, root, keep).orderBy("version").collect()]


def test_newest_versions_stay(spark, scratch):
    for _ in range(3):
        refresh.full_refresh(spark, make_sources(spark), scratch)
    before = {name: refresh.open_table(spark, scratch, name).count() for name in refresh.TABLE_SCHEMAS}
    total = sum(before.values())
    expected = [(False, False, None, 0), (False, True, total, 0), (True, True, total, 0)]
    assert retained(spark, scratch, 2) == expected
    assert retained(spark, scratch, 2) == expected
    assert {name: refresh.open_table(spark, scratch, name).count() for name in refresh.TABLE_SCHEMAS} == before
    folders = [path for path, _, files in os.walk(f"{scratch}/versions") if any(f.endswith(".parquet") for f in files)]
    # Some tables have a folder for each month.
    stored = {tuple(os.path.relpath(path, f"{scratch}/versions").split(os.sep)[:2]) for path in folders}
    assert len(stored) == 2 * (len(before) + len(refresh.WORKING_TABLES))


def test_shared_tables_stay_until_no_kept_version_needs_them(spark, scratch):
    publish(spark, scratch, a=1, b=10)
    publish(spark, scratch, a=2)
    publish(spark, scratch, a=3)
    assert retained(spark, scratch, 2) == [(False, False, None, 0), (False, True, 12, 0), (True, True, 13, 0)]
    publish(spark, scratch, b=20)
    # The new version still shows the third one's first table; the second table of the first version is free now.
    assert retained(spark, scratch, 1) == [(False, False, None, 0)] * 3 + [(True, True, 23, 0)]
    assert len([path for path, _, files in os.walk(f"{scratch}/versions") if any(f.endswith(".parquet") for f in files)]) == 2
    # Removed versions don't come back when more may be kept.
    assert [row[1] for row in retained(spark, scratch, 3)] == [False, False, False, True]


def test_a_stopped_removal_is_finished(spark, scratch, monkeypatch):
    for rows in (1, 2, 3):
        publish(spark, scratch, a=rows, b=rows)
    delete, calls = retention._delete_own_folder, []

    def stop_after_one(session, path):
        if calls:
            raise KeyboardInterrupt
        calls.append(path)
        delete(session, path)

    monkeypatch.setattr(retention, "_delete_own_folder", stop_after_one)
    with pytest.raises(KeyboardInterrupt):
        retention.retain_versions(spark, scratch, 1)
    assert spark.read.parquet(*refresh.current_tables(spark, scratch)["a"][0]).count() == 3
    monkeypatch.setattr(retention, "_delete_own_folder", delete)
    assert retained(spark, scratch, 1) == [(False, False, None, 0), (False, False, None, 0), (True, True, 6, 0)]
    assert len([path for path, _, files in os.walk(f"{scratch}/versions") if any(f.endswith(".parquet") for f in files)]) == 2


def test_folders_of_earlier_runs_are_reported_not_deleted(spark, scratch, monkeypatch):
    publish(spark, scratch, a=1)
    monkeypatch.setattr(refresh, "written_folders", set())
    monkeypatch.setattr(retention, "written_folders", refresh.written_folders)
    publish(spark, scratch, a=2)
    assert retained(spark, scratch, 1) == [(False, False, None, 1), (True, True, 2, 0)]


def test_nothing_published_and_nothing_kept(spark, scratch):
    assert retained(spark, scratch, 2) == []
    with pytest.raises(ValueError):
        retention.retain_versions(spark, scratch, 0)
