"""Retention: removing old published versions of a warehouse.

A version is what readers saw after one publish: per table, the newest entries
at that time. Versions share data, because a publish may replace only some of
the tables, or some months of a table. So folders go only when no kept version
reaches them.

The removed versions are recorded first and their folders deleted afterwards.
A removal that was stopped leaves folders that no kept version reaches; the
next one finds them again in the manifests and finishes the work. Only folders
that this process has written are deleted. Those of earlier runs are reported,
for whoever owns the storage to delete.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hangar.plans.refresh import WORKING_TABLES, manifest_entries, read_records, written_folders

_REMOVED_SCHEMA = StructType([StructField("removed_version", StringType())])
RETAINED_SCHEMA = "version string, current boolean, kept boolean, row_count long, folders_left long"


def _delete_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a table folder that this process has written."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    written_folders.discard(path)


def _exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def _row_count(spark: SparkSession, version: str, tables: dict[str, set[str]]) -> DataFrame:
    """Rows of all tables that a version shows, read back from their files."""
    counts = [
        spark.read.parquet(*sorted(paths)).agg(F.count("*").alias("rows")) for name, paths in tables.items() if name not in WORKING_TABLES
    ]
    return functools.reduce(DataFrame.union, counts).agg(F.lit(version).alias("version"), F.sum("rows").alias("rows"))


def retain_versions(spark: SparkSession, root: str, keep: int = 2) -> DataFrame:
    """Remove all but the newest ``keep`` versions of the warehouse under ``root``.

    The current version always stays, with all data that kept versions need.
    Returns one row per version ever published: ``version``, ``current``,
    ``kept``, ``row_count`` (all its tables together, read back afterwards;
    NULL when removed) and ``folders_left``: the table folders it wrote that no
    kept version needs, but that an earlier run wrote and that therefore still
    lie there. Removing again removes nothing more. Don't run it while readers
    still use versions older than the ones kept.
    """
    if keep < 1:
        raise ValueError("at least one version must be kept")
    tables: dict[str, dict[str, set[str]]] = {}
    for row in manifest_entries(spark, root).collect():
        tables.setdefault(row["version"], {}).setdefault(row["table_name"], set()).add(row["path"])
    versions = sorted(tables)
    removed = {row[0] for row in read_records(spark, f"{root}/_removed", _REMOVED_SCHEMA).collect()}
    kept = [version for version in versions if version not in removed][-keep:]

    # What each version shows: its own tables, and the latest earlier ones of the tables that it lacks.
    seen: dict[str, dict[str, set[str]]] = {}
    shown: dict[str, set[str]] = {}
    for version in versions:
        shown = shown | tables[version]
        seen[version] = shown
    needed = {path for version in kept for paths in seen[version].values() for path in paths}

    newly = [version for version in versions if version not in kept and version not in removed]
    if newly:
        record = spark.createDataFrame([(version,) for version in newly], _REMOVED_SCHEMA)
        record.coalesce(1).write.mode("errorifexists").json(f"{root}/_removed/removal={uuid.uuid4().hex}")
    left: dict[str, int] = {}
    checked: set[str] = set(needed)
    for version in versions:
        for path in set().union(*tables[version].values()) - checked:
            checked.add(path)
            if path in written_folders:
                _delete_own_folder(spark, path)
            elif _exists(spark, path):
                left[version] = left.get(version, 0) + 1

    counted = [_row_count(spark, version, seen[version]) for version in kept]
    counts = {row["version"]: row["rows"] for row in functools.reduce(DataFrame.union, counted).collect()} if kept else {}
    rows = [
        (version, version == versions[-1], version in kept, counts.get(version), left.get(version, 0))
        for version in versions
    ]
    return spark.createDataFrame(rows, RETAINED_SCHEMA)
