"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from hangar.session import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a fresh folder under the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def settle(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to the shared folder and read it back.

    Later steps then neither recompute it nor depend on the executors that
    made it. The table stays there until the checkpoint folder is cleaned.
    """
    spark = frame.sparkSession
    path = new_folder(spark, name)
    frame.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def parallelism(spark: SparkSession) -> int:
    """Number of parts for data dealt out by hash; it follows the session's shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
