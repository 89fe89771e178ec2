"""Session settings and shared storage locations."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job of this package expects. Adaptive execution re-plans
# joins and partition counts from runtime sizes, splits skewed join
# partitions, and converts joins to broadcast only when the measured side is
# below spark.sql.autoBroadcastJoinThreshold.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
}

WAREHOUSE_DIR_CONF = "spark.hangar.warehouse.dir"


def build_session(app_name: str = "hangar", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the package's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder the cluster names for checkpoints.

    The folder comes from the session (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``). Only a local-mode session, where the
    machine's own disk is the whole cluster's storage, gets a fresh folder of
    its own when none is set; a cluster session without one is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and _is_local(spark):
        configured = tempfile.mkdtemp(prefix="hangar-checkpoint-")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back.

    Everything built on the result reads these files: the work behind ``df``
    runs once, and a lost executor takes none of it away.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/intermediate/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def warehouse_root(spark: SparkSession, source_dir: str) -> str:
    """Warehouse folder for the sources in ``source_dir``.

    ``spark.hangar.warehouse.dir`` wins when set; otherwise the warehouse lives
    under the checkpoint folder, one per source folder.
    """
    configured = spark.conf.get(WAREHOUSE_DIR_CONF, None)
    base = configured.rstrip("/") if configured else f"{checkpoint_dir(spark)}/warehouse"
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{base}/{tag}"
