"""Session-level helpers: locations the cluster names, and a session for local runs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def local_session(app_name: str = "tablekit", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests.

    On a cluster, build the session with ``spark-submit`` settings instead; every
    function in this package takes the session it is given.
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def warehouse_root(spark: SparkSession) -> str:
    """Root of managed tables, as configured for the session (``spark.sql.warehouse.dir``)."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for lineage cuts and stream progress.

    Uses ``spark.checkpoint.dir`` when the cluster names one.  Only when it is unset
    (a local run) does this choose a fresh folder under the warehouse root.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = f"{warehouse_root(spark)}/_checkpoints"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def fresh_path(root: str, prefix: str) -> str:
    """A new, unused folder name under ``root`` (no folder is created)."""
    return os.path.join(root, f"{prefix}-{uuid.uuid4().hex[:12]}")


def stored_with(df: DataFrame, label: str, measure: Column) -> tuple[DataFrame, int]:
    """Compute ``df`` once into the shared checkpoint folder; the written copy and a whole number.

    Plans that continue from the copy have a short lineage, know its size, and survive
    the loss of executors because the files lie on shared storage.  The number is an
    aggregate over the rows, taken while they are written; 0 if there are none.
    """
    path = fresh_path(f"{checkpoint_root(df.sparkSession)}/{label}", "part")
    seen = Observation(os.path.basename(path))
    df.observe(seen, measure.alias("measure")).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), int(seen.get["measure"] or 0)


def stored_with_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Compute ``df`` once into the shared checkpoint folder; the written copy and its row count."""
    return stored_with(df, label, F.count(F.lit(1)))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and continue from the copy."""
    return stored_with_count(df, label)[0]
