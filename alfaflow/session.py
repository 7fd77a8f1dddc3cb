"""Session defaults and shared storage locations."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock times, adaptive execution
# (runtime coalescing, skew splitting, broadcast conversion), dynamic
# partition overwrite for dated lake snapshots, and a RocksDB state store so
# streaming state keyed by message id can outgrow executor memory.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

LAKE_DIR_KEY = "spark.alfaflow.lake.dir"
BROADCAST_ROWS_KEY = "spark.alfaflow.broadcast.maxRows"


def build_session(app_name: str = "alfaflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the defaults above; explicit ``conf`` wins."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def pin_utc(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC when it is not already.

    Every stored time is a zone-less UTC wall-clock value; reading it as a
    timestamp, parsing event times and cutting hours or days all assume the
    session zone is UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def lake_root(spark: SparkSession) -> str:
    """Root folder of the lake (landing, bronze, silver, gold, logs).

    Taken from ``spark.alfaflow.lake.dir`` when set, else a folder below
    ``spark.sql.warehouse.dir``.  Like Spark's own tables, it must lie where the
    driver and all executors reach it; a path without a scheme or with ``file:``
    may be a mounted share, so it is taken as it is.
    """
    configured = spark.conf.get(LAKE_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse").rstrip("/") + "/alfaflow"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared checkpoint folder: ``spark.checkpoint.dir`` when the cluster
    names one, otherwise a folder in the lake, which is then registered."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    folder = configured.rstrip("/") if configured else lake_root(spark) + "/_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def source_key(source_dir: str) -> str:
    """Short stable name for a source folder, used to keep per-source lake
    areas apart."""
    absolute = os.path.abspath(source_dir) if "://" not in source_dir else source_dir
    return hashlib.sha1(absolute.encode("utf-8")).hexdigest()[:12]


def broadcast_row_limit(spark: SparkSession, default: int = 1_000_000) -> int:
    """Largest row count a side may have to be broadcast."""
    return int(spark.conf.get(BROADCAST_ROWS_KEY, str(default)))
