"""Intermediate tables in the shared checkpoint folder.

A staged table cuts lineage: what follows reads files that every executor
sees, so a lost executor costs a reread, not a recomputation.
"""

from __future__ import annotations

import uuid

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

from alfaflow.session import checkpoint_root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new folder name below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def arrow_uri(path: str) -> str:
    """The name by which Arrow knows a folder or file that Spark names ``path``.

    Arrow calls S3 ``s3`` where Hadoop has ``s3a`` and ``s3n``, and reaches
    ``dbfs`` as a mounted folder.  Other names are the same in both.
    """
    scheme, colon, rest = path.partition(":")
    if not colon:
        return path
    if scheme in ("s3a", "s3n"):
        return f"s3:{rest}"
    if scheme == "dbfs":
        return "/dbfs/" + rest.lstrip("/")
    return path


def open_store(path: str) -> tuple[pafs.FileSystem, str]:
    """Arrow's file system for a path of Spark's, and the path within it."""
    return pafs.FileSystem.from_uri(arrow_uri(path))


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new shared folder and return the stored table."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
