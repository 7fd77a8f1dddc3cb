"""Dated raw snapshots in the lake and loading one day into bronze."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from alfaflow.sources.tables import path_exists

DATE_COLUMN = "dt"


def write_snapshot(df: DataFrame, lake_dir: str, table: str, day: dt.date) -> str:
    """Store ``df`` as the snapshot of ``day`` under ``<lake>/<table>/dt=``.

    Only that day's folder is overwritten, so a same-day rerun swaps its
    snapshot, even for an empty one, and other days stay untouched.
    """
    path = f"{lake_dir.rstrip('/')}/{table}"
    df.write.mode("overwrite").parquet(f"{path}/{DATE_COLUMN}={day.isoformat()}")
    return path


def read_snapshot(spark: SparkSession, lake_dir: str, table: str, day: dt.date,
                  schema: T.StructType) -> DataFrame:
    """Rows of one day's snapshot without the date column; the date filter
    prunes every other partition folder."""
    path = f"{lake_dir.rstrip('/')}/{table}"
    full = T.StructType([*schema.fields, T.StructField(DATE_COLUMN, T.DateType())])
    return (spark.read.schema(full).parquet(path)
            .where(F.col(DATE_COLUMN) == F.lit(day).cast("date")).drop(DATE_COLUMN))


def load_snapshot(spark: SparkSession, lake_dir: str, table: str, day: dt.date,
                  schema: T.StructType, bronze_dir: str) -> str:
    """Replace the bronze table with exactly one day's snapshot."""
    path = f"{bronze_dir.rstrip('/')}/{table}"
    read_snapshot(spark, lake_dir, table, day, schema).write.mode("overwrite").parquet(path)
    return path


def snapshot_and_load(spark: SparkSession, inputs: dict[str, str], schemas: dict[str, T.StructType],
                      lake_dir: str, bronze_dir: str, day: dt.date,
                      tables: Sequence[str]) -> DataFrame:
    """Snapshot and load each table; one row per table (tabela, dt, linhas).

    A table without an input is skipped while the others load, and the run
    then fails naming every missing table.  Tables load side by side.
    """
    from alfaflow.concurrent import run_all
    from alfaflow.sources.landing import read_declared
    present = [n for n in tables if path_exists(spark, inputs[n])]
    missing = [n for n in tables if n not in present]

    def load(name: str):
        write_snapshot(read_declared(spark, inputs[name], schemas[name]), lake_dir, name, day)
        bronze = load_snapshot(spark, lake_dir, name, day, schemas[name], bronze_dir)
        return (name, day, spark.read.parquet(bronze).count())

    done = run_all({name: (lambda n=name: load(n)) for name in present})
    if missing:
        raise FileNotFoundError(f"no input for tables: {', '.join(missing)}")
    return spark.createDataFrame([done[n] for n in present], "tabela string, dt date, linhas bigint")
