"""Landing: untransformed Parquet copies of the source tables plus a small
CSV sample of each for eyeballing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from alfaflow.concurrent import run_all
from alfaflow.schemas import BATCH_TABLES, RAW_SCHEMAS

SAMPLE_ROWS = 50
SAMPLE_FOLDER = "_amostras"


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a source table and project it to its declared columns and types."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def extract_table(df: DataFrame, landing_dir: str, name: str) -> str:
    """Copy a table to ``<landing>/<name>`` as Parquet, replacing an earlier
    copy; rows, names, types and values are unchanged."""
    path = f"{landing_dir.rstrip('/')}/{name}"
    df.write.mode("overwrite").parquet(path)
    return path


def export_sample_csv(df: DataFrame, path: str, n: int = SAMPLE_ROWS,
                      order: Sequence[str] | None = None) -> None:
    """Write at most ``n`` rows as one CSV file with a header; NULL is an
    empty field.  ``order`` makes the sample repeatable."""
    picked = df.orderBy(*order) if order else df
    (picked.limit(n).coalesce(1).write.mode("overwrite")
     .option("header", True).option("nullValue", "").option("emptyValue", "")
     .csv(path))


def land_source_tables(spark: SparkSession, source_dir: str, landing_dir: str,
                       tables: Sequence[str] = BATCH_TABLES) -> DataFrame:
    """Land each batch table and its CSV sample; one row per table with the
    landed row count and column count (counts come from Parquet footers).
    Tables are landed side by side."""
    def land(name: str):
        src = read_declared(spark, f"{source_dir.rstrip('/')}/{name}.parquet", RAW_SCHEMAS[name])
        path = extract_table(src, landing_dir, name)
        export_sample_csv(src, f"{landing_dir.rstrip('/')}/{SAMPLE_FOLDER}/{name}")
        landed = spark.read.parquet(path)
        return (name, landed.count(), len(landed.columns))

    done = run_all({name: (lambda n=name: land(n)) for name in tables})
    schema = "tabela string, linhas bigint, colunas bigint"
    return spark.createDataFrame([done[name] for name in tables], schema)
