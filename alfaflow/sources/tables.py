"""Reading and writing Parquet tables by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T


def hadoop_path(spark: SparkSession, path: str):
    """The file system of ``path`` and its path object."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on any Hadoop-visible file system."""
    fs, p = hadoop_path(spark, path)
    return bool(fs.exists(p))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files at ``path``; 0 when there is none."""
    fs, p = hadoop_path(spark, path)
    return fs.getContentSummary(p).getLength() if fs.exists(p) else 0


class TableSource:
    """Tables stored as ``<folder>/<name><suffix>``.

    Raw inputs are single Parquet files or folders named ``name.parquet``;
    lake layers use plain folders (``suffix=""``).
    """

    def __init__(self, spark: SparkSession, folder: str, suffix: str = ".parquet"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.suffix = suffix
        self._frames: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}{self.suffix}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """The table as a lazy frame."""
        if name not in self._frames:
            self._frames[name] = as_utc_timestamps(self.spark.read.parquet(self.path(name)))
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)


def as_utc_timestamps(df: DataFrame) -> DataFrame:
    """Read zone-less timestamps as UTC instants.

    Files written without a zone load as ``timestamp_ntz``; with the session
    zone at UTC the cast keeps the wall-clock value and gives the
    ``timestamp`` type used throughout (and required by watermarks).
    """
    ntz = {f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)}
    if not ntz:
        return df
    return df.select(*[F.col(c).cast("timestamp").alias(c) if c in ntz else F.col(c) for c in df.columns])


def replace_table(df: DataFrame, path: str) -> None:
    """Full refresh of a table from a query (overwrite)."""
    df.write.mode("overwrite").parquet(path)


# Input bytes behind one range of a clustered write.
RANGE_BYTES = 256 * 1024 * 1024


def replace_table_clustered(df: DataFrame, path: str, by: Sequence[str],
                            spread: Sequence[str] = (), input_bytes: int = 0) -> None:
    """Full refresh with rows range-partitioned and sorted on ``by``.

    Each output file then covers a narrow key range, so readers filtering on
    the leading key skip most row groups through Parquet min/max statistics.
    ``spread`` adds trailing range keys so a key holding a large share of
    the rows is cut across several files and writer tasks instead of one.
    ``input_bytes`` is the stored size of what the rows come from; the number
    of ranges grows with it beyond the session's shuffle partitions.
    """
    cols = [F.col(c) for c in (*by, *spread)]
    ranges = -(-input_bytes // RANGE_BYTES)
    if ranges > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        ranged = df.repartitionByRange(ranges, *cols)
    else:
        ranged = df.repartitionByRange(*cols)
    ranged.sortWithinPartitions(*cols).write.mode("overwrite").parquet(path)


def append_log(df: DataFrame, path: str, schema: T.StructType) -> None:
    """Append rows to a history table, creating it on first use; rows are
    cast to the declared schema so every run writes the same types."""
    aligned = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    aligned.write.mode("append").parquet(path)


def table_volumes(spark: SparkSession, tables: Sequence[tuple[str, str]]) -> DataFrame:
    """Row count per (name, path) in list order; NULL for a missing table.

    Counts of Parquet tables come from file footers, so no rows are read.
    Each count is a small job, run side by side; the answers form one small
    frame.
    """
    from alfaflow.concurrent import run_all

    def count(path: str):
        return spark.read.parquet(path).count() if path_exists(spark, path) else None

    done = run_all({str(i): (lambda p=path: count(p)) for i, (_, path) in enumerate(tables)})
    rows = [(name, done[str(i)]) for i, (name, _) in enumerate(tables)]
    schema = T.StructType([T.StructField("tabela", T.StringType()), T.StructField("linhas", T.LongType())])
    return spark.createDataFrame(rows, schema)
