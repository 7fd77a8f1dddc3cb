"""Positions in very long orders, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_start(df: DataFrame, group: list[str], chunk: str, order: list, size: str, start: str) -> DataFrame:
    """Add ``start``: the sum of ``size`` over the rows before this one.

    The order within a ``group`` is by ``chunk``, then by ``order`` inside the
    chunk.  Each chunk is summed on its own and shifted by the total of the
    chunks before it, so no task holds more than one chunk of rows.  ``group``
    and ``chunk`` must not be null; rows that tie in ``order`` stand in any
    order.  ``df`` is read twice, so pass a stored table or a narrow one.
    """
    keys = [*group, chunk]
    totals = df.groupBy(*keys).agg(F.sum(size).alias("_total"))
    before = Window.partitionBy(*group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn("_inside", F.coalesce(F.sum(size).over(inside), F.lit(0)))
            .join(offsets, keys)
            .withColumn(start, F.col("_offset") + F.col("_inside"))
            .drop("_offset", "_inside"))


def chunk_count(rows: int, rows_per_chunk: int = 20_000) -> int:
    """Number of chunks that keeps each near ``rows_per_chunk`` rows."""
    return max(1, -(-rows // rows_per_chunk))
