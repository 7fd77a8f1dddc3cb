"""Newest row per key, top-k, and places with running shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str,
                   keep: Sequence[str] | None = None) -> DataFrame:
    """One row per key: a row with the greatest ``order`` value.

    A NULL ``order`` loses to any value; NULL keys form their own group.
    Written as ``max(struct(order, ...))`` per group rather than a
    ``row_number`` window, so each task pre-aggregates its rows before the
    shuffle and a hot key costs one row per task, not a sort of all its rows.
    Ties on ``order`` are settled by the remaining columns, deterministically.
    """
    keep = list(keep) if keep is not None else [c for c in df.columns if c not in keys]
    rest = [c for c in keep if c != order]
    best = F.max(F.struct(F.col(order).alias("__o"), *[F.col(c) for c in rest])).alias("__best")
    picked = df.groupBy(*keys).agg(best)
    cols = {order: F.col("__best.__o")}
    cols.update({c: F.col(f"__best.{c}") for c in rest})
    return picked.select(*[F.col(k) for k in keys], *[cols[c].alias(c) for c in keep])


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows of an ordering; planned as TakeOrderedAndProject,
    which keeps only k rows per task before the final merge."""
    return df.orderBy(*order).limit(k)


# Ranges of a ranked measure for each doubling of its value.
RANGES_PER_DOUBLING = 8


def running_share(df: DataFrame, group: str, measure: str, ties: Sequence[str]) -> DataFrame:
    """Add ``place`` (from 1, greatest ``measure`` first, then by ``ties``) and
    ``share``: the part of the group's total up to and including the row.

    ``measure`` must be positive and ``group`` not null.  Rows are ranked within
    ranges of the measure, and each range starts from the totals of the ranges above
    it, so no task sorts a whole group.
    """
    ranged = df.withColumn("_range", -F.floor(F.log2(measure) * RANGES_PER_DOUBLING))
    above = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_n"), F.sum(measure).alias("_sum")).select(
        group, "_range", F.coalesce(F.sum("_n").over(above), F.lit(0)).alias("_places"),
        F.coalesce(F.sum("_sum").over(above), F.lit(0.0)).alias("_before"),
        F.sum("_sum").over(Window.partitionBy(group)).alias("_total"))
    inside = Window.partitionBy(group, "_range").orderBy(F.col(measure).desc(), *ties)
    running = F.sum(measure).over(inside.rowsBetween(Window.unboundedPreceding, 0))
    return (ranged.withColumns({"_place": F.row_number().over(inside), "_running": running}).join(starts, [group, "_range"])
            .withColumns({"place": F.col("_places") + F.col("_place"),
                          "share": (F.col("_before") + F.col("_running")) / F.col("_total")})
            .drop("_range", "_place", "_running", "_places", "_before", "_total"))
