"""Unbroken series of equal values in an order, found range by range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F


def equal_series(df: DataFrame, keys: Sequence[str], chunk: str, order: str, value: str) -> DataFrame:
    """Merge neighbouring rows with equal values into series.

    Within ``keys`` rows follow each other by ``order``, which must be unique
    there.  ``chunk`` cuts that order into ranges: it must never fall when
    ``order`` grows, and its ranges should fit a task.  Only one range at a time is
    sorted; what a range must know of the others, such as the value before its
    first row, is carried over from one summary row per range.  So a key with a
    large share of all rows costs as many tasks as it has ranges.

    Nulls equal each other, among keys and among values.  ``order`` may be a
    struct whose first field orders and whose others ride along.  Returns one row
    per series: ``keys``, ``value``, ``first`` and ``last`` (its first and last
    ``order``), ``previous`` (the order before it, null for the first series),
    ``next`` (the first order after it, null for the last) and ``rows``.
    """
    part = [*keys, chunk]
    # Everything up to the series of a range then works on this one exchange.
    rows = df.select(*part, order, value).repartition(*[F.col(c) for c in part])
    inside = Window.partitionBy(*part).orderBy(order)
    differs = F.coalesce(~F.col(value).eqNullSafe(F.lag(value).over(inside)) | F.lag(F.lit(1)).over(inside).isNull(),
                         F.lit(True))
    rows = rows.withColumn("_new", differs.cast("long")).withColumn("_no", F.sum("_new").over(inside))
    pieces = rows.groupBy(*part, "_no").agg(
        F.max(value).alias("_value"), F.min(order).alias("_first"), F.max(order).alias("_last"),
        F.count(F.lit(1)).alias("_rows"))
    inside = Window.partitionBy(*part).orderBy("_no")
    pieces = pieces.withColumns({"_after": F.lead("_first").over(inside), "_before": F.lag("_last").over(inside)})

    edges = _edges(pieces, keys, chunk)
    joined = pieces.join(edges, _same(pieces, edges, part))
    leads = F.col("_no") == 1  # the first piece of its range
    whole = joined.select(
        *[pieces[k] for k in keys], "_value", "_last", "_rows",
        F.when(leads & F.col("_continues"), F.col("_open")).otherwise(F.col("_first")).alias("_start"),
        F.when(~leads, F.col("_before")).when(~F.col("_continues"), F.col("_last_before")).alias("_previous"),
        F.coalesce("_after", "_first_after").alias("_next"))
    # All pieces of a series agree on what follows it; only its first knows what came before.
    return whole.groupBy(*keys, "_start").agg(
        F.max("_value").alias(value), F.max("_last").alias("last"), F.max("_previous").alias("previous"),
        F.max("_next").alias("next"), F.sum("_rows").alias("rows"),
    ).select(*keys, value, F.col("_start").alias("first"), "last", "previous", "next", "rows")


def _same(left: DataFrame, right: DataFrame, columns: Sequence[str]):
    """Equality of ``columns`` with their ``_e_`` twins, nulls included."""
    found = F.lit(True)
    for c in columns:
        found = found & left[c].eqNullSafe(right[f"_e_{c}"])
    return found


def _edges(pieces: DataFrame, keys: Sequence[str], chunk: str) -> DataFrame:
    """What each range takes over from the ranges around it.

    ``_continues``: its first piece goes on with the series before it, which
    began at ``_open``; ``_last_before``: the last order before the range;
    ``_first_after``: where the next series after the range begins.
    """
    ends = pieces.groupBy(*keys, chunk).agg(
        F.max("_no").alias("_count"), F.max("_last").alias("_last"),
        F.min_by(F.struct("_value"), "_no").alias("_head"), F.max_by(F.struct("_value"), "_no").alias("_tail"),
        F.min("_first").alias("_first"), F.min(F.when(F.col("_no") == 2, F.col("_first"))).alias("_second"),
        F.max("_first").alias("_newest"))
    across = Window.partitionBy(*keys).orderBy(chunk)
    before, after = across.rowsBetween(Window.unboundedPreceding, -1), across.rowsBetween(1, Window.unboundedFollowing)
    ends = ends.withColumn("_continues", F.coalesce(F.lag("_tail").over(across) == F.col("_head"), F.lit(False)))
    begins = F.when(F.col("_continues"), F.col("_second")).otherwise(F.col("_first"))
    newest = F.when(~F.col("_continues") | (F.col("_count") > 1), F.col("_newest"))
    ends = ends.withColumns({"_begins": begins, "_newest": newest})
    return ends.select(
        *[F.col(c).alias(f"_e_{c}") for c in (*keys, chunk)], "_continues",
        F.last("_newest", ignorenulls=True).over(before).alias("_open"),
        F.lag("_last").over(across).alias("_last_before"),
        F.first("_begins", ignorenulls=True).over(after).alias("_first_after"))
