"""Joins: size-checked broadcast, dimension enrichment, anti-joins, merge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from alfaflow.session import broadcast_row_limit


def broadcast_if_small(df: DataFrame, max_rows: int | None = None,
                       bound_by: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when it is proven small.

    The proof is a count, which stored tables answer from file footers.
    ``bound_by`` may name a cheaper frame with at least as many rows (the raw
    table a distinct dimension comes from).  Above the limit the frame is
    returned unmarked and Spark plans a shuffle join, with adaptive execution
    splitting skewed partitions.
    """
    if fits_broadcast(bound_by if bound_by is not None else df, max_rows):
        return F.broadcast(df)
    return df


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """True when ``df`` has at most ``max_rows`` rows ."""
    limit = broadcast_row_limit(df.sparkSession) if max_rows is None else max_rows
    return df.count() <= limit


def join_case_insensitive(left: DataFrame, right: DataFrame, keys: Sequence[str], folded: str,
                          how: str = "left") -> DataFrame:
    """Join on equal ``keys`` and on ``lower(folded)`` of both sides (case
    only; spaces are kept).  The right side's key columns are dropped."""
    cond = F.lower(left[folded]) == F.lower(right[folded])
    for k in keys:
        cond = cond & (left[k] == right[k])
    joined = left.join(right, cond, how)
    return joined.select(left["*"], *[right[c] for c in right.columns if c not in (*keys, folded)])


def orphans(child: DataFrame, parent: DataFrame, child_key: str,
            parent_key: str | None = None) -> DataFrame:
    """Child rows whose key equals no parent key (NULL keys included).

    An anti-join needs no de-duplicated parent side, so the parent keys are
    not shuffled for a ``distinct`` first."""
    parent_key = parent_key or child_key
    ids = parent.select(F.col(parent_key).alias("__parent_key"))
    return child.join(ids, child[child_key] == ids["__parent_key"], "left_anti")


def merge_update(target: DataFrame, source: DataFrame, keys: Sequence[str],
                 assignments: dict[str, str]) -> DataFrame:
    """MERGE ... WHEN MATCHED THEN UPDATE, without insert or delete.

    ``source`` must hold one row per key.  Matched target rows take the
    source columns named in ``assignments`` (target column -> source column),
    NULLs included; other rows keep their values.  Columns keep their order.
    """
    renamed = source.select(
        *[F.col(k).alias(f"__k_{k}") for k in keys],
        *[F.col(s).alias(f"__v_{t}") for t, s in assignments.items()],
        F.lit(True).alias("__matched"),
    )
    cond = None
    for k in keys:
        c = target[k] == renamed[f"__k_{k}"]
        cond = c if cond is None else cond & c
    joined = target.join(renamed, cond, "left")
    out = []
    for name in target.columns:
        if name in assignments:
            out.append(F.when(F.col("__matched"), F.col(f"__v_{name}"))
                       .otherwise(target[name]).alias(name))
        else:
            out.append(target[name])
    return joined.select(*out)


def rows_at_max(df: DataFrame, column: str) -> DataFrame:
    """Rows equal to the table-wide maximum of ``column``.

    The maximum is an uncorrelated scalar subquery: Spark computes it once
    and filters ``df`` with it, with no join or shuffle of ``df``.  An empty
    table gives no rows.
    """
    return df.where(F.col(column) == df.select(F.max(column)).scalar())
