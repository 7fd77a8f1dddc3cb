"""Reshaping: required fields, wide-to-long years, tagged unions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F


def require_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where every named column is not NULL (NaN is a value)."""
    cond = None
    for c in columns:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond) if cond is not None else df


def unpivot_years(df: DataFrame, ids: Sequence[Column | str], columns: Sequence[str],
                  year_name: str = "ano_meta", value_name: str = "meta_taxa") -> DataFrame:
    """One row per non-NULL cell of the year columns.

    The year is the last four characters of the column name.  NULL cells
    give no row; NaN cells are values and do.  The work is a per-row
    expansion with no shuffle.
    """
    cells = F.array(*[F.struct(F.lit(c[-4:]).cast("bigint").alias(year_name),
                               F.col(c).cast("double").alias(value_name)) for c in columns])
    exploded = df.select(*ids, F.inline(cells))
    return exploded.where(F.col(value_name).isNotNull())


def stack_levels(frames: Mapping[str, DataFrame], columns: Sequence[str],
                 level_name: str = "nivel") -> DataFrame:
    """UNION ALL of per-level frames with a level tag, duplicates kept.

    Every frame is aligned by name to ``columns``; missing columns must be
    added by the caller as typed NULLs.
    """
    out = None
    for level, frame in frames.items():
        aligned = frame.select(F.lit(level).alias(level_name), *[F.col(c) for c in columns])
        out = aligned if out is None else out.unionByName(aligned)
    return out
