"""Aggregates shared by checks, gold tables and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from alfaflow.functions.numeric import rate_share


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys (NULLs equal to each other) occurring in more than one row, with
    their row count in ``copias``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copias")).where(F.col("copias") > 1)


def status_row(count: DataFrame, count_col: str, regra: str, tabela: str, detalhe: str,
               failing: Column | None = None, severity: str = "FALHA",
               now: Column | None = None) -> DataFrame:
    """Turn a one-row count into a quality-log row.

    ``failing`` defaults to "count > 0"; the status is ``OK`` otherwise.
    """
    n = F.coalesce(F.col(count_col), F.lit(0)).cast("bigint")
    bad = failing if failing is not None else n > 0
    when_run = now if now is not None else F.current_timestamp()
    return count.select(
        when_run.cast("timestamp").alias("data_execucao"),
        F.lit(regra).alias("regra"),
        F.lit(tabela).alias("tabela"),
        F.when(bad, F.lit(severity)).otherwise(F.lit("OK")).alias("status"),
        n.alias("registros_afetados"),
        F.lit(detalhe).alias("detalhe"),
    )


def weighted_share_parts(score: str = "proficiencia", weight: str = "peso_aluno",
                         cutoff: float = 743.0) -> list[Column]:
    """Partial sums for a score mean and a weighted share at a cut-off.

    All parts are sums or counts, so they pre-aggregate on each task and can
    be summed again after a join; NULL weights add nothing and a NaN score
    never counts as reaching the cut-off.
    """
    s, w = F.col(score), F.col(weight)
    return [
        F.count(F.lit(1)).alias("__n"),
        F.sum(s).alias("__score_sum"),
        F.sum(F.when((s >= F.lit(cutoff)) & ~F.isnan(s), w)).alias("__w_hit"),
        F.sum(w).alias("__w_all"),
    ]


def finish_weighted_share(prefix: str = "") -> tuple[Column, Column, Column]:
    """(count, mean score, weighted share) from the partial sums, where the
    partial columns may have been re-summed as ``prefix + name``."""
    n = F.col(prefix + "__n")
    total = F.col(prefix + "__score_sum")
    denominator = F.col(prefix + "__w_all")
    numerator = F.coalesce(F.col(prefix + "__w_hit"), F.lit(0.0))
    return (n.cast("bigint"), total / n, rate_share(numerator, denominator))


def reconcile_levels(fine: DataFrame, coarse: DataFrame, keys: Sequence[str], measure: str,
                     coarse_measure: str, tolerance: float) -> DataFrame:
    """Groups of ``fine`` whose plain mean of ``measure`` differs from the
    matching ``coarse`` row's ``coarse_measure`` by more than ``tolerance``.

    The fine level is averaged before the join (partial sums per task), so
    only one row per group meets the coarse level.  NULL keys never match and
    a NaN difference never counts.
    """
    means = fine.groupBy(*keys).agg(F.avg(measure).alias("__mean"), F.count(F.lit(1)).alias("__rows"))
    c = coarse.select(*[F.col(k).alias(f"__c_{k}") for k in keys], F.col(coarse_measure).alias("__coarse"))
    cond = None
    for k in keys:
        eq = means[k] == c[f"__c_{k}"]
        cond = eq if cond is None else cond & eq
    joined = means.join(c, cond, "inner")
    diff = F.col("__mean") - F.col("__coarse")
    return joined.where(F.coalesce((F.abs(diff) > tolerance) & ~F.isnan(diff), F.lit(False))).select(
        *keys, F.col("__rows").alias("rows"), F.col("__mean").alias("mean"), F.col("__coarse").alias("coarse"),
        diff.alias("difference"))
