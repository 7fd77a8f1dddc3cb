"""Approximate aggregates: quantiles and distinct counts.

Quantiles use Spark's mergeable percentile digests and distinct counts use
HyperLogLog sketches, so each task summarises its rows before the shuffle
and a hot group never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

QUANTILE_ACCURACY = 10_000
SKETCH_LG_K = 14


def _quantiles(df: DataFrame, keys: list[str], value: str, qs: tuple[float, ...],
               names: tuple[str, ...]) -> DataFrame:
    usable = df.where(F.col(value).isNotNull() & ~F.isnan(value))
    agg = usable.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx(value, list(qs), QUANTILE_ACCURACY).alias("__q"))
    return agg.select(*keys, "n", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def gap_quantiles_by_state(comparison: DataFrame) -> DataFrame:
    """Approximate quartiles of the municipal gap per state and year."""
    mun = comparison.where(F.col("nivel") == "municipio")
    return _quantiles(mun, ["sigla_uf", "ano"], "gap_pontos", (0.25, 0.5, 0.75), ("p25", "p50", "p75"))


def proficiency_quantiles_by_municipality(students: DataFrame) -> DataFrame:
    """Approximate 10th, 50th and 90th score percentiles per year and
    municipality (unweighted, repeated rows counted)."""
    return _quantiles(students, ["ano", "id_municipio"], "proficiencia", (0.1, 0.5, 0.9),
                      ("p10", "p50", "p90"))


def distinct_students_by_state(students: DataFrame, dim: DataFrame) -> DataFrame:
    """Approximate distinct students per state and year.

    Students are first summarised into one sketch per (ano, id_municipio);
    only the sketches meet the dimension and are unioned per state.  A
    municipality with several dimension rows contributes the same sketch
    twice, which a union ignores.
    """
    sketches = (students.where(F.col("id_aluno").isNotNull())
                .groupBy("ano", "id_municipio")
                .agg(F.hll_sketch_agg("id_aluno", SKETCH_LG_K).alias("__sketch")))
    d = dim.select(F.col("id_municipio").alias("__d_id"), "sigla_uf").distinct()
    joined = sketches.join(d, sketches["id_municipio"] == d["__d_id"], "left")
    return (joined.groupBy("sigla_uf", "ano")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("__sketch", True)).alias("alunos_distintos"))
            .select("sigla_uf", "ano", F.col("alunos_distintos").cast("bigint")))
