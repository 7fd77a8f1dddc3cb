"""Tables fit for publication: results that passed every check, and school
results that expose no single child."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from alfaflow.plans.silver import nan_test, with_silver

LEAST_PUPILS = 10
CUTOFF = 743.0
RESULT_KEY = ["ano", "id_municipio", "serie", "rede"]


def audited_results(ind: DataFrame, dim: DataFrame, targets: DataFrame) -> DataFrame:
    """Every distinct municipal result with its territory, its target and
    ``motivo``: the first check that it fails, or null if it may be released.

    A result is held back when a key or its rate is missing, its municipality is
    unknown, its rate is no percentage, or another result has the same key.  Targets
    outside 0 to 100 don't count; the newest vintage does.
    """
    rate = F.col("taxa_alfabetizacao")
    versions = ind.groupBy(*ind.columns).agg(F.lit(1).alias("_one"))
    repeated = (versions.groupBy(*[F.col(k).alias(f"_r_{k}") for k in RESULT_KEY]).agg(F.count("*").alias("_versions"))
                .where("_versions > 1"))
    same_key = F.lit(True)
    for k in RESULT_KEY:
        same_key = same_key & (F.col(k) == F.col(f"_r_{k}"))
    places = dim.groupBy(F.col("id_municipio").alias("_d_id")).agg(
        *[F.min(c).alias(c) for c in ("nome_municipio", "sigla_uf", "nome_regiao")])
    newest = F.max(F.struct("ano_base", (-F.col("meta_taxa")).alias("meta")))
    due = (targets.where(F.col("meta_taxa").between(0, 100))
           .groupBy(F.col("id_municipio").alias("_t_id"), F.lower("rede").alias("_t_rede"), F.col("ano_meta").alias("_t_ano"))
           .agg((-newest["meta"]).alias("meta_taxa_ano")))
    joined = (versions.join(repeated, same_key, "left").join(places, F.col("id_municipio") == F.col("_d_id"), "left")
              .join(due, (F.col("id_municipio") == F.col("_t_id")) & (F.lower("rede") == F.col("_t_rede"))
                    & (F.col("ano") == F.col("_t_ano")), "left"))
    missing = F.col("ano").isNull() | F.col("serie").isNull() | F.col("rede").isNull() | F.isnan(rate) | rate.isNull()
    reason = (F.when(missing, "valores_ausentes").when(F.col("_d_id").isNull(), "chave_relacionamento")
              .when(~rate.between(0, 100), "consistencia").when(F.col("_versions").isNotNull(), "duplicidade"))
    return joined.select("ano", "id_municipio", "nome_municipio", "sigla_uf", "nome_regiao", "serie", "rede",
                         "taxa_alfabetizacao", "media_portugues", "meta_taxa_ano", reason.alias("motivo"))


def release_results(results: DataFrame, path: str) -> DataFrame:
    """Write audited results, released and held-back ones in a folder each, in one
    pass; returns the released ones."""
    (results.withColumn("retido", F.col("motivo").isNotNull()).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("retido").parquet(path))
    stored = results.sparkSession.read.schema(f"{results.schema.toDDL()}, retido boolean").parquet(path)
    return stored.where("NOT retido").drop("retido", "motivo")


def publishable_school_results(students: DataFrame) -> DataFrame:
    """Results of municipalities and schools, with small groups hidden.

    A row with fewer than ten pupils shows no figures.  Subtracting the schools that
    are shown from their municipality would still reveal the hidden ones if these are
    a single school, or have fewer than ten pupils together.  Then the smallest school
    shown is hidden too; as it has at least ten pupils, one is always enough.
    """
    score, weight = F.col("proficiencia"), F.col("peso_aluno")
    scored = students.where(F.col("id_aluno").isNotNull() & F.col("id_municipio").isNotNull()
                            & score.isNotNull() & ~F.isnan(score))
    town, school = ["ano", "id_municipio"], ["ano", "id_municipio", "id_escola"]
    # One row per pupil and school first: a municipality's pupils are then counted from partial results.
    pupils = scored.groupBy(*school, "id_aluno").agg(
        F.count("*").alias("n"), F.sum(score).alias("total"), F.sum(F.when(score >= CUTOFF, weight)).alias("hit"),
        F.sum(weight).alias("all"))

    def results(keys: list[str]) -> DataFrame:
        found = pupils.groupBy(*keys, "id_aluno").agg(*[F.sum(c).alias(c) for c in ("n", "total", "hit", "all")])
        share = F.when(F.sum("all") != 0, 100 * F.coalesce(F.sum("hit"), F.lit(0.0)) / F.sum("all"))
        return found.groupBy(*keys).agg(F.count("*").alias("alunos"), (F.sum("total") / F.sum("n")).alias("proficiencia_media"),
                                        share.alias("pct_acima_corte_743"))

    schools, towns = results(school), results(town)
    small = F.col("alunos") < LEAST_PUPILS
    hidden = schools.groupBy(*[F.col(k).alias(f"_{k}") for k in town]).agg(
        F.count_if(small).alias("_hidden"), F.sum(F.when(small, F.col("alunos"))).alias("_pupils"),
        F.min(F.when(~small, F.struct("alunos", "id_escola"))).alias("_next"))
    same_town = (F.col("ano") == F.col("_ano")) & (F.col("id_municipio") == F.col("_id_municipio"))
    shown_towns = towns.where(~small).select(F.col("ano").alias("_ano"), F.col("id_municipio").alias("_id_municipio"))
    exposed = (hidden.where((F.col("_hidden") == 1) | (F.col("_pupils") < LEAST_PUPILS))
               .join(shown_towns, ["_ano", "_id_municipio"], "left_semi"))
    schools = schools.join(exposed, same_town, "left").withColumn(
        "oculto", small | F.coalesce(F.col("id_escola") == F.col("_next.id_escola"), F.lit(False)))
    both = (towns.select(F.lit("municipio").alias("nivel"), *town, F.lit(None).cast("string").alias("id_escola"), "alunos",
                         "proficiencia_media", "pct_acima_corte_743", small.alias("oculto"))
            .unionByName(schools.select(F.lit("escola").alias("nivel"), *school, "alunos", "proficiencia_media",
                                        "pct_acima_corte_743", "oculto")))
    return both.select("nivel", *school, *[F.when(~F.col("oculto"), F.col(c)).alias(c) for c in (
        "alunos", "proficiencia_media", "pct_acima_corte_743")], "oculto")


# ----------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect).

RELEASED_RESULTS_SQL = with_silver("""
SELECT i.ano, i.id_municipio, d.nome_municipio, d.sigla_uf, d.nome_regiao, i.serie, i.rede, i.taxa_alfabetizacao,
  i.media_portugues, t.meta AS meta_taxa_ano
FROM (SELECT *, count(*) OVER (PARTITION BY ano, id_municipio, serie, rede) AS versoes
      FROM (SELECT DISTINCT * FROM s_indicador_municipio)) i
JOIN (SELECT id_municipio, min(nome_municipio) AS nome_municipio, min(sigla_uf) AS sigla_uf, min(nome_regiao) AS nome_regiao
      FROM s_dim_municipio GROUP BY 1) d ON d.id_municipio = i.id_municipio
LEFT JOIN (SELECT id_municipio, lower(rede) AS rede, ano_meta, meta_taxa AS meta FROM s_metas_municipio
           WHERE NOT isnan(meta_taxa) AND meta_taxa BETWEEN 0 AND 100 QUALIFY row_number() OVER (
             PARTITION BY id_municipio, lower(rede), ano_meta ORDER BY ano_base DESC NULLS LAST, meta_taxa) = 1) t
  ON t.id_municipio = i.id_municipio AND t.rede = lower(i.rede) AND t.ano_meta = i.ano
WHERE versoes = 1 AND i.ano IS NOT NULL AND i.serie IS NOT NULL AND i.rede IS NOT NULL
  AND NOT isnan(i.taxa_alfabetizacao) AND i.taxa_alfabetizacao BETWEEN 0 AND 100""")

PUBLISHABLE_SCHOOLS_SQL = nan_test("""
WITH scored AS (
  SELECT * FROM alunos WHERE id_aluno IS NOT NULL AND id_municipio IS NOT NULL AND proficiencia IS NOT NULL
    AND NOT isnan(proficiencia)),
grouped AS (
  SELECT CASE WHEN grouping(id_escola) = 1 THEN 'municipio' ELSE 'escola' END AS nivel, ano, id_municipio, id_escola,
    count(DISTINCT id_aluno) AS alunos, avg(proficiencia) AS media, CASE WHEN sum(peso_aluno) <> 0 THEN
      100 * coalesce(sum(peso_aluno) FILTER (proficiencia >= 743), 0) / sum(peso_aluno) END AS pct
  FROM scored GROUP BY GROUPING SETS ((ano, id_municipio), (ano, id_municipio, id_escola))),
before AS (
  SELECT *, count(*) OVER w AS menores, coalesce(sum(alunos) OVER w, 0) AS alunos_menores,
    count(*) FILTER (alunos < 10) OVER (PARTITION BY nivel, ano, id_municipio) AS pequenas,
    max(alunos) FILTER (nivel = 'municipio') OVER (PARTITION BY ano, id_municipio) AS no_municipio
  FROM grouped WINDOW w AS (PARTITION BY nivel, ano, id_municipio ORDER BY alunos, id_escola
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
hidden AS (
  SELECT *, alunos < 10 OR (nivel = 'escola' AND no_municipio >= 10 AND pequenas > 0
                            AND (menores < 2 OR alunos_menores < 10)) AS oculto FROM before)
SELECT nivel, ano, id_municipio, id_escola, CASE WHEN NOT oculto THEN alunos END AS alunos,
  CASE WHEN NOT oculto THEN media END AS proficiencia_media, CASE WHEN NOT oculto THEN pct END AS pct_acima_corte_743, oculto
FROM hidden""")
