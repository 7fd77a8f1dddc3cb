"""Where networks, states and municipalities stand on the way to their targets,
and the yearly table that models learn from.

Student rows are summed up per municipality, year and network before they meet
anything else; targets and dimensions join as one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from alfaflow.functions.text import clean_code
from alfaflow.operators.aggregates import finish_weighted_share, weighted_share_parts
from alfaflow.operators.ranking import running_share
from alfaflow.plans.analysis import newest_targets, yearly_rates
from alfaflow.plans.silver import with_silver

FINAL_YEAR = 2030
PUBLIC_NETWORKS = ("Estadual", "Municipal")
PUBLIC_LABEL = "Pública"
PRIVATE_LABEL = "Privada"
PUBLIC_CODE = "5"
CUTOFF = 743.0
# Children short of a target by less than this come from rounding.
LEAST_SHORTFALL = 0.000001


def _scored(students: DataFrame, keys: list[str]) -> DataFrame:
    return students.where(F.col("proficiencia").isNotNull()).groupBy(*keys).agg(*weighted_share_parts())


def _summed(parts: DataFrame, *keys: Column | str) -> DataFrame:
    """Partial sums added up over coarser ``keys``."""
    return parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("__n", "__score_sum", "__w_hit", "__w_all")])


# -------------------------------------------------------------- model features

def municipality_features(ind: DataFrame, targets: DataFrame, students: DataFrame, dim: DataFrame) -> DataFrame:
    """What was known of each municipality, grade and network in a year, with the
    next year's rate as label (``taxa_seguinte``).

    Only the label looks ahead: the 2030 target is that of the newest vintage not
    after the year, the smallest if it has several.  Rates of the years around
    count only if they are exactly one year away.  A municipality with several
    codes or regions takes the smallest.
    """
    key = ["id_municipio", "serie", "rede"]
    years = Window.partitionBy(*key).orderBy("ano")

    def beside(near, step: int) -> Column:
        return F.when(near("ano").over(years) == F.col("ano") + step, near("taxa").over(years))
    points = yearly_rates(ind).select(*key, "ano", "taxa", beside(F.lag, -1).alias("taxa_anterior"),
                                      beside(F.lead, 1).alias("taxa_seguinte"))

    vintage = F.struct("ano_base", (-F.col("meta_taxa")).alias("meta"))
    final = (targets.where((F.col("ano_meta") == FINAL_YEAR) & ~F.isnan("meta_taxa") & F.col("ano_base").isNotNull())
             .groupBy(F.col("id_municipio").alias("_t_id"), F.lower("rede").alias("_t_rede"))
             .agg(F.collect_set(vintage).alias("_vintages")))
    known = F.array_max(F.filter("_vintages", lambda v: v["ano_base"] <= F.col("ano")))
    n, mean, share = finish_weighted_share()
    scores = _scored(students, ["ano", "id_municipio", "rede"]).select(
        F.col("ano").alias("_s_ano"), F.col("id_municipio").alias("_s_id"), F.col("rede").alias("_s_rede"),
        n.alias("_n"), mean.alias("proficiencia_media"), share.alias("pct_acima_corte_743"))
    places = dim.groupBy(F.col("id_municipio").alias("_d_id")).agg(
        F.min("sigla_uf").alias("sigla_uf"), F.min("nome_regiao").alias("nome_regiao"))

    town = F.col("id_municipio")
    joined = (points.join(final, (town == F.col("_t_id")) & (F.lower("rede") == F.col("_t_rede")), "left")
              .join(scores, (town == F.col("_s_id")) & (F.col("ano") == F.col("_s_ano"))
                    & (F.col("rede") == F.col("_s_rede")), "left")
              .join(places, town == F.col("_d_id"), "left"))
    return joined.select(
        *key, "ano", "sigla_uf", "nome_regiao", "taxa", "taxa_anterior", (-known["meta"]).alias("meta_2030"),
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("alunos_avaliados"), "proficiencia_media", "pct_acima_corte_743",
        "taxa_seguinte")


# ------------------------------------------------------------- networks, states

def network_share_trend(students: DataFrame) -> DataFrame:
    """National weighted share at or above the cut-off per network and year, and
    for state and municipal schools together, with the change since the year
    before and the distance to private schools."""
    parts = _scored(students, ["ano", "rede"])
    public = _summed(parts.where(F.col("rede").isin(*PUBLIC_NETWORKS)), "ano")
    levels = parts.withColumn("nivel", F.lit("rede")).unionByName(
        public.withColumns({"nivel": F.lit("publica"), "rede": F.lit(PUBLIC_LABEL)}))
    n, _, share = finish_weighted_share()
    shares = levels.select("nivel", "ano", "rede", n.alias("alunos_avaliados"), share.alias("pct_acima_corte_743"))
    years = Window.partitionBy("nivel", "rede").orderBy("ano")
    pct = F.col("pct_acima_corte_743")
    before = F.when(F.lag("ano").over(years) == F.col("ano") - 1, F.lag(pct).over(years))
    private = F.max(F.when((F.col("nivel") == "rede") & (F.col("rede") == PRIVATE_LABEL), pct)).over(Window.partitionBy("ano"))
    return shares.select("*", (pct - before).alias("variacao"), (private - pct).alias("diferenca_privada"))


def state_path_to_target(raw_states: DataFrame, targets: DataFrame, dim_uf: DataFrame) -> DataFrame:
    """Yearly rise that each state's public network needs to reach its 2030
    target, against the rise that it has shown since its first result."""
    rate = F.col("taxa_alfabetizacao")
    results = (raw_states.where((F.col("rede") == PUBLIC_CODE) & F.col("sigla_uf").isNotNull() & ~F.isnan(rate))
               .groupBy(clean_code("sigla_uf").alias("sigla_uf"), F.col("ano").cast("bigint").alias("ano"))
               .agg(F.avg(rate).alias("taxa")).where("taxa IS NOT NULL AND ano IS NOT NULL"))
    states = results.groupBy("sigla_uf").agg(
        F.max("ano").alias("ano"), F.max_by("taxa", "ano").alias("taxa"), F.min("ano").alias("_first"),
        F.min_by("taxa", "ano").alias("_first_rate"))
    vintage = F.max(F.struct("ano_base", (-F.col("meta_taxa")).alias("meta")))
    due = (targets.where((F.col("rede") == PUBLIC_LABEL) & ~F.isnan("meta_taxa"))
           .groupBy(F.col("sigla_uf").alias("_uf"), "ano_meta").agg((-vintage["meta"]).alias("_meta"))
           .groupBy("_uf").agg(F.map_from_entries(F.collect_list(F.struct("ano_meta", "_meta"))).alias("_targets")))
    names = dim_uf.groupBy(F.col("sigla_uf").alias("_code")).agg(F.min("nome_uf").alias("nome_uf"))
    joined = (states.join(due, F.col("sigla_uf") == F.col("_uf"), "left").join(names, F.col("sigla_uf") == F.col("_code"), "left")
              .withColumns({"meta_ano": F.try_element_at("_targets", F.col("ano")),
                            "meta_2030": F.try_element_at("_targets", F.lit(FINAL_YEAR).cast("bigint"))}))
    needed = F.when(F.col("ano") < FINAL_YEAR, (F.col("meta_2030") - F.col("taxa")) / (FINAL_YEAR - F.col("ano")))
    shown = F.when(F.col("ano") > F.col("_first"), (F.col("taxa") - F.col("_first_rate")) / (F.col("ano") - F.col("_first")))
    return joined.select("sigla_uf", "nome_uf", "ano", "taxa", "meta_ano", (F.col("taxa") - F.col("meta_ano")).alias("gap_pontos"),
                         "meta_2030", needed.alias("ritmo_necessario"), shown.alias("ritmo_observado"),
                         (shown >= needed).alias("no_ritmo"))


# --------------------------------------------------------------------- children

def children_short_of_target(students: DataFrame, targets: DataFrame) -> DataFrame:
    """Children that each municipality's network lacks to meet its target of the
    year, the largest shortfalls first, with the share of the year's shortfall
    that it and all before it make up.

    A student's weight is the number of children it stands for.
    """
    score, weight = F.col("proficiencia"), F.col("peso_aluno")
    counted = students.where(F.col("id_municipio").isNotNull() & score.isNotNull() & ~F.isnan(score)
                             & weight.isNotNull() & ~F.isnan(weight))
    groups = counted.groupBy("ano", "id_municipio", F.lower("rede").alias("rede")).agg(
        F.sum(weight).alias("criancas"), F.sum(F.when(score >= CUTOFF, weight).otherwise(0.0)).alias("alfabetizadas"))
    due = newest_targets(targets).select(F.col("id_municipio").alias("_id"), F.col("rede").alias("_rede"),
                                         F.col("ano_meta").alias("_ano"), F.col("meta_taxa").alias("meta"))
    short = groups.join(due, (F.col("id_municipio") == F.col("_id")) & (F.col("rede") == F.col("_rede"))
                        & (F.col("ano") == F.col("_ano")))
    short = short.withColumn("faltam", F.col("criancas") * F.col("meta") / 100 - F.col("alfabetizadas"))
    ranked = running_share(short.where(F.col("faltam") > LEAST_SHORTFALL), "ano", "faltam", ["id_municipio", "rede"])
    return ranked.select("ano", F.col("place").alias("posicao"), "id_municipio", "rede", "criancas", "alfabetizadas", "meta",
                         "faltam", (100 * F.col("share")).alias("pct_acumulado"))


# ----------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect).

_SHARE = """CASE WHEN sum(peso_aluno) <> 0 THEN 100 * coalesce(sum(peso_aluno) FILTER (
  proficiencia >= 743 AND NOT isnan(proficiencia)), 0) / sum(peso_aluno) END"""

MUNICIPALITY_FEATURES_SQL = with_silver("""
SELECT y.id_municipio, y.serie, y.rede, y.ano, d.sigla_uf, d.nome_regiao, y.taxa, a.taxa AS taxa_anterior,
  (SELECT arg_max(m, ano_base) FROM (SELECT ano_base, min(meta_taxa) AS m FROM s_metas_municipio t
     WHERE t.id_municipio = y.id_municipio AND lower(t.rede) = lower(y.rede) AND ano_meta = 2030
       AND ano_base <= y.ano AND NOT isnan(meta_taxa) GROUP BY ano_base)) AS meta_2030,
  coalesce(s.n, 0) AS alunos_avaliados, s.media AS proficiencia_media, s.pct AS pct_acima_corte_743, z.taxa AS taxa_seguinte
FROM yearly y
LEFT JOIN yearly a ON a.id_municipio = y.id_municipio AND a.serie IS NOT DISTINCT FROM y.serie
  AND a.rede IS NOT DISTINCT FROM y.rede AND a.ano = y.ano - 1
LEFT JOIN yearly z ON z.id_municipio = y.id_municipio AND z.serie IS NOT DISTINCT FROM y.serie
  AND z.rede IS NOT DISTINCT FROM y.rede AND z.ano = y.ano + 1
LEFT JOIN scores s ON s.id_municipio = y.id_municipio AND s.ano = y.ano AND s.rede = y.rede
LEFT JOIN (SELECT id_municipio, min(sigla_uf) AS sigla_uf, min(nome_regiao) AS nome_regiao FROM s_dim_municipio
           GROUP BY 1) d ON d.id_municipio = y.id_municipio""", f"""
yearly AS (
  SELECT id_municipio, serie, rede, ano, avg(taxa_alfabetizacao) AS taxa FROM s_indicador_municipio
  WHERE ano IS NOT NULL AND NOT isnan(taxa_alfabetizacao) GROUP BY ALL),
scores AS (
  SELECT ano, id_municipio, rede, count(*) AS n, avg(proficiencia) AS media, {_SHARE} AS pct
  FROM s_alunos WHERE proficiencia IS NOT NULL GROUP BY ano, id_municipio, rede)""")

NETWORK_SHARE_TREND_SQL = with_silver("""
SELECT s.nivel, s.ano, s.rede, s.n AS alunos_avaliados, s.pct AS pct_acima_corte_743, s.pct - b.pct AS variacao,
  p.pct - s.pct AS diferenca_privada
FROM shares s
LEFT JOIN shares b ON b.nivel = s.nivel AND b.rede IS NOT DISTINCT FROM s.rede AND b.ano = s.ano - 1
LEFT JOIN shares p ON p.nivel = 'rede' AND p.rede = 'Privada' AND p.ano = s.ano""", f"""
shares AS (
  SELECT 'rede' AS nivel, ano, rede, count(*) AS n, {_SHARE} AS pct
  FROM s_alunos WHERE proficiencia IS NOT NULL GROUP BY ano, rede
  UNION ALL
  SELECT 'publica', ano, 'Pública', count(*), {_SHARE}
  FROM s_alunos WHERE proficiencia IS NOT NULL AND rede IN ('Estadual', 'Municipal') GROUP BY ano)""")

STATE_PATH_SQL = with_silver("""
SELECT l.sigla_uf, n.nome_uf, l.ano, l.taxa, m.meta AS meta_ano, l.taxa - m.meta AS gap_pontos, f.meta AS meta_2030,
  CASE WHEN l.ano < 2030 THEN (f.meta - l.taxa) / (2030 - l.ano) END AS ritmo_necessario,
  CASE WHEN l.ano > l.primeiro THEN (l.taxa - l.taxa_1) / (l.ano - l.primeiro) END AS ritmo_observado,
  ritmo_observado >= ritmo_necessario AS no_ritmo
FROM (SELECT uf AS sigla_uf, max(ano) AS ano, arg_max(taxa, ano) AS taxa, min(ano) AS primeiro, arg_min(taxa, ano) AS taxa_1
      FROM results GROUP BY 1) l
LEFT JOIN due m ON m.sigla_uf = l.sigla_uf AND m.ano_meta = l.ano
LEFT JOIN due f ON f.sigla_uf = l.sigla_uf AND f.ano_meta = 2030
LEFT JOIN (SELECT sigla_uf, min(nome_uf) AS nome_uf FROM s_dim_uf GROUP BY 1) n ON n.sigla_uf = l.sigla_uf""", r"""
results AS (
  SELECT upper(regexp_replace(sigla_uf, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS uf, ano, avg(taxa_alfabetizacao) AS taxa
  FROM indicador_uf WHERE rede = '5' AND sigla_uf IS NOT NULL AND taxa_alfabetizacao IS NOT NULL
    AND NOT isnan(taxa_alfabetizacao) GROUP BY 1, 2),
due AS (
  SELECT sigla_uf, ano_meta, meta_taxa AS meta FROM s_metas_uf WHERE rede = 'Pública' AND NOT isnan(meta_taxa)
  QUALIFY row_number() OVER (PARTITION BY sigla_uf, ano_meta ORDER BY ano_base DESC, meta_taxa) = 1)""")

CHILDREN_SHORT_SQL = with_silver("""
SELECT ano, row_number() OVER w AS posicao, id_municipio, rede, criancas, alfabetizadas, meta, faltam,
  100 * sum(faltam) OVER w / sum(faltam) OVER (PARTITION BY ano) AS pct_acumulado
FROM (SELECT c.*, t.meta, criancas * t.meta / 100 - alfabetizadas AS faltam FROM children c
      JOIN (SELECT id_municipio, lower(rede) AS rede, ano_meta, meta_taxa AS meta FROM s_metas_municipio
            WHERE NOT isnan(meta_taxa) QUALIFY row_number() OVER (
              PARTITION BY id_municipio, lower(rede), ano_meta ORDER BY ano_base DESC NULLS LAST, meta_taxa) = 1) t
        ON t.id_municipio = c.id_municipio AND t.rede = c.rede AND t.ano_meta = c.ano)
WHERE faltam > 0.000001
WINDOW w AS (PARTITION BY ano ORDER BY faltam DESC, id_municipio, rede ROWS UNBOUNDED PRECEDING)""", """
children AS (
  SELECT ano, id_municipio, lower(rede) AS rede, sum(peso_aluno) AS criancas,
    coalesce(sum(peso_aluno) FILTER (proficiencia >= 743), 0) AS alfabetizadas
  FROM s_alunos WHERE id_municipio IS NOT NULL AND proficiencia IS NOT NULL AND NOT isnan(proficiencia)
    AND peso_aluno IS NOT NULL AND NOT isnan(peso_aluno)
  GROUP BY ano, id_municipio, lower(rede))""")
