"""Statistics and cleaning of the student test microdata.

The microdata is the largest table, and one municipality may hold a tenth of it.
So every statistic first sums up each school on the tasks that read its rows;
only school rows meet their municipality and state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from alfaflow.operators.joins import broadcast_if_small
from alfaflow.plans.silver import nan_test, with_silver
from alfaflow.schemas import RAW_SCHEMAS

CUTOFF = 743.0
# Two-sided 95 % of the normal distribution.
CONFIDENCE = 1.96
# A change this little above its bound may come from the order of additions.
ROUNDING = 0.000001


def _on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Equality of ``keys`` with the ``_p_`` columns of ``right``; nulls are equal."""
    found = F.lit(True)
    for k in keys:
        found = found & left[k].eqNullSafe(right[f"_p_{k}"])
    return found


# ------------------------------------------------ change against sampling noise

def municipal_change_significance(students: DataFrame) -> DataFrame:
    """Weighted share of pupils at or above the cut-off per municipality and
    year, its standard error, and whether the change since the municipality's
    previous year is more than sampling noise.

    Pupils of a school resemble each other, so schools and not pupils are the
    sampling units: the error comes from how far each school's weighted sum lies
    from what the municipal share would give it.  Schools are summed first, then
    meet their municipality's share, and their squared distances are summed
    again; no step holds a municipality's pupils.  With one school no error can
    be told.  Rows without a student, municipality, score or positive weight
    don't count; a missing school id is a school of its own.
    """
    weight, score = F.col("peso_aluno"), F.col("proficiencia")
    scored = students.where(F.col("id_aluno").isNotNull() & F.col("id_municipio").isNotNull() & score.isNotNull()
                            & ~F.isnan(score) & (weight > 0) & ~F.isnan(weight))
    keys = ["id_municipio", "ano"]
    schools = scored.groupBy(*keys, "id_escola").agg(
        F.sum(weight).alias("_all"), F.sum(F.when(score >= CUTOFF, weight).otherwise(0.0)).alias("_hit"))
    totals = schools.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("escolas"), F.sum("_all").alias("_weight"),
        (F.sum("_hit") / F.sum("_all")).alias("_share")).withColumnsRenamed({k: f"_p_{k}" for k in keys})
    apart = F.col("_hit") - F.col("_share") * F.col("_all")
    m = F.col("escolas")
    error = F.lit(100.0) * F.sqrt(m / (m - 1) * F.col("_squares")) / F.col("_weight")
    per_year = (schools.join(totals, _on(schools, totals, keys)).groupBy(*keys).agg(
        F.max("escolas").alias("escolas"), F.max("_weight").alias("_weight"), F.max("_share").alias("_share"),
        F.sum(apart * apart).alias("_squares")).select(
            *keys, "escolas", (F.lit(100.0) * F.col("_share")).alias("pct"), F.when(m > 1, error).alias("erro_padrao")))
    years = Window.partitionBy("id_municipio").orderBy("ano")
    change = F.col("pct") - F.lag("pct").over(years)
    noise = F.sqrt(F.pow("erro_padrao", F.lit(2)) + F.pow(F.lag("erro_padrao").over(years), F.lit(2)))
    return per_year.select(
        *keys, "escolas", "pct", "erro_padrao", F.lag("ano").over(years).alias("ano_anterior"),
        change.alias("variacao"), (F.abs(change) - F.lit(CONFIDENCE) * noise > ROUNDING).alias("significativa"))


# ------------------------------------------------------------ spread by level

LEVELS = ("uf", "municipio", "escola", "aluno")


def score_inequality_by_level(students: DataFrame, dim_municipio: DataFrame) -> DataFrame:
    """Split each year's spread of scores into differences between states,
    between municipalities of a state, between schools of a municipality and
    between pupils of a school.

    The spread of a level is the sum over all pupils of the squared distance
    between their group's mean and that of the group above.  Groups pass on their
    count, mean and squared distances, never sums of squared scores, so scores
    far from zero lose no digits.  The four shares add up to 100; they are null
    where all scores of a year are equal.  A missing id is a value at every level.
    A municipality with several state codes takes the smallest.
    """
    score = F.col("proficiencia")
    scored = students.where(F.col("id_aluno").isNotNull() & score.isNotNull() & ~F.isnan(score))
    n = F.count(F.lit(1))
    groups = scored.groupBy("ano", "id_municipio", "id_escola").agg(
        n.alias("_n"), F.avg(score).alias("_mean"), (F.var_pop(score) * n).alias("_aluno"), n.alias("_n_aluno"),
        F.min(score).alias("_least"), F.max(score).alias("_most"))
    states = dim_municipio.groupBy(F.col("id_municipio").alias("_id")).agg(F.min("sigla_uf").alias("sigla_uf"))
    groups = groups.join(broadcast_if_small(states, bound_by=dim_municipio), F.col("id_municipio") == F.col("_id"),
                         "left").drop("_id")
    for level, above in (("escola", ["ano", "sigla_uf", "id_municipio"]), ("municipio", ["ano", "sigla_uf"]),
                         ("uf", ["ano"])):
        groups = _merge_groups(groups, above, level)
    equal = F.col("_least") == F.col("_most")
    levels = F.array(*[F.struct(F.lit(level).alias("nivel"), F.col(f"_n_{level}").alias("grupos"),
                                F.when(equal, 0.0).otherwise(F.col(f"_{level}")).alias("soma_quadrados"))
                       for level in LEVELS])
    total = sum((F.col(f"_{level}") for level in LEVELS), F.lit(0.0))
    return groups.select("ano", F.when(~equal, total).alias("_total"), F.inline(levels)).select(
        "ano", "nivel", "grupos", "soma_quadrados", (100 * F.col("soma_quadrados") / F.col("_total")).alias("pct"))


def _merge_groups(groups: DataFrame, above: list[str], level: str) -> DataFrame:
    """Merge groups into those ``above`` and add the spread between them as
    ``_<level>`` and their number as ``_n_<level>``."""
    means = groups.groupBy(*above).agg((F.sum(F.col("_n") * F.col("_mean")) / F.sum("_n")).alias("_above"))
    means = means.withColumnsRenamed({k: f"_p_{k}" for k in above})
    apart = F.col("_mean") - F.col("_above")
    known = [c for lower in LEVELS for c in (f"_{lower}", f"_n_{lower}") if c in groups.columns]
    return groups.join(means, _on(groups, means, above)).groupBy(*above).agg(
        F.sum(F.col("_n") * apart * apart).alias(f"_{level}"), F.count(F.lit(1)).alias(f"_n_{level}"),
        *[F.sum(c).alias(c) for c in known], F.min("_least").alias("_least"), F.max("_most").alias("_most"),
        F.max("_above").alias("_mean"), F.sum("_n").alias("_n"))


# ------------------------------------------------------------------- cleaning

STUDENT_KEY = ["ano", "id_aluno"]
BOOKLET_COLUMNS = ("caderno", "preenchimento_caderno")
STUDENT_ROW = T.StructType([f for f in RAW_SCHEMAS["alunos"].fields if f.name not in BOOKLET_COLUMNS])
_CONFLICT = "conflito"


def clean_students(students: DataFrame, path: str, set_aside_path: str) -> DataFrame:
    """One trustworthy row per student and year; returns those rows.

    Equal rows count once.  A student with different rows in one year has none
    that can be trusted.  Those rows go to the table at ``set_aside_path`` with
    ``motivo`` ``conflito``, and rows without a student id with ``sem_aluno``.

    Whether a student's rows agree shows in their least and greatest: they are the
    same exactly if all rows are.  Both are found on the way to one shuffle, so a
    student's rows never meet in a task.  ``path`` gets a folder for the trusted
    rows and one that marks students in conflict; only these, a small part, are
    then looked up in the microdata.
    """
    spark = students.sparkSession
    rows = students.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STUDENT_ROW.fields])
    rest = F.struct(*[c for c in rows.columns if c not in STUDENT_KEY])
    known = rows.where(F.col("id_aluno").isNotNull())
    per_student = known.groupBy(*STUDENT_KEY).agg(F.min(rest).alias("_least"), F.max(rest).alias("_most"))
    (per_student.select(*STUDENT_KEY, "_least.*", (F.col("_least") != F.col("_most")).alias(_CONFLICT))
     .select(*rows.columns, _CONFLICT)
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(_CONFLICT).parquet(path))
    stored = spark.read.schema(T.StructType([*STUDENT_ROW.fields, T.StructField(_CONFLICT, T.BooleanType())])).parquet(path)

    doubted = stored.where(_CONFLICT).select(*[F.col(k).alias(f"_p_{k}") for k in STUDENT_KEY])
    conflicts = known.join(doubted, _on(known, doubted, STUDENT_KEY), "left_semi")
    set_aside = (rows.where(F.col("id_aluno").isNull()).withColumn("motivo", F.lit("sem_aluno"))
                 .unionAll(conflicts.withColumn("motivo", F.lit("conflito"))))
    set_aside.distinct().write.mode("overwrite").parquet(set_aside_path)
    return stored.where(~F.col(_CONFLICT)).drop(_CONFLICT)


# ----------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect).

CHANGE_SIGNIFICANCE_SQL = nan_test(f"""
WITH scored AS (
  SELECT id_municipio, ano, id_escola, peso_aluno AS w, CASE WHEN proficiencia >= {CUTOFF} THEN 1 ELSE 0 END AS y
  FROM alunos WHERE id_aluno IS NOT NULL AND id_municipio IS NOT NULL AND proficiencia IS NOT NULL
    AND peso_aluno > 0 AND NOT isnan(proficiencia) AND NOT isnan(peso_aluno)),
share AS (
  SELECT id_municipio, ano, count(DISTINCT id_escola) AS m, sum(w) AS total, sum(w * y) / sum(w) AS p
  FROM scored GROUP BY id_municipio, ano),
school AS (
  SELECT s.id_municipio, s.ano, s.id_escola, sum(s.w * (s.y - p)) AS z
  FROM scored s JOIN share USING (id_municipio, ano) GROUP BY ALL),
per_year AS (
  SELECT id_municipio, ano, m AS escolas, 100 * p AS pct,
    CASE WHEN m > 1 THEN 100 * sqrt(m / (m - 1) * q) / total END AS erro_padrao
  FROM share JOIN (SELECT id_municipio, ano, sum(z * z) AS q FROM school GROUP BY ALL) USING (id_municipio, ano))
SELECT id_municipio, ano, escolas, pct, erro_padrao, lag(ano) OVER w AS ano_anterior, pct - lag(pct) OVER w AS variacao,
  abs(pct - lag(pct) OVER w) - {CONFIDENCE} * sqrt(erro_padrao ** 2 + (lag(erro_padrao) OVER w) ** 2) > {ROUNDING}
    AS significativa
FROM per_year WINDOW w AS (PARTITION BY id_municipio ORDER BY ano)""")

SCORE_INEQUALITY_SQL = with_silver("""
SELECT ano, nivel, grupos, soma_quadrados, 100 * soma_quadrados / nullif(sum(soma_quadrados) OVER (PARTITION BY ano), 0) AS pct
FROM (
  SELECT ano, unnest(['uf', 'municipio', 'escola', 'aluno']) AS nivel,
    unnest([count(DISTINCT (uf,)), count(DISTINCT (uf, mun)), count(DISTINCT (uf, mun, escola)), count(*)]) AS grupos,
    unnest([sum((u - t) ** 2), sum((m - u) ** 2), sum((e - m) ** 2), sum((x - e) ** 2)]) AS soma_quadrados
  FROM (SELECT *, avg(x) OVER (PARTITION BY ano) AS t, avg(x) OVER (PARTITION BY ano, uf) AS u,
          avg(x) OVER (PARTITION BY ano, uf, mun) AS m, avg(x) OVER (PARTITION BY ano, uf, mun, escola) AS e
        FROM scored)
  GROUP BY ano)""", """
scored AS (
  SELECT a.ano, d.uf, a.id_municipio AS mun, a.id_escola AS escola, a.proficiencia AS x
  FROM alunos a LEFT JOIN (SELECT id_municipio, min(sigla_uf) AS uf FROM s_dim_municipio GROUP BY 1) d
    ON d.id_municipio = a.id_municipio
  WHERE a.id_aluno IS NOT NULL AND a.proficiencia IS NOT NULL AND NOT isnan(a.proficiencia))""")

_VERSIONS = f"SELECT DISTINCT {', '.join(STUDENT_ROW.names)} FROM alunos"

CLEAN_STUDENTS_SQL = f"""
SELECT * FROM ({_VERSIONS}) WHERE id_aluno IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY ano, id_aluno) = 1"""

SET_ASIDE_STUDENTS_SQL = f"""
SELECT *, CASE WHEN id_aluno IS NULL THEN 'sem_aluno' ELSE 'conflito' END AS motivo FROM ({_VERSIONS})
QUALIFY id_aluno IS NULL OR count(*) OVER (PARTITION BY ano, id_aluno) > 1"""
