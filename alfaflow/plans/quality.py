"""Data-quality checks.  Each check yields one quality-log row with the rule,
the table, a status (OK, ALERTA or FALHA), the affected count and a detail.

Failed checks are logged, never raised: later stages still run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from alfaflow.operators.aggregates import duplicate_keys, status_row
from alfaflow.operators.joins import broadcast_if_small, orphans

MUNICIPALITY_BAND = (5500, 5600)
STATE_TOLERANCE = 20.0

# Labels written to the quality log, one tuple (rule, table, detail) per check.
DUPLICATE_INDICATOR = ("duplicidade", "silver.indicador_municipio",
                       "chaves ano+id_municipio+serie+rede com mais de 1 registro")
DUPLICATE_STUDENTS = ("duplicidade", "silver.alunos", "chaves ano+id_aluno com mais de 1 registro")
MISSING_CRITICAL = ("valores_ausentes", "silver.indicador_integrado",
                    "linhas sem taxa_alfabetizacao ou sem id_municipio")
MISSING_NAME = ("valores_ausentes", "silver.indicador_integrado",
                "linhas sem nome_municipio (id sem correspondencia no diretorio)")
INDICATOR_FK = ("chave_relacionamento", "silver.indicador_municipio -> dim_municipio",
                "id_municipio do indicador sem correspondencia na dim_municipio")
EVENT_FK = ("chave_relacionamento", "silver.eventos_indicador -> dim_municipio",
            "id_municipio de evento sem correspondencia na dim_municipio")
RATE_RANGE = ("consistencia", "silver.indicador_integrado", "taxa_alfabetizacao fora do intervalo [0, 100]")
TARGET_RANGE = ("consistencia", "silver.metas_municipio", "meta_taxa fora do intervalo [0, 100]")
MUNICIPALITY_COUNT = ("consistencia", "silver.dim_municipio",
                      "total de municipios distintos na dimensao (esperado ~5.570)")
STATE_RECONCILIATION = ("consistencia", "silver.indicador_municipio vs silver.indicador_uf",
                        "UFs cuja media municipal diverge mais de 20 pontos da taxa oficial da UF")


def _row(count: DataFrame, labels: tuple[str, str, str], now: Column | None,
         severity: str = "FALHA", failing: Column | None = None) -> DataFrame:
    regra, tabela, detalhe = labels
    return status_row(count, "n", regra, tabela, detalhe, failing=failing, severity=severity, now=now)


def _small(df: DataFrame, broadcast: bool | None) -> DataFrame:
    if broadcast is None:
        return broadcast_if_small(df)
    return F.broadcast(df) if broadcast else df


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def _count_if(df: DataFrame, predicate: Column) -> DataFrame:
    return df.agg(F.count_if(predicate).alias("n"))


def out_of_range(col: str, low: float = 0.0, high: float = 100.0) -> Column:
    """Strictly outside [low, high]; NULL and NaN pass."""
    c = F.col(col)
    return F.coalesce((~F.isnan(c)) & ((c < low) | (c > high)), F.lit(False))


def check_duplicate_indicator(ind: DataFrame, now: Column | None = None) -> DataFrame:
    """Distinct (ano, id_municipio, serie, rede) keys seen more than once."""
    return _row(_count(duplicate_keys(ind, ["ano", "id_municipio", "serie", "rede"])),
                DUPLICATE_INDICATOR, now)


def check_duplicate_students(students: DataFrame, now: Column | None = None) -> DataFrame:
    """Distinct (ano, id_aluno) keys seen more than once."""
    return _row(_count(duplicate_keys(students.select("ano", "id_aluno"), ["ano", "id_aluno"])),
                DUPLICATE_STUDENTS, now)


def check_missing_critical(merged: DataFrame, now: Column | None = None) -> DataFrame:
    return _row(_count_if(merged, F.col("taxa_alfabetizacao").isNull() | F.col("id_municipio").isNull()),
                MISSING_CRITICAL, now)


def check_missing_name(merged: DataFrame, now: Column | None = None) -> DataFrame:
    return _row(_count_if(merged, F.col("nome_municipio").isNull()), MISSING_NAME, now, severity="ALERTA")


def check_indicator_fk(ind: DataFrame, dim: DataFrame, now: Column | None = None) -> DataFrame:
    return _row(_count(orphans(ind.select("id_municipio"), dim, "id_municipio")), INDICATOR_FK, now)


def check_event_fk(events: DataFrame, dim: DataFrame, now: Column | None = None) -> DataFrame:
    return _row(_count(orphans(events.select("id_municipio"), dim, "id_municipio")), EVENT_FK, now)


def check_rate_range(merged: DataFrame, now: Column | None = None) -> DataFrame:
    return _row(_count_if(merged, out_of_range("taxa_alfabetizacao")), RATE_RANGE, now)


def check_target_range(targets: DataFrame, now: Column | None = None) -> DataFrame:
    return _row(_count_if(targets, out_of_range("meta_taxa")), TARGET_RANGE, now)


def check_municipality_count(dim: DataFrame, now: Column | None = None,
                             band: tuple[int, int] = MUNICIPALITY_BAND) -> DataFrame:
    """Distinct non-NULL ids; ALERTA outside the inclusive band."""
    low, high = band
    count = dim.agg(F.count_distinct("id_municipio").alias("n"))
    n = F.coalesce(F.col("n"), F.lit(0))
    return _row(count, MUNICIPALITY_COUNT, now, severity="ALERTA",
                failing=~n.between(low, high))


def diverging_state_groups(ind: DataFrame, dim: DataFrame, ind_uf: DataFrame,
                           tolerance: float = STATE_TOLERANCE, broadcast: bool | None = None) -> DataFrame:
    """(state, year, grade, network) groups whose plain mean municipal rate
    differs from the official state rate by more than ``tolerance``.

    Municipal rows are averaged per municipality key first and only the
    small per-group sums meet the dimension and then the state rows.
    """
    per_id = ind.groupBy("id_municipio", "ano", "serie", "rede").agg(
        F.sum("taxa_alfabetizacao").alias("__sum"),
        F.count("taxa_alfabetizacao").alias("__cnt"),
        F.count(F.lit(1)).alias("__rows"))
    d = _small(dim.select(F.col("id_municipio").alias("__d_id"), "sigla_uf"), broadcast)
    grouped = (per_id.join(d, per_id["id_municipio"] == d["__d_id"], "inner")
               .groupBy("sigla_uf", "ano", "serie", "rede")
               .agg(F.try_divide(F.sum("__sum"), F.sum("__cnt")).alias("media_municipal"),
                    F.sum("__rows").cast("bigint").alias("municipios")))
    u = ind_uf.select(F.col("sigla_uf").alias("__u_uf"), F.col("ano").alias("__u_ano"),
                      F.col("serie").alias("__u_serie"), F.col("rede").alias("__u_rede"),
                      F.col("taxa_alfabetizacao").alias("taxa_uf"))
    u = _small(u, broadcast)
    joined = grouped.join(u, (grouped["sigla_uf"] == u["__u_uf"]) & (grouped["ano"] == u["__u_ano"])
                          & (grouped["serie"] == u["__u_serie"]) & (grouped["rede"] == u["__u_rede"]), "inner")
    diff = F.col("media_municipal") - F.col("taxa_uf")
    return (joined.where(F.coalesce((F.abs(diff) > tolerance) & ~F.isnan(diff), F.lit(False)))
            .select("sigla_uf", "ano", "serie", "rede", "municipios", "media_municipal", "taxa_uf",
                    diff.alias("diferenca")))


def check_state_reconciliation(ind: DataFrame, dim: DataFrame, ind_uf: DataFrame,
                               now: Column | None = None, tolerance: float = STATE_TOLERANCE,
                               broadcast: bool | None = None) -> DataFrame:
    return _row(_count(diverging_state_groups(ind, dim, ind_uf, tolerance, broadcast)), STATE_RECONCILIATION,
                now, severity="ALERTA")


def _counted_together(df: DataFrame, checks: list[tuple[tuple[str, str, str], str, Column]], now: Column) -> DataFrame:
    """One quality-log row per check (labels, severity, failing rows) from one
    scan of ``df``: a single row of counts is unfolded into them."""
    counted = df.agg(*[F.count_if(failing).alias(f"n{i}") for i, (_, _, failing) in enumerate(checks)])
    rows = [F.struct(now.cast("timestamp").alias("data_execucao"), F.lit(regra).alias("regra"), F.lit(tabela).alias("tabela"),
                     F.when(F.col(f"n{i}") > 0, severity).otherwise("OK").alias("status"),
                     F.col(f"n{i}").alias("registros_afetados"), F.lit(detalhe).alias("detalhe"))
            for i, ((regra, tabela, detalhe), severity, _) in enumerate(checks)]
    return counted.select(F.inline(F.array(*rows)))


def run_checks(silver, now: Column | None = None) -> DataFrame:
    """All ten checks as one frame of ten rows with a single run time.

    The three checks on the integrated table share one scan and one
    aggregation; the frame is one Spark job with independent branches.
    """
    when_run = now if now is not None else F.current_timestamp()
    merged = silver.merge_eventos
    shared = _counted_together(merged, [
        (MISSING_CRITICAL, "FALHA", F.col("taxa_alfabetizacao").isNull() | F.col("id_municipio").isNull()),
        (MISSING_NAME, "ALERTA", F.col("nome_municipio").isNull()),
        (RATE_RANGE, "FALHA", out_of_range("taxa_alfabetizacao")),
    ], when_run)
    rows = [
        check_duplicate_indicator(silver.indicador_municipio, when_run),
        check_duplicate_students(silver.alunos, when_run),
        shared,
        check_indicator_fk(silver.indicador_municipio, silver.dim_municipio, when_run),
        check_event_fk(silver.eventos_indicador, silver.dim_municipio, when_run),
        check_target_range(silver.metas_municipio, when_run),
        check_municipality_count(silver.dim_municipio, when_run),
        check_state_reconciliation(silver.indicador_municipio, silver.dim_municipio,
                                   silver.indicador_uf, when_run),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


# ----------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) for the ten checks, without the run time:
# one row per check with its rule, table, status, count and detail.

def _check_sql(labels: tuple[str, str, str], count_sql: str, bad: str = "n > 0",
               severity: str = "FALHA") -> str:
    regra, tabela, detalhe = labels
    return (f"SELECT '{regra}' AS regra, '{tabela}' AS tabela, "
            f"CASE WHEN {bad} THEN '{severity}' ELSE 'OK' END AS status, "
            f"CAST(n AS BIGINT) AS registros_afetados, '{detalhe}' AS detalhe "
            f"FROM (SELECT COALESCE(({count_sql}), 0) AS n)")


_OUT_OF_RANGE = "NOT isnan({c}) AND ({c} < 0 OR {c} > 100)"

CHECK_ROWS_SQL = {
    "check_duplicate_indicator": _check_sql(DUPLICATE_INDICATOR, """SELECT count(*) FROM (
        SELECT 1 FROM s_indicador_municipio GROUP BY ano, id_municipio, serie, rede HAVING count(*) > 1)"""),
    "check_duplicate_students": _check_sql(DUPLICATE_STUDENTS, """SELECT count(*) FROM (
        SELECT 1 FROM s_alunos GROUP BY ano, id_aluno HAVING count(*) > 1)"""),
    "check_missing_critical": _check_sql(MISSING_CRITICAL, """SELECT count(*) FROM s_merge_eventos
        WHERE taxa_alfabetizacao IS NULL OR id_municipio IS NULL"""),
    "check_missing_name": _check_sql(MISSING_NAME, """SELECT count(*) FROM s_merge_eventos
        WHERE nome_municipio IS NULL""", severity="ALERTA"),
    "check_indicator_fk": _check_sql(INDICATOR_FK, """SELECT count(*) FROM s_indicador_municipio i
        WHERE NOT EXISTS (SELECT 1 FROM s_dim_municipio m WHERE m.id_municipio = i.id_municipio)"""),
    "check_event_fk": _check_sql(EVENT_FK, """SELECT count(*) FROM s_eventos_indicador e
        WHERE NOT EXISTS (SELECT 1 FROM s_dim_municipio m WHERE m.id_municipio = e.id_municipio)"""),
    "check_rate_range": _check_sql(RATE_RANGE, "SELECT count(*) FROM s_merge_eventos WHERE "
                                   + _OUT_OF_RANGE.format(c="taxa_alfabetizacao")),
    "check_target_range": _check_sql(TARGET_RANGE, "SELECT count(*) FROM s_metas_municipio WHERE "
                                     + _OUT_OF_RANGE.format(c="meta_taxa")),
    "check_municipality_count": _check_sql(
        MUNICIPALITY_COUNT, "SELECT count(DISTINCT id_municipio) FROM s_dim_municipio",
        bad=f"n NOT BETWEEN {MUNICIPALITY_BAND[0]} AND {MUNICIPALITY_BAND[1]}", severity="ALERTA"),
    "check_state_reconciliation": _check_sql(STATE_RECONCILIATION, f"""SELECT count(*) FROM (
        SELECT m.sigla_uf, i.ano, i.serie, i.rede, avg(i.taxa_alfabetizacao) AS media
        FROM s_indicador_municipio i JOIN s_dim_municipio m ON i.id_municipio = m.id_municipio
        GROUP BY m.sigla_uf, i.ano, i.serie, i.rede) g
        JOIN s_indicador_uf u ON g.sigla_uf = u.sigla_uf AND g.ano = u.ano AND g.serie = u.serie
          AND g.rede = u.rede
        WHERE NOT isnan(g.media - u.taxa_alfabetizacao)
          AND abs(g.media - u.taxa_alfabetizacao) > {STATE_TOLERANCE}""", severity="ALERTA"),
}


def check_rows_sql(name: str) -> str:
    """Statement for one check's row (without the run time)."""
    from alfaflow.plans.silver import with_silver
    return with_silver(CHECK_ROWS_SQL[name])


def all_checks_sql() -> str:
    """Statement for the ten rows of a quality run (without the run time)."""
    from alfaflow.plans.silver import with_silver
    return with_silver("\nUNION ALL\n".join(CHECK_ROWS_SQL.values()))
