"""Reports over the quality history and the run log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, functions as F

from alfaflow.functions.events import decode_messages
from alfaflow.functions.numeric import half_away_round
from alfaflow.operators.joins import rows_at_max
from alfaflow.operators.ranking import top_k
from alfaflow.operators.series import equal_series
from alfaflow.plans.silver import nan_test, with_silver

RECENT_WINDOW = "INTERVAL 5 MINUTES"


def _now(now: datetime | Column | None) -> Column:
    if now is None:
        return F.current_timestamp()
    if isinstance(now, Column):
        return now
    return F.lit(now).cast("timestamp")


def latest_quality(log: DataFrame, now: datetime | Column | None = None) -> DataFrame:
    """Rows of the newest check time or of the last five minutes before
    ``now``, by status descending then rule."""
    newest = log.select(F.max("data_execucao")).scalar()
    recent = _now(now) - F.expr(RECENT_WINDOW)
    kept = log.where((F.col("data_execucao") == newest) | (F.col("data_execucao") >= recent))
    return (kept.select("regra", "tabela", "status", "registros_afetados", "detalhe")
            .orderBy(F.col("status").desc(), F.col("regra").asc()))


def stage_latency(runs: DataFrame) -> DataFrame:
    """Per stage: executions, mean and maximum duration (1 place) and
    failures, slowest mean first."""
    agg = runs.groupBy("etapa").agg(
        F.count(F.lit(1)).alias("execucoes"),
        F.avg("duracao_segundos").alias("__mean"),
        F.max("duracao_segundos").alias("__max"),
        F.count_if(F.col("status") == "FALHA").alias("falhas"))
    return (agg.select("etapa", F.col("execucoes").cast("bigint"),
                       half_away_round("__mean", 1).alias("duracao_media_s"),
                       half_away_round("__max", 1).alias("duracao_maxima_s"),
                       F.col("falhas").cast("bigint"))
            .orderBy(F.col("duracao_media_s").desc_nulls_last(), F.col("etapa")))


def quality_incidents(log: DataFrame, k: int = 20) -> DataFrame:
    """The k newest rows whose status is not OK, newest first."""
    bad = log.where(F.col("status") != "OK")
    top = top_k(bad, [F.col("data_execucao").desc_nulls_last(), F.col("regra"), F.col("tabela")], k)
    return top.select(F.to_date("data_execucao").alias("dia"), "regra", "tabela", "status",
                      "registros_afetados")


def last_run(runs: DataFrame) -> DataFrame:
    """Stages of the greatest run id (text order is time order for
    yyyyMMdd_HHmmss), in the order they ended."""
    return (rows_at_max(runs, "id_execucao")
            .orderBy(F.col("inicio").asc(), F.col("etapa"))
            .select("etapa", "status", "duracao_segundos"))


def run_summary(runs: DataFrame) -> DataFrame:
    """One row per run: distinct stages, total time over distinct rows,
    failure flag, and the stage that ended last."""
    distinct = runs.distinct()
    return distinct.groupBy("id_execucao").agg(
        F.count_distinct("etapa").alias("etapas"),
        F.sum("duracao_segundos").alias("duracao_total_s"),
        F.max(F.col("status") == "FALHA").alias("falhou"),
        F.max_by("etapa", "inicio").alias("ultima_etapa"),
        F.max("inicio").alias("fim"),
    ).select("id_execucao", F.col("etapas").cast("bigint"), "duracao_total_s",
             F.coalesce(F.col("falhou"), F.lit(False)).alias("falhou"), "ultima_etapa", "fim")


def refresh_outages(runs: DataFrame) -> DataFrame:
    """Periods without a successful refresh: each unbroken series of failed
    runs, the stage that failed first, and how long the data stayed stale, from
    the end of the run before it to the end of the run after it.

    Runs follow each other in text order of their id, which is time order; a run
    failed if any stage did.  The history is searched month by month
    (``equal_series``), so it is never sorted as a whole.
    """
    failed = F.col("status") == "FALHA"
    per_run = runs.groupBy("id_execucao").agg(
        F.coalesce(F.max(failed), F.lit(False)).alias("falhou"), F.max("inicio").alias("fim"),
        F.min(F.when(failed, F.col("etapa"))).alias("etapa"))
    series = equal_series(
        per_run.select(F.lit(0).alias("historico"), F.substring("id_execucao", 1, 6).alias("mes"), "falhou",
                       F.struct("id_execucao", "fim", "etapa").alias("execucao")),
        ["historico"], "mes", "execucao", "falhou")
    stale = F.unix_micros("next.fim") - F.unix_micros("previous.fim")
    return series.where("falhou").select(
        F.col("first.id_execucao").alias("primeira_execucao"), F.col("last.id_execucao").alias("ultima_execucao"),
        F.col("rows").alias("execucoes"), F.col("first.etapa").alias("etapa"), F.col("next.fim").alias("recuperado_em"),
        (stale / 1_000_000).alias("desatualizado_s"))


def event_publication_trace(messages: DataFrame, runs: DataFrame) -> DataFrame:
    """For each indicator event, the refresh that first made it available in gold,
    and how long that took.

    A run whose silver and gold stages succeeded takes in what was published when
    its silver stage began, and makes it available when its gold stage ended; of the
    runs that take an event in, the one that is done first counts.  Events and runs are
    put in one order hour by hour.  An hour needs to know only the earliest end among
    all later runs, so the history is never sorted as a whole.
    """
    events = (decode_messages(messages).where(F.col("id_municipio").isNotNull())
              .groupBy("message_id").agg(F.max("publish_time").alias("publish_time")))

    def stage_end(name: str) -> Column:
        return F.max(F.when((F.col("etapa") == name) & (F.col("status") == "OK"), F.struct(
            F.unix_micros("inicio").alias("end"), F.round(F.col("duracao_segundos") * 1_000_000).cast("bigint").alias("took"))))
    done = (runs.groupBy("id_execucao").agg(stage_end("camada_silver").alias("silver"), stage_end("camada_gold").alias("gold"))
            .where("silver IS NOT NULL AND gold IS NOT NULL"))
    offers = done.select((F.col("silver.end") - F.col("silver.took")).alias("at"),
                         F.struct(F.col("gold.end").alias("end"), "id_execucao").alias("offer"))
    order = events.select("message_id", "publish_time", F.unix_micros("publish_time").alias("at")).unionByName(
        offers, allowMissingColumns=True)
    order = order.withColumns({"hour": F.floor(F.col("at") / 3_600_000_000), "all": F.lit(0)})
    later = Window.partitionBy("all").orderBy(F.col("hour").desc()).rowsBetween(Window.unboundedPreceding, -1)
    hours = order.groupBy("all", "hour").agg(F.min("offer").alias("_best")).select("hour", F.min("_best").over(later).alias("_later"))
    # Runs that begin at the very time of an event take it in.
    inside = Window.partitionBy("hour").orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.least(F.min("offer").over(inside), "_later")
    traced = order.join(hours, "hour").withColumn("_first", first).where("message_id IS NOT NULL")
    return traced.select("message_id", "publish_time", "_first.id_execucao", F.timestamp_micros("_first.end").alias("disponivel_em"),
                         ((F.col("_first.end") - F.col("at")) / 1_000_000).alias("espera_s"))


def quality_rule_history(log: DataFrame) -> DataFrame:
    """Per check: runs, runs not OK, newest time and that run's outcome."""
    latest = F.max(F.struct(F.col("data_execucao").alias("t"), F.col("status").alias("s"),
                            F.col("registros_afetados").alias("r")))
    agg = log.groupBy("regra", "tabela", "detalhe").agg(
        F.count(F.lit(1)).alias("execucoes"),
        F.count_if(F.coalesce(F.col("status") != "OK", F.lit(True))).alias("nao_ok"),
        latest.alias("__last"))
    return agg.select("regra", "tabela", "detalhe", F.col("execucoes").cast("bigint"),
                      F.col("nao_ok").cast("bigint"),
                      F.col("__last.t").alias("ultima_execucao"),
                      F.col("__last.s").alias("ultimo_status"),
                      F.col("__last.r").cast("bigint").alias("ultimos_registros"))


def run_health_daily(runs: DataFrame) -> DataFrame:
    """Per day of the run id: runs, runs with a failure, total stage time."""
    distinct = runs.distinct()
    per_run = distinct.groupBy("id_execucao").agg(
        F.max(F.col("status") == "FALHA").alias("__failed"),
        F.sum("duracao_segundos").alias("__total"))
    day = F.try_to_date(F.substring("id_execucao", 1, 8), "yyyyMMdd")
    return (per_run.groupBy(day.alias("dia")).agg(
        F.count(F.lit(1)).cast("bigint").alias("execucoes"),
        F.count_if(F.coalesce(F.col("__failed"), F.lit(False))).cast("bigint").alias("execucoes_com_falha"),
        F.sum("__total").alias("duracao_total_s")))


# ----------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) over the raw logs.

def _round1(x: str) -> str:
    return nan_test(f"CASE WHEN isnan({x}) THEN {x} ELSE sign({x}) * floor(abs({x}) * 10 + 0.5) / 10 + 0.0 END")


LATEST_QUALITY_SQL = """
SELECT regra, tabela, status, registros_afetados, detalhe FROM log_qualidade
WHERE data_execucao = (SELECT max(data_execucao) FROM log_qualidade)
   OR data_execucao >= CAST(now() AS TIMESTAMP) - INTERVAL 5 MINUTES
ORDER BY status DESC, regra"""

STAGE_LATENCY_SQL = f"""
SELECT etapa, CAST(count(*) AS BIGINT) AS execucoes,
  {_round1('avg(duracao_segundos)')} AS duracao_media_s,
  {_round1('max(duracao_segundos)')} AS duracao_maxima_s,
  CAST(count_if(status = 'FALHA') AS BIGINT) AS falhas
FROM log_execucoes GROUP BY etapa ORDER BY duracao_media_s DESC"""

QUALITY_INCIDENTS_SQL = """
SELECT CAST(data_execucao AS DATE) AS dia, regra, tabela, status, registros_afetados
FROM log_qualidade WHERE status <> 'OK'
ORDER BY data_execucao DESC, regra, tabela LIMIT 20"""

LAST_RUN_SQL = """
SELECT etapa, status, duracao_segundos FROM log_execucoes
WHERE id_execucao = (SELECT max(id_execucao) FROM log_execucoes)
ORDER BY inicio, etapa"""

RUN_SUMMARY_SQL = """
SELECT id_execucao, CAST(count(DISTINCT etapa) AS BIGINT) AS etapas, sum(duracao_segundos) AS duracao_total_s,
  COALESCE(bool_or(status = 'FALHA'), false) AS falhou, arg_max(etapa, inicio) AS ultima_etapa,
  max(inicio) AS fim
FROM (SELECT DISTINCT * FROM log_execucoes) GROUP BY id_execucao"""

QUALITY_RULE_HISTORY_SQL = """
SELECT regra, tabela, detalhe, CAST(count(*) AS BIGINT) AS execucoes,
  CAST(count_if(status IS NULL OR status <> 'OK') AS BIGINT) AS nao_ok,
  max(data_execucao) AS ultima_execucao,
  arg_max(status, (data_execucao, status, registros_afetados)) AS ultimo_status,
  CAST(arg_max(registros_afetados, (data_execucao, status, registros_afetados)) AS BIGINT) AS ultimos_registros
FROM log_qualidade GROUP BY regra, tabela, detalhe"""

RUN_HEALTH_DAILY_SQL = """
SELECT try_strptime(substr(id_execucao, 1, 8), '%Y%m%d')::DATE AS dia, CAST(count(*) AS BIGINT) AS execucoes,
  CAST(count_if(failed) AS BIGINT) AS execucoes_com_falha, sum(total) AS duracao_total_s
FROM (SELECT id_execucao, COALESCE(bool_or(status = 'FALHA'), false) AS failed, sum(duracao_segundos) AS total
      FROM (SELECT DISTINCT * FROM log_execucoes) GROUP BY id_execucao)
GROUP BY 1"""

REFRESH_OUTAGES_SQL = """
SELECT min(id) AS primeira_execucao, max(id) AS ultima_execucao, count(*) AS execucoes,
  arg_min(etapa, id) AS etapa, arg_max(proxima, id) AS recuperado_em,
  (epoch_us(arg_max(proxima, id)) - epoch_us(arg_min_null(anterior, id))) / 1000000 AS desatualizado_s
FROM (SELECT *, row_number() OVER (ORDER BY id) - row_number() OVER (PARTITION BY falhou ORDER BY id) AS serie
      FROM (SELECT *, lag(fim) OVER (ORDER BY id) AS anterior, lead(fim) OVER (ORDER BY id) AS proxima
            FROM (SELECT id_execucao AS id, bool_or(status = 'FALHA') AS falhou, max(inicio) AS fim,
                    min(etapa) FILTER (status = 'FALHA') AS etapa
                  FROM log_execucoes GROUP BY 1)))
WHERE falhou GROUP BY serie"""

PUBLICATION_TRACE_SQL = with_silver("""
SELECT message_id, any_value(publish_time) AS publish_time, arg_min(id_execucao, (fim, id_execucao)) AS id_execucao,
  min(fim) AS disponivel_em, epoch_us(min(fim) - any_value(publish_time)) / 1000000 AS espera_s
FROM (SELECT DISTINCT message_id, publish_time FROM payload WHERE id_municipio IS NOT NULL)
LEFT JOIN done ON publish_time <= comeco
GROUP BY message_id""", """
done AS (
  SELECT s.id_execucao, s.inicio - to_microseconds(CAST(round(s.duracao_segundos * 1000000) AS BIGINT)) AS comeco, g.inicio AS fim
  FROM (SELECT DISTINCT * FROM log_execucoes WHERE etapa = 'camada_silver' AND status = 'OK') s
  JOIN (SELECT DISTINCT * FROM log_execucoes WHERE etapa = 'camada_gold' AND status = 'OK') g USING (id_execucao))""")
