"""Job entry points: one function per published dataset, check or report.

Every job takes a session and the folder holding the raw tables
(``<folder>/<table>.parquet``) and returns a lazy DataFrame; the caller
decides whether to show, write or collect it.  Jobs that write (landing,
bronze, layer builds, streams) use the lake folder of the session
(``alfaflow.session.lake_root``).  Jobs pin the session time zone to UTC,
the zone of every stored time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alfaflow.plans import analysis, approx, gold, outlook, quality, release, reports, silver, students
from alfaflow.plans.gold import Gold
from alfaflow.plans.silver import Silver
from alfaflow.session import pin_utc
from alfaflow.sources.tables import TableSource


def _silver(spark: SparkSession, source_dir: str) -> Silver:
    return Silver(_raw(spark, source_dir))


def _raw(spark: SparkSession, source_dir: str) -> TableSource:
    pin_utc(spark)
    return TableSource(spark, source_dir)


# ------------------------------------------------------------------ silver

def silver_dim_municipio(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir).dim_municipio


def silver_dim_uf(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir).dim_uf


def silver_indicador_municipio(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir).indicador_municipio


def silver_indicador_uf(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir).indicador_uf


def silver_metas_municipio(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir).metas_municipio


def silver_metas_uf(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir).metas_uf


def silver_metas_brasil(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir).metas_brasil


def silver_alunos(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir).alunos


def silver_eventos_indicador(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir).eventos_indicador


def silver_indicador_integrado(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir).indicador_integrado


def silver_merge_eventos(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir).merge_eventos


# -------------------------------------------------------------------- gold

def _gold(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Write one gold table, clustered, and return it as stored."""
    from alfaflow.plans.layers import write_gold
    from alfaflow.sources.tables import stored_bytes
    raw = _raw(spark, source_dir)
    size = stored_bytes(spark, raw.path("alunos" if name == "proficiencia_municipio" else "indicador_municipio"))
    return write_gold(getattr(Gold(Silver(raw)), name), _lake(spark, source_dir).gold, name, size)


def gold_indicador_por_municipio(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold(spark, source_dir, "indicador_por_municipio")


def gold_meta_vs_resultado(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold(spark, source_dir, "meta_vs_resultado")


def gold_evolucao_temporal(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold(spark, source_dir, "evolucao_temporal")


def gold_proficiencia_municipio(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold(spark, source_dir, "proficiencia_municipio")


def report_furthest_from_target(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.furthest_from_target(Gold(_silver(spark, source_dir)).meta_vs_resultado)


def report_national_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.national_trend(Gold(_silver(spark, source_dir)).evolucao_temporal)


# ------------------------------------------------------------------ checks

def _at(now: datetime | None) -> Column | None:
    """A given run time as a column; None stands for the current time."""
    return None if now is None else F.lit(now).cast("timestamp")


def check_duplicate_indicator(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    return quality.check_duplicate_indicator(_silver(spark, source_dir).indicador_municipio, now=_at(now))


def check_duplicate_students(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    return quality.check_duplicate_students(_silver(spark, source_dir).alunos, now=_at(now))


def check_missing_critical(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    return quality.check_missing_critical(_silver(spark, source_dir).merge_eventos, now=_at(now))


def check_missing_name(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    return quality.check_missing_name(_silver(spark, source_dir).merge_eventos, now=_at(now))


def check_indicator_fk(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    s = _silver(spark, source_dir)
    return quality.check_indicator_fk(s.indicador_municipio, s.dim_municipio, now=_at(now))


def check_event_fk(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    s = _silver(spark, source_dir)
    return quality.check_event_fk(s.eventos_indicador, s.dim_municipio, now=_at(now))


def check_rate_range(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    return quality.check_rate_range(_silver(spark, source_dir).merge_eventos, now=_at(now))


def check_target_range(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    return quality.check_target_range(_silver(spark, source_dir).metas_municipio, now=_at(now))


def check_municipality_count(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    return quality.check_municipality_count(_silver(spark, source_dir).dim_municipio, now=_at(now))


def check_state_reconciliation(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    s = _silver(spark, source_dir)
    return quality.check_state_reconciliation(s.indicador_municipio, s.dim_municipio, s.indicador_uf, now=_at(now))


def diverging_state_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return quality.diverging_state_groups(s.indicador_municipio, s.dim_municipio, s.indicador_uf)


# ----------------------------------------------------------------- reports

def report_latest_quality(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    return reports.latest_quality(_raw(spark, source_dir).log_qualidade, now)


def report_stage_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.stage_latency(_raw(spark, source_dir).log_execucoes)


def report_quality_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.quality_incidents(_raw(spark, source_dir).log_qualidade)


def report_last_run(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.last_run(_raw(spark, source_dir).log_execucoes)


def run_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.run_summary(_raw(spark, source_dir).log_execucoes)


def quality_rule_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.quality_rule_history(_raw(spark, source_dir).log_qualidade)


def refresh_outages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unbroken series of failed runs, and how long the data stayed stale."""
    return reports.refresh_outages(_raw(spark, source_dir).log_execucoes)


def run_health_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.run_health_daily(_raw(spark, source_dir).log_execucoes)


SOURCE_TABLE_LIST = (
    "diretorio_municipio", "diretorio_uf", "dicionario", "indicador_municipio", "indicador_uf",
    "meta_municipio", "meta_uf", "meta_brasil", "alunos", "mensagens_evento", "log_execucoes",
    "log_qualidade", "tabela_inexistente",
)


# Expected-result SQL (DuckDB dialect) for the volumes of the tables above; the
# last name is not a table, so its count is NULL.
TABLE_VOLUMES_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS tabela, CAST(count(*) AS BIGINT) AS linhas FROM {t}" for t in SOURCE_TABLE_LIST[:-1]]
    + [f"SELECT '{SOURCE_TABLE_LIST[-1]}', CAST(NULL AS BIGINT)"])


def report_table_volumes(spark: SparkSession, source_dir: str,
                         tables: tuple[str, ...] = SOURCE_TABLE_LIST) -> DataFrame:
    from alfaflow.sources.tables import table_volumes
    raw = _raw(spark, source_dir)
    return table_volumes(spark, [(name, raw.path(name)) for name in tables])


# ---------------------------------------------------------------- analyses

def duplicate_student_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.duplicate_student_keys(_silver(spark, source_dir).alunos)


def orphan_indicator_municipalities(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return analysis.orphan_indicator_municipalities(s.indicador_municipio, s.dim_municipio)


def orphan_student_municipalities(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return analysis.orphan_student_municipalities(s.alunos, s.dim_municipio)


def orphan_event_municipalities(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return analysis.orphan_event_municipalities(s.eventos_indicador, s.dim_municipio)


def undecoded_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    tables = {t: raw.read(t) for t in ("indicador_municipio", "indicador_uf", "alunos")}
    return analysis.undecoded_codes(tables, raw.dicionario)


def dimension_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.dimension_name_conflicts(_silver(spark, source_dir).dim_municipio)


def dictionary_key_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.dictionary_key_repeats(_raw(spark, source_dir).dicionario)


def target_vintage_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.target_vintage_conflicts(_silver(spark, source_dir).metas_municipio)


def unmatched_target_networks(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return analysis.unmatched_target_networks(s.indicador_municipio, s.metas_municipio,
                                              s.indicador_uf, s.metas_uf)


def integrated_latest_vintage(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return analysis.integrated_latest_vintage(s.indicador_municipio, s.dim_municipio, s.metas_municipio)


def latest_vintage_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.latest_vintage_targets(_silver(spark, source_dir).metas_municipio)


def attainment_share_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.attainment_share_by_state(Gold(_silver(spark, source_dir)).meta_vs_resultado)


def proficiency_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return analysis.proficiency_by_state(s.alunos, s.dim_municipio)


def microdata_vs_reported_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return analysis.microdata_vs_reported_rate(Gold(s).proficiencia_municipio, s.indicador_municipio)


def school_proficiency_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.school_proficiency_summary(_silver(spark, source_dir).alunos)


def participation_by_municipality(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.participation_by_municipality(_raw(spark, source_dir).alunos)


def school_network_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.school_network_mix(_raw(spark, source_dir).alunos)


def network_inequality_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return analysis.network_inequality_by_state(_raw(spark, source_dir).alunos, s.dim_municipio)


def rate_change_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.rate_change_year_over_year(_silver(spark, source_dir).indicador_municipio)


def top_improving_municipalities(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return analysis.top_improving_municipalities(
        analysis.rate_change_year_over_year(s.indicador_municipio), s.dim_municipio)


def projected_2030_attainment(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return analysis.projected_2030_attainment(s.indicador_municipio, s.metas_municipio)


def event_vs_official_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return analysis.event_vs_official_gap(s.indicador_municipio, s.eventos_indicador)


def event_freshness_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return analysis.event_freshness_by_state(s.eventos_indicador, s.dim_municipio)


def late_event_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.late_event_report(_raw(spark, source_dir).mensagens_evento)


def event_rate_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods in which each municipality-year's streamed rate held."""
    return analysis.event_rate_history(_raw(spark, source_dir).mensagens_evento)


def municipal_change_significance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly municipal literacy shares, and which changes exceed sampling noise."""
    return students.municipal_change_significance(_raw(spark, source_dir).alunos)


def score_inequality_by_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of the spread of scores that lies between states, municipalities,
    schools and pupils."""
    return students.score_inequality_by_level(_raw(spark, source_dir).alunos, _silver(spark, source_dir).dim_municipio)


def student_table_cleanup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write trusted student rows and those set aside; return the trusted ones."""
    lake = _lake(spark, source_dir)
    return students.clean_students(_raw(spark, source_dir).alunos, lake.path("limpeza", "alunos"),
                                   lake.path("limpeza", "alunos_separados"))


def event_publication_trace(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each indicator event reached gold, and by which run."""
    raw = _raw(spark, source_dir)
    return reports.event_publication_trace(raw.mensagens_evento, raw.log_execucoes)


def municipality_feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly features of each municipality, grade and network, with next year's rate."""
    s = _silver(spark, source_dir)
    return outlook.municipality_features(s.indicador_municipio, s.metas_municipio, s.alunos, s.dim_municipio)


def network_share_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """National literacy share per school network and year, from the microdata."""
    return outlook.network_share_trend(_silver(spark, source_dir).alunos)


def state_path_to_2030(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each state's public network rises fast enough for its 2030 target."""
    s = _silver(spark, source_dir)
    return outlook.state_path_to_target(_raw(spark, source_dir).indicador_uf, s.metas_uf, s.dim_uf)


def children_short_of_target(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipalities by the number of children they lack to meet their target."""
    s = _silver(spark, source_dir)
    return outlook.children_short_of_target(s.alunos, s.metas_municipio)


def audited_indicator_release(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write municipal results that pass every check, and those held back; return
    the released ones."""
    s = _silver(spark, source_dir)
    return release.release_results(release.audited_results(s.indicador_municipio, s.dim_municipio, s.metas_municipio),
                                   _lake(spark, source_dir).path("publicacao", "indicador_auditado"))


def publishable_school_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """School and municipality results without groups small enough to expose a child."""
    return release.publishable_school_results(_raw(spark, source_dir).alunos)


def quarantine_bad_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write unusable and valid queue messages to tables of their own and
    return the unusable ones."""
    lake = _lake(spark, source_dir)
    path = lake.path("quarentena", "mensagens_evento")
    analysis.split_messages(_raw(spark, source_dir).mensagens_evento, path, lake.path("validas", "mensagens_evento"))
    return spark.read.parquet(path)


def gap_quantiles_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.gap_quantiles_by_state(Gold(_silver(spark, source_dir)).meta_vs_resultado)


def approx_proficiency_quantiles_by_municipality(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.proficiency_quantiles_by_municipality(_silver(spark, source_dir).alunos)


def approx_distinct_students_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return approx.distinct_students_by_state(s.alunos, s.dim_municipio)


# ------------------------------------------------------- sources and layers

def _lake(spark: SparkSession, source_dir: str, area: str = "") -> "Lake":
    from alfaflow.plans.layers import Lake
    pin_utc(spark)
    from alfaflow.session import lake_root, source_key
    root = f"{lake_root(spark)}/{source_key(source_dir)}"
    return Lake(f"{root}/{area}" if area else root)


def land_source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    from alfaflow.sources.landing import land_source_tables as land
    return land(spark, source_dir, _lake(spark, source_dir).landing)


def bronze_snapshot_load(spark: SparkSession, source_dir: str, day=None) -> DataFrame:
    import datetime as dt
    from alfaflow.schemas import BATCH_TABLES, RAW_SCHEMAS
    from alfaflow.sources.snapshots import snapshot_and_load
    lake = _lake(spark, source_dir)
    day = day or dt.datetime.now(dt.timezone.utc).date()
    inputs = {t: _raw(spark, source_dir).path(t) for t in BATCH_TABLES}
    return snapshot_and_load(spark, inputs, RAW_SCHEMAS, lake.snapshots, lake.bronze, day, BATCH_TABLES)


def _build_silver(spark: SparkSession, source_dir: str, folder: str) -> DataFrame:
    """Build the silver layer from the raw tables in ``folder``."""
    from alfaflow.functions.events import decode_messages
    from alfaflow.plans.layers import build_silver, queue_or_empty
    from alfaflow.plans.silver import typed_events
    raw = _raw(spark, source_dir)
    events = typed_events(decode_messages(queue_or_empty(spark, raw)))
    return build_silver(spark, raw, folder, typed_events=events)


def _silver_folder(spark: SparkSession, source_dir: str, reuse: bool) -> str:
    """Folder of the silver tables for one run: built for it alone, or with
    ``reuse`` the newest stored ones as they are."""
    from alfaflow.plans.layers import new_silver_build, newest_silver
    lake = _lake(spark, source_dir)
    if reuse:
        return newest_silver(spark, lake)
    folder = new_silver_build(lake)
    _build_silver(spark, source_dir, folder)
    return folder


def silver_layer_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build_silver(spark, source_dir, _lake(spark, source_dir).silver)


def gold_layer_build(spark: SparkSession, source_dir: str, reuse_silver: bool = False) -> DataFrame:
    from alfaflow.plans.layers import build_gold
    return build_gold(spark, _silver_folder(spark, source_dir, reuse_silver), _lake(spark, source_dir).gold)


def quality_checks_run(spark: SparkSession, source_dir: str, now=None, reuse_silver: bool = False) -> DataFrame:
    from alfaflow.plans.layers import run_quality
    return run_quality(spark, _silver_folder(spark, source_dir, reuse_silver), _lake(spark, source_dir).quality_log,
                       now=now)


def full_refresh_run(spark: SparkSession, source_dir: str, start=None,
                     skip_extract: bool = False) -> DataFrame:
    from alfaflow.plans.layers import full_refresh
    return full_refresh(spark, source_dir, _lake(spark, source_dir, "full_refresh"),
                        start=start, skip_extract=skip_extract)


# ----------------------------------------------------------------- streams

# Layout version of stream checkpoints and outputs: a changed stateful plan
# cannot resume from an older checkpoint, so a new version starts afresh.
STREAM_LAYOUT = "v2"


def _stream_area(spark: SparkSession, source_dir: str, name: str) -> str:
    return f"{_lake(spark, source_dir).root}/streams/{STREAM_LAYOUT}/{name}"


def _queue(spark: SparkSession, source_dir: str):
    from alfaflow.streaming.source import queue_stream
    return queue_stream(spark, _raw(spark, source_dir).path("mensagens_evento"))


def _event_landing(spark: SparkSession, source_dir: str) -> dict[str, str]:
    """Where queue messages land: JSON Lines copies, bronze table, checkpoint."""
    lake = _lake(spark, source_dir)
    return {"jsonl_dir": f"{lake.root}/lake/eventos_indicador",
            "bronze_dir": lake.path("bronze", "eventos_indicador"),
            "checkpoint": f"{_stream_area(spark, source_dir, 'event_stream_ingest')}/checkpoint"}


def event_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    from alfaflow.streaming import jobs as streams
    landing = _event_landing(spark, source_dir)
    streams.land_events(_queue(spark, source_dir), **landing)
    return streams.read_bronze_events(spark, landing["bronze_dir"])


def rebuild_event_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the bronze event table anew from the JSON Lines copies in the lake,
    after landing what the queue still holds."""
    from alfaflow.streaming import jobs as streams
    event_stream_ingest(spark, source_dir)
    return streams.rebuild_bronze_events(spark, **_event_landing(spark, source_dir))


def hybrid_refresh_run(spark: SparkSession, source_dir: str, start=None) -> DataFrame:
    """Land waiting events, refresh silver and gold with them, and report which
    events took effect."""
    from alfaflow.plans.layers import hybrid_refresh
    return hybrid_refresh(spark, source_dir, _lake(spark, source_dir),
                          lambda: event_stream_ingest(spark, source_dir), start=start)


def stream_target_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipalities whose newest streamed rate lies below that year's target."""
    from alfaflow.streaming import jobs as streams
    from alfaflow.streaming.source import read_latest
    area = _stream_area(spark, source_dir, "stream_target_alerts")
    streams.maintain_target_alerts(_queue(spark, source_dir), _silver(spark, source_dir).metas_municipio,
                                   f"{area}/eventos", f"{area}/alertas", f"{area}/checkpoint")
    return read_latest(spark, f"{area}/alertas", streams.TARGET_ALERT)


def stream_latest_event(spark: SparkSession, source_dir: str) -> DataFrame:
    from alfaflow.streaming import jobs as streams
    area = _stream_area(spark, source_dir, "stream_latest_event")
    streams.maintain_latest_events(_queue(spark, source_dir), f"{area}/table", f"{area}/checkpoint")
    return streams.read_latest_events(spark, f"{area}/table")


def stream_merge_integrated(spark: SparkSession, source_dir: str) -> DataFrame:
    from alfaflow.schemas import INTEGRATED_COLUMNS
    from alfaflow.streaming import jobs as streams
    from alfaflow.streaming.source import read_latest
    area = _stream_area(spark, source_dir, "stream_merge_integrated")
    # The integrated rows are built once and kept for the stream's lifetime;
    # every micro-batch merges its newest events into them.
    integrated = _silver(spark, source_dir).indicador_integrado.persist()
    try:
        streams.merge_stream_into_integrated(_queue(spark, source_dir), integrated, f"{area}/eventos",
                                             f"{area}/integrado", f"{area}/checkpoint")
    finally:
        integrated.unpersist()
    return read_latest(spark, f"{area}/integrado", integrated.schema).select(*INTEGRATED_COLUMNS)


def dedup_redelivered_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    from alfaflow.streaming import jobs as streams
    area = _stream_area(spark, source_dir, "dedup_redelivered_messages")
    streams.deduplicate_messages(_queue(spark, source_dir), f"{area}/entregas", f"{area}/checkpoint")
    return streams.read_deduplicated(spark, f"{area}/entregas")


def event_counts_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    from alfaflow.streaming import jobs as streams
    area = _stream_area(spark, source_dir, "event_counts_hourly")
    streams.hourly_counts(_queue(spark, source_dir), f"{area}/contagens", f"{area}/checkpoint")
    return streams.read_hourly(spark, f"{area}/contagens")


# ---------------------------------------------------------------- models

def cluster_municipality_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    from alfaflow.plans import modeling
    s = _silver(spark, source_dir)
    return modeling.cluster_municipality_profiles(s.indicador_municipio, s.alunos)


def forecast_municipal_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    from alfaflow.plans import modeling
    s = _silver(spark, source_dir)
    return modeling.forecast_municipal_rate(s.indicador_municipio, s.alunos, s.dim_municipio, s.metas_municipio)


def risk_of_missing_2030_target(spark: SparkSession, source_dir: str) -> DataFrame:
    from alfaflow.plans import modeling
    s = _silver(spark, source_dir)
    return modeling.risk_of_missing_2030_target(s.indicador_municipio, s.alunos, s.dim_municipio,
                                                s.metas_municipio)
