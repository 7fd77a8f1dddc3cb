"""Layer builds: landing -> dated lake -> bronze -> silver -> quality -> gold,
plus the run log that records each stage.

Every layer is written once and the next one reads the written tables, so a
failed stage can be rerun alone and executors lost mid-run only redo tasks
of the current stage.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from alfaflow.concurrent import run_all
from alfaflow.functions.events import decode_messages
from alfaflow.plans import gold as gold_plans
from alfaflow.plans import quality as quality_plans
from alfaflow.plans import silver as silver_plans
from alfaflow.schemas import (BATCH_TABLES, EVENT_QUEUE, QUALITY_LOG, QUEUE_MESSAGE, RAW_SCHEMAS,
                              RUN_LOG)
from alfaflow.sources.landing import land_source_tables
from alfaflow.sources.snapshots import snapshot_and_load
from alfaflow.sources.tables import (TableSource, append_log, hadoop_path, replace_table, replace_table_clustered,
                                     stored_bytes, table_volumes)
from alfaflow.streaming.source import folder_names, latest_load, latest_version


class Lake:
    """Folder layout of one lake."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    @property
    def snapshots(self) -> str:
        return f"{self.root}/lake"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def silver_builds(self) -> str:
        return f"{self.root}/silver_builds"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def quality_log(self) -> str:
        return self.path("governanca", "log_qualidade")

    @property
    def run_log(self) -> str:
        return self.path("governanca", "log_execucoes")


class StoredSilver:
    """Silver tables read back from storage, with the attribute names the
    quality checks and gold builders expect."""

    def __init__(self, spark: SparkSession, silver_dir: str):
        self.tables = TableSource(spark, silver_dir, suffix="")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name == "tables":
            raise AttributeError(name)
        stored = "indicador_integrado" if name == "merge_eventos" else name
        return self.tables.read(stored)


def queue_or_empty(spark: SparkSession, raw: TableSource) -> DataFrame:
    """The raw event queue, or an empty queue when none exists yet."""
    if raw.exists(EVENT_QUEUE):
        return raw.read(EVENT_QUEUE)
    return spark.createDataFrame([], QUEUE_MESSAGE)


def build_silver(spark: SparkSession, raw, silver_dir: str,
                 typed_events: DataFrame | None = None) -> DataFrame:
    """Write the ten silver tables and return the integrated table with the
    newest events folded in.

    ``raw`` gives the batch tables and the queue (``mensagens_evento``);
    ``typed_events`` may supply already typed events instead (the bronze
    event table).  The nine independent tables are written side by side;
    the integrated table and the event merge are then one write reading the
    stored tables.
    """
    s = silver_plans.Silver(raw)
    out = TableSource(spark, silver_dir, suffix="")
    events = (silver_plans.latest_events(typed_events) if typed_events is not None
              else s.eventos_indicador)

    def size(name: str) -> int:
        return stored_bytes(spark, raw.path(name))

    run_all({
        "dim_municipio": lambda: replace_table(s.dim_municipio, out.path("dim_municipio")),
        "dim_uf": lambda: replace_table(s.dim_uf, out.path("dim_uf")),
        "indicador_municipio": lambda: replace_table_clustered(
            s.indicador_municipio, out.path("indicador_municipio"), ["id_municipio"],
            spread=["ano", "serie", "rede"], input_bytes=size("indicador_municipio")),
        "indicador_uf": lambda: replace_table(s.indicador_uf, out.path("indicador_uf")),
        "metas_municipio": lambda: replace_table_clustered(
            s.metas_municipio, out.path("metas_municipio"), ["id_municipio"], spread=["ano_meta", "ano_base"],
            input_bytes=size("meta_municipio")),
        "metas_uf": lambda: replace_table(s.metas_uf, out.path("metas_uf")),
        "metas_brasil": lambda: replace_table(s.metas_brasil, out.path("metas_brasil")),
        "alunos": lambda: replace_table_clustered(
            s.alunos, out.path("alunos"), ["id_municipio"], spread=["id_escola", "id_aluno"],
            input_bytes=size("alunos")),
        "eventos_indicador": lambda: replace_table(events, out.path("eventos_indicador")),
    })
    stored = StoredSilver(spark, silver_dir)
    integrated = silver_plans.indicador_integrado(stored.indicador_municipio, stored.dim_municipio,
                                                  stored.metas_municipio)
    merged = silver_plans.merge_eventos(integrated, stored.eventos_indicador)
    replace_table_clustered(merged, out.path("indicador_integrado"), ["sigla_uf", "id_municipio"],
                            spread=["ano", "serie", "rede"], input_bytes=size("indicador_municipio"))
    return out.read("indicador_integrado")


def new_silver_build(lake: Lake) -> str:
    """A new folder for the silver tables of one run.

    Runs side by side then never replace files that another one reads.
    Builds stay until someone deletes them, as later runs may reuse them.
    """
    return f"{lake.silver_builds}/{uuid.uuid4().hex}"


def newest_silver(spark: SparkSession, lake: Lake) -> str:
    """Folder of the silver tables finished last, be they the published ones or
    those of a single run."""
    folders = [lake.silver, *(f"{lake.silver_builds}/{name}" for name in folder_names(spark, lake.silver_builds))]

    def finished(folder: str) -> int:
        # The integrated table is written last.
        fs, marker = hadoop_path(spark, f"{folder}/indicador_integrado/_SUCCESS")
        return fs.getFileStatus(marker).getModificationTime() if fs.exists(marker) else -1
    return max(folders, key=finished)


GOLD_TABLES = ("indicador_por_municipio", "meta_vs_resultado", "evolucao_temporal",
               "proficiencia_municipio")
# Cluster keys of the gold tables, then trailing keys that spread a
# low-cardinality cluster key (three levels, 27 states) over many files.
GOLD_CLUSTERING = {
    "indicador_por_municipio": (["sigla_uf"], ["id_municipio", "serie", "rede"]),
    "meta_vs_resultado": (["nivel", "sigla_uf"], ["chave", "ano", "rede"]),
    "evolucao_temporal": (["nivel"], ["chave", "ano", "serie", "rede"]),
    "proficiencia_municipio": (["sigla_uf"], ["id_municipio", "ano", "rede"]),
}


def write_gold(df: DataFrame, gold_dir: str, name: str, input_bytes: int) -> DataFrame:
    """Write a new version of a gold table, clustered by its keys, and return it as stored.

    A version has a folder of its own and replaces earlier ones for all who read
    through ``gold_path``.  Runs side by side so never touch each other's files.
    Earlier versions stay until someone deletes them, as readers may hold them.
    """
    began = dt.datetime.now(dt.timezone.utc)
    path = f"{gold_dir.rstrip('/')}/{name}/v={began:%Y%m%d%H%M%S%f}-{uuid.uuid4().hex}"
    by, spread = GOLD_CLUSTERING[name]
    replace_table_clustered(df, path, by, spread=spread, input_bytes=input_bytes)
    return df.sparkSession.read.parquet(path)


def gold_path(spark: SparkSession, gold_dir: str, name: str) -> str:
    """Folder of the newest complete version of a gold table."""
    table = f"{gold_dir.rstrip('/')}/{name}"
    return latest_version(spark, table) or table


def build_gold(spark: SparkSession, silver_dir: str, gold_dir: str) -> DataFrame:
    """Write the four gold tables from stored silver; one row per table
    with its row count."""
    silver = StoredSilver(spark, silver_dir)
    g = gold_plans.Gold(silver)
    size = stored_bytes(spark, silver.tables.path("indicador_integrado"))
    frames = {name: getattr(g, name) for name in GOLD_TABLES}

    def write(name: str):
        return (f"gold.{name}", write_gold(frames[name], gold_dir, name, size).count())

    done = run_all({name: (lambda n=name: write(n)) for name in GOLD_TABLES})
    return spark.createDataFrame([done[n] for n in GOLD_TABLES], "tabela string, linhas bigint")


def run_quality(spark: SparkSession, silver_dir: str, log_path: str,
                now: dt.datetime | None = None) -> DataFrame:
    """Run the ten checks on stored silver, append them to the quality log
    (created on first use) with one shared time, and return this run's rows.
    Failing checks are logged, not raised."""
    when = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    stamp = F.lit(when).cast("timestamp")
    checks = quality_plans.run_checks(StoredSilver(spark, silver_dir), stamp)
    own = spark.createDataFrame(checks.collect(), checks.schema)  # ten rows
    append_log(own, log_path, QUALITY_LOG)
    return own.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in QUALITY_LOG.fields])


def bronze_events(spark: SparkSession, lake: Lake) -> DataFrame | None:
    """Typed events from the bronze event table, or None when it does not
    exist yet."""
    load = latest_load(spark, lake.path("bronze", "eventos_indicador"))
    return None if load is None else silver_plans.typed_events(spark.read.parquet(load))


RUN_STAGES = ("ingestao_batch", "camada_bronze", "camada_silver", "qualidade_dados", "camada_gold")
VOLUME_TABLES = (
    ("bronze", "indicador_municipio"),
    ("bronze", "alunos"),
    ("bronze", "eventos_indicador"),
    ("silver", "indicador_integrado"),
    ("gold", "indicador_por_municipio"),
    ("gold", "meta_vs_resultado"),
    ("gold", "evolucao_temporal"),
)


class StageFailed(RuntimeError):
    """A stage of a full refresh failed; earlier stages were logged."""


def run_id_of(start: dt.datetime) -> str:
    """Name of the run that began at ``start``; text order is time order."""
    return start.strftime("%Y%m%d_%H%M%S")


def run_stages(spark: SparkSession, lake: Lake, run_id: str, steps: dict[str, Callable[[], None]]) -> None:
    """Run stages in order and append one run-log row for each: run id, stage,
    OK or FALHA, seconds to 1 place, end time.  The first failing stage ends the
    run with ``StageFailed``."""
    for stage, step in steps.items():
        began = time.monotonic()
        status, error = "OK", None
        try:
            step()
        except Exception as exc:  # recorded in the run log, then re-raised below
            status, error = "FALHA", exc
        elapsed = round(time.monotonic() - began, 1)
        ended = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        record = spark.createDataFrame([(run_id, stage, status, float(elapsed), ended)], RUN_LOG)
        append_log(record, lake.run_log, RUN_LOG)
        if error is not None:
            raise StageFailed(f"stage {stage} of run {run_id} failed") from error


def full_refresh(spark: SparkSession, source_dir: str, lake: Lake,
                 start: dt.datetime | None = None, skip_extract: bool = False,
                 day: dt.date | None = None, now: dt.datetime | None = None) -> DataFrame:
    """Run landing, bronze, silver, quality and gold in order.

    Each executed stage appends one run-log row; the run stops at the first
    failing stage (see ``run_stages``).  Failed quality checks do not fail their
    stage.  A successful run returns the
    row counts of seven key tables, NULL for a table that does not exist.
    """
    start = start or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    day = day or start.date()
    run_id = run_id_of(start)
    landing = TableSource(spark, lake.landing, suffix="")
    bronze = TableSource(spark, lake.bronze, suffix="")

    def land():
        land_source_tables(spark, source_dir, lake.landing)

    def load_bronze():
        inputs = {t: landing.path(t) for t in BATCH_TABLES}
        snapshot_and_load(spark, inputs, RAW_SCHEMAS, lake.snapshots, lake.bronze, day, BATCH_TABLES)

    def silver():
        events = bronze_events(spark, lake)
        if events is None:  # nothing has landed yet: read the queue itself
            queue = queue_or_empty(spark, TableSource(spark, source_dir))
            events = silver_plans.typed_events(decode_messages(queue))
        build_silver(spark, bronze, lake.silver, typed_events=events)

    def checks():
        run_quality(spark, lake.silver, lake.quality_log, now=now)

    def gold():
        build_gold(spark, lake.silver, lake.gold)

    steps = dict(zip(RUN_STAGES, (land, load_bronze, silver, checks, gold)))
    if skip_extract:
        del steps["ingestao_batch"]
    run_stages(spark, lake, run_id, steps)
    paths = {f"{layer}.{name}": lake.path(layer, name) for layer, name in VOLUME_TABLES}
    paths |= {f"gold.{name}": gold_path(spark, lake.gold, name) for layer, name in VOLUME_TABLES if layer == "gold"}
    events = paths["bronze.eventos_indicador"]
    paths["bronze.eventos_indicador"] = latest_load(spark, events) or events
    return table_volumes(spark, list(paths.items()))


HYBRID_STAGES = ("ingestao_streaming", "camada_silver", "camada_gold")


def hybrid_refresh(spark: SparkSession, source_dir: str, lake: Lake, land: Callable[[], None],
                   start: dt.datetime | None = None) -> DataFrame:
    """Land waiting messages, then refresh silver and gold from landed events.

    ``land`` drains the queue into the lake's bronze event table and returns when
    nothing is left; where it stopped is the stream's own checkpoint, so a
    message is landed once, whichever run finds it.  Silver takes events from
    that table alone.  The table keeps every event, so one whose municipality and
    year have no row yet waits there and applies in the first refresh that has
    one.  Every stage is logged as in a full refresh.  Returns what became of
    the newest event of each municipality and year (``event_outcomes``).
    """
    def silver():
        events = bronze_events(spark, lake)
        if events is None:
            events = silver_plans.typed_events(decode_messages(spark.createDataFrame([], QUEUE_MESSAGE)))
        build_silver(spark, TableSource(spark, source_dir), lake.silver, typed_events=events)

    def gold():
        build_gold(spark, lake.silver, lake.gold)

    start = start or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    run_stages(spark, lake, run_id_of(start), dict(zip(HYBRID_STAGES, (land, silver, gold))))
    return event_outcomes(StoredSilver(spark, lake.silver).eventos_indicador,
                          spark.read.parquet(lake.path("silver", "indicador_integrado")),
                          spark.read.parquet(gold_path(spark, lake.gold, "indicador_por_municipio")))


def event_outcomes(newest: DataFrame, integrated: DataFrame, by_municipality: DataFrame) -> DataFrame:
    """Per newest event: how many integrated and gold rows carry it, and whether
    it was applied (``aplicado``) or still waits for a row (``aguardando``).

    Rows are counted per municipality and year before the join.  An event
    without a year matches nothing.
    """
    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("id_municipio", "ano").agg(F.count(F.lit(1)).alias(name))

    found = (newest.join(counted(integrated, "linhas_integradas"), ["id_municipio", "ano"], "left")
             .join(counted(by_municipality, "linhas_gold"), ["id_municipio", "ano"], "left")
             .fillna(0, ["linhas_integradas", "linhas_gold"]))
    return found.select(
        "id_municipio", "ano", F.col("taxa_alfabetizacao_evento").alias("taxa_evento"), "timestamp_evento",
        "linhas_integradas", "linhas_gold",
        F.when(F.col("linhas_integradas") > 0, "aplicado").otherwise("aguardando").alias("situacao"))


# ----------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) for what the layer builds report.

def _counts_sql(items: list[tuple[str, str]]) -> str:
    return "\nUNION ALL\n".join(f"SELECT '{label}' AS tabela, CAST(count(*) AS BIGINT) AS linhas FROM {src}"
                                for label, src in items)


LAND_SOURCE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tabela, CAST(count(*) AS BIGINT) AS linhas, "
    f"CAST({len(RAW_SCHEMAS[t].fields)} AS BIGINT) AS colunas FROM {t}" for t in BATCH_TABLES)

BRONZE_SNAPSHOT_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tabela, current_date AS dt, CAST(count(*) AS BIGINT) AS linhas FROM {t}"
    for t in BATCH_TABLES)

SILVER_LAYER_BUILD_SQL = silver_plans.MERGE_EVENTOS_SQL

GOLD_LAYER_BUILD_SQL = gold_plans.with_gold(_counts_sql(
    [(f"gold.{t}", f"g_{t}") for t in GOLD_TABLES]))

# A full refresh has no bronze event table unless the event stream landed one.
FULL_REFRESH_RUN_SQL = gold_plans.with_gold(_counts_sql([
    ("bronze.indicador_municipio", "indicador_municipio"),
    ("bronze.alunos", "alunos"),
]) + "\nUNION ALL\nSELECT 'bronze.eventos_indicador', CAST(NULL AS BIGINT)\nUNION ALL\n" + _counts_sql([
    ("silver.indicador_integrado", "s_merge_eventos"),
    ("gold.indicador_por_municipio", "g_indicador_por_municipio"),
    ("gold.meta_vs_resultado", "g_meta_vs_resultado"),
    ("gold.evolucao_temporal", "g_evolucao_temporal"),
]))

EVENT_OUTCOMES_SQL = gold_plans.with_gold("""
SELECT e.id_municipio, e.ano, e.taxa_alfabetizacao_evento AS taxa_evento, e.timestamp_evento,
  COALESCE(s.n, 0) AS linhas_integradas, COALESCE(g.n, 0) AS linhas_gold,
  CASE WHEN s.n > 0 THEN 'aplicado' ELSE 'aguardando' END AS situacao
FROM s_eventos_indicador e
LEFT JOIN (SELECT id_municipio, ano, count(*) AS n FROM s_merge_eventos GROUP BY ALL) s
  ON s.id_municipio = e.id_municipio AND s.ano = e.ano
LEFT JOIN (SELECT id_municipio, ano, count(*) AS n FROM g_indicador_por_municipio GROUP BY ALL) g
  ON g.id_municipio = e.id_municipio AND g.ano = e.ano""")
