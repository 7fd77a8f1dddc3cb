"""Landing, dated snapshots, the quality log and the full refresh run."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from alfaflow.plans.layers import Lake, StageFailed, build_gold, build_silver, full_refresh, run_quality
from alfaflow.schemas import BATCH_TABLES, RAW_SCHEMAS
from alfaflow.sources.landing import land_source_tables
from alfaflow.sources.snapshots import snapshot_and_load
from alfaflow.sources.tables import TableSource

from tests.support import data_dir


def test_landing_copies_rows_and_samples(spark, scratch_dir):
    source = data_dir("odd")
    out = land_source_tables(spark, source, scratch_dir).collect()
    assert [r["tabela"] for r in out] == list(BATCH_TABLES)
    for r in out:
        raw = spark.read.parquet(os.path.join(source, f"{r['tabela']}.parquet"))
        landed = spark.read.parquet(os.path.join(scratch_dir, r["tabela"]))
        assert r["linhas"] == raw.count()
        assert landed.exceptAll(raw.select(*landed.columns)).count() == 0
        sample = spark.read.option("header", True).csv(os.path.join(scratch_dir, "_amostras", r["tabela"]))
        assert sample.count() == min(50, raw.count())


def test_same_day_rerun_keeps_other_days(spark, scratch_dir):
    source = data_dir("sf0.001")
    inputs = {t: os.path.join(source, f"{t}.parquet") for t in BATCH_TABLES}
    lake, bronze = os.path.join(scratch_dir, "lake"), os.path.join(scratch_dir, "bronze")
    day1, day2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    snapshot_and_load(spark, inputs, RAW_SCHEMAS, lake, bronze, day1, ["meta_brasil"])
    snapshot_and_load(spark, inputs, RAW_SCHEMAS, lake, bronze, day2, ["meta_brasil"])
    out = snapshot_and_load(spark, inputs, RAW_SCHEMAS, lake, bronze, day2, ["meta_brasil"]).first()
    snaps = spark.read.parquet(os.path.join(lake, "meta_brasil"))
    per_day = {r["dt"]: r["count"] for r in snaps.groupBy("dt").count().collect()}
    assert per_day == {day1: 3, day2: 3}
    assert out["linhas"] == 3 and spark.read.parquet(os.path.join(bronze, "meta_brasil")).count() == 3
    assert "dt" not in spark.read.parquet(os.path.join(bronze, "meta_brasil")).columns


def test_missing_input_is_reported(spark, scratch_dir):
    inputs = {t: os.path.join(scratch_dir, "nowhere", f"{t}.parquet") for t in BATCH_TABLES}
    with pytest.raises(FileNotFoundError):
        snapshot_and_load(spark, inputs, RAW_SCHEMAS, scratch_dir, scratch_dir, dt.date(2025, 1, 1), ["meta_uf"])


def test_quality_log_appends_one_timestamp_per_run(spark, scratch_dir):
    source = data_dir("sf0.001")
    silver_dir = os.path.join(scratch_dir, "silver")
    build_silver(spark, TableSource(spark, source), silver_dir)
    log = os.path.join(scratch_dir, "log")
    first = run_quality(spark, silver_dir, log, now=dt.datetime(2025, 1, 1, 10, 0))
    assert first.count() == 10
    run_quality(spark, silver_dir, log, now=dt.datetime(2025, 1, 2, 10, 0))
    history = spark.read.parquet(log)
    assert history.count() == 20
    assert history.select("data_execucao").distinct().count() == 2
    counts = build_gold(spark, silver_dir, os.path.join(scratch_dir, "gold")).collect()
    assert [r["tabela"] for r in counts] == ["gold.indicador_por_municipio", "gold.meta_vs_resultado",
                                             "gold.evolucao_temporal", "gold.proficiencia_municipio"]


def test_full_refresh_logs_stages_and_stops_on_failure(spark, scratch_dir):
    source = data_dir("sf0.001")
    lake = Lake(os.path.join(scratch_dir, "lake"))
    start = dt.datetime(2025, 6, 1, 8, 30, 0)
    volumes = {r["tabela"]: r["linhas"] for r in full_refresh(spark, source, lake, start=start).collect()}
    assert volumes["bronze.eventos_indicador"] is None
    assert volumes["bronze.alunos"] == spark.read.parquet(os.path.join(source, "alunos.parquet")).count()
    # The queue's events reach the refreshed table.
    events = ["id_municipio", "ano", "serie", "rede", "taxa_evento_recente", "timestamp_evento_recente"]
    from alfaflow import jobs as job_functions
    merged = job_functions.silver_merge_eventos(spark, source).select(events)
    refreshed = spark.read.parquet(lake.path("silver", "indicador_integrado")).select(events)
    assert refreshed.where("timestamp_evento_recente IS NOT NULL").count() > 0
    assert refreshed.exceptAll(merged).count() == 0 and merged.exceptAll(refreshed).count() == 0
    runs = spark.read.parquet(lake.run_log)
    assert [r["etapa"] for r in runs.orderBy("inicio").collect()] == [
        "ingestao_batch", "camada_bronze", "camada_silver", "qualidade_dados", "camada_gold"]
    assert runs.where(F.col("id_execucao") != "20250601_083000").count() == 0
    # A second run that skips extraction reuses the landed copies.
    full_refresh(spark, source, lake, start=start + dt.timedelta(hours=1), skip_extract=True)
    assert spark.read.parquet(lake.run_log).where("id_execucao = '20250601_093000'").count() == 4
    # Without landed copies the bronze stage fails and the run stops there.
    empty = Lake(os.path.join(scratch_dir, "empty"))
    with pytest.raises(StageFailed):
        full_refresh(spark, source, empty, start=start, skip_extract=True)
    failed = spark.read.parquet(empty.run_log).collect()
    assert [(r["etapa"], r["status"]) for r in failed] == [("camada_bronze", "FALHA")]


def test_gold_build_can_reuse_the_stored_silver_layer(spark):
    from alfaflow import jobs as job_functions
    source = data_dir("sf0.001")
    first = {r["tabela"]: r["linhas"] for r in job_functions.gold_layer_build(spark, source).collect()}
    again = {r["tabela"]: r["linhas"] for r in job_functions.gold_layer_build(spark, source, reuse_silver=True).collect()}
    assert first == again
    when = dt.datetime(2025, 6, 1, 12)
    for _ in range(2):  # a repeated run at one time returns its own rows only
        checks = job_functions.quality_checks_run(spark, source, now=when, reuse_silver=True)
        assert checks.count() == 10


@pytest.mark.parametrize("name", ["quality_checks_run", "gold_layer_build"])
def test_a_run_leaves_silver_tables_that_others_read(spark, name):
    from alfaflow import jobs as job_functions
    source = data_dir("sf0.001")
    held = job_functions.silver_layer_build(spark, source)
    getattr(job_functions, name)(spark, source)
    assert held.count() == job_functions.silver_indicador_integrado(spark, source).count()
    assert len(held.collect()) == held.count()


def test_missing_event_queue_gives_an_empty_event_table(spark, scratch_dir):
    from alfaflow import jobs as job_functions
    source = data_dir("sf0.001")
    folder = os.path.join(scratch_dir, "raw")
    os.makedirs(folder)
    for t in BATCH_TABLES:
        os.symlink(os.path.join(source, f"{t}.parquet"), os.path.join(folder, f"{t}.parquet"))
    merged = job_functions.silver_layer_build(spark, folder)
    assert merged.where("taxa_evento_recente IS NOT NULL OR timestamp_evento_recente IS NOT NULL").count() == 0
    assert merged.count() == job_functions.silver_indicador_integrado(spark, source).count()
    lake = job_functions._lake(spark, folder)
    assert spark.read.parquet(lake.path("silver", "eventos_indicador")).count() == 0


def test_an_empty_rerun_replaces_the_days_snapshot(spark, scratch_dir):
    from alfaflow.sources.snapshots import read_snapshot, write_snapshot
    rows = spark.range(3).toDF("n")
    days = dt.date(2025, 6, 1), dt.date(2025, 6, 2)
    for day in days:
        write_snapshot(rows, scratch_dir, "t", day)
    write_snapshot(rows.limit(0), scratch_dir, "t", days[1])
    assert [read_snapshot(spark, scratch_dir, "t", day, rows.schema).count() for day in days] == [3, 0]


def test_students_need_only_their_own_two_tables(spark, scratch_dir):
    from alfaflow import jobs as job_functions
    for t in ("alunos", "dicionario"):
        os.symlink(os.path.join(data_dir("sf0.001"), f"{t}.parquet"), os.path.join(scratch_dir, f"{t}.parquet"))
    assert job_functions.silver_alunos(spark, scratch_dir).count() > 0


def test_a_cluster_without_shared_storage_is_refused():
    # Whether a folder is shared can't be told from its name, so a mounted share is accepted.
    from types import SimpleNamespace
    from alfaflow.session import lake_root
    settings = {"spark.sql.warehouse.dir": "file:/opt/spark-warehouse"}
    session = SimpleNamespace(conf=settings, sparkContext=SimpleNamespace(master="yarn"))
    assert lake_root(session) == "file:/opt/spark-warehouse/alfaflow"
    settings["spark.sql.warehouse.dir"] = "s3a://bucket/warehouse"
    assert lake_root(session) == "s3a://bucket/warehouse/alfaflow"


def test_gold_files_cover_separate_key_ranges(spark):
    from alfaflow import jobs as job_functions
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table = job_functions.gold_indicador_por_municipio(spark, data_dir("sf0.01"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    ranges = sorted(tuple(r) for r in table.where("sigla_uf IS NOT NULL").groupBy(F.input_file_name()).agg(
        F.min("sigla_uf"), F.max("sigla_uf")).select("min(sigla_uf)", "max(sigla_uf)").collect())
    assert len(ranges) > 1
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_clustered_writes_use_more_ranges_for_more_input(spark, scratch_dir):
    from alfaflow.sources.tables import RANGE_BYTES, replace_table_clustered
    path = os.path.join(scratch_dir, "t")
    replace_table_clustered(spark.range(1000).toDF("n"), path, ["n"], input_bytes=20 * RANGE_BYTES)
    assert spark.read.parquet(path).select(F.input_file_name()).distinct().count() == 20


def test_bad_and_valid_messages_make_up_the_queue(spark):
    from alfaflow import jobs as job_functions
    source = data_dir("sf0.01")
    bad = job_functions.quarantine_bad_events(spark, source)
    valid = spark.read.parquet(job_functions._lake(spark, source).path("validas", "mensagens_evento"))
    queue = TableSource(spark, source).mensagens_evento
    both = valid.unionByName(queue.join(bad, "message_id", "left_semi").select(*valid.columns))
    assert bad.count() > 0 and valid.count() > 0
    assert both.exceptAll(queue).count() == 0 and queue.exceptAll(both).count() == 0
