"""Physical plans: no Python in any query, broadcast dictionary joins with
no shuffle of the microdata, pruned columns, pushed filters and pruned date
partitions."""

import contextlib
import datetime as dt
import io
import os

import pytest

from alfaflow import jobs
from alfaflow.schemas import RAW_SCHEMAS
from alfaflow.sources.snapshots import read_snapshot, write_snapshot

from tests.support import data_dir

PURE_QUERIES = [
    "silver_alunos", "silver_merge_eventos", "gold_meta_vs_resultado", "gold_proficiencia_municipio",
    "check_duplicate_students", "late_event_report", "proficiency_by_state", "approx_distinct_students_by_state",
    "quarantine_bad_events", "undecoded_codes", "report_stage_latency", "projected_2030_attainment",
]


def plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("name", PURE_QUERIES)
def test_no_python_in_plans(spark, name):
    text = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_students_decode_without_shuffle(spark):
    text = plan(jobs.silver_alunos(spark, data_dir("sf0.001")))
    assert text.count(") BroadcastHashJoin") == 4
    assert "SortMergeJoin" not in text
    assert "Exchange hashpartitioning" not in text
    scan = [line for line in text.splitlines() if "ReadSchema" in line and "id_aluno" in line][0]
    assert "caderno" not in scan


def test_newest_event_has_no_window(spark):
    text = plan(jobs.silver_eventos_indicador(spark, data_dir("sf0.001")))
    assert "Window" not in text
    assert "partial_max" in text


def test_filters_reach_the_scan(spark):
    text = plan(jobs.report_quality_incidents(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(status), Not(EqualTo(status,OK))]" in text


def test_snapshot_read_prunes_other_days(spark, scratch_dir):
    df = spark.read.parquet(os.path.join(data_dir("sf0.001"), "meta_brasil.parquet"))
    for day in (dt.date(2025, 1, 1), dt.date(2025, 1, 2)):
        write_snapshot(df, scratch_dir, "meta_brasil", day)
    text = plan(read_snapshot(spark, scratch_dir, "meta_brasil", dt.date(2025, 1, 2), RAW_SCHEMAS["meta_brasil"]))
    assert "PartitionFilters: [isnotnull(dt" in text and "2025-01-02" in text


WINDOW_QUERIES = ["rate_change_year_over_year", "top_improving_municipalities", "late_event_report",
                  "projected_2030_attainment", "silver_eventos_indicador", "gold_indicador_por_municipio"]


@pytest.mark.parametrize("name", WINDOW_QUERIES)
def test_windows_are_partitioned(spark, name):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        getattr(jobs, name)(spark, data_dir("sf0.001")).explain("simple")
    windows = [line for line in buffer.getvalue().splitlines() if "Window [" in line]
    for line in windows:
        assert "], [], [" not in line, line


def test_checks_of_the_integrated_table_share_one_scan(spark, scratch_dir):
    from types import SimpleNamespace

    from alfaflow.plans import quality
    from alfaflow.plans.silver import Silver
    from alfaflow.sources.tables import TableSource
    s = Silver(TableSource(spark, data_dir("sf0.001")))
    s.merge_eventos.write.parquet(f"{scratch_dir}/integrado")
    names = ("indicador_municipio", "alunos", "dim_municipio", "eventos_indicador", "metas_municipio", "indicador_uf")
    stored = SimpleNamespace(merge_eventos=spark.read.parquet(f"{scratch_dir}/integrado"), **{n: getattr(s, n) for n in names})
    checks = quality.run_checks(stored)
    assert checks.count() == 10
    assert plan(checks).count("/integrado]") == 1


def test_duplicate_keys_hold_no_whole_rows(spark):
    text = jobs.duplicate_student_keys(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    grouped = [line for line in text.splitlines() if "HashAggregate(" in line]
    assert grouped and not any("id_escola" in line for line in grouped)


def test_duplicate_keys_tell_rows_apart_by_where_nulls_are(spark):
    from alfaflow.plans.analysis import duplicate_student_keys
    rows = [(2024, "1", "a", None), (2024, "1", None, "a"), (2024, "2", "a", None), (2024, "2", "a", None), (2024, "3", "a", "a")]
    found = duplicate_student_keys(spark.createDataFrame(rows, "ano long, id_aluno string, serie string, rede string"))
    assert {tuple(r) for r in found.collect()} == {(2024, "1", 2, 2), (2024, "2", 2, 1)}
