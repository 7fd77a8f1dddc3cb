"""The ten quality checks, and a whole quality run, against expected-result
statements for everything but the run time."""

import pytest

from alfaflow import jobs
from alfaflow.plans.quality import CHECK_ROWS_SQL, all_checks_sql, check_rows_sql

from tests.support import data_dir, diff_rows, duck

COLUMNS = ["regra", "tabela", "status", "registros_afetados", "detalhe"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CHECK_ROWS_SQL))
def test_check_matches_expected(spark, name, scale):
    source = data_dir(scale)
    expected = duck(source).sql(check_rows_sql(name)).fetchall()
    actual = [tuple(r) for r in getattr(jobs, name)(spark, source).select(*COLUMNS).collect()]
    assert not diff_rows(actual, expected), (actual, expected)


def test_quality_run_matches_expected_with_one_time(spark):
    source = data_dir("odd")
    run = jobs.quality_checks_run(spark, source)
    assert run.select("data_execucao").distinct().count() == 1
    expected = duck(source).sql(all_checks_sql()).fetchall()
    actual = [tuple(r) for r in run.select(*COLUMNS).collect()]
    assert not diff_rows(actual, expected)
