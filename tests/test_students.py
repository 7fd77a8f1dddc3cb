"""Student statistics and cleaning on made-up rows."""

import math
import os
import random

import numpy as np
import pytest

from alfaflow.plans import students
from alfaflow.schemas import RAW_SCHEMAS

from tests.builders import row
from tests.support import diff_rows


def pupils(spark, rows):
    return spark.createDataFrame([row("alunos", **r) for r in rows], RAW_SCHEMAS["alunos"])


def scored(seed: int = 3, shift: float = 0.0, scale: float = 1.0):
    """Made-up scores in two years, with one large municipality, one with a
    single school, missing ids, and rows that don't count."""
    rng = random.Random(seed)
    rows = []
    for i in range(600):
        town = rng.choice(["1100015", "1100015", "1200013", "3500010", None])
        rows.append(dict(ano=rng.choice([2023, 2024]), id_municipio=town, id_aluno=str(i),
                         id_escola="1" if town == "1200013" else str(rng.randrange(6)),
                         proficiencia=rng.gauss(740, 60) + shift, peso_aluno=rng.choice([0.5, 1.0, 3.25]) * scale))
    rows += [dict(ano=2024, id_municipio="1100015", id_escola="9", id_aluno="x", proficiencia=p, peso_aluno=w)
             for p, w in ((None, 1.0), (800.0 + shift, None), (800.0 + shift, 0.0), (math.nan, 1.0))]
    rows.append(dict(ano=2024, id_municipio="1100015", id_escola="9", proficiencia=800.0 + shift, peso_aluno=1.0))
    return rows


def standard_error(rows):
    """Share and clustered standard error of one municipality-year."""
    weight = np.array([r["peso_aluno"] for r in rows])
    hit = np.array([r["proficiencia"] >= 743 for r in rows], float)
    schools = np.array([r["id_escola"] for r in rows])
    share = (weight * hit).sum() / weight.sum()
    sums = np.array([(weight * (hit - share))[schools == s].sum() for s in set(schools)])
    m = len(sums)
    return 100 * share, 100 * math.sqrt(m / (m - 1) * (sums ** 2).sum()) / weight.sum() if m > 1 else None


def test_change_significance_equals_numpy_at_any_weight_scale(spark):
    rows = [r for r in scored() if r.get("id_aluno") not in (None, "x") and r["id_municipio"]]
    want = {}
    for town, year in {(r["id_municipio"], r["ano"]) for r in rows}:
        want[town, year] = standard_error([r for r in rows if (r["id_municipio"], r["ano"]) == (town, year)])
    for scale in (1.0, 1000.0):
        got = students.municipal_change_significance(pupils(spark, scored(scale=scale))).collect()
        assert {(r["id_municipio"], r["ano"]) for r in got} == set(want)
        for r in got:
            share, error = want[r["id_municipio"], r["ano"]]
            assert r["pct"] == pytest.approx(share)
            assert r["erro_padrao"] == (None if error is None else pytest.approx(error))
            before = want.get((r["id_municipio"], 2023)) if r["ano"] == 2024 else None
            assert r["ano_anterior"] == (2023 if before else None)
            if before is None or error is None:
                assert r["significativa"] is None
            else:
                assert r["significativa"] == (abs(share - before[0]) > 1.96 * math.hypot(error, before[1]))


def test_score_spread_adds_up_and_ignores_a_constant(spark):
    dim = spark.createDataFrame([("1100015", "RO"), ("1100015", "SP"), ("1200013", "RO"), ("3500010", "SP")],
                                "id_municipio string, sigla_uf string")

    def shares(**made):
        rows = students.score_inequality_by_level(pupils(spark, scored(**made)), dim).collect()
        return {(r["ano"], r["nivel"]): (r["grupos"], r["soma_quadrados"], r["pct"]) for r in rows}

    plain, moved = shares(), shares(shift=1_000_000.0)
    assert len(plain) == 8
    for year in (2023, 2024):
        assert sum(plain[year, level][2] for level in students.LEVELS) == pytest.approx(100)
        values = [r["proficiencia"] for r in scored() if r["ano"] == year and r.get("id_aluno") and r["proficiencia"]
                  and not math.isnan(r["proficiencia"])]
        assert sum(plain[year, level][1] for level in students.LEVELS) == pytest.approx(np.var(values) * len(values))
        assert plain[year, "uf"][0] == 3  # RO, SP and no state
    for key, (groups, squares, _) in plain.items():
        assert moved[key][0] == groups and moved[key][1] == pytest.approx(squares, rel=1e-6)


def test_equal_scores_have_no_shares(spark):
    dim = spark.createDataFrame([], "id_municipio string, sigla_uf string")
    same = [dict(ano=2024, id_municipio="7", id_escola=str(i % 3), id_aluno=str(i), proficiencia=700.1) for i in range(9)]
    rows = students.score_inequality_by_level(pupils(spark, same), dim).collect()
    assert [(r["soma_quadrados"], r["pct"]) for r in rows] == [(0.0, None)] * 4
    assert students.score_inequality_by_level(pupils(spark, []), dim).count() == 0


def test_each_distinct_student_row_is_kept_or_set_aside(spark, scratch_dir):
    kept, aside = os.path.join(scratch_dir, "kept"), os.path.join(scratch_dir, "aside")
    a = dict(ano=2024, id_aluno="a", id_escola="1", proficiencia=math.nan)
    b = dict(ano=2024, id_aluno="b", id_escola="1")
    table = pupils(spark, [a, a, {**a, "caderno": "other booklet"}, {**a, "ano": 2023}, b, {**b, "proficiencia": 1.0},
                           {**b, "proficiencia": 1.0}, {"ano": 2024}, {"ano": 2024}, {"ano": 2024, "rede": "3"}])
    clean = students.clean_students(table, kept, aside)
    assert sorted((r["ano"], r["id_aluno"]) for r in clean.collect()) == [(2023, "a"), (2024, "a")]
    set_aside = spark.read.parquet(aside)
    assert set_aside.columns == [*clean.columns, "motivo"]
    assert sorted((r["id_aluno"] or "", r["motivo"]) for r in set_aside.collect()) == [
        ("", "sem_aluno"), ("", "sem_aluno"), ("b", "conflito"), ("b", "conflito")]
    once = clean.collect()
    again = students.clean_students(clean.selectExpr("*", "'x' AS extra"), kept + "2", aside + "2")
    assert not diff_rows([tuple(r) for r in again.collect()], [tuple(r) for r in once])
    assert spark.read.parquet(aside + "2").count() == 0
    assert students.clean_students(pupils(spark, []), kept + "3", aside + "3").count() == 0
