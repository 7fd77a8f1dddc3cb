"""Approximate aggregates within their allowed error, and the laws of the
municipality profiles; models checked on held-out made-up rows."""

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from alfaflow import jobs
from alfaflow.plans import modeling
from alfaflow.plans.silver import Silver
from alfaflow.sources.tables import TableSource

from tests.support import data_dir


def _rank_ok(values, got, q):
    """``got`` is a value of the group whose rank range meets the bound."""
    values = sorted(values)
    n = len(values)
    if got not in values:
        return False
    lo = values.index(got) + 1
    hi = n - values[::-1].index(got)
    target = q * n
    slack = 0.01 * n + 1
    return lo - slack <= target <= hi + slack


def test_quantiles_within_rank_error(spark):
    source = data_dir("sf0.01")
    s = Silver(TableSource(spark, source))
    groups = defaultdict(list)
    for r in s.alunos.where("proficiencia IS NOT NULL AND NOT isnan(proficiencia)").select(
            "ano", "id_municipio", "proficiencia").collect():
        groups[(r[0], r[1])].append(r[2])
    out = jobs.approx_proficiency_quantiles_by_municipality(spark, source).collect()
    assert len(out) == len(groups)
    for r in out:
        vals = groups[(r["ano"], r["id_municipio"])]
        assert r["n"] == len(vals)
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            assert _rank_ok(vals, r[col], q), (r, col)


def test_distinct_students_within_error(spark):
    source = data_dir("sf0.01")
    s = Silver(TableSource(spark, source))
    exact = (s.alunos.join(s.dim_municipio, "id_municipio", "left")
             .groupBy("sigla_uf", "ano").agg(F.count_distinct("id_aluno").alias("n")))
    want = {(r[0], r[1]): r[2] for r in exact.collect()}
    got = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_students_by_state(spark, source).collect()}
    assert set(got) == set(want)
    for key, n in want.items():
        tolerance = 2 if n < 40 else 0.05 * n
        assert abs(got[key] - n) <= tolerance, (key, got[key], n)


def test_profiles_satisfy_kmeans_laws(spark):
    source = data_dir("sf0.01")
    s = Silver(TableSource(spark, source))
    feats = modeling.standardise(modeling.municipality_features(s.indicador_municipio, s.alunos))
    points = {r["id_municipio"]: np.array([r["taxa"], r["media"], r["pct"]]) for r in feats.collect()}
    out = {r["id_municipio"]: (r["cluster"], r["distancia"])
           for r in jobs.cluster_municipality_profiles(spark, source).collect()}
    assert set(out) == set(points)
    k = 5
    members = defaultdict(list)
    for i, (c, _) in out.items():
        members[c].append(i)
    assert sorted(members) == list(range(k))
    cents = {c: np.mean([points[i] for i in ids], axis=0) for c, ids in members.items()}
    for i, (c, d) in out.items():
        dists = {j: float(np.sum((points[i] - cents[j]) ** 2)) for j in cents}
        assert math.isclose(d, math.sqrt(dists[c]), rel_tol=1e-6, abs_tol=1e-9)
        assert dists[c] <= min(dists.values()) + 1e-9
        na = len(members[c])
        for j in cents:
            if j == c or na == 1:
                continue
            nb = len(members[j])
            change = nb / (nb + 1) * dists[j] - na / (na - 1) * dists[c]
            assert change >= -1e-9


def test_forecast_learns_held_out_trend(spark):
    # Made-up history: every network's rate rises by 3 points a year from a
    # municipality-specific start, so the next year is predictable.
    rows = []
    for m in range(40):
        base = 30.0 + m
        for year in (2019, 2020, 2021, 2022, 2023):
            rows.append((year, f"{m:07d}", "2", "Municipal", base + 3.0 * (year - 2019), 700.0))
    ind = spark.createDataFrame(rows, "ano bigint, id_municipio string, serie string, rede string, "
                                      "taxa_alfabetizacao double, media_portugues double")
    held_out = ind.where("ano = 2023")
    train = ind.where("ano < 2023")
    students = spark.createDataFrame([], "ano bigint, id_municipio string, id_escola string, id_aluno string, "
                                         "serie string, rede string, presenca string, alfabetizado string, "
                                         "proficiencia double, peso_aluno double")
    dim = spark.createDataFrame([], "id_municipio string, nome_municipio string, sigla_uf string, nome_regiao string")
    pred = modeling.forecast_municipal_rate(train, students, dim)
    joined = pred.join(held_out, "id_municipio").select("taxa_prevista", "taxa_alfabetizacao").collect()
    errors = [abs(a - b) for a, b in joined]
    assert len(errors) == 40 and max(errors) < 0.5


def test_risk_is_a_probability(spark):
    source = data_dir("sf0.01")
    out = jobs.risk_of_missing_2030_target(spark, source).collect()
    assert out
    for r in out:
        assert 0.0 <= r["probabilidade_nao_atingir"] <= 1.0
        assert r["risco"] in {"alto", "medio", "baixo"}


def _examples(spark, source, ind=None):
    s = Silver(TableSource(spark, source))
    feats = modeling._materialised_features(ind if ind is not None else s.indicador_municipio, s.alunos, s.dim_municipio)
    return modeling.past_outcomes(feats, s.metas_municipio)


def test_risk_beats_the_commoner_outcome_in_a_held_out_year(spark):
    examples = _examples(spark, data_dir("sf0.1"))
    last = examples.agg(F.max("ano_alvo")).first()[0]
    held_out = examples.where(F.col("ano_alvo") == last)
    scored = modeling.risk_scores(examples.where(F.col("ano_alvo") < last), held_out)
    rows = [(r["label"], r["probabilidade_nao_atingir"] >= 0.5) for r in scored.collect()]
    missed = sum(label for label, _ in rows) / len(rows)
    right = sum((label == 1.0) == guess for label, guess in rows) / len(rows)
    assert right > max(missed, 1 - missed), (right, missed, len(rows))


def test_risk_features_do_not_know_the_outcome(spark):
    source = data_dir("sf0.01")
    ind = Silver(TableSource(spark, source)).indicador_municipio
    last = ind.agg(F.max("ano")).first()[0]
    # Made-up change: every rate of the last year becomes 0, so all its targets are missed.
    changed = ind.withColumn("taxa_alfabetizacao", F.when(F.col("ano") == last, F.lit(0.0))
                             .otherwise(F.col("taxa_alfabetizacao")))
    columns = ["id_municipio", "serie", "rede", "ano", "meta", "f_pace", "taxa", "f_delta", "f_micro", "f_region"]

    def inputs(examples):
        return {tuple(r[c] for c in columns[:4]): tuple(r[c] for c in columns[4:])
                for r in examples.where(F.col("ano_alvo") == last).collect()}

    before, after = inputs(_examples(spark, source)), inputs(_examples(spark, source, changed))
    assert before and all(after[k] == v for k, v in before.items())


def test_models_run_on_rows_with_nulls_and_repeats(spark):
    source = data_dir("odd")
    clusters = jobs.cluster_municipality_profiles(spark, source).collect()
    assert {r["cluster"] for r in clusters} == set(range(5))
    forecast = jobs.forecast_municipal_rate(spark, source).collect()
    assert forecast and all(0.0 <= r["taxa_prevista"] <= 100.0 for r in forecast)
    risk = jobs.risk_of_missing_2030_target(spark, source).collect()
    assert all(0.0 <= r["probabilidade_nao_atingir"] <= 1.0 for r in risk)


def test_profiles_of_no_municipalities_are_empty(spark):
    points = spark.createDataFrame([], "id_municipio string, taxa double, media double, pct double")
    assert modeling.kmeans_profiles(points).count() == 0
