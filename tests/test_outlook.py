"""Features, rankings and publishable results on made-up rows."""

import datetime as dt
import json
import random

import pytest

from alfaflow.operators.ranking import running_share
from alfaflow.plans import outlook, release, reports
from alfaflow.plans.silver import Silver
from alfaflow.schemas import QUEUE_MESSAGE, RAW_SCHEMAS, RUN_LOG

from tests.builders import raw_tables, row, targets


def test_places_and_shares_equal_a_sorted_list(spark):
    rng = random.Random(4)
    rows = [(g, rng.choice([0.001, 3.0, 3.0, rng.uniform(0.1, 5000)]), i) for i in range(400) for g in ("a", "b")]
    got = running_share(spark.createDataFrame(rows, "g string, m double, id long"), "g", "m", ["id"]).collect()
    for group in ("a", "b"):
        own = sorted((r for r in rows if r[0] == group), key=lambda r: (-r[1], r[2]))
        found = sorted((r for r in got if r["g"] == group), key=lambda r: r["place"])
        assert [(r["m"], r["id"], r["place"]) for r in found] == [(m, i, n) for n, (_, m, i) in enumerate(own, 1)]
        assert found[99]["share"] == pytest.approx(sum(r[1] for r in own[:100]) / sum(r[1] for r in own))
        assert found[-1]["share"] == pytest.approx(1)


def test_only_the_label_depends_on_later_years(spark):
    town = dict(id_municipio="1100015", serie="2", rede="3")
    pupil = dict(id_municipio="1100015", rede="3", id_aluno="a", proficiencia=800.0, peso_aluno=1.0)

    def features(last: int):
        s = Silver(raw_tables(
            spark, indicador_municipio=[row("indicador_municipio", ano=y, taxa_alfabetizacao=float(y - 2000), **town)
                                        for y in range(2021, last + 1) if y != 2022],
            meta_municipio=[row("meta_municipio", ano=y, id_municipio="1100015", rede="MUNICIPAL", **targets({2030: 100.0 - y % 10}))
                            for y in range(2023, last + 1)],
            alunos=[row("alunos", ano=y, **pupil) for y in range(2021, last + 1)]))
        rows = outlook.municipality_features(s.indicador_municipio, s.metas_municipio, s.alunos, s.dim_municipio).collect()
        return {r["ano"]: r.asDict() for r in rows}

    now, later = features(2024), features(2025)
    assert [now[y]["taxa_anterior"] for y in (2021, 2023, 2024)] == [None, None, 23.0]  # 2022 is missing
    assert [now[y]["meta_2030"] for y in (2021, 2023, 2024)] == [None, 97.0, 96.0]
    assert now[2024].pop("taxa_seguinte") is None and later[2024].pop("taxa_seguinte") == 25.0
    assert all(now[y] == later[y] for y in now) and now[2021]["alunos_avaliados"] == 1


def test_hidden_schools_cannot_be_worked_out(spark):
    rng = random.Random(8)
    sizes = {town: [rng.choice([1, 2, 4, 6, 9, 10, 11, 30]) for _ in range(rng.randrange(1, 7))] for town in range(60)}
    rows = [row("alunos", ano=2024, id_municipio=str(town), id_escola=str(school), id_aluno=f"{town}-{school}-{i}",
                proficiencia=700.0 + i, peso_aluno=1.0)
            for town, schools in sizes.items() for school, n in enumerate(schools) for i in range(n)]
    found = release.publishable_school_results(spark.createDataFrame(rows, RAW_SCHEMAS["alunos"])).collect()
    shown = {(int(r["id_municipio"]), r["id_escola"]): r["alunos"] for r in found if not r["oculto"]}
    assert all(r["alunos"] is None and r["proficiencia_media"] is None for r in found if r["oculto"])
    assert all(n >= 10 for n in shown.values())
    for town, schools in sizes.items():
        if (town, None) in shown:
            hidden = [n for school, n in enumerate(schools) if (town, str(school)) not in shown]
            assert not hidden or (len(hidden) > 1 and sum(hidden) >= 10)
            small = [n for n in schools if n < 10]
            assert len(hidden) <= len(small) + 1  # no more than needed


def test_results_are_released_or_held_back_with_the_first_reason(spark, scratch_dir):
    town = dict(ano=2024, id_municipio="1100015", serie="2", rede="3", taxa_alfabetizacao=50.0)
    changes = [{}, {}, dict(ano=2023, taxa_alfabetizacao=101.0), dict(ano=2022), dict(ano=2022, taxa_alfabetizacao=51.0),
               dict(id_municipio="9999999", taxa_alfabetizacao=-1.0), dict(serie=None), dict(ano=2021, taxa_alfabetizacao=float("nan"))]
    s = Silver(raw_tables(
        spark, indicador_municipio=[row("indicador_municipio", **{**town, **c}) for c in changes],
        diretorio_municipio=[row("diretorio_municipio", id_municipio="1100015", nome=n, sigla_uf="RO") for n in ("B", "A")]))
    results = release.audited_results(s.indicador_municipio, s.dim_municipio, s.metas_municipio)
    released = release.release_results(results, scratch_dir + "/r").collect()
    assert [(r["ano"], r["nome_municipio"]) for r in released] == [(2024, "A")]
    held = spark.read.parquet(scratch_dir + "/r").where("retido = 'true'").collect()
    assert sorted(r["motivo"] for r in held) == [
        "chave_relacionamento", "consistencia", "duplicidade", "duplicidade", "valores_ausentes", "valores_ausentes"]


def test_events_are_traced_to_the_first_run_that_finishes(spark):
    start = dt.datetime(2025, 3, 1)

    def at(hours: float) -> dt.datetime:
        return start + dt.timedelta(hours=hours)

    runs = []
    for name, silver, gold, status in (("slow", 1, 30, "OK"), ("quick", 2, 3, "OK"), ("failed", 2, 2.5, "FALHA"), ("last", 40, 41, "OK")):
        runs += [(name, "camada_silver", "OK", 0.1, at(silver) + dt.timedelta(seconds=0.1)), (name, "camada_gold", status, 1.0, at(gold))]
    good = json.dumps({"id_municipio": "7"})
    messages = [(i, at(h), good) for i, h in enumerate((0, 1, 2, 2.01, 40, 40.1))] + [(9, at(0), "{}"), (0, at(0), good)]
    rows = reports.event_publication_trace(spark.createDataFrame(messages, QUEUE_MESSAGE),
                                           spark.createDataFrame(runs + runs, RUN_LOG)).collect()
    assert {r["message_id"]: (r["id_execucao"], r["espera_s"]) for r in rows} == {
        0: ("quick", 3 * 3600.0), 1: ("quick", 2 * 3600.0), 2: ("quick", 3600.0), 3: ("last", pytest.approx(38.99 * 3600)),
        4: ("last", 3600.0), 5: (None, None)}
    assert len(rows) == 6
