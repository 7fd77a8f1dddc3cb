"""Behaviour on hand-built rows: unpivoting, vintages, label mismatches,
casting, decoding, merging, late events, rounding, weighted shares and the
quality checks' bounds.  All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from alfaflow.plans import quality
from alfaflow.plans.silver import Silver

from tests.builders import raw_tables, row, targets

RUN_TIME = dt.datetime(2025, 1, 30, 12, 0)


def now():
    return F.lit(RUN_TIME).cast("timestamp")


def national_rows():
    return [
        row("meta_brasil", ano=2025, rede="Pública", taxa_alfabetizacao=66.0,
            **targets({2024: 60.0, 2025: 64.0, 2026: 67.0, 2027: 71.0, 2028: 74.0, 2029: 77.0, 2030: 80.0})),
        row("meta_brasil", ano=2024, rede="Pública", taxa_alfabetizacao=59.2,
            **targets({2024: 59.9, 2025: 63.77, 2026: 67.47, 2027: 70.97, 2028: 74.23, 2029: 77.24, 2030: 80.0})),
        row("meta_brasil", ano=2023, rede="Pública", taxa_alfabetizacao=55.9,
            **targets({2024: 59.9, 2025: 63.77, 2026: 67.47, 2027: 70.97, 2028: 74.23, 2029: 77.24, 2030: 80.0})),
    ]


def test_null_targets_give_no_rows(spark):
    raw = raw_tables(spark, meta_municipio=[
        row("meta_municipio", ano=2023, id_municipio="1", rede="Municipal",
            **targets({2025: 1.0, 2026: 2.0, 2027: 3.0, 2028: 4.0, 2029: 5.0, 2030: float("nan")})),
        row("meta_municipio", ano=2023, id_municipio="2", rede="Municipal", **targets({})),
    ])
    rows = Silver(raw).metas_municipio.collect()
    assert len(rows) == 6 and {r["id_municipio"] for r in rows} == {"1"}


def test_unknown_and_null_codes(spark):
    raw = raw_tables(spark, indicador_municipio=[
        row("indicador_municipio", ano=2024, id_municipio="1", serie="2", rede="9", taxa_alfabetizacao=10.0),
        row("indicador_municipio", ano=2024, id_municipio="1", serie="2", rede=None, taxa_alfabetizacao=10.0),
        row("indicador_municipio", ano=2024, id_municipio="1", serie="2", rede="3", taxa_alfabetizacao=None),
    ])
    redes = sorted((r["rede"] or "") for r in Silver(raw).indicador_municipio.collect())
    assert redes == ["", "9"]


def test_dimension_keeps_cleaned_variants(spark):
    raw = raw_tables(spark, diretorio_municipio=[
        row("diretorio_municipio", id_municipio="1", nome="A", sigla_uf="sp"),
        row("diretorio_municipio", id_municipio="1", nome=" A\t", sigla_uf=" SP\n"),
        row("diretorio_municipio", id_municipio="1", nome="B", sigla_uf="SP"),
        row("diretorio_municipio", id_municipio=None, nome="C", sigla_uf="SP"),
    ])
    rows = sorted(tuple(r) for r in Silver(raw).dim_municipio.collect())
    assert rows == [("1", "A", "SP", None), ("1", "B", "SP", None)]


def _timed_queue(items):
    out = []
    for i, (mid, payload) in enumerate(items):
        out.append((mid, dt.datetime(2025, 3, 1, 0, i), payload))
    return out


def test_merge_updates_every_row_and_inserts_nothing(spark):
    raw = raw_tables(
        spark,
        indicador_municipio=[
            row("indicador_municipio", ano=2024, id_municipio="1", serie="2", rede="3", taxa_alfabetizacao=50.0),
            row("indicador_municipio", ano=2024, id_municipio="1", serie="2", rede="5", taxa_alfabetizacao=40.0)],
        queue=_timed_queue([
            (1, '{"id_municipio": "1", "ano": 2024, "taxa_alfabetizacao": 70.5, '
                '"timestamp_evento": "2025-03-01T10:00:00"}'),
            (2, '{"id_municipio": "9", "ano": 2024, "taxa_alfabetizacao": 10, "timestamp_evento": "2025-03-01T10:00:00"}'),
        ]),
    )
    s = Silver(raw)
    rows = s.merge_eventos.collect()
    assert len(rows) == 2
    assert {r["taxa_evento_recente"] for r in rows} == {70.5}
    assert sorted(r["taxa_alfabetizacao"] for r in rows) == [40.0, 50.0]
    from alfaflow.plans.silver import merge_eventos
    twice = merge_eventos(s.merge_eventos, s.eventos_indicador)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, rows))


def test_late_event_does_not_replace_newer(spark):
    raw = raw_tables(spark, queue=_timed_queue([
        (1, '{"id_municipio": "1", "ano": 2024, "taxa_alfabetizacao": 10, "timestamp_evento": "2025-03-01T10:00:00"}'),
        (2, '{"id_municipio": "1", "ano": 2024, "taxa_alfabetizacao": 9, "timestamp_evento": "2025-03-01 09:00:00"}'),
        (3, '{"id_municipio": "1", "ano": 2024, "taxa_alfabetizacao": 8, "timestamp_evento": "01/03/2025 11:00"}'),
        (4, '{"id_municipio": 1, "ano": "2024", "taxa_alfabetizacao": "7", "timestamp_evento": "2025-02-01T10:00:00Z"}'),
        (5, '{"id_municipio": "1", "ano": 20'),
    ]))
    rows = Silver(raw).eventos_indicador.collect()
    assert len(rows) == 1
    assert rows[0]["taxa_alfabetizacao_evento"] == 10.0
    assert rows[0]["timestamp_evento"] == dt.datetime(2025, 3, 1, 10, 0)


def test_check_bounds(spark):
    dup = spark.createDataFrame([(2024, "1", "s", "r")] * 3, "ano bigint, id_municipio string, serie string, rede string")
    r = quality.check_duplicate_indicator(dup, now()).first()
    assert (r["registros_afetados"], r["status"]) == (1, "FALHA")
    rates = spark.createDataFrame([(0.0,), (100.0,), (None,), (100.01,), (float("nan"),)], "taxa_alfabetizacao double")
    assert quality.check_rate_range(rates, now()).first()["registros_afetados"] == 1
    for n, status in [(5499, "ALERTA"), (5500, "OK"), (5600, "OK"), (5601, "ALERTA")]:
        dim = spark.range(n).select(F.col("id").cast("string").alias("id_municipio"))
        assert quality.check_municipality_count(dim, now()).first()["status"] == status


def test_state_tolerance_is_strict(spark):
    ind = spark.createDataFrame([(2024, "1", "s", "r", 50.0), (2024, "2", "s", "r", 50.0)],
                                "ano bigint, id_municipio string, serie string, rede string, taxa_alfabetizacao double")
    dim = spark.createDataFrame([("1", "AA"), ("2", "BB")], "id_municipio string, sigla_uf string")
    uf = spark.createDataFrame([(2024, "AA", "s", "r", 70.0), (2024, "BB", "s", "r", 70.25)],
                               "ano bigint, sigla_uf string, serie string, rede string, taxa_alfabetizacao double")
    r = quality.check_state_reconciliation(ind, dim, uf, now()).first()
    assert r["registros_afetados"] == 1 and r["status"] == "ALERTA"


def test_empty_tables_pass_every_check_but_the_count(spark):
    s = Silver(raw_tables(spark))
    rows = {(r["regra"], r["tabela"], r["detalhe"]): r for r in quality.run_checks(s, now()).collect()}
    assert len(rows) == 10
    for key, r in rows.items():
        assert r["registros_afetados"] == 0
        expected = "ALERTA" if key == quality.MUNICIPALITY_COUNT else "OK"
        assert r["status"] == expected, key


def test_latest_quality_takes_newest_and_recent_rows(spark):
    from alfaflow.plans.reports import latest_quality
    t0 = dt.datetime(2025, 5, 1, 12, 0, 0)
    log = spark.createDataFrame([
        (t0, "b", "t", "ALERTA", 1, "d"),
        (t0 - dt.timedelta(minutes=3), "a", "t", "FALHA", 2, "d"),
        (t0 - dt.timedelta(minutes=3), "c", "t", "OK", 0, "d"),
        (t0 - dt.timedelta(minutes=10), "z", "t", "OK", 0, "d"),
    ], "data_execucao timestamp, regra string, tabela string, status string, registros_afetados bigint, "
       "detalhe string")
    near = [(r["regra"], r["status"]) for r in latest_quality(log, t0 + dt.timedelta(minutes=1)).collect()]
    assert near == [("c", "OK"), ("a", "FALHA"), ("b", "ALERTA")]
    later = [r["regra"] for r in latest_quality(log, t0 + dt.timedelta(days=1)).collect()]
    assert later == ["b"]
    assert latest_quality(log.limit(0)).count() == 0


def test_payloads_must_be_one_valid_json_object(spark):
    """Made-up payloads, several of them deliberately broken."""
    from alfaflow.functions.events import decode_messages
    good = {
        '{"id_municipio":"1","taxa_alfabetizacao":10.50}': ("1", "10.50"),
        '{"id_municipio": 12 ,"taxa_alfabetizacao":1e2}': ("12", "1e2"),
        '{"taxa_alfabetizacao":-0.5,"origem":"a, 7, \\"b: 8, c"}': (None, "-0.5"),
        '{"id_municipio":"x: 3, y","taxa_alfabetizacao":null}': ("x: 3, y", None),
        '{}': (None, None),
    }
    bad = ["{'id_municipio':'1'}", '{"id_municipio":"1"} trailing', '{"ano":1}{"ano":2}', '{"ano":1},{"ano":2}',
           "NaN", "", "null", "[]", '[{"ano":1}]', '{"ano":NaN}', '{"ano":01}', '{"ano":1', "7"]
    rows = spark.createDataFrame([(p,) for p in [*good, *bad, None]], "data string")
    found = {r["data"]: r for r in decode_messages(rows).collect()}
    for text, fields in good.items():
        assert (found[text]["id_municipio"], found[text]["taxa_alfabetizacao"]) == fields
        assert found[text]["_corrupt"] is None
    for text in bad:
        assert found[text]["_corrupt"] == text and found[text]["id_municipio"] is None and found[text]["ano"] is None
    assert found[None]["_corrupt"] is None
