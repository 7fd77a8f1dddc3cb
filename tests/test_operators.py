"""Generic operators against brute-force Python answers on small generated
frames, including NULL, NaN and repeated keys."""

import math
import random

from pyspark.sql import functions as F

from alfaflow.functions.numeric import half_away_round
from alfaflow.functions.text import unicode_trim
from alfaflow.operators.joins import merge_update, orphans
from alfaflow.operators.ranking import latest_per_key
from alfaflow.operators.reshape import unpivot_years


def _py_round(x, places):
    if x is None or math.isnan(x):
        return x
    scale = 10 ** places
    return math.copysign(math.floor(abs(x) * scale + 0.5), x) / scale + 0.0


def test_half_away_round_matches_python(spark):
    rng = random.Random(1)
    values = [round(rng.uniform(-200, 200), 3) for _ in range(300)] + [None, float("nan"), -0.004, 0.005, 2.675]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(half_away_round("x", 2)).collect()]
    for v, g in zip(values, got):
        want = _py_round(v, 2)
        if want is None:
            assert g is None
        elif math.isnan(want):
            assert math.isnan(g)
        else:
            assert g == want, (v, g, want)


def test_unicode_trim_strips_only_edges(spark):
    # Made-up names padded with assorted Unicode spaces.
    values = ["  São Paulo\t", "\nRio  Branco ", "x", "", None, "　"]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "s string")
           .select(unicode_trim("s")).collect()]
    assert got == ["São Paulo", "Rio  Branco", "x", "", None, ""]


def test_latest_per_key_matches_brute_force(spark):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        key = rng.choice(["a", "b", "c", None])
        year = rng.choice([2023, 2024, None])
        ts = rng.choice([None, 1, 2, 3, 4])
        rows.append((key, year, ts, float(i)))
    df = spark.createDataFrame(rows, "k string, y bigint, t bigint, v double")
    got = {(r["k"], r["y"]): (r["t"], r["v"]) for r in latest_per_key(df, ["k", "y"], "t").collect()}
    best = {}
    for k, y, t, v in rows:
        cur = best.get((k, y))
        cand = (t if t is not None else -1, v)
        if cur is None or cand > cur:
            best[(k, y)] = cand
    assert set(got) == set(best)
    for key, (t, v) in best.items():
        assert got[key] == ((t if t != -1 else None), v)


def test_merge_update_keeps_rows_and_is_idempotent(spark):
    target = spark.createDataFrame([("1", 2024, 1.0, None), ("1", 2024, 2.0, None), ("2", 2024, 3.0, 9.0),
                                    (None, 2024, 4.0, None)], "id string, ano bigint, x double, ev double")
    source = spark.createDataFrame([("1", 2024, None), ("2", 2024, 5.0), ("3", 2024, 6.0), (None, 2024, 7.0)],
                                   "id string, ano bigint, ev_new double")
    once = merge_update(target, source, ["id", "ano"], {"ev": "ev_new"})
    twice = merge_update(once, source, ["id", "ano"], {"ev": "ev_new"})
    rows = sorted(map(tuple, once.collect()), key=str)
    assert rows == sorted([("1", 2024, 1.0, None), ("1", 2024, 2.0, None), ("2", 2024, 3.0, 5.0),
                           (None, 2024, 4.0, None)], key=str)
    assert sorted(map(tuple, twice.collect()), key=str) == rows


def test_orphans_keep_null_keys(spark):
    child = spark.createDataFrame([("1",), ("2",), (None,), ("2",)], "id string")
    parent = spark.createDataFrame([("1",), (None,)], "id string")
    assert sorted((r[0] or "") for r in orphans(child, parent, "id").collect()) == ["", "2", "2"]


def test_unpivot_counts_non_null_cells(spark):
    rng = random.Random(3)
    rows = [tuple(rng.choice([None, float(i), float("nan")]) for i in range(7)) for _ in range(60)]
    cols = [f"meta_{y}" for y in range(2024, 2031)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols))
    out = unpivot_years(df.withColumn("id", F.monotonically_increasing_id()), ["id"], cols)
    assert out.count() == sum(v is not None for r in rows for v in r)
    assert {r["ano_meta"] for r in out.collect()} <= set(range(2024, 2031))


def test_join_case_insensitive_folds_case_only(spark):
    from alfaflow.operators.joins import join_case_insensitive
    left = spark.createDataFrame([("1", "Municipal"), ("1", "Municipal "), ("2", None)], "id string, rede string")
    right = spark.createDataFrame([("1", "MUNICIPAL", 5.0), ("2", None, 6.0)], "id string, rede string, meta double")
    rows = sorted(map(tuple, join_case_insensitive(left, right, ["id"], "rede").collect()), key=str)
    assert rows == sorted([("1", "Municipal", 5.0), ("1", "Municipal ", None), ("2", None, None)], key=str)


def test_reconcile_levels_against_brute_force(spark):
    from alfaflow.operators.aggregates import reconcile_levels
    rng = random.Random(4)
    fine = [(rng.choice(["a", "b", "c"]), rng.choice([1, 2]), rng.choice([None, float(rng.randint(0, 100))]))
            for _ in range(200)]
    coarse = [(k, y, float(rng.randint(0, 100))) for k in "abcd" for y in (1, 2)]
    f = spark.createDataFrame(fine, "k string, y bigint, v double")
    c = spark.createDataFrame(coarse, "k string, y bigint, w double")
    got = {(r["k"], r["y"]): r["difference"] for r in reconcile_levels(f, c, ["k", "y"], "v", "w", 20.0).collect()}
    want = {}
    for k, y, w in coarse:
        vals = [v for kk, yy, v in fine if (kk, yy) == (k, y) and v is not None]
        if vals and abs(sum(vals) / len(vals) - w) > 20.0:
            want[(k, y)] = sum(vals) / len(vals) - w
    assert set(got) == set(want)
    for key, d in want.items():
        assert math.isclose(got[key], d, rel_tol=1e-9, abs_tol=1e-9)
