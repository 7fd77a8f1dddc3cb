"""Hard negatives against scoring every pair."""

import numpy as np
import pytest

from alfaflow.llm import negatives
from alfaflow.llm.staging import stage

ROWS = "vec_id long, label long, vector array<long>, rank string"


def brute(rows, anchors):
    """Results for rows (vec_id, label, vector) by scoring and sorting all of them."""
    out = set()
    for a, label, q in rows:
        if a not in anchors:
            continue
        scored = sorted(((-int(np.dot(q, v)), i, own) for i, own, v in rows))
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != a][:5]:
            fits = [(i, -n) for n, i, own in scored if own != label and 30 * -p <= 100 * -n <= 90 * -p]
            out |= {(a, positive, rank, i, -p, n) for rank, (i, n) in enumerate(fits[:10], 1)}
    return out


@pytest.mark.parametrize("size", [70, 64])
def test_negatives_equal_scoring_every_pair(spark, monkeypatch, size):
    monkeypatch.setattr(negatives, "ROWS_PER_BLOCK", 70)
    monkeypatch.setattr(negatives, "ANCHORS_PER_BLOCK", 7)
    rng = np.random.default_rng(size)
    centres = rng.normal(0, 30, (6, size))
    rows = [(i, int(rng.integers(3)), np.rint(centres[i % 6] + rng.normal(0, 25, size)).astype(int).tolist())
            for i in range(300)]
    rows += [(300 + i, i % 3, rows[5][2]) for i in range(40)]  # equal vectors tie
    rows += [(400, 1, [0] * size), (401, 7, rows[0][2])]  # no length; a label of its own
    anchors = {*range(0, 300, 17), 305, 400, 401}
    odd = [(None, 1, [1], "x"), (500, None, [1], "x"), (501, 1, None, "x"), (502, 1, [1, None], "x")]
    df = spark.createDataFrame([(*r, "x") for r in rows] + odd, ROWS)
    found = negatives.mine_hard_negatives(df, spark.createDataFrame([(a,) for a in anchors], "vec_id long")).collect()
    assert {tuple(r) for r in found} == brute(rows, anchors) and len(found) == len(set(found)) > 100


def test_repeated_anchors_are_never_broadcast(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ROWS_PER_BLOCK", 70)
    rows = stage(spark.createDataFrame([(i, i % 3, [i % 7, i % 11, 5], "x") for i in range(300)], ROWS), "rows")
    found = negatives.mine_hard_negatives(rows, rows.where("vec_id % 20 = 0"))
    assert found.collect()
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_scores_lie_within_their_intervals():
    rng = np.random.default_rng(3)
    rows = np.rint(rng.normal(0, 32, (500, 128))).astype(np.int64)
    rows[:3] = np.array([0, 1, -300])[:, None]
    low, high = negatives.score_intervals(negatives.encode(rows), rows[:40])
    scores = rows[:40] @ rows.T
    assert (low <= scores).all() and (scores <= high).all()
    lengths = np.linalg.norm(rows[3:], axis=1)
    assert np.median((high - low)[3:, 3:] / np.outer(lengths[:37], lengths)) < 0.5


@pytest.mark.parametrize("largest", [40, 2 ** 24])
def test_intervals_are_narrow_enough_to_rule_out_most_rows(largest):
    rows = np.random.default_rng(4).integers(-largest, largest, (400, 64), endpoint=True)
    low, high = negatives.score_intervals(negatives.encode(rows), rows[:50])
    scores = rows[:50] @ rows.T
    assert (low <= scores).all() and (scores <= high).all()
    lengths = np.linalg.norm(rows, axis=1)
    assert np.median((high - low) / np.outer(lengths[:50], lengths)) < 0.05


def test_nothing_to_search_gives_no_negatives(spark):
    none = spark.createDataFrame([], ROWS)
    one = spark.createDataFrame([(1, 1, [1, 2], "x"), (2, 2, [1, 1], "x")], ROWS)
    assert negatives.mine_hard_negatives(none, none).count() == 0
    assert negatives.mine_hard_negatives(one, none).count() == 0
    assert negatives.mine_hard_negatives(one, one).count() == 0


def test_positives_of_an_anchor_share_its_intervals(monkeypatch):
    rng = np.random.default_rng(5)
    rows = np.rint(rng.normal(0, 32, (300, 64))).astype(np.int64)
    ids = rng.permutation(np.repeat(np.arange(100), 5))
    codes, searched, intervals = negatives.encode(rows), [], negatives.score_intervals
    monkeypatch.setattr(negatives, "score_intervals", lambda c, q: (searched.append(len(q)), intervals(c, q))[1])
    seen = []
    for part, low, high in negatives._pair_intervals(codes, ids, rows[ids]):
        scores = rows[ids[part]] @ rows.T
        assert (low <= scores).all() and (scores <= high).all()
        seen += part.tolist()
    assert sorted(seen) == list(range(500)) and sum(searched) == 100
