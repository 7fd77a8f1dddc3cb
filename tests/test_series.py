"""Series of equal values against a plain loop."""

import random

import pytest

from alfaflow.operators.series import equal_series


def loop(rows):
    """Series of (key, order, value) rows by walking each key's order."""
    found = []
    for key in {k for k, _, _ in rows}:
        own = []
        for order, value in sorted((o, v) for k, o, v in rows if k == key):
            if own and own[-1][1] == value:
                own[-1][3], own[-1][4] = order, own[-1][4] + 1
            else:
                own.append([key, value, order, order, 1])
        for i, (_, value, first, last, count) in enumerate(own):
            found.append((key, value, first, last, own[i - 1][3] if i else None,
                          own[i + 1][2] if i + 1 < len(own) else None, count))
    return found


@pytest.mark.parametrize("width", [1, 3, 10, 1000])
def test_series_equal_a_plain_loop_however_the_order_is_cut(spark, width):
    rng = random.Random(width)
    rows = [(key, order, rng.choice([None, 1.0, 1.0, 2.0]) if key != "flat" else None)
            for key in ("a", "b", "flat", None) for order in rng.sample(range(60), 35)]
    # None sorts before any number in the loop's pairs only if orders differ, which they do.
    df = spark.createDataFrame([(k, o // width, o, v) for k, o, v in rows], "k string, c long, o long, v double")
    got = equal_series(df, ["k"], "c", "o", "v").select("k", "v", "first", "last", "previous", "next", "rows").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, loop(rows)))


def test_no_rows_make_no_series(spark):
    df = spark.createDataFrame([], "k string, c long, o long, v double")
    assert equal_series(df, ["k"], "c", "o", "v").count() == 0
