"""Uniform shuffle into shards of exact size.

How many rows go from each input partition to each shard is drawn first, from
the distribution that a uniform shuffle of all rows would give
(hypergeometric).  Each partition then permutes its rows and deals them out by
these counts, and each shard permutes what it receives.  The rows move once.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alfaflow.llm.staging import stage

ROWS_PER_CELL = 1_000
ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def _draw(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows, taken without replacement from ``good`` and
    ``bad`` ones, are good.  Holds for any size: weights are built outward
    from the likeliest value, where neighbours differ by a simple ratio."""
    low, high = max(0, draws - bad), min(draws, good)
    if low == high:
        return low
    total = good + bad
    mode = min(high, max(low, (draws + 1) * (good + 1) // (total + 2)))
    reach = 12 * math.isqrt(max(1, draws * good * bad // total ** 2)) + 40
    up = np.arange(mode, min(high, mode + reach), dtype=float)
    down = np.arange(mode, max(low, mode - reach), -1, dtype=float)
    above = np.cumprod((good - up) * (draws - up) / ((up + 1) * (bad - draws + up + 1)))
    below = np.cumprod(down * (bad - draws + down) / ((good - down + 1) * (draws - down + 1)))
    weights = np.cumsum(np.concatenate([below[::-1], [1.0], above]))
    return mode - len(below) + int(np.searchsorted(weights, rng.random() * weights[-1], "right"))


def communication_matrix(partition_rows: list[int], shard_rows: list[int], seed: int) -> list[list[int]]:
    """Rows from each partition to each shard, with both sums exact."""
    rng = np.random.default_rng(seed)
    left, matrix = list(shard_rows), []
    for rows in partition_rows:
        others, dealt = sum(left), []
        for i, room in enumerate(left):
            others -= room
            dealt.append(_draw(rng, room, others, rows))
            rows -= dealt[-1]
            left[i] -= dealt[-1]
        matrix.append(dealt)
    return matrix


def shard_rows(docs: DataFrame, shards: int, seed: int = 7) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless place within the shard).

    Row counts of any two shards differ by at most one, and every order of the
    rows is equally likely.  Nulls, long values and repeated rows are dealt
    like any other row; an empty table stays empty.  Columns that already bear
    the new names are replaced.  ``docs`` is read once and stored with each
    row's place in its partition, so later reads may group files as they like.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    permuted = stage(docs.withColumn("_draw", F.rand(seed)).sortWithinPartitions("_draw").drop("_draw")
                     .withColumn("_row", F.monotonically_increasing_id()), "permuted")
    part = F.shiftright("_row", ROW_BITS)
    counted = {r[0]: r[1] for r in permuted.groupBy(part).count().collect()}
    total = sum(counted.values())
    matrix = communication_matrix(list(counted.values()), [(total + shards - 1 - i) // shards for i in range(shards)],
                                  seed)
    bounds = [{"_part": part, "_bounds": np.cumsum(dealt).tolist()} for part, dealt in zip(counted, matrix, strict=True)]
    deal = spark.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(bounds)), "array<struct<_part: long, _bounds: array<long>>>")))
    # One short row per input partition: small by construction, checked anyway.
    deal = F.broadcast(deal) if len(bounds) * shards <= 4_000_000 else deal

    placed = permuted.withColumns({"_part": part, "_place": F.col("_row").bitwiseAND(F.lit((1 << ROW_BITS) - 1))})
    cells = max(1, total // shards // ROWS_PER_CELL)
    dealt = (placed.join(deal, "_part")
             .withColumn("shard", F.size(F.filter("_bounds", lambda b: b <= F.col("_place"))))
             .withColumn("_order", F.xxhash64(F.lit(seed), "_row"))
             .withColumn("_cell", F.pmod("_order", F.lit(cells))))
    # Each shard is permuted in cells of bounded size, which follow one another.
    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "_cell").count().select(
        "shard", "_cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy("_order", "_row"))
    return (dealt.withColumn("_within", within).join(starts, ["shard", "_cell"])
            .select(*docs.columns, "shard", (F.col("_start") + F.col("_within") - 1).alias("slot")))
