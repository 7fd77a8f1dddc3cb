"""Prefix trie of conversations, with totals over every subtree.

Conversations that begin alike share a path from the root; the trie shows how
many tokens a shared prefix saves.  Totals are rolled up by bands of depth: a node
adds itself to its ancestors within its own band of ``BAND_HEIGHT`` levels, no
further.  The nodes between the bands form a smaller trie, which is rolled up the
same way, and its finished totals are added back in the bands above.  So a node
makes at most ``BAND_HEIGHT`` rows, and a conversation of n turns takes
log(n) / log(BAND_HEIGHT) rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alfaflow.llm.mixing import WORD
from alfaflow.llm.staging import stage

BAND_HEIGHT = 8
# Turn numbers that share a chunk, so no task sorts more of one conversation.
CHUNK_TURNS = 4096
IDS_PER_PART = 16_384


class Trie(NamedTuple):
    """``nodes``: one row per distinct beginning.  ``ends``: (member, conv_id,
    depth), the node at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def turn_chunk(turn: Column) -> Column:
    """Range of turn numbers that a turn belongs to; null comes first."""
    return F.coalesce(F.floor(turn / CHUNK_TURNS), F.lit(-(1 << 62))).cast("long")


class Running(NamedTuple):
    """A running total: its value in each row, the aggregate, and how the totals
    of two stretches make that of both."""

    value: Column
    total: Callable[[Column], Column]
    join: Callable[[Column, Column], Column]


def _running(rows: DataFrame, order: list[Column], **wanted: Running) -> DataFrame:
    """Add running totals over each conversation, row by row in ``order``.

    Chunks are summed up on their own and joined with what came before them.
    """
    rows = rows.withColumns({f"_{n}": w.value for n, w in wanted.items()})
    before = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("conv_id", "chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    chunks = rows.groupBy("conv_id", "chunk").agg(*[w.total(F.col(f"_{n}")).alias(n) for n, w in wanted.items()])
    chunks = chunks.select("conv_id", "chunk", *[F.coalesce(w.total(F.col(n)).over(before), F.lit(0)).alias(f"_{n}_before")
                                                 for n, w in wanted.items()])
    rows = rows.withColumns({n: w.total(F.col(f"_{n}")).over(inside) for n, w in wanted.items()})
    return rows.join(chunks, ["conv_id", "chunk"]).withColumns(
        {n: w.join(F.col(f"_{n}_before"), F.col(n)) for n, w in wanted.items()})


def name_beginnings(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, a, b, words): a 128-bit name for the first ``depth`` turns
    of each conversation.

    A name combines hashes of (place, role, text) by exclusive or, so ranges of a
    long conversation can be named apart and then joined.  Texts are read once and
    never shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    content = [F.coalesce("role", F.lit("")), text]
    rows = stage(turns.select(
        "conv_id", "turn", turn_chunk(F.col("turn")).alias("chunk"), F.xxhash64(*content).alias("x"),
        F.xxhash64(F.lit("second"), *content).alias("y"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")),
        "turns")
    rows = _running(rows, [F.col("turn").asc_nulls_first(), F.col("x"), F.col("y")],
                    depth=Running(F.lit(1).cast("long"), F.sum, lambda a, b: a + b))
    both = [Running(F.xxhash64("depth", part), F.bit_xor, lambda a, b: a.bitwiseXOR(b)) for part in ("x", "y")]
    return _running(rows, [F.col("depth")], a=both[0], b=both[1]).select("conv_id", "depth", "a", "b", "words")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int = BAND_HEIGHT) -> Trie:
    """Trie of ``turns`` (conv_id, turn, role, text).

    Turns follow each other by ``turn``, null first; those with the same number
    stand in an order that only their contents decide.  A null role or text is
    empty.  Rows without a conv_id are left out.  ``conversations`` may name
    (conv_id) conversations that have no turn; they end at the root.  Without any
    conversation there is no node.

    A node is known by its smallest member ``conv_id`` and its ``depth``; its last
    turn is that conversation's turn number ``depth``.  ``n_leaves`` and
    ``saved_tokens`` add up its subtree: childless nodes, and words that members
    after the first repeat.
    """
    named = stage(name_beginnings(turns.where("conv_id IS NOT NULL")), "beginnings")
    members = named.where("depth = 1").select("conv_id")
    if conversations is not None:
        members = members.union(conversations.select("conv_id").where("conv_id IS NOT NULL"))
    members = members.distinct()
    least, count = members.agg(F.min("conv_id"), F.count("*")).first()
    nodes = named.groupBy("depth", "a", "b").agg(F.min("conv_id").alias("node"), F.count("*").alias("n_convs"),
                                                 F.max("words").alias("words"))
    columns = ["conv_id", "depth", "node", "n_convs", "words"]
    root = members.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(least).cast("long").alias("node"),
                          F.lit(count).cast("long").alias("n_convs"), F.lit(0).cast("long").alias("words"))
    paths = stage(named.drop("words").join(nodes, ["depth", "a", "b"]).select(*columns).union(root), "paths")

    # From here on a node stands in the path of its smallest member, so joins need no names.
    above = paths.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent_conv_id"))
    nodes = paths.where("conv_id = node").drop("node").join(above, ["conv_id", "depth"], "left")
    children = (nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
                .agg(F.count("*").alias("n_children")))
    nodes = stage(nodes.join(children, ["conv_id", "depth"], "left").fillna(0, ["n_children"]), "nodes")
    values = nodes.select("conv_id", F.col("depth").alias("level"), (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                          ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    deepest = paths.agg(F.max("depth")).first()[0] or 0
    totals = _roll_up(paths.select("conv_id", F.col("depth").alias("level"), "node"), values, deepest, height)
    ends = paths.groupBy(F.col("conv_id").alias("member")).agg(F.max(F.struct("depth", "node")).alias("_end"))
    return Trie(nodes.join(totals.withColumnRenamed("level", "depth"), ["conv_id", "depth"]).select(
                    "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"),
                ends.select("member", F.col("_end.node").alias("conv_id"), F.col("_end.depth").alias("depth")))


def _roll_up(paths: DataFrame, values: DataFrame, deepest: int, height: int) -> DataFrame:
    """Sum ``values`` (conv_id, level, ...) over each node's subtree.

    ``paths`` (conv_id, level, node) leads from the root, level 0, to each
    node.  Levels 1 to ``height`` form the first band, and so on.
    """
    if deepest == 0:
        return values
    names = values.columns[2:]
    sums = [F.sum(n).alias(n) for n in names]
    band = F.floor((F.col("level") - 1) / height)

    # What each band holds below the node that it hangs on, summed up in the trie of these nodes.
    hung = values.where("level > 0").groupBy("conv_id", (band * height).alias("level")).agg(*sums)
    tops = (hung.join(paths, ["conv_id", "level"]).groupBy(F.col("node").alias("conv_id"), (F.col("level") / height).cast("long").alias("level"))
            .agg(*sums))
    joints = paths.where(F.col("level") % height == 0).withColumn("level", (F.col("level") / height).cast("long"))
    finished = _roll_up(joints, tops, deepest // height, height).withColumn("level", F.col("level") * height)

    # Inside its band, a node passes its own value and all below the band to its ancestors.
    values = values.unionByName(finished)
    steps = paths.where("level > 0").select("conv_id", band.alias("band"), F.col("level").alias("up"), "node")
    inside = (values.where("level > 0").withColumn("band", band).join(steps, ["conv_id", "band"]).where("up <= level")
              .groupBy(F.col("node").alias("conv_id"), F.col("up").alias("level")).agg(*sums))
    return inside.unionByName(values.where("level = 0").groupBy("conv_id", "level").agg(*sums))


def ends_digest(ends: DataFrame) -> DataFrame:
    """(conv_id, depth, ends_sha256): SHA-256 of the comma-joined ids of the
    conversations that end at each node, in ascending order.

    Ids are sorted and joined in parts of bounded length; a task then only
    streams a node's parts through the hash.
    """
    keys = ["conv_id", "depth"]
    ids = F.concat_ws(",", F.transform(F.array_sort(F.collect_list("member")), lambda m: m.cast("string")))
    parts = ends.groupBy(*keys, F.floor(F.col("member") / IDS_PER_PART).alias("part")).agg(ids.alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for conv, depth, ids in zip(*(batch.column(c).to_pylist() for c in (*keys, "ids"))):
                if (conv, depth) == node:
                    digest.update(b",")
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (conv, depth), hashlib.sha256()
                digest.update(ids.encode())
            yield _rows(done)
        if node:
            yield _rows([(*node, digest.hexdigest())])

    def _rows(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [(), (), ()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
                               [*keys, "ends_sha256"])
    return (parts.repartition(*keys).sortWithinPartitions(*keys, "part")
            .mapInArrow(run, "conv_id long, depth long, ends_sha256 string"))
