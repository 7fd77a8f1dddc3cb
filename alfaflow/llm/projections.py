"""Near-duplicate embeddings by trees of random projections.

Each pass deals all vectors to the leaves of a tree.  Every level of it halves
each node at the median of a random projection, so leaves stay small where many
vectors lie close together.  All vectors of a leaf are compared with each other
by exact cosine and joined to groups.  The number of passes is not fixed: trees
are added until made-up partners, just similar enough to link, have all met the
sampled vectors they were made from.  It grows with the number of vectors and
with their density.  Links are then counted within each group, block against
block, so they are whole even where many vectors lie close together.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alfaflow.llm.components import components
from alfaflow.llm.hashing import mix
from alfaflow.llm.staging import stage

LEAF = 1024
SAMPLES_PER_LEAF = 16
LEAST_SAMPLE, MOST_SAMPLE = 8_192, 200_000  # above the most, leaves grow instead
PARTNERS = 2_048
BLOCK = 512


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision from equally long lists."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x /= np.abs(x).max(axis=1, keepdims=True)  # keeps squares in range
    return x / np.linalg.norm(x, axis=1, keepdims=True)


class Tree(NamedTuple):
    """One direction per level, and where each node is cut; node i has the
    children 2 i and 2 i + 1."""

    directions: np.ndarray
    cuts: np.ndarray

    def leaves(self, x: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """The leaf of each unit vector."""
        at = np.ones(len(x), np.int64)
        for along in _along(x, nodes, self.directions):
            at = 2 * at + (along > self.cuts[at])
        return at


def _along(x: np.ndarray, nodes: np.ndarray, directions: np.ndarray) -> Iterator[np.ndarray]:
    """Projections on each direction.  A tiny shift by node number lets a cut
    part vectors that all point the same way."""
    for level, values in enumerate(directions @ x.T):
        yield values + 1e-9 * (mix(nodes.astype(np.uint64) + mix(np.uint64([level + 1]))) / 2.0 ** 64)


def grow_tree(x: np.ndarray, nodes: np.ndarray, depth: int, rng: np.random.Generator) -> Tree:
    """A tree that halves the sampled unit vectors ``x`` at every level."""
    tree = Tree(rng.normal(size=(depth, x.shape[1])), np.zeros(1 << depth))
    at = np.ones(len(x), np.int64)
    for along in _along(x, nodes, tree.directions):
        order = np.lexsort((along, at))
        used, begin, counts = np.unique(at[order], return_index=True, return_counts=True)
        tree.cuts[used] = (along[order[begin + (counts - 1) // 2]] + along[order[begin + counts // 2]]) / 2
        at = 2 * at + (along > tree.cuts[at])
    return tree


def grow_trees(x: np.ndarray, nodes: np.ndarray, total: int, least: float, seed: int) -> list[Tree]:
    """Enough trees to bring together vectors of cosine ``least``.

    ``x`` is a random sample of ``total`` unit vectors.  Each of some sampled
    vectors gets a partner in a random direction, at cosine ``least``.  Trees are
    added until every partner has shared a leaf with its vector or with another
    sampled one that links to both.
    """
    leaves = min(total / LEAF, len(x) / SAMPLES_PER_LEAF)
    depth = int(np.ceil(np.log2(leaves))) if leaves > 1 else 0
    rng = np.random.default_rng([seed, x.shape[1]])
    if not depth:
        return [grow_tree(x, nodes, 0, rng)]
    order = rng.permutation(len(x))
    chosen, between = order[:PARTNERS], order[:LEAST_SAMPLE]
    aside = rng.normal(size=(len(chosen), x.shape[1]))
    aside -= (aside * x[chosen]).sum(1, keepdims=True) * x[chosen]
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    partners = least * x[chosen] + np.sqrt(max(0.0, 1 - least * least)) * aside
    names = rng.integers(0, 1 << 62, len(chosen))
    ways = (partners @ x[between].T >= least) & (x[chosen] @ x[between].T >= least)
    ways[np.arange(len(chosen)), np.arange(len(chosen))] = True
    who, via = np.nonzero(ways)
    trees = []
    while len(who):
        trees.append(grow_tree(x, nodes, depth, rng))
        theirs, own = trees[-1].leaves(partners, names), trees[-1].leaves(x[between], nodes[between])
        met = np.zeros(len(chosen), bool)
        met[who[theirs[who] == own[via]]] = True
        who, via = who[~met[who]], via[~met[who]]
    return trees


def _learn_trees(vectors: DataFrame, least: float, seed: int) -> dict[int, list[Tree]]:
    """Trees for each length of vectors, from a sample of them."""
    trees = {}
    for size, total in vectors.groupBy("size").count().collect():
        wanted = min(MOST_SAMPLE, max(LEAST_SAMPLE, total * SAMPLES_PER_LEAF // LEAF))
        drawn = F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(1 << 40)) < int(min(1.0, wanted / total) * (1 << 40))
        sample = vectors.where((F.col("size") == size) & drawn).select("node", "vector").toArrow().combine_chunks()
        x = _matrix(sample["vector"].combine_chunks()) if len(sample) else np.zeros((0, size))
        trees[size] = grow_trees(x, sample["node"].to_numpy(), total, least, seed)
    return trees


def _dealt(vectors: DataFrame, trees: dict[int, list[Tree]]) -> DataFrame:
    """Each vector once per tree, with its leaf."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                x, nodes = _matrix(rows.column("vector")), rows.column("node").to_numpy()
                for number, tree in enumerate(trees[int(size)]):
                    yield pa.record_batch([pa.array(np.full(len(x), number, np.int32)), rows.column("size"),
                                           pa.array(tree.leaves(x, nodes)), rows.column("node"), rows.column("vector")],
                                          ["pass", "size", "leaf", "node", "vector"])
    return vectors.select("size", "node", "vector").mapInArrow(
        run, f"pass int, size int, leaf long, node long, vector {vectors.schema['vector'].dataType.simpleString()}")


def _leaf_links(dealt: DataFrame, least: float) -> DataFrame:
    """Links that join what is similar within each leaf, at most one a vector."""
    def run(table: pa.Table) -> pa.Table:
        x, nodes = _matrix(table["vector"].combine_chunks()), table["node"].to_numpy()
        order = np.argsort(nodes)
        x, nodes = x[order], nodes[order]
        # Single precision finds the candidates, double precision decides.
        short, ends = x.astype(np.float32), []
        for at in range(0, len(x), BLOCK):
            a, b = np.nonzero(short[at:at + BLOCK] @ short[at:].T >= least - 1e-5)
            a, b = a[a < b] + at, b[a < b] + at
            for cut in range(0, len(a), 1 << 16):
                i, j = a[cut:cut + (1 << 16)], b[cut:cut + (1 << 16)]
                near = np.einsum("ij,ij->i", x[i], x[j]) >= least
                ends.append(np.stack([i[near], j[near]]))
        a, b = np.concatenate([np.zeros((2, 0), np.int64), *ends], 1)
        first = np.arange(len(x))
        while (first[a] != first[b]).any():
            lower = np.minimum(first[a], first[b])
            np.minimum.at(first, first[a], lower)
            np.minimum.at(first, first[b], lower)
            first = first[first]
        joined = first < np.arange(len(x))
        return pa.table({"a": nodes[joined], "b": nodes[first[joined]]})
    return dealt.groupBy("pass", "size", "leaf").applyInArrow(run, "a long, b long")


def _count_links(members: DataFrame, least: float) -> DataFrame:
    """(node, links): vectors linked to each node, copies counted.

    ``members`` has component, node, copies and vector.  A group is cut into
    blocks, and each task compares one block with one other.
    """
    blocks = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = members.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    columns = ["component", "node", "copies", "vector"]
    asking = placed.select(*columns, F.col("own").alias("i"), other.alias("j"), F.lit(True).alias("asks"))
    asked = placed.select(*columns, other.alias("i"), F.col("own").alias("j"), F.lit(False).alias("asks"))

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        x, asks = _matrix(table.column("vector").combine_chunks()), table.column("asks").to_numpy()
        nodes, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
        near = x[asks] @ x[~asks].T >= least
        near |= nodes[asks][:, None] == nodes[~asks]  # copies of one vector always link
        return pa.table({"node": nodes[asks], "links": near @ copies[~asks]})
    return (asking.union(asked).groupBy("component", "i", "j").applyInArrow(run, "node long, links long")
            .groupBy("node").agg((F.sum("links") - 1).alias("links")))


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.95, seed: int = 17) -> DataFrame:
    """Links and groups of vectors whose cosine is at least ``least``.

    ``vectors`` has vec_id and embedding.  Returns one row per vector: vec_id,
    n_links (other vectors linked directly), component_id (smallest vec_id
    reachable) and kept (vec_id = component_id).  Vectors that are null, zero
    or hold null or non-finite components link with nothing, nor do vectors of
    different lengths.  Equal vectors are compared once.  An empty table gives
    an empty result.
    """
    finite = F.forall("embedding", lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda v: v != 0), F.lit(False))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), usable.alias("usable"))
    distinct = stage(rows.where("usable").groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
                     .withColumn("size", F.size("vector")), "vectors")
    dealt = _dealt(distinct, _learn_trees(distinct, least, seed))
    groups = stage(components(_leaf_links(dealt, least)), "groups")
    links = _count_links(distinct.join(groups, "node"), least)
    found = (distinct.join(groups, "node", "left").join(links, "node", "left")
             .select("vector", F.coalesce("component", "node").alias("component"),
                     F.coalesce("links", F.col("copies") - 1).alias("links")))
    linked = rows.where("usable").join(found, "vector").select("vec_id", "links", "component")
    alone = rows.where("NOT usable").select("vec_id", F.lit(0).alias("links"), F.col("vec_id").alias("component"))
    return linked.union(alone).select(
        "vec_id", F.col("links").cast("long").alias("n_links"), F.col("component").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.col("component")).alias("kept"))
