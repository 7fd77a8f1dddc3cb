"""Hard negatives for contrastive training, found with rotated one-bit codes.

A vector is turned by a fixed rotation and its signs are kept as one bit each; what
the signs miss is turned and coded the same way again, ``LAYERS`` times.  Beside each
code stands its alignment with the vector.  The alignments times inner products of
code and query estimate a score.  What no code covers has a known
length, so by the Cauchy-Schwarz inequality the true score lies within a known
distance of the estimate, always.  Only candidates whose interval reaches into the
wanted range are scored, in integers.  No row is lost to the codes.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alfaflow.llm.staging import stage

LAYERS = 8
ROWS_PER_BLOCK = 4096
ANCHORS_PER_BLOCK = 1024
ANCHORS_AT_ONCE = 256
# Share of a vector's length that rounding could add to an error.
SLACK = 1e-9


@cache
def rotation(size: int, seed: int = 12) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Lists of integers as rows of ``size``; shorter ones end in zeros."""
    lengths = np.diff(np.asarray(vectors.offsets))
    out = np.zeros((len(vectors), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = np.asarray(vectors.flatten())
    return out


class Codes(NamedTuple):
    """One-bit codes of some vectors."""

    bits: np.ndarray  # layer, vector, 64-bit word
    alignments: np.ndarray  # layer, vector: inner product of the vector's rest with the code's unit vector
    rest: np.ndarray  # vector: length of what no code covers


def encode(vectors: np.ndarray) -> Codes:
    """Codes of integer vectors whose size is a multiple of 64."""
    size = vectors.shape[1]
    rest = vectors.astype(float)
    bits, alignments = [], []
    for _ in range(LAYERS):
        rest = rest @ rotation(size)
        signs = rest >= 0
        bits.append(np.packbits(signs, axis=1, bitorder="little").view(np.uint64))
        alignments.append(np.abs(rest).sum(1) / size ** 0.5)
        rest = rest - np.where(signs, 1, -1) * (alignments[-1] / size ** 0.5)[:, None]
    length = np.linalg.norm(rest, axis=1) + SLACK * np.linalg.norm(vectors, axis=1)
    return Codes(np.array(bits), np.array(alignments), length)


def score_intervals(codes: Codes, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible inner product of each query with each vector.

    One matrix product in single precision sums the estimates of all codes.
    """
    size = queries.shape[1]
    turned, signs = [queries.astype(float)], []
    for bits, alignment in zip(codes.bits, codes.alignments):
        turned.append(turned[-1] @ rotation(size))
        # A code's unit vector has +1 where its bit is set and -1 elsewhere, over the root of the size.
        scale = (alignment / size ** 0.5).astype(np.float32)[:, None]
        signs.append(np.where(np.unpackbits(bits.view(np.uint8), axis=1, bitorder="little"), scale, -scale))
    middle = np.hstack(turned[1:]).astype(np.float32) @ np.hstack(signs).T
    # Twice what single precision could add to an error of the sum.
    rounding = size * LAYERS * 2.0 ** -23 * codes.alignments.sum(0)
    width = np.outer(np.linalg.norm(turned[0], axis=1), codes.rest + rounding).astype(np.float32)
    return middle - width, middle + width


def best(keys: np.ndarray, scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the first ``count`` of each key: higher scores first, then smaller ids."""
    order = np.lexsort((ids, -scores, keys))
    sorted_keys = keys[order]
    heads = np.flatnonzero(np.diff(sorted_keys, prepend=-1))
    rank = np.arange(len(order)) - np.repeat(heads, np.diff(np.append(heads, len(order))))
    return order[rank < count]


def _store_blocks(rows: DataFrame, size: int, count: int) -> tuple[DataFrame, int]:
    """Store all rows with their codes, one row for a block of about
    ``ROWS_PER_BLOCK`` vectors."""
    blocks = max(1, -(-count // ROWS_PER_BLOCK))

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        vectors = matrix(table.column("vector").chunk(0), size)
        codes = encode(vectors)
        ids, labels = (np.asarray(table.column(c), np.int64) for c in ("vec_id", "label"))
        parts = [ids, labels, vectors, codes.bits, codes.alignments, codes.rest]
        return pa.table([[table.column("block")[0]], *[[np.ascontiguousarray(p).tobytes()] for p in parts]], names=names)
    names = ["block", "ids", "labels", "vectors", "bits", "alignments", "rest"]
    schema = "block long, " + ", ".join(f"{n} binary" for n in names[1:])
    numbered = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    return stage(numbered.groupBy("block").applyInArrow(run, schema), "vector-codes"), blocks


class Block(NamedTuple):
    """A stored block of vectors."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    codes: Codes

    @classmethod
    def read(cls, table: pa.Table, size: int) -> Block:
        def array(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(table.column(name)[0].as_py(), kind)
        ids = array("ids", np.int64)
        n = len(ids)
        return cls(ids, array("labels", np.int64), array("vectors", np.int64).reshape(n, size),
                   Codes(array("bits", np.uint64).reshape(LAYERS, n, size // 64),
                         array("alignments", np.float64).reshape(LAYERS, n), array("rest", np.float64)))

    def labelled(self, label: int) -> Block:
        """The vectors of one label."""
        rows = np.flatnonzero(self.labels == label)
        bits, alignments, rest = self.codes
        return Block(self.ids[rows], self.labels[rows], self.vectors[rows], Codes(bits[:, rows], alignments[:, rows], rest[rows]))


def _pair_intervals(codes: Codes, ids: np.ndarray, queries: np.ndarray):
    """Yield the rows that share an id, and so a query, with the one row of score
    intervals that holds for all of them."""
    _, first, counts = np.unique(ids, return_index=True, return_counts=True)
    groups = np.split(np.argsort(ids, kind="stable"), np.cumsum(counts)[:-1])
    for at in range(0, len(first), ANCHORS_AT_ONCE):
        low, high = score_intervals(codes, queries[first[at:at + ANCHORS_AT_ONCE]])
        for i, part in enumerate(groups[at:at + ANCHORS_AT_ONCE]):
            yield part, low[[i]], high[[i]]


def _reached(least: np.ndarray, wanted: np.ndarray, count: int) -> np.ndarray:
    """For each row a bound that at least ``count`` of the ``wanted`` scores reach
    for certain; a greatest possible score below it can't be among the first."""
    if least.shape[1] < count:
        return np.full((len(least), 1), -np.inf)
    sure = np.where(wanted, least, -np.inf)
    return np.partition(sure, -count, axis=1)[:, [-count]]


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                        least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """Hard negatives of each anchor and positive.

    ``vectors`` has vec_id, label and vector (integers); ``anchors`` (vec_id) names
    the rows to search for.  A row's score is its inner product with the anchor;
    higher scores come first, ties by smaller vec_id.  An anchor's positives are the
    first ``positives`` other rows of its label.  For each one, its negatives are the
    first ``negatives`` rows of other labels whose score is between the two
    percentages of the positive's.

    Rows with a null in vec_id, label or vector take no part; shorter vectors
    count as ending in zeros.  Components may be up to 2 ** 24, so that scores are
    exact.  Without a row, an anchor or a positive there is no result.  Every pair of an
    anchor and a row is looked at, in blocks of bounded size; rows travel once a
    search, the anchors, as codes can't rule out a block, to every block.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "vector")
    rows = rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
    count, longest = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    size = max(64, -(-(longest or 0) // 64) * 64)
    stored, blocks = _store_blocks(rows, size, count)
    wanted = rows.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi")

    def search(wanted: DataFrame, find, schema: str) -> DataFrame:
        """``find(block, anchors)`` for every block of vectors and of anchors."""
        parts = max(1, -(-wanted.count() // ANCHORS_PER_BLOCK))
        packed = (wanted.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part"))
                  .agg(F.collect_list(F.struct(*wanted.columns)).alias("anchors"))
                  .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))))

        def run(table: pa.Table) -> pa.Table:
            found = table.column("anchors").combine_chunks().flatten()
            found = pa.table(found.flatten(), names=[f.name for f in found.type])
            return find(Block.read(table, size), found)
        # A merge, as Spark's size estimate leaves out that anchors repeat for every block.
        return stored.join(packed.hint("merge"), "block").groupBy("block", "part").applyInArrow(run, schema)

    def nearest(block: Block, anchors: pa.Table) -> pa.Table:
        """The block's best rows of each anchor's label."""
        out = []
        ids, labels = (np.asarray(anchors.column(c)) for c in ("vec_id", "label"))
        queries = matrix(anchors.column("vector").combine_chunks(), size)
        for label in np.unique(labels):
            same, rows = np.flatnonzero(labels == label), block.labelled(label)
            for at in range(0, len(same), ANCHORS_AT_ONCE):
                part = same[at:at + ANCHORS_AT_ONCE]
                low, high = score_intervals(rows.codes, queries[part])
                fits = ids[part, None] != rows.ids
                anchor, row = np.nonzero(fits & (high >= _reached(low, fits, positives)))
                scores = np.einsum("ij,ij->i", queries[part][anchor], rows.vectors[row])
                first = best(anchor, scores, rows.ids[row], positives)
                out.append((ids[part][anchor[first]], rows.ids[row[first]], scores[first]))
        return pa.table([np.concatenate(c) for c in zip(*out)], names=["anchor_id", "positive_id", "positive_score"])

    def within(block: Block, anchors: pa.Table) -> pa.Table:
        """The block's best rows of other labels in the range of each positive."""
        out = []
        ids, labels, positive, score = (np.asarray(anchors.column(c)) for c in ("vec_id", "label", "positive_id", "positive_score"))
        queries = matrix(anchors.column("vector").combine_chunks(), size)
        for part, low, high in _pair_intervals(block.codes, ids, queries):
            bottom, top = least_percent * score[part], most_percent * score[part]
            row = np.flatnonzero((labels[part[0]] != block.labels) & (100 * high[0] >= bottom.min()))
            low, high = low[:, row], high[:, row]
            sure = (100 * low >= bottom[:, None]) & (100 * high <= top[:, None])
            maybe = (100 * high >= bottom[:, None]) & (100 * low <= top[:, None])
            row = row[(maybe & (high >= _reached(low, sure, negatives))).any(0)]
            scores = block.vectors[row] @ queries[part[0]]
            order = np.lexsort((block.ids[row], -scores))
            row, scores = row[order], scores[order]
            # In this order each positive's range is one run of rows.
            start = np.searchsorted(-100 * scores, -top)
            end = np.searchsorted(-100 * scores, -bottom, side="right")
            n = np.clip(end - start, 0, negatives)
            pair = np.repeat(part, n)
            place = np.arange(len(pair)) + np.repeat(start - np.cumsum(n) + n, n)
            out.append((ids[pair], positive[pair], score[pair], block.ids[row[place]], scores[place]))
        return pa.table([np.concatenate(c) for c in zip(*out)],
                        names=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    def first_of(found: DataFrame, keys: list[str], score: str, row: str, count: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), row)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    schema = "anchor_id long, positive_id long, positive_score long"
    chosen = first_of(search(wanted, nearest, schema), ["anchor_id"], "positive_score", "positive_id", positives)
    pairs = stage(wanted.join(chosen.drop("rank").withColumnRenamed("anchor_id", "vec_id"), "vec_id"), "positives")
    found = search(pairs, within, schema + ", negative_id long, negative_score long")
    return first_of(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
