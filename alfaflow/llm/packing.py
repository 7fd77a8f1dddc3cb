"""Packing token sequences into as few fixed-length sequences as possible.

Pieces of equal length are interchangeable, so the packing is solved on the
number of pieces of each length: at most ``capacity`` counts, however many
documents there are.  Spark then deals the pieces of each length out to the
places the solution lists.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alfaflow.llm.order import chunk_count, running_start
from alfaflow.llm.tokens import SLICE_BYTES, encoder, return_memory, slices

PLACES_PER_CELL = 4096


class Places(NamedTuple):
    """Pieces ``first_rank`` ... of one length go to consecutive sequences."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    offset: int


class _Packing:
    """Sequences under construction, as runs that hold the same lengths."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = [counts.get(n, 0) for n in range(capacity + 1)]
        self.capacity = capacity
        self.rank = [0] * (capacity + 1)
        self.open: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
        self.places: list[Places] = []
        self.sequences = 0

    def put(self, length: int, times: int, first: int, bins: int, room: int) -> None:
        """Add ``times`` pieces of a length to each of ``bins`` sequences."""
        for i in range(times):
            self.places.append(Places(length, self.rank[length], bins, first, self.capacity - room + i * length))
            self.rank[length] += bins
        self.left[length] -= times * bins
        if room > times * length:
            self.open[room - times * length].append((first, bins))

    def new(self, bins: int) -> int:
        self.sequences += bins
        return self.sequences - bins

    def fix(self, lengths: list[int], bins: int) -> None:
        """Close ``bins`` sequences that hold exactly these lengths."""
        first, at = self.new(bins), 0
        for n in lengths:
            self.places.append(Places(n, self.rank[n], bins, first, at))
            self.rank[n] += bins
            self.left[n] -= bins
            at += n

    def reduce(self) -> None:
        """Fix every set that dominates all other sets with its largest piece.

        A set dominates another when the other's pieces can be dealt into
        groups no longer than its own pieces.  For the largest piece that
        holds when no other piece fits beside it, when another fills the rest
        exactly, or when only one other fits and the longest such is taken.
        """
        for n in range(self.capacity, 0, -1):
            rest = self.capacity - n
            while self.left[n]:
                self.left[n] -= 1  # the piece itself is not beside itself
                beside = next((m for m in range(rest, 0, -1) if self.left[m]), 0)
                least = next((m for m in range(1, rest + 1) if self.left[m]), 0)
                second = least if least and self.left[least] > 1 else \
                    next((m for m in range(least + 1, rest + 1) if self.left[m]), rest + 1)
                self.left[n] += 1
                if not beside:
                    self.fix([n], self.left[n])
                elif beside == rest or least + second > rest:
                    self.fix([n, beside], self.left[n] // 2 if beside == n else min(self.left[n], self.left[beside]))
                else:
                    break

    def best_fit(self) -> None:
        """Put the remaining pieces, longest first, where the least room is left."""
        for n in range(self.capacity, 0, -1):
            while count := self.left[n]:
                room = next((r for r in range(n, self.capacity) if self.open[r]), self.capacity)
                first, bins = self.open[room].pop() if room < self.capacity else (None, count)
                times = min(room // n, count)
                used = min(bins, count // times)
                if first is None:
                    first = self.new(used)
                elif used < bins:
                    self.open[room].append((first + used, bins - used))
                self.put(n, times, first, used, room)


def solve(counts: dict[int, int], capacity: int) -> list[Places]:
    """Places for ``counts[n]`` pieces of each length n, 1 <= n <= capacity."""
    packing = _Packing(counts, capacity)
    packing.reduce()
    packing.best_fit()
    return packing.places


def pack(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Add sequence_id and offset to rows that each hold ``length`` tokens.

    Lengths must lie between 1 and ``capacity``.  Places in a sequence are
    gapless from 0 and do not overlap.  Columns that already bear the new
    names are replaced.  ``pieces`` is read three times, so pass a stored
    table.  An empty table gives an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    counts = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}
    if any(n is None or not 1 <= n <= capacity for n in counts):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    spark = pieces.sparkSession
    places = spark.createDataFrame(
        solve(counts, capacity) or [Places(0, 0, 0, 0, 0)],
        "_length long, _first_rank long, _count long, _first_sequence long, offset long")
    # Cut the runs at fixed ranks, so that a rank finds its run by equality.
    places = places.withColumn("_cell", F.explode(F.sequence(
        F.expr(f"_first_rank div {PLACES_PER_CELL}"),
        F.expr(f"(_first_rank + greatest(_count, 1) - 1) div {PLACES_PER_CELL}"))))
    chunks = chunk_count(sum(counts.values()))
    key = F.xxhash64(*pieces.columns)
    ranked = running_start(
        pieces.withColumns({"_key": key, "_chunk": F.pmod(key, F.lit(chunks)), "_one": F.lit(1)}),
        [length], "_chunk", ["_key", *pieces.columns], "_one", "_rank")
    return (ranked.withColumn("_rank_cell", F.expr(f"_rank div {PLACES_PER_CELL}"))
            .join(places, F.expr(f"`{length}` = _length AND _rank_cell = _cell"
                                 " AND _rank >= _first_rank AND _rank < _first_rank + _count"))
            .select(*pieces.columns, F.expr("_first_sequence + _rank - _first_rank").alias("sequence_id"), "offset"))


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Token ids of whole texts, cut only where longer than ``capacity``.

    Each text is followed by ``end_id``; a null text is empty.  Rows hold
    doc_id, piece (from 0), start (ids of the text before it), length and ids
    as little-endian unsigned 32-bit integers.  All pieces of a long text but
    the first are full.  ``tokenizer`` is the path of a tokenizer file.
    """
    definition = docs.sparkSession.sparkContext.broadcast(open(tokenizer, encoding="utf-8").read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value).encode
        for batch in batches:
            at = 0
            for texts in slices(batch.column("text"), SLICE_BYTES):
                yield _cut(batch.column("doc_id").slice(at, len(texts)), *encode(texts), capacity, end_id)
                at += len(texts)
                return_memory()
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary")


def _cut(doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, capacity: int, end_id: int) -> pa.RecordBatch:
    """Pieces of several texts whose ids stand one after another in ``ids``."""
    ids = np.insert(ids, np.cumsum(sizes), end_id).astype("<u4", copy=False)
    sizes = sizes + 1
    pieces = -(-sizes // capacity)
    doc = np.repeat(np.arange(len(sizes)), pieces)
    piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = sizes - (pieces - 1) * capacity
    start = np.where(piece == 0, 0, first[doc] + (piece - 1) * capacity)
    length = np.where(piece == 0, first[doc], capacity)
    # Pieces follow one another without gaps, so their bytes need no copy.
    ends = np.concatenate([[0], np.cumsum(length)]) * 4
    content = pa.Array.from_buffers(pa.binary(), len(doc), [
        None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids)])
    return pa.record_batch([doc_ids.take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start),
                            pa.array(length), content], ["doc_id", "piece", "start", "length", "ids"])
