"""Removing long passages that an earlier document already has.

Equal passages are brought together by content: every ``match`` bytes hold at
least one anchor, a short string whose hash is the least around it, and equal
passages hold equal anchors.  Anchors that occur only once are dropped.  The
bytes around each remaining anchor are brought together by ranges of anchors and
go, some anchors at a time, to a run-length Burrows-Wheeler index, through which
all of them are streamed to find the long matches and the first document of each.

The input is stored once, each row with the number of the part it was written
in.  What was found for a part is looked up by that number in a small shared
file, however later reads group the stored rows into tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.dataset as pads
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alfaflow.llm.hashing import PRIME, mix
from alfaflow.llm.runindex import RunIndex
from alfaflow.llm.staging import open_store, scratch_path, stage
from alfaflow.llm.tokens import return_memory, slices

ANCHOR = 20
BYTES_PER_BUCKET = 400_000  # of text; bounds the memory of one index
SLICE_BYTES = 1_000_000
ROWS_PER_INDEX = 4_000  # surroundings to index at once, unless one anchor has more
PART = "_part"  # column with the number of a stored row's part
LETTERS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(PRIME))


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over ``width`` values from each place."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


class Passages:
    """Anchors of several texts and the bytes around them."""

    def __init__(self, texts: pa.Array, match: int):
        texts = texts.fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        self.data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw else np.zeros(0, np.uint8)
        self.offsets = (offsets - offsets[0]).astype(np.int64)
        self.match, self.reach = match, match - ANCHOR
        self.at, self.hashes = self._anchors()
        self.text = np.searchsorted(self.offsets, self.at, "right") - 1

    def _anchors(self) -> tuple[np.ndarray, np.ndarray]:
        starts = len(self.data) - self.match + 1
        if starts <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        hashes, length, base = LETTERS[self.data], 1, PRIME
        quarter = None
        while length < 16:
            hashes = hashes[:-length] * np.uint64(base) + hashes[length:]
            length, base = 2 * length, base * base % (1 << 64)
            quarter = hashes if length == ANCHOR - 16 else quarter
        hashes = hashes[:-4] * np.uint64(pow(PRIME, 4, 1 << 64)) + quarter[16:]
        least = _slide(hashes, self.reach + 1, np.minimum)[:starts]
        for end in self.offsets[1:-1]:  # no passage crosses two texts
            least[max(0, end - self.match + 1):end] = 0
        wide = np.concatenate([np.zeros(self.reach, np.uint64), least, np.zeros(self.reach, np.uint64)])
        at = np.flatnonzero(_slide(wide, self.reach + 1, np.maximum) == hashes)
        return at, hashes[at] & ~np.uint64(1)

    def once_per_text(self) -> np.ndarray:
        """The anchors' hashes, each once for every text that has it."""
        order = np.lexsort((self.text, self.hashes))
        hashes, text = self.hashes[order], self.text[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        return hashes[new]

    def keep(self, shared: np.ndarray) -> None:
        """Keep only anchors among the ascending hashes ``shared``."""
        place = np.minimum(np.searchsorted(shared, self.hashes), max(0, len(shared) - 1))
        chosen = shared[place] == self.hashes if len(shared) else np.zeros(len(self.at), bool)
        self.at, self.hashes, self.text = self.at[chosen], self.hashes[chosen], self.text[chosen]

    def around(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes around each anchor, as symbols from 1 with 0 outside the
        text, and a hash of them."""
        width = self.match + self.reach
        wide = np.concatenate([np.zeros(self.reach, np.uint8), self.data, np.zeros(self.match, np.uint8)])
        views = np.lib.stride_tricks.sliding_window_view(wide, width)[self.at]
        before = np.minimum(self.at - self.offsets[self.text], self.reach)
        after = np.minimum(self.offsets[self.text + 1] - self.at, self.match)
        column = np.arange(width)
        inside = (column >= (self.reach - before)[:, None]) & (column < (self.reach + after)[:, None])
        views = np.where(inside, views, 0)
        edges = np.stack([self.reach - before, self.match - after], 1).astype(np.uint8)
        packed = np.concatenate([views, edges], 1)
        return packed, _row_hashes(packed)


def _row_hashes(rows: np.ndarray) -> np.ndarray:
    """64-bit hash of each row of bytes."""
    padded = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.uint8)
    padded[:, :rows.shape[1]] = rows
    hashes = np.zeros(len(rows), np.uint64)
    for word in padded.view(np.uint64).T:
        hashes = mix((hashes ^ word) * np.uint64(PRIME))
    return hashes


def _bucketed(buckets: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by bucket, the buckets used, and where each begins."""
    bucket = (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    order = np.argsort(bucket, kind="stable")
    used, begin = np.unique(bucket[order], return_index=True)
    return order, used, np.append(begin, len(order))


def _group_cuts(groups: np.ndarray, size: int) -> np.ndarray:
    """Where to cut ascending group numbers into runs of about ``size`` that
    split no group."""
    begin = np.flatnonzero(np.diff(groups, prepend=-1))
    return begin[1:][np.diff(begin // size) > 0]


def _own_file(path: str, part: int) -> pa.Table | None:
    """Rows that a partitioned folder holds for one part of the input."""
    files, local = open_store(f"{path}/part={part}")
    if files.get_file_info(local).type == pafs.FileType.NotFound:
        return None
    return pads.dataset(local, filesystem=files, format="parquet").to_table()


def _own_values(path: str, part: int, column: str) -> np.ndarray:
    """All 64-bit values of a binary column for one part of the input."""
    table = _own_file(path, part)
    return np.frombuffer(b"".join(table[column].to_pylist()) if table else b"", np.uint64)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Stored rows by runs of one part: its number and the batches."""
    def cut() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            numbers = batch.column(PART).to_numpy()
            begin = np.flatnonzero(np.diff(numbers, prepend=-1))
            for a, b in zip(begin, np.append(begin[1:], len(numbers)), strict=True):
                yield int(numbers[a]), batch.slice(a, b - a)
    for part, rows in groupby(cut(), itemgetter(0)):
        yield part, map(itemgetter(1), rows)


def _write_by_part(df: DataFrame, label: str) -> str:
    path = scratch_path(df.sparkSession, label)
    df.repartition("part").write.partitionBy("part").parquet(path)
    return path


def _doc_ids(batch: pa.RecordBatch, at: int, size: int) -> np.ndarray:
    """Document ids of some rows; rows without one count as the last."""
    return batch.column("doc_id").slice(at, size).fill_null(np.iinfo(np.int64).max).to_numpy()


def shared_anchors(texts: DataFrame, match: int, buckets: int) -> str:
    """Folder with the anchors of each part that two documents have."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in _parts(batches):
            found = [Passages(slice_, match).once_per_text()
                     for batch in rows for slice_ in slices(batch.column("text"), SLICE_BYTES)]
            hashes, counts = np.unique(np.concatenate(found), return_counts=True)
            # The lowest bit tells whether two texts of these rows have the anchor.
            hashes |= (counts > 1).astype(np.uint64)
            order, used, begin = _bucketed(buckets, hashes)
            for bucket, a, b in zip(used, begin[:-1], begin[1:], strict=True):
                yield pa.record_batch([[int(bucket)], [part], [hashes[order[a:b]].tobytes()]],
                                      ["bucket", "part", "hashes"])

    def match_up(table: pa.Table) -> pa.Table:
        arrays = [np.frombuffer(x.as_py(), np.uint64) for x in table["hashes"]]
        every = np.concatenate(arrays)
        names, counts = np.unique(every & ~np.uint64(1), return_counts=True)
        names = np.union1d(names[counts > 1], every[(every & np.uint64(1)) > 0] & ~np.uint64(1))
        own = [(x & ~np.uint64(1))[np.isin(x & ~np.uint64(1), names, assume_unique=True)] for x in arrays]
        return pa.table({"part": table["part"], "hashes": pa.array([x.tobytes() for x in own], pa.binary())})
    found = (texts.mapInArrow(collect, "bucket long, part long, hashes binary")
             .groupBy("bucket").applyInArrow(match_up, "part long, hashes binary"))
    return _write_by_part(found, "shared-anchors")


def long_matches(texts: DataFrame, shared: str, match: int, buckets: int) -> str:
    """Folder with the findings for each part: for the bytes around an
    anchor (by hash) their first document, and which of its own passages an
    even earlier document has."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1)
        for part, rows_of_part in _parts(batches):
            known = np.sort(_own_values(shared, part, "hashes"))
            for batch in rows_of_part:
                at = 0
                for slice_ in slices(batch.column("text"), SLICE_BYTES):
                    own = Passages(slice_, match)
                    own.keep(known)
                    docs = _doc_ids(batch, at, len(slice_))[own.text]
                    at += len(slice_)
                    packed, names = own.around()
                    # Equal surroundings go once, with their least document.
                    first = np.lexsort((docs, names))
                    first = first[np.diff(names[first], prepend=~names[first[:1]]) != 0]
                    packed, names, docs, anchors = packed[first], names[first], docs[first], own.hashes[first]
                    order, used, begin = _bucketed(buckets, anchors)
                    for bucket, a, b in zip(used, begin[:-1], begin[1:], strict=True):
                        rows = order[a:b]
                        # This shrinks text far more than Spark's own fast compression.  Names follow from it.
                        yield pa.record_batch([[int(bucket)], [part], [pack.compress(packed[rows])],
                                               [pack.compress(docs[rows])]], ["bucket", "part", "around", "docs"])
            return_memory()

    def index(table: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor()
        around, docs = ([np.frombuffer(unpack.decompress(x.as_py()), kind) for x in table[c]]
                        for c, kind in (("around", np.uint8), ("docs", np.int64)))
        ends = np.cumsum(list(map(len, docs)))
        docs = np.concatenate(docs)
        around = np.concatenate(around).reshape(len(docs), -1)
        names = _row_hashes(around)
        first = np.lexsort((docs, names))
        first = first[np.diff(names[first], prepend=~names[first[:1]]) != 0]
        distinct, owner = names[first], docs[first]
        # An anchor that always has the same surroundings has no other match.
        anchors = _row_hashes(around[first, match - ANCHOR:match])
        _, which, counts = np.unique(anchors, return_inverse=True, return_counts=True)
        several = np.flatnonzero(counts[which] > 1)
        several = several[np.argsort(which[several], kind="stable")]
        earlier = np.zeros(len(first), np.uint64)
        for rows in np.split(several, _group_cuts(which[several], ROWS_PER_INDEX)):
            if len(rows):
                earlier[rows] = earlier_passages(around[first[rows]], owner[rows], match)
        findings = []
        for own in np.split(names, ends[:-1]):
            place = np.searchsorted(distinct, own)
            findings.append(np.stack([own, owner[place].view(np.uint64), earlier[place]], 1).tobytes())
        return pa.table({"part": table["part"], "findings": pa.array(findings, pa.binary())})
    found = (texts.mapInArrow(collect, "bucket long, part long, around binary, docs binary")
             .groupBy("bucket").applyInArrow(index, "part long, findings binary"))
    return _write_by_part(found, "long-matches")


def earlier_passages(around: np.ndarray, owner: np.ndarray, match: int) -> np.ndarray:
    """Bit o of each result: an earlier document has the passage at place o.

    Rows of ``around`` hold distinct surroundings and how many of their first
    and last bytes lie outside the text; ``owner`` is the first document.
    """
    width = around.shape[1] - 2
    column = np.arange(width)
    inside = (column >= around[:, width, None]) & (column < width - around[:, width + 1, None].astype(np.int64))
    # Each string loses what lies outside its text and gets a closing 0.
    symbols = np.concatenate([around[:, :width].astype(np.int16) + 1, np.zeros((len(around), 1), np.int16)], 1)
    kept = np.concatenate([inside, np.ones((len(around), 1), bool)], 1)
    classes = RunIndex(symbols[kept], match).matching_classes(width)
    # Strings are aligned at the right; move them back by what was cut there.
    places = np.arange(classes.shape[1]) + around[:, width + 1, None].astype(np.int64)
    classes = np.where(places < classes.shape[1],
                       np.take_along_axis(classes, np.minimum(places, classes.shape[1] - 1), 1), -1)
    least = np.full(classes.max(initial=-1) + 2, np.iinfo(np.int64).max)
    np.minimum.at(least, classes.ravel(), np.repeat(owner, classes.shape[1]))
    least[-1] = np.iinfo(np.int64).max
    earlier = (least[classes] < owner[:, None]) & (classes >= 0)
    return earlier @ (np.uint64(1) << np.arange(classes.shape[1], dtype=np.uint64))


def repeated_bytes(own: Passages, docs: np.ndarray, findings: np.ndarray) -> np.ndarray:
    """Whether each byte lies in a passage that an earlier document has.

    ``findings`` has rows (name, first document, earlier passages), by name.
    """
    packed, names = own.around()
    width = packed.shape[1] - 2
    place = np.minimum(np.searchsorted(findings[:, 0], names), max(0, len(findings) - 1))
    if not len(findings) or (findings[place, 0] != names).any():
        raise ValueError("nothing was found out about a passage: the stored input changed between two reads")
    found = findings[place]
    places = np.arange(own.reach + 1)
    whole = (places >= packed[:, width, None]) & (places + own.match <= width - packed[:, width + 1, None].astype(int))
    earlier = (found[:, 2, None] >> places.astype(np.uint64)) & np.uint64(1) > 0
    repeated = whole & (earlier | (docs[own.text] > found[:, 1].view(np.int64))[:, None])
    starts = (own.at[:, None] - own.reach + places)[repeated]
    begun = np.cumsum(np.bincount(starts, minlength=len(own.data)))
    covered = begun.copy()
    covered[own.match:] -= begun[:-own.match]
    return covered > 0


def _cut_out(own: Passages, docs: np.ndarray, findings: np.ndarray) -> list[pa.Array]:
    """Size, removed runs and remaining bytes of each text."""
    gone = repeated_bytes(own, docs, findings) if len(own.at) else np.zeros(len(own.data), bool)
    edge = np.zeros(len(gone) + 1, bool)
    edge[:-1] = gone
    edge[1:] ^= gone
    cuts = own.offsets[1:-1][(own.offsets[1:-1] > 0) & (own.offsets[1:-1] < len(gone))]
    inner = cuts[gone[cuts] & gone[cuts - 1]]  # runs end where a text does
    starts = np.union1d(np.flatnonzero(edge & np.append(gone, False)), inner)
    ends = np.union1d(np.flatnonzero(edge & ~np.append(gone, False)), inner)
    text = np.searchsorted(own.offsets, starts, "right") - 1
    runs = pa.StructArray.from_arrays([pa.array(starts - own.offsets[text]), pa.array(ends - own.offsets[text])],
                                      ["start", "end"])
    spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, own.offsets).astype(np.int32)), runs)
    left = np.concatenate([[0], np.cumsum(~gone)])[own.offsets].astype(np.int32)
    kept = pa.Array.from_buffers(pa.binary(), len(left) - 1, [
        None, pa.py_buffer(left), pa.py_buffer(own.data[~gone].tobytes())])
    return [pa.array(np.diff(own.offsets)), spans, kept]


def _as_text(kept: pa.Array) -> pa.Array:
    """Bytes as text, without letters that a cut left incomplete."""
    return pa.array([v.decode("utf-8", "ignore") for v in kept.to_pylist()], pa.string())


def remove_repeats(docs: DataFrame, match: int = 50, as_text: bool = False) -> DataFrame:
    """Cut out every byte of a passage that an earlier document has.

    A passage is any ``match`` bytes (21 to 83) of a document's UTF-8 text that also
    start somewhere in a document with a smaller doc_id; passages are judged on
    the input, not on what is left.  Returns the columns of ``docs`` without
    text, and n_bytes, spans (start and end of each removed run) and kept (the
    remaining bytes, or with ``as_text`` the letters that are still whole).  Null
    texts are empty; repeated rows with one doc_id do not count as earlier than
    each other; rows without doc_id come last; input
    columns named like new ones are replaced.  ``docs`` is read once and stored.
    """
    new = {"n_bytes": "long", "spans": "array<struct<start: long, end: long>>",
           "kept": "string" if as_text else "binary"}
    others = [f for f in docs.schema.fields if f.name not in {"text", *new}]
    docs = stage(docs.select(*(f"`{f.name}`" for f in others), "text", F.spark_partition_id().alias(PART)), "documents")
    texts = docs.select("doc_id", "text", PART)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, size // BYTES_PER_BUCKET)
    shared = shared_anchors(texts, match, buckets)
    matches = long_matches(texts, shared, match, buckets)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows_of_part in _parts(batches):
            findings = _own_values(matches, part, "findings").reshape(-1, 3)
            findings = findings[np.argsort(findings[:, 0])]
            known = np.sort(_own_values(shared, part, "hashes"))
            for batch in rows_of_part:
                at = 0
                for slice_ in slices(batch.column("text"), SLICE_BYTES):
                    own = Passages(slice_, match)
                    own.keep(known)
                    rows = batch.slice(at, len(slice_))
                    size, spans, kept = _cut_out(own, _doc_ids(batch, at, len(slice_)), findings)
                    yield pa.record_batch([*(rows.column(f.name) for f in others), size, spans,
                                           _as_text(kept) if as_text else kept], [*(f.name for f in others), *new])
                    at += len(slice_)
            return_memory()
    added = T.StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in new.items()))
    return docs.mapInArrow(run, T.StructType([*others, *added.fields]))
