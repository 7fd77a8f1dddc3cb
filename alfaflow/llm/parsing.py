"""Document fingerprints by locally consistent parsing.

A text is cut into short phrases by deterministic coin tossing: where a phrase
ends depends only on a few symbols around it.  Phrases get names, the sequence
of names is cut again, and so on up to one name for the whole text.  Equal
passages therefore get equal names except near their edges, wherever they
stand.  The fingerprint keeps the smallest names, so the share of common names
of two texts can be read off their fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alfaflow.llm.hashing import PRIME, mix, span_hashes
from alfaflow.llm.tokens import slices, strings

LEAST_LEVEL = 2  # names below stand for a few letters only
NAMES = 64
DIGITS = 8  # hex digits of a name in the fingerprint
ROUNDS = 3
SLICE_BYTES = 200_000  # parsed at once, in arrays that fit the cache
DOCS_PER_BLOCK = 2_000
MOST_BLOCKS = 4_096  # the bounds between blocks are part of the plan

# Place of the lowest set bit of each byte.
LOWEST_BIT = np.array([0, *((b & -b).bit_length() - 1 for b in range(1, 256))], np.uint8)


def _cut(names: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge names into phrases within each text; return phrase names and texts."""
    # Runs of one name become one name, so that neighbours always differ.
    edge = np.ones(len(names), bool)
    edge[1:] = (names[1:] != names[:-1]) | (text[1:] != text[:-1])
    heads = np.flatnonzero(edge)
    runs = np.diff(np.append(heads, len(names))).astype(np.uint64)
    names, text = names[heads], text[heads]
    names = np.where(runs > 1, mix(names + runs * np.uint64(PRIME)), names)
    first = np.ones(len(names), bool)
    first[1:] = text[1:] != text[:-1]

    # Coin tossing: a label is the lowest bit in which a name differs from the
    # one before, and that bit's value.  Labels shrink to a few values while
    # neighbours keep different ones.
    differ = names.copy()
    differ[1:] ^= names[:-1]
    differ[first] = 1
    lowest = differ & (~differ + np.uint64(1))
    place = np.maximum((lowest.astype(np.float64).view(np.int64) >> 52) - 1023, 0)
    labels = (2 * place + ((names >> place.astype(np.uint64)) & np.uint64(1)).astype(np.int64)).astype(np.uint8)
    for _ in range(ROUNDS):
        differ = labels.copy()
        differ[1:] ^= labels[:-1]
        differ[first] = 1
        place = LOWEST_BIT[differ]
        labels = 2 * place + ((labels >> place) & 1)

    # A phrase starts at each text's start and at each inner peak of labels.
    start = first.copy()
    if len(names) > 2:
        start[1:-1] |= (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:]) & ~first[2:]
    begin = np.flatnonzero(start)
    return span_hashes(mix(names), begin), text[begin]


def signatures(texts: pa.Array) -> list[np.ndarray]:
    """The up to ``NAMES`` smallest phrase names of each text, ascending."""
    texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    names = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]].astype(np.uint64) if raw else np.zeros(0, np.uint64)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    level, kept = 0, [np.zeros(0, np.uint64)]
    while len(names):
        names, text = _cut(names, text)
        level += 1
        alone = np.bincount(text, minlength=len(texts))[text] == 1
        chosen = alone | (level >= LEAST_LEVEL)
        # The text's number above the upper half of the name: one sort orders both.
        kept.append((text[chosen].astype(np.uint64) << np.uint64(32)) | (names[chosen] >> np.uint64(32)))
        names, text = names[~alone], text[~alone]
    found = np.sort(np.concatenate(kept))
    # A name's second, third ... occurrence counts as a name of its own.
    new = np.flatnonzero(np.diff(found, prepend=~found[:1]) != 0)
    again = np.arange(len(found)) - np.repeat(new, np.diff(np.append(new, len(found))))
    low = np.uint64(0xFFFFFFFF)
    renamed = mix((found & low) + again.astype(np.uint64) * np.uint64(PRIME)) & low
    found = np.sort(np.where(again > 0, (found & ~low) | renamed, found))
    found = found[np.diff(found, prepend=~found[:1]) != 0]
    ends = np.searchsorted(found, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(32))
    return [(found[a:min(b, a + NAMES)] & np.uint64(0xFFFFFFFF)).astype(">u4")
            for a, b in zip(ends[:-1], ends[1:], strict=True)]


def fingerprint_columns(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by fingerprints, named as ``columns`` says.

    All other columns stay.  Fingerprints are hex strings; equal texts have
    equal ones, and null and empty texts have the empty one.
    """
    others = [f for f in df.schema.fields if f.name not in columns]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others),
                        *(f"`{name}` string" for name in columns.values())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [batch.column(f.name) for f in others]
            for name in columns:
                out.append(pa.array([s.tobytes().hex() for texts in slices(batch.column(name), SLICE_BYTES)
                                     for s in signatures(texts)], pa.string()))
            yield pa.record_batch(out, [*(f.name for f in others), *columns.values()])
    return df.mapInArrow(run, schema)


def _common(one: set, other: set) -> float:
    """Estimated share of common names, from the smallest of both."""
    if one == other:
        return 1.0
    least = sorted(one | other)[:NAMES]
    return sum(x in one and x in other for x in least) / len(least)


def likeness(a: str | None, b: str | None) -> float:
    """Estimated share of common names, 0 to 1; two empty fingerprints are equal."""
    return _common(*({x[i:i + DIGITS] for i in range(0, len(x), DIGITS)} for x in (a or "", b or "")))


def likeness_column(a: str, b: str) -> Column:
    """``likeness`` of two fingerprint columns."""
    @F.arrow_udf("double")
    def compare(x: pa.Array, y: pa.Array) -> pa.Array:
        return pa.array([likeness(p, q) for p, q in zip(strings(x), strings(y), strict=True)], pa.float64())
    return compare(a, b)


def _in_blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    """Place (doc_id, text) in blocks that each hold a range of doc_ids.

    The first document of a block also goes to the end of the block before, as a
    guest that only serves as the next one; that of the first block goes to the
    last.
    """
    blocks = min(MOST_BLOCKS, max(1, docs.count() // DOCS_PER_BLOCK))
    cuts = docs.approxQuantile("doc_id", [i / blocks for i in range(1, blocks)], 0.1 / blocks) if blocks > 1 else []
    cuts = F.array(*map(F.lit, sorted({int(c) for c in cuts}))).cast("array<long>")
    blocked = docs.withColumn("block", F.size(F.filter(cuts, lambda c: c <= F.col("doc_id"))))
    firsts = {r[0]: r[1] for r in blocked.groupBy("block").agg(F.min("doc_id")).collect()}
    used = sorted(firsts)
    before = dict(zip(used, [*used[-1:], *used[:-1]], strict=True))
    guests = F.create_map(*[F.lit(x) for b in used for x in (firsts[b], before[b])]) if used else F.create_map().cast("map<long,int>")
    guest_of = F.element_at(guests, F.col("doc_id"))
    host = F.struct(F.col("block").alias("block"), F.lit(False).alias("guest"))
    guest = F.struct(guest_of.alias("block"), F.lit(True).alias("guest"))
    placed = blocked.select("doc_id", "text", F.inline(F.when(guest_of.isNull(), F.array(host)).otherwise(F.array(host, guest))))
    return placed, blocks


def compare_with_next(docs: DataFrame, edit: Callable[[str, str], str]) -> DataFrame:
    """Fingerprint every text, compare it with the next document's in ascending
    doc_id, and with ``edit(text, next text)``.

    The last document is followed by the first, a single one by itself.  Returns
    doc_id, n_chars, fingerprint, edited_sha256, edited_fingerprint, near_edited and
    near_next.  Null texts are empty; doc_ids must be unique and not null.  Texts are
    parsed once, in small slices, while they stream by in order.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    placed, blocks = _in_blocks(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # the document whose next one has not come yet
        for batch in batches:
            at = 0
            for texts in slices(batch.column("text"), SLICE_BYTES):
                ids, block, guest = (strings(batch.column(c).slice(at, len(texts))) for c in ("doc_id", "block", "guest"))
                at += len(texts)
                pairs = []
                for own in zip(ids, strings(texts), signatures(texts), block, guest, strict=True):
                    if waiting and waiting[3] == own[3]:
                        pairs.append((waiting, own))
                    waiting = None if own[4] else own
                if pairs:
                    yield _compared(pairs, [edit(a[1], b[1]) for a, b in pairs])
    return (placed.repartition(blocks, "block").sortWithinPartitions("block", "guest", "doc_id").mapInArrow(run, (
        "doc_id long, n_chars long, fingerprint string, edited_sha256 string, edited_fingerprint string, "
        "near_edited double, near_next double")))


def _compared(pairs: list[tuple[tuple, tuple]], edited: list[str]) -> pa.RecordBatch:
    """Result rows for documents (doc_id, text, names, ...) and their next ones."""
    rows = []
    prints = (p for texts in slices(pa.array(edited, pa.string()), SLICE_BYTES) for p in signatures(texts))
    for (own, following), text, changed in zip(pairs, edited, prints, strict=True):
        names = set(own[2].tolist())
        rows.append((own[0], len(own[1]), own[2].tobytes().hex(), hashlib.sha256(text.encode()).hexdigest(),
                     changed.tobytes().hex(), _common(names, set(changed.tolist())), _common(names, set(following[2].tolist()))))
    return pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], [
        "doc_id", "n_chars", "fingerprint", "edited_sha256", "edited_fingerprint", "near_edited", "near_next"])
