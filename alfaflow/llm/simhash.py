"""SimHash near-duplicates, found by looking up small Hamming balls around the
segments of each fingerprint."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alfaflow.llm.components import components
from alfaflow.llm.staging import stage
from alfaflow.llm.tokens import strings

BITS = 64
SEGMENTS = 2
WIDTH = BITS // SEGMENTS
MAX_SHARING = 64  # fingerprints listed under one segment value; bounds what a lookup finds
SEED = 42
MAX_SHINGLES = 100_000


def fingerprint(text: str | None, words: int) -> int:
    """64-bit SimHash of the text's word shingles, repeats included.

    Letters A-Z are lowered and words end at ASCII white space.  A text with
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    shingles = [b" ".join(parts)] if len(parts) < words else \
        list(map(b" ".join, zip(*(parts[i:] for i in range(words)), strict=False)))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(shingles), MAX_SHINGLES):
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles[at:at + MAX_SHINGLES]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(shingles), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of each row; the long holds the 64 bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t, words) for t in strings(batch.column("text"))), np.uint64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(found.view(np.int64))],
                                  ["doc_id", "fingerprint"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def _masks(radius: int, width: int = BITS) -> list[int]:
    """Every mask of ``width`` bits with at most ``radius`` set, as signed longs."""
    masks = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(width), n)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _apart(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def near_links(prints: DataFrame, max_bits: int = 2, max_sharing: int = MAX_SHARING) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``max_bits`` of each other.

    Of two such fingerprints some segment differs in at most ``max_bits //
    SEGMENTS`` bits.  So a table lists the fingerprints by the value of each
    segment, every fingerprint looks up the small Hamming ball around each of
    its segments, and the complete distance to what it finds is checked.

    A value that more than ``max_sharing`` fingerprints share stands in the
    table without them.  Whoever looks it up, its own fingerprints included, is
    linked by ``crowd_links`` instead, so a crowded value costs no pairs and
    loses no link.

    The joins are merges: Spark's size estimates leave out what a ball
    multiplies, so it would take the lookups for small enough to broadcast.
    """
    cut = [F.struct(F.lit(i).alias("segment"),
                    F.shiftrightunsigned("fingerprint", i * WIDTH).bitwiseAND((1 << WIDTH) - 1).alias("value"))
           for i in range(SEGMENTS)]
    entries = prints.select("fingerprint").distinct().select("fingerprint", F.inline(F.array(*cut)))
    shared = entries.groupBy("segment", "value").agg(F.count("*").alias("sharing"))
    crowded = F.col("sharing") > max_sharing
    table = (entries.join(shared.where(~crowded).hint("merge"), ["segment", "value"])
             .select("segment", "value", F.col("fingerprint").alias("other"))
             .union(shared.where(crowded).select("segment", "value", F.lit(None).cast("long"))))
    ball = F.array(*[F.lit(m).cast("long") for m in _masks(max_bits // SEGMENTS, WIDTH)])
    lookups = (entries.select("fingerprint", "segment", "value", F.explode(ball).alias("mask"))
               .select("fingerprint", "segment", F.col("value").bitwiseXOR(F.col("mask")).alias("value")))
    near = (F.col("other") < F.col("fingerprint")) & (_apart("other", "fingerprint") <= max_bits)
    found = stage(lookups.join(table.hint("merge"), ["segment", "value"]).where(F.col("other").isNull() | near)
                  .select("fingerprint", "other"), "near-fingerprints")
    return found.where("other IS NOT NULL").union(crowd_links(found.where("other IS NULL"), max_bits))


def crowd_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links that join all fingerprints within ``max_bits``, however many lie
    close together.

    Two values at most ``max_bits`` apart have a value between them: within
    half the distance, rounded up, of one and rounded down of the other.  So
    each fingerprint enters a table under every value of its ball, and each
    table entry links its members to the least member of the inner ball, whose
    complete distance is checked.  The table has a fixed number of rows per
    fingerprint; chains of links, not all pairs, hold a group.
    """
    inner = max_bits // 2
    masks = F.array(*[F.lit(m).cast("long") for m in _masks(max_bits - inner)])
    table = (prints.select("fingerprint").distinct()
             .select("fingerprint", F.explode(masks).alias("mask"))
             .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("value")))
    hub = F.min(F.when(_apart("fingerprint", "value") <= inner, F.col("fingerprint"))).over(Window.partitionBy("value"))
    return (table.withColumn("hub", hub)
            .where("hub <> fingerprint")
            .where(_apart("hub", "fingerprint") <= max_bits)
            .select("fingerprint", "hub"))


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """Near-duplicate groups: one row (doc_id, fingerprint, component_id) per row.

    ``fingerprint`` is 16 hex digits.  ``component_id`` is the smallest doc_id
    reachable over fingerprints at most ``max_bits`` bits apart, itself
    included.  Null and blank texts have fingerprint zero and link like any
    other.  Rows without a doc_id join groups but never name one; repeated
    rows stay.  An empty table gives an empty result.
    """
    prints = stage(fingerprints(docs, words), "fingerprints")
    groups = components(near_links(prints, max_bits)).toDF("fingerprint", "component")
    by_print = (prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
                .join(groups, "fingerprint", "left")
                .withColumn("component", F.coalesce("component", "fingerprint")))
    named = by_print.groupBy("component").agg(F.min("least").alias("component_id"))
    names = by_print.join(named, "component").select("fingerprint", "component_id")
    return prints.join(names, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
