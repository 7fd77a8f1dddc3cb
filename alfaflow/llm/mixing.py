"""Mixing sources to target weights by a low-discrepancy schedule.

Slot i of the mix looks up the golden-ratio point frac(i * phi) in the
sources' cumulative weights.  These points fill the unit interval evenly, so
every stretch of the mix holds each source in nearly its share.  The n-th slot
of a source takes the n-th block of words from its shuffled documents, which
start over when they run out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alfaflow.llm.order import chunk_count, running_start
from alfaflow.llm.staging import stage

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 1024
LOOKUP_CELLS = 4096
SLOTS_PER_CHUNK = 65_536
# frac(i * phi) in two steps keeps full precision for i up to 2 ** 50.
GOLDEN = 0.6180339887498949
GOLDEN_2_20 = 0.31943065023422  # frac(2 ** 20 * phi)


def source_targets(sources: DataFrame, max_repeats: int) -> DataFrame:
    """Add ``target``: each source's share of all words by weight.

    ``sources`` has source_no, source_size and weight.  No target exceeds
    ``max_repeats`` times the source's own size; what is cut off goes to the
    others by weight.  In order of size by weight, the sources before some
    point are cut and those after it share the rest.  The share per weight is
    greatest at that point, so one sorted pass over the short table of sources
    finds all targets.
    """
    cap = F.col("source_size") * max_repeats
    order = Window.orderBy(cap / F.col("weight"), "source_no")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0)))
             / F.sum("weight").over(after))
    return (sources.withColumn("_level", level).withColumn("_level", F.max("_level").over(everything))
            .withColumn("target", F.least(cap.cast("double"), F.col("_level") * F.col("weight")))
            .drop("_level"))


def _slots(sources: DataFrame, block_words: int) -> DataFrame:
    """Slots of the mix: slot, source_no and the block it takes."""
    spark = sources.sparkSession
    sources = sources.withColumn("_blocks", F.ceil(F.col("words") / block_words)).where("_blocks > 0")
    share = F.sum("_blocks").over(Window.orderBy("source_no")) / F.sum("_blocks").over(Window.partitionBy())
    bounds = (sources.withColumn("_high", share)
              .withColumn("_low", F.coalesce(F.lag("_high").over(Window.orderBy("source_no")), F.lit(0.0)))
              .select("source_no", "_blocks", "_low", "_high", F.explode(F.sequence(
                  F.floor(F.col("_low") * LOOKUP_CELLS), F.floor(F.col("_high") * LOOKUP_CELLS))).alias("_cell")))
    total = sources.agg(F.sum("_blocks")).first()[0] or 0
    high, low = F.shiftright("slot", 20), F.col("slot").bitwiseAND(F.lit((1 << 20) - 1))
    points = (spark.range(total).toDF("slot")
              .withColumn("_point", (high * GOLDEN_2_20 % 1 + low * GOLDEN) % 1)
              .withColumn("_cell", F.floor(F.col("_point") * LOOKUP_CELLS)))
    drawn = (points.join(bounds, "_cell").where("_point >= _low AND _point < _high")
             .select("slot", "source_no", "_blocks", F.lit(1).alias("_one"),
                     F.expr(f"slot div {SLOTS_PER_CHUNK}").alias("_chunk")))
    ranked = running_start(drawn, ["source_no"], "_chunk", ["slot"], "_one", "block")
    # The points miss a source's exact number of blocks by a few: surplus
    # slots go, and missing blocks follow at the end of the mix.
    got = drawn.groupBy("source_no").count()
    missing = (sources.join(got, "source_no", "left")
               .withColumn("_got", F.coalesce("count", F.lit(0))).where("_got < _blocks")
               .select("source_no", F.explode(F.sequence("_got", F.col("_blocks") - 1)).alias("block"))
               .select((F.lit(total) + F.col("block")).alias("slot"), "source_no", "block"))
    return ranked.where("block < _blocks").select("slot", "source_no", "block").union(missing)


def mix(rows: DataFrame, sources: DataFrame, max_repeats: int = 3, block_words: int = BLOCK_WORDS,
        seed: int = 11) -> DataFrame:
    """The mix as pieces of documents: slot, row, copy, first_word and words.

    ``rows`` has row (unique), source_no and size in words; ``sources`` has
    source_no, source_size and target.  Pieces of one slot follow one another
    by (copy, row order in the source).  A source gives exactly its rounded
    target.  The same input gives the same mix.
    """
    sources = sources.withColumn("words", F.round("target").cast("long"))
    key = F.xxhash64(F.lit(seed), "row")
    chunks = chunk_count(rows.count())
    placed = running_start(rows.withColumns({"_key": key, "_chunk": F.pmod(key, F.lit(chunks))}),
                           ["source_no"], "_chunk", ["_key", "row"], "size", "_start")
    copies = (placed.where("size > 0").join(sources.drop("size"), "source_no")
              .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
              .withColumn("_from", F.col("_start") + F.col("copy") * F.col("source_size"))
              .withColumn("_to", F.least(F.col("_from") + F.col("size"), "words"))
              .where("_from < _to"))
    pieces = (copies.withColumn("block", F.explode(F.expr(
                  f"sequence(_from div {block_words}, (_to - 1) div {block_words})")))
              .withColumn("_begin", F.greatest("_from", F.col("block") * block_words))
              .withColumn("_end", F.least("_to", (F.col("block") + 1) * block_words)))
    return pieces.join(_slots(sources, block_words), ["source_no", "block"]).select(
        "slot", "row", "copy", (F.col("_begin") - F.col("_from")).alias("first_word"),
        (F.col("_end") - F.col("_begin")).alias("words"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """How much of each document a mix of all sources takes.

    Sources in order of code points, null last, weigh ``weights`` in turn.
    Returns doc_id, size (words; none in a null text), source_size, target
    (the source's) and taken (words the mix takes, repeats counted).  Texts
    without words take no part and have taken 0; repeated rows count as
    documents of their own; an empty table gives an empty result.  ``slots``
    tells where the document stands in the mix: the first slot of each time that
    it is taken, null if it is not.
    """
    rows = stage(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source",
                             F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
                 "sizes")
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    sources = (rows.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_no", turn)
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                  (F.col("source_no") - 1) % len(weights) + 1)))
    sources = stage(source_targets(sources, max_repeats), "sources")
    named = sources.select("source_no", F.col("source").alias("_source"))
    numbered = stage(rows.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("source", "_source"), "rows")
    taken = (mix(numbered.select("row", "source_no", "size"), sources.select("source_no", "source_size", "target"),
                 max_repeats).groupBy("row").agg(
                     F.sum("words").alias("taken"),
                     F.array_compact(F.array(*[F.min(F.when(F.col("copy") == i, F.col("slot")))
                                               for i in range(max_repeats)])).alias("slots")))
    return (numbered.join(taken, "row", "left").join(sources.drop("source", "weight"), "source_no")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "slots"))
