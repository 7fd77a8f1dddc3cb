"""From raw documents to packed training sequences.

Each stage is ``stage(spark, docs, source_dir) -> DataFrame`` and works on what
the stage before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alfaflow.llm import language, mixing, packing, repeats, simhash
from alfaflow.llm.jobs import SEQUENCE_TOKENS, read
from alfaflow.llm.staging import stage
from alfaflow.llm.tokens import tokenizer_path


def _beside(docs: DataFrame, own: list[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``step`` to the columns ``own``; the others travel in one column, so
    that none is taken for a result of the step."""
    others = [c for c in docs.columns if c not in own]
    if not others:
        return step(docs).select(*docs.columns)
    done = step(docs.select(*own, F.struct(*[F.col(f"`{c}`") for c in others]).alias("_others")))
    return done.select(*[F.col(c) if c in own else F.col(f"_others.`{c}`") for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: null texts and texts
    without a letter.

    Without any labelled text to learn from, every text with a letter stays.
    """
    profiles = language.learn_profiles(docs)
    if not profiles.languages:
        return docs.where(language.has_letter("text"))
    known = F.col("lang_pred") != language.UNKNOWN
    return _beside(docs, ["text"], lambda text: language.predict_languages(text, profiles).where(known))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of each group of near-duplicates keep the document with the least id.

    Rows that repeat a doc_id leave one row.
    """
    groups = simhash.near_duplicates(docs, words=3, max_bits=2)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_kept"))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi").dropDuplicates(["doc_id"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages of 50 bytes and more that an earlier document has."""
    def cut(own: DataFrame) -> DataFrame:
        left = repeats.remove_repeats(own, match=50, as_text=True).withColumnRenamed("kept", "text")
        return left.withColumn("n_chars", F.length("text").cast("long"))
    return _beside(docs, ["doc_id", "text", "n_chars"], cut)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target shares.

    A document stands once for each time the mix takes words from it, in the
    order of the mix.
    """
    taken = mixing.mixed_documents(docs, weights=(1, 2, 3), max_repeats=3).where("taken > 0")
    places = taken.groupBy(F.col("doc_id").alias("_doc")).agg(F.max_by("slots", F.size("slots")).alias("_slots"))
    return (docs.join(places, F.col("doc_id").eqNullSafe(F.col("_doc")))
            .select(*(F.col(f"`{c}`") for c in docs.columns), F.explode("_slots").alias("_slot"))
            .repartitionByRange("_slot").sortWithinPartitions("_slot").drop("_slot"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 2048 tokens."""
    pieces = stage(packing.token_pieces(docs, tokenizer_path("byte_bpe_50k.json"), SEQUENCE_TOKENS, 0), "pieces")
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")),
                        SEQUENCE_TOKENS)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("repeated passage removal", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a source folder."""
    docs = read(spark, source_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
