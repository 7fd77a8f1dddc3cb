"""The corpus operators applied to whole tables.

Every job is ``job(spark, source_dir) -> DataFrame``; ``source_dir`` holds the
tables as ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alfaflow.llm import language, mixing, packing, personal, planes, projections, quality, repeats, sharding, simhash
from alfaflow.llm.staging import scratch_path, stage
from alfaflow.llm.tokens import tokenizer_path

SEQUENCE_TOKENS = 2048


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One table of a source folder, which any Spark file system may hold."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


def uniform_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shuffle all documents uniformly into 8 shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    return sharding.shard_rows(read(spark, source_dir, "documents"), shards=8).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def vector_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding at cosine 0.95."""
    return projections.near_duplicate_vectors(read(spark, source_dir, "embeddings"), least=0.95)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labels."""
    docs = read(spark, source_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    profiles = language.learn_profiles(docs.where(~held_out))
    return language.predict_languages(docs, profiles).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What remains of every document without passages of 50 bytes that an
    earlier document has."""
    return repeats.remove_repeats(read(spark, source_dir, "documents").select("doc_id", "text"), match=50).select(
        "doc_id", "n_bytes",
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2, 3 in turn, takes from
    every document."""
    return mixing.mixed_documents(read(spark, source_dir, "documents"), weights=(1, 2, 3), max_repeats=3)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels."""
    docs = read(spark, source_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    vectors = stage(quality.document_vectors(docs, quality.learn_word_vectors(docs)), "document-vectors")
    network = quality.train_on_labels(vectors, read(spark, source_dir, "labels").where(~held_out))
    return quality.score_quality(vectors, network).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every document by 64-bit SimHash of 3-word
    shingles, at most 2 bits apart."""
    return simhash.near_duplicates(read(spark, source_dir, "documents"), words=3, max_bits=2)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048 tokens."""
    docs = read(spark, source_dir, "documents")
    pieces = stage(packing.token_pieces(docs, tokenizer_path("byte_bpe_50k.json"), SEQUENCE_TOKENS, 0), "pieces")
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")),
                        SEQUENCE_TOKENS)


def token_id_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as byte-plane token files and report what they
    hold when read back."""
    files = planes.write_token_files(read(spark, source_dir, "documents"), scratch_path(spark, "planes"),
                                     tokenizer_path("word_bpe_49k.json"), end_id=2)
    return planes.read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of what the fixed
    patterns find, and all spans, those of the boosted trees included."""
    docs = read(spark, source_dir, "documents")
    found = personal.find_personal_data(docs, personal.learn_detector(docs))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    rank = {kind: F.lit(i) for i, kind in enumerate(personal.KINDS)}
    order = F.create_map(*[x for kind, i in rank.items() for x in (F.lit(kind), i)])
    both = F.array_sort(F.transform(F.concat("fixed", "added"), lambda s: F.struct(
        s["start"].alias("start"), order[s["kind"]].alias("order"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return found.select("doc_id", *map(count, personal.KINDS), F.sha2(listed(F.col("fixed")), 256).alias("base_sha256"),
                        listed(both).alias("spans"))
