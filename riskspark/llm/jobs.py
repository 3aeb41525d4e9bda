"""Corpus jobs of ``(spark, folder)``: each applies one operator to a whole table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.llm import alignment, byte_bpe, decontamination, exact_dedup, language, near_dedup, quality, secrets, sharding, substring_dedup, toxicity
from riskspark.llm.labelled import with_labels
from riskspark.session import new_work_path
from riskspark.sources.tables import read_table

N_SHARDS = 16
# Digests in one bucket of the exact-duplicate index, about 80 MB.
DIGESTS_PER_BUCKET = 2_000_000

# Labelled documents of one fold in four are held out of every fit.
N_FOLDS, HELD_OUT_FOLD = 4, 2
TOXIC_FROM, GOOD_FROM = 0.3, 0.7

RANKS_FILE, PIECES_FILE = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"


def token_ranks(folder: str | None = None, name: str = RANKS_FILE) -> bytes:
    """Content of a tokenizer's file in ``folder``, by default the one TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def held_out() -> Column:
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(N_FOLDS))
    return fold == HELD_OUT_FOLD


def labelled_documents(spark: SparkSession, base_dir: str, label: str) -> DataFrame:
    """Texts and labels that a classifier may learn from."""
    labels = read_table(spark, base_dir, "labels").select("doc_id", label)
    return with_labels(read_table(spark, base_dir, "documents"), labels).filter(~held_out())


def shard_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deal all documents into 16 shards of equal row counts and equal source mixture.

    ``size`` is the length of the text in UTF-8 bytes plus one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, base_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.interleave(docs, N_SHARDS, "source", "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the row that stays of its group of equal texts."""
    docs = read_table(spark, base_dir, "documents")
    index = exact_dedup.DigestIndex(spark, new_work_path(spark, "digest-index"),
                                    12 + docs.count() // DIGESTS_PER_BUCKET)
    return exact_dedup.deduplicate(docs, index)


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their two-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, base_dir, "documents"), size=2, percent=80)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score, decision and offending spans of every document."""
    model = toxicity.fit(labelled_documents(spark, base_dir, "toxic"), "toxic")
    return toxicity.score(read_table(spark, base_dir, "documents"), model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "spans")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score and decision of every document."""
    model = quality.fit(labelled_documents(spark, base_dir, "quality"), "quality")
    return quality.score(read_table(spark, base_dir, "documents"), model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the bytes they decode to."""
    joined = F.array_join(F.col("ids").cast("array<string>"), " ")
    return byte_bpe.round_trip(read_table(spark, base_dir, "documents"), token_ranks()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(joined, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main language of every document, learned from those whose language is known."""
    docs = read_table(spark, base_dir, "documents")
    model = language.fit(docs.filter(~held_out()), "lang")
    return language.identify(docs, model).select(
        "doc_id", held_out().alias("held_out"), F.col("language").alias("lang_pred"), F.col("share").alias("score"), "spans")


def token_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where two tokenizers cut every document alike, and how usual its token pairs are in the corpus."""
    aligned = alignment.align(read_table(spark, base_dir, "documents"), token_ranks(), token_ranks(name=PIECES_FILE))
    return alignment.with_link_support(aligned.select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links",
        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"), "links"))


def benchmark_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words and benchmark items that every document shares with the benchmark."""
    found = decontamination.contamination(
        read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts per known shape, and all spans as text."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    shaped = F.filter("spans", lambda s: s["kind"] != secrets.FOUND_AS)
    return secrets.find_secrets(read_table(spark, base_dir, "documents")).select(
        "doc_id", *map(count, secrets.SHAPES), F.sha2(written(shaped), 256).alias("base_sha256"),
        written("spans").alias("spans"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the 50-word passages that earlier ones have."""
    return substring_dedup.remove_repeated_passages(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
