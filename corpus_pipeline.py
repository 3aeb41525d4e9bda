"""From raw documents to training tokens: filter, deduplicate, decontaminate, encode.

``STAGES`` lists the steps.  Each takes (spark, docs, folder) and returns what
is left of ``docs``; its result is written as Parquet and read again before the
next step.  ``folder`` holds the other tables: ``labels`` and ``benchmark``.
Rows without a doc_id pass every filter; an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.llm import byte_bpe, decontamination, exact_dedup, jobs, near_dedup, toxicity
from riskspark.llm.staging import staged
from riskspark.session import new_work_path
from riskspark.sources.tables import read_table


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``rejected``."""
    return docs.join(staged(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that a model of the labelled ones finds toxic."""
    model = toxicity.fit(jobs.labelled_documents(spark, base_dir, "toxic"), "toxic")
    return without(docs, toxicity.score(docs, model).filter(F.col("score") >= jobs.TOXIC_FROM))


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each text."""
    index = exact_dedup.DigestIndex(spark, new_work_path(spark, "digest-index"),
                                    12 + docs.count() // jobs.DIGESTS_PER_BUCKET)
    return without(docs, exact_dedup.deduplicate(docs, index).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return without(docs, near_dedup.near_duplicates(docs).filter("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    return decontamination.decontaminated(docs, read_table(spark, base_dir, "benchmark")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each document, with the digest of the bytes they decode to."""
    return byte_bpe.round_trip(docs, jobs.token_ranks()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` in a folder."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
