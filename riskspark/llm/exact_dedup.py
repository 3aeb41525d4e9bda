"""Exact deduplication against a persistent, bucketed index of text digests."""

from __future__ import annotations

import hashlib
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.llm.staging import staged


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and all else unchanged; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


class DigestIndex:
    """The digests of all texts seen so far, each with the id of the row that stays.

    A table at ``path``, bucketed and sorted by digest: a batch of new digests
    meets it in a sort-merge join that reads the index in place, without
    shuffling what was stored before.  Batches only append.  Opening the same
    path again, also from another session, continues the same index; keep
    ``n_buckets`` and ``key_type`` then.
    """

    def __init__(self, spark: SparkSession, path: str, n_buckets: int, key_type: str = "bigint"):
        self.spark, self.n_buckets = spark, n_buckets
        self.table = f"digest_index_{hashlib.md5(path.encode()).hexdigest()}"
        spark.sql(f"""CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, owner {key_type})
                      USING parquet CLUSTERED BY (digest) SORTED BY (digest)
                      INTO {n_buckets} BUCKETS LOCATION '{path}'""")

    def stored(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, groups: DataFrame) -> None:
        """Store the (digest, owner) rows whose digest is new to the index."""
        new = groups.join(self.stored().select("digest").hint("merge"), "digest", "left_anti")
        # The anti-join reads the index that this write extends, so it ends first.
        (staged(new.select("digest", "owner"), "new-digests").repartition(self.n_buckets, "digest")
         .write.insertInto(self.table))


def deduplicate(df: DataFrame, index: DigestIndex, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Match every row against the index and against the rows of its own batch.

    Texts are equal when identical after lower-casing A-Z.  A text already in
    the index is a copy of the row stored there; among equal new texts the row
    with the largest ``key`` stays and enters the index.  Returns one row per
    input row: ``key, keep_id, group_size`` (equal rows in this batch),
    ``kept, text_sha256`` (lowercase hex).

    Null texts count as empty.  Rows that repeat both key and text are kept or
    dropped together, as are the rows of a group without any key, which stay
    (``keep_id`` null).  An empty batch leaves the index as it is.  Other
    columns are not looked at.

    Rows are counted per digest before they meet their group, and that join
    may split a digest over tasks, so one text may make up most of the batch.
    """
    rows = staged(df.select(df[key].alias("key"), F.unhex(F.sha2(normalised(df[text]), 256))
                            .alias("digest")), "digests")
    groups = staged(rows.groupBy("digest").agg(F.max("key").alias("owner"),
                                               F.count(F.lit(1)).alias("group_size")), "groups")
    index.append(groups)
    owned = staged(groups.drop("owner").join(index.stored().hint("merge"), "digest"), "owned")
    return rows.join(owned, "digest").select(
        F.col("key").alias(key), F.col("owner").alias("keep_id"), "group_size",
        F.col("key").eqNullSafe(F.col("owner")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
