"""A transaction table that takes corrections: one row per transaction, updated in place."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.session import new_work_path
from riskspark.sources.tables import TXN_COLUMNS

ROWS_PER_PART = 2_000_000


def latest_lines(lines: DataFrame) -> DataFrame:
    """The line that counts for each TransactionId: that of the last file, then the last line in it."""
    last = F.max_by(F.struct(*TXN_COLUMNS), F.struct("drop_file", "line_no"))
    return lines.where(F.col("TransactionId").isNotNull()).groupBy(
        F.col("TransactionId").alias("_id")).agg(last.alias("row")).select("row.*")


@dataclass
class TransactionStore:
    """Parquet table split into ``parts`` folders by a hash of the TransactionId.

    ``origin`` tells how each row came in: 'log' at the start, 'new' or
    'correction' by a later line.
    """

    spark: SparkSession
    path: str
    parts: int

    @classmethod
    def create(cls, txns: DataFrame, path: str) -> "TransactionStore":
        """A new store of ``txns``; repeated rows of a TransactionId are copies, and one stays."""
        store = cls(txns.sparkSession, path, 8 + txns.count() // ROWS_PER_PART)
        store._write(txns.select(*TXN_COLUMNS).dropDuplicates(["TransactionId"]).withColumn("origin", F.lit("log")),
                     "errorifexists")
        return store

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path).select(*TXN_COLUMNS, "origin")

    def merge(self, lines: DataFrame) -> None:
        """Apply valid drop lines: each replaces the whole row of its TransactionId or adds one.

        Only parts that a line belongs to are read and rewritten.  The merged
        parts are complete on disk before the first old one is replaced, and
        applying the same lines again gives the same rows, so a run that was
        stopped is simply repeated.
        """
        staged, merged = new_work_path(self.spark, "drop-lines"), new_work_path(self.spark, "merged-parts")
        latest_lines(lines).withColumn("part", self._part()).write.parquet(staged)
        new = self.spark.read.parquet(staged)
        # At most one number per part of the table.
        touched = [row["part"] for row in new.select("part").distinct().collect()]
        if not touched:
            return
        old = self.spark.read.parquet(self.path).where(F.col("part").isin(touched))
        both = old.select(F.col("TransactionId").alias("_id"), F.struct(*TXN_COLUMNS).alias("old"), "origin").join(
            new.select(F.col("TransactionId").alias("_id"), F.struct(*TXN_COLUMNS).alias("new")), "_id", "full")
        origin = F.when(F.col("new").isNull(), F.col("origin")).when(F.col("old").isNull(), "new").otherwise("correction")
        both.select(F.coalesce("new", "old").alias("row"), origin.alias("origin")).select(
            "row.*", "origin").write.parquet(merged)
        self._write(self.spark.read.parquet(merged), "overwrite")

    def changed_customers(self, lines: DataFrame) -> DataFrame:
        """Customers (``CustomerId``) who would gain, lose or see altered a transaction by merging ``lines``."""
        new = latest_lines(lines).select(F.col("TransactionId").alias("_id"), F.struct(*TXN_COLUMNS).alias("new"))
        old = self.read().select(F.col("TransactionId").alias("_id"), F.struct(*TXN_COLUMNS).alias("old"))
        changed = new.join(old, "_id", "left").where(~F.col("new").eqNullSafe(F.col("old")))
        return changed.select(F.explode(F.array("new.CustomerId", "old.CustomerId")).alias("CustomerId")).where(
            F.col("CustomerId").isNotNull()).distinct()

    def _part(self):
        return F.pmod(F.xxhash64("TransactionId"), F.lit(self.parts)).cast("int")

    def _write(self, rows: DataFrame, mode: str) -> None:
        (rows.withColumn("part", self._part()).repartition("part").write.mode(mode)
         .option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(self.path))
