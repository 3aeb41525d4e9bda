"""Incremental ingest of CSV drop files as they land.

New files under the landing folder are picked up per micro-batch, read
whole (so line numbers are exact), parsed and validated with the batch
ingest rules, and written per batch id: valid rows to the typed table,
rejected lines to the quarantine.  The checkpoint records which files were
processed, so a restart skips none and reads none twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskspark.sources import csv_drops
from riskspark.sources.tables import TXN_SCHEMA
from riskspark.streaming.sinks import read_batches, run_available


def run_csv_ingest_stream(spark: SparkSession, landing: str, out: str, quarantine: str,
                          checkpoint: str, files_per_batch: int = 100,
                          root: str | None = None) -> DataFrame:
    """Ingest every CSV file landed so far; returns the typed table written."""
    files = (spark.readStream.format("text").option("wholetext", "true")
             .option("maxFilesPerTrigger", files_per_batch).option("pathGlobFilter", "*.csv")
             .load(landing)
             .select(F.input_file_name().alias("path"), F.col("value").alias("content")))
    root_name = root or landing

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = csv_drops.lines_of_files(batch, root_name)
        classified = csv_drops.classify_lines(lines).persist()
        csv_drops.valid_rows(classified).write.mode("overwrite").parquet(
            os.path.join(out, f"batch={batch_id}"))
        csv_drops.rejected_rows(classified).write.mode("overwrite").parquet(
            os.path.join(quarantine, f"batch={batch_id}"))
        classified.unpersist()

    run_available(files.writeStream.foreachBatch(handle), checkpoint)
    schema = StructType(list(TXN_SCHEMA.fields)).add("drop_file", "string").add("line_no", "long")
    return read_batches(spark, out, schema).drop("batch")
