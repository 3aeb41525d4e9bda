"""Intermediate tables on the shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskspark.session import new_work_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared working folder and read it back.

    Cuts the lineage: a lost executor costs a re-read of files that every
    machine can reach, not a recomputation of what came before.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
