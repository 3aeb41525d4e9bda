"""Proportional stratified interleaving of a corpus into training shards."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskspark.llm.staging import staged


def _ranked(rows: DataFrame, within: list[str], share: str, order: list[str],
            n_buckets: int) -> DataFrame:
    """Add ``rank`` (from 0) and ``total`` of each row within its group.

    ``share`` is a number in [0, 1] that never falls along ``order``.  Rows are
    numbered inside narrow slices of it, and each slice starts where the counts
    of the earlier ones end, so a group holding a third of all rows is spread
    over many tasks.
    """
    rows = rows.withColumn("slice", F.least(
        F.floor(F.col(share) * n_buckets), F.lit(n_buckets - 1)))
    keys = [*within, "slice"]
    group = Window.partitionBy(*within)
    starts = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("size"))
              .withColumn("start", F.sum("size").over(group.orderBy("slice")) - F.col("size"))
              .withColumn("total", F.sum("size").over(group)).drop("size"))
    number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (rows.join(starts, keys)
            .withColumn("rank", F.col("start") + number - 1).drop("start", "slice"))


def interleave(df: DataFrame, n_shards: int, stratum: str, key: str, seed: int = 17) -> DataFrame:
    """Deal rows into shards that each hold the corpus mixture of ``stratum``.

    Rows of a stratum are shuffled by a seeded hash of ``key`` and ranked; the
    fractional rank (position divided by the stratum's size) orders all strata
    together, and that order is cut into ``n_shards`` runs whose sizes differ
    by one row at most.  A stratum's ranks are shifted by a fixed fraction of a
    step, so that many tiny strata do not meet in the middle shard.

    Returns every row with its columns plus ``shard`` and ``slot`` (gapless
    from 0 within the shard, in shuffled order); input columns of these names
    are replaced.  A null stratum is a stratum of its own, null and repeated
    keys are dealt like any others, and an empty input gives an empty result.
    Select narrow columns first: all that is passed in gets shuffled.
    """
    spark = df.sparkSession
    kept = [c for c in df.columns if c not in ("shard", "slot")]
    n_rows = df.count()
    n_buckets = 2 * math.isqrt(n_rows) + 1
    spread = lambda *cols: F.xxhash64(*cols) / F.lit(2.0 ** 64) + 0.5
    group = F.concat(F.lit("="), F.col(stratum).cast("string"))
    rows = df.select(F.struct(*[df[c] for c in kept]).alias("row"),
                     F.coalesce(group, F.lit("")).alias("stratum"),
                     spread(F.lit(seed), df[key]).alias("shuffled"),
                     F.xxhash64(*[df[c] for c in kept]).alias("tie"))
    placed = _ranked(rows, ["stratum"], "shuffled", ["shuffled", "tie"], n_buckets)
    placed = staged(placed.select(
        "row", "stratum", "tie",
        ((F.col("rank") + spread(F.lit(seed), F.col("stratum"))) / F.col("total")).alias("share")),
        "interleave")
    ordered = _ranked(placed, [], "share", ["share", "stratum", "tie"], n_buckets)
    total = max(n_rows, 1)
    shard = F.expr(f"int(rank * {n_shards} div {total})")
    first = F.expr(f"(shard * {total}L + {n_shards - 1}) div {n_shards}")
    return (ordered.withColumn("shard", shard)
            .select("row.*", "shard", (F.col("rank") - first).alias("slot")))
