"""Joining a large fact table to a fitted lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Facts of one key that are joined together; a key with more is dealt over several tasks.
ROWS_PER_KEY = 50_000


def lookup_join(facts: DataFrame, lookup: DataFrame, on, how: str = "left") -> DataFrame:
    """Join ``facts`` to a lookup table; Spark ships the lookup if its bytes allow.

    Adaptive execution measures the lookup before it chooses, and splits hot
    keys where both sides are shuffled.
    """
    return facts.join(lookup, on=on, how=how)


def spread_lookup_join(facts: DataFrame, lookup: DataFrame, on: str, size: str) -> DataFrame:
    """Left-join ``lookup``, whose column ``size`` tells about how many facts each key has.

    The lookup row of a key with many facts is repeated, and each of the facts
    goes to one of the copies, so no task grows with the most frequent key.
    Facts without a key are spread too, as they match nothing.
    """
    copies = F.greatest(F.ceil(F.col(size) / ROWS_PER_KEY), F.lit(1)).cast("long")
    # At most one row per ROWS_PER_KEY facts: broadcast.
    large = lookup.where(F.col(size) > ROWS_PER_KEY).select(on, copies.alias("_copies"))
    place = F.pmod(F.xxhash64(*facts.columns), F.when(F.col(on).isNull(), F.lit(1000)).otherwise(F.coalesce("_copies", F.lit(1))))
    dealt = facts.join(F.broadcast(large), on, "left").withColumn("_copy", place).drop("_copies")
    repeated = lookup.withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("long"), copies - 1)))
    return dealt.join(repeated, [on, "_copy"], "left").drop("_copy")
