"""How far each feature has moved between two periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.operators.quantiles import bucket_of, quantiles_to_driver
from riskspark.session import staged

TENTHS = [i / 10 for i in range(1, 10)]


def feature_drift(earlier: DataFrame, later: DataFrame, numeric: list[str], text: list[str]) -> DataFrame:
    """Per feature: ``groups``, how many groups have rows, and ``drift``, 0 where both periods look alike.

    A text feature's groups are its values, a numeric one's lie between the
    tenths of the earlier period; nulls are a group of their own.  Drift is the
    sum over groups of the difference of both periods' shares times the log of
    their ratio, with half a row added to each count.  Both periods are read
    once, to count equal values; tenths and groups come from these counts.
    """
    def part(c: str, x: Column, word: Column) -> Column:
        return F.struct(F.lit(c).alias("feature"), x.cast("double").alias("x"), word.cast("string").alias("word"))

    numbers = {c: F.col(c).cast("double") for c in numeric}
    placed = F.explode(F.array(*[part(c, F.when(~F.isnan(x), x), F.lit(None)) for c, x in numbers.items()],
                               *[part(c, F.lit(None), F.col(c)) for c in text]))
    rows = earlier.select(F.lit(1).alias("first"), placed.alias("v")).unionByName(
        later.select(F.lit(0).alias("first"), placed.alias("v")))
    values = staged(rows.groupBy("v.feature", "v.x", "v.word").agg(
        F.sum("first").alias("before"), (F.count(F.lit(1)) - F.sum("first")).alias("after")), "feature-values")
    tenths = quantiles_to_driver(values.where("x IS NOT NULL AND before > 0").select(
        F.col("feature").alias("series"), "x", F.col("before").alias("c")), TENTHS)
    # One row per feature: broadcast.
    edges = F.broadcast(earlier.sparkSession.createDataFrame(
        [(c, sorted({round(v, 6) for v in tenths.get(c, [])})) for c in numeric], "feature string, edges array<double>"))
    group = F.when(F.col("x").isNotNull(), bucket_of(F.round("x", 6), F.col("edges"), len(TENTHS) + 1).cast("string"))
    counts = values.join(edges, "feature", "left").groupBy("feature", F.coalesce(group, "word").alias("group")).agg(
        F.sum("before").alias("before"), F.sum("after").alias("after"))
    totals = counts.groupBy(F.col("feature").alias("of")).agg(
        F.sum("before").alias("all_before"), F.sum("after").alias("all_after"))
    a = (F.col("before") + 0.5) / (F.col("all_before") + 0.5)
    b = (F.col("after") + 0.5) / (F.col("all_after") + 0.5)
    # One row per feature: broadcast.
    return counts.join(F.broadcast(totals), F.col("feature") == F.col("of")).groupBy("feature").agg(
        F.count(F.lit(1)).alias("groups"), F.sum((b - a) * F.log(b / a)).alias("drift"))
