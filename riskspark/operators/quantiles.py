"""Exact quantiles with linear interpolation, computed without one big task.

Spark's exact ``percentile`` keeps every value of a group in one task's
memory.  Here values are first collapsed to (value, count), spread over
range buckets whose bounds come from an approximate quantile pass, and only
the few buckets that hold a wanted rank are sorted.  Every step is a
distributed aggregate; what reaches the driver is bounded by the number of
series times the number of buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskspark.session import staged

DEFAULT_BUCKETS = 256


def long_series(df: DataFrame, columns: dict[str, object]) -> DataFrame:
    """Stack ``{series name: column expression}`` into (series, x) rows.

    Nulls and NaN are dropped; values become doubles.
    """
    parts = [F.struct(F.lit(name).alias("series"), F.col(c).cast("double").alias("x")
                      if isinstance(c, str) else c.cast("double").alias("x"))
             for name, c in columns.items()]
    stacked = df.select(F.explode(F.array(*parts)).alias("s")).select("s.series", "s.x")
    return stacked.where(F.col("x").isNotNull() & ~F.isnan("x"))


def value_counts(series: DataFrame) -> DataFrame:
    """How often each value of each series occurs, as (series, x, c) in the working folder.

    Quantiles, moments, whiskers and bins depend on nothing else, so their
    passes read this table and not the rows.
    """
    return staged(series.groupBy("series", "x").agg(F.count(F.lit(1)).alias("c")), "value-counts")


def bucket_of(x: Column, bounds: Column, buckets: int = DEFAULT_BUCKETS) -> Column:
    """How many of fewer than ``buckets`` ascending ``bounds`` lie below ``x``.

    Found by halving, as a look at every bound for every value would cost
    more than all other steps together.
    """
    steps = F.array(*[F.lit(2 ** i) for i in reversed(range(buckets.bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda found, step: F.when(
        F.get(bounds, found + step - 1) < x, found + step).otherwise(found))


def moments(counts: DataFrame) -> DataFrame:
    """Size, range, mean and spread of each series in a table of :func:`value_counts`.

    Returns (series, n, min, max, mean, std, m2, g1, g2): ``std`` of a sample,
    null for one value; ``m2``, ``g1`` and ``g2`` the population's variance,
    skewness and excess kurtosis, the last two null without variance.
    Deviations are taken from the mean in a second pass, so large values with
    a small spread keep their digits.
    """
    x, c = F.col("x"), F.col("c")
    centres = counts.groupBy("series").agg(
        F.sum("c").alias("n"), F.min("x").alias("min"), F.max("x").alias("max"),
        (F.sum(x * c) / F.sum("c")).alias("mean"))
    # A constant is its own mean, without rounding.
    centres = centres.withColumn("mean", F.when(F.col("min") == F.col("max"), F.col("min")).otherwise(F.col("mean")))
    off = x - F.col("mean")
    sums = counts.join(F.broadcast(centres), "series").groupBy("series", "n", "min", "max", "mean").agg(
        F.sum(c * off * off).alias("s2"), F.sum(c * off * off * off).alias("s3"),
        F.sum(c * off * off * off * off).alias("s4"))
    n, m2 = F.col("n"), F.col("m2")
    return sums.withColumn("m2", F.col("s2") / n).select(
        "series", "n", "min", "max", "mean", F.when(n > 1, F.sqrt(F.col("s2") / (n - 1))).alias("std"), "m2",
        F.when(m2 > 0, F.col("s3") / n / F.pow(m2, F.lit(1.5))).alias("g1"),
        F.when(m2 > 0, F.col("s4") / n / (m2 * m2) - 3).alias("g2"))


def exact_quantiles(series: DataFrame, probs: list[float],
                    buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Linear-interpolated quantiles of each series.

    ``series`` holds (series, x) rows without nulls, or their
    :func:`value_counts` where the caller needs those too.  Returns
    (series, q, value, n); the value at level q sits at 0-based rank
    h = (n - 1) q, interpolated between ranks floor(h) and ceil(h) as
    ``v_lo + (h - floor(h)) * (v_hi - v_lo)``.
    """
    counts = series if "c" in series.columns else value_counts(series)
    splits = [i / buckets for i in range(1, buckets)]
    # Kept in a file: computed anew, approximate bounds could differ between passes.
    bounds = (counts.groupBy("series")
              .agg(F.array_sort(F.array_distinct(
                  F.percentile_approx("x", splits, 10 * buckets))).alias("bounds")))
    bounds = staged(bounds, "bucket-bounds")
    bucketed = (counts.join(F.broadcast(bounds), "series")
                .select("series", "x", "c",
                        bucket_of(F.col("x"), F.col("bounds"), buckets).alias("bucket")))
    per_bucket = bucketed.groupBy("series", "bucket").agg(F.sum("c").alias("bc"))
    w = Window.partitionBy("series").orderBy("bucket")
    # One row per series: n and the start rank of every bucket (at most
    # ``buckets`` entries).
    starts = (per_bucket
              .withColumn("start", F.sum("bc").over(w) - F.col("bc"))
              .groupBy("series")
              .agg(F.sum("bc").alias("n"),
                   F.array_sort(F.collect_list(F.struct("start", "bucket"))).alias("starts")))
    levels = F.array(*[F.lit(float(p)) for p in probs])
    targets = (starts
               .select("series", "n", "starts", F.posexplode(levels).alias("qi", "q"))
               .withColumn("h", (F.col("n") - 1).cast("double") * F.col("q"))
               .withColumn("lo", F.floor("h").cast("long"))
               .withColumn("hi", F.ceil("h").cast("long")))
    ranks = (targets
             .select("series", "starts", F.explode(F.array_distinct(F.array("lo", "hi"))).alias("rank"))
             .withColumn("bucket", F.element_at(
                 F.filter("starts", lambda s: s["start"] <= F.col("rank")), -1)["bucket"])
             .withColumn("start", F.element_at(
                 F.filter("starts", lambda s: s["start"] <= F.col("rank")), -1)["start"])
             .drop("starts"))
    wanted = ranks.select("series", "bucket").distinct()
    wb = Window.partitionBy("series", "bucket").orderBy("x")
    located = (bucketed.join(F.broadcast(wanted), ["series", "bucket"], "left_semi")
               .withColumn("end", F.sum("c").over(wb))
               .withColumn("first", F.col("end") - F.col("c")))
    picked = (ranks.join(located, ["series", "bucket"])
              .where((F.col("rank") - F.col("start") >= F.col("first"))
                     & (F.col("rank") - F.col("start") < F.col("end")))
              .select("series", "rank", "x"))
    lo_v = picked.withColumnRenamed("rank", "lo").withColumnRenamed("x", "v_lo")
    hi_v = picked.withColumnRenamed("rank", "hi").withColumnRenamed("x", "v_hi")
    out = (targets.select("series", "qi", "q", "h", "lo", "hi", "n")
           .join(lo_v, ["series", "lo"]).join(hi_v, ["series", "hi"])
           .select("series", "q", "n",
                   (F.col("v_lo") + (F.col("h") - F.col("lo")) * (F.col("v_hi") - F.col("v_lo")))
                   .alias("value"), "qi"))
    return out


def quantile_table(series: DataFrame, probs: list[float], names: list[str],
                   buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Quantiles pivoted to one row per series with one column per level."""
    q = exact_quantiles(series, probs, buckets)
    return (q.groupBy("series")
            .agg(*[F.max(F.when(F.col("qi") == i, F.col("value"))).alias(n)
                   for i, n in enumerate(names)]))


def quantiles_to_driver(series: DataFrame, probs: list[float],
                        buckets: int = DEFAULT_BUCKETS) -> dict[str, list[float]]:
    """Quantiles as ``{series: [value per level]}``; bounded by series x levels."""
    out: dict[str, list[float]] = {}
    rows = exact_quantiles(series, probs, buckets).collect()
    for r in sorted(rows, key=lambda r: (r["series"], r["qi"])):
        out.setdefault(r["series"], []).append(r["value"])
    return out


# Ranks that a sketch may be off by, as a share of the values.
SKETCH_ERROR = 1 / 1000


def medians_outside(df: DataFrame, columns: list[str], part: Column | None = None,
                    parts: int = 1) -> list[list[float | None]]:
    """Exact median of each column over the rows outside each of ``parts`` parts; None without values.

    ``part`` numbers the part of a row from 0; without it all rows count.
    The median of several parts lies between the least and the greatest of
    their medians.  A sketch of each part gives these bounds, and only values
    between them are exchanged and sorted.
    """
    names = [f"x{i}" for i in range(len(columns))]
    x = [F.col(c).cast("double") for c in columns]
    rows = df.select((F.lit(-1) if part is None else part).alias("part"),
                     *[F.when(~F.isnan(v), v + 0.0).alias(name) for v, name in zip(x, names)])
    if not df.is_cached:
        rows = staged(rows, "median-values")
    levels = [0.5 - 2 * SKETCH_ERROR, 0.5 + 2 * SKETCH_ERROR]
    sketches = rows.groupBy("part").agg(*[F.percentile_approx(c, levels, round(1 / SKETCH_ERROR)) for c in names]).collect()
    bounds = {}
    for i in range(len(columns)):
        known = [sketch[i + 1] for sketch in sketches if sketch[i + 1] is not None]
        if known:
            bounds[i] = min(low for low, _ in known), max(high for _, high in known)
    found: list[list[float | None]] = [[None] * len(columns) for _ in range(parts)]
    if not bounds:
        return found
    sizes = rows.groupBy("part").agg(*[F.struct(
        F.count(names[i]), F.count_if(F.col(names[i]) < low), F.count_if(F.col(names[i]) <= high)).alias(names[i])
        for i, (low, high) in bounds.items()]).collect()
    # Ranks of the two middle values among those not below the lower bound.
    ranks = {}
    for i, (low, high) in bounds.items():
        ranks[i] = []
        for k in range(parts):
            n, below, up_to = (sum(size[names[i]][j] for size in sizes if size["part"] != k) for j in range(3))
            first, second = (n + 1) // 2, n // 2 + 1
            if n and not below < first <= second <= up_to:
                bounds[i] = low, high = float("-inf"), float("inf")
            ranks[i].append((n, below, first, second))
    near = []
    for i, (low, high) in bounds.items():
        if low == high:
            for k in range(parts):
                found[k][i] = low if ranks[i][k][0] else None
        else:
            near.append(F.when(F.col(names[i]).between(low, high), F.struct(F.lit(i).alias("i"), F.col(names[i]).alias("x"))))
    if not near:
        return found
    counts = rows.select("part", F.explode(F.array_compact(F.array(*near))).alias("near")).groupBy("near.i", "near.x").agg(
        *[F.count_if(F.col("part") != k).alias(f"c{k}") for k in range(parts)])
    upwards = Window.partitionBy("i").orderBy("x")
    ranked = counts.select("i", "x", *[F.sum(f"c{k}").over(upwards).alias(f"c{k}") for k in range(parts)])

    def wanted(k: int, which: int) -> Column:
        """Rank of a middle value within the bounds, by column number."""
        return F.get(F.array(*[F.lit(ranks[i][k][which] - (ranks[i][k][1] if bounds[i][0] > float("-inf") else 0))
                               if i in ranks else F.lit(0) for i in range(len(columns))]), F.col("i"))

    middle = ranked.groupBy("i").agg(*[
        F.min(F.when(F.col(f"c{k}") >= wanted(k, which), F.col("x"))) for k in range(parts) for which in (2, 3)])
    for i, *values in middle.collect():
        for k in range(parts):
            if ranks[i][k][0]:
                first, second = values[2 * k:2 * k + 2]
                found[k][i] = first if first == second else first + 0.5 * (second - first)
    return found
