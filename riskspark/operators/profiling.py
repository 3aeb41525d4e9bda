"""Exploratory profile of a transaction table, as tables.

Each function takes a transaction DataFrame and returns the table behind one
profile view.  Scalars that shape a later pass (ranges, quantile edges) are
computed first as small aggregates; nothing proportional to the row count
reaches the driver.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskspark.functions.calendar import DAY_NAMES, utc_date, utc_hour, utc_weekday
from riskspark.functions.numeric import round_half_even
from riskspark.operators.quantiles import long_series, moments, quantile_table, quantiles_to_driver, value_counts

CATEGORY_COLUMNS = ["ProductCategory", "ChannelId", "ProviderId", "PricingStrategy"]


def _value_as_text(df: DataFrame, name: str) -> Column:
    """A column as exact text; -0.0 and 0.0 become the same text."""
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        col = col + F.lit(0.0)
    return col.cast("string")


def _stack_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) rows, one per column of every row, value as text."""
    parts = [F.struct(F.lit(c).alias("column_name"), _value_as_text(df, c).alias("value"))
             for c in columns]
    return df.select(F.explode(F.array(*parts)).alias("s")).select("s.column_name", "s.value")


def _frequencies(df: DataFrame, columns: list[str], value: Column | None = None) -> DataFrame:
    """(column_name, n) for each distinct value of each column that is not null, with ``value`` if given.

    Every column is counted on its own, so a task holds the values of one column, not of all.
    """
    parts = [df.select(F.col(c).alias("value")).where(F.col("value").isNotNull()).groupBy("value").agg(
        F.count(F.lit(1)).alias("n")).select(F.lit(c).alias("column_name"), *([] if value is None else [value]), "n")
        for c in columns]
    return reduce(DataFrame.union, parts)


def column_overview(df: DataFrame) -> DataFrame:
    """Per column: SQL type, non-null count, exact distinct count; table shape on each row."""
    columns = df.columns
    per_column = _frequencies(df, columns).groupBy("column_name").agg(
        F.sum("n").alias("non_null"), F.count(F.lit(1)).alias("distinct_values"))
    # Row count comes from the same kind of partial aggregate, not a second scan.
    total = df.agg(F.count(F.lit(1)).alias("row_count"))
    types = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                               F.lit(f.dataType.simpleString()).alias("data_type"),
                               F.lit(i).alias("pos"))
                      for i, f in enumerate(df.schema.fields)])
    frame = total.select("row_count", F.explode(types).alias("t")).select(
        "t.column_name", "t.data_type", "t.pos", "row_count")
    return (frame.join(per_column, "column_name", "left")
            .select("column_name", "data_type",
                    F.coalesce("non_null", F.lit(0)).cast("long").alias("non_null"),
                    F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
                    F.col("row_count").cast("long").alias("row_count"),
                    F.lit(len(columns)).cast("int").alias("column_count"), "pos")
            .orderBy("distinct_values", "pos").drop("pos"))


def date_range(df: DataFrame, time_col: str = "TransactionStartTime") -> DataFrame:
    """First and last time and the whole days between them."""
    agg = df.agg(F.min(time_col).alias("first_time"), F.max(time_col).alias("last_time"))
    span = F.floor((F.unix_micros("last_time") - F.unix_micros("first_time"))
                   / F.lit(86_400_000_000)).cast("long")
    return agg.select("first_time", "last_time", span.alias("span_days"))


def entity_counts(df: DataFrame) -> DataFrame:
    """Exact distinct customers, accounts, products, categories, channels, providers; fraud rate."""
    cols = {"customers": "CustomerId", "accounts": "AccountId", "products": "ProductId",
            "categories": "ProductCategory", "channels": "ChannelId", "providers": "ProviderId"}
    return df.agg(*[F.count_distinct(c).alias(k) for k, c in cols.items()],
                  F.count(F.lit(1)).alias("rows"),
                  F.avg(F.col("FraudResult").cast("double")).alias("fraud_rate"))


def _for_each(df: DataFrame, names: list[str] | tuple[str, ...], table: DataFrame, key: str,
              counts: tuple[str, ...] = ()) -> DataFrame:
    """``table`` with a row for every name; one without values has nulls, and 0 for ``counts``."""
    every = df.agg(F.count(F.lit(1)).alias("_")).select(F.explode(F.array(*map(F.lit, names))).alias(key))
    return every.join(table, key, "left").fillna(0, subset=list(counts))


def describe_all(df: DataFrame) -> DataFrame:
    """pandas-style ``describe(include='all')`` as one row per column."""
    fields = df.schema.fields
    text_cols = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    num_cols = [f.name for f in fields if isinstance(f.dataType, T.NumericType)]
    time_cols = [f.name for f in fields if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))]
    order = {f.name: i for i, f in enumerate(fields)}
    spark = df.sparkSession
    parts = []
    if text_cols:
        per_value = _frequencies(df, text_cols, F.col("value"))
        # The smallest text among the most frequent ones.
        summary = per_value.groupBy("column_name").agg(
            F.sum("n").alias("count"), F.count(F.lit(1)).alias("unique"), F.max("n").alias("freq"),
            F.min(F.struct((-F.col("n")).alias("rank"), "value"))["value"].alias("top"))
        summary = _for_each(df, text_cols, summary, "column_name", ("count", "unique"))
        parts.append(summary.select(
            "column_name", F.col("count").cast("long"), F.col("unique").cast("long"), "top",
            F.col("freq").cast("long"),
            *[F.lit(None).cast("double").alias(c)
              for c in ["mean", "std", "min", "p25", "p50", "p75", "max"]]))
    numeric = {c: F.col(c) for c in num_cols}
    numeric.update({c: F.unix_micros(F.col(c)) / F.lit(1e6) for c in time_cols})
    if numeric:
        counts = value_counts(long_series(df, numeric))
        quarts = quantile_table(counts, [0.25, 0.5, 0.75], ["p25", "p50", "p75"])
        stats = (_for_each(df, list(numeric), moments(counts).join(quarts, "series"), "series", ("n",))
                 .select(F.col("series").alias("column_name"), F.col("n").cast("long").alias("count"),
                         F.lit(None).cast("long").alias("unique"),
                         F.lit(None).cast("string").alias("top"),
                         F.lit(None).cast("long").alias("freq"),
                         "mean",
                         F.when(F.col("series").isin(time_cols), F.lit(None).cast("double"))
                         .otherwise(F.col("std")).alias("std"),
                         "min", "p25", "p50", "p75", "max"))
        parts.append(stats)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    pos = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    return out.orderBy(pos[F.col("column_name")]).select(
        "column_name", "count", "unique", "top", "freq", "mean", "std",
        "min", "p25", "p50", "p75", "max")


def _bias_corrected(n: Column, g1: Column, g2: Column, m2: Column):
    skew = (F.when(n < 3, F.lit(None).cast("double"))
            .when(m2 == 0, F.lit(0.0))
            .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2)))
    kurt = (F.when(n < 4, F.lit(None).cast("double"))
            .when(m2 == 0, F.lit(0.0))
            .otherwise(((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))))
    return skew, kurt


def numeric_moments(df: DataFrame, columns: tuple[str, ...] = ("Amount", "Value")) -> DataFrame:
    """Summary with bias-corrected skewness and excess kurtosis (pandas' definitions)."""
    counts = value_counts(long_series(df, {c: c for c in columns}))
    m, q = moments(counts), quantile_table(counts, [0.25, 0.5, 0.75], ["p25", "p50", "p75"])
    n = F.col("n").cast("double")
    skew, kurt = _bias_corrected(n, F.col("g1"), F.col("g2"), F.col("m2"))
    return (_for_each(df, columns, m.join(q, "series"), "series", ("n",)).select(
        F.col("series").alias("column_name"), F.col("n").cast("long").alias("n"),
        "mean", "std", "min", "p25", "p50", "p75", "max",
        skew.alias("skewness"), kurt.alias("kurtosis")).orderBy("column_name"))


def _distribution_series(df: DataFrame) -> DataFrame:
    """The five (series, x) distributions shared by histograms and densities."""
    amount = F.col("Amount")
    rows = long_series(df, {
        "amount": amount,
        "value": F.col("Value"),
        "log_amount": F.when(amount > 0, F.log1p(amount)),
        "log_value": F.log1p(F.col("Value")),
    })
    per_customer = (df.where(F.col("CustomerId").isNotNull()).groupBy("CustomerId")
                    .agg(F.count(F.lit(1)).cast("double").alias("x"))
                    .select(F.lit("txns_per_customer").alias("series"), "x"))
    return rows.unionByName(per_customer)


HISTOGRAM_BINS = {"amount": 60, "value": 60, "log_amount": 60, "log_value": 60,
                  "txns_per_customer": 50}


def histograms(df: DataFrame, bins: dict[str, int] | None = None) -> DataFrame:
    """Equal-width bins over [min, max]; inner edges go up, the last bin holds max.

    Edges follow numpy: ``min + k * (max - min) / bins`` with the last edge
    exactly max, and each value is placed by comparison with its edges.
    """
    bins = bins or HISTOGRAM_BINS
    series = _distribution_series(df).where(F.col("series").isin(list(bins)))
    counted = value_counts(series)
    ranges = {r["series"]: (r["lo"], r["hi"]) for r in
              counted.groupBy("series").agg(F.min("x").alias("lo"), F.max("x").alias("hi")).collect()}
    specs = []
    for name, nb in bins.items():
        if name not in ranges:
            continue
        lo, hi = ranges[name]
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        specs.append((name, nb, lo, hi))
    if not specs:
        return series.sparkSession.createDataFrame(
            [], "series string, bin int, lower double, upper double, rows long")

    def per_series(idx: int) -> Column:
        return F.create_map(*[x for spec in specs for x in (F.lit(spec[0]), F.lit(spec[idx]))])[
            F.col("series")]
    nb_c, lo_c, hi_c = per_series(1), per_series(2), per_series(3)

    def edge(k: Column) -> Column:
        step = (hi_c - lo_c) / nb_c.cast("double")
        return F.when(k >= nb_c, hi_c).otherwise(lo_c + k.cast("double") * step)

    raw = F.floor((F.col("x") - lo_c) * (nb_c.cast("double") / (hi_c - lo_c))).cast("int")
    b0 = F.least(F.greatest(raw, F.lit(0)), nb_c - 1)
    b1 = F.when(F.col("x") < edge(b0), b0 - 1).otherwise(b0)
    b2 = F.when((F.col("x") >= edge(b1 + 1)) & (b1 != nb_c - 1), b1 + 1).otherwise(b1)
    binned = (counted.where(F.col("series").isin([s[0] for s in specs]))
              .select("series", "c", F.least(F.greatest(b2, F.lit(0)), nb_c - 1).alias("bin"))
              .groupBy("series", "bin").agg(F.sum("c").alias("rows")))
    grid = (binned.select("series").distinct()
            .select("series", F.explode(F.sequence(F.lit(0), nb_c - 1)).alias("bin")))
    return (grid.join(binned, ["series", "bin"], "left")
            .select("series", F.col("bin").cast("int"),
                    edge(F.col("bin")).alias("lower"), edge(F.col("bin") + 1).alias("upper"),
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
            .orderBy("series", "bin"))


def density_curve(df: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of the five distributions on an even grid.

    Bandwidth is the sample std times n^(-1/5).  Values are collapsed to
    (value, count) first; each task then adds its values' kernels into a
    ``points``-long vector with numpy, so no value-by-grid pairs are shuffled.
    """
    counted = value_counts(_distribution_series(df))
    stats = {r["series"]: r for r in moments(counted).collect()}
    params = {}
    for name in HISTOGRAM_BINS:
        n, lo, hi, sd = [stats[name][k] for k in ("n", "min", "max", "std")] if name in stats else (0, None, None, None)
        params[name] = (n, lo, hi, sd * n ** (-0.2) if n >= 2 and sd else None)

    def kernel_sums(batches):
        acc: dict[str, np.ndarray] = {}
        for pdf in batches:
            for name, grp in pdf.groupby("series"):
                n, lo, hi, h = params[name]
                if not h:
                    continue
                grid = np.linspace(lo, hi, points)
                z = (grid[None, :] - grp["x"].to_numpy()[:, None]) / h
                contrib = (np.exp(-0.5 * z * z) * grp["c"].to_numpy()[:, None]).sum(axis=0)
                acc[name] = acc.get(name, 0) + contrib
        rows = [(name, i, float(v)) for name, vec in acc.items() for i, v in enumerate(vec)]
        yield pd.DataFrame(rows, columns=["series", "point", "s"])

    sums = (counted.mapInPandas(kernel_sums, "series string, point int, s double")
            .groupBy("series", "point").agg(F.sum("s").alias("s")))
    grid_rows = []
    for name, (n, lo, hi, h) in params.items():
        xs = np.linspace(lo, hi, points) if lo is not None else [None] * points
        for i in range(points):
            grid_rows.append((name, i, float(xs[i]) if xs[i] is not None else None,
                              float(n * h * math.sqrt(2 * math.pi)) if h else None))
    grid = df.sparkSession.createDataFrame(
        grid_rows, "series string, point int, x double, norm double")
    return (grid.join(sums, ["series", "point"], "left")
            .select("series", "point", "x",
                    F.when(F.col("norm").isNotNull(),
                           F.coalesce("s", F.lit(0.0)) / F.col("norm")).alias("density"))
            .orderBy("series", "point"))


def debit_credit_split(df: DataFrame) -> DataFrame:
    """Rows and share of debits (> 0), credits (< 0) and zero amounts."""
    a = F.col("Amount")
    agg = df.agg(F.count(F.lit(1)).alias("total"), F.count_if(a > 0).alias("debit"),
                 F.count_if(a < 0).alias("credit"), F.count_if(a == 0).alias("zero"))
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("kind"), F.col(k).cast("long").alias("rows"),
                 (F.col(k) / F.col("total")).alias("share"))
        for k in ("debit", "credit", "zero")])).alias("r")).select("r.*")


def daily_volume(df: DataFrame, time_col: str = "TransactionStartTime") -> DataFrame:
    return (df.where(F.col(time_col).isNotNull())
            .groupBy(utc_date(time_col).alias("txn_date"))
            .agg(F.count(F.lit(1)).alias("rows")).orderBy("txn_date"))


def category_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    cols = columns or CATEGORY_COLUMNS
    return (_stack_text(df, cols).where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
            .orderBy("column_name", F.desc("rows"), "value"))


def fraud_by_category(df: DataFrame) -> DataFrame:
    fraud = F.col("FraudResult")
    return (df.where(F.col("ProductCategory").isNotNull())
            .groupBy("ProductCategory")
            .agg(F.avg(fraud.cast("double")).alias("fraud_rate"),
                 F.sum(fraud).cast("long").alias("fraud_count"),
                 F.count(fraud).alias("total"))
            .orderBy(F.desc("fraud_rate"), "ProductCategory"))


def hourly_volume(df: DataFrame, time_col: str = "TransactionStartTime") -> DataFrame:
    return (df.where(F.col(time_col).isNotNull())
            .groupBy(utc_hour(time_col).alias("hour"))
            .agg(F.count(F.lit(1)).alias("rows")).orderBy("hour"))


def weekday_volume(df: DataFrame, time_col: str = "TransactionStartTime") -> DataFrame:
    """Seven rows from Monday; a day without rows has a null count."""
    counts = (df.where(F.col(time_col).isNotNull())
              .groupBy(utc_weekday(time_col).alias("d")).agg(F.count(F.lit(1)).alias("n")))
    by_day = counts.agg(F.map_from_entries(F.collect_list(F.struct("d", "n"))).alias("m"))
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return (by_day.select("m", F.posexplode(names).alias("day_index", "day_name"))
            .select(F.col("day_index").cast("int"), "day_name",
                    F.col("m")[F.col("day_index")].cast("long").alias("rows"))
            .orderBy("day_index"))


CORRELATION_VARIABLES = ["Amount", "Value", "PricingStrategy", "FraudResult",
                         "hour", "day_of_week", "month", "is_debit"]


def correlation_matrix(df: DataFrame, time_col: str = "TransactionStartTime") -> DataFrame:
    """Pairwise-complete Pearson correlations; null on zero variance or < 2 rows.

    One pass: ``regr_*`` aggregates skip a row when either side is null.
    """
    data = df.select(
        F.col("Amount").cast("double").alias("Amount"), F.col("Value").cast("double").alias("Value"),
        F.col("PricingStrategy").cast("double").alias("PricingStrategy"),
        F.col("FraudResult").cast("double").alias("FraudResult"),
        utc_hour(time_col).cast("double").alias("hour"),
        utc_weekday(time_col).cast("double").alias("day_of_week"),
        F.month(utc_date(time_col)).cast("double").alias("month"),
        F.when(F.col("Amount") > 0, 1.0).otherwise(0.0).alias("is_debit"))
    v = CORRELATION_VARIABLES
    aggs = []
    for i, a in enumerate(v):
        for b in v[i:]:
            key = f"{i}_{v.index(b)}"
            aggs += [F.regr_sxy(a, b).alias(f"sxy_{key}"), F.regr_sxx(a, b).alias(f"sxx_{key}"),
                     F.regr_syy(a, b).alias(f"syy_{key}"), F.regr_count(a, b).alias(f"n_{key}")]
    agg = data.agg(*aggs)
    cells = []
    for i, a in enumerate(v):
        for j, b in enumerate(v):
            key = f"{min(i, j)}_{max(i, j)}"
            sxy, sxx, syy, n = (F.col(f"{p}_{key}") for p in ("sxy", "sxx", "syy", "n"))
            corr = F.when((n >= 2) & (sxx > 0) & (syy > 0),
                          F.least(F.lit(1.0), F.greatest(F.lit(-1.0), sxy / F.sqrt(sxx * syy))))
            cells.append(F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"),
                                  corr.alias("corr")))
    return agg.select(F.explode(F.array(*cells)).alias("c")).select("c.*")


def category_channel_pivot(df: DataFrame) -> DataFrame:
    """Mean Value per (category, channel) pair that occurs (long form of the pivot)."""
    return (df.where(F.col("ProductCategory").isNotNull() & F.col("ChannelId").isNotNull())
            .groupBy("ProductCategory", "ChannelId").agg(F.avg("Value").alias("mean_value"))
            .orderBy("ProductCategory", "ChannelId"))


def missing_values(df: DataFrame) -> DataFrame:
    """Null count and percent (2 decimals) per column with any null; NaN counts as null."""
    def missing(f):
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            return c.isNull() | F.isnan(c)
        return c.isNull()
    agg = df.agg(F.count(F.lit(1)).alias("total"),
                 *[F.count_if(missing(f)).alias(f"m{i}") for i, f in enumerate(df.schema.fields)])
    cells = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"m{i}").alias("nulls"),
                      F.lit(i).alias("pos"))
             for i, f in enumerate(df.schema.fields)]
    return (agg.select("total", F.explode(F.array(*cells)).alias("c"))
            .select("c.column_name", F.col("c.nulls").cast("long").alias("nulls"),
                    round_half_even(F.col("c.nulls") * 100.0 / F.col("total"), 2).alias("percent"),
                    "c.pos")
            .where(F.col("nulls") > 0).orderBy(F.desc("nulls"), "pos").drop("pos"))


def _box_series(df: DataFrame) -> DataFrame:
    rows = long_series(df, {"amount": "Amount", "value": "Value"})
    per_customer = (df.where(F.col("CustomerId").isNotNull()).groupBy("CustomerId")
                    .agg(F.count(F.lit(1)).cast("double").alias("x"))
                    .select(F.lit("txns_per_customer").alias("series"), "x"))
    return rows.unionByName(per_customer)


def box_stats(df: DataFrame) -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and points beyond them, per series."""
    counts = value_counts(_box_series(df))
    q = quantile_table(counts, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    fenced = q.select("series", "q1", "median", "q3",
                      (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lf"),
                      (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("uf"))
    x = F.col("x")
    # Whiskers end at the outermost values inside the fences, so what lies beyond them is outside the fences.
    low, high = x < F.col("lf"), x > F.col("uf")
    boxes = (counts.join(F.broadcast(fenced), "series")
             .groupBy("series", "q1", "median", "q3")
             .agg(F.min(F.when(~low, x)).alias("lower_whisker"), F.max(F.when(~high, x)).alias("upper_whisker"),
                  F.sum(F.when(low | high, F.col("c")).otherwise(0)).alias("outliers")))
    names = ["amount", "value", "txns_per_customer"]
    return (_for_each(df, names, boxes, "series", ("outliers",))
            .select("series", "q1", "median", "q3", "lower_whisker", "upper_whisker",
                    F.col("outliers").cast("long")).orderBy("series"))


def iqr_outliers(df: DataFrame, columns: tuple[str, ...] = ("Amount", "Value")) -> DataFrame:
    """Fences at 1.5 IQR and rows strictly outside them; share over all rows."""
    series = long_series(df, {c: c for c in columns})
    q = quantile_table(series, [0.25, 0.75], ["q1", "q3"]).select(
        "series", "q1", "q3", (F.col("q3") - F.col("q1")).alias("iqr"))
    q = q.select("*", (F.col("q1") - 1.5 * F.col("iqr")).alias("lower_fence"),
                 (F.col("q3") + 1.5 * F.col("iqr")).alias("upper_fence"))
    bounds = {r["series"]: r for r in q.collect()}
    aggs = [F.count(F.lit(1)).alias("total")]
    for c in columns:
        b = bounds.get(c)
        cond = (F.col(c) < F.lit(b["lower_fence"])) | (F.col(c) > F.lit(b["upper_fence"])) \
            if b is not None else F.lit(False)
        aggs.append(F.count_if(cond).alias(f"out_{c}"))
    counts = df.agg(*aggs)
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(f"out_{c}").alias("outliers"))
             for c in columns]
    out = counts.select("total", F.explode(F.array(*cells)).alias("c")).select(
        F.col("c.column_name").alias("series"), F.col("c.outliers").cast("long").alias("outliers"),
        (F.col("c.outliers") / F.col("total")).alias("share"))
    return (out.join(q, "series", "left").select(
        F.col("series").alias("column_name"), "q1", "q3", "iqr", "lower_fence", "upper_fence",
        "outliers", "share").orderBy("column_name"))


def fraud_by_value_decile(df: DataFrame, value_col: str = "Value") -> DataFrame:
    """Fraud percent per decile bin of Value; duplicate edges merged."""
    series = long_series(df, {"v": value_col})
    levels = [i / 10 for i in range(11)]
    edges = quantiles_to_driver(series, levels).get("v", [])
    edges = sorted(set(edges))
    if len(edges) < 2:
        return df.sparkSession.createDataFrame(
            [], "bin int, lower double, upper double, rows long, fraud_percent double")
    arr = F.array(*[F.lit(float(e)) for e in edges])
    x = F.col(value_col)
    below = F.size(F.filter(arr, lambda e: e < x))
    binned = df.where(x.isNotNull() & ~F.isnan(x)).select(
        (F.greatest(below, F.lit(1)) - 1).alias("bin"), F.col("FraudResult").cast("double").alias("f"))
    return (binned.groupBy("bin").agg(F.count(F.lit(1)).alias("rows"),
                                     (F.avg("f") * 100.0).alias("fraud_percent"))
            .select(F.col("bin").cast("int"), arr[F.col("bin")].alias("lower"),
                    arr[F.col("bin") + 1].alias("upper"), F.col("rows").cast("long"),
                    "fraud_percent").orderBy("bin"))


def customer_activity(df: DataFrame) -> DataFrame:
    """Summary of rows per customer and the customers seen exactly once."""
    per = (df.where(F.col("CustomerId").isNotNull()).groupBy("CustomerId")
           .agg(F.count(F.lit(1)).cast("double").alias("x")))
    counts = value_counts(per.select(F.lit("k").alias("series"), "x"))
    once = counts.groupBy("series").agg(F.sum(F.when(F.col("x") == 1, F.col("c")).otherwise(0)).alias("one"))
    summary = moments(counts).join(once, "series").join(
        quantile_table(counts, [0.25, 0.5, 0.75], ["p25", "p50", "p75"]), "series")
    return _for_each(df, ["k"], summary, "series", ("n", "one")).select(
        F.col("n").cast("long").alias("customers"), "mean", "std", F.col("min").cast("long"),
        "p25", "p50", "p75", F.col("max").cast("long"),
        F.col("one").cast("long").alias("one_txn_customers"),
        F.try_divide("one", "n").alias("one_txn_share"))


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct counts per column from HyperLogLog sketches: mergeable, no value shuffle.

    ``rsd`` is the relative error of large counts.  The sketches list their
    first values, so a column of a few categories is counted exactly.
    """
    size = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    # Sketches pass over empty text; the mark in front lets it count.
    agg = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), _value_as_text(df, c)), size))
                   .alias(f"c{i}") for i, c in enumerate(df.columns)])
    cells = [F.struct(F.lit(c).alias("column_name"), F.coalesce(f"c{i}", F.lit(0)).cast("long").alias("approx_distinct"))
             for i, c in enumerate(df.columns)]
    return agg.select(F.explode(F.array(*cells)).alias("c")).select("c.*")


APPROX_LEVELS = [0.1, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.75, 0.8, 0.9]


def approx_quantiles(df: DataFrame, columns: tuple[str, ...] = ("Amount", "Value"),
                     levels: list[float] | None = None, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantiles: values present in the data, rank error about n / accuracy."""
    levels = levels or APPROX_LEVELS
    lv = F.array(*[F.lit(float(q)) for q in levels])
    agg = df.agg(*[F.percentile_approx(F.when(~F.isnan(c), F.col(c).cast("double")), lv, accuracy)
                   .alias(f"q{i}") for i, c in enumerate(columns)])
    cells = []
    for i, c in enumerate(columns):
        for j, q in enumerate(levels):
            cells.append(F.struct(F.lit(c).alias("column_name"), F.lit(float(q)).alias("q"),
                                  F.col(f"q{i}")[j].alias("value")))
    return agg.select(F.explode(F.array(*cells)).alias("c")).select("c.*")
