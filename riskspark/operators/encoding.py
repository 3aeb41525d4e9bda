"""Encoders, imputers and scalers whose fitted state is small.

Fitting computes one aggregate over the table; the fitted state (a WoE
table, one median or mean per column, the categories of a column) is small
and is applied as literals or a size-checked join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskspark.functions.numeric import round_half_even
from riskspark.operators.joins import lookup_join
from riskspark.operators.quantiles import medians_outside

WOE_FEATURES = ["ProductCategory", "ChannelId", "ProviderId", "PricingStrategy"]


def _as_text(c: str) -> Column:
    return F.col(c).cast("string")


def woe_stats(df: DataFrame, features: list[str], target: str,
              min_samples: int = 5, smoothing: float = 0.5) -> DataFrame:
    """Per (feature, non-null category): n, events, non_events, de, dg and unrounded woe.

    All features are counted in one pass: rows are stacked to (feature,
    category) and grouped once.  Totals E and G include rows whose category
    is null.  A category with fewer than ``min_samples`` rows gets woe 0.
    """
    y = F.col(target)
    stacked = df.select(
        y.alias("_y"),
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), _as_text(f).alias("category"))
                            for f in features])).alias("s"))
    grouped = (stacked.where(F.col("_y").isNotNull())
               .groupBy("s.feature", "s.category")
               .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("_y") == 1).alias("events"),
                    F.count_if(F.col("_y") == 0).alias("non_events")))
    per_feature = Window.partitionBy("feature")
    total_e = F.sum("events").over(per_feature)
    total_g = F.sum("non_events").over(per_feature)
    s = F.lit(smoothing)
    de = (F.col("events") + s) / (total_e + s)
    dg = (F.col("non_events") + s) / (total_g + s)
    stats = grouped.select("feature", "category", F.col("n").cast("long"),
                           F.col("events").cast("long"), F.col("non_events").cast("long"),
                           de.alias("de"), dg.alias("dg"))
    stats = stats.withColumn("woe", F.when(F.col("n") >= min_samples,
                                           F.log(F.col("de") / F.col("dg"))).otherwise(F.lit(0.0)))
    return stats.where(F.col("category").isNotNull())


def woe_table(df: DataFrame, features: list[str] | None = None, target: str = "FraudResult",
              min_samples: int = 5, smoothing: float = 0.5) -> DataFrame:
    stats = woe_stats(df, features or WOE_FEATURES, target, min_samples, smoothing)
    return stats.select("feature", "category", "n", "events", "non_events",
                        round_half_even("woe", 4).alias("woe")).orderBy("feature", "category")


def iv_strength(iv: Column) -> Column:
    return (F.when(iv < 0.02, "Useless").when(iv < 0.1, "Weak").when(iv < 0.3, "Medium")
            .when(iv < 0.5, "Strong").otherwise("Suspicious"))


def iv_report(df: DataFrame, features: list[str] | None = None, target: str = "FraudResult",
              min_samples: int = 5, smoothing: float = 0.5) -> DataFrame:
    """Information value per feature with its strength band, strongest first."""
    features = features or WOE_FEATURES
    stats = woe_stats(df, features, target, min_samples, smoothing)
    iv = (stats.where(F.col("n") >= min_samples)
          .groupBy("feature").agg(F.sum((F.col("de") - F.col("dg")) * F.col("woe")).alias("iv_raw")))
    names = (df.sparkSession.range(1)
             .select(F.explode(F.array(*[F.lit(f) for f in features])).alias("feature")))
    out = (names.join(iv, "feature", "left")
           .select("feature", round_half_even(F.coalesce("iv_raw", F.lit(0.0)), 4).alias("iv")))
    return out.select("feature", "iv", iv_strength(F.col("iv")).alias("strength")).orderBy(
        F.desc("iv"), "feature")


@dataclass
class WoEModel:
    """Fitted WoE per (feature, category); unknown, rare and null map to 0.0."""

    table: DataFrame          # feature, category, woe (rounded)
    features: list[str]

    @classmethod
    def fit(cls, df: DataFrame, features: list[str] | None = None, target: str = "FraudResult",
            min_samples: int = 5, smoothing: float = 0.5) -> "WoEModel":
        features = features or WOE_FEATURES
        table = (woe_stats(df, features, target, min_samples, smoothing)
                 .select("feature", "category", round_half_even("woe", 4).alias("woe")))
        table = table.persist()
        return cls(table=table, features=features)

    def transform(self, df: DataFrame, keep_original: bool = False) -> DataFrame:
        out = df
        for f in self.features:
            sub = (self.table.where(F.col("feature") == f)
                   .select(F.col("category").alias(f"_cat_{f}"), F.col("woe").alias(f"{f}_woe")))
            out = lookup_join(out.withColumn(f"_cat_{f}", _as_text(f)), sub, on=f"_cat_{f}", how="left")
            out = out.withColumn(f"{f}_woe", F.coalesce(f"{f}_woe", F.lit(0.0))).drop(f"_cat_{f}")
        return out if keep_original else out.drop(*self.features)


def fit_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Exact median (mean of the two middle values for an even count) per column."""
    return dict(zip(columns, medians_outside(df, columns)[0]))


def impute_median(df: DataFrame, columns: list[str], medians: dict[str, float | None] | None = None,
                  keep: list[str] | None = None) -> DataFrame:
    """Fill nulls and NaN with the fitted median; all-null columns are left out."""
    medians = medians if medians is not None else fit_medians(df, columns)
    out = [F.col(c) for c in (keep or [])]
    for c in columns:
        m = medians.get(c)
        if m is None:
            continue
        x = F.col(c).cast("double")
        out.append(F.when(x.isNull() | F.isnan(x), F.lit(float(m))).otherwise(x).alias(c))
    return df.select(*out)


def fit_scaling(df: DataFrame, columns: list[str]) -> dict[str, tuple[float, float]]:
    """(mean, population std) per column; divisor 1 for a constant column."""
    if not columns:
        return {}
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(columns)],
                 *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}")
                   for i, c in enumerate(columns)]).first()
    out = {}
    for i, c in enumerate(columns):
        m, s = row[f"m{i}"], row[f"s{i}"]
        out[c] = (0.0 if m is None else m, 1.0 if (s is None or s == 0 or math.isnan(s)) else s)
    return out


def standard_scale(df: DataFrame, columns: list[str],
                   scaling: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """(x - mean) / population std in place; nulls stay null."""
    scaling = scaling if scaling is not None else fit_scaling(df, columns)
    return df.withColumns({c: (F.col(c).cast("double") - F.lit(scaling[c][0])) / F.lit(scaling[c][1])
                           for c in columns})


def fit_modes(df: DataFrame, columns: list[str]) -> dict[str, str | None]:
    """Most frequent non-null value per column; a tie goes to the smallest value."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _as_text(c).alias("value")) for c in columns]))
        .alias("s")).select("s.column_name", "s.value").where(F.col("value").isNotNull())
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("column_name").agg(F.max("n").alias("n"))
    modes = (counts.join(F.broadcast(best.select("column_name", "n")), ["column_name", "n"])
             .groupBy("column_name").agg(F.min("value").alias("mode")))
    found = {r["column_name"]: r["mode"] for r in modes.collect()}
    return {c: found.get(c) for c in columns}


def impute_mode(df: DataFrame, columns: list[str], modes: dict[str, str | None] | None = None) -> DataFrame:
    modes = modes if modes is not None else fit_modes(df, columns)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(modes[c])) if modes.get(c) is not None
                           else F.col(c) for c in columns})


def fit_categories(df: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """Distinct non-null values per column in code-point order (the one-hot width)."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _as_text(c).alias("value")) for c in columns]))
        .alias("s")).select("s.column_name", "s.value").where(F.col("value").isNotNull())
    cats: dict[str, list[str]] = {c: [] for c in columns}
    for r in stacked.distinct().collect():
        cats[r["column_name"]].append(r["value"])
    # Python's string order is code-point order, as required.
    return {c: sorted(v) for c, v in cats.items()}


def one_hot_array(col: str, categories: list[str]) -> Column:
    """0/1 per category; a null or unseen value gives all zeros."""
    x = _as_text(col)
    known = F.array(*map(F.lit, categories)).cast("array<string>")
    return F.transform(known, lambda category: F.coalesce((x == category).cast("int"), F.lit(0)))
