"""Model and scorecard input for a later period, by everything learned on an earlier one."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.operators import encoding as enc
from riskspark.operators.features import FEATURE_COLUMNS, TEXT_COLUMNS, CustomerMeasures, transaction_features
from riskspark.session import staged

MONEY_COLUMNS = ["Amount", "Value"]


@dataclass
class ModelMatrix:
    """Customer measures, and per column what fills, scales or encodes it.

    ``numbers`` has (median, mean, deviation) of each numeric feature, and
    ``categories`` the mode and the distinct values of each text column.
    Columns without any value at fit are in neither and add nothing.
    """

    measures: CustomerMeasures
    numbers: dict[str, tuple[float, float, float]]
    categories: dict[str, tuple[str, list[str]]]

    @classmethod
    def fit(cls, txns: DataFrame) -> "ModelMatrix":
        measures = CustomerMeasures.fit(txns)
        rows = staged(transaction_features(txns, measures), "features")
        medians = {c: m for c, m in enc.fit_medians(rows, FEATURE_COLUMNS).items() if m is not None}
        scaling = enc.fit_scaling(enc.impute_median(rows, list(medians), medians), list(medians))
        modes, values = enc.fit_modes(rows, TEXT_COLUMNS), enc.fit_categories(rows, TEXT_COLUMNS)
        return cls(measures, {c: (medians[c], *scaling[c]) for c in medians},
                   {c: (modes[c], values[c]) for c in TEXT_COLUMNS if values[c]})

    def save(self, path: str) -> None:
        """Write the customer measures, which grow with the customers, and the columns as Parquet tables."""
        self.measures.save(os.path.join(path, "customers"))
        spark = self.measures.table.sparkSession
        rows = [(c, list(map(float, found)), None, None) for c, found in self.numbers.items()]
        rows += [(c, None, mode, values) for c, (mode, values) in self.categories.items()]
        spark.createDataFrame(rows, "name string, numbers array<double>, mode string, categories array<string>"
                              ).coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "columns"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ModelMatrix":
        found = {r["name"]: r for r in spark.read.parquet(os.path.join(path, "columns")).collect()}
        return cls(CustomerMeasures.load(spark, os.path.join(path, "customers")),
                   {c: tuple(found[c]["numbers"]) for c in FEATURE_COLUMNS if c in found},
                   {c: (found[c]["mode"], found[c]["categories"]) for c in TEXT_COLUMNS if c in found})

    def transform(self, txns: DataFrame) -> DataFrame:
        """``TransactionId`` and ``features``: filled and standardised numbers, then 0 or 1 per known category.

        An unseen category gives zeros, a missing one counts as the mode.
        """
        rows = transaction_features(txns, self.measures)
        rows = enc.impute_median(rows, list(self.numbers), {c: v[0] for c, v in self.numbers.items()},
                                 keep=["TransactionId", *TEXT_COLUMNS])
        rows = enc.standard_scale(rows, list(self.numbers), {c: v[1:] for c, v in self.numbers.items()})
        rows = enc.impute_mode(rows, list(self.categories), {c: mode for c, (mode, _) in self.categories.items()})
        parts = [F.array(*self.numbers).cast("array<double>")]
        parts += [enc.one_hot_array(c, values).cast("array<double>") for c, (_, values) in self.categories.items()]
        return rows.select("TransactionId", F.concat(*parts).alias("features"))


@dataclass
class ScorecardMatrix:
    """Weight of evidence per category, and (median, mean, deviation) of each column of the scorecard."""

    woe: enc.WoEModel
    numbers: dict[str, tuple[float, float, float]]

    @classmethod
    def fit(cls, txns: DataFrame, target: str) -> "ScorecardMatrix":
        """Learn from transactions with a ``target`` of 0 or 1."""
        woe = enc.WoEModel.fit(txns, target=target)
        columns = [*MONEY_COLUMNS, *[f"{f}_woe" for f in woe.features]]
        rows = staged(woe.transform(txns.select(*MONEY_COLUMNS, *woe.features)), "encoded")
        medians = {c: m or 0.0 for c, m in enc.fit_medians(rows, columns).items()}
        scaling = enc.fit_scaling(enc.impute_median(rows, columns, medians), columns)
        return cls(woe, {c: (medians[c], *scaling[c]) for c in columns})

    def save(self, path: str) -> None:
        self.woe.table.write.mode("overwrite").parquet(os.path.join(path, "woe"))
        spark = self.woe.table.sparkSession
        spark.createDataFrame([(c, list(map(float, v))) for c, v in self.numbers.items()],
                              "name string, numbers array<double>").coalesce(1).write.mode(
            "overwrite").parquet(os.path.join(path, "columns"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ScorecardMatrix":
        found = {r["name"]: tuple(r["numbers"]) for r in spark.read.parquet(os.path.join(path, "columns")).collect()}
        table = spark.read.parquet(os.path.join(path, "woe"))
        return cls(enc.WoEModel(table, enc.WOE_FEATURES), found)

    def transform(self, txns: DataFrame) -> DataFrame:
        """``TransactionId`` and the standardised columns; a null, rare or unseen category has evidence 0."""
        columns = [*MONEY_COLUMNS, *[f"{f}_woe" for f in self.woe.features]]
        rows = self.woe.transform(txns.select("TransactionId", *MONEY_COLUMNS, *self.woe.features))
        rows = enc.impute_median(rows, columns, {c: v[0] for c, v in self.numbers.items()}, keep=["TransactionId"])
        return enc.standard_scale(rows, columns, {c: v[1:] for c, v in self.numbers.items()})
