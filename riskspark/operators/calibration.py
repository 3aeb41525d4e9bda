"""Scores turned into probabilities that match observed outcomes, by isotonic regression per model."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskspark.operators.scoring import real_probability

STEPS = "model_name string, start double, n long, positives long"
# Scores are looked up in slices of the range 0 to 1, so that each meets few steps.
SLICES = 1000


def _slice(p: Column) -> Column:
    return F.floor(F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)) * SLICES).cast("int")


def pool(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge neighbours, in order of model and score, until outcomes rise with every step.

    Works on single scores and on steps that were merged before, as pooling
    neighbours first in parts and then over all gives the same steps.
    """
    model, steps = None, []

    def finished() -> pd.DataFrame:
        return pd.DataFrame([(model, *step) for step in steps], columns=["model_name", "start", "n", "positives"])

    for frame in frames:
        names = frame["model_name"].astype(object).where(frame["model_name"].notna(), None)
        for name, start, n, positives in zip(names, *(frame[c].tolist() for c in ("start", "n", "positives"))):
            if name != model:
                if steps:
                    yield finished()
                model, steps = name, []
            while steps and steps[-1][2] * n >= positives * steps[-1][1]:
                start, more, hits = steps.pop()
                n, positives = n + more, positives + hits
            steps.append((start, n, positives))
    if steps:
        yield finished()


@dataclass
class Calibration:
    """Steps per model: from score ``start`` up to ``until``, the share ``calibrated_p`` had label 1."""
    steps: DataFrame

    @classmethod
    def fit(cls, scores: DataFrame) -> "Calibration":
        """Fit the non-decreasing function of ``p`` nearest to ``label`` for each ``model_name``.

        Rows without a probability or label are left out.  Ranges of scores
        are pooled side by side; what is left of a model, far fewer steps than
        it has scores, is then pooled in one task.
        """
        points = scores.where(real_probability("p").isNotNull() & F.col("label").isNotNull()).groupBy(
            "model_name", F.col("p").alias("start")).agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.col("label").cast("long")).alias("positives"))
        parts = points.repartitionByRange("model_name", "start").sortWithinPartitions("model_name", "start")
        whole = parts.mapInPandas(pool, STEPS).groupBy("model_name").applyInPandas(
            lambda part: pd.concat(pool(iter([part.sort_values("start")]))), STEPS)
        return cls(whole.select("model_name", "start", F.lead("start").over(
            Window.partitionBy("model_name").orderBy("start")).alias("until"),
            (F.col("positives") / F.col("n")).alias("calibrated_p")))

    def save(self, path: str) -> None:
        self.steps.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Calibration":
        return cls(spark.read.parquet(path))

    def transform(self, scores: DataFrame) -> DataFrame:
        """Add ``calibrated_p``; null where ``p`` is null or NaN or its model was not fitted.

        A score between two steps gets the lower one, a score below all steps the first.
        """
        first = Window.partitionBy("model_name").orderBy("start")
        low = F.when(F.row_number().over(first) == 1, F.lit(float("-inf"))).otherwise(F.col("start"))
        slices = F.sequence(_slice(F.col("low")), _slice(F.coalesce("until", F.lit(1.0))))
        steps = self.steps.withColumn("low", low).select(
            F.col("model_name").alias("_model"), "low", "until", "calibrated_p", F.explode(slices).alias("_slice"))
        p = real_probability(scores["p"])
        return scores.join(steps, F.col("_model").eqNullSafe(scores["model_name"]) & (F.col("_slice") == _slice(p))
                           & (F.col("low") <= p) & (F.col("until").isNull() | (p < F.col("until"))), "left").select(
            *[scores[c] for c in scores.columns], "calibrated_p")
