"""What each feature adds to a boosted-tree score: Shapley values of its log-odds."""

from __future__ import annotations

import os
from dataclasses import dataclass
from itertools import product
from math import inf, prod

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.session import new_work_path


@dataclass
class Leaf:
    """A leaf's log-odds, and per feature on the way to it (over, up to, share of fit rows that stay)."""
    value: float
    limits: dict[int, tuple[float, float, float]]

    def contributions(self) -> np.ndarray:
        """Shapley values for each combination of limits that a row meets or not, the first limit fastest.

        A feature left out meets its limits with the share of fit rows that
        do.  The mean over all orders of features equals an integral over the
        chance t that another feature is already in; the quadrature is exact.
        """
        shares = np.array([share for _, _, share in self.limits.values()])
        met = np.array([row[::-1] for row in product((0.0, 1.0), repeat=len(shares))])
        found = np.zeros(met.shape)
        points, weights = np.polynomial.legendre.leggauss(len(shares) // 2 + 1)
        for t, weight in zip((points + 1) / 2, weights / 2):
            mixed = met * t + shares * (1 - t)
            for i in range(len(shares)):
                found[:, i] += weight * (met[:, i] - shares[i]) * np.delete(mixed, i, axis=1).prod(axis=1)
        return self.value * found


def saved_leaves(spark: SparkSession, path: str, tree_weights: list[float]) -> list[Leaf]:
    """All leaves of the boosted trees saved under ``path``.

    Their number follows from the trees and their depth, not from any data.
    """
    nodes = {(r["treeID"], r["nodeData"]["id"]): r["nodeData"]
             for r in spark.read.parquet(os.path.join(path, "data")).collect()}
    found = []

    def walk(tree: int, node_id: int, limits: dict[int, tuple[float, float, float]]) -> None:
        node = nodes[tree, node_id]
        if node["leftChild"] < 0:
            # Spark's trees sum up to half the log-odds.
            found.append(Leaf(2 * tree_weights[tree] * node["prediction"], limits))
            return
        feature, (cut,) = node["split"]["featureIndex"], node["split"]["leftCategoriesOrThreshold"]
        over, up_to, share = limits.get(feature, (-inf, inf, 1.0))
        for child, side in ((node["leftChild"], (over, min(up_to, cut))), (node["rightChild"], (max(over, cut), up_to))):
            stays = nodes[tree, child]["rawCount"] / node["rawCount"]
            walk(tree, child, limits | {feature: (*side, share * stays)})

    for tree in range(len(tree_weights)):
        walk(tree, 0, {})
    return found


# Cuts that one table of contributions covers; it has a row for every outcome of them.
CUTS_PER_TABLE = 8


def merged_tables(leaves: list[Leaf]) -> list[tuple[list[tuple[int, float]], dict[int, np.ndarray]]]:
    """Sum the contributions of neighbouring leaves, which share most of their cuts.

    Each table has its cuts (feature, threshold), and per feature the
    contribution for every outcome of ``x > threshold``, the first cut fastest.
    A row then costs a few look-ups per tree instead of some per leaf.
    """
    groups: list[tuple[dict[tuple[int, float], int], list[Leaf]]] = []
    for leaf in leaves:
        own = [(feature, cut) for feature, (over, up_to, _) in leaf.limits.items() for cut in (over, up_to) if abs(cut) < inf]
        if not groups or len(groups[-1][0].keys() | set(own)) > max(CUTS_PER_TABLE, len(own)):
            groups.append(({}, []))
        cuts, members = groups[-1]
        for cut in own:
            cuts.setdefault(cut, len(cuts))
        members.append(leaf)
    tables = []
    for cuts, members in groups:
        outcomes, sums = np.arange(2 ** len(cuts)), {}
        for leaf in members:
            met = np.zeros(len(outcomes), dtype=np.int64)
            for i, (feature, (over, up_to, _)) in enumerate(leaf.limits.items()):
                above = (outcomes >> cuts[feature, over]) & 1 if over > -inf else 1
                below = 1 - ((outcomes >> cuts[feature, up_to]) & 1) if up_to < inf else 1
                met |= (above & below) << i
            for feature, part in zip(leaf.limits, leaf.contributions().T):
                sums[feature] = sums.get(feature, 0.0) + part[met]
        tables.append((list(cuts), sums))
    return tables


def explained(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns, the probability of label 1 and what makes it up, for every row.

    ``model`` ends in an assembler of numeric features and boosted trees.
    ``base_value`` is the mean log-odds of the rows that it was fitted on;
    with all ``contributions``, in the order of the features, it adds up to
    the row's log-odds.  ``reasons`` names the features that raise the risk,
    the strongest first.
    """
    spark, trees, names = rows.sparkSession, model.stages[-1], model.stages[-2].getInputCols()
    path = new_work_path(spark, "explained-trees")
    trees.write().save(path)
    found = saved_leaves(spark, path, trees.treeWeights)
    base = float(sum(leaf.value * prod(share for _, _, share in leaf.limits.values()) for leaf in found))
    tables = merged_tables([leaf for leaf in found if leaf.limits])

    @F.pandas_udf("array<double>")
    def contributions(features: pd.Series) -> pd.Series:
        x = np.ascontiguousarray(np.array(features.tolist(), dtype=float).reshape(len(features), len(names)).T)
        out = np.zeros(x.shape)
        for cuts, sums in tables:
            outcome = np.zeros(x.shape[1], dtype=np.int64)
            for i, (feature, cut) in enumerate(cuts):
                outcome |= (x[feature] > cut).astype(np.int64) << i
            for feature, part in sums.items():
                out[feature] += part[outcome]
        return pd.Series(list(out.T))

    for stage in model.stages[:-1]:
        rows = stage.transform(rows)
    scored = rows.select(*keep, contributions(vector_to_array("features")).alias("contributions"))
    odds = F.lit(base) + F.aggregate("contributions", F.lit(0.0), lambda total, x: total + x)
    ranked = F.array_sort(F.transform("contributions", lambda x, i: F.struct((-x).alias("less"), i.alias("position"))))
    raising = F.filter(ranked, lambda r: r["less"] < 0)
    labels = F.array(*[F.lit(name) for name in names])
    return scored.select(*keep, (1 / (1 + F.exp(-odds))).alias("risk_probability"), F.lit(base).alias("base_value"),
                         "contributions", F.transform(raising, lambda r: F.get(labels, r["position"])).alias("reasons"))
