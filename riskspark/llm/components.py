"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links(a, b)``; a component is its smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones,
    onto the smallest node it knows, until every link leads straight to the
    smallest of its component; the number of rounds grows with the logarithm
    of the component's size.  Only minima are gathered per node, so a node may
    have any number of links.  Self-links and nulls are ignored.
    """
    links = staged(links.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (now := _fingerprint(links)) != before:
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        links = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = links.distinct()
        least = links.groupBy("a").agg(F.min("b").alias("low"))
        links = staged(links.join(least, "a").select(F.when(F.col("b") == F.col("low"), F.col("a"))
                       .otherwise(F.col("b")).alias("a"), F.col("low").alias("b")).distinct(), "links")
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select("b", "b").distinct())


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
