"""Benchmark decontamination: word windows of the corpus against a broadcast set of test n-grams."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.llm.staging import staged

# What lies between words: runs of ASCII other than digits and lower-case letters.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A row of the n-gram set is two numbers, so this many take about 50 MB in memory.
BROADCAST_NGRAMS = 1_000_000


def words_of(text: Column) -> Column:
    """Words of the text with A-Z in lower case; none for a null text."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, GAP), "")


def _windows(hashes: Column, size: Column | int) -> Column:
    """(position, n-gram, size) of every run of ``size`` words; the first word is at 1."""
    last = F.size(hashes) - size + 1
    places = F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda at: F.struct(at.alias("at"), F.xxhash64(
        F.slice(hashes, at, size)).alias("ngram"), (F.lit(0) + size).alias("size")))


def _phrase(words: str, at: str, size: str) -> Column:
    """The words of a window as one string; no word holds a space."""
    return F.array_join(F.slice(F.col(words), F.col(at), F.col(size)), " ")


def _confirmed(rows: DataFrame, likely: DataFrame, grams: DataFrame) -> DataFrame:
    """(owner, hits): the likely hits of each key whose words are those of the n-gram.

    Only documents with a likely hit are exchanged and split into words again.
    """
    places = (likely.select("key", F.explode("places").alias("p")).select("key", "p.*")
              .join(grams.select("ngram", "size", "phrase").distinct(), ["ngram", "size"])
              .groupBy(F.col("key").alias("owner"))
              .agg(F.collect_set(F.struct("at", "size", "phrase")).alias("places")))
    places = staged(places, "places")
    owners = places.select("owner")
    if owners.count() <= BROADCAST_NGRAMS:
        rows = rows.join(F.broadcast(owners), F.col("key").eqNullSafe(F.col("owner")), "left_semi")
    return (rows.join(places, F.col("key").eqNullSafe(F.col("owner")))
            .select("owner", words_of(F.col("text")).alias("words"), "places")
            .select("owner", "words", F.explode("places").alias("p"))
            .filter(_phrase("words", "p.at", "p.size") == F.col("p.phrase"))
            .groupBy("owner").agg(F.collect_set("p").alias("hits")))


def contamination(df: DataFrame, items: DataFrame, size: int = 10, key: str = "doc_id",
                  text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """How much of each document also stands in a benchmark.

    Every run of ``size`` words of an item is looked for; an item of fewer
    words, but not none, is looked for as a whole.  Occurrences are found by hash
    and confirmed by their words.  A document word inside any occurrence is hit.  Returns ``key, n_words, n_hit, n_items, items``, the
    last sorted as strings and without repeats.

    Null texts have no words, and rows without an item id count as hits but not
    as items.  Rows that repeat a key are one document, whose words are those
    of its longest row.  With no items nothing is hit; other columns are not
    looked at.
    """
    hashed = lambda words: F.transform(words, lambda w: F.xxhash64(w))
    grams = (items.select(items[item].cast("string").alias("item"), words_of(items[item_text]).alias("words"))
             .filter(F.size("words") > 0)
             .select("item", "words", hashed(F.col("words")).alias("hashes"),
                     F.least(F.size("words"), F.lit(size)).alias("size"))
             .select("item", "words", F.explode(_windows(F.col("hashes"), F.col("size"))).alias("w"))
             .select("item", "w.size", "w.ngram", _phrase("words", "w.at", "w.size").alias("phrase"))
             .distinct())
    grams = staged(grams, "ngrams")
    wanted = grams.select("ngram", "size").distinct()
    sizes = sorted(row["size"] for row in wanted.select("size").distinct().collect())
    if wanted.count() <= BROADCAST_NGRAMS:
        wanted = F.broadcast(wanted)
    rows = df.select(df[key].alias("key"), hashed(words_of(df[text])).alias("words"))
    windows = F.concat(*[_windows(F.col("words"), n) for n in sizes or [size]])
    # A marker row keeps documents without windows and carries the word count.
    marker = F.array(F.struct(F.lit(0).alias("at"), F.lit(0).cast("long").alias("ngram"), F.lit(0).alias("size")))
    seen = rows.select("key", F.size("words").alias("n_words"), F.explode(F.concat(marker, windows)).alias("w"))
    found = seen.select("key", "n_words", "w.*").join(wanted.withColumn("hit", F.lit(True)), ["ngram", "size"], "left")
    likely = staged(found.filter("hit OR at = 0").groupBy("key").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.collect_set(F.when(F.col("hit"), F.struct("at", "size", "ngram"))).alias("places")), "likely-hits")
    hits = staged(likely.select("key", "n_words").join(
        _confirmed(df.select(df[key].alias("key"), df[text].alias("text")), likely, grams),
        F.col("key").eqNullSafe(F.col("owner")), "left").select(
        "key", "n_words", F.coalesce("hits", F.array().cast("array<struct<at:int,size:int,phrase:string>>")).alias("hits")),
        "hits")
    covered = F.flatten(F.transform("hits", lambda h: F.sequence(h["at"], h["at"] + h["size"] - 1)))
    named = (hits.select("key", F.explode(F.array_distinct("hits.phrase")).alias("phrase"))
             .join(grams.select("phrase", "item").distinct(), "phrase")
             .groupBy(F.col("key").alias("owner")).agg(F.array_sort(F.collect_set("item")).alias("items")))
    items_found = F.coalesce("items", F.array().cast("array<string>"))
    return hits.join(named, F.col("key").eqNullSafe(F.col("owner")), "left").select(
        F.col("key").alias(key), "n_words", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        F.size(items_found).cast("long").alias("n_items"), items_found.alias("items"))


def decontaminated(df: DataFrame, items: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The rows of ``df`` without those that hold any benchmark n-gram; options as above."""
    hit = contamination(df, items, key=key, **options).filter("n_hit > 0").select(F.col(key).alias("contaminated"))
    return df.join(hit, hit["contaminated"] == df[key], "left_anti")
