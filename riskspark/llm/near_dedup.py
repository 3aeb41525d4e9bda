"""Near-duplicate groups by one-permutation MinHash, banded buckets and star-shaped candidates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.llm.components import components
from riskspark.llm.staging import staged
from riskspark.llm.words import by_size, mixed, split_words, window_hashes

# 32 bands of 5 bins: two texts of similarity 0.8 share no bucket with a
# probability of 0.000003, and texts of similarity 0.3 rarely share one.
BANDS, BINS_PER_BAND = 32, 5


def shingles(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words, A-Z read as a-z.

    A text of fewer words has one shingle, all its words; one without words has none.
    """
    words = split_words(texts, lower=True)
    hashes = words.hashes
    runs = window_hashes(hashes, size)
    for first, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if end - first >= size:
            yield np.unique(runs[first:end - size + 1])
        else:
            yield window_hashes(hashes[first:end], end - first) if end > first else runs[:0]


def bucket_keys(sets: list[np.ndarray], bands: int, bins: int, probes: np.ndarray) -> np.ndarray:
    """One key per set and band, from a single permutation cut into ``bands * bins`` bins.

    The smallest hash of each bin is the signature.  An empty bin borrows from
    the first filled bin of its own fixed random order (``probes``), which
    makes two sets agree in any bin with a probability equal to their similarity.
    """
    n_bins = np.uint64(bands * bins)
    signature = np.zeros((len(sets), int(n_bins)), np.uint64)
    filled = np.zeros(signature.shape, bool)
    for row, hashes in enumerate(sets):
        bin_of = ((hashes >> np.uint64(32)) * n_bins >> np.uint64(32)).astype(np.int64)
        least = np.flatnonzero(np.diff(bin_of, prepend=-1))
        signature[row, bin_of[least]] = hashes[least]
        filled[row, bin_of[least]] = True
    own = signature.copy()
    rows, cols = np.nonzero(~filled & filled.any(1)[:, None])
    for probe in probes.T:
        if not len(rows):
            break
        donor = probe[cols]
        found = filled[rows, donor]
        signature[rows[found], cols[found]] = own[rows[found], donor[found]]
        rows, cols = rows[~found], cols[~found]
    keys = np.zeros((len(sets), bands), np.uint64)
    for value in np.moveaxis(signature.reshape(len(sets), bands, bins), 2, 0):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + value)
    return keys


def _signatures(size: int):
    """For mapInArrow: (key, text) to (key, n_shingles, digest of the set, bucket keys)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_bins = BANDS * BINS_PER_BAND
        probes = np.argsort(np.random.default_rng(5).random((n_bins, n_bins)), axis=1)
        for batch in by_size(batches, "text"):
            sets = list(shingles(batch["text"], size))
            keys = bucket_keys(sets, BANDS, BINS_PER_BAND, probes).view(np.int64)
            digests = [np.array([x.sum(dtype=np.uint64), mixed(x).sum(dtype=np.uint64)]).tobytes()
                       for x in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array([len(x) for x in sets], pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, BANDS), pa.int32()),
                                          pa.array(keys.ravel()))],
                ["key", "n_shingles", "digest", "buckets"])
    return run


def _similar(size: int, percent: int):
    """For mapInArrow: keep the (a, b) whose full shingle sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(by_size(batches, "text_a"), "text_b"):
            keep = []
            for x, y in zip(shingles(batch["text_a"], size), shingles(batch["text_b"], size)):
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def near_duplicates(df: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Group texts whose sets of ``size``-word shingles overlap by ``percent`` or more.

    Overlap is the size of the intersection over that of the union, checked on
    the full sets.  Returns one row per input row: ``key, n_shingles,
    component_id`` (smallest key reachable over such links, itself included)
    and ``kept`` (it is that key).

    Texts with equal sets are one node.  Each bucket proposes links from one
    centre to its other members, never all pairs; the centre is the member that
    meets the most texts over all buckets, which in a group of edited copies is
    the text they were made from.  A text linked to none of its buckets'
    centres but only to another fringe member can stay apart.

    Texts without words, nulls included, are linked with nothing.  Rows that
    repeat a key share its group; rows without a key stay, with a null
    ``component_id``.  Other columns are not looked at.
    """
    texts = df.select(df[key].alias("key"), df[text].alias("text"))
    kind = texts.schema["key"].dataType.simpleString()
    signed = staged(texts.mapInArrow(
        _signatures(size), f"key {kind}, n_shingles long, digest binary, buckets array<long>"), "signatures")
    linkable = signed.filter("n_shingles > 0 AND key IS NOT NULL")
    nodes = linkable.groupBy("digest", "n_shingles").agg(
        F.min("key").alias("node"), F.any_value("buckets").alias("buckets"))
    members = nodes.select("node", F.posexplode("buckets").alias("band", "bucket"))
    sizes = members.groupBy("band", "bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    members = staged(members.join(sizes, ["band", "bucket"]), "members")
    met = members.groupBy("node").agg(F.sum("size").alias("met"))
    ranked = members.join(met, "node").select("band", "bucket", "node", F.struct(
        -F.col("met"), "node").alias("order"))
    centres = ranked.groupBy("band", "bucket").agg(F.min("order")["node"].alias("b"))
    pairs = staged(ranked.join(centres, ["band", "bucket"]).filter("node <> b")
                   .select(F.col("node").alias("a"), "b").distinct(), "pairs")
    wanted = staged(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct(), "wanted")
    wanted = staged(texts.join(wanted, "key", "left_semi"), "texts")
    side = lambda name: wanted.select(F.col("key").alias(name), F.col("text").alias(f"text_{name}"))
    links = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(
        _similar(size, percent), f"a {kind}, b {kind}")
    groups = components(links)
    placed = nodes.join(groups, nodes["node"] == groups["node"], "left").select(
        "digest", "n_shingles", F.coalesce("component", nodes["node"]).alias("component"))
    return signed.drop("buckets").join(placed, ["digest", "n_shingles"], "left").select(
        F.col("key").alias(key), "n_shingles", F.coalesce("component", "key").alias("component_id"),
        F.coalesce("component", "key").eqNullSafe(F.col("key")).alias("kept"))
