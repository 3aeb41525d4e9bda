"""Runs: stretches of a text that repeat the same few words over and over."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.llm.suffix_tree import SuffixTree
from riskspark.llm.words import Words, by_size, joined, split_words, window_hashes


def _next_lower(ranks: list[int]) -> list[int]:
    """For each place the next one with a lower rank, or the end."""
    out, waiting = [len(ranks)] * len(ranks), []
    for at, rank in enumerate(ranks):
        while waiting and ranks[waiting[-1]] > rank:
            out[waiting.pop()] = at
        waiting.append(at)
    return out


def all_runs(symbols: list[int], min_length: int, min_repeats: int) -> np.ndarray:
    """(start, length, period) of every run, by start and period.

    The longest Lyndon word at a place ends where a lower suffix begins.  Every
    run has such a word as its root, in the given or the reversed order of
    symbols.  Each root is extended to the right by the longest common
    extension of its two ends, and to the left by that of the reversed text.
    ``symbols`` are numbers from 1; ``min_repeats`` is 2 or more.
    """
    size = len(symbols)
    forward, backward = SuffixTree([*symbols, 0]), SuffixTree([*reversed(symbols), 0])
    ranks = forward.rank[:-1]
    roots = np.concatenate([_next_lower(ranks.tolist()), _next_lower((size - ranks).tolist())]).astype(np.int64)
    starts = np.tile(np.arange(size), 2)
    # In reversed order the end of the text is the greatest symbol, which ends no word.
    usable = (roots < size) | (np.arange(2 * size) < size)
    starts, roots = starts[usable], roots[usable]
    periods = roots - starts
    right = forward.common(starts, roots)
    # In the reversed text, what stands before place i starts at size - i.
    left = np.where(starts > 0, backward.common(size - np.maximum(starts, 1), size - np.where(starts > 0, roots, 0)), 0)
    runs = np.stack([starts - left, left + periods + right, periods], 1)
    long_enough = runs[:, 1] >= np.maximum(min_length, min_repeats * periods)
    return np.unique(runs[long_enough][:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def _repetitive(words: Words, overlap: int) -> np.ndarray:
    """Mark the words in any phrase of ``overlap`` words that its text holds twice."""
    phrases = window_hashes(words.hashes, overlap)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))[:len(phrases)]
    whole = np.flatnonzero(words.first[1:][text] - np.arange(len(phrases)) >= overlap)
    named = phrases[whole] ^ text[whole].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(named)
    equal = np.zeros(len(order) + 1, bool)
    equal[1:-1] = named[order][1:] == named[order][:-1]
    twice = whole[order[equal[1:] | equal[:-1]]]
    covered = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(covered, twice, 1)
    np.add.at(covered, twice + overlap, -1)
    return np.cumsum(covered)[:-1] > 0


def _runs_of(words: Words, first: int, end: int, repetitive: np.ndarray, min_length: int,
             min_repeats: int) -> np.ndarray:
    """Runs of one text, whose words are ``first`` to ``end`` of the batch.

    A stretch between repeated phrases holds no run, so it becomes one symbol of its own.
    """
    inside = repetitive[first:end]
    kept = np.flatnonzero(inside | np.concatenate([[True], inside[:-1]]))
    data, numbers, symbols = words.data.tobytes() if len(kept) else b"", {}, []
    for at in kept.tolist():
        word = data[words.starts[first + at]:words.ends[first + at]] if inside[at] else at
        symbols.append(numbers.setdefault(word, len(numbers) + 1))
    runs = all_runs(symbols, min_length, min_repeats)
    runs[:, 0] = kept[runs[:, 0]]
    return runs


def periodic_runs(df: DataFrame, min_length: int = 24, min_repeats: int = 3, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Find the runs of each text, and the text without their repetitions.

    A run is a stretch of words in which words a fixed distance apart, its
    period, are equal; it cannot be extended, holds ``min_length`` words or
    more, and repeats its smallest period ``min_repeats`` (2 or more) times or more.

    Returns one row per input row: ``key, runs`` (start, length and period in
    words, by start and period) and ``collapsed``, the words that no run holds
    after its first period, joined by one space.

    Whole texts are read.  A text's suffix trees take memory in proportion to
    its repeated phrases.  A null or empty text has no runs and collapses to
    nothing; rows that repeat a key or have none get their own results; an
    empty table gives none.  Other columns are not looked at.
    """
    overlap = math.ceil(min_length * (1 - 1 / min_repeats))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            words = split_words(batch["text"])
            repetitive = _repetitive(words, overlap)
            counts = np.concatenate([[0], np.cumsum(repetitive)])[words.first]
            found, kept = [np.empty((0, 3), np.int64)] * len(batch), np.zeros(len(words.starts) + 1, np.int64)
            for i in np.flatnonzero(np.diff(counts)).tolist():
                first, end = words.first[i:i + 2].tolist()
                found[i] = _runs_of(words, first, end, repetitive, min_length, min_repeats)
                starts, lengths, periods = found[i].T
                np.add.at(kept, first + starts + periods, 1)
                np.add.at(kept, first + starts + lengths, -1)
            fields = [pa.array(column) for column in np.concatenate([np.empty((0, 3), np.int64), *found]).T]
            runs = pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *map(len, found)]), pa.int32()),
                pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays(
                [batch["key"], runs, joined(words, np.cumsum(kept)[:-1] == 0).cast(pa.string())],
                ["key", "runs", "collapsed"])

    rows = df.select(df[key].alias("key"), df[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, runs array<struct<start: long, length: long, period: long>>, "
                           "collapsed string").withColumnRenamed("key", key)


def run_digests(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per row of ``periodic_runs``: how many runs, the most repeated one, and digests of the rest.

    The most repeated run has the greatest exact length / period; of equal
    ones, the first and then the one with the smallest period.
    """
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda a, b: F.when(more(b, a), b).otherwise(a))
    written = F.array_join(F.transform("runs", lambda r: F.concat(
        r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","),
        r["period"].cast("string"), F.lit("\n"))), "")
    return found.select(
        key, F.size("runs").cast("long").alias("n_runs"), best.alias("best"), F.sha2(written, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        key, "n_runs", "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
