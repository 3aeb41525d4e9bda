"""Removal of passages that repeat across documents, located by phrase automata."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.llm.staging import staged
from riskspark.llm.words import by_size, split_words, window_hashes

# A passage is recognised by one phrase of this many words inside it.
PHRASE = 10


def _lead_phrases(phrases: np.ndarray, reach: int) -> np.ndarray:
    """Position of the smallest phrase hash in each run of ``reach`` phrases.

    Two equal passages have the same one, wherever they stand.
    """
    best, length = np.arange(len(phrases)), 1
    while length < reach:
        step = min(length, reach - length)
        left, right = best[:-step], best[step:]
        best = np.where(phrases[right] < phrases[left], right, left)
        length += step
    return best


def _runs(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per text: word hashes, phrase hashes and, for each passage, where its lead phrase is."""
    words = split_words(texts)
    hashes = words.hashes
    for first, end in zip(words.first[:-1], words.first[1:]):
        own = hashes[first:end]
        if len(own) < size:
            yield own, own[:0], np.empty(0, np.int64)
        else:
            phrases = window_hashes(own, PHRASE)
            yield own, phrases, _lead_phrases(phrases, size - PHRASE + 1)


def _lists(keys: pa.Array, lists: list[np.ndarray], name: str) -> pa.RecordBatch:
    """One row per list entry, with the key of its row."""
    return pa.RecordBatch.from_arrays(
        [keys.take(pa.array(np.repeat(np.arange(len(lists)), [len(x) for x in lists]))),
         pa.array(np.concatenate([np.empty(0, np.uint64), *lists]).view(np.int64))], ["key", name])


def _phrases_of(size: int):
    """For mapInArrow: (key, text) to the lead phrases of all its passages."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            yield _lists(batch["key"], [np.unique(phrases[np.unique(lead)]) for _, phrases, lead in
                                        _runs(batch["text"], size)], "phrase")
    return run


def _passages_of(size: int):
    """For mapInArrow: (key, text, phrases) to the passages led by one of ``phrases``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            found = []
            for (words, phrases, lead), shared in zip(_runs(batch["text"], size), batch["phrases"]):
                shared = np.asarray(shared.values).view(np.uint64)
                found.append(np.unique(window_hashes(words, size)[np.isin(phrases, shared)[lead]]))
            yield _lists(batch["key"], found, "passage")
    return run


def _symbols(words: np.ndarray) -> str:
    """One character for each word, so that automata step from word to word."""
    return ((words >> np.uint64(44)).astype("<u4") + np.uint32(0x10000)).tobytes().decode("utf-32-le")


def _without_repeats(size: int):
    """For mapInArrow: drop the words of each text's repeated passages.

    The phrases that lead repeated passages of the documents at hand make up
    one automaton.  It runs over each document; where it finds a phrase, the
    passages around it are compared with those that an earlier document has.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            runs, automaton = list(_runs(batch["text"], size)), ahocorasick.Automaton()
            owned = [np.asarray(x.values).view(np.uint64) if x.is_valid else None for x in batch["passages"]]
            streams = ["" if old is None else _symbols(words) for (words, _, _), old in zip(runs, owned)]
            known: set[int] = set()
            for (words, phrases, lead), old, stream in zip(runs, owned, streams):
                if old is None:
                    continue
                leads = np.unique(lead[np.isin(window_hashes(words, size), old)])
                for at, phrase in zip(leads.tolist(), phrases[leads].tolist()):
                    if phrase not in known:
                        known.add(phrase)
                        automaton.add_word(stream[at:at + PHRASE], True)
            automaton.make_automaton()
            kept, counts, removed = [], [], []
            for text, (words, phrases, _), old, stream in zip(batch["text"], runs, owned, streams):
                gone = np.zeros(len(words) + 1, np.int64)
                if old is not None:
                    near = np.zeros(len(words) + 1, np.int64)
                    ends = np.array([end + 1 for end, _ in automaton.iter(stream)], np.int64)
                    np.add.at(near, np.maximum(ends - size, 0), 1)
                    np.add.at(near, ends - PHRASE + 1, -1)
                    passages = window_hashes(words, size)
                    places = np.flatnonzero(np.cumsum(near)[:len(passages)] > 0)
                    places = places[np.isin(passages[places], old)]
                    np.add.at(gone, places, 1)
                    np.add.at(gone, places + size, -1)
                drop = np.cumsum(gone)[:-1] > 0
                counts.append(len(words))
                removed.append(int(drop.sum()))
                parts = split_words(pa.array([text.as_py()], pa.large_string()))
                data = parts.data.tobytes()
                kept.append(b" ".join(data[a:b] for a, b in zip(parts.starts[~drop].tolist(),
                                                                parts.ends[~drop].tolist())).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["key", "n_words", "n_removed", "text"])
    return run


def remove_repeated_passages(df: DataFrame, size: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Drop every word inside a passage of ``size`` words that a document with a smaller key also has.

    Passages are judged on the input, not on what is left.  Returns one row per
    input row: ``key, n_words, n_removed`` and ``text``, the kept words joined
    by one space.

    Each passage is represented by its lead phrase.  Phrases found in one
    document only rule out most of the corpus; the passages around the others
    are confirmed by their own hashes, with the smallest key that has each.
    Counts and minima are formed per task before rows are exchanged, so a
    passage may be in any share of the documents.

    A null or empty text has no words.  Texts shorter than ``size`` words stay
    as they are; so do rows without a key, which also take nothing from others.
    Rows that repeat a key are one document, and passages repeated only inside
    it stay.  Other columns are not looked at.
    """
    rows = df.select(df[key].alias("key"), df[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    keyed = rows.filter("key IS NOT NULL")
    phrases = staged(keyed.mapInArrow(_phrases_of(size), f"key {kind}, phrase long"), "phrases")
    recurring = phrases.groupBy("phrase").agg(F.min("key").alias("low"), F.max("key").alias("high")).filter(
        "low < high").select("phrase")
    shared = phrases.join(recurring, "phrase").groupBy("key").agg(F.collect_set("phrase").alias("phrases"))
    suspects = keyed.join(staged(shared, "shared"), "key")
    passages = staged(suspects.select("key", "text", "phrases").mapInArrow(
        _passages_of(size), f"key {kind}, passage long"), "passages")
    owners = passages.groupBy("passage").agg(F.min("key").alias("low"), F.max("key").alias("high")).filter(
        "low < high").select("passage", "low")
    repeated = passages.join(owners, "passage").filter("low < key").groupBy("key").agg(
        F.collect_set("passage").alias("passages"))
    return rows.join(staged(repeated, "repeated"), "key", "left").select("key", "text", "passages").mapInArrow(
        _without_repeats(size), f"key {kind}, n_words long, n_removed long, text string").withColumnRenamed("key", key)
