"""Language of texts, and spans of each language in mixed ones."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.llm.words import by_size, mixed

# First code point of each stretch of letters, and its script; what lies before is Latin.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "gurmukhi"), (0x0A80, "gujarati"),
    (0x0B00, "oriya"), (0x0B80, "tamil"), (0x0C00, "telugu"), (0x0C80, "kannada"), (0x0D00, "malayalam"),
    (0x0D80, "sinhala"), (0x0E00, "thai"), (0x0E80, "lao"), (0x0F00, "tibetan"), (0x1000, "myanmar"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"), (0x1780, "khmer"), (0x1E00, "latin"),
    (0x1F00, "greek"), (0x2000, "latin"), (0x3040, "kana"), (0x3100, "han"), (0xAC00, "hangul"), (0xD7B0, "han"),
    (0xFB00, "latin"), (0xFB50, "arabic"), (0x10000, "han")]
SCRIPT_STARTS = np.array([start for start, _ in SCRIPTS], np.uint32)
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
SCRIPT_OF = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])

# Letter runs of 2 and 3, and whole words, are each hashed to one of 2**17 weights.
WEIGHT_BITS = 17
# A language is a candidate in a script that at least this share of its words use.
SCRIPT_SHARE = 0.01
# What a change of language between two words costs, in units of log-probability.
SWITCH = 12.0
# The model learns from an even share of each language's texts, at most so many bytes in all.
SAMPLE_BYTES = 12 << 20
LONGEST_BYTES = 1 << 20
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case form of each code point that is a letter, else 0."""
    forms = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        if chr(code).isalpha():
            lower = chr(code).lower()
            forms[code] = ord(lower) if len(lower) == 1 else code
    return forms


@dataclass
class LetterWords:
    """Words of a batch, runs of letters: text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    letters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    begins: np.ndarray
    scripts: np.ndarray

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Weight positions of all letter runs and words, and the word that each is of."""
        # A zero ends each word and begins the next, so runs also tell where in a word they are.
        lengths = self.ends - self.starts
        firsts = np.cumsum(lengths + 1) - lengths
        row = np.zeros(int((lengths + 1).sum()) + 1, np.uint64)
        within = np.repeat(firsts - self.starts, lengths)
        places = np.flatnonzero(self.letters)
        row[places + within] = self.letters[places]
        word = np.repeat(np.arange(len(lengths)), lengths + 1)
        pairs = mixed(row[:-1] << np.uint64(21) | row[1:])
        inner = np.flatnonzero(row[1:-1])
        threes = mixed(row[inner] << np.uint64(42) | row[inner + 1] << np.uint64(21) | row[inner + 2])
        whole = mixed(np.add.reduceat(mixed(pairs + np.uint64(1)), firsts - 1)) if len(firsts) else pairs
        shift = np.uint64(64 - WEIGHT_BITS)
        return (np.concatenate([pairs, threes, whole]) >> shift).astype(np.int64), np.concatenate(
            [word, word[inner], np.arange(len(lengths))])


def letter_words(texts: pa.Array) -> LetterWords:
    """Find the words of each text; a null text has none."""
    rows = [text or "" for text in texts.to_pylist()]
    begins = np.cumsum([0, *map(len, rows)])
    codes = np.frombuffer("".join(rows).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _letters()[codes]
    inside = np.zeros(len(letters) + 2, bool)
    inside[1:-1] = letters > 0
    opens, closes = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    # Two texts may touch inside a run of letters.
    touching = begins[1:-1][inside[begins[1:-1]] & inside[begins[1:-1] + 1]]
    opens[touching] = closes[touching] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    scripts = SCRIPT_OF[np.searchsorted(SCRIPT_STARTS, codes[starts], "right") - 1]
    return LetterWords(letters, starts, ends, np.searchsorted(starts, begins), begins, scripts)


def likeliest(scores: np.ndarray, first: np.ndarray, switch: float) -> np.ndarray:
    """Best language of each word, where each change within a text costs ``switch``.

    Text ``i`` has the words ``first[i]`` to ``first[i + 1]``.  All texts are
    stepped through together, the longest first, and then traced back.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = first[:-1][order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left").tolist()
    before = np.zeros(scores.shape, np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    total = np.zeros((len(starts), scores.shape[1]))
    last = np.zeros(len(starts), np.int16)
    for step, n in enumerate(active):
        if n < len(total):
            last[n:len(total)] = total[n:].argmax(1)
            total = total[:n]
        best = total.argmax(1)
        moved = total[np.arange(n), best][:, None] - switch
        at = starts[:n] + step
        before[at] = np.where(moved > total, best[:, None], own)
        total = np.maximum(total, moved) + scores[at]
    last[:len(total)] = total.argmax(1)
    labels = np.zeros(len(scores), np.int16)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = starts[:n] + step
        labels[at] = last[:n]
        last[:n] = before[at, last[:n]]
    return labels


@dataclass
class LanguageModel:
    """Log-probability of each feature in each language, and the languages of each script."""

    languages: list[str]
    weights: np.ndarray
    allowed: np.ndarray

    def word_scores(self, words: LetterWords) -> np.ndarray:
        """Log-probability of each word per language; lower by far where the language does not use its script."""
        positions, word = words.features()
        scores = np.stack([np.bincount(word, column[positions], len(words.starts)) for column in self.weights], 1)
        return np.where(self.allowed[words.scripts], scores, scores.min(1, keepdims=True) - SWITCH)


def _sample(df: DataFrame, language: str, key: str, text: str) -> pa.Table:
    """(text, language) of an equal part of ``SAMPLE_BYTES`` for each language, chosen by a hash of the key."""
    size = F.octet_length(text)
    usable = df.filter(F.col(language).isNotNull() & size.between(1, LONGEST_BYTES))
    totals = usable.groupBy(language).agg(F.sum(size).alias("size")).collect()
    place = F.pmod(F.xxhash64(F.lit(43), F.col(key)), F.lit(1_000_000))
    chosen = F.lit(False)
    for row in totals:
        share = min(1.0, SAMPLE_BYTES / len(totals) / row["size"])
        chosen = chosen | ((F.col(language) == row[language]) & (place < int(share * 1_000_000)))
    return usable.filter(chosen).select(F.col(text).alias("text"), F.col(language).alias("language")).toArrow()


def fit(df: DataFrame, language: str = "lang", key: str = "doc_id", text: str = "text") -> LanguageModel:
    """Learn how often each language uses letter runs and words, and its scripts.

    Learns from a bounded sample of the texts whose ``language`` is known.
    Without any, the model knows no language and every text is ``und``.
    """
    sample = _sample(df, language, key, text)
    known = sample["language"].to_pylist()
    languages = sorted(set(known))
    counts = np.zeros((len(languages), 1 << WEIGHT_BITS))
    scripts = np.zeros((len(SCRIPT_NAMES), len(languages)))
    for batch in by_size(iter(sample.to_batches()), "text"):
        words = letter_words(batch["text"])
        positions, word = words.features()
        spoken = np.searchsorted(languages, batch["language"].to_pylist())
        of_word = np.repeat(spoken, np.diff(words.first))
        np.add.at(scripts, (words.scripts, of_word), 1)
        for i in np.unique(spoken).tolist():
            counts[i] += np.bincount(positions[of_word[word] == i], minlength=1 << WEIGHT_BITS)
    weights = np.log((counts + 0.5) / (counts.sum(1, keepdims=True) + 0.5 * (1 << WEIGHT_BITS)))
    allowed = scripts >= np.maximum(SCRIPT_SHARE * scripts.sum(0), 1)
    allowed[~allowed.any(1)] = True
    # Only differences between languages matter; letter runs overlap, so each counts for half.
    return LanguageModel(languages, ((weights - weights.mean(0)) / 2 if languages else weights).astype(np.float32), allowed)


def _spans(words: LetterWords, labels: np.ndarray, names: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Per text its (start, end, language) in code points, and where each text's spans start."""
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    new = np.ones(len(labels), bool)
    new[1:] = (labels[1:] != labels[:-1]) | (text[1:] != text[:-1])
    opens = np.flatnonzero(new)
    closes = np.append(opens[1:], len(labels))[:len(opens)] - 1
    begin = words.begins[text[opens]]
    return pa.StructArray.from_arrays(
        [pa.array(words.starts[opens] - begin), pa.array(words.ends[closes] - begin),
         names.take(pa.array(labels[opens]))], ["start", "end", "language"]), np.searchsorted(opens, words.first)


def identify(df: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Main language of each text, and the spans of each language in it.

    The script of a word narrows the languages it can be of.  A Viterbi pass
    over the whole text then labels its words, where each change of language
    has a price, so that a foreign name starts no span but a sentence does.

    Returns one row per input row: ``key, language``, the one with the most
    letters, ``share`` of the letters that are in it, and ``spans`` (start, end,
    language; code points).  A text without letters, null and empty ones
    included, is ``und`` with share 0.  Rows that repeat a key or have none get
    their own results, an empty table gives none, and other columns are not
    looked at.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = pa.array([*known.languages, UNKNOWN])
        for batch in by_size(batches, "text"):
            words = letter_words(batch["text"])
            if known.languages:
                labels = likeliest(known.word_scores(words), words.first, SWITCH)
            else:
                labels = np.zeros(len(words.starts), np.int16)
            text = np.repeat(np.arange(len(batch)), np.diff(words.first))
            letters = np.bincount(text * len(names) + labels, words.ends - words.starts,
                                  len(batch) * len(names)).reshape(len(batch), -1)
            total = letters.sum(1)
            main = np.where(total > 0, letters.argmax(1), len(names) - 1)
            spans, firsts = _spans(words, labels, names)
            yield pa.RecordBatch.from_arrays(
                [batch["key"], names.take(pa.array(main)), pa.array(letters.max(1) / np.maximum(total, 1)),
                 pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), spans)], ["key", "language", "share", "spans"])

    rows = df.select(df[key].alias("key"), df[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, language string, share double, "
                           "spans array<struct<start: long, end: long, language: string>>").withColumnRenamed("key", key)
