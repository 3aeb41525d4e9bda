"""Document quality by Naive Bayes scaled n-grams and a linear support vector machine."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskspark.llm.labelled import labelled_sample, probability_line
from riskspark.llm.words import by_size, mixed, split_words, window_hashes

# Features are word and byte n-grams, each hashed to one of 2**18 weights.
WEIGHT_BITS = 18
WORD_RUNS, BYTE_RUNS = (1, 2), (2, 3, 4)
COST, SMOOTHING = 1.0, 1.0


def indicators(texts: pa.Array) -> Iterator[np.ndarray]:
    """Distinct weight positions of the n-grams each text holds."""
    shift = np.uint64(64 - WEIGHT_BITS)
    words = split_words(texts)
    hashes = words.hashes
    by_words = [(n, window_hashes(hashes, n) >> shift) for n in WORD_RUNS]
    # A byte run is short, so its bytes packed into one number stand for it.
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)]).astype(np.uint64)
    size, packed, by_bytes = len(words.data), np.zeros(len(words.data), np.uint64), []
    for n in range(1, max(BYTE_RUNS) + 1):
        packed = packed << np.uint64(8) | padded[n - 1:n - 1 + size]
        if n in BYTE_RUNS:
            by_bytes.append((n, mixed(packed + np.uint64(n << 40)) >> shift))
    seen = np.zeros(1 << WEIGHT_BITS, bool)
    for i in range(len(texts)):
        for (begin, end), kinds in (((words.first[i], words.first[i + 1]), by_words),
                                    ((words.offsets[i], words.offsets[i + 1]), by_bytes)):
            for n, positions in kinds:
                seen[positions[begin:max(begin, end - n + 1)]] = True
        found = np.flatnonzero(seen)
        seen[found] = False
        yield found


@dataclass
class QualityModel:
    """One weight per hashed n-gram, and the line from margins to log-odds."""

    weights: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    offset: float = 0.0

    def margins(self, sets: Iterator[np.ndarray]) -> np.ndarray:
        """Margin of each text, scaled by the length of its indicator vector."""
        return np.array([self.weights[x].sum() / np.sqrt(max(len(x), 1)) + self.bias for x in sets])

    def score(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -50, 50)))


def fit(df: DataFrame, label: str, key: str = "doc_id", text: str = "text", rounds: int = 30) -> QualityModel:
    """Fit on a bounded sample of documents labelled 0 or 1.

    Each n-gram indicator is scaled by the log ratio of its smoothed shares in
    the two classes.  The hinge loss is then minimised by dual coordinate
    descent: one multiplier per document, moved in random order to its optimum
    with the others fixed.  Margins held out of a half-sized fit give the line
    to probabilities.  With one class only, every text gets that class's score.
    """
    sample = labelled_sample(df, label, key, text)
    good = sample["label"].to_numpy() == 1
    if not len(good) or good.all() or not good.any():
        return QualityModel(np.zeros(1 << WEIGHT_BITS), offset=5.0 if good.all() else -5.0)
    sets = [x for batch in by_size(iter(sample.to_batches()), "text") for x in indicators(batch["text"])]
    folds = np.random.default_rng(3).permutation(len(sets)) % 2
    margins = np.empty(len(sets))
    for fold in (0, 1):
        inner, outer = np.flatnonzero(folds != fold), np.flatnonzero(folds == fold)
        half = _support_vectors([sets[i] for i in inner], good[inner], rounds)
        margins[outer] = half.margins(sets[i] for i in outer)
    model = _support_vectors(sets, good, rounds)
    model.slope, model.offset = probability_line(margins, good)
    return model


def _support_vectors(sets: list[np.ndarray], good: np.ndarray, rounds: int) -> QualityModel:
    n_weights = 1 << WEIGHT_BITS
    counts = [np.bincount(np.concatenate([s for s, g in zip(sets, good) if g == side] or [np.empty(0, int)]),
                          minlength=n_weights) + SMOOTHING for side in (True, False)]
    ratios = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    values = [ratios[x] / np.sqrt(max(len(x), 1)) for x in sets]
    norms = np.array([v @ v + 1 for v in values])
    signs, multipliers = np.where(good, 1.0, -1.0), np.zeros(len(sets))
    weights, bias, rng = np.zeros(n_weights), 0.0, np.random.default_rng(7)
    for _ in range(rounds):
        moved = 0.0
        for i in rng.permutation(len(sets)):
            x, v = sets[i], values[i]
            slack = signs[i] * (weights[x] @ v + bias) - 1
            new = min(max(multipliers[i] - slack / norms[i], 0.0), COST)
            step = (new - multipliers[i]) * signs[i]
            if step:
                weights[x] += step * v
                bias += step
                multipliers[i] = new
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return QualityModel(weights * ratios, bias)


def score(df: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``key, score``, higher where quality is likelier good.

    Whole texts are read.  Null and empty texts hold no n-grams and get the
    score of the bias alone.  Repeated rows get equal
    scores, an empty table gives no rows, and other columns are not looked at.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            margins = shared.value.margins(indicators(batch["text"]))
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(shared.value.score(margins))], ["key", "score"])

    rows = df.select(df[key].alias("key"), df[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, score double").withColumnRenamed("key", key)
