"""Toxic spans and document scores from a linear-chain conditional random field."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.llm.labelled import first_of_copies, labelled_sample, probability_line
from riskspark.llm.words import PUNCTUATION, Words, by_size, split_words

# A token's features are its word and its first bytes, each hashed to 2**20 weights.
HEADS = (4, 5, 6, 8)
WEIGHT_BITS = 20
# A feature marks toxic tokens only if it is this many times more frequent in toxic
# documents than in clean ones.
MIN_RATIO = 40
# Fitting cuts documents into runs of this many tokens, and works on about so many tokens at once.
FIT_RUN = 256
FIT_BLOCK = 1 << 19


def token_features(words: Words) -> np.ndarray:
    """Weight positions of each token, one row per kind of feature."""
    shift, found = np.uint64(64 - WEIGHT_BITS), np.empty((1 + len(HEADS), len(words.starts)), np.int32)
    for i, size in enumerate((None, *HEADS)):
        hashes = words.heads(size) if size else words.hashes
        found[i] = hashes * np.uint64(2 * i + 1) >> shift
    return found


def _blocks(first: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of whole sequences, from one number to another, with about ``FIT_BLOCK`` tokens each."""
    cuts = np.searchsorted(first, np.arange(0, first[-1], FIT_BLOCK)).tolist() + [len(first) - 1]
    return [(a, b) for a, b in zip(cuts, cuts[1:]) if a < b]


def marginals(odds: np.ndarray, first: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Probability that each token is toxic, given its whole sequence.

    ``odds`` are the tokens' own odds, sequence ``i`` is ``first[i]`` to
    ``first[i + 1]``, and ``moves[x, y]`` weighs going from state x to y.  The
    forward and backward passes carry one ratio per sequence and step through
    all sequences together, the longest first.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = first[:-1][order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
    (stay, enter), (leave, remain) = moves
    ahead, behind = np.empty(len(odds)), np.ones(len(odds))
    ratio = np.zeros(len(starts))
    for step, n in enumerate(active.tolist()):
        at = starts[:n] + step
        ratio = ratio[:n]
        ratio = odds[at] * (enter + ratio * remain) / (stay + ratio * leave)
        ahead[at] = ratio
    for step in range(len(active) - 1, 0, -1):
        at = starts[:active[step]] + step
        seen = odds[at] * behind[at]
        behind[at - 1] = (leave + seen * remain) / (stay + seen * enter)
    both = ahead * behind
    return both / (1 + both)


@dataclass
class ToxicityModel:
    """Weights of the field, and the line that turns token evidence into document log-odds."""

    weights: np.ndarray
    moves: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def tag(self, texts: pa.Array) -> tuple[Words, np.ndarray]:
        words = split_words(texts, lower=True, separators=PUNCTUATION)
        strength = sum(self.weights[kind] for kind in token_features(words))
        return words, marginals(np.exp(np.clip(strength, -30, 30)), words.first, np.exp(self.moves))

    def evidence(self, first: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        """Log of the expected number of toxic tokens in each document."""
        sums = np.concatenate([[0.0], np.cumsum(toxic)])
        return np.log(np.maximum(sums[first[1:]] - sums[first[:-1]], 0) + 1e-3)

    def score(self, first: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.evidence(first, toxic) + self.offset)))


def _documents_with(kind: np.ndarray, first: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """How many of the ``chosen`` documents hold each feature."""
    found = np.zeros(1 << WEIGHT_BITS, np.int64)
    for a, b in _blocks(first):
        document = np.repeat(np.arange(a, b), np.diff(first[a:b + 1]))
        counted = chosen[document]
        pairs = np.unique(document[counted] << WEIGHT_BITS | kind[first[a]:first[b]][counted])
        found += np.bincount(pairs & (1 << WEIGHT_BITS) - 1, minlength=len(found))
    return found


def _labelled_tokens(features: np.ndarray, first: np.ndarray, toxic: np.ndarray, fresh: np.ndarray) -> np.ndarray:
    """Mark the tokens of toxic documents that hardly occur in clean ones.

    Documents are labelled as wholes; a token counts as toxic if its document
    is and one of its features is typical of toxic documents: more frequent
    there than chance explains, given how many features are compared.  Only
    ``fresh`` documents, which copy no other, count.
    """
    marked = np.zeros(features.shape[1], bool)
    n_toxic, n_clean = max((toxic & fresh).sum(), 1), max((~toxic & fresh).sum(), 1)
    for kind in features:
        there, elsewhere = (_documents_with(kind, first, fresh & chosen) for chosen in (toxic, ~toxic))
        share, chance = there / np.maximum(there + elsewhere, 1), there.sum() / (there.sum() + elsewhere.sum())
        surprise = there * np.log(np.maximum(share, 1e-9) / chance) + elsewhere * np.log(
            np.maximum(1 - share, 1e-9) / (1 - chance))
        typical = (surprise > np.log(np.count_nonzero(there)) + 1) & (
            there / n_toxic >= MIN_RATIO * (elsewhere + 0.5) / n_clean)
        marked |= typical[kind]
    return marked & np.repeat(toxic, np.diff(first))


def fit(df: DataFrame, label: str, key: str = "doc_id", text: str = "text", rounds: int = 40) -> ToxicityModel:
    """Fit the field on a bounded sample of documents labelled 0 or 1.

    Maximises the likelihood of the token labels with adaptive gradient steps,
    then fits the document line by a few Newton steps on the same sample.
    Tokens are gone through in blocks, as the driver holds the whole sample.
    Without toxic or clean rows the model finds nothing toxic.
    """
    sample = labelled_sample(df, label, key, text)
    toxic = sample["label"].to_numpy() == 1
    model = ToxicityModel(np.zeros(1 << WEIGHT_BITS), np.zeros((2, 2)), offset=-5.0)
    if not toxic.any() or toxic.all():
        return model
    words = split_words(sample["text"].combine_chunks(), lower=True, separators=PUNCTUATION)
    features = token_features(words)
    target = _labelled_tokens(features, words.first, toxic, first_of_copies(words)).astype(float)
    runs = np.unique(np.concatenate([words.first, *(
        np.arange(a, b, FIT_RUN) for a, b in zip(words.first[:-1], words.first[1:]) if b - a > FIT_RUN)]))
    inner = np.ones(len(target), bool)
    inner[runs[:-1]] = False
    follows = np.flatnonzero(inner)
    model.moves[0, 1] = model.moves[1, 1] = np.log((target.mean() + 1e-6) / (1 - target.mean() + 1e-6))
    squares, move_squares = np.full(len(model.weights), 1e-8), np.full((2, 2), 1e-8)
    wanted_moves, given = _moves(target, follows), np.empty(len(target))
    for _ in range(rounds):
        for a, b in _blocks(runs):
            part = slice(runs[a], runs[b])
            strength = sum(model.weights[kind[part]] for kind in features)
            given[part] = marginals(np.exp(np.clip(strength, -30, 30)), runs[a:b + 1] - runs[a], np.exp(model.moves))
        error = target - given
        busy = np.flatnonzero(np.abs(error) > 1e-7)
        slope = -1e-3 * model.weights
        for kind in features:
            slope += np.bincount(kind[busy], error[busy], len(slope))
        squares += slope ** 2
        model.weights += 0.5 * slope / np.sqrt(squares)
        move_slope = wanted_moves - _moves(given, follows)
        move_squares += move_slope ** 2
        model.moves += 0.2 * move_slope / np.sqrt(move_squares)
    del features, inner, follows
    given = np.concatenate([model.tag(batch["text"])[1] for batch in by_size(
        iter(sample.select(["text"]).to_batches()), "text")])
    model.slope, model.offset = probability_line(model.evidence(words.first, given), toxic)
    return model


def _moves(toxic: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """Expected counts of each pair of neighbouring states."""
    before, after = toxic[follows - 1], toxic[follows]
    return np.array([[((1 - before) * (1 - after)).sum(), ((1 - before) * after).sum()],
                     [(before * (1 - after)).sum(), (before * after).sum()]])


def _spans(words: Words, toxic: np.ndarray) -> pa.Array:
    """Per text the (start, end) of each run of toxic tokens, in code points."""
    chars = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    hit = np.concatenate([[False], toxic > 0.5, [False]])
    opens, closes = hit[1:-1] & ~hit[:-2], hit[1:-1] & ~hit[2:]
    edges = words.first[:-1][np.diff(words.first) > 0]
    opens[edges] = hit[1 + edges]
    last = words.first[1:][np.diff(words.first) > 0] - 1
    closes[last] = hit[1 + last]
    opens, closes = np.flatnonzero(opens), np.flatnonzero(closes)
    text = np.searchsorted(words.first, opens, "right") - 1
    begin = chars[words.offsets[text]]
    spans = pa.StructArray.from_arrays([pa.array(chars[words.starts[opens]] - begin, pa.int64()),
                                        pa.array(chars[words.ends[closes]] - begin, pa.int64())], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(opens, words.first), pa.int32()), spans)


def score(df: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``key, score`` (0 to 1) and ``spans`` of toxic tokens.

    Each token gets its probability from the forward and backward passes over
    the whole text; their sum is the document's evidence, and spans are runs of
    tokens above one half (start, end in code points).  Null and empty texts
    get the score of no evidence.  Repeated rows get equal
    scores, an empty table gives no rows, and other columns are not looked at.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            words, toxic = shared.value.tag(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(shared.value.score(words.first, toxic)), _spans(words, toxic)],
                ["key", "score", "spans"])

    rows = df.select(df[key].alias("key"), df[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, score double, spans array<struct<start: long, end: long>>"
                           ).withColumnRenamed("key", key)
