"""Bounded samples of labelled texts for fitting a classifier."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.llm.words import Words, mixed, window_hashes

# All labelled texts are used up to this many bytes; beyond, an even share of them.
SAMPLE_BYTES = 12 << 20
# Longer texts are left out of a fit, never out of scoring.
LONGEST_BYTES = 1 << 20


def with_labels(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts with their labels, and ``text_bytes``, the size of each.

    Sizes are taken before the join, so that summing them exchanges no texts.
    """
    return docs.select(key, text, F.octet_length(text).alias("text_bytes")).join(labels, key)


def labelled_sample(df: DataFrame, label: str, key: str = "doc_id", text: str = "text") -> pa.Table:
    """(text, label) of at most about ``SAMPLE_BYTES`` of text, chosen by a hash of the key.

    Rows without a label or with an empty text are left out.  Sizes come from
    the column ``text_bytes`` where there is one.
    """
    size = F.col("text_bytes") if "text_bytes" in df.columns else F.octet_length(text)
    usable = df.filter(F.col(label).isNotNull() & size.between(1, LONGEST_BYTES))
    total = usable.agg(F.sum(size)).first()[0] or 0
    share = min(1.0, SAMPLE_BYTES / max(total, 1))
    chosen = F.pmod(F.xxhash64(F.lit(41), F.col(key)), F.lit(1_000_000)) < int(share * 1_000_000)
    return usable.filter(chosen).select(
        F.col(text).alias("text"), F.col(label).cast("int").alias("label")).toArrow()


def first_of_copies(words: Words) -> np.ndarray:
    """Mark the texts that are no edited copy of an earlier one.

    A text is a copy if it shares one of eight smallest hashes of its
    three-word runs; words typical of one text would else seem frequent.
    """
    hashes = words.hashes
    runs = np.concatenate([window_hashes(hashes, 3), hashes[-2:], [np.uint64(0)]])
    least = [np.minimum.reduceat(mixed(runs ^ np.uint64(salt)), words.first[:-1]) for salt in range(1, 9)]
    fresh = np.ones(len(words.first) - 1, bool)
    for marks in least:
        earliest = np.zeros(len(fresh), bool)
        earliest[np.unique(marks, return_index=True)[1]] = True
        fresh &= earliest
    return fresh


def probability_line(evidence: np.ndarray, positive: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the log-odds of ``positive``, by damped Newton steps."""
    x = np.stack([evidence, np.ones(len(evidence))], 1)
    line = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -50, 50)))
        line += np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(2), x.T @ (positive - p) - 0.1 * line)
    return float(max(line[0], 0.0)), float(line[1])
