"""Alignment of two tokenizers: where their tokens end together in the same text."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.llm.byte_bpe import SPLIT_PATTERN
from riskspark.llm.staging import staged
from riskspark.llm.words import by_size

# Text aligned at once; many documents in step with each other keep the vectors long.
BATCH_BYTES = 2 << 20
# Ids have at most this many bits, so that a pair and its text's number fit one integer.
ID_BITS = 20
# Token pairs looked up in a table that every executor holds, about 100 MB; the rest are joined.
BROADCAST_PAIRS = 1_000_000


class Tokens:
    """Token ids of many texts in a row, and the bytes that each id stands for."""

    def __init__(self, spelled: list[bytes]):
        self.size = np.array([len(x) for x in spelled], np.int64)
        self.place = np.cumsum(self.size) - self.size
        self.bytes = np.frombuffer(b"".join(spelled), np.uint8)
        self.inner, self.last_a, self.last_b = (
            np.array([f"{i}{mark}" for i in range(len(spelled))], object) for mark in ",|;")

    def spell(self, ids: np.ndarray) -> np.ndarray:
        sizes = self.size[ids]
        ends = np.cumsum(sizes)
        return self.bytes[np.repeat(self.place[ids] - ends + sizes, sizes) + np.arange(int(sizes.sum()))]


class RankedTokens(Tokens):
    """Byte-level BPE from the content of a rank file."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        spelled = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            spelled[rank] = token
        super().__init__(spelled)
        self.encoding = tiktoken.Encoding("ranked", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(" " + text), np.int32)


class PieceTokens(Tokens):
    """Subword pieces with byte fallback from the content of a model file."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.processor.get_piece_size())
        super().__init__([bytes([int(piece[3:5], 16)]) if self.processor.is_byte(i) else
                          piece.replace("▁", " ").encode() for i, piece in
                          zip(ids, map(self.processor.id_to_piece, ids))])

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.processor.encode(text, num_threads=1), np.int32)


@lru_cache(maxsize=1)
def _tokenizers(ranks: bytes, model: bytes) -> tuple[RankedTokens, PieceTokens]:
    return RankedTokens(ranks), PieceTokens(model)


def merge_ends(a_ends: np.ndarray, b_ends: np.ndarray, a_first: np.ndarray, b_first: np.ndarray) -> np.ndarray:
    """For each A token the B token that ends at the same byte, or -1.

    Text ``i`` has the A tokens ``a_first[i]`` to ``a_first[i + 1]``, likewise
    for B; ends count on over all texts.  Each step moves one pointer pair per
    text: past both tokens where they end together, which links them and makes
    a cut, else past the one that ends first.  Finished texts leave the vectors.
    """
    linked = np.full(len(a_ends), -1, np.int64)
    here = np.flatnonzero(np.diff(a_first))
    a, b, stop = a_first[here], b_first[here], a_first[here + 1]
    while len(a):
        ahead = a_ends[a] - b_ends[b]
        together = ahead == 0
        linked[a[together]] = b[together]
        a = a + (ahead <= 0)
        b = b + (ahead >= 0)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return linked


def _encoded(a: Tokens, b: Tokens, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids of each text both ways; none unless both spell it out exactly."""
    none = np.empty(0, np.int32)
    for text in texts:
        ids = (a.encode(text), b.encode(text)) if text else (none, none)
        whole = b" " + text.encode() if text else b""
        yield ids if all(t.spell(x).tobytes() == whole for t, x in zip((a, b), ids)) else (none, none)


def _written(a: Tokens, b: Tokens, a_ids: np.ndarray, b_ids: np.ndarray, linked: np.ndarray,
             texts: np.ndarray) -> list[str]:
    """The groups between cuts, ``a1,a2|b1;a3|b2,b3``, of each text; ``texts`` is where their tokens start."""
    a_cut, b_cut = linked >= 0, np.zeros(len(b_ids), bool)
    a_ends, b_ends = np.flatnonzero(a_cut), linked[a_cut]
    b_cut[b_ends] = True
    a_marked, b_marked = a.inner[a_ids], b.inner[b_ids]
    a_marked[a_ends], b_marked[b_ends] = a.last_a[a_ids[a_ends]], b.last_b[b_ids[b_ends]]
    # Before an A token stand the B tokens of earlier groups; before a B token also the A tokens of its own.
    parts = np.empty(len(a_ids) + len(b_ids), object)
    parts[np.arange(len(a_ids)) + np.append(0, b_ends + 1)[np.cumsum(a_cut) - a_cut]] = a_marked
    parts[np.arange(len(b_ids)) + a_ends[np.cumsum(b_cut) - b_cut] + 1] = b_marked
    return ["".join(parts[i:j])[:-1] for i, j in zip(texts.tolist(), texts[1:].tolist())]


def align(df: DataFrame, ranks: bytes, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize each text, after a space, both ways and link the tokens that end at the same byte.

    ``ranks`` (A) and ``model`` (B) are the contents of a rank file and of a
    piece model; special tokens are plain text.  Returns one row per input row:
    ``key, n_a, n_b, n_links``, ``groups``, the text's tokens cut wherever both
    kinds end (``a1,a2|b1;a3|b2,b3``), and ``links``, the distinct id pairs
    ``(a, b)`` at the cuts with the number ``n`` of times each is there.

    A null or empty text has no tokens; nor has one that either tokenizer does
    not spell out exactly.  Whole texts are read.  Rows that repeat a key or
    have none get their own results, an empty table gives none, and other
    columns are not looked at.
    """
    shared = df.sparkSession.sparkContext.broadcast((ranks, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _tokenizers(*shared.value)
        for batch in by_size(batches, "text", BATCH_BYTES):
            rows = list(_encoded(a, b, batch["text"].to_pylist()))
            (a_ids, a_first), (b_ids, b_first) = [
                (np.concatenate(ids), np.cumsum([0, *map(len, ids)])) for ids in zip(*rows)]
            linked = merge_ends(np.cumsum(a.size[a_ids]), np.cumsum(b.size[b_ids]), a_first, b_first)
            cuts = np.flatnonzero(linked >= 0)
            counts = np.diff(np.searchsorted(cuts, a_first))
            # Equal pairs of a text, packed with its number into one integer, become one entry.
            packed, times = np.unique(np.repeat(np.arange(len(batch)), counts) << 2 * ID_BITS | a_ids[cuts].astype(
                np.int64) << ID_BITS | b_ids[linked[cuts]], return_counts=True)
            firsts = np.searchsorted(packed, np.arange(len(batch) + 1) << 2 * ID_BITS)
            mask = (1 << ID_BITS) - 1
            pairs = pa.StructArray.from_arrays(
                [pa.array(x.astype(np.int32)) for x in (packed >> ID_BITS & mask, packed & mask, times)], ["a", "b", "n"])
            yield pa.RecordBatch.from_arrays([
                batch["key"], pa.array(np.diff(a_first)), pa.array(np.diff(b_first)), pa.array(counts),
                pa.array(_written(a, b, a_ids, b_ids, linked, a_first + b_first), pa.string()),
                pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), pairs),
            ], ["key", "n_a", "n_b", "n_links", "groups", "links"])

    rows = df.select(df[key].alias("key"), df[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, n_a long, n_b long, n_links long, groups string, "
                           "links array<struct<a: int, b: int, n: int>>").withColumnRenamed("key", key)


def link_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, uses, best): how many links of the corpus join two ids, and whether no other A id has more with this b."""
    uses = staged(aligned.select(F.explode("links").alias("link")).groupBy("link.a", "link.b").agg(
        F.sum("link.n").alias("uses")), "link-uses")
    most = uses.groupBy("b").agg(F.max("uses").alias("most"))
    return staged(uses.join(most, "b").select(
        "a", "b", "uses", (F.col("uses") == F.col("most")).cast("long").alias("best")), "link-counts")


def with_link_support(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by how well the whole corpus supports each row's links.

    ``n_best`` counts those that are the most frequent ones of their B id, ties
    included, and ``count_sum`` adds up their corpus-wide uses.

    Id pairs are looked up in a broadcast table.  Where there are too many of
    them, it holds those used so often that only a bounded number can be; the
    other links, none of them frequent, are exchanged and joined.
    """
    rows = staged(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = link_counts(rows)
    n_pairs, n_links = counts.agg(F.count(F.lit(1)), F.sum("uses")).first()
    least = n_links / BROADCAST_PAIRS if n_pairs > BROADCAST_PAIRS else 0
    found = rows.select("row", F.explode("links").alias("link")).select("row", "link.*").join(
        F.broadcast(counts.filter(F.col("uses") >= least)), ["a", "b"], "left")
    support = lambda links: links.groupBy("row").agg(
        F.sum(F.col("best") * F.col("n")).alias("n_best"), F.sum(F.col("uses") * F.col("n")).alias("count_sum"))
    supported = support(found)
    if least:
        rare = found.filter("uses IS NULL").select("row", "a", "b", "n").join(counts, ["a", "b"])
        supported = supported.union(support(rare)).groupBy("row").agg(
            F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.drop("links").join(supported, "row", "left").select(
        *[c for c in aligned.columns if c != "links"], F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"))
