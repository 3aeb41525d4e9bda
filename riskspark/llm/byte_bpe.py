"""Byte-level BPE encoding and decoding in linear time."""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame

from riskspark.llm.words import by_size

# How byte-level vocabularies of this kind cut a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Encoded pieces and judged pairs remembered within a task, about 40 MB.
REMEMBERED, LONGEST_REMEMBERED = 100_000, 64


class ByteBpe:
    """Encoder and decoder for a table of token ranks, given as lines of base64 token and rank.

    Bytes are handled as Latin-1 characters, so one automaton over all tokens
    finds the longest token at every byte of a piece.  The encoder takes that
    token if it is compatible with the one before, else a shorter one, else it
    steps back; no end of a token is tried again once it led nowhere.
    """

    def __init__(self, ranks: bytes, pattern: str):
        self.find = regex.compile(pattern).findall
        pairs = [line.split() for line in ranks.splitlines() if line.strip()]
        self.ids = {base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in pairs}
        tokens = {rank: token for token, rank in self.ids.items()}
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ids.items():
            self.automaton.add_word(token, rank)
        self.automaton.make_automaton()
        self.lengths = np.zeros(max(tokens) + 1, np.int64)
        for rank, token in tokens.items():
            self.lengths[rank] = len(token)
        self.size = self.lengths.tolist()
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.spelled = np.frombuffer("".join(tokens[r] for r in sorted(tokens)).encode("latin-1"), np.uint8)
        self.shorter = {rank: next((self.ids[token[:n]] for n in range(len(token) - 1, 0, -1)
                                    if token[:n] in self.ids), None) for rank, token in tokens.items()}
        self.merged: dict[tuple[int, int], int] = {}
        self.parts = {rank: (rank, rank) for rank in tokens}
        self.judged: dict[tuple[int, int], bool] = {}
        for rank in sorted(tokens):
            self._learn_merge(rank, tokens[rank])
        self.judged.clear()
        self.pieces: dict[str, bytes] = {}

    def _learn_merge(self, rank: int, token: str) -> None:
        """Find the two earlier tokens whose merge makes this one."""
        left = self.shorter[rank]
        while left is not None:
            right = self.ids.get(token[self.size[left]:])
            if right is not None and max(left, right) < rank and self._stands(left, right):
                self.merged[left, right] = rank
                self.parts[rank] = (left, right)
                return
            left = self.shorter[left]

    def _stands(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens yields just these two.

        Takes merges back, latest first, and looks whether the two neighbours
        then at the boundary would have merged before that.
        """
        latest = len(self.size) + 1
        while True:
            if self.merged.get((left, right), latest) < latest:
                return False
            inner_left, inner_right = self.parts[left][1], self.parts[right][0]
            if inner_right == right or left > right and inner_left != left:
                if inner_left == left:
                    return True
                latest, left = left, inner_left
            else:
                latest, right = right + 1, inner_right

    def _compatible(self, left: int, right: int) -> bool:
        known = self.judged.get((left, right))
        if known is None:
            if len(self.judged) >= REMEMBERED:
                self.judged.clear()
            known = self.judged[left, right] = self._stands(left, right)
        return known

    def _merge(self, piece: str) -> list[int]:
        if piece in self.ids:
            return [self.ids[piece]]
        longest = [0] * len(piece)
        for end, token in self.automaton.iter(piece):
            longest[end + 1 - self.size[token]] = token
        usable = bytearray(b"\1" * (len(piece) + 1))
        out: list[int] = []
        at, token = 0, longest[0]
        while at < len(piece):
            end = at + self.size[token]
            if usable[end] and (not out or self._compatible(out[-1], token)):
                out.append(token)
                at = end
                token = longest[at] if at < len(piece) else token
                continue
            token = self.shorter[token]
            while token is None:
                usable[at] = 0
                token = out.pop()
                at -= self.size[token]
                token = self.shorter[token]
        return out

    def encode(self, text: str) -> bytes:
        """Token ids of the text, as packed 32-bit integers."""
        known, out = self.pieces, []
        for piece in self.find(text):
            ids = known.get(piece)
            if ids is None:
                ids = array("i", self._merge(piece.encode().decode("latin-1"))).tobytes()
                if len(piece) <= LONGEST_REMEMBERED:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[piece] = ids
            out.append(ids)
        return b"".join(out)

    def forget(self) -> None:
        """Free what was remembered; the worker may serve other jobs next."""
        self.pieces.clear()
        self.judged.clear()

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All bytes of the tokens in a row, and where each token ends in them."""
        sizes = self.lengths[ids]
        ends = np.cumsum(sizes)
        places = np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(int(sizes.sum()))
        return self.spelled[places], ends


@lru_cache(maxsize=2)
def _codec(ranks: bytes, pattern: str) -> ByteBpe:
    return ByteBpe(ranks, pattern)


def _encoder(ranks: Broadcast, pattern: str):
    """For mapInArrow: (key, text) to (key, ids)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value, pattern)
        for batch in by_size(batches, "text"):
            packed = [codec.encode(text) if text else b"" for text in batch["text"].to_pylist()]
            ends = np.cumsum([0, *map(len, packed)]) // 4
            ids = pa.array(np.frombuffer(b"".join(packed), np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)], ["key", "ids"])
        codec.forget()
    return run


def _decoder(ranks: Broadcast, pattern: str):
    """For mapInArrow: (key, ids) to (key, ids, decoded)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value, pattern)
        for whole in batches:
            for at in range(0, len(whole), 256):
                batch = whole.slice(at, 256)
                lists = batch["ids"].fill_null([])
                data, ends = codec.decode(lists.flatten().to_numpy())
                offsets = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(
                    lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)]
                decoded = pa.Array.from_buffers(pa.binary(), len(batch), [
                    None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([batch["key"], batch["ids"], decoded], ["key", "ids", "decoded"])
    return run


def _mapped(df: DataFrame, columns: dict[str, str], run, result: str) -> DataFrame:
    rows = df.select(*[df[column].alias(name) for name, column in columns.items()])
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, {result}").withColumnRenamed("key", columns["key"])


def encode(df: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """One row per input row: ``key, ids``, the tokens of the whole text.

    ``ranks`` is the content of a rank file; special tokens are plain text.  A
    null or empty text has no tokens, and an empty table no rows.  Rows that
    repeat a key get their own results.  Other columns are not looked at.
    """
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    return _mapped(df, {"key": key, "text": text}, _encoder(shared, pattern), "ids array<int>")


def decode(df: DataFrame, ranks: bytes, key: str = "doc_id", ids: str = "ids",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """One row per input row: ``key, ids, decoded`` (UTF-8 bytes); null ids decode to nothing.

    Repeated rows get equal results, and an empty table gives no rows.
    """
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    return _mapped(df, {"key": key, "ids": ids}, _decoder(shared, pattern), "ids array<int>, decoded binary")


def round_trip(df: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text",
               pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``decode(encode(df))`` in one pass, so that each task needs one Python worker and one codec."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    encoded, decoded = _encoder(shared, pattern), _decoder(shared, pattern)
    return _mapped(df, {"key": key, "text": text}, lambda batches: decoded(encoded(batches)),
                   "ids array<int>, decoded binary")
