"""Byte-level BPE encoding and decoding by an Aho-Corasick automaton.

A sequence of tokens is the one that BPE merging makes exactly if every token
encodes to itself and every two neighbours, joined and merged again, come out
as the same two tokens. The encoder therefore walks a piece from the left,
takes the longest token at each position, and goes back to a shorter one (or
one token further back) when two neighbours are not compatible. Positions that
led nowhere are remembered, so the work stays linear in the piece's length.

The automaton works on text, so every byte is mapped to the Latin-1 character
of the same code.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Splits a text into the pieces that are merged on their own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES = 600_000
CACHED_PAIRS = 1_000_000
CACHED_LENGTH = 64


class BytePairCodec:
    """Encodes texts to token ids and back. ``rank_lines`` has a base64 token and its rank per line."""

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT_PATTERN):
        pairs = (line.split() for line in rank_lines.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.sizes = {rank: len(token) for token, rank in self.ranks.items()}
        self.bytes = np.full(max(self.tokens) + 1, None, object)
        for rank, token in self.tokens.items():
            self.bytes[rank] = token.encode("latin-1")
        self.pieces = regex.compile(pattern)
        self.compatible: dict[int, bool] = {}  # by both ids in one number
        self.cache: dict[str, bytes] = {}
        self.automaton = ahocorasick.Automaton()
        self.reachable = {rank for token, rank in self.ranks.items() if self._merge(token) == [rank]}
        for rank in self.reachable:
            self.automaton.add_word(self.tokens[rank], rank)
        self.automaton.make_automaton()
        # The longest reachable token that starts each token and is shorter than it.
        self.shorter = {rank: next((self.ranks[t[:n]] for n in range(len(t) - 1, 0, -1)
                                    if self.ranks.get(t[:n]) in self.reachable), -1)
                        for t, rank in ((self.tokens[r], r) for r in self.reachable)}

    def _merge(self, text: str) -> list[int]:
        """Plain BPE of a short text: join the neighbours of lowest rank, leftmost first, until none join."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, 1 << 60) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == 1 << 60:
                break
            at = ranks.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def _fit(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens stay as they are when their text is merged anew."""
        if len(self.compatible) >= CACHED_PAIRS:
            self.compatible.clear()
        fit = self._merge(self.tokens[left] + self.tokens[right]) == [left, right]
        self.compatible[left << 32 | right] = fit
        return fit

    def encode_piece(self, piece: str) -> list[int]:
        """Token ids of one piece, given as Latin-1 text of its bytes."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        sizes, shorter, known, length = self.sizes, self.shorter, self.compatible.get, len(piece)
        longest = [-1] * (length + 1)
        for end, token in self.automaton.iter(piece):
            longest[end + 1 - sizes[token]] = token
        dead: set[int] = set()
        out: list[int] = []
        at, token, left = 0, longest[0], -1
        while at < length:
            while token >= 0:
                end = at + sizes[token]
                if end not in dead:
                    if left < 0:
                        break
                    fit = known(left << 32 | token)
                    if fit or (fit is None and self._fit(left, token)):
                        break
                token = shorter[token]
            if token >= 0:
                out.append(token)
                at, left, token = end, token, longest[end]
            elif out:
                dead.add(at)
                token = out.pop()
                at -= sizes[token]
                left, token = out[-1] if out else -1, shorter[token]
            else:
                raise ValueError("the ranks lack a single byte of this text")
        return out

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text."""
        cache, found = self.cache, []
        for piece in self.pieces.findall(text):
            ids = cache.get(piece)
            if ids is None:
                ids = array("i", self.encode_piece(piece.encode().decode("latin-1"))).tobytes()
                if len(piece) <= CACHED_LENGTH:
                    if len(cache) >= CACHED_PIECES:
                        cache.clear()
                    cache[piece] = ids
            found.append(ids)
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the tokens stand for."""
        return b"".join(self.bytes[ids].tolist())


_codecs: dict[int, BytePairCodec] = {}


def _codec(lines: bytes) -> BytePairCodec:
    """One codec per Python worker, whatever number of tasks it runs."""
    key = hash(lines)
    if key not in _codecs:
        _codecs[key] = BytePairCodec(lines)
    return _codecs[key]


def read_ranks(path: str) -> bytes:
    """The contents of a rank file; a vocabulary has a fixed size, so it is sent along with the tasks."""
    with open(path, "rb") as f:
        return f.read()


def encode(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: the id column and ``ids`` (array of int).

    A null text counts as empty and has no ids. Rows keep their number and their ids, null and repeated ones
    included; other columns are left out, so their names cannot clash.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [codec.encode(t or "") for t in part.column(1).to_pylist()]
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids), pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column(0), column], names=["id", "ids"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, ranks: bytes, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Adds ``decoded`` (binary) to the id and ``ids`` columns: the bytes of the tokens; null ids give no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    source = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                lists = part.column(1).fill_null([])
                ids, bounds = lists.flatten().to_numpy(), np.cumsum([0, *pc.list_value_length(lists).to_numpy()])
                texts = [codec.decode(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())],
                                                 names=["id", "ids", "decoded"])

    kind = source.schema["id"].dataType.simpleString()
    return (source.mapInArrow(run, f"id {kind}, ids array<int>, decoded binary")
            .withColumnsRenamed({"id": id_col, "ids": ids_col}))
