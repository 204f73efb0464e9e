"""Vectorised words of whole texts, and helpers shared by the operators of this package.

A word is a maximal run of bytes other than the ASCII space and the controls
``\\x09`` to ``\\x0D``. Words are handled as 64-bit hashes of their UTF-8 bytes,
computed for many texts at once with prefix sums instead of a Python loop.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from faultline.session import checkpoint_dir

CHUNK_BYTES = 1 << 20
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_rng = np.random.default_rng(20)
_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_POWERS = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the Parquet tables in ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share: the session's checkpoint folder, or the warehouse where none is set."""
    return (checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet into the shared folder, and read back.

    Later stages then read the table again after a lost executor instead of recomputing it.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/intermediate-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    """Powers 0 to n - 1 of ``base`` modulo 2^64, kept for later calls."""
    known = _POWERS[base]
    if len(known) < n:
        factors = np.full(max(n, CHUNK_BYTES), base, np.uint64)
        factors[0] = 1
        known = _POWERS[base] = np.multiply.accumulate(factors)
    return known[:n]


class Words(NamedTuple):
    """The words of some consecutive texts: text i has words offsets[i] to offsets[i + 1]."""

    first: int  # position of the first text within the batch
    data: np.ndarray  # the texts' bytes, one after the other
    bounds: np.ndarray  # text i has bytes bounds[i] to bounds[i + 1]
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # the byte after each word
    hashes: np.ndarray
    offsets: np.ndarray


def sequence_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each sequence of 64-bit values from a start to before an end."""
    terms = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, len(values)), out=terms[1:])
    return mix((terms[ends] - terms[starts]) * _powers(_BASE_INVERSE, len(values) + 1)[starts])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each span of bytes; ``lower`` reads A-Z as a-z."""
    return sequence_hashes((_LOWER_CODES if lower else _CODES)[data], starts, ends)


def words_of(texts: pa.Array, lower: bool = False) -> Iterator[Words]:
    """The words of a column of texts, in runs of texts of about ``CHUNK_BYTES``; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        bounds = offsets[first:last + 1] - offsets[first]
        part = data[offsets[first]:offsets[last]]
        inside = ~SPACE[part]
        before = np.zeros(len(part), bool)
        before[1:] = inside[:-1]
        before[bounds[:-1][bounds[:-1] < len(part)]] = False
        after = np.zeros(len(part), bool)
        after[:-1] = inside[1:]
        after[bounds[1:][bounds[1:] > 0] - 1] = False
        starts = np.flatnonzero(inside & ~before)
        ends = np.flatnonzero(inside & ~after) + 1
        yield Words(first, part, bounds, starts, ends, span_hashes(part, starts, ends, lower),
                    np.searchsorted(starts, bounds))
        first = last


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within one text, and the position of its first word."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    run = words.hashes[:n].copy()
    for k in range(1, size):
        run *= np.uint64(_BASE)
        run += words.hashes[k:n + k]
    text = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    at = np.flatnonzero(text[:n] == text[size - 1:])
    return mix(run[at]), at
