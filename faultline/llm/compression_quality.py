"""Quality rules for documents: word statistics, and bands of compressibility.

Text that says the same thing again and again compresses far better than
prose; random strings, encoded data and markup soup compress far worse. The
measure is the size of a text over its size after zstandard, for the whole
text and for chunks of fixed size, so that a repetitive passage shows in a
long document too. Short texts compress less, so the limits go by length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.words import Words, span_hashes, windows, words_of

# Texts of fewer bytes than the first value have a ratio (bytes / compressed bytes) within the other two.
# Prose lies well inside: it has 1.6 to 1.9 at 1 KB, 2.0 to 2.3 at 8 KB and up to 3.0 at 100 KB.
BANDS = ((256, 0.70, 2.2), (512, 0.95, 2.4), (1024, 1.10, 2.6), (4096, 1.25, 2.9), (16384, 1.45, 3.3),
         (float("inf"), 1.55, 4.0))
CHUNK = 4096
BAD_CHUNKS = 0.5
LEVEL = 3
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

COLUMNS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, ratio double, "
           "bad_chunks double, base_failed boolean, kept boolean")


def in_band(size: int, compressed: int) -> bool:
    """Whether a text of ``size`` bytes compresses neither too well nor too badly for its length."""
    low, high = next((low, high) for most, low, high in BANDS if size < most)
    return low * compressed <= size <= high * compressed


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of flags set between each two neighbouring bounds."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _repeated(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of the keys found twice or more with the same owner, and of those that are not the first of theirs."""
    both = keys ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(both, kind="stable")
    same = both[order][1:] == both[order][:-1]
    again, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    later[order[1:][same]] = True
    again[order[:-1][same]] = True
    return again, later


def word_statistics(words: Words) -> dict[str, np.ndarray]:
    """Counts for each text: words, their code points, symbols, repeated lines, and words in repeated 3-word runs."""
    data, bounds, texts = words.data, words.bounds, len(words.bounds) - 1
    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.starts] += 1
    np.subtract.at(inside, words.ends, 1)
    in_word = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)

    # Lines end at a line feed or with their text.
    cuts = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.concatenate([bounds[:-1], cuts + 1]))
    stops = np.sort(np.concatenate([cuts, bounds[1:]]))
    with_word = np.searchsorted(words.starts, starts) < np.searchsorted(words.starts, stops)
    starts, stops = starts[with_word], stops[with_word]
    line_text = np.searchsorted(bounds, starts, "right") - 1
    _, later = _repeated(span_hashes(data, starts, stops), line_text)

    runs, at = windows(words, 3)
    word_text = np.repeat(np.arange(texts), np.diff(words.offsets))
    again, _ = _repeated(runs, word_text[at])
    covered = np.zeros(len(words.hashes), bool)
    for k in range(3):
        covered[at[again] + k] = True
    return {"n_words": np.diff(words.offsets), "word_chars": _sums(in_word & ((data & 0xC0) != 0x80), bounds),
            "n_symbols": _sums(SYMBOLS[data], bounds), "n_dup_lines": np.bincount(line_text[later], minlength=texts),
            "n_repeat_words": _sums(covered, words.offsets)}


def compression_verdict(text: memoryview, compressor: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """Ratio of the whole text, share of its chunks outside their band, and whether the text is kept."""
    size = len(text)
    if not size:
        return 0.0, 0.0, False
    compressed = len(compressor.compress(text))
    bad = chunks = 0
    if size > CHUNK:
        for at in (*range(0, size - CHUNK, CHUNK), size - CHUNK):  # the last chunk ends with the text
            chunks += 1
            bad += not in_band(CHUNK, len(compressor.compress(text[at:at + CHUNK])))
    share = bad / chunks if chunks else 0.0
    return size / compressed, share, in_band(size, compressed) and share < BAD_CHUNKS


def _measure(texts: pa.Array) -> Iterator[dict[str, np.ndarray]]:
    compressor = zstandard.ZstdCompressor(level=LEVEL)
    for words in words_of(texts):
        out = word_statistics(words)
        view = memoryview(words.data)
        found = [compression_verdict(view[a:b], compressor) for a, b in zip(words.bounds[:-1], words.bounds[1:])]
        ratio, bad, kept = (np.array(x) for x in zip(*found))
        failed = (out["n_words"] < 50) | (100 * out["n_repeat_words"] > 50 * out["n_words"])
        yield out | {"ratio": ratio, "bad_chunks": bad, "base_failed": failed, "kept": kept & ~failed}


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics and verdict for every row: the id and ``COLUMNS``.

    ``base_failed`` marks texts of fewer than 50 words, and those with more than half of their words in 3-word runs
    that the text repeats. ``kept`` also asks for a compression ratio within the band of the text's length, and for
    less than half of its chunks outside theirs. Null and empty texts have zero counts and are not kept. Repeated rows
    and null ids are reported like any other row; an empty table gives an empty report.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for out in _measure(batch.column(1)):
                n = len(out["kept"])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, n), *map(pa.array, out.values())],
                                                 names=["id", *out])
                at += n

    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, {COLUMNS}").withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows whose text ``quality_report`` keeps, with all their columns."""

    @F.pandas_udf("boolean")
    def kept(texts):
        import pandas as pd
        found = [out["kept"] for out in _measure(pa.Array.from_pandas(texts, type=pa.large_string()))]
        return pd.Series(np.concatenate(found) if found else np.zeros(0, bool))

    return docs.where(kept(F.col(text_col)))
