"""Near-duplicate documents by SetSketch registers.

A document is the set of its runs of five words. Its sketch has 192 registers:
each is the least of one exponentially distributed hash over the set, kept on
a logarithmic scale and truncated to 16 bits. Registers of a union are the
maxima of the parts' registers, and similar sets agree in many of them.

Finding the links takes four steps:

1. Documents with equal sets become one class; only classes are compared.
2. Registers are banded. Classes that share a band are joined into clusters,
   so two sets of similarity 0.85 land in different clusters once in millions.
3. Within a cluster, the likelihood of the two sketches' greater, smaller and
   equal registers says which classes can be similar at all.
4. For those the full sets are compared, and only true links remain.

A cluster is dealt out in blocks of bounded size, so a huge group of copies is
never in one task. Its least set joins every block, and all that turn out to be
connected with it are settled: they need not meet each other again. Only sets
still open are compared with the cluster's other blocks, two blocks at a time, so
the work on linked copies grows with their number, not with its square.
Each task reports at most one link per class, enough to keep what it found connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.components import connected_components
from faultline.llm.words import Words, mix, stored, windows, words_of

RUN = 5
PERCENT = 85  # 100 * shared runs >= PERCENT * all runs of both
BANDS, ROWS = 32, 6
REGISTERS = BANDS * ROWS
BASE = 1.001
RATE = 20.0
# Six standard deviations below the similarity asked for.
LEAST_ESTIMATE = 0.70
BLOCK_WEIGHT = 1 << 14

_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(0, 2**31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 2**32, REGISTERS, dtype=np.uint32)
_BAND_FACTORS = _rng.integers(0, 2**62, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def run_sets(words: Words) -> list[np.ndarray]:
    """The sorted, distinct hashes of each text's runs of five words; a shorter text is one run as a whole."""
    runs, at = windows(words, RUN)
    cuts = np.searchsorted(at, words.offsets)
    out = []
    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        if b > a:
            out.append(np.unique(runs[a:b]))
            continue
        few = words.hashes[words.offsets[k]:words.offsets[k + 1]]
        weights = np.arange(1, len(few) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)
        out.append(mix((few * weights).sum(keepdims=True) + np.uint64(len(few))) if len(few) else few)
    return out


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """The SetSketch registers of non-empty sets, one row per set."""
    small = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    least = np.empty((REGISTERS, len(sets)), np.uint32)
    for k in range(REGISTERS):
        least[k] = np.minimum.reduceat(small * _FACTORS[k] + _SHIFTS[k], starts)
    exponential = -np.log1p(-(least.T + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 65535).astype(np.uint16)


def can_be_similar(a: np.ndarray, n_a: np.ndarray, b: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """For each sketch of ``a`` and each of ``b``: whether their likeliest similarity is at least LEAST_ESTIMATE.

    The likelihood of the counts of greater, smaller and equal registers is concave in the similarity, so its
    maximum lies at or above a value where its slope is not negative there.
    """
    greater = np.empty((len(a), len(b)))
    equal = np.empty((len(a), len(b)))
    for k in range(len(a)):
        greater[k] = (a[k] > b).sum(axis=1)
        equal[k] = (a[k] == b).sum(axis=1)
    smaller = a.shape[1] - greater - equal
    u = n_a[:, None] / (n_a[:, None] + n_b[None, :])
    v = 1 - u
    step, j = (BASE - 1) / BASE, LEAST_ESTIMATE
    only_a, only_b = u - v * j, v - u * j
    possible = (only_a > 0) & (only_b > 0)
    only_a, only_b = np.where(possible, only_a, 0.5), np.where(possible, only_b, 0.5)

    def chance(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rest = 1 - x * step
        return -np.log(rest) / np.log(BASE), step / (np.log(BASE) * rest)

    (p_a, d_a), (p_b, d_b) = chance(only_a), chance(only_b)
    slope = equal * (v * d_a + u * d_b) / (1 - p_a - p_b) - greater * v * d_a / p_a - smaller * u * d_b / p_b
    return possible & (slope >= 0)


def membership(sets: DataFrame) -> np.ndarray:
    """A filter of fixed size (2^26 bits) that all given sets pass, and few others as long as those are far fewer."""
    words = sets.groupBy(F.shiftrightunsigned("set_id", 44).cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(set_id & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(1 << 20, np.uint64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return bits


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys pass a ``membership`` filter."""
    return (bits[(keys >> np.uint64(44)).astype(np.int64)] >> (keys & np.uint64(63)) & np.uint64(1)).astype(bool)


def _sketched(docs: DataFrame, id_col: str, text_col: str, wanted: Broadcast | None = None) -> DataFrame:
    """Per text: id, n_runs, set_id (null without words) and sketch.

    With ``wanted`` (a ``membership`` filter) also the text, but only for sets that pass, and once per task.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for words in words_of(batch.column(1), lower=True):
                sets = run_sets(words)
                sizes = np.array([len(s) for s in sets], np.int64)
                full = np.flatnonzero(sizes)
                keys = np.zeros(len(sets), np.uint64)
                sketches = np.full(len(sets), None, object)
                if len(full):
                    filled = [sets[k] for k in full]
                    starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                    flat = np.concatenate(filled)
                    keys[full] = mix(np.add.reduceat(flat, starts) ^ mix(np.add.reduceat(mix(flat), starts)))
                    if wanted is not None:
                        pass_ = passes(wanted.value, keys[full])
                        full = [k for k in full[pass_] if not (keys[k] in seen or seen.add(keys[k]))]
                        filled = [sets[k] for k in full]
                    if filled:
                        sketches[full] = [x.tobytes() for x in registers(filled)]
                part = batch.slice(words.first, len(sets))
                columns = [part.column(0), pa.array(sizes), pa.array(keys.view(np.int64), mask=sizes == 0),
                           pa.array(sketches, pa.binary())]
                names = ["id", "n_runs", "set_id", "sketch"]
                if wanted is not None:
                    columns, names = [c.take(pa.array(full, pa.int64())) for c in (*columns, part.column(1))], [*names, "text"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, n_runs long, set_id long, sketch binary" + ", text string" * (wanted is not None))


def _bands(sketched: DataFrame) -> DataFrame:
    """Every band of every sketch: band (a hash of its registers and its position), set_id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, BANDS, ROWS)
            bands = mix((table * _BAND_FACTORS).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
            sets = np.repeat(batch.column(0).to_numpy(), BANDS)
            yield pa.RecordBatch.from_arrays([pa.array(bands.ravel().view(np.int64)), pa.array(sets)],
                                             names=["band", "set_id"])

    full = sketched.where("set_id is not null").select("set_id", "sketch")
    return full.mapInArrow(run, "band long, set_id long")


def compare_blocks(group: pd.DataFrame) -> pd.DataFrame:
    """Links found among the sets of one or two blocks: set_id a, and b, the least set of those connected with it here."""
    group = group.drop_duplicates("set_id").sort_values("set_id").reset_index(drop=True)
    none = pd.DataFrame({"a": np.zeros(0, np.int64), "b": np.zeros(0, np.int64)})
    sketches = np.frombuffer(b"".join(group.sketch), np.uint16).reshape(len(group), REGISTERS)
    sizes = group.n_runs.to_numpy(float)
    possible = can_be_similar(sketches, sizes, sketches, sizes)
    np.fill_diagonal(possible, False)
    rows = np.flatnonzero(possible.any(axis=1))
    if not len(rows):
        return none
    sets = [s for words in words_of(pa.array(group.text.iloc[rows], pa.large_string()), lower=True) for s in run_sets(words)]
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, column, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(found > 1) - 1
    keep = found[column] > 1
    owner, column = owner[keep], number[column[keep]]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [first, first + 4096])
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        shared += has @ has.T
    shared = shared.astype(np.int64)
    linked = possible[np.ix_(rows, rows)] & (100 * shared >= PERCENT * (size[:, None] + size[None, :] - shared))
    np.fill_diagonal(linked, True)
    root = np.arange(len(sets))
    while True:
        lower = np.where(linked, root[None, :], len(sets)).min(axis=1)
        if (lower == root).all():
            break
        root = lower
    ids = group.set_id.to_numpy()[rows]
    return pd.DataFrame({"a": ids, "b": ids[root]})[root != np.arange(len(sets))]


def _links(members: DataFrame) -> DataFrame:
    """True links (a, b) that connect what is connected within each cluster of ``members``, which must be stored."""

    def blocks(rows: Column) -> Column:
        weight = F.sum(F.when(rows, F.col("n_runs") + 64))
        return F.coalesce(F.ceil(weight / BLOCK_WEIGHT), F.lit(0)).cast("int")

    def dealt(n: Column) -> Column:
        return F.pmod(F.xxhash64("set_id"), n).cast("int")

    least = F.col("set_id") == F.col("cluster")
    content = ["set_id", "n_runs", "sketch", "text"]
    sized = members.join(stored(members.groupBy("cluster").agg(blocks(F.lit(True)).alias("blocks"))), "cluster")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    first = sized.select("cluster", F.explode(F.when(least, every).otherwise(F.array(dealt(F.col("blocks"))))).alias("i"), *content)
    links = stored(first.groupBy("cluster", "i").applyInPandas(compare_blocks, "a long, b long"))

    settled = links.select(F.col("a").alias("set_id"), F.col("b").alias("cluster"), F.lit(True).alias("settled")).distinct()
    rest = (sized.where("blocks > 1").drop("blocks").join(settled, ["cluster", "set_id"], "left")
            .withColumn("settled", F.col("settled").isNotNull() | least))
    parts = stored(rest.groupBy("cluster").agg(blocks(~F.col("settled")).alias("open"), blocks(F.col("settled")).alias("closed"))
                   .where("open > 0"))
    n_open, n_closed = F.col("open"), F.col("closed")
    own = F.when(F.col("settled"), n_open + dealt(n_closed)).otherwise(dealt(n_open))
    met = F.when(F.col("settled"), n_open).otherwise(n_open + n_closed)
    again = (rest.join(parts, "cluster").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), met - 1)))
             .select("cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), *content))
    return links.union(again.groupBy("cluster", "i", "j").applyInPandas(compare_blocks, "a long, b long"))


def _labelled(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """A row per document (id, n_runs, set_id), and the least id (component_id) for every set that has others or copies."""
    rows = stored(_sketched(docs, id_col, text_col))
    bands = _bands(rows)
    shared = stored(bands.groupBy("band").agg(F.min("set_id").alias("b"), F.max("set_id").alias("c")).where("b <> c")
                    .select("band", "b"))
    near = bands.join(shared, "band").select(F.col("set_id").alias("a"), "b")
    clusters = stored(connected_components(near).withColumnsRenamed({"node": "set_id", "component": "cluster"}))

    wanted = docs.sparkSession.sparkContext.broadcast(membership(clusters))
    texts = _sketched(docs, id_col, text_col, wanted).drop("id")
    members = stored(texts.join(clusters, "set_id").dropDuplicates(["set_id"]))
    links = _links(members)
    found = connected_components(links).withColumnRenamed("node", "set_id")

    sets = rows.where("set_id is not null").groupBy("set_id").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    sets = sets.join(found, "set_id", "left")
    joined = stored(sets.where("component is not null").select("set_id", "id", "component"))
    least = joined.groupBy("component").agg(F.min("id").alias("component_id"))
    alone = sets.where("component is null and n > 1").select("set_id", F.col("id").alias("component_id"))
    return rows.drop("sketch"), stored(joined.join(stored(least), "component").select("set_id", "component_id").union(alone))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: the id, n_shingles, component_id (the least id reachable over links), kept (it is that id).

    Two documents are linked if they share at least 85% of all their distinct runs of five words, A-Z read as a-z.
    A text of one to four words is one run; an empty or null text has none, is linked with nothing and kept. Repeated
    rows are linked with each other and share their verdict. A null id is never the least one unless all are null, and
    such a row counts as kept only if its text has no words.
    """
    rows, labels = _labelled(docs, id_col, text_col)
    own = F.coalesce("component_id", "id")
    return (rows.join(labels, "set_id", "left")
            .select(F.col("id").alias(id_col), F.col("n_runs").alias("n_shingles"), own.alias("component_id"),
                    F.coalesce(F.col("id") == own, F.col("n_runs") == 0).alias("kept")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of every group of near duplicates, and all documents that have none.

    The one with the least id stays; rows that repeat an id and its words count as one document.
    """
    rows, labels = _labelled(docs, id_col, text_col)
    key = F.xxhash64(F.col("id"), F.col("set_id"))
    keep = (rows.join(labels, "set_id", "left").where("component_id is null or id = component_id")
            .select(key.alias("row_key")).distinct())

    @F.pandas_udf("long")
    def set_id(texts: pd.Series) -> pd.Series:
        sets = [s for words in words_of(pa.array(texts, pa.large_string()), lower=True) for s in run_sets(words)]
        return pd.Series([set_key(s) for s in sets], dtype="Int64")

    row = docs.select(F.struct("*").alias("row"), F.xxhash64(F.col(id_col), set_id(F.col(text_col))).alias("row_key"))
    return row.join(stored(keep), "row_key").dropDuplicates(["row_key"]).select("row.*")


def set_key(runs: np.ndarray) -> int | None:
    """The 64-bit name of a set, the same for equal sets; None for the empty set."""
    if not len(runs):
        return None
    return int(mix(runs.sum(keepdims=True) ^ mix(mix(runs).sum(keepdims=True))).view(np.int64)[0])
