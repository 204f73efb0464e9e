"""Packing tokenised documents into sequences of fixed length by a grouping genetic algorithm.

A document longer than a sequence is cut; everything else stays whole. The
pieces are dealt into problems of bounded size. For each problem several
islands evolve a population of packings apart from each other:

- crossover injects whole, well-filled sequences of one parent into the other,
  removes the sequences that now hold a document twice, and puts the documents
  so displaced back by best fit;
- between two epochs the best packing of each island moves to the next one.

An island stops when no packing can use fewer sequences. What the emptiest
sequences of all problems hold is packed once more together, until that gains
nothing, so that the number of half-empty sequences does not grow with the number of problems.
"""

from __future__ import annotations

import base64
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.llm.bpe import SPLIT_PATTERN
from faultline.llm.words import stored

LENGTH = 2048
PROBLEM = 4000  # pieces a problem has on average
ISLANDS = 3
EPOCHS = 2
GENERATIONS = 12
POPULATION = 4
WELL_FILLED = 0.995
MOST_TASKS = 10_000

Bins = list[list[int]]


def best_fit(sizes: np.ndarray, items: list[int], bins: Bins, length: int) -> Bins:
    """Adds items, largest first, to the fullest bin that still has room, or to a new one."""
    bins = [list(b) for b in bins]
    rooms = sorted((length - int(sizes[b].sum()), k) for k, b in enumerate(bins))
    for item in sorted(items, key=lambda i: (-sizes[i], i)):
        size = int(sizes[item])
        at = bisect_left(rooms, (size, -1))
        if at < len(rooms):
            room, k = rooms.pop(at)
            bins[k].append(item)
        else:
            room, k = length, len(bins)
            bins.append([item])
        insort(rooms, (room - size, k))
    return bins


def fitness(sizes: np.ndarray, bins: Bins, length: int) -> tuple[int, float]:
    """Fewer bins are better, then bins that are either full or nearly empty."""
    return len(bins), -sum((int(sizes[b].sum()) / length) ** 2 for b in bins)


def cross(sizes: np.ndarray, one: Bins, other: Bins, length: int, rng: np.random.Generator) -> Bins:
    """A child of two packings: some well-filled bins of ``one`` go into ``other`` whole."""
    full = [b for b in one if sizes[b].sum() >= WELL_FILLED * length]
    if not full:
        full = [max(one, key=lambda b: sizes[b].sum())]
    taken = [full[k] for k in np.flatnonzero(rng.random(len(full)) < 0.5)] or full[:1]
    inside = {i for b in taken for i in b}
    kept = [b for b in other if inside.isdisjoint(b)]
    displaced = [i for b in other if not inside.isdisjoint(b) for i in b if i not in inside]
    return best_fit(sizes, displaced, taken + kept, length)


def evolve(sizes: np.ndarray, start: list[Bins], length: int, seed: int) -> Bins:
    """The best packing after some generations, beginning with the given packings and random ones."""
    rng = np.random.default_rng(seed)
    least = -(-int(sizes.sum()) // length)
    people = start or [best_fit(sizes, list(range(len(sizes))), [], length)]
    if min(map(len, people)) <= least:
        return min(people, key=len)
    while len(people) < POPULATION:
        some = rng.permutation(len(sizes))
        first = best_fit(sizes, [int(i) for i in some[:len(some) // 2]], [], length)
        people.append(best_fit(sizes, [int(i) for i in some[len(some) // 2:]], first, length))
    for _ in range(GENERATIONS):
        a, b = rng.choice(len(people), 2, replace=False)
        people.append(cross(sizes, people[a], people[b], length, rng))
        people.sort(key=lambda bins: fitness(sizes, bins, length))
        people.pop()
        if len(people[0]) <= least:
            break
    return people[0]


def _bins(numbers: np.ndarray) -> Bins:
    """Lists of positions that share a number."""
    order = np.argsort(numbers, kind="stable")
    return [x.tolist() for x in np.split(order, np.flatnonzero(np.diff(numbers[order])) + 1)] if len(order) else []


def _epoch(state: DataFrame, length: int, epoch: int, tasks: int) -> DataFrame:
    """One epoch of every island; ``best`` holds the packing of the island before it, if any."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        row = group.iloc[0]
        sizes = np.frombuffer(row.sizes, np.int32)
        start = [_bins(np.frombuffer(x, np.int32)) for x in (group.best.tolist()) if x is not None]
        bins = evolve(sizes, start, length, seed=int(row.island) * 1000 + epoch)
        best = np.empty(len(sizes), np.int32)
        for k, b in enumerate(bins):
            best[b] = k
        return pd.DataFrame({"problem": [row.problem], "island": [row.island], "keys": [row["keys"]], "sizes": [row.sizes],
                             "best": [best.tobytes()], "n_bins": [len(bins)]})

    # Few bytes but much work per island: without a count of their own, islands would share a few tasks.
    return state.repartition(tasks, "problem", "island").groupBy("problem", "island").applyInPandas(run, _STATE)


_STATE = "problem long, island int, keys binary, sizes binary, best binary, n_bins int"


def _pack_round(pieces: DataFrame, length: int, problems: int, turn: int) -> DataFrame:
    """Packs pieces (key, size) within ``problems`` separate problems: key, size, problem, bin, filled."""

    def collect(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "key"], ascending=False)
        return pd.DataFrame({"problem": [group.problem.iloc[0]] * ISLANDS, "island": range(ISLANDS),
                             "keys": [group.key.to_numpy(np.int64).tobytes()] * ISLANDS,
                             "sizes": [group["size"].to_numpy(np.int32).tobytes()] * ISLANDS, "best": None, "n_bins": 0})

    problem = F.pmod(F.xxhash64("key", F.lit(turn)), F.lit(problems))
    state = stored(pieces.withColumn("problem", problem).groupBy("problem").applyInPandas(collect, _STATE))
    for epoch in range(EPOCHS):
        if epoch:  # each island keeps its own packing and gets that of its neighbour
            moved = state.withColumn("island", ((F.col("island") + 1) % ISLANDS).cast("int"))
            state = state.unionByName(moved)
        state = stored(_epoch(state, length, epoch, min(problems * ISLANDS, MOST_TASKS)))
    best = state.groupBy("problem").agg(F.min_by(F.struct("keys", "sizes", "best"), F.struct("n_bins", "island")).alias("b"))

    def open_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for problem, keys, sizes, best in zip(*(c.to_pylist() for c in batch.columns)):
                sizes, bins = np.frombuffer(sizes, np.int32), np.frombuffer(best, np.int32)
                filled = np.bincount(bins, sizes).astype(np.int64)[bins]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(keys, np.int64)), pa.array(sizes.astype(np.int64)),
                     pa.array(np.full(len(sizes), problem)), pa.array(bins.astype(np.int64)), pa.array(filled)],
                    names=["key", "size", "problem", "bin", "filled"])

    return stored(best.select("problem", "b.keys", "b.sizes", "b.best")
                  .mapInArrow(open_, "key long, size long, problem long, bin long, filled long"))


def pack(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """Packs pieces (key, size; no size above ``length``) into sequences: key, size, sequence_id.

    Keys are distinct. Full-length pieces have a sequence alone. Every round settles the well-filled sequences and packs
    the pieces of all others again in fewer problems, down to one.
    """
    alone = pieces.where(F.col("size") >= length).select("key", "size", F.lit(0).alias("turn"), F.col("key").alias("problem"),
                                                        F.lit(0).cast("long").alias("bin"))
    settled, rest, turn = [alone], stored(pieces.where(F.col("size") < length)), 1
    left = rest.count()
    while left:
        problems = max(1, round(left / PROBLEM))
        packed = _pack_round(rest, length, problems, turn)
        done = packed if problems == 1 else packed.where(F.col("filled") >= WELL_FILLED * length)
        settled.append(done.select("key", "size", F.lit(turn).alias("turn"), "problem", "bin"))
        if problems == 1:
            break
        rest = packed.where(F.col("filled") < WELL_FILLED * length).select("key", "size")
        still = rest.count()
        if still > 0.8 * left:  # too few sequences are well filled for another round to help
            settled[-1] = packed.select("key", "size", F.lit(turn).alias("turn"), "problem", "bin")
            break
        left, turn = still, turn + 1
    out = settled[0]
    for more in settled[1:]:
        out = out.union(more)
    return out.select("key", "size", F.xxhash64("turn", "problem", "bin").alias("sequence_id"))


def tokenised_pieces(docs: DataFrame, ranks: bytes, length: int, id_col: str, text_col: str) -> DataFrame:
    """Every document's ids and a final 0, cut into pieces of at most ``length``: id, piece, start, size, ids_crc32."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {base64.b64decode(a): int(b) for a, b in map(bytes.split, shared.value.splitlines())}
        encoding = tiktoken.Encoding("documents", pat_str=SPLIT_PATTERN, mergeable_ranks=known, special_tokens={})
        for batch in batches:
            rows, pieces = [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                ids = np.array([*encoding.encode_ordinary(text or ""), 0], "<u4")
                ends = range(len(ids) % length or length, len(ids) + 1, length)
                for piece, (start, end) in enumerate(zip((0, *ends), ends)):
                    rows.append(row)
                    pieces.append((piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            columns = [pa.array(x, pa.int64()) for x in zip(*pieces)] if pieces else [pa.array([], pa.int64())] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *columns],
                                             names=["id", "piece", "start", "size", "ids_crc32"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, piece long, start long, size long, ids_crc32 long")


def pack_documents(docs: DataFrame, ranks: bytes, length: int = LENGTH, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Packs whole documents into sequences of at most ``length`` tokens.

    ``ranks`` is the content of a byte-level BPE rank file; a document is its tokens and a final 0. Only longer ones are
    cut, and then only the first piece may be shorter than a sequence. Returns the id, piece (from 0), start (tokens of
    the document before it), length, ids_crc32 (of little-endian 32-bit ids), sequence_id and offset (tokens before it
    in its sequence). A null or empty text is the 0 alone. Repeated rows and null ids are packed like others.
    """
    pieces = stored(tokenised_pieces(docs, ranks, length, id_col, text_col).withColumn("key", F.monotonically_increasing_id()))
    packed = pack(pieces.select("key", "size"), length).select("key", "sequence_id")
    before = Window.partitionBy("sequence_id").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    return pieces.join(packed, "key").select(
        F.col("id").alias(id_col), F.col("piece").cast("int").alias("piece"), "start", F.col("size").alias("length"), "ids_crc32",
        "sequence_id", F.coalesce(F.sum("size").over(before), F.lit(0)).cast("long").alias("offset"))
