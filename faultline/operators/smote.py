"""SMOTE oversampling with exact (or approximate) same-class nearest neighbours.

A synthetic row is ``x + u (nb - x)``: ``x`` a row of a smaller class drawn
uniformly with replacement, ``nb`` one of its ``k`` nearest other rows of the
same class (Euclidean; ties by lower key; equal points qualify) and ``u`` a
uniform draw in [0, 1). Every draw is a seeded hash, so the output does not
depend on partitioning and a re-run task reproduces it.

Exact neighbour search never compares all pairs:

1. Rows are collapsed to distinct vectors (keeping the ``k + 1`` smallest keys
   of each, via a window limit that Spark applies map-side). A vector repeated
   by a third of the table is one row from here on.
2. A tree of axis-parallel cuts, grown on a hashed sample, deals the distinct
   vectors into cells of about ``cell_size``; each cell finds local neighbours
   with NumPy. A vector finds its cell by walking down the tree. A cell that is
   still too large gets a tree of its own, grown on the executors, and so on, so
   no cell grows with the table.
3. A vector is sent on to the other cells that the ball of its current k-th
   distance reaches, which the same walk finds; the receiving cells answer
   with members inside that ball only, so most answers are empty. Merging local
   and remote candidates gives the exact k nearest.

``approx=True`` stops after step 2 with several trees of random axes (buckets
of near vectors), for classes too large for exact search.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.functions.hashing import hash_bucket, hash_hex, hash_unit
from faultline.operators.skewed_join import join_skewed
from faultline.operators.split import bucket_digits
from faultline.session import stored

CAND = T.ArrayType(T.StructType([
    T.StructField("d", T.DoubleType()), T.StructField("id", T.LongType()),
    T.StructField("vec", T.ArrayType(T.DoubleType())),
]))
#: Sampled vectors per cell that a tree is grown on, and their greatest number per tree.
SAMPLE_PER_CELL = 8
MAX_SAMPLE = 1 << 18
#: A cell with more than this many times ``cell_size`` vectors is cut up.
TOO_LARGE = 4
#: Rows whose distances to a cell's members are held at a time.
ROWS_AT_A_TIME = 512
#: Vectors that walk down a tree together.
WALKING = 100_000
#: Distances are compared with this much room for rounding.
SLACK = 1e-9
#: Share of two vectors' squared lengths that their distance by a matrix product may be wrong by, with much room.
ROUNDING = 1e-12


def _sqdist(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of the vectors in each row of ``a`` and ``b``, summed in a fixed column order."""
    out = np.zeros(len(a))
    for j in range(a.shape[1]):
        diff = a[:, j] - b[:, j]
        out += diff * diff
    return out


def _at_least(queries: np.ndarray, members: np.ndarray) -> np.ndarray:
    """A little less than the squared distances of all pairs (|queries| x |members|), by one matrix product.

    The product rounds in proportion to the squared lengths, so these count for less by more than that.
    """
    lengths = [(x * x).sum(axis=1, keepdims=True) * (1 - ROUNDING) for x in (queries, members)]
    return np.hstack([-2 * queries, lengths[0], np.ones_like(lengths[0])]) @ np.hstack([members, np.ones_like(lengths[1]), lengths[1]]).T


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _nearest(queries: np.ndarray, members: np.ndarray, ids: pa.ChunkedArray, k: int,
             reach: np.ndarray | None = None) -> tuple[pa.ListArray, np.ndarray]:
    """Each query's k smallest (distance, id) pairs with their vectors, and the distance of its k-th or infinity.

    A member counts once for each of its first k ids. Members farther than ``reach`` are left out; without it, the
    queries are the members and skip themselves.
    """
    ids = ids.combine_chunks()
    keys, lengths = ids.flatten().to_numpy(zero_copy_only=False), ids.value_lengths().to_numpy(zero_copy_only=False)
    starts, usable = np.cumsum(lengths) - lengths, np.minimum(lengths, k)
    first = min(k, len(members))
    middle = np.median(members, axis=0)  # rounding grows with the distance from here, and most vectors are near
    found = []
    for at in range(0, len(queries), ROWS_AT_A_TIME):
        some = queries[at:at + ROWS_AT_A_TIME]
        low = _at_least(some - middle, members - middle)
        if reach is None:
            low[np.arange(len(low)), at + np.arange(len(low))] = np.inf
            limit = np.full(len(low), np.inf)
        else:
            limit = _squared(reach[at:at + ROWS_AT_A_TIME])
        open_ = np.flatnonzero(np.isinf(limit))
        if len(open_):
            # The k-th distance is at most the largest of any k members'.
            asked = low if len(open_) == len(low) else low[open_]
            any_k = np.argpartition(asked, first - 1, axis=1)[:, :first]
            d = _sqdist(np.repeat(some[open_], first, axis=0), members[any_k.ravel()]).reshape(any_k.shape)
            d[np.isinf(np.take_along_axis(asked, any_k, axis=1))] = np.inf
            limit[open_] = d.max(axis=1)
        row, member = np.divmod(np.flatnonzero(low <= np.minimum(limit, np.finfo(float).max)[:, None]), len(members))
        d = _sqdist(some[row], members[member])
        # Members tied at the k-th distance stay: their ids may be smaller.
        near = d <= limit[row]
        row, member, d = row[near], member[near], d[near]
        each = usable[member]
        nth = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        row, member, distance = (np.repeat(x, each) for x in (row, member, d))
        key = keys[starts[member] + nth]
        order = np.lexsort((key, distance, row))
        order = order[np.arange(len(order)) - np.searchsorted(row, row[order]) < k]
        found.append((row[order] + at, np.sqrt(distance[order]), key[order], member[order]))
    row, distance, key, member = (np.concatenate(x) for x in zip(*found))
    ends = np.searchsorted(row, np.arange(len(queries) + 1))
    theta = np.full(len(queries), np.inf)
    full = np.diff(ends) == k
    theta[full] = distance[ends[1:][full] - 1]
    width = members.shape[1]
    vectors = pa.ListArray.from_arrays(pa.array(np.arange(len(member) + 1) * width, pa.int32()), pa.array(members[member].ravel()))
    pairs = pa.StructArray.from_arrays([pa.array(distance), pa.array(key), vectors], names=["d", "id", "vec"])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs), theta


def _squared(reach: np.ndarray) -> np.ndarray:
    return (reach * (1 + SLACK) + SLACK) ** 2


def _local_knn(k: int):
    def run(cell: pa.Table) -> pa.Table:
        vectors = _matrix(cell["vec"])
        cand, theta = _nearest(vectors, vectors, cell["ids"], k)
        return cell.select(["label", "cell", "vec", "ids"]).append_column("cand", cand).append_column("theta", pa.array(theta))
    return run


def _remote_knn(k: int):
    def run(members: pa.Table, queries: pa.Table) -> pa.Table:
        if members.num_rows and queries.num_rows:
            inside, asked, reach = _matrix(members["vec"]), _matrix(queries["vec"]), queries["theta"].to_numpy()
            # Most balls that reach the cell end before the box that its members fill.
            gaps = np.maximum(0, np.maximum(inside.min(axis=0) - asked, asked - inside.max(axis=0)))
            near = np.flatnonzero((gaps * gaps).sum(axis=1) <= _squared(reach))
            if len(near):
                cand, _ = _nearest(asked[near], inside, members["ids"], k, reach[near])
                found = queries.select(["label", "vec"]).take(near).append_column("cand", cand)
                return found.filter(pa.array(cand.value_lengths().to_numpy(zero_copy_only=False) > 0))
        cand = pa.array([], pa.list_(pa.struct({"d": pa.float64(), "id": pa.int64(), "vec": pa.list_(pa.float64())})))
        return queries.slice(0, 0).select(["label", "vec"]).append_column("cand", cand)
    return run


class CellTree:
    """Cells of near vectors: a binary tree of cuts, each at the median of a sample along one axis."""

    def __init__(self, sample: np.ndarray, leaf: int, rng: np.random.Generator | None = None):
        self.nodes: list[tuple[int, float, int, int]] = []
        self.cells = 0
        self.rng = rng
        self.root = self._grow(sample, leaf)

    def _grow(self, sample: np.ndarray, leaf: int) -> int:
        """Number of the node made from these vectors; leaves are negative."""
        spread = np.ptp(sample, axis=0) if len(sample) > leaf else np.zeros(1)
        if not spread.any():
            self.cells += 1
            return -self.cells
        axis = int(np.argmax(spread) if self.rng is None else self.rng.choice(np.flatnonzero(spread)))
        values = np.unique(sample[:, axis])
        cut = min(max(float(np.median(sample[:, axis])), float(values[1])), float(values[-1]))
        low = sample[:, axis] < cut
        node = len(self.nodes)
        self.nodes.append((axis, cut, 0, 0))
        self.nodes[node] = (axis, cut, self._grow(sample[low], leaf), self._grow(sample[~low], leaf))
        return node

    def find(self, vectors: np.ndarray, reach: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
        """Cells with the positions of the vectors in them, or of those whose ball of radius ``reach`` touches them."""
        # For balls, how far each vector lies outside the node's part of space, along each axis.
        outside = None if reach is None else np.zeros(vectors.shape)
        limit = None if reach is None else _squared(reach)
        open_ = [(self.root, np.arange(len(vectors)), outside)]
        while open_:
            node, rows, outside = open_.pop()
            if not len(rows):
                continue
            if node < 0:
                yield -node, rows
                continue
            axis, cut, low, high = self.nodes[node]
            x = vectors[rows, axis]
            if reach is None:
                open_ += [(low, rows[x < cut], None), (high, rows[x >= cut], None)]
                continue
            for child, gap in ((low, x - cut), (high, cut - x)):
                gaps = outside.copy()
                gaps[:, axis] = np.maximum(gaps[:, axis], gap)
                near = (gaps * gaps).sum(axis=1) <= limit[rows]
                open_.append((child, rows[near], gaps[near]))


class Cells:
    """The cells of all classes: a tree per class, and further trees for the cells that it leaves too large.

    A cell is named by the way to it, such as ``7/3``: cell 3 of the tree in cell 7.
    """

    def __init__(self, vecs: DataFrame, seed: int, cell_size: int, purpose: str, random_axes: int | None = None):
        self.roots = _trees(vecs, seed, cell_size, purpose, random_axes)
        self.deeper: list[DataFrame] = []
        self.members = stored(self._walk(vecs.select("label", "vec", "ids"), "ids array<bigint>"))
        while True:
            sizes = self.members.groupBy("label", "cell").agg(F.count(F.lit(1)).alias("n"))
            large = stored(sizes.where(F.col("n") > TOO_LARGE * cell_size))
            if not large.limit(1).count():
                break
            level = len(self.deeper)
            wanted = F.least(F.lit(MAX_SAMPLE), SAMPLE_PER_CELL * F.col("n") / cell_size) / F.col("n")
            pick = hash_unit(seed, f"{purpose}:{level}", F.col("ids")[0]) < wanted
            sample = self.members.join(large, ["label", "cell"]).where(pick).select("label", "cell", "vec")
            grow = _grower(None if random_axes is None else [seed, random_axes, level])
            trees = stored(sample.groupBy("label", "cell").applyInPandas(grow, "label int, cell string, tree binary"))
            self.deeper.append(trees)
            self.members = stored(self._descend(self.members, trees, "ids array<bigint>"))

    def _walk(self, rows: DataFrame, extra: str) -> DataFrame:
        """``rows`` with the cell that the class's own tree gives them; with ``theta``, all cells within that distance."""
        roots, names = self.roots, _names(extra)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in _together(batches):
                labels = rows["label"].to_numpy()
                for c in np.unique(labels):
                    yield from _found(roots[int(c)], rows.take(np.flatnonzero(labels == c)), "", names)

        return rows.mapInArrow(run, f"label int, vec array<double>, cell string, {extra}")

    def _descend(self, rows: DataFrame, trees: DataFrame, extra: str) -> DataFrame:
        """``rows`` with the next part of their way, where their cell has a tree."""
        names = _names(extra)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = pa.Table.from_batches([batch])
                yield from rows.filter(pc.is_null(rows["tree"])).drop_columns("tree").to_batches()
                rows = rows.filter(pc.is_valid(rows["tree"]))
                for label, cell in set(zip(rows["label"].to_pylist(), rows["cell"].to_pylist())):
                    part = rows.filter(pc.and_(pc.equal(rows["label"], label), pc.equal(rows["cell"], cell)))
                    yield from _found(pickle.loads(part["tree"][0].as_py()), part, f"{cell}/", names)

        return rows.join(trees, ["label", "cell"], "left").select("label", "vec", "cell", *names, "tree").mapInArrow(
            run, f"label int, vec array<double>, cell string, {extra}")

    def within(self, queries: DataFrame) -> DataFrame:
        """The cells, other than its ``own``, that each vector's ball of radius ``theta`` touches: label, vec, theta, cell."""
        extra = "theta double, own string"
        found = self._walk(queries.select("label", "vec", *_names(extra)), extra)
        for trees in self.deeper:
            found = self._descend(found, trees, extra)
        return found.where("cell <> own").select("label", "vec", "theta", "cell")


def _grower(random_axes: list[int] | None):
    """Makes a tree for one cell from a sample of its vectors, its axes drawn with this seed if there is one."""
    def grow(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        rng = None if random_axes is None else np.random.default_rng(random_axes)
        tree = CellTree(np.array(pdf["vec"].tolist(), dtype=float), SAMPLE_PER_CELL, rng)
        return pd.DataFrame({"label": [key[0]], "cell": [key[1]], "tree": [pickle.dumps(tree)]})
    return grow


def _names(columns: str) -> list[str]:
    return [c.split()[0] for c in columns.split(", ")]


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches joined to tables of about ``WALKING`` rows."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= WALKING:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held)


def _found(tree: CellTree, part: pa.Table, way: str, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Rows of one class by the cells that ``tree`` leads them to."""
    part = part.combine_chunks()

    def led(cells: list[int], rows: list[np.ndarray]) -> list[pa.RecordBatch]:
        out = part.take(np.concatenate(rows))
        cell = pa.array([f"{way}{c}" for c in cells]).take(np.repeat(np.arange(len(cells)), [len(r) for r in rows]))
        return pa.table({"label": out["label"], "vec": out["vec"], "cell": cell, **{n: out[n] for n in names}}).to_batches()

    cells, held, size = [], [], 0
    for cell, rows in tree.find(_matrix(part["vec"]), part["theta"].to_numpy() if "theta" in names else None):
        cells.append(cell)
        held.append(rows)
        size += len(rows)
        if size >= WALKING:
            yield from led(cells, held)
            cells, held, size = [], [], 0
    if held:
        yield from led(cells, held)


def _trees(vecs: DataFrame, seed: int, cell_size: int, purpose: str, random_axes: int | None = None) -> dict[int, CellTree]:
    """A tree for each class, grown on hashed picks of its distinct vectors."""
    out = {}
    for c, n in ((r["label"], r["count"]) for r in vecs.groupBy("label").count().collect()):
        picks = min(MAX_SAMPLE, max(1, SAMPLE_PER_CELL * n // cell_size))
        rows = (vecs.where(F.col("label") == c).select("vec", hash_hex(seed, purpose, F.col("ids")[0]).alias("h"))
                .orderBy("h").limit(picks).select("vec").collect())
        rng = None if random_axes is None else np.random.default_rng([seed, random_axes])
        out[int(c)] = CellTree(np.array([r["vec"] for r in rows], dtype=float), SAMPLE_PER_CELL, rng)
    return out


def distinct_vectors(rows: DataFrame, key: str, target: str, features: str, k: int) -> DataFrame:
    """(label, vec, ids): each distinct vector of a class with its k + 1 smallest keys."""
    w = Window.partitionBy(target, features).orderBy(key)
    firsts = rows.select(key, target, features).withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= k + 1)
    return (firsts.groupBy(F.col(target).cast("int").alias("label"), F.col(features).alias("vec"))
            .agg(F.array_sort(F.collect_list(F.col(key).cast("bigint"))).alias("ids")))


def vector_neighbours(rows: DataFrame, key: str = "row_id", target: str = "label", features: str = "features",
                      k: int = 5, seed: int = 42, cell_size: int = 512, approx: bool = False,
                      tables: int = 4) -> DataFrame:
    """(label, vec, ids, cand): the k nearest (distance, key, vector) pairs of other distinct vectors."""
    vecs = stored(distinct_vectors(rows, key, target, features, k))
    schema_local = ("label int, cell string, vec array<double>, ids array<bigint>, cand " + CAND.simpleString()
                    + ", theta double")
    # A few MB of vectors take long to search, so tasks must not be merged by their bytes.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = lambda members: members.repartition(tasks, "label", "cell")
    if approx:
        parts = []
        for t in range(tables):
            cells = Cells(vecs, seed, cell_size, f"cells{t}", random_axes=t).members
            parts.append(dealt(cells).groupBy("label", "cell").applyInArrow(_local_knn(k), schema_local)
                         .select("label", "vec", "cand"))
        cand = reduce(DataFrame.unionByName, parts)
        # Several trees may find the same neighbour, which then stands twice in a row.
        found = cand.groupBy("label", "vec").agg(F.sort_array(F.flatten(F.collect_list("cand"))).alias("found"))
        first = F.filter("found", lambda c, i: (i == 0) | (c != F.get("found", i - 1)))
        merged = found.select("label", "vec", F.slice(first, 1, k).alias("cand"))
        return stored(vecs.join(merged, ["label", "vec"], "left"))
    cells = Cells(vecs, seed, cell_size, "cells")
    local = stored(dealt(cells.members).groupBy("label", "cell").applyInArrow(_local_knn(k), schema_local))
    queries = cells.within(local.withColumnRenamed("cell", "own"))
    remote = (dealt(cells.members).groupBy("label", "cell").cogroup(dealt(queries).groupBy("label", "cell"))
              .applyInArrow(_remote_knn(k), "label int, vec array<double>, cand " + CAND.simpleString()))
    nearer = remote.groupBy("label", "vec").agg(F.flatten(F.collect_list("cand")).alias("nearer"))
    merged = F.when(F.col("nearer").isNull(), F.col("cand")).otherwise(
        F.slice(F.sort_array(F.concat("cand", "nearer")), 1, k))
    return stored(local.join(nearer, ["label", "vec"], "left").select("label", "vec", "ids", merged.alias("cand")))


def row_neighbours(row_key: F.Column, row_vec: F.Column, ids: F.Column, cand: F.Column, k: int) -> F.Column:
    """A row's k nearest: other keys of its own vector (distance 0) merged with the vector's candidates."""
    same = F.transform(F.filter(ids, lambda i: i != row_key),
                       lambda i: F.struct(F.lit(0.0).alias("d"), i.alias("id"), row_vec.alias("vec")))
    return F.slice(F.sort_array(F.concat(same, F.coalesce(cand, F.array().cast(CAND)))), 1, k)


def dense_index(df: DataFrame, group: str, key: str, seed: int, purpose: str) -> DataFrame:
    """0-based index of each row within its group, in seeded hash order, without a per-group sort.

    Rows are counted per (group, hash bucket); offsets come from a window
    over those few counts, and only rows within one bucket are ranked.
    """
    n = df.count()
    digits = bucket_digits(n)
    rows = df.withColumn("__h", hash_hex(seed, purpose, F.col(key))).withColumn("__b", hash_bucket(F.col("__h"), digits))
    counts = rows.groupBy(group, "__b").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__n").over(
        Window.partitionBy(group).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    rn = F.row_number().over(Window.partitionBy(group, "__b").orderBy("__h", key))
    return (rows.join(offsets.select(group, "__b", "__off"), [group, "__b"])
            .withColumn("__idx", F.col("__off") + rn - 1).drop("__h", "__b", "__off"))


def smote(train: DataFrame, key: str = "row_id", target: str = "label", features: str = "features",
          k: int = 5, seed: int = 42, approx: bool = False, cell_size: int = 512) -> DataFrame:
    """Every train row (is_synthetic false) plus synthetic rows until all classes equal the largest.

    Output columns: row_id, label, is_synthetic, features.
    """
    counts = {int(r[0]): int(r[1]) for r in train.groupBy(target).count().collect()}
    originals = train.select(F.col(key).cast("bigint").alias("row_id"), F.col(target).cast("int").alias("label"),
                             F.lit(False).alias("is_synthetic"), F.col(features).alias("features"))
    if not counts:
        return originals
    top = max(counts.values())
    need = {c: top - n for c, n in sorted(counts.items()) if n < top}
    if not need:
        return originals
    for c in need:
        if counts[c] < k + 1:
            raise ValueError(f"class {c} has {counts[c]} rows; oversampling needs at least {k + 1}")
    spark = train.sparkSession
    rows = train.where(F.col(target).isin(list(need))).select(
        F.col(key).cast("bigint").alias("row_id"), F.col(target).cast("int").alias("label"),
        F.col(features).alias("vec"))
    nb = vector_neighbours(rows, "row_id", "label", "vec", k, seed, cell_size, approx)
    indexed = dense_index(rows, "label", "row_id", seed, "base")
    max_key = train.agg(F.max(F.col(key).cast("bigint"))).first()[0] or 0

    draws = None
    start = max_key + 1
    for c, d in need.items():
        part = spark.range(d).select(
            F.lit(c).cast("int").alias("label"), (F.col("id") + F.lit(start)).alias("row_id"),
            F.floor(hash_unit(seed, f"base:{c}", F.col("id")) * counts[c]).cast("bigint").alias("__idx"),
            F.floor(hash_unit(seed, f"nb:{c}", F.col("id")) * k).cast("int").alias("__j"),
            hash_unit(seed, f"gap:{c}", F.col("id")).alias("__u"))
        draws = part if draws is None else draws.unionByName(part)
        start += d
    base = stored(draws.join(indexed.withColumnRenamed("row_id", "__base"), ["label", "__idx"]))
    # A frequent vector is drawn often.
    full = join_skewed(base, nb, ["label", "vec"])
    # As in row_neighbours, but a row's copies, at distance 0, come first anyway, so nothing is sorted for one pick.
    copies = F.size(F.filter("ids", lambda i: i != F.col("__base")))
    full = full.withColumn("__nth", F.col("__j") % F.least(F.lit(k), copies + F.coalesce(F.array_size("cand"), F.lit(0))) - copies)
    picked = F.when(F.col("__nth") < 0, F.col("vec")).otherwise(F.get("cand", F.col("__nth"))["vec"])
    synth = full.select(
        "row_id", "label", F.lit(True).alias("is_synthetic"),
        F.zip_with(F.col("vec"), picked, lambda a, b: a + F.col("__u") * (b - a)).alias("features"))
    return originals.unionByName(synth)


def neighbour_table(train: DataFrame, key: str = "row_id", target: str = "label", features: str = "features",
                    k: int = 5, seed: int = 42, approx: bool = False, cell_size: int = 512) -> DataFrame:
    """Per row: its k nearest same-class keys and distances (for checks and reports)."""
    rows = train.select(F.col(key).cast("bigint").alias("row_id"), F.col(target).cast("int").alias("label"),
                        F.col(features).alias("vec"))
    nb = vector_neighbours(rows, "row_id", "label", "vec", k, seed, cell_size, approx)
    nbrs = row_neighbours(F.col("row_id"), F.col("vec"), F.col("ids"), F.col("cand"), k)
    return join_skewed(rows, nb, ["label", "vec"]).select(
        "row_id", "label", F.transform(nbrs, lambda s: s["id"]).alias("neighbour_ids"),
        F.transform(nbrs, lambda s: s["d"]).alias("distances"))
