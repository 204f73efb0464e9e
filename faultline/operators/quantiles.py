"""Exact interpolated quantiles without gathering a column in one task.

``F.percentile`` / ``F.median`` are exact but merge every distinct value of a
column (or of a group) in one final aggregate: a continuous column with
billions of rows does not fit one task. Here each wanted rank is closed in:

1. An approximate sketch (``percentile_approx``) brackets the rank between two
   values lo and hi.
2. One pass counts the rows below lo, and the rows and distinct values inside
   the bracket. While a bracket holds more distinct values than one task should
   sort, a sketch of its inside narrows it, by a factor of hundreds each time.
3. The values inside the last brackets are counted and a running count finds
   those at ranks floor(p (n - 1)) and ceil(p (n - 1)); the result interpolates
   between them, as ``F.percentile`` does.

The brackets are a small table, one row per group, column and quantile. It is
sent to the rows when its size allows it, so that all counts combine before
the shuffle and the long table itself never moves.

Quantiles of whole columns need no sketch: ``counted_quantiles`` finds their
ranks by the leading bits of the values.

Nulls and NaN are ignored (callers turn non-finite values into nulls first).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.columns import col
from faultline.session import stored

#: Sketch accuracy: the rank error of the bracket is at most n / ACCURACY.
ACCURACY = 10_000
#: Distinct values of one bracket that a task sorts, and the steps that a wider bracket is divided into.
MOST_VALUES = 1_000_000
GRID = 500
#: Brackets sent to every task; each is a row of a few dozen bytes.
MOST_SENT = 100_000
#: Bits that a value's key still lacks after each pass over a whole table.
KEY_STEPS = (44, 22, 0)
#: Rows whose values a task sorts together.
ROWS_AT_A_TIME = 200_000


def _long(df: DataFrame, columns: list[str], groups: list[str]) -> DataFrame:
    items = F.array(*[F.struct(F.lit(c).alias("column"), col(c).cast("double").alias("v")) for c in columns])
    return (df.select(*groups, F.explode(items).alias("it"))
            .select(*groups, "it.column", "it.v")
            .where(F.col("v").isNotNull() & ~F.isnan("v")))


def _sent(brackets: DataFrame) -> DataFrame:
    return F.broadcast(brackets) if brackets.count() <= MOST_SENT else brackets


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float], groups: list[str] | None = None,
                    accuracy: int = ACCURACY, most_values: int = MOST_VALUES) -> DataFrame:
    """Rows (groups..., column, prob, value): the quantile interpolated at position p (n - 1).

    ``value`` is null for a group and column with no non-null value.
    """
    groups = list(groups or [])
    spark = df.sparkSession
    if not columns or not probs:
        return spark.createDataFrame([], ", ".join([f"`{g}` string" for g in groups]
                                                   + ["column string", "prob double", "value double"]))
    long = _long(df, columns, groups)
    keys = [*groups, "column"]
    delta = 2.0 / accuracy
    ends = [(max(0.0, p - delta), min(1.0, p + delta)) for p in probs]
    ends_at = sorted({e for pair in ends for e in pair})
    sketch = long.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("v", ends_at, accuracy).alias("qs"))
    brackets = stored(sketch.select(*keys, "n", F.inline(F.array(*[
        F.struct(F.lit(float(p)).alias("prob"), F.col("qs")[ends_at.index(lo)].alias("lo"), F.col("qs")[ends_at.index(hi)].alias("hi"))
        for p, (lo, hi) in zip(probs, ends)]))))
    below, inside = F.col("v") < F.col("lo"), F.col("v").between(F.col("lo"), F.col("hi"))
    first = F.floor(F.col("prob") * (F.col("n") - 1))
    last = F.ceil(F.col("prob") * (F.col("n") - 1))
    bracket = [*keys, "n", "prob", "lo", "hi"]
    while True:
        tagged = long.join(_sent(brackets), keys)
        counts = stored(tagged.groupBy(*bracket).agg(
            F.count_if(below).alias("below"), F.count_if(inside).alias("inside"),
            F.approx_count_distinct(F.when(inside, F.col("v"))).alias("distinct")))
        missed = (first < F.col("below")) | (last >= F.col("below") + F.col("inside"))
        wide = counts.where(missed | (F.col("distinct") > most_values))
        if not wide.limit(1).count():
            break
        # A sketch that missed its rank starts again from the whole column; its next bracket is cut from a finer grid.
        again = wide.withColumn("from", F.when(missed, F.lit(float("-inf"))).otherwise(F.col("lo"))) \
            .withColumn("to", F.when(missed, F.lit(float("inf"))).otherwise(F.col("hi"))) \
            .withColumn("before", F.when(missed, F.lit(0)).otherwise(F.col("below"))) \
            .select(*keys, "n", "prob", "from", "to", "before")
        grid = (long.join(_sent(again), keys).where(F.col("v").between(F.col("from"), F.col("to")))
                .groupBy(*keys, "n", "prob", "before").agg(
                    F.count(F.lit(1)).alias("m"), F.percentile_approx("v", [i / GRID for i in range(GRID + 1)], ACCURACY).alias("qs")))
        at = lambda rank, shift: F.least(F.lit(GRID), F.greatest(F.lit(0), F.floor(
            (rank - F.col("before")) / F.col("m") * GRID).cast("int") + shift))
        narrowed = grid.select(*keys, "n", "prob", F.element_at("qs", at(first, -2) + 1).alias("lo"),
                               F.element_at("qs", at(last, 3) + 1).alias("hi"))
        good = counts.where(~missed & (F.col("distinct") <= most_values)).select(*bracket)
        brackets = stored(good.select(*keys, "n", "prob", "lo", "hi").unionByName(narrowed))
    values = (tagged.where(inside).groupBy(*keys, "prob", "v").agg(F.count(F.lit(1)).alias("cnt"))
              .join(counts.select(*keys, "prob", "n", "below"), [*keys, "prob"]))
    order = Window.partitionBy(*keys, "prob").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    upto = values.withColumn("upto", F.col("below") + F.sum("cnt").over(order)).withColumn("from", F.col("upto") - F.col("cnt"))
    picked = upto.groupBy(*keys, "prob", "n").agg(
        F.max(F.when((F.col("from") <= first) & (first < F.col("upto")), F.col("v"))).alias("v0"),
        F.max(F.when((F.col("from") <= last) & (last < F.col("upto")), F.col("v"))).alias("v1"))
    part = F.col("prob") * (F.col("n") - 1) - first
    result = picked.select(*keys, "prob", (F.col("v0") + part * (F.col("v1") - F.col("v0"))).alias("value"))
    # Groups and columns without values still get a row with a null value.
    wanted = F.array(*[F.struct(F.lit(c).alias("column"), F.lit(float(p)).alias("prob")) for c in columns for p in probs])
    present = df.select(*groups).distinct() if groups else spark.range(1)
    every = present.select(*groups, F.explode(wanted).alias("w")).select(*groups, "w.column", "w.prob")
    return every.join(result, [*keys, "prob"], "left")


def quantile_values(df: DataFrame, columns: list[str], probs: list[float], accuracy: int = ACCURACY) \
        -> dict[str, list[float | None]]:
    """Whole-table quantiles per column, as small Python lists (one value per prob)."""
    rows = exact_quantiles(df, columns, probs, accuracy=accuracy).collect()
    got = {(r["column"], r["prob"]): r["value"] for r in rows}
    return {c: [got.get((c, float(p))) for p in probs] for c in columns}


def counted_quantiles(df: DataFrame, columns: list[str], probs: list[float], steps: tuple[int, ...] = KEY_STEPS) \
        -> dict[str, tuple[int, list[float | None]]]:
    """Per column, the number of its values and its whole-table quantiles, exact and interpolated as in ``exact_quantiles``.

    The bits of a double order as the numbers do. One pass counts the values by their first bits, which finds the bucket of
    each wanted rank; the next pass looks into those buckets only, by further bits. A bucket that holds one value ends the
    search, so most columns need two passes and none more than there are ``steps``.
    """
    sizes = dict.fromkeys(range(len(columns)), 0)
    found: dict[tuple[int, int], float] = {}
    inside: dict[tuple[int, int], list[tuple[int, int]]] | None = None  # (column, bucket) -> (rank in it, rank in the column)
    for above, shift in zip((64, *steps), steps):
        if inside == {} or not columns:
            break
        buckets = _buckets(df, columns, above, shift, None if inside is None else list(inside))
        within = Window.partitionBy("c", "parent")
        upto = F.sum("n").over(within.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0))
        located = buckets.withColumns({"from": upto - F.col("n"), "upto": upto, "total": F.sum("n").over(within)})
        if inside is None:
            ranks = F.array(*[end(F.lit(float(p)) * (F.col("total") - 1)) for p in probs for end in (F.floor, F.ceil)])
        else:
            ranks = F.create_map(*[x for (c, b), rs in inside.items()
                                   for x in (F.lit(f"{c}:{b}"), F.array(*[F.lit(r).cast("bigint") for r, _ in rs]))])
            ranks = ranks[F.concat_ws(":", "c", "parent")]
        hits = located.where(F.exists(ranks, lambda r: (F.col("from") <= r) & (r < F.col("upto")))).collect()
        if inside is None:
            sizes |= {r["c"]: r["total"] for r in hits}
            inside = {(c, 0): [(rank, rank) for p in probs for rank in _ranks(p, n)] for c, n in sizes.items() if n}
        deeper: dict[tuple[int, int], list[tuple[int, int]]] = {}
        for r in hits:
            for rank, overall in inside[r["c"], r["parent"]]:
                if not r["from"] <= rank < r["upto"]:
                    continue
                if r["lo"] == r["hi"]:
                    found[r["c"], overall] = r["lo"]
                else:
                    deeper.setdefault((r["c"], r["bucket"]), []).append((rank - r["from"], overall))
        inside = deeper

    def value(c: int, p: float) -> float | None:
        if not sizes[c]:
            return None
        first, last = _ranks(p, sizes[c])
        return found[c, first] + (p * (sizes[c] - 1) - first) * (found[c, last] - found[c, first])

    return {name: (sizes[c], [value(c, p) for p in probs]) for c, name in enumerate(columns)}


def _ranks(p: float, n: int) -> tuple[int, int]:
    """The ranks, from 0, between which the quantile of n values lies."""
    return math.floor(p * (n - 1)), math.ceil(p * (n - 1))


def _keys(values: np.ndarray) -> np.ndarray:
    """Whole numbers in the order of the doubles, which must not hold -0.0."""
    bits = values.view(np.int64)
    return np.where(bits < 0, bits ^ np.int64(2**63 - 1), bits)


def _buckets(df: DataFrame, columns: list[str], above: int, shift: int, inside: list[tuple[int, int]] | None) -> DataFrame:
    """Values counted by their keys without the last ``shift`` bits: column, parent, bucket, n, least and greatest value.

    ``inside`` names the (column, parent) buckets to look into, whose keys lack the last ``above`` bits.
    """
    wanted = None if inside is None else {c: np.array([b for i, b in inside if i == c]) for c, _ in inside}
    asked = [c for c in range(len(columns)) if wanted is None or c in wanted]

    def count(c: int, values: np.ndarray) -> pa.RecordBatch:
        values = values[~np.isnan(values)] + 0.0
        if wanted is not None:
            values = values[np.isin(_keys(values) >> above, wanted[c])]
        values.sort()
        keys = _keys(values) >> shift
        starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
        n = np.diff(starts, append=len(keys))
        parents = np.zeros(len(starts), np.int64) if wanted is None else keys[starts] >> (above - shift)
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (np.full(len(starts), c, np.int32), parents, keys[starts], n, values[starts], values[starts + n - 1])],
            names=["c", "parent", "bucket", "n", "lo", "hi"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= ROWS_AT_A_TIME:
                yield from counted(held)
                held, rows = [], 0
        if rows:
            yield from counted(held)

    def counted(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for at, c in enumerate(asked):
            yield count(c, np.concatenate([b.column(at).to_numpy(zero_copy_only=False) for b in held]))

    rows = df.select(*[col(columns[c]).cast("double").alias(f"x{c}") for c in asked])
    return (rows.mapInArrow(run, "c int, parent bigint, bucket bigint, n bigint, lo double, hi double")
            .groupBy("c", "parent", "bucket").agg(F.sum("n").alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi")))
