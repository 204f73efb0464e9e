"""A join whose keys may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.session import stored

MOST_FREQUENT = 1000


def join_skewed(rows: DataFrame, values: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` joined with ``values``, which has one row per key; both should be stored, since they are read twice.

    A key that holds more than one row in ``MOST_FREQUENT`` is joined where its rows lie, with a table of at most that
    many values. All others meet by a shuffle, in which no key is large.
    """
    total = rows.count()
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    frequent = stored(counts.where(F.col("__n") * MOST_FREQUENT > total).drop("__n"))
    near = rows.join(F.broadcast(values.join(F.broadcast(frequent), keys)), keys)
    return near.unionByName(rows.join(F.broadcast(frequent), keys, "left_anti").join(values, keys))
