"""A join that survives keys holding a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_FREQUENT = 100_000


def join_by_key(rows: DataFrame, values: DataFrame, key: str, count: str) -> DataFrame:
    """``rows`` with the columns of ``values``, which has one row per ``key`` and says in ``count`` how many rows have it.

    Both tables should be stored, since they are read twice. A key that holds more than one row in ``MOST_FREQUENT`` is
    joined where the rows lie; there can be no more such keys than that. All others are joined by a shuffle, in which no
    key is large. Null keys match each other; rows whose key ``values`` lacks are left out.
    """
    total = values.agg(F.sum(count)).first()[0] or 0
    values = values.withColumnRenamed(key, "other_key")
    is_frequent = F.col(count) * MOST_FREQUENT > total
    same = F.col(key).eqNullSafe(F.col("other_key"))
    frequent = values.where(is_frequent)
    near = rows.join(F.broadcast(frequent), same)
    far = rows.join(F.broadcast(frequent.select("other_key")), same, "left_anti").join(values.where(~is_frequent), same)
    return near.union(far).drop("other_key")
