"""Exact, seeded, stratified train/test split.

Sizes are exact: the test side holds ``ceil(share * n)`` rows and the train
places are shared among classes by largest remainder. Within a class the rows
are ordered by a seeded MD5 of the key (ties by key), and the first
``quota_c`` rows go to train, so the split is the same whatever the
partitioning or row order.

Scale: a window partitioned by the label would put each class on one task.
Instead a hash-prefix bucket is counted per (class, bucket); a cumulative sum
over those few counts locates, per class, the single bucket where the quota
boundary falls. Rows in earlier buckets are train and later ones test without
any sort; only the boundary bucket (about ``n / buckets`` rows per class) is
ranked by a window. Bucket count grows with ``n`` so that bucket stays small.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.columns import col
from faultline.functions.hashing import hash_bucket, hash_hex

TRAIN, TEST = "train", "test"


def class_quotas(counts: dict[int, int], test_share: float) -> dict[int, int]:
    """Train rows per class: floor shares plus largest remainders (ties to the lower label)."""
    n = sum(counts.values())
    n_test = math.ceil(test_share * n)
    n_train = n - n_test
    exact = {c: Fraction(n_train * k, n) for c, k in counts.items()}
    quota = {c: math.floor(v) for c, v in exact.items()}
    left = n_train - sum(quota.values())
    order = sorted(counts, key=lambda c: (-(exact[c] - quota[c]), c))
    for c in order[:left]:
        quota[c] += 1
    return quota


def bucket_digits(n: int, rows_per_bucket: int = 20000) -> int:
    """Hex digits of hash prefix so that each bucket holds about ``rows_per_bucket`` rows."""
    want = max(1, n // rows_per_bucket)
    return max(1, min(5, math.ceil(math.log(want, 16)) if want > 1 else 1))


def stratified_split(df: DataFrame, key: str = "module_id", target: str = "label",
                     test_share: float = 0.2, seed: int = 42, split_col: str = "split") -> DataFrame:
    """Add ``split`` ('train' / 'test') to every row of ``df`` (keys must be unique)."""
    counts = {r[0]: r[1] for r in df.groupBy(col(target)).count().collect()}
    small = {c: k for c, k in counts.items() if k < 2}
    if small:
        raise ValueError(f"classes with fewer than two rows cannot be split: {small}")
    if not counts:
        return df.withColumn(split_col, F.lit(None).cast("string"))
    quota = class_quotas(counts, test_share)
    digits = bucket_digits(sum(counts.values()))
    h = hash_hex(seed, "split", col(key))
    rows = df.withColumn("__h", h).withColumn("__b", hash_bucket(F.col("__h"), digits))

    per_bucket = rows.groupBy(col(target).alias("__c"), "__b").agg(F.count(F.lit(1)).alias("__n"))
    before = F.sum("__n").over(Window.partitionBy("__c").orderBy("__b")
                                .rowsBetween(Window.unboundedPreceding, -1))
    located = per_bucket.withColumn("__before", F.coalesce(before, F.lit(0)))
    quota_col = F.coalesce(*[F.when(F.col("__c") == c, F.lit(q)) for c, q in quota.items()])
    # The bucket holding each class's quota-th row (none when the quota is 0).
    boundary = {
        r["__c"]: (r["__b"], r["__before"])
        for r in located.where((F.col("__before") < quota_col) & (quota_col <= F.col("__before") + F.col("__n")))
        .select("__c", "__b", "__before").collect()
    }
    cls = col(target)
    decide = None
    for c in quota:
        if c in boundary:
            b, _ = boundary[c]
            rule = F.when(F.col("__b") < b, F.lit(TRAIN)).when(F.col("__b") > b, F.lit(TEST))
        else:
            rule = F.lit(TEST)
        branch = cls == F.lit(c)
        decide = F.when(branch, rule) if decide is None else decide.when(branch, rule)
    decided = rows.withColumn(split_col, decide)
    settled = decided.where(F.col(split_col).isNotNull())
    pending = decided.where(F.col(split_col).isNull())
    if boundary:
        offset = F.coalesce(*[F.when(cls == F.lit(c), F.lit(bo)) for c, (_, bo) in boundary.items()])
        qcol = F.coalesce(*[F.when(cls == F.lit(c), F.lit(quota[c])) for c in boundary])
        rank = F.row_number().over(Window.partitionBy(cls, F.col("__b")).orderBy("__h", col(key)))
        pending = pending.withColumn(
            split_col, F.when(offset + rank <= qcol, F.lit(TRAIN)).otherwise(F.lit(TEST)))
    return settled.unionByName(pending).drop("__h", "__b")
