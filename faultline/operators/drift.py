"""How far the values of new rows lie from those of known rows, feature by feature.

Both sides are first counted per feature and distinct value, so repeated
values collapse before any shuffle. Running sums over those counts then give
the distance between the two distributions; no task holds a whole feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.columns import col
from faultline.operators.quantiles import exact_quantiles
from faultline.operators.selection import running_sum
from faultline.session import stored


def distribution_drift(new: DataFrame, known: DataFrame, features: list[str], partitions: int) -> DataFrame:
    """(feature, new_median, known_median, outside_share, distance), one row per feature.

    ``outside_share`` is the share of new values beyond the known range. ``distance`` is the largest difference between
    the two cumulative shares (the two-sample Kolmogorov-Smirnov statistic). Nulls and NaN count as no value. Both are null
    if either side has no value, as is the median of an empty side.
    """
    if not features:
        return new.sparkSession.createDataFrame([], "feature string, new_median double, known_median double, outside_share double, distance double")
    side = lambda df, is_new: df.select(F.lit(is_new).alias("is_new"), *[col(f).cast("double").alias(f) for f in features])
    both = stored(side(new, True).unionByName(side(known, False)))
    values = F.array(*[F.struct(F.lit(f).alias("feature"), col(f).alias("value")) for f in features])
    counts = stored(both.select("is_new", F.inline(values)).where(F.col("value").isNotNull() & ~F.isnan("value"))
                    .groupBy("feature", "value").agg(F.count_if("is_new").alias("n_new"), F.count_if(~F.col("is_new")).alias("n_known")))
    seen = F.when(F.col("n_known") > 0, F.col("value"))
    totals = counts.groupBy("feature").agg(F.sum("n_new").alias("all_new"), F.sum("n_known").alias("all_known"),
                                           F.min(seen).alias("low"), F.max(seen).alias("high"))
    # One row per feature. Shares are compared as whole numbers over a common denominator, so equal ones differ by exactly 0.
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    lead = (exact("n_new") * exact("all_known") - exact("n_known") * exact("all_new")).cast("decimal(28,0)")
    weighed = counts.join(F.broadcast(totals), "feature").withColumn("lead", lead)
    outside = (F.col("value") < F.col("low")) | (F.col("value") > F.col("high"))
    pairs = F.max("all_new").cast("double") * F.max("all_known")
    found = running_sum(weighed, ["feature"], ["value"], "lead", partitions).groupBy("feature").agg(
        F.when(F.max("all_known") > 0, F.try_divide(F.sum(F.when(outside, F.col("n_new")).otherwise(0)), F.max("all_new")))
        .alias("outside_share"),
        F.try_divide(F.max(F.abs("running")).cast("double"), pairs).alias("distance"))
    medians = exact_quantiles(both, features, [0.5], groups=["is_new"]).groupBy(F.col("column").alias("feature")).agg(
        F.max(F.when(F.col("is_new"), F.col("value"))).alias("new_median"),
        F.max(F.when(~F.col("is_new"), F.col("value"))).alias("known_median"))
    every = new.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return (every.join(medians, "feature", "left").join(found, "feature", "left")
            .select("feature", "new_median", "known_median", "outside_share", "distance"))
