"""Estimates with stated error bounds for per-district summaries.

Distinct ids and quantiles use Spark's mergeable sketches (HyperLogLog++
and the Greenwald-Khanna summary), so each partition contributes one small
sketch per district instead of shuffling its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashflow.plans.analytics import drivers

# Relative standard deviation of the distinct-count sketch: 1%, so the 5%
# bound holds at five standard deviations.
DISTINCT_RSD = 0.01

# Quantile summary accuracy: rank error at most drivers / 10,000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_accidents(feed: DataFrame) -> DataFrame:
    """Per district of each delivered row: rows and an estimate of distinct ids."""
    rows = feed.where(F.col("properties.id").isNotNull())
    return rows.groupBy(F.col("properties.region").alias("region")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.approx_count_distinct("properties.id", DISTINCT_RSD).cast("double").alias("approx_ids"),
    )


def approx_experience_quantiles(feed: DataFrame) -> DataFrame:
    """Per district: drivers with known experience and its 10th, 50th and 90th percentiles."""
    known = drivers(feed).where(F.col("experience").isNotNull())
    q = F.percentile_approx("experience", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return known.groupBy("region").agg(F.count(F.lit(1)).cast("long").alias("drivers"), q.alias("q")).select(
        "region",
        "drivers",
        F.get("q", 0).cast("long").alias("p10"),
        F.get("q", 1).cast("long").alias("p50"),
        F.get("q", 2).cast("long").alias("p90"),
    )


def top_models(feed: DataFrame, share: float = 0.01) -> DataFrame:
    """Vehicle models making up at least ``share`` of all vehicles, with their counts.

    Counts are exact: partial aggregation already reduces each partition to
    one row per model before the shuffle, so a sketch would save nothing and
    exact counts meet any error bound.
    """
    from crashflow.plans.analytics import _vehicle_rows

    counts = _vehicle_rows(feed).groupBy("model").agg(F.count(F.lit(1)).alias("n")).persist()
    total = counts.agg(F.sum("n").alias("t")).first()["t"] or 0
    return counts.where(F.col("n") >= F.lit(share * total)).select(
        "model", F.col("n").cast("double").alias("approx_vehicles")
    )
