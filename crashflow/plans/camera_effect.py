"""Whether cameras reduce accidents, given that they are put where accidents were frequent.

A site with many accidents before its camera would have had fewer afterwards
anyway.  How much of a site's past is chance is learned from sites that never
had a camera: their totals are taken as Poisson counts around a common course of
the years, times a gamma factor of each site.  A camera site's expected
accidents are then its own past drawn towards that course.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashflow.operators.proximity import pairs_within
from crashflow.operators.publish import RunStore
from crashflow.plans.accidents import time_field
from crashflow.plans.sites import RADIUS_M, accident_positions, site_positions


def likeliest_variance(sites_by_total: dict[int, int]) -> float:
    """Variance of the gamma factor under which the totals are likeliest; 0 when they vary no more than chance.

    ``sites_by_total`` has the number of sites for every total.  The slope of
    the log likelihood falls through 0 where it is greatest.
    """
    sites = sum(sites_by_total.values())
    mean = sum(t * n for t, n in sites_by_total.items()) / sites if sites else 0.0
    if sum(n * ((t - mean) ** 2 - t) for t, n in sites_by_total.items()) <= 0:
        return 0.0
    totals = np.array(sorted(sites_by_total))
    numbers = np.array([sites_by_total[t] for t in totals])
    below = np.arange(totals[-1])
    above = numbers[::-1].cumsum()[::-1][np.searchsorted(totals, below, side="right")]

    def slope(v: float) -> float:
        x = v * mean
        gap = math.log1p(x) - x if x > 1e-4 else -(x**2) / 2 + x**3 / 3 - x**4 / 4
        return float((above * below / (1 + v * below)).sum()) + sites * gap / v**2

    low, high = 1e-9, 1.0
    while slope(high) > 0 and high < 1e12:
        high *= 2
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if slope(middle) > 0 else (low, middle)
    return (low + high) / 2


def site_roles(history: DataFrame) -> DataFrame:
    """Sites whose every state has a speed sign: ``start_year`` of the camera they gained once and kept, null if they never had one."""
    states = history.dropna(subset=["has_speed_sign", "has_camera_sign"])
    camera = F.col("has_camera_sign")
    per_site = states.groupBy("site_id").agg(
        F.every("has_speed_sign").alias("speed"),
        F.min(F.when(camera, F.col("changed_on"))).alias("gained"),
        F.max(F.when(~camera, F.col("changed_on"))).alias("lacked"),
    )
    # A camera that was there at first has no earlier state, and one that was lost has a later one.
    kept = F.col("gained").isNull() | (F.col("lacked") < F.col("gained"))
    return per_site.where(F.col("speed") & kept).select("site_id", F.year("gained").alias("start_year"))


def camera_effect_adjusted(store: RunStore, feed: DataFrame, sites: DataFrame, history: DataFrame, radius_m: float = RADIUS_M) -> DataFrame:
    """Per camera site: accidents in the years before and after its camera came, and those expected after it without one.

    Publishes the ``effect`` per site and an ``overall`` row: all accidents
    after as a ratio to those expected, with its standard error.
    """
    positioned = site_positions(sites).select("site_id", "lat", "long").join(site_roles(history), "site_id").checkpoint()
    acc = accident_positions(feed, t=time_field()).where(F.col("t").isNotNull())
    near = pairs_within(acc, positioned.select("site_id", "lat", "long"), radius_m).select(F.year("t").alias("year"), "site_id")
    counts = near.groupBy("site_id", "year").agg(F.count("*").alias("n")).join(positioned.select("site_id", "start_year"), "site_id").checkpoint()

    compared = positioned.where(F.col("start_year").isNull())
    compared_sites = compared.count()
    compared_counts = counts.where(F.col("start_year").isNull())
    course = {r["year"]: r["n"] / compared_sites for r in compared_counts.groupBy("year").agg(F.sum("n").alias("n")).collect()}
    totals = compared.join(compared_counts.groupBy("site_id").agg(F.sum("n").alias("total")), "site_id", "left").fillna(0, ["total"])
    variance = likeliest_variance({r["total"]: r["count"] for r in totals.groupBy("total").count().collect()})

    start, year = F.col("start_year"), F.col("year")
    own = counts.where(start.isNotNull()).groupBy("site_id").agg(
        F.sum(F.when(year < start, F.col("n"))).alias("before"), F.sum(F.when(year > start, F.col("n"))).alias("after")
    )
    means = F.array(*[F.struct(F.lit(y).alias("year"), F.lit(m).alias("mean")) for y, m in sorted(course.items())])

    def summed(chosen) -> F.Column:
        if not course:
            return F.lit(0.0)
        return F.aggregate(F.filter(means, chosen), F.lit(0.0), lambda total, m: total + m["mean"])

    known = F.lit(compared_sites > 0)
    effect = (
        positioned.where(start.isNotNull())
        .join(own, "site_id", "left")
        .fillna(0, ["before", "after"])
        .withColumns({"_b": summed(lambda m: m["year"] < start), "_a": summed(lambda m: m["year"] > start)})
        .withColumn("expected_after", F.when(known, F.col("_a") * (1 + variance * F.col("before")) / (1 + variance * F.col("_b"))))
        .withColumn("expected_variance", F.when(known, F.col("expected_after") * F.col("_a") * variance / (1 + variance * F.col("_b"))))
        .select("site_id", "start_year", "before", "after", "expected_after", "expected_variance")
    )
    run_id = store.new_run()
    written = store.write(run_id, "effect", effect)
    sums = written.agg(*[F.sum(c).alias(c) for c in ("after", "expected_after", "expected_variance")])
    # Dividing by an uncertain number overstates the ratio on average, which the last factor takes back.
    spread = F.col("expected_variance") / F.pow("expected_after", 2)
    positive = F.col("expected_after") > 0
    ratio = F.when(positive, F.col("after") / F.col("expected_after") / (1 + spread))
    error = F.when(positive & (F.col("after") > 0), ratio * F.sqrt(1 / F.col("after") + spread) / (1 + spread))
    store.write(run_id, "overall", sums.select("after", "expected_after", ratio.alias("ratio"), error.alias("standard_error")))
    store.commit(run_id, ["effect", "overall"])
    return written.drop("expected_variance")
