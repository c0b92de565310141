"""Estimates stay within their stated error bounds of the exact answers."""

import math
from collections import Counter, defaultdict

from conftest import data_dir
from pyspark.sql import functions as F

from crashflow import jobs
from crashflow.plans.analytics import _vehicle_rows, drivers
from crashflow.sources.tables import accident_feed


def test_distinct_ids_within_five_percent(spark):
    d = data_dir("sf0.01")
    feed = accident_feed(spark, d).where(F.col("properties.id").isNotNull())
    exact = {
        r["region"]: r["n"]
        for r in feed.groupBy(F.col("properties.region").alias("region")).agg(F.count_distinct("properties.id").alias("n")).collect()
    }
    for r in jobs.approx_distinct_accidents(spark, d).collect():
        assert abs(r["approx_ids"] - exact[r["region"]]) <= 0.05 * exact[r["region"]]


def test_quantiles_within_rank_error(spark):
    d = data_dir("sf0.01")
    values = defaultdict(list)
    for r in drivers(accident_feed(spark, d)).where(F.col("experience").isNotNull()).select("region", "experience").collect():
        values[r["region"]].append(r["experience"])
    for r in jobs.approx_experience_quantiles(spark, d).collect():
        xs = sorted(values[r["region"]])
        n = len(xs)
        assert r["drivers"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, got in [(0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])]:
            rank = max(1, math.ceil(q * n))
            lo, hi = max(1, rank - slack), min(n, rank + slack)
            assert got in xs[lo - 1 : hi]


def test_top_models_threshold(spark):
    d = data_dir("sf0.01")
    counts = Counter(r["model"] for r in _vehicle_rows(accident_feed(spark, d)).select("model").collect())
    total = sum(counts.values())
    got = {r["model"]: r["approx_vehicles"] for r in jobs.approx_top_models(spark, d).collect()}
    for model, n in counts.items():
        if n >= 0.01 * total:
            assert model in got and abs(got[model] - n) <= 0.001 * total
        if n < 0.009 * total:
            assert model not in got
