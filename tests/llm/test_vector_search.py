"""Exact search against brute force."""

import random

import numpy as np
from pyspark.sql import functions as F

from crashflow.llm.vector_search import exact_top_k


def test_top_k_equals_brute_force(spark):
    rnd = random.Random(1)
    rows = [(i, [rnd.choice([-1.0, -0.5, 0.26, 0.5, 1.0]) * rnd.random() ** 3 for _ in range(12)], 0) for i in range(400)]
    rows += [(500 + i, rows[7][1], 0) for i in range(30)]
    odd = [(600, None, 0), (620, [], 0), (640, [None] * 12, 0), (660, [float("nan")] * 12, 0), (680, [float("inf")] * 12, 0), (None, rows[0][1], 0)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score int").repartition(4)
    got: dict[int, list] = {}
    for r in exact_top_k(df, F.col("vec_id") % 20 == 0, k=5, block_rows=100).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    ids = np.array([i for i, _, _ in rows])
    whole = np.floor(np.array([v for _, v, _ in rows], np.float32).astype(np.float64) * 64).astype(np.int64)
    want = {}
    for q in ids[ids % 20 == 0].tolist():
        scores = whole @ whole[ids == q][0]
        best = sorted((-s, i) for s, i in zip(scores.tolist(), ids.tolist(), strict=True) if i != q)[:5]
        want[q] = [(i, -s) for s, i in best]
    assert got == want
