"""Exact top-k search by inner product, pruned with segment statistics.

A vector is cut into equal segments; the mean and deviation of each segment
bound from below how far two vectors can be apart, and with their lengths
that bounds the inner product from above.  Bounds over few segments are
cheap, so candidates are dropped coarse to fine, and exact products are
computed for the survivors only.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashflow.llm.storage import stored

# Queries that share one pruning decision; more would let fewer candidates be dropped.
TILE = 64
# Whole numbers up to this size are exact in double precision.
EXACT = 2.0**52


def quantised(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component, null for vectors with null or non-finite ones."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return F.when((F.size(vector) > 0) & ~bad, whole)


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Scaled mean and deviation of each segment, so that distances between rows are lower bounds."""
    edges = np.linspace(0, vectors.shape[1], segments + 1).astype(int)
    parts = []
    for low, high in zip(edges[:-1], edges[1:], strict=True):
        part = vectors[:, low:high]
        parts += [part.mean(axis=1) * np.sqrt(high - low), part.std(axis=1) * np.sqrt(high - low)]
    return np.stack(parts, axis=1)


def best_matches(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best of ``vectors`` for each query but the query itself; ties go to the smaller id."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    kind = np.float64 if largest * (len(ids) + 1) < EXACT else np.int64
    q, x = queries.astype(kind), vectors.astype(kind)
    levels = [s for s in (1, 4, 16) if s < queries.shape[1]] if kind is np.float64 else []
    q_levels, x_levels = [segment_statistics(q, s) for s in levels], [segment_statistics(x, s) for s in levels]
    q_length, x_length = (q.astype(np.float64) ** 2).sum(axis=1), (x.astype(np.float64) ** 2).sum(axis=1)
    found = []
    for low in range(0, len(q), TILE):
        tile = slice(low, low + TILE)
        alive = np.arange(len(ids))
        if len(ids) > 4 * k + 4:
            # The k-th best score among some candidates is a floor for the k-th best of all.
            some = np.argsort(-x_length, kind="stable")[: 2 * k + 2]
            scores = np.where(ids[some] == query_ids[tile, None], -np.inf, q[tile] @ x[some].T)
            floor = np.partition(scores, -k, axis=1)[:, -k]
            for q_part, x_part in zip(q_levels, x_levels, strict=True):
                # |q - x|^2 >= |q' - x'|^2 gives q.x <= (|q|^2 + |x|^2 - |q' - x'|^2) / 2.
                rest_q = q_length[tile] - (q_part[tile] ** 2).sum(axis=1)
                rest_x = x_length[alive] - (x_part[alive] ** 2).sum(axis=1)
                bound = q_part[tile] @ x_part[alive].T + (rest_q[:, None] + rest_x) / 2
                slack = 1e-9 * (q_length[tile].max(initial=1) + x_length.max(initial=1)) + 1e-6
                alive = alive[(bound + slack >= floor[:, None]).any(axis=0)]
        scores = q[tile] @ x[alive].T
        own = ids[alive] == query_ids[tile, None]
        for i in range(len(scores)):
            place = np.flatnonzero(~own[i])
            values = scores[i, place]
            if len(place) > k:
                near = np.flatnonzero(values >= np.partition(values, -k)[-k])
                place, values = place[near], values[near]
            best = np.argsort(-values, kind="stable")[:k]
            found.append((np.full(len(best), query_ids[low + i]), ids[alive[place[best]]], values[best].astype(np.int64)))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.array([], np.int64)] * 3
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))


def exact_top_k(
    vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, block_rows: int = 8192
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best other vectors.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the
    queries.  The score is the inner product of the vectors with components
    ``floor(scale * x)`` and must fit a long.  Ties go to the smaller
    ``vec_id``.  Null ids, empty vectors and vectors with null or non-finite
    components take no part; of rows with the same id the smallest vector
    counts; vectors are compared with those of the same length.

    Queries and vectors are dealt by hash into blocks of about
    ``block_rows``, and every query block meets every vector block in a task
    of its own, whose memory is therefore bounded.
    """
    whole = vectors.select("vec_id", quantised(F.col("embedding"), scale).alias("v"), is_query.alias("is_query"))
    usable = whole.where("vec_id is not null and v is not null").groupBy("vec_id", "is_query").agg(F.min("v").alias("v"))
    rows = stored(usable.withColumn("dims", F.size("v")), "vectors")
    counts = rows.agg(F.count("*"), F.count_if("is_query")).first()
    vector_blocks, query_blocks = (max(1, -(-n // block_rows)) for n in counts)

    def block(blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    queries = rows.where("is_query").select("dims", block(query_blocks).alias("qb"), every(vector_blocks).alias("vb"), "vec_id", "v")
    others = rows.select("dims", every(query_blocks).alias("qb"), block(vector_blocks).alias("vb"), "vec_id", "v")

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return best_matches(
            left["vec_id"].to_numpy(), np.stack(left["v"]), right["vec_id"].to_numpy(), np.stack(right["v"]), k
        )

    keys = ("dims", "qb", "vb")
    partial = queries.groupBy(*keys).cogroup(others.groupBy(*keys)).applyInPandas(compare, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = partial.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
