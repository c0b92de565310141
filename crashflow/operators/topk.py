"""Top-k rows per group that survives a hot group.

A window partitioned by the group puts a whole group into one task.  Here
each group is first split by a hash of ``split_on`` into ``splits`` parts;
the top k of each part is found by a window over that part only, and the
final top k is taken among at most ``k * splits`` candidates per group.
Every row lies in exactly one part, so the result equals the plain top k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    k: int,
    split_on: list[str],
    rank_name: str = "rank",
    splits: int = 16,
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a total order)."""
    part = F.pmod(F.xxhash64(*[F.col(c) for c in split_on]), F.lit(splits))
    local = Window.partitionBy(*group, "_split").orderBy(*order)
    candidates = (
        df.withColumn("_split", part)
        .withColumn("_local", F.row_number().over(local))
        .where(F.col("_local") <= k)
        .drop("_split", "_local")
    )
    final = Window.partitionBy(*group).orderBy(*order)
    return candidates.withColumn(rank_name, F.row_number().over(final)).where(F.col(rank_name) <= k)
