"""Dense row numbers 1..n in a sort order, without a single-partition window.

A global ``row_number()`` window moves every row into one task.  Instead
the rows are range-partitioned on the sort key and sorted within each
partition; ``monotonically_increasing_id`` then encodes the partition and
the position inside it.  The partitioned rows are checkpointed so the
boundaries stay fixed, each partition's row count (one row per partition)
gives its offset, and the small offset table is broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33


def number_rows(df: DataFrame, order: list[Column | str], name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1..n following ``order`` (ties in any order)."""
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    tagged = ranged.sortWithinPartitions(*cols).withColumn("_pos", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftrightunsigned(F.col("_pos"), _LOCAL_BITS)
    local = F.col("_pos").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        tagged.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local + 1).cast("long"))
        .drop("_part", "_offset", "_pos")
    )
