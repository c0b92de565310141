"""Mergeable summaries that answer how many accidents any period had.

Each district and month keeps one sketch of the ids delivered in it, of at most
16 KB however many there are.  Merged sketches count an id once wherever it was
delivered, so a year or the whole city is answered from them alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashflow.functions.values import utc_month_index
from crashflow.operators.publish import RunStore

# Base-2 logarithm of a sketch's buckets: a standard error of 0.8%.
SKETCH_SIZE = 14
LEVELS = {"region_year": ["region", "year"], "region": ["region"], "year": ["year"], "total": []}


def month_sketches(feed: DataFrame) -> DataFrame:
    """``region``, ``year``, ``month`` of delivery (UTC) and the ``ids`` sketch of each."""
    month = utc_month_index("feed_time") - 1
    rows = feed.where(F.col("properties.id").isNotNull()).select(
        F.col("properties.region").alias("region"),
        F.floor(month / 12).cast("int").alias("year"),
        (month % 12 + 1).cast("int").alias("month"),
        F.col("properties.id").alias("id"),
    )
    return rows.groupBy("region", "year", "month").agg(F.hll_sketch_agg("id", F.lit(SKETCH_SIZE)).alias("ids"))


def add_deliveries(store: RunStore, feed: DataFrame) -> None:
    """Store the summaries of newly landed files beside the earlier ones; adding a file again changes nothing."""
    run_id = store.new_run()
    store.write(run_id, "sketches", month_sketches(feed))
    store.commit(run_id, ["sketches"])


def distinct_accidents(store: RunStore) -> DataFrame:
    """Estimated distinct ids per district and year, district, year and in all, from the stored summaries."""
    sketches = store.read_all("sketches")
    answers = None
    for level, keys in LEVELS.items():
        groups = sketches.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_union_agg("ids")).cast("double").alias("approx_ids"))
        # Without keys even an empty table has a group.
        some = groups.where(F.col("approx_ids") > 0).select(
            F.lit(level).alias("level"),
            *[(F.col(c) if c in keys else F.lit(None).cast(t)).alias(c) for c, t in (("region", "string"), ("year", "int"))],
            "approx_ids",
        )
        answers = some if answers is None else answers.union(some)
    return answers
