"""Check of both feeds against the list of announced deliveries, before a refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def feed_delivery_check(feeds: list[DataFrame], landings: DataFrame) -> DataFrame:
    """One row per file that was announced or received: rows announced and received, and whether that is in order.

    ``overtaken`` files landed after a file of the same feed that follows them by name.
    """
    received = None
    for feed in feeds:
        counts = feed.groupBy("feed_file").agg(F.count("*").alias("received"))
        received = counts if received is None else received.union(counts)
    received = received.groupBy("feed_file").agg(F.sum("received").alias("received"))
    announced = landings.dropDuplicates(["delivery_id"]).groupBy("feed_file").agg(
        F.max("landed_at").alias("landed_at"), F.sum("row_count").alias("announced")
    )
    files = announced.join(received, "feed_file", "full").fillna(0, ["received"])
    arrived = F.when(F.col("received") > 0, F.col("landed_at"))
    # One row per file is left, so a feed's files fit in one task.
    later = Window.partitionBy(F.substring_index("feed_file", "/", 1)).orderBy("feed_file").rowsBetween(1, Window.unboundedFollowing)
    status = (
        F.when(F.col("announced").isNull(), "unannounced")
        .when(F.col("received") == F.col("announced"), "complete")
        .when(F.col("received") == 0, "missing")
        .when(F.col("received") < F.col("announced"), "short")
        .otherwise("over")
    )
    return files.select(
        "feed_file", "landed_at", "announced", "received", status.alias("status"),
        F.coalesce(F.min(arrived).over(later) < arrived, F.lit(False)).alias("overtaken"),
    )
