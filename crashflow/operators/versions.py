"""Versions of accidents across feed deliveries.

An accident id comes again in a later file when the source revises it, and
whole files are sometimes delivered twice.  These operators reduce the
deliveries per id with one aggregation on the id, so a repeated id is
combined map-side before the shuffle and never collected into one task.
Where whole features are kept, only those of repeated ids are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashflow.operators.repeats import split_repeated

FEATURE_COLUMNS = ["type", "geometry", "properties"]


def accident_id() -> Column:
    return F.col("properties.id")


def row_fingerprint(*cols: str) -> Column:
    """A short fingerprint of whole rows, used to count distinct rows narrowly.

    It is the MD5 digest of the columns as JSON text that keeps nulls, which
    tells a null list from an empty one and every field from its neighbours.
    JSON text cuts timestamps to milliseconds, so ``feed_time`` stays beside it.
    """
    digest = F.md5(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})).alias("digest")
    return F.struct(digest, *[F.col(c) for c in cols if c == "feed_time"])


def latest_versions(feed: DataFrame, fields: list[Column] | None = None) -> DataFrame:
    """The current version of every accident: one row per non-null id.

    The current version is the delivered row with the greatest feed_time;
    ties are broken by feed_file and then by the values themselves, so the
    choice is the same on every run.  ``fields`` are the columns to carry
    (aliased expressions over the feed); by default the whole feature.
    Passing only the needed fields lets the scan prune nested columns.

    Returns ``properties_id``, ``feed_file``, ``feed_time`` and the fields.
    """
    known = feed.where(accident_id().isNotNull())
    if fields is not None:
        return _greatest_versions(known, fields)
    features = [F.col(c) for c in FEATURE_COLUMNS]
    once, others = split_repeated(known, accident_id())
    single = once.select(accident_id().alias("properties_id"), "feed_time", "feed_file", *features)
    return single.union(_greatest_versions(others, features))


def _greatest_versions(feed: DataFrame, fields: list[Column]) -> DataFrame:
    picked = F.max(F.struct(F.col("feed_time").alias("feed_time"), F.col("feed_file").alias("feed_file"), *fields))
    return feed.groupBy(accident_id().alias("properties_id")).agg(picked.alias("_v")).select("properties_id", "_v.*")


def latest_version_summary(feed: DataFrame) -> DataFrame:
    """Current version of each accident with a summary of its deliveries.

    Output: properties_id, feed_file and feed_time of the current version,
    first_feed_time, versions (distinct delivered rows), deliveries (rows),
    and the current severity, dead_count and injured_count.

    Only narrow values are shuffled: rows are first combined per id and row
    fingerprint (exact repeats collapse map-side), then per id.  Versions
    delivered at the same time in the same file are told apart by their
    fingerprint.
    """
    all_cols = ["feed_file", "feed_time", *FEATURE_COLUMNS]
    version = F.struct(
        F.col("feed_time").alias("feed_time"),
        F.col("feed_file").alias("feed_file"),
        row_fingerprint(*all_cols).alias("fp"),
        F.col("properties.severity").alias("severity"),
        F.col("properties.dead_count").alias("dead_count"),
        F.col("properties.injured_count").alias("injured_count"),
    )
    per_row = (
        feed.where(accident_id().isNotNull())
        .select(accident_id().alias("properties_id"), version.alias("v"))
        .groupBy("properties_id", F.col("v.fp").alias("fp"))
        .agg(F.max("v").alias("v"), F.count(F.lit(1)).alias("n"))
    )
    return (
        per_row.groupBy("properties_id")
        .agg(
            F.max("v").alias("_v"),
            F.min("v.feed_time").alias("first_feed_time"),
            F.count(F.lit(1)).cast("long").alias("versions"),
            F.sum("n").cast("long").alias("deliveries"),
        )
        .select(
            "properties_id",
            F.col("_v.feed_file").alias("feed_file"),
            F.col("_v.feed_time").alias("feed_time"),
            "first_feed_time",
            "versions",
            "deliveries",
            F.col("_v.severity").alias("severity"),
            F.col("_v.dead_count").alias("dead_count"),
            F.col("_v.injured_count").alias("injured_count"),
        )
    )


def distinct_rows_with_copies(feed: DataFrame) -> DataFrame:
    """Collapse fully equal rows into one, counting the copies.

    Rows are compared on every column, nested lists element by element,
    nulls equal to nulls.  Rows that have no copy stay where they are.
    """
    cols = ["feed_file", "feed_time", *FEATURE_COLUMNS]
    once, others = split_repeated(feed.select(*cols), *[F.col(c) for c in cols])
    return once.withColumn("copies", F.lit(1).cast("long")).union(
        others.groupBy(*cols).agg(F.count(F.lit(1)).cast("long").alias("copies"))
    )
