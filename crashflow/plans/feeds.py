"""Quality and change tracking of the delivered feed files.

The feed repeats whole rows, revises accidents in later files and delivers
some accidents late.  These jobs describe and validate the deliveries.
Everything per row or per id is aggregated on Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashflow.functions.text import json_text
from crashflow.functions.values import accident_time, is_decimal_text, local_month_index, utc_month_index
from crashflow.operators.versions import FEATURE_COLUMNS, distinct_rows_with_copies, row_fingerprint


def _id() -> Column:
    return F.col("properties.id")


def dedup_features(feed: DataFrame) -> DataFrame:
    """One row per group of fully equal rows, with its number of copies.

    geometry and properties are returned as JSON text with every key.
    """
    groups = distinct_rows_with_copies(feed)
    return groups.select(
        "feed_file",
        "feed_time",
        "type",
        json_text("geometry").alias("geometry"),
        json_text("properties").alias("properties"),
        "copies",
    )


def unique_check(feed: DataFrame) -> DataFrame:
    """Accident ids carried by more than one row, and the null id if any row has it."""
    all_cols = ["feed_file", "feed_time", *FEATURE_COLUMNS]
    per_id = feed.groupBy(_id().alias("properties_id")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct(row_fingerprint(*all_cols)).cast("long").alias("distinct_rows"),
        F.count_distinct("feed_file").cast("long").alias("files"),
    )
    return per_id.where((F.col("rows") > 1) | F.col("properties_id").isNull())


def feed_changes(feed: DataFrame) -> DataFrame:
    """Per landed file: rows, null ids, new, revised and re-delivered ids, repeated rows.

    A version is an exact (type, geometry, properties) value, identified by
    its fingerprint.  The feed is read once into narrow rows, one for each
    distinct delivered row, from which everything is counted.  An id is
    revised in a file when some version it carries there first appeared in
    that file; files are ordered by landing time, then name.
    """
    version = row_fingerprint(*FEATURE_COLUMNS)["digest"]
    delivered = (
        feed.groupBy("feed_file", "feed_time", _id().alias("id"), version.alias("version")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    )
    files = delivered.groupBy("feed_file").agg(
        F.min("feed_time").alias("file_time"),
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("n"))), F.lit(0)).alias("null_id_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    rows = delivered.where(F.col("id").isNotNull()).join(files.select("feed_file", "file_time"), "feed_file")
    # Where each version of an id first appeared.
    first_seen = rows.groupBy("id", "version").agg(F.min(F.struct("file_time", "feed_file")).alias("first"))
    new_version_files = first_seen.select("id", F.col("first.feed_file").alias("feed_file")).distinct().withColumn(
        "has_new_version", F.lit(True)
    )
    id_files = rows.select("id", "feed_file", "file_time").distinct()
    by_time = Window.partitionBy("id").orderBy("file_time", "feed_file")
    classified = (
        id_files.withColumn("is_first", F.row_number().over(by_time) == 1)
        .join(new_version_files, ["id", "feed_file"], "left")
        .select(
            "feed_file",
            F.col("is_first").alias("is_new"),
            (~F.col("is_first") & F.coalesce("has_new_version", F.lit(False))).alias("is_revised"),
        )
    )
    per_file_ids = classified.groupBy("feed_file").agg(
        F.count(F.lit(1)).cast("long").alias("ids"),
        F.count(F.when(F.col("is_new"), 1)).cast("long").alias("new_ids"),
        F.count(F.when(F.col("is_revised"), 1)).cast("long").alias("revised_ids"),
    )
    ids = F.coalesce("ids", F.lit(0))
    new_ids = F.coalesce("new_ids", F.lit(0))
    revised = F.coalesce("revised_ids", F.lit(0))
    return (
        files.join(per_file_ids, "feed_file", "left")
        .select(
            "feed_file",
            F.col("file_time").alias("feed_time"),
            "rows",
            "null_id_rows",
            ids.cast("long").alias("ids"),
            new_ids.cast("long").alias("new_ids"),
            revised.cast("long").alias("revised_ids"),
            (ids - new_ids - revised).cast("long").alias("redelivered_ids"),
            (F.col("rows") - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
        )
    )


def first_deliveries(feed: DataFrame) -> DataFrame:
    """Per id: first_feed_time and ``happened`` of its first rows (earliest non-null)."""
    happened = accident_time(F.col("properties.datetime"))
    first = F.min(F.struct(F.col("feed_time").alias("t"), happened.isNull().alias("missing"), happened.alias("h")))
    return (
        feed.where(_id().isNotNull())
        .groupBy(_id().alias("properties_id"))
        .agg(first.alias("_f"))
        .select("properties_id", F.col("_f.h").alias("happened"), F.col("_f.t").alias("first_feed_time"))
    )


def delay_months(landed: Column, happened: Column) -> Column:
    """Whole months between the month after the accident and the landing month (UTC)."""
    return (utc_month_index(landed) - local_month_index(happened) - 1).cast("int")


def late_arrivals(feed: DataFrame) -> DataFrame:
    """Accidents whose first delivery landed after the month following the accident."""
    first = first_deliveries(feed).withColumn("delay_months", delay_months(F.col("first_feed_time"), F.col("happened")))
    return first.where(F.col("happened").isNotNull() & (F.col("delay_months") > 0)).select(
        "properties_id", "happened", "first_feed_time", "delay_months"
    )


def late_rows(feed: DataFrame) -> DataFrame:
    """Every delivered row (with an id) landing after the month following its accident."""
    happened = accident_time(F.col("properties.datetime"))
    rows = feed.where(_id().isNotNull()).select(
        "feed_file", _id().alias("properties_id"), happened.alias("happened"), "feed_time"
    )
    rows = rows.withColumn("delay_months", delay_months(F.col("feed_time"), F.col("happened")))
    return rows.where(F.col("happened").isNotNull() & (F.col("delay_months") > 0)).select(
        "feed_file", "properties_id", "happened", "delay_months"
    )


def broken_rules() -> Column:
    """Names of the basic feed rules a row breaks, as an array."""
    coords = F.col("geometry.coordinates")
    long_text = F.col("properties.point.long")
    rules = [
        ("id_missing", F.col("properties").isNull() | _id().isNull()),
        ("not_feature", F.coalesce(F.col("type") != "Feature", F.lit(True))),
        (
            "geometry_invalid",
            F.col("geometry").isNull()
            | F.coalesce(F.col("geometry.type") != "Point", F.lit(True))
            | coords.isNull()
            | (F.size(coords) != 2)
            | F.exists(F.coalesce(coords, F.array()), lambda x: x.isNull()),
        ),
        (
            "point_missing",
            F.col("properties.point").isNull() | F.col("properties.point.lat").isNull() | long_text.isNull(),
        ),
        ("longitude_not_number", long_text.isNotNull() & ~is_decimal_text(long_text)),
        ("datetime_invalid", accident_time(F.col("properties.datetime")).isNull()),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))


def quarantined_features(feed: DataFrame) -> DataFrame:
    """Rows breaking any basic rule, with the names of the rules they break."""
    return feed.withColumn("rules", broken_rules()).where(F.size("rules") > 0)


def validate_features(feed: DataFrame) -> DataFrame:
    """Violating rows per file and rule."""
    rows = feed.select("feed_file", F.explode(broken_rules()).alias("rule"))
    return rows.groupBy("feed_file", "rule").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def accident_revisions(feed: DataFrame) -> DataFrame:
    """Per revised accident and file: severity and casualty counts before and after.

    Each file's version of an id is reduced first to its fingerprint and the
    three reported fields (one row per id and file), so the window over an
    id's files holds at most one narrow row per file.
    """
    version = F.struct(
        row_fingerprint("properties").alias("fp"),
        F.col("properties.severity").alias("severity"),
        F.col("properties.dead_count").alias("dead"),
        F.col("properties.injured_count").alias("injured"),
    )
    per_file = (
        feed.where(_id().isNotNull())
        .groupBy(_id().alias("properties_id"), "feed_file")
        .agg(F.min("feed_time").alias("feed_time"), F.max(version).alias("p"))
    )
    by_time = Window.partitionBy("properties_id").orderBy("feed_time", "feed_file")
    with_prev = per_file.select(
        "properties_id",
        "feed_file",
        "feed_time",
        "p",
        F.lag("feed_file").over(by_time).alias("prev_feed_file"),
        F.lag("p").over(by_time).alias("prev"),
    )
    changed = with_prev.where(
        F.col("prev_feed_file").isNotNull()
        & (F.col("p.fp") != F.col("prev.fp"))
    )
    return changed.select(
        "properties_id",
        "feed_file",
        "feed_time",
        "prev_feed_file",
        F.col("prev.severity").alias("severity_before"),
        F.col("p.severity").alias("severity_after"),
        F.col("prev.dead").alias("dead_before"),
        F.col("p.dead").alias("dead_after"),
        F.col("prev.injured").alias("injured_before"),
        F.col("p.injured").alias("injured_after"),
    )
