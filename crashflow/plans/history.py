"""Every past state of each accident, with the time in which it was current."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashflow.operators.repeats import split_repeated
from crashflow.operators.versions import FEATURE_COLUMNS, accident_id
from crashflow.plans.warehouse import flatten_features, staging_text
from crashflow.schemas import STAGING_COLUMNS


def accident_history(feed: DataFrame) -> DataFrame:
    """The staging columns of each accident's states with ``valid_from`` and ``valid_to``.

    Rows valid at a time T are the staging table that the files landed up to
    T give.  Deliveries that change nothing continue the state before them;
    the last state of an accident has no ``valid_to``.  An accident delivered
    once has one state, so only the others are put in order.
    """
    once, others = split_repeated(feed.where(accident_id().isNotNull()), accident_id())
    single = staging_text(flatten_features(once, keep=["feed_time"]), extra=[F.col("feed_time").alias("valid_from")])
    return single.withColumn("valid_to", F.lit(None).cast("timestamp")).union(_states_in_order(others))


def _states_in_order(feed: DataFrame) -> DataFrame:
    delivered = F.max(F.struct("feed_file", *FEATURE_COLUMNS))
    versions = (
        feed.groupBy(accident_id().alias("properties_id"), "feed_time")
        .agg(delivered.alias("_v"))
        .select("feed_time", "_v.*")
    )
    states = staging_text(flatten_features(versions, keep=["feed_time"]), extra=["feed_time"])
    in_time = Window.partitionBy("properties_id").orderBy("feed_time")
    state = F.struct(*STAGING_COLUMNS)
    changes = states.withColumn("_same", state.eqNullSafe(F.lag(state).over(in_time))).where(~F.col("_same"))
    return changes.select(
        *STAGING_COLUMNS, F.col("feed_time").alias("valid_from"), F.lead("feed_time").over(in_time).alias("valid_to")
    )
