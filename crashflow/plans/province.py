"""The province feed: newline-delimited JSON features, one row per landed line.

Each line is parsed once into a VARIANT to classify it (empty, the JSON
literal null, malformed text, not an object, or no integer id); good
lines are then parsed with the declared feature schema, which decodes
``\\uXXXX`` escapes, ignores unknown keys and reads ``point.long`` as text
whether the line writes a number or a quoted number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashflow.functions.text import is_json
from crashflow.functions.values import sum_or_zero
from crashflow.plans.warehouse import flatten_features
from crashflow.schemas import FEATURE

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _text() -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(F.col("line"), "\r$", "")


def line_reason(parsed: Column) -> Column:
    """Why a line is not a usable feature, or NULL for a good line.

    ``parsed`` holds the line's value ``v`` and whether the line is ``json``.
    """
    v = parsed["v"]
    text = _text()
    kind = F.schema_of_variant(v)
    id_kind = F.schema_of_variant(F.variant_get(v, "$.properties.id", "variant"))
    is_object = kind.startswith("OBJECT")
    return (
        F.when(text.rlike(r"^\s*$"), F.lit("empty"))
        .when(v.isNull() | ~parsed["json"], F.lit("malformed"))
        .when(kind == "VOID", F.lit("null"))
        .when(~is_object, F.lit("not_object"))
        .when(id_kind.isNull() | ~id_kind.isin(*_INTEGER_TYPES), F.lit("no_id"))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Lines with their ``reason`` (NULL when good).

    The parsed value is bound once through a lambda, so each line is parsed
    once even where the optimizer inlines the reason into a filter.
    """
    # A repeated key is valid JSON; the parser rejects it unless told otherwise.
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = F.struct(F.try_parse_json(_text()).alias("v"), is_json(_text()).alias("json"))
    reason = F.get(F.transform(F.array(parsed), line_reason), 0)
    return lines.withColumn("reason", reason)


def bad_lines(lines: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Lines that are not usable features: feed_file, line_no, reason, line."""
    return (classified if classified is not None else classify_lines(lines)).where(F.col("reason").isNotNull()).select("feed_file", "line_no", "reason", "line")


def good_features(lines: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Good lines parsed into feed rows: feed_file, line_no, type, geometry, properties."""
    good = (classified if classified is not None else classify_lines(lines)).where(F.col("reason").isNull())
    parsed = good.select("feed_file", "line_no", F.from_json(_text(), FEATURE).alias("f"))
    return parsed.select("feed_file", "line_no", "f.type", "f.geometry", "f.properties")


def stage_feature_lines(lines: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Typed province staging: per id the good line from the greatest file name.

    Lines equal in content count once; between different ones the greatest
    value is kept, so the choice is the same on every run.
    """
    features = good_features(lines, classified)
    picked = F.max(F.struct("feed_file", "type", "geometry", "properties"))
    current = (
        features.groupBy(F.col("properties.id").alias("_id"))
        .agg(picked.alias("_v"))
        .select("_v.type", "_v.geometry", "_v.properties")
    )
    return flatten_features(current)


def bad_lines_per_file(bad: DataFrame) -> DataFrame:
    return bad.groupBy("feed_file").agg(F.count(F.lit(1)).cast("long").alias("bad_lines"))


def combined_by_region(city: DataFrame, province: DataFrame) -> DataFrame:
    """One casualty summary of both feeds per province and district.

    An id present in both feeds is counted once, from the city feed: the two
    staging tables are united and reduced per id in one aggregation.
    """
    cols = ["properties_parent_region", "properties_region", "properties_injured_count", "properties_dead_count"]
    both = city.select("properties_id", F.lit(1).alias("_city"), *cols).unionByName(
        province.select("properties_id", F.lit(0).alias("_city"), *cols)
    )
    picked = both.groupBy("properties_id").agg(F.max(F.struct("_city", *cols)).alias("_v")).select("_v.*")
    return picked.groupBy(
        F.col("properties_parent_region").alias("parent_region"), F.col("properties_region").alias("region")
    ).agg(
        F.count(F.lit(1)).cast("long").alias("accidents"),
        F.count(F.when(F.col("_city") == 1, 1)).cast("long").alias("city_accidents"),
        F.count(F.when(F.col("_city") == 0, 1)).cast("long").alias("province_accidents"),
        sum_or_zero(F.col("properties_injured_count")).alias("injured"),
        sum_or_zero(F.col("properties_dead_count")).alias("dead"),
    )
