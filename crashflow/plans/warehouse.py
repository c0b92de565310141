"""The warehouse layers: staging, ODS, star schema and mart.

    feed rows -> staging (current version per id, 24 flattened columns)
              -> ODS (complete rows + text fields of vehicle 0 and its occupant 0)
              -> star: numbered dimension + numbered fact, keys checked
              -> mart (dimension joined to fact: 12 attributes, 2 measures)

Internally lists stay typed arrays; the published staging and ODS tables
hold them as JSON text, and the dimension holds weather and road
conditions as array text so that a whole list is one category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashflow.functions.text import array_text, json_text, number_array_text, parse_array_text, parse_json_text
from crashflow.functions.values import strict_double, strict_long
from crashflow.operators.checks import KeyViolation, dangling_keys, repeated_keys
from crashflow.operators.numbering import number_rows
from crashflow.operators.shape import drop_incomplete, flatten_structs
from crashflow.operators.versions import latest_versions
from crashflow.schemas import (
    DIMENSION_COLUMNS,
    FACT_COLUMNS,
    MART_COLUMNS,
    NESTED_LISTS,
    ODS_CHECKED_COLUMNS,
    ODS_COLUMNS,
    PLAIN_LISTS,
    STAGING_COLUMNS,
    STAGING_LISTS,
)

# ---------------------------------------------------------------- staging


def flatten_features(features: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Flatten feature rows (type, geometry, properties) into the 24 staging columns.

    Lists stay typed.  The longitude text becomes a double; text that is
    not a decimal number fails the query.  Other values pass unchanged.
    Columns named in ``keep`` are carried after the staging columns.
    """
    keep = keep or []
    flat = flatten_structs(features.select("type", "geometry", "properties", *keep))
    return flat.withColumn("properties_point_long", strict_double("properties_point_long", "longitude"))


def stage_accidents(feed: DataFrame) -> DataFrame:
    """Typed staging rows: the current version of every accident, flattened."""
    return flatten_features(latest_versions(feed))


def staging_text(staging: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Published form of staging: every list as JSON text, nulls kept."""
    cols = [json_text(c).alias(c) if c in STAGING_LISTS else F.col(c) for c in STAGING_COLUMNS]
    return staging.select(*cols, *(extra or []))


def parse_staging_text(staging: DataFrame) -> DataFrame:
    """Typed staging rows from the published text form (malformed JSON fails)."""
    cols = [
        parse_json_text(c, STAGING_LISTS[c]).alias(c) if c in STAGING_LISTS else F.col(c)
        for c in staging.columns
    ]
    return staging.select(*cols)


def export_text(staging: DataFrame) -> DataFrame:
    """Staging for a relational store without list types.

    Nested lists become JSON text; plain lists and coordinates become array
    text; all other columns keep their types.
    """
    cols = []
    for c in STAGING_COLUMNS:
        if c in NESTED_LISTS:
            cols.append(json_text(c).alias(c))
        elif c in PLAIN_LISTS:
            cols.append(array_text(c).alias(c))
        elif c == "geometry_coordinates":
            cols.append(number_array_text(c).alias(c))
        else:
            cols.append(F.col(c))
    return staging.select(*cols)


def import_text(exported: DataFrame) -> DataFrame:
    """Typed staging rows from the form that ``export_text`` gives; text that cannot be read fails the query."""
    cols = []
    for c in STAGING_COLUMNS:
        if c in NESTED_LISTS:
            cols.append(parse_json_text(c, STAGING_LISTS[c]).alias(c))
        elif c in PLAIN_LISTS:
            cols.append(parse_array_text(c).alias(c))
        elif c == "geometry_coordinates":
            cols.append(F.transform(parse_array_text(c), lambda x: strict_double(x, "coordinate")).alias(c))
        else:
            cols.append(F.col(c))
    return exported.select(*cols)


# ---------------------------------------------------------------- ODS


def build_ods(staging: DataFrame) -> DataFrame:
    """Typed ODS rows: complete staging rows plus ten text fields.

    A row is dropped when any staging column but the two nested lists is
    null or NaN.  The fields come from vehicle 0 and from occupant 0 of
    that vehicle, driver or not; integers become decimal text and the
    violations list compact JSON text.  Missing entries give NULL.
    """
    return with_first_vehicle(drop_incomplete(staging, ODS_CHECKED_COLUMNS).select(*STAGING_COLUMNS))


def with_first_vehicle(staging: DataFrame) -> DataFrame:
    """Typed staging rows with the ten text fields of vehicle 0 and its occupant 0."""
    vehicle = F.get(F.col("properties_vehicles"), 0)
    occupant = F.get(vehicle["participants"], 0)
    return staging.select(
        "*",
        vehicle["year"].cast("string").alias("year"),
        vehicle["brand"].alias("brand"),
        vehicle["color"].alias("color"),
        vehicle["model"].alias("model"),
        vehicle["category"].alias("category"),
        occupant["role"].alias("role"),
        occupant["gender"].alias("gender"),
        occupant["health_status"].alias("health_status"),
        occupant["years_of_driving_experience"].cast("string").alias("years_of_driving_experience"),
        F.to_json(occupant["violations"]).alias("violations"),
    )


def ods_text(ods: DataFrame) -> DataFrame:
    """Published form of the ODS: lists as JSON text."""
    cols = [json_text(c).alias(c) if c in STAGING_LISTS else F.col(c) for c in ODS_COLUMNS]
    return ods.select(*cols)


# ---------------------------------------------------------------- star


def star_values(ods: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The values of dimension and fact, one row per ODS row, and the columns named in ``keep``.

    Integer text that is not a plain integer fails the query.
    """
    return ods.select(
        "properties_id",
        "properties_light",
        "properties_region",
        array_text("properties_weather").alias("properties_weather"),
        "properties_category",
        "properties_severity",
        array_text("properties_road_conditions").alias("properties_road_conditions"),
        "brand",
        "color",
        "model",
        "category",
        "gender",
        strict_long("year", "vehicle year").alias("year_car"),
        strict_long("years_of_driving_experience", "driving experience").alias("years_of_driving_experience"),
        "properties_participants_count",
        *(keep or []),
    )


def star_candidates(ods: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Dimension and fact rows of the ODS, numbered but not yet checked.

    One numbering in ascending properties_id serves both tables, so dim_id
    and dtp_id of one ODS row agree.
    """
    numbered = number_rows(star_values(ods), ["properties_id"], "row_no")
    dim = numbered.withColumnRenamed("row_no", "dim_id").select(*DIMENSION_COLUMNS)
    fact = numbered.withColumnRenamed("row_no", "dtp_id").select(*FACT_COLUMNS)
    return dim, fact


def check_star(dim: DataFrame, fact: DataFrame) -> None:
    """Fail when the dimension key repeats or is null, or a fact key dangles."""
    repeated = repeated_keys(dim, "properties_id").limit(5).collect()
    if repeated:
        raise KeyViolation(f"dimension key repeated or null: {[tuple(r) for r in repeated]}")
    dangling = dangling_keys(fact, dim, "properties_id").limit(5).collect()
    if dangling:
        raise KeyViolation(f"fact keys missing from the dimension: {[tuple(r) for r in dangling]}")


def build_mart(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Join the dimension to the fact on non-null equal properties_id.

    Returns the 12 dimension attributes and 2 fact measures.  Equal rows are
    all kept.  Both sides have as many rows as the ODS, so neither is broadcast.
    """
    return dim.join(fact.select(*FACT_COLUMNS[1:]), "properties_id", "inner").select(*MART_COLUMNS)


def keyed_mart(ods: DataFrame) -> DataFrame:
    """The mart's rows with their properties_id, which is unique in the ODS, so no join is needed."""
    return star_values(ods).select("properties_id", *MART_COLUMNS)
