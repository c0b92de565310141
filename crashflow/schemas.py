"""Declared schemas of the accident feed and of the warehouse layers.

The feed is nested GeoJSON: a feature holds a geometry and a ``properties``
struct with vehicles, each with its occupants, and people outside any
vehicle.  Every field is nullable.  ``point.long`` is declared as text so
that quoted numbers survive the read; it is cast to double on staging.
"""

from __future__ import annotations

from pyspark.sql import types as T

PERSON = T.StructType(
    [
        T.StructField("role", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("violations", T.ArrayType(T.StringType())),
        T.StructField("health_status", T.StringType()),
        T.StructField("years_of_driving_experience", T.LongType()),
    ]
)

VEHICLE = T.StructType(
    [
        T.StructField("year", T.LongType()),
        T.StructField("brand", T.StringType()),
        T.StructField("color", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("participants", T.ArrayType(PERSON)),
    ]
)

GEOMETRY = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    ]
)

POINT = T.StructType(
    [
        T.StructField("lat", T.DoubleType()),
        T.StructField("long", T.StringType()),
    ]
)

PROPERTIES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("light", T.StringType()),
        T.StructField("point", POINT),
        T.StructField("nearby", T.ArrayType(T.StringType())),
        T.StructField("region", T.StringType()),
        T.StructField("scheme", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("weather", T.ArrayType(T.StringType())),
        T.StructField("category", T.StringType()),
        T.StructField("datetime", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("vehicles", T.ArrayType(VEHICLE)),
        T.StructField("dead_count", T.LongType()),
        T.StructField("participants", T.ArrayType(PERSON)),
        T.StructField("injured_count", T.LongType()),
        T.StructField("parent_region", T.StringType()),
        T.StructField("road_conditions", T.ArrayType(T.StringType())),
        T.StructField("participants_count", T.LongType()),
        T.StructField("participant_categories", T.ArrayType(T.StringType())),
    ]
)

FEATURE = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("geometry", GEOMETRY),
        T.StructField("properties", PROPERTIES),
    ]
)

# A GeoJSON document: a FeatureCollection with its features array.
FEATURE_COLLECTION = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("features", T.ArrayType(FEATURE)),
    ]
)

# The delivered feed as a table: one row per feature, with the file it came
# in and when that file landed.
FEED = T.StructType(
    [
        T.StructField("feed_file", T.StringType()),
        T.StructField("feed_time", T.TimestampType()),
        *FEATURE.fields,
    ]
)

ROAD_SITE = T.StructType(
    [
        T.StructField("site_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("long", T.DoubleType()),
        T.StructField("has_speed_sign", T.BooleanType()),
        T.StructField("has_camera_sign", T.BooleanType()),
        T.StructField("speed_limit", T.IntegerType()),
        T.StructField("district", T.StringType()),
        T.StructField("installed_on", T.DateType()),
    ]
)

FEATURE_LINE = T.StructType(
    [
        T.StructField("feed_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Staging columns: the leaves of a feature, paths joined by underscores.
# Lists stay whole; in the published table they are JSON text.
STAGING_COLUMNS = [
    "type",
    "geometry_type",
    "geometry_coordinates",
    "properties_id",
    "properties_tags",
    "properties_light",
    "properties_point_lat",
    "properties_point_long",
    "properties_nearby",
    "properties_region",
    "properties_scheme",
    "properties_address",
    "properties_weather",
    "properties_category",
    "properties_datetime",
    "properties_severity",
    "properties_vehicles",
    "properties_dead_count",
    "properties_participants",
    "properties_injured_count",
    "properties_parent_region",
    "properties_road_conditions",
    "properties_participants_count",
    "properties_participant_categories",
]

# Staging list columns and the element type each holds.
STAGING_LISTS = {
    "geometry_coordinates": T.ArrayType(T.DoubleType()),
    "properties_tags": T.ArrayType(T.StringType()),
    "properties_nearby": T.ArrayType(T.StringType()),
    "properties_weather": T.ArrayType(T.StringType()),
    "properties_vehicles": T.ArrayType(VEHICLE),
    "properties_participants": T.ArrayType(PERSON),
    "properties_road_conditions": T.ArrayType(T.StringType()),
    "properties_participant_categories": T.ArrayType(T.StringType()),
}

# Nested lists exported as JSON text; plain lists exported as array text.
NESTED_LISTS = ["properties_vehicles", "properties_participants"]
PLAIN_LISTS = [
    "properties_tags",
    "properties_nearby",
    "properties_weather",
    "properties_road_conditions",
    "properties_participant_categories",
]

# The ODS filter checks every staging column except the two nested lists,
# which a missing vehicle list must not knock out.
ODS_CHECKED_COLUMNS = [c for c in STAGING_COLUMNS if c not in NESTED_LISTS]

# Text fields of vehicle 0 and of its occupant 0 appended by the ODS.
ODS_VEHICLE_FIELDS = ["year", "brand", "color", "model", "category"]
ODS_OCCUPANT_FIELDS = ["role", "gender", "health_status", "years_of_driving_experience", "violations"]
ODS_COLUMNS = STAGING_COLUMNS + ODS_VEHICLE_FIELDS + ODS_OCCUPANT_FIELDS

DIMENSION_COLUMNS = [
    "dim_id",
    "properties_id",
    "properties_light",
    "properties_region",
    "properties_weather",
    "properties_category",
    "properties_severity",
    "properties_road_conditions",
    "brand",
    "color",
    "model",
    "category",
    "gender",
    "year_car",
]

FACT_COLUMNS = ["dtp_id", "properties_id", "years_of_driving_experience", "properties_participants_count"]

# Declared types of the star's tables; a load with other columns or types fails.
DIMENSION_NUMBERS = {"dim_id", "properties_id", "year_car"}
DIMENSION = T.StructType(
    [T.StructField(c, T.LongType() if c in DIMENSION_NUMBERS else T.StringType()) for c in DIMENSION_COLUMNS]
)
FACT = T.StructType([T.StructField(c, T.LongType()) for c in FACT_COLUMNS])

MART_COLUMNS = DIMENSION_COLUMNS[2:] + FACT_COLUMNS[2:]

# Model input: the label and the text and numeric features of the mart.
LABEL_COLUMN = "properties_severity"
TEXT_FEATURES = [
    "properties_light",
    "properties_region",
    "properties_weather",
    "properties_category",
    "properties_road_conditions",
    "brand",
    "color",
    "model",
    "category",
    "gender",
]
NUMERIC_FEATURES = ["year_car", "years_of_driving_experience", "properties_participants_count"]
