"""Current accidents and the people and vehicles they list.

Every analysis reads the current version of each accident.  The helpers
here carry only the fields an analysis names, so the Parquet scan reads
just those nested leaves, and they unnest vehicles and people with
generators that keep each accident's rows in its own partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashflow.functions.values import accident_time, is_decimal_text
from crashflow.operators.versions import latest_versions
from crashflow.schemas import PERSON

P = "properties."


def prop(name: str) -> Column:
    return F.col(P + name)


def current(feed: DataFrame, **fields: Column) -> DataFrame:
    """Current accidents with the named fields (expressions over the feed)."""
    return latest_versions(feed, [c.alias(n) for n, c in fields.items()])


def position_fields() -> dict[str, Column]:
    """lat and long of the stated point; long text that is no number gives NULL."""
    long_text = prop("point.long")
    return {
        "lat": prop("point.lat"),
        "long": F.when(is_decimal_text(long_text), F.trim(long_text).cast("double")),
    }


def time_field() -> Column:
    return accident_time(prop("datetime"))


def vehicles_of(col: str = "vehicles") -> Column:
    """Non-null vehicle entries of a list (a null list gives none)."""
    return F.filter(F.coalesce(F.col(col), F.array()), lambda v: v.isNotNull())


def people_of(vehicles: str = "vehicles", outside: str = "participants") -> Column:
    """Every non-null person entry with ``in_vehicle``: occupants first, then people outside."""
    occupants = F.flatten(
        F.transform(
            vehicles_of(vehicles),
            lambda v: F.coalesce(v["participants"], F.array().cast(T.ArrayType(PERSON))),
        )
    )
    inside = F.transform(F.filter(occupants, lambda p: p.isNotNull()), lambda p: F.struct(F.lit(True).alias("in_vehicle"), p.alias("person")))
    out = F.transform(
        F.filter(F.coalesce(F.col(outside), F.array()), lambda p: p.isNotNull()),
        lambda p: F.struct(F.lit(False).alias("in_vehicle"), p.alias("person")),
    )
    return F.concat(inside, out)


def distinct_elements_or_null(col: str) -> Column:
    """Distinct non-null elements of a list; ``[NULL]`` for a null or empty list."""
    c = F.col(col)
    return F.when(c.isNull() | (F.size(c) == 0), F.array(F.lit(None).cast("string"))).otherwise(
        F.array_distinct(F.filter(c, lambda x: x.isNotNull()))
    )


def distinct_elements(col: str) -> Column:
    """Distinct non-null elements of a list; none for a null list."""
    return F.array_distinct(F.filter(F.coalesce(F.col(col), F.array()), lambda x: x.isNotNull()))
