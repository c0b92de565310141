"""Analyses of the current accidents for dashboards and road-safety reports.

Each function takes the delivered feed and returns one aggregate table.
They read only the fields they need, aggregate with partial (map-side)
aggregation, and unnest vehicles and people with generators, so a hot
district or brand is combined per partition before any shuffle.  Windows
run only over already-aggregated rows (groups, not accidents).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashflow.functions.values import count_if, fatal, local_month_index, month_text, sum_or_zero
from crashflow.operators.topk import top_k_per_group
from crashflow.plans.accidents import (
    current,
    distinct_elements,
    distinct_elements_or_null,
    people_of,
    position_fields,
    prop,
    time_field,
    vehicles_of,
)

# Severity labels of the feed, as the source writes them.
LIGHT_INJURY = "Лёгкий вред"
SEVERE_INJURY = "Тяжёлый вред"
WITH_DEATHS = "С погибшими"

# Role of a vehicle's driver, as the source writes it.
DRIVER_ROLE = "Водитель"


def casualties_by_region(feed: DataFrame) -> DataFrame:
    """Accidents, injured, dead and fatal accidents per province and district."""
    acc = current(
        feed,
        parent_region=prop("parent_region"),
        region=prop("region"),
        injured=prop("injured_count"),
        dead=prop("dead_count"),
    )
    return acc.groupBy(F.col("parent_region"), F.col("region")).agg(
        F.count(F.lit(1)).cast("long").alias("accidents"),
        sum_or_zero(F.col("injured")).alias("injured"),
        sum_or_zero(F.col("dead")).alias("dead"),
        count_if(fatal(F.col("dead"))).alias("fatal_accidents"),
    )


def severity_by_light(feed: DataFrame) -> DataFrame:
    """Accidents per lighting condition and severity, with the severity's share."""
    acc = current(feed, light=prop("light"), severity=prop("severity"))
    counts = acc.groupBy("light", "severity").agg(F.count(F.lit(1)).cast("long").alias("accidents"))
    per_light = Window.partitionBy("light")
    return counts.withColumn("share", F.col("accidents") / F.sum("accidents").over(per_light))


def severity_by_weather(feed: DataFrame) -> DataFrame:
    """Accidents per listed weather condition and severity, with fatal ones."""
    acc = current(feed, weather=prop("weather"), severity=prop("severity"), dead=prop("dead_count"))
    rows = acc.select(F.explode(distinct_elements_or_null("weather")).alias("weather"), "severity", "dead")
    return rows.groupBy("weather", "severity").agg(
        F.count(F.lit(1)).cast("long").alias("accidents"),
        count_if(fatal(F.col("dead"))).alias("fatal"),
    )


def road_condition_risk(feed: DataFrame) -> DataFrame:
    """Accidents, fatal share and mean injured per road-surface condition."""
    acc = current(feed, road=prop("road_conditions"), dead=prop("dead_count"), injured=prop("injured_count"))
    rows = acc.select(F.explode(distinct_elements_or_null("road")).alias("road_condition"), "dead", "injured")
    return rows.groupBy("road_condition").agg(
        F.count(F.lit(1)).cast("long").alias("accidents"),
        F.avg(fatal(F.col("dead")).cast("double")).alias("fatal_share"),
        F.avg(F.col("injured").cast("double")).alias("mean_injured"),
    )


def hour_weekday_profile(feed: DataFrame) -> DataFrame:
    """Accidents, injured and dead by day of week (1 Monday) and hour."""
    acc = current(feed, t=time_field(), injured=prop("injured_count"), dead=prop("dead_count"))
    rows = acc.where(F.col("t").isNotNull()).select(
        (F.weekday("t") + 1).cast("int").alias("weekday"), F.hour("t").cast("int").alias("hour"), "injured", "dead"
    )
    return rows.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).cast("long").alias("accidents"),
        sum_or_zero(F.col("injured")).alias("injured"),
        sum_or_zero(F.col("dead")).alias("dead"),
    )


def _vehicle_rows(feed: DataFrame) -> DataFrame:
    """One row per non-null vehicle entry of the current accidents, with its age."""
    acc = current(feed, vehicles=prop("vehicles"), t=time_field(), dead=prop("dead_count"), severity=prop("severity"))
    rows = acc.select("properties_id", "t", "dead", "severity", F.explode(vehicles_of()).alias("v"))
    age = F.year("t") - F.col("v.year")
    return rows.select(
        "properties_id",
        "dead",
        "severity",
        F.col("v.brand").alias("brand"),
        F.col("v.model").alias("model"),
        F.col("v.category").alias("vehicle_class"),
        F.when(age >= 0, age).alias("age"),
    )


def vehicle_brand_stats(feed: DataFrame) -> DataFrame:
    """Vehicles, accidents, mean age and vehicles in fatal accidents per brand.

    Vehicles are first combined per (brand, accident), so distinct accidents
    are counted by a second plain aggregation instead of a distinct one.
    """
    per_accident = (
        _vehicle_rows(feed)
        .groupBy("brand", "properties_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("age").alias("age_sum"),
            F.count("age").alias("age_n"),
            F.first(fatal(F.col("dead"))).alias("is_fatal"),
        )
    )
    return per_accident.groupBy("brand").agg(
        F.sum("n").cast("long").alias("vehicles"),
        F.count(F.lit(1)).cast("long").alias("accidents"),
        (F.sum("age_sum") / F.sum("age_n")).cast("double").alias("mean_age"),
        F.coalesce(F.sum(F.when(F.col("is_fatal"), F.col("n"))), F.lit(0)).cast("long").alias("fatal_vehicles"),
    )


def vehicle_age_severity(feed: DataFrame) -> DataFrame:
    """Vehicles per age band and accident severity."""
    age = F.col("age")
    band = (
        F.when(age.isNull(), "unknown")
        .when(age < 5, "0-4")
        .when(age < 10, "5-9")
        .when(age < 15, "10-14")
        .when(age < 20, "15-19")
        .otherwise("20+")
    )
    return (
        _vehicle_rows(feed)
        .groupBy(band.alias("age_band"), "severity")
        .agg(F.count(F.lit(1)).cast("long").alias("vehicles"))
    )


def severity_by_vehicle_class(feed: DataFrame) -> DataFrame:
    """Vehicles per class by accident severity, with the share in fatal accidents."""
    sev = F.col("severity")
    return (
        _vehicle_rows(feed)
        .groupBy("vehicle_class")
        .agg(
            F.count(F.lit(1)).cast("long").alias("vehicles"),
            count_if(sev == LIGHT_INJURY).alias("light"),
            count_if(sev == SEVERE_INJURY).alias("severe"),
            count_if(sev == WITH_DEATHS).alias("fatal"),
            F.avg(fatal(F.col("dead")).cast("double")).alias("fatal_share"),
        )
    )


def _people_rows(feed: DataFrame) -> DataFrame:
    """One row per non-null person entry of the current accidents."""
    acc = current(
        feed,
        vehicles=prop("vehicles"),
        participants=prop("participants"),
        dead=prop("dead_count"),
        severity=prop("severity"),
        region=prop("region"),
    )
    return acc.select("properties_id", "dead", "severity", "region", F.explode(people_of()).alias("p")).select(
        "properties_id",
        "dead",
        "severity",
        "region",
        F.col("p.in_vehicle").alias("in_vehicle"),
        F.col("p.person.role").alias("role"),
        F.col("p.person.health_status").alias("health_status"),
        F.col("p.person.violations").alias("violations"),
        F.col("p.person.years_of_driving_experience").alias("experience"),
    )


def drivers(feed: DataFrame) -> DataFrame:
    """Occupants whose role is exactly the driver's."""
    people = _people_rows(feed)
    return people.where(F.col("in_vehicle") & (F.col("role") == DRIVER_ROLE))


def driver_experience_severity(feed: DataFrame) -> DataFrame:
    """Drivers per driving-experience band and severity, and those with violations."""
    exp = F.col("experience")
    band = (
        F.when(exp.isNull() | (exp < 0), "unknown")
        .when(exp <= 2, "0-2")
        .when(exp <= 5, "3-5")
        .when(exp <= 10, "6-10")
        .when(exp <= 20, "11-20")
        .otherwise("21+")
    )
    return (
        drivers(feed)
        .groupBy(band.alias("experience_band"), "severity")
        .agg(
            F.count(F.lit(1)).cast("long").alias("drivers"),
            count_if(F.coalesce(F.size("violations"), F.lit(0)) > 0).alias("drivers_with_violations"),
        )
    )


def violation_frequency(feed: DataFrame) -> DataFrame:
    """People, accidents and fatal accidents per violation and participant role."""
    people = _people_rows(feed).select(
        "properties_id", "dead", "role", F.explode(distinct_elements("violations")).alias("violation")
    )
    per_accident = people.groupBy("violation", "role", "properties_id").agg(
        F.count(F.lit(1)).alias("n"), F.first(fatal(F.col("dead"))).alias("is_fatal")
    )
    return per_accident.groupBy("violation", "role").agg(
        F.sum("n").cast("long").alias("persons"),
        F.count(F.lit(1)).cast("long").alias("accidents"),
        count_if(F.col("is_fatal")).alias("fatal_accidents"),
    )


def participant_role_health(feed: DataFrame) -> DataFrame:
    """People per (in vehicle, role, health outcome)."""
    return (
        _people_rows(feed)
        .groupBy("in_vehicle", "role", "health_status")
        .agg(F.count(F.lit(1)).cast("long").alias("persons"))
    )


def pedestrian_accidents(feed: DataFrame) -> DataFrame:
    """Per district: accidents with people outside vehicles, those people, fatal ones, share."""
    acc = current(feed, region=prop("region"), participants=prop("participants"), dead=prop("dead_count"))
    outside = F.size(F.filter(F.coalesce(F.col("participants"), F.array()), lambda p: p.isNotNull()))
    has = outside > 0
    per_region = acc.groupBy("region").agg(
        count_if(has).alias("accidents"),
        F.sum(F.when(has, outside).otherwise(0)).cast("long").alias("persons"),
        count_if(has & fatal(F.col("dead"))).alias("fatal_accidents"),
        F.count(F.lit(1)).alias("_all"),
    )
    return per_region.where(F.col("accidents") > 0).select(
        "region", "accidents", "persons", "fatal_accidents", (F.col("accidents") / F.col("_all")).alias("share_of_region")
    )


def nearby_object_counts(feed: DataFrame) -> DataFrame:
    """Accidents per kind of object listed nearby, with their fatal share."""
    acc = current(feed, nearby=prop("nearby"), dead=prop("dead_count"))
    rows = acc.select(F.explode(distinct_elements("nearby")).alias("nearby"), "dead")
    return rows.groupBy("nearby").agg(
        F.count(F.lit(1)).cast("long").alias("accidents"),
        F.avg(fatal(F.col("dead")).cast("double")).alias("fatal_share"),
    )


def _span(df: DataFrame, col: str) -> tuple[int, int] | None:
    """Least and greatest value of an integer column (one scalar row)."""
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def _dense_grid(counts: DataFrame, key: str, step: str, lo: int, hi: int) -> DataFrame:
    """Every ``key`` present with every ``step`` from lo to hi, counts left-joined."""
    keys = counts.select(key).distinct()
    grid = keys.select(key, F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias(step)).alias("_g")
    found = counts.alias("_c")
    # Null keys form a group of their own, so the key is matched null-safely.
    on = F.col(f"_g.{key}").eqNullSafe(F.col(f"_c.{key}")) & (F.col(f"_g.{step}") == F.col(f"_c.{step}"))
    others = [c for c in counts.columns if c not in (key, step)]
    return grid.join(found, on, "left").select(
        F.col(f"_g.{key}").alias(key), F.col(f"_g.{step}").alias(step), *[F.col(f"_c.{c}").alias(c) for c in others]
    )


def region_month_severity_share(feed: DataFrame) -> DataFrame:
    """Share of fatal accidents per district and month against the twelve months before.

    ``z`` compares the two shares as proportions of independent samples;
    ``stands_out`` marks months that differ at the 1% level.
    """
    acc = current(feed, t=time_field(), region=prop("region"), dead=prop("dead_count")).where(F.col("t").isNotNull())
    counts = acc.groupBy("region", month_text(F.col("t")).alias("month"), local_month_index(F.col("t")).alias("_m")).agg(
        F.count(F.lit(1)).cast("long").alias("accidents"), count_if(fatal(F.col("dead"))).alias("fatal")
    )
    year_before = Window.partitionBy("region").orderBy("_m").rangeBetween(-12, -1)
    based = counts.withColumns(
        {f"base_{c}": F.coalesce(F.sum(c).over(year_before), F.lit(0)).cast("long") for c in ("accidents", "fatal")}
    )
    base = F.nullif(F.col("base_accidents"), F.lit(0))
    pooled = (F.col("fatal") + F.col("base_fatal")) / (F.col("accidents") + F.col("base_accidents"))
    spread = F.sqrt(pooled * (1 - pooled) * (1 / F.col("accidents") + 1 / base))
    shares = based.withColumns({"share": F.col("fatal") / F.col("accidents"), "base_share": F.col("base_fatal") / base})
    return shares.withColumn("z", (F.col("share") - F.col("base_share")) / F.nullif(spread, F.lit(0.0))).select(
        "region", "month", "accidents", "fatal", "share", "base_accidents", "base_fatal", "base_share", "z",
        F.coalesce(F.abs("z") > 2.576, F.lit(False)).alias("stands_out"),
    )


def category_trend(feed: DataFrame) -> DataFrame:
    """Accidents per accident type and year, with the change from the year before."""
    acc = current(feed, t=time_field(), category=prop("category")).where(F.col("t").isNotNull())
    counts = acc.groupBy(F.year("t").alias("year"), "category").agg(F.count(F.lit(1)).alias("accidents"))
    span = _span(counts, "year")
    if span is None:
        return counts.select(
            F.col("year").cast("int"), "category", F.col("accidents").cast("long"),
            F.lit(None).cast("long").alias("prev_accidents"), F.lit(None).cast("long").alias("change"),
        )
    grid = _dense_grid(counts, "category", "year", *span)
    by_year = Window.partitionBy("category").orderBy("year")
    accidents = F.coalesce(F.col("accidents"), F.lit(0)).cast("long")
    out = grid.select(F.col("year").cast("int").alias("year"), "category", accidents.alias("accidents"))
    prev = F.lag("accidents").over(by_year)
    return out.withColumn("prev_accidents", prev.cast("long")).withColumn(
        "change", (F.col("accidents") - F.col("prev_accidents")).cast("long")
    )


def top_addresses_per_region(feed: DataFrame, k: int = 5) -> DataFrame:
    """The k addresses with most accidents per district (ties by address)."""
    acc = current(feed, region=prop("region"), address=prop("address"), dead=prop("dead_count"))
    counts = (
        acc.where(F.col("address").isNotNull())
        .groupBy("region", "address")
        .agg(F.count(F.lit(1)).cast("long").alias("accidents"), F.sum("dead").cast("long").alias("dead"))
    )
    ranked = top_k_per_group(counts, ["region"], [F.desc("accidents"), F.asc("address")], k, ["address"])
    return ranked.select("region", F.col("rank").cast("int"), "address", "accidents", "dead")


def hotspot_cells(feed: DataFrame) -> DataFrame:
    """Accidents, injured, dead and fatal accidents per 0.01-degree grid cell."""
    acc = current(feed, **position_fields(), injured=prop("injured_count"), dead=prop("dead_count"))
    rows = acc.where(F.col("lat").isNotNull() & F.col("long").isNotNull())
    return rows.groupBy(
        F.floor(F.col("lat") * 100).cast("long").alias("cell_lat"),
        F.floor(F.col("long") * 100).cast("long").alias("cell_long"),
    ).agg(
        F.count(F.lit(1)).cast("long").alias("accidents"),
        F.sum("injured").cast("long").alias("injured"),
        F.sum("dead").cast("long").alias("dead"),
        count_if(fatal(F.col("dead"))).alias("fatal_accidents"),
    )


def region_severity_rank(feed: DataFrame) -> DataFrame:
    """Districts ranked by their share of fatal accidents (1, 1, 3 on ties)."""
    acc = current(feed, region=prop("region"), dead=prop("dead_count")).where(F.col("region").isNotNull())
    per_region = acc.groupBy("region").agg(
        F.count(F.lit(1)).cast("long").alias("accidents"), count_if(fatal(F.col("dead"))).alias("fatal_accidents")
    )
    share = per_region.withColumn("fatal_share", F.col("fatal_accidents") / F.col("accidents"))
    return share.withColumn("rank", F.rank().over(Window.orderBy(F.desc("fatal_share"))).cast("int"))


def rolling_region_counts(feed: DataFrame) -> DataFrame:
    """Accidents per district and month, and over the trailing twelve months."""
    acc = current(feed, t=time_field(), region=prop("region")).where(F.col("t").isNotNull())
    counts = acc.groupBy("region", (F.year("t") * 12 + F.month("t") - 1).alias("m")).agg(
        F.count(F.lit(1)).alias("accidents")
    )
    span = _span(counts, "m")
    if span is None:
        return counts.select("region", F.lit(None).cast("string").alias("month"), F.col("accidents").cast("long"),
                             F.col("accidents").cast("long").alias("rolling_12"))
    grid = _dense_grid(counts, "region", "m", *span)
    trailing = Window.partitionBy("region").orderBy("m").rangeBetween(-11, 0)
    accidents = F.coalesce(F.col("accidents"), F.lit(0)).cast("long")
    month = F.format_string("%04d-%02d", (F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int"))
    return grid.select("region", month.alias("month"), accidents.alias("accidents"), "m").select(
        "region", "month", "accidents", F.sum("accidents").over(trailing).cast("long").alias("rolling_12")
    )


def year_over_year_region(feed: DataFrame) -> DataFrame:
    """Accidents and deaths per district and year, with the change from the year before."""
    acc = current(feed, t=time_field(), region=prop("region"), dead=prop("dead_count")).where(F.col("t").isNotNull())
    counts = acc.groupBy("region", F.year("t").alias("year")).agg(
        F.count(F.lit(1)).alias("accidents"), F.sum("dead").alias("dead")
    )
    span = _span(counts, "year")
    if span is None:
        return counts.select("region", F.col("year").cast("int"), F.col("accidents").cast("long"),
                             F.col("dead").cast("long"), F.lit(None).cast("long").alias("prev_accidents"),
                             F.lit(None).cast("double").alias("change_pct"))
    grid = _dense_grid(counts, "region", "year", *span)
    by_year = Window.partitionBy("region").orderBy("year")
    out = grid.select(
        "region",
        F.col("year").cast("int").alias("year"),
        F.coalesce(F.col("accidents"), F.lit(0)).cast("long").alias("accidents"),
        F.coalesce(F.col("dead"), F.lit(0)).cast("long").alias("dead"),
    ).withColumn("prev_accidents", F.lag("accidents").over(by_year).cast("long"))
    prev = F.col("prev_accidents")
    change = F.when(prev.isNotNull() & (prev != 0), 100.0 * (F.col("accidents") - prev) / prev)
    return out.withColumn("change_pct", change.cast("double"))


def vehicle_count_severity(feed: DataFrame) -> DataFrame:
    """Accidents and injured by number of vehicles involved and severity."""
    acc = current(feed, vehicles=prop("vehicles"), severity=prop("severity"), injured=prop("injured_count"))
    n = F.when(F.col("vehicles").isNotNull(), F.size(F.filter("vehicles", lambda v: v.isNotNull())))
    return acc.groupBy(n.cast("int").alias("vehicles"), "severity").agg(
        F.count(F.lit(1)).cast("long").alias("accidents"), F.sum("injured").cast("long").alias("injured")
    )


def declared_participants_check(feed: DataFrame) -> DataFrame:
    """Accidents whose declared participant count is null or differs from the people listed."""
    acc = current(
        feed, vehicles=prop("vehicles"), participants=prop("participants"), declared=prop("participants_count")
    )
    in_vehicles = F.aggregate(
        vehicles_of(), F.lit(0).cast("long"), lambda s, v: s + F.coalesce(F.array_size(v["participants"]), F.lit(0))
    )
    listed = in_vehicles + F.coalesce(F.array_size("participants"), F.lit(0))
    rows = acc.select("properties_id", F.col("declared"), listed.cast("long").alias("listed"))
    return rows.where(F.col("declared").isNull() | (F.col("declared") != F.col("listed")))


def geometry_point_mismatch(feed: DataFrame, limit_m: float = 1000.0) -> DataFrame:
    """Accidents whose geometry and stated point lie more than ``limit_m`` apart."""
    from crashflow.functions.values import haversine_m

    acc = current(feed, coords=F.col("geometry.coordinates"), **position_fields())
    coords = F.col("coords")
    two = coords.isNotNull() & (F.size(coords) == 2) & F.get(coords, 0).isNotNull() & F.get(coords, 1).isNotNull()
    rows = acc.where(two & F.col("lat").isNotNull() & F.col("long").isNotNull()).select(
        "properties_id",
        F.get(coords, 1).alias("geometry_lat"),
        F.get(coords, 0).alias("geometry_long"),
        F.col("lat").alias("point_lat"),
        F.col("long").alias("point_long"),
    )
    dist = haversine_m(F.col("geometry_lat"), F.col("geometry_long"), F.col("point_lat"), F.col("point_long"))
    return rows.withColumn("distance_m", dist).where(F.col("distance_m") > limit_m).select(
        "properties_id", "distance_m", "geometry_lat", "geometry_long", "point_lat", "point_long"
    )


DASHBOARD_LEVELS = ["month", "month_region", "month_category", "month_severity", "total"]


def dashboard_aggregates(feed: DataFrame) -> DataFrame:
    """Accidents, injured and dead by month and by month with region, type or severity, plus a total.

    One aggregation over grouping sets; ``grouping_id`` tells a grouping's
    null apart from a null value in the data.
    """
    acc = current(
        feed,
        t=time_field(),
        region=prop("region"),
        category=prop("category"),
        severity=prop("severity"),
        injured=prop("injured_count"),
        dead=prop("dead_count"),
    )
    rows = acc.select(month_text(F.col("t")).alias("month"), "region", "category", "severity", "injured", "dead")
    return dashboard_from_rows(rows)


def dashboard_from_rows(rows: DataFrame, weight=None) -> DataFrame:
    """The dashboard grouping sets over rows of month, region, category, severity, injured, dead.

    ``weight`` counts each row (default 1); signed weights let a revision
    subtract its old version's contribution.
    """
    sets = [
        [F.col("month")],
        [F.col("month"), F.col("region")],
        [F.col("month"), F.col("category")],
        [F.col("month"), F.col("severity")],
        [],
    ]
    agg = rows.groupingSets(sets, "month", "region", "category", "severity").agg(
        F.grouping_id("month", "region", "category", "severity").alias("_gid"),
        (F.count(F.lit(1)) if weight is None else F.sum(weight)).cast("long").alias("accidents"),
        sum_or_zero(F.col("injured")).alias("injured"),
        sum_or_zero(F.col("dead")).alias("dead"),
    )
    gid = F.col("_gid")
    level = (
        F.when(gid == 0b0111, "month")
        .when(gid == 0b0011, "month_region")
        .when(gid == 0b0101, "month_category")
        .when(gid == 0b0110, "month_severity")
        .when(gid == 0b1111, "total")
    )
    return agg.select(level.alias("level"), "month", "region", "category", "severity", "accidents", "injured", "dead")
