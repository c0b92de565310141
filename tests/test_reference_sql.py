"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest
from conftest import data_dir

from compare import assert_same, duck, duck_rows, spark_rows
from crashflow import jobs
from crashflow.plans.reference_sql import reference_sql

SQL = reference_sql()

JOBS = {
    "casualties_by_region": jobs.casualties_by_region,
    "latest_accident_version": jobs.latest_accident_version,
    "severity_by_light": jobs.severity_by_light,
    "severity_by_weather": jobs.severity_by_weather,
    "road_condition_risk": jobs.road_condition_risk,
    "hour_weekday_profile": jobs.hour_weekday_profile,
    "vehicle_count_severity": jobs.vehicle_count_severity,
    "pedestrian_accidents": jobs.pedestrian_accidents,
    "nearby_object_counts": jobs.nearby_object_counts,
    "region_severity_rank": jobs.region_severity_rank,
    "hotspot_cells": jobs.hotspot_cells,
    "unique_check": jobs.unique_check,
    "late_arrivals": jobs.late_arrivals,
    "validate_road_sites": jobs.validate_road_sites,
    "column_profile": jobs.column_profile_job,
}


def test_every_reference_has_a_job():
    assert set(SQL) <= set(JOBS) | {name for name in SQL if hasattr(jobs, name)}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference(spark, scale, name):
    job = JOBS.get(name) or getattr(jobs, name)
    df = job(spark, data_dir(scale))
    got = spark_rows(df)
    want = duck_rows(duck(data_dir(scale)), SQL[name], df.columns)
    assert_same(got, want)
