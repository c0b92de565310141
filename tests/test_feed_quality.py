"""Feed-quality tables and site comparisons on rows made up for the tests."""

import datetime as dt
import json
import statistics

import pytest

from crashflow.plans import feeds as fd
from crashflow.plans import province as pv
from crashflow.plans import warehouse as wh
from crashflow.schemas import FEED
from test_warehouse import accident


def test_equal_rows_are_counted_as_copies(spark):
    rows = [accident(1), accident(1), accident(1, weather=None), accident(1, weather=[]), accident(2)]
    got = fd.dedup_features(spark.createDataFrame(rows, FEED)).collect()
    copies = sorted((json.loads(r["properties"])["id"], str(json.loads(r["properties"])["weather"]), r["copies"]) for r in got)
    assert copies == [(1, "None", 1), (1, "['Ясно']", 2), (1, "[]", 1), (2, "['Ясно']", 1)]


def test_changes_per_file(spark):
    def later(row):
        return ("accidents/2020-04.geojson", dt.datetime(2020, 4, 5), *row[2:])

    rows = [accident(1), accident(1), accident(2), accident(None), later(accident(1)), later(accident(2, weather=[])), later(accident(3))]
    got = {r["feed_file"][-15:-8]: tuple(r)[2:] for r in fd.feed_changes(spark.createDataFrame(rows, FEED)).collect()}
    # rows, null_id_rows, ids, new, revised, redelivered, repeated rows
    assert got == {"2020-03": (4, 1, 2, 2, 0, 0, 1), "2020-04": (3, 0, 3, 1, 1, 1, 0)}


def test_quarantine_names_broken_rules(spark):
    good = accident(1)
    rows = [
        good,
        accident(None),
        accident(3, datetime="2020-02-30 10:00:00"),
        accident(4, point={"lat": 55.75, "long": "east"}),
        accident(5, point=None),
        (*good[:2], None, None, good[4]),
    ]
    got = fd.quarantined_features(spark.createDataFrame(rows, FEED)).collect()
    assert sorted(sorted(r["rules"]) for r in got) == [
        ["datetime_invalid"], ["geometry_invalid", "not_feature"], ["id_missing"], ["longitude_not_number"], ["point_missing"],
    ]


def test_bad_lines_per_file(spark):
    feature = '{"type":"Feature","properties":{"id":7}}'
    lines = [("a", 1, feature), ("a", 2, ""), ("a", 5, feature[:-4]), ("b", 1, feature), ("c", 3, "null")]
    bad = pv.bad_lines(spark.createDataFrame(lines, "feed_file string, line_no long, line string"))
    assert {tuple(r) for r in pv.bad_lines_per_file(bad).collect()} == {("a", 2), ("c", 1)}


def test_both_feeds_by_region(spark):
    schema = "properties_id long, properties_parent_region string, properties_region string, properties_injured_count long, properties_dead_count long"
    city = spark.createDataFrame([(1, "City", "North", 2, 0), (2, "City", None, None, 1)], schema)
    province = spark.createDataFrame([(1, "Province", "Lake", 9, 9), (3, "City", "North", 1, None)], schema)
    got = {tuple(r) for r in pv.combined_by_region(city, province).collect()}
    assert got == {("City", "North", 2, 1, 1, 3, 0), ("City", None, 1, 1, 0, 0, 1)}


def test_exported_text(spark):
    staging = wh.stage_accidents(spark.createDataFrame([accident(5, scheme=None)], FEED))
    out = wh.export_text(staging)
    assert not any(kind.startswith(("array", "struct")) for _, kind in out.dtypes)
    row = out.first()
    assert row["properties_id"] == 5 and row["properties_scheme"] is None and row["properties_weather"] == "{Ясно}"
    assert row["geometry_coordinates"] == "{37.61,55.75}" and row["properties_participants"] == "[]"
    assert json.loads(row["properties_vehicles"])[0]["brand"] == "Ладога"
