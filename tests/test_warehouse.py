"""Warehouse layers on hand-written accidents, each changing one thing.

The accidents below are made up for the tests: Cyrillic values in the
shape of the feed, not real records.
"""

import copy
import datetime as dt

import pytest
from pyspark.sql import functions as F
from crashflow.plans import history as hs
from crashflow.plans import province as pv
from crashflow.plans import warehouse as wh
from crashflow.schemas import FEED, STAGING_COLUMNS

T0 = dt.datetime(2020, 3, 5, 6, 0)

DRIVER = {"role": "Водитель", "gender": "Мужской", "violations": ["Превышение скорости"], "health_status": "Раненый", "years_of_driving_experience": 7}
PASSENGER = {"role": "Пассажир", "gender": "Женский", "violations": [], "health_status": "Не пострадал", "years_of_driving_experience": None}
VEHICLE = {"year": 2010, "brand": "Ладога", "color": "Белый", "model": 'Нива "Люкс" \\ 4x4', "category": "B-класс", "participants": [DRIVER]}
BASE = {
    "id": 0,
    "tags": ["ДТП"],
    "light": "День",
    "point": {"lat": 55.75, "long": "37.61"},
    "nearby": ["Школа"],
    "region": "Центральный",
    "scheme": "120",
    "address": "ул Тихая, 1",
    "weather": ["Ясно"],
    "category": "Столкновение",
    "datetime": "2020-02-01 10:00:00",
    "severity": "Лёгкий вред",
    "vehicles": [VEHICLE],
    "dead_count": 0,
    "participants": [],
    "injured_count": 1,
    "parent_region": "Город",
    "road_conditions": ["Сухое"],
    "participants_count": 1,
    "participant_categories": ["Все участники"],
}


def accident(i, **changes):
    p = copy.deepcopy(BASE)
    p["id"] = i
    p.update(changes)
    return ("accidents/2020-03.geojson", T0, "Feature", {"type": "Point", "coordinates": [37.61, 55.75]}, p)


def hand_cases():
    return [
        accident(1, vehicles=[dict(VEHICLE, participants=[DRIVER, PASSENGER]), VEHICLE]),
        accident(2, vehicles=[], participants=[dict(PASSENGER, role="Пешеход")]),
        accident(3, vehicles=[dict(VEHICLE, participants=[]), VEHICLE]),
        accident(4, address=None),
        accident(5, scheme=None),
        accident(6, point={"lat": None, "long": None}),
        accident(7, point={"lat": 55.75, "long": "37.6"}),
        accident(8, vehicles=[dict(VEHICLE, participants=[PASSENGER, DRIVER])]),
        accident(9, weather=[], vehicles=[dict(VEHICLE, participants=[dict(DRIVER, violations=[])])]),
        accident(10, weather=["Дождь", "Сильный ветер"]),
        accident(11, weather=["Сильный ветер", "Дождь"]),
        accident(12, vehicles=[dict(VEHICLE, year=None)]),
        accident(13, vehicles=None),
    ]


@pytest.fixture(scope="module")
def feed(spark):
    return spark.createDataFrame(hand_cases(), FEED)


def test_staging_has_24_columns_and_parses_longitude(feed):
    staging = wh.stage_accidents(feed)
    assert staging.columns == STAGING_COLUMNS
    row = staging.where("properties_id = 7").first()
    assert row["properties_point_long"] == 37.6


def test_ods_keeps_complete_rows_and_extracts_vehicle_zero(feed):
    ods = {r["properties_id"]: r for r in wh.build_ods(wh.stage_accidents(feed)).collect()}
    assert sorted(ods) == [1, 2, 3, 7, 8, 9, 10, 11, 12, 13]
    assert ods[1]["role"] == "Водитель" and ods[1]["model"] == 'Нива "Люкс" \\ 4x4'
    assert all(ods[2][c] is None for c in ["year", "brand", "color", "model", "category", "role", "gender", "health_status", "years_of_driving_experience", "violations"])
    assert ods[3]["brand"] == "Ладога" and ods[3]["role"] is None and ods[3]["violations"] is None
    assert ods[8]["role"] == "Пассажир" and ods[8]["years_of_driving_experience"] is None
    assert ods[9]["violations"] == "[]" and ods[1]["violations"] == '["Превышение скорости"]'
    assert ods[1]["year"] == "2010" and ods[12]["year"] is None
    assert ods[13]["brand"] is None


def test_history_keeps_each_state_with_its_time(spark):
    def landed(day, i, **changes):
        _, _, *feature = accident(i, **changes)
        return (f"accidents/{day}.geojson", dt.datetime(2020, 4, day), *feature)

    rows = [landed(1, 1), landed(2, 1), landed(2, 1), landed(3, 1, dead_count=1), landed(4, 1), landed(5, 1, weather=None), landed(6, 1, weather=[])]
    rows += [landed(3, 2), landed(9, None)]
    history = hs.accident_history(spark.createDataFrame(rows, FEED))
    got = sorted((r["properties_id"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in history.collect())
    assert got == [(1, 1, 3), (1, 3, 4), (1, 4, 5), (1, 5, 6), (1, 6, None), (2, 3, None)]


def test_bad_integer_text_fails_the_star(spark, feed, tmp_path):
    ods = wh.build_ods(wh.stage_accidents(feed)).withColumn("year", F.lit("2010.0"))
    with pytest.raises(Exception):
        wh.star_candidates(ods)[0].collect()


def test_text_staging_round_trip(feed):
    typed = wh.stage_accidents(feed)
    back = wh.parse_staging_text(wh.staging_text(typed))
    assert sorted(back.collect()) == sorted(typed.collect())


def test_line_reasons(spark):
    good = '{"type": "Feature", "properties": {"id": 9000000001, "point": {"lat": 55.1, "long": 37.5}, "region": "\\u0426"}}'
    lines = [
        ("f", 1, ""),
        ("f", 2, "   "),
        ("f", 3, "null"),
        ("f", 4, '{"type": "Feature", "properties": {"id": 9'),
        ("f", 5, "[1, 2]"),
        ("f", 6, '{"properties": {"id": "9"}}'),
        ("f", 7, '{"properties": {}}'),
        ("f", 8, good + "\r"),
        ("f", 9, '{"type":"Feature","properties":{"id":9000000002,"point":{"lat":55.2,"long":"37.25"},"extra":1}}'),
    ]
    df = spark.createDataFrame(lines, "feed_file string, line_no long, line string")
    reasons = {r["line_no"]: r["reason"] for r in pv.classify_lines(df).collect()}
    assert reasons == {1: "empty", 2: "empty", 3: "null", 4: "malformed", 5: "not_object", 6: "no_id", 7: "no_id", 8: None, 9: None}
    staged = {r["properties_id"]: r for r in pv.stage_feature_lines(df).collect()}
    assert staged[9000000001]["properties_region"] == "Ц" and staged[9000000001]["properties_point_long"] == 37.5
    assert staged[9000000002]["properties_point_long"] == 37.25
