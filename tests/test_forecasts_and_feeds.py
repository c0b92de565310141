"""Summaries, forecasts, camera effects, deliveries, text import and record linkage on hand-written rows."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from conftest import data_dir
from feeds import clustered_points, feature, feed_of

from compare import assert_same, spark_rows
from crashflow import jobs
from crashflow.functions.text import array_text, parse_array_text
from crashflow.operators.publish import RunStore
from crashflow.plans import camera_effect as ce
from crashflow.plans import forecast as fc
from crashflow.plans import linkage as lk
from crashflow.plans import sketches as sk
from crashflow.plans import warehouse as wh
from crashflow.plans.deliveries import feed_delivery_check
from crashflow.sources.relational import read_query, read_relational_query, write_relational
from crashflow.sources.tables import accident_feed


def utc(*parts):
    return dt.datetime(*parts, tzinfo=dt.timezone.utc)


def test_sketches_of_parts_answer_like_one(spark, tmp_path):
    rnd = random.Random(6)
    times = [utc(2021, 12, 31, 23, 59), utc(2022, 1, 1), utc(2022, 5, 5)]
    rows = [(rnd.randrange(9000), rnd.choice(["North", None, "north"]), rnd.choice(times)) for _ in range(15000)]
    feed = feed_of(spark, [feature(i, feed_time=t, region=r) for i, r, t in [*rows, (None, "Lost", times[0])]]).repartition(4).cache()
    parts, whole = RunStore(spark, str(tmp_path / "parts")), RunStore(spark, str(tmp_path / "whole"))
    for time in [*times, times[0]]:  # the first file is added twice
        sk.add_deliveries(parts, feed.where(feed.feed_time == time))
    sk.add_deliveries(whole, feed)
    want = {}
    for i, region, time in rows:
        for key in (("region_year", region, time.year), ("region", region, None), ("year", None, time.year), ("total", None, None)):
            want.setdefault(key, set()).add(i)
    for store in (parts, whole):
        got = {(r["level"], r["region"], r["year"]): r["approx_ids"] for r in sk.distinct_accidents(store).collect()}
        assert set(got) == set(want)
        assert all(abs(got[k] - len(ids)) <= 0.05 * len(ids) for k, ids in want.items())
    sk.add_deliveries(empty := RunStore(spark, str(tmp_path / "empty")), feed.limit(0))
    assert sk.distinct_accidents(empty).count() == 0


def test_forecast(spark, tmp_path):
    rnd = random.Random(8)
    busy = {(5570 + i, 3760 + i % 3): 2 + i for i in range(12)}
    rows = [(a, b, y, m) for (a, b), n in busy.items() for y in range(2018, 2023) for m in range(1, 13) if rnd.random() < n / 12 for _ in range(2)]
    rows += [(5570, 3760, 2022, 12), (5900, 3000, 2022, 3)]  # the second cell has no past

    def forecast(rows, name):
        feed = feed_of(spark, [feature(i, lat=a / 100 + 0.005, long=b / 100 + 0.005, datetime=f"{y}-{m:02}-05 01:00") for i, (a, b, y, m) in enumerate(rows)])
        store = RunStore(spark, str(tmp_path / name))
        return {tuple(r)[:2]: r for r in fc.accident_location_forecast(store, feed).collect()}, store

    got, store = forecast(rows, "all")
    for cell in {r[:2] for r in rows}:
        own = [r for r in rows if r[:2] == cell]
        assert got[cell]["history"] == sum(r[2] < 2022 for r in own) and got[cell]["actual"] == sum(r[2] == 2022 for r in own)
    assert len(got) == len({r[:2] for r in rows}) and all(math.isfinite(r[c]) and r[c] >= 0 for r in got.values() for c in ("predicted", "forecast"))
    expected = [got[cell]["predicted"] for cell in busy]
    assert np.corrcoef(expected, list(busy.values()))[0, 1] > 0.8
    assert set(store.read("errors").first().asDict()) == {"predicted", "repeated"}
    # More accidents in the last year leave its prediction alone.
    more, _ = forecast(rows + [(5571, 3761, 2022, 6)] * 50, "more")
    assert all(more[c]["predicted"] == pytest.approx(r["predicted"], rel=1e-9) for c, r in got.items())
    assert more[(5571, 3761)]["forecast"] > got[(5571, 3761)]["forecast"]
    only_one_year, _ = forecast([(5570, 3760, 2022, 3)], "one")
    assert only_one_year[(5570, 3760)]["history"] == 0 and forecast([], "none")[0] == {}


def test_likeliest_variance():
    def loss(v, totals, mean):
        k = 1 / v
        return -sum(math.lgamma(t + k) - math.lgamma(k) + k * math.log(k / (k + mean)) + t * math.log(mean / (k + mean)) for t in totals)

    rng = np.random.default_rng(5)
    totals = rng.poisson(6 * rng.gamma(2, 0.5, 300)).tolist()
    v = ce.likeliest_variance({t: totals.count(t) for t in set(totals)})
    best = loss(v, totals, np.mean(totals))
    assert all(best <= loss(v * f, totals, np.mean(totals)) + 1e-9 for f in (0.5, 0.9, 0.999, 1.001, 1.1, 2)) and 0.3 < v < 0.8
    assert ce.likeliest_variance({3: 10}) == 0 and ce.likeliest_variance({}) == 0 and ce.likeliest_variance({0: 5}) == 0


def test_camera_effect(spark, tmp_path):
    day = dt.date
    sites = [(i, 55.7 + i / 100, 37.6) for i in range(1, 9)]
    history = [(i, day(2015, 1, 1), True, False) for i in (1, 2, 3, 4)]
    history += [(4, day(2018, 6, 1), True, True), (4, day(2019, 1, 1), True, True)]  # the camera site
    history += [(5, day(2015, 1, 1), True, True), (6, day(2015, 1, 1), True, False), (6, day(2017, 1, 1), True, True), (6, day(2018, 1, 1), True, False)]
    history += [(7, day(2015, 1, 1), False, False), (1, day(2016, 1, 1), None, True)]
    per_site = {1: [1, 1, 0, 1], 2: [6, 5, 7, 6], 3: [0, 0, 0, 1], 4: [9, 5, 9, 3], 6: [5, 5, 5, 5]}
    features = [
        feature(i * 1000 + y * 100 + n, lat=55.7 + i / 100, long=37.6, datetime=f"{2016 + y}-03-04 05:06")
        for i, years in per_site.items() for y, count in enumerate(years) for n in range(count)
    ]
    missing = ["null as name", "false as has_speed_sign", "true as has_camera_sign", "null as speed_limit", "null as district", "null as installed_on"]
    listing = spark.createDataFrame(sites, "site_id long, lat double, long double").selectExpr("*", *missing)
    states = spark.createDataFrame(history, "site_id long, changed_on date, has_speed_sign boolean, has_camera_sign boolean")
    store = RunStore(spark, str(tmp_path))
    (row,) = ce.camera_effect_adjusted(store, feed_of(spark, features), listing, states).collect()
    totals = [sum(per_site[i]) for i in (1, 2, 3)]
    v = ce.likeliest_variance({t: 1 for t in totals})
    m = [sum(per_site[i][y] for i in (1, 2, 3)) / 3 for y in range(4)]
    assert tuple(row)[:4] == (4, 2018, 14, 3) and v > 0
    assert row["expected_after"] == pytest.approx(m[3] * (1 + v * 14) / (1 + v * (m[0] + m[1])))
    overall = store.read("overall").first()
    assert overall["after"] == 3 and 0 < overall["ratio"] < 3 / row["expected_after"] and overall["standard_error"] > 0
    (alone,) = ce.camera_effect_adjusted(store, feed_of(spark, features), listing, states.where("site_id > 3")).collect()
    assert alone["expected_after"] is None and alone["before"] == 14


def test_feed_delivery_check(spark):
    city = spark.createDataFrame([("a/1",)] * 3 + [("a/2",)] * 2 + [("a/3",)] + [("a/9",)], "feed_file string")
    lines = spark.createDataFrame([("b/1",)] * 4 + [("b/0",)], "feed_file string")
    listed = [(1, "a/1", 9, 2), (1, "a/1", 9, 2), (2, "a/1", 3, 1), (3, "a/2", 5, 3), (4, "a/3", 10, 0), (5, "a/4", 1, 7), (6, "b/1", 1, 4), (7, "b/2", 1, 0)]
    landings = spark.createDataFrame([(i, f, utc(2024, 1, d), n) for i, f, d, n in listed], "delivery_id long, feed_file string, landed_at timestamp, row_count long")
    got = {r["feed_file"]: (r["landed_at"] and r["landed_at"].day, *tuple(r)[2:]) for r in feed_delivery_check([city, lines], landings).collect()}
    assert got == {
        "a/1": (9, 3, 3, "complete", True), "a/2": (5, 3, 2, "short", False), "a/3": (10, 0, 1, "over", False), "a/4": (1, 7, 0, "missing", False),
        "a/9": (None, None, 1, "unannounced", False), "b/0": (None, None, 1, "unannounced", False),
        "b/1": (1, 4, 4, "complete", False), "b/2": (1, 0, 0, "complete", False),
    }


LISTS = [None, [], [""], [None, "NULL", "null", "a"], ['q"', "\\", 'x\\"y', "a,b", "{c}", "line\nbreak", " ", "é я"], ["\\" * 3000 + '"' * 3000]]


def test_array_text_round_trip(spark):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(LISTS)], "i int, x array<string>")
    assert [r[0] for r in df.select("i", array_text("x").alias("t")).orderBy("i").select(parse_array_text("t")).collect()] == LISTS
    for bad in ["", "{", "{a", "{a,}", "{,a}", "{a b}", '{"a}', '{a"b"}', "{a}}", "x{a}", "{a}\n"]:
        with pytest.raises(Exception, match="malformed array text"):
            spark.createDataFrame([(bad,)], "t string").select(parse_array_text("t")).collect()


def test_import_reads_back_the_exported_staging_table(spark):
    staging = wh.stage_accidents(accident_feed(spark, data_dir("odd"))).checkpoint()
    exported = wh.export_text(staging)
    imported = jobs.import_staging_text(spark, "SELECT * FROM {exported}", exported=exported)
    assert_same(spark_rows(imported), spark_rows(wh.staging_text(staging)))
    with pytest.raises(Exception, match="malformed"):
        jobs.import_staging_text(spark, "SELECT * EXCEPT (properties_tags), '{{a' AS properties_tags FROM {exported}", exported=exported)
    store = RunStore(spark, jobs.layer_root(spark, "imported_staging"))
    assert store.read("staging").count() == staging.count()


def test_a_database_answers_a_query_in_parts(spark, tmp_path):
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", str(tmp_path / "derby.log"))
    url = "jdbc:derby:memory:accidents;create=true"
    driver = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    write_relational(spark.range(100).selectExpr("id", "id % 7 AS kind"), url, "accidents", **driver)
    found = read_relational_query(spark, url, 'SELECT "id", "kind" FROM accidents WHERE "kind" = 3', "id", (10, 60), 4, **driver)
    assert found.rdd.getNumPartitions() == 4
    assert sorted(tuple(r) for r in found.collect()) == [(i, 3) for i in range(100) if i % 7 == 3]
    assert read_query(spark, "SELECT count(*) AS n FROM {t} WHERE id > 5", t=spark.range(10)).first()["n"] == 4


STREETS = ["Лесная", "Заводская", "Тихая", "Звёздная", "Полевая", "Речная"]
BRANDS = ["Ладога", "Vantor", "Гранит", "Орбита", "Quill"]


def test_linkage_finds_the_same_events(spark):
    # Made-up accidents, half of them noted by a second clerk with other spellings and measurements.
    rnd, features, register, truth = random.Random(9), [], [], {}
    for i, (lat, long) in enumerate(clustered_points(1500, 9, spots=40, spread=0.02)):
        when = dt.datetime(2020, 1, 1) + dt.timedelta(minutes=rnd.randrange(60 * 24 * 60))
        street, house, brands = rnd.choice(STREETS), rnd.randrange(1, 150), rnd.sample(BRANDS, 2)
        known = rnd.random() > 0.05
        features.append(feature(
            i, lat=lat if known else None, long=long if known else None, datetime=f"{when:%Y-%m-%d %H:%M:%S}", address=f"г Город, ул {street}, {house}",
            category=rnd.choice(["Наезд", "Столкновение"]), vehicles=[dict.fromkeys(["year", "color", "model", "category", "participants"]) | {"brand": b} for b in brands],
            injured_count=rnd.randrange(4), dead_count=0,
        ))
        if i % 2:
            other = when + dt.timedelta(minutes=rnd.randrange(-40, 41))
            place = (lat + rnd.gauss(0, 0.001), long + rnd.gauss(0, 0.001)) if rnd.random() > 0.05 else (None, None)
            truth[10_000 + i] = i
            accident = features[-1]["properties"]
            register.append((
                10_000 + i, f"{other:%Y-%m-%d %H:%M}", *place, rnd.choice([f" {street.upper()} УЛ., д. {house}", None, f"{street[1:]} ул., д. {house}"]),
                rnd.choice([accident["category"], accident["category"], None]), brands[::-1], accident["injured_count"], 0,
            ))
    register += [(1, None, 55.7, 37.6, None, None, None, None, None), (2, "2020-01-05 10:00", None, None, None, None, None, None, None)]
    columns = "record_id long, happened string, lat double, long double, address string, category string, brands array<string>, injured long, dead long"
    table = spark.createDataFrame(register, columns)
    found = lk.cross_feed_matches(feed_of(spark, features), table).collect()
    right = sum(truth.get(r["record_id"]) == r["properties_id"] for r in found)
    assert right >= 0.9 * len(truth) and right >= 0.95 * len(found)
    assert len({r["record_id"] for r in found}) == len({r["properties_id"] for r in found}) == len(found)
    assert all(0.5 <= r["probability"] <= 1 for r in found)
    assert lk.cross_feed_matches(feed_of(spark, []), table).count() == 0


def test_copies_of_register_records_are_never_broadcast(spark, capsys):
    rows = spark.range(1).selectExpr(
        "id", "timestamp_ntz'2020-05-01 08:00:00' + make_dt_interval(id) AS t", "IF(id > 0, 55.7D, NULL) AS lat", "37.6D + id AS long",
        "id AS injured", "id AS dead", "string(id) AS category", "array(string(id)) AS street", "string(id) AS house", "array(string(id)) AS brands",
    )
    lk.candidate_pairs(rows, rows).explain()
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") == 3 and "Broadcast" not in plan
