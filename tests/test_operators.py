"""Operators: numbering, top-k, version choice, publishing, key checks, proximity."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from crashflow.operators.numbering import number_rows
from crashflow.operators.publish import RunStore
from crashflow.operators.repeats import split_repeated
from crashflow.operators.shape import flatten_structs
from crashflow.operators.topk import top_k_per_group
from crashflow.operators.versions import distinct_rows_with_copies, latest_versions


def test_number_rows_is_dense_and_ordered(spark):
    keys = random.Random(7).sample(range(1, 10_000), 2_000)
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(13)
    rows = number_rows(df, ["k"], "n", partitions=5).orderBy("n").collect()
    assert [r["n"] for r in rows] == list(range(1, len(keys) + 1))
    assert [r["k"] for r in rows] == sorted(keys)


def test_top_k_per_group_matches_sorting(spark):
    rnd = random.Random(3)
    data = [("hot" if rnd.random() < 0.5 else f"g{rnd.randint(0, 5)}", f"a{rnd.randint(0, 300)}", rnd.randint(0, 9)) for _ in range(3_000)]
    df = spark.createDataFrame(data, "g string, a string, n int").dropDuplicates(["g", "a"])
    got = {(r["g"], r["rank"], r["a"]) for r in top_k_per_group(df, ["g"], [F.desc("n"), F.asc("a")], 5, ["a"], splits=7).collect()}
    want = set()
    for g in {r["g"] for r in df.collect()}:
        members = sorted((r for r in df.collect() if r["g"] == g), key=lambda r: (-r["n"], r["a"]))[:5]
        want |= {(g, i + 1, r["a"]) for i, r in enumerate(members)}
    assert got == want


def _feed(spark, rows):
    schema = (
        "feed_file string, feed_time timestamp, type string, geometry struct<type:string, coordinates:array<double>>, "
        "properties struct<id:bigint, severity:string, region:string>"
    )
    return spark.createDataFrame([(f, t, ty, ("Point", [37.6, 55.7]), p) for f, t, ty, p in rows], schema)


def test_only_rows_of_repeated_keys_are_set_apart(spark):
    keys = [*range(-500, 500), *range(0, 500, 10), None, None]
    once, others = split_repeated(spark.createDataFrame([(k,) for k in keys], "k long").repartition(7), F.col("k"))
    single, apart = [r["k"] for r in once.collect()], [r["k"] for r in others.collect()]
    assert sorted(map(str, single + apart)) == sorted(map(str, keys))
    repeated = {k for k in keys if keys.count(k) > 1}
    assert repeated.isdisjoint(single) and repeated <= set(apart)
    assert len(apart) <= 2 * len(repeated) + 5


def test_features_delivered_once_are_not_shuffled(spark, tmp_path):
    t = dt.datetime(2020, 1, 5)
    rows = [("a", t, "Feature", (i % 990, "light", "North")) for i in range(1000)]
    _feed(spark, rows).write.parquet(str(tmp_path / "feed"))
    feed = spark.read.parquet(str(tmp_path / "feed"))
    for reduced, count in ((latest_versions(feed), 990), (distinct_rows_with_copies(feed), 990)):
        plan = reduced._jdf.queryExecution().optimizedPlan().toString()
        assert plan.startswith("Union")
        # The branch of the features delivered once: it groups ids or hashes only.
        branch = plan.split("\n+- ")[0]
        assert not [line for line in branch.split("\n") if "Aggregate" in line and "geometry" in line]
        assert reduced.count() == count


def test_latest_versions_takes_the_latest_and_is_deterministic(spark):
    t1, t2 = dt.datetime(2020, 1, 5), dt.datetime(2020, 2, 5)
    rows = [
        ("a/2020-01", t1, "Feature", (1, "light", "North")),
        ("a/2020-02", t2, "Feature", (1, "fatal", "North")),
        ("a/2020-02", t2, "Feature", (1, "fatal", "North")),
        ("a/2020-01", t1, "Feature", (2, "light", None)),
        ("a/2020-01", t1, "Feature", None),
        ("a/2020-01", t1, "Feature", (None, "x", "y")),
    ]
    cur = latest_versions(_feed(spark, rows)).orderBy("properties_id").collect()
    assert [r["properties_id"] for r in cur] == [1, 2]
    assert cur[0]["properties"]["severity"] == "fatal" and cur[0]["feed_file"] == "a/2020-02"
    again = latest_versions(_feed(spark, list(reversed(rows))).repartition(3)).orderBy("properties_id").collect()
    assert again == cur


def test_flatten_structs_names_and_null_structs(spark):
    df = spark.createDataFrame([((1, (2.0, "x")),), (None,)], "p struct<a:int, q:struct<b:double, c:string>>")
    flat = flatten_structs(df)
    assert flat.columns == ["p_a", "p_q_b", "p_q_c"]
    assert flat.collect()[1] == (None, None, None)


def test_failed_run_leaves_the_previous_run_readable(spark, tmp_path):
    store = RunStore(spark, str(tmp_path / "wh"))
    first = store.new_run()
    store.write(first, "t", spark.createDataFrame([(1,)], "x int"))
    store.commit(first, ["t"])
    second = store.new_run()
    store.write(second, "t", spark.createDataFrame([(2,)], "x int"))
    # The run stops before its commit: readers still see the first run.
    assert [r["x"] for r in store.read("t").collect()] == [1]
    store.commit(second, ["t"])
    assert [r["x"] for r in store.read("t").collect()] == [2]


def _random_points(n, seed, spread=0.01):
    rnd = random.Random(seed)
    return [(i, 55.75 + rnd.uniform(-spread, spread), 37.6 + rnd.uniform(-spread, spread)) for i in range(n)]
