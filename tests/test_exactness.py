"""Rows made up for the tests: cases that real feeds hold and loose comparisons miss."""

import gzip
import uuid

import pytest
from pyspark.sql import functions as F
from crashflow.config import new_work_dir
from crashflow.functions.text import is_json
from crashflow.functions.values import accident_time
from crashflow.operators.publish import RunStore, replace_table
from crashflow.operators.versions import row_fingerprint
from crashflow.plans.province import classify_lines
from crashflow.sources.tables import read_log


def test_fingerprints_tell_nulls_apart(spark):
    rows = [(None, None, "x"), (None, "x", None), ([], None, "x"), ([None], None, "x"), (["x"], None, None)]
    df = spark.createDataFrame(rows, "a array<string>, b string, c string")
    assert df.select(row_fingerprint("a", "b", "c").alias("f")).distinct().count() == len(rows)


def test_only_one_json_value_is_json(spark):
    good = ["1", "null", '{"a":1}', '{"a":1} \t', "[1,2]", '"x"', '{"a":1,"a":2}']
    bad = ["1 2", "1,2", '{"a":1}{"b":2}', '{"a":1}}', '["a"] junk', "null x", "{", '1],"w":[2']
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    assert [r[0] for r in df.select(is_json(F.col("t"))).collect()] == [True] * len(good) + [False] * len(bad)


def test_line_reasons(spark):
    feature = '{"type":"Feature","properties":{"id":7}}'
    cases = {
        feature: None, feature + "\t": None, feature + "\r": None, feature + feature: "malformed", feature + "}": "malformed",
        feature[:-3]: "malformed", "null": "null", "null x": "malformed", "1 2": "malformed", "12": "not_object", " ": "empty",
        '{"properties":{}}': "no_id",
    }
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(cases)], "feed_file string, line_no long, line string")
    assert [r["reason"] for r in classify_lines(lines).orderBy("line_no").collect()] == list(cases.values())


def test_date_times_are_strict(spark):
    texts = ["2020-01-02 10:00:59", "2020-01-02 10:00", "2020-01-02 10:00:60", "2020-01-02 10:00:00\n", "2020-02-30 10:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] is None for r in df.select(accident_time("t")).collect()] == [False, False, True, True, True]


def test_readers_see_the_newest_run_only(spark):
    root = new_work_dir(spark, "replaced")
    for n in (3, 5):
        replace_table(spark, root, "t", spark.range(n).toDF("id"))
    assert RunStore(spark, root).read("t").count() == 5


def test_one_file_per_bucket(spark):
    store = RunStore(spark, new_work_dir(spark, "buckets"))
    written = store.write(store.new_run(), "t", spark.range(0, 1000, 1, 7).toDF("properties_id"), bucket_key="properties_id")
    assert len(written.inputFiles()) <= int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_only_a_missing_log_is_empty(spark, tmp_path):
    assert read_log(spark, str(tmp_path / uuid.uuid4().hex), "a int").count() == 0
    with pytest.raises(Exception):
        read_log(spark, "nosuchstore://x/y", "a int").count()
