"""Column functions: array text, JSON text, strict casts, date-times, distances."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from crashflow.functions.text import array_text, json_text, parse_json_text
from crashflow.functions.values import accident_time, haversine_m, haversine_m_py, strict_double, strict_long


def one(spark, col, value, dtype):
    df = spark.createDataFrame([(value,)], T.StructType([T.StructField("x", dtype)]))
    return df.select(col).first()[0]


ARRAY_TEXT_CASES = [
    (["Дождь", "Сильный ветер"], '{Дождь,"Сильный ветер"}'),
    (["Сильный ветер", "Дождь"], '{"Сильный ветер",Дождь}'),
    ([], "{}"),
    (None, None),
    ([None], "{NULL}"),
    (["null"], '{"null"}'),
    (["NuLl"], '{"NuLl"}'),
    ([""], '{""}'),
    (['a"b\\c'], '{"a\\"b\\\\c"}'),
    (["a,b", "{x}", "tab\there"], '{"a,b","{x}","tab\there"}'),
    (["Ясно"], "{Ясно}"),
]


@pytest.mark.parametrize("value,expected", ARRAY_TEXT_CASES)
def test_array_text(spark, value, expected):
    assert one(spark, array_text("x"), value, T.ArrayType(T.StringType())) == expected


def test_json_text_keeps_null_fields_and_round_trips(spark):
    schema = T.ArrayType(T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.LongType())]))
    value = [{"a": None, "b": 1}, None, {"a": 'кв"\\\n', "b": None}]
    text = one(spark, json_text("x"), value, schema)
    assert '"a":null' in text and "кв" in text
    df = spark.createDataFrame([(text,)], "t string")
    back = df.select(parse_json_text("t", schema)).first()[0]
    assert [None if r is None else r.asDict() for r in back] == value


def test_parse_json_text_null_markers_and_failure(spark):
    schema = T.ArrayType(T.StringType())
    df = spark.createDataFrame([("null",), ("NaN",), (None,)], "t string")
    assert [r[0] for r in df.select(parse_json_text("t", schema)).collect()] == [None, None, None]
    bad = spark.createDataFrame([("[{bad",)], "t string")
    with pytest.raises(Exception):
        bad.select(parse_json_text("t", schema)).collect()


def test_strict_double(spark):
    assert one(spark, strict_double("x", "longitude"), "37.6", T.StringType()) == 37.6
    assert one(spark, strict_double("x", "longitude"), None, T.StringType()) is None
    with pytest.raises(Exception):
        one(spark, strict_double("x", "longitude"), "abc", T.StringType())


def test_strict_long(spark):
    assert one(spark, strict_long("x", "year"), "2010", T.StringType()) == 2010
    for bad in ["2010.0", "abc"]:
        with pytest.raises(Exception):
            one(spark, strict_long("x", "year"), bad, T.StringType())


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2015-01-05 18:50:00", dt.datetime(2015, 1, 5, 18, 50, 0)),
        ("2015-01-05 18:50", dt.datetime(2015, 1, 5, 18, 50, 0)),
        ("2023-02-30 10:00:00", None),
        ("2015-1-5 18:50", None),
        ("yesterday", None),
        (None, None),
    ],
)
def test_accident_time(spark, text, expected):
    assert one(spark, accident_time("x"), text, T.StringType()) == expected


def test_haversine_matches_python(spark):
    df = spark.createDataFrame([(55.75, 37.61, 55.76, 37.62)], "a double, b double, c double, d double")
    got = df.select(haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert got == pytest.approx(haversine_m_py(55.75, 37.61, 55.76, 37.62), rel=1e-12)
    assert 1200 < got < 1400
