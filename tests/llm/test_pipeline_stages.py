"""Every pipeline stage keeps clean documents and has a defined result for odd rows."""

import os
import random

import pytest
from conftest import data_dir

import corpus_pipeline as cp

# Columns that clash with names the stages use themselves, and one that has nothing to do with them.
CLASHING = ["_grade", "n_words", "taken_words", "row", "component_id", "note"]


@pytest.fixture(scope="module")
def corpus(spark):
    """Documents of the test table, made odd: repeated rows, lost ids, null, empty and very long texts."""
    table = spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema)
    rows = [tuple(r) for r in table.collect()]
    place = {name: i for i, name in enumerate(table.columns)}
    rnd = random.Random(3)
    words = " ".join(r[place["text"]] or "" for r in rows[:150]).split()

    def changed(row, **values):
        return tuple(values.get(name, row[i]) for name, i in place.items())

    def fresh(size):
        return " ".join(rnd.choices(words, k=size))

    odd = [rows[0], rows[0], changed(rows[1], doc_id=None, text=fresh(200)), changed(rows[1], doc_id=None, text=fresh(300))]
    odd += [changed(rows[2], doc_id=900_001, text=None), changed(rows[2], doc_id=900_002, text=""), changed(rows[2], doc_id=900_003, text=fresh(150_000))]
    docs = spark.createDataFrame(rows + odd, schema)
    return docs.selectExpr("*", *[f"'{c}' AS {c}" for c in CLASHING]).repartition(4).checkpoint()


def ids(docs):
    return sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in docs.select("doc_id").collect())


@pytest.mark.parametrize("name, stage", cp.STAGES)
def test_stage(spark, corpus, name, stage):
    out = stage(spark, corpus, data_dir("sf0.001")).checkpoint()
    before, after = ids(corpus), ids(out)
    assert 0.3 * len(before) < len(after) and not set(after) - set(before)
    if stage is cp.mix_by_source:
        assert set(out.columns) == set(corpus.columns)
        assert out.where("note <> 'note' or taken_words <= 0 or n_words < 1").count() == 0
    else:
        assert out.columns == corpus.columns
        assert all(out.where(f"{c} <> '{c}' or {c} is null").isEmpty() for c in CLASHING)
    first = (False, corpus.select("doc_id").where("doc_id is not null").groupBy("doc_id").count().orderBy("count", ascending=False).first()[0])
    if stage in (cp.keep_one_of_each_group, cp.mix_by_source):
        assert len([i for i in after if not i[0]]) == len({i for i in after if not i[0]})
    elif first in after:
        assert after.count(first) == before.count(first) == 3
    if stage is not cp.keep_good:
        assert after.count((True, 0)) == 2 and (False, 900_003) in after


def test_near_copies_leave_one(spark, corpus):
    kept = cp.keep_one_of_each_group(spark, corpus, "")
    assert kept.count() == kept.select("text").distinct().count()
