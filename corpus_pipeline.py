"""Prepares a text corpus for training: grades, deduplicates, decontaminates, masks and mixes it.

Each stage is a function of (spark, docs, tables_dir) that returns the
documents it keeps; ``run`` writes each stage's result and hands it to the
next one.

Every stage keeps further columns of ``docs`` whatever their names, and takes
null and empty texts as texts without words.  Documents without an id are told
apart by their texts.  Rows with the same id are one document: they pass or
fail together, and where one document of several is chosen, one row stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashflow.llm import decontamination, mixing, personal_data, quality, simhash
from crashflow.llm.storage import stored
from crashflow.sources.tables import read_table


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, never null, with what the operators read, and the whole row as ``row``."""
    return docs.select(F.coalesce("doc_id", F.xxhash64("source", "text")).alias("doc_id"), "source", "text", F.struct("*").alias("row"))


def one_row_each(docs: DataFrame) -> DataFrame:
    """``keyed`` documents with one row per id; only rows of repeated ids are shuffled."""
    rows = keyed(docs)
    repeated = stored(rows.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return rows
    once = rows.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return rows.join(repeated, "doc_id", "left_anti").union(once.select(rows.columns))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely of the best grade than not."""
    model = quality.train_grades(docs.select("doc_id", "text"), quality.label_grades(read_table(spark, tables_dir, "labels")))
    return quality.graded(keyed(docs), model).where(F.col("_grade.top") >= 0.5).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    rows = one_row_each(docs)
    groups = simhash.near_duplicate_groups(rows, shingle_words=4, max_bits=4)
    others = stored(groups.where("doc_id <> component_id").select("doc_id"), "near-copies")
    return rows.join(others, "doc_id", "left_anti").select("row.*")


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = keyed(docs)
    leaks = decontamination.benchmark_matches(rows, read_table(spark, tables_dir, "benchmark"))
    found = stored(leaks.select("doc_id").distinct(), "leaks")
    return rows.join(found, "doc_id", "left_anti").select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return personal_data.masked(docs, personal_data.labelled_lines()).withColumn("n_chars", F.length("text").cast("long"))


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the mix uses, with their ``n_words`` and how many words of each it takes, repeats counted.

    Columns that already have the names ``n_words`` and ``taken_words`` are replaced.
    """
    rows = one_row_each(docs)
    taken = mixing.mix_sources(rows).where("taken > 0").select("doc_id", "size", "taken")
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("n_words", "taken_words")]
    return rows.join(taken, "doc_id").select(*kept, F.col("size").alias("n_words"), F.col("taken").alias("taken_words"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("personal data", mask_personal_data),
    ("source mixing", mix_by_source),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
