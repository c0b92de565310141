"""Corpus jobs of (spark, tables_dir): each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashflow.llm import (
    byte_repeats,
    decontamination,
    license_scan,
    manifest,
    mixing,
    packing,
    personal_data,
    phrases,
    quality,
    secret_scan,
    simhash,
    vector_search,
    word_repeats,
)
from crashflow.sources.tables import read_table


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes from each document, sources weighing 5, 2, 1 in turn."""
    mix = mixing.mix_sources(read_table(spark, tables_dir, "documents"), cycle=(5, 2, 1), budget=1.5, most_repeats=2)
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strings in all documents that may be secrets, judged by a forest trained on labelled findings."""
    docs = read_table(spark, tables_dir, "documents")
    words = secret_scan.common_words(docs)
    return secret_scan.scan_secrets(secret_scan.candidates(docs, words), secret_scan.labelled_findings(spark, words))


def find_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all documents."""
    return license_scan.license_notices(read_table(spark, tables_dir, "documents"), license_scan.notice_templates(spark))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, by patterns and by a sequence model trained on labelled lines."""
    docs = read_table(spark, tables_dir, "documents")
    return personal_data.personal_data(docs, personal_data.labelled_lines())


def grade_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document and whether it is good enough to keep."""
    docs = read_table(spark, tables_dir, "documents")
    model = quality.train_grades(docs, quality.label_grades(read_table(spark, tables_dir, "labels")))
    graded = quality.graded(docs.select("doc_id", "text"), model)
    return graded.select(
        "doc_id",
        F.col("_grade.expected").alias("expected_grade"),
        F.col("_grade.top").alias("good_probability"),
        (F.col("_grade.top") >= 0.5).alias("keep"),
    )


def remove_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the bytes of 400-byte strings that occur more than once."""
    docs = read_table(spark, tables_dir, "documents")
    return byte_repeats.without_repeated_strings(docs, length=400).drop("kept")


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents contain, literally or nearly so."""
    docs = read_table(spark, tables_dir, "documents")
    return decontamination.benchmark_matches(docs, read_table(spark, tables_dir, "benchmark"))


def search_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return vector_search.exact_top_k(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20, scale=64)


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of every document; fingerprints link at four differing bits or fewer."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def remove_repeated_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the words of 20-word sequences that occurred before."""
    docs = read_table(spark, tables_dir, "documents")
    return word_repeats.without_repeated_sequences(docs, words=20).drop("kept")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every token of every document goes in training sequences of 4,096 tokens."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", packing.whole_text(F.col("text")).alias("parts"))
    packed = packing.pack_examples(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def verify_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in the corpus manifest, and whether its proof notices lost line breaks.

    Half of the documents, chosen by their ids, are checked in a damaged form whose text has no line breaks.
    """
    docs = read_table(spark, tables_dir, "documents")
    leaf = manifest.record_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")])
    damaged = manifest.record_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], F.translate("text", "\n", ""))
    chosen = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    leaves = docs.select("doc_id", "source", leaf.alias("leaf"), F.when(chosen, damaged).otherwise(leaf).alias("found"))
    proven = manifest.merkle_manifest(leaves, group="source", order="doc_id")
    checked = proven.select(
        "doc_id", "leaf", "subroot", "root",
        manifest.proof_digest(F.col("proof")).alias("proof_sha256"),
        manifest.folded(F.col("found"), F.col("proof")).alias("folded_root"),
    )
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def mine_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stick together most."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"), least=10, covered=0.5, most=2000)
