"""Every corpus job has a result on tables without rows, and on nothing but null and empty texts."""

import pytest

import corpus_pipeline
from crashflow.llm import jobs

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
TABLES = {
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
}
DOCUMENT_JOBS = [
    jobs.mix_documents, jobs.find_personal_data, jobs.grade_documents, jobs.remove_repeated_strings,
    jobs.group_near_duplicates, jobs.remove_repeated_sequences,
]
FINDING_JOBS = [jobs.find_secrets, jobs.find_licenses, jobs.find_benchmark_leaks, jobs.search_vectors]


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None), (2, "", "en", "web", 0), (3, " \n", None, "web", 2)]], ids=["none", "wordless"])
def test_tables_without_words(spark, tmp_path, rows):
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in DOCUMENT_JOBS:
        assert sorted(r["doc_id"] for r in job(spark, str(tmp_path)).collect()) == [r[0] for r in rows], job.__name__
    for job in FINDING_JOBS:
        assert job(spark, str(tmp_path)).count() == 0, job.__name__
    # Texts without words give the mix nothing to take.
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
