"""Intermediate tables that survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crashflow.config import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder once and read it back.

    The returned frame has no lineage: a task that fails later rereads the
    files instead of repeating the work that made them.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, f"corpus/{name}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
