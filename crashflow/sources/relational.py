"""Exchange with relational databases through JDBC, and results of SQL queries.

Relational stores have no list types, so tables are exported in their text
form (JSON text and array text).  The table is replaced whole; ``truncate``
keeps its definition and grants where the database allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

JDBC_URL_SETTING = "crashflow.export.jdbc.url"
JDBC_TABLE_SETTING = "crashflow.export.jdbc.table"


def write_relational(df: DataFrame, url: str, table: str, batch_size: int = 10_000, **properties: str) -> None:
    """Replace ``table`` at ``url`` with ``df``, written in parallel batches."""
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .option("truncate", "true")
        .options(**properties)
        .mode("overwrite")
        .save()
    )


def read_query(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """The result of a SQL query over the session's tables and over ``tables``, written as ``{name}`` in the query."""
    return spark.sql(query, **tables)


def read_relational_query(
    spark: SparkSession, url: str, query: str, split_on: str | None = None, bounds: tuple[int, int] = (0, 0), splits: int = 1, **properties: str
) -> DataFrame:
    """The result of a SQL query that the database at ``url`` answers.

    With ``split_on``, a numeric column of the result, ``splits`` tasks read a
    range of it each.  ``bounds`` only place the ranges: rows outside them are read too.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) result").options(**properties)
    if split_on:
        reader = reader.options(partitionColumn=split_on, lowerBound=bounds[0], upperBound=bounds[1], numPartitions=splits)
    return reader.load()
