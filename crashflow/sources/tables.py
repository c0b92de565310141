"""Scans of the delivered tables, one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A JSON log that jobs append to; empty before its first record.

    Only a missing folder counts as empty.  Any other failure to read it is
    raised, since going on without the log would lose what it records.
    """
    try:
        return spark.read.schema(schema).json(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def files_version(table: DataFrame) -> str:
    """A fingerprint of the files that a scanned table consists of; no data column is read."""
    file = F.struct("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    found = table.select(file.alias("file")).distinct()
    row = found.agg(F.count("*").alias("files"), F.sum(F.xxhash64("file").cast("decimal(38,0)")).alias("sum")).first()
    return f"{row['files']}-{int(row['sum'] or 0) % (1 << 64):016x}"


def accident_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered city-feed features: feed_file, feed_time, type, geometry, properties."""
    return read_table(spark, tables_dir, "accident_features")


def feature_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of the province feed: feed_file, line_no, line."""
    return read_table(spark, tables_dir, "feature_lines")


def road_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Road sites with their signs and cameras."""
    return read_table(spark, tables_dir, "camera_sites")


def site_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The signs of road sites over time: one row per recorded state."""
    return read_table(spark, tables_dir, "site_history")
