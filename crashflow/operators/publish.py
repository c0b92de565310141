"""Atomic publishing of warehouse layers.

Overwriting a Parquet folder that a query is reading destroys it, and a
failed overwrite leaves nothing behind.  A ``RunStore`` instead writes every
table of a run into a new run folder and publishes the run by appending
one record to a commit log once all its tables are written and checked.
Readers take the newest committed run, so they always see exactly one
complete run, and a failed run leaves the previous one readable.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashflow.sources.tables import read_log

# Layers repeat their text a lot, which this codec packs tighter than Spark's default.
CODEC = "zstd"


class RunStore:
    """Layer tables under ``root``: ``runs/<run_id>/<table>`` plus ``_commits``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def new_run(self) -> str:
        """A run id that sorts by start time."""
        return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def table_path(self, run_id: str, table: str) -> str:
        return f"{self.root}/runs/{run_id}/{table}"

    def write(self, run_id: str, table: str, df: DataFrame, bucket_key: str | None = None) -> DataFrame:
        """Write ``df`` as ``table`` of the run and return the written table.

        With ``bucket_key`` the files are bucketed and sorted by that column
        (one bucket per shuffle partition) and registered in the session
        catalog, so joins and aggregations on the key between tables bucketed
        alike need no shuffle.  Rows are dealt by bucket first, so that each
        bucket is one file.  The files stay plain Parquet for other readers.
        """
        path = self.table_path(run_id, table)
        if bucket_key is None:
            df.write.mode("errorifexists").parquet(path, compression=CODEC)
            return self.spark.read.parquet(path)
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        name = "crashflow_" + re.sub(r"[^0-9A-Za-z]", "_", f"{run_id}_{table}")
        (
            df.repartition(buckets, bucket_key)
            .write.mode("errorifexists")
            .bucketBy(buckets, bucket_key)
            .sortBy(bucket_key)
            .option("path", path)
            .option("compression", CODEC)
            .saveAsTable(name)
        )
        return self.spark.table(name)

    def commit(self, run_id: str, tables: list[str]) -> None:
        """Publish the run: one appended commit record naming its tables."""
        record = self.spark.createDataFrame(
            [(run_id, ",".join(tables), time.time())], "run_id string, tables string, committed_at double"
        )
        record.coalesce(1).write.mode("append").json(f"{self.root}/_commits")

    def current_run(self) -> str | None:
        """The newest committed run id, or None before the first commit."""
        commits = read_log(self.spark, f"{self.root}/_commits", "run_id string, tables string, committed_at double")
        row = commits.agg(F.max("run_id").alias("run_id")).first()
        return row["run_id"] if row else None

    def read(self, table: str) -> DataFrame:
        """Read ``table`` of the current run."""
        run_id = self.current_run()
        if run_id is None:
            raise FileNotFoundError(f"no committed run under {self.root}")
        return self.spark.read.parquet(self.table_path(run_id, table))

    def read_all(self, table: str) -> DataFrame:
        """``table`` of all committed runs together, for tables that every run adds to."""
        commits = read_log(self.spark, f"{self.root}/_commits", "run_id string, tables string, committed_at double")
        runs = [r["run_id"] for r in commits.select("run_id").distinct().collect()]
        if not runs:
            raise FileNotFoundError(f"no committed run under {self.root}")
        return self.spark.read.parquet(*[self.table_path(run_id, table) for run_id in sorted(runs)])


def replace_table(spark: SparkSession, root: str, table: str, df: DataFrame) -> DataFrame:
    """Replace ``table`` under ``root`` whole: write a new run, then publish it."""
    store = RunStore(spark, root)
    run_id = store.new_run()
    written = store.write(run_id, table, df)
    store.commit(run_id, [table])
    return written
