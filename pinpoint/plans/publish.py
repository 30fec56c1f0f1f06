"""Versioned result tables with an atomic switch to the new version.

A job writes each of its tables to a fresh folder ``<root>/<table>/run=<id>``.
Only when every table of the run is written does the job append one commit
record per table to ``<root>/_commits``; readers take the newest committed
run.  A run that fails part-way leaves the previous tables current and
readable, and a rerun replaces (never appends to) the current contents.  Old
versions stay on disk for the owner of the folder to prune.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinpoint.session import new_run_id, output_root

COMMIT_SCHEMA = "run_id string, table string, path string"


def job_root(spark: SparkSession, job: str) -> str:
    return f"{output_root(spark)}/{job}"


def write_version(df: DataFrame, root: str, table: str, run_id: str) -> str:
    path = f"{root}/{table}/run={run_id}"
    df.write.mode("errorifexists").parquet(path)
    return path


def commit(spark: SparkSession, root: str, run_id: str, paths: dict[str, str]) -> None:
    rows = [(run_id, table, path) for table, path in paths.items()]
    spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{root}/_commits"
    )


def current_path(spark: SparkSession, root: str, table: str) -> str | None:
    """Folder of the newest committed version of ``table``, or None."""
    try:
        log = spark.read.parquet(f"{root}/_commits")
    except AnalysisException:
        return None
    row = log.where(F.col("table") == table).orderBy(F.desc("run_id")).select("path").first()
    return None if row is None else row["path"]


def read_current(spark: SparkSession, root: str, table: str) -> DataFrame:
    path = current_path(spark, root, table)
    if path is None:
        raise FileNotFoundError(f"no committed version of {table} under {root}")
    return spark.read.parquet(path)


class Run:
    """One run of a job: write tables in order, then commit them together."""

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        self.spark = spark
        self.root = root or job_root(spark, job)
        self.run_id = new_run_id()
        self.paths: dict[str, str] = {}

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as this run's version of ``table`` and return it read back."""
        path = write_version(df, self.root, table, self.run_id)
        self.paths[table] = path
        return self.spark.read.parquet(path)

    def commit(self) -> None:
        commit(self.spark, self.root, self.run_id, self.paths)


def publish(spark: SparkSession, job: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write all ``tables`` as one committed run; return them read back."""
    run = Run(spark, job)
    out = {name: run.write(name, df) for name, df in tables.items()}
    run.commit()
    return out
