"""Running a micro-batch job over the request log read as a stream.

Request files land in a folder in arrival order and are read back with
``readStream`` a set number of files per trigger, so micro-batches follow arrival
order.  Repeated deliveries are removed by comparing each micro-batch with the keys
of the committed ones.  These are a table like any other part, so neither the memory
of an executor nor a single task has to hold them.

Per-batch logic runs in ``foreachBatch``, where a micro-batch is a static
DataFrame and every batch operator (nearest-POI search included) applies.  Each
batch writes its outputs to fresh attempt folders and then appends a commit
record with its batch id; state and results are the union of committed parts.
A batch replayed after a restart finds its commit and does nothing, so each
row is written exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pinpoint.session import new_run_id, remove_written, scratch_path
from pinpoint.sources.tables import REQUEST_COLUMNS

COMMIT_SCHEMA = "batch_id long, part string, path string"


class BatchStore:
    """Committed per-batch parts under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/_batches")
        except AnalysisException:
            return None

    def committed(self, batch_id: int) -> bool:
        log = self._log()
        return log is not None and not log.where(F.col("batch_id") == batch_id).isEmpty()

    def paths(self, part: str) -> list[str]:
        log = self._log()
        if log is None:
            return []
        rows = log.where(F.col("part") == part).select("path").collect()
        return [r["path"] for r in rows]

    def read(self, part: str, schema: str | StructType) -> DataFrame:
        paths = self.paths(part)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def latest(self, part: str, schema: str) -> DataFrame:
        """The part written by the newest committed batch that wrote it (empty when none)."""
        log = self._log()
        row = None
        if log is not None:
            row = (
                log.where(F.col("part") == part).orderBy(F.desc("batch_id")).select("path").first()
            )
        if row is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(row["path"])

    def write_batch(self, batch_id: int, parts: dict[str, DataFrame]) -> None:
        attempt = new_run_id()
        written = {}
        for part, df in parts.items():
            path = f"{self.root}/{part}/batch={batch_id}/attempt={attempt}"
            df.write.mode("errorifexists").parquet(path)
            written[part] = path
        rows = [(batch_id, part, path) for part, path in written.items()]
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.root}/_batches"
        )


def request_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Request files landing in ``landing`` as a stream, ``files_per_batch`` files per trigger."""
    fields = (
        "request_id bigint, ts timestamp_ntz, received_at timestamp_ntz, device_id bigint, "
        "country string, province string, city string, lat double, lon double"
    )
    return (
        spark.readStream.schema(fields)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .parquet(landing)
        .select(*REQUEST_COLUMNS)
    )


def feed_stream(spark: SparkSession, landing: str, files_per_batch: int = 64) -> DataFrame:
    """The lines of request files landing in ``landing`` as a stream of Parquet files."""
    return (
        spark.readStream.schema("feed_file string, line_no bigint, line string, landed_at timestamp_ntz")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .parquet(landing)
    )


def _first_seen(batch: DataFrame, store: BatchStore, key: str) -> DataFrame:
    """One row per ``key`` of the micro-batch, without the keys of committed batches (NULL equals NULL)."""
    seen = store.read("seen", batch.select(key).schema)
    return batch.dropDuplicates([key]).join(seen, batch[key].eqNullSafe(seen[key]), "left_anti")


def run_batches(
    spark: SparkSession,
    stream: DataFrame,
    store: BatchStore,
    process: Callable[[DataFrame, int], dict[str, DataFrame]],
    name: str,
    unique: str | None = None,
) -> None:
    """Run ``process`` on every micro-batch until the landed data is consumed.

    ``process`` returns the parts to commit for the batch.  Progress is kept in
    a streaming checkpoint beside the store, so a restarted run resumes after
    the last completed batch.  With ``unique``, ``process`` gets one row for each
    value of that column, the first time it comes.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if store.committed(batch_id):
            return
        # A stream's own session plans without adaptive execution, so the batch is read back in the caller's.
        # Written rows, unlike cached ones, come in as few tasks as their size needs.
        path = scratch_path(spark, f"{name}-batch")
        batch.write.parquet(f"{path}/landed")
        rows = spark.read.schema(batch.schema).parquet(f"{path}/landed")
        try:
            if unique is not None:
                _first_seen(rows, store, unique).write.parquet(f"{path}/new")
                rows = spark.read.schema(batch.schema).parquet(f"{path}/new")
            parts = process(rows, batch_id)
            if unique is not None:
                parts = parts | {"seen": rows.select(unique)}
            store.write_batch(batch_id, parts)
        finally:
            remove_written(spark, path)

    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{store.root}/_checkpoint")
        .queryName(f"{name}_{new_run_id().replace('-', '_')}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
