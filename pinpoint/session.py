"""Where jobs keep intermediate and output tables.

Everything a job writes goes under the shared folder that the cluster names in
``spark.checkpoint.dir`` (or under ``pinpoint.output.dir`` when that is set), so
that lost executors and restarted drivers find the same files.  On a cluster the
setting is required; only a local-mode session without it gets a fresh local
folder, which is shared there because every task runs on the one machine.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "pinpoint.output.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Also registers it with the SparkContext so that ``DataFrame.checkpoint()``
    writes there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: point it at a folder every executor shares"
            )
        # Local mode runs every task on this machine, so a fresh local folder is shared.
        root = tempfile.mkdtemp(prefix="pinpoint-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Root folder for the tables jobs write."""
    explicit = spark.conf.get(OUTPUT_DIR_KEY, None)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_root(spark) + "/pinpoint-tables"


def new_run_id() -> str:
    """A sortable, unique id for one run of a job."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:12]


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one intermediate table."""
    return f"{checkpoint_root(spark)}/pinpoint-scratch/{name}-{new_run_id()}"


def remove_written(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job has itself written in this run."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint in the shared folder.

    Used inside iterative graph loops, so the plan does not grow with the number
    of rounds and a lost executor does not force a replay from the first round.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
