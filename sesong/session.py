"""Session-level helpers: the work folder that the cluster's machines share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local master without that setting a fresh temporary folder is taken
    and registered as the checkpoint folder; a cluster must configure one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="sesong-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df``, computed now and read back from the shared folder, whatever executors are lost."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(run_folder(df.sparkSession, "checkpoints"))
    return df.checkpoint()


# A table of so many rows takes some 200 MB at most as a hash table.
MAX_BROADCAST_ROWS = 1_000_000


def beside_lines(table: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """``table``, marked to be sent whole to every task that joins it, unless it is too long for that.

    The sales lines then stay where they are read.  A shuffle would move all of
    them, and the lines of a product that sells very often would meet in one task.
    ``source`` is a table at least as long that is quicker to count."""
    small = (table if source is None else source).count() <= MAX_BROADCAST_ROWS
    return F.broadcast(table) if small else table


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/sesong/{job}/{uuid.uuid4().hex}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job has made itself, in whatever store it lies."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
