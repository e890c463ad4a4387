"""Files that tasks write to the shared folder of a cluster, and stored intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edstar.session import shared_root
from edstar.sources.tables import reliable_checkpoint

# Spark's setting to remove a query's shuffle files when the query ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Tables of numbers are kept in this many partitions, and one more for so many numbers (8 bytes each).
FEWEST_PARTITIONS, PARTITION_NUMBERS = 8, 1_000_000
# Tables of up to so many numbers may be sent to every executor; more are joined by a shuffle.
BROADCAST_NUMBERS = 250_000


def new_folder(spark: SparkSession, kind: str) -> str:
    """A path of its own under the cluster's shared folder (``spark.checkpoint.dir``)."""
    return f"{shared_root(spark)}/{kind}-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written once to the shared checkpoint folder; Spark removes them when unused.

    Shuffle files behind them go as soon as the rows are written. Without ``FREE_SHUFFLES`` they
    would stay until the driver happens to collect its garbage, and a job of many steps keep all of them.
    """
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, "false")
    conf.set(FREE_SHUFFLES, "true")
    try:
        # A query of its own: ``df`` may run again, and would miss its files.
        return reliable_checkpoint(df.select("*"))
    finally:
        conf.set(FREE_SHUFFLES, before)


def stored_numbers(df: DataFrame, per_row: Column | None = None, broadcast: bool = False) -> DataFrame:
    """A table of numbers, ``stored`` and read again in as many partitions as its size needs.

    Spark's driver keeps a record of every task, so a small table is not left in as many partitions as
    the shuffles have. ``per_row`` counts the numbers of a row: by default, its columns. With
    ``broadcast``, joins send a small table to every executor instead of shuffling both sides.
    """
    rows = stored(df)
    per_row = F.lit(len(df.columns)) if per_row is None else per_row
    cores = df.sparkSession.sparkContext.defaultParallelism
    numbers = rows.coalesce(cores).agg(F.sum(per_row)).first()[0] or 0
    rows = rows.coalesce(FEWEST_PARTITIONS + numbers // PARTITION_NUMBERS)
    return F.broadcast(rows) if broadcast and numbers <= BROADCAST_NUMBERS else rows


def file_system(folder: str):
    """The Arrow file system of a folder, and the folder's path in it."""
    from pyarrow import fs

    if "://" in folder or folder.startswith("file:"):
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), folder


def attempt_name(suffix: str) -> str:
    """A file name in partition order that no other attempt of the same task shares."""
    from pyspark import TaskContext

    context = TaskContext.get()
    return f"part-{context.partitionId() if context else 0:06d}-{uuid.uuid4().hex}{suffix}"
