"""Reading the landed source tables and publishing derived ones."""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from edstar.session import dataset_namespace, shared_root, warehouse_root


KEPT_VERSIONS = 5
# Versions that this process wrote, by table path; only these are ever removed.
WRITTEN: dict[str, list[str]] = {}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed table as a lazy DataFrame; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


class Sources:
    """Lazy access to every table of one input folder by name.

    Each table's DataFrame is made once and reused, so its files are listed
    once per job and every branch of a plan scans the same relation.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._tables: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_source(self.spark, self.data_dir, name)
        return self._tables[name]


class Warehouse:
    """Published tables of one run: each is written as Parquet and read back.

    Reading a written table back cuts the lineage, so later steps and other
    jobs scan the stored rows instead of recomputing the plan that made them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_dataset(cls, spark: SparkSession, data_dir: str, root: str | None = None) -> "Warehouse":
        base = root or warehouse_root(spark)
        return cls(spark, f"{base}/{dataset_namespace(data_dir)}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[str]:
        """The finished versions of table ``name``, oldest first."""
        jvm = self.spark._jvm
        folder = jvm.org.apache.hadoop.fs.Path(self.path(name))
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return []
        found = [s.getPath() for s in files.listStatus(folder) if s.getPath().getName().startswith("version=")]
        done = [p for p in found if files.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]
        return sorted(p.toString() for p in done)

    def current(self, name: str) -> str:
        """Where the rows of table ``name`` are: its newest finished version, or the table's own folder."""
        versions = self.versions(name)
        return versions[-1] if versions else self.path(name)

    def publish(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace table ``name`` with the rows of ``df`` and return the stored table.

        Every call writes a version of its own, which becomes current once it is
        complete. Results read earlier stay readable, and a write that stops
        midway leaves the old table. Of the versions a process wrote itself, it
        keeps the newest ``KEPT_VERSIONS`` and removes older ones.
        """
        version = f"{self.path(name)}/version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(version)
        own = WRITTEN.setdefault(self.path(name), [])
        own.append(version)
        while len(own) > KEPT_VERSIONS:
            old = self.spark._jvm.org.apache.hadoop.fs.Path(own.pop(0))
            old.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(old, True)
        return self.spark.read.parquet(version)

    def materialize(self, df: DataFrame, name: str, kind: str = "table") -> DataFrame:
        """Publish ``df`` under ``name`` for later steps to read by name.

        ``table`` stores the rows (and returns the stored table); ``view``
        registers the plan as a temporary view, computed again by each reader.
        """
        if kind == "view":
            df.createOrReplaceTempView(name)
            return self.spark.table(name)
        if kind != "table":
            raise ValueError(f"unknown kind {kind!r}")
        stored = self.publish(df, name)
        stored.createOrReplaceTempView(name)
        return stored

    def publish_all(self, tables: dict[str, DataFrame], max_parallel: int = 8) -> dict[str, DataFrame]:
        """Publish independent tables as concurrent Spark jobs and return the stored ones.

        Small tables leave most of a cluster idle when written one by one, so
        each write is submitted from its own driver thread and the scheduler
        runs their tasks side by side. The first failure is raised.
        """
        if len(tables) <= 1:
            return {name: self.publish(df, name) for name, df in tables.items()}
        with ThreadPoolExecutor(max_workers=min(max_parallel, len(tables))) as pool:
            futures = {name: pool.submit(self.publish, df, name) for name, df in tables.items()}
            return {name: f.result() for name, f in futures.items()}

    def append(self, df: DataFrame, name: str) -> DataFrame:
        df.write.mode("append").parquet(self.current(name))
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.current(name))

    def try_read(self, name: str) -> DataFrame | None:
        """The stored table, or None when it was never written."""
        return try_read_parquet(self.spark, self.current(name))


def try_read_parquet(spark: SparkSession, path: str) -> DataFrame | None:
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Later plans read the stored rows, so a model used by several branches is
    computed once, and a lost executor never forces recomputation from the raw
    extracts.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(spark))
    return df.checkpoint(eager=True)


def checkpoint_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """A folder under the shared checkpoint root for one job over one dataset."""
    return f"{shared_root(spark)}/{dataset_namespace(data_dir)}/{name}"
