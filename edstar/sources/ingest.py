"""Loading source extracts behind a column guard and a version ledger.

The ledger is an append-only table of (load_time, table_name, etag). A source
is loaded when its incoming version differs from the version of its latest
load; only the latest is consulted, so returning to an older version loads
again. Data is written first and the ledger row last, so a run that stops
between the two reloads that table next time instead of losing it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edstar.sources.tables import Warehouse

LEDGER_SCHEMA = "load_time timestamp_ntz, table_name string, etag string"


def latest_load_version(ledger: DataFrame) -> DataFrame:
    """Per table: latest load time, its version (ties to the greater etag), and the number of loads."""
    return (ledger.groupBy("table_name")
            .agg(F.max(F.struct(F.col("load_time").cast("timestamp_ntz").alias("t"), F.col("etag").alias("e")))
                 .alias("latest"),
                 F.count(F.lit(1)).cast("bigint").alias("loads"))
            .select("table_name", F.col("latest.t").alias("load_time"), F.col("latest.e").alias("etag"), "loads"))


def changed_sources(incoming: DataFrame, ledger: DataFrame) -> DataFrame:
    """Incoming (table_name, version) pairs that differ from the table's latest loaded version."""
    latest = latest_load_version(ledger).select("table_name", F.col("etag").alias("previous_version"))
    joined = incoming.select("table_name", "version").join(latest, "table_name", "left")
    return joined.where(F.col("previous_version").isNull() | (F.col("version") != F.col("previous_version")))


def schema_guard(incoming_columns: list[str], target_columns: list[str] | None, table_name: str,
                 spark: SparkSession) -> DataFrame:
    """Incoming columns the existing target lacks; any row rejects the load.

    Names compare after lower-casing. A missing target accepts anything, and
    dropped columns or changed types pass.
    """
    rows = []
    if target_columns is not None:
        have = {c.lower() for c in target_columns}
        rows = [(table_name, c.lower()) for c in incoming_columns if c.lower() not in have]
    return spark.createDataFrame(rows, "table_name string, column_name string")


def landed_files(spark: SparkSession, folder: str, suffix: str = "parquet") -> DataFrame:
    """One row per landed table: path, total size, latest modification and version; contents are not read.

    A table lands as one file or as a folder of part files, both named
    ``<table>.<suffix>``. Its version covers every file, so replacing, adding or
    removing a part changes it.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", f"*.{suffix}")
             .option("recursiveFileLookup", True).load(folder).select("path", "length", "modificationTime"))
    table = F.regexp_extract("path", rf"^(.*?/[^/]+?\.{suffix})(?:/|$)", 1)
    micros = F.unix_micros("modificationTime")
    per_table = files.groupBy(table.alias("path")).agg(
        F.sum("length").cast("bigint").alias("length"),
        F.max("modificationTime").cast("timestamp_ntz").alias("modification_time"), F.max(micros).alias("micros"),
        F.count(F.lit(1)).alias("files"), F.bit_xor(F.xxhash64("path", "length", micros)).alias("parts"))
    parts = F.when(F.col("files") > 1, F.concat_ws("-", F.col("files").cast("string"), F.hex("parts")))
    return per_table.select(F.regexp_extract("path", rf"([^/]+?)\.{suffix}$", 1).alias("table_name"), "path", "length",
                            "modification_time",
                            F.concat_ws("-", F.col("length").cast("string"), F.col("micros").cast("string"), parts)
                            .alias("version"))


def file_arrivals(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Mark each landed file new, changed or unchanged, and each ledger table without a file missing."""
    latest = latest_load_version(ledger).select("table_name", F.col("etag").alias("previous_version"),
                                                F.col("load_time").alias("last_load_time"))
    j = files.join(latest, "table_name", "full_outer")
    status = (F.when(F.col("path").isNull(), "missing")
              .when(F.col("previous_version").isNull(), "new")
              .when(F.col("version") == F.col("previous_version"), "unchanged")
              .otherwise("changed"))
    return j.select("table_name", "path", "length", "modification_time", "version", "previous_version",
                    "last_load_time", status.alias("status"))


@dataclass
class LoadResult:
    table_name: str
    version: str
    status: str
    row_count: int | None


def load_sources(spark: SparkSession, extracts: dict[str, DataFrame], versions: dict[str, str],
                 target: Warehouse, load_time: dt.datetime, ledger_name: str = "_raw_load_meta",
                 seed_ledger: DataFrame | None = None) -> DataFrame:
    """Load each extract into its raw table unless its version is unchanged.

    ``extracts`` maps a table name to its lazily read extract (headers already
    lower-cased). Per table: skip if the version equals the latest loaded one;
    refuse if the extract carries columns the existing raw table lacks;
    otherwise replace the raw table, then append its ledger row. A skip or a
    refusal never stops the other tables. Returns one status row per table.
    """
    ledger = target.try_read(ledger_name)
    if ledger is None:
        base = seed_ledger if seed_ledger is not None else spark.createDataFrame([], LEDGER_SCHEMA)
        target.publish(base.select(F.col("load_time").cast("timestamp_ntz"), "table_name", "etag"), ledger_name)
        ledger = target.read(ledger_name)
    latest = {r.table_name: r.etag for r in latest_load_version(ledger).select("table_name", "etag").collect()}
    results: list[LoadResult] = []
    for name, df in extracts.items():
        version = versions[name]
        if latest.get(name) == version:
            results.append(LoadResult(name, version, "skipped", None))
            continue
        existing = target.try_read(f"raw/{name}")
        guard = schema_guard(df.columns, existing.columns if existing is not None else None, name, spark)
        if guard.limit(1).count() > 0:
            results.append(LoadResult(name, version, "rejected", None))
            continue
        stored = target.publish(df, f"raw/{name}")
        written = stored.count()
        ledger_row = spark.createDataFrame([(load_time, name, version)], LEDGER_SCHEMA)
        target.append(ledger_row, ledger_name)
        results.append(LoadResult(name, version, "loaded", written))
    return spark.createDataFrame([(r.table_name, r.version, r.status, r.row_count) for r in results],
                                 "table_name string, version string, status string, row_count bigint")
