"""Ingestion jobs: ledger queries, the loader and the publishing gate."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edstar.operators import checks, profiles
from edstar.plans.warehouse_jobs import build_warehouse
from edstar.settings import DEFAULT_AS_OF, SOURCE_TABLES, Settings
from edstar.sources import ingest
from edstar.sources.csv import csv_scan
from edstar.sources.tables import Sources, Warehouse, table_path


def latest_load_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.latest_load_version(Sources(spark, data_dir).raw_load_meta)


def landed_versions(spark: SparkSession, data_dir: str, tables: tuple[str, ...] = SOURCE_TABLES) -> DataFrame:
    """Version tokens of the landed extracts, from file size and modification time."""
    files = ingest.landed_files(spark, data_dir)
    return files.where(F.col("table_name").isin(list(tables))).select("table_name", "version")


def changed_sources(spark: SparkSession, data_dir: str,
                    incoming: list[tuple[str, str]] | None = None) -> DataFrame:
    """Incoming versions that differ from the ledger; by default the landed files' versions."""
    inc = (spark.createDataFrame(incoming, "table_name string, version string") if incoming is not None
           else landed_versions(spark, data_dir))
    return ingest.changed_sources(inc, Sources(spark, data_dir).raw_load_meta)


def schema_guard(spark: SparkSession, data_dir: str, incoming: str = "encounters_schema_change_batch",
                 target: str = "encounters") -> DataFrame:
    """Columns of an incoming extract that a target shaped like ``target`` lacks."""
    src = Sources(spark, data_dir)
    return ingest.schema_guard(src.table(incoming).columns, src.table(target).columns, target, spark)


def file_arrivals(spark: SparkSession, data_dir: str, tables: tuple[str, ...] = SOURCE_TABLES) -> DataFrame:
    files = ingest.landed_files(spark, data_dir).where(F.col("table_name").isin(list(tables)))
    return ingest.file_arrivals(files, Sources(spark, data_dir).raw_load_meta)


def load_raw_sources(spark: SparkSession, data_dir: str, versions: dict[str, str] | None = None,
                     load_time: dt.datetime = DEFAULT_AS_OF, target_root: str | None = None,
                     tables: tuple[str, ...] = SOURCE_TABLES) -> DataFrame:
    """Load the seven extracts into raw tables of a target seeded with the given ledger.

    Without ``target_root`` each call loads into a new target folder, so raw
    tables start absent. Without ``versions`` the landed files' own version
    tokens are used.
    """
    src = Sources(spark, data_dir)
    if versions is None:
        versions = {r.table_name: r.version for r in landed_versions(spark, data_dir, tables).collect()}
    if target_root is None:
        target = Warehouse.for_dataset(spark, data_dir)
        target = Warehouse(spark, f"{target.root}/ingest/{uuid.uuid4().hex}")
    else:
        target = Warehouse(spark, target_root)
    extracts = {t: src.table(t) for t in tables}
    extracts = {t: df.toDF(*[c.lower() for c in df.columns]) for t, df in extracts.items()}
    return ingest.load_sources(spark, extracts, versions, target, load_time, seed_ledger=src.raw_load_meta)


# Columns that other jobs read as numbers; all others stay text.
CSV_TYPES = {("clinical_notes", "note_id"): "bigint"}


def import_csv_extracts(spark: SparkSession, csv_dir: str, data_dir: str, tables: tuple[str, ...] = SOURCE_TABLES,
                        single_line: tuple[str, ...] = ()) -> DataFrame:
    """Turn landed CSV extracts (``<table>.csv``, a file or a folder) into the tables that every job reads.

    Files are read as ``csv_scan`` tells, so neither their number nor the order of
    their columns matters. ``data_dir`` must not hold the tables yet. Files of
    tables in ``single_line`` are split across tasks; a line break inside one of
    their values stops the import. Returns a profile of what was written, to be
    compared with the sender's figures: rows, values, distinct values and
    characters of every column.
    """
    for table in tables:
        extract = csv_scan(spark, f"{csv_dir.rstrip('/')}/{table}.csv", multiline=table not in single_line)
        types = {c: F.col(f"`{c}`").cast(CSV_TYPES[table, c]) for c in extract.columns if (table, c) in CSV_TYPES}
        extract.withColumns(types).write.parquet(table_path(data_dir, table))
    src = Sources(spark, data_dir)
    return reduce(DataFrame.unionByName, [profiles.value_profile(src.table(t), t) for t in tables])


def publish_if_valid(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                     hours: int = 24) -> DataFrame:
    """Run the blocking source checks, and build the warehouse only if none fails."""
    src = Sources(spark, data_dir)
    empty = checks.check_not_empty({t: src.table(t) for t in SOURCE_TABLES})
    stale = checks.check_source_age(src.raw_load_meta, SOURCE_TABLES, as_of, hours)
    counts = {"sources_not_empty": empty.count(), "source_freshness": stale.count()}
    failed = any(v > 0 for v in counts.values())
    if not failed:
        build_warehouse(spark, data_dir, Settings(as_of=as_of), Warehouse.for_dataset(spark, data_dir))
    rows = [(k, v, v > 0) for k, v in counts.items()]
    rows.append(("publish", sum(counts.values()), failed))
    return spark.createDataFrame(rows, "check_name string, violations bigint, blocking_failed boolean")
