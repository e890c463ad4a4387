"""Ledger-driven loading: versions A, A, B, A; schema guard; freshness; file arrivals."""

from __future__ import annotations

import datetime as dt
import os

from edstar.operators import checks
from edstar.plans import ingest_jobs, warehouse_jobs
from edstar.sources import csv as csv_source
from edstar.sources import ingest
from edstar.sources.tables import Warehouse

T0 = dt.datetime(2024, 7, 1)


def test_versions_load_skip_load_load(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "raw"))
    df = spark.createDataFrame([("1", "a"), ("1", "a")], "id string, name string")
    statuses = []
    for i, version in enumerate(["A", "A", "B", "A"]):
        out = ingest.load_sources(spark, {"patients": df}, {"patients": version}, wh, T0 + dt.timedelta(hours=i))
        r = out.collect()[0]
        statuses.append((r.status, r.row_count))
    assert statuses == [("loaded", 2), ("skipped", None), ("loaded", 2), ("loaded", 2)]
    ledger = wh.read("_raw_load_meta")
    assert ledger.count() == 3
    latest = ingest.latest_load_version(ledger).collect()[0]
    assert (latest.etag, latest.loads) == ("A", 3)


def test_schema_guard_rejects_added_column_only(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "raw"))
    base = spark.createDataFrame([("1", "a")], "id string, name string")
    ingest.load_sources(spark, {"t": base}, {"t": "v1"}, wh, T0)
    added = spark.createDataFrame([("1", "a", "x")], "id string, name string, extra string")
    dropped = spark.createDataFrame([("1",)], "id string")
    r1 = ingest.load_sources(spark, {"t": added}, {"t": "v2"}, wh, T0).collect()[0]
    r2 = ingest.load_sources(spark, {"t": dropped}, {"t": "v3"}, wh, T0).collect()[0]
    assert r1.status == "rejected" and r2.status == "loaded"


def test_changed_sources_and_ties(spark):
    ledger = spark.createDataFrame(
        [(T0, "a", "v1"), (T0, "a", "v2"), (T0 - dt.timedelta(days=1), "b", "old")],
        "load_time timestamp_ntz, table_name string, etag string")
    incoming = spark.createDataFrame([("a", "v2"), ("b", "new"), ("c", "x")], "table_name string, version string")
    got = {tuple(r) for r in ingest.changed_sources(incoming, ledger).collect()}
    assert got == {("b", "new", "old"), ("c", "x", None)}


def test_freshness_limit_is_inclusive(spark):
    ledger = spark.createDataFrame(
        [(T0 - dt.timedelta(hours=24), "a", "e"), (T0 - dt.timedelta(hours=25), "b", "e")],
        "load_time timestamp_ntz, table_name string, etag string")
    got = {r.table_name: r.age_hours for r in checks.check_source_age(ledger, ("a", "b", "c"), T0).collect()}
    assert got == {"b": 25.0, "c": None}


def test_csv_scan_quoted_newline_and_header_only(spark, scratch_dir):
    path = os.path.join(scratch_dir, "notes.csv")
    with open(path, "w") as fh:
        # Made-up extract rows for the test.
        fh.write('NOTE_ID,NOTE_TEXT\n1,"line one\nline ""two"""\n')
    df = csv_source.csv_scan(spark, path, multiline=True)
    assert df.columns == ["note_id", "note_text"]
    assert [tuple(r) for r in df.collect()] == [("1", 'line one\nline "two"')]
    empty = os.path.join(scratch_dir, "empty.csv")
    with open(empty, "w") as fh:
        fh.write("ID,NAME\n")
    got = checks.check_not_empty({"empty": csv_source.csv_scan(spark, empty)}).collect()
    assert [(r.table_name, r.row_count) for r in got] == [("empty", 0)]


def test_file_arrivals_statuses(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    spark.createDataFrame([(1,)], "x int").coalesce(1).write.parquet(os.path.join(folder, "tmp"))
    part = [f for f in os.listdir(os.path.join(folder, "tmp")) if f.endswith(".parquet")][0]
    os.rename(os.path.join(folder, "tmp", part), os.path.join(folder, "patients.parquet"))
    files = ingest.landed_files(spark, folder)
    version = files.collect()[0].version
    ledger = spark.createDataFrame([(T0, "patients", version), (T0, "conditions", "z")],
                                   "load_time timestamp_ntz, table_name string, etag string")
    got = {r.table_name: r.status for r in ingest.file_arrivals(files, ledger).collect()}
    assert got == {"patients": "unchanged", "conditions": "missing"}
    other = spark.createDataFrame([(T0, "patients", "old")], "load_time timestamp_ntz, table_name string, etag string")
    assert ingest.file_arrivals(files, other).collect()[0].status == "changed"


def test_csv_extracts_feed_every_job(spark, small_dir, scratch_dir):
    tables = ("encounters", "encounters_schema_change_batch", "conditions")
    csv_dir, data_dir = os.path.join(scratch_dir, "csv"), os.path.join(scratch_dir, "tables")
    for t in tables:
        rows = spark.read.parquet(os.path.join(small_dir, f"{t}.parquet"))
        (rows.toDF(*[c.upper() for c in rows.columns]).write.option("header", True).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(os.path.join(csv_dir, f"{t}.csv")))
    counts = {r.table_name: r.row_count for r in ingest_jobs.import_csv_extracts(spark, csv_dir, data_dir, tables).collect()}
    assert counts == {t: spark.read.parquet(os.path.join(small_dir, f"{t}.parquet")).count() for t in tables}
    got, want = (warehouse_jobs.avg_los_by_condition(spark, d).collect() for d in (data_dir, small_dir))
    assert got == want and want
