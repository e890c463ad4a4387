"""Tables as files or folders, versions of published tables, and results that belong to one run."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from edstar.operators import checks, marts
from edstar.plans import assessment_jobs, ingest_jobs, stream_jobs
from edstar.settings import SOURCE_TABLES
from edstar.sources import tables
from edstar.sources.tables import Warehouse


@pytest.fixture(scope="module")
def folder_dir(spark, small_dir, tmp_path_factory) -> str:
    """The smallest extracts, each as a folder of three part files."""
    root = str(tmp_path_factory.mktemp("folders"))
    for name in (*SOURCE_TABLES, "raw_load_meta", "meta_audit", "disease_terms", "code_dictionary"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_streams_read_tables_that_land_as_folders(spark, small_dir, folder_dir):
    for job in (stream_jobs.incremental_encounter_ingest, stream_jobs.streaming_attendance_alerts):
        one, many = _rows(job(spark, small_dir)), _rows(job(spark, folder_dir))
        assert one == many and one


def test_arrivals_and_loads_cover_tables_that_land_as_folders(spark, small_dir, folder_dir):
    def statuses(job, folder):
        return sorted((r.table_name, getattr(r, "status", None), getattr(r, "row_count", None))
                      for r in job(spark, folder).collect())

    for job in (ingest_jobs.file_arrivals, ingest_jobs.changed_sources, ingest_jobs.load_raw_sources):
        assert statuses(job, small_dir) == statuses(job, folder_dir)
    assert len(statuses(ingest_jobs.load_raw_sources, folder_dir)) == len(SOURCE_TABLES)


def test_publishing_keeps_earlier_results_and_bounded_versions(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(tables, "KEPT_VERSIONS", 2)
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    first = wh.publish(spark.range(3), "t")
    second = wh.publish(spark.range(5), "t")
    assert (first.count(), second.count(), wh.read("t").count()) == (3, 5, 5)
    # A write that stopped midway has no success marker and never becomes current.
    os.makedirs(os.path.join(wh.path("t"), "version=99999999999999999999-stopped"))
    assert wh.read("t").count() == 5
    wh.publish(spark.range(7), "t")
    assert wh.read("t").count() == 7 and len(wh.versions("t")) == 2


def test_reconciled_rows_belong_to_their_run(spark, small_dir):
    early, late = dt.datetime(2018, 1, 1), dt.datetime(2024, 7, 1)
    alone = _rows(assessment_jobs.reconcile_feeds(spark, small_dir, early))
    assessment_jobs.reconcile_feeds(spark, small_dir, late)
    assert _rows(assessment_jobs.reconcile_feeds(spark, small_dir, early)) == alone


def test_strangers_under_one_placeholder_id_are_no_return(spark):
    day = dt.datetime(2024, 1, 1)
    hours = [(p, h) for p in ("known", "placeholder") for h in (0, 10)]
    fact = spark.createDataFrame(
        [(f"{p}{h}", p, day + dt.timedelta(hours=h), day + dt.timedelta(hours=h + 1)) for p, h in hours],
        "encntr_id string, patient_id string, enc_start_dt timestamp_ntz, enc_end_dt timestamp_ntz")
    patients = spark.createDataFrame([("known", "Ann", "Lee"), ("placeholder", "Unknown", "Patient")],
                                     "patient_id string, first_name string, last_name string")
    visits = marts.identified(fact, marts.unidentified_patients(patients))
    assert {(r.encntr_id, r.returned) for r in marts.return_visits(visits).collect()} == {("known0", True),
                                                                                          ("known10", False)}


def test_tiny_negative_costs_count(spark):
    df = spark.createDataFrame([("a", "-0.0000001"), ("b", "0"), ("c", "x"), ("d", None)], "id string, cost string")
    assert [r.id for r in checks.check_not_negative(df, ["cost"], "id").collect()] == ["a"]


def test_month_ends_after_the_reporting_time_are_left_out(spark):
    fact = spark.createDataFrame([(str(i), "p", dt.datetime(2024, 6, 1 + i)) for i in range(3)],
                                 "encntr_id string, patient_id string, enc_start_dt timestamp_ntz")
    ends = {r.month_end for r in marts.monthly_frequent_attenders(fact, dt.datetime(2024, 7, 1)).collect()}
    assert ends == {dt.date(2024, 6, 30)}
