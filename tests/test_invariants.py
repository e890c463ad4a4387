"""Invariants: duplicated input changes no mart; staging splits into clean and quarantined rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from edstar.operators import warehouse
from edstar.plans import warehouse_jobs as W
from edstar.plans.models import EdModels

TABLES = ["patients", "encounters", "encounters_schema_change_batch", "conditions"]


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_duplicated_and_repartitioned_input_changes_no_mart(spark, small_dir, scratch_dir):
    for t in TABLES:
        df = spark.read.parquet(os.path.join(small_dir, f"{t}.parquet"))
        df.unionByName(df).repartition(3).write.parquet(os.path.join(scratch_dir, f"{t}.parquet"))
    for job in (W.avg_los_by_condition, W.frequent_attenders, W.rolling_attenders, W.monthly_frequent_attenders,
                W.los_by_condition_and_year):
        assert _rows(job(spark, small_dir)) == _rows(job(spark, scratch_dir)), job.__name__


def test_staging_splits_into_clean_and_quarantined(spark, data_dir):
    m = EdModels(spark, data_dir)
    staged = m.stg_encounters_ed
    flagged = m.int_encounters_ed_dqflagged.where("feed = 'main'")
    assert staged.where("dq_ind = 0").count() + flagged.count() == staged.count()
    assert staged.where("dq_ind = 1 and dq_reason is null or dq_ind = 0 and dq_reason is not null").count() == 0


def test_condition_dimension_ties_and_null_codes(spark):
    vocab = spark.createDataFrame(
        [(1, "bb"), (1, "ab"), (1, "abc"), (2, None), (2, "z"), (3, None), (None, "x")],
        "code bigint, description string")
    got = {r.sctid: r.description for r in warehouse.condition_dimension(vocab, dt.datetime(2024, 7, 1)).collect()}
    assert got == {1: "ab", 2: "z", 3: None}
