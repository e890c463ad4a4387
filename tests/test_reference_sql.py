"""Each query with reference SQL must return the same rows as DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb
import pytest

from edstar.plans import assessment_jobs, ingest_jobs, notes_jobs, warehouse_jobs
from edstar.plans.reference_sql import ORACLES

PLAN_MODULES = [warehouse_jobs, assessment_jobs, ingest_jobs, notes_jobs]


def job(name: str):
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck_rows(data_dir: str, sql: str, columns: list[str]) -> Counter:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    got_cols = rel.columns
    rows = rel.fetchall()
    idx = [got_cols.index(c) for c in columns]
    return Counter(tuple(norm(r[i]) for i in idx) for r in rows)


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = job(name)(spark, data_dir)
    expected = duck_rows(data_dir, ORACLES[name], df.columns)
    got = spark_rows(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{name}: {sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")


BUILD_TABLE_QUERIES = {
    "stg_patients": "stage_patients", "stg_encounters_ed": "stage_encounters",
    "stg_encounters_ed_schema_change": "stage_legacy_encounters", "stg_conditions": "stage_conditions",
    "int_encounters_ed_dqflagged": "quarantine_encounters", "int_patients_dqflagged": "flagged_patients",
    "int_conditions_dqflagged": "flagged_conditions", "dim_patients": "patient_dimension",
    "dim_conditions_all": "condition_dimension", "fct_encounters_ed_all": "encounter_fact",
    "fct_encounter_condition_relation": "encounter_condition_bridge",
    "mart_avg_los_ed_per_pc": "avg_los_by_condition", "mart_12m_frequent_ed_attenders": "frequent_attenders",
    "_meta_audit": "audit_snapshot",
}


def test_warehouse_build_counts_match_reference(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = {r.table_name: r.row_count for r in warehouse_jobs.ed_warehouse_build(spark, data_dir).collect()}
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    want = {t: con.sql(f"SELECT count(*) FROM ({ORACLES[q]})").fetchall()[0][0] for t, q in BUILD_TABLE_QUERIES.items()}
    assert got == want
    again = {r.table_name: r.row_count for r in warehouse_jobs.ed_warehouse_build(spark, data_dir).collect()}
    assert again == want
