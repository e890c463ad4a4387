"""Silent days, audit history and publishing, on small made-up extracts."""

from __future__ import annotations

import datetime as dt

from edstar.operators import checks
from edstar.plans import ingest_jobs, warehouse_jobs
from edstar.plans.models import EdModels
from edstar.settings import SOURCE_TABLES, Settings
from edstar.sources.tables import Warehouse

D = dt.date


def test_silence_is_counted_from_the_last_active_day(spark):
    dates = ["2024-06-20", "2024-06-20", "2024-06-20T10:00:00Z", "2024-06-28 23:59:59", "2024-07-01", "2024-06-31", None, "soon"]
    rows = spark.createDataFrame([(d, None, "x") for d in dates] + [("2024-06-20", "x", None)],
                                 "start string, a string, b string")
    got = {(r.table_name, r.activity_date): (r.record_count, r.silent_days)
           for r in checks.daily_activity({"t": (rows, "start"), "none": (rows.where("start = 'soon'"), "start")}).collect()}
    # Equal rows count once; NULLs in other columns make them differ.
    want = {("t", D(2024, 6, 20 + i)): (0, i) for i in range(8)} | {("t", D(2024, 6, 20)): (3, 0)}
    want |= {("t", D(2024, 6, 28)): (1, 0), ("t", D(2024, 6, 29)): (0, 1), ("t", D(2024, 6, 30)): (0, 2)}
    assert got == want | {("none", D(2024, 6, 30)): (0, None)}


def test_runs_are_compared_with_the_run_before(spark, scratch_dir):
    def day(i: int) -> str:
        return f"00000000-0000-0000-0000-{i:012d}"

    times = ["2024-06-10T08:00:00Z", "2024-07-20T08:00:00Z"]
    visits = [(day(i), t, t, day(1), "emergency", None, None) for i, t in enumerate(times)]
    tables = {
        "encounters": (visits, "id string, start string, stop string, patient string, encounterclass string, "
                               "reasoncode string, reasondescription string"),
        "encounters_schema_change_batch": ([], "id string, start string, stop string, patient string, encounter_type string, "
                                               "reasoncode string, reasondescription string, source_system string"),
        "conditions": ([("2024-06-01", None, day(1), day(0), "5", "flu")],
                       "start string, stop string, patient string, encounter string, code string, description string"),
        "meta_audit": ([("stg_encounters_ed", dt.datetime(2024, 6, 30), 1)],
                       "model string, max_dt_tm timestamp_ntz, row_count bigint")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    runs = tuple(dt.datetime(2024, m, 1) for m in (8, 7, 9, 8))
    store = Warehouse(spark, f"{scratch_dir}/history")
    first = {(r.run_date.month, r.model): r for r in warehouse_jobs.audit_run_history(spark, scratch_dir, runs, store).collect()}
    assert len(first) == 9
    # July is behind the landed snapshot, August has a new visit, and September has none.
    assert [first[m, "stg_encounters_ed"].stale for m in (7, 8, 9)] == [True, False, True]
    assert [first[m, "stg_conditions"].stale for m in (7, 8, 9)] == [False, True, True]
    assert first[7, "stg_conditions"].previous_max_dt_tm is None
    assert not any(r.stale or r.max_dt_tm for (_, model), r in first.items() if model.endswith("schema_change"))
    # A repeated run replaces its record and is still compared with the one before it.
    again = warehouse_jobs.audit_run_history(spark, scratch_dir, runs[:1], store).collect()
    assert {(r.model, r.max_dt_tm, r.previous_max_dt_tm, r.stale) for r in again} == {
        (r.model, r.max_dt_tm, r.previous_max_dt_tm, r.stale) for (m, _), r in first.items() if m == 8}
    assert store.read("_meta_audit").count() == 9


def test_all_run_dates_share_one_pass_over_the_extracts(spark, scratch_dir):
    ids = [f"00000000-0000-0000-0000-{i:012d}" for i in range(5)]
    # Made-up rows: repeated ones, missing ids and times, and visits that a later run still finds too long.
    visits = [(ids[0], "2024-06-10T08:00:00Z", "2024-06-10T09:00:00Z"), (ids[0], "2024-06-10T08:00:00Z", "2024-06-10T09:00:00Z"),
              (ids[1], "2024-06-30T23:00:00Z", "2024-07-01T01:00:00Z"), (ids[2], "2024-07-02T08:00:00Z", "2024-07-20T08:00:00Z"),
              (ids[3], None, "2024-07-02T08:00:00Z"), (None, "2024-07-03T08:00:00Z", "2024-07-03T09:00:00Z"), ("x", "soon", "")]
    tables = {
        "encounters": ([(*v, ids[4], "emergency", None, None) for v in visits],
                       "id string, start string, stop string, patient string, encounterclass string, reasoncode string, "
                       "reasondescription string"),
        "encounters_schema_change_batch": ([(ids[0], "1500000000000", None, None, "emergency", None, None, "old")] * 2,
                                           "id string, start string, stop string, patient string, encounter_type string, "
                                           "reasoncode string, reasondescription string, source_system string"),
        "conditions": ([("2024-07-15", None, None, ids[1], "5", "flu"), (None, None, None, ids[1], "5", None)],
                       "start string, stop string, patient string, encounter string, code string, description string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    runs = [dt.datetime(2024, m, 1) for m in (5, 7, 8)]
    got = warehouse_jobs.run_snapshots(EdModels(spark, scratch_dir, share=False), runs)
    assert got._jdf.queryExecution().executedPlan().toString().count("FileScan") == len(tables)
    alone = {run: EdModels(spark, scratch_dir, Settings(as_of=run), share=False).meta_audit_snapshot for run in runs}
    want = sorted((run, r.model, str(r.max_dt_tm), r.row_count) for run, one in alone.items() for r in one.collect())
    assert sorted((r.run_date, r.model, str(r.max_dt_tm), r.row_count) for r in got.collect()) == want
    assert [n for _, model, _, n in want if model == "stg_encounters_ed"] == [0, 1, 2]


def test_publishing_waits_for_fresh_sources(spark, small_dir, scratch_dir):
    for table in [*SOURCE_TABLES, "meta_audit"]:
        spark.read.parquet(f"{small_dir}/{table}.parquet").write.parquet(f"{scratch_dir}/{table}.parquet")
    as_of = dt.datetime(2024, 7, 1)
    wh = Warehouse.for_dataset(spark, scratch_dir)
    for age, published in ((30, False), (2, True)):
        loads = [(as_of - dt.timedelta(hours=age if t == "patients" else 1), t, "v") for t in SOURCE_TABLES]
        (spark.createDataFrame(loads, "load_time timestamp_ntz, table_name string, etag string")
         .write.mode("overwrite").parquet(f"{scratch_dir}/raw_load_meta.parquet"))
        got = {r.check_name: (r.violations, r.blocking_failed) for r in
               ingest_jobs.publish_if_valid(spark, scratch_dir, as_of).collect()}
        late = (int(not published), not published)
        assert got == {"sources_not_empty": (0, False), "source_freshness": late, "publish": late}
        assert (wh.try_read("mart_avg_los_ed_per_pc") is not None) == published
