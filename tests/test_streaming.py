"""Streaming jobs give the batch result whatever the batch boundaries, arrival order or restarts."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from edstar.operators import marts, staging, warehouse
from edstar.sources.tables import Warehouse
from edstar.streaming import encounters as streams


def _land(spark, data_dir: str, landing: str, parts: int) -> list[str]:
    """Split the extract into ``parts`` files, late rows shuffled across them."""
    raw = spark.read.parquet(os.path.join(data_dir, "encounters.parquet"))
    keyed = raw.withColumn("__part", F.abs(F.xxhash64(*raw.columns)) % parts)
    paths = []
    for p in range(parts):
        path = os.path.join(landing, f"part{p}")
        keyed.where(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_batch(spark, src: str, landing: str, i: int) -> None:
    df = spark.read.parquet(src)
    df.coalesce(1).write.parquet(os.path.join(landing, f"tmp{i}"))
    part = [f for f in os.listdir(os.path.join(landing, f"tmp{i}")) if f.endswith(".parquet")][0]
    os.rename(os.path.join(landing, f"tmp{i}", part), os.path.join(landing, "in", f"encounters_{i}.parquet"))


def _counter(df):
    return Counter(tuple(r) for r in df.collect())


def test_ingest_and_alerts_survive_restarts(spark, data_dir, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(os.path.join(landing, "in"))
    parts = _land(spark, data_dir, os.path.join(scratch_dir, "parts"), 4)
    wh = Warehouse(spark, os.path.join(scratch_dir, "tables"))
    ingest_ckpt = os.path.join(scratch_dir, "ckpt_ingest")
    alert_ckpt = os.path.join(scratch_dir, "ckpt_alerts")
    folder = os.path.join(landing, "in")

    # First run sees two files, then stops; the second run resumes and sees the rest.
    for i in (0, 1):
        _move_batch(spark, parts[i], landing, i)
    stream = streams.read_extract_stream(spark, folder, "encounters_*.parquet", 1)
    streams.incremental_encounter_ingest(stream, wh, ingest_ckpt)
    streams.streaming_attendance_alerts(streams.read_extract_stream(spark, folder, "encounters_*.parquet", 1),
                                        Warehouse(spark, os.path.join(scratch_dir, "alerts")), alert_ckpt)
    for i in (2, 3):
        _move_batch(spark, parts[i], landing, i)
    staged = streams.incremental_encounter_ingest(
        streams.read_extract_stream(spark, folder, "encounters_*.parquet", 1), wh, ingest_ckpt)
    alerts = streams.streaming_attendance_alerts(
        streams.read_extract_stream(spark, folder, "encounters_*.parquet", 1),
        Warehouse(spark, os.path.join(scratch_dir, "alerts")), alert_ckpt)
    # A third run with nothing new changes nothing.
    again = streams.incremental_encounter_ingest(
        streams.read_extract_stream(spark, folder, "encounters_*.parquet", 1), wh, ingest_ckpt)

    raw = spark.read.parquet(os.path.join(data_dir, "encounters.parquet"))
    batch_staged = staging.stage_encounters(raw).select(*streams.STAGED_COLUMNS)
    assert _counter(staged) == _counter(batch_staged)
    assert _counter(again) == _counter(batch_staged)
    flagged = streams.read_staged(wh, "int_encounters_ed_dqflagged")
    assert _counter(flagged) == _counter(batch_staged.where("dq_ind = 1"))

    visits = warehouse.clean_encounters(staging.stage_encounters(raw)).where("patient_id is not null")
    counted = marts.rolling_visit_counts(visits.withColumn("visit_date", F.to_date("enc_start_dt")))
    expected = counted.where("visits_12m >= 3").select("encntr_id", "patient_id", "visit_date", "visits_12m")
    assert _counter(alerts) == _counter(expected)
    assert sum(_counter(alerts).values()) > 0
