"""Encounters matched by patient and time, references that lead nowhere, coded mentions and attendance risk."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

from pyspark.sql import functions as F
from edstar.plans import assessment_jobs, notes_jobs, warehouse_jobs

T0, H = dt.datetime(2024, 1, 1, 12), dt.timedelta(hours=1)
STAGED = "encntr_id string, patient_id string, enc_start_dt timestamp_ntz, enc_end_dt timestamp_ntz, dq_ind int"


def test_codes_of_mentioned_diseases(spark, data_dir):
    def name(text: str) -> str:
        return re.sub(r"\([^()]*\)\s*\Z", "", text).strip().lower()

    codes: dict[str, set[int]] = {}
    for r in warehouse_jobs.code_vocabulary(spark, data_dir).collect():
        if r.code is not None and r.description is not None:
            codes.setdefault(name(r.description), set()).add(r.code)
    mentions = Counter((r.note_id, r.term) for r in notes_jobs.disease_mentions(spark, data_dir).collect())
    want = {(note, term, code, n) for (note, term), n in mentions.items() for code in codes.get(term.lower(), {None})}
    got = [tuple(r) for r in notes_jobs.coded_note_mentions(spark, data_dir).collect()]
    assert len(got) == len(want) and set(got) == want
    assert any(code is None for _, _, code, _ in want) and any(code for _, _, code, _ in want)
    # The other note reports follow from the same mentions and extractions.
    notes = {r.note_id for r in spark.read.parquet(f"{data_dir}/clinical_notes.parquet").collect()}
    without = {r.note_id for r in notes_jobs.notes_without_mention(spark, data_dir).collect()}
    assert without and notes - {note for note, _ in mentions} <= without
    counts = {r[0]: r[1] for r in notes_jobs.primary_disorder_counts(spark, data_dir).collect()}
    found = notes_jobs.primary_disorder_extraction(spark, data_dir).collect()
    assert counts == Counter(r.primary_disorder for r in found)


def test_risk_ranks_patients_and_ignores_what_follows(spark, data_dir, scratch_dir):
    cutoff = dt.datetime(2023, 7, 1)
    rows = warehouse_jobs.attender_risk(spark, data_dir, cutoff).collect()
    often, others = ([r.risk for r in rows if r.frequent is f] for f in (True, False))
    assert len(often) >= 10 and all(0 <= r.risk <= 1 for r in rows)
    assert all(r.frequent == (r.visits_after >= 3) and r.visits_before > 0 for r in rows)
    wins = sum((a > b) + (a == b) / 2 for a in often for b in others)
    assert wins / len(often) / len(others) >= 0.8
    for table in ("patients", "encounters_schema_change_batch", "conditions"):
        spark.read.parquet(f"{data_dir}/{table}.parquet").write.parquet(f"{scratch_dir}/{table}.parquet")
    # Later visits vanish, or move to another patient.
    late = F.col("start") >= "2023-07-01"
    visits = spark.read.parquet(f"{data_dir}/encounters.parquet").where(~late | F.col("start").isNull() | (F.crc32("id") % 2 == 0))
    visits = visits.withColumn("patient", F.when(late, F.lit(rows[0].patient_id)).otherwise(F.col("patient")))
    visits.write.parquet(f"{scratch_dir}/encounters.parquet")
    changed = {r.patient_id: r for r in warehouse_jobs.attender_risk(spark, scratch_dir, cutoff).collect()}
    assert {r.patient_id: r.risk for r in rows} == {p: r.risk for p, r in changed.items()}
    assert sum(r.visits_after for r in rows) > sum(r.visits_after for p, r in changed.items() if p != rows[0].patient_id)


def test_column_and_schema_reports(spark, data_dir):
    main, batch = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("encounters", "encounters_schema_change_batch"))
    got = {(r.table_name, r.column_name): (r.data_type, r.non_null, r.total_rows)
           for r in assessment_jobs.column_profile(spark, data_dir, ("encounters",)).collect()}
    rows = main.collect()
    assert got == {("encounters", c): ("string", sum(r[c] is not None for r in rows), len(rows)) for c in main.columns}
    found = {r.column_name: r for r in assessment_jobs.feed_schema_comparison(spark, data_dir).collect()}
    assert {c for c, r in found.items() if r.in_main} == set(main.columns)
    assert {c for c, r in found.items() if r.in_batch} == set(batch.columns)
    assert found["encounterclass"].main_values == sorted({r.encounterclass for r in rows} - {None})
    assert found["encounter_type"].batch_values == sorted({r.encounter_type for r in batch.collect()} - {None})
