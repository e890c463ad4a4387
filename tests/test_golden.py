"""A small hand-built dataset sitting on the boundaries of both marts.

All rows are made up for the test. An id n stands for a UUID ending in n.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from edstar.plans import warehouse_jobs as W
from edstar.plans.models import EdModels
from edstar.settings import Settings


def uid(n: int) -> str:
    return f"00000000-0000-4000-8000-{n:012d}"


def ms(text: str) -> str:
    t = dt.datetime.fromisoformat(text)
    return str(int((t - dt.datetime(1970, 1, 1)).total_seconds() * 1000))


ENC_COLS = ("id start stop patient organization provider payer encounterclass code description "
            "base_encounter_cost total_claim_cost payer_coverage reasoncode reasondescription").split()


def enc(i, p, start, stop, reason=None, desc=None, cls="emergency"):
    row = dict.fromkeys(ENC_COLS)
    row.update(id=uid(i), patient=uid(p), start=start, stop=stop, encounterclass=cls,
               reasoncode=reason, reasondescription=desc)
    return tuple(row[c] for c in ENC_COLS)


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("golden"))
    main = [
        enc(1, 1, "2024-01-10T10:00:00Z", "2024-01-10T11:00:00Z", "100.0", "Asthma (disorder)"),
        enc(1, 1, "2024-01-10T10:00:00Z", "2024-01-10T11:00:00Z", "100.0", "Asthma (disorder)"),
        enc(2, 1, "2024-02-10T10:00:00Z", "2024-02-10T10:30:30Z"),
        enc(3, 1, "2024-03-10T10:00:00Z", "2024-03-10T09:00:00Z"),
        enc(4, 2, "2024-04-01T00:00:00Z", "2024-04-06T00:00:00Z", "200", "Fracture"),
        enc(5, 2, "2024-05-01T00:00:00Z", "2024-05-06T00:00:01Z"),
        enc(6, 2, "2024-06-01T10:00:00Z", "2024-06-01T11:00:00Z", cls="wellness"),
        enc(7, 2, "2024-08-01T10:00:00Z", "2024-08-01T11:00:00Z"),
        enc(8, 2, "2024-06-02T10:00:00Z", None),
    ]
    spark.createDataFrame(main, ", ".join(f"{c} string" for c in ENC_COLS)).write.parquet(
        os.path.join(d, "encounters.parquet"))
    legacy_cols = [c if c != "encounterclass" else "encounter_type" for c in ENC_COLS] + ["source_system"]
    legacy = []
    for i, p, s, e, r, ds in [(1, 1, "2024-01-10 10:00:00", "2024-01-10 11:00:00", "100", "Asthma (disorder)"),
                              (3, 1, "2024-03-10 10:00:00", "2024-03-10 12:00:00", None, None),
                              (9, 2, "2023-07-01 00:00:00", "2023-07-01 00:45:00", "100", "Asthma (disorder)")]:
        row = list(enc(i, p, ms(s), ms(e), r, ds)) + ["legacy_pas"]
        legacy.append(tuple(row))
    spark.createDataFrame(legacy, ", ".join(f"{c} string" for c in legacy_cols)).write.parquet(
        os.path.join(d, "encounters_schema_change_batch.parquet"))
    conds = [("2024-01-01", None, uid(1), uid(1), "100", "Asthma"),
             ("2024-01-10", "2024-01-10", uid(1), uid(1), "200", "Fracture"),
             ("2024-02-11", None, uid(1), uid(2), "300", "Sepsis")]
    spark.createDataFrame(conds, "start string, stop string, patient string, encounter string, code string, "
                                 "description string").write.parquet(os.path.join(d, "conditions.parquet"))
    pat_cols = "id birthdate deathdate ssn first last maiden gender birthplace address city state county zip".split()
    pats = [(uid(1), "1980-01-02", None, "999-00-0001", "Ada12", "Stone7", None, "F", None, "1 Elm Road",
             None, None, None, None),
            (uid(1), "1980-01-03 00:00:00", None, "999-00-0001", "Ada1234", "Stone789", None, "F", None,
             "999 Duplicate Street", None, None, None, None),
            (uid(2), "1990-05-05", None, "XX-12", "Bo3", "Reed", None, "M", None, "2 Oak Road",
             None, None, None, None)]
    spark.createDataFrame(pats, ", ".join(f"{c} string" for c in pat_cols)).write.parquet(
        os.path.join(d, "patients.parquet"))
    return d


def test_flagship_mart(spark, golden_dir):
    got = {r.presenting_condition: (r.encounter_count, r.average_los)
           for r in W.avg_los_by_condition(spark, golden_dir).collect()}
    assert got == {"Fracture": (2, 3630), "Not Specified": (2, 76), "Asthma": (2, 53)}


def test_flagship_mart_with_end_from_start(spark, golden_dir):
    m = EdModels(spark, golden_dir, legacy_end_from="start")
    got = {r.presenting_condition: r.average_los for r in m.mart_avg_los_ed_per_pc.collect()}
    assert got == {"Fracture": 3630, "Not Specified": 16, "Asthma": 30}


def test_model_row_counts(spark, golden_dir):
    m = EdModels(spark, golden_dir)
    assert m.int_encounters_ed_dqflagged.where("feed = 'main'").count() == 4
    assert m.fct_encounters_ed_all.count() == 5
    assert m.fct_encounter_condition_relation.count() == 4


@pytest.mark.parametrize("min_visits, expected", [(2, {uid(1), uid(2)}), (3, {uid(1)}), (4, set())])
def test_frequent_attenders(spark, golden_dir, min_visits, expected):
    got = {r.patient_id for r in W.frequent_attenders(spark, golden_dir, min_visits=min_visits).collect()}
    assert got == expected


def test_patient_dimension_prefers_clean_record(spark, golden_dir):
    m = EdModels(spark, golden_dir, Settings())
    rows = {r.patient_id: (r.first_name, r.last_name, r.address) for r in m.dim_patients.collect()}
    assert rows[uid(1)] == ("Ada", "Stone", "1 Elm Road")
    assert rows[uid(2)][0] == "Bo"
    reasons = {r.dq_reason for r in m.int_patients_dqflagged.collect()}
    assert reasons == {"migration_duplicate", "invalid_ssn"}
