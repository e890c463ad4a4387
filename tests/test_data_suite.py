"""The data-test suite reports the same violations as the individual checks."""

from __future__ import annotations

from edstar.plans import warehouse_jobs as W
from edstar.plans.models import EdModels
from edstar.settings import SOURCE_TABLES

CLEAN = ("int_encounters_ed", "int_encounters_ed_distinct_schema_change")
LINKS = ("int_conditions_from_encounters_ed", "fct_encounter_condition_relation")
DECLARED = {
    *((table, "row_count_not_zero") for table in SOURCE_TABLES),
    ("stg_conditions", "source_freshness"), ("stg_encounters_ed", "source_freshness"),
    *((model, test) for model in CLEAN for test in (
        "not_null:encntr_id", "not_null:enc_start_dt", "date_not_in_future:enc_start_dt",
        "date_not_in_future:enc_end_dt", "start_before_end")),
    *((model, test) for model in LINKS for test in ("not_null:encntr_id", "not_null:con_snomed_cd")),
    ("dim_patients", "not_null:patient_id"), ("dim_patients", "unique:patient_id"),
    ("dim_conditions_all", "not_null:sctid"), ("dim_conditions_all", "unique:sctid"),
    ("dim_conditions_all", "not_null:description"), ("dim_conditions_all", "unique:description"),
    ("fct_encounters_ed_all", "not_null:encntr_id"), ("fct_encounters_ed_all", "unique:encntr_id"),
    ("fct_encounters_ed_all", "start_before_end"),
}


def test_suite_agrees_with_individual_checks(spark, data_dir):
    suite = {(r.model, r.test_name): r.violations for r in W.data_test_suite(spark, data_dir).collect()}
    rules = {key for key in suite if not key[1].startswith("freshness_")}
    assert rules == DECLARED
    assert suite[("fct_encounters_ed_all", "unique:encntr_id")] == W.check_fact_unique(spark, data_dir).count()
    nulls = W.check_fact_not_null(spark, data_dir).where("column_name = 'encntr_id'").count()
    assert suite[("fct_encounters_ed_all", "not_null:encntr_id")] == nulls
    models = EdModels(spark, data_dir)
    for name in LINKS:
        df = getattr(models, name)
        assert suite[(name, "not_null:con_snomed_cd")] == df.where("con_snomed_cd is null").count()
    stale = sum(v for (model, test), v in suite.items() if test.startswith("freshness_"))
    assert stale == W.source_freshness_check(spark, data_dir).count()
    empty = sum(v for (model, test), v in suite.items() if test == "row_count_not_zero")
    assert empty == W.check_sources_not_empty(spark, data_dir).count()
    activity = sum(v for (model, test), v in suite.items() if test == "source_freshness")
    assert activity == W.check_activity_advanced(spark, data_dir).count()
    before = sum(v for (model, test), v in suite.items() if test == "start_before_end")
    assert before == W.check_start_before_end(spark, data_dir).count()
