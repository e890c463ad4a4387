"""Approximate marts stay within their stated error against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from edstar.operators import marts
from edstar.plans.models import EdModels


def test_quantiles_and_distinct_patients_within_bounds(spark, data_dir):
    labelled = EdModels(spark, data_dir).labelled_encounters
    label = F.coalesce("description", F.lit("Not Specified")).alias("presenting_condition")
    exact = {}
    for r in labelled.select(label, "los_minute", "patient_id").collect():
        exact.setdefault(r.presenting_condition, []).append((r.los_minute, r.patient_id))
    q = {r.presenting_condition: r for r in marts.approx_los_quantiles_by_condition(labelled).collect()}
    d = {r.presenting_condition: r.patients for r in marts.approx_distinct_patients_by_condition(labelled).collect()}
    assert set(q) == set(exact) == set(d)
    for group, rows in exact.items():
        values = sorted(v for v, _ in rows)
        n = len(values)
        assert q[group].encounter_count == n
        for frac, got in [(0.5, q[group].median_los), (0.9, q[group].p90_los)]:
            target = math.ceil(frac * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
        true_patients = len({p for _, p in rows if p is not None})
        allowed = 2 if true_patients < 40 else 0.05 * true_patients
        assert abs(d[group] - true_patients) <= allowed


def _check_outliers(labelled, got_rows, factor, min_encounters):
    label = F.coalesce("description", F.lit("Not Specified")).alias("presenting_condition")
    groups = {}
    for r in labelled.where("encntr_id is not null and los_minute is not null") \
            .select(label, "encntr_id", "los_minute").collect():
        groups.setdefault(r.presenting_condition, []).append((r.encntr_id, r.los_minute))
    thresholds = {}
    for r in got_rows:
        assert thresholds.setdefault(r.presenting_condition, r.p90_los) == r.p90_los
    judged = {g for g, rows in groups.items() if len(rows) >= min_encounters}
    assert set(thresholds) <= judged
    for group in judged:
        rows = groups[group]
        values = sorted(v for _, v in rows)
        n = len(values)
        want = sorted((e, v) for e, v in rows if group in thresholds and v > factor * thresholds[group])
        got = sorted((r.encntr_id, r.los_minute) for r in got_rows if r.presenting_condition == group)
        assert got == want, group
        if group in thresholds:
            target = math.ceil(0.9 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == thresholds[group]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
            assert all(r.encounter_count == n for r in got_rows if r.presenting_condition == group)


def test_stay_outliers_exact_for_their_threshold(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        labelled = EdModels(spark, folder).labelled_encounters
        rows = marts.stay_outliers_by_condition(labelled, factor=2.0, min_encounters=10).collect()
        _check_outliers(labelled, rows, 2.0, 10)


def test_stay_outliers_hot_group_nulls_and_zero_percentile(spark):
    # Made-up stays: one hot condition, a group of NULL descriptions, a group
    # whose stays are nearly all zero minutes, and a group too small to judge.
    rows = [(f"h{i}", "p", "Hot", float(10 + i % 7)) for i in range(300)] + [("h-long", "p", "Hot", 500.0)]
    rows += [(f"n{i}", "q", None, 30.0) for i in range(12)] + [("n-long", "q", None, 61.0)]
    rows += [(f"z{i}", "r", "Zero", 0.0) for i in range(20)] + [("z-long", "r", "Zero", 5.0)]
    rows += [("s1", "s", "Small", 1.0), ("s2", "s", "Small", 100.0)]
    labelled = spark.createDataFrame(rows, "encntr_id string, patient_id string, description string, "
                                           "los_minute double").withColumn("enc_start_dt", F.lit(None)
                                                                            .cast("timestamp_ntz"))
    got = marts.stay_outliers_by_condition(labelled, factor=2.0, min_encounters=10).collect()
    _check_outliers(labelled, got, 2.0, 10)
    ids = {r.encntr_id for r in got}
    assert {"h-long", "n-long", "z-long"} <= ids and not ids & {"s1", "s2"}
    assert [r.stay_ratio for r in got if r.encntr_id == "z-long"] == [None]
