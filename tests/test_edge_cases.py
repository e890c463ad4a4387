"""Boundary behaviour of scalars, checks, windows, linkage and reconciliation."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import defaultdict

from pyspark.sql import functions as F

from edstar.functions import scalars as S
from edstar.operators import checks, marts, profiles, warehouse
from edstar.plans import warehouse_jobs

T0 = dt.datetime(2024, 7, 1)


def test_long_code_keeps_every_digit(spark):
    df = spark.createDataFrame([("10939881000119105.0",), ("123",), ("12.5",), ("abc",), (None,)], "c string")
    assert [r[0] for r in df.select(S.to_code("c")).collect()] == [10939881000119105, 123, None, None, None]


def test_ssn_trailing_newline_fails(spark):
    # Made-up SSN values for the test.
    df = spark.createDataFrame([("999-00-0001",), ("999-00-0001\n",), ("",), (None,)], "s string")
    assert [r[0] for r in df.select(S.ssn_invalid("s")).collect()] == [False, True, True, False]


def test_timestamps_and_epoch_millis(spark):
    df = spark.createDataFrame([("2024-01-01T10:00:00Z", "1704103200123"), ("2024-02-30 10:00:00", "1.5"),
                                ("2024-01-01 10:00:00", None)], "t string, m string")
    rows = df.select(S.to_utc_timestamp_text("t"), S.from_epoch_millis("m")).collect()
    assert rows[0][0] == dt.datetime(2024, 1, 1, 10) and rows[0][1] == dt.datetime(2024, 1, 1, 10, 0, 0, 123000)
    assert rows[1][0] is None and rows[1][1] is None and rows[2][0] == dt.datetime(2024, 1, 1, 10)


def test_not_negative_exact(spark):
    df = spark.createDataFrame([("a", "-0.3"), ("b", "0"), ("c", None), ("d", "-0"), ("e", "n/a")],
                               "id string, cost string")
    got = [(r.id, float(r.value)) for r in checks.check_not_negative(df, ["cost"], "id").collect()]
    assert got == [("a", -0.3)]


def test_activity_check_cases(spark):
    prev = spark.createDataFrame([("stg_conditions", T0), ("stg_encounters_ed", T0)],
                                 "model string, max_dt_tm timestamp_ntz")
    cur = spark.createDataFrame([("stg_conditions", T0), ("stg_encounters_ed", T0 + dt.timedelta(seconds=1)),
                                 ("stg_other", T0)], "model string, max_dt_tm timestamp_ntz")
    got = [r.model for r in checks.check_activity_advanced(cur, prev).collect()]
    assert got == ["stg_conditions"]
    no_prev = prev.where("false")
    assert checks.check_activity_advanced(cur, no_prev).count() == 0


def test_rolling_window_leap_day_and_brute_force(spark):
    days = [dt.date(2023, 2, 28), dt.date(2024, 2, 28), dt.date(2024, 2, 29)]
    visits = spark.createDataFrame([(f"e{i}", "p", d) for i, d in enumerate(days)],
                                   "encntr_id string, patient_id string, visit_date date")
    got = sorted(r.visits_12m for r in marts.rolling_visit_counts(visits).collect())
    assert got == [1, 2, 3]


def _add_months(d: dt.date, months: int) -> dt.date:
    y, m = divmod(d.month - 1 + months, 12)
    y, m = d.year + y, m + 1
    day = d.day
    while True:
        try:
            return dt.date(y, m, day)
        except ValueError:
            day -= 1


def test_rolling_window_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    rows = [(f"e{i}", f"p{rnd.randint(0, 3)}", dt.date(2022, 1, 1) + dt.timedelta(days=rnd.randint(0, 900)))
            for i in range(300)]
    visits = spark.createDataFrame(rows, "encntr_id string, patient_id string, visit_date date")
    got = {r.encntr_id: r.visits_12m for r in marts.rolling_visit_counts(visits).collect()}
    by_patient = defaultdict(list)
    for _, p, d in rows:
        by_patient[p].append(d)
    for e, p, d in rows:
        lower = _add_months(d, -12)
        assert got[e] == sum(1 for x in by_patient[p] if lower <= x <= d), e


def test_split_address_parts(spark):
    # Made-up birthplaces for the test.
    df = spark.createDataFrame([("1", "Town  State  US"), ("2", "Town   State"), ("3", None), ("4", "A  B  C  D")],
                               "id string, birthplace string")
    got = [tuple(r)[2:] for r in profiles.split_address(df).orderBy("id").collect()]
    assert got == [("Town", "State", "US"), ("Town", "State", None), (None, None, None), ("A", "B", "C")]


def test_exact_ceiling_mean(spark):
    df = spark.createDataFrame([(60_000_000 * 3, 3), (60_000_000 * 3 + 1, 3), (0, 1)], "s long, n long")
    out = df.select(S.exact_ceil_mean(F.col("s").cast("decimal(38,0)"), F.col("n")).alias("c")).collect()
    assert [r.c for r in out] == [1, 2, 0]


def _brute_returns(rows, hours=72):
    out = {}
    for e, p, s, t in rows:
        if p is None or s is None or t is None:
            continue
        later = [s2 for _, p2, s2, t2 in rows if p2 == p and s2 is not None and t2 is not None
                 and t < s2 <= t + dt.timedelta(hours=hours)]
        out[(e, p, s, t)] = min(later) if later else None
    return out


def test_return_visits_boundaries_against_brute_force(spark):
    # Made-up visits: a return exactly 72 hours after discharge (counts), one at the
    # discharge instant (does not), a return crossing three midnights, an earlier
    # arrival the same day, a busy patient with many visits a day, and a NULL patient.
    h = dt.timedelta(hours=1)
    rows = [("a1", "a", T0, T0 + 2 * h), ("a2", "a", T0 + 74 * h, T0 + 75 * h),
            ("b1", "b", T0, T0 + h), ("b2", "b", T0 + h, T0 + 3 * h),
            ("c1", "c", T0 + 23 * h, T0 + 23.5 * h), ("c2", "c", T0 + 95 * h, T0 + 96 * h),
            ("d1", "d", T0 + 10 * h, T0 + 12 * h), ("d2", "d", T0 + 2 * h, T0 + 3 * h),
            ("n1", None, T0, T0 + h), ("n2", None, T0 + 2 * h, T0 + 3 * h)]
    rows += [(f"z{i}", "z", T0 + i * 0.25 * h, T0 + i * 0.25 * h + 0.1 * h) for i in range(200)]
    fact = spark.createDataFrame(rows, "encntr_id string, patient_id string, enc_start_dt timestamp_ntz, "
                                       "enc_end_dt timestamp_ntz")
    got = {(r.encntr_id, r.patient_id, r.enc_start_dt, r.enc_end_dt): r.next_return
           for r in marts.return_visits(fact).collect()}
    assert got == _brute_returns(rows)
    assert got[("a1", "a", T0, T0 + 2 * h)] == T0 + 74 * h
    assert got[("c1", "c", T0 + 23 * h, T0 + 23.5 * h)] == T0 + 95 * h
    assert got[("b1", "b", T0, T0 + h)] is None


def test_hourly_census_against_brute_force(spark):
    # Made-up stays: zero length, inside one hour, across midnight, ending exactly
    # on the hour, a missing departure and an inverted pair (both left out).
    m = dt.timedelta(minutes=1)
    rows = [("a", T0 + 5 * m, T0 + 5 * m), ("b", T0 + 10 * m, T0 + 50 * m),
            ("c", T0 - 30 * m, T0 + 130 * m), ("d", T0 + 60 * m, T0 + 120 * m),
            ("e", T0, None), ("f", T0 + 90 * m, T0)]
    fact = spark.createDataFrame(rows, "encntr_id string, enc_start_dt timestamp_ntz, enc_end_dt timestamp_ntz")
    want = defaultdict(lambda: [0, 0, 0])
    for _, s, e in rows:
        if s is None or e is None or s > e:
            continue
        a, d = s.replace(minute=0), e.replace(minute=0)
        h = a
        while h <= d:
            want[h][0] += 1
            want[h][1] += h == a
            want[h][2] += h == d
            h += dt.timedelta(hours=1)
    got = {r.hour: [r.visits_present, r.arrivals, r.departures] for r in marts.hourly_census(fact).collect()}
    assert got == dict(want)
    assert got[T0] == [3, 2, 2] and got[T0 + 120 * m] == [2, 0, 2]


def test_census_by_condition_counts_each_visit_once_and_holds_no_row_per_visit_and_hour(spark):
    labelled = spark.sql("""SELECT id AS encntr_id, CAST(a AS timestamp) AS enc_start_dt, CAST(d AS timestamp) AS enc_end_dt, description
        FROM VALUES ('v', '2024-01-01 08:10', '2024-01-01 09:05', 'asthma'), ('v', '2024-01-01 08:10', '2024-01-01 09:05', 'asthma'),
                    ('v', '2024-01-01 09:00', '2024-01-01 10:20', 'asthma'), ('v', '2024-01-01 09:00', '2024-01-01 10:20', NULL),
                    ('w', '2024-01-01 09:30', '2024-01-01 09:40', NULL), (NULL, '2024-01-01 09:30', '2024-01-01 09:40', 'asthma')
        AS t(id, a, d, description)""")
    census = marts.hourly_census_by_condition(labelled)
    plan = census._jdf.queryExecution().executedPlan().toString()
    grouped = re.findall(r"Aggregate\(keys?=\[([^\]]*)\]", plan)
    assert grouped and not any("encntr_id" in keys and "hour_start" in keys for keys in grouped)
    got = sorted((r.hour_start.hour, *r[1:]) for r in census.collect())
    assert got == [(8, "asthma", 1, 1, 0, 1), (9, "Not Specified", 2, 2, 1, 2), (9, "asthma", 1, 1, 1, 2),
                   (10, "Not Specified", 1, 0, 1, 1), (10, "asthma", 1, 0, 1, 1)]


def test_presenting_conditions_match_by_any_onset(spark):
    # Made-up rows: codes recorded several times, on arrival, too late, without a code, an id or a date.
    day = [dt.datetime(2024, 1, d) for d in range(1, 8)]
    conditions = [("a", day[0], 1), ("a", day[5], 1), ("a", day[0], 1), ("a", day[4], 2), ("a", day[5], 3), ("a", day[1], None),
                  ("b", day[2], 4), ("b", day[3], 4), ("b", None, 5), ("c", day[0], 6), (None, day[0], 7), ("d", day[0], 8)]
    clean = [("a", day[4]), ("a", day[1]), ("a", day[4]), ("b", day[2]), (None, day[6])]
    legacy = [("c", day[6]), ("c", day[6]), ("d", None), ("b", day[1])]
    feeds = [spark.createDataFrame(rows, "encntr_id string, enc_start_dt timestamp_ntz") for rows in (clean, legacy)]
    got = warehouse.presenting_conditions(
        spark.createDataFrame(conditions, "encntr_id string, con_start_dt timestamp_ntz, con_snomed_cd bigint"), *feeds)
    want = {(i, code) for i, onset, code in conditions for j, start in clean + legacy
            if i and i == j and onset and start and start >= onset}
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert want == {("a", 1), ("a", 2), ("a", None), ("b", 4), ("c", 6)}


def test_presenting_conditions_move_only_what_they_match_on(spark, small_dir):
    plan = warehouse_jobs.presenting_conditions(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "con_start_dt" in plan and "con_desc" not in plan and "con_end_dt" not in plan
