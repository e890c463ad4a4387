"""Research releases, row accounting, drift and column relationships on small made-up rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from edstar.operators import accounting, checks, profiles, release
from edstar.plans import warehouse_jobs


def level_by_hand(details: dict, k: int) -> dict:
    """Each patient's level, by counting the patients left at every level."""
    levels = {}
    for level in (1, 2, 3, 4):
        left = {p: d[:4 - level] for p, d in details.items() if p not in levels}
        sizes = Counter(left.values())
        levels |= {p: level for p, d in left.items() if sizes[d] >= k}
    return levels


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_released_patients_share_their_details(spark, folder, request):
    data_dir, k, secret = request.getfixturevalue(folder), 10, "0a1b2c"
    got = warehouse_jobs.research_extract(spark, data_dir, k=k, secret=secret)
    fact = warehouse_jobs.encounter_fact(spark, data_dir).where("patient_id is not null").collect()
    known = {r.patient_id: r for r in warehouse_jobs.patient_dimension(spark, data_dir).collect()}
    details = {}
    for p in {r.patient_id for r in fact}:
        r = known.get(p)
        details[p] = (r and r.birthdate and r.birthdate.year // 10 * 10, r and r.state, r and r.county)
    levels = level_by_hand(details, k)
    conditions = defaultdict(set)
    for r in warehouse_jobs.labelled_encounters(spark, data_dir).collect():
        conditions[r.encntr_id] |= {r.description} - {None}
    want = defaultdict(list)
    for r in fact:
        if r.patient_id in levels:
            shown = tuple(d if levels[r.patient_id] <= 3 - i else None for i, d in enumerate(details[r.patient_id]))
            want[r.patient_id].append((levels[r.patient_id], *shown, r.enc_start_dt.year, r.los_minute,
                                       tuple(sorted(conditions[r.encntr_id]))))
    found = defaultdict(list)
    for r in got.collect():
        found[r.person].append((*r[1:-1], tuple(r.conditions)))
    # One pseudonym for each patient, with exactly that patient's visits.
    assert Counter(tuple(sorted(v, key=str)) for v in found.values()) == Counter(
        tuple(sorted(v, key=str)) for v in want.values())
    assert not set(found) & set(want)


def test_groups_too_small_move_to_coarser_levels(spark):
    groups = [(1980, "A", "x", 3), (1980, "A", "y", 1), (1980, "A", None, 2), (1980, "B", "x", 1), (1990, "A", "x", 1),
              (None, None, None, 1)]
    df = spark.createDataFrame(groups, "birth_decade int, state string, county string, patients bigint")
    # The first group keeps to itself, so it does not help the others of its state or decade.
    assert {tuple(r[:3]): r.level for r in release.coarse_levels(df, 3).collect()} == {
        (1980, "A", "x"): 1, (1980, "A", "y"): 2, (1980, "A", None): 2, (1980, "B", "x"): 4, (1990, "A", "x"): 4,
        (None, None, None): 4}
    assert {r.level for r in release.coarse_levels(df.where("patients = 1"), 5).collect()} == {None}


def test_secret_is_needed_and_not_shown(spark):
    ids = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "id string")
    one, other = (ids.select(release.pseudonym("id", f"release-key:{s}").alias("p")) for s in ("first1", "second2"))
    a, again, b, none = (r.p for r in one.collect())
    assert a == again != b and none is None and a != other.first().p
    assert "first1" not in one._jdf.queryExecution().toString()


def test_accounts_that_do_not_add_up_fail(spark):
    accounts = spark.createDataFrame([("visits", "loaded", 3, 2), ("visits", "other_class", 1, 0)],
                                     "table_name string, fate string, row_count bigint, target_rows bigint")
    accounting.confirm(accounts, {"visits": spark.range(4), "empty": spark.range(0)}, spark.range(2), ("visits",))
    with pytest.raises(ValueError, match="visits: 4 rows accounted for, 5 landed"):
        accounting.confirm(accounts, {"visits": spark.range(5)}, spark.range(2), ("visits",))
    with pytest.raises(ValueError, match="encounter fact: 2 rows accounted for, 1 stored"):
        accounting.confirm(accounts, {"visits": spark.range(4)}, spark.range(1), ("visits",))


def test_drift_looks_back_one_year(spark):
    rows = [("2020-01-31", "a"), ("2020-01-01T00:00:00Z", None), ("2021-01-05", "a"), ("2021-01-05", "b"),
            ("2022-02-01", "a"), ("2022-02-30", "a"), (None, "a")]
    df = spark.createDataFrame(rows, "start string, code string")
    got = {r.month: tuple(r[3:]) for r in checks.value_drift({"t": (df, "start", ["code"])}).collect()}
    # January 2021 is compared with January 2020, and February 2022 has no rows in the year before.
    assert got == {dt.date(2020, 1, 1): (2, 1, None, None), dt.date(2021, 1, 1): (2, 0, 1, 0.5),
                   dt.date(2022, 2, 1): (1, 0, None, None)}


def test_relationships_beyond_one_word_of_bits(spark):
    wide = spark.createDataFrame([tuple(str(i) for i in range(70)), tuple("same" for _ in range(70))],
                                 ", ".join(f"c{i} string" for i in range(70)))
    keys = spark.createDataFrame([("69", "x" * 100), ("same", None)], "`the key` string, long string")
    copy = spark.createDataFrame([("x" * 100,), ("x" * 99,), ("",)], "text string")
    got = {tuple(r) for r in profiles.column_relationships({"w": wide, "k": keys, "c": copy}).collect()}
    assert got == {("w", "c69", "k", "the key", 2, 2, 1.0), ("k", "the key", "w", "c69", 2, 2, 1.0),
                   ("k", "long", "c", "text", 1, 1, 1.0)}
