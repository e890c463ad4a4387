"""Warehouse jobs over one input folder: staging, star schema, marts and data tests.

Every job takes ``(spark, data_dir)`` plus keyword parameters and returns a
DataFrame. Jobs whose result is a warehouse table write it to the session's
warehouse folder and return the stored table.
"""

from __future__ import annotations

import datetime as dt
import secrets
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from edstar.functions import scalars as S
from edstar.operators import accounting, checks, marts, release, risk, staging, warehouse
from edstar.plans.models import EdModels
from edstar.settings import DEFAULT_AS_OF, DEFAULT_SENTINEL_ADDRESS, SOURCE_TABLES, Settings
from edstar.sources.tables import Sources, Warehouse, reliable_checkpoint


def _models(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, **kw) -> EdModels:
    return EdModels(spark, data_dir, Settings(as_of=as_of, **kw))


# staging and intermediate models

def stage_patients(spark: SparkSession, data_dir: str, sentinel_address: str = DEFAULT_SENTINEL_ADDRESS) -> DataFrame:
    return _models(spark, data_dir, sentinel_address=sentinel_address).stg_patients


def stage_encounters(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return _models(spark, data_dir, as_of).stg_encounters_ed


def stage_legacy_encounters(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return _models(spark, data_dir, as_of).stg_encounters_ed_schema_change


def stage_conditions(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return _models(spark, data_dir, as_of).stg_conditions


def stage_medications(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return _models(spark, data_dir, as_of).stg_medications


def clean_encounters(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return _models(spark, data_dir, as_of).int_encounters_ed


def quarantine_encounters(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return _models(spark, data_dir, as_of).int_encounters_ed_dqflagged


def flagged_patients(spark: SparkSession, data_dir: str, sentinel_address: str = DEFAULT_SENTINEL_ADDRESS) -> DataFrame:
    return _models(spark, data_dir, sentinel_address=sentinel_address).int_patients_dqflagged


def flagged_conditions(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return _models(spark, data_dir, as_of).int_conditions_dqflagged


def legacy_only_encounters(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return _models(spark, data_dir, as_of).int_encounters_ed_distinct_schema_change


def presenting_conditions(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    m = EdModels(spark, data_dir, Settings(as_of=as_of), share=False)
    # Only the main encounters are read twice: for their arrivals, and for the ids that the legacy feed must lack.
    m.use("stg_encounters_ed", reliable_checkpoint(m.stg_encounters_ed))
    return m.int_conditions_from_encounters_ed


def code_vocabulary(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return _models(spark, data_dir, as_of).code_vocabulary


# star schema, written as tables

def encounter_fact(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    m = _models(spark, data_dir, as_of)
    return Warehouse.for_dataset(spark, data_dir).publish(m.fct_encounters_ed_all, "fct_encounters_ed_all")


def encounter_condition_bridge(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    m = _models(spark, data_dir, as_of)
    return Warehouse.for_dataset(spark, data_dir).publish(m.fct_encounter_condition_relation,
                                                          "fct_encounter_condition_relation")


def condition_dimension(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    m = _models(spark, data_dir, as_of)
    return Warehouse.for_dataset(spark, data_dir).publish(m.dim_conditions_all, "dim_conditions_all")


def patient_dimension(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                      sentinel_address: str = DEFAULT_SENTINEL_ADDRESS) -> DataFrame:
    m = _models(spark, data_dir, as_of, sentinel_address=sentinel_address)
    return Warehouse.for_dataset(spark, data_dir).publish(m.dim_patients, "dim_patients")


def labelled_encounters(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return _models(spark, data_dir, as_of).labelled_encounters


def audit_snapshot(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The current snapshot, appended to the audit history under this run's as_of."""
    m = _models(spark, data_dir, as_of)
    wh = Warehouse.for_dataset(spark, data_dir)
    return record_audit(wh, m.meta_audit_snapshot, as_of)


def record_audit(wh: Warehouse, snapshot: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Append a snapshot to the audit history, replacing only an earlier run with the same as_of.

    The history is partitioned by run, and only this run's partition is
    overwritten, so a rerun never duplicates its snapshot.
    """
    run_id = as_of.strftime("%Y%m%dT%H%M%S")
    (snapshot.withColumn("run_id", F.lit(run_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(wh.path("_meta_audit")))
    return (wh.read("_meta_audit").where(F.col("run_id") == run_id)
            .select("model", "max_dt_tm", "row_count"))


def previous_audit(wh: Warehouse, landed: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The snapshot of the last recorded run before ``as_of``, or the landed one when no run is recorded."""
    history = wh.try_read("_meta_audit")
    if history is None:
        return landed
    earlier = history.where(F.col("run_id").cast("string") < as_of.strftime("%Y%m%dT%H%M%S"))
    last = earlier.agg(F.max("run_id")).first()[0]
    if last is None:
        return landed
    return earlier.where(F.col("run_id") == last).select("model", "max_dt_tm", "row_count")


# The first day of each month over half a year.
MONTHLY_RUNS = tuple(dt.datetime(2024 + m // 12, m % 12 + 1, 1) for m in range(6, 13))


def run_snapshots(m: EdModels, run_dates: list[dt.datetime]) -> DataFrame:
    """The audit snapshot of each run date, told apart by ``run_date``.

    A run's date changes only the flags of staged rows, so the tables are staged
    once, and each date flags their rows anew.
    """
    each = F.explode(F.array(*[S.ts_lit(d) for d in run_dates])).alias("run_date")
    conditions, main, legacy = (staged.select(each, "*") for staged in
                                (m.stg_conditions, m.stg_encounters_ed, m.stg_encounters_ed_schema_change))
    found = warehouse.audit_snapshot(staging.flag_conditions(conditions, F.col("run_date")),
                                     staging.flag_encounters(main, F.col("run_date"), m.settings.max_stay_days),
                                     legacy, by=("run_date",))
    # A table without rows to count still has its line in every snapshot.
    models = ("stg_conditions", "stg_encounters_ed", "stg_encounters_ed_schema_change")
    lines = m.spark.range(1).select(each).select("run_date", F.explode(F.array(*map(F.lit, models))).alias("model"))
    return lines.join(found, ["run_date", "model"], "left").fillna(0, ["row_count"])


def audit_run_history(spark: SparkSession, data_dir: str, run_dates: tuple[dt.datetime, ...] = MONTHLY_RUNS,
                      store: Warehouse | None = None) -> DataFrame:
    """Record the audit snapshot of successive runs, and tell whether each source's activity advanced between them.

    Runs go in ascending order, each with its date as ``as_of``, and are kept in
    ``store``; by default that is a new one, so the history starts empty. A run is
    compared with the last one before it, and the first of all with the landed
    snapshot. Repeating a date replaces its record. Returns the rows of
    ``run_dates``; the legacy feed is recorded, but never stale.
    """
    store = store or Warehouse(spark, f"{Warehouse.for_dataset(spark, data_dir).root}/audit/{uuid.uuid4().hex}")
    landed = Sources(spark, data_dir).meta_audit
    runs = sorted(set(run_dates))
    snapshots = reliable_checkpoint(run_snapshots(EdModels(spark, data_dir, share=False), runs))
    parts = []
    for as_of in runs:
        before = previous_audit(store, landed, as_of).groupBy("model").agg(F.max("max_dt_tm").alias("previous_max_dt_tm"))
        snapshot = record_audit(store, snapshots.where(F.col("run_date") == S.ts_lit(as_of)).drop("run_date"), as_of)
        parts.append(snapshot.join(before, "model", "left").select(S.ts_lit(as_of).alias("run_date"), "*"))
    stale = (F.col("model").isin("stg_conditions", "stg_encounters_ed")
             & F.coalesce(F.col("max_dt_tm") <= F.col("previous_max_dt_tm"), F.lit(False)))
    return reduce(DataFrame.unionByName, parts).select(
        "run_date", "model", F.col("max_dt_tm").cast("timestamp_ntz"), "row_count",
        F.col("previous_max_dt_tm").cast("timestamp_ntz"), stale.alias("stale"))


# marts

def avg_los_by_condition(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return _models(spark, data_dir, as_of).mart_avg_los_ed_per_pc


def frequent_attenders(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                       months: int = 12, min_visits: int = 3) -> DataFrame:
    m = _models(spark, data_dir, as_of, window_months=months, min_visits=min_visits)
    return m.mart_12m_frequent_ed_attenders


def attender_risk(spark: SparkSession, data_dir: str, cutoff: dt.datetime = dt.datetime(2023, 7, 1),
                  as_of: dt.datetime = DEFAULT_AS_OF, months: int = 12, min_visits: int = 3) -> DataFrame:
    """How likely each ED patient was, at ``cutoff``, to attend often in the ``months`` after it, and whether they did."""
    m = _models(spark, data_dir, as_of)
    # What was known at the cutoff: visits that had ended, united as if nothing had followed.
    over = F.col("enc_end_dt") < S.ts_lit(cutoff)
    clean = m.int_encounters_ed.where(over)
    known = warehouse.encounter_fact(clean, warehouse.legacy_only_encounters(m.stg_encounters_ed_schema_change.where(over), clean))

    def visits(fact: DataFrame) -> DataFrame:
        return fact.where(F.col("patient_id").isNotNull()).select("patient_id", F.col("enc_start_dt").alias("start"))

    return risk.attender_risk(reliable_checkpoint(visits(known)), visits(m.fct_encounters_ed_all), cutoff, months, min_visits)


def trailing_year_encounters(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                             months: int = 12) -> DataFrame:
    return marts.trailing_period(_models(spark, data_dir, as_of).fct_encounters_ed_all, "enc_start_dt", as_of, months)


def rolling_attenders(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                      months: int = 12, min_visits: int = 3) -> DataFrame:
    return marts.rolling_attenders(_models(spark, data_dir, as_of).fct_encounters_ed_all, months, min_visits)


def monthly_frequent_attenders(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                               months: int = 12, min_visits: int = 3) -> DataFrame:
    return marts.monthly_frequent_attenders(_models(spark, data_dir, as_of).fct_encounters_ed_all, as_of,
                                            months, min_visits)


def los_by_condition_and_year(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return marts.los_by_condition_and_year(_models(spark, data_dir, as_of).labelled_encounters)


def approx_los_quantiles_by_condition(spark: SparkSession, data_dir: str,
                                      as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return marts.approx_los_quantiles_by_condition(_models(spark, data_dir, as_of).labelled_encounters)



def stay_outliers_by_condition(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                               factor: float = 2.0, min_encounters: int = 10) -> DataFrame:
    """ED encounters whose stay is far above their presenting condition's 90th percentile."""
    return marts.stay_outliers_by_condition(_models(spark, data_dir, as_of).labelled_encounters,
                                            factor, min_encounters)


def return_visits(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                  hours: int = 72) -> DataFrame:
    """ED visits with the patient's first return arrival within ``hours`` of discharge."""
    m = _models(spark, data_dir, as_of)
    strangers = marts.unidentified_patients(m.stg_patients)
    return marts.return_visits(marts.identified(m.fct_encounters_ed_all, strangers), hours)


def return_rate_by_condition(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                             hours: int = 72) -> DataFrame:
    """Share of ED encounters per presenting condition followed by a return within ``hours``."""
    m = _models(spark, data_dir, as_of)
    strangers = marts.unidentified_patients(m.stg_patients)
    returns = marts.return_visits(marts.identified(m.fct_encounters_ed_all, strangers), hours)
    return marts.return_rate_by_condition(marts.identified(m.labelled_encounters, strangers), returns)


def medications_at_arrival(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The drugs each identified ED patient is already taking on arrival."""
    m = _models(spark, data_dir, as_of)
    return marts.medications_at_arrival(m.fct_encounters_ed_all, m.stg_medications, marts.unidentified_patients(m.dim_patients))


def hospital_spells(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, hours: int = 24) -> DataFrame:
    """ED visits and inpatient stays that follow closely, as one spell in hospital."""
    m = _models(spark, data_dir, as_of)
    # Inpatient stays may last as long as they like.
    inpatient = staging.stage_encounters(m.src.encounters, as_of, ("inpatient",), max_stay_days=1_000_000)
    return marts.hospital_spells(m.stg_encounters_ed, inpatient, marts.unidentified_patients(m.dim_patients), hours)


def hourly_census(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """ED visits present, arriving and departing in each clock hour."""
    return marts.hourly_census(_models(spark, data_dir, as_of).fct_encounters_ed_all)


def hourly_census_by_condition(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """ED visits present, arriving and departing in each clock hour, per presenting condition."""
    return marts.hourly_census_by_condition(_models(spark, data_dir, as_of).labelled_encounters)


def approx_distinct_patients_by_condition(spark: SparkSession, data_dir: str,
                                          as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return marts.approx_distinct_patients_by_condition(_models(spark, data_dir, as_of).labelled_encounters)


def attender_conditions(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                        months: int = 12, min_visits: int = 3) -> DataFrame:
    m = _models(spark, data_dir, as_of, window_months=months, min_visits=min_visits)
    return marts.attender_conditions(m.labelled_encounters, m.mart_12m_frequent_ed_attenders, as_of, months)


def standardize_descriptions(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    m = _models(spark, data_dir, as_of)
    return marts.standardize_descriptions(m.labelled_encounters, m.src.code_dictionary, m.dim_conditions_all)


# data tests

FACT_KEEP = ["encntr_id", "patient_id", "enc_start_dt", "enc_end_dt"]


def check_fact_not_null(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    fact = _models(spark, data_dir, as_of).fct_encounters_ed_all
    return checks.check_not_null(fact, ["encntr_id", "patient_id", "enc_start_dt"], FACT_KEEP)


def check_fact_unique(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    fact = _models(spark, data_dir, as_of).fct_encounters_ed_all
    return checks.check_unique(fact, "encntr_id").select("encntr_id", F.col("occurrences").cast("bigint"))


def check_sources_not_empty(spark: SparkSession, data_dir: str,
                            tables: tuple[str, ...] = SOURCE_TABLES) -> DataFrame:
    src = Sources(spark, data_dir)
    return checks.check_not_empty({t: src.table(t) for t in tables}) \
        .select("table_name", F.col("row_count").cast("bigint"))


def check_start_before_end(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                           strict: bool = False) -> DataFrame:
    m = _models(spark, data_dir, as_of)
    out = None
    for name, df in [("clean_encounters", m.int_encounters_ed),
                     ("legacy_only_encounters", m.int_encounters_ed_distinct_schema_change),
                     ("encounter_fact", m.fct_encounters_ed_all)]:
        part = checks.check_start_before_end(df, "enc_start_dt", "enc_end_dt", strict).select(
            F.lit(name).alias("model"), "encntr_id", "enc_start_dt", "enc_end_dt")
        out = part if out is None else out.unionByName(part)
    return out


def check_not_future(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    staged = _models(spark, data_dir, as_of).stg_conditions
    return checks.check_not_future(staged, ["con_start_dt", "con_end_dt"], as_of, ["encntr_id"])


def check_costs_not_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = Sources(spark, data_dir).encounters
    return checks.check_not_negative(raw, ["base_encounter_cost", "total_claim_cost", "payer_coverage"], "id")


def check_ssn_regex(spark: SparkSession, data_dir: str, sentinel_address: str = DEFAULT_SENTINEL_ADDRESS) -> DataFrame:
    staged = _models(spark, data_dir, sentinel_address=sentinel_address).stg_patients
    return checks.check_regex(staged, "ssn", S.SSN_PATTERN).select("patient_id", "ssn")


def check_distinct_counts_equal(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    dim = _models(spark, data_dir, as_of).dim_conditions_all
    return checks.check_distinct_counts_equal(dim, "sctid", "description")


def check_activity_advanced(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    m = _models(spark, data_dir, as_of)
    return checks.check_activity_advanced(m.meta_audit_snapshot, m.src.meta_audit)


def source_freshness_check(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                           hours: int = 24, tables: tuple[str, ...] = SOURCE_TABLES) -> DataFrame:
    return checks.check_source_age(Sources(spark, data_dir).raw_load_meta, tables, as_of, hours)


def check_condition_links_not_null(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Presenting conditions and encounter-condition links that lack their encounter id or code."""
    m = _models(spark, data_dir, as_of)
    columns = ["encntr_id", "con_snomed_cd"]
    parts = [checks.check_not_null(getattr(m, name), columns, columns).select(F.lit(name).alias("model"), "column_name", *columns)
             for name in ("int_conditions_from_encounters_ed", "fct_encounter_condition_relation")]
    return parts[0].unionByName(parts[1])


def daily_activity_check(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Records per source and day, with the length of each silence, to catch extracts that arrive empty or stale."""
    src = Sources(spark, data_dir)
    emergencies = staging.filter_class(src.encounters, "encounterclass")
    return checks.daily_activity({"encounters": (emergencies, "start"), "conditions": (src.conditions, "start"),
                                  "medications": (src.medications, "start"), "observations": (src.observations, "date")},
                                 as_of)


def value_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's values in the coded columns against the year before, to catch extracts whose content changed."""
    src = Sources(spark, data_dir)
    return checks.value_drift({
        "encounters": (src.encounters, "start", ["encounterclass", "organization", "payer", "reasoncode"]),
        "conditions": (src.conditions, "start", ["code"]),
        "medications": (src.medications, "start", ["code", "payer"]),
        "observations": (src.observations, "date", ["category", "code", "units"])})


def row_accounting(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """What became of every landed encounter and condition row, so that none vanishes while the run succeeds.

    Publishes the accounts and the fact table they were held against. Fails if
    they do not add up to the extracts and to that table.
    """
    m = _models(spark, data_dir, as_of)
    store = Warehouse(spark, f"{Warehouse.for_dataset(spark, data_dir).root}/accounting")
    fact = store.publish(m.fct_encounters_ed_all, "fct_encounters_ed_all")
    days, classes = m.settings.max_stay_days, list(m.settings.ed_classes)
    extracts = {t: m.src.table(t) for t in ("encounters", "encounters_schema_change_batch", "conditions")}
    main, legacy, conditions = extracts
    accounts = reduce(DataFrame.unionByName, [
        accounting.encounter_fates(staging.type_encounters(extracts[main], as_of, days, keep=("encounterclass",)),
                                   F.col("encounterclass").isin(classes), main),
        accounting.encounter_fates(staging.type_legacy_encounters(extracts[legacy], as_of, days, keep=("encounter_type",)),
                                   F.col("encounter_type").isin(classes), legacy, m.int_encounters_ed),
        accounting.condition_fates(staging.type_conditions(extracts[conditions], as_of), fact, conditions)])
    stored = store.publish(accounts, "row_accounting")
    accounting.confirm(stored, extracts, fact, feeds=(main, legacy))
    return stored


def research_extract(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, k: int = 10,
                     secret: str | None = None) -> DataFrame:
    """ED visits for research, published without ids, names or dates; every patient shares its details with ``k`` others.

    A ``secret`` of letters and digits, kept elsewhere, gives patients the same
    pseudonyms in each release. By default each release has a new one, which
    nobody keeps. Sessions of ``build_session`` leave it out of printed plans.
    """
    m = _models(spark, data_dir, as_of)
    visits = release.research_visits(m.fct_encounters_ed_all, m.labelled_encounters, m.dim_patients,
                                     f"release-key:{secret or secrets.token_hex(32)}", k)
    return Warehouse.for_dataset(spark, data_dir).publish(visits, "research_extract")


def declared_checks(m: EdModels) -> DataFrame:
    """Every declared data test of the pipeline: one row per test with its violation count.

    Row-level tests over one table share a single scan; table-level tests
    (non-empty, freshness, activity advanced, uniqueness) run on their own.
    """
    as_of = m.settings.as_of
    asof = S.ts_lit(as_of)
    table_level: list[tuple[str, str, str, DataFrame]] = []
    # One pass over the ledger judges every source's freshness; the result has a row per stale source.
    stale = reliable_checkpoint(checks.check_source_age(m.src.raw_load_meta, m.settings.source_tables, as_of,
                                                        m.settings.freshness_hours).select("table_name"))
    for t in m.settings.source_tables:
        table_level.append(("source", t, "row_count_not_zero", checks.check_not_empty({t: m.src.table(t)})))
        table_level.append(("source", t, f"freshness_{m.settings.freshness_hours}h",
                            stale.where(F.col("table_name") == t)))
    for model in ("stg_conditions", "stg_encounters_ed"):
        table_level.append(("staging", model, "source_freshness",
                            checks.check_activity_advanced(m.meta_audit_snapshot, m.src.meta_audit, (model,))))
    fused: list[DataFrame] = []
    for name, df in [("int_encounters_ed", m.int_encounters_ed),
                     ("int_encounters_ed_distinct_schema_change", m.int_encounters_ed_distinct_schema_change)]:
        tests = [(f"not_null:{c}", F.col(c).isNull()) for c in ["encntr_id", "enc_start_dt"]]
        tests += [(f"date_not_in_future:{c}", F.col(c) > asof) for c in ["enc_start_dt", "enc_end_dt"]]
        tests.append(("start_before_end", F.col("enc_end_dt").isNotNull() & (F.col("enc_start_dt") > F.col("enc_end_dt"))))
        fused.append(checks.row_test_counts(df, "intermediate", name, tests))
    for layer, name, df in [("intermediate", "int_conditions_from_encounters_ed", m.int_conditions_from_encounters_ed),
                            ("fact", "fct_encounter_condition_relation", m.fct_encounter_condition_relation)]:
        fused.append(checks.row_test_counts(df, layer, name, [(f"not_null:{c}", F.col(c).isNull())
                                                              for c in ["encntr_id", "con_snomed_cd"]]))
    fused.append(checks.row_test_counts(m.dim_patients, "dimension", "dim_patients",
                                        [("not_null:patient_id", F.col("patient_id").isNull())]))
    fused.append(checks.row_test_counts(m.dim_conditions_all, "dimension", "dim_conditions_all",
                                        [("not_null:sctid", F.col("sctid").isNull()),
                                         ("not_null:description", F.col("description").isNull())]))
    table_level.append(("dimension", "dim_patients", "unique:patient_id", checks.check_unique(m.dim_patients, "patient_id")))
    for c in ["sctid", "description"]:
        table_level.append(("dimension", "dim_conditions_all", f"unique:{c}", checks.check_unique(m.dim_conditions_all, c)))
    fact = m.fct_encounters_ed_all
    fact_tests = [("not_null:encntr_id", F.col("encntr_id").isNull())]
    fact_tests.append(("start_before_end", F.col("enc_end_dt").isNotNull() & (F.col("enc_start_dt") > F.col("enc_end_dt"))))
    fused.append(checks.row_test_counts(fact, "fact", "fct_encounters_ed_all", fact_tests))
    table_level.append(("fact", "fct_encounters_ed_all", "unique:encntr_id", checks.check_unique(fact, "encntr_id")))
    out = checks.violation_counts(table_level).drop("passed")
    for f in fused:
        out = out.unionByName(f)
    return out.withColumn("passed", F.col("violations") == 0)


def data_test_suite(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Violation counts of every declared test, one row per test: 32 row-level and table tests over
    sources, staging, intermediate, dimension and fact tables, plus a freshness rule per source."""
    m = _models(spark, data_dir, as_of)
    # Several tests read each of these, so they are computed once.
    for name in ("fct_encounters_ed_all", "dim_patients", "dim_conditions_all", "int_conditions_from_encounters_ed"):
        m.use(name, reliable_checkpoint(getattr(m, name)))
    return declared_checks(m)


def quarantine_summary(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Flagged staged rows per table and reason, with their share of the table."""
    m = _models(spark, data_dir, as_of)
    out = None
    for name, df in [("stg_patients", m.stg_patients), ("stg_encounters_ed", m.stg_encounters_ed),
                     ("stg_encounters_ed_schema_change", m.stg_encounters_ed_schema_change),
                     ("stg_conditions", m.stg_conditions)]:
        # At most one row per reason, so the table total is a window over a handful of rows.
        per_reason = (df.groupBy("dq_reason").agg(F.count(F.lit(1)).alias("n"))
                      .withColumn("total", F.sum("n").over(Window.partitionBy())))
        part = (per_reason.where(F.col("dq_reason").isNotNull())
                .select(F.lit(name).alias("table_name"), "dq_reason",
                        F.col("n").cast("bigint").alias("flagged_rows"),
                        (F.col("n") / F.col("total")).cast("double").alias("share")))
        out = part if out is None else out.unionByName(part)
    return out


# the whole transform

BUILD_TABLES = [
    "stg_patients", "stg_encounters_ed", "stg_encounters_ed_schema_change", "stg_conditions",
    "int_encounters_ed_dqflagged", "int_patients_dqflagged", "int_conditions_dqflagged",
    "dim_patients", "dim_conditions_all", "fct_encounters_ed_all", "fct_encounter_condition_relation",
    "mart_avg_los_ed_per_pc", "mart_12m_frequent_ed_attenders", "_meta_audit",
]


def build_warehouse(spark: SparkSession, data_dir: str, settings: Settings, wh: Warehouse) -> dict[str, DataFrame]:
    """Publish every model in dependency order; later models scan the stored tables.

    Staging is stored first because several models read it; then quarantine,
    dimensions, facts and marts are computed from the stored staging.
    """
    # Published tables cut the lineage themselves, so models are not checkpointed separately.
    m = EdModels(spark, data_dir, settings, share=False)
    # Each level's tables depend only on earlier levels, so a level is written as
    # concurrent jobs. Plans are built here, in one thread, before any write starts.
    stored = wh.publish_all({name: getattr(m, name) for name in
                             ["stg_patients", "stg_encounters_ed", "stg_encounters_ed_schema_change",
                              "stg_conditions"]})
    # Later models read the stored staging tables instead of the raw extracts.
    for name in list(stored):
        m.use(name, stored[name])
    # Clean and legacy-only encounters feed the fact, bridge and presenting conditions
    # but are not published, so they are stored once in the checkpoint folder.
    for name in ["int_encounters_ed", "int_encounters_ed_distinct_schema_change"]:
        m.use(name, reliable_checkpoint(getattr(m, name)))
    level = wh.publish_all({name: getattr(m, name) for name in
                            ["int_encounters_ed_dqflagged", "int_patients_dqflagged", "int_conditions_dqflagged",
                             "dim_patients", "dim_conditions_all", "fct_encounters_ed_all",
                             "fct_encounter_condition_relation"]})
    for name, df in level.items():
        stored[name] = df
        m.use(name, df)
    stored.update(wh.publish_all({name: getattr(m, name) for name in
                                  ["mart_avg_los_ed_per_pc", "mart_12m_frequent_ed_attenders"]}))
    activity = checks.check_activity_advanced(m.meta_audit_snapshot, previous_audit(wh, m.src.meta_audit, settings.as_of))
    wh.publish(activity, "_meta_audit_activity_check")
    stored["_meta_audit"] = record_audit(wh, m.meta_audit_snapshot, settings.as_of)
    return stored


def ed_warehouse_build(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Run the whole transform and report the row count of every published table."""
    wh = Warehouse.for_dataset(spark, data_dir)
    stored = build_warehouse(spark, data_dir, Settings(as_of=as_of), wh)
    out = None
    for name in BUILD_TABLES:
        part = stored[name].agg(F.count(F.lit(1)).cast("bigint").alias("row_count")) \
            .select(F.lit(name).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out
