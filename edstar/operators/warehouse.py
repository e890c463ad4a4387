"""Intermediate models, the star schema and the audit snapshot.

The encounter fact unites clean main-feed encounters with legacy encounters
the main feed lacks. The bridge links encounters to condition codes, many to
many. Dimensions hold one row per patient and per condition code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edstar.functions import scalars as S
from edstar.settings import DEFAULT_AS_OF, DEFAULT_SENTINEL_ADDRESS

CORE_ENCOUNTER = ["encntr_id", "patient_id", "enc_start_dt", "enc_end_dt", "reason_snomed_cd"]
FACT_COLUMNS = ["encntr_id", "patient_id", "enc_start_dt", "enc_end_dt", "los_minute", "last_db_run"]


def clean_encounters(staged: DataFrame) -> DataFrame:
    """Unflagged staged encounters without the description, distinct."""
    return staged.where(F.col("dq_ind") == 0).select(*CORE_ENCOUNTER).distinct()


def quarantine_encounters(main_staged: DataFrame, legacy_staged: DataFrame | None = None) -> DataFrame:
    """Flagged encounters of either feed with the feed name and reason."""
    cols = ["encntr_id", "patient_id", "enc_start_dt", "enc_end_dt", "reason_snomed_cd",
            "reason_desc", "dq_reason"]
    out = main_staged.where(F.col("dq_ind") == 1).select(
        F.lit("main").alias("feed"), *cols, F.lit(None).cast("string").alias("source_system"))
    if legacy_staged is not None:
        out = out.unionByName(legacy_staged.where(F.col("dq_ind") == 1).select(
            F.lit("legacy").alias("feed"), *cols, "source_system"))
    return out


def flagged_rows(staged: DataFrame) -> DataFrame:
    """Flagged staged rows, reported but kept downstream."""
    return staged.where(F.col("dq_ind") == 1)


def legacy_only_encounters(legacy_staged: DataFrame, clean: DataFrame) -> DataFrame:
    """Clean legacy encounters whose id is not among the clean main-feed ids.

    The main feed wins; a good legacy copy of a quarantined main row stays.
    """
    clean_ids = clean.select("encntr_id").where(F.col("encntr_id").isNotNull()).distinct()
    return (legacy_staged.where(F.col("dq_ind") == 0)
            .select(*CORE_ENCOUNTER)
            .join(clean_ids, "encntr_id", "left_anti")
            .distinct()
            .select(*CORE_ENCOUNTER))


def presenting_conditions(conditions_staged: DataFrame, clean: DataFrame, legacy_only: DataFrame) -> DataFrame:
    """Condition codes of an ED encounter with onset at or before arrival, over both feeds.

    Every matching onset counts, not only the latest. If any onset of a code is
    early enough, its first one is, so each code of an encounter is looked up
    once, by that. The feeds are united before the join, so conditions are joined
    once; each feed is reduced to distinct arrivals first, so that whole
    encounters needn't be shuffled to remove their duplicates.
    """
    first, second = (feed.select("encntr_id", "enc_start_dt")
                     .where(F.col("encntr_id").isNotNull() & F.col("enc_start_dt").isNotNull())
                     .distinct() for feed in (clean, legacy_only))
    arrivals = first.unionByName(second)
    onsets = (conditions_staged.where(F.col("encntr_id").isNotNull() & F.col("con_start_dt").isNotNull())
              .groupBy("encntr_id", "con_snomed_cd").agg(F.min("con_start_dt").alias("first_start_dt")))
    return (onsets.join(arrivals, (onsets.encntr_id == arrivals.encntr_id)
                        & (arrivals.enc_start_dt >= onsets.first_start_dt), "left_semi")
            .select("encntr_id", "con_snomed_cd"))


def encounter_fact(clean: DataFrame, legacy_only: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row per distinct encounter and time pair, with fractional minutes of stay."""
    cols = ["encntr_id", "patient_id", "enc_start_dt", "enc_end_dt"]
    united = clean.select(*cols).unionByName(legacy_only.select(*cols)).distinct()
    return united.select(*cols,
                         S.minutes_between("enc_start_dt", "enc_end_dt").alias("los_minute"),
                         S.ts_lit(as_of).alias("last_db_run"))


def encounter_condition_bridge(presenting: DataFrame, clean: DataFrame, legacy_only: DataFrame,
                               as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Distinct (encounter, code) pairs: presenting conditions plus each feed's reason code."""
    reasons = (clean.select("encntr_id", F.col("reason_snomed_cd").alias("con_snomed_cd"))
               .unionByName(legacy_only.select("encntr_id", F.col("reason_snomed_cd").alias("con_snomed_cd"))))
    pairs = presenting.select("encntr_id", "con_snomed_cd").unionByName(reasons)
    return (pairs.where(F.col("con_snomed_cd").isNotNull()).distinct()
            .select("encntr_id", "con_snomed_cd", S.ts_lit(as_of).alias("last_db_run")))


def code_vocabulary(conditions_staged: DataFrame, main_staged: DataFrame, legacy_staged: DataFrame) -> DataFrame:
    """Every (code, description) pair of the staged tables, flagged rows included."""
    parts = [
        conditions_staged.select(F.col("con_snomed_cd").alias("code"), F.col("con_desc").alias("description")),
        main_staged.select(F.col("reason_snomed_cd").alias("code"), F.col("reason_desc").alias("description")),
        legacy_staged.select(F.col("reason_snomed_cd").alias("code"), F.col("reason_desc").alias("description")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def condition_dimension(vocabulary: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One description per code: the shortest, ties by code-point order, NULL only if alone.

    A grouped minimum over a sort key keeps partial aggregation before the
    shuffle, so a code with many descriptions never gathers them in one task.
    """
    key = F.struct(F.col("description").isNull().alias("n"),
                   F.length("description").alias("len"),
                   F.col("description").alias("d"))
    return (vocabulary.where(F.col("code").isNotNull())
            .groupBy("code").agg(F.min(key).alias("best"))
            .select(F.col("code").alias("sctid"), F.col("best.d").alias("description"),
                    S.ts_lit(as_of).alias("last_db_run")))


def patient_dimension(staged: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                      sentinel_address: str = DEFAULT_SENTINEL_ADDRESS) -> DataFrame:
    """One row per patient id, with digit runs removed from names.

    Preference: not the sentinel (migration) address, then unflagged, then
    each output column ascending with NULLs last.
    """
    cols = ["first_name", "last_name", "birthdate", "ssn", "address", "city", "state", "county"]
    rows = staged.select("patient_id",
                         S.strip_digits("first_name").alias("first_name"),
                         S.strip_digits("last_name").alias("last_name"),
                         "birthdate", "ssn", "address", "city", "state", "county", "dq_ind")
    order = [F.coalesce(F.col("address") == F.lit(sentinel_address), F.lit(False)).alias("sentinel"),
             F.col("dq_ind").alias("dq")]
    for c in cols:
        order += [F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(c)]
    best = rows.groupBy("patient_id").agg(F.min(F.struct(*order)).alias("best"))
    return best.select("patient_id", *[F.col(f"best.{c}").alias(c) for c in cols],
                       S.ts_lit(as_of).alias("last_db_run"))


def labelled_encounters(fact: DataFrame, bridge: DataFrame, dimension: DataFrame) -> DataFrame:
    """Fact rows with each of their codes and the codes' descriptions; uncoded rows kept.

    The bridge meets the dimension first: its codes are never NULL, so uncoded
    encounters (most of them) cannot pile into one task, and the fact is built
    and joined once.
    """
    f = fact.select("encntr_id", "patient_id", "enc_start_dt", "enc_end_dt", "los_minute")
    dim = dimension.select(F.col("sctid").alias("code"), "description")
    named = bridge.select("encntr_id", F.col("con_snomed_cd").alias("code")).join(dim, "code", "left")
    return f.join(named, "encntr_id", "left").select(
        "encntr_id", "patient_id", "enc_start_dt", "enc_end_dt", "los_minute", "code", "description")


def audit_snapshot(conditions_staged: DataFrame, main_staged: DataFrame, legacy_staged: DataFrame,
                   by: tuple[str, ...] = ()) -> DataFrame:
    """Latest activity time and row count per staged table.

    Conditions and main encounters count clean rows; the legacy feed counts all.
    Columns ``by`` split each table into groups with figures of their own; a
    group without rows to count is missing.
    """
    def one(df: DataFrame, model: str, col: str, clean_only: bool) -> DataFrame:
        rows = df.where(F.col("dq_ind") == 0) if clean_only else df
        return rows.groupBy(*by).agg(F.max(col).alias("max_dt_tm"), F.count(F.lit(1)).alias("row_count")) \
            .select(*by, F.lit(model).alias("model"), "max_dt_tm", "row_count")

    return (one(conditions_staged, "stg_conditions", "con_start_dt", True)
            .unionByName(one(main_staged, "stg_encounters_ed", "enc_start_dt", True))
            .unionByName(one(legacy_staged, "stg_encounters_ed_schema_change", "enc_start_dt", False)))
