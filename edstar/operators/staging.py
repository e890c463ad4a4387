"""Staging: type the raw text extracts and flag suspect rows.

Each staged row carries ``dq_ind`` (1 means suspect) and ``dq_reason``, the
name of the first rule that fired. Rules are evaluated once per row from the
typed columns, so every rule is a narrow, code-generated expression.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edstar.functions import scalars as S
from edstar.settings import DEFAULT_AS_OF, DEFAULT_SENTINEL_ADDRESS

ENCOUNTER_COLUMNS = ["encntr_id", "patient_id", "enc_start_dt", "enc_end_dt",
                     "reason_snomed_cd", "reason_desc"]


def filter_class(df: DataFrame, column: str, values: tuple[str, ...] = ("emergency",)) -> DataFrame:
    """Exact, case-sensitive cohort filter on a class column."""
    return df.where(F.col(column).isin(list(values)))


def flag_encounters(typed: DataFrame, as_of: dt.datetime | Column, max_stay_days: int = 5) -> DataFrame:
    """Typed encounters with ``dq_ind`` and ``dq_reason`` as of a time or a column of times, in place of earlier flags."""
    start, stop = F.col("enc_start_dt"), F.col("enc_end_dt")
    asof = S.ts_lit(as_of)
    dq_ind, dq_reason = S.flag_rows([
        ("start_missing", start.isNull()),
        ("stop_missing", stop.isNull()),
        ("start_after_stop", start > stop),
        ("future_start", start > asof),
        ("future_stop", stop > asof),
        ("stay_too_long", S.micros_between(start, stop) > F.lit(max_stay_days * S.MICROS_PER_DAY)),
        ("id_missing", F.col("encntr_id").isNull()),
    ])
    return typed.withColumns({"dq_ind": dq_ind, "dq_reason": dq_reason})


def type_encounters(raw: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, max_stay_days: int = 5,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Every row of the main extract, typed and flagged, with the raw columns ``keep``."""
    typed = raw.select(
        *keep,
        S.to_uuid("id").alias("encntr_id"),
        S.to_uuid("patient").alias("patient_id"),
        S.to_utc_timestamp_text("start").alias("enc_start_dt"),
        S.to_utc_timestamp_text("stop").alias("enc_end_dt"),
        S.to_code("reasoncode").alias("reason_snomed_cd"),
        F.col("reasondescription").alias("reason_desc"),
    )
    return flag_encounters(typed, as_of, max_stay_days)


def stage_encounters(raw: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                     classes: tuple[str, ...] = ("emergency",), max_stay_days: int = 5) -> DataFrame:
    """Distinct ED encounters of the main extract, typed and flagged."""
    return type_encounters(filter_class(raw, "encounterclass", classes), as_of, max_stay_days).distinct()


def type_legacy_encounters(raw: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, max_stay_days: int = 5,
                           end_from: str = "stop", keep: tuple[str, ...] = ()) -> DataFrame:
    """Every row of the legacy extract, typed and flagged, with the raw columns ``keep``."""
    typed = raw.select(
        *keep,
        S.to_uuid("id").alias("encntr_id"),
        S.to_uuid("patient").alias("patient_id"),
        S.from_epoch_millis("start").alias("enc_start_dt"),
        S.from_epoch_millis(end_from).alias("enc_end_dt"),
        S.to_code("reasoncode").alias("reason_snomed_cd"),
        F.col("reasondescription").alias("reason_desc"),
        F.col("source_system"),
    )
    return flag_encounters(typed, as_of, max_stay_days)


def stage_legacy_encounters(raw: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                            classes: tuple[str, ...] = ("emergency",), max_stay_days: int = 5,
                            end_from: str = "stop") -> DataFrame:
    """Conform the legacy extract to the staged encounter shape, keeping its source system.

    Times are epoch milliseconds. ``end_from='start'`` reproduces an end time
    derived from the start column, which makes every legacy stay zero minutes.
    """
    return type_legacy_encounters(filter_class(raw, "encounter_type", classes), as_of, max_stay_days, end_from).distinct()


def flag_conditions(typed: DataFrame, as_of: dt.datetime | Column) -> DataFrame:
    """Typed conditions with ``dq_ind`` and ``dq_reason`` as of a time or a column of times, in place of earlier flags."""
    start, stop = F.col("con_start_dt"), F.col("con_end_dt")
    dq_ind, dq_reason = S.flag_rows([
        ("start_missing", start.isNull()),
        ("start_not_before_stop", stop.isNotNull() & (start >= stop)),
        ("future_start", start > S.ts_lit(as_of)),
        ("code_missing", F.col("con_snomed_cd").isNull() | F.col("con_desc").isNull()),
        ("encounter_missing", F.col("encntr_id").isNull()),
    ])
    return typed.withColumns({"dq_ind": dq_ind, "dq_reason": dq_reason})


def type_conditions(raw: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every condition row, typed and flagged."""
    typed = raw.select(
        S.to_uuid("encounter").alias("encntr_id"),
        S.to_uuid("patient").alias("patient_id"),
        S.to_timestamp_from_date_text("start").alias("con_start_dt"),
        S.to_timestamp_from_date_text("stop").alias("con_end_dt"),
        S.to_code("code").alias("con_snomed_cd"),
        F.col("description").alias("con_desc"),
    )
    return flag_conditions(typed, as_of)


def stage_conditions(raw: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Distinct typed condition rows of every encounter class, flagged."""
    return type_conditions(raw, as_of).distinct()


def stage_medications(raw: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Distinct typed medication rows, flagged; an ongoing medication has no end."""
    dispenses = F.trim("dispenses")
    typed = raw.select(
        S.to_uuid("encounter").alias("encntr_id"),
        S.to_uuid("patient").alias("patient_id"),
        S.to_utc_timestamp_text("start").alias("med_start_dt"),
        S.to_utc_timestamp_text("stop").alias("med_end_dt"),
        S.to_code("code").alias("med_cd"),
        F.col("description").alias("med_desc"),
        F.when(dispenses.rlike(r"\A-?[0-9]+\z"), dispenses.try_cast("bigint")).alias("dispenses"),
        S.to_code("reasoncode").alias("reason_snomed_cd"),
    )
    start = F.col("med_start_dt")
    dq_ind, dq_reason = S.flag_rows([
        ("start_missing", start.isNull()),
        ("start_after_stop", start > F.col("med_end_dt")),
        ("future_start", start > S.ts_lit(as_of)),
        ("code_missing", F.col("med_cd").isNull() | F.col("med_desc").isNull()),
        ("encounter_missing", F.col("encntr_id").isNull()),
    ])
    return typed.select("*", dq_ind.alias("dq_ind"), dq_reason.alias("dq_reason")).distinct()


def stage_patients(raw: DataFrame, sentinel_address: str = DEFAULT_SENTINEL_ADDRESS) -> DataFrame:
    """Typed patient rows, one per raw row (duplicates kept), flagged.

    The migration rule reads the raw birthdate text, which the date type drops.
    """
    birth = S.to_calendar_date("birthdate")
    death = S.to_calendar_date("deathdate")
    ssn = S.truncate_text("ssn", 50)
    dq_ind, dq_reason = S.flag_rows([
        ("invalid_ssn", S.ssn_invalid(ssn)),
        ("birth_after_death", birth > death),
        ("migration_duplicate", (F.length("birthdate") > 10) & (F.col("address") == F.lit(sentinel_address))),
    ])
    return raw.select(
        S.to_uuid("id").alias("patient_id"),
        birth.alias("birthdate"),
        death.alias("deathdate"),
        ssn.alias("ssn"),
        S.truncate_text("first", 100).alias("first_name"),
        S.truncate_text("last", 100).alias("last_name"),
        "address", "city", "state", "county",
        dq_ind.alias("dq_ind"),
        dq_reason.alias("dq_reason"),
    )
