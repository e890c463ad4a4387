"""Reporting marts over the star schema.

Aggregations group first and join small results afterwards. Every grouping
uses Spark's partial (map-side) aggregation, so a hot key such as the
'Not Specified' description or the unidentified-patient id is pre-reduced in
each task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edstar.functions import scalars as S
from edstar.settings import DEFAULT_AS_OF
from edstar.sources.tables import reliable_checkpoint

NOT_SPECIFIED = "Not Specified"
PATIENT_DETAILS = ["first_name", "last_name", "birthdate", "ssn", "address", "city", "state", "county"]


def _los_micros() -> F.Column:
    return S.micros_between("enc_start_dt", "enc_end_dt").cast("decimal(38,0)")


def avg_los_by_condition(labelled: DataFrame) -> DataFrame:
    """Encounter count and ceiling of the exact mean stay in minutes, per description.

    An encounter counts once per code, and codes sharing a description merge.
    """
    grouped = (labelled
               .groupBy(S.default_label("description", NOT_SPECIFIED).alias("presenting_condition"))
               .agg(F.count("encntr_id").alias("encounter_count"),
                    F.sum(F.when(F.col("encntr_id").isNotNull(), _los_micros())).alias("los_us"),
                    F.count(F.when(F.col("encntr_id").isNotNull(), _los_micros())).alias("los_n")))
    return rank_report(grouped.select("presenting_condition",
                                      F.col("encounter_count").cast("bigint").alias("encounter_count"),
                                      S.exact_ceil_mean(F.col("los_us"), F.col("los_n")).alias("average_los")),
                       "average_los", ["presenting_condition"])


def los_by_condition_and_year(labelled: DataFrame) -> DataFrame:
    """The flagship mart split by calendar year of arrival."""
    grouped = (labelled
               .groupBy(S.default_label("description", NOT_SPECIFIED).alias("presenting_condition"),
                        F.year("enc_start_dt").alias("year"))
               .agg(F.count("encntr_id").alias("encounter_count"),
                    F.sum(F.when(F.col("encntr_id").isNotNull(), _los_micros())).alias("los_us"),
                    F.count(F.when(F.col("encntr_id").isNotNull(), _los_micros())).alias("los_n")))
    return (grouped.select("presenting_condition", F.col("year").cast("int").alias("year"),
                           F.col("encounter_count").cast("bigint").alias("encounter_count"),
                           S.exact_ceil_mean(F.col("los_us"), F.col("los_n")).alias("average_los"))
            .orderBy("presenting_condition", "year"))


def approx_los_quantiles_by_condition(labelled: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of stay per description, exact count.

    ``percentile_approx`` keeps a bounded sketch per group, merged across
    tasks, so a group of any size never gathers its rows.
    """
    return (labelled
            .groupBy(S.default_label("description", NOT_SPECIFIED).alias("presenting_condition"))
            .agg(F.count("encntr_id").cast("bigint").alias("encounter_count"),
                 F.percentile_approx("los_minute", [0.5, 0.9], accuracy).alias("q"))
            .select("presenting_condition", "encounter_count",
                    F.col("q")[0].cast("double").alias("median_los"),
                    F.col("q")[1].cast("double").alias("p90_los")))


def stay_outliers_by_condition(labelled: DataFrame, factor: float = 2.0, min_encounters: int = 10,
                               accuracy: int = 10000) -> DataFrame:
    """Encounters whose stay is more than ``factor`` times their condition's 90th percentile.

    An encounter is judged once per presenting condition it carries, and only
    conditions with at least ``min_encounters`` stays are judged. The
    percentile is a bounded ``percentile_approx`` sketch per condition, merged
    across tasks, so a condition holding most encounters never gathers its rows
    in one task; the returned ``p90_los`` is the threshold actually applied, so
    the outlier list is exact for it. The stays and the thresholds (one row per
    condition) are stored once; the thresholds are broadcast when their counted
    size allows, and above that the join shuffles and adaptive execution splits
    a hot condition.
    """
    # Stored once: both the percentiles and the outlier test read it, and
    # recomputing the labelled joins for each would cost more than the write.
    stays = reliable_checkpoint(
        labelled.where(F.col("encntr_id").isNotNull() & F.col("los_minute").isNotNull())
        .select(S.default_label("description", NOT_SPECIFIED).alias("presenting_condition"),
                "encntr_id", "patient_id", "enc_start_dt", "los_minute"))
    thresholds = reliable_checkpoint(
        stays.groupBy("presenting_condition")
        .agg(F.count(F.lit(1)).cast("bigint").alias("encounter_count"),
             F.percentile_approx("los_minute", 0.9, accuracy).cast("double").alias("p90_los"))
        .where(F.col("encounter_count") >= min_encounters))
    return (stays.join(thresholds, "presenting_condition", "inner")
            .where(F.col("los_minute") > F.lit(float(factor)) * F.col("p90_los"))
            .select("presenting_condition", "encntr_id", "patient_id", "enc_start_dt", "los_minute",
                    "p90_los", "encounter_count",
                    F.try_divide(F.col("los_minute"), F.col("p90_los")).alias("stay_ratio")))


def approx_distinct_patients_by_condition(labelled: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct patients per description."""
    return (labelled
            .groupBy(S.default_label("description", NOT_SPECIFIED).alias("presenting_condition"))
            .agg(F.approx_count_distinct("patient_id", rsd).cast("bigint").alias("patients")))


def standardize_descriptions(labelled: DataFrame, dictionary: DataFrame, dimension: DataFrame) -> DataFrame:
    """Stay per condition code, labelled from a standard dictionary, else the observed description."""
    per_code = (labelled.groupBy("code")
                .agg(F.count("encntr_id").cast("bigint").alias("encounter_count"),
                     F.sum(F.when(F.col("encntr_id").isNotNull(), _los_micros())).alias("los_us"),
                     F.count(F.when(F.col("encntr_id").isNotNull(), _los_micros())).alias("los_n")))
    dict_terms = dictionary.select(F.col("code").alias("d_code"), "preferred_term")
    observed = dimension.select(F.col("sctid").alias("o_code"), F.col("description").alias("observed"))
    joined = (per_code.join(dict_terms, per_code.code == dict_terms.d_code, "left")
              .join(observed, per_code.code == observed.o_code, "left"))
    label = F.coalesce("preferred_term", "observed", F.lit(NOT_SPECIFIED))
    source = (F.when(F.col("preferred_term").isNotNull(), "dictionary")
              .when(F.col("observed").isNotNull(), "observed").otherwise("none"))
    return joined.select("code", label.alias("label"), source.alias("source"), "encounter_count",
                         S.exact_ceil_mean(F.col("los_us"), F.col("los_n")).alias("average_los"))


def rank_report(df: DataFrame, measure: str, tiebreak: list[str]) -> DataFrame:
    """A mart sorted by its measure, largest first, with a tie-break for a total order."""
    return df.orderBy(F.desc(measure), *[F.asc_nulls_last(c) for c in tiebreak])


def trailing_period(df: DataFrame, column: str, as_of: dt.datetime = DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """Rows at or after ``as_of`` minus ``months`` calendar months, time of day kept."""
    return df.where(F.col(column) >= S.shift_months(S.ts_lit(as_of), -months))


def frequent_attenders(fact: DataFrame, patients: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                       months: int = 12, min_visits: int = 3) -> DataFrame:
    """Patients with at least ``min_visits`` ED encounters in the trailing window.

    Visits are counted before demographics are attached, so the join sees one
    row per kept patient.
    """
    recent = trailing_period(fact.where(F.col("encntr_id").isNotNull()), "enc_start_dt", as_of, months)
    counts = (recent.groupBy("patient_id").agg(F.count(F.lit(1)).alias("encounter_count"))
              .where(F.col("encounter_count") >= min_visits))
    details = patients.select("patient_id", *PATIENT_DETAILS)
    return rank_report(counts.join(details, "patient_id", "left")
                       .select("patient_id", *PATIENT_DETAILS, F.col("encounter_count").cast("bigint")),
                       "encounter_count", ["patient_id"])


def attender_conditions(labelled: DataFrame, attenders: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                        months: int = 12) -> DataFrame:
    """Presenting conditions of frequent attenders' visits in the trailing window."""
    visits = trailing_period(labelled, "enc_start_dt", as_of, months)
    # A NULL patient id is its own attender group, so the match is NULL-safe.
    who = attenders.select(F.col("patient_id").alias("attender_id"))
    return (visits.join(who, visits.patient_id.eqNullSafe(who.attender_id), "left_semi")
            .groupBy(S.default_label("description", NOT_SPECIFIED).alias("presenting_condition"))
            .agg(F.count_distinct("patient_id").cast("bigint").alias("attenders"),
                 F.count_distinct("encntr_id").cast("bigint").alias("visits")))


def rolling_visit_counts(visits: DataFrame, months: int = 12) -> DataFrame:
    """For each visit, the patient's visits in the ``months`` ending on its date.

    Visits are first reduced to one row per patient and day, so the window
    below holds at most one row per day for any patient, however many visits
    a hot patient id carries; the counts are joined back on (patient, day).
    Input columns: patient_id, visit_date. Output adds visits_12m.
    """
    windowed = rolling_day_counts(visits_per_day(visits), months).drop("day_visits")
    return visits.join(windowed, ["patient_id", "visit_date"], "inner")


def visits_per_day(visits: DataFrame) -> DataFrame:
    """One row per patient and day, with its number of visits (``day_visits``)."""
    return visits.groupBy("patient_id", "visit_date").agg(F.count(F.lit(1)).alias("day_visits"))


def rolling_day_counts(daily: DataFrame, months: int = 12) -> DataFrame:
    """Add ``visits_12m`` to one row per patient and day: visits in the ``months`` ending on that day."""
    frame = (f"sum(day_visits) OVER (PARTITION BY patient_id ORDER BY visit_date "
             f"RANGE BETWEEN INTERVAL {int(months)} MONTHS PRECEDING AND CURRENT ROW)")
    return daily.withColumn("visits_12m", F.expr(frame).cast("bigint"))


def monthly_frequent_attenders(fact: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, months: int = 12,
                               min_visits: int = 3) -> DataFrame:
    """Frequent attenders at every month end: visits in the ``months`` calendar months ending there.

    Visits are first counted per patient and month; each monthly count is then
    spread to the ``months`` month ends whose window contains it and summed.
    The work is linear in patient-months, with no window over a patient's
    history, so a hot patient id costs no more than any other. Month ends
    after ``as_of`` are left out; a NULL patient id is its own group.
    """
    monthly = (fact.where(F.col("encntr_id").isNotNull() & F.col("enc_start_dt").isNotNull())
               .groupBy("patient_id", F.trunc(F.to_date("enc_start_dt"), "month").alias("visit_month"))
               .agg(F.count(F.lit(1)).alias("n")))
    spread = (monthly.select("patient_id", "n", "visit_month",
                             F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("k"))
              .select("patient_id", "n", F.add_months("visit_month", F.col("k")).alias("month")))
    return (spread.where(F.last_day("month") <= S.ts_lit(as_of).cast("date"))
            .groupBy("month", "patient_id").agg(F.sum("n").cast("bigint").alias("visits_12m"))
            .where(F.col("visits_12m") >= min_visits)
            .select(F.last_day("month").alias("month_end"), "patient_id", "visits_12m"))


def rolling_attenders(fact: DataFrame, months: int = 12, min_visits: int = 3) -> DataFrame:
    """Visits in the moving twelve months ending on each ED visit's day, per patient."""
    visits = (fact.where(F.col("patient_id").isNotNull() & F.col("enc_start_dt").isNotNull())
              .select("encntr_id", "patient_id", F.to_date("enc_start_dt").alias("visit_date")))
    counted = rolling_visit_counts(visits, months)
    return counted.select("encntr_id", "patient_id", "visit_date", "visits_12m",
                          (F.col("visits_12m") >= min_visits).alias("frequent"))


def unidentified_patients(staged_patients: DataFrame, first: str = "Unknown", last: str = "Patient") -> DataFrame:
    """Ids under which arrivals nobody could identify are recorded; each stands for many people."""
    names = (F.col("first_name") == first) & (F.col("last_name") == last) & F.col("patient_id").isNotNull()
    return staged_patients.where(names).select("patient_id").distinct()


def identified(rows: DataFrame, unidentified: DataFrame) -> DataFrame:
    """Rows of a known patient: the id is neither NULL nor a placeholder."""
    return rows.where(F.col("patient_id").isNotNull()).join(unidentified, "patient_id", "left_anti").select(*rows.columns)


def return_visits(fact: DataFrame, hours: int = 72) -> DataFrame:
    """Each ED visit with the patient's first arrival within ``hours`` after its end, if any.

    A return is an arrival strictly after the visit's end and at most ``hours``
    after it. No visit is paired with another: each discharge is copied to the
    calendar days its window touches (at most ``hours // 24 + 1``), arrivals are
    keyed by their own day, and within each (patient, day) the next arrival
    after a discharge is a running minimum in reverse time order. The work is
    linear in visits, and a patient id with many visits spreads over its days.
    Visits without a patient id or either time are left out. Give only
    ``identified`` visits: two strangers under one id are no return.
    Output: encntr_id, patient_id, enc_start_dt, enc_end_dt, next_return, returned.
    """
    visits = (fact.where(F.col("patient_id").isNotNull() & F.col("enc_start_dt").isNotNull()
                         & F.col("enc_end_dt").isNotNull())
              .select("encntr_id", "patient_id", "enc_start_dt", "enc_end_dt"))
    window_end = F.timestamp_add("HOUR", F.lit(int(hours)), F.col("enc_end_dt"))
    discharges = visits.select(
        "patient_id", F.lit(0).alias("kind"), F.col("enc_end_dt").alias("t"),
        "encntr_id", "enc_start_dt", "enc_end_dt",
        F.explode(F.sequence(F.to_date("enc_end_dt"), F.to_date(window_end))).alias("day"))
    arrivals = visits.select(
        "patient_id", F.lit(1).alias("kind"), F.col("enc_start_dt").alias("t"),
        F.lit(None).cast("string").alias("encntr_id"), F.lit(None).cast("timestamp_ntz").alias("enc_start_dt"),
        F.lit(None).cast("timestamp_ntz").alias("enc_end_dt"), F.to_date("enc_start_dt").alias("day"))
    # Latest first, and a discharge before an arrival at the same time, so the rows
    # before a discharge are exactly the arrivals strictly after it on that day.
    later = (Window.partitionBy("patient_id", "day").orderBy(F.desc("t"), F.asc("kind"))
             .rowsBetween(Window.unboundedPreceding, -1))
    next_arrival = F.min(F.when(F.col("kind") == 1, F.col("t"))).over(later)
    copies = (discharges.unionByName(arrivals)
              .select("kind", "encntr_id", "patient_id", "enc_start_dt", "enc_end_dt", next_arrival.alias("nxt"))
              .where(F.col("kind") == 0))
    per_visit = (copies.groupBy("encntr_id", "patient_id", "enc_start_dt", "enc_end_dt")
                 .agg(F.min("nxt").alias("nxt")))
    within = F.col("nxt") <= F.timestamp_add("HOUR", F.lit(int(hours)), F.col("enc_end_dt"))
    return per_visit.select("encntr_id", "patient_id", "enc_start_dt", "enc_end_dt",
                            F.when(within, F.col("nxt")).alias("next_return"),
                            F.coalesce(within, F.lit(False)).alias("returned"))


def return_rate_by_condition(labelled: DataFrame, returns: DataFrame) -> DataFrame:
    """Per presenting condition: encounters, those followed by a return visit, and the rate.

    Counted like the stay mart: an encounter once per condition code, uncoded
    encounters under 'Not Specified'. The per-visit flags join on the visit's
    identity, and the grouping pre-aggregates in every task.
    """
    keys = ["encntr_id", "patient_id", "enc_start_dt", "enc_end_dt"]
    flagged = labelled.join(returns.select(*keys, "returned"), keys, "left")
    grouped = (flagged.groupBy(S.default_label("description", NOT_SPECIFIED).alias("presenting_condition"))
               .agg(F.count("encntr_id").cast("bigint").alias("encounter_count"),
                    F.count_if(F.coalesce(F.col("returned"), F.lit(False))).cast("bigint").alias("returns")))
    return grouped.select("presenting_condition", "encounter_count", "returns",
                          F.try_divide(F.col("returns").cast("double"), F.col("encounter_count").cast("double"))
                          .alias("return_rate"))


def hourly_census(fact: DataFrame) -> DataFrame:
    """ED occupancy per clock hour: visits present at some time in the hour, arrivals and departures.

    A visit counts in every hour from its arrival hour to its departure hour,
    both included. Each visit expands to the hours it touches, which staging
    bounds (stays over the maximum are quarantined, so at most 121 hours at the
    default five days), and the grouping pre-aggregates in every task, so the
    shuffle holds one row per hour and task whatever the number of visits.
    Hours with no visit present are not listed; visits missing a time are left out.
    """
    arrive = F.date_trunc("hour", "enc_start_dt").cast("timestamp_ntz")
    depart = F.date_trunc("hour", "enc_end_dt").cast("timestamp_ntz")
    hours = (fact.where(F.col("enc_start_dt").isNotNull() & F.col("enc_end_dt").isNotNull()
                        & (F.col("enc_start_dt") <= F.col("enc_end_dt")))
             .select(arrive.alias("arrive"), depart.alias("depart"))
             .select("arrive", "depart",
                     F.explode(F.sequence("arrive", "depart", F.expr("INTERVAL 1 HOUR"))).alias("hour")))
    return (hours.groupBy("hour")
            .agg(F.count(F.lit(1)).cast("bigint").alias("visits_present"),
                 F.count_if(F.col("hour") == F.col("arrive")).cast("bigint").alias("arrivals"),
                 F.count_if(F.col("hour") == F.col("depart")).cast("bigint").alias("departures")))


def hourly_census_by_condition(labelled: DataFrame) -> DataFrame:
    """ED occupancy per clock hour and presenting condition, with the hour's visits over all conditions.

    A visit is an encounter id. It counts once under each of its conditions and
    once in ``all_present``, however many rows or codes it has. Each visit's stays
    are brought together first, so the hours it touches are told apart within the
    visit and go into the counts without its id: a task holds counts per hour and
    condition, not a row per visit and hour.
    """
    visits = labelled.where(F.col("encntr_id").isNotNull() & (F.col("enc_start_dt") <= F.col("enc_end_dt"))).select(
        "encntr_id", *(F.date_trunc("hour", c).cast("timestamp_ntz").alias(a)
                       for c, a in (("enc_start_dt", "arrive"), ("enc_end_dt", "depart"))),
        S.default_label("description", NOT_SPECIFIED).alias("condition"))
    stays = visits.groupBy("encntr_id").agg(F.collect_set(F.struct("condition", "arrive", "depart")).alias("stays"))
    # The NULL condition stands for all of them.
    named = (stays.select("stays", F.explode(F.array_union("stays.condition", F.array(F.lit(None)))).alias("condition"))
             .select("condition", F.filter("stays", lambda x: F.col("condition").isNull()
                                           | (x["condition"] == F.col("condition"))).alias("stays")))
    hours = F.flatten(F.transform("stays", lambda x: F.sequence(x["arrive"], x["depart"], F.expr("INTERVAL 1 HOUR"))))
    rows = named.select("condition", "stays", F.explode(F.array_distinct(hours)).alias("hour_start"))
    counts = rows.groupBy("hour_start", "condition").agg(
        F.count(F.lit(1)).alias("present"),
        *(F.count_if(F.array_contains(f"stays.{c}", F.col("hour_start"))).alias(n)
          for c, n in (("arrive", "arrivals"), ("depart", "departures"))))
    overall = F.max(F.when(F.col("condition").isNull(), F.col("present"))).over(Window.partitionBy("hour_start"))
    return (counts.withColumn("all_present", overall).where(F.col("condition").isNotNull())
            .select("hour_start", F.col("condition").alias("presenting_condition"), "present", "arrivals", "departures",
                    "all_present"))


def medications_at_arrival(fact: DataFrame, medications: DataFrame, unidentified: DataFrame) -> DataFrame:
    """Drugs that each identified patient is taking when a visit begins: started before it and not over.

    Repeated and overlapping prescriptions of a drug count once. Visits and
    prescriptions meet per patient, so ids that stand for many people are left
    out first.
    """
    visits = identified(fact.select("encntr_id", "patient_id", "enc_start_dt"), unidentified).distinct()
    taken = (medications.where(F.col("med_cd").isNotNull() & F.col("med_start_dt").isNotNull())
             .select(F.col("patient_id").alias("who"), "med_cd", "med_start_dt", "med_end_dt").distinct())
    active = ((F.col("who") == F.col("patient_id")) & (F.col("med_start_dt") < F.col("enc_start_dt"))
              & (F.col("med_end_dt").isNull() | (F.col("med_end_dt") > F.col("enc_start_dt"))))
    return (visits.join(taken, active, "left").groupBy("encntr_id", "patient_id", "enc_start_dt")
            .agg(F.sort_array(F.collect_set("med_cd")).alias("drugs"))
            .select("encntr_id", "patient_id", "enc_start_dt", F.size("drugs").cast("bigint").alias("drug_count"), "drugs"))


def hospital_spells(emergency: DataFrame, inpatient: DataFrame, unidentified: DataFrame, hours: int = 24) -> DataFrame:
    """Join each identified patient's ED visits and inpatient stays into spells.

    Encounters belong together if they overlap or at most ``hours`` lie between
    them, directly or through others. A patient's encounters are read once in
    order of their start: one that begins more than ``hours`` after the latest end
    so far opens a new spell. ``admitted`` tells whether an inpatient stay began at
    or after an ED visit of the spell.
    """
    def clean(staged: DataFrame, ed: bool) -> DataFrame:
        return staged.where("dq_ind = 0").select("encntr_id", "patient_id", "enc_start_dt", "enc_end_dt",
                                                 F.lit(ed).alias("ed"))

    stays = identified(clean(emergency, True).unionByName(clean(inpatient, False)), unidentified).distinct()
    ordered = Window.partitionBy("patient_id").orderBy("enc_start_dt", "enc_end_dt", "encntr_id", "ed")
    latest = F.max("enc_end_dt").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("enc_start_dt") > F.timestamp_add("HOUR", F.lit(hours), latest), F.lit(True))
    numbered = (stays.withColumn("opens", opens.cast("int"))
                .withColumn("spell", F.sum("opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0))))
    ed, start = F.col("ed"), F.col("enc_start_dt")
    return (numbered.groupBy("patient_id", "spell")
            .agg(F.min(start).alias("spell_start"), F.max("enc_end_dt").alias("spell_end"),
                 F.count_distinct(F.when(ed, F.col("encntr_id"))).alias("ed_visits"),
                 F.count_distinct(F.when(~ed, F.col("encntr_id"))).alias("inpatient_stays"),
                 F.coalesce(F.max(F.when(~ed, start)) >= F.min(F.when(ed, start)), F.lit(False)).alias("admitted"))
            .drop("spell"))
