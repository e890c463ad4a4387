"""How likely a patient is to attend often in the coming year, learned from the year before the cutoff.

Only what had happened before the cutoff is used. The model learns from the
state of every patient a year before the cutoff and from their visits since,
and is then applied to their state at the cutoff.

A patient's state is a few small whole numbers, so all patients in one state
become one weighted row: Spark counts the states of all patients, and the fit
reads a table whose size is bounded however many patients there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edstar.functions import scalars as S

# Visits are counted over these spans of months before the cutoff, the last one without an end.
SPANS = ((0, 3), (3, 12), (12, 24), (24, None))
STATE = [*(f"visits_{i}" for i in range(len(SPANS))), "months_since"]
HIGHEST = 12


def level(count: Column) -> Column:
    """A count as a level that rises by one each time the count doubles, up to ``HIGHEST``."""
    return F.least(F.ceil(F.log2(F.coalesce(count, F.lit(0)) + 1)), F.lit(HIGHEST)).cast("int")


def states(visits: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Each patient's state at ``cutoff``, from visits (patient_id, start) that began before it."""
    at, start = S.ts_lit(cutoff), F.col("start")
    counts = []
    for i, (near, far) in enumerate(SPANS):
        inside = start < S.shift_months(at, -near)
        inside = inside if far is None else inside & (start >= S.shift_months(at, -far))
        counts.append(level(F.count_if(inside)).alias(f"visits_{i}"))
    months = F.months_between(at, F.max("start")).cast("int")
    return visits.where(start < at).groupBy("patient_id").agg(*counts, level(months).alias("months_since"))


def frequent_from(visits: DataFrame, first: dt.datetime, months: int, min_visits: int) -> DataFrame:
    """Visits of each patient in the ``months`` from ``first``, and whether they are ``min_visits`` or more."""
    at, start = S.ts_lit(first), F.col("start")
    return (visits.where((start >= at) & (start < S.shift_months(at, months))).groupBy("patient_id")
            .agg(F.count(F.lit(1)).alias("visits_after")).withColumn("frequent", F.col("visits_after") >= min_visits))


def learn(examples: DataFrame):
    """Fit a logistic model on patient states with ``frequent``, counted into weighted rows."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    counts = examples.groupBy(*STATE, F.col("frequent").cast("double").alias("label")).agg(
        F.count(F.lit(1)).cast("double").alias("weight"))
    # A patient who never came back and one who always did keep the model defined if the year lacks either kind.
    ends = counts.sparkSession.createDataFrame([(*([0] * len(SPANS)), HIGHEST, 0.0, 1.0),
                                                (*([HIGHEST] * len(SPANS)), 0, 1.0, 1.0)], counts.schema)
    # One ordered partition makes equal counts give equal models.
    rows = counts.unionByName(ends).coalesce(1).sortWithinPartitions(*STATE, "label", "weight")
    assembler = VectorAssembler(inputCols=STATE, outputCol="features")
    fitted = LogisticRegression(weightCol="weight", regParam=0.001).fit(assembler.transform(rows))
    return fitted.intercept, dict(zip(STATE, fitted.coefficients.toArray().tolist()))


def attender_risk(history: DataFrame, visits: DataFrame, cutoff: dt.datetime, months: int = 12,
                  min_visits: int = 3) -> DataFrame:
    """Each patient's risk of ``min_visits`` or more visits in the ``months`` from ``cutoff``, next to what happened.

    ``visits`` are all visits (patient_id, start), and give the observed columns.
    ``history`` are those known at the cutoff: the risk rests on them alone. There is
    a row for every patient with a visit before the cutoff; one whom the history
    lacks has the risk of a patient who hasn't come for years.
    """
    before = dt.datetime.combine(add_months(cutoff.date(), -months), cutoff.time())
    known = history.where((F.col("start") < S.ts_lit(cutoff)))
    since = frequent_from(known, before, months, min_visits)
    examples = (states(known, before).join(since, "patient_id", "left")
                .withColumn("frequent", F.coalesce("frequent", F.lit(False))))
    intercept, weights = learn(examples)
    missing = {**{c: 0 for c in STATE}, "months_since": HIGHEST}
    score = F.lit(intercept)
    for c in STATE:
        score = score + F.lit(weights[c]) * F.coalesce(c, F.lit(missing[c]))
    seen = visits.where(F.col("start") < S.ts_lit(cutoff)).groupBy("patient_id").agg(F.count(F.lit(1)).alias("visits_before"))
    return (seen.join(frequent_from(visits, cutoff, months, min_visits), "patient_id", "left")
            .join(states(known, cutoff), "patient_id", "left")
            .select("patient_id", "visits_before", F.coalesce("visits_after", F.lit(0)).cast("bigint").alias("visits_after"),
                    F.coalesce("frequent", F.lit(0 >= min_visits)).alias("frequent"),
                    (1 / (1 + F.exp(-score))).alias("risk")))


def add_months(day: dt.date, months: int) -> dt.date:
    """A calendar-month shift; month ends clamp."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    last = (dt.date(year + (month == 11), (month + 1) % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month + 1, min(day.day, last))
