"""Release visits for research: pseudonyms, and patient details shared by at least ``k`` patients."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DETAILS = ["birth_decade", "state", "county"]


def coarse_levels(groups: DataFrame, k: int) -> DataFrame:
    """The level at which each group of equal details is shared by ``k`` patients; NULL if at none.

    ``groups`` has one row per birth decade, state and county, with its number
    of ``patients``. Level 1 keeps all three, each further level one less; only
    groups without an earlier level count. All patients of a group share its
    level, so patients themselves are never sorted or gathered.
    """
    out = groups.withColumn("level", F.when(F.col("patients") >= k, 1))
    for level, shared in enumerate((DETAILS[:2], DETAILS[:1], []), start=2):
        # The last level puts all remaining groups in one window: at most one row per decade and county.
        left = Window.partitionBy(*shared, F.col("level").isNull())
        enough = F.col("level").isNull() & (F.sum("patients").over(left) >= k)
        out = out.withColumn("level", F.when(enough, level).otherwise(F.col("level")))
    return out


def pseudonym(c: str, secret: str) -> Column:
    """A keyed digest of an id: the same for equal ids, and not to be found from the id without ``secret``."""
    inner = F.sha2(F.concat(F.lit(secret), F.col(c)), 256)
    return F.sha2(F.concat(F.lit(secret), inner), 256)


def research_visits(fact: DataFrame, labelled: DataFrame, patients: DataFrame, secret: str, k: int = 10) -> DataFrame:
    """Visits of identified patients without ids, names or dates.

    A patient that no level hides among ``k`` is left out with all visits.
    """
    visits = fact.where("patient_id is not null")
    decade = (F.floor(F.year("birthdate") / 10) * 10).cast("int").alias("birth_decade")
    people = (visits.select("patient_id").distinct()
              .join(patients.select("patient_id", decade, "state", "county"), "patient_id", "left"))
    levels = coarse_levels(people.groupBy(*DETAILS).agg(F.count(F.lit(1)).alias("patients")), k).alias("l")
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"l.{c}")) for c in DETAILS]
    shown = [F.when(F.col("level") <= 3 - i, F.col(f"p.{c}")).alias(c) for i, c in enumerate(DETAILS)]
    released = (people.alias("p").join(levels.where("level is not null"), same)
                .select("patient_id", pseudonym("patient_id", secret).alias("person"), "level", *shown))
    named = labelled.groupBy("encntr_id").agg(F.sort_array(F.collect_set("description")).alias("conditions"))
    return (visits.join(named, "encntr_id", "left").join(released, "patient_id")
            .select("person", "level", *DETAILS, F.year("enc_start_dt").alias("visit_year"), "los_minute",
                    F.coalesce("conditions", F.array().cast("array<string>")).alias("conditions")))
