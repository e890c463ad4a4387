"""Account for landed rows: what became of each on its way to the warehouse.

Every raw row, duplicates included, has one fate: the first rule that kept it
out, or ``loaded``. Rows are counted per target row before any join, so copies
and flagged rows never travel one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VISIT = ["encntr_id", "patient_id", "enc_start_dt", "enc_end_dt"]


def totals(counted: DataFrame, table: str) -> DataFrame:
    """Rows per fate; ``counted`` has one row per fate and target row, with its raw rows ``n``."""
    loaded = F.col("fate") == "loaded"
    return counted.groupBy("fate").agg(F.sum("n").alias("row_count"), F.count_if(loaded).alias("target_rows")).select(
        F.lit(table).alias("table_name"), "fate", "row_count", "target_rows")


def encounter_fates(typed: DataFrame, in_cohort: Column, table: str, preferred: DataFrame | None = None) -> DataFrame:
    """Fates of an encounter extract: other class, the staging rule that flags a row, superseded, or loaded.

    ``typed`` are all its rows with their flags. A row is superseded if its
    encounter is among the ``preferred`` ones of another feed.
    """
    fate = F.when(F.coalesce(in_cohort, F.lit(False)), F.col("dq_reason")).otherwise("other_class")
    counted = (typed.withColumn("fate", fate)
               .select("fate", *(F.when(F.col("fate").isNull(), F.col(c)).alias(c) for c in VISIT))
               .groupBy("fate", *VISIT).agg(F.count(F.lit(1)).alias("n")))
    taken = F.lit(None).cast("string")
    if preferred is not None:
        ids = preferred.select("encntr_id").distinct().withColumn("taken", F.lit("superseded"))
        counted, taken = counted.join(ids, "encntr_id", "left"), F.col("taken")
    return totals(counted.withColumn("fate", F.coalesce("fate", taken, F.lit("loaded"))), table)


def condition_fates(typed: DataFrame, fact: DataFrame, table: str = "conditions") -> DataFrame:
    """Fates of condition rows: no ED encounter, onset after every arrival, no code, or loaded into the bridge."""
    arrivals = fact.groupBy("encntr_id").agg(F.max("enc_start_dt").alias("last_arrival"))
    onset = F.col("con_start_dt")
    fate = (F.when(F.col("last_arrival").isNull(), "no_ed_encounter")
            .when(onset.isNull() | (onset > F.col("last_arrival")), "not_presenting")
            .when(F.col("con_snomed_cd").isNull(), "code_missing").otherwise("loaded"))
    counted = (typed.groupBy("encntr_id", "con_start_dt", "con_snomed_cd").agg(F.count(F.lit(1)).alias("n"))
               .join(arrivals, "encntr_id", "left")
               .groupBy(fate.alias("fate"), "encntr_id", "con_snomed_cd").agg(F.sum("n").alias("n")))
    return totals(counted, table)


def confirm(accounts: DataFrame, extracts: dict[str, DataFrame], fact: DataFrame, feeds: tuple[str, ...]) -> None:
    """Raise ``ValueError`` unless the accounts add up to the rows of each extract and of the stored fact table."""
    found = {r.table_name: r for r in accounts.groupBy("table_name").agg(
        F.sum("row_count").alias("rows"), F.sum("target_rows").alias("targets")).collect()}
    wrong = []
    for table, df in extracts.items():
        rows, landed = (found[table].rows if table in found else 0), df.count()
        if rows != landed:
            wrong.append(f"{table}: {rows} rows accounted for, {landed} landed")
    loaded, stored = sum(found[t].targets for t in feeds if t in found), fact.count()
    if loaded != stored:
        wrong.append(f"encounter fact: {loaded} rows accounted for, {stored} stored")
    if wrong:
        raise ValueError("; ".join(wrong))
