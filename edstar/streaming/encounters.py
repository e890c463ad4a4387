"""Structured Streaming jobs over the encounter extract.

Both jobs read the extract as a file stream with its declared schema and
process each micro-batch with ``foreachBatch``. Every write is an anti-join
against what the target already holds, so replaying a batch after a failure
adds nothing twice; the stream's checkpoint records which files were
processed, so a restart resumes where it stopped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edstar.operators import marts, staging, warehouse
from edstar.settings import DEFAULT_AS_OF
from edstar.sources.tables import Warehouse

ENCOUNTER_SCHEMA = ("id string, start string, stop string, patient string, organization string, "
                    "provider string, payer string, encounterclass string, code string, description string, "
                    "base_encounter_cost string, total_claim_cost string, payer_coverage string, "
                    "reasoncode string, reasondescription string")
STAGED_COLUMNS = ["encntr_id", "patient_id", "enc_start_dt", "enc_end_dt", "reason_snomed_cd", "reason_desc",
                  "dq_ind", "dq_reason"]
STAGED_SCHEMA = ("encntr_id string, patient_id string, enc_start_dt timestamp_ntz, enc_end_dt timestamp_ntz, "
                 "reason_snomed_cd bigint, reason_desc string, dq_ind int, dq_reason string")
VISIT_COLUMNS = ["encntr_id", "patient_id", "enc_start_dt", "enc_end_dt", "reason_snomed_cd"]


def read_extract_stream(spark: SparkSession, folder: str, file_glob: str = "encounters*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed extract files of ``folder``, or that one file, as a stream with the declared raw schema."""
    reader = spark.readStream.schema(ENCOUNTER_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def append_new(wh: Warehouse, rows: DataFrame, name: str, columns: list[str],
               partition_col: str | None = None) -> None:
    """Append the rows of ``rows`` that table ``name`` does not hold yet (NULLs compare equal).

    With ``partition_col`` the table is partitioned by it, and only the
    partitions the new rows fall in are read for the comparison.
    """
    keep = columns + ([partition_col] if partition_col else [])
    rows = rows.select(*keep).distinct()
    existing = wh.try_read(name)
    if existing is not None:
        if partition_col:
            # Three values reach the driver: the batch's partition range and whether it has NULLs.
            lo, hi, nulls = rows.agg(F.min(partition_col), F.max(partition_col),
                                     F.count_if(F.col(partition_col).isNull())).first()
            in_range = F.col(partition_col).between(lo, hi) if lo is not None else F.lit(False)
            existing = existing.where(in_range | (F.col(partition_col).isNull() & F.lit(nulls > 0)))
        cond = None
        for c in keep:
            part = rows[c].eqNullSafe(existing[c])
            cond = part if cond is None else cond & part
        rows = rows.join(existing.select(*keep), cond, "left_anti")
    if partition_col:
        # Rows of one partition come together, so a batch adds few files to each; a large one is split by size.
        rows = rows.hint("rebalance", partition_col)
    writer = rows.write.mode("append")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(wh.path(name))


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, batch by batch, and stop."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def incremental_encounter_ingest(stream: DataFrame, wh: Warehouse, checkpoint: str,
                                 as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stage ED encounters as extract rows arrive; flagged rows also go to quarantine.

    The staged table ends up holding exactly the distinct staged rows of the
    whole extract, whatever the batch boundaries or arrival order.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = (staging.stage_encounters(batch, as_of).select(*STAGED_COLUMNS)
                  .withColumn("start_month", F.trunc(F.to_date("enc_start_dt"), "month")).persist())
        append_new(wh, staged, "stg_encounters_ed", STAGED_COLUMNS, partition_col="start_month")
        append_new(wh, staged.where(F.col("dq_ind") == 1), "int_encounters_ed_dqflagged", STAGED_COLUMNS,
                   partition_col="start_month")
        staged.unpersist()

    run_stream(stream, handle, checkpoint)
    return read_staged(wh, "stg_encounters_ed")


def read_staged(wh: Warehouse, name: str) -> DataFrame:
    """A month-partitioned staged table in its staged shape (empty if never written)."""
    staged = wh.try_read(name)
    if staged is None:
        return wh.spark.createDataFrame([], STAGED_SCHEMA)
    return staged.select(*STAGED_COLUMNS)


def streaming_attendance_alerts(stream: DataFrame, wh: Warehouse, checkpoint: str,
                                as_of: dt.datetime = DEFAULT_AS_OF, months: int = 12,
                                min_visits: int = 3) -> DataFrame:
    """Alert on each visit that brings its patient to ``min_visits`` visits within ``months``.

    Each batch adds its new clean visits, then recounts only what they can
    change: for each touched patient, the visits dated from the batch's earliest
    visit day to ``months`` after its latest (plus three days, for month-end
    clamping), counted over the history from ``months`` before the earliest.
    A late visit can raise the counts of that patient's later visits, so those
    are recounted too. Alert events are appended with their count; a visit's
    count only grows as visits arrive, so the final alert is its largest count.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = staging.stage_encounters(batch, as_of)
        visits = (warehouse.clean_encounters(staged).where(F.col("patient_id").isNotNull())
                  .withColumn("visit_month", F.trunc(F.to_date("enc_start_dt"), "month")).persist())
        if visits.limit(1).count() == 0:
            visits.unpersist()
            return
        append_new(wh, visits, "stream_visits", VISIT_COLUMNS, partition_col="visit_month")
        bounds = (visits.groupBy("patient_id")
                  .agg(F.min(F.to_date("enc_start_dt")).alias("lo"), F.max(F.to_date("enc_start_dt")).alias("hi"))
                  .select("patient_id", F.add_months("lo", -months).alias("from_day"), F.col("lo").alias("emit_from"),
                          F.date_add(F.add_months("hi", months), 3).alias("emit_to"))).persist()
        # Two dates reach the driver: the months any recount can touch, for partition pruning.
        first_day, last_day = bounds.agg(F.min("from_day"), F.max("emit_to")).first()
        history = (wh.read("stream_visits")
                   .where(F.col("visit_month").between(F.trunc(F.lit(first_day), "month"), F.lit(last_day)))
                   .withColumn("visit_date", F.to_date("enc_start_dt")))
        # Only days are joined and windowed by patient, however many visits an id carries.
        days = (marts.visits_per_day(history).join(bounds, "patient_id")
                .where(F.col("visit_date").between(F.col("from_day"), F.col("emit_to"))))
        busy = (marts.rolling_day_counts(days, months)
                .where((F.col("visit_date") >= F.col("emit_from")) & (F.col("visits_12m") >= min_visits))
                .select("patient_id", "visit_date", "visits_12m"))
        alerts = (history.join(busy, ["patient_id", "visit_date"])
                  .select(*VISIT_COLUMNS, "visit_date", "visits_12m",
                          F.trunc("visit_date", "month").alias("visit_month")))
        # Events are month-partitioned too, so the duplicate check reads only the recounted months.
        append_new(wh, alerts, "stream_alert_events", VISIT_COLUMNS + ["visit_date", "visits_12m"],
                   partition_col="visit_month")
        bounds.unpersist()
        visits.unpersist()

    run_stream(stream, handle, checkpoint)
    return final_alerts(wh)


def final_alerts(wh: Warehouse) -> DataFrame:
    """One row per alerted visit with its final count."""
    events = wh.try_read("stream_alert_events")
    if events is None:
        spark = wh.spark
        return spark.createDataFrame([], "encntr_id string, patient_id string, visit_date date, visits_12m bigint")
    best = events.groupBy(*VISIT_COLUMNS).agg(F.max("visit_date").alias("visit_date"),
                                              F.max("visits_12m").alias("visits_12m"))
    return best.select("encntr_id", "patient_id", "visit_date", F.col("visits_12m").cast("bigint"))
