"""Assessment jobs: profiles of the raw extracts, feed comparison, reconciliation and linkage."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edstar.operators import feeds, profiles
from edstar.plans.models import EdModels
from edstar.settings import DEFAULT_AS_OF, SOURCE_TABLES, Settings
from edstar.sources.tables import Sources, Warehouse, checkpoint_folder, reliable_checkpoint


def key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    return profiles.key_profile({t: src.table(t) for t in ["patients", "encounters",
                                                           "encounters_schema_change_batch"]})


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.conflicting_duplicates(Sources(spark, data_dir).patients)


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    return feeds.feed_overlap(src.encounters_schema_change_batch, src.encounters)


def shared_records(spark: SparkSession, data_dir: str, cohort: str = "emergency") -> DataFrame:
    src = Sources(spark, data_dir)
    return feeds.shared_records(src.encounters_schema_change_batch.where(F.col("encounter_type") == cohort),
                                src.encounters.where(F.col("encounterclass") == cohort))


def new_records(spark: SparkSession, data_dir: str, cohort: str = "emergency") -> DataFrame:
    src = Sources(spark, data_dir)
    return feeds.new_records(src.encounters_schema_change_batch.where(F.col("encounter_type") == cohort),
                             src.encounters.where(F.col("encounterclass") == cohort))


def compare_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    return feeds.compare_feeds(src.encounters, src.encounters_schema_change_batch)


def timestamp_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    return feeds.timestamp_offsets(src.encounters, src.encounters_schema_change_batch)


def inverted_interval_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.inverted_interval_rate(Sources(spark, data_dir).encounters)


def long_stay_rate(spark: SparkSession, data_dir: str, days: int = 5) -> DataFrame:
    return profiles.long_stay_rate(Sources(spark, data_dir).encounters, days)


def missing_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.missing_rate(Sources(spark, data_dir).encounters)


def missingness_by_group(spark: SparkSession, data_dir: str, by: str = "encounterclass") -> DataFrame:
    return profiles.missingness_by_group(Sources(spark, data_dir).encounters, by)


def encounter_quality_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.encounter_quality_assessment(Sources(spark, data_dir).encounters)


def life_date_profile(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return profiles.life_date_profile(Sources(spark, data_dir).patients, as_of)


def ssn_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.ssn_format_profile(Sources(spark, data_dir).patients)


def patient_quality_assessment(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return profiles.patient_quality_assessment(Sources(spark, data_dir).patients, as_of)


def descriptions_per_code(spark: SparkSession, data_dir: str, cohort: str = "all") -> DataFrame:
    return profiles.descriptions_per_code(Sources(spark, data_dir).encounters, cohort)


def top_ambiguous_codes(spark: SparkSession, data_dir: str, k: int = 5, cohort: str = "all") -> DataFrame:
    return profiles.top_ambiguous_codes(profiles.descriptions_per_code(Sources(spark, data_dir).encounters, cohort), k)


def code_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.code_cardinality(Sources(spark, data_dir).encounters)


def column_profile(spark: SparkSession, data_dir: str, tables: tuple[str, ...] = SOURCE_TABLES) -> DataFrame:
    src = Sources(spark, data_dir)
    return profiles.column_profile({t: src.table(t) for t in tables})


def feed_schema_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    return profiles.feed_schema_comparison(src.encounters, src.encounters_schema_change_batch)


def dq_example_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return profiles.dq_example_rows(Sources(spark, data_dir).encounters, n)


def split_address(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.split_address(Sources(spark, data_dir).patients)


def reconcile_feeds(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Merge the feeds, upsert the result into the reconciled encounter table by id, and return this run's rows."""
    m = EdModels(spark, data_dir, Settings(as_of=as_of))
    merged = reliable_checkpoint(feeds.reconcile_feeds(m.stg_encounters_ed, m.stg_encounters_ed_schema_change))
    upsert(Warehouse.for_dataset(spark, data_dir), merged, "reconciled_encounters", "encntr_id")
    return merged


def upsert(wh: Warehouse, rows: DataFrame, name: str, key: str) -> DataFrame:
    """Replace the rows of table ``name`` whose key is in ``rows``, and add the others."""
    existing = wh.try_read(name)
    if existing is None:
        merged = rows
    else:
        kept = existing.join(rows.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti")
        merged = kept.unionByName(rows.select(*existing.columns))
    return wh.publish(merged, name)


def encounter_master_index(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Match legacy encounters to main-feed ones by patient and times, and store the index."""
    m = EdModels(spark, data_dir, Settings(as_of=as_of))
    index = feeds.encounter_master_index(m.stg_encounters_ed, m.stg_encounters_ed_schema_change)
    return Warehouse.for_dataset(spark, data_dir).publish(index, "encounter_master_index")


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """References to patients and encounters that no extract holds, per table and column."""
    src = Sources(spark, data_dir)
    feeds_of, events = ["encounters", "encounters_schema_change_batch"], ["conditions", "medications", "observations"]
    return feeds.orphan_references(
        {t: src.table(t) for t in ["patients", *feeds_of, *events]},
        {"patient": [("patients", "id")], "encounter": [(t, "id") for t in feeds_of]},
        [*((t, "patient") for t in feeds_of + events), *((t, "encounter") for t in events)])


def column_relationships(spark: SparkSession, data_dir: str, min_share: float = 0.9) -> DataFrame:
    """Columns of the extracts that hold each other's values: keys, and columns that were renamed."""
    src = Sources(spark, data_dir)
    return profiles.column_relationships({t: src.table(t) for t in [*SOURCE_TABLES, "clinical_notes"]}, min_share)


def namespace_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    return feeds.namespace_ids(src.encounters, src.encounters_schema_change_batch)


def link_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.link_records(EdModels(spark, data_dir).stg_patients)


def map_master_ids(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    m = EdModels(spark, data_dir, Settings(as_of=as_of))
    mapped = feeds.map_master_ids(m.fct_encounters_ed_all, feeds.link_records(m.stg_patients))
    return mapped.select("encntr_id", "patient_id", "master_patient_id", "enc_start_dt", "enc_end_dt",
                         "los_minute", "last_db_run")


def master_patient_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitive patient clusters; each propagation round is checkpointed to cut lineage."""
    staged = EdModels(spark, data_dir).stg_patients
    folder = f"{checkpoint_folder(spark, data_dir, 'patient_clusters')}/{uuid.uuid4().hex}"
    state = {"round": 0}

    def cut(df: DataFrame) -> DataFrame:
        state["round"] += 1
        path = f"{folder}/round_{state['round']}"
        df.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)

    return feeds.master_patient_clusters(staged, checkpoint=cut)
