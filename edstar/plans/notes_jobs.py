"""Triage-note jobs over one input folder (clinical_notes and the disease_terms lexicon)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edstar.operators import extractor, notes
from edstar.plans.models import EdModels
from edstar.settings import DEFAULT_AS_OF, Settings
from edstar.sources.tables import Sources


def _extraction(spark: SparkSession, data_dir: str) -> notes.Extraction:
    src = Sources(spark, data_dir)
    return notes.Extraction(src.clinical_notes, src.disease_terms)


def note_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return notes.note_tokens(Sources(spark, data_dir).clinical_notes)


def disease_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    return notes.disease_mentions(src.clinical_notes, src.disease_terms)


def coded_note_mentions(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Diseases mentioned in each note with their condition codes, to join notes to the coded warehouse."""
    m = EdModels(spark, data_dir, Settings(as_of=as_of))
    codes = notes.term_codes(m.code_vocabulary, m.src.disease_terms)
    return notes.coded_mentions(notes.disease_mentions(m.src.clinical_notes, m.src.disease_terms), codes)


def notes_without_mention(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    return notes.notes_without_mention(src.clinical_notes, src.disease_terms)


def match_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return _extraction(spark, data_dir).matched_spans().select(
        "note_id", "start_token", "end_token", "span_text")


def resolve_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return _extraction(spark, data_dir).chosen_spans().select(
        "note_id", "span_idx", "start_token", "end_token", "span_text")


def clean_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return _extraction(spark, data_dir).cleaned_spans().select(
        "note_id", "span_idx", "start_token", "end_token", "span_text", "cleaned")


def span_diseases(spark: SparkSession, data_dir: str) -> DataFrame:
    return _extraction(spark, data_dir).span_diseases().select(
        "note_id", "span_idx", "start_token", "end_token", "term", "disease")


def primary_disorder_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    return _extraction(spark, data_dir).primary_disorder().select(
        "note_id", "note_text", "primary_disorder", "found_by")


def primary_disorder_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notes per extracted primary disorder, most frequent first; NULL counts as its own row."""
    pd_ = _extraction(spark, data_dir).primary_disorder()
    return (pd_.groupBy("primary_disorder").agg(F.count(F.lit(1)).cast("bigint").alias("notes"))
            .orderBy(F.desc("notes"), F.asc_nulls_last("primary_disorder")))


def apply_extractor(spark: SparkSession, data_dir: str, factory: extractor.ExtractorFactory) -> DataFrame:
    """Every note with the primary disorder that a pretrained model, built by ``factory``, finds in it."""
    notes = Sources(spark, data_dir).clinical_notes
    return extractor.apply_extractor(notes.select("note_id", "note_text"), factory)
