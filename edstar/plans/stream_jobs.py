"""Streaming jobs over one input folder's encounter extract."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from edstar.settings import DEFAULT_AS_OF
from edstar.sources.tables import Warehouse, checkpoint_folder
from edstar.streaming import encounters as streams


def _run_id(as_of: dt.datetime) -> str:
    return as_of.strftime("%Y%m%dT%H%M%S")


def _progress_folder(spark: SparkSession, data_dir: str, job: str, wh: Warehouse) -> str:
    """Stream progress belongs to its target tables, so it is keyed by their location too."""
    target = hashlib.sha1(wh.root.encode("utf-8")).hexdigest()[:12]
    return checkpoint_folder(spark, data_dir, f"{job}/{target}")


def _extract_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    """The encounter extract as a stream, whether it landed as one file or as a folder of part files.

    Written as a pattern (the braces), the path may name either.
    """
    path = f"{data_dir.rstrip('/')}/{{encounters.parquet}}"
    return streams.read_extract_stream(spark, path, "*", max_files_per_trigger)


def incremental_encounter_ingest(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stage the extract's ED encounters as a stream; a rerun resumes from its checkpoint."""
    stream = _extract_stream(spark, data_dir, max_files_per_trigger)
    base = Warehouse.for_dataset(spark, data_dir)
    wh = Warehouse(spark, f"{base.root}/stream_ingest/{_run_id(as_of)}")
    checkpoint = _progress_folder(spark, data_dir, f"stream_ingest/{_run_id(as_of)}", wh)
    return streams.incremental_encounter_ingest(stream, wh, checkpoint, as_of)


def streaming_attendance_alerts(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                                months: int = 12, min_visits: int = 3,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Frequent-attendance alerts over the streamed extract; a rerun resumes from its checkpoint."""
    stream = _extract_stream(spark, data_dir, max_files_per_trigger)
    run = f"{_run_id(as_of)}_{months}_{min_visits}"
    base = Warehouse.for_dataset(spark, data_dir)
    wh = Warehouse(spark, f"{base.root}/stream_alerts/{run}")
    checkpoint = _progress_folder(spark, data_dir, f"stream_alerts/{run}", wh)
    return streams.streaming_attendance_alerts(stream, wh, checkpoint, as_of, months, min_visits)
