"""Session construction and the shared storage locations a job writes to."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "edstar",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the engine: UTC, ANSI, adaptive execution.

    On a cluster ``master`` stays ``None`` so the launcher decides. Shuffle
    partitions default to Spark's own setting, which adaptive execution then
    coalesces to the data actually shuffled.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        # Size coalesced shuffle partitions by bytes (the advisory size), not by core count.
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Keys of research releases stay out of printed plans and event logs.
        "spark.sql.redaction.string.regex": "release-key:[0-9A-Za-z]+",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``; when the session names none,
    the warehouse folder is used, which is shared storage on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        root = root.rstrip("/") + "/_checkpoints"
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Where published tables live: the session's warehouse folder."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def dataset_namespace(data_dir: str) -> str:
    """A stable folder name for the tables derived from one input folder."""
    norm = os.path.abspath(data_dir.rstrip("/")) if "://" not in data_dir else data_dir.rstrip("/")
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:12]
    base = os.path.basename(norm) or "data"
    safe = "".join(ch if ch.isalnum() else "_" for ch in base)
    return f"ed_{safe}_{digest}"
