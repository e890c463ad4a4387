"""Intermediate tables in the shared folder."""

from __future__ import annotations

import time

from edstar.llm.storage import stored


def shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {n for n in names if n.startswith("shuffle_")}


def test_stored_rows_leave_no_shuffle_files(spark):
    before = shuffle_files(spark)
    counts = spark.range(100).groupBy("id").count()
    rows = stored(counts)
    until = time.monotonic() + 10
    while (left := shuffle_files(spark) - before) and time.monotonic() < until:
        time.sleep(0.1)
    assert not left and rows.count() == counts.count() == 100
