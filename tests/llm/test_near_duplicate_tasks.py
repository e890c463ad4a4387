"""Near-duplicates of a small table take few tasks, so that Spark's driver keeps few records."""

from __future__ import annotations

from edstar.llm.near_duplicates import near_duplicates


def test_a_small_table_takes_few_tasks_however_many_partitions_shuffles_have(spark):
    # Made-up texts: ten near copies, three exact ones, and one of its own.
    long = " ".join(f"w{i}" for i in range(60))
    texts = [*(f"{long} end{i}" for i in range(10)), *["one two three four five six"] * 3, "another text of its own here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    context = spark.sparkContext
    context.setJobGroup("small table", "near-duplicates of a small table")
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for k, v in before.items():
            spark.conf.set(k, v)
    assert found == {i: 0 for i in range(10)} | {10: 10, 11: 10, 12: 10, 13: 13}
    tracker = context.statusTracker()
    jobs = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup("small table")]
    stages = [tracker.getStageInfo(s) for job in jobs for s in job.stageIds]
    tasks = sum(s.numCompletedTasks for s in stages if s)
    assert 0 < tasks < 3000, tasks
