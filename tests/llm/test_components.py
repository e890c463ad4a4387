"""Connected components: right labels, and few tasks for a small graph."""

from __future__ import annotations

from edstar.llm.components import components


def test_a_small_graph_takes_few_tasks_however_many_partitions_shuffles_have(spark):
    chain = [(i, i + 1) for i in range(100, 120)]
    star = [(7, i) for i in range(200, 240)]
    edges = spark.createDataFrame([*chain, *star, star[0], (5, 5), (None, 9)], "a long, b long")
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    context = spark.sparkContext
    context.setJobGroup("small graph", "components of a small graph")
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = {r.id: r.component for r in components(edges).collect()}
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for k, v in before.items():
            spark.conf.set(k, v)
    assert found == {i: 100 for i in range(100, 121)} | {i: 7 for i in [7, *range(200, 240)]}
    tracker = context.statusTracker()
    jobs = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup("small graph")]
    stages = [tracker.getStageInfo(s) for job in jobs for s in job.stageIds]
    tasks = sum(s.numCompletedTasks for s in stages if s)
    assert 0 < tasks < 1500
