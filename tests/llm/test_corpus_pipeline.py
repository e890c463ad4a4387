"""The stages that drop documents, on rows whose ids repeat or are missing.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_drop_rows_and_not_ids(spark, scratch_dir):
    rng = random.Random(1)
    a, b, c, d, item = (" ".join(f"w{rng.randrange(400)}" for _ in range(40)) for _ in range(5))
    rows = [(5, a), (5, a), (None, a), (3, b), (4, b), (None, c + item), (6, d), (6, item), (None, c)]
    tables = {"documents": (rows, "doc_id bigint, text string"), "benchmark": ([(1, item)], "item_id bigint, text string"),
              "labels": ([], "doc_id bigint, quality int")}
    for name, (values, schema) in tables.items():
        spark.createDataFrame(values, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/{i}")
        docs = spark.read.parquet(f"{scratch_dir}/{i}")
    left = sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)
    assert left == sorted([(5, a), (3, b), (6, d), (None, c)], key=str)
