"""Web archives read back whole, and nearest vectors equal to brute force. Pages and vectors are made up."""

from __future__ import annotations

import numpy as np

from edstar.llm import nearest, warc


def test_pages_survive_archiving(spark):
    rows = [(5, "http://a/x", "<p>é</p>"), (2, "http://b\r\nX: y", "<p>é</p>"), (3, None, None), (4, "u", ""),
            (9, "u", "x\r\n\r\ny" * 3000), (None, "u", "<p>é</p>"), (9, "u", "x\r\n\r\ny" * 3000)]
    index = warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    got = sorted((r.page_id or 0, r.record_type, r.refers_to, r.payload_bytes, r.payload and bytes(r.payload).decode())
                 for r in warc.read_records(index).collect())
    long = rows[4][2]
    assert got == [(0, "response", None, 9, "<p>é</p>"), (2, "response", None, 9, "<p>é</p>"),
                   (3, "response", None, 0, bytearray()), (4, "revisit", 3, 0, None), (5, "revisit", 2, 9, None),
                   (9, "response", None, len(long), long), (9, "response", None, len(long), long)]
    assert warc.read_records(index.where("page_id = 5")).first().payload_digest == warc.payload_sha1("<p>é</p>".encode())
    assert warc.read_records(index.limit(0)).count() == 0


def test_nearby_records_share_a_read():
    assert list(warc.ranges([(0, 10), (10, 5), (10 ** 6, 3)])) == [[(0, 10), (10, 5)], [(10 ** 6, 3)]]


def test_nearest_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 100)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 10)
    rng = np.random.default_rng(1)
    vectors = {i: rng.normal(size=8).astype(np.float32) for i in range(400)} | {i: np.ones(8) for i in range(400, 460)}
    rows = [(i, [float(x) for x in v]) for i, v in vectors.items()]
    bad = [(1000, None), (1020, [0.0] * 8), (1040, [float("nan")] * 8), (1060, [None] + [1.0] * 7)]
    df = spark.createDataFrame(rows + bad + rows[:1], "vec_id bigint, embedding array<double>")
    got: dict[int, list] = {}
    for r in nearest.nearest(df.where("vec_id % 20 = 0"), df, 20).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    for q in range(0, 460, 20):
        scores = {i: float(np.dot(np.asarray(v, float), np.asarray(vectors[q], float))) for i, v in vectors.items() if i != q}
        assert got.pop(q) == sorted(scores, key=lambda i: (-round(scores[i], 9), i))[:20]
    assert not got
    assert nearest.nearest(df.limit(0), df, 20).count() == 0
