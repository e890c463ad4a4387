"""Mined triples against brute force over all pairs. Vectors and labels are made up."""

from __future__ import annotations

import numpy as np
import pytest

from edstar.llm import hard_negatives

SCHEMA = "vec_id bigint, label int, embedding array<double>"


@pytest.mark.parametrize("size", [0.1, 1e5])
def test_triples_equal_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "BLOCK", 150)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)
    monkeypatch.setattr(hard_negatives, "STRIPE", 64)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 20))
    # Clustered vectors, and one vector that a third of the rows share.
    vectors = [size * (centres[i % 12] + 0.4 * rng.normal(size=20)) for i in range(400)] + [size * centres[0]] * 200
    labels = [int(x) for x in rng.integers(0, 4, 600)]
    labels[100] = 9
    rows = [(i, labels[i], [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(700, None, [1.0] * 20), (710, 1, None), (720, 1, [None] + [1.0] * 19), (730, 1, [float("inf")] * 20),
           (None, 1, [size] * 20), (740, 1, [size] * 7), (750, 2, []), (760, 1, [1e300] * 20)]
    df = spark.createDataFrame(rows + odd + rows[:3] + [(10, 99, rows[10][2])], SCHEMA)
    v, labels = np.floor(256 * np.array(vectors)).astype(np.int64), np.array(labels)
    want = set()
    for a in range(0, 600, 10):
        score = v @ v[a]
        order = np.lexsort((np.arange(600), -score))
        order = order[order != a]
        for p in order[labels[order] == labels[a]][:5]:
            near = order[(labels[order] != labels[a]) & (100 * score[order] >= 50 * score[p])
                         & (100 * score[order] <= 95 * score[p])][:3]
            want |= {(a, int(p), i + 1, int(n), int(score[p]), int(score[n])) for i, n in enumerate(near)}
    got = [tuple(r) for r in hard_negatives.hard_negatives(df, every=10).collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 300
    assert hard_negatives.hard_negatives(df.limit(0)).count() == 0


def test_segments_bound_inner_products():
    rng = np.random.default_rng(5)
    for width in (1, 3, 16, 50):
        v = rng.integers(-300, 300, (40, width))
        mean, deviation = hard_negatives.summaries(v.astype(float))
        last = np.full((40, 40), np.inf)
        for edges, at in hard_negatives.levels(width):
            centre = (mean[:, at] * np.diff(edges)) @ mean[:, at].T
            slack = deviation[:, at] @ deviation[:, at].T
            assert (np.abs(v @ v.T - centre) <= slack + 1e-6).all()
            assert slack.sum() <= last.sum()
            last = slack
