"""Text quality by a generalised additive model with pairwise interactions.

Every feature of a text has a lookup table over its bins, and so have a few
pairs of features; a text's score is the sum of its entries. The tables are
learned by boosting shallow trees, one feature after another in cycles, so no
feature can take over what the next one explains. A table can be read and
plotted as it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edstar.llm.columns import with_text_columns
from edstar.llm.fragments import DIGIT, LETTER, MARK, ODD, character_classes
from edstar.llm.shingles import runs_of, text_buffers, word_hashes

FEATURES = ("bytes", "words", "word_bytes", "letters", "capitals", "digits", "marks", "other_scripts", "lines",
            "distinct_words", "repeats", "wordless")
N_BINS = 32


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` for every text; an empty text has zeros only."""
    n = len(offsets) - 1
    out = np.zeros((n, len(FEATURES)))
    data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
    if len(data) == 0:
        return out
    kind = character_classes(data)
    words, first = word_hashes(data, offsets)

    def count(mask: np.ndarray, edges: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(mask)])
        return (sums[edges[1:]] - sums[edges[:-1]]).astype(np.float64)

    sizes, n_words = np.diff(offsets).astype(np.float64), np.diff(first).astype(np.float64)
    letters = count(kind == LETTER, offsets)
    marks = count(kind == MARK, offsets)
    again = np.zeros(len(words), dtype=bool)
    again[1:] = words[1:] == words[:-1]
    again[first[:-1][first[:-1] < len(words)]] = False
    owner = np.repeat(np.arange(n), np.diff(first))
    edges, ordered = first.tolist(), words.copy()
    for a, b in zip(edges, edges[1:]):
        ordered[a:b].sort()
    fresh = np.ones(len(words), dtype=bool)
    fresh[1:] = (ordered[1:] != ordered[:-1]) | (owner[1:] != owner[:-1])
    per_byte, per_word = 1 / np.maximum(sizes, 1), 1 / np.maximum(n_words, 1)
    columns = (np.log1p(sizes), np.log1p(n_words), sizes * per_word, letters * per_byte,
               count((data >= 65) & (data <= 90), offsets) / np.maximum(letters, 1),
               count(kind == DIGIT, offsets) * per_byte, marks * per_byte, count(kind == ODD, offsets) * per_byte,
               count(data == 10, offsets) * per_word, count(fresh, first) * per_word, count(again, first) * per_word,
               marks * per_word)
    out[:] = np.stack(columns, axis=1)
    return out


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; scores are added up and squashed to 0..1."""

    edges: list[np.ndarray] = field(default_factory=list)
    base: float = 0.0
    single: np.ndarray = field(default_factory=lambda: np.zeros((0, N_BINS)))
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, i], side="right") for i, e in enumerate(self.edges)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        if self.edges and len(x):
            b = self.bins(x)
            for i, table in enumerate(self.single):
                total += table[b[:, i]]
            for i, j, table in self.pairs:
                total += table[b[:, i], b[:, j]]
        return 1 / (1 + np.exp(-total))


def stump(gain: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Leaf values of a shallow tree over ordered bins, from sums of gradients and weights."""
    g, w = np.cumsum(gain), np.cumsum(weight)
    flat = np.full(len(gain), g[-1] / (w[-1] + 1))
    if depth == 0 or len(gain) == 1:
        return flat
    split = g[:-1] ** 2 / (w[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1)
    at = int(np.argmax(split)) + 1
    if split[at - 1] <= g[-1] ** 2 / (w[-1] + 1) + 1e-9:
        return flat
    return np.concatenate([stump(gain[:at], weight[:at], depth - 1), stump(gain[at:], weight[at:], depth - 1)])


def quadrants(gain: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best split of a pair of features into four quadrants: its gain and leaf values."""
    g, w = (np.cumsum(np.cumsum(a, axis=0), axis=1) for a in (gain, weight))
    total, best = 0.0, []
    for s in (g, w):
        low = s[:-1, :-1]
        best.append([low, s[:-1, -1:] - low, s[-1:, :-1] - low, s[-1, -1] - s[:-1, -1:] - s[-1:, :-1] + low])
    total = sum(a ** 2 / (b + 1) for a, b in zip(*best))
    i, j = np.unravel_index(np.argmax(total), total.shape)
    leaf = [a[i, j] / (b[i, j] + 1) for a, b in zip(*best)]
    values = np.empty_like(gain)
    values[:i + 1, :j + 1], values[:i + 1, j + 1:], values[i + 1:, :j + 1], values[i + 1:, j + 1:] = leaf
    return float(total[i, j]), values


def fit(x: np.ndarray, y: np.ndarray, cycles: int = 120, rate: float = 0.2, n_pairs: int = 6) -> AdditiveModel:
    """Learn a model from feature rows and 0/1 labels; without both labels it gives a constant."""
    share = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(base=float(np.log(share / (1 - share))))
    if len(np.unique(y)) < 2:
        return model
    ranks = np.linspace(0, 1, N_BINS + 1)[1:-1]
    model.edges = [np.unique(np.quantile(column, ranks)) for column in x.T]
    model.single = np.zeros((x.shape[1], N_BINS))
    bins = model.bins(x)
    total = np.full(len(y), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(cycles):
        for i in range(x.shape[1]):
            step = rate * stump(*(np.bincount(bins[:, i], s, N_BINS) for s in slopes()), depth=2)
            model.single[i] += step
            total += step[bins[:, i]]

    def square(i: int, j: int) -> tuple[float, np.ndarray]:
        cell = bins[:, i] * N_BINS + bins[:, j]
        return quadrants(*(np.bincount(cell, s, N_BINS * N_BINS).reshape(N_BINS, N_BINS) for s in slopes()))

    ranked = sorted(((square(i, j)[0], i, j) for i in range(x.shape[1]) for j in range(i)), reverse=True)
    model.pairs = [(i, j, np.zeros((N_BINS, N_BINS))) for _, i, j in ranked[:n_pairs]]
    for _ in range(cycles // 4):
        for i, j, table in model.pairs:
            step = rate * square(i, j)[1]
            table += step
            total += step[bins[:, i], bins[:, j]]
    return model


def held_out(key: str) -> Column:
    """The third of all documents that no model learns from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def with_features(docs: DataFrame) -> DataFrame:
    added = T.StructType([T.StructField("features", T.ArrayType(T.DoubleType()))])

    def compute(texts: pa.Array) -> Iterator[tuple[int, int, list[pa.Array]]]:
        data, offsets = text_buffers(texts)
        for first, last in runs_of(offsets):
            rows = features(data, offsets[first:last + 1])
            edges = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
            yield first, last, [pa.ListArray.from_arrays(pa.array(edges), pa.array(rows.ravel()))]

    return with_text_columns(docs, "text", added, compute)


def learn(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id",
          max_rows: int = 20_000) -> AdditiveModel:
    """Fit a model on at most ``max_rows`` labelled documents, an even sample of those not held out."""
    known = labels.where(F.col(label).isin(0, 1) & ~held_out(key)).select(key, F.col(label).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64(key), key, "label").limit(max_rows)
    # The sample has a stated bound, so it can go to every executor.
    rows = with_features(docs.select(key, "text").join(F.broadcast(chosen), key)).select(key, "label", "features")
    table = rows.toPandas().sort_values([key, "label"])
    if table.empty:
        return AdditiveModel()
    return fit(np.array(table["features"].tolist()), table["label"].to_numpy(dtype=np.float64))


def score(docs: DataFrame, model: AdditiveModel, text: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1: how likely the text is a good one.

    Whole texts are read. Null and empty texts get the score of texts without
    words; repeated rows score alike; an input column ``score`` is replaced.
    """
    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        data, offsets = text_buffers(texts)
        runs = [model.score(features(data, offsets[a:b + 1])) for a, b in runs_of(offsets)]
        return pa.array(np.concatenate(runs) if runs else np.zeros(0))

    return docs.withColumn("score", scores(F.col(text).cast("string")))
