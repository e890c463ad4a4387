"""Hard negatives for contrastive training: near vectors of another label, in a band below each positive.

Every vector is stored with summaries of its segments: the mean of each
segment, and its deviation (the length of what the mean leaves over). For two
vectors, the product of the means, plus or minus the product of the deviations,
bounds a segment's part of their inner product. A block of vectors is first
judged by one segment, then by finer ones, and only pairs that can still enter
a result are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from edstar.llm.storage import file_system, new_folder, stored

# Segments of a vector at each level of refinement.
LEVELS = (1, 4, 16)
# Vectors in one task, anchors in one file, and vectors judged at once.
BLOCK, ANCHORS, STRIPE = 16384, 1024, 2048
VECTORS = "id bigint, label bigint, v array<bigint>, mean array<double>, deviation array<double>"
FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint"
FOUND_NAMES = ["anchor_id", "positive_id", "positive_score", "id", "score"]
# Scores must fit a long; below this bound on both lengths' product they are also exact as doubles.
MOST_SQUARED, EXACT = 2.0 ** 62, 2.0 ** 52


def levels(width: int) -> list[tuple[np.ndarray, slice]]:
    """For vectors of ``width`` components: each level's segment edges, and where its summaries stand."""
    out, first = [], 0
    for parts in sorted({min(n, width) for n in LEVELS}) if width else []:
        out.append((np.arange(parts + 1) * width // parts, slice(first, first + parts)))
        first += parts
    return out


def summaries(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of every segment of every row, all levels side by side."""
    means, deviations = [np.zeros((len(v), 0))], [np.zeros((len(v), 0))]
    for edges, _ in levels(v.shape[1]):
        size = np.diff(edges)
        mean = np.add.reduceat(v, edges[:-1], axis=1) / size
        rest = v - np.repeat(mean, size, axis=1)
        means.append(mean)
        deviations.append(np.sqrt(np.add.reduceat(rest * rest, edges[:-1], axis=1)))
    return np.hstack(means), np.hstack(deviations)


def matrix(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = pa.concat_arrays(values.chunks) if isinstance(values, pa.ChunkedArray) else values
    return values.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def lists(m: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(m) + 1, dtype=np.int32) * m.shape[1]), pa.array(m.ravel()))


def by_width(table: pa.Table) -> Iterator[pa.Table]:
    """The rows of ``table`` in groups of equally long vectors."""
    widths = np.diff(np.concatenate([[0], np.cumsum([len(x) for x in table["v"]])])).astype(np.int64)
    for width in np.unique(widths):
        yield table.take(pa.array(np.flatnonzero(widths == width)))


def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for table in by_width(pa.Table.from_batches([batch])):
            v = matrix(table["v"], table.num_rows)
            fits = (v.astype(np.float64) ** 2).sum(axis=1) < MOST_SQUARED
            v, table = v[fits], table.filter(pa.array(fits))
            mean, deviation = summaries(v.astype(np.float64))
            yield from pa.table([table["id"], table["label"], lists(v), lists(mean), lists(deviation)],
                                names=["id", "label", "v", "mean", "deviation"]).to_batches()


def summarized(vectors: DataFrame, key: str, label: str, vector: str, scale: int) -> DataFrame:
    """The usable vectors in whole numbers with their segments' summaries, dealt into blocks and stored."""
    rows = vectors.select(F.col(key).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"),
                          F.col(vector).cast("array<double>").alias("v"))
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("v").isNotNull() & ~bad)
    blocks = max(1, -(-rows.count() // BLOCK))
    first = rows.repartition(blocks, "id").groupBy("id").agg(F.min(F.struct("label", "v")).alias("row"))
    whole = F.transform("row.v", lambda x: F.floor(x * scale).cast("bigint"))
    return stored(first.select("id", F.col("row.label").alias("label"), whole.alias("v")).mapInArrow(summarize, VECTORS))


@dataclass
class Block:
    """Equally long vectors with their segments' summaries."""

    ids: np.ndarray
    labels: np.ndarray
    v: np.ndarray
    mean: np.ndarray
    deviation: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Block":
        n = table.num_rows
        return cls(table["id"].to_numpy(), table["label"].to_numpy(),
                   *(matrix(table[c], n) for c in ("v", "mean", "deviation")))

    def rows(self, at) -> "Block":
        return Block(self.ids[at], self.labels[at], self.v[at], self.mean[at], self.deviation[at])

    def length(self) -> np.ndarray:
        return np.sqrt((self.v.astype(np.float64) ** 2).sum(axis=1))


def scores(a: Block, b: Block) -> np.ndarray:
    """Exact inner products of all rows of ``a`` and ``b``."""
    if a.length().max(initial=0) * b.length().max(initial=0) < EXACT:
        return (a.v.astype(np.float64) @ b.v.astype(np.float64).T).astype(np.int64)
    return a.v @ b.v.T


class Best:
    """The ``k`` best found for each anchor, ties to the smaller id, among scores from ``low`` to ``high``."""

    def __init__(self, k: int, low: np.ndarray, high: np.ndarray):
        self.k, self.floor, self.high = k, low.copy(), high
        self.rows = self.ids = self.scores = np.zeros(0, np.int64)

    def add(self, score: np.ndarray, ids: np.ndarray, usable: np.ndarray) -> None:
        usable = usable & (score >= self.floor[:, None]) & (score <= self.high[:, None])
        if score.shape[1] > self.k and usable.sum() > 8 * self.k * len(score):
            # The k-th best of this stripe is a floor for all that follow.
            lowest = np.iinfo(np.int64).min
            kth = np.partition(np.where(usable, score, lowest), score.shape[1] - self.k, axis=1)
            usable &= score >= kth[:, score.shape[1] - self.k, None]
        rows, cols = np.nonzero(usable)
        rows = np.concatenate([self.rows, rows])
        ids, score = np.concatenate([self.ids, ids[cols]]), np.concatenate([self.scores, score[usable]])
        order = np.lexsort((ids, -score, rows))
        rows = rows[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        kept = place < self.k
        self.rows, self.ids, self.scores = rows[kept], ids[order][kept], score[order][kept]
        last = place[kept] == self.k - 1
        self.floor[self.rows[last]] = self.scores[last]


def search(anchors: Block, others: Block, best: list[Best], same_label: bool) -> None:
    """Add to ``best`` what ``others`` hold for the anchors, judging by segments before scoring."""
    length = anchors.length()[:, None]
    for first in range(0, len(others.ids), STRIPE):
        part = others.rows(slice(first, first + STRIPE))
        usable = ((anchors.labels[:, None] == part.labels) == same_label) & (anchors.ids[:, None] != part.ids)
        low = np.min([b.floor for b in best], axis=0)[:, None]
        high = np.max([b.high for b in best], axis=0)[:, None]
        for edges, at in levels(anchors.v.shape[1]):
            centre = (anchors.mean[:, at] * np.diff(edges)) @ part.mean[:, at].T
            # The small addend covers rounding.
            slack = anchors.deviation[:, at] @ part.deviation[:, at].T + 1e-9 * length * part.length()
            usable &= (centre + slack >= low) & (centre - slack <= high)
            left = np.flatnonzero(usable.any(axis=0))
            if len(left) < len(part.ids):
                part, usable = part.rows(left), usable[:, left]
        if len(part.ids):
            score = scores(anchors, part)
            for b in best:
                b.add(score, part.ids, usable)


def anchor_files(anchors: DataFrame) -> list[str]:
    """Write anchors to the shared folder, about ``ANCHORS`` in a file; only the paths come to the driver."""
    folder = new_folder(anchors.sparkSession, "anchors")
    files = max(1, -(-anchors.count() // ANCHORS))
    anchors.repartition(files, "id").write.option("maxRecordsPerFile", ANCHORS).parquet(folder)
    return sorted(anchors.sparkSession.read.parquet(folder).inputFiles())


def read_anchors(path: str) -> pa.Table:
    import pyarrow.parquet as pq

    system, path = file_system(path)
    with system.open_input_file(path) as source:
        return pq.read_table(source)


def best_of_blocks(anchors: DataFrame, vectors: DataFrame, k: int, band: tuple[int, int] | None) -> DataFrame:
    """Per block of vectors, the ``k`` best for each anchor; all blocks together hold the ``k`` best of all.

    Without a ``band`` these are vectors of the anchor's label. With one, they
    have another label and are sought for each of the anchor's ``positives``
    (id, score), scoring between the band's two percentages of its score.
    """
    paths = anchor_files(anchors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(batches)
        blocks = [Block.of(t) for t in by_width(pa.Table.from_batches(found))] if found else []
        for path in paths if blocks else []:
            for table in by_width(read_anchors(path)):
                asked = Block.of(table)
                targets = targets_of(table, band)
                best = [Best(k, low, high) for _, _, low, high in targets]
                for block in blocks:
                    if block.v.shape[1] == asked.v.shape[1]:
                        search(asked, block, best, band is None)
                for (ids, positive, _, _), b in zip(targets, best):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in (asked.ids[b.rows], ids[b.rows], positive[b.rows], b.ids, b.scores)],
                        names=FOUND_NAMES)

    return vectors.mapInArrow(run, FOUND)


def targets_of(table: pa.Table, band: tuple[int, int] | None) -> list[tuple[np.ndarray, ...]]:
    """For each place in the anchors' lists of positives: their ids and scores, and the scores sought."""
    n, limits = table.num_rows, np.iinfo(np.int64)
    if band is None:
        zero = np.zeros(n, np.int64)
        return [(zero, zero, zero + limits.min, zero + limits.max)]
    positives, out = table["positives"].to_pylist(), []
    for i in range(max(map(len, positives), default=0)):
        ids, score = (np.array([p[i][c] if i < len(p) else 0 for p in positives], np.int64) for c in ("id", "score"))
        missing = np.array([i >= len(p) for p in positives])
        # Hundreds apart from the rest, so that no product exceeds a long.
        whole, rest = score // 100, score % 100
        low = whole * band[0] - (-rest * band[0] // 100)
        high = whole * band[1] + rest * band[1] // 100
        out.append((ids, score, np.where(missing, 1, low), np.where(missing, 0, high)))
    return out


def ranked(found: DataFrame, by: list[str], k: int) -> DataFrame:
    """The ``k`` best rows of each group, with their ``rank``."""
    place = F.row_number().over(W.partitionBy(*by).orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, every: int = 50, positives: int = 5, negatives: int = 3,
                   band: tuple[int, int] = (50, 95), scale: int = 256, key: str = "vec_id", label: str = "label",
                   vector: str = "embedding") -> DataFrame:
    """Training triples: for anchors, their nearest vectors of the same label and hard ones of other labels.

    Components are scaled and rounded down to whole numbers, so scores (inner
    products) are exact. Anchors are the vectors whose id is divisible by
    ``every``. An anchor's positives are its best ``positives`` other vectors of
    its label; for each, its ``negatives`` are the best vectors of other labels
    that score between the ``band``'s percentages of the positive's score: near,
    but not so near that they may be unlabelled positives. Fewer are returned
    where fewer exist; equal scores go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows take no part if the id, label,
    vector or any component is null, if a component is not finite, or if the
    scaled vector's squared length reaches 2^62, where scores no longer fit a
    long. Of rows that share an id, the one with the smallest label, then vector,
    counts. Only vectors of equal length are compared.
    """
    blocks = summarized(vectors, key, label, vector, scale)
    anchors = stored(blocks.where(F.col("id") % every == 0))
    near = ranked(best_of_blocks(anchors, blocks, positives, None), ["anchor_id"], positives)
    lists_of = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    found = best_of_blocks(anchors.join(lists_of, "id"), blocks, negatives, band)
    return ranked(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
