"""Language of whole texts, by the nearest of several centroids per language.

A text becomes a vector of its letter n-grams, weighted by how often they occur
in it and how rare they are in the corpus, and scaled to length one. The
vectors of each language are clustered, since a language holds several kinds of
text; a new text takes the language of the centroid with the largest cosine, or
none if all are too far.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edstar.llm.columns import free_memory
from edstar.llm.fragments import lower_latin
from edstar.llm.shingles import runs_of, text_buffers
from edstar.llm.storage import stored

# N-grams of one to three bytes are hashed into this many features.
BITS = 12
FEATURES = 1 << BITS
FACTOR = np.uint32(0x9E3779B1)
# Texts counted at once, by number and bytes; longer texts are counted in parts.
TEXTS, RUN_BYTES = 1024, 1 << 20
# Up to this many languages, their sizes go to every task, so that no text is shuffled.
BROADCAST = 100_000
UNKNOWN = "und"
FOUND = "lang_pred string, score double"

# ASCII characters but letters separate words.
WORDS = np.arange(256, dtype=np.uint8)
WORDS[[b for b in range(128) if not chr(b).isalpha()]] = 0x20


def gram_counts(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    """For runs of texts: first and last index, and the frequency of each feature in each text."""
    space, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
    padded = pc.binary_join_element_wise(space, texts.cast(pa.large_string()).fill_null(""), space, nothing)
    data, offsets = text_buffers(padded)
    for start in range(0, len(texts), TEXTS):
        part = offsets[start:start + TEXTS + 1]
        for a, b in runs_of(part, RUN_BYTES):
            counts = np.zeros((b - a) * FEATURES, np.int64)
            for low in range(int(part[a]), int(part[b]), RUN_BYTES):
                high = min(low + RUN_BYTES, int(part[b]))
                counts += np.bincount(features(data, part[a:b + 1], low, high), minlength=len(counts))
            yield start + a, start + b, counts.reshape(b - a, FEATURES)


def features(data: np.ndarray, offsets: np.ndarray, low: int, high: int) -> np.ndarray:
    """The features of all n-grams that start in ``low`` to ``high``, each text's in a range of its own."""
    end = int(offsets[-1])
    # A capital of two bytes may start just before; its second byte needs the first to be told.
    first = max(low - 1, int(offsets[0]))
    folded = WORDS[lower_latin(data[first:min(high + 3, end)])][low - first:].astype(np.uint32)
    n = high - low
    folded = np.append(folded[:n + 2], np.full(max(n + 2 - len(folded), 0), 0x20, np.uint32))
    text = np.searchsorted(offsets, np.arange(low, high), side="right") - 1
    left = offsets[text + 1] - np.arange(low, high)
    found, code = [], np.zeros(n, np.uint32)
    for size in (1, 2, 3):
        code = code << np.uint32(8) | folded[size - 1:size - 1 + n]
        # Runs of separators say nothing.
        used = (left >= size) & (folded[:n] != 0x20 if size == 1 else (code & np.uint32(0xFFFF)) != 0x2020)
        bucket = (code[used] + np.uint32(size << 24)) * FACTOR >> np.uint32(32 - BITS)
        found.append(text[used] * FEATURES + bucket)
    return np.concatenate(found)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Counts as vectors of length one; a text without n-grams stays zero."""
    return unit(np.log1p(counts).astype(np.float32) * rarity)


def has_letters(texts: pa.Array) -> np.ndarray:
    plain = pc.fill_null(pc.match_substring_regex(texts, "[A-Za-z]"), False).to_numpy(zero_copy_only=False).copy()
    for i in np.flatnonzero(~plain).tolist():
        plain[i] = any(map(str.isalpha, texts[i].as_py() or ""))
    return plain


@dataclass
class LanguageModel:
    """Centroids of every language, in the order of their names, and the features' rarity."""

    languages: list[str]
    owner: np.ndarray
    centroids: np.ndarray
    rarity: np.ndarray

    def predict(self, texts: pa.Array, max_distance: float) -> pa.Array:
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        letters = has_letters(texts)
        for first, last, counts in gram_counts(texts) if self.languages else []:
            cosines = weighted(counts, self.rarity) @ self.centroids.T
            nearest = cosines.argmax(axis=1)
            best = np.clip(cosines[np.arange(last - first), nearest], 0, 1)
            for i in np.flatnonzero(letters[first:last] & (1 - best <= max_distance)).tolist():
                names[first + i], scores[first + i] = self.languages[self.owner[nearest[i]]], best[i]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], names=["lang_pred", "score"])


def clusters(rows: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Up to ``k`` centroids of vectors of length one, by their cosine; the first ones lie far apart."""
    centres = unit(rows.mean(axis=0, keepdims=True))
    while len(centres) < min(k, len(rows)):
        farthest = (rows @ centres.T).max(axis=1).argmin()
        centres = np.vstack([centres, rows[farthest]])
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        centres = unit(np.vstack([rows[nearest == i].mean(axis=0) for i in np.unique(nearest)]))
    return centres


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many of all texts each feature occurs; every task sends one row per feature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for _, _, counts in gram_counts(batch.column(0)):
                total += (counts > 0).sum(axis=0)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["feature", "n"])
        free_memory()

    found = texts.mapInArrow(run, "feature bigint, n bigint").groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(FEATURES)
    out[found["feature"].to_numpy()] = found["n"].to_numpy()
    return out


def learn(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", max_rows: int = 4096,
          centroids: int = 4) -> LanguageModel:
    """Learn a model from documents with a text and a language.

    How rare n-grams are is counted over all of them. The centroids are clustered
    on the driver from about ``max_rows`` documents, shared out evenly among the
    languages and drawn by a hash; never more than twice as many. Without usable
    documents the model knows no language.
    """
    known = docs.select(F.col(key).cast("string").alias("key"), F.col(text).cast("string").alias("text"),
                        F.col(lang).cast("string").alias("lang")).where("text is not null and lang is not null")
    sizes = stored(known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")))
    number, total = max(sizes.count(), 1), known.count()
    if number <= BROADCAST:
        sizes = F.broadcast(sizes)
    rarity = np.log((1 + total) / (1 + document_frequencies(known.select("text")))) + 1
    draw = F.pmod(F.xxhash64("key", "text"), F.lit(1 << 30)) / (1 << 30)
    drawn = known.join(sizes, "lang").where(draw * F.col("n") < max(max_rows // number, 1)).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, counts in gram_counts(batch.column(1)):
                row, feature = np.nonzero(counts)
                starts = pa.array(np.searchsorted(row, np.arange(last - first + 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(starts, pa.array(x.astype(np.int32)))
                         for x in (feature, counts[row, feature])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), *lists],
                                                 names=["lang", "features", "counts"])

    rows = drawn.mapInArrow(count, "lang string, features array<int>, counts array<int>").limit(2 * max_rows).toArrow()
    names = sorted(set(rows["lang"].to_pylist()))
    found, owner = [np.zeros((0, FEATURES), np.float32)], []
    for i, name in enumerate(names):
        part = rows.filter(pc.equal(rows["lang"], name))
        counts = np.zeros((part.num_rows, FEATURES), np.int32)
        at = np.repeat(np.arange(part.num_rows), pc.list_value_length(part["features"]).to_numpy())
        counts[at, pc.list_flatten(part["features"]).to_numpy()] = pc.list_flatten(part["counts"]).to_numpy()
        found.append(clusters(weighted(counts, rarity), centroids))
        owner += [i] * len(found[-1])
    return LanguageModel(names, np.array(owner, np.int64), np.vstack(found).astype(np.float32), rarity.astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", max_distance: float = 1.0) -> DataFrame:
    """Add ``lang_pred`` and ``score``: each whole text's language and the cosine to its nearest centroid, 0 to 1.

    Null texts, texts without any letter and texts farther than ``max_distance``
    (one minus the cosine) from all centroids are ``und``, with score 0. At the
    default distance every text with a letter gets a language. Equal cosines go to
    the first language by name. Repeated rows are kept; input columns named like
    the new ones are replaced.
    """
    @F.arrow_udf(FOUND)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield model.predict(texts, max_distance)
        free_memory()

    found = docs.drop("lang_pred", "score").withColumn("__found", predict(F.col(text).cast("string")))
    return found.select("*", "__found.*").drop("__found")
