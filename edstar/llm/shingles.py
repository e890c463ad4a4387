"""Word shingles of whole texts as 64-bit hashes, computed with array arithmetic over a batch of texts.

Words are runs of characters other than space and the controls 09-0D, after
lower-casing A-Z. A text's set is its distinct runs of ``width`` words; a text
with fewer words has its whole word sequence as its only element; a text
without words, or a null, has the empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
STEP = np.uint64(0xD1342543DE82EF95)

# Texts are hashed in runs of about this many bytes, which bounds the working arrays.
RUN_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Finish 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * BASE)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offsets of its texts; a null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8), offsets


def runs_of(offsets: np.ndarray, limit: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Split texts into runs of at most ``limit`` bytes, or a single longer text."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and per text the index of its first word (with one closing entry)."""
    base = offsets[0]
    data, offsets = data[base:offsets[-1]], offsets - base
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    solid = ~IS_SPACE[data]
    before = np.empty(n, dtype=bool)
    before[0] = False
    before[1:] = solid[:-1]
    before[offsets[:-1][offsets[:-1] < n]] = False
    starts = np.flatnonzero(solid & ~before)
    if len(starts) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    # The place of each byte in its word, counted from the word's start; spaces weigh nothing.
    lengths = np.diff(np.append(starts, n))
    place = np.arange(starts[0], n) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), STEP, dtype=np.uint64))
    value = BYTE_VALUES[data[starts[0]:]] * powers[place]
    value[~solid[starts[0]:]] = 0
    words = mix(np.add.reduceat(value, starts - starts[0]))
    return words, np.searchsorted(starts, offsets)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of each text, repeats included, and the offsets of the texts in them."""
    words, first = word_hashes(data, offsets)
    counts = np.diff(first)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(sizes)])
    total = int(out[-1])
    if total == 0:
        return np.zeros(0, np.uint64), out
    at = np.repeat(first[:-1] - out[:-1], sizes) + np.arange(total)
    stop = np.repeat(first[1:], sizes)
    padded = np.append(words, np.zeros(width, np.uint64))
    value = np.zeros(total, np.uint64)
    for i in range(width):
        value = value * STEP + np.where(at + i < stop, padded[at + i], np.uint64(i + 1))
    return mix(value), out


def distinct_sets(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes in ascending order, and the offsets of the texts in them."""
    if len(hashes) == 0:
        return hashes, offsets
    edges = offsets.tolist()
    for start, stop in zip(edges, edges[1:]):
        hashes[start:stop].sort()
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = hashes[1:] != hashes[:-1]
    fresh[offsets[:-1][offsets[:-1] < len(hashes)]] = True
    return hashes[fresh], np.concatenate([[0], np.cumsum(fresh)])[offsets]


def text_sets(texts: pa.Array, width: int = 5) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For runs of texts: first and last index, their distinct shingle hashes and the offsets in them."""
    data, offsets = text_buffers(texts)
    for first, last in runs_of(offsets):
        yield first, last, *distinct_sets(*shingle_hashes(data, offsets[first:last + 1], width))
