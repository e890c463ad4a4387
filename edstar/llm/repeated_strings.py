"""Remove strings that a corpus repeats from an earlier document, byte for byte.

A byte goes if some string of ``length`` bytes that covers it also starts in a
document with a smaller id. Sorting all suffixes of a corpus would find these,
but needs the corpus in one place, so the work is dealt out exactly:

1. Texts are packed into block files in the shared folder; later steps read
   them there and only keys and results are shuffled.
2. Every string names an anchor, the smallest hashed ``KEY_BYTES`` bytes inside
   it. Equal strings name equal anchors, so anchors that one document alone has
   are done.
3. Strings around the other anchors are cut out as short segments and meet by
   anchor. Each group of segments gets its suffixes sorted as a collection:
   column by column from the right, every segment adds one symbol per round,
   and the order of the longer suffixes follows from the transform (the symbol
   before each suffix) by one stable sort.
   An anchor with very many strings, as at the edges of a passage that a large
   share of all documents has, would make one group grow with the corpus. Its
   segments are split into their single strings, which meet by their own hash.
4. Neighbours with ``length`` bytes in common are equal strings; the smallest
   document id among them goes back to every block that has them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edstar.llm.shingles import STEP, mix, runs_of, text_buffers
from edstar.llm.storage import attempt_name, file_system, new_folder, stored

KEY_BYTES = 24
BLOCK_BYTES = 4 << 20
# Texts hashed at a time, few enough for a processor's cache.
HASHED_BYTES = 128 << 10
# An anchor that occurs more often than this has its strings dealt out one by one.
MOST_SEGMENTS = 1 << 16
RESULT = "doc_id bigint, n_bytes bigint, n_removed bigint, spans array<struct<start:bigint,end:bigint>>, kept binary"
INVERSE = np.uint64(pow(int(STEP), -1, 2 ** 64))
PLACE = np.uint64((1 << 28) - 1)
# Capitals differ here, unlike in words.
BYTE_EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays as one compressed value."""
    import zstandard

    parts = [len(arrays).to_bytes(4, "little")]
    for a in arrays:
        parts += [a.dtype.str.encode().ljust(4), len(a).to_bytes(8, "little"), np.ascontiguousarray(a).tobytes()]
    return zstandard.ZstdCompressor(level=1).compress(b"".join(parts))


def unpack(value: bytes) -> list[np.ndarray]:
    import zstandard

    raw, at, out = zstandard.ZstdDecompressor().decompress(value), 4, []
    for _ in range(int.from_bytes(raw[:4], "little")):
        kind, n = np.dtype(raw[at:at + 4].decode().strip()), int.from_bytes(raw[at + 4:at + 12], "little")
        out.append(np.frombuffer(raw, kind, n, at + 12))
        at += 12 + n * kind.itemsize
    return out


def read_block(path: str) -> list[np.ndarray]:
    """The document ids, text offsets and text bytes of a block file."""
    system, path = file_system(path)
    with system.open_input_file(path) as source:
        return unpack(source.read())


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with one anchor: the anchor's key, the run's first string, and its number of strings."""
    none = np.zeros(0, np.int64)
    found = [(none.astype(np.uint64), none, none)]
    for a, b in runs_of(offsets, HASHED_BYTES):
        keys, starts, counts = text_anchors(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], length)
        found.append((keys, starts + offsets[a], counts))
    keys, starts, counts = (np.concatenate(part) for part in zip(*found))
    return keys, starts, counts


def text_anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same for a few texts at once."""
    n, none = len(data), np.zeros(0, np.int64)
    if n < length:
        return none.astype(np.uint64), none, none
    power = np.cumprod(np.full(n, STEP, dtype=np.uint64))
    back = np.cumprod(np.full(n, INVERSE, dtype=np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_EXACT[data] * power)])
    keys = mix((sums[KEY_BYTES:] - sums[:-KEY_BYTES]) * back[:n - KEY_BYTES + 1])
    # The smallest key of every string, with its place in the low bits so that the first of equals wins.
    low = (keys & ~PLACE) | np.arange(len(keys), dtype=np.uint64)
    width, span = length - KEY_BYTES + 1, 1
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    low = np.minimum(low[:len(low) - (width - span)], low[width - span:])
    inside = np.zeros(n + 1, dtype=np.int64)
    sizes = np.diff(offsets)
    np.add.at(inside, offsets[:-1][sizes >= length], 1)
    np.add.at(inside, offsets[1:][sizes >= length] - length + 1, -1)
    valid = np.cumsum(inside)[:len(low)] > 0
    fresh = np.ones(len(low), dtype=bool)
    fresh[1:] = (low[1:] != low[:-1]) | ~valid[:-1]
    fresh[offsets[:-1][offsets[:-1] < len(low)]] = True
    starts = np.flatnonzero(fresh & valid)
    ends = np.append(starts[1:], len(low))
    stops = np.searchsorted(offsets, starts, side="right")
    counts = np.minimum(ends, offsets[stops] - length + 1) - starts
    # Six bytes of a key do: a chance match only adds segments to compare.
    return keys[(low[starts] & PLACE).astype(np.int64)] >> np.uint64(16), starts, counts


def first_owner(ids: np.ndarray, data: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """For every string of ``length`` bytes in the segments, the smallest id of a segment that has it.

    Returns one entry per segment and place, segment by segment. ``at`` holds
    the places of all suffixes of up to as many bytes as rounds have passed,
    sorted; ``before`` is their transform.
    """
    sizes = np.diff(offsets)
    n = len(sizes)
    # One spare byte after each segment gives its empty suffix a place of its own.
    edges = (offsets + np.arange(n + 1)).astype(np.int32)
    text = np.zeros(int(edges[-1]), dtype=np.uint8)
    inner = np.ones(len(text), dtype=bool)
    inner[edges[1:] - 1] = False
    text[inner] = data
    inner[:] = True
    inner[edges[:-1]] = False
    empty = edges[1:] - 1
    at = empty
    for _ in range(int(sizes.max())):
        at = at[inner[at]] - 1
        before = text[at]
        at = np.concatenate([empty, at[np.argsort(before, kind="stable")]])
    left = np.repeat(empty, sizes + 1) - np.arange(len(text), dtype=np.int32)
    at = at[left[at] >= length]
    same = np.zeros(len(at), dtype=bool)
    columns = np.arange(length)
    for i in range(1, len(at), 1 << 16):
        part = text[at[i - 1:i + (1 << 16)][:, None] + columns]
        same[i:i + len(part) - 1] = (part[1:] == part[:-1]).all(axis=1)
    heads = np.flatnonzero(~same)
    owner = np.repeat(np.arange(n), sizes + 1)[at]
    least = np.minimum.reduceat(ids[owner], heads)
    out = np.empty(len(at), dtype=np.int64)
    first = np.concatenate([[0], np.cumsum(sizes - length + 1)])
    out[first[owner] + at - edges[owner]] = np.repeat(least, np.diff(np.append(heads, len(at))))
    return out


def cut(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of several stretches, one after another, and their offsets."""
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])], offsets


def distinct(edges: np.ndarray, text: np.ndarray, ids: np.ndarray,
             keys: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Equal stretches once: the place of each among them, their bytes, and the smallest id and the key of each."""
    coded = pa.Array.from_buffers(pa.large_binary(), len(ids), [
        None, pa.py_buffer(edges), pa.py_buffer(text)]).dictionary_encode()
    same = coded.indices.to_numpy(zero_copy_only=False)
    least = np.full(len(coded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(least, same, ids)
    key = np.zeros(len(least), keys.dtype)
    key[same] = keys
    return same, coded.dictionary, least, key


def single_strings(texts: pa.Array, least: np.ndarray, keys: np.ndarray, wide: np.ndarray,
                   length: int) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Split the segments of ``wide`` anchors into strings of ``length`` bytes, each with its own hash as its key.

    The parts keep the order of the segments' strings; equal parts are listed once, as by ``distinct``.
    """
    data, offsets = binary_buffers(texts)
    sizes, split = np.diff(offsets), np.isin(keys, wide)
    parts = np.where(split, sizes - length + 1, 1)
    segment = np.repeat(np.arange(len(sizes)), parts)
    starts = offsets[segment] + np.arange(len(segment)) - np.repeat(np.cumsum(parts) - parts, parts)
    single = split[segment]
    text, edges = cut(data, starts, np.where(single, length, sizes[segment]))
    value = np.zeros(int(single.sum()), np.uint64)
    for i in range(length):
        value = value * STEP + BYTE_EXACT[text[edges[:-1][single] + i]]
    keys = keys[segment]
    keys[single] = mix(value) >> np.uint64(16)
    return distinct(edges, text, least[segment], keys)


def distinct_segments(path: str, wanted: np.ndarray, wide: np.ndarray, length: int) -> dict:
    """The segments of a block around the ``wanted`` anchors, equal ones once with their smallest document.

    ``texts`` are the parts to compare: the segments, or single strings for the
    ``wide`` anchors. ``part`` then leads from the segments' strings to them.
    """
    docs, offsets, data = read_block(path)
    keys, starts, counts = anchors(data, offsets, length)
    chosen = np.isin(keys, wanted)
    keys, starts, counts = keys[chosen], starts[chosen], counts[chosen]
    text, edges = cut(data, starts, counts + length - 1)
    owner = docs[np.searchsorted(offsets, starts, side="right") - 1]
    same, texts, least, keys = distinct(edges, text, owner, keys)
    sizes, part = np.diff(binary_buffers(texts)[1]), None
    if len(wide):
        part, texts, least, keys = single_strings(texts, least, keys, wide, length)
    return {"docs": docs, "offsets": offsets, "data": data, "starts": starts, "counts": counts, "owner": owner,
            "same": same, "sizes": sizes, "part": part, "texts": texts, "least": least, "keys": keys}


def by_bucket(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """The places of the keys in each bucket that has any."""
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    heads = np.flatnonzero(np.append(True, np.diff(bucket[order]) != 0)) if len(keys) else np.zeros(0, np.int64)
    for a, b in zip(heads, np.append(heads[1:], len(keys))):
        yield int(bucket[order[a]]), order[a:b]


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50,
                   most: int = MOST_SEGMENTS) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans``
    (maximal runs, ends exclusive) and the ``kept`` bytes. Repeats inside one
    document stay; overlaps count; all strings are judged on the input. Null,
    empty and short texts lose nothing. Rows with a null id are left out, as
    they have no place in the order; rows that share an id are never held
    against each other. An empty table gives an empty result. Anchors that
    occur more than about ``most`` times are split; the result is the same.
    """
    folder = new_folder(docs.sparkSession, "text-blocks")
    rows = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).cast("string").alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            data, offsets = text_buffers(batch.column(1))
            for a, b in runs_of(offsets, BLOCK_BYTES):
                system, root = file_system(folder)
                system.create_dir(root, recursive=True)
                name = attempt_name(".block")
                with system.open_output_stream(f"{root}/{name}", compression=None) as sink:
                    sink.write(pack(ids[a:b], offsets[a:b + 1] - offsets[a], data[offsets[a]:offsets[b]]))
                yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})

    blocks = stored(rows.where("id is not null").mapInArrow(write, "path string"))
    buckets = max(1, blocks.count())
    # Paths are short rows, which Spark would merge into one task unless told their number.
    spread = blocks.repartition(buckets, "path")

    def list_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            ids, offsets, data = read_block(path)
            keys, starts, _ = anchors(data, offsets, length)
            owner = ids[np.searchsorted(offsets, starts, side="right") - 1]
            order = np.lexsort((owner, keys))
            keys, owner = keys[order], owner[order]
            heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else order
            last = np.append(heads[1:], len(keys)) - 1
            # How often each occurs, as a power of two: one byte that packs to almost nothing.
            often = np.log2(last - heads + 1).astype(np.uint8)
            found = [(b, path, pack(np.diff(keys[heads[at]], prepend=np.uint64(0)), owner[heads[at]],
                                     owner[last[at]] - owner[heads[at]], often[at]))
                     for b, at in by_bucket(keys[heads], buckets)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["bucket", "path", "value"])

    def shared_keys(table: pa.Table) -> pa.Table:
        parts = [unpack(v) for v in table["value"].to_pylist()]
        keys = np.concatenate([np.cumsum(p[0]) for p in parts])
        # Each part is in order already, which a stable sort makes use of.
        order = np.argsort(keys, kind="stable")
        heads = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
        least = np.minimum.reduceat(np.concatenate([p[1] for p in parts])[order], heads)
        greatest = np.maximum.reduceat(np.concatenate([p[1] + p[2] for p in parts])[order], heads)
        times = np.add.reduceat(np.exp2(np.concatenate([p[3] for p in parts])[order].astype(np.float64)), heads)
        shared = least < greatest
        chosen = np.empty((2, len(keys)), dtype=bool)
        chosen[:, order] = np.repeat([shared, shared & (times > most)], np.diff(np.append(heads, len(keys))), axis=1)
        edges = np.cumsum([0, *(len(p[0]) for p in parts)])
        return pa.table({"path": table["path"], "value": pa.array(
            [pack(*(keys[a:b][c[a:b]] for c in chosen)) for a, b in zip(edges, edges[1:])], pa.binary())})

    entry = "bucket bigint, path string, value binary"
    wanted = stored(spread.mapInArrow(list_keys, entry).groupBy("bucket")
                    .applyInArrow(shared_keys, "path string, value binary")
                    .groupBy("path").agg(F.collect_list("value").alias("wanted")))

    def gather(values: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The anchors of a block that other documents have too, and those of them to split."""
        parts = [unpack(v) for v in values]
        wanted, wide = (np.concatenate([np.zeros(0, np.uint64), *(p[i] for p in parts)]) for i in (0, 1))
        return wanted, wide

    def list_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            s = distinct_segments(row["path"], *gather(row["wanted"]), length)
            data, offsets = binary_buffers(s["texts"])
            sizes = np.diff(offsets)
            for b, at in by_bucket(s["keys"], buckets):
                text, _ = cut(data, offsets[:-1][at], sizes[at])
                value = pack(np.diff(at, prepend=0), s["least"][at], sizes[at].astype(np.uint16), text,
                             (s["keys"][at] >> np.uint64(8)).astype(np.uint32))
                yield pa.RecordBatch.from_pydict({"bucket": [b], "path": [row["path"]], "value": [value]})

    def owners(table: pa.Table) -> pa.Table:
        parts = [unpack(v) for v in table["value"].to_pylist()]
        ids, sizes, text, keys = (np.concatenate([p[i] for p in parts]) for i in (1, 2, 3, 4))
        edges = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        # Blocks often hold the same segments; each is sorted once, and not at all if no other shares its anchor.
        same, texts, least, key = distinct(edges, text, ids, keys)
        data, offsets = binary_buffers(texts)
        sizes = np.diff(offsets)
        _, group, members = np.unique(key, return_inverse=True, return_counts=True)
        several = members[group] > 1
        found = np.repeat(least, sizes - length + 1)
        if several.any():
            part = cut(data, offsets[:-1][several], sizes[several])
            found[np.repeat(several, sizes - length + 1)] = first_owner(least[several], *part, length)
        counts = sizes - length + 1
        places = np.concatenate([[0], np.cumsum(counts)])
        out, done = [], 0
        for p in parts:
            mine = same[done:done + len(p[0])]
            done += len(p[0])
            out.append(pack(np.cumsum(p[0]), cut(found, places[mine], counts[mine])[0]))
        return pa.table({"path": table["path"], "value": pa.array(out, pa.binary())})

    results = (wanted.repartition(buckets, "path").mapInArrow(list_segments, entry).groupBy("bucket")
               .applyInArrow(owners, "path string, value binary")
               .groupBy("path").agg(F.collect_list("value").alias("owners")))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            s = distinct_segments(row["path"], *gather(row["wanted"] or []), length)
            yield kept_texts(s, [unpack(v) for v in row["owners"] or []], length)

    return (blocks.join(wanted, "path", "left").join(results, "path", "left").select("path", "wanted", "owners")
            .mapInArrow(finish, RESULT))


def binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1] \
        if len(values) else np.zeros(1, np.int64)
    data = values.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def kept_texts(s: dict, found: list[list[np.ndarray]], length: int) -> pa.RecordBatch:
    """Drop what earlier documents have from the texts of a block."""
    docs, offsets, data = s["docs"], s["offsets"], s["data"]
    change = np.zeros(len(data) + 1, dtype=np.int64)
    if len(s["starts"]):
        sizes = np.diff(binary_buffers(s["texts"])[1]) - length + 1
        places = np.concatenate([[0], np.cumsum(sizes)])
        least = np.empty(int(places[-1]), dtype=np.int64)
        for at, values in found:
            edges = np.concatenate([[0], np.cumsum(sizes[at])])
            least[np.repeat(places[at] - edges[:-1], sizes[at]) + np.arange(edges[-1])] = values
        if s["part"] is not None:
            least, _ = cut(least, places[s["part"]], sizes[s["part"]])
            places = np.concatenate([[0], np.cumsum(s["sizes"] - length + 1)])
        first, edges = cut(least, places[s["same"]], s["counts"])
        string = np.repeat(s["starts"] - edges[:-1], s["counts"]) + np.arange(edges[-1])
        old = string[first < np.repeat(s["owner"], s["counts"])]
        change[:] = np.bincount(old, minlength=len(change)) - np.bincount(old + length, minlength=len(change))
    gone = np.cumsum(change)[:-1] > 0
    edge = np.diff(gone.astype(np.int8), prepend=0)
    edge[offsets[:-1][offsets[:-1] < len(data)]] = gone[offsets[:-1][offsets[:-1] < len(data)]]
    stop = np.diff(gone.astype(np.int8), append=0) == -1
    stop[offsets[1:][offsets[1:] > 0] - 1] = gone[offsets[1:][offsets[1:] > 0] - 1]
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(stop) + 1
    owner = np.searchsorted(offsets, starts, side="right") - 1
    spans = pa.StructArray.from_arrays([pa.array(starts - offsets[owner]), pa.array(ends - offsets[owner])],
                                       names=["start", "end"])
    sums = np.concatenate([[0], np.cumsum(gone)])
    removed = sums[offsets[1:]] - sums[offsets[:-1]]
    sizes = np.diff(offsets)
    kept = pa.Array.from_buffers(pa.binary(), len(docs), [
        None, pa.py_buffer(np.concatenate([[0], np.cumsum(sizes - removed)]).astype(np.int32)),
        pa.py_buffer(data[~gone].tobytes())])
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, offsets).astype(np.int32)), spans)
    return pa.RecordBatch.from_arrays([pa.array(docs), pa.array(sizes), pa.array(removed), lists, kept],
                                      names=["doc_id", "n_bytes", "n_removed", "spans", "kept"])


def digest(result: DataFrame) -> DataFrame:
    """Replace spans and kept bytes by their number and SHA-256 digest, to compare corpora without moving texts."""
    return result.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("bigint").alias("n_spans"),
                         F.sha2("kept", 256).alias("kept_sha256"))
