"""Token ids in binary files, as compressed byte planes with a chunk index.

A file holds the documents of one range of ids, in ascending order::

    magic | planes of chunk 0 | planes of chunk 1 | ... | documents | index | index length | magic

A chunk is a fixed number of 32-bit ids, transposed so that all first bytes
lie together, then all second bytes, and so on; each plane is compressed by
itself. Ids of a vocabulary share their high bytes, so those planes shrink to
nearly nothing. The index (JSON) gives each chunk's number of ids and the
offset and length of its planes, so a reader can fetch any chunk alone.
``documents`` holds the id and token count of each document.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from edstar.llm.fragments import encoder
from edstar.llm.storage import attempt_name, file_system, new_folder, stored

MAGIC = b"TOKPLAN1"
CHUNK_IDS = 1 << 18
MANIFEST = "path string, place int, first_doc bigint, n_docs bigint, n_tokens bigint"


class PlaneWriter:
    """Writes one file; ids arrive in any portions."""

    def __init__(self, sink, chunk_ids: int = CHUNK_IDS):
        import zstandard

        self.sink, self.chunk_ids = sink, chunk_ids
        self.compress = zstandard.ZstdCompressor(level=1).compress
        self.waiting: list[np.ndarray] = []
        self.n_waiting, self.at = 0, len(MAGIC)
        self.chunks: list[dict] = []
        self.docs: list[np.ndarray] = []
        self.sizes: list[np.ndarray] = []
        sink.write(MAGIC)

    def add(self, doc_ids: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        self.docs.append(doc_ids.astype("<i8"))
        self.sizes.append(sizes.astype("<i8"))
        self.waiting.append(ids.astype("<u4"))
        self.n_waiting += len(ids)
        if self.n_waiting >= self.chunk_ids:
            ids = np.concatenate(self.waiting)
            full = len(ids) // self.chunk_ids * self.chunk_ids
            for i in range(0, full, self.chunk_ids):
                self._chunk(ids[i:i + self.chunk_ids])
            self.waiting, self.n_waiting = [ids[full:]], len(ids) - full

    def _put(self, data: bytes) -> list[int]:
        place = [self.at, len(data)]
        self.sink.write(data)
        self.at += len(data)
        return place

    def _chunk(self, ids: np.ndarray) -> None:
        planes = np.ascontiguousarray(ids.view(np.uint8).reshape(-1, 4).T)
        self.chunks.append({"n": len(ids), "planes": [self._put(self.compress(p.tobytes())) for p in planes]})

    def close(self) -> tuple[int, int]:
        """Finish the file; return its numbers of documents and tokens."""
        if self.n_waiting:
            self._chunk(np.concatenate(self.waiting))
        docs, sizes = np.concatenate(self.docs), np.concatenate(self.sizes)
        place = self._put(self.compress(docs.tobytes() + sizes.tobytes()))
        index = json.dumps({"chunks": self.chunks, "documents": {"n": len(docs), "at": place}}).encode()
        self.sink.write(index + len(index).to_bytes(8, "little") + MAGIC)
        self.sink.close()
        return len(docs), int(sizes.sum())


def read_planes(source) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Documents of one file in order, some at a time: their ids, token counts and token ids."""
    import zstandard

    expand = zstandard.ZstdDecompressor().decompress
    end = source.size()
    source.seek(end - 16)
    tail = source.read(16)
    if tail[8:] != MAGIC:
        raise ValueError("not a token file, or cut short")
    length = int.from_bytes(tail[:8], "little")
    source.seek(end - 16 - length)
    index = json.loads(source.read(length))

    def part(place: list[int]) -> bytes:
        source.seek(place[0])
        return expand(source.read(place[1]))

    table = np.frombuffer(part(index["documents"]["at"]), "<i8")
    docs, sizes = np.split(table, 2)
    ends = np.cumsum(sizes)
    done, start, rest = 0, 0, np.zeros(0, np.uint32)
    for chunk in index["chunks"]:
        planes = np.stack([np.frombuffer(part(p), np.uint8) for p in chunk["planes"]])
        rest = np.concatenate([rest, np.ascontiguousarray(planes.T).view("<u4").ravel()])
        last = int(np.searchsorted(ends, start + len(rest), side="right"))
        if last > done:
            used = int(ends[last - 1]) - start
            yield docs[done:last], sizes[done:last], rest[:used]
            done, start, rest = last, start + used, rest[used:]


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int = 1, key: str = "doc_id", text: str = "text",
                      folder: str | None = None) -> DataFrame:
    """Encode whole texts, append ``end_id`` to each, and write them in ascending order of ``key``.

    Returns the manifest: one row per file with its path, place in the order,
    first key, and numbers of documents and tokens. Only files of finished
    tasks are in it, so a task that ran twice leaves no document twice. A null
    or empty text is a lone ``end_id``; repeated rows are all written; rows without
    a key have no place in the order and are left out; an empty table gives no file.
    """
    folder = folder or new_folder(docs.sparkSession, "token-files")
    rows = docs.select(F.col(key).cast("bigint").alias("doc"), F.col(text).cast("string").alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        writer, path, first_doc = None, "", None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            if writer is None:
                system, root = file_system(folder)
                system.create_dir(root, recursive=True)
                path = attempt_name(".tok")
                writer = PlaneWriter(system.open_output_stream(f"{root}/{path}", compression=None))
                first_doc = batch.column(0)[0].as_py()
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for run in encoder(tokenizer).encode(batch.column(1)):
                ids, starts = run.all_ids()
                writer.add(keys[run.first:run.last], np.diff(starts) + 1, np.insert(ids, starts[1:], end_id))
        if writer:
            n_docs, n_tokens = writer.close()
            yield pa.RecordBatch.from_pydict(
                {"path": [f"{folder}/{path}"], "place": pa.array([TaskContext.get().partitionId()], pa.int32()),
                 "first_doc": pa.array([first_doc], pa.int64()), "n_docs": [n_docs], "n_tokens": [n_tokens]})

    ordered = rows.where("doc is not null").repartitionByRange("doc").sortWithinPartitions("doc", "text")
    return stored(ordered.mapInArrow(write, MANIFEST))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Read token files back: per document ``doc_id``, ``start`` (ids before it) and ``ids``.

    ``ids`` is binary: unsigned 32-bit integers, little-endian.
    """
    before = F.sum("n_tokens").over(W.orderBy("place").rowsBetween(W.unboundedPreceding, -1))
    files = manifest.select("path", F.coalesce(before, F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = file_system(row["path"])
                start = row["start"]
                with system.open_input_file(path) as source:
                    for docs, sizes, ids in read_planes(source):
                        edges = np.concatenate([[0], np.cumsum(sizes)])
                        raw = pa.Array.from_buffers(pa.binary(), len(docs), [
                            None, pa.py_buffer((edges * 4).astype(np.int32)), pa.py_buffer(ids.tobytes())])
                        yield pa.RecordBatch.from_arrays([pa.array(docs), pa.array(start + edges[:-1]), raw],
                                                         names=["doc_id", "start", "ids"])
                        start += int(edges[-1])

    # Paths are short rows, which Spark would merge into one task unless told their number.
    return files.repartition(max(1, manifest.count()), "path").mapInArrow(read, "doc_id bigint, start bigint, ids binary")


def with_checksums(documents: DataFrame) -> DataFrame:
    """Replace the ids read back by their number and CRC-32, to compare files without moving ids."""
    return documents.select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                            F.crc32("ids").alias("ids_crc32"))
