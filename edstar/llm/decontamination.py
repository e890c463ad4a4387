"""Benchmark items inside documents, found despite small edits.

An item of m characters may differ by ``budget`` edits, a share of m. Split it
into budget + 1 pieces: edits can damage at most ``budget`` of them, so at
least one piece occurs unchanged (the pigeonhole principle). All pieces are
searched at once; around every hit, Myers' bit-parallel distance decides.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edstar.llm.columns import free_memory
from edstar.llm.shingles import runs_of, text_buffers
from edstar.llm.storage import attempt_name, file_system, new_folder

HITS = "doc_id bigint, item_id bigint, distance bigint, start bigint, end bigint"
NAMES = ["doc_id", "item_id", "distance", "start", "end"]
# Items are searched in blocks of at most this many bytes, or a single longer item.
BLOCK_BYTES = 4 << 20
# With several blocks, a task holds about this many bytes of documents while it goes through them.
HELD_BYTES = 32 << 20


def small_letter(char: str) -> str:
    """The one character that stands for ``char`` and its capital; where a capital takes several, the small letter."""
    capital = char.upper()
    return (capital if len(capital) == 1 else char).lower()[0]


# Capitals and kinds of white space do not count as edits. No letter from 0x20000 on has a capital.
FOLD = np.arange(0x110000, dtype=np.uint32)
FOLD[:0x20000] = [32 if 9 <= c <= 13 else ord(small_letter(chr(c))) for c in range(0x20000)]


def fold(text: str) -> str:
    """``text`` without capitals, every character in its old place."""
    return FOLD[np.frombuffer(text.encode("utf-32-le"), np.uint32)].tobytes().decode("utf-32-le")


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """Split an item into ``budget`` + 1 nearly equal pieces, each with its place."""
    edges = [i * len(item) // (budget + 1) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(edges, edges[1:])]


def masks(item: str) -> dict[str, int]:
    """For every character, the places of the item where it stands, as bits."""
    found: dict[str, int] = {}
    for i, char in enumerate(item):
        found[char] = found.get(char, 0) | 1 << i
    return found


def best_match(found: dict[str, int], length: int, text: str) -> tuple[int, int]:
    """The smallest edit distance between an item and any part of ``text``, and where the first such part ends."""
    full, top = (1 << length) - 1, 1 << length - 1
    plus, minus, score = full, 0, length
    best, end = length, 0
    for i, char in enumerate(text):
        equal = found.get(char, 0)
        down = equal | minus
        equal |= ((equal & plus) + plus) ^ plus
        grown, shrunk = minus | ~(equal | plus) & full, plus & equal
        if grown & top:
            score += 1
        elif shrunk & top:
            score -= 1
        grown, shrunk = grown << 1 & full, shrunk << 1 & full
        plus, minus = shrunk | ~(down | grown) & full, grown & down
        if score < best:
            best, end = score, i + 1
    return best, end


class Searcher:
    """Finds a block of items in texts."""

    def __init__(self, items: list[tuple[int, str]], share: float):
        import ahocorasick

        self.items = [(key, item, int(len(item) * share)) for key, item in items]
        self.masks = [masks(item) for _, item, _ in self.items]
        places: dict[str, list[tuple[int, int]]] = {}
        for i, (_, item, budget) in enumerate(self.items):
            for at, piece in pieces(item, budget):
                places.setdefault(piece, []).append((i, at))
        self.automaton = ahocorasick.Automaton()
        for piece, owners in places.items():
            self.automaton.add_word(piece, (len(piece), owners))
        self.automaton.make_automaton()

    def search(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """(item, distance, start, end) of every item in ``text``, at its best match."""
        windows: dict[int, list[tuple[int, int]]] = {}
        for last, (size, owners) in self.automaton.iter(text):
            for i, at in owners:
                _, item, budget = self.items[i]
                start = last + 1 - size - at
                low, high = max(start - budget, 0), start + len(item) + budget
                seen = windows.setdefault(i, [])
                # A repeated piece can also stand for an earlier start; overlapping windows become one that holds both.
                while seen and low <= seen[-1][1]:
                    first, last_end = seen.pop()
                    low, high = min(low, first), max(high, last_end)
                seen.append((low, high))
        for i, spans in windows.items():
            key, item, budget = self.items[i]
            at = text.find(item)
            if at >= 0:
                yield key, 0, at, at + len(item)
                continue
            found = min((best_match(self.masks[i], len(item), text[low:high]) + (low,) for low, high in spans))
            if found[0] <= budget:
                end = found[2] + found[1]
                # Matching backwards from the end gives the start.
                back = text[max(end - len(item) - budget, 0):end][::-1]
                yield key, found[0], end - best_match(masks(item[::-1]), len(item), back)[1], end


def item_blocks(items: DataFrame) -> list[list[str]]:
    """Write the items to files in the shared folder; returns the files of each block."""
    folder = new_folder(items.sparkSession, "benchmark-items")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = (column.to_pylist() for column in batch.columns)
            _, offsets = text_buffers(batch.column(1))
            for a, b in runs_of(offsets, BLOCK_BYTES):
                system, root = file_system(folder)
                system.create_dir(root, recursive=True)
                name = attempt_name(".json")
                with system.open_output_stream(f"{root}/{name}", compression=None) as sink:
                    sink.write(json.dumps([(k, fold(t)) for k, t in zip(keys[a:b], texts[a:b])]).encode())
                yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "size": [int(offsets[b] - offsets[a])]})

    blocks: list[list[str]] = []
    room = 0
    for path, size in items.mapInArrow(write, "path string, size bigint").collect():
        if not blocks or size > room:
            blocks.append([])
            room = BLOCK_BYTES
        blocks[-1].append(path)
        room -= size
    return blocks


def read_items(paths: list[str]) -> list[tuple[int, str]]:
    items: list[tuple[int, str]] = []
    for path in paths:
        system, path = file_system(path)
        with system.open_input_file(path) as source:
            items += json.loads(source.read())
    return items


def held(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[list[pa.RecordBatch]]:
    """Batches in groups of about ``limit`` bytes, or single larger ones."""
    group: list[pa.RecordBatch] = []
    for batch in batches:
        group.append(batch)
        if sum(b.nbytes for b in group) >= limit:
            yield group
            group = []
    if group:
        yield group


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                         share: float = 0.08) -> DataFrame:
    """Every (document, item) where the document holds the item with at most ``share`` of its length in edits.

    Returns ``doc_id``, ``item_id``, ``distance`` (edits of the best match) and
    its ``start`` and ``end`` in code points. Null or empty documents and items
    match nothing; repeated rows report their matches once each; without
    documents or items the result is empty.
    """
    source = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    items = (benchmark.select(F.col("item_id").cast("bigint"), F.col("text").cast("string").alias("text"))
             .where("text <> ''").distinct())
    blocks = item_blocks(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = None
        for group in held(batches, HELD_BYTES if len(blocks) > 1 else 0):
            for paths in blocks:
                if searcher is None or len(blocks) > 1:
                    searcher = None  # frees the last block before the next is read
                    searcher = Searcher(read_items(paths), share)
                for batch in group:
                    data, offsets = text_buffers(batch.column(1))
                    keys, rows = batch.column(0).to_pylist(), []
                    for i, key in enumerate(keys):
                        whole = fold(data[offsets[i]:offsets[i + 1]].tobytes().decode())
                        rows += [(key, *hit) for hit in searcher.search(whole)]
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=NAMES)
        free_memory()

    return source.mapInArrow(run, HITS)
