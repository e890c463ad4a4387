"""Aligning the tokens of two tokenizers: byte-level pair encoding and a sentence-piece model.

Both cut the same bytes. Where tokens of both end at the same byte, a text can
be cut into groups: the tokens of one group cover the same bytes, so each of
its tokens is linked with every one of the other tokenizer. How many documents
link a pair of ids shows which ids correspond, for instance to carry embeddings
over to a new vocabulary.

Neither tokenizer joins a word to the space after it, so both end a token before
every single space. Texts are cut there, and each distinct fragment of a run of
texts is encoded and aligned once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edstar.llm.columns import free_memory
from edstar.llm.fragments import FragmentEncoder
from edstar.llm.shingles import runs_of, text_buffers
from edstar.llm.storage import attempt_name, file_system, new_folder, stored

LONG, IDS = T.LongType(), T.ArrayType(T.IntegerType())
GROUPS = T.ArrayType(T.StructType([T.StructField("a", IDS), T.StructField("b", IDS)]))
ALIGNED = T.StructType([*(T.StructField(n, LONG) for n in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")),
                        T.StructField("groups", GROUPS)])
# Texts are aligned in runs of about this many bytes.
RUN_BYTES = 4 << 20
# Groups with more links than this are counted by their distinct ids.
WIDE = 1024
# Pairs in one file of counts. A task keeps them in memory if there is one file, else it reads them again for each batch.
PAIRS = 1 << 21
# Last bytes of characters that are white space beyond ASCII, and first bytes of such characters.
WIDE_SPACE_ENDS = [0x85, 0xA0, *range(0x80, 0x8B), 0xA8, 0xA9, 0xAF, 0x9F]
WIDE_SPACE_STARTS = [0xC2, 0xE1, 0xE2, 0xE3]
NARROW_SPACE = [*range(0x09, 0x0E), *range(0x1C, 0x21)]


def solid(others: list[int]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[NARROW_SPACE + others] = False
    return table


SOLID_BEFORE, SOLID_AFTER = solid(WIDE_SPACE_ENDS), solid(WIDE_SPACE_STARTS)


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes of many ranges, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def edges(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def shared_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """After how many tokens of each side both have covered the same bytes, given where their tokens end."""
    places_a, places_b = (dict(zip(side.tolist(), range(1, len(side) + 1))) for side in (a, b))
    common = sorted(places_a.keys() & places_b.keys())
    return tuple(np.fromiter(map(places.__getitem__, common), np.int64, len(common)) for places in (places_a, places_b))


def products(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Every link of every group: the group, the pair of ids as one number, and how often it occurs there."""
    size_a, size_b = np.diff(ends_a), np.diff(ends_b)
    small = size_a * size_b <= WIDE
    group = np.repeat(np.flatnonzero(small), size_a[small])
    at = gather(ends_a[:-1][small], size_a[small])
    pair = (a[np.repeat(at, size_b[group])].astype(np.int64) << 32) | b[gather(ends_b[:-1][group], size_b[group])]
    group = np.repeat(group, size_b[group])
    found = [(group, pair, np.ones(len(pair), np.int64))]
    if small.all():
        return found[0]
    # Long groups repeat their ids; only distinct ones are paired.
    for i in np.flatnonzero(~small).tolist():
        x, n = np.unique(a[ends_a[i]:ends_a[i + 1]], return_counts=True)
        y, m = np.unique(b[ends_b[i]:ends_b[i + 1]], return_counts=True)
        pair = ((x.astype(np.int64) << 32)[:, None] | y).ravel()
        found.append((np.full(len(pair), i), pair, np.outer(n, m).ravel()))
    found = [np.concatenate(c) for c in zip(*found)]
    order = np.argsort(found[0], kind="stable")
    return tuple(c[order] for c in found)


@dataclass
class Run:
    """Texts ``first`` to ``last``, and the ids and groups of their distinct fragments."""

    first: int
    last: int
    pieces: np.ndarray            # the distinct fragment at each place of the run
    bounds: np.ndarray            # per text, where its fragments start in ``pieces`` (with a closing entry)
    ids: list[np.ndarray]         # per side: the ids of all distinct fragments
    group_ends: list[np.ndarray]  # per side: where each group's ids start (with a closing entry)
    groups: np.ndarray            # per fragment, where its groups start (with a closing entry)

    def group_lists(self) -> pa.Array:
        """Each text's groups, as lists of both sides' ids."""
        sizes = np.diff(self.groups)[self.pieces]
        at = gather(self.groups[:-1][self.pieces], sizes)
        sides = []
        for ids, ends in zip(self.ids, self.group_ends):
            lengths = np.diff(ends)[at]
            sides.append(pa.ListArray.from_arrays(pa.array(edges(lengths).astype(np.int32)),
                                                  pa.array(ids[gather(ends[:-1][at], lengths)])))
        return pa.ListArray.from_arrays(pa.array(edges(sizes)[self.bounds].astype(np.int32)),
                                        pa.StructArray.from_arrays(sides, names=["a", "b"]))


class Aligner:
    """Encodes and aligns texts with a byte-level tokenizer file (a) and a sentence-piece model (b)."""

    def __init__(self, byte_tokenizer: str, piece_model: str):
        # Spark's tasks already use all cores.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import sentencepiece

        self.a = FragmentEncoder(byte_tokenizer)
        self.a.library.encode_special_tokens = True
        # A byte-level token has one character for each byte, and so spells its text exactly.
        self.a_sizes = np.array([*map(len, self.a.tokens)])
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.b_sizes = np.array([*map(len, self.b_bytes)])
        # A piece that holds a space after another character could cross a cut.
        self.cuts = not any(" " in p.decode(errors="replace").lstrip(" ") for p in self.b_bytes)

    def fragments(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
        """Cut texts, each led by a space: where texts start, the fragments at each place, and the distinct ones."""
        space, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
        data, offsets = text_buffers(pc.binary_join_element_wise(space, texts, nothing))
        data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
        cut = np.zeros(len(data) + 1, dtype=bool)
        if self.cuts:
            before, here, after = data[:-2], data[1:-1], data[2:]
            cut[1:-2] = ((here == 0x20) & (before != 0x20) & (after != 0x20)
                         & (SOLID_BEFORE[before] | SOLID_AFTER[after]))
            # A space that ends its text stays with the word before it.
            cut[offsets[1:] - 1] = False
        cut[offsets] = True
        places = np.flatnonzero(cut)
        coded = pa.Array.from_buffers(pa.large_string(), len(places) - 1, [None, pa.py_buffer(places.astype(np.int64)),
                                                                           pa.py_buffer(data)]).dictionary_encode()
        return np.searchsorted(places, offsets), coded.indices.to_numpy(zero_copy_only=False), coded.dictionary

    def runs(self, texts: pa.Array) -> Iterator[Run]:
        """Align whole texts in runs balanced by bytes. Null, empty and unaligned texts have no tokens."""
        texts = texts.cast(pa.large_string()).fill_null("")
        for first, last in runs_of(text_buffers(texts)[1], RUN_BYTES):
            yield self.run(first, texts.slice(first, last - first))

    def run(self, first: int, texts: pa.Array) -> Run:
        bounds, pieces, distinct = self.fragments(texts)
        a_ids, a_starts = self.a.distinct_ids(distinct)
        # The model puts a space of its own before each text.
        b_ids = self.b.encode([w[1:] for w in distinct.to_pylist()], num_threads=1)
        fits = self.unchanged(distinct, b_ids)
        for i in np.flatnonzero(~fits).tolist():
            b_ids[i] = []
        a_ids, a_starts = a_ids[np.repeat(fits, np.diff(a_starts))], edges(np.where(fits, np.diff(a_starts), 0))
        ids = [a_ids.astype(np.int32), np.fromiter(chain.from_iterable(b_ids), np.int32)]
        groups_a, groups_b = shared_ends(*(np.cumsum(size[x]) for size, x in zip((self.a_sizes, self.b_sizes), ids)))
        ends = [np.concatenate([[0], g]).astype(np.int64) for g in (groups_a, groups_b)]
        # One changed fragment leaves its whole text without tokens, and so does an empty text.
        sizes = np.diff(bounds)
        good = np.logical_and.reduceat(fits[pieces], bounds[:-1]) if len(pieces) else np.ones(0, dtype=bool)
        good &= pc.greater(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        return Run(first, first + len(texts), pieces[np.repeat(good, sizes)], edges(np.where(good, sizes, 0)), ids, ends,
                   np.searchsorted(ends[0], a_starts))

    def unchanged(self, words: pa.Array, ids: list[list[int]]) -> np.ndarray:
        """Which words the model's pieces spell exactly."""
        whole = text_buffers(words)[0].tobytes()
        if b"".join(map(self.b_bytes.__getitem__, chain.from_iterable(ids))) == whole:
            # Equal as a whole; each word must also have the right length.
            sizes = edges(self.b_sizes[np.fromiter(chain.from_iterable(ids), np.int32)])
            starts = edges(np.fromiter(map(len, ids), np.int64, len(ids)))
            return np.diff(sizes[starts]) == pc.binary_length(words).to_numpy()
        return np.array([b"".join(map(self.b_bytes.__getitem__, side)) == word.encode()
                         for word, side in zip(words.to_pylist(), ids)])


@dataclass
class Links:
    """The links of a batch of texts: the text, place in ``pairs`` and frequency of each; ``pairs`` ascend."""

    texts: int
    text: np.ndarray
    pairs: np.ndarray
    at: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, groups: pa.Array) -> "Links":
        starts, sides = groups.offsets.to_numpy(), [groups.values.field(i) for i in (0, 1)]
        group, pair, times = products(*(s.values.to_numpy() for s in sides), *(s.offsets.to_numpy() for s in sides))
        # Hashing beats sorting here: few pairs are distinct, and only those are sorted.
        at, pairs = pd.factorize(pair)
        order = np.argsort(pairs)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        text = np.repeat(np.arange(len(groups)), np.diff(np.searchsorted(group, starts)))
        return cls(len(groups), text, pairs[order], place[at], times)

    def documents(self) -> np.ndarray:
        """In how many texts each of ``pairs`` is linked."""
        distinct = pd.unique(self.text * max(len(self.pairs), 1) + self.at)
        return np.bincount(distinct % max(len(self.pairs), 1), minlength=len(self.pairs))

    def total(self, values: np.ndarray) -> pa.Array:
        """Sum over each text's links of a value per link."""
        return pa.array(np.diff(edges(values)[np.searchsorted(self.text, np.arange(self.texts + 1))]))


class Counts:
    """Looks up the counts of pairs in the files that hold them."""

    def __init__(self, paths: list[str]):
        self.paths = paths
        self.held = self.read(paths[0]) if len(paths) == 1 else None

    def read(self, path: str) -> tuple[np.ndarray, ...]:
        system, path = file_system(path)
        with system.open_input_file(path) as source:
            table = pq.read_table(source)
        return tuple(table[c].to_numpy() for c in ("pair", "documents", "best"))

    def of(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents of each of the ascending ``pairs``, and whether it is a best one."""
        documents, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
        for pair, number, top in [self.held] if self.held else map(self.read, self.paths):
            place = np.searchsorted(pairs, pair)
            hit = np.append(pairs, -1)[place] == pair
            documents[place[hit]], best[place[hit]] = number[hit], top[hit]
        return documents, best


def write_aligned(docs: DataFrame, byte_tokenizer: str, piece_model: str, folder: str) -> DataFrame:
    """Align the texts in the last column of ``docs`` and write all rows with their groups; the path of each task's file."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(folder)
        system.create_dir(root, recursive=True)
        name, writer, aligner = attempt_name(".parquet"), None, None
        with system.open_output_stream(f"{root}/{name}", compression=None) as sink:
            for batch in batches:
                aligner = aligner or Aligner(byte_tokenizer, piece_model)
                for run in aligner.runs(batch.column(batch.num_columns - 1)):
                    others = batch.columns[:-1]
                    rows = pa.RecordBatch.from_arrays(
                        [*(c.slice(run.first, run.last - run.first) for c in others), run.group_lists()],
                        names=[*batch.schema.names[:-1], "groups"])
                    writer = writer or pq.ParquetWriter(sink, rows.schema)
                    writer.write_batch(rows)
            if writer:
                writer.close()
        aligner = None
        free_memory()
        if writer:
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})

    return stored(docs.mapInArrow(write, "path string"))


def read_aligned(path: str) -> Iterator[pa.RecordBatch]:
    """The rows of a file in batches, as large as they were aligned."""
    system, path = file_system(path)
    with system.open_input_file(path) as source:
        rows = pq.ParquetFile(source)
        for i in range(rows.num_row_groups):
            yield from rows.read_row_group(i).combine_chunks().to_batches()


def pair_counts(paths: DataFrame) -> DataFrame:
    """In how many texts each ``pair`` of ids is linked, and whether none of its first id's is in more (``best``).

    A pair is one number: the first id times 2^32, plus the second.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            for rows in read_aligned(path):
                links = Links.of(rows["groups"])
                yield pa.RecordBatch.from_arrays([pa.array(links.pairs), pa.array(links.documents())],
                                                 names=["pair", "documents"])
        free_memory()

    found = paths.mapInArrow(count, "pair bigint, documents bigint")
    counts = found.groupBy("pair").agg(F.sum("documents").alias("documents"))
    # An id has at most as many pairs as the other vocabulary has ids.
    top = F.max("documents").over(W.partitionBy(F.shiftright("pair", 32)))
    return counts.withColumn("best", F.col("documents") == top)


def spelled(groups: pa.Array) -> pa.Array:
    """Each text's groups as one string."""
    def joined(lists: pa.Array, mark: str) -> pa.Array:
        values = pa.LargeListArray.from_arrays(lists.offsets.cast(pa.int64()), lists.values.cast(pa.large_string()))
        return pc.binary_join(values, pa.scalar(mark, pa.large_string()))

    sides = [joined(groups.values.field(i), ",") for i in (0, 1)]
    both = pc.binary_join_element_wise(*sides, pa.scalar("|", pa.large_string()))
    return joined(pa.LargeListArray.from_arrays(groups.offsets.cast(pa.int64()), both), ";").cast(pa.string())


def align(docs: DataFrame, byte_tokenizer: str, piece_model: str, text: str = "text", compact: bool = False) -> DataFrame:
    """Replace ``text`` by its aligned tokens under two tokenizers.

    ``groups`` lists the groups in order, each with the ids ``a`` and ``b`` of both
    tokenizers; if ``compact``, it is a string like ``a1,a2|b1;a3|b2,b3``. A text's
    ``n_links`` are all pairs of token occurrences in one group; ``count_sum`` adds
    up in how many documents each link's pair of ids is linked, and ``n_best``
    counts the links whose pair is its first id's most frequent, ties included.
    ``n_a`` and ``n_b`` are the numbers of tokens, and ``n_groups`` that of groups.

    The text is encoded with a space before it. Special tokens in it are plain
    text. Null and empty texts, and texts that either tokenizer changes, have no
    tokens: zeros and an empty list. Repeated rows are kept, and count as
    documents of their own. An empty table gives an empty result. Input columns
    named like new ones are replaced.
    """
    spark, folder = docs.sparkSession, new_folder(docs.sparkSession, "aligned")
    taken = {text.lower(), *(f.name for f in ALIGNED)}
    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in taken]
    source = docs.select(*others, F.col(f"`{text}`").cast("string").alias("__text"))
    last = T.StructField("groups", T.StringType()) if compact else ALIGNED["groups"]
    schema = T.StructType([*source.schema.fields[:-1], *ALIGNED.fields[:-1], last])
    paths = write_aligned(source, byte_tokenizer, piece_model, f"{folder}/texts")
    # Paths are short rows, which Spark would merge into one task unless told their number.
    paths = paths.repartition(max(1, paths.count()), "path")
    counts = stored(pair_counts(paths))
    counts.coalesce(max(1, -(-counts.count() // PAIRS))).write.parquet(f"{folder}/pairs")
    count_files = spark.read.parquet(f"{folder}/pairs").inputFiles()

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            known = known or Counts(count_files)
            for rows in read_aligned(path):
                links, groups = Links.of(rows["groups"]), rows["groups"]
                documents, best = known.of(links.pairs)
                bounds = groups.offsets.to_numpy()
                n_tokens = [pa.array(np.diff(groups.values.field(i).offsets.to_numpy()[bounds]).astype(np.int64))
                            for i in (0, 1)]
                totals = [links.total(v) for v in
                          (links.times, links.times * best[links.at], links.times * documents[links.at])]
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], *n_tokens, pa.array(np.diff(bounds).astype(np.int64)),
                                                  *totals, spelled(groups) if compact else groups], names=schema.names)
        free_memory()

    return paths.mapInArrow(finish, schema)


def with_group_digest(aligned: DataFrame) -> DataFrame:
    """Replace compact ``groups`` by their SHA-256 digest, empty without groups, to compare alignments without moving them."""
    return (aligned.withColumn("groups_sha256", F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise(""))
            .drop("groups"))
