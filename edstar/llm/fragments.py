"""Exact byte-pair encoding of many texts by encoding each distinct fragment once.

A byte pair that occurs inside no vocabulary token can never be merged across.
Where such a pair also ends one piece of the tokenizer's split pattern, a text
can be cut there for certain: both sides encode independently, and their ids
concatenate to the ids of the whole. Natural text repeats its fragments, so a
run of texts is cut, its distinct fragments are encoded, and the ids are
gathered back by index.

Fragments made only of Latin letters are merged together in array rounds
(each round applies every word's best merge); all others go to the
``tokenizers`` library, which also stays the reference in the tests.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from edstar.llm.shingles import runs_of, text_buffers

# Byte classes: white space, letter, digit, other ASCII, part of any other character.
SPACE, LETTER, DIGIT, MARK, ODD = range(5)
# Latin-1 letters take two bytes that start with this one.
LATIN = 0xC3
APOSTROPHE = 0x27
NONE = np.int32(2 ** 31 - 1)
# Letter runs longer than this go to the library, whose merging does not grow with their square.
LONG_WORD = 200
# Texts are encoded in runs of about this many bytes.
RUN_BYTES = 16 << 20


def byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class PairTable:
    """Merge rank and result of a symbol pair, for whole arrays of pairs."""

    BITS = 17
    FACTORS = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95, 0xBF58476D1CE4E5B9)

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        ranks = np.arange(len(keys), dtype=np.int32)
        self.merged = merged.astype(np.int32)
        self.levels = []
        for factor in self.FACTORS:
            slots = self.slot(keys, factor)
            _, first = np.unique(slots, return_index=True)
            table = np.full(1 << self.BITS, 2 ** 64 - 1, dtype=np.uint64)
            value = np.full(1 << self.BITS, NONE, dtype=np.int32)
            table[slots[first]], value[slots[first]] = keys[first], ranks[first]
            self.levels.append((factor, table, value))
            rest = np.ones(len(keys), dtype=bool)
            rest[first] = False
            keys, ranks = keys[rest], ranks[rest]
        self.rest = dict(zip(keys.tolist(), ranks.tolist()))

    def slot(self, keys: np.ndarray, factor: int) -> np.ndarray:
        return ((keys * np.uint64(factor)) >> np.uint64(64 - self.BITS)).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        out = np.full(len(keys), NONE, dtype=np.int32)
        for factor, table, value in self.levels:
            slots = self.slot(keys, factor)
            hit = table[slots] == keys
            out[hit] = value[slots[hit]]
        for key, rank in self.rest.items():
            out[keys == np.uint64(key)] = rank
        return out


@dataclass
class Encoded:
    """A run of texts as fragments: ``first`` and ``last`` text, and the distinct fragments' ids."""

    first: int
    last: int
    pieces: np.ndarray       # the distinct fragment at each place of the run
    bounds: np.ndarray       # per text, where its fragments start in ``pieces`` (with a closing entry)
    ids: np.ndarray          # ids of all distinct fragments, one after another
    offsets: np.ndarray      # where each distinct fragment's ids start in ``ids`` (with a closing entry)

    def counts(self) -> np.ndarray:
        """Number of tokens of each text."""
        sums = np.concatenate([[0], np.cumsum(np.diff(self.offsets)[self.pieces])])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]

    def all_ids(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and where each text starts (with a closing entry)."""
        lengths = np.diff(self.offsets)[self.pieces]
        ends = np.cumsum(lengths)
        starts = np.concatenate([[0], ends])
        total = int(starts[-1])
        at = np.repeat(self.offsets[:-1][self.pieces] - starts[:-1], lengths) + np.arange(total)
        return self.ids[at], starts[self.bounds]


class FragmentEncoder:
    """Encodes texts as the tokenizer file at ``path`` does, without added special tokens."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        vocab = model["vocab"]
        added = [t["content"] for t in spec["added_tokens"]]
        self.tokens = [""] * (max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])]) + 1)
        for token, i in [*vocab.items(), *((t["content"], t["id"]) for t in spec["added_tokens"])]:
            self.tokens[i] = token
        self.word_ends = bool(self.suffix)
        chars = byte_characters()
        codes = {c: b for b, c in chars.items()}
        self.cuts = self._cut_table(vocab, added, codes)
        self.inner = np.array([vocab.get(chars[b], 0) for b in range(256)], dtype=np.int32)
        self.final = np.array([vocab.get(chars[b] + self.suffix, 0) for b in range(256)], dtype=np.int32)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right = (np.array([vocab[m[i]] for m in merges]) for i in (0, 1))
        self.table = PairTable(left, right, np.array([vocab[a + b] for a, b in merges]))

    def _cut_table(self, vocab: dict[str, int], added: list[str], codes: dict[str, int]) -> np.ndarray:
        """Which byte pairs are certain cuts: in no token, and a border of the split pattern."""
        inside = np.zeros((256, 256), dtype=bool)
        for token in vocab:
            body = token.removesuffix(self.suffix) if self.suffix else token
            known = [codes[c] for c in body if c in codes]
            inside[known[:-1], known[1:]] = True
        for token in added:
            known = list(token.encode())
            inside[known[:-1], known[1:]] = True
        kind = byte_classes()
        a, b = kind[:, None], kind[None, :]
        border = (a != b) & (a != ODD) & (b != ODD)
        border[APOSTROPHE, kind == LETTER] = False
        if self.word_ends:
            # White space is dropped, so it may trail the piece before it; digits stand alone.
            border &= b != SPACE
            border |= (a == SPACE) & (b != SPACE) | (a == DIGIT) & (b == DIGIT)
        else:
            # White space leads the piece that follows it.
            border &= a != SPACE
        return border & (~inside | (a == SPACE) | (b == SPACE) & (a != SPACE))

    def encode(self, texts: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[Encoded]:
        """Encode whole texts in runs balanced by bytes; a null counts as empty."""
        data, offsets = text_buffers(texts)
        for first, last in runs_of(offsets, run_bytes):
            yield self._run(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])

    def _run(self, first: int, last: int, data: np.ndarray, offsets: np.ndarray) -> Encoded:
        n = len(data)
        if n == 0:
            zero = np.zeros(1, np.int64)
            return Encoded(first, last, zero[:0], np.zeros(last - first + 1, np.int64), zero[:0].astype(np.uint32), zero)
        if self.word_ends and b"<|" not in data.tobytes():
            data = lower_latin(data)
        kind = character_classes(data)
        cut = np.zeros(n + 1, dtype=bool)
        cut[1:-1] = self.cuts[data[:-1], data[1:]]
        latin = np.flatnonzero((data == LATIN) & (kind == LETTER))
        # Latin letters of two bytes cut from their neighbours as ASCII letters do.
        before, after = latin[latin > 0], latin[latin + 2 < n]
        cut[before] = self.cuts[data[before - 1], 0x61] & (kind[before - 1] != ODD)
        cut[after + 2] = self.cuts[0x61, data[after + 2]] & (kind[after + 2] != ODD)
        pair = after[kind[after + 2] == LETTER]
        cut[pair + 2] = False
        pair = before[kind[before - 1] == LETTER]
        cut[pair] = False
        cut[offsets] = True
        places = np.flatnonzero(cut)
        if places[-1] != n:
            places = np.append(places, n)
        fragments = pa.Array.from_buffers(pa.large_string(), len(places) - 1,
                                          [None, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(data)])
        coded = fragments.dictionary_encode()
        ids, starts = self.distinct_ids(coded.dictionary)
        pieces = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        return Encoded(first, last, pieces, np.searchsorted(places, offsets), ids, starts)

    def distinct_ids(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each fragment, one after another, and where each fragment starts (with a closing entry)."""
        data, offsets = text_buffers(fragments)
        data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
        lengths = np.diff(offsets)
        kind = character_classes(data)
        letters = np.add.reduceat((kind == LETTER).astype(np.int64), offsets[:-1])
        plain = (letters > 0) & (letters <= LONG_WORD)
        if not self.word_ends:
            # A leading space belongs to the word.
            letters += data[offsets[:-1]] == 0x20
            plain &= letters == lengths
        else:
            plain &= letters + np.add.reduceat((kind == SPACE).astype(np.int64), offsets[:-1]) == lengths
            # A run that may hold a special token keeps its capitals; the library lowers them.
            plain &= np.add.reduceat((lower_latin(data) != data).astype(np.int64), offsets[:-1]) == 0
        sizes = np.zeros(len(lengths), dtype=np.int64)
        chosen = np.flatnonzero(plain)
        merged, merged_sizes = self._merge(data, offsets[:-1][chosen], letters[chosen])
        sizes[chosen] = merged_sizes
        rest = np.flatnonzero(~plain)
        found = self.library.encode_batch_fast(fragments.take(pa.array(rest)).to_pylist(), add_special_tokens=False)
        rest_ids = [e.ids for e in found]
        sizes[rest] = [len(x) for x in rest_ids]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        out = np.empty(int(starts[-1]), dtype=np.uint32)
        is_plain = np.repeat(plain, sizes)
        out[is_plain] = merged
        out[~is_plain] = np.fromiter((i for x in rest_ids for i in x), dtype=np.uint32, count=int(sizes[rest].sum()))
        return out, starts

    def _merge(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the bytes of all words at once; every round applies each word's best remaining pair."""
        if len(starts) == 0:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        total = int(lengths.sum())
        first = np.concatenate([[0], np.cumsum(lengths)])
        at = np.repeat(starts - first[:-1], lengths) + np.arange(total)
        word = np.repeat(np.arange(len(starts), dtype=np.int32), lengths)
        symbol = self.inner[data[at]]
        symbol[first[1:] - 1] = self.final[data[at[first[1:] - 1]]]
        rank = self._pair_ranks(symbol, word, np.arange(total))
        done_symbols, done_words = [], []
        while len(symbol):
            head = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(head, len(word)))
            best = np.minimum.reduceat(rank, head)
            live = np.repeat(best != NONE, sizes)
            if not live.all():
                done_symbols.append(symbol[~live])
                done_words.append(word[~live])
                best = np.repeat(best, sizes)[live]
                symbol, word, rank = symbol[live], word[live], rank[live]
                if len(symbol) == 0:
                    break
            else:
                best = np.repeat(best, sizes)
            chosen = np.flatnonzero(rank == best)
            # Of overlapping occurrences (as in "aaa") every second one merges, from the left.
            fresh = np.append(True, chosen[1:] != chosen[:-1] + 1)
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(chosen)), 0))
            chosen = chosen[(np.arange(len(chosen)) - run) % 2 == 0]
            symbol[chosen] = self.table.merged[rank[chosen]]
            keep = np.ones(len(symbol), dtype=bool)
            keep[chosen + 1] = False
            moved = chosen - np.arange(len(chosen))
            symbol, word, rank = symbol[keep], word[keep], rank[keep]
            changed = np.zeros(len(symbol), dtype=bool)
            changed[moved] = True
            changed[moved[moved > 0] - 1] = True
            touched = np.flatnonzero(changed)
            rank[touched] = self._pair_ranks(symbol, word, touched)
        symbols, words = np.concatenate(done_symbols), np.concatenate(done_words)
        order = np.argsort(words, kind="stable")
        return symbols[order].astype(np.uint32), np.bincount(words, minlength=len(starts))

    def _pair_ranks(self, symbol: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Merge ranks of the pairs that start at ``at``; a word's last symbol starts none."""
        out = np.full(len(at), NONE, dtype=np.int32)
        inner = np.flatnonzero(at + 1 < len(symbol))
        inner = inner[word[at[inner]] == word[at[inner] + 1]]
        out[inner] = self.table.ranks(symbol[at[inner]], symbol[at[inner] + 1])
        return out


def byte_classes() -> np.ndarray:
    kind = np.full(256, ODD, dtype=np.int8)
    kind[:128] = MARK
    kind[[0x20, *range(0x09, 0x0E)]] = SPACE
    kind[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = LETTER
    kind[0x30:0x3A] = DIGIT
    return kind


BYTE_CLASSES = byte_classes()


def character_classes(data: np.ndarray) -> np.ndarray:
    """The class of each byte; both bytes of a Latin-1 letter count as letter."""
    kind = BYTE_CLASSES[data]
    lead = np.flatnonzero(data[:-1] == LATIN)
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    kind[lead] = LETTER
    kind[lead + 1] = LETTER
    return kind


def lower_latin(data: np.ndarray) -> np.ndarray:
    """Lower-case the ASCII and Latin-1 letters of UTF-8 bytes."""
    out = np.where((data >= 0x41) & (data <= 0x5A), data + 0x20, data).astype(np.uint8)
    lead = np.flatnonzero(data[:-1] == LATIN)
    second = data[lead + 1]
    upper = lead[(second <= 0x9E) & (second != 0x97)] + 1
    out[upper] += 0x20
    return out


@lru_cache(maxsize=4)
def encoder(path: str) -> FragmentEncoder:
    """The encoder of a tokenizer file, built once per Python worker."""
    return FragmentEncoder(path)
