"""Tokens and lexicon mentions over a whole notes table, against a plain-Python reading of the same rules."""

from __future__ import annotations

import os
from collections import Counter

import pytest
import regex

from edstar.operators import notes as N

TOKEN = regex.compile(r"\p{L}+|\p{Nd}+|[^\p{L}\p{Nd}\s]")


def _tokens(text: str) -> list[tuple[int, int, str]]:
    return [(m.start(), m.end(), m.group()) for m in TOKEN.finditer(text or "")]


def _kind(tok: str) -> str:
    if regex.fullmatch(r"\p{L}+", tok):
        return "alpha"
    if regex.fullmatch(r"\p{Nd}+", tok):
        return "num"
    return "punct"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tokens_and_mentions_match_plain_python(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    notes = spark.read.parquet(os.path.join(data_dir, "clinical_notes.parquet"))
    lexicon = spark.read.parquet(os.path.join(data_dir, "disease_terms.parquet"))
    distinct = {(r.note_id, r.note_text) for r in notes.collect()}
    terms = {tuple(t.lower() for _, _, t in _tokens(r.term)): r.term for r in lexicon.collect()}
    longest = max(len(k) for k in terms)

    want_tokens, want_mentions = Counter(), Counter()
    for note_id, text in distinct:
        toks = _tokens(text)
        for i, (s, e, t) in enumerate(toks):
            want_tokens[(note_id, i, s, e, t, t.lower(), _kind(t))] += 1
        lowers = [t.lower() for _, _, t in toks]
        i = 0
        while i < len(toks):
            hit = None
            for n in range(min(longest, len(toks) - i), 0, -1):
                if tuple(lowers[i:i + n]) in terms:
                    hit = n
                    break
            if hit:
                term = terms[tuple(lowers[i:i + hit])]
                want_mentions[(note_id, i, i + hit, term, text[toks[i][0]:toks[i + hit - 1][1]])] += 1
                i += hit
            else:
                i += 1

    got_tokens = Counter(tuple(r) for r in N.note_tokens(notes).collect())
    got_mentions = Counter(tuple(r) for r in N.disease_mentions(notes, lexicon).collect())
    assert got_tokens == want_tokens
    assert got_mentions == want_mentions
    assert sum(want_mentions.values()) > 0


def _greedy(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest first, then earliest; skip a span overlapping one already taken; text order."""
    taken: list[tuple[int, int]] = []
    for s, e in sorted(spans, key=lambda x: (-(x[1] - x[0]), x[0])):
        if all(e <= ts or te <= s for ts, te in taken):
            taken.append((s, e))
    return sorted(taken)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_overlap_resolution_matches_plain_greedy(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    notes = spark.read.parquet(os.path.join(data_dir, "clinical_notes.parquet"))
    lexicon = spark.read.parquet(os.path.join(data_dir, "disease_terms.parquet"))
    rows = N.Extraction(notes, lexicon).spans().select("note_id", "all_spans", "chosen").collect()
    assert rows
    for r in rows:
        spans = [(x.s, x.e) for x in r.all_spans]
        assert [(x.s, x.e) for x in r.chosen] == _greedy(spans), r.note_id


def test_overlap_resolution_nested_and_tied_spans(spark):
    # Made-up spans: a long span swallowing shorter ones, equal-length rivals
    # where the earlier wins, and spans that only touch at a boundary.
    spans = [(0, 2), (1, 5), (2, 6), (5, 7), (6, 8), (7, 8), (9, 10), (8, 10)]
    df = spark.createDataFrame(
        [("n", "d", [(s, e, e - s) for s, e in spans], [(p,) for p in range(12)])],
        "note_id string, doc string, all_spans array<struct<s:int,e:int,len:int>>, tok array<struct<p:int>>")
    ex = N.Extraction.__new__(N.Extraction)
    got = ex.resolve(df).select("chosen").first().chosen
    assert [(x.s, x.e) for x in got] == _greedy(spans)


def test_mentions_long_note_dense_overlaps(spark):
    # Made-up lexicon whose terms overlap and nest, and one long note that repeats
    # them hundreds of times, so the left-to-right scan makes many choices.
    lexicon_terms = ["a b", "b c", "a", "c d e", "e", "b c d", "d"]
    text = " ".join(["a b c d e", "b c d e a", "x a b c", "e e d"] * 150)
    notes = spark.createDataFrame([("long", text)], "note_id string, note_text string")
    lexicon = spark.createDataFrame([(t,) for t in lexicon_terms], "term string")
    terms = {tuple(t.split()): t for t in lexicon_terms}
    toks = [t for _, _, t in _tokens(text)]
    want, i = [], 0
    while i < len(toks):
        hit = next((n for n in range(min(3, len(toks) - i), 0, -1) if tuple(toks[i:i + n]) in terms), None)
        if hit:
            want.append((i, i + hit, terms[tuple(toks[i:i + hit])]))
            i += hit
        else:
            i += 1
    got = sorted((r.start_token, r.end_token, r.term) for r in N.disease_mentions(notes, lexicon).collect())
    assert got == want and len(want) > 1000
