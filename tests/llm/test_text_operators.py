"""Near-duplicates, repeated strings, decontamination, personal data and quality, against brute force.

All texts, names, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from edstar.llm import decontamination, near_duplicates, personal_data, quality, repeated_strings

WORDS = [f"w{i}" for i in range(400)]


def shingles(text: str | None) -> set[tuple[str, ...]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    base = [rng.choices(WORDS, k=60) for _ in range(6)]
    texts: list[str | None] = [None, "", " \n", "one two", "ONE two", "one two three"]
    for _ in range(160):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        texts.append(" ".join(words))
    rows = [(7 * i, t, 1) for i, t in enumerate(texts)] + [(7 * 10, texts[10], 1)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, n_shingles int")
    sets, root = {i: shingles(t) for i, t, _ in rows}, {i: i for i, _, _ in rows}

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    got = near_duplicates.near_duplicates(df).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), top(r.doc_id), top(r.doc_id) == r.doc_id)
    assert near_duplicates.near_duplicates(df.limit(0)).count() == 0


@pytest.mark.parametrize("most", [repeated_strings.MOST_SEGMENTS, 40, 0])
def test_repeated_strings_equal_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(repeated_strings, "BLOCK_BYTES", 2000)
    rng = random.Random(3)
    pool = ["".join(rng.choices(["the ", "cat ", "é ", "mat.\n"], k=rng.randint(5, 50))) for _ in range(20)]
    rows = [(3 * i, "".join(rng.choice(pool)[rng.randint(0, 20):] for _ in range(rng.randint(0, 5)))) for i in range(120)]
    rows += [(1, None), (2, ""), (4, "a" * 49), (5, "a" * 400), (7, "a" * 50)]
    first: dict[bytes, int] = {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        for p in range(len(data) - 49):
            first.setdefault(data[p:p + 50], i)
    df = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    got = {r.doc_id: r for r in repeated_strings.remove_repeats(df, most=most).collect()}
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 49):
            if first[data[p:p + 50]] < i:
                gone[p:p + 50] = b"\1" * 50
        assert bytes(got[i].kept) == bytes(c for c, g in zip(data, gone) if not g)
        assert [(s.start, s.end) for s in got[i].spans] == [m.span() for m in re.finditer(b"\1+", bytes(gone))]
    assert repeated_strings.remove_repeats(df.limit(0)).count() == 0


def test_a_common_passage_is_dealt_out_by_single_strings(tmp_path):
    rng = random.Random(8)
    passage = "".join(rng.choices("abcdefgh ", k=200))
    texts = ["".join(rng.choices("abcdefgh ", k=60)) + passage + "".join(rng.choices("abcdefgh ", k=60)) for _ in range(300)]
    data, offsets = np.frombuffer("".join(texts).encode(), np.uint8), np.arange(301) * 320
    (tmp_path / "block").write_bytes(repeated_strings.pack(np.arange(300), offsets, data))
    keys, times = np.unique(repeated_strings.anchors(data, offsets, 50)[0], return_counts=True)
    shared = keys[times > 1]

    def largest_group(wide: np.ndarray) -> int:
        parts = repeated_strings.distinct_segments(str(tmp_path / "block"), shared, wide, 50)
        return np.unique(parts["keys"], return_counts=True)[1].max()

    assert largest_group(shared[:0]) > 100
    assert largest_group(shared) == 1


def test_benchmark_items_are_found_despite_edits(spark):
    rng = random.Random(2)
    item = " ".join(rng.choices(WORDS, k=40))
    edited = item[:30] + "x" + item[32:90].upper() + "yz" + item[90:]
    other = " ".join(rng.choices(WORDS, k=200))
    docs = spark.createDataFrame([(1, other + item), (2, "é " + edited + other), (3, other), (4, None), (5, "")],
                                 "doc_id bigint, text string")
    bench = spark.createDataFrame([(9, item), (8, None), (7, "")], "item_id bigint, text string")
    got = {r.doc_id: r for r in decontamination.find_benchmark_items(docs, bench).collect()}
    assert set(got) == {1, 2}
    assert (got[1].distance, got[1].start, got[1].end) == (0, len(other), len(other) + len(item))
    assert got[2].distance == 4 and got[2].start == 2 and got[2].end == 2 + len(edited)
    assert decontamination.find_benchmark_items(docs, bench.limit(0)).count() == 0


def test_many_blocks_of_items_take_one_pass_over_the_documents(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 400)
    rng = random.Random(9)
    items = [" ".join(rng.choices(WORDS, k=30)) for _ in range(20)]
    docs = spark.createDataFrame([(i, "~ " + items[i % 20]) for i in range(60)], "doc_id bigint, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    assert len(decontamination.item_blocks(bench)) > 5
    found = decontamination.find_benchmark_items(docs, bench)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i % 20) for i in range(60)]


def test_capitals_of_all_alphabets_are_no_edits(spark):
    items = ["où est né le célèbre théâtre façonné à l'été", "ποιος είναι ο πιο ψηλός άνθρωπος στον κόσμο", "İki kapı, straße"]
    docs = spark.createDataFrame([(i, f"İ {t.upper() if i < 2 else t} é") for i, t in enumerate(items)],
                                 "doc_id bigint, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    got = {tuple(r) for r in decontamination.find_benchmark_items(docs, bench).collect()}
    assert got == {(i, i, 0, 2, 2 + len(t)) for i, t in enumerate(items)}


def test_items_with_a_repeated_phrase_are_found_when_their_beginning_is_edited():
    phrase = "largest city by area of "
    item = phrase + "".join(random.Random(6).choices("abcdefghijklmnop ", k=96)) + phrase
    parts = decontamination.pieces(item, 11)
    assert parts[0][1] == parts[10][1]
    # One edit in every piece before the phrase comes again.
    text = list(item)
    for at, _ in parts[:10]:
        text[at + 5] = "#"
    found = list(decontamination.Searcher([(1, item)], 0.08).search("~" * 300 + "".join(text) + "~" * 300))
    assert found == [(1, 10, 300, 300 + len(item))]


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(4)
    for _ in range(500):
        item, text = ("".join(rng.choices("abc", k=rng.randint(a, 20))) for a in (1, 0))
        row = [0] * (len(text) + 1)
        for i, x in enumerate(item):
            new = [i + 1]
            for j, y in enumerate(text):
                new.append(min(row[j + 1] + 1, new[-1] + 1, row[j] + (x != y)))
            row = new
        assert decontamination.best_match(decontamination.masks(item), len(item), text)[0] == min(row)


def test_personal_data_spans_and_redaction(spark):
    text = ("é a@b.com_d@e.fr 1.2.3.4.5.6.7.8 300.1.1.1, 4111 1111 1111 1111, 4111111111111112, +1 (988) 555-2485 "
            "call 555-123-4567 or 555-123-4568 DE89370400440532013000 DE88370400440532013000")
    df = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "1" * 50000 + "a" * 50000)], "doc_id bigint, text string")
    found = personal_data.find_personal_data(df)
    got = {r.doc_id: r for r in found.collect()}
    assert [(s.kind, text[s.start:s.end]) for s in got[1].spans] == [
        ("email", "a@b.com"), ("email", "_d@e.fr"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"),
        ("card", "4111 1111 1111 1111"), ("phone", "+1 (988) 555-2485"), ("iban", "DE89370400440532013000"),
        ("national_phone", "555-123-4567"), ("national_phone", "555-123-4568")]
    assert not any(got[i].spans for i in (2, 3, 4))
    clean = {r.doc_id: r.text for r in personal_data.redact(found).collect()}
    assert clean[1].startswith("é [email][email] [ip].[ip] 300.1.1.1, [card], 4111111111111112, [phone] call")
    assert clean[2] is None and clean[3] == ""


def test_quality_on_held_out_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.learn(docs, labels)
    rows = (quality.score(docs, model).where(quality.held_out("doc_id")).join(labels, "doc_id")
            .select("score", "quality").collect())
    right = [(r.score >= 0.5) == (r.quality == 1) for r in rows]
    assert len(rows) > 50 and np.mean(right) >= 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, " "), (3, " ")], "doc_id bigint, text string")
    assert all(0 <= r.score <= 1 for r in quality.score(odd, model).collect())
    assert {r.score for r in quality.score(odd, quality.learn(docs, labels.limit(0))).collect()} == {0.5}
