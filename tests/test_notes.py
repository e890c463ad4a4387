"""Triage-note extraction: rule examples, tokens, lexicon mentions and a brute-force span check."""

from __future__ import annotations

import re

import pytest

from edstar.operators import notes as N

LEXICON = ["chest pain", "headache", "diabetes", "hypertension", "asthma"]

# Made-up triage notes for the test, one per rule example plus edge cases.
EXAMPLES = [
    (1, "CC: chest pain", "chest pain"),
    (2, "chief complaint of severe headache", "headache"),
    (3, "CC: urinary symptoms", "urinary symptoms"),
    (4, "CC headache x 2 days", "headache"),
    (5, "PMH: diabetes", None),
    (6, "past medical history significant hypertension", None),
    (7, "asthma.", "asthma"),
    (8, "urinary symptoms.", "urinary symptoms"),
    (9, "PMH: diabetes, asthma.", "asthma"),
    (10, "CC: headache and asthma", "headache"),
    (11, None, None),
    (12, "", None),
    (13, "CC: Chest   PAIN", "chest   pain"),
]


@pytest.fixture(scope="module")
def extraction(spark):
    notes = spark.createDataFrame([(i, t) for i, t, _ in EXAMPLES], "note_id bigint, note_text string")
    lex = spark.createDataFrame([(t,) for t in LEXICON], "term string")
    return N.Extraction(notes, lex)


def test_primary_disorder_examples(extraction):
    got = {r.note_id: r.primary_disorder for r in extraction.primary_disorder().collect()}
    assert got == {i: want for i, _, want in EXAMPLES}


def test_tokens_offsets_and_kinds(spark):
    df = spark.createDataFrame([(1, "CC: café-au-lait x2"), (1, "CC: café-au-lait x2"), (2, None)],
                               "note_id bigint, note_text string")
    rows = [tuple(r) for r in N.note_tokens(df).orderBy("note_id", "position").collect()]
    text = "CC: café-au-lait x2"
    assert [r[4] for r in rows] == ["CC", ":", "café", "-", "au", "-", "lait", "x", "2"]
    for _, _, start, end, token, lower, kind in rows:
        assert text[start:end] == token and lower == token.lower()
    assert [r[6] for r in rows][:3] == ["alpha", "punct", "alpha"] and rows[-1][6] == "num"


def test_mentions_longest_first_scan(spark):
    # Made-up lexicon with overlapping terms: 'a b' wins at 0, then 'c d' after it.
    notes = spark.createDataFrame([(1, "A b  C d b c")], "note_id bigint, note_text string")
    lex = spark.createDataFrame([("a b",), ("b c",), ("c d",), ("c",)], "term string")
    got = [(r.start_token, r.end_token, r.term, r.mention)
           for r in N.disease_mentions(notes, lex).orderBy("start_token").collect()]
    assert got == [(0, 2, "a b", "A b"), (2, 4, "c d", "C d"), (4, 6, "b c", "b c")]


def _brute_force_spans(classes: list[int], pattern: str) -> set[tuple[int, int]]:
    text = "".join(chr(N.CLASS_BASE + b) for b in classes)
    rx = re.compile(pattern.replace(r"\A", "^").replace(r"\z", "$"))
    return {(s, e) for s in range(len(text)) for e in range(s + 1, len(text) + 1) if rx.match(text[s:e])}


def test_span_envelopes_miss_no_match(spark):
    # A long complaint followed by many words, runs of punctuation and a disease far away:
    # every span any rule matches must be found without a length limit.
    words = " ".join(["word"] * 40)
    text = f"cc {words} asthma and headache ... history: diabetes. fever , ,,, !! cc:: pain"
    notes = spark.createDataFrame([(1, text)], "note_id bigint, note_text string")
    lex = spark.createDataFrame([(t,) for t in LEXICON], "term string")
    ex = N.Extraction(notes, lex)
    got = {(r.start_token, r.end_token) for r in ex.matched_spans().collect()}
    classes = [r.bits for r in ex.token_classes().orderBy("position").collect()]
    mention_tokens = set()
    for r in ex.mentions.collect():
        mention_tokens.update(range(r.start_token, r.end_token))
    classes = [b | (N.DISEASE if i in mention_tokens else 0) for i, b in enumerate(classes)]
    assert got == _brute_force_spans(classes, N.rule_pattern())
    assert any(e - s > 40 for s, e in got)


@pytest.mark.parametrize("step", ["matched_spans", "chosen_spans", "cleaned_spans", "primary_disorder"])
def test_only_the_lexicon_is_broadcast(spark, step):
    # Tiny tables, which Spark would broadcast everywhere: tables that grow with the notes must not be.
    notes = spark.sql("SELECT * FROM VALUES (1L, 'CC: asthma.'), (2L, 'PMH: fever.') AS t(note_id, note_text)")
    lexicon = spark.sql("SELECT * FROM VALUES ('asthma'), ('fever') AS t(term)")
    plan = getattr(N.Extraction(notes, lexicon, share=False), step)()._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"BroadcastHashJoin \[([^\]]*)\]", plan)
    assert "SortMergeJoin" in plan and all(re.fullmatch(r"key#\d+, n#\d+", k) for k in keys), keys
