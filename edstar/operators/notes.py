"""Primary-disorder extraction from free-text triage notes, as Spark jobs over a notes table.

The pipeline, per note:

1. Tokens: maximal letter runs, digit runs, or single other characters;
   white space (no-break space included) only separates. Offsets come from a
   running sum over the token table, all in the JVM.
2. Disease mentions: lower-case token n-grams looked up in the lexicon;
   scanning left to right, the longest mention at a position wins and the
   scan continues after it.
3. Rule spans: each token becomes one class character (alpha, punctuation,
   colon, complaint cue, history cue, disease, 'and', 'x'/'since') and the
   eight presenting-complaint rules become one regular expression over that
   class string. Every (start, end) span the rules can match is tested; the
   ends tried from a start are bounded by the runs of alpha and punctuation
   tokens that follow it, which bound every rule exactly, so no match is
   missed and no length cap is needed.
4. Overlaps: longest span first, then earliest, skipping spans that overlap a
   chosen one; results are in text order.
5. Cleaning: spans mentioning history are dropped; the rest are lower-cased,
   complaint cues, colons and full stops removed, and trimmed.
6. The cleaned spans are tagged again; the earliest disease mention is the
   primary disorder, else the first cleaned span, else NULL.

Every step is a DataFrame transformation partitioned by note; the per-note
state (arrays of tokens, mentions and spans) is bounded by the note's length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edstar.sources.tables import reliable_checkpoint

# Tokens: a letter run, a digit run, or one character that is neither letter,
# digit nor white space. Group 0 of a match includes the white space before it.
TOKEN_PATTERN = r"(?U)\s*(?:\p{L}+|\p{Nd}+|[^\p{L}\p{Nd}\s])"
LEADING_SPACE = r"(?U)^\s+"
EDGE_SPACE = r"(?U)^\s+|\s+$"

# Cue words of the rules, with the inflections their lemmas cover.
COMPLAINT_CUES = ("cc", "complaint", "complaints", "present", "presents", "presented", "presenting")
HISTORY_CUES = ("pmh", "history", "histories")
AND_WORDS = ("and",)
DURATION_WORDS = ("x", "since")
# Cleaning: spans containing these are history and are dropped.
HISTORY_MARKERS = ("pmh", "history")
# Cleaning: removed from kept spans, in this order.
CLEAN_REMOVALS = ("cc:", "complaint", ":", ".")

# Class bits of a token.
ALPHA, PUNCT, COLON, HEAD, HIST, DISEASE, AND, DURATION = 1, 2, 4, 8, 16, 32, 64, 128
CLASS_BASE = 0x100
CLASS_ALPHABET = "".join(chr(CLASS_BASE + i) for i in range(256))


def _possible_classes() -> list[int]:
    """Bit sets a token can carry: an alpha token is at most one cue word and may be
    part of a disease; a punctuation token may be a colon; any token may be a disease."""
    out = []
    for word in (0, HEAD, HIST, AND, DURATION):
        out += [ALPHA | word, ALPHA | word | DISEASE]
    for colon in (0, COLON):
        out += [PUNCT | colon, PUNCT | colon | DISEASE]
    out += [0, DISEASE]
    return out


def _cls(pred) -> str:
    return "[" + "".join(chr(CLASS_BASE + b) for b in _possible_classes() if pred(b)) + "]"


def rule_pattern() -> str:
    """The eight rules as one anchored regular expression over class characters."""
    head = _cls(lambda b: b & HEAD)
    hist = _cls(lambda b: b & HIST)
    dis = _cls(lambda b: b & DISEASE)
    word = _cls(lambda b: b & ALPHA)
    punct = _cls(lambda b: b & PUNCT)
    punct_nc = _cls(lambda b: (b & PUNCT) and not (b & COLON))
    conj = _cls(lambda b: b & AND)
    dur = _cls(lambda b: b & DURATION)
    rules = [
        f"{head}{punct}+{dis}{conj}?{dis}?",
        f"{head}{word}+{dis}{conj}?{dis}?{punct}?",
        f"{head}{punct}+{word}{{1,3}}",
        f"{head}{word}+{dur}",
        f"{hist}{punct}{dis}",
        f"{hist}{word}{{1,3}}{dis}",
        f"{dis}{punct_nc}",
        f"{word}{{1,4}}{punct_nc}+",
    ]
    return r"\A(?:" + "|".join(f"(?:{r})" for r in rules) + r")\z"


def dedupe_notes(notes: DataFrame, id_col: str = "note_id", text_col: str = "note_text") -> DataFrame:
    """Exact-duplicate notes removed; ``doc`` (a SHA-256 of the text) keys each distinct text.

    The result is partitioned by ``note_id`` and ``doc``, so windows over a
    note's tokens run where the note is and no token is shuffled.
    """
    return (notes.select(F.col(id_col).alias("note_id"), F.sha2(text_col, 256).alias("doc"),
                         F.col(text_col).alias("note_text"))
            .repartition("note_id", "doc").distinct())


def by_note(rows: DataFrame) -> DataFrame:
    """``rows`` of a table that grows with the notes, for a join that sorts both sides.

    Spark judges such tables by the compressed size of the notes' files, which their
    tokens and spans exceed many times over, and would send them whole to every executor.
    """
    return rows.hint("merge")


def tokenize(docs: DataFrame, keys: list[str], text_col: str) -> DataFrame:
    """One row per token: keys, position, start_char, end_char, token, lower, kind.

    Offsets are code points. A window over the document's own tokens gives
    the running text length, so no row ever carries the whole text.
    """
    pieces = F.regexp_extract_all(F.col(text_col), F.lit(TOKEN_PATTERN), F.lit(0))
    exploded = docs.select(*keys, F.posexplode(pieces).alias("position", "piece"))
    token = F.regexp_replace("piece", LEADING_SPACE, "")
    w = Window.partitionBy(*keys).orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end_char = F.sum(F.length("piece")).over(w)
    kind = (F.when(F.col("token").rlike(r"(?U)^\p{L}+$"), "alpha")
            .when(F.col("token").rlike(r"(?U)^\p{Nd}+$"), "num").otherwise("punct"))
    return (exploded.select(*keys, F.col("position").cast("int"), "piece", token.alias("token"),
                            end_char.cast("int").alias("end_char"))
            .select(*keys, "position", (F.col("end_char") - F.length("token")).cast("int").alias("start_char"),
                    "end_char", "token", F.lower("token").alias("lower"), kind.alias("kind")))


def lexicon_terms(lexicon: DataFrame, term_col: str = "term") -> DataFrame:
    """Lexicon terms with their lower-case token sequence joined by single spaces, and its length."""
    toks = F.regexp_extract_all(F.lower(F.col(term_col)), F.lit(TOKEN_PATTERN), F.lit(0))
    trimmed = F.transform(toks, lambda t: F.regexp_replace(t, LEADING_SPACE, ""))
    return (lexicon.select(F.col(term_col).alias("term"), trimmed.alias("t"))
            .where(F.size("t") > 0)
            .select("term", F.array_join("t", " ").alias("key"), F.size("t").cast("int").alias("n")))


def find_mentions(tokens: DataFrame, keys: list[str], terms: DataFrame, max_len: int) -> DataFrame:
    """Longest-first, left-to-right lexicon mentions per document.

    Output: keys, start_token, end_token (exclusive), term, start_char, end_char.
    Candidate n-grams of up to ``max_len`` tokens are joined to the lexicon,
    which is broadcast when its measured size allows; the greedy scan then runs
    over each document's few candidate matches.
    """
    w = Window.partitionBy(*keys).orderBy("position")
    grams = []
    for m in range(1, max_len + 1):
        parts = [F.col("lower")] + [F.lead("lower", k).over(w) for k in range(1, m)]
        last_end = F.col("end_char") if m == 1 else F.lead("end_char", m - 1).over(w)
        grams.append(F.struct(F.lit(m).alias("n"), F.concat_ws(" ", *parts).alias("key"),
                              last_end.alias("last_end"), (parts[-1].isNotNull()).alias("ok")))
    with_grams = tokens.select(*keys, "position", "start_char", F.array(*grams).alias("grams"))
    cand = (with_grams.select(*keys, "position", "start_char", F.explode("grams").alias("g"))
            .where("g.ok")
            .select(*keys, "position", "start_char", "g.n", "g.key", F.col("g.last_end").alias("end_char")))
    hits = cand.join(_lookup(terms), ["key", "n"], "inner")
    per_doc = hits.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(
        F.col("position").alias("p"), (-F.col("n")).alias("neg_n"), F.col("term"),
        F.col("start_char").alias("sc"), F.col("end_char").alias("ec")))).alias("c"))
    # Left to right, longest first at each position: a hit is taken when its first
    # token is still free. Taken tokens are marked in an occupancy string ('S' the
    # first, '1' the rest), so the scan never rebuilds the list of taken hits; a
    # hit was taken when its slice reads 'S1..1' and the token after it is not '1'.
    # The selection is the scan's finishing step: as a separate column the optimizer
    # could inline the scan into the per-hit test and repeat it for every hit.
    chosen = per_doc.select(*keys, F.expr(
        "aggregate(c, repeat('0', array_max(transform(c, x -> x.p - x.neg_n))),"
        "  (occ, x) -> if(substring(occ, x.p + 1, 1) = '0',"
        "                 overlay(occ placing concat('S', repeat('1', -x.neg_n - 1)) from x.p + 1), occ),"
        "  occ -> filter(c, x -> substring(occ, x.p + 1, -x.neg_n) = concat('S', repeat('1', -x.neg_n - 1))"
        "                        and substring(occ, x.p - x.neg_n + 1, 1) != '1'))").alias("m"))
    # explode_outer, then dropping the NULL row, keeps Spark from inferring a
    # non-empty filter on the array, which would evaluate the scan a second time.
    return chosen.select(*keys, F.explode_outer("m").alias("x")).where(F.col("x").isNotNull()).select(
        *keys, F.col("x.p").alias("start_token"), (F.col("x.p") - F.col("x.neg_n")).cast("int").alias("end_token"),
        F.col("x.term").alias("term"), F.col("x.sc").alias("start_char"), F.col("x.ec").alias("end_char"))


def _lookup(terms: DataFrame) -> DataFrame:
    """The lexicon's keys, each once; Spark broadcasts them if their size allows."""
    return terms.select("key", "n", "term").dropDuplicates(["key", "n"])


def disease_mentions(notes: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Every lexicon mention in each deduplicated note, with the note's own text of it."""
    docs = dedupe_notes(notes)
    toks = tokenize(docs, ["note_id", "doc"], "note_text")
    terms = lexicon_terms(lexicon)
    ments = find_mentions(toks, ["note_id", "doc"], terms, _max_len(terms))
    return (ments.join(by_note(docs), ["note_id", "doc"], "inner")
            .select("note_id", "start_token", "end_token", "term",
                    F.substring("note_text", F.col("start_char") + 1, F.col("end_char") - F.col("start_char"))
                    .alias("mention")))


def _max_len(terms: DataFrame) -> int:
    n = terms.agg(F.max("n")).first()[0]
    return int(n or 1)


def note_tokens(notes: DataFrame) -> DataFrame:
    return tokenize(dedupe_notes(notes), ["note_id", "doc"], "note_text").select(
        "note_id", "position", "start_char", "end_char", "token", "lower", "kind")


def notes_without_mention(notes: DataFrame, lexicon: DataFrame) -> DataFrame:
    docs = dedupe_notes(notes)
    toks = tokenize(docs, ["note_id", "doc"], "note_text")
    terms = lexicon_terms(lexicon)
    ments = find_mentions(toks, ["note_id", "doc"], terms, _max_len(terms)).select("note_id", "doc").distinct()
    return docs.join(by_note(ments), (docs.note_id == ments.note_id) & docs.doc.eqNullSafe(ments.doc), "left_anti") \
        .select("note_id", "note_text")


class Extraction:
    """The intermediate tables of one extraction run, built lazily and shared."""

    KEYS = ["note_id", "doc"]

    def __init__(self, notes: DataFrame, lexicon: DataFrame, share: bool = True):
        """With ``share`` the tables several later steps read are checkpointed once."""
        self.share = share
        self.docs = self._keep(dedupe_notes(notes))
        self.terms = lexicon_terms(lexicon)
        self.max_len = _max_len(self.terms)
        self.tokens = self._keep(tokenize(self.docs, self.KEYS, "note_text"))
        self.mentions = find_mentions(self.tokens, self.KEYS, self.terms, self.max_len)
        self._spans = None
        self._cleaned = None

    def _keep(self, df: DataFrame) -> DataFrame:
        return reliable_checkpoint(df) if self.share else df

    def token_classes(self) -> DataFrame:
        """Tokens with class bits and, per start, the furthest end any rule could reach."""
        k = self.KEYS
        w = Window.partitionBy(*k).orderBy("position")
        # Suffix minima as running frames over descending positions: linear in the
        # note's length, where a frame ending at the last row would be quadratic.
        after = Window.partitionBy(*k).orderBy(F.desc("position")).rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        whole = Window.partitionBy(*k)
        punct = F.col("token").rlike(r"\A\p{P}\z")
        t = self.tokens.select(
            *k, "position", "start_char", "end_char", "lower", "kind",
            (F.col("kind") == "alpha").alias("is_alpha"), punct.alias("is_punct"),
            (punct & (F.col("token") != ":")).alias("is_pnc"))
        n = F.max("position").over(whole) + 1

        def run_end(flag: str) -> Column:
            return F.coalesce(F.min(F.when(~F.col(flag), F.col("position"))).over(after), n)

        t = t.select("*", n.alias("n_tokens"), run_end("is_alpha").alias("alpha_end"),
                     run_end("is_punct").alias("punct_end"), run_end("is_pnc").alias("pnc_end"))

        def nxt(c: str, d: int = 1) -> Column:
            return F.lead(c, d).over(w)

        is_head = F.col("lower").isin(list(COMPLAINT_CUES))
        is_hist = F.col("lower").isin(list(HISTORY_CUES))
        head_env = F.greatest(F.coalesce(nxt("punct_end"), F.col("n_tokens")) + 3,
                              F.coalesce(nxt("alpha_end"), F.col("n_tokens")) + 4)
        word_len = F.col("alpha_end") - F.col("position")
        word_env = F.coalesce(*[F.when(word_len == d, nxt("pnc_end", d)) for d in range(1, 5)])
        env = F.greatest(F.col("position") + 2,
                         F.when(is_hist, F.col("position") + 5),
                         F.when(is_head, head_env),
                         F.when(F.col("is_alpha"), word_env))
        bits = (F.col("is_alpha").cast("int") * ALPHA + F.col("is_punct").cast("int") * PUNCT
                + (F.col("lower") == ":").cast("int") * COLON + is_head.cast("int") * HEAD
                + is_hist.cast("int") * HIST + F.col("lower").isin(list(AND_WORDS)).cast("int") * AND
                + F.col("lower").isin(list(DURATION_WORDS)).cast("int") * DURATION)
        return t.select(*k, "position", "start_char", "end_char",
                        bits.alias("bits"), F.least(env, F.col("n_tokens")).cast("int").alias("env_end"))

    def spans(self) -> DataFrame:
        """Per note: all rule matches, and the chosen non-overlapping spans.

        One row per note with array columns ``all_spans`` and ``chosen``:
        structs of first token, end token, length in tokens, and the span's
        character offsets (s, e, len, sc, ec).
        """
        if self._spans is not None:
            return self._spans
        k = self.KEYS
        classes_by_token = self.token_classes()
        # Disease tokens: each mention expands to the positions it covers (at most
        # the longest lexicon term), joined to the tokens, so marking is linear in
        # the note's length however many mentions it has. Mentions never overlap,
        # so each position appears once.
        in_mention = (self.mentions
                      .select(*k, F.explode(F.sequence("start_token", F.col("end_token") - 1)).alias("position"))
                      .withColumn("in_mention", F.lit(True)))
        marked = classes_by_token.join(by_note(in_mention), k + ["position"], "left").select(
            *k, "position", "start_char", "end_char",
            (F.col("bits") + F.when(F.col("in_mention"), F.lit(DISEASE)).otherwise(F.lit(0))).alias("bits"))
        per_note = marked.groupBy(*k).agg(F.sort_array(F.collect_list(F.struct(
            F.col("position").alias("p"), F.col("bits").alias("b"), F.col("start_char").alias("sc"),
            F.col("end_char").alias("ec")))).alias("tok"))
        classes = F.expr(f"array_join(transform(tok, t -> substring('{CLASS_ALPHABET}', t.b + 1, 1)), '')")
        notes_cls = per_note.select(*k, "tok", classes.alias("cls"))
        # Candidate (start, end) pairs come from the token table, one generated row each,
        # and are tested against the note's class string with the rule pattern.
        cands = classes_by_token.select(
            *k, F.col("position").alias("s"),
            F.explode(F.sequence(F.col("position") + 1,
                                 F.greatest(F.col("env_end"), F.col("position") + 1))).alias("e"))
        tested = (cands.join(by_note(notes_cls.select(*k, "cls")), k, "inner")
                  .where(F.substring("cls", F.col("s") + 1, F.col("e") - F.col("s")).rlike(rule_pattern()))
                  .groupBy(*k).agg(F.collect_list(F.struct(
                      "s", "e", (F.col("e") - F.col("s")).alias("len"))).alias("all_spans")))
        # Notes without any match drop out here; the final result joins back to every note.
        matched = notes_cls.select(*k, "tok").join(by_note(tested), k, "inner")

        def with_offsets(column: str) -> Column:
            return F.expr(f"transform({column}, x -> struct(x.s, x.e, x.len, element_at(tok, x.s + 1).sc as sc,"
                          "                                 element_at(tok, x.e).ec as ec))").alias(column)

        # Offsets are looked up here, once per note, so that later steps need no tokens.
        self._spans = self._keep(self.resolve(matched.select(*k, "tok", "all_spans"))
                                 .select(*k, with_offsets("all_spans"), with_offsets("chosen")))
        return self._spans

    @staticmethod
    def resolve(matched: DataFrame) -> DataFrame:
        """Add ``chosen``: non-overlapping spans, longest first then earliest, in text order.

        The greedy scan runs over an occupancy string with one character per
        token: '0' free, 'S' the first token of a chosen span, '1' its other
        tokens. A span is tested by reading its own slice and only accepted
        spans rewrite the string, so no span is compared with every chosen one.
        """
        # A span was chosen when its slice starts a chosen span and that span ends with
        # it. The selection is the scan's finishing step, so the optimizer cannot inline
        # the scan into the per-span test and repeat it for every span.
        chosen = F.expr(
            "aggregate("
            "  array_sort(all_spans, (a, b) -> case when a.len > b.len then -1 when a.len < b.len then 1 "
            "    when a.s < b.s then -1 when a.s > b.s then 1 else 0 end),"
            "  repeat('0', size(tok)),"
            "  (occ, x) -> if(substring(occ, x.s + 1, x.len) = repeat('0', x.len),"
            "                 overlay(occ placing concat('S', repeat('1', x.len - 1)) from x.s + 1), occ),"
            "  occ -> array_sort(filter(all_spans, x -> substring(occ, x.s + 1, x.len)"
            "                                          = concat('S', repeat('1', x.len - 1))"
            "                                          and substring(occ, x.e + 1, 1) != '1')))")
        return matched.withColumn("chosen", chosen)

    def _span_rows(self, column: str) -> DataFrame:
        k = self.KEYS
        s = self.spans().select(*k, F.posexplode(column).alias("span_idx", "x"))
        return (s.join(by_note(self.docs), k, "inner")
                .select(*k, "span_idx", F.col("x.s").alias("start_token"), F.col("x.e").alias("end_token"),
                        F.substring("note_text", F.col("x.sc") + 1, F.col("x.ec") - F.col("x.sc")).alias("span_text")))

    def matched_spans(self) -> DataFrame:
        return self._span_rows("all_spans")

    def chosen_spans(self) -> DataFrame:
        return self._span_rows("chosen")

    def cleaned_spans(self) -> DataFrame:
        """Chosen spans without history, normalised; ``span_idx`` keeps text order."""
        if self._cleaned is not None:
            return self._cleaned
        rows = self.chosen_spans()
        low = F.lower("span_text")
        keep = ~F.exists(F.array(*[F.lit(m) for m in HISTORY_MARKERS]), lambda m: F.instr(low, m) > 0)
        text = low
        for piece in CLEAN_REMOVALS:
            text = F.replace(text, F.lit(piece), F.lit(""))
        text = F.regexp_replace(text, EDGE_SPACE, "")
        self._cleaned = self._keep(rows.where(keep).select(*self.KEYS, "span_idx", "start_token", "end_token",
                                                           "span_text", text.alias("cleaned")))
        return self._cleaned

    def span_diseases(self) -> DataFrame:
        """Lexicon mentions inside each cleaned span."""
        k = self.KEYS + ["span_idx"]
        cleaned = self.cleaned_spans().select(*k, "cleaned")
        toks = tokenize(cleaned, k, "cleaned")
        ments = find_mentions(toks, k, self.terms, self.max_len)
        return (ments.join(by_note(cleaned), k, "inner")
                .select(*k, "start_token", "end_token", "term",
                        F.substring("cleaned", F.col("start_char") + 1, F.col("end_char") - F.col("start_char"))
                        .alias("disease")))

    def primary_disorder(self) -> DataFrame:
        """One row per deduplicated note: the earliest re-tagged disease, else the first cleaned span."""
        k = self.KEYS
        first_disease = self.span_diseases().groupBy(*k).agg(
            F.min(F.struct("span_idx", "start_token", "disease")).alias("d"))
        first_span = self.cleaned_spans().groupBy(*k).agg(F.min(F.struct("span_idx", "cleaned")).alias("c"))
        return (self.docs.join(by_note(first_disease), k, "left").join(by_note(first_span), k, "left")
                .select("note_id", "note_text",
                        F.coalesce(F.col("d.disease"), F.col("c.cleaned")).alias("primary_disorder"),
                        F.when(F.col("d").isNotNull(), "disease").when(F.col("c").isNotNull(), "span")
                        .alias("found_by")))


def term_codes(vocabulary: DataFrame, terms: DataFrame, term_col: str = "term") -> DataFrame:
    """Every (term, code) where one of the code's descriptions is the term.

    Case, one closing tag in round brackets such as '(disorder)', and white space
    at both ends do not matter. A term can have several codes, or none.
    """
    bare = F.regexp_replace("description", r"\([^()]*\)\s*\z", "")
    named = vocabulary.where(F.col("code").isNotNull()).select(
        "code", F.lower(F.regexp_replace(bare, r"(?U)\A\s+|\s+\z", "")).alias("name")).distinct()
    return (terms.select(F.col(term_col).alias("term"), F.lower(term_col).alias("name"))
            .join(named, "name").select("term", "code").distinct())


def coded_mentions(mentions: DataFrame, codes: DataFrame) -> DataFrame:
    """Mentions per note, term and code of the term; terms without a code stay, with a NULL code."""
    counts = mentions.groupBy("note_id", "term").agg(F.count(F.lit(1)).cast("bigint").alias("mention_count"))
    return counts.join(codes, "term", "left").select("note_id", "term", "code", "mention_count")
