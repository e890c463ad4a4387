"""Personal data in texts: patterns propose spans, checksums confirm them, context words adjust their score.

Everything is built from Spark's own functions. Patterns are written so that
each text is read once: a match may only start where a run of its characters
starts (or right after the match before), and repeated parts never backtrack.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOCAL = "A-Za-z0-9._%+-"
PART = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
SPAN = "struct<kind:string,start:bigint,end:bigint,value:string,score:double>"
# Characters before a span in which its context words count.
CONTEXT = 40


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``likely`` is a quick test that every text with a match passes. ``score``
    is the confidence of a confirmed span; a word matching ``context`` shortly
    before it adds ``bonus``.
    """

    name: str
    pattern: str
    likely: str
    score: float
    context: str
    bonus: float = 0.3


# The first four kinds, in the order in which they are reported.
BASE = (
    Kind("email", rf"(?:(?<![{LOCAL}])|\G)[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", 0.9,
         "mail|contact|write"),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", 0.6, "ip|host|server|address"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9](?:[\x20-]?[0-9]){12}", 0.7, "card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", 0.7, "tel|phone|call|fax|mobile"),
)
# Account numbers, confirmed by their check digits, and national phone numbers, which need a context word.
MORE = (
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         "[A-Z]{2}[0-9]{2}", 0.8, "iban|account|bank|konto"),
    Kind("national_phone", r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[.-][0-9]{4}(?![0-9-])",
         r"[0-9]{3}[.-][0-9]{4}", 0.3, "tel|phone|call|fax|mobile"),
)
THRESHOLD = 0.5


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(number, -place, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(place % 2 == 1, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def passes_mod97(value: Column) -> Column:
    """Whether an account number has valid check digits (ISO 7064)."""
    plain = F.regexp_replace(value, " ", "")
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def add(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.regexp_extract_all(turned, F.lit("."), F.lit(0)), F.lit(0), add) == 1


def confirmed(kind: str, value: Column) -> Column:
    count = F.length(digits(value))
    if kind == "ip":
        return value.rlike(rf"^{PART}(?:\.{PART}){{3}}$")
    if kind == "card":
        return F.when(count.between(13, 19), passes_luhn(digits(value))).otherwise(False)
    if kind == "phone":
        return count.between(9, 15)
    if kind == "iban":
        return passes_mod97(value)
    return F.lit(True)


def spans_of(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind, in text order; positions count code points and ends are exclusive."""
    values = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    gaps = F.split(text, kind.pattern, -1)
    pieces = F.zip_with(values, F.slice(gaps, F.lit(1), F.size(values)),
                        lambda value, gap: F.struct(value.alias("value"), F.length(gap).cast("bigint").alias("gap")))
    none = f"struct<at:bigint,found:array<{SPAN}>>"

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + piece["gap"]
        end = start + F.length(piece["value"])
        near = F.substring(text, F.greatest(start - CONTEXT, F.lit(0)).cast("int") + 1,
                           F.least(start, F.lit(CONTEXT)).cast("int"))
        score = kind.score + F.when(F.lower(near).rlike(kind.context), kind.bonus).otherwise(0.0)
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"),
                        piece["value"].alias("value"), F.least(score, F.lit(1.0)).alias("score"))
        kept = F.when(confirmed(kind.name, piece["value"]), F.array(span)).otherwise(F.array().cast(f"array<{SPAN}>"))
        return F.struct(end.alias("at"), F.concat(done["found"], kept).alias("found")).cast(none)

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{SPAN}>").alias("found")).cast(none)
    likely = text.contains(kind.likely) if kind.likely == "@" else text.rlike(kind.likely)
    return F.when(likely, F.aggregate(pieces, start, step, lambda done: done["found"])).otherwise(
        F.array().cast(f"array<{SPAN}>"))


def find_personal_data(docs: DataFrame, text: str = "text", spans: str = "spans",
                       threshold: float = THRESHOLD) -> DataFrame:
    """Add ``spans``: an array of (kind, start, end, value, score) for every whole text.

    Kinds come in a fixed order, spans of a kind in text order. Emails, IP
    addresses, payment cards and international phone numbers are always
    reported once confirmed; account numbers and national phone numbers only
    from ``threshold`` on. A null or empty text has no spans; repeated rows are
    kept; an input column named like ``spans`` is replaced.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    base = [spans_of(whole, kind) for kind in BASE]
    more = [F.filter(spans_of(whole, kind), lambda s: s["score"] >= threshold) for kind in MORE]
    return docs.withColumn(spans, F.concat(*base, *more))


def redact(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Replace every span of ``text`` by its kind in brackets; a span inside an earlier one goes with it."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                                 s["kind"].alias("kind"))))
    whole = F.col(text)
    kind = "struct<at:bigint,parts:array<string>>"

    def step(done: Column, span: Column) -> Column:
        before = F.substring(whole, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        added = F.when(span["start"] >= done["at"], F.array(before, F.concat(F.lit("["), span["kind"], F.lit("]"))))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.concat(done["parts"], F.coalesce(added, F.array().cast("array<string>"))).alias("parts")
                        ).cast(kind)

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts")).cast(kind)
    rest = F.aggregate(ordered, start, step, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(whole, (done["at"] + 1).cast("int"), F.length(whole))))
    return docs.withColumn(text, F.when(F.size(spans) > 0, rest).otherwise(whole))


def summarize(found: DataFrame, key: str = "doc_id", spans: str = "spans") -> DataFrame:
    """Per document: the number of spans of each base kind, a digest of those spans, and all spans as text."""
    names = [kind.name for kind in BASE]

    def listed(of: Column) -> Column:
        return F.array_join(F.transform(of, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"),
                                                                  s["end"].cast("string"))), ",")

    def count(name: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == name)).cast("bigint").alias(f"n_{name}")

    base = F.filter(spans, lambda s: s["kind"].isin(names))
    return found.select(key, *map(count, names), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col(spans)).alias("spans"))
