"""Column expressions used across staging, profiling and the marts.

Every function returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation. Parsing never throws: a value that
is present but malformed becomes NULL, so one bad row cannot fail a run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical UUID text, 8-4-4-4-12 lower-case hex.
UUID_PATTERN = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
# A timestamp written as 'YYYY-MM-DD HH:MM:SS', with a 'T' separator and a
# trailing 'Z' both optional.
UTC_TEXT_PATTERN = r"\A\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}Z?\z"
# A date, optionally followed by a time of day.
DATE_TEXT_PATTERN = r"\A\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?Z?)?\z"
# An integer code, optionally written with a zero fraction ('123.0').
CODE_TEXT_PATTERN = r"\A([0-9]{1,18})(\.0)?\z"
# Whole-value social security number format ddd-dd-dddd.
SSN_PATTERN = r"\A[0-9]{3}-[0-9]{2}-[0-9]{4}\z"
EPOCH_MS_PATTERN = r"\A-?[0-9]{1,18}\z"

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value: dt.datetime | str | Column) -> Column:
    """A timestamp literal without time zone; a column stays as it is."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def to_uuid(c: str | Column) -> Column:
    """Trimmed, lower-cased UUID text; anything else becomes NULL."""
    v = F.lower(F.trim(col_of(c)))
    return F.when(v.rlike(UUID_PATTERN), v)


def to_utc_timestamp_text(c: str | Column) -> Column:
    """'YYYY-MM-DD[T| ]HH:MM:SS[Z]' to a timestamp; other text gives NULL."""
    v = col_of(c)
    body = F.regexp_replace(F.regexp_replace(v, "Z$", ""), "T", " ")
    return F.when(v.rlike(UTC_TEXT_PATTERN), _try_cast(body, "timestamp_ntz"))


def to_timestamp_from_date_text(c: str | Column) -> Column:
    """A date ('YYYY-MM-DD', midnight) or date-time text to a timestamp."""
    v = col_of(c)
    body = F.regexp_replace(F.regexp_replace(v, "Z$", ""), "T", " ")
    return F.when(v.rlike(DATE_TEXT_PATTERN), _try_cast(body, "timestamp_ntz"))


def to_calendar_date(c: str | Column) -> Column:
    """The date in the first ten characters of date or date-time text."""
    v = col_of(c)
    return F.when(v.rlike(DATE_TEXT_PATTERN), _try_cast(F.substring(v, 1, 10), "date"))


def first10_date(c: str | Column) -> Column:
    """The first ten characters read as YYYY-MM-DD, NULL when they are not a date."""
    v = F.substring(col_of(c), 1, 10)
    return F.when(v.rlike(r"\A\d{4}-\d{2}-\d{2}\z"), _try_cast(v, "date"))


def from_epoch_millis(c: str | Column) -> Column:
    """Integer epoch-millisecond text to a timestamp, milliseconds kept."""
    v = F.trim(col_of(c))
    ms = F.when(v.rlike(EPOCH_MS_PATTERN), _try_cast(v, "bigint"))
    return F.timestamp_add("MILLISECOND", ms, ts_lit(dt.datetime(1970, 1, 1)))


def to_code(c: str | Column) -> Column:
    """A code written '123' or '123.0' to a bigint without loss; else NULL."""
    v = F.trim(col_of(c))
    return F.when(v.rlike(CODE_TEXT_PATTERN),
                  _try_cast(F.regexp_extract(v, CODE_TEXT_PATTERN, 1), "bigint"))


def to_decimal(c: str | Column, precision: int = 38, scale: int = 6) -> Column:
    """Decimal text to an exact decimal; text that is not a number gives NULL."""
    return _try_cast(F.trim(col_of(c)), f"decimal({precision},{scale})")


def truncate_text(c: str | Column, n: int) -> Column:
    return F.substring(col_of(c), 1, n)


def strip_digits(c: str | Column) -> Column:
    """Remove every run of digits, not only a suffix."""
    return F.regexp_replace(col_of(c), "[0-9]+", "")


def matches_whole(c: str | Column, pattern: str) -> Column:
    """Whole-value regex test; NULL in, NULL out."""
    return col_of(c).rlike(pattern)


def ssn_invalid(c: str | Column) -> Column:
    """True for a non-NULL SSN that is not exactly ddd-dd-dddd."""
    v = col_of(c)
    return v.isNotNull() & ~v.rlike(SSN_PATTERN)


def micros_between(start: str | Column, stop: str | Column) -> Column:
    """Signed microseconds from start to stop."""
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(stop))


def minutes_between(start: str | Column, stop: str | Column) -> Column:
    """Signed fractional minutes, exact to the microsecond (90 s is 1.5)."""
    return micros_between(start, stop).cast("double") / F.lit(float(MICROS_PER_MINUTE))


def shift_months(c: str | Column, months: int) -> Column:
    """Calendar-month shift keeping the time of day; month ends clamp."""
    return col_of(c) + F.make_ym_interval(F.lit(0), F.lit(months))


def default_label(c: str | Column, label: str = "Not Specified") -> Column:
    return F.coalesce(col_of(c), F.lit(label))


def exact_ceil_mean(sum_micros: Column, count: Column, unit_micros: int = MICROS_PER_MINUTE) -> Column:
    """Smallest integer not below sum / (count * unit), in exact arithmetic.

    ``sum_micros`` is a decimal(38,0) sum, so no float rounding can push a mean
    that is exactly an integer up by one.
    """
    denom = count.cast("decimal(38,0)") * F.lit(unit_micros).cast("decimal(38,0)")
    quotient = F.call_function("div", sum_micros, denom)
    remainder = sum_micros - quotient.cast("decimal(38,0)") * denom
    return F.when(count > 0, quotient + F.when(remainder > 0, 1).otherwise(0)).cast("bigint")


def flag_rows(rules: list[tuple[str, Column]]) -> tuple[Column, Column]:
    """Ordered rules to a data-quality bit and the name of the first rule that fired.

    A rule that evaluates to NULL does not fire.
    """
    reason = None
    for name, cond in rules:
        reason = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) if reason is None \
            else reason.when(F.coalesce(cond, F.lit(False)), F.lit(name))
    reason = reason.otherwise(F.lit(None).cast("string"))
    dq_ind = F.when(reason.isNotNull(), 1).otherwise(0).cast("int")
    return dq_ind, reason


def _try_cast(c: Column, type_name: str) -> Column:
    return c.try_cast(type_name)
