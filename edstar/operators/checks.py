"""Data tests: each returns its violating rows, so an empty result passes.

Row-level tests over one table are fused into a single scan where several
columns are tested, by exploding only the names of the columns that fail.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edstar.functions import scalars as S
from edstar.settings import DEFAULT_AS_OF
from edstar.sources.tables import reliable_checkpoint


def _failing_columns(tests: list[tuple[str, Column]]) -> Column:
    """An array of the names whose test holds, for one row."""
    arr = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in tests])
    return F.filter(arr, lambda x: x.isNotNull())


def check_not_null(df: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """One row per row and tested column whose value is NULL."""
    failing = _failing_columns([(c, F.col(c).isNull()) for c in columns])
    return (df.select(F.explode(failing).alias("column_name"), *keep))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values that occur in more than one row, with their count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_not_empty(tables: dict[str, DataFrame]) -> DataFrame:
    """Tables with no rows; rows made only of NULLs still count.

    Each table is read only until its first row: emptiness needs no full count.
    """
    out = None
    for name, df in tables.items():
        part = df.limit(1).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out.where(F.col("row_count") == 0)


def check_start_before_end(df: DataFrame, start: str, end: str, strict: bool = True) -> DataFrame:
    """Rows with a non-NULL end and start >= end (strict) or start > end."""
    cond = (F.col(start) >= F.col(end)) if strict else (F.col(start) > F.col(end))
    return df.where(F.col(end).isNotNull() & cond)


def check_not_future(df: DataFrame, columns: list[str], as_of: dt.datetime, keep: list[str]) -> DataFrame:
    """One row per row and column whose time is strictly after ``as_of``."""
    asof = S.ts_lit(as_of)
    failing = _failing_columns([(c, F.col(c) > asof) for c in columns])
    exploded = df.select(F.explode(failing).alias("column_name"), *keep, *columns)
    value = F.coalesce(*[F.when(F.col("column_name") == c, F.col(c)) for c in columns])
    return exploded.select("column_name", *keep, value.alias("value_dt"))


def check_not_negative(df: DataFrame, columns: list[str], key: str) -> DataFrame:
    """One row per row and column whose numeric value is below zero; NULL and non-numbers pass."""
    # Compared before rounding to the reported scale, so a tiny negative value still counts.
    below = {c: F.coalesce(F.col(c).cast("string").try_cast("double") < 0, F.lit(False)) for c in columns}
    typed = df.select(key, *[S.to_decimal(c).alias(c) for c in columns], *[b.alias(f"{c}__below") for c, b in below.items()])
    failing = _failing_columns([(c, F.col(f"{c}__below") & F.col(c).isNotNull()) for c in columns])
    exploded = typed.select(F.explode(failing).alias("column_name"), key, *columns)
    value = F.coalesce(*[F.when(F.col("column_name") == c, F.col(c)) for c in columns])
    return exploded.select("column_name", F.col(key), value.cast("decimal(38,6)").alias("value"))


def check_regex(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Rows whose non-NULL value does not match ``pattern``."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).rlike(pattern))


def check_distinct_counts_equal(df: DataFrame, a: str, b: str) -> DataFrame:
    """One row with both distinct counts when they differ; none when equal."""
    counts = df.agg(F.count_distinct(a).alias("distinct_codes"), F.count_distinct(b).alias("distinct_descriptions"))
    return counts.where(F.col("distinct_codes") != F.col("distinct_descriptions"))


def check_activity_advanced(current: DataFrame, previous: DataFrame,
                            models: tuple[str, ...] = ("stg_conditions", "stg_encounters_ed")) -> DataFrame:
    """Checked models whose latest activity time did not advance past the previous snapshot.

    No previous row, or an empty current table, passes.
    """
    cur = current.where(F.col("model").isin(list(models))).select(
        "model", F.col("max_dt_tm").alias("current_max_dt_tm"))
    prev = (previous.groupBy("model").agg(F.max("max_dt_tm").alias("previous_max_dt_tm")))
    joined = cur.join(prev, "model", "inner")
    return joined.where(F.col("current_max_dt_tm").isNotNull() & F.col("previous_max_dt_tm").isNotNull()
                        & (F.col("current_max_dt_tm") <= F.col("previous_max_dt_tm")))


def check_source_age(ledger: DataFrame, tables: tuple[str, ...], as_of: dt.datetime = DEFAULT_AS_OF,
                     hours: int = 24) -> DataFrame:
    """Sources never loaded, or whose latest load is more than ``hours`` before ``as_of``."""
    spark = ledger.sparkSession
    names = spark.createDataFrame([(t,) for t in tables], "table_name string")
    latest = ledger.groupBy("table_name").agg(F.max("load_time").alias("last_load_time"))
    joined = names.join(latest, "table_name", "left")
    age = S.micros_between(F.col("last_load_time"), S.ts_lit(as_of)).cast("double") / F.lit(float(S.MICROS_PER_HOUR))
    return (joined.select("table_name", F.col("last_load_time").cast("timestamp_ntz").alias("last_load_time"),
                          age.alias("age_hours"))
            .where(F.col("last_load_time").isNull() | (F.col("age_hours") > hours)))


def row_test_counts(df: DataFrame, layer: str, model: str, tests: list[tuple[str, Column]]) -> DataFrame:
    """Violation counts of several row-level tests over one table, in one scan.

    Each test is a condition that holds for a violating row (NULL never
    violates); the result has one row per test: layer, model, test_name, violations.
    """
    counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"t{i}") for i, (_, cond) in enumerate(tests)])
    rows = F.explode(F.array(*[F.struct(F.lit(name).alias("test_name"), F.col(f"t{i}").alias("violations"))
                               for i, (name, _) in enumerate(tests)]))
    return counts.select(rows.alias("r")).select(
        F.lit(layer).alias("layer"), F.lit(model).alias("model"), F.col("r.test_name"),
        F.col("r.violations").cast("bigint").alias("violations"))


def violation_counts(checks: list[tuple[str, str, str, DataFrame]]) -> DataFrame:
    """One row per declared test: layer, model, test name and its violation count."""
    out = None
    for layer, model, test, df in checks:
        part = df.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(layer).alias("layer"), F.lit(model).alias("model"), F.lit(test).alias("test_name"),
            F.col("violations").cast("bigint"))
        out = part if out is None else out.unionByName(part)
    return out.withColumn("passed", F.col("violations") == 0)


def record_digest(df: DataFrame) -> list[Column]:
    """Two 64-bit hashes over all columns of a row, to count distinct rows without moving them."""
    # Hashing skips NULLs, so where they stand is hashed too.
    nulls = F.concat(*(F.when(F.col(f"`{c}`").isNull(), "1").otherwise("0") for c in df.columns))
    columns = [F.col(f"`{c}`") for c in df.columns]
    return [F.xxhash64(*columns, nulls).alias("digest_1"), F.xxhash64(nulls, F.lit(1), *reversed(columns)).alias("digest_2")]


def record_day(column: str) -> Column:
    """The date of a date or date-time text; other text gives NULL."""
    return F.coalesce(F.to_date(S.to_utc_timestamp_text(column)), F.when(F.length(column) == 10, S.first10_date(column)))


def daily_activity(sources: dict[str, tuple[DataFrame, str]], as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Distinct records per source and calendar day, and how long the source has been silent on that day.

    ``sources`` maps a name to its rows and the column that dates them. Days run
    from a source's first record to the day before ``as_of``; rows without a
    readable date, or from ``as_of``'s day on, are ignored. A source without any
    usable row has one row, without ``silent_days``. Records are counted per day
    first; each active day then covers the silence up to the next one.
    """
    end = F.lit(as_of.date().isoformat()).cast("date")
    parts = []
    for name, (df, column) in sources.items():
        parts.append(df.select(F.lit(name).alias("table_name"), record_day(column).alias("day"), *record_digest(df))
                     .where(F.col("day") < end))
    counts = (reduce(DataFrame.unionByName, parts).distinct().groupBy("table_name", "day")
              .agg(F.count(F.lit(1)).alias("n")))
    following = F.lead("day", 1).over(Window.partitionBy("table_name").orderBy("day"))
    days = (counts.withColumn("last", F.date_sub(F.coalesce(following, end), 1))
            .select("table_name", "day", "n", F.explode(F.sequence("day", "last")).alias("activity_date")))
    silent = F.date_diff("activity_date", "day").cast("bigint")
    filled = days.select("table_name", "activity_date", F.when(silent == 0, F.col("n")).otherwise(0).alias("record_count"),
                         silent.alias("silent_days"))
    names = filled.sparkSession.createDataFrame([(name,) for name in sources], "table_name string")
    return names.join(filled, "table_name", "left").select(
        "table_name", F.coalesce("activity_date", F.date_sub(end, 1)).alias("activity_date"),
        F.coalesce("record_count", F.lit(0)).cast("bigint").alias("record_count"), "silent_days")


def value_drift(sources: dict[str, tuple[DataFrame, str, list[str]]], months: int = 12) -> DataFrame:
    """Compare each month's values of coded columns with those of the ``months`` before it.

    ``sources`` maps a name to its rows, the column that dates them and the
    columns to watch. ``drift`` is half the summed difference between a value's
    share of the month and its share of the months before: 0 if equal, 1 if
    nothing is shared. NULL is a value too. Without any earlier rows, ``drift``
    and ``new_values`` are NULL. Rows are counted per month and value in one scan
    of each table; each count then goes to the months that look back at it.
    """
    watched = ["table_name", "column_name"]
    parts = []
    for name, (df, date, columns) in sources.items():
        entry = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns)))
        parts.append(df.select(F.lit(name).alias("table_name"), F.trunc(record_day(date), "month").alias("month"),
                               entry.alias("r")).where("month is not null").select("table_name", "month", "r.*"))
    counts = reliable_checkpoint(reduce(DataFrame.unionByName, parts).groupBy(*watched, "month", "value")
                                 .agg(F.count(F.lit(1)).alias("n")))

    def with_past(df: DataFrame, *keys: str) -> DataFrame:
        """Rows of each month (``now``) and of the months before it (``past``)."""
        later = F.explode(F.sequence(F.lit(0), F.lit(months)))
        return (df.select("*", later.alias("later"))
                .groupBy(*watched, F.add_months("month", F.col("later")).alias("month"), *keys)
                .agg(F.sum(F.when(F.col("later") == 0, F.col("n")).otherwise(0)).alias("now"),
                     F.sum(F.when(F.col("later") > 0, F.col("n")).otherwise(0)).alias("past")))

    totals = (with_past(counts.groupBy(*watched, "month").agg(F.sum("n").alias("n"))).where("now > 0")
              .withColumnsRenamed({"now": "row_count", "past": "past_count"}))
    gap = F.abs(F.col("now") / F.col("row_count") - F.col("past") / F.nullif("past_count", F.lit(0)))
    new = F.count_if(F.col("value").isNotNull() & (F.col("now") > 0) & (F.col("past") == 0))
    return (with_past(counts, "value").join(totals, [*watched, "month"])
            .groupBy(*watched, "month", "row_count", "past_count")
            .agg(F.sum(F.when(F.col("value").isNull(), F.col("now")).otherwise(0)).alias("missing"),
                 new.alias("new_values"), (F.sum(gap) / 2).alias("drift"))
            .select(*watched, "month", "row_count", "missing",
                    F.when(F.col("past_count") > 0, F.col("new_values")).alias("new_values"), "drift"))
