"""Data-quality profiles of the raw extracts and comparisons of the two encounter feeds.

Profiles return DataFrames, computed in one aggregation pass per table where
possible, with conditional counts (``count_if``) instead of separate scans.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edstar.functions import scalars as S
from edstar.settings import DEFAULT_AS_OF


def _rate(num: Column, den: Column, scale: float = 1.0) -> Column:
    return F.when(den > 0, num.cast("double") * F.lit(scale) / den.cast("double"))


def combine_rows(frames: list[DataFrame]) -> DataFrame:
    """Put the columns of several one-row aggregates side by side in one row, without a join."""
    united = frames[0]
    for f in frames[1:]:
        united = united.unionByName(f, allowMissingColumns=True)
    cols = list(dict.fromkeys(c for f in frames for c in f.columns))
    return united.agg(*[F.max(c).alias(c) for c in cols])


def drop_incomplete(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with a value in every listed column."""
    return df.dropna(subset=cols)


def dedupe_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Exact duplicates of the chosen columns removed; NULLs compare equal."""
    return (df.select(*cols) if cols else df).distinct()


def example_rows(df: DataFrame, predicate: Column, cols: list[str], n: int, order: list[Column]) -> DataFrame:
    """The first ``n`` rows showing a problem, in an explicit total order (a top-n, not a sort of all rows)."""
    return df.where(F.coalesce(predicate, F.lit(False))).select(*cols).orderBy(*order).limit(n)


def key_profile(tables: dict[str, DataFrame], key: str = "id") -> DataFrame:
    """Rows, distinct keys, NULL keys, distinct rows and key uniqueness per table."""
    out = None
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("total_rows"),
                        F.count_distinct(key).alias("distinct_keys"),
                        F.count_if(F.col(key).isNull()).alias("null_keys"))
        distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
        part = combine_rows([counts, distinct_rows]).select(
            F.lit(name).alias("table_name"), F.lit(key).alias("key_column"),
            F.col("total_rows").cast("bigint"), F.col("distinct_keys").cast("bigint"),
            F.col("null_keys").cast("bigint"), F.col("distinct_rows").cast("bigint"),
            ((F.col("distinct_keys") + F.col("null_keys") == F.col("total_rows"))
             & (F.col("null_keys") == 0)).alias("key_unique"))
        out = part if out is None else out.unionByName(part)
    return out


def conflicting_duplicates(df: DataFrame, key: str = "id") -> DataFrame:
    """Rows whose key still repeats after exact duplicates are removed, with the copy count."""
    distinct = df.distinct().where(F.col(key).isNotNull())
    copies = distinct.groupBy(key).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return distinct.join(copies, key, "inner").select(*df.columns, F.col("copies").cast("bigint"))


def inverted_interval_rate(encounters: DataFrame, class_col: str = "encounterclass",
                           cohort: str = "emergency") -> DataFrame:
    """Share of rows with start after stop, over all rows and over one class."""
    start, stop = S.to_utc_timestamp_text("start"), S.to_utc_timestamp_text("stop")
    typed = encounters.select((start > stop).alias("inv"), (F.col(class_col) == cohort).alias("ed"))
    agg = typed.agg(
        F.count(F.lit(1)).alias("all_rows"), F.count_if(F.col("inv")).alias("all_inv"),
        F.count_if(F.col("ed")).alias("ed_rows"), F.count_if(F.col("ed") & F.col("inv")).alias("ed_inv"))
    return agg.select(F.explode(F.array(
        F.struct(F.lit("all").alias("cohort"), F.col("all_rows").alias("rows"), F.col("all_inv").alias("inverted")),
        F.struct(F.lit(cohort).alias("cohort"), F.col("ed_rows").alias("rows"), F.col("ed_inv").alias("inverted")),
    )).alias("r")).select(F.col("r.cohort"), F.col("r.rows").cast("bigint").alias("rows"),
                          F.col("r.inverted").cast("bigint").alias("inverted"),
                          _rate(F.col("r.inverted"), F.col("r.rows"), 100.0).alias("inverted_pct"))


def long_stay_rate(encounters: DataFrame, days: int = 5) -> DataFrame:
    """Count and percentage of rows whose stay exceeds ``days`` fractional days."""
    start, stop = S.to_utc_timestamp_text("start"), S.to_utc_timestamp_text("stop")
    long_stay = S.micros_between(start, stop) > F.lit(days * S.MICROS_PER_DAY)
    agg = encounters.agg(F.count(F.lit(1)).alias("rows"), F.count_if(long_stay).alias("long_stays"))
    return agg.select(F.col("rows").cast("bigint"), F.col("long_stays").cast("bigint"),
                      _rate(F.col("long_stays"), F.col("rows"), 100.0).alias("long_stay_pct"))


def missing_rate(encounters: DataFrame, class_col: str = "encounterclass", cohort: str = "emergency",
                 cols: tuple[str, ...] = ("reasoncode", "reasondescription")) -> DataFrame:
    """Rows lacking any of ``cols``, overall and for one class."""
    missing = F.lit(False)
    for c in cols:
        missing = missing | F.col(c).isNull()
    typed = encounters.select(missing.alias("m"), (F.col(class_col) == cohort).alias("ed"))
    agg = typed.agg(F.count(F.lit(1)).alias("a_rows"), F.count_if("m").alias("a_m"),
                    F.count_if("ed").alias("e_rows"), F.count_if(F.col("ed") & F.col("m")).alias("e_m"))
    return agg.select(F.explode(F.array(
        F.struct(F.lit("all").alias("cohort"), F.col("a_rows").alias("rows"), F.col("a_m").alias("missing")),
        F.struct(F.lit(cohort).alias("cohort"), F.col("e_rows").alias("rows"), F.col("e_m").alias("missing")),
    )).alias("r")).select(F.col("r.cohort"), F.col("r.rows").cast("bigint").alias("rows"),
                          F.col("r.missing").cast("bigint").alias("missing"),
                          _rate(F.col("r.missing"), F.col("r.rows")).alias("missing_rate"))


def missingness_by_group(encounters: DataFrame, by: str = "encounterclass") -> DataFrame:
    """Missing-reason counts and rates per value of ``by``; NULL is one group."""
    missing = F.col("reasoncode").isNull() | F.col("reasondescription").isNull()
    return (encounters.groupBy(F.col(by).alias("group_value"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(missing).alias("missing"))
            .select("group_value", F.col("rows").cast("bigint"), F.col("missing").cast("bigint"),
                    _rate(F.col("missing"), F.col("rows")).alias("missing_rate")))


def encounter_quality_assessment(encounters: DataFrame, days: int = 5, cohort: str = "emergency") -> DataFrame:
    """One-row profile: inverted stays, long stays and missing reasons, overall and ED."""
    start, stop = S.to_utc_timestamp_text("start"), S.to_utc_timestamp_text("stop")
    typed = encounters.select(
        (start > stop).alias("inv"),
        (S.micros_between(start, stop) > F.lit(days * S.MICROS_PER_DAY)).alias("long"),
        (F.col("reasoncode").isNull() | F.col("reasondescription").isNull()).alias("miss"),
        (F.col("encounterclass") == cohort).alias("ed"))
    a = typed.agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if("ed").alias("ed_rows"),
        F.count_if("inv").alias("inv"), F.count_if(F.col("ed") & F.col("inv")).alias("ed_inv"),
        F.count_if("long").alias("long_stay_rows"),
        F.count_if("miss").alias("missing_reason_rows"),
        F.count_if(F.col("ed") & F.col("miss")).alias("ed_missing_reason_rows"))
    return a.select(
        F.col("total_rows").cast("bigint"), F.col("ed_rows").cast("bigint"),
        _rate(F.col("inv"), F.col("total_rows"), 100.0).alias("inverted_pct"),
        _rate(F.col("ed_inv"), F.col("ed_rows"), 100.0).alias("ed_inverted_pct"),
        F.col("long_stay_rows").cast("bigint"),
        _rate(F.col("long_stay_rows"), F.col("total_rows"), 100.0).alias("long_stay_pct"),
        F.col("missing_reason_rows").cast("bigint"),
        _rate(F.col("missing_reason_rows"), F.col("total_rows")).alias("missing_reason_rate"),
        F.col("ed_missing_reason_rows").cast("bigint"),
        _rate(F.col("ed_missing_reason_rows"), F.col("ed_rows")).alias("ed_missing_reason_rate"))


def life_date_profile(patients: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Births after death, future births and future deaths over deduplicated rows."""
    d = patients.distinct()
    birth, death = S.first10_date("birthdate"), S.first10_date("deathdate")
    asof = S.ts_lit(as_of)
    a = d.agg(F.count_if(birth > death).alias("birth_after_death"),
              F.count_if(birth.cast("timestamp_ntz") > asof).alias("future_births"),
              F.count_if(death.cast("timestamp_ntz") > asof).alias("future_deaths"))
    return a.select(*[F.col(c).cast("bigint") for c in a.columns])


def ssn_format_profile(patients: DataFrame) -> DataFrame:
    """Distinct malformed SSN values and the deduplicated rows carrying each."""
    d = patients.distinct()
    return (d.where(S.ssn_invalid("ssn")).groupBy("ssn").agg(F.count(F.lit(1)).cast("bigint").alias("rows")))


def patient_quality_assessment(patients: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One-row profile of the patient extract."""
    totals = patients.agg(F.count(F.lit(1)).alias("total_rows"), F.count_distinct("id").alias("distinct_ids"))
    d = patients.distinct()
    birth, death = S.first10_date("birthdate"), S.first10_date("deathdate")
    asof = S.ts_lit(as_of)
    drow = d.agg(F.count(F.lit(1)).alias("distinct_rows"),
                 F.count_if(birth > death).alias("birth_after_death"),
                 F.count_if(birth.cast("timestamp_ntz") > asof).alias("future_births"),
                 F.count_if(death.cast("timestamp_ntz") > asof).alias("future_deaths"),
                 F.count_if(S.ssn_invalid("ssn")).alias("invalid_ssn"))
    conflicting = (d.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
                   .agg(F.count_if(F.col("n") > 1).alias("conflicting_ids")))
    cols = ["total_rows", "distinct_ids", "distinct_rows", "conflicting_ids", "birth_after_death",
            "future_births", "future_deaths", "invalid_ssn"]
    return combine_rows([totals, drow, conflicting]).select(
        *[F.col(c).cast("bigint") for c in cols])


def descriptions_per_code(encounters: DataFrame, cohort: str = "all", class_col: str = "encounterclass",
                          code: str = "code", desc: str = "description") -> DataFrame:
    """Distinct descriptions per code over complete pairs, with their sorted list.

    Pairs are deduplicated before grouping, so each code gathers only its
    distinct descriptions.
    """
    rows = encounters if cohort == "all" else encounters.where(F.col(class_col) == cohort)
    pairs = rows.where(F.col(code).isNotNull() & F.col(desc).isNotNull()).select(code, desc).distinct()
    return (pairs.groupBy(F.col(code).alias("code"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("description_count"),
                 F.sort_array(F.collect_list(desc)).alias("descriptions")))


def top_ambiguous_codes(per_code: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` codes with the most descriptions, ties by code text."""
    top = per_code.orderBy(F.desc("description_count"), F.asc("code")).limit(k)
    w = Window.orderBy(F.desc("description_count"), F.asc("code"))
    return top.select("code", "description_count", F.row_number().over(w).cast("int").alias("rank"))


def code_cardinality(encounters: DataFrame, class_col: str = "encounterclass",
                     cohorts: tuple[str, ...] = ("all", "emergency")) -> DataFrame:
    """Whether codes and descriptions pair one to one, per cohort and pair kind.

    One scan reduces all encounters to their distinct pairs, which are few.
    """
    kinds = {"type": ("code", "description"), "reason": ("reasoncode", "reasondescription")}
    within = F.array(*(F.when(F.lit(c == "all") | (F.col(class_col) == c), F.lit(c)) for c in cohorts))
    pairs = (encounters.select(within.alias("cohorts"), F.explode(F.array(*(
                 F.struct(F.lit(kind).alias("pair_kind"), F.col(code).alias("code"), F.col(text).alias("text"))
                 for kind, (code, text) in kinds.items()))).alias("p"))
             .select(F.explode("cohorts").alias("cohort"), "p.*").dropna().distinct())
    counts = pairs.groupBy("cohort", "pair_kind").agg(
        F.count_distinct("code").alias("distinct_codes"), F.count_distinct("text").alias("distinct_descriptions"),
        F.count(F.lit(1)).alias("distinct_pairs"))
    names = encounters.sparkSession.createDataFrame([(c, k) for c in cohorts for k in kinds],
                                                    "cohort string, pair_kind string")
    measures = ["distinct_codes", "distinct_descriptions", "distinct_pairs"]
    filled = names.join(counts, ["cohort", "pair_kind"], "left").fillna(0, measures)
    codes, texts, both = map(F.col, measures)
    return filled.select("cohort", "pair_kind", *measures, ((codes == texts) & (codes == both)).alias("one_to_one"))


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Type and non-NULL count of every column of every table, one scan per table."""
    out = None
    for name, df in tables.items():
        agg = df.agg(F.count(F.lit(1)).alias("__total"), *[F.count(F.col(c)).alias(c) for c in df.columns])
        stack = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("data_type"), F.col(c).alias("non_null"))
            for c, t in df.dtypes]))
        part = agg.select(F.lit(name).alias("table_name"), stack.alias("s"), F.col("__total").alias("total_rows")) \
            .select("table_name", "s.column_name", "s.data_type", F.col("s.non_null").cast("bigint").alias("non_null"),
                    F.col("total_rows").cast("bigint"))
        out = part if out is None else out.unionByName(part)
    return out


def feed_schema_comparison(main: DataFrame, batch: DataFrame, main_class: str = "encounterclass",
                           batch_class: str = "encounter_type") -> DataFrame:
    """Column presence in each extract and the value domains of the class columns."""
    spark = main.sparkSession
    main_cols = [c.lower() for c in main.columns]
    batch_cols = [c.lower() for c in batch.columns]
    names = list(dict.fromkeys(main_cols + batch_cols))
    presence = spark.createDataFrame([(n, n in main_cols, n in batch_cols) for n in names],
                                     "column_name string, in_main boolean, in_batch boolean")
    main_dom = (main.where(F.col(main_class).isNotNull()).select(main_class).distinct()
                .agg(F.sort_array(F.collect_list(main_class)).alias("main_values"))
                .select(F.lit(main_class).alias("m_name"), "main_values"))
    batch_dom = (batch.where(F.col(batch_class).isNotNull()).select(batch_class).distinct()
                 .agg(F.sort_array(F.collect_list(batch_class)).alias("batch_values"))
                 .select(F.lit(batch_class).alias("b_name"), "batch_values"))
    return (presence.join(main_dom, presence.column_name == main_dom.m_name, "left")
            .join(batch_dom, presence.column_name == batch_dom.b_name, "left")
            .select("column_name", "in_main", "in_batch", "main_values", "batch_values"))


def schema_diff(a: DataFrame, b: DataFrame) -> DataFrame:
    """Columns whose name or type differs between two frames, with the side that has them."""
    spark = a.sparkSession
    da, db = dict(a.dtypes), dict(b.dtypes)
    rows = []
    for name in list(dict.fromkeys(list(da) + list(db))):
        if da.get(name) != db.get(name):
            rows.append((name, da.get(name), db.get(name)))
    return spark.createDataFrame(rows, "column_name string, type_a string, type_b string")


def dq_example_rows(encounters: DataFrame, n: int = 5, days: int = 5) -> DataFrame:
    """The first ``n`` rows showing each encounter problem, in a total order.

    Each problem is a per-problem top-n, which Spark plans as a partial limit
    in every task before the final merge.
    """
    d = encounters.distinct().select("id", S.to_utc_timestamp_text("start").alias("start"),
                                     S.to_utc_timestamp_text("stop").alias("stop"))
    problems = [
        ("start_after_stop", F.col("start") > F.col("stop")),
        ("long_stay", S.micros_between("start", "stop") > F.lit(days * S.MICROS_PER_DAY)),
    ]
    order = [F.asc_nulls_last("id"), F.asc_nulls_last("start"), F.asc_nulls_last("stop")]
    out = None
    for name, cond in problems:
        part = example_rows(d, cond, ["id", "start", "stop"], n, order).select(
            F.lit(name).alias("problem"), "id", "start", "stop")
        out = part if out is None else out.unionByName(part)
    # At most n rows per problem remain, so ranking them is cheap.
    w = Window.partitionBy("problem").orderBy(*order)
    return out.select("problem", F.row_number().over(w).cast("int").alias("rank"), "id", "start", "stop")


def split_address(patients: DataFrame, column: str = "birthplace",
                  parts: tuple[str, ...] = ("birth_town", "birth_state", "birth_country")) -> DataFrame:
    """Split a place string on runs of two or more spaces into named, trimmed parts."""
    pieces = F.split(F.col(column), "  +")
    cols = []
    for i, name in enumerate(parts):
        raw = F.trim(F.get(pieces, i))
        cols.append(F.when(raw != "", raw).alias(name))
    return patients.select("id", column, *cols)


def value_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, non-NULL values, distinct values and characters, all read as exact text.

    Rows are turned into (column, value) pairs and counted per value first, so
    one pass serves all columns and a frequent value is one row per task.
    """
    names = column_names(df, table_name)
    pairs = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
                                for c in df.columns)))
    counts = (df.select(pairs.alias("p")).groupBy("p.column_name", "p.value").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("column_name")
              .agg(F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("non_null"),
                   F.count("value").alias("distinct_values"), F.sum(F.length("value") * F.col("n")).alias("char_count")))
    measures = ["row_count", "non_null", "distinct_values", "char_count"]
    return (names.join(counts, "column_name", "left")
            .select("table_name", "column_name", *(F.coalesce(m, F.lit(0)).cast("bigint").alias(m) for m in measures)))


def column_names(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column of ``df``, so that a table without rows is still listed."""
    return df.sparkSession.createDataFrame([(table_name, c) for c in df.columns], "table_name string, column_name string")


def column_relationships(tables: dict[str, DataFrame], min_share: float = 0.9) -> DataFrame:
    """Ordered pairs of columns where at least ``min_share`` of the first one's distinct values occur in the second.

    Values are compared as exact text. Each table is scanned once: a value
    gathers the columns that hold it as bits, and equal sets of columns are
    counted before any pair is formed, so the work does not grow with the number
    of column pairs. Values over 64 characters are shuffled as their SHA-256 digest.
    """
    columns = [(t, c) for t, df in tables.items() for c in df.columns]
    words = range((len(columns) + 62) // 63)
    parts = []
    for name, df in tables.items():
        entries = []
        for i, (table, column) in enumerate(columns):
            if table == name:
                text = F.col(f"`{column}`").cast("string")
                bits = (F.lit(1 << i % 63 if i // 63 == w else 0).cast("bigint").alias(f"bits{w}") for w in words)
                entries.append(F.struct(F.when(F.length(text) > 64, F.concat(F.lit("sha256:"), F.sha2(text, 256)))
                                        .otherwise(text).alias("value"), *bits))
        parts.append(df.select(F.explode(F.array(*entries)).alias("r")).select("r.*").where("value is not null"))
    masks = [f"bits{w}" for w in words]
    sets = (reduce(DataFrame.unionByName, parts).groupBy("value").agg(*(F.bit_or(m).alias(m) for m in masks))
            .groupBy(*masks).agg(F.count(F.lit(1)).alias("n")))
    held = F.array_compact(F.array(*(F.when(F.getbit(F.col(f"bits{i // 63}"), F.lit(i % 63)) == 1, F.lit(i))
                                     for i in range(len(columns)))))
    pairs = (sets.select("n", held.alias("held")).select("n", "held", F.explode("held").alias("a"))
             .select("n", "a", F.explode("held").alias("b")).groupBy("a", "b").agg(F.sum("n").alias("shared_values")))
    # A column shares all of its values with itself.
    value_count = F.max(F.when(F.col("a") == F.col("b"), F.col("shared_values"))).over(Window.partitionBy("a"))
    names = F.array(*(F.struct(F.lit(t).alias("t"), F.lit(c).alias("c")) for t, c in columns))
    return (pairs.withColumn("value_count", value_count).withColumn("share", F.col("shared_values") / F.col("value_count"))
            .where((F.col("a") != F.col("b")) & (F.col("share") >= min_share))
            .select(names[F.col("a")]["t"].alias("table_name"), names[F.col("a")]["c"].alias("column_name"),
                    names[F.col("b")]["t"].alias("other_table"), names[F.col("b")]["c"].alias("other_column"),
                    "value_count", "shared_values", "share"))
