"""Prepare a corpus for training: filter, deduplicate, decontaminate, redact and tokenize.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)``;
its result is stored and read again as the next one's ``docs``. All but the
last return the columns of the documents table and ``row_id``, which the first
one adds: unlike ``doc_id`` it is never null and no two rows share it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edstar.llm import decontamination, near_duplicates, personal_data, quality, tokens
from edstar.llm.jobs import tokenizer_file
from edstar.llm.storage import new_folder, stored_numbers
from edstar.sources.tables import read_source


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose ``row_id`` is not in ``dropped``.

    Up to a million ids (8 bytes each) go to every executor, so that texts stay
    where they are; more are joined by a shuffle.
    """
    ids = stored_numbers(dropped.select("row_id").distinct())
    if ids.count() <= near_duplicates.BROADCAST_IDS:
        ids = F.broadcast(ids)
    return docs.join(ids, "row_id", "left_anti").select(*docs.columns)


def drop_poor_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects, and give each other row its ``row_id``."""
    model = quality.learn(docs, read_source(spark, data_dir, "labels"))
    return quality.score(docs, model).where("score >= 0.5").select(
        *docs.columns, F.monotonically_increasing_id().alias("row_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest ``doc_id``, nulls last."""
    groups = stored_numbers(near_duplicates.near_duplicates(docs, key="row_id").select("row_id", "component_id"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id"))
    kept = (groups.join(docs.select("row_id", "doc_id"), "row_id").groupBy("component_id").agg(first.alias("first"))
            .select("first.row_id"))
    return without(docs, groups.join(kept, "row_id", "left_anti"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    leaks = decontamination.find_benchmark_items(docs, read_source(spark, data_dir, "benchmark"), key="row_id")
    return without(docs, leaks.select(F.col("doc_id").alias("row_id")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    found = personal_data.find_personal_data(docs, spans="__spans")
    return (personal_data.redact(found, spans="__spans").withColumn("n_chars", F.length("text").cast("bigint"))
            .select(*docs.columns))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turn every text into token ids."""
    coded = tokens.encode_decode(docs.select("doc_id", "lang", "source", "text"), tokenizer_file("word_bpe_49k.json"))
    return coded.select("doc_id", "lang", "source", F.size("ids").cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``, storing the result of each in the shared folder."""
    docs = read_source(spark, data_dir, "documents")
    folder = new_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
