"""Jobs over the tables of one input folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

Tokenizer files come from the folder in the environment variable
``TOKENIZER_DIR`` unless given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edstar.llm import (alignment, decontamination, language, nearest, near_duplicates, personal_data, quality,
                        repeated_strings, token_files, tokens, warc)
from edstar.sources.tables import read_source


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    docs = read_source(spark, data_dir, "documents").select("doc_id", "text")
    counts = tokens.count_tokens(docs, tokenizer or tokenizer_file("byte_bpe_50k.json"))
    return tokens.with_limit_flag(counts, limit)


def token_digests(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text, for comparing corpora."""
    docs = read_source(spark, data_dir, "documents").select("doc_id", "text")
    return tokens.with_digests(tokens.encode_decode(docs, tokenizer or tokenizer_file("word_bpe_49k.json")))


def token_file_checksums(spark: SparkSession, data_dir: str, tokenizer: str | None = None,
                         end_id: int = 1) -> DataFrame:
    """Write the corpus as token files and read them back: place, length and checksum of every document."""
    docs = read_source(spark, data_dir, "documents").select("doc_id", "text")
    manifest = token_files.write_token_files(docs, tokenizer or tokenizer_file("word_bpe_49k.json"), end_id)
    return token_files.with_checksums(token_files.read_token_files(manifest))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as a WARC record, then read all archives back."""
    index = warc.write_archives(read_source(spark, data_dir, "pages"))
    return warc.read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                                           "url")


def document_groups(spark: SparkSession, data_dir: str, percent: int = 75) -> DataFrame:
    """Groups of near-duplicate documents, and which document of each group to keep."""
    return near_duplicates.near_duplicates(read_source(spark, data_dir, "documents"), percent=percent)


def benchmark_leaks(spark: SparkSession, data_dir: str, share: float = 0.08) -> DataFrame:
    """Documents that hold an item of the benchmark, even with a few edits."""
    return decontamination.find_benchmark_items(read_source(spark, data_dir, "documents"),
                                                read_source(spark, data_dir, "benchmark"), share=share)


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 20, every: int = 20) -> DataFrame:
    """The ``k`` nearest embeddings of every ``every``-th one, by inner product."""
    vectors = read_source(spark, data_dir, "embeddings")
    return nearest.nearest(vectors.where(F.col("vec_id") % every == 0), vectors, k)


def quality_scores(spark: SparkSession, data_dir: str, max_rows: int = 20_000) -> DataFrame:
    """Quality of every document, by a model that learns from up to ``max_rows`` labelled ones."""
    docs = read_source(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.learn(docs, read_source(spark, data_dir, "labels"), max_rows=max_rows)
    return quality.score(docs, model).select("doc_id", quality.held_out("doc_id").alias("held_out"), "score",
                                             (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and places per kind."""
    docs = read_source(spark, data_dir, "documents").select("doc_id", "text")
    return personal_data.summarize(personal_data.find_personal_data(docs))


def repeated_strings_removed(spark: SparkSession, data_dir: str, length: int = 50) -> DataFrame:
    """What is left of every document once strings of ``length`` bytes from earlier documents are gone."""
    docs = read_source(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_strings.digest(repeated_strings.remove_repeats(docs, length=length))


def token_alignment(spark: SparkSession, data_dir: str, byte_tokenizer: str | None = None,
                    piece_model: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document; digests of the groups, for comparing corpora."""
    docs = read_source(spark, data_dir, "documents").select("doc_id", "text")
    return alignment.with_group_digest(alignment.align(docs, byte_tokenizer or tokenizer_file("byte_bpe_50k.json"),
                                                       piece_model or tokenizer_file("piece_bpe_32k.model"), compact=True))


def document_languages(spark: SparkSession, data_dir: str, max_rows: int = 4096) -> DataFrame:
    """Language of every document, by a model that never sees the held-out third."""
    docs = read_source(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = quality.held_out("doc_id")
    model = language.learn(docs.where(~F.coalesce(held_out, F.lit(False))), max_rows=max_rows)
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
