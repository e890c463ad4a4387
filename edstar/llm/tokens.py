"""Token counts, ids and decoded texts of whole texts, for a given tokenizer file."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edstar.llm.columns import with_text_columns
from edstar.llm.fragments import Encoded, FragmentEncoder, encoder
from edstar.llm.shingles import text_buffers

COUNTS = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
CODED = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])


def count_tokens(df: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole text.

    Texts are encoded in batches balanced by bytes, cut at boundaries that no
    token crosses; only lengths leave the Arrow function. A null or empty text
    has no bytes and no tokens. Repeated rows are kept.
    """
    def compute(texts: pa.Array) -> Iterator[tuple[int, int, list[pa.Array]]]:
        sizes = np.diff(text_buffers(texts)[1])
        for run in encoder(tokenizer).encode(texts):
            yield run.first, run.last, [pa.array(sizes[run.first:run.last]), pa.array(run.counts())]

    return with_text_columns(df, text, COUNTS, compute)


def encode_decode(df: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Replace ``text`` by its token ``ids`` and the text ``decoded`` from them.

    Both equal what the tokenizers library gives without added special tokens.
    A null or empty text has no ids and decodes to an empty text. Repeated rows
    are kept.
    """
    def compute(texts: pa.Array) -> Iterator[tuple[int, int, list[pa.Array]]]:
        coder = encoder(tokenizer)
        if coder.library.decoder is not None:
            raise ValueError("only vocabularies that decode to their tokens joined by spaces are supported")
        yield from coded_runs(texts, coder)

    return with_text_columns(df, text, CODED, compute)


def coded_runs(texts: pa.Array, coder: FragmentEncoder) -> Iterator[tuple[int, int, list[pa.Array]]]:
    """Ids and decoded texts for runs of ``texts``.

    Encoding holds about 16 bytes for each byte of a run, in every worker at once, so runs are short.
    """
    for run in coder.encode(texts, run_bytes=1 << 20):
        ids, starts = run.all_ids()
        lists = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids.astype(np.int32)))
        yield run.first, run.last, [lists, decoded_texts(run, coder.tokens)]


def decoded_texts(run: Encoded, tokens: list[str]) -> pa.Array:
    """Each text's tokens joined by single spaces, put together from its fragments' decoded forms."""
    names = [tokens[i] + " " for i in run.ids.tolist()]
    edges = run.offsets.tolist()
    fragments = pa.array(["".join(names[a:b]) for a, b in zip(edges, edges[1:])], pa.large_string())
    data, offsets = text_buffers(fragments.take(pa.array(run.pieces)))
    bounds = offsets[run.bounds]
    # Every text but an empty one ends in a space too many.
    ends = np.maximum(bounds[1:] - 1, bounds[:-1])
    raw = data.tobytes()
    return pa.array([raw[a:b].decode() for a, b in zip(bounds[:-1].tolist(), ends.tolist())], pa.string())


def with_limit_flag(counts: DataFrame, limit: int = 512) -> DataFrame:
    """Add ``over_limit``: whether a text has more tokens than a model's context holds."""
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def with_digests(coded: DataFrame) -> DataFrame:
    """Replace ids and decoded text by their number and SHA-256 digests, to compare corpora without moving texts."""
    joined = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return (coded.withColumns({"n_tokens": F.size("ids").cast("bigint"), "ids_sha256": F.sha2(joined, 256),
                               "decoded_sha256": F.sha2("decoded", 256)})
            .drop("ids", "decoded"))
