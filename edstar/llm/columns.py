"""Adding columns that Arrow functions compute from a text column."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def free_memory() -> None:
    """Return freed memory to the system; Python workers outlive their tasks and would keep it from the next stage."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


Compute = Callable[[pa.Array], Iterator[tuple[int, int, list[pa.Array]]]]


def with_text_columns(df: DataFrame, text: str, added: T.StructType, compute: Compute | None = None,
                      prepare: Callable[[], Compute] | None = None) -> DataFrame:
    """``df`` without ``text``, plus the columns that ``compute`` gives for runs of texts.

    ``compute`` yields the first and last index of a run and its new columns.
    ``prepare`` may make it instead, once in each task that has rows; what it holds
    is freed with the task. An input column named like a new one is replaced.
    """
    taken = {f.name.lower() for f in added} | {text.lower()}
    kept = [c for c in df.columns if c.lower() not in taken]
    source = df.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{text}`").cast("string").alias("__text"))
    schema = T.StructType([*source.schema.fields[:-1], *added.fields])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = compute
        for batch in batches:
            work = work or prepare()
            for first, last, arrays in work(batch.column(len(names) - len(added))):
                others = [batch.column(i).slice(first, last - first) for i in range(len(names) - len(added))]
                yield pa.RecordBatch.from_arrays([*others, *arrays], names=names)
        work = None
        free_memory()

    return source.mapInArrow(run, schema)
