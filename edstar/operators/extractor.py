"""A hook for running a text extractor, such as a pretrained clinical entity model, over notes.

The extractor is built once per partition by a caller's factory and applied
to Arrow batches of notes with ``mapInPandas``, so a heavy model is loaded once
per task rather than once per row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

Extractor = Callable[[str], "str | None"]
ExtractorFactory = Callable[[], Extractor]


def apply_extractor(notes: DataFrame, factory: ExtractorFactory, text_col: str = "note_text",
                    out_col: str = "primary_disorder") -> DataFrame:
    """Add ``out_col`` computed by the extractor the factory builds, once per partition."""
    schema = f"{', '.join(f'`{n}` {t}' for n, t in notes.dtypes)}, `{out_col}` string"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        extract = factory()
        for pdf in batches:
            pdf[out_col] = [extract(t) if isinstance(t, str) else None for t in pdf[text_col]]
            yield pdf

    return notes.mapInPandas(run, schema)
