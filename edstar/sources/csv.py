"""CSV extracts: every file is read by its own header, and values survive to the character."""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def csv_scan(spark: SparkSession, path: str, infer: bool = False, multiline: bool = True,
             null_values: tuple[str, ...] = ()) -> DataFrame:
    """Read an extract: a CSV file, or a folder of them, each with a header row.

    Columns are bound by name: each file may order them its own way, and a column
    that a file lacks is NULL there. Names become lower case. Values stay text
    unless ``infer`` is set, since staging types them explicitly; white space,
    quotes, backslashes and line breaks inside quoted values are kept, and empty
    values are NULL. Only in files whose rows end in CR LF, a CR LF inside a value
    becomes LF. ``null_values`` lists extra markers read as NULL.

    A file that may hold line breaks inside values is read by one task, so land a
    large extract as several files. With ``multiline`` off, files are split across
    tasks, and a value with a line break stops the scan instead of becoming two
    rows.
    """
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file in spark.read.text(path).inputFiles():
        name, header = file_header(spark, file)
        if header:
            by_header.setdefault(header, []).append(name)
    if not by_header:
        raise ValueError(f"no CSV header in {path}")
    reader = (spark.read.option("header", True).option("escape", '"').option("multiLine", multiline)
              .option("inferSchema", infer).option("mode", "FAILFAST").option("maxCharsPerColumn", -1))
    parts = []
    for header, files in by_header.items():
        if not infer:
            reader = reader.schema(", ".join(f"`{c.replace('`', '``')}` string" for c in lowered(header)))
        part = reader.csv(files)
        parts.append(part.toDF(*lowered(header)))
    df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    markers = ["", *null_values]
    texts = {c: F.when(~F.col(f"`{c}`").isin(markers), F.col(f"`{c}`")) for c, kind in df.dtypes if kind == "string"}
    return df.select(*(texts[c].alias(c) if c in texts else F.col(f"`{c}`") for c in df.columns))


def file_header(spark: SparkSession, uri: str) -> tuple[str, tuple[str, ...]]:
    """The path of a file and the column names in its first line; an empty file has none."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).open(path)
    try:
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()
    return path.toString(), tuple(next(csv.reader([(line or "").removeprefix("﻿")]), ()))


def lowered(names: tuple[str, ...]) -> list[str]:
    """Lower-case column names, refusing names that collide once lowered."""
    out = [c.lower() for c in names]
    if len(set(out)) != len(out):
        raise ValueError(f"columns collide once lower-cased: {sorted({c for c in out if out.count(c) > 1})}")
    return out
