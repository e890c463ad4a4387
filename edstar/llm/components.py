"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edstar.llm.storage import stored_numbers


def components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``edges`` (a, b): the smallest id that it reaches.

    Each round an id takes the smallest label among its neighbours, then its
    label's own label, so a chain needs rounds in the order of its length's
    logarithm. Labels and edges stay distributed and are stored between rounds.
    """
    ways = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    both = stored_numbers(edges.where("a <> b").select(ways.alias("way")).select("way.a", "way.b"))
    labels = stored_numbers(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("b"))
                            .select("id", F.least("id", "b").alias("label")), broadcast=True)
    while True:
        near = (both.join(labels, both.b == labels.id).groupBy(F.col("a").alias("id"))
                .agg(F.min("label").alias("near")))
        step = labels.join(near, "id").select("id", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        parents = labels.select(F.col("id").alias("label"), F.col("label").alias("parent"))
        step = stored_numbers(step.join(parents, "label", "left")
                              .select("id", "old", F.least("label", F.coalesce("parent", "label")).alias("label")),
                              broadcast=True)
        labels = step.select("id", "label")
        if step.where("label < old").isEmpty():
            return labels.select("id", F.col("label").alias("component"))
