"""Near-duplicate documents by MinHash with tensored banding, confirmed on full shingle sets.

Locality-sensitive hashing looks documents up in many tables, and plain banding
computes fresh minhashes for each. Here two small collections of bands are
computed, and every pair (one band of each) keys a table: ``bands`` squared
tables cost ``2 * bands`` bands of minhashes.

Large groups of copies never become all pairs. Documents with equal sets share
one representative. In each table bucket, every member is compared with one
hub, first the bucket's own, then that of the hub's whole component; connected
members are then done. Only pairs that share a bucket, still lie in different
components and could reach the similarity at all are compared one by one. That
last bound is exact: it follows from how much both share with the hub, and from
the shingles that a document shares with no other candidate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edstar.llm.columns import with_text_columns
from edstar.llm.components import components
from edstar.llm.shingles import mix, text_sets
from edstar.llm.storage import stored, stored_numbers

LONG = T.LongType()
SKETCH = T.StructType([T.StructField("n_shingles", LONG), T.StructField("set_1", LONG), T.StructField("set_2", LONG),
                       T.StructField("bands", T.ArrayType(LONG))])
SETS = T.StructType([T.StructField("shingles", T.ArrayType(LONG))])
# Ids this many or fewer (8 bytes each) are sent to every executor; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def sketches(docs: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """Per document: its set's size and 128-bit digest, and ``2 * bands`` bands of ``rows`` minhashes each."""
    n_hashes = 2 * bands * rows
    seeds = mix(np.arange(1, 2 * n_hashes + 1, dtype=np.uint64))
    flips, factors = seeds[:n_hashes], seeds[n_hashes:] | np.uint64(1)

    def compute(texts: pa.Array) -> Iterator[tuple[int, int, list[pa.Array]]]:
        for first, last, hashes, offsets in text_sets(texts, width):
            sizes = np.diff(offsets)
            full = np.flatnonzero(sizes)
            starts = offsets[:-1][full]
            digests = np.zeros((2, last - first), dtype=np.uint64)
            values = np.zeros((len(full), 2 * bands), dtype=np.uint64)
            if len(full):
                digests[0, full] = np.add.reduceat(hashes, starts)
                digests[1, full] = np.add.reduceat(mix(hashes ^ flips[0]), starts)
                for i in range(n_hashes):
                    value = (hashes ^ flips[i]) * factors[i]
                    low = np.minimum.reduceat((value ^ (value >> np.uint64(32))) * factors[i - 7], starts)
                    values[:, i // rows] = mix(values[:, i // rows] + low + np.uint64(i))
            lists = np.concatenate([[0], np.cumsum(np.where(sizes > 0, 2 * bands, 0))]).astype(np.int32)
            yield first, last, [pa.array(sizes), *(pa.array(d.view(np.int64)) for d in digests),
                                pa.ListArray.from_arrays(pa.array(lists), pa.array(values.ravel().view(np.int64)))]

    return with_text_columns(docs, "text", SKETCH, compute)


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    def compute(texts: pa.Array) -> Iterator[tuple[int, int, list[pa.Array]]]:
        for first, last, hashes, offsets in text_sets(texts, width):
            yield first, last, [pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)),
                                                         pa.array(hashes.view(np.int64)))]

    return with_text_columns(docs, "text", SETS, compute)


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``id`` is in ``ids``, a stored table of distinct longs."""
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return docs.join(ids, "id", "left_semi")


def buckets(bands: DataFrame, n_bands: int) -> DataFrame:
    """``(key, id)`` for every table bucket with two or more of the documents ``(id, bands)``."""
    single = bands.select("id", F.posexplode("bands").alias("band", "value"))
    shared = single.groupBy("band", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    # A table key can only repeat if both of its bands do.
    live = (single.join(shared, ["band", "value"]).groupBy("id")
            .agg(F.collect_list(F.struct("band", "value")).alias("live")))
    left = F.filter("live", lambda x: x["band"] < n_bands)
    right = F.filter("live", lambda x: x["band"] >= n_bands)
    keys = (live.select("id", F.explode(left).alias("l"), right.alias("right"))
            .select("id", "l", F.explode("right").alias("r"))
            .select("id", F.xxhash64("l.band", "l.value", "r.band", "r.value").alias("key"))
            # Both uses below read the same columns, so this one shuffle serves both.
            .repartition("key"))
    full = keys.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("key")
    return keys.join(full, "key").select("key", "id")


def could_link(a: str, b: str, percent: int, same_hub: Column | bool = False) -> Column:
    """Whether two documents can reach the similarity, from counts alone.

    ``a`` and ``b`` name structs with a set's size ``n``, its shingles ``alone``
    (in no other candidate) and those in ``common`` with a hub. With the
    ``same_hub``, two sets share at most the smaller common part, plus the
    smaller rest that is neither in the hub nor alone.
    """
    def least(of) -> Column:
        return F.least(of(a), of(b))

    loose = least(lambda x: F.col(f"{x}.n") - F.col(f"{x}.alone"))
    tight = (least(lambda x: F.col(f"{x}.common"))
             + least(lambda x: F.col(f"{x}.n") - F.col(f"{x}.alone") - F.col(f"{x}.common")))
    counted = F.col(f"{a}.common").isNotNull() & F.col(f"{b}.common").isNotNull()
    most = F.when(counted & same_hub, tight).otherwise(loose)
    return 100 * most >= percent * (F.col(f"{a}.n") + F.col(f"{b}.n") - most)


def measured(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) with the size of their full sets' intersection (``common``) and union (``total``)."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
    return (pairs.join(left, "a").join(right, "b")
            .select("a", "b", F.size(F.array_intersect("set_a", "set_b")).alias("common"),
                    (F.size("set_a") + F.size("set_b")).alias("sizes"))
            .select("a", "b", "common", (F.col("sizes") - F.col("common")).alias("total")))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 75,
                    bands: int = 12, rows: int = 2) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns ``key``, ``n_shingles``, ``component_id`` (the smallest key reachable
    over links, itself included) and ``kept`` (whether that is its own key).
    Two documents at exactly the default similarity share a table with
    probability 0.9999; more similar ones all but surely.

    Null, empty and blank texts have no shingles and link with nothing. Rows of
    equal texts always share a component. A row without a key joins the
    component of its equal texts, or stays alone with a null component, kept.
    Rows that share a key share its links. An empty table gives an empty result.
    """
    source = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).cast("string").alias("text"))
    sketch = stored(sketches(source, width, bands, rows))
    groups = stored_numbers(sketch.where("n_shingles > 0").groupBy("n_shingles", "set_1", "set_2")
                            .agg(F.min("id").alias("rep")), broadcast=True)
    members = (sketch.drop("bands").join(groups, ["n_shingles", "set_1", "set_2"], "left")
               .select("id", "n_shingles", F.coalesce("rep", "id").alias("rep")))
    reps = sketch.join(groups.select(F.col("rep").alias("id"), "n_shingles", "set_1", "set_2"),
                       ["id", "n_shingles", "set_1", "set_2"]).select("id", "bands").distinct()
    reps = stored_numbers(reps, F.size("bands") + 1)
    links = links_of(source, reps, buckets(reps, bands), width, percent)
    found = members.join(links.withColumnRenamed("id", "rep"), "rep", "left")
    component = F.coalesce("component", "rep")
    return found.select(F.col("id").alias(key), "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("id") == component, component.isNull()).alias("kept"))


def links_of(source: DataFrame, bands: DataFrame, shared: DataFrame, width: int, percent: int) -> DataFrame:
    """Components over confirmed links among documents that share a bucket: ``(id, component)``."""
    shared = stored_numbers(shared)
    candidates = stored_numbers(shared.select("id").distinct())
    sets = stored_numbers(shingle_sets(with_ids(source, candidates), width).distinct(), F.size("shingles") + 1)
    alone = (sets.select("id", F.explode("shingles").alias("s")).groupBy("s")
             .agg(F.min("id").alias("id"), F.max("id").alias("other")).where("id = other")
             .groupBy("id").agg(F.count(F.lit(1)).cast("int").alias("alone")))
    info = (sets.select("id", F.size("shingles").alias("n")).join(alone, "id", "left")
            .groupBy("id").agg(F.max("n").alias("n"), F.min(F.coalesce("alone", F.lit(0))).alias("alone"))
            .where(100 * (F.col("n") - F.col("alone")) >= percent * F.col("n"))
            .select("id", F.struct("n", "alone", F.lit(None).cast("int").alias("common")).alias("info")))
    info = stored_numbers(info, broadcast=True)
    members = shared.join(info, "id")
    # A hub has the smallest share of shingles of its own, so it is nearest to all others.
    lead = F.min(F.struct((F.col("info.alone") / F.col("info.n")).alias("own"), F.col("id"))).alias("lead")
    hubs = members.groupBy("key").agg(lead).select("key", F.col("lead.id").alias("hub"))
    placed = stored_numbers(members.join(hubs, "key"))
    near = 100 * F.col("common") >= percent * F.col("total")
    first = placed.join(info.select(F.col("id").alias("hub"), F.col("info").alias("hub_info")), "hub")
    pairs = stored_numbers(first.where("id <> hub").where(could_link("info", "hub_info", percent))
                           .select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct(), broadcast=True)
    links = stored_numbers(measured(pairs, sets).where(near).select("a", "b"))
    labels = components(links)
    # Buckets with members outside their hub's component go on, with the hub of that whole component.
    placed = stored_numbers(with_labels(placed, labels))
    # A bucket has one hub, and so one main component.
    open_keys = placed.where("component <> main").groupBy("key").agg(F.min("main").alias("main"))
    centres = stored_numbers(placed.groupBy(F.col("component").alias("main")).agg(lead)
                             .select("main", F.col("lead.id").alias("hub")), broadcast=True)
    # A large component has many members in few buckets, so its hub goes to the buckets first.
    placed = stored_numbers(placed.select("key", "id", "info")
                            .join(open_keys.join(centres, "main").select("key", "hub"), "key"))
    pairs = stored_numbers(placed.where("id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct(),
                           broadcast=True)
    rays = stored_numbers(measured(pairs, sets), broadcast=True)
    links = links.union(rays.where(near).select("a", "b"))
    labels = components(links)
    # What is left: members still outside, against all others in the bucket.
    counted = rays.select(F.col("a").alias("id"), F.col("b").alias("hub"), F.col("common").alias("shared"))
    common = F.when(F.col("id") == F.col("hub"), F.col("info.n")).otherwise(F.col("shared"))
    placed = stored_numbers(with_labels(placed.join(counted, ["id", "hub"], "left")
                                        .withColumn("info", F.col("info").withField("common", common)), labels))
    crowd = (placed.groupBy("id").agg(F.min(F.struct("hub", "info")).alias("by"), F.min("component").alias("component"),
                                      F.max(F.col("component") != F.col("main")).alias("outside")))
    rest = stored_numbers(unsettled(stored_numbers(crowd.join(bands, "id"), F.size("bands") + 8), percent), broadcast=True)
    more = stored_numbers(measured(rest, sets).where(near).select("a", "b"))
    return labels if more.isEmpty() else components(links.union(more))


def unsettled(crowd: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that share a table bucket, lie in different components and could still link; each pair once.

    Documents meet on equal left bands; the pair is taken at the first of them,
    and only if some right band is equal too.
    """
    half = F.size("bands") / 2
    sides = crowd.select("id", "by", "component", "outside", F.slice("bands", F.lit(1), half.cast("int")).alias("left"),
                         F.slice("bands", half.cast("int") + 1, half.cast("int")).alias("right"))
    rows = sides.select("*", F.posexplode("left").alias("band", "value"))
    a, b = rows.where("outside").alias("a"), rows.alias("b")

    def first_equal(side: str) -> Column:
        return F.array_position(F.zip_with(f"a.{side}", f"b.{side}", lambda x, y: x == y), True)

    return (a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.value") == F.col("b.value"))
                   & (F.col("a.component") != F.col("b.component"))
                   & (~F.col("b.outside") | (F.col("a.id") < F.col("b.id")))
                   & could_link("a.by.info", "b.by.info", percent, F.col("a.by.hub") == F.col("b.by.hub"))
                   & (first_equal("left") == F.col("a.band") + 1) & (first_equal("right") > 0))
            .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")))


def with_labels(placed: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the ``component`` of each bucket member and that of its hub (``main``)."""
    of_hub = labels.select(F.col("id").alias("hub"), F.col("component").alias("main"))
    return (placed.join(labels, "id", "left").join(of_hub, "hub", "left")
            .select("key", "id", "hub", "info", F.coalesce("component", "id").alias("component"),
                    F.coalesce("main", "hub").alias("main")))
