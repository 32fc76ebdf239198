"""Exact Jaccard join of documents over word n-grams, by partitioning the universe of n-grams.

Two sets of similarity ``t`` that lie in one size band differ in at most ``H`` n-grams.  All n-grams are
hashed into segments; with more than ``H`` segments, two similar sets agree on the whole of at least one,
so equal subsets of a segment are the only pairs to compare.  Where subsets are so small that unrelated
documents would share them, a band instead takes half as many segments, each allowed one difference:
a set then also indexes every subset with one n-gram deleted.  :func:`allocate` picks the cheaper way for
each band from its number of documents.  Every candidate is verified on the full sets.

Sets are kept as 64-bit hashes of n-grams.  Documents with equal sets form one class and are compared
once; large groups of copies therefore cost no more than single documents.

Words are runs without ASCII white space, A-Z lower-cased.  A text with fewer than ``n`` words is one
n-gram; null and empty texts have an empty set and are linked with nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import texts
from marquee.llm.linking import shared_buckets, similar_groups
from marquee.sources.snapshots import materialize, scratch, with_row_keys
from marquee.sources.tables import table_path

BAND_GROWTH = 1.25
# Assumed chance that an unrelated document holds a given n-gram; only costs depend on it, not results.
SHARED_CHANCE = 0.1
# Unrelated documents hardly ever share n-grams of so many words, so none are expected to meet by chance.
RARELY_SHARED = 5
FILTER_BITS = 22
# The index is built in so many parts, one after the other, and only buckets with several members are kept of each.
INDEX_PARTS = 4
_SPAN = np.uint64(32)


@dataclass(frozen=True)
class Band:
    """How sets of one size band are indexed: segments, empty ones tolerated, and whether one deletion is allowed."""

    segments: int
    spare: int
    deletions: bool


def band_limits(largest: int) -> list[int]:
    """Upper size limits of the bands up to ``largest``."""
    limits = [4]
    while limits[-1] < largest:
        limits.append(max(limits[-1] + 1, int(limits[-1] * BAND_GROWTH)))
    return limits


def allocate(low: int, high: int, documents: int, percent: int) -> Band:
    """The cheaper index for sets of ``low`` to ``high`` n-grams: signatures plus expected chance meetings."""
    differences = (100 - percent) * high // percent

    def spare(segments: int) -> int:
        empty = segments * math.exp(-low / segments) if segments > 1 else 0
        return math.ceil(4 * empty) if empty > 0.02 else 0

    plain = differences + 1
    plain += spare(plain)
    halved = (differences + 2) // 2
    halved += 2 * spare(halved)
    chance = lambda size: documents * SHARED_CHANCE ** size
    size = low / plain
    plain_cost = plain * (1 + chance(size))
    size = low / halved
    halved_cost = halved * (1 + size + chance(size) + size * chance(size - 1))
    if halved_cost < plain_cost:
        return Band(halved, spare((differences + 2) // 2), True)
    return Band(plain, spare(differences + 1), False)


def size_bands(limits: list[int], counts: dict[int, int], n: int, percent: int) -> list[Band]:
    """The index of every size band, given the number of classes in each."""
    met = counts if n < RARELY_SHARED else {}
    return [allocate(low + 1, high, met.get(i, 0) + met.get(i + 1, 0), percent)
            for i, (low, high) in enumerate(zip([0, *limits], limits))]


def _sets(column: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct n-gram hashes) of every text."""
    inside, codes = texts.not_space(), texts.lower_ascii()
    for first, data, offsets in texts.slices(column):
        w = texts.words(data, offsets, inside, codes)
        ends = np.cumsum(w.counts)
        found = texts.grams(w.hashes, n)
        for i, (end, count) in enumerate(zip(ends, w.counts, strict=True)):
            begin = end - count
            if count >= n:
                yield first + i, np.unique(found[begin:end - n + 1])
            else:
                yield first + i, texts.grams(w.hashes[begin:end], int(count)) if count else np.zeros(0, np.uint64)


def _class_of(items: np.ndarray) -> int:
    """One hash for the whole set; equal sets share it."""
    return int((texts.mix(texts.mix(items).sum(keepdims=True) + np.uint64(len(items))))[0].view(np.int64))


def _signatures(items: np.ndarray, number: int, band: Band) -> np.ndarray:
    """Bucket hashes of one set in one band."""
    segment = ((items >> _SPAN) * np.uint64(band.segments)) >> _SPAN  # sorted, as the items are
    starts = np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]]))
    spread = texts.mix(items)
    sums, own = np.add.reduceat(spread, starts), segment[starts]
    if band.deletions:
        sizes = np.diff(np.append(starts, len(items)))
        sums, own = np.concatenate([sums, np.repeat(sums, sizes) - spread]), np.concatenate([own, segment])
    if band.segments - len(starts) > band.spare:
        empty = np.setdiff1d(np.arange(band.segments, dtype=np.uint64), segment[starts])
        sums, own = np.concatenate([sums, np.zeros(len(empty), np.uint64)]), np.concatenate([own, empty])
    return texts.mix(sums + texts.mix((own << np.uint64(8)) + np.uint64(number)))


def ngram_classes(docs: DataFrame, n: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, size, node) of every document: the size of its set and the class of equal sets it belongs to."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(items), _class_of(items)) for _, items in _sets(batch.column(1), n)]
            sizes, nodes = np.array(rows, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(nodes)], ["id", "size", "node"])

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")) \
        .mapInArrow(hashed, "id long, size long, node long")


def _members(docs: DataFrame, n: int, percent: int, limits: list[int], bands: list[Band], part: int = 0, parts: int = 1) -> DataFrame:
    """(bucket, node) of every class, in its own band and in all lower ones where a smaller partner may lie.

    With several ``parts``, only the buckets whose hashes belong to ``part``.
    """
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task are indexed once
        for batch in batches:
            buckets, nodes, waiting = [], [], 0
            for _, items in _sets(batch.column(0), n):
                if not len(items) or (node := _class_of(items)) in seen:
                    continue
                seen.add(node)
                band = int(np.searchsorted(limits, len(items)))
                numbers = [band, *(b for b in range(band) if 100 * limits[b] >= percent * len(items))]
                for number in numbers:
                    found = _signatures(items, number, bands[number])
                    buckets.append(found[found % np.uint64(parts) == part] if parts > 1 else found)
                    nodes.append(np.full(len(buckets[-1]), node))
                    waiting += len(buckets[-1])
                if waiting > 200_000:
                    yield _pairs(buckets, nodes)
                    buckets, nodes, waiting = [], [], 0
            if buckets:
                yield _pairs(buckets, nodes)

    def _pairs(buckets: list, nodes: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(buckets).view(np.int64)),
                                           pa.array(np.concatenate(nodes))], ["bucket", "node"])

    return docs.select("text").mapInArrow(signed, "bucket long, node long")


def _sets_of(docs: DataFrame, n: int, wanted: DataFrame) -> DataFrame:
    """(node, items) of the wanted classes.  A bitmap of fixed size spares most other sets the way to the join."""
    spots = wanted.select(F.shiftrightunsigned("node", 64 - FILTER_BITS).alias("spot")).distinct().toPandas()["spot"]
    allowed = np.zeros(1 << FILTER_BITS, bool)
    allowed[spots.to_numpy(np.int64)] = True

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, items in _sets(batch.column(0), n):
                node = _class_of(items)
                if len(items) and node not in seen and allowed[(node & ((1 << 64) - 1)) >> (64 - FILTER_BITS)]:
                    seen.add(node)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([node]), pa.ListArray.from_arrays(pa.array([0, len(items)], pa.int32()),
                                                                    pa.array(items.view(np.int64)))], ["node", "items"])

    return docs.select("text").mapInArrow(listed, "node long, items array<long>") \
        .join(wanted, "node", "left_semi").dropDuplicates(["node"])


def jaccard_groups(docs: DataFrame, n: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    A link joins two documents whose sets of ``n``-grams have a similarity of at least ``percent`` / 100.
    Rows with a null id take part; a group of only such rows has no component id.
    """
    with scratch(docs.sparkSession):
        return materialize(_groups(docs, n, percent, key, text), "document-groups", keep=True)


def _groups(docs: DataFrame, n: int, percent: int, key: str, text: str) -> DataFrame:
    docs = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    classes = materialize(ngram_classes(docs, n, "id"), "ngram-classes")
    largest = classes.agg(F.max("size")).first()[0] or 1
    limits = band_limits(largest)
    band = F.lit(0)
    for limit in limits[:-1]:
        band = band + (F.col("size") > limit).cast("int")
    counts = dict(classes.where("size > 0").select("node", band.alias("band")).distinct().groupBy("band").count().collect())
    bands = size_bands(limits, counts, n, percent)
    parts = [materialize(shared_buckets(_members(docs, n, percent, limits, bands, part, INDEX_PARTS)), "shared-buckets")
             for part in range(INDEX_PARTS)]
    groups = similar_groups(reduce(DataFrame.unionAll, parts), lambda nodes: _sets_of(docs, n, nodes), percent)
    first = classes.where("size > 0").groupBy("node").agg(F.min("id").alias("first"))
    placed = materialize(first.join(groups, "node", "left").select(
        "node", "first", F.coalesce("component", "node").alias("component")), "placed-classes")
    least = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    known = placed.join(least, "component").select("node", "component_id")
    empty: Column = F.col("size") == 0
    return (classes.where(~empty).join(known, "node").select("id", F.col("size").alias("n_shingles"), "component_id")
            .unionAll(classes.where(empty).select("id", F.col("size"), "id")))


def keep_one_of_each(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group, with all its columns: the one of the smallest id; rows without an id come last."""
    keyed = with_row_keys(docs, "_row_key")
    with scratch(docs.sparkSession):
        groups = jaccard_groups(keyed, n, percent, "_row_key").select(F.col("id").alias("_row_key"), "component_id")
        groups = materialize(groups.join(keyed.select("_row_key", "doc_id"), "_row_key"), "grouped-rows")
        first = groups.groupBy("component_id").agg(
            F.min(F.struct(F.col("doc_id").isNull().alias("late"), "doc_id", "_row_key")).alias("first"))
        copies = materialize(groups.join(first.select("first._row_key"), "_row_key", "left_anti").select("_row_key"), "copies", keep=True)
    return keyed.join(copies, "_row_key", "left_anti").select(docs.columns)


def ngram_join_job(spark: SparkSession, source: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 90 percent alike."""
    docs = spark.read.parquet(table_path(source, "documents"))
    return jaccard_groups(docs, 3, 90).withColumnRenamed("id", "doc_id")
