"""Benchmark decontamination by winnowed fingerprints.

A document word is *hit* when it lies inside an occurrence of a benchmark window: ``WINDOW``
consecutive words of an item, or the whole item when it has fewer.  Both sides hash every
``GRAM`` consecutive words and keep the minimum of each run of ``WINDOW - GRAM + 1`` such hashes
(winnowing).  Equal windows keep equal minima, so any shared window shares a fingerprint; each
fingerprint carries the words around it and is extended to the windows that contain it, which
are compared word by word.  Items shorter than a window are looked up as whole word sequences.

Only the fingerprints that can meet a benchmark item leave the documents: their hashes are
tested against a bitmap of ``FILTER_BITS`` bits, whose size does not depend on the benchmark.
The join itself is an ordinary shuffle join, so a large benchmark only makes the bitmap less
selective.

Null and empty texts have no words and no hits.  Rows that repeat a document id are judged one
by one.  Columns other than the id and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm import texts
from marquee.sources.snapshots import materialize, with_row_keys
from marquee.sources.tables import table_path

WINDOW = 10
GRAM = 5
FILTER_BITS = 22

_MARKS = "row long, id long, words long, length int, hash long, at int, around array<long>"


def _minima(hashes: np.ndarray, run: int) -> np.ndarray:
    """Flags of hashes that are the minimum of at least one run of ``run`` consecutive ones."""
    if len(hashes) < run:
        return np.zeros(len(hashes), bool)
    low = np.lib.stride_tricks.sliding_window_view(hashes, run).min(axis=1)
    padded = np.concatenate([np.zeros(run - 1, np.uint64), low, np.zeros(run - 1, np.uint64)])
    return np.lib.stride_tricks.sliding_window_view(padded, run).max(axis=1) == hashes


def _spot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _fingerprints(w: texts.Words, lengths: list[int], allowed: np.ndarray | None):
    """(length, hash, word position in the slice, surrounding word hashes) of one slice, per window length."""
    before = WINDOW - GRAM
    for length in lengths:
        size = GRAM if length == WINDOW else length
        found = texts.grams(w.hashes, size, seed=length)
        if not len(found):
            continue
        take = w.doc[:len(found)] == w.doc[size - 1:]
        if allowed is not None:
            take &= allowed[_spot(found)]
        if length == WINDOW:
            take &= _minima(found, before + 1)
        at = np.flatnonzero(take)
        if not len(at):
            continue
        first, width = (-before, WINDOW + before) if length == WINDOW else (0, length)
        spots = at[:, None] + np.arange(first, first + width)
        inside = np.clip(spots, 0, len(w.hashes) - 1)
        same = (spots == inside) & (w.doc[inside] == w.doc[at][:, None])
        yield length, found[at], at, np.where(same, w.hashes[inside], np.uint64(0)), width


def _mark(batches: Iterator[pa.RecordBatch], lengths: list[int], allowed: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """One row per text with its word count, and one per fingerprint that passes the bitmap."""
    inside, codes = texts.alphanumeric(), texts.lower_ascii()
    names = [c.split(" ")[0] for c in _MARKS.split(", ")]
    row = TaskContext.get().partitionId() << 33
    for batch in batches:
        ids = batch.column(0)
        for first, data, offsets in texts.slices(batch.column(1)):
            w = texts.words(data, offsets, inside, codes)
            n = len(offsets) - 1
            rows = np.arange(row, row + n)
            row += n
            none = pa.nulls(n, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows), ids.slice(first, n), pa.array(w.counts), pa.nulls(n, pa.int32()), none,
                 pa.nulls(n, pa.int32()), pa.nulls(n, pa.list_(pa.int64()))], names)
            begins = np.concatenate([[0], np.cumsum(w.counts)])
            for length, found, at, around, width in _fingerprints(w, lengths, allowed):
                doc, m = w.doc[at], len(at)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[doc]), ids.take(pa.array(doc + first)), pa.nulls(m, pa.int64()),
                     pa.array(np.full(m, length, np.int32)), pa.array(found.view(np.int64)),
                     pa.array((at - begins[doc]).astype(np.int32)),
                     pa.ListArray.from_arrays(pa.array(np.arange(0, (m + 1) * width, width, dtype=np.int32)),
                                              pa.array(around.reshape(-1).view(np.int64)))], names)


def _marks(df: DataFrame, id_column: str, text_column: str, lengths: list[int], allowed=None) -> DataFrame:
    return df.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")) \
        .mapInArrow(lambda batches: _mark(batches, lengths, allowed), _MARKS)


def find_contamination(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", doc_text: str = "text",
                       item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Per document: its words, the words inside benchmark windows, and the items these come from.

    Returns ``id``, ``n_words``, ``n_hit`` and ``item_ids`` (sorted as strings; empty when clean).
    """
    sizes = materialize(_marks(items, item_id, item_text, []), "item-sizes")
    short = [r[0] for r in sizes.where((F.col("words") > 0) & (F.col("words") < WINDOW)).select("words").distinct().collect()]
    lengths = [WINDOW, *sorted(short)]
    known = materialize(
        _marks(items, item_id, item_text, lengths).where("length is not null")
        .join(sizes.select("row", F.col("words").alias("size")), "row")
        .where(F.col("length") == F.least(F.col("size"), F.lit(WINDOW)))
        .select(F.coalesce(F.col("id").cast("string"), F.lit("")).alias("item"), "length", "hash", "around").distinct(),
        "item-fingerprints")
    # At most 2**FILTER_BITS small integers, however large the benchmark is.
    spots = known.select(F.shiftrightunsigned("hash", 64 - FILTER_BITS).alias("spot")).distinct().toPandas()["spot"]
    allowed = np.zeros(1 << FILTER_BITS, bool)
    allowed[spots.to_numpy(np.int64)] = True

    marks = materialize(_marks(docs, doc_id, doc_text, lengths, allowed), "document-fingerprints")
    doc_marks = marks.where("length is not null").select("row", "length", "hash", "at", "around")
    # The windows around a fingerprint start up to WINDOW - GRAM words before it.
    starts = F.expr(f"""
        CASE WHEN length < {WINDOW} THEN IF(around = item_around, array(0), array())
        ELSE filter(sequence(0, {WINDOW - GRAM}), o ->
            slice(around, o + 1, {WINDOW}) = slice(item_around, o + 1, {WINDOW})
            AND NOT array_contains(slice(around, o + 1, {WINDOW}), 0L)) END""")
    hits = (doc_marks.join(known.withColumnRenamed("around", "item_around"), ["length", "hash"])
            .withColumn("starts", starts).where(F.size("starts") > 0)
            .withColumn("offset", F.when(F.col("length") < WINDOW, 0).otherwise(GRAM - WINDOW))
            .select("row", "item", (F.col("at") + F.col("offset") + F.array_min("starts")).alias("begin"),
                    (F.col("at") + F.col("offset") + F.array_max("starts") + F.col("length")).alias("end")))
    hits = materialize(hits, "benchmark-hits")
    order = Window.partitionBy("row").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = (hits.select("row", "begin", "end").distinct()
               .withColumn("reached", F.coalesce(F.max("end").over(order), F.lit(0)))
               .groupBy("row").agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("begin", "reached"))).alias("n_hit")))
    named = hits.groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("item_ids"))
    return (marks.where("length is null").join(covered, "row", "left").join(named, "row", "left")
            .select("id", F.col("words").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents without any benchmark window, with all their columns; each row is judged by itself."""
    keyed = with_row_keys(docs, "_row_key")
    found = find_contamination(keyed, items, "_row_key").where("n_hit > 0").select(F.col("id").alias("_row_key"))
    return keyed.join(found, "_row_key", "left_anti").select(docs.columns)


def contamination_job(spark: SparkSession, source: str) -> DataFrame:
    """Contamination of every document by the benchmark table."""
    docs = spark.read.parquet(table_path(source, "documents"))
    items = spark.read.parquet(table_path(source, "benchmark"))
    found = find_contamination(docs, items)
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
