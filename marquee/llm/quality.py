"""Quality classifier: logistic regression over hashed word n-grams, trained with FTRL-proximal.

A text's features are its tokens and pairs of neighbouring tokens, hashed into ``2**FEATURE_BITS``
slots; tokens are runs of letters and digits and runs of punctuation.  A feature's value is its
share of all features of the text, so the score is a sparse dot product whatever the length.

The model is fitted on at most ``MAX_EXAMPLES`` labelled texts, picked by a hash of their id; the
fit is one task of bounded size, and its weights (a fixed number of floats) are sent to all tasks
that score.  Every text is scored whole.

Null and empty texts have no features and get the score of the intercept.  Without labelled texts
of both classes nothing is known against any text, and all score 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import texts
from marquee.sources.tables import table_path

FEATURE_BITS = 18
MAX_EXAMPLES = 20_000
EPOCHS = 3
KEEP_FROM = 0.7
# The pair feature of any token that follows itself, so that stuttering is one feature for all words.
REPEATED = 0x5EED5EED5EED5EED
# FTRL-proximal: learning rate, its smoothing, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.01, 0.1
SCALE = 20.0


def _token_classes() -> np.ndarray:
    classes = texts.alphanumeric().astype(np.uint8)
    classes[(classes == 0) & texts.not_space()] = 2
    return classes


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature slot and document of every token and token pair of a slice, and their number per document."""
    w = texts.words(data, offsets, _token_classes(), texts._BYTE_CODES)
    pairs = texts.grams(w.hashes, 2)
    same = w.doc[:len(pairs)] == w.doc[1:] if len(pairs) else np.zeros(0, bool)
    pairs[w.hashes[:-1] == w.hashes[1:]] = np.uint64(REPEATED)
    slots = np.concatenate([w.hashes, pairs[same]]) >> np.uint64(64 - FEATURE_BITS)
    docs = np.concatenate([w.doc, w.doc[:len(pairs)][same]])
    return slots.astype(np.int64), docs, np.bincount(docs, minlength=len(offsets) - 1)


def _sparse_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct feature slots and their values for each labelled text."""
    for batch in batches:
        for first, data, offsets in texts.slices(batch.column("text")):
            slots, docs, counts = _features(data, offsets)
            keys, times = np.unique((docs << FEATURE_BITS) | slots, return_counts=True)
            doc = keys >> FEATURE_BITS
            ends = np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=len(counts)))]).astype(np.int32)
            values = SCALE * times / counts[doc]
            n = len(counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("label").slice(first, n), batch.column("mix").slice(first, n),
                 pa.ListArray.from_arrays(ends, pa.array((keys & ((1 << FEATURE_BITS) - 1)).astype(np.int32))),
                 pa.ListArray.from_arrays(ends, pa.array(values.astype(np.float32)))], ["label", "mix", "slots", "values"])


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int, epochs: int = EPOCHS) -> np.ndarray:
    """Weights after ``epochs`` passes of FTRL-proximal; slot ``size`` is the intercept."""
    z, n, w = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    for _ in range(epochs):
        for (slots, values), label in zip(rows, labels, strict=True):
            at, x = np.append(slots, size), np.append(values, 1.0)
            weight = w[at]
            gradient = (1 / (1 + np.exp(-np.clip(weight @ x, -35, 35))) - label) * x
            before = n[at]
            after = before + gradient ** 2
            z[at] += gradient - (np.sqrt(after) - np.sqrt(before)) / ALPHA * weight
            n[at] = after
            zs = z[at]
            w[at] = np.where(np.abs(zs) <= L1, 0, (np.sign(zs) * L1 - zs) / ((BETA + np.sqrt(after)) / ALPHA + L2))
    return w


def _fit_group(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("mix")
    labels = group["label"].to_numpy(np.float64)
    if len(np.unique(labels)) < 2:
        return pd.DataFrame({"weights": [None]})
    rows = list(zip(group["slots"], group["values"], strict=True))
    return pd.DataFrame({"weights": [fit_ftrl(rows, labels, 1 << FEATURE_BITS).astype(np.float32)]})


def train_quality(docs: DataFrame, labels: DataFrame, use: Column, max_examples: int = MAX_EXAMPLES) -> np.ndarray | None:
    """Weights learned from ``labels.quality`` of the rows that ``use`` admits, or None without both classes."""
    known = labels.where("doc_id is not null and quality in (0, 1)").where(use) \
        .groupBy("doc_id").agg(F.min("quality").alias("label"))
    known = known.withColumn("mix", F.xxhash64("doc_id"))
    share = min(1.0, max_examples / max(1, known.count()))
    picked = known.where(F.pmod("mix", F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = (docs.select("doc_id", "text").join(picked, "doc_id").select("text", F.col("label").cast("int"), "mix")
            .mapInArrow(_sparse_rows, "label int, mix long, slots array<int>, values array<float>"))
    fitted = rows.groupBy(F.lit("all")).applyInPandas(_fit_group, "weights array<float>").collect()
    return np.array(fitted[0][0], np.float32) if fitted and fitted[0][0] else None


def score_quality(docs: DataFrame, weights: np.ndarray | None, name: str = "score") -> DataFrame:
    """``docs`` with a last column ``name``: how likely each text is of quality 1, from 0 to 1."""
    if weights is None:
        return docs.withColumn(name, F.lit(1.0))
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = shared.value.astype(np.float64)
        for batch in batches:
            found = [np.zeros(0)]
            for _, data, offsets in texts.slices(batch.column("text")):
                slots, doc, counts = _features(data, offsets)
                total = np.bincount(doc, weight[slots], len(counts)) * SCALE / np.maximum(counts, 1) + weight[-1]
                found.append(1 / (1 + np.exp(-np.clip(total, -35, 35))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(found))], [*batch.schema.names, name])

    return docs.mapInArrow(scored, docs.select("*", F.lit(0.5).alias(name)).schema)


def _held_out(doc_id: str = "doc_id") -> Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def quality_job(spark: SparkSession, source: str) -> DataFrame:
    """Quality score of every document; a quarter of the ids is never learned from."""
    docs = spark.read.parquet(table_path(source, "documents"))
    weights = train_quality(docs, spark.read.parquet(table_path(source, "labels")), ~_held_out())
    return score_quality(docs.select("doc_id", "text"), weights).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score at least ``KEEP_FROM``, with all their columns."""
    weights = train_quality(docs, labels, ~_held_out())
    name = "_quality"
    while name in docs.columns:
        name += "_"
    return score_quality(docs, weights, name).where(F.col(name) >= KEEP_FROM).select(docs.columns)
