"""Ranked lexical search without an index: documents are scanned for the query items' terms.

Terms are runs of ASCII letters and digits and of characters outside ASCII, with A-Z lower-cased.  All
terms of the items go into one Aho-Corasick automaton, each between two spaces; a text whose other
characters have been turned into spaces then yields exactly its whole terms, in one pass and without
being cut into words.  A first scan counts documents, their lengths and how many hold each term; a
second one scores every document for every item as a product of term weights and keeps the best of
each item per task, which Spark ranks over all tasks.

A term's weight is ``floor(1000 ln((2N + 2) / (2 df + 1)))`` for N documents with a term at all, df of them
with this one.  A document of n terms, L terms standing in all documents, has ``m = 25 + 75 n N / L`` and
scores ``weight * (10^9 tf / (1000 tf + 8 m))`` per term of the item, repeats included (BM25 in whole numbers).

The automaton is sent to every task, so items are taken in blocks of about ``BLOCK_BYTES`` of text, each
with its own two scans; one longer item is a block of its own.

Null and empty texts have no terms: such documents are never found and such items find nothing.  Every
row of the items is a query by itself, also where ids repeat or are null.  Documents with equal scores
rank by id, nulls last.  Columns other than id and text are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, reduce
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm import texts
from marquee.sources.snapshots import materialize, with_row_keys
from marquee.sources.tables import table_path

TOP = 10
BLOCK_BYTES = 1 << 16
ROWS_AT_ONCE = 256
_DOCUMENTS, _TERMS = -1, -2


def _plain() -> bytes:
    """Translation of bytes: A-Z to lower case, everything that is no part of a term to a space."""
    codes = np.where(texts.alphanumeric(), np.arange(256), 0x20)
    codes[ord("A"):ord("Z") + 1] += 32
    return codes.astype(np.uint8).tobytes()


_PLAIN = _plain()


def item_terms(text: str | None) -> list[str]:
    """Terms of a query text, as UTF-8 bytes read as Latin-1."""
    return (text or "").encode().translate(_PLAIN).decode("latin-1").split()


@lru_cache(maxsize=2)
def _automaton(terms: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for i, term in enumerate(terms):
        found.add_word(f" {term} ", i)
    found.make_automaton()
    return found


def _scan(column: pa.Array, terms: tuple[str, ...]) -> Iterator[tuple[int, np.ndarray, list[Counter]]]:
    """(first row, terms per text, occurrences of each searched term) for runs of texts."""
    automaton, second = _automaton(terms), itemgetter(1)
    for first, data, offsets in texts.slices(column):
        plain = data.tobytes().translate(_PLAIN)
        for low in range(0, len(offsets) - 1, ROWS_AT_ONCE):
            ends = offsets[low:low + ROWS_AT_ONCE + 1].tolist()
            found, sizes = [], []
            for a, b in zip(ends, ends[1:]):
                text = f" {plain[a:b].decode('latin-1')} "
                found.append(Counter(map(second, automaton.iter(text))))
                inside = np.frombuffer(text.encode("latin-1"), np.uint8) != 0x20
                sizes.append(np.count_nonzero(inside[1:] & ~inside[:-1]))
            yield first + low, np.array(sizes, np.int64), found


def _count(batches: Iterator[pa.RecordBatch], terms: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    """How many documents hold each term; documents and terms in all."""
    holding, documents, length = np.zeros(len(terms), np.int64), 0, 0
    for batch in batches:
        for _, sizes, found in _scan(batch.column(1), terms):
            documents += np.count_nonzero(sizes)
            length += int(sizes.sum())
            for counts in found:
                holding[list(counts)] += 1
    at = np.append(np.flatnonzero(holding), [_DOCUMENTS, _TERMS])
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(np.append(holding[at[:-2]], [documents, length]))], ["term", "n"])


class _Best:
    """The best ``TOP`` documents of every item so far."""

    def __init__(self, items: int) -> None:
        none = np.zeros(0, np.int64)
        self.item, self.score, self.doc, self.unnamed = none, none, none, none
        self.least = np.ones(items, np.int64)

    def add(self, scores: np.ndarray, docs: np.ndarray, unnamed: np.ndarray) -> None:
        row, item = np.nonzero(scores >= self.least)
        if not len(row):
            return
        columns = [np.append(old, new) for old, new in (
            (self.item, item), (self.score, scores[row, item]), (self.doc, docs[row]), (self.unnamed, unnamed[row]))]
        order = np.lexsort((columns[2], columns[3], -columns[1], columns[0]))
        columns = [c[order] for c in columns]
        starts = np.searchsorted(columns[0], columns[0])
        place = np.arange(len(order)) - starts
        last = columns[0][place == TOP - 1]
        self.least[last] = columns[1][place == TOP - 1]
        self.item, self.score, self.doc, self.unnamed = (c[place < TOP] for c in columns)


def _rank(batches: Iterator[pa.RecordBatch], terms: tuple[str, ...], weights: np.ndarray, uses: np.ndarray,
          documents: int, length: int) -> Iterator[pa.RecordBatch]:
    """Each item's best documents of this task; ``uses`` counts each term (row) in each item (column)."""
    best = _Best(uses.shape[1])
    for batch in batches:
        ids = batch.column(0)
        names, unnamed = ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False).astype(np.int64)
        for first, sizes, found in _scan(batch.column(1), terms):
            times = np.zeros((len(found), len(terms)), np.int64)
            for row, counts in enumerate(found):
                times[row, list(counts)] = list(counts.values())
            row, term = np.nonzero(times)
            tf = times[row, term]
            m = np.array([25 + 75 * n * documents // length if n else 0 for n in sizes.tolist()], np.int64)
            values = np.zeros(times.shape, uses.dtype)
            values[row, term] = weights[term] * (10 ** 9 * tf // (1000 * tf + 8 * m[row]))
            best.add((values @ uses).astype(np.int64), names[first:first + len(found)], unnamed[first:first + len(found)])
    yield pa.RecordBatch.from_arrays(
        [pa.array(best.item), pa.array(best.doc, mask=best.unnamed.astype(bool)), pa.array(best.score)], ["item", "doc_id", "score"])


def _search_block(docs: DataFrame, items: list) -> DataFrame:
    """(row key of the item, doc_id, score): at least the best documents of each item."""
    words = [item_terms(text) for _, text in items]
    terms = tuple(sorted(set().union(*words)))
    counted = docs.mapInArrow(lambda batches: _count(batches, terms), "term long, n long").groupBy("term").agg(F.sum("n"))
    known = dict(tuple(r) for r in counted.collect())  # one row per term of the block
    documents, length = known.get(_DOCUMENTS, 0), known.get(_TERMS, 0)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * known.get(i, 0) + 1))) for i in range(len(terms))], np.int64)
    # Doubles multiply faster and are exact while no item's score can reach 2**53.
    exact = max(map(len, words)) * int(weights.max(initial=1)) * 10 ** 6 < 1 << 53
    uses = np.zeros((len(terms), len(items)), np.float64 if exact else np.int64)
    number = {term: i for i, term in enumerate(terms)}
    for item, found in enumerate(words):
        for term, n in Counter(found).items():
            uses[number[term], item] = n
    ranked = docs.mapInArrow(lambda batches: _rank(batches, terms, weights, uses, documents, length), "item long, doc_id long, score long")
    keys = F.array(*[F.lit(key) for key, _ in items])
    return ranked.withColumn("item", F.get(keys, F.col("item").cast("int")))


def search(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", doc_text: str = "text",
           item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``TOP`` best documents of each item that score above 0: ``item_id``, ``rank``, ``doc_id``, ``score``."""
    keyed = with_row_keys(items.select(F.col(item_id).alias("item_id"), F.col(item_text).cast("string").alias("text")), "item")
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(doc_text).cast("string").alias("text"))
    size = keyed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = []
    for block in range(blocks):
        rows = keyed.where((F.pmod(F.xxhash64("item"), F.lit(blocks)) == block) & F.col("text").isNotNull()).select("item", "text").collect()
        if rows:
            found.append(materialize(_search_block(docs, rows), "search-results"))
    if not found:
        return keyed.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                            F.lit(0).cast("long").alias("score")).where("false")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)
    return best.join(keyed.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")


def search_job(spark: SparkSession, source: str) -> DataFrame:
    """The best documents for every item of the benchmark table."""
    return search(spark.read.parquet(table_path(source, "documents")), spark.read.parquet(table_path(source, "benchmark")))
