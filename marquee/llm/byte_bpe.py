"""Byte-level BPE: texts to token ids and back, merged by recursive queries in each task.

A rank file lists every token's bytes with its rank, which is also its id.  A text is cut by the split
pattern; each piece starts as one token per byte, and again and again the neighbouring pair whose joined
bytes have the lowest rank becomes one token, until no pair is in the file.  The merging is a recursive
query of an in-process DuckDB over (word, position, token) rows: they join the table of merges, each
word's lowest pair is contracted wherever it stands, leftmost first, and words without a pair leave the
recursion.  Contracting equal pairs together equals one at a time where tokens grow by merges of rising
rank, as in every vocabulary that BPE training makes.  Decoding joins the ids with the vocabulary and
puts the bytes together in order.

Texts are processed whole, in slices of about ``SLICE_BYTES``; a slice merges each different word once,
and a worker remembers up to ``KNOWN_WORDS`` words.  The rank file is read where the job starts and sent to
the tasks; its size does not depend on the data.

Null texts count as empty and have no tokens.  Rows are encoded one by one, so repeated ids stay
repeated.  Columns other than the id and the text are ignored.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import texts
from marquee.llm.tokenizer_files import tokenizer_folder
from marquee.sources.tables import table_path

RANKS = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE_BYTES = 1 << 22
SLICE_TOKENS = 1 << 18
KNOWN_WORDS = 1_000_000
WORDS_AT_ONCE = 1 << 15

# Words are numbered; p and e are the first byte of a token and of the next one, in one numbering of all words.
_MERGE = """
WITH RECURSIVE state(w, p, e, id, done) AS (
    SELECT w, p, p + 1, id, false FROM letters
    UNION ALL (
    WITH live AS (SELECT w, p, e, id FROM state WHERE NOT done),
    pairs AS (
        SELECT a.w, a.p, b.p AS q, b.e, a.id = b.id AS twin, m.id
        FROM live a JOIN live b ON a.e = b.p JOIN merges m ON m.l = a.id AND m.r = b.id),
    lowest AS (SELECT w, min(id) AS id FROM pairs GROUP BY w),
    chosen AS (SELECT * FROM pairs SEMI JOIN lowest USING (w, id)),
    -- Pairs of one repeated token overlap: of each run, every other pair is contracted.
    numbered AS (SELECT *, p - (q - p) * row_number() OVER (PARTITION BY w ORDER BY p) AS run FROM chosen WHERE twin),
    apart AS (SELECT *, row_number() OVER (PARTITION BY w, run ORDER BY p) AS k FROM numbered),
    contracted AS (
        SELECT p, q, e, id FROM chosen WHERE NOT twin
        UNION ALL SELECT p, q, e, id FROM apart WHERE k % 2 = 1)
    SELECT s.w, s.p, coalesce(c.e, s.e), coalesce(c.id, s.id), l.w IS NULL
    FROM live s LEFT JOIN lowest l ON l.w = s.w LEFT JOIN contracted c ON c.p = s.p
    WHERE s.p NOT IN (SELECT q FROM contracted)))
SELECT w, list(id ORDER BY p) AS ids FROM state WHERE done GROUP BY w"""

_DECODE = """
WITH tokens AS (SELECT n, unnest(ids) AS id, generate_subscripts(ids, 1)::INTEGER AS place FROM encoded)
SELECT n, list(word ORDER BY place) AS words FROM tokens JOIN vocabulary USING (id) GROUP BY n ORDER BY n"""


def _may_follow_cut() -> np.ndarray:
    """Flags of bytes that begin no white space, so that a text can be cut before a space in front of them."""
    flags = np.zeros(256, bool)
    flags[0x21:0x7F] = flags[0xC3:] = True
    flags[0xE1:0xE4] = False
    return flags


def _offsets(lists: pa.ListArray) -> np.ndarray:
    """Where each list begins in the flattened lists, and where the last one ends."""
    return np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy()))


class Decoder:
    """A vocabulary as a DuckDB table."""

    def __init__(self, ranks: bytes) -> None:
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "500MB", "temp_directory": ""})
        self._store("vocabulary", {"word": list(self.ranks), "id": np.array(list(self.ranks.values()), np.int32)})

    def _store(self, name: str, columns: dict) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that each list of ids stands for."""
        self.db.register("encoded", pa.table({"n": np.arange(len(ids), dtype=np.int32), "ids": ids}))
        found = self.db.sql(_DECODE).to_arrow_table().combine_chunks()
        words = found["words"].combine_chunks()
        spelled = pa.concat_arrays([words.flatten()])  # its buffer holds the bytes of all texts, one after the other
        sizes = np.zeros(len(ids), np.int64)
        sizes[found["n"].to_numpy()] = np.diff(np.append(0, np.cumsum(pc.binary_length(spelled).to_numpy()))[_offsets(words)])
        ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), spelled.buffers()[2]])


class Encoder(Decoder):
    """A vocabulary with its merges and the words met so far."""

    def __init__(self, ranks: bytes) -> None:
        super().__init__(ranks)
        known = self.ranks
        merges = [(known[t[:i]], known[t[i:]], rank) for t, rank in known.items() for i in range(1, len(t)) if t[:i] in known and t[i:] in known]
        self._store("merges", dict(zip(("l", "r", "id"), np.array(merges, np.int32).reshape(-1, 3).T)))
        self.letters = np.array([known[bytes([b])] for b in range(256)], np.int32)
        self.cuts = _may_follow_cut()
        self.pattern = regex.compile(PATTERN)
        self._forget()

    def _forget(self) -> None:
        self.db.execute("CREATE OR REPLACE TABLE known AS SELECT word, [id] AS ids FROM vocabulary")
        self.known = 0

    def _words(self, words: pa.Array) -> pa.ListArray:
        """Token ids of each of several different words."""
        if self.known > KNOWN_WORDS:
            self._forget()
        numbers = np.arange(len(words), dtype=np.int32)
        self.db.register("words", pa.table({"w": numbers, "word": words}))
        self.db.execute("CREATE OR REPLACE TABLE found AS SELECT w, ids FROM words JOIN known USING (word)")
        new = np.setdiff1d(numbers, self.db.sql("SELECT w FROM found").to_arrow_table()["w"].to_numpy(), assume_unique=True)
        for first in range(0, len(new), WORDS_AT_ONCE):
            some = new[first:first + WORDS_AT_ONCE]
            spelled = words.take(pa.array(some)).to_pylist()
            sizes = np.fromiter(map(len, spelled), np.int64, len(spelled))
            data = np.frombuffer(b"".join(spelled), np.uint8)
            # One position stays free between words, so tokens of two words never touch.
            places = np.arange(len(data)) + np.repeat(np.arange(len(sizes)), sizes)
            self.db.register("letters", pa.table({"w": np.repeat(some, sizes), "p": places.astype(np.int32), "id": self.letters[data]}))
            self.db.execute(f"CREATE OR REPLACE TABLE merged AS {_MERGE}")
            self.db.execute("INSERT INTO known SELECT word, ids FROM merged JOIN words USING (w); INSERT INTO found FROM merged")
        self.known += len(new)
        return self.db.sql("SELECT ids FROM found ORDER BY w").to_arrow_table()["ids"].combine_chunks()

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Token ids of all texts of a slice, and the offsets of each text's ids."""
        if not len(data):
            return pa.array([], pa.int32()), np.zeros(len(offsets), np.int64)
        opens = np.zeros(len(data), bool)
        opens[:-1] = (data[:-1] == 0x20) & self.cuts[data[1:]]
        opens[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        starts = np.flatnonzero(opens)
        ends = np.append(starts, len(data)).astype(np.int32)
        parts = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)]).dictionary_encode()
        pieces = [self.pattern.findall(str(part, "utf-8")) for part in parts.dictionary.to_pylist()]
        words = pa.array(chain.from_iterable(pieces), pa.string()).cast(pa.binary()).dictionary_encode()
        ids = self._words(words.dictionary).take(words.indices)
        # The ids of a part are those of its pieces, one after the other.
        bounds = _offsets(ids)[np.append(0, np.cumsum([len(p) for p in pieces]))]
        by_part = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), ids.flatten()).take(parts.indices)
        return by_part.flatten(), _offsets(by_part)[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=1)
def _encoder(ranks: bytes) -> Encoder:
    return Encoder(ranks)


@lru_cache(maxsize=1)
def _decoder(ranks: bytes) -> Decoder:
    return Decoder(ranks)


def _encode(batches: Iterator[pa.RecordBatch], encoder: Encoder) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in texts.slices(batch.column(1), SLICE_BYTES):
            ids, ends = encoder.encode(data, offsets)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(first, len(offsets) - 1), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)], ["id", "ids"])


def _decode(batches: Iterator[pa.RecordBatch], decoder: Decoder) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens, first = _offsets(batch.column("ids")), 0
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(tokens, tokens[first] + SLICE_TOKENS, "right")) - 1)
            part = batch.slice(first, last - first)
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("ids"), decoder.decode(part.column("ids"))],
                                             ["id", "ids", "data"])
            first = last


def _texts(docs: DataFrame, doc_id: str, doc_text: str) -> DataFrame:
    return docs.select(F.col(doc_id).cast("long").alias("id"), F.col(doc_text).cast("string").alias("text"))


def encode(docs: DataFrame, ranks: bytes, doc_id: str = "doc_id", doc_text: str = "text") -> DataFrame:
    """Token ids of every text: ``id`` and ``ids`` (empty for null texts); ``ranks`` is a rank file's content."""
    return _texts(docs, doc_id, doc_text).mapInArrow(lambda batches: _encode(batches, _encoder(ranks)), "id long, ids array<int>")


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``id`` and ``ids`` with ``data``, the bytes the ids stand for; an id outside the vocabulary stands for none."""
    return encoded.select("id", "ids").mapInArrow(lambda batches: _decode(batches, _decoder(ranks)), "id long, ids array<int>, data binary")


def round_trip(docs: DataFrame, ranks: bytes, doc_id: str = "doc_id", doc_text: str = "text") -> DataFrame:
    """:func:`encode` and :func:`decode` in one task each, so that one process holds one vocabulary for both."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _decode(_encode(batches, _encoder(ranks)), _encoder(ranks))

    return _texts(docs, doc_id, doc_text).mapInArrow(run, "id long, ids array<int>, data binary")


def round_trip_job(spark: SparkSession, source: str) -> DataFrame:
    """Encode and decode every document; digests of its ids and of the bytes they decode to."""
    ranks = Path(tokenizer_folder(), RANKS).read_bytes()
    found = round_trip(spark.read.parquet(table_path(source, "documents")), ranks)
    return found.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("data", 256).alias("decoded_sha256"))
