"""How two tokenizers cut the same texts: aligned groups of tokens and how often tokens overlap.

Both tokenizers cut the bytes of ``space + text``.  Offsets where a token of each ends divide the text
into groups.  They are found by pointer jumping: every token points to the token of the other side that
overlaps it and reaches farthest right, or to itself if none reaches past it; replacing each pointer by
its target's pointer, for all tokens at once, doubles the steps until every token points to the last one
of its group.

Neither vocabulary has a token that runs on into the next word, so a text can be cut before a single space in
front of a visible character.  Each slice of documents tokenizes and aligns its different parts once; every
document then adds up those it consists of.  How often two ids overlap is summed over all documents, and
the sums return to the slices through ordinary joins: one row per slice and pair of ids.

Null and empty texts have no tokens, nor have texts that one side cannot give back byte for byte (such
as texts with U+2581, which stands for a space in the second vocabulary).  Rows are aligned one by one, so
repeated ids stay repeated.  Columns other than id and text are ignored.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import texts
from marquee.llm.tokenizer_files import tokenizer_folder
from marquee.sources.snapshots import materialize
from marquee.sources.tables import table_path

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
SLICE_BYTES = 1 << 22
PARTS_AT_ONCE = 1 << 14
_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"

_MARKS = ("slice long, id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
          "spots array<int>, times array<int>, spot int, a int, b int, n long")
_RESULT = "id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _byte_letters() -> dict[str, int]:
    """The letter by which a byte-level vocabulary spells each byte: itself if it is visible, else one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Tokenizers:
    """Both tokenizers with the bytes of each of their tokens."""

    def __init__(self, byte_vocabulary: bytes, piece_model: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task has one core
        self.a = tokenizers.Tokenizer.from_buffer(byte_vocabulary)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        letters = _byte_letters()
        self.a_bytes = [bytes(letters[c] for c in self.a.id_to_token(i) if c in letters) for i in range(self.a.get_vocab_size())]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace(_SPACE, " ").encode() for i, p in enumerate(pieces)]
        if any(_SPACE in p.lstrip(_SPACE) for p in pieces):
            raise ValueError("the piece vocabulary has pieces that run on into the next word")
        self.a_sizes, self.b_sizes = (np.fromiter(map(len, side), np.int64, len(side)) for side in (self.a_bytes, self.b_bytes))
        self.numbers = np.array([str(i) for i in range(max(len(self.a_bytes), len(self.b_bytes)))], object)

    def _same(self, parts: list[bytes], a: list[list[int]], b: list[list[int]]) -> bool:
        """Whether both sides give back the parts' bytes."""
        return (b"".join(map(self.a_bytes.__getitem__, chain.from_iterable(a))) == b"".join(parts)
                == b"".join(map(self.b_bytes.__getitem__, chain.from_iterable(b))))

    def encode(self, parts: list[bytes]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of each part on both sides; both lists are empty where a side does not give the part back."""
        a, b = [], []
        for first in range(0, len(parts), PARTS_AT_ONCE):
            some = parts[first:first + PARTS_AT_ONCE]
            spelled = [str(part, "utf-8") for part in some]
            a_ids = [e.ids for e in self.a.encode_batch_fast(spelled, add_special_tokens=False)]
            b_ids = self.b.encode([text[1:] for text in spelled], num_threads=1)  # it puts a space in front itself
            if not self._same(some, a_ids, b_ids):
                whole = [self._same([part], [x], [y]) for part, x, y in zip(some, a_ids, b_ids)]
                a_ids, b_ids = ([ids if same else [] for ids, same in zip(side, whole)] for side in (a_ids, b_ids))
            a += a_ids
            b += b_ids
        return a, b


@lru_cache(maxsize=1)
def _tokenizers(byte_vocabulary: bytes, piece_model: bytes) -> Tokenizers:
    return Tokenizers(byte_vocabulary, piece_model)


def last_of_group(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """For every token of A, then of B, the token of A with which its group ends; both sides cover the same bytes."""
    own = np.arange(len(a_ends))
    over = np.searchsorted(b_ends, a_ends)
    target = np.concatenate([np.where(b_ends[over] > a_ends, len(a_ends) + over, own), np.searchsorted(a_ends, b_ends)])
    while True:
        further = target[target]
        if np.array_equal(further, target):
            return target
        target = further


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(values))


def _take(values: np.ndarray, ends: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The chosen runs of ``values``, one after the other; run ``i`` ends before ``ends[i]``."""
    return _lists(values, ends).take(pa.array(chosen)).flatten().to_numpy()


class _Parts:
    """Tokens, groups and overlaps of the different parts of a slice."""

    def __init__(self, both: Tokenizers, parts: list[bytes]) -> None:
        a, b = both.encode(parts)
        self.n_a, self.n_b = (np.fromiter(map(len, side), np.int64, len(parts)) for side in (a, b))
        self.whole = self.n_a > 0
        self.numbers = both.numbers
        a, b = (np.fromiter(chain.from_iterable(side), np.int64) for side in (a, b))
        part = np.repeat(np.arange(len(parts)), self.n_a)
        a_ends, b_ends = np.cumsum(both.a_sizes[a]), np.cumsum(both.b_sizes[b])
        last = last_of_group(a_ends, b_ends) if len(a) else np.zeros(0, np.int64)
        self.n_groups = np.bincount(part[np.unique(last)], minlength=len(parts))
        self.spelled = self._spell(a, b, last, part)
        ends = np.union1d(a_ends, b_ends)  # each overlap of two tokens ends where one of them does
        over = np.searchsorted(a_ends, ends)
        self.pairs, self.links = np.unique(a[over] * len(both.b_bytes) + b[np.searchsorted(b_ends, ends)], return_inverse=True)
        self.n_links = np.bincount(part[over], minlength=len(parts))

    def _spell(self, a: np.ndarray, b: np.ndarray, last: np.ndarray, part: np.ndarray) -> np.ndarray:
        """Each part's groups as text: ids of A, then those of B."""
        side = np.repeat([0, 1], [len(a), len(b)])
        order = np.lexsort((side, last))
        last, side, ids = last[order], side[order], np.concatenate([a, b])[order]
        of = part[last]
        mark = np.full(len(ids), ",", object)
        mark[:-1][side[:-1] < side[1:]] = "|"
        mark[:-1][last[:-1] < last[1:]] = ";"
        mark[:-1][of[:-1] < of[1:]] = ""
        mark[-1:] = ""
        written = (self.numbers[ids] + mark).tolist()
        ends = np.cumsum(self.n_a + self.n_b).tolist()
        return np.array(["".join(written[x:y]) for x, y in zip([0, *ends], ends)], object)


def _cut(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Starts of the parts of a slice: every text's start and single spaces in front of visible characters."""
    visible = np.zeros(256, bool)
    visible[0x21:0x7F] = visible[0xC3:] = True
    visible[0xE1:0xE4] = False  # these can begin white space beyond ASCII
    opens = np.zeros(len(data), bool)
    opens[1:-1] = (data[1:-1] == 0x20) & (data[:-2] != 0x20) & visible[data[2:]]
    opens[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(opens)


def _align(batches: Iterator[pa.RecordBatch], files: tuple[bytes, bytes]) -> Iterator[pa.RecordBatch]:
    """Per slice: a row for each text with its pairs of ids, and one for each pair with its number of links."""
    both = _tokenizers(*files)
    fields = [f.split(" ") for f in _MARKS.split(", ")]
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}
    schema = pa.schema([(name, kinds[kind]) for name, kind in fields])

    def rows(length: int, **columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(length, f.type) for f in schema], schema=schema)

    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for first, data, offsets in texts.slices(batch.column(1), SLICE_BYTES):
            number += 1
            n = len(offsets) - 1
            starts = _cut(data, offsets)
            ends = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
            coded = pa.Array.from_buffers(pa.binary(), len(starts), [None, ends, pa.py_buffer(data)]).dictionary_encode()
            parts = _Parts(both, coded.dictionary.to_pylist())
            used, doc = coded.indices.to_numpy(), np.searchsorted(offsets, starts, "right") - 1
            # A lone space is an empty text; a text with a part that is not given back has no tokens at all.
            some = np.diff(offsets) > 1
            some[doc[~parts.whole[used]]] = False
            used, doc = used[some[doc]], doc[some[doc]]
            counts = {name: np.bincount(doc, getattr(parts, name)[used], n).astype(np.int64) for name in ("n_a", "n_b", "n_groups", "n_links")}
            spelled, begins = parts.spelled[used].tolist(), np.searchsorted(doc, np.arange(n + 1)).tolist()
            digests = [hashlib.sha256(";".join(spelled[x:y]).encode()).hexdigest() if x < y else "" for x, y in zip(begins, begins[1:])]
            spots = _take(parts.links, np.cumsum(parts.n_links), used)
            held, times = np.unique(np.repeat(doc, parts.n_links[used]) * len(parts.pairs) + spots, return_counts=True)
            width = max(1, len(parts.pairs))
            until = np.searchsorted(held // width, np.arange(n), "right")
            yield rows(n, slice=np.full(n, number), id=batch.column(0).slice(first, n), groups_sha256=digests, **counts,
                       spots=_lists((held % width).astype(np.int32), until), times=_lists(times.astype(np.int32), until))
            total = np.bincount(spots, minlength=len(parts.pairs))
            at = np.flatnonzero(total)
            yield rows(len(at), slice=np.full(len(at), number), spot=at, a=parts.pairs[at] // len(both.b_bytes),
                       b=parts.pairs[at] % len(both.b_bytes), n=total[at])


def _add_up(docs: pa.Table, pairs: pa.Table) -> pa.Table:
    """Sums over the links of each text of a slice, given the corpus-wide number of each pair's links."""
    spots = pairs["spot"].to_numpy()
    links, best = (np.zeros(spots.max(initial=-1) + 1, np.int64) for _ in range(2))
    links[spots], best[spots] = pairs["links"].to_numpy(), pairs["best"].to_numpy()
    held = docs["spots"].combine_chunks()
    at, times = held.flatten().to_numpy(), docs["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
    ends = np.append(0, np.cumsum(held.value_lengths().to_numpy()))

    def total(values: np.ndarray) -> pa.Array:
        return pa.array(np.diff(np.append(0, np.cumsum(values))[ends]))

    sums = {"n_best": total(times * best[at]), "count_sum": total(times * links[at])}
    names = [c.split(" ")[0] for c in _RESULT.split(", ")]
    return pa.table({name: sums[name] if name in sums else docs[name] for name in names})


def align(docs: DataFrame, byte_vocabulary: bytes, piece_model: bytes, doc_id: str = "doc_id", doc_text: str = "text") -> DataFrame:
    """Per text: tokens of each side, groups, links (pairs of overlapping tokens), links of a pair that is the most
    frequent one of its second id, the sum of the links' corpus-wide counts, and a digest of the groups."""
    files = (byte_vocabulary, piece_model)
    marks = materialize(
        docs.select(F.col(doc_id).cast("long").alias("id"), F.concat(F.lit(" "), F.col(doc_text).cast("string")).alias("text"))
        .mapInArrow(lambda batches: _align(batches, files), _MARKS), "aligned-tokens")
    pairs = marks.where("spot is not null").select("slice", "spot", "a", "b", "n")
    links = pairs.groupBy("a", "b").agg(F.sum("n").alias("links"))
    most = links.groupBy("b").agg(F.max("links").alias("most"))
    rated = links.join(most, "b").select("a", "b", "links", (F.col("links") == F.col("most")).cast("int").alias("best"))
    known = pairs.join(rated, ["a", "b"]).select(F.col("slice").alias("of"), "spot", "links", "best")
    found = marks.where("spot is null").select("slice", "id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "spots", "times")
    return found.groupBy("slice").cogroup(known.groupBy("of")).applyInArrow(_add_up, _RESULT)


def alignment_job(spark: SparkSession, source: str) -> DataFrame:
    """Token alignment of every document between the byte-level and the piece vocabulary."""
    folder = Path(tokenizer_folder())
    found = align(spark.read.parquet(table_path(source, "documents")),
                  (folder / BYTE_VOCABULARY).read_bytes(), (folder / PIECE_VOCABULARY).read_bytes())
    return found.withColumnRenamed("id", "doc_id")
