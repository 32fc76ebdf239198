"""Scores texts by masked pseudo-likelihood: how well each word is predicted from the words on both sides.

The network sees the ``SIDE`` words before and after a masked one: their embeddings, one table per offset, are
added and squashed by ``x / (1 + |x|)``.  The word is then predicted in steps, each a distribution of its own: the ``HEAD``
most frequent words or one of ``GROUPS`` groups; the class within the group; and within a class that several words
share, the word itself, by its part of the class's occurrences in the corpus.  The most frequent words are classes of
their own.  So every word of the corpus, however rare, has its own probability, and all of them add up to one.  A
document's score is the sum of the log-probabilities of all its words.

Word counts and weights come from the whole corpus.  In each round every task trains on its own documents,
masking one word in ``MASK_ONE_IN`` by its place, so that over ``MASK_ONE_IN`` rounds every word of every text is
masked once.  It starts from the weights of the round before; the weights of all tasks are then
averaged by their number of masked words, piece by piece in parallel.  The network's size is fixed; the table of word
counts grows with the corpus.  Tasks carry the counts of up to ``LISTED`` frequent words, and a join adds all others.

Words are runs of ASCII letters and digits and of other characters, with A-Z lower-cased.  Null and empty texts
have no words and score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import texts
from marquee.sources.snapshots import materialize, with_row_keys
from marquee.sources.tables import table_path

SIDE = 2
OFFSETS = [o for o in range(-SIDE, SIDE + 1) if o]
# Each of the most frequent words is a class of its own; all others share hashed classes.
KNOWN_INPUTS, INPUT_BITS = 1536, 9
KNOWN_OUTPUTS, OUTPUT_BITS = 384, 7
HEAD, GROUPS = 16, 16
LISTED = 1 << 18
HIDDEN = 32
MASK_ONE_IN = 2
ROUNDS = MASK_ONE_IN
RATE = 0.1
BATCH = 2048
PIECES = 64

_EDGE = KNOWN_INPUTS + 2 ** INPUT_BITS  # stands for the edge of the text
_OUTPUTS = KNOWN_OUTPUTS + 2 ** OUTPUT_BITS
_MEMBERS = (_OUTPUTS - HEAD) // GROUPS
_SHAPES = [(len(OFFSETS), _EDGE + 1, HIDDEN), (HIDDEN, HEAD + GROUPS), (HEAD + GROUPS,), (GROUPS, HIDDEN, _MEMBERS), (GROUPS, 1, _MEMBERS)]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of every distinct word hash, summed up within each batch."""
    inside, codes = texts.alphanumeric(), texts.lower_ascii()
    for batch in batches:
        found = [np.unique(texts.words(data, offsets, inside, codes).hashes, return_counts=True)
                 for _, data, offsets in texts.slices(batch.column(0))]
        if found:
            words, at = np.unique(np.concatenate([w for w, _ in found]), return_inverse=True)
            times = np.bincount(at, np.concatenate([n for _, n in found]), len(words)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(times)], ["word", "n"])


def masked_places(w: texts.Words, turn: int) -> np.ndarray:
    """Places of the words masked in round ``turn``: drawn from the text's hash and the word's position in it."""
    ends = np.cumsum(w.counts)
    begins = ends - w.counts
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(w.hashes, dtype=np.uint64)])
    own = texts.mix(sums[ends] - sums[begins])[w.doc]
    draw = texts.mix(own + (np.arange(len(w.doc)) - begins[w.doc]).astype(np.uint64))
    return np.flatnonzero(draw % np.uint64(MASK_ONE_IN) == turn % MASK_ONE_IN)


class Vocabulary:
    """Classes of word hashes, and the frequent words' counts."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, hashed: np.ndarray) -> None:
        """``words``: hashes, most frequent first, with their ``counts``; ``hashed``: occurrences of all words by hash."""
        known = words[:KNOWN_INPUTS]
        self.order = np.argsort(known)
        self.known = known[self.order]
        own, own_counts = words[:KNOWN_OUTPUTS], counts[:KNOWN_OUTPUTS]
        self.sizes = np.zeros(_OUTPUTS)  # occurrences of each output class
        self.sizes[:len(own)] = own_counts
        self.sizes[KNOWN_OUTPUTS:] = hashed - np.bincount(_top(own, OUTPUT_BITS), own_counts, len(hashed))
        order = np.argsort(words)
        self.listed, self.logs = words[order], np.log(counts[order])

    def classes(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Input and output class of every word."""
        rank = np.full(len(words), KNOWN_INPUTS)
        if len(self.known):
            at = np.minimum(np.searchsorted(self.known, words), len(self.known) - 1)
            rank = np.where(self.known[at] == words, self.order[at], KNOWN_INPUTS)
        return (np.where(rank < KNOWN_INPUTS, rank, KNOWN_INPUTS + _top(words, INPUT_BITS)),
                np.where(rank < KNOWN_OUTPUTS, rank, KNOWN_OUTPUTS + _top(words, OUTPUT_BITS)))

    def log_counts(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Logarithms of the words' counts, 0 for those not listed, and which ones are listed."""
        if not len(self.listed):
            return np.zeros(len(words)), np.zeros(len(words), bool)
        at = np.minimum(np.searchsorted(self.listed, words), len(self.listed) - 1)
        found = self.listed[at] == words
        return np.where(found, self.logs[at], 0), found


@dataclass(frozen=True)
class Corpus:
    """What tasks know of the corpus's words, and the table (word, n) of them all."""

    vocabulary: Vocabulary
    counts: DataFrame


def _top(words: np.ndarray, bits: int) -> np.ndarray:
    return (words >> np.uint64(64 - bits)).astype(np.int64)


def count_words(docs: DataFrame, most: int = LISTED) -> Corpus:
    """Counts of every word of all texts; those of up to ``most`` words, the most frequent, go to all tasks."""
    counts = materialize(docs.select("text").mapInArrow(_counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")),
                         "word-counts")
    # Few different counts occur, so the least count to list is found without sorting the words.
    least, listed = None, 0
    for n, words in counts.groupBy("n").count().orderBy(F.desc("n")).collect():
        listed += words
        if listed > most:
            break
        least = n
    frequent = counts.where(F.col("n") >= least).toPandas() if least else pd.DataFrame({"word": [], "n": []}, dtype=np.int64)
    frequent = frequent.sort_values(["n", "word"], ascending=[False, True])
    hashed = np.zeros(2 ** OUTPUT_BITS)
    for k, n in counts.groupBy(F.shiftrightunsigned("word", 64 - OUTPUT_BITS)).agg(F.sum("n")).collect():
        hashed[k] = n
    return Corpus(Vocabulary(frequent["word"].to_numpy(np.int64).view(np.uint64), frequent["n"].to_numpy(np.int64), hashed), counts)


def _contexts(data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, texts.Words]:
    """For every word: its neighbours' input classes (one row per offset) and its output class."""
    w = texts.words(data, offsets, texts.alphanumeric(), texts.lower_ascii())
    inputs, own = vocabulary.classes(w.hashes)
    around = np.full((len(OFFSETS), len(own)), _EDGE)
    for row, o in zip(around, OFFSETS, strict=True):
        here, there = (slice(-o, None), slice(None, o)) if o < 0 else (slice(None, -o), slice(o, None))
        row[here] = np.where(w.doc[here] == w.doc[there], inputs[there], _EDGE)
    return around, own, w


def _hidden(tables: np.ndarray, around: np.ndarray) -> np.ndarray:
    total = tables[0].take(around[0], axis=0)
    for table, row in zip(tables[1:], around[1:], strict=True):
        total += table.take(row, axis=0)
    total /= 1 + np.abs(total)
    return total


def _softmax(hidden: np.ndarray, out: np.ndarray, bias: np.ndarray, own: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of all outputs, and the log-probabilities of those at ``own``."""
    logits = hidden @ out
    logits += bias
    logits -= logits.max(axis=-1, keepdims=True)
    chosen = logits[own]
    np.exp(logits, out=logits)
    total = logits @ np.ones(logits.shape[-1], np.float32)
    logits /= total[..., None]
    return logits, chosen - np.log(total[own[:-1]])


class Grouped:
    """The words of a batch that lie in groups, with the rows of each group side by side."""

    def __init__(self, own: np.ndarray) -> None:
        rest = np.flatnonzero(own >= HEAD)
        member, group = np.divmod(own[rest] - HEAD, GROUPS)
        self.first = own.copy()
        self.first[rest] = HEAD + group
        order = np.argsort(group.astype(np.int16), kind="stable")
        self.rows, self.group, self.member = rest[order], group[order], member[order]
        sizes = np.bincount(group, minlength=GROUPS)
        self.place = np.arange(len(rest)) - (np.cumsum(sizes) - sizes)[self.group]
        self.most = int(sizes.max())

    def spread(self, hidden: np.ndarray) -> np.ndarray:
        """One block of rows for each group, filled up with zeros."""
        blocks = np.zeros((GROUPS, self.most, HIDDEN), np.float32)
        blocks[self.group, self.place] = hidden[self.rows]
        return blocks


def initial_weights() -> list[np.ndarray]:
    rng = np.random.default_rng(5)
    return [np.zeros(s, np.float32) if 1 in s[-2:] or len(s) == 1 else (rng.standard_normal(s) * 0.1).astype(np.float32) for s in _SHAPES]


def corpus_weights(vocabulary: Vocabulary) -> list[np.ndarray]:
    """Initial weights that predict every class as often as it occurs, whatever its neighbours."""
    weights = initial_weights()
    sizes = np.maximum(vocabulary.sizes, 0.01)
    inner = sizes[HEAD:].reshape(_MEMBERS, GROUPS).T
    weights[2][:] = np.log(np.concatenate([sizes[:HEAD], inner.sum(axis=1)]) / sizes.sum())
    weights[4][:, 0] = np.log(inner / inner.sum(axis=1, keepdims=True))
    return weights


def class_scores(weights: list[np.ndarray], around: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Log-probability of every word's class."""
    tables, out, bias, inner_out, inner_bias = weights
    hidden, g = _hidden(tables, around), Grouped(own)
    _, scores = _softmax(hidden, out, bias, (np.arange(len(own)), g.first))
    if g.most:
        _, inner = _softmax(g.spread(hidden), inner_out, inner_bias, (g.group, g.place, g.member))
        scores[g.rows] += inner
    return scores


class Trainer:
    """Adaptive gradient steps on batches of masked words."""

    def __init__(self, weights: list[np.ndarray]) -> None:
        self.weights = [w.copy() for w in weights]
        self.squares = [np.full(w.shape, 1e-4, np.float32) for w in weights]

    def _move(self, k: int, gradient: np.ndarray) -> None:
        self.squares[k] += gradient ** 2
        self.weights[k] -= RATE * gradient / np.sqrt(self.squares[k])

    def step(self, around: np.ndarray, own: np.ndarray) -> None:
        tables, out, bias, inner_out, inner_bias = self.weights
        hidden, g, share = _hidden(tables, around), Grouped(own), np.float32(1 / len(own))
        at = (np.arange(len(own)), g.first)
        error, _ = _softmax(hidden, out, bias, at)
        error[at] -= 1
        back = error @ out.T
        moves = [(1, hidden.T @ error), (2, error.sum(axis=0))]
        if g.most:
            blocks, at = g.spread(hidden), (g.group, g.place, g.member)
            error, _ = _softmax(blocks, inner_out, inner_bias, at)
            error[at] -= 1
            used = np.zeros((GROUPS, 1, g.most), np.float32)
            used[g.group, 0, g.place] = 1
            back[g.rows] += (error @ inner_out.transpose(0, 2, 1))[g.group, g.place]
            moves += [(3, blocks.transpose(0, 2, 1) @ error), (4, used @ error)]
        for k, gradient in moves:
            self._move(k, gradient * share)
        slope = 1 - np.abs(hidden)
        back *= slope * slope * share
        pairs = back.view(np.complex64)  # sums two numbers at a time
        for table, square, row in zip(tables, self.squares[0], around.astype(np.int16), strict=True):
            order = np.argsort(row, kind="stable")
            row = row[order]
            starts = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
            rows = row[starts]
            gradient = np.add.reduceat(pairs.take(order, axis=0), starts).view(np.float32)
            squares = square.take(rows, axis=0) + gradient * gradient
            square[rows] = squares
            table[rows] -= RATE * gradient / np.sqrt(squares)


def _train_round(docs: DataFrame, vocabulary, weights, turn: int) -> list[np.ndarray]:
    """The average of the weights that all tasks reach on their own documents."""
    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer, masked = Trainer(weights.value), 0
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for _, data, offsets in texts.slices(batch.column(0)):
                around, own, w = _contexts(data, offsets, vocabulary.value)
                take = masked_places(w, turn)
                masked += len(take)
                waiting.append((around[:, take], own[take]))
                if sum(len(o) for _, o in waiting) >= BATCH:
                    a, o = np.concatenate([a for a, _ in waiting], axis=1), np.concatenate([o for _, o in waiting])
                    for k in range(0, len(o), BATCH):
                        trainer.step(a[:, k:k + BATCH], o[k:k + BATCH])
                    waiting = []
        for a, o in waiting:
            if len(o):
                trainer.step(a, o)
        if masked:
            flat = np.concatenate([w.reshape(-1) for w in trainer.weights])
            for k, piece in enumerate(np.array_split(flat, PIECES)):
                yield pa.RecordBatch.from_pydict({"piece": pa.array([k], pa.int32()), "masked": [masked],
                                                  "weights": pa.array([piece], pa.list_(pa.float32()))})

    def averaged(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, number, piece = 0.0, 0, 0
        for group in groups:
            for k, n, w in zip(group["piece"], group["masked"], group["weights"], strict=True):
                total, number, piece = total + n * np.asarray(w, np.float64), number + n, k
        yield pd.DataFrame({"piece": [piece], "weights": [(total / number).astype(np.float32)]})

    schema = "piece int, masked long, weights array<float>"
    found = docs.select("text").mapInArrow(trained, schema).groupBy("piece") \
        .applyInPandas(averaged, "piece int, weights array<float>").collect()
    if not found:
        return weights.value
    flat = np.concatenate([np.array(w, np.float32) for _, w in sorted(found)])
    ends = np.cumsum([int(np.prod(s)) for s in _SHAPES])[:-1]
    return [w.reshape(s) for w, s in zip(np.split(flat, ends), _SHAPES, strict=True)]


def train(docs: DataFrame, rounds: int = ROUNDS) -> tuple[Corpus, list[np.ndarray]]:
    """Word counts and network weights learned from every text of ``docs``."""
    context = docs.sparkSession.sparkContext
    corpus = count_words(docs)
    weights, shared = corpus_weights(corpus.vocabulary), context.broadcast(corpus.vocabulary)
    for turn in range(rounds):
        weights = _train_round(docs, shared, context.broadcast(weights), turn)
    return corpus, weights


def score_texts(docs: DataFrame, corpus: Corpus, weights: list[np.ndarray], key: str = "doc_id") -> DataFrame:
    """``key``, ``n_words``, ``log_likelihood`` (sum over all words) and ``per_word`` (its mean; null without words)."""
    model = docs.sparkSession.sparkContext.broadcast((corpus.vocabulary, weights))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights = model.value
        for batch in batches:
            for first, data, offsets in texts.slices(batch.column("text")):
                around, own, w = _contexts(data, offsets, vocabulary)
                each = np.zeros(len(own))
                for k in range(0, len(own), BATCH):  # small enough for the processor's cache
                    each[k:k + BATCH] = class_scores(weights, around[:, k:k + BATCH], own[k:k + BATCH])
                shared = np.flatnonzero(own >= KNOWN_OUTPUTS)
                logs, listed = vocabulary.log_counts(w.hashes[shared])
                each[shared] += logs - np.log(np.maximum(vocabulary.sizes[own[shared]], 1))
                rare = shared[~listed]
                n = len(w.counts)
                ends = np.concatenate([[0], np.cumsum(np.bincount(w.doc[rare], minlength=n))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(key).slice(first, n), pa.array(w.counts), pa.array(np.bincount(w.doc, each, n)),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(w.hashes[rare].view(np.int64)))],
                    [key, "n_words", "known", "rare"])

    kind = docs.schema[key].dataType.simpleString()
    rows = with_row_keys(docs.select(key, "text").mapInArrow(scored, f"`{key}` {kind}, n_words long, known double, rare array<long>"), "_row")
    rest = (rows.select("_row", F.explode("rare").alias("word")).join(corpus.counts, "word")
            .groupBy("_row").agg(F.sum(F.log("n")).alias("rest")))
    return (rows.join(rest, "_row", "left")
            .select(key, "n_words", (F.col("known") + F.coalesce("rest", F.lit(0.0))).alias("log_likelihood"))
            .withColumn("per_word", F.try_divide("log_likelihood", "n_words")))


def text_scores_job(spark: SparkSession, source: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on all of them."""
    docs = spark.read.parquet(table_path(source, "documents"))
    return score_texts(docs, *train(docs))
