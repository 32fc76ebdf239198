"""Secret scan: fixed patterns, and formats learned from the credentials that the patterns find.

Three patterns find assigned secrets, access keys and hexadecimal tokens.  The values they find teach
probabilistic automata, one per kind: their prefix tree's states are merged wherever the symbols and endings
that follow do not differ significantly (Hoeffding bound).  The texts are then read again, and every other run of
key characters that is as long as a kind's values can be is scored: it is reported as ``format`` when that kind's
automaton finds it at least as likely as the weakest of its own examples, and likelier than the spelling of ordinary
words does.  Ordinary are the runs too short for any credential, so no number of credentials changes their spelling.

An automaton is fitted on at most ``MAX_EXAMPLES`` distinct values of up to ``LONGEST_EXAMPLE`` characters,
picked by hash; all texts are scanned and all candidates scored whole.  Offsets count code points.  Null texts
count as empty.  Rows that repeat a document id are scanned one by one.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import texts
from marquee.sources.snapshots import materialize
from marquee.sources.tables import table_path

MAX_EXAMPLES = 400
LEAST_EXAMPLES = 20
LONGEST_EXAMPLE = 200
SIGNIFICANCE = 0.05

KINDS = ("assign", "access", "hex")
# Kind: pattern, the group that holds the value, and the value's least length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 8),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile("(?<![0-9a-f])[0-9a-f]{32,}"), 0, 32),
}
SHORTEST = min(least for _, _, least in PATTERNS.values())
CANDIDATE = re.compile(rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{SHORTEST},}}")
# Cheap tests that a text may hold a match at all.
_HINTS = {"assign": "(?i)(passw|secret|token|api_?key)", "access": "AKIA", "hex": "[0-9a-f]{32}",
          "candidate": f"[A-Za-z0-9+/_=-]{{{SHORTEST}}}"}

_SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def scan_text(text: str, hints: set[str]) -> tuple[list[tuple], list[tuple]]:
    """The pattern spans of one text in order, and the candidate runs that none of them touches."""
    base = []
    for rank, kind in enumerate(KINDS):
        if kind in hints:
            pattern, group, least = PATTERNS[kind]
            base += [(m.start(), rank, m.end(), m[group]) for m in pattern.finditer(text) if len(m[group]) >= least]
    base.sort()
    spans = [(KINDS[rank], start, end, value) for start, rank, end, value in base]
    runs = [(m.start(), m.end(), m[0]) for m in CANDIDATE.finditer(text)] if "candidate" in hints else []
    free = [("format", a, b, v) for a, b, v in runs if not any(a < end and start < b for _, start, end, _ in spans)]
    return spans, free


def _scan(batches: Iterator[pa.RecordBatch], credible: Callable[[str], bool] | None = None) -> Iterator[pa.RecordBatch]:
    """The pattern spans of every text, and the candidates that ``credible`` accepts."""
    names = ["kind", "start", "end", "value"]
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())]))
    for batch in batches:
        column = batch.column(1)
        hints = {k: pc.fill_null(pc.match_substring_regex(column, p), False).to_pylist() for k, p in _HINTS.items()
                 if credible or k != "candidate"}
        base, free = [], []
        for i in range(len(column)):
            seen = {k for k, flags in hints.items() if flags[i]}
            spans, runs = scan_text(column[i].as_py(), seen) if seen else ([], [])
            base.append([dict(zip(names, s, strict=True)) for s in spans])
            free.append([dict(zip(names, s, strict=True)) for s in runs if credible(s[3])])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(base, kind), pa.array(free, kind)],
                                         ["doc_id", "base", "learned"])


def symbols(value: str) -> str:
    """The value with every character replaced by its class; punctuation stands for itself."""
    return "".join("0" if c.isdigit() else "f" if "a" <= c <= "f" else "z" if "g" <= c <= "z" else
                   "F" if "A" <= c <= "F" else "Z" if "G" <= c <= "Z" else c for c in value)


class Automaton:
    """A probabilistic automaton over symbols, inferred by merging compatible states of a prefix tree."""

    def __init__(self, words: list[str], significance: float = SIGNIFICANCE) -> None:
        self.bound = math.sqrt(0.5 * math.log(2 / significance))
        self.seen, self.ends, self.next, self.times = [0], [0], [{}], [Counter()]
        for word in words:
            state = 0
            self.seen[0] += 1
            for symbol in word:
                self.times[state][symbol] += 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.seen)
                    self.seen.append(0), self.ends.append(0), self.next.append({}), self.times.append(Counter())
                state = self.next[state][symbol]
                self.seen[state] += 1
            self.ends[state] += 1
        self._infer()

    def _differs(self, f1: int, n1: int, f2: int, n2: int) -> bool:
        return abs(f1 / n1 - f2 / n2) > self.bound * (1 / math.sqrt(n1) + 1 / math.sqrt(n2))

    def _compatible(self, a: int, b: int) -> bool:
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            n1, n2 = self.seen[a], self.seen[b]
            if self._differs(self.ends[a], n1, self.ends[b], n2):
                return False
            for symbol in self.times[a].keys() | self.times[b].keys():
                if self._differs(self.times[a][symbol], n1, self.times[b][symbol], n2):
                    return False
                if symbol in self.next[a] and symbol in self.next[b]:
                    waiting.append((self.next[a][symbol], self.next[b][symbol]))
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the subtree at ``tree`` to the state ``into``."""
        waiting = [(into, tree)]
        while waiting:
            into, tree = waiting.pop()
            self.seen[into] += self.seen[tree]
            self.ends[into] += self.ends[tree]
            self.times[into] += self.times[tree]
            for symbol, child in self.next[tree].items():
                if symbol in self.next[into]:
                    waiting.append((self.next[into][symbol], child))
                else:
                    self.next[into][symbol] = child

    def _infer(self) -> None:
        kept, at = [0], 0
        while at < len(kept):
            state = kept[at]
            for symbol in sorted(self.next[state]):
                child = self.next[state][symbol]
                if child in kept:
                    continue
                match = next((k for k in kept if self._compatible(k, child)), None)
                if match is None:
                    kept.append(child)
                else:
                    self.next[state][symbol] = match
                    self._fold(match, child)
                    at = -1  # folding may have given earlier states new successors
                    break
            at += 1

    def table(self) -> dict:
        """Log-probabilities by state: symbol to (next state, logarithm); "" ends the word."""
        out, waiting = {}, [0]
        while waiting:
            state = waiting.pop()
            if str(state) in out:
                continue
            total = self.seen[state] + 1
            row = {s: [str(self.next[state][s]), math.log(n / total)] for s, n in self.times[state].items()}
            out[str(state)] = row | {"": ["", math.log((self.ends[state] + 0.5) / total)]}
            waiting += self.next[state].values()
        return out


UNSEEN = math.log(1e-4)


def likelihood(table: dict, word: str) -> float:
    """Mean log-probability of the word's symbols and its end; a symbol never seen in a state keeps the state."""
    state, total = "0", 0.0
    for symbol in word:
        following = table[state].get(symbol)
        total += following[1] if following else UNSEEN
        state = following[0] if following else state
    return (total + table[state][""][1]) / (len(word) + 1)


def _learn(group: pd.DataFrame) -> pd.DataFrame:
    words = [symbols(v) for v in group.sort_values("mix")["value"]]
    if len(words) < LEAST_EXAMPLES:
        return pd.DataFrame({"kind": [group["kind"].iloc[0]], "model": [None]})
    table = Automaton(words).table()
    weakest = min(likelihood(table, w) for w in words)
    return pd.DataFrame({"kind": [group["kind"].iloc[0]], "model": [json.dumps(
        {"table": table, "weakest": weakest, "least": PATTERNS[group["kind"].iloc[0]][2]})]})


def learn_formats(scanned: DataFrame, max_examples: int = MAX_EXAMPLES) -> list[dict]:
    """One automaton for each kind with enough distinct examples, with the likelihood of its weakest one."""
    values = materialize(scanned.select(F.explode("base").alias("s")).select("s.kind", "s.value")
                         .where(F.length("value") <= LONGEST_EXAMPLE).distinct().withColumn("mix", F.xxhash64("value")), "secrets")
    share = F.least(F.lit(1.0), max_examples / F.col("n"))
    picked = values.join(values.groupBy("kind").agg(F.count("value").alias("n")), "kind") \
        .where(F.pmod("mix", F.lit(1 << 30)) < share * (1 << 30)).select("kind", "value", "mix")
    return [json.loads(r[0]) for r in picked.groupBy("kind").applyInPandas(_learn, "kind string, model string")
            .where("model is not null").orderBy("kind").select("model").collect()]


def _spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each byte stands in a run of key characters too short for a credential; byte 0 counts the runs."""
    inside = np.zeros(256, bool)
    inside[list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_=-")] = True
    codes, counts = texts.lower_ascii(), np.zeros(256, np.int64)
    for batch in batches:
        for _, data, offsets in texts.slices(batch.column(0)):
            w = texts.words(data, offsets, inside, codes)
            short = w.end - w.start < SHORTEST
            edges = np.zeros(len(data) + 1, np.int8)
            edges[w.start[short]] += 1
            edges[w.end[short]] -= 1
            counts += np.bincount(data[np.cumsum(edges[:-1], dtype=np.int8) > 0], minlength=256)
            counts[0] += short.sum()
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(256, dtype=np.int32)), pa.array(counts)], ["byte", "n"])


def ordinary_words(docs: DataFrame) -> dict[str, float]:
    """Log-share of each symbol in the corpus's ordinary words; "" is the end of a word."""
    counts = Counter()
    for byte, n in docs.select("text").mapInArrow(_spelled, "byte int, n long").groupBy("byte").agg(F.sum("n")).where("sum(n) > 0").collect():
        counts[symbols(chr(byte)) if byte else ""] += n
    return {symbol: math.log(n / counts.total()) for symbol, n in counts.items()}


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` with ``base`` (spans found by pattern) and ``learned`` (spans found by format)."""
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, base {_SPANS}, learned {_SPANS}"
    models = learn_formats(docs.mapInArrow(_scan, schema))
    if not models:
        return docs.mapInArrow(_scan, schema)
    plain = ordinary_words(docs)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(1 << 16)
        def likely(word: str) -> bool:
            usual = sum(plain.get(s, UNSEEN) for s in [*word, ""]) / (len(word) + 1)
            return any(len(word) >= m["least"] and (p := likelihood(m["table"], word)) >= m["weakest"] and p > usual for m in models)

        return _scan(batches, lru_cache(1 << 16)(lambda value: likely(symbols(value))))

    return docs.mapInArrow(scan, schema)


def _listed(spans: str) -> str:
    return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"


def secrets_job(spark: SparkSession, source: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the pattern spans, and all spans."""
    found = find_secrets(spark.read.parquet(table_path(source, "documents")))
    number = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    # Pattern spans are in order already; "format" spans never overlap them, so the start alone orders all.
    every = """array_sort(concat(base, learned), (a, b) -> CASE WHEN a.start <> b.start THEN a.start - b.start
               ELSE array_position(array('assign', 'access', 'hex', 'format'), a.kind)::int
                  - array_position(array('assign', 'access', 'hex', 'format'), b.kind)::int END)"""
    return found.select("doc_id", *map(number, KINDS), F.sha2(F.expr(_listed("base")), 256).alias("base_sha256"),
                        F.expr(_listed(every)).alias("spans"))
