"""Language identification in two steps: the language family, then the language within it.

Texts are described by the shares of their hashed byte trigrams (letters only, ASCII case folded).
One linear support vector machine per family separates it from the others; within the winning
family, one machine for each pair of languages votes.  All machines are fitted side by side, each in
a task of its own, on at most ``MAX_EXAMPLES`` texts of a language, picked by a hash of their id.
The fitted weights grow with the number of languages, not of texts.  Every text is read whole.

Texts that are null or have no letter are ``und`` with score 0, as are all texts when nothing could be
learned.  Languages without a listed family form a family of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import texts
from marquee.sources.snapshots import materialize
from marquee.sources.tables import table_path

SLOT_BITS = 12
MAX_EXAMPLES = 1000
EPOCHS = 20
UNKNOWN = "und"
# Language families by ISO 639-1 code.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af fy lb yi",
    "romance": "fr es it pt ro ca gl oc la",
    "slavic": "ru uk be pl cs sk bg mk sr hr bs sl",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz ky tk tt",
    "indic": "hi mr ne bn gu pa ur si",
    "semitic": "ar he mt am",
    "dravidian": "ta te kn ml",
}


def family_of(lang: str) -> str:
    code = lang.lower().replace("_", "-").split("-")[0]
    return next((name for name, codes in FAMILIES.items() if code in codes.split()), lang)


def _letters() -> np.ndarray:
    flags = np.zeros(256, bool)
    flags[0x41:0x5B] = flags[0x61:0x7B] = flags[0x80:] = True
    return flags


def _profiles(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per document: square roots of its trigram shares, over ``2**SLOT_BITS`` slots."""
    n = len(offsets) - 1
    folded = np.where(_letters()[data], data, 32).astype(np.uint32)
    folded[(folded >= 65) & (folded <= 90)] += 32
    bounds = offsets[:-1]
    doc = np.repeat(np.arange(n), np.diff(offsets))
    # A document starts and ends with a gap, so its first and last letters count as such.
    before, after = np.roll(folded, 1), np.roll(folded, -1)
    before[bounds[bounds < len(data)]] = 32
    ends = offsets[1:][np.diff(offsets) > 0] - 1
    after[ends] = 32
    keys = (before << np.uint32(16)) | (folded << np.uint32(8)) | after
    useful = (folded != 32) | (before != 32)
    slots = (keys * np.uint32(2654435761)) >> np.uint32(32 - SLOT_BITS)
    counts = np.bincount((doc[useful] << SLOT_BITS) | slots[useful], minlength=n << SLOT_BITS).reshape(n, -1)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def fit_svm(x: np.ndarray, y: np.ndarray, epochs: int = EPOCHS, penalty: float = 1e-4) -> np.ndarray:
    """Weights (the last is the intercept) of a linear machine fitted by averaged hinge-loss subgradient steps."""
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())) * len(y)
    w, mean, step = np.zeros(x.shape[1]), np.zeros(x.shape[1]), 0
    order = np.random.default_rng(3)
    for epoch in range(epochs):
        for rows in np.array_split(order.permutation(len(y)), max(1, len(y) // 32)):
            step += 1
            rate = 1 / (penalty * (step + 2000))
            wrong = rows[y[rows] * (x[rows] @ w) < 1]
            w *= 1 - rate * penalty
            w += rate / len(rows) * ((y[wrong] * share[wrong]) @ x[wrong])
            if epoch >= epochs // 2:
                mean += w
    return mean


def _fit_problem(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("mix")
    x, y = np.stack(group["profile"]).astype(np.float32), group["side"].to_numpy(np.float64)
    w = fit_svm(x, y)
    spread = np.std(x @ w[:-1] + w[-1]) or 1.0
    return pd.DataFrame({"problem": [group["problem"].iloc[0]], "weights": [(w / spread).astype(np.float32)]})


def train_languages(docs: DataFrame, use: Column, max_examples: int = MAX_EXAMPLES) -> dict:
    """The fitted machines: families with their languages, and weights by problem."""
    known = docs.where("lang is not null and text is not null").where(use)
    counts = dict(known.groupBy("lang").count().collect())
    shares = {lang: min(1.0, max_examples / n) for lang, n in counts.items()}
    families: dict[str, list[str]] = {}
    for lang in sorted(counts):
        families.setdefault(family_of(lang), []).append(lang)
    problems = [("family", f, lang, 1.0 if lang in own else -1.0)
                for f, own in families.items() if len(families) > 1 for lang in counts]
    problems += [("pair", f"{a}\t{b}", lang, side) for own in families.values()
                 for a, b in combinations(own, 2) for lang, side in ((a, 1.0), (b, -1.0))]
    model = {"families": families, "weights": {}}
    if not problems:
        return model
    spark = docs.sparkSession
    share = spark.createDataFrame(list(shares.items()), "lang string, share double")
    picked = (known.join(share, "lang").withColumn("mix", F.xxhash64("doc_id", "text"))
              .where(F.pmod("mix", F.lit(1 << 30)) < F.col("share") * (1 << 30)).select("lang", "mix", "text"))

    def profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in texts.slices(batch.column("text")):
                rows = _profiles(data, offsets)
                n, size = rows.shape
                profile = pa.ListArray.from_arrays(np.arange(0, (n + 1) * size, size, dtype=np.int32), rows.reshape(-1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").slice(first, n), batch.column("mix").slice(first, n), profile], ["lang", "mix", "profile"])

    examples = materialize(picked.mapInArrow(profiled, "lang string, mix long, profile array<float>"), "language-examples")
    table = spark.createDataFrame([(f"{kind}\t{name}", lang, side) for kind, name, lang, side in problems],
                                  "problem string, lang string, side double")
    fitted = (examples.join(table, "lang").groupBy("problem")
              .applyInPandas(_fit_problem, "problem string, weights array<float>").collect())
    model["weights"] = {r[0]: np.array(r[1], np.float32) for r in fitted}
    return model


def _decide(profiles: np.ndarray, model: dict) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each profile: the best family, then the most votes within it."""
    families, weights = model["families"], model["weights"]
    margin = lambda problem: profiles @ weights[problem][:-1] + weights[problem][-1]
    names = list(families)
    if len(names) > 1:
        sides = np.column_stack([margin(f"family\t{f}") for f in names])
        best = sides.argmax(axis=1)
        sure = 1 / (1 + np.exp(-4 * np.clip(sides.max(axis=1), -8, 8)))
    else:
        best, sure = np.zeros(len(profiles), int), np.ones(len(profiles))
    out = np.empty(len(profiles), object)
    for k, name in enumerate(names):
        rows, langs = np.flatnonzero(best == k), families[name]
        if len(langs) == 1 or not len(rows):
            out[rows] = langs[0]
            continue
        votes, strength = np.zeros((len(rows), len(langs))), np.zeros((len(rows), len(langs)))
        for a, b in combinations(range(len(langs)), 2):
            m = margin(f"pair\t{langs[a]}\t{langs[b]}")[rows]
            votes[:, a] += m >= 0
            votes[:, b] += m < 0
            strength[:, a] += np.tanh(m)
            strength[:, b] -= np.tanh(m)
        choice = (votes + strength / (2 * len(langs))).argmax(axis=1)
        out[rows] = np.array(langs, object)[choice]
        mean = strength[np.arange(len(rows)), choice] / (len(langs) - 1)
        sure[rows] *= 1 / (1 + np.exp(-4 * mean))
    return out, sure


def predict_languages(docs: DataFrame, model: dict, key: str = "doc_id") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` of every text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    ascii_letters = _letters()
    ascii_letters[0x80:] = False

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in texts.slices(batch.column("text")):
                n = len(offsets) - 1
                seen = np.concatenate([[0], np.cumsum(ascii_letters[data])])
                lettered = seen[offsets[1:]] > seen[offsets[:-1]]
                for i in np.flatnonzero(~lettered):
                    lettered[i] = any(map(str.isalpha, data[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8", "replace")))
                if shared.value["families"]:
                    lang, score = _decide(_profiles(data, offsets), shared.value)
                else:
                    lang, score, lettered = np.full(n, UNKNOWN, object), np.zeros(n), np.zeros(n, bool)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(key).slice(first, n), pa.array(np.where(lettered, lang, UNKNOWN), pa.string()),
                     pa.array(np.where(lettered, score, 0.0).astype(np.float64))], [key, "lang_pred", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(predicted, f"`{key}` {kind}, lang_pred string, score double")


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def language_job(spark: SparkSession, source: str) -> DataFrame:
    """Language of every document; a fifth of the ids is never learned from."""
    docs = spark.read.parquet(table_path(source, "documents"))
    model = train_languages(docs, ~_held_out())
    return predict_languages(docs, model).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")
