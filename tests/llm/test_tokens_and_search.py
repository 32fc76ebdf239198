"""Token ids, token alignment and lexical search against the tokenizers themselves and against plain loops.

All texts are made up for the test; some are deliberately odd.
"""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece
import tiktoken
import tokenizers

from marquee.llm import byte_bpe, text_search, token_alignment

DOCS = "doc_id long, text string, id string, item int, slice int, ids string, term string"
RNG = random.Random(11)
VOCABULARY = ["".join(RNG.choices("aeinorst", k=RNG.randint(1, 9))) for _ in range(300)]
ODD = [None, "", " ", "\n", "  a", "a  b\n c ", "it's we'll 42 €5", "x" * 3001, "ab" * 900, "　 wide  　spaces", "a▁b", "▁ ▁",
       "<|endoftext|> <s> <0x41>", "naïve Ünicode 漢字かな交じり文 🎬🎬", "tab\tnul\x00end", "-" * 400]


def table(spark, texts, first=0):
    return spark.createDataFrame([(i, t, "x", 1, 2, "y", "z") for i, t in enumerate(texts, first)], DOCS)


def prose(n):
    return " ".join(RNG.choices(VOCABULARY, k=n)).capitalize() + "."


@pytest.fixture(scope="module")
def documents():
    copy = prose(120)
    return [*ODD, copy, copy, *(prose(RNG.randint(1, 200)) for _ in range(60)), "\n".join(prose(12) for _ in range(2000))]


@pytest.fixture(scope="module")
def folder():
    return Path(os.environ["TOKENIZER_DIR"])


def test_ids_are_those_of_the_tokenizer_and_decode_to_the_text(spark, documents, folder):
    raw = (folder / byte_bpe.RANKS).read_bytes()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, raw.splitlines())}
    whole = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = byte_bpe.decode(byte_bpe.encode(table(spark, documents), raw), raw).collect()
    assert len(found) == len(documents)
    for row in found:
        text = documents[row.id] or ""
        assert (row.ids, bytes(row.data)) == (whole.encode_ordinary(text), text.encode())
    assert sorted(byte_bpe.round_trip(table(spark, documents), raw).collect()) == sorted(found)
    assert byte_bpe.decode(byte_bpe.encode(table(spark, []), raw), raw).collect() == []
    assert [tuple(r) for r in byte_bpe.decode(byte_bpe.encode(table(spark, [None]), raw), raw).collect()] == [(0, [], b"")]


def test_words_are_merged_anew_once_forgotten(monkeypatch, folder):
    monkeypatch.setattr(byte_bpe, "KNOWN_WORDS", 2)
    encoder = byte_bpe.Encoder((folder / byte_bpe.RANKS).read_bytes())
    words = byte_bpe.pa.array([b"quizzaciously", b"zyxwvuts", b"the", b"qqqqqqq"])
    assert encoder._words(words).to_pylist() == encoder._words(words).to_pylist()


def plain_alignment(both, text):
    """Groups and overlapping pairs by walking both token lists byte by byte."""
    a, b = both.a.encode(" " + text, add_special_tokens=False).ids, both.b.encode(text)
    if not text or not b"".join(both.a_bytes[i] for i in a) == (" " + text).encode() == b"".join(both.b_bytes[i] for i in b):
        return None
    side_a = [i for i, token in enumerate(a) for _ in both.a_bytes[token]]
    side_b = [i for i, token in enumerate(b) for _ in both.b_bytes[token]]
    links = sorted(set(zip(side_a, side_b)))
    groups, held = [], (set(), set())
    for at, (i, j) in enumerate(zip(side_a, side_b), 1):
        held[0].add(i), held[1].add(j)
        if at == len(side_a) or (side_a[at] != i and side_b[at] != j):
            groups.append("|".join(",".join(str(side[k]) for k in sorted(ks)) for side, ks in zip((a, b), held)))
            held = (set(), set())
    return len(a), len(b), groups, [(a[i], b[j]) for i, j in links]


def test_alignment_equals_a_walk_over_all_bytes(spark, documents, folder):
    files = [(folder / name).read_bytes() for name in (token_alignment.BYTE_VOCABULARY, token_alignment.PIECE_VOCABULARY)]
    both = token_alignment.Tokenizers(*files)
    walked = [plain_alignment(both, text or "") for text in documents]
    counts = Counter(pair for found in walked if found for pair in found[3])
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    want = {}
    for i, found in enumerate(walked):
        want[i] = (0, 0, 0, 0, 0, 0, "")
        if found:
            n_a, n_b, groups, links = found
            want[i] = (n_a, n_b, len(groups), len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links),
                       hashlib.sha256(";".join(groups).encode()).hexdigest())
    got = {r[0]: tuple(r)[1:] for r in token_alignment.align(table(spark, documents), *files).collect()}
    assert got == want and sum(found is None for found in walked) == 4
    assert token_alignment.align(table(spark, []), *files).collect() == []


def test_groups_end_where_both_sides_do():
    ends = token_alignment.np.array
    assert token_alignment.last_of_group(ends([2, 4, 6, 7]), ends([1, 3, 5, 6, 7])).tolist() == [2, 2, 2, 3, 2, 2, 2, 2, 3]


def plain_search(documents, items):
    """Every item scored against every document."""
    def terms(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]

    split = [(i, terms(text)) for i, text in documents]
    n_docs, length = sum(bool(t) for _, t in split), sum(len(t) for _, t in split)
    holding = Counter(t for _, found in split for t in set(found))
    rows = []
    for item, text in items:
        scored = []
        for i, found in split:
            counts, m = Counter(found), 25 + 75 * len(found) * n_docs // max(1, length)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10 ** 9 * counts[t] // (1000 * counts[t] + 8 * m))
                        for t in terms(text) if counts[t])
            scored.append((-score, i is None, i))
        best = sorted(s for s in scored if s[0] < 0)[:text_search.TOP]
        rows += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(best, 1)]
    return rows


@pytest.mark.parametrize("block", [text_search.BLOCK_BYTES, 600])
def test_search_equals_scoring_every_document(spark, documents, monkeypatch, block):
    monkeypatch.setattr(text_search, "BLOCK_BYTES", block)
    items = [(i, prose(RNG.randint(1, 40))) for i in range(12)] + [(12, None), (13, ""), (14, "漢字かな交じり文 NAÏVE"), (15, documents[20]), (15, "nowhere!"), (None, "ab-42")]
    asked = spark.createDataFrame([(i, t, 1, 2) for i, t in items], "item_id long, text string, item int, doc_id int")
    got = Counter(tuple(r) for r in text_search.search(table(spark, documents), asked).collect())
    assert got == Counter(plain_search(list(enumerate(documents)), items))


def test_search_of_empty_tables(spark):
    asked = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert text_search.search(table(spark, []), asked).collect() == []
    assert text_search.search(table(spark, ["some words"]), asked.limit(0)).collect() == []
