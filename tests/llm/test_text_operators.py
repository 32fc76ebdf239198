"""Text operators against plain versions of the same rules, on small tables made up for the test."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from marquee.llm import credentials, decontamination, jaccard_join, language, line_dedup, mixing, pseudo_likelihood, quality
from marquee.llm import texts as text_hashes

DOCS = "doc_id long, text string, lang string, source string, id string, size int, node string"
RNG = random.Random(4)
VOCABULARY = ["".join(RNG.choices("abcdefghij", k=RNG.randint(2, 7))) for _ in range(900)]


def prose(n: int) -> list[str]:
    return RNG.choices(VOCABULARY, k=n)


def table(spark, texts, lang="en", source="a"):
    """Documents with three further columns whose names clash with those the operators use inside."""
    rows = [(i, t, lang, source, "x", 1, "y") for i, t in texts]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def copies():
    base = prose(300)
    near = base[:150] + ["changed"] + base[151:]
    far = base[:200] + prose(100)
    return [(1, " ".join(base)), (2, " ".join(base).upper()), (3, " ".join(near)), (4, " ".join(far)), (5, None), (6, ""),
            (7, "one two"), (8, "ONE\ttwo "), (None, " ".join(base)), (9, " ".join(prose(20_000))), (9, " ".join(prose(30))),
            *[(100 + i, " ".join(base[:290] + prose(i % 10))) for i in range(40)]]


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80), (3, 50)])
def test_jaccard_groups_equal_all_pairs(spark, copies, n, percent):
    sets = []
    for _, text in copies:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    group = list(range(len(sets)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((copies[i][0] for i in range(len(sets)) if group[i] == g and copies[i][0] is not None), default=None) for g in group}
    want = Counter((copies[i][0], len(sets[i]), least[group[i]]) for i in range(len(sets)))
    got = Counter(tuple(r) for r in jaccard_join.jaccard_groups(table(spark, copies), n, percent).collect())
    assert got == want


def test_jaccard_groups_of_tiny_and_empty_tables(spark):
    assert jaccard_join.jaccard_groups(table(spark, []), 3, 90).collect() == []
    assert jaccard_join.keep_one_of_each(table(spark, [])).collect() == []
    found = jaccard_join.jaccard_groups(table(spark, [(1, "a b c"), (2, "A b\tc"), (3, "a"), (4, None)]), 3, 90).collect()
    assert sorted(tuple(r) for r in found) == [(1, 1, 1), (2, 1, 1), (3, 1, 3), (4, 0, 4)]


def test_one_deletion_index_finds_the_same_groups(spark, copies, monkeypatch):
    plain = Counter(tuple(r) for r in jaccard_join.jaccard_groups(table(spark, copies), 3, 90).collect())
    chosen = jaccard_join.allocate
    assert chosen(260, 320, 10 ** 9, 90).deletions and not chosen(260, 320, 10, 90).deletions
    monkeypatch.setattr(jaccard_join, "allocate", lambda low, high, _, percent: chosen(low, high, 10 ** 9, percent))
    assert Counter(tuple(r) for r in jaccard_join.jaccard_groups(table(spark, copies), 3, 90).collect()) == plain


def test_long_texts_have_fewer_signatures_than_words():
    limits = jaccard_join.band_limits(500)
    band = jaccard_join.size_bands(limits, dict.fromkeys(range(len(limits)), 100_000), 5, 80)[-1]
    items = np.unique(np.random.default_rng(1).integers(0, 1 << 64, 500, np.uint64))
    assert len(jaccard_join._signatures(items, 0, band)) < len(items) / 2


def test_benchmark_words_are_found_where_windows_occur(spark):
    item, short = prose(40), ["zzz", "yyy", "xxx"]
    texts = [(1, " ".join(prose(50) + item[5:15] + prose(50))), (2, " ".join(prose(50) + item[5:14] + prose(50))),
             (3, ", ".join(item).upper()), (4, "so ZZZ-yyy xxx!"), (5, None), (6, ""), (None, " ".join(short)),
             (7, " ".join(item[:12] + item[:12]))]
    items = spark.createDataFrame([(10, " ".join(item)), (9, " ".join(short)), (8, None), (7, "")], "item_id long, text string")
    found = {r.id: (r.n_words, r.n_hit, r.item_ids) for r in decontamination.find_contamination(table(spark, texts), items).collect()}
    assert found == {1: (110, 10, ["10"]), 2: (109, 0, []), 3: (40, 40, ["10"]), 4: (4, 3, ["9"]), 5: (0, 0, []), 6: (0, 0, []),
                     None: (3, 3, ["9"]), 7: (24, 24, ["10"])}
    assert [r.doc_id for r in decontamination.drop_contaminated(table(spark, texts), items).orderBy("doc_id").collect()] == [2, 5, 6]
    assert decontamination.find_contamination(table(spark, texts), items.limit(0)).where("n_hit > 0").count() == 0


def test_contaminated_rows_go_whatever_their_id(spark):
    item = " ".join(prose(12))
    texts = [(None, item), (None, "clean"), (1, item), (1, "clean too")]
    left = decontamination.drop_contaminated(table(spark, texts), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {(r.doc_id, r.text) for r in left.collect()} == {(None, "clean"), (1, "clean too")}


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    one, two, three = (" ".join(prose(40)) for _ in range(3))
    texts = [(None, one), (4, one), (4, one), (3, one), (None, two), (None, two), (3, three), (5, ""), (5, None)]
    left = jaccard_join.keep_one_of_each(table(spark, texts)).collect()
    assert Counter((r.doc_id, r.text) for r in left) == Counter([(3, one), (None, two), (3, three), (5, ""), (5, None)])


def test_repeated_and_similar_lines_stay_once(spark):
    line, other = " ".join(prose(60)), " ".join(prose(30))
    near = line[:-3] + "end"
    texts = [(1, f"{other}\n\nok\n \n"), (2, f"{line}\nok\n{line}"), (3, f"{near}\n{other}\nown words here"), (4, None), (5, ""), (6, line)]
    rows = line_dedup.drop_repeated_lines(table(spark, texts), removed="gone").collect()
    assert {r.doc_id: (r.text, r.gone) for r in rows} == {
        1: (f"{other}\n\nok\n \n", 0), 2: (line, 2), 3: ("own words here", 2), 4: (None, 0), 5: ("", 0), 6: ("", 1)}
    assert rows[0].node == "y" and rows[0].size == 1


def test_near_copies_of_lines_are_found_at_any_character(spark):
    """The lines are random words and Chinese characters made up for the test."""
    words = " ".join("".join(RNG.choices("klmnopqrst", k=5)) for _ in range(13))
    unspaced = "".join(chr(RNG.randint(0x4E00, 0x9FA5)) for _ in range(150))
    texts = [(1, words), (2, words + "."), (3, unspaced), (4, "新" + unspaced), (5, unspaced[75:] + unspaced[:40] + words[:40])]
    rows = line_dedup.drop_repeated_lines(table(spark, texts)).collect()
    assert {r.doc_id for r in rows if r.text} == {1, 3, 5}


def test_similar_lines_meet_in_a_bucket(spark):
    """Recall against all pairs at similarity 0.8 or more, for short, long and repetitive lines made up for the test."""
    def cut(line):
        return {line[i:i + line_dedup.SHINGLE] for i in range(len(line) - line_dedup.SHINGLE + 1)}

    lines = []
    for i in range(400):
        line = " ".join(prose(RNG.choice([4, 12, 40, 150]))) * RNG.choice([1, 1, 3])
        at = [RNG.randrange(len(line)) for _ in range(max(1, len(line) // 90))]
        lines += [line, "".join("#" if k in at else c for k, c in enumerate(line))]
    frame = spark.createDataFrame(list(enumerate(lines)), "node long, line string")
    buckets = {}
    for r in line_dedup.line_buckets(frame).collect():
        buckets.setdefault(r.node, set()).add(r.bucket)
    sets = [cut(line) for line in lines]
    near = [(a, b) for a in range(len(sets)) for b in range(a) if 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b])]
    assert len(near) > 100 and sum(bool(buckets[a] & buckets[b]) for a, b in near) >= 0.95 * len(near)


def test_lines_with_the_same_pieces_share_all_buckets(spark):
    """Repeats within a line, made up for the test, do not count, however few different pieces it has."""
    phrase = " ".join(prose(12)) + " "
    lines = [phrase * 3, phrase * 4, "ab " * 50, "ab " * 60, "-" * 9, "-" * 300]
    frame = spark.createDataFrame(list(enumerate(lines)), "node long, line string")
    buckets = {}
    for r in line_dedup.line_buckets(frame).collect():
        buckets.setdefault(r.node, []).append(r.bucket)
    assert all(len(set(b)) == line_dedup.BANDS for b in buckets.values())
    assert all(sorted(buckets[i]) == sorted(buckets[i + 1]) for i in (0, 2, 4)) and not set(buckets[0]) & set(buckets[2])


def test_mix_meets_targets_and_repeats_itself(spark):
    docs = table(spark, [(i, " ".join(prose(1 + i % 90))) for i in range(300)]).unionAll(
        table(spark, [(1000 + i, " ".join(prose(20))) for i in range(40)], source=None)).unionAll(
        table(spark, [(2000, None), (2001, "")], source="b"))
    targets = {r.source: r for r in mixing.source_targets(docs.select("source", mixing.word_count("text").alias("size"))).collect()}
    assert targets[None].target == 3 * targets[None].source_size and targets["b"].target == 0
    mixed = mixing.mix_sources(docs.drop("size"))
    taken = Counter()
    for r in mixed.collect():
        taken[r.source] += len(r.text.split())
    assert all(abs(taken[s] - r.target) <= 0.02 * r.target for s, r in targets.items())
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mix_sources(docs.drop("size")).collect()))
    quotas = spark.createDataFrame([([7, 0, 100, 21],)], "quotas array<int>")
    shards = [r.quotas for r in mixing.split_quotas(quotas, 3).collect()]
    assert [sum(q) for q in zip(*shards)] == [7, 0, 100, 21] and {sum(s) for s in shards} == {16}


def test_secrets_by_pattern_and_by_learned_format(spark):
    """The credentials are random letters made up for the test."""
    key = lambda: "".join(RNG.choices("0123456789", k=6)) + "-" + "".join(RNG.choices("GHKLMNPQ", k=20))
    texts = [(i, f"é api_key: '{key()}' end") for i in range(60)]
    hidden = key()
    texts += [(100, f"see {hidden} there"), (101, "donaudampfschifffahrtsgesellschaft"), (102, None), (103, "AKIA" + "X" * 11), (104, "a" * 32)]
    rows = {r.doc_id: r for r in credentials.find_secrets(table(spark, texts)).collect()}
    assert [(s.kind, s.start, s.end) for s in rows[3].base] == [("assign", 2, 2 + 10 + 27)]
    assert [(s.start, s.value) for s in rows[100].learned] == [(4, hidden)]
    assert not (rows[101].learned or rows[102].base or rows[103].base) and [s.kind for s in rows[104].base] == ["hex"]


def test_bare_keys_are_found_however_many_there_are(spark):
    """The credentials are random letters made up for the test."""
    key = lambda n: "".join(RNG.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=n))
    texts = [(i, f"the token={key(16 + i % 2 * 16)} is of use to them") for i in range(300)]
    texts += [(1000 + i, f"so it was {key(16 + i % 2 * 16)} and considerable understanding") for i in range(900)]
    found = [r.learned for r in credentials.find_secrets(table(spark, texts)).where("doc_id >= 1000").collect()]
    assert sum([s.start for s in spans] == [10] for spans in found) > 850


def test_classifiers_on_unseen_texts(spark, sf001):
    for job, right in ((quality.quality_job, "predicted = quality"), (language.language_job, "lang_pred = lang")):
        truth = spark.read.parquet(f"{sf001}/{'labels' if job is quality.quality_job else 'documents'}.parquet")
        seen = job(spark, sf001).where("held_out").join(truth, "doc_id").selectExpr(f"avg(int({right})) AS share").first().share
        assert seen > 0.9
    odd = table(spark, [(1, None), (2, ""), (3, "12 ★ 34")])
    model = {"families": {"germanic": ["en"]}, "weights": {}}
    assert {tuple(r)[1:] for r in language.predict_languages(odd, model).collect()} == {("und", 0.0)}
    assert quality.score_quality(odd, None).where("score = 1").count() == 3


def test_every_place_is_masked_once():
    data = np.frombuffer(b"of the " * 500 + b"so it is", np.uint8)
    w = text_hashes.words(data, np.array([0, 3500, len(data)]), text_hashes.alphanumeric(), text_hashes.lower_ascii())
    turns = [pseudo_likelihood.masked_places(w, turn) for turn in range(pseudo_likelihood.ROUNDS)]
    assert sorted(np.concatenate(turns)) == list(range(1003)) and all(len(set(t % 2)) == 2 for t in turns)


def test_training_raises_the_likelihood_of_ordered_text(spark):
    cycle = [(i, " ".join(VOCABULARY[:12] * 40)) for i in range(40)] + [(99, None), (98, "")]
    docs = table(spark, cycle)
    words, weights = pseudo_likelihood.train(docs, rounds=30)
    before = pseudo_likelihood.score_texts(docs, words, pseudo_likelihood.initial_weights()).agg({"log_likelihood": "sum"}).first()[0]
    rows = pseudo_likelihood.score_texts(docs, words, weights).collect()
    assert sum(r.log_likelihood for r in rows) > before / 2
    assert {r.doc_id: (r.n_words, r.log_likelihood, r.per_word) for r in rows if r.doc_id > 90} == {98: (0, 0, None), 99: (0, 0, None)}


def test_every_word_has_a_probability_of_its_own(spark):
    """Words that share a class differ by their counts, whether tasks carry those or a join adds them."""
    times = {f"w{i}": 1 + i % 9 for i in range(4000)}
    docs = table(spark, [(i, " ".join(w for w, n in times.items() if n > i)) for i in range(9)])
    words = table(spark, list(enumerate(times)))
    for most in (1000, 10_000):
        corpus = pseudo_likelihood.count_words(docs, most)
        rows = pseudo_likelihood.score_texts(words, corpus, pseudo_likelihood.corpus_weights(corpus.vocabulary)).collect()
        assert len(rows) == len(times) and abs(sum(np.exp(r.log_likelihood) for r in rows) - 1) < 0.01
        assert all(abs(r.log_likelihood - np.log(times[f"w{r.doc_id}"] / sum(times.values()))) < 0.5 for r in rows)
