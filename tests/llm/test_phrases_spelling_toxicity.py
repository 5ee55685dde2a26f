"""Collocations, spelling variants and toxicity against plain Python versions, on small tables. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from basketlens.llm import chains, collocations, spelling, toxicity

SCHEMA = "doc_id long, text string, lang string, n long, word string, part int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def rows():
    """Texts with frequent phrases, copies, a passage in capitals, nulls, empty ones and a long one."""
    pick = random.Random(11)
    words = ["as", "well", "new", "york", "city", "É", "é", "$5", "q r", *"abcdefg"]
    text = lambda n: "".join(pick.choice(words) + pick.choice([" ", " ", " ", "\t", ", ", ".", "\n", "  "]) for _ in range(n))
    texts = [text(pick.choice([3, 40, 90])) for _ in range(50)] + ["New York City as well"] * 12 + [text(20000), None, "", " \t", ".,;", "one"]
    return [(i, t, ["en", None, "de"][i % 3], i, "w", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def phrase_counts(rows, longest):
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            w = re.findall("[^ \t]+", piece)
            counts[lang][()] += len(w)
            for k in range(1, longest + 1):
                counts[lang].update(tuple(w[i:i + k]) for i in range(len(w) - k + 1))
    return counts


@pytest.mark.parametrize("longest", [2, 4])
def test_phrase_counts(docs, rows, empty, monkeypatch, longest):
    monkeypatch.setattr(collocations, "RANGE_BYTES", 20_000)
    got = {(r["group"], tuple(r.words)): r.n for r in collocations.count_phrases(docs, longest=longest, least=4).collect()}
    want = {(lang, p): n for lang, c in phrase_counts(rows, longest).items() for p, n in c.items() if n >= 4}
    assert got == want
    assert collocations.count_phrases(empty).count() == 0


def test_collocations_by_their_loosest_cut(docs, rows, empty):
    got = [(r["group"], r.phrase, r.a, r.l, r.r, r.n, r.score) for r in
           collocations.collocations(collocations.count_phrases(docs), top=30).orderBy("group", "rank").collect()]
    want = []
    for lang, c in sorted(phrase_counts(rows, 3).items(), key=lambda x: x[0] or ""):
        found = []
        for p, a in c.items():
            inside = any(len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))) and m >= 10 and 100 * m >= 50 * a for q, m in c.items())
            if len(p) > 1 and a >= 10 and not inside:
                score, k = min((1000000 * a * a // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        want += [(lang, p.decode(), -a, left, right, c[()], -s) for s, a, p, left, right in sorted(found)[:30]]
    assert got == want
    assert collocations.collocations(collocations.count_phrases(empty)).count() == 0


def test_paths_hold_the_words_that_always_follow(spark):
    docs = spark.createDataFrame([("x the quick brown fox jumps over it",)] * 6 + [("the quick brown fox jumps", )] * 2, "text string").selectExpr("text", "'en' AS lang")
    paths = collocations.compact_paths(collocations.count_phrases(docs, least=2))
    assert {tuple(r.words): " ".join(r.path) for r in paths.collect()} == {
        ("x", "the", "quick"): "x the quick", ("the", "quick", "brown"): "the quick brown fox jumps", ("quick", "brown", "fox"): "the quick brown fox jumps",
        ("brown", "fox", "jumps"): "the quick brown fox jumps", ("fox", "jumps", "over"): "fox jumps over it", ("jumps", "over", "it"): "fox jumps over it"}


def test_chains_of_any_length(spark):
    links = [(f"a{i}", f"a{i + 1}") for i in range(37)] + [("b", "a30"), ("c", "d")]
    got = {r["item"]: (r["last"], r.steps) for r in chains.chain_ends(spark.createDataFrame(links, "item string, next string")).collect()}
    assert got == {**{f"a{i}": ("a37", 37 - i) for i in range(37)}, "b": ("a37", 8), "c": ("d", 1)}
    assert chains.chain_ends(spark.createDataFrame([], "item string, next string")).count() == 0


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_words_one_letter_apart(spark, empty):
    pick = random.Random(5)
    words = {"".join(pick.choice("abé") for _ in range(pick.choice([2, 3, 4, 5]))) for _ in range(150)} | {"ßÀaaaa", "ßàaaaa", "z" * 400, "z" * 401}
    counts = {w: pick.choice([1, 2, 9, 9, 60, 400]) for w in words}
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in
           spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    form = {}
    for w in words:
        best = min(((-counts[v], v) for v in words if near(v, w)), default=(0, None))
        form[w] = best[1] if -best[0] >= 5 * counts[w] else None
    root = lambda w: root(form[w]) if form[w] else w
    assert got == {w: (form[w], root(w), counts[w], sum(near(v, w) for v in words), counts.get(form[w])) for w in words}
    assert spelling.group_variants(spelling.count_words(empty)).count() == 0


def test_counted_words(spark):
    texts = ["Straße STRASSE straße", "naïveté1naïveté", None, "", "漢字abc", "x" * 90000] * 3
    got = {r.word: r.n for r in spelling.count_words(spark.createDataFrame([(t,) for t in texts], "text string"), shortest=3, least=3).collect()}
    assert got == {"straße": 6, "strasse": 3, "naïveté": 6, "abc": 3, "x" * 90000: 3}


@pytest.fixture(scope="module")
def labelled(spark):
    """Every fourth text has one of three rude words, made up here, in one of many inflected forms."""
    pick = random.Random(2)
    plain = ["".join(pick.choice("aeioustrnl") for _ in range(7)) for _ in range(300)]
    texts = []
    for i in range(900):
        words = pick.choices(plain, k=pick.choice([5, 30]))
        if i % 4 == 0:
            words[2:2] = [pick.choice(["Grubnik", "vlorp", "zmuckel"]) + pick.choice(["", "en", "s", pick.choice(plain)])]
        texts.append((i, " ".join(words), "s", int(i % 4 == 0)))
    docs = spark.createDataFrame([t[:3] for t in texts] + [(2000, None, "s"), (2001, "", "s"), (2002, "vlorp " * 50000, "s")], "doc_id long, text string, toxicity string")
    return docs, spark.createDataFrame([(t[0], t[3]) for t in texts] + [(1, None), (5000, 1)], "doc_id long, toxic int")


def test_held_out_texts_are_told_apart(labelled):
    docs, labels = labelled
    model = toxicity.fit_examples(docs, labels.where("doc_id % 5 <> 0"), "toxic")
    scored = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, model).collect()}
    held_out = [i for i in range(900) if i % 5 == 0]
    right = [(scored[i].score >= 0.5) == (i % 4 == 0) for i in held_out]
    assert sum(right) / len(right) > 0.97
    assert scored[2000].score == scored[2001].score < 0.1 and scored[2000].evidence == [] and scored[2002].score > 0.8
    assert all(int(e) % 4 == 0 for e in scored[0].evidence)


def test_search_is_exact(labelled):
    docs, labels = labelled
    model = toxicity.fit_examples(docs, labels, "toxic")
    dense = np.zeros((len(model.votes), len(model.vocabulary)))
    for t in range(len(model.vocabulary)):
        dense[model.entry[model.edges[t]:model.edges[t + 1]], t] = model.weight[model.edges[t]:model.edges[t + 1]]
    pick = np.random.default_rng(1)
    for _ in range(50):
        terms = np.sort(pick.choice(len(model.vocabulary), 3, replace=False))
        weights = pick.random(3)
        weights /= np.sqrt((weights ** 2).sum())
        want = np.sort(dense[:, terms] @ weights)[::-1][:model.neighbours]
        assert np.allclose(model.nearest(terms, weights)[1], want[want > 0])


def test_labels_of_one_kind(labelled, empty):
    docs, labels = labelled
    only = toxicity.fit_examples(docs, labels.where("toxic = 0"), "toxic")
    assert {round(r.toxicity.score, 3) for r in toxicity.score_toxicity(docs, only).collect()} == {0.0}
    none = toxicity.fit_examples(docs, labels.where("doc_id < 0"), "toxic")
    assert toxicity.score_toxicity(docs, none).count() == 903 and toxicity.score_toxicity(empty, only).count() == 0
