"""Corpus operators against plain Python versions, on small tables with odd rows. All texts are made up for the tests."""

import hashlib
import math
import os
import random
import re
import textwrap
from collections import Counter

import pytest
from pyspark.sql import functions as F

from basketlens.llm import bpe, html, jaccard, lm, merkle, mixing, pii, quality, queries, sharding, substrings

SCHEMA = "doc_id long, text string, source string, size string, quality int"
WORDS = [f"w{i}" for i in range(400)]


def sentences(pick, n):
    return ". ".join(" ".join(pick.choices(WORDS, k=8)) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def rows():
    """Plain texts, copies, near copies, shared passages, nulls, empty and long texts; some columns have odd names."""
    pick = random.Random(7)
    texts = [sentences(pick, pick.choice([1, 4, 12])) for _ in range(40)]
    passage = sentences(pick, 3)
    texts += [texts[3], texts[3], texts[5].replace("w1", "w2", 1), passage + " " + texts[7], texts[8] + " " + passage, passage]
    texts += [None, "", "  ", "one", "One", "two words", "é É ß x", "x" * 5000, sentences(pick, 900), "a b c " * 30]
    return [(i, t, [None, "a", "b"][i % 3], "s", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text, lower=False):
    data = (text or "").encode()
    return (data.lower() if lower else data).split()


def test_near_duplicates_match_brute_force(docs, rows, empty):
    got = {r["doc_id"]: (r["n_grams"], r["part"]) for r in jaccard.near_duplicates(docs, n=3, percent=80).collect()}
    sets = {}
    for i, text, *_ in rows:
        w = words(text, True)
        sets[i] = {tuple(w[j:j + 3]) for j in range(max(1, len(w) - 2))} if w else set()
    part = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(part[a], part[b]), min(part[a], part[b])
                part = {k: new if v == old else v for k, v in part.items()}
    assert got == {i: (len(s), part[i]) for i, s in sets.items()}
    assert jaccard.near_duplicates(empty).count() == 0


def test_passages_match_brute_force(docs, rows, empty):
    got = {r["doc_id"]: r for r in substrings.parse_duplicates(docs).collect()}
    seen = {}
    for i, text, *_ in rows:
        w = words(text)
        gone = set()
        for j in range(len(w) - 12):
            if seen.get(tuple(w[j:j + 13]), i) < i:
                gone |= set(range(j, j + 13))
        for j in range(len(w) - 12):
            seen.setdefault(tuple(w[j:j + 13]), i)
        assert got[i]["n_removed"] == len(gone)
        assert got[i]["kept_text"].encode() == b" ".join(x for j, x in enumerate(w) if j not in gone)
        assert {j for f in got[i]["factors"] for j in range(f["start"], f["start"] + f["length"])} == gone
    assert substrings.parse_duplicates(empty).count() == 0


def test_scores_follow_the_counts_and_prefer_known_order(docs, rows, spark, empty):
    scored = {r["doc_id"]: r for r in lm.score_texts(docs, "doc_id", "text", F.col("doc_id") % 5 != 0, F.col("doc_id") % 5 == 1).collect()}
    tokens = {i: [*words(t, True), None] for i, t, *_ in rows}
    counts = Counter(t for i, ts in tokens.items() if i % 5 for t in ts)
    total, kinds = sum(counts.values()), len(counts)
    for i, ts in tokens.items():
        assert scored[i]["n_known"] == sum(t in counts for t in ts) and scored[i]["train_tokens"] == total
        assert scored[i]["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / (total + kinds + 1)) for t in ts))
    # A held-out text that continues a pattern of the training texts is likelier than by words alone.
    made = spark.createDataFrame([(i, "red green blue " * 20) for i in range(12)], "doc_id long, text string")
    last = lm.score_texts(made, "doc_id", "text", F.col("doc_id") != 11, F.col("doc_id") < 3).where("doc_id = 11").first()
    assert last["base_score"] + 10 < last["score"] < 0
    assert lm.score_texts(empty, "doc_id", "text", F.lit(True), F.lit(False)).count() == 0


def test_weights_rise_with_useful_pairs():
    useful, useless = {3 * lm.STEPS + 4: 90, 3 * lm.STEPS + lm.STEPS - 1: 10}, {3 * lm.STEPS + lm.STEPS - 1: 100}
    assert lm.learn_weights(useful, 1000.0)[3] > 0.8 and lm.learn_weights(useless, 1000.0)[3] < 0.01


def test_encoding_matches_the_library(docs, rows, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    encoder = bpe.prepare_encoder(docs, "text", path, lexicon=100)
    got = bpe.decode_ids(bpe.encode_texts(docs, "text", encoder), "ids", encoder).collect()
    bpe.compile_vocabulary(path, str(tmp_path))
    own = bpe.Encoder(str(tmp_path))
    odd = ["It's HELLO 123!!<|endoftext|>c", "ΑΣ ΣΑΣ İ é ﬁ", "a\x1cb \x85 x", "日本語 😀😀", "abé'12." * 40]
    for text, ids, decoded in [(r["text"], r["ids"], r["decoded"]) for r in got] + [(t, i, own.decode(i)) for t, i in zip(odd, own.encode(odd))]:
        want = library.encode(text or "", add_special_tokens=False).ids
        assert bytes(ids) == b"".join(i.to_bytes(4, "little") for i in want)
        assert decoded == library.decode(want, skip_special_tokens=False)


def test_lexicon_knows_its_words_only(tmp_path):
    known = sorted([b"the", b"then", b"ten", b"hen", b"a"])
    bpe.compile_lexicon(known, [[i, i + 1] for i in range(len(known))], str(tmp_path))
    lookup = bpe.Encoder.__new__(bpe.Encoder)
    import numpy as np
    lookup.automaton = [np.load(tmp_path / f"{n}.npy") for n in ("edges", "finals", "ends", "ids")]
    found = lookup.look_up([*known, b"th", b"thens", b"x"])
    assert [np.frombuffer(f, "<u4").tolist() for f in found[:5]] == [[i, i + 1] for i in range(5)] and found[5:] == [None] * 3


def test_mix_comes_near_its_targets(docs, spark, empty):
    targets = {r["source"]: r["target"] for r in mixing.source_targets(
        spark.createDataFrame([("a", 100), ("b", 1000), (None, 900)], "source string, source_size long")).collect()}
    # a may not exceed 300; the other 1700 words go 2 : 1.
    assert targets == {"a": 300.0, "b": pytest.approx(1700 * 2 / 3), None: pytest.approx(1700 / 3)}
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.col("id") % 3).cast("string").alias("source"),
                                    (F.col("id") % 97).alias("size"))
    mixed = mixing.mix_sources(many).cache()
    for r in mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("mix.copies")).alias("taken"), F.first("mix.target").alias("target")).collect():
        assert abs(r["taken"] - r["target"]) <= 2 * 97
    assert mixing.repeated(mixed).count() == mixed.agg(F.sum("mix.copies")).first()[0]
    assert mixed.exceptAll(mixing.mix_sources(many)).count() == 0
    assert mixing.mix_sources(empty.withColumn("size", F.lit(1))).count() == 0


def test_shards_are_even_gapless_and_steady(spark, empty):
    keys = spark.range(5003).select(F.when(F.col("id") > 2, F.col("id")).alias("key"))  # three rows without a key
    before, after = (sharding.assign_shards(keys, "key", n).cache() for n in (10, 11))
    sizes = before.groupBy("shard").agg(F.count("*").alias("n"), F.countDistinct("slot").alias("d"), F.max("slot").alias("m")).collect()
    assert {r["n"] for r in sizes} == {500, 501} and all(r["d"] == r["n"] == r["m"] + 1 for r in sizes)
    moved = before.alias("x").join(after.alias("y"), "key").where("x.shard != y.shard").count()
    assert moved < 5003 * 0.35
    assert sharding.assign_shards(empty, "doc_id").count() == 0


def test_fingerprints_tell_equality_and_place_of_edits(docs, rows, spark):
    nexts = merkle.with_next(docs.select("doc_id", "text"), "doc_id", "text", "next")
    texts = [t or "" for _, t, *_ in rows]
    assert {r["doc_id"]: r["next"] for r in nexts.collect()} == {i: texts[(i + 1) % len(texts)] for i in range(len(texts))}
    a = "\n".join(f"line {i}, more." for i in range(20))
    pairs = spark.createDataFrame([(a, a), (a, a.replace("line 9,", "Line 9,")), (None, ""), ("x", "")], "a string, b string")
    marked = merkle.with_fingerprint(merkle.with_fingerprint(pairs, "a", "fa"), "b", "fb")
    got = marked.select(merkle.likeness("fa", "fb"), merkle.changed_paragraphs("fa", "fb"), (merkle.as_string("fa") == merkle.as_string("fb"))).collect()
    assert [g[0] for g in got] == [1.0, pytest.approx(0.95, abs=0.06), 1.0, 0.0]
    assert [g[1] for g in got[:3]] == [[], [9], []] and [g[2] for g in got] == [True, False, True, False]


def test_texts_without_marks_stay_alike(spark, tmp_path):
    """Made-up texts whose last quarter is replaced: most leaves stay, whatever the script, and other texts share few."""
    pick = random.Random(3)
    texts = [" ".join(pick.choices(WORDS, k=200)), " ".join(pick.choices(WORDS, k=100)), "".join(chr(pick.randrange(0x3041, 0x3096)) for _ in range(300)),
             "".join(pick.choices("abcdefgh", k=4000)), "x" * 3000, None, ""]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.document_fingerprints(spark, str(tmp_path)).orderBy("doc_id").collect()
    for i, r in enumerate(got):
        text, following = texts[i] or "", texts[(i + 1) % len(texts)] or ""
        cut = len(text) // 4
        edited = text[:len(text) - cut] + following[:cut]
        assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and r["n_chars"] == len(text)
        assert (r["fingerprint"] == r["edited_fingerprint"]) == (text == edited)
        leaves = [set(r[f].split("/")[3].replace(",", ".").split(".")) for f in ("fingerprint", "edited_fingerprint")]
        assert text == edited or r["near_edited"] == pytest.approx(2 * len(leaves[0] & leaves[1]) / (len(leaves[0]) + len(leaves[1])))
    assert all(r["near_edited"] > (0.5 if i != 4 else 0.4) for i, r in enumerate(got)) and all(r["near_next"] < 0.1 for r in got[:5])


def test_quality_figures_and_verdicts(spark, empty):
    good = "\n".join(sentences(random.Random(i), 2) for i in range(8))
    bad = ["A | B | C | D | " * 20, "word " * 80, "x### y%%% z&&& " * 20, "", None, "short text."]
    texts = spark.createDataFrame([(good,), (good + "\nHome | News | About | Contact us",), *[(b,) for b in bad]], "text string")
    got = [r["quality"] for r in quality.judge_documents(texts).collect()]
    assert [q["kept"] for q in got] == [True, True] + [False] * len(bad)
    assert got[1]["clean_text"] == good and got[3]["n_repeat_words"] == 80 and got[2]["n_symbols"] == 80
    assert quality.judge_documents(empty).count() == 0


def test_wrapped_prose_and_other_scripts_stay():
    """Made-up prose: sentences longer than a line, and such that end in the marks of other scripts."""
    pick = random.Random(4)
    sentence = lambda end, n=30: " ".join(pick.choices(WORDS, k=n)) + end
    wrapped = "\n\n".join("\n".join(textwrap.wrap(" ".join(sentence(".") for _ in range(4)), 80)) for _ in range(3))
    assert quality.clean(wrapped) == (wrapped, 360)
    for end in ("।", " ۔", "။", "።", "؟", "。"):
        text = "\n\n".join(sentence(end) for _ in range(3))
        assert quality.clean(text)[0] == text
    # A paragraph without any mark still goes, its short lines stay.
    assert quality.clean(f"Heading\n{sentence('')}\n\n{wrapped}")[0] == f"Heading\n\n{wrapped}"


def test_personal_data(spark, empty):
    text = "Mail a.b@c.example.org now, 10.0.0.300 or 10.0.0.1; é +1 (988) 555-0100 card 4111 1111 1111 1111."
    other = ["call (988) 555-0100 today", "write to jo at example dot com", "order no 9885550100", None, "", "1" * 3000, "a" * 20000]
    found = pii.find_personal_data(spark.createDataFrame([(t,) for t in [text, *other]], "text string"))
    strict, every = zip(*found.select(pii.as_text(F.col("pii.strict")), pii.as_text(F.col("pii.all"))).collect())
    want = [(k, re.search(re.escape(v), text)) for k, v in (("email", "a.b@c.example.org"), ("ip", "10.0.0.1;"), ("phone", "+1 (988) 555-0100"), ("card", "4111 1111 1111 1111"))]
    assert strict[0] == ",".join(f"{k}:{m.start()}:{m.end() - (k == 'ip')}" for k, m in want)
    assert every[1].startswith("phone:") and every[2].startswith("email:") and set(every[3:]) == {""}
    clean = [r["text"] for r in pii.redacted(found).collect()]
    assert clean[0] == "Mail <email> now, 10.0.0.300 or <ip>; é <phone> card <card>." and clean[3:] == [*other[2:]]
    assert pii.find_personal_data(empty).count() == 0


def test_spelled_addresses_need_no_other_mark(spark):
    """Made-up addresses, each the only thing in its text that could give it away."""
    texts = ["please mail jo (at) example.org today", "write to ann [at] example.org", "server 10 . 20 . 30 . 40 is down"]
    found = pii.find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert [r[0] for r in found.select(pii.as_text(F.col("pii.all"))).collect()][:2] == ["email:12:31", "email:9:29"]
    wide = found.select(F.transform(pii.wide_spans(F.col("text")), lambda s: s["value"])).collect()
    assert "10 . 20 . 30 . 40" in wide[2][0]


def test_numbers_next_to_others_are_found_by_themselves(spark):
    """Made-up phone and card numbers behind or before a postcode or a date, and two side by side."""
    cases = [("Springfield 62704 [555-123-4567] ask for Jo", "phone"),
             ("on 2024-05-12 [(555) 123-4567] rang", "phone"), ("call [555 123 4567] 62704 Springfield", "phone"),
             ("75001 [06 12 34 56 78] Paris", "phone"), ("paid 2024 [4111 1111 1111 1111] today", "card")]
    texts = [re.sub(r"[\[\]]", "", t) for t, _ in cases]
    want = []
    for text, kind in cases:
        marks = [m.start() - i for i, m in enumerate(re.finditer(r"[\[\]]", text))]
        want.append(",".join(f"{kind}:{a}:{b}" for a, b in zip(marks[::2], marks[1::2])))
    found = pii.find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert [r[0] for r in found.select(pii.as_text(F.col("pii.all"))).collect()] == want
    side_by_side = spark.createDataFrame([("ring 555-123-4567 555-987-6543 today",)], "text string")
    proposed = side_by_side.select(F.transform(pii.wide_spans(F.col("text")), lambda s: s["value"])).first()[0]
    assert {"555-123-4567", "555-987-6543"} <= set(proposed)


def test_main_text_of_unseen_pages(spark):
    """Held-out accuracy: pages from the same generator with another seed, and one with character references."""
    pages, wanted = [], []
    pick = random.Random(99)
    for _ in range(60):
        pages.append(html.made_up_page(pick))
        page = html.Page(pages[-1])
        keep = html.labels(page)
        wanted.append("\n".join(t for node, t, _ in page.texts if keep[node]))
    pages += ["<nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>One\n two<script>no()</script>.<p>Three.</article>", None, ""]
    wanted += ["A & B\nOne two.\nThree.", "", ""]
    table = spark.createDataFrame([(i, re.sub(r' data-main="\d"', "", p) if p else p) for i, p in enumerate(pages)], "i int, html string")
    got = [r["text"] for r in html.extract_main_text(table).orderBy("i").collect()]
    assert got[-3:] == wanted[-3:]
    same = sum(len(set(a.split("\n")) & set(b.split("\n"))) for a, b in zip(got, wanted))
    assert 2 * same / sum(len(set(t.split("\n"))) for t in [*got, *wanted]) > 0.95


def test_pipeline_stages_keep_columns(docs):
    import corpus_pipeline as pipeline
    out = docs
    for name, stage in pipeline.STAGES:
        before, out = out, stage(docs.sparkSession, out, "").cache()
        assert out.columns[:len(docs.columns)] == docs.columns and 0 < out.count() <= 3 * before.count(), name
        if name == "near_duplicates":
            assert out.count() == out.select("doc_id").distinct().count()
    assert out.where(F.sha2("ids", 256) == hashlib.sha256(b"").hexdigest()).count() == 0


def test_main_text_without_a_named_container(spark):
    """Hand-written pages, made up for this test, whose text stands in the body, in plain elements or under a header."""
    title = "<h1>Bees in winter</h1>"
    text = ("<p>Bees stay in the hive when it is cold, and keep each other warm.</p>"
            "<p>They live on the honey that they stored in summer; a colony needs many jars of it.</p>")
    menu = '<nav><ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li></ul></nav>'
    foot = "<footer>&copy; The Garden Paper. All rights reserved.</footer>"
    pages = [f"<body>{title}{text}</body>", f"<body>{menu}{title}{text}{foot}</body>", f"<body>{menu}<div>{title}{text}</div>{foot}</body>",
             f"<html><body>{menu}<section>{title}{text}</section>{foot}</body></html>",
             f"<body>{menu}<article><header>{title}</header>{text}</article>{foot}</body>"]
    table = spark.createDataFrame(list(enumerate(pages)), "i int, html string")
    want = re.sub("<[^>]+>", "\n", title + text).strip().replace("\n\n", "\n")
    assert [r["text"] for r in html.extract_main_text(table).orderBy("i").collect()] == [want] * len(pages)
