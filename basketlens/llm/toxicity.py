"""Toxicity by the nearest labelled texts: weighted votes of the most similar examples, which also serve as evidence.

Texts are compared by the cosine of TF-IDF vectors over words and word beginnings that tell the labels apart; word
beginnings catch inflected forms that no example holds. Examples with equal vectors are one entry with two counts, so ties
never matter. Entries lie in small blocks. For every term, the index knows the largest weight within each block, which
bounds the similarity of everything in it; a search takes blocks by falling bound and stops when none can hold a nearer
entry. What it finds is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.blocks import saved, small_batches
from basketlens.llm.words import mix, runs_of, span_hashes, utf8_buffer
from basketlens.session import ship_package

BEGINNINGS = (4, 5, 6)
BLOCK = 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[65:91] = _IN_WORD[97:123] = _IN_WORD[128:] = True


def term_counts(texts: pa.Array, vocabulary: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, count) of every text's distinct terms, sorted; terms are hashes, or places in a sorted vocabulary.

    Terms are the words (letters, digits and all beyond ASCII; A-Z in lower case) and their first 4, 5 and 6 bytes.
    """
    data, rows = utf8_buffer(texts)
    starts, ends = runs_of(_IN_WORD[data], rows)
    doc = np.searchsorted(rows, starts, side="right") - 1
    docs, terms = [doc], [span_hashes(data, starts, ends, lower=True)]
    for size in BEGINNINGS:
        long = ends - starts > size
        docs.append(doc[long])
        terms.append(mix(span_hashes(data, starts[long], starts[long] + size, lower=True) + np.uint64(size)))
    docs, terms = np.concatenate(docs), np.concatenate(terms)
    if vocabulary is not None:
        place = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
        known = vocabulary[place] == terms if len(vocabulary) else np.zeros(len(terms), bool)
        docs, terms = docs[known], place[known]
    order = np.lexsort((terms, docs))
    docs, terms = docs[order], terms[order]
    new = np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (terms[1:] != terms[:-1])
    first = np.flatnonzero(new)
    return docs[first], terms[first], np.diff(np.append(first, len(docs)))


def _split(docs: np.ndarray, n: int) -> np.ndarray:
    return np.searchsorted(docs, np.arange(n + 1))


@dataclass(frozen=True)
class Examples:
    """Labelled examples as an inverted index with block maxima, and the calibration of their votes."""

    vocabulary: np.ndarray  # sorted hashes of terms
    idf: np.ndarray
    edges: np.ndarray  # postings of term t: edges[t] to edges[t + 1]
    entry: np.ndarray
    weight: np.ndarray
    block_edges: np.ndarray  # the same for blocks
    block: np.ndarray
    block_max: np.ndarray
    votes: np.ndarray  # per entry: examples of label 0 and of label 1
    some_id: np.ndarray  # per entry: the smallest id of its examples
    blank: np.ndarray  # votes of examples without any term
    neighbours: int
    slope: float = 1.0
    shift: float = 0.0

    def nearest(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(entries, similarities) of the nearest entries to a vector of length 1, the nearest first."""
        bound = np.zeros(-(-len(self.votes) // BLOCK))
        for t, w in zip(terms, weights):
            a, b = self.block_edges[t], self.block_edges[t + 1]
            bound[self.block[a:b]] += w * self.block_max[a:b]
        order = np.flatnonzero(bound)
        order = order[np.argsort(-bound[order], kind="stable")]
        found, near = np.zeros(0, np.int64), np.zeros(0)
        step = 4
        for i in range(0, len(order), step):
            if len(near) == self.neighbours and near[-1] > bound[order[i]] + 1e-9:
                break
            likeness = np.zeros((step, BLOCK))
            for t, w in zip(terms, weights):
                entries = self.entry[self.edges[t]:self.edges[t + 1]]
                for j, block in enumerate(order[i:i + step]):
                    a, b = np.searchsorted(entries, (block * BLOCK, (block + 1) * BLOCK))
                    likeness[j, entries[a:b] - block * BLOCK] += w * self.weight[self.edges[t] + a:self.edges[t] + b]
            j, k = np.nonzero(likeness)
            entries, values = order[i:i + step][j] * BLOCK + k, likeness[j, k]
            found, near = np.append(found, entries), np.append(near, values)
            best = np.lexsort((found, -np.round(near, 9)))[:self.neighbours]
            found, near = found[best], near[best]
        return found, near

    def vote(self, terms: np.ndarray, counts: np.ndarray, own: int = -1, own_label: int = 0) -> tuple[float, list[int]]:
        """Share of label 1 among the nearest examples, nearer ones counting more, and the ids of the nearest.

        ``own`` and ``own_label`` take one example out of the votes, to judge it by the others.
        """
        votes, ids = np.array(self.blank, float), []
        if len(terms):
            w = (1 + np.log(counts)) * self.idf[terms]
            found, near = self.nearest(terms, w / np.sqrt((w * w).sum()))
            each = self.votes[found].astype(float)
            each[found == own, own_label] -= 1
            votes = ((near ** 2 / (1.05 - np.minimum(near, 1)))[:, None] * each / np.maximum(each.sum(1), 1)[:, None] ** 0.5).sum(0)
            ids = self.some_id[found[:3]].tolist()
        elif own == -2:
            votes[own_label] -= 1
        base = self.votes.sum(0) + self.blank
        return (votes[1] + base[1] / max(base.sum(), 1)) / (votes.sum() + 1), ids

    def score(self, vote: float) -> float:
        """The calibrated probability of label 1."""
        return 1 / (1 + np.exp(-(self.slope * np.log(vote / (1 - vote)) + self.shift)))


def fit_examples(docs: DataFrame, labels: DataFrame, label: str, id_col: str = "doc_id", text: str = "text", most: int = 20_000,
                 terms: int = 4096, neighbours: int = 15) -> Examples:
    """The index of those ``docs`` whose id has a ``label`` of 0 or 1 in ``labels``; other rows of both are left out.

    At most about ``most`` labels are fitted on, picked by a hash of their id, and at most ``terms`` terms kept: those that
    stand for label 1 most clearly, by how far their count lies above chance. All that reaches one place is bounded by these
    two. Labels of one kind only, or none at all, give a model that returns their share for every text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    picked = labels.where(F.col(label).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label"))
    total = picked.count()
    if total > most:
        picked = picked.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(most / total * (1 << 30)))
    rows = saved(docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).join(F.broadcast(picked), "id")
                 .select("id", "label", "text"), "labelled-texts")

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            doc, term, _ = term_counts(batch.column("text"))
            labels = batch.column("label").to_numpy(zero_copy_only=False)[doc].astype(bool)
            distinct, code = np.unique(term, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(distinct.view(np.int64)), pa.array(np.bincount(code[~labels], minlength=len(distinct)), pa.int64()),
                 pa.array(np.bincount(code[labels], minlength=len(distinct)), pa.int64())], ["term", "without", "with"])

    size = rows.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("ones")).first()
    share = size["ones"] / max(size["n"], 1)
    seen = rows.select("label", "text").mapInArrow(tell, "term long, without long, with long").groupBy("term").agg(
        F.sum("without").alias("without"), F.sum("with").alias("with"))
    chance = (F.col("with") + F.col("without")) * share
    clear = ((F.col("with") - chance) / F.sqrt(chance)).alias("clear")
    picked = (seen.where((F.col("with") >= 3) & (F.col("with") > F.col("without"))).select("term", clear, (F.col("with") + F.col("without")).alias("df"))
              .where("clear > 4").orderBy(F.desc("clear"), "term").limit(terms).toPandas())
    vocabulary = picked["term"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(vocabulary)
    vocabulary, idf = vocabulary[order], np.log((1 + size["n"]) / (1 + picked["df"].to_numpy(float)[order])) + 1

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            doc, term, n = term_counts(batch.column("text"), vocabulary)
            cut = _split(doc, batch.num_rows)
            lists = [pa.ListArray.from_arrays(pa.array(cut, pa.int32()), pa.array(v, pa.int64())) for v in (term, n)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), *lists], ["id", "label", "terms", "counts"])

    kind = rows.schema["id"].dataType.simpleString()
    table = (rows.mapInArrow(vectors, f"id {kind}, label int, terms array<long>, counts array<long>").groupBy("terms", "counts")
             .agg(F.min("id").alias("id"), F.sum(1 - F.col("label")).alias("zeros"), F.sum("label").alias("ones")).toPandas())
    return _index(table, vocabulary, idf, neighbours)


def _index(table, vocabulary: np.ndarray, idf: np.ndarray, neighbours: int) -> Examples:
    blank = table["terms"].map(len) == 0
    none = table.loc[blank, ["zeros", "ones"]].to_numpy(np.int64).sum(0)
    table = table[~blank]
    vectors = []
    for terms, counts in zip(table["terms"], table["counts"]):
        terms, w = np.asarray(terms), (1 + np.log(np.asarray(counts))) * idf[np.asarray(terms)]
        vectors.append((terms, w / np.sqrt((w * w).sum())))
    # Entries whose heaviest terms agree share blocks, so that a block's maxima say much about its entries.
    heavy = [tuple(t[np.lexsort((t, -w))[:4]].tolist()) + tuple(t.tolist()) for t, w in vectors]
    order = sorted(range(len(vectors)), key=lambda i: (heavy[i], list(table["counts"].iloc[i])))
    entry = np.repeat(np.arange(len(order)), [len(vectors[i][0]) for i in order])
    term = np.concatenate([vectors[i][0] for i in order] or [np.zeros(0, np.int64)])
    weight = np.concatenate([vectors[i][1] for i in order] or [np.zeros(0)])
    by_term = np.lexsort((entry, term))
    entry, term, weight = entry[by_term], term[by_term], weight[by_term]
    new = np.ones(len(entry), bool)
    new[1:] = (term[1:] != term[:-1]) | (entry[1:] // BLOCK != entry[:-1] // BLOCK)
    first = np.flatnonzero(new)
    places = np.arange(len(vocabulary) + 1)
    votes = table[["zeros", "ones"]].to_numpy(np.int64)[order].reshape(-1, 2)
    model = Examples(vocabulary, idf, np.searchsorted(term, places), entry, weight, np.searchsorted(term[first], places),
                     entry[first] // BLOCK, np.maximum.reduceat(weight, first) if len(first) else weight, votes,
                     table["id"].to_numpy()[order], none, neighbours)
    return _calibrated(model, [(np.asarray(table["terms"].iloc[i]), np.asarray(table["counts"].iloc[i])) for i in order])


def _calibrated(model: Examples, vectors: list[tuple[np.ndarray, np.ndarray]]) -> Examples:
    """Logistic calibration of the votes that every example gets from the others."""
    none = np.zeros(0, np.int64)
    cases = [(none, none, -2, label, n) for label, n in enumerate(model.blank)]
    cases += [(t, c, i, label, n) for i, (t, c) in enumerate(vectors) for label, n in enumerate(model.votes[i])]
    cases = [c for c in cases if c[4]]
    if len({c[3] for c in cases}) < 2:
        return model
    vote = np.array([model.vote(t, c, own, label)[0] for t, c, own, label, _ in cases])
    x, y, n = np.log(vote / (1 - vote)), np.array([c[3] for c in cases], float), np.array([c[4] for c in cases], float)
    slope, shift = 1.0, 0.0
    for _ in range(25):  # Newton steps, held back a little so that classes set wholly apart keep finite figures
        p = 1 / (1 + np.exp(-(slope * x + shift)))
        g, h = n * (y - p), n * p * (1 - p)
        matrix = np.array([[(h * x * x).sum() + 1, (h * x).sum()], [(h * x).sum(), h.sum() + 1e-3]])
        change = np.linalg.solve(matrix, [(g * x).sum() - (slope - 1), g.sum()])
        slope, shift = slope + np.clip(change[0], -1, 1), shift + np.clip(change[1], -1, 1)
    return Examples(**{**model.__dict__, "slope": max(float(slope), 0.05), "shift": float(shift)})


def score_toxicity(docs: DataFrame, model: Examples, text: str = "text", output: str = "toxicity") -> DataFrame:
    """``docs`` with a struct ``output``: ``score`` from 0 to 1, and ``evidence``, ids of the nearest examples.

    Null and empty texts, and texts without a telling term, get the share of label 1 among such examples, and no evidence.
    Equal texts get equal scores. Other columns are carried along; one named like ``output`` is replaced.
    """
    ship_package(docs.sparkSession)
    held = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[tuple[pa.Array]]) -> Iterator[pa.Array]:
        model, known = held.value, {}
        for texts in batches:
            scores, evidence = [], []
            batch = pa.RecordBatch.from_arrays([texts], ["text"])
            for part in small_batches(iter([batch]), "text"):
                doc, term, n = term_counts(part.column("text"), model.vocabulary)
                cut = _split(doc, part.num_rows)
                for a, b in zip(cut[:-1], cut[1:]):
                    key = (term[a:b].tobytes(), n[a:b].tobytes())
                    if key not in known:
                        if len(known) > 50_000:
                            known.clear()
                        vote, ids = model.vote(term[a:b], n[a:b])
                        known[key] = float(model.score(vote)), [str(i) for i in ids]
                    scores.append(known[key][0])
                    evidence.append(known[key][1])
            yield pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.string()))], ["score", "evidence"])

    return docs.withColumn(output, F.arrow_udf(score, "score double, evidence array<string>")(_text(text)))


def _text(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))
