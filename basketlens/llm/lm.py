"""Scoring texts with a bigram model whose estimates are mixed by deleted interpolation.

The probability of a word after another mixes two maximum-likelihood estimates: that of the pair, and that
of the word alone (with one added to every count, so that unknown words keep a chance). How much the pair counts
depends on how often the context was seen: contexts fall into buckets by the power of two of their frequency,
and each bucket has a weight. The weights are learned by expectation-maximisation on tuning documents,
with these documents' own counts deleted from the estimates.

Counts cover all training documents and are exchanged by blocks (see ``blocks``). A text is then reduced to how
often each pair of context bucket and ratio of the two estimates occurs in it; ratios are rounded down to
quarter powers of two, which keeps the probabilities' sum below one. So weights can be learned and applied
without reading the texts again.

Tokens are the words with A-Z as a-z, and one end per text. A null text has only its end. Without training
documents every word is unknown.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.blocks import REQUEST, answers, ask, in_blocks, saved, told
from basketlens.llm.words import mix, word_hashes
from basketlens.session import ship_package

STEPS = 512  # ratios per context bucket; the last one stands for a pair never seen
_END, _START = np.uint64(0x51ED270B7F4A7C15), np.uint64(0x2545F4914F6CDD1D)
_EVEN, _ODD = np.uint64((1 << 64) - 2), np.uint64(1)


def token_keys(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key of every token, key of every pair of context and token, first token of each text)."""
    words, first = word_hashes(texts, lower=True)
    rows = len(first) - 1
    tokens = np.full(len(words) + rows, _END, np.uint64)
    tokens[np.arange(len(words)) + np.repeat(np.arange(rows), np.diff(first))] = words
    first = first + np.arange(rows + 1)
    context = np.empty_like(tokens)
    context[1:] = tokens[:-1]
    context[first[:-1]] = _START
    return mix(tokens) & _EVEN, mix(mix(context) * np.uint64(0x9E3779B97F4A7C15) + tokens) | _ODD, first


def states(word: np.ndarray, context: np.ndarray, pair: np.ndarray) -> np.ndarray:
    """Bucket of the context's count and, rounded down, the ratio pair / (context * (word + 1))."""
    bucket = np.log2(context + 1.0).astype(np.int64)
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.floor(-4 * np.log2(pair / (context * (word + 1.0))) + 1 - 1e-9)
    ratio = np.where(pair > 0, np.clip(np.nan_to_num(ratio, nan=0, posinf=0, neginf=0), 0, STEPS - 2), STEPS - 1)
    return bucket * STEPS + ratio.astype(np.int64)


def _lists(row: np.ndarray, state: np.ndarray, rows: int) -> tuple[pa.Array, pa.Array]:
    """Per text its distinct states, and how often each occurs."""
    both, count = np.unique(row * (64 * STEPS) + state, return_counts=True)
    offsets = pa.array(np.searchsorted(both // (64 * STEPS), np.arange(rows + 1)).astype(np.int32))
    make = lambda values: pa.ListArray.from_arrays(offsets, pa.array(values.astype(np.int32)))
    return make(both % (64 * STEPS)), make(count)


def count_states(docs: DataFrame, id_col: str, text: str, training: Column, tuning: Column) -> DataFrame:
    """Per document its tokens, known tokens, sum of log10(count + 1) and states; ``tuning_*`` with the
    tuning documents' counts deleted; ``new_words`` adds up to the training vocabulary."""
    rows = docs.select(id_col, text, F.coalesce(training, F.lit(False)).alias("training"),
                       F.coalesce(training & tuning, F.lit(False)).alias("tuning"))
    blocked, blocks = in_blocks(rows, id_col, text)
    groups = blocked.groupBy("block")

    def ask_counts(table: pa.Table) -> pa.Table:
        token, pair, first = token_keys(table[text])
        keys, which = np.unique(np.concatenate([token, pair]), return_inverse=True)
        each = [np.tile(np.repeat(table[c].to_numpy(), np.diff(first)), 2) for c in ("training", "tuning")]
        counts = np.stack([np.bincount(which[e], minlength=len(keys)) for e in each], axis=1)
        return ask(table["block"][0].as_py(), keys, counts, blocks)

    def reduce_texts(table: pa.Table, found: pa.Table) -> pa.Table:
        token, pair, first = token_keys(table[text])
        n, length = table.num_rows, np.diff(first)
        keys, which = np.unique(np.concatenate([token, pair]), return_inverse=True)
        counts, named_first = told(found, 2)
        end = counts[np.searchsorted(keys, mix(np.array([_END])) & _EVEN)][0]  # one end, and one start, a text
        row = np.repeat(np.arange(n), length)

        def split(c: np.ndarray, at_start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            word, both = c[which[:len(token)]], c[which[len(token):]]
            context = np.empty_like(word)
            context[1:] = word[:-1]
            context[first[:-1]] = at_start
            return word, context, both

        word, context, both = split(counts[:, 0], end[0])
        state, times = _lists(row, states(word, context, both), n)
        tuned = table["tuning"].to_numpy()[row]
        deleted = split(counts[:, 0] - counts[:, 1], end[0] - end[1])
        tuning_state, tuning_times = _lists(row[tuned], states(*[x[tuned] for x in deleted]), n)
        new = np.zeros(n, np.int64)
        new[0] = np.count_nonzero(named_first & (keys & _ODD == 0) & (counts[:, 0] > 0))
        return pa.table({id_col: table[id_col], "training": table["training"], "n_tokens": length,
                         "n_known": np.bincount(row[word > 0], minlength=n),
                         "log_counts": np.bincount(row, np.log10(word + 1.0), minlength=n), "new_words": new,
                         "states": state, "times": times, "tuning_states": tuning_state, "tuning_times": tuning_times})

    found = answers(groups.applyInArrow(ask_counts, REQUEST), 2)
    schema = (f"`{id_col}` {dict(docs.dtypes)[id_col]}, training boolean, n_tokens long, n_known long, log_counts double, "
              "new_words long, states array<int>, times array<int>, tuning_states array<int>, tuning_times array<int>")
    return groups.cogroup(found.groupBy("block")).applyInArrow(reduce_texts, schema)


def learn_weights(counts: dict[int, int], scale: float, rounds: int = 200) -> list[float]:
    """Weight of the pair estimate for each of 64 context buckets, by expectation-maximisation.

    ``counts`` says how often each state occurs in the tuning texts. A bucket without any takes over the weight
    of the one below; contexts never seen (bucket 0) have weight 0.
    """
    weights, last = [0.0], 0.0
    for bucket in range(1, 64):
        seen = [(0.0 if s % STEPS == STEPS - 1 else 2 ** (-(s % STEPS) / 4) * scale, n)
                for s, n in counts.items() if s // STEPS == bucket]
        if seen:
            last, total = 0.5, sum(n for _, n in seen)
            for _ in range(rounds):
                last = sum(n * last * r / (1 - last + last * r) for r, n in seen) / total
            last = min(last, 0.999)
        weights.append(last)
    return weights


def score_texts(docs: DataFrame, id_col: str, text: str, training: Column, tuning: Column) -> DataFrame:
    """Per document: training, n_tokens, n_known, train_tokens, base_score (words alone) and score, both log10."""
    spark = docs.sparkSession
    ship_package(spark)
    reduced = saved(count_states(docs, id_col, text, training, tuning), "token-states")
    sums = reduced.agg(F.sum(F.when(F.col("training"), F.col("n_tokens"))).alias("n"), F.sum("new_words").alias("v")).first()
    n, scale = sums["n"] or 0, (sums["n"] or 0) + (sums["v"] or 0) + 1
    pairs = reduced.select(F.explode(F.arrays_zip("tuning_states", "tuning_times")).alias("s"))
    tuning_counts = pairs.groupBy("s.tuning_states").agg(F.sum("s.tuning_times").alias("n"))  # 64 * STEPS rows at most
    weights = F.array(*map(F.lit, learn_weights({s: c for s, c in tuning_counts.collect()}, scale)))

    def gain(state: Column, times: Column) -> Column:
        weight = F.element_at(weights, (F.floor(state / STEPS) + 1).cast("int"))
        step = state % STEPS
        ratio = F.when(step == STEPS - 1, 0.0).otherwise(F.pow(F.lit(2.0), -step / 4) * scale)
        return times * F.log10(1 - weight + weight * ratio)

    base = F.col("log_counts") - F.col("n_tokens") * math.log10(scale)
    mixed = F.aggregate(F.zip_with("states", "times", gain), F.lit(0.0), lambda a, b: a + b)
    return reduced.select(id_col, "training", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
                          base.alias("base_score"), (base + mixed).alias("score"))
