"""Spelling variants: words one letter apart, each led to the far more frequent word that it probably stands for.

Comparing all words with each other is out of the question, so letters are first hashed to a few symbols. Words one
letter apart then have codes that are equal or one symbol apart. The whole one-edit neighbourhood of a code is short,
because there are few symbols to put in, and a join keeps those neighbours that are the code of some word. Only the
words behind such codes are compared letter by letter.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.blocks import saved, small_batches
from basketlens.llm.chains import chain_ends
from basketlens.llm.words import char_starts, distinct_spans, letter_runs, lower_case, span_hashes, utf8_buffer
from basketlens.session import ship_package

SYMBOLS = "abcde"
LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))


def count_words(docs: DataFrame, text: str = "text", shortest: int = 6, least: int = 5) -> DataFrame:
    """``word`` and ``n``: runs of Latin letters with A-Z in lower case, and how often they occur in all texts.

    Words under ``shortest`` letters or ``least`` occurrences are left out. Null and empty texts have no words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 16 << 20):
            data, rows = utf8_buffer(batch.column("text"))
            data = lower_case(data)
            starts, ends = letter_runs(data, rows)
            chars = char_starts(data)
            long = np.searchsorted(chars, ends) - np.searchsorted(chars, starts) >= shortest
            starts, ends = starts[long], ends[long]
            words, code = distinct_spans(data, starts, ends, span_hashes(data, starts, ends))
            yield pa.RecordBatch.from_arrays([words, pa.array(np.bincount(code, minlength=len(words)), pa.int64())], ["word", "n"])

    ship_package(docs.sparkSession)
    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _code(word: str) -> Column:
    return F.translate(word, LETTERS, "".join(SYMBOLS[zlib.crc32(c.encode()) % len(SYMBOLS)] for c in LETTERS))


def _one_edit_away(code: str) -> Column:
    """Each code from which one symbol was deleted, or replaced by a later one, once; and the code itself.

    Insertions and replacements by earlier symbols are the same edits seen from the other code.
    """
    places, symbols = F.sequence(F.lit(1), F.length(code)), F.array(*map(F.lit, SYMBOLS))
    before, at = lambda i: F.substring(code, F.lit(1), i - 1), lambda i: F.substring(code, i, F.lit(1))
    after = lambda i: F.substring(code, i + 1, F.length(code))
    shorter = F.transform(F.filter(places, lambda i: (i == 1) | (at(i) != F.substring(code, i - 1, F.lit(1)))),
                          lambda i: F.concat(before(i), after(i)))
    changed = F.flatten(F.transform(places, lambda i: F.transform(F.filter(symbols, lambda s: s > at(i)),
                                                                  lambda s: F.concat(before(i), s, after(i)))))
    return F.concat(F.array(code), shorter, changed)


def near_words(words: DataFrame) -> DataFrame:
    """Every two words that differ by exactly one inserted, deleted or replaced letter, once in each direction.

    Takes distinct words of Latin letters with their count ``n``; returns ``word``, ``n``, ``near`` and ``near_n``.
    """
    coded = words.select("word", "n", _code("word").alias("code"))
    codes = coded.select("code").distinct()
    around = codes.select("code", F.explode(_one_edit_away("code")).alias("near_code"))
    known = around.join(codes.withColumnRenamed("code", "near_code"), "near_code", "left_semi")
    other = coded.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("code").alias("near_code"))
    left = known.join(coded, "code").alias("l")
    pairs = left.join(other.alias("r"), (F.col("l.near_code") == F.col("r.near_code"))
                      & (F.levenshtein("word", "near", 1) == 1)
                      & ((F.col("code") != F.col("r.near_code")) | (F.col("word") < F.col("near"))))
    ways = F.array(F.struct("word", "n", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(ways))


def group_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """For every word the near word that it is probably a slip of, and the word at the end of such steps.

    ``form`` is the most frequent near word (of several the first in binary order) if it is at least ``ratio`` times as
    frequent, else null, as ``form_n`` then is. ``root`` follows forms to the last and is the word itself without a form.
    ``n_near`` counts near words. Takes distinct ``word`` with ``n``; an empty table gives an empty one.
    """
    words = saved(words.select("word", "n"), "words")
    found = near_words(words).groupBy("word", "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    strong = -F.col("best.minus_n") >= ratio * F.col("n")
    found = saved(found.select("word", "n_near", F.when(strong, F.col("best.near")).alias("form"),
                               F.when(strong, -F.col("best.minus_n")).alias("form_n")), "near-words")
    roots = chain_ends(found.where("form IS NOT NULL").select(F.col("word").alias("item"), F.col("form").alias("next")))
    return (words.join(found, "word", "left").join(roots.select(F.col("item").alias("word"), "last"), "word", "left")
            .select("word", "form", F.coalesce("last", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"))
