"""Substring deduplication by parsing every document relative to all earlier ones (by id).

The reference index holds the phrases of ``PHRASE`` words of the whole corpus with the smallest id that has
them, in ranges of their hash. A document is factored greedily from left to right: a factor is the longest run
of words whose phrases all come from one earlier document. Where one factor ends and the next begins, the
phrases across the boundary are looked up too. Words inside factors are duplicates.

Looking up every phrase would move the corpus several times over. So each phrase is first reduced to an anchor,
the smallest of its ``ANCHOR``-word hashes: equal phrases have equal anchors, neighbours mostly share one, and
only phrases whose anchor occurs in two documents or more are looked up. Nothing is lost by it.

A null text has no words. Ids are whole numbers; a null id counts as later than all others. Rows with the same
id don't remove each other's words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketlens.llm.blocks import REQUEST, answers, ask, in_blocks, saved, told
from basketlens.llm.words import rows_of, shingles, whole_runs, word_hashes
from basketlens.session import ship_package

PHRASE = 13
ANCHOR = 5
LAST = np.iinfo(np.int64).max
PARSED = ("n_words long, n_removed long, factors array<struct<start: int, length: int, source: long>>, kept_text string")
_FACTORS = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("source", pa.int64())]))


def phrases(texts: pa.ChunkedArray, n: int, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first word of each text, start of every phrase, its text, its hash, its anchor)."""
    words, first = word_hashes(texts)
    starts = np.flatnonzero(whole_runs(first, n))
    if not len(starts):
        return first, starts, starts, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    grams = shingles(words, k)
    size = len(words) - n + 1
    anchor = grams[:size].copy()
    for i in range(1, n - k + 1):
        np.minimum(anchor, grams[i:i + size], out=anchor)
    return first, starts, rows_of(first)[starts], shingles(words, n)[starts], anchor[starts]


def _ids(table: pa.Table, id_col: str) -> np.ndarray:
    return table[id_col].cast(pa.int64()).fill_null(LAST).to_numpy()


def _least(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the smallest value of each."""
    order = np.lexsort((values, keys))
    keys, values = keys[order], values[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return keys[new], values[new]


def parse_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", n: int = PHRASE) -> DataFrame:
    """Per document: its id, number of words, duplicate words, factors (start, length, earlier id), and the text left."""
    ship_package(docs.sparkSession)
    k = min(ANCHOR, n)
    blocked, blocks = in_blocks(docs.select(id_col, text), id_col, text)
    groups = blocked.groupBy("block")

    def ask_anchors(table: pa.Table) -> pa.Table:
        _, _, row, _, anchor = phrases(table[text], n, k)
        ids = _ids(table, id_col)[row]
        order = np.lexsort((ids, anchor))
        anchor, ids = anchor[order], ids[order]
        new = np.ones(len(anchor), bool)
        new[1:] = anchor[1:] != anchor[:-1]
        other = new.copy()
        other[1:] |= ids[1:] != ids[:-1]
        documents = np.add.reduceat(other.astype(np.int64), np.flatnonzero(new)) if len(anchor) else np.zeros(0, np.int64)
        return ask(table["block"][0].as_py(), anchor[new], documents, blocks)

    def ask_phrases(table: pa.Table, found: pa.Table) -> pa.Table:
        if not table.num_rows:
            return ask(0, np.zeros(0, np.uint64), np.zeros(0, np.int64), blocks)
        _, _, row, phrase, anchor = phrases(table[text], n, k)
        documents, _ = told(found, 1)
        _, which = np.unique(anchor, return_inverse=True)
        shared = documents[which, 0] > 1 if len(which) else np.zeros(0, bool)
        keys, least = _least(phrase[shared], _ids(table, id_col)[row[shared]])
        return ask(table["block"][0].as_py(), keys, least, blocks)

    def factor(key: tuple, table: pa.Table, found: pa.Table, sources: pa.Table) -> pa.Table:
        first, start, row, phrase, anchor = phrases(table[text], n, k)
        ids = _ids(table, id_col)
        documents, _ = told(found, 1)
        if len(anchor):
            _, which = np.unique(anchor, return_inverse=True)
            shared = documents[which, 0] > 1
            start, row, phrase = start[shared], row[shared], phrase[shared]
        source = np.zeros(len(phrase), np.int64)
        if len(phrase):
            _, which = np.unique(phrase, return_inverse=True)
            source = told(sources, 1)[0][which, 0]
        earlier = source < ids[row]
        start, row, source = start[earlier], row[earlier], source[earlier]
        # A factor goes on while the next phrase comes from the same document.
        new = np.ones(len(start), bool)
        new[1:] = (start[1:] != start[:-1] + 1) | (source[1:] != source[:-1]) | (row[1:] != row[:-1])
        at = np.flatnonzero(new)
        length = np.diff(np.append(at, len(start))) + n - 1
        step = np.zeros(int(first[-1]) + 1, np.int64)
        np.add.at(step, start[at], 1)
        np.add.at(step, start[at] + length, -1)
        gone = np.cumsum(step[:-1]) > 0
        n_removed = np.bincount(rows_of(first)[gone], minlength=table.num_rows)
        kept = []
        for i, value in enumerate(table[text].to_pylist()):
            words = (value or "").encode().split()
            if n_removed[i]:
                words = [w for w, out in zip(words, gone[first[i]:first[i + 1]].tolist()) if not out]
            kept.append(b" ".join(words).decode())
        structs = pa.StructArray.from_arrays(
            [pa.array(start[at] - first[row[at]], pa.int32()), pa.array(length, pa.int32()), pa.array(source[at], pa.int64())],
            fields=list(_FACTORS.value_type))
        offsets = np.searchsorted(row[at], np.arange(table.num_rows + 1)).astype(np.int32)
        return pa.table({id_col: table[id_col], "n_words": np.diff(first).astype(np.int64), "n_removed": n_removed.astype(np.int64),
                         "factors": pa.ListArray.from_arrays(pa.array(offsets), structs, type=_FACTORS),
                         "kept_text": pa.array(kept, pa.string())})

    shared = saved(answers(groups.applyInArrow(ask_anchors, REQUEST), 1), "shared-anchors")
    lookups = groups.cogroup(shared.groupBy("block")).applyInArrow(ask_phrases, REQUEST)
    known = saved(answers(lookups, 1, smallest=True), "phrase-sources")
    both = shared.selectExpr("*", "0 AS step").unionByName(known.selectExpr("*", "1 AS step"))

    def factor_block(table: pa.Table, found: pa.Table) -> pa.Table:
        steps = found["step"].to_numpy()
        return factor((), table, found.filter(pa.array(steps == 0)), found.filter(pa.array(steps == 1)))

    id_type = dict(docs.dtypes)[id_col]
    return groups.cogroup(both.groupBy("block")).applyInArrow(factor_block, f"`{id_col}` {id_type}, {PARSED}")
