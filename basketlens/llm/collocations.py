"""Collocations: phrases whose words stand together far more often than their parts stand elsewhere.

Phrase counts form a weighted graph: a node is a run of words, and an edge is the node followed by one more word. Only
edges of the longest phrases are counted over the text. How often a shorter phrase occurs follows from the graph, as what
flows out of its node plus the pieces of text that end there. A task does this for some megabytes of text at a time and
hands on each distinct phrase once, with its count, so a phrase that stands in every document never meets in one task
more often than there are such portions. Phrases travel packed, as places in a small word list.

The graph of frequent phrases has long paths without any branch, where a passage was copied. They are compacted into one
row each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.blocks import saved, small_batches
from basketlens.llm.chains import chain_ends
from basketlens.llm.words import distinct_spans, lower_case, mix, runs_of, span_hashes, utf8_buffer
from basketlens.session import ship_package

PORTION_BYTES = 10 << 20
RANGE_BYTES = 12 << 20
_BREAK = np.zeros(256, bool)
_BREAK[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
_IN_WORD = ~_BREAK
_IN_WORD[[9, 32]] = False
_PACKED = pa.schema([("part", pa.int32()), ("words", pa.binary()), ("phrases", pa.binary())])


def _pack(numbers: np.ndarray) -> bytes:
    """Rows of 32-bit numbers as compressed bytes, column by column and within it byte by byte."""
    planes = np.ascontiguousarray(numbers.T.astype(np.uint32)).view(np.uint8).reshape(numbers.shape[1], -1, 4)
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(planes.transpose(0, 2, 1)).tobytes())


def _unpack(data: bytes, width: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(width, 4, -1)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.int32).reshape(width, -1).T


def _joined(rows: np.ndarray, widths: list[int]) -> np.ndarray:
    """Each row as one number, with so many bits for every column."""
    key = np.zeros(len(rows), np.int64)
    for column, width in zip(rows.T, widths):
        key <<= width
        key |= column
    return key


def _parted(keys: np.ndarray, widths: list[int]) -> np.ndarray:
    """The rows that ``_joined`` took."""
    columns = []
    for width in reversed(widths):
        columns.append(keys & ((1 << width) - 1))
        keys = keys >> width
    return np.column_stack(columns[::-1])


def _counted(rows: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(distinct rows in order, sum of the weights of each)."""
    bits = [int(c).bit_length() for c in rows.max(0, initial=0)]
    # One number a row, where it fits, sorts several times faster.
    columns = [_joined(rows, bits)] if sum(bits) < 64 else list(rows.T)
    order = np.argsort(columns[0]) if len(columns) == 1 else np.lexsort(columns[::-1])
    new = np.ones(len(rows), bool)
    new[1:] = False
    for column in columns:
        column = column[order]
        new[1:] |= column[1:] != column[:-1]
    first = np.flatnonzero(new)
    return rows[order[first]], np.add.reduceat(weights[order], first, dtype=np.int64) if len(first) else weights


def _phrases(words: np.ndarray, piece: np.ndarray, group: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Counts of all phrases up to ``longest`` words: rows of group and word numbers (from 1, then 0 where a phrase ends).

    The phrase without words occurs once for each word. ``words`` holds the number of every word of the texts, ``piece``
    the piece and ``group`` the group it lies in.
    """
    edges = np.zeros((len(words), longest + 1), np.int32, order="F")
    edges[:, 0], edges[:, 1] = group, words
    for k in range(1, longest):
        same = piece[k:] == piece[:-k]
        edges[:-k, k + 1][same] = words[k:][same]
    rows, n = _counted(edges, np.ones(len(edges), np.int32))
    levels = [(rows[rows[:, longest] > 0], n[rows[:, longest] > 0])]
    for k in range(longest - 1, -1, -1):  # edges with a 0 after word k are pieces that end in this node
        nodes = rows.copy()
        nodes[:, k + 1:] = 0
        rows, n = _counted(nodes, n)
        inner = rows[:, k] > 0 if k else slice(None)
        levels.append((rows[inner], n[inner]))
    return np.concatenate([r for r, _ in levels]), np.concatenate([n for _, n in levels])


def count_phrases(docs: DataFrame, text: str = "text", group: str = "lang", longest: int = 3, least: int = 10) -> DataFrame:
    """How often every phrase of up to ``longest`` words occurs: ``group``, ``words`` (an array) and ``n``.

    Texts are read with A-Z in lower case and cut into pieces at ``. , ; : ! ?`` and line breaks; phrases lie within one
    piece, overlaps included, and words are what spaces and tabs divide. Counts are per value of the ``group`` column, which
    may be null. The phrase without words counts all words of its group. Phrases under ``least`` occurrences are left out.
    Null and empty texts have no phrases.
    """
    ship_package(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length(text)).alias("n")).first()["n"] or 0
    parts = max(1, math.ceil(size / RANGE_BYTES))

    def count(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        data, rows = utf8_buffer(batch.column("text"))
        data = lower_case(data)
        starts, ends = runs_of(_IN_WORD[data], rows)
        if not len(starts):
            return []
        doc = (np.searchsorted(rows, starts, side="right") - 1).astype(np.int32)
        piece = np.searchsorted(np.flatnonzero(_BREAK[data]), starts).astype(np.int32) + doc  # grows with each break and each text
        names, code = distinct_spans(data, starts, ends, span_hashes(data, starts, ends))
        del data, starts, ends  # a task has little memory, and the phrases need most of it
        order = pc.sort_indices(names).to_numpy()  # neighbours in the word list look alike and pack well
        names, code = names.take(pa.array(order)), (np.argsort(order).astype(np.int32) + np.int32(1))[code]
        groups = batch.column("group").dictionary_encode()
        labels = pa.concat_arrays([groups.dictionary, pa.array([None], pa.string())])
        of_doc = groups.indices.fill_null(len(labels) - 1).to_numpy(zero_copy_only=False)
        phrases, n = _phrases(code, piece, of_doc[doc], longest)
        # The part of a phrase follows from its words' own hashes, so it is the same in every task.
        own = np.append(np.uint64(0), span_hashes(*_spans(names)))
        key = np.zeros(len(phrases), np.uint64)
        for k in range(1, longest + 1):
            key = mix(key * np.uint64(0xD6E8FEB86659FD93) + own[phrases[:, k]])
        part = (key % np.uint64(parts)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        cut = np.searchsorted(part[order], np.arange(parts + 1))
        return [_row(p, phrases[order[a:b]], n[order[a:b]], names, labels) for p, (a, b) in enumerate(zip(cut, cut[1:])) if a < b]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", PORTION_BYTES):
            yield from count(batch)

    def add_up(table: pa.Table) -> pa.Table:
        lists = [pa.ipc.open_stream(zstandard.ZstdDecompressor().decompress(held)).read_all()["names"].chunks for held in table["words"].to_pylist()]
        names, labels = (pa.concat_arrays(part).dictionary_encode("encode") for part in zip(*lists))
        word, label = names.indices.to_numpy() + np.int32(1), labels.indices.to_numpy()
        widths = [len(labels.dictionary).bit_length(), *[len(names.dictionary).bit_length()] * longest]
        joined = sum(widths) < 64  # a part with few enough words takes a fraction of the memory
        rows, counts = [], []
        at = [0, 0]
        for (words, groups), packed in zip(lists, table["phrases"]):
            numbers = _unpack(packed.as_py(), longest + 2)
            own = np.append(np.int32(0), word[at[0]:at[0] + len(words)])
            numbers, n = np.column_stack([label[at[1]:at[1] + len(groups)][numbers[:, 0]], own[numbers[:, 1:-1]]]), numbers[:, -1]
            rows.append(_joined(numbers, widths)[:, None] if joined else numbers)
            counts.append(n.copy())
            at = [at[0] + len(words), at[1] + len(groups)]
        rows, counts = np.concatenate(rows), np.concatenate(counts)
        rows, n = _counted(rows, counts)
        rows, n = rows[n >= least], n[n >= least]
        rows = _parted(rows[:, 0], widths) if joined else rows
        length = (rows[:, 1:] > 0).sum(1)
        flat = names.dictionary.take(pa.array(rows[:, 1:][rows[:, 1:] > 0] - 1))
        return pa.table([labels.dictionary.take(pa.array(rows[:, 0])),
                         pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(length)), pa.int32()), flat), pa.array(n, pa.int64())],
                        names=["group", "words", "n"])

    packed = docs.select(F.col(group).cast("string").alias("group"), F.col(text).alias("text")).mapInArrow(
        split, "part int, words binary, phrases binary")
    return packed.groupBy("part").applyInArrow(add_up, "group string, words array<string>, n long")


def _spans(names: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, rows = utf8_buffer(names)
    return data, rows[:-1], rows[1:]


def _row(part: int, phrases: np.ndarray, n: np.ndarray, names: pa.Array, labels: pa.Array) -> pa.RecordBatch:
    """One portion's phrases for one part, with the words that they use."""
    used = np.unique(phrases[:, 1:])
    used = used[used > 0]
    place = np.zeros(len(names) + 1, np.int64)
    place[used] = np.arange(1, len(used) + 1)
    numbers = np.column_stack([phrases[:, 0], place[phrases[:, 1:]], n])
    sink = pa.BufferOutputStream()
    schema = pa.schema([("names", pa.string())])
    with pa.ipc.new_stream(sink, schema) as out:
        for column in (names.take(pa.array(used - 1)), labels):
            out.write_batch(pa.RecordBatch.from_arrays([column], schema=schema))
    words = zstandard.ZstdCompressor(level=1).compress(sink.getvalue().to_pybytes())
    return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([words]), pa.array([_pack(numbers)])], schema=_PACKED)


def compact_paths(phrases: DataFrame) -> DataFrame:
    """For every longest phrase the whole ``path`` that it lies on: the words around it that always come with it.

    A phrase leads to the next one if both occur as often as the words they share, so that nothing branches off or ends
    between them. Takes the result of ``count_phrases``; returns ``group``, ``words``, ``n`` and ``path``.
    """
    longest = phrases.agg(F.max(F.size("words"))).first()[0] or 2
    edges = phrases.where(F.size("words") == longest)
    shared = phrases.where(F.size("words") == longest - 1).select("group", F.col("words").alias("node"), "n")
    name = lambda words: F.to_json(F.struct("group", F.col(words).alias("words")))
    into = edges.select("group", F.slice("words", 2, longest - 1).alias("node"), "n", F.col("words").alias("from"))
    out = edges.select("group", F.slice("words", 1, longest - 1).alias("node"), "n", F.col("words").alias("to"))
    # Null groups are told apart by their name in JSON, as a plain join would lose them.
    keyed = lambda rows: rows.withColumn("key", name("node")).drop("node")
    links = keyed(into).join(keyed(shared).select("key", "n"), ["key", "n"]).join(keyed(out).select("key", "n", "to"), ["key", "n"])
    ends = chain_ends(links.select(name("from").alias("item"), name("to").alias("next")))
    placed = edges.withColumn("item", name("words")).join(ends, "item", "left").select(
        "group", "words", "n", F.coalesce("last", "item").alias("last"), F.coalesce("steps", F.lit(0)).alias("steps"))
    whole = placed.groupBy("last").agg(F.array_sort(F.collect_list(F.struct((-F.col("steps")).alias("at"), "words"))).alias("all"))
    path = F.concat(F.transform("all", lambda e: e["words"][0]), F.slice(F.element_at("all", -1)["words"], 2, longest - 1))
    return placed.join(whole.select("last", path.alias("path")), "last").select("group", "words", "n", "path")


def collocations(phrases: DataFrame, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of every group by how firmly their words belong together.

    Takes the result of ``count_phrases``. A phrase is scored by its loosest cut into two parts, which occur ``l`` and ``r``
    times: a million times the squared count ``a`` over ``l * r``, rounded down. Phrases that mostly occur within one longer
    phrase are left out. Ties go to the more frequent phrase, then to the first in binary order. ``n`` counts all words of
    the group, and ``path`` is the whole passage that always comes with one of the longest phrases.
    """
    phrases = saved(phrases, "phrases")
    key = lambda words: F.to_json(F.struct("group", words.alias("words")))
    counts = phrases.select(key(F.col("words")).alias("part"), F.col("n").alias("part_n"))
    long = phrases.where(F.size("words") > 1).withColumn("phrase", key(F.col("words")))
    longest = phrases.agg(F.max(F.size("words"))).first()[0] or 1
    cut = long.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    for side, words in (("l", F.slice("words", F.lit(1), F.col("k"))), ("r", F.slice("words", F.col("k") + 1, F.size("words")))):
        cut = cut.withColumn("part", key(words)).join(counts.withColumnRenamed("part_n", side), "part").drop("part")
    wide = lambda c: F.col(c).cast("decimal(15,0)")
    cut = cut.withColumn("a", F.col("n")).withColumns({"_square": wide("a") * wide("a") * F.lit(1_000_000).cast("decimal(7,0)"), "_parts": wide("l") * wide("r")})
    cut = cut.withColumn("score", F.expr("_square div _parts"))
    scored = cut.groupBy("phrase").agg(F.min(F.struct("score", "k", "l", "r", "a", "group", "words")).alias("best")).select("phrase", "best.*")
    inner = [long.where(F.size("words") == size).select(F.explode(F.array_distinct(F.flatten(F.transform(
        F.sequence(F.lit(2), F.lit(size - 1)), lambda m: F.transform(F.sequence(F.lit(1), F.lit(size + 1) - m), lambda i: key(F.slice("words", i, m))))))
    ).alias("phrase"), F.col("n").alias("longer")) for size in range(3, longest + 1)]
    if inner:
        held = inner[0]
        for more in inner[1:]:
            held = held.unionByName(more)
        held = held.groupBy("phrase").agg(F.max("longer").alias("longer"))
        scored = scored.join(held, "phrase", "left").where("longer IS NULL OR 100 * longer < 50 * a")
    scored = scored.withColumn("phrase", F.array_join("words", " "))
    order = Window.partitionBy("group").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = phrases.where(F.size("words") == 0).select(F.col("group").alias("_of"), "n")
    paths = compact_paths(phrases).select(F.col("group").alias("_of"), F.col("words").alias("_words"), F.array_join("path", " ").alias("path"))
    best = best.join(totals, F.col("group").eqNullSafe(F.col("_of"))).drop("_of")
    return best.join(paths, F.col("group").eqNullSafe(F.col("_of")) & (F.col("words") == F.col("_words")), "left").select(
        "group", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score", "path")
