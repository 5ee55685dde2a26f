"""Groups of near-duplicate documents: an exact Jaccard join of word n-gram sets with adaptive prefixes.

Sets are ordered by hash. Two sets that are similar enough share at least ``k`` of their first ``slack + k``
members, for any ``k``. A longer prefix costs more members but asks for more common ones, and lets a set leave
out its ``k - 1`` most frequent members when it looks for partners. Each document therefore picks the ``k`` at which
the members left promise the fewest candidates, by their corpus-wide frequencies; a document with too few members
that occur elsewhere has no partner and is done. Candidates whose parity bits differ too much can't be similar
enough; the others are verified on the whole sets.

Only groups are asked for, not all pairs: documents with equal sets count as one from the start. In each round
a document is compared with one hashed pivot among those it shares members with, and joined groups aren't
compared inside again. When few pairs of different groups are left, or a round hardly makes them fewer, all of
them are looked at, so no link is lost.

A text with fewer words than ``n`` is one n-gram; a text without words, or null, has an empty set and is alone.
Ids are whole numbers. Rows with the same id belong to one group; rows without an id are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.blocks import BLOCK_BYTES, REQUEST, answers, ask, saved, small_batches, told
from basketlens.llm.words import mix, shingles, word_hashes
from basketlens.session import ship_package

LADDER = sorted({round(2 ** (i / 2)) for i in range(60)})
NODES_PER_BLOCK = 4_000
PARITY = 4
BITS = [f"p{i}" for i in range(PARITY)]
POSTING = ["member", "id", "size", "rung", "mask", *BITS]


def slack(size: int, percent: int) -> int:
    """How many members a set of ``size`` may have outside any set similar enough."""
    return size - (size * percent + 99) // 100


def rungs(size: int) -> int:
    """How many values of ``k`` a set of ``size`` offers: those up to a tenth of it."""
    return max(1, int(np.searchsorted(LADDER, size / 10, side="right")))


def gram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram hashes of each text, A-Z read as a-z."""
    words, first = word_hashes(texts, lower=True)
    grams = shingles(words, n)
    for a, b in zip(first, first[1:]):
        if b - a >= n:
            yield np.unique(grams[a:b - n + 1])
        elif b > a:
            yield shingles(words[a:b], int(b - a)) ^ np.uint64(b - a)
        else:
            yield np.zeros(0, np.uint64)


def parity(members: np.ndarray) -> list[int]:
    """``PARITY`` 64-bit words whose bits tell if an odd number of members falls on them.

    Two sets differ in at least as many members as their parities differ in bits.
    """
    odd = np.bincount((members >> np.uint64(7)).astype(np.int64) % (64 * PARITY), minlength=64 * PARITY) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def choose_prefix(size: int, place: np.ndarray, frequency: np.ndarray, percent: int) -> tuple[int, np.ndarray]:
    """(rung, for each shared member a bit mask of the rungs at which it looks for partners).

    ``place`` is the member's place in the set, ``frequency`` how many sets have it. The rung is -1 if there is
    no partner. Rungs below the chosen one aren't used: of two sets, the higher rung counts.
    """
    reach, best, chosen = rungs((size * percent + 99) // 100), None, -1
    by_frequency = np.argsort(-frequency, kind="stable")
    masks = np.zeros(len(place), np.int64)
    for rung in range(rungs(size)):
        k = LADDER[rung]
        inside = by_frequency[place[by_frequency] < slack(size, percent) + k]
        if len(inside) < k:
            if rung < reach:
                return -1, masks * 0
            continue  # no larger partner that uses this rung
        rare = inside[k - 1:]
        cost = int((frequency[rare] - 1).sum()) + k
        if rung < reach and (best is None or cost < best):
            best, chosen = cost, rung
            masks[:] = 0
        masks[rare] |= 1 << rung
    return chosen, masks


def _prefixes(docs: DataFrame, id_col: str, text: str, n: int, percent: int) -> DataFrame:
    """id, size, two hashes of the whole set, and its members up to the longest prefix, most in one binary."""
    schema = pa.schema([("id", pa.int64()), ("size", pa.int64()), ("h1", pa.int64()), ("h2", pa.int64()), ("prefix", pa.binary()),
                        *[(b, pa.int64()) for b in BITS]])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            rows = []
            for members in gram_sets(batch.column(text), n):
                size = len(members)
                h1, h2 = (int((mix(members + np.uint64(seed)).sum(dtype=np.uint64)).view(np.int64)) for seed in (1, 2))
                most = slack(size, percent) + LADDER[rungs(size) - 1]
                rows.append((size, h1, h2, members[:most].tobytes(), *parity(members)))
            size, h1, h2, prefix, *bits = zip(*rows)
            yield pa.record_batch([batch.column(id_col).cast(pa.int64()), *[pa.array(x, pa.int64()) for x in (size, h1, h2)],
                                   pa.array(prefix, pa.binary()), *[pa.array(x, pa.int64()) for x in bits]], schema=schema)

    return docs.select(id_col, text).mapInArrow(
        read, "id long, size long, h1 long, h2 long, prefix binary, " + ", ".join(f"{b} long" for b in BITS))


def _postings(nodes: DataFrame, percent: int) -> DataFrame:
    """Rows of ``POSTING`` for every document that may have partners."""
    blocks = max(1, -(-nodes.count() // NODES_PER_BLOCK))
    groups = nodes.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).groupBy("block")

    def members_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        sets = [np.frombuffer(p, np.uint64) for p in table["prefix"].to_pylist()]
        return np.concatenate(sets), np.cumsum([0, *map(len, sets)])

    def ask_frequencies(table: pa.Table) -> pa.Table:
        keys, counts = np.unique(members_of(table)[0], return_counts=True)
        return ask(table["block"][0].as_py(), keys, counts, blocks)

    def post(table: pa.Table, found: pa.Table) -> pa.Table:
        members, cut = members_of(table)
        frequency = told(found, 1)[0][np.unique(members, return_inverse=True)[1], 0]
        out = []
        bits = zip(*[table[b].to_pylist() for b in BITS])
        for doc, size, own, a, b in zip(table["id"].to_pylist(), table["size"].to_pylist(), bits, cut, cut[1:]):
            place = np.flatnonzero(frequency[a:b] > 1)
            rung, masks = choose_prefix(size, place, frequency[a:b][place], percent)
            masks = masks & -(1 << rung) if rung >= 0 else masks * 0
            used = np.flatnonzero(masks)
            one = np.ones(len(used), np.int64)
            out.append((members[a:b][place[used]].view(np.int64), one * doc, one * size, one * rung, masks[used], *[one * b for b in own]))
        return pa.table(dict(zip(POSTING, map(np.concatenate, zip(*out)))))

    found = answers(groups.applyInArrow(ask_frequencies, REQUEST), 1)
    return groups.cogroup(found.groupBy("block")).applyInArrow(post, ", ".join(f"{c} long" for c in POSTING))


def _packed_texts(docs: DataFrame, id_col: str, text: str) -> DataFrame:
    """Compressed texts: a set's hashes don't compress, so they would take several times the room in the joins."""
    schema = pa.schema([("id", pa.int64()), ("packed", pa.binary())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=6).compress
        for batch in small_batches(batches, text):
            packed = [compress((t or "").encode()) for t in batch.column(text).to_pylist()]
            yield pa.record_batch([batch.column(id_col).cast(pa.int64()), pa.array(packed, pa.binary())], schema=schema)

    return docs.select(id_col, text).mapInArrow(pack, "id long, packed binary")


def hopeful(percent: int) -> Column:
    """Whether sizes and parities of a row and another one, its columns ending in ``_2``, allow enough similarity."""
    apart = sum((F.bit_count(F.col(b).bitwiseXOR(F.col(f"{b}_2"))) for b in BITS), F.lit(0))
    return (apart * (100 + percent) <= (100 - percent) * (F.col("size") + F.col("size_2"))) & (
        F.least("size", "size_2") * 100 >= F.greatest("size", "size_2") * percent)


def _verified(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor().decompress
        sets = lambda column: gram_sets(pa.array([expand(x) for x in column.to_pylist()], pa.large_binary()).cast(pa.large_string()), n)
        for batch in small_batches(batches, "left", BLOCK_BYTES // 16):
            good = []
            for x, y in zip(sets(batch.column("left")), sets(batch.column("right"))):
                common = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_())).cast(schema)

    with_texts = (pairs.join(texts.select(F.col("id").alias("a"), F.col("packed").alias("left")), "a")
                  .join(texts.select(F.col("id").alias("b"), F.col("packed").alias("right")), "b").select("a", "b", "left", "right"))
    return with_texts.mapInArrow(compare, "a long, b long")


def components(links: DataFrame, groups: DataFrame) -> DataFrame:
    """(id, part) with the smallest id reachable by links (a, b); ``groups`` holds the ids and parts so far.

    Each step gives a group the smallest part among its neighbours and then follows that part's own part, so
    the number of steps grows with the logarithm of the longest chain.
    """
    part = lambda name: groups.select(F.col("id").alias(name), F.col("part").alias(f"{name}_part"))
    edges = links.join(part("a"), "a").join(part("b"), "b").where("a_part != b_part").select(
        F.explode(F.array(F.struct(F.col("a_part").alias("x"), F.col("b_part").alias("y")),
                          F.struct(F.col("b_part").alias("x"), F.col("a_part").alias("y")))).alias("e")).select("e.*").distinct()
    edges = saved(edges, "part-links")
    heads = saved(edges.groupBy("x").agg(F.least("x", F.min("y")).alias("head")), "part-heads")
    while True:
        near = edges.join(heads.withColumnsRenamed({"x": "y", "head": "near"}), "y").groupBy("x").agg(F.min("near").alias("near"))
        step = heads.join(near, "x").select("x", F.least("head", "near").alias("new"), "head")
        jump = heads.select(F.col("x").alias("new"), F.col("head").alias("far"))
        moved = saved(step.join(jump, "new", "left").select("x", F.least("new", F.coalesce("far", "new")).alias("head"),
                                                            F.col("head").alias("old")), "part-heads")
        heads = moved.select("x", "head")
        if not moved.where("head != old").limit(1).count():
            break
    return groups.join(heads.withColumnRenamed("x", "part"), "part", "left").select("id", F.coalesce("head", "part").alias("part"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_grams, part): set size and smallest id of the group linked by a Jaccard similarity of ``percent`` or more."""
    ship_package(docs.sparkSession)
    docs = docs.where(F.col(id_col).isNotNull()).select(id_col, text)
    sets = saved(_prefixes(docs, id_col, text, n, percent), "gram-prefixes")
    # Equal sets are one node, named by its smallest id.
    equal = sets.where("size > 0").groupBy("size", "h1", "h2").agg(F.min("id").alias("node"))
    nodes = sets.join(equal.select(F.col("node").alias("id")).distinct(), "id", "left_semi").dropDuplicates(["id"])
    postings = saved(_postings(nodes, percent), "postings")
    groups = saved(postings.select("id").distinct().withColumn("part", F.col("id")), "parts")
    whole = saved(_packed_texts(docs.join(groups.select(F.col("id").alias(id_col)), id_col, "left_semi"), id_col, text)
                  .dropDuplicates(["id"]), "packed-texts")
    second = lambda rows, columns: rows.select("member", *[F.col(c).alias(f"{c}_2") for c in columns])
    seed, before = 0, None
    while True:
        placed = saved(postings.join(groups, "id"), "placed-postings") if seed else postings.withColumn("part", F.col("id"))
        lists = placed.groupBy("member", "part").agg(F.count(F.lit(1)).alias("n")).groupBy("member").agg(
            F.sum("n").alias("n"), F.max_by("part", F.struct("n", "part")).alias("largest"), F.max("n").alias("most")).where("n > most")
        lists = saved(lists, "open-lists")
        # Pairs left: every row outside its list's largest group against the whole list.
        left = lists.agg(F.sum((F.col("n") - F.col("most")) * F.col("n")).alias("pairs"), F.sum("n").alias("rows")).first()
        if not left["pairs"]:
            break
        # A list within one group stays so, and is done.
        placed = saved(placed.join(lists.select("member"), "member", "left_semi"), "open-postings")
        if left["pairs"] <= 2 * left["rows"] or before and left["pairs"] > before / 2:
            few = placed.join(lists.select("member", "largest"), "member").where("part != largest")
            usable = F.expr("shiftright(mask & mask_2, cast(greatest(rung, rung_2) as int)) & 1") == 1
            other = second(placed, [*POSTING[1:], "part"]).withColumnRenamed("member", "member_2")
            pairs = few.join(other, (F.col("member") == F.col("member_2")) & (F.col("part") != F.col("part_2")) & usable & hopeful(percent))
            pairs = pairs.select(F.least("id", "id_2").alias("a"), F.greatest("id", "id_2").alias("b")).distinct()
            groups = components(saved(_verified(pairs, whole, n, percent), "links"), groups)
            break
        pivot = placed.groupBy("member").agg(
            F.min_by(F.struct(*POSTING[1:], "part"), F.xxhash64(F.lit(seed), "id")).alias("p")).select("member", "p.*")
        pairs = placed.join(second(pivot, [*POSTING[1:], "part"]), "member").where((F.col("part") != F.col("part_2")) & hopeful(percent))
        pairs = pairs.groupBy("id", "id_2").agg(F.count(F.lit(1)).alias("n")).groupBy(F.col("id").alias("a")).agg(
            F.max_by("id_2", F.struct("n", "id_2")).alias("b"))
        groups = saved(components(saved(_verified(pairs, whole, n, percent), "links"), groups), "parts")
        postings, seed, before = placed.select(*POSTING), seed + 1, left["pairs"]
    named = equal.join(groups.select(F.col("id").alias("node"), "part"), "node", "left").select(
        "size", "h1", "h2", F.coalesce("part", "node").alias("part"))
    return sets.join(named, ["size", "h1", "h2"], "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_grams"), F.coalesce("part", "id").alias("part"))
