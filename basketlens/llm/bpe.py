"""Byte-pair encoding and decoding with a transducer of frequent words.

The corpus's most frequent words are encoded once and compiled into a minimal acyclic automaton: words share
prefixes and suffixes, and numbers on the way add up to a word's place, which leads to its ids. The automaton and
the merge table are plain arrays in files that every executor maps into memory. All new words of some texts walk
through the automaton together; those it doesn't know are merged exactly, also together. The lexicon only
saves time: ids are the same without it.

Works for tokenizer files that lower-case, drop white space, and mark word ends with ``</w>``. Ids are packed
as little-endian unsigned 32-bit integers. A null text is empty; the special tokens' strings in a text become
their ids.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import shutil
import tempfile
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.blocks import saved, small_batches
from basketlens.session import new_run_dir, ship_package

LEXICON = 50_000
CACHED = 400_000
LONG = 48
NONE = np.iinfo(np.int64).max
STRETCH = 1_000_000
SLICE_BYTES = 4 << 20
_STRETCH = regex.compile(rf".{{1,{STRETCH}}}\S*", regex.DOTALL)
_END = b"\xff" * 4  # no token's id


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: printable Latin-1 characters
    for themselves, the rest counted up from 256."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in own else next(rest)) for b in range(256)]


def compile_vocabulary(path: str, folder: str) -> None:
    """Write a tokenizer file's tables as arrays: first ids of bytes, merges in order of their pair, tokens."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    vocab, symbols = spec["model"]["vocab"], byte_symbols()
    pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
    merges = np.array([(vocab[a] << 32 | vocab[b], rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)], np.int64)
    np.save(f"{folder}/merges.npy", merges[np.argsort(merges[:, 0])])
    np.save(f"{folder}/bytes.npy", np.array([[vocab[s] for s in symbols], [vocab[s + "</w>"] for s in symbols]], np.int64))
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
    tokens = {i: t for t, i in (vocab | special).items()}
    with open(f"{folder}/tokens.json", "w", encoding="utf-8") as f:
        json.dump({"special": special, "pattern": pattern, "tokens": [tokens.get(i, "") for i in range(max(tokens) + 1)]}, f)


def compile_lexicon(words: list[bytes], ids: list[list[int]], folder: str) -> None:
    """Write the minimal automaton of sorted ``words``: its edges by (state, byte) with target and number, final
    states, and the ids by a word's place."""
    registry: dict[tuple, int] = {}
    below: list[int] = []  # words that can be spelled from a state on
    edges: list[tuple[int, int, int, int]] = []
    path: list[list] = [[False, []]]  # per letter of the last word: is a word's end, [(byte, target)]

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            final, out = path.pop()
            key = (final, tuple(out))
            if key not in registry:
                registry[key] = state = len(below)
                number = int(final)
                for byte, target in out:
                    edges.append((state << 8 | byte, target, number, 0))
                    number += below[target]
                below.append(number)
                finals.append(final)
            path[-1][1].append((letters[len(path) - 1], registry[key]))

    finals: list[bool] = []
    letters = b""
    for word in words:
        same = len(os.path.commonprefix([letters, word]))
        close(same)
        letters = word
        path.extend([False, []] for _ in word[same:])
        path[-1][0] = True
    close(0)
    path.insert(0, [False, []])
    letters = b"\0" + letters
    close(0)
    np.save(f"{folder}/edges.npy", np.array(sorted(edges) or [(-1, 0, 0, 0)], np.int64))
    np.save(f"{folder}/finals.npy", np.array(finals, bool))
    np.save(f"{folder}/ends.npy", np.cumsum([0, *map(len, ids)]))
    np.save(f"{folder}/ids.npy", np.array([i for word in ids for i in word], "<u4"))


def padded(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of each word in a row, -1 behind its end; lengths)."""
    length = np.array([len(w) for w in words], np.int64)
    table = np.full((len(words), int(length.max(initial=1))), -1, np.int64)
    table[np.arange(table.shape[1]) < length[:, None]] = np.frombuffer(b"".join(words), np.uint8)
    return table, length


class Encoder:
    """Encodes and decodes texts from the tables in ``folder``."""

    def __init__(self, folder: str):
        load = functools.partial(np.load, mmap_mode="r")
        self.merges, self.bytes = load(f"{folder}/merges.npy"), load(f"{folder}/bytes.npy")
        with open(f"{folder}/tokens.json", encoding="utf-8") as f:
            spec = json.load(f)
        self.special, self.tokens = spec["special"], spec["tokens"]
        self.is_special = regex.compile(f"({'|'.join(map(regex.escape, self.special)) or '(?!)'})")
        self.pieces = regex.compile(rf"\n|{spec['pattern']}")
        self.automaton = None
        if os.path.exists(f"{folder}/edges.npy"):
            self.automaton = [load(f"{folder}/{name}.npy") for name in ("edges", "finals", "ends", "ids")]
        self.known: dict[str, bytes] = {}  # words met lately

    def find_merge(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(rank, merged id) of each pair of ids; the rank is ``NONE`` where there is no merge."""
        at = np.minimum(np.searchsorted(self.merges[:, 0], pairs), len(self.merges) - 1)
        return np.where(self.merges[at, 0] == pairs, self.merges[at, 1], NONE), self.merges[at, 2]

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word: merge the pair of lowest rank, leftmost first, until none is left."""
        if not words:
            return []
        table, length = padded(words)
        ids = np.where(table >= 0, self.bytes[0][table], -1)
        last = np.arange(len(words)), length - 1
        ids[last] = self.bytes[1][table[last]]
        active = np.flatnonzero(length > 1)
        while len(active):
            own = ids[active]
            rank, merged = self.find_merge(np.where(own[:, 1:] >= 0, own[:, :-1] << 32 | own[:, 1:], -1))
            at = rank.argmin(axis=1)
            rows = np.arange(len(active))
            more = rank[rows, at] != NONE
            active, own, at, merged = active[more], own[more], at[more], merged[rows, at][more]
            if not len(active):
                break
            column = np.arange(own.shape[1])
            shifted = np.concatenate([own[:, 1:], np.full((len(own), 1), -1)], axis=1)
            own = np.where(column > at[:, None], shifted, own)
            own[np.arange(len(own)), at] = merged
            ids[active] = own
        return [row[row >= 0].astype("<u4").tobytes() for row in ids]

    def merge_long(self, word: bytes) -> bytes:
        """The same for one long word, in time that hardly exceeds its length."""
        ids = self.bytes[0][np.frombuffer(word, np.uint8)].tolist()
        ids[-1] = int(self.bytes[1][word[-1]])
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        rank, merged = self.find_merge(np.array(ids[:-1]) << 32 | np.array(ids[1:]))
        heap = [(r, i, ids[i], ids[i + 1], m) for i, (r, m) in enumerate(zip(rank.tolist(), merged.tolist())) if r != NONE]
        heapq.heapify(heap)
        while heap:
            _, i, a, b, m = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = m, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y >= 0:
                    r, found = (int(v[0]) for v in self.find_merge(np.array([ids[x] << 32 | ids[y]])))
                    if r != NONE:
                        heapq.heappush(heap, (r, x, ids[x], ids[y], found))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def look_up(self, words: list[bytes]) -> list[bytes | None]:
        """Ids of the words that the lexicon has, all of them walking through the automaton at once."""
        edges, finals, ends, ids = self.automaton
        table, length = padded(words)
        state, place = np.full(len(words), len(finals) - 1), np.zeros(len(words), np.int64)
        for i, letter in enumerate(table.T):
            going = np.flatnonzero((letter >= 0) & (state >= 0))
            key = state[going] << 8 | letter[going]
            at = np.minimum(np.searchsorted(edges[:, 0], key), len(edges) - 1)
            there = edges[at, 0] == key
            place[going] += edges[at, 2]
            state[going] = np.where(there, edges[at, 1], -1)
        found = (state >= 0) & finals[state] & (length > 0)
        return [ids[ends[p]:ends[p + 1]].tobytes() if ok else None for p, ok in zip(place.tolist(), found.tolist())]

    def encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of distinct words, from the lexicon or by merging."""
        out = {w: self.merge_long(w) for w in words if len(w) > LONG}
        short = [w for w in words if len(w) <= LONG]
        if self.automaton and short:
            found = self.look_up(short)
            out |= {w: ids for w, ids in zip(short, found) if ids is not None}
            short = [w for w, ids in zip(short, found) if ids is None]
        short.sort(key=len)
        for i in range(0, len(short), 20_000):  # words of like length
            part = short[i:i + 20_000]
            out |= zip(part, self.merge(part))
        return out

    def encode_plain(self, segments: list[str]) -> list[bytes]:
        """Packed ids of stretches of text without special tokens; all their words are looked up together."""
        joined = "\n".join([s.replace("\n", " ") for s in segments])
        pieces = self.pieces.findall(unicodedata.normalize("NFC", joined).replace("Σ", "σ").lower())
        if len(self.known) > CACHED:
            self.known = {}
        new = list(set(pieces).difference(self.known, "\n"))
        packed = self.encode_words([w.encode() for w in new])
        self.known.update((w, packed[w.encode()]) for w in new)
        self.known["\n"] = _END
        ids = b"".join(map(self.known.__getitem__, pieces))
        cut = np.flatnonzero(np.frombuffer(ids, "<u4") == 0xFFFFFFFF) * 4
        return [ids[a:b] for a, b in zip([0, *(cut + 4).tolist()], [*cut.tolist(), len(ids)])]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids of each text. Long texts are taken in several stretches, cut at white space."""
        out: list[list[bytes]] = [[] for _ in texts]
        waiting: list[tuple[int, int, str]] = []

        def finish() -> None:
            for (i, place, _), ids in zip(waiting, self.encode_plain([s for *_, s in waiting]) if waiting else []):
                out[i][place] = ids
            waiting.clear()

        size = 0
        for i, text in enumerate(texts):
            for stretch in _STRETCH.findall(text or ""):
                for part in self.is_special.split(stretch):  # special tokens stand at every other place
                    if part in self.special:
                        out[i].append(np.array([self.special[part]], "<u4").tobytes())
                    elif part:
                        waiting.append((i, len(out[i]), part))
                        out[i].append(b"")
                size += len(stretch)
                if size >= STRETCH:
                    finish()
                    size = 0
        finish()
        return [b"".join(parts) for parts in out]

    def decode(self, ids: bytes | None) -> str:
        """The tokens' strings with a space between them, as the tokenizer files say."""
        return " ".join([self.tokens[i] for i in np.frombuffer(ids or b"", "<u4").tolist()])


@functools.lru_cache(maxsize=1)
def _encoder(name: str) -> Encoder:
    return Encoder(name if os.path.isabs(name) else SparkFiles.get(name))


def frequent_words(docs: DataFrame, text: str, most: int, least: int = 10) -> list[bytes]:
    """At most ``most`` of the whole corpus's most frequent lower-case runs of letters, each seen ``least`` times or more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            runs = pc.value_counts(pc.list_flatten(pc.utf8_split_whitespace(batch.column(text))))
            found = pc.extract_regex(pc.utf8_lower(runs.field(0)), r"(?P<word>\p{L}+)")
            words = pa.table({"word": pc.struct_field(found, "word"), "n": runs.field(1)}).drop_null()
            yield from words.group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"]).to_batches()

    counts = docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    counts = saved(counts.withColumn("level", F.floor(F.log2("n") * 16)), "frequent-words")
    # The driver first gets one row per level of frequency, then only the words from the lowest level that has room.
    room, lowest = most, None
    for level, n in sorted(map(tuple, counts.groupBy("level").count().collect()), reverse=True):
        room -= n
        if room < 0:
            break
        lowest = level
    return [] if lowest is None else [r["word"].encode() for r in counts.where(F.col("level") >= lowest).select("word").collect()]


def prepare_encoder(docs: DataFrame, text: str, tokenizer: str, lexicon: int = LEXICON) -> str:
    """Compile the tables for ``tokenizer`` (a file path) where all executors find them; returns the place.

    They stand in the session's shared folder if it is mounted as a path, so that executors map them into memory from there.
    Otherwise Spark sends them to every executor.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = new_run_dir(spark, "tokenizer").removeprefix("file:")
    mounted = os.path.isdir(shared)
    folder = os.path.abspath(shared) if mounted else tempfile.mkdtemp(prefix="tokenizer-")
    compile_vocabulary(tokenizer, folder)
    words = sorted({w for w in frequent_words(docs, text, lexicon) if len(w) <= LONG}) if lexicon else []
    if words:
        ids = Encoder(folder).encode_words(words)
        compile_lexicon(words, [np.frombuffer(ids[w], "<u4").tolist() for w in words], folder)
    if mounted:
        return folder
    name = os.path.basename(folder)
    spark.sparkContext.addArchive(f"{shutil.make_archive(folder, 'zip', folder)}#{name}")  # unpacked on every executor
    return name


def encode_texts(docs: DataFrame, text: str, encoder: str, name: str = "ids") -> DataFrame:
    """``docs`` with the packed ids of ``text``; ``encoder`` comes from ``prepare_encoder``."""
    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        e = _encoder(encoder)
        return pa.chunked_array([pa.array(e.encode(part.column(0).to_pylist()), pa.binary()) for part in small_batches(
            [pa.record_batch([texts], ["text"])], "text", SLICE_BYTES)], pa.binary()).combine_chunks()

    # Marked so that the planner doesn't encode again for every use of the ids.
    return docs.withColumn(name, encode.asNondeterministic()(text))


def decode_ids(docs: DataFrame, ids: str, encoder: str, name: str = "decoded") -> DataFrame:
    """``docs`` with the text that the packed ids stand for."""
    @F.arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        e = _encoder(encoder)
        return pa.array((e.decode(ids.as_py()) for ids in packed), pa.string(), size=len(packed))

    return docs.withColumn(name, decode(ids))
