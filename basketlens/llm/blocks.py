"""Corpus-wide figures for the n-grams of documents, without a row for every n-gram.

Documents are dealt into blocks of a few megabytes by a hash of their id. A block names each of its
distinct keys (n-gram hashes) once, with a figure, packed and compressed into one row per range of keys. A range
gathers the rows of all blocks, reduces the figures of equal keys (sum or minimum) and answers each
block in the order it asked. A key that a third of all documents hold thus costs one entry a block,
and neither side of the exchange can meet a hot key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.session import new_run_dir

BLOCK_BYTES = 8 << 20
REQUEST = "part int, block int, keys binary, figures binary"
ANSWER = "block int, part int, figures binary, first binary"
_REQUEST = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("keys", pa.binary()), ("figures", pa.binary())])
_ANSWER = pa.schema([("block", pa.int32()), ("part", pa.int32()), ("figures", pa.binary()), ("first", pa.binary())])


def squeeze(numbers: np.ndarray) -> bytes:
    """64-bit numbers as compressed bytes: all first bytes, then all second ones and so on."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unsqueeze(data: bytes, kind: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's shared folder and read again: a cut lineage that outlives executors."""
    spark: SparkSession = df.sparkSession
    path = new_run_dir(spark, name) + "/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_blocks(docs: DataFrame, id_col: str, text: str, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """``docs`` with a column ``block``, and the number of blocks; their size doesn't grow with the table."""
    size = docs.agg(F.sum(F.octet_length(text)).alias("n")).first()["n"] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    return docs.withColumn("block", F.pmod(F.xxhash64(id_col), F.lit(blocks)).cast("int")), blocks


def ask(block: int, keys: np.ndarray, figures: np.ndarray, parts: int) -> pa.Table:
    """Requests of one block: ``keys`` sorted and distinct, ``figures`` int64 with one row per key."""
    edges = np.searchsorted(keys, np.arange(1, parts, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // parts))
    cut = [0, *edges.tolist(), len(keys)]
    rows = [(p, a, b) for p, (a, b) in enumerate(zip(cut, cut[1:])) if b > a]
    return pa.table([pa.array([p for p, _, _ in rows], pa.int32()), pa.array([block] * len(rows), pa.int32()),
                     pa.array([squeeze(np.diff(keys[a:b], prepend=np.uint64(0))) for _, a, b in rows], pa.binary()),
                     pa.array([squeeze(figures[a:b].astype(np.int64)) for _, a, b in rows], pa.binary())],
                    schema=_REQUEST)


def answers(requests: DataFrame, width: int, smallest: bool = False) -> DataFrame:
    """Per block and range the reduced figures of the keys asked for, and for which of them the block
    is the first (lowest) that names the key."""
    reduce = np.minimum if smallest else np.add

    def settle(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        keys = [np.cumsum(unsqueeze(k, np.uint64), dtype=np.uint64) for k in table["keys"].to_pylist()]
        lengths = [len(k) for k in keys]
        figures = np.concatenate([unsqueeze(v) for v in table["figures"].to_pylist()]).reshape(-1, width)
        keys = np.concatenate(keys)
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        new = np.ones(len(keys), bool)
        new[1:] = ordered[1:] != ordered[:-1]
        reduced = reduce.reduceat(figures[order], np.flatnonzero(new), axis=0)
        out, first = np.empty_like(figures), np.empty(len(keys), bool)
        out[order] = reduced[np.cumsum(new) - 1]
        first[order] = new
        cut = np.cumsum([0, *lengths])
        return pa.table([table["block"], table["part"],
                         pa.array([squeeze(out[a:b]) for a, b in zip(cut, cut[1:])], pa.binary()),
                         pa.array([np.packbits(first[a:b]).tobytes() for a, b in zip(cut, cut[1:])], pa.binary())],
                        schema=_ANSWER)

    return requests.groupBy("part").applyInArrow(settle, ANSWER)


def told(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The answers to one block in the order of its sorted keys: figures, and where it was the first."""
    table = table.sort_by("part")
    figures = [unsqueeze(v).reshape(-1, width) for v in table["figures"].to_pylist()]
    first = [np.unpackbits(np.frombuffer(b, np.uint8), count=len(f)).astype(bool)
             for f, b in zip(figures, table["first"].to_pylist())]
    return (np.concatenate(figures), np.concatenate(first)) if figures else (np.zeros((0, width), np.int64), np.zeros(0, bool))


def small_batches(batches: Iterator[pa.RecordBatch], column: str, most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of ``column``, so that long texts don't add up."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        start, total = 0, 0
        for i, n in enumerate(lengths):
            if total and total + n > most:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += int(n)
        if start < batch.num_rows:
            yield batch.slice(start)
