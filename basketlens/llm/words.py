"""Words of many texts at once, as 64-bit hashes.

A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``. Its hash is a polynomial over
its UTF-8 bytes, taken from running sums over the whole buffer of an Arrow column, so that no
Python code runs per word. The same word has the same hash in every task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

PIECE = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_BYTE = _BYTE.copy()
_LOWER_BYTE[65:91] = _BYTE[97:123]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers[0]) < n:
        size = max(n, PIECE)
        up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        _powers[:] = [np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)]
    return _powers[0], _powers[1]


def utf8_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts, offset of each text in them and their end); a null text is empty."""
    arr = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if isinstance(arr, pa.ChunkedArray):
        arr = pa.concat_arrays(arr.chunks) if arr.num_chunks else pa.array([], pa.string())
    arr = arr.cast(pa.large_string()).fill_null("")
    if len(arr) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(arr.buffers()[1], np.int64)[arr.offset:arr.offset + len(arr) + 1]
    data = np.frombuffer(arr.buffers()[2], np.uint8) if arr.buffers()[2] else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def runs_of(inside: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every run of marked bytes; a run never reaches over the start of a text."""
    before = np.zeros(len(inside), bool)
    before[1:] = inside[:-1]
    first = rows[:-1][rows[:-1] < len(inside)]
    before[first] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(inside), bool)
    after[:-1] = inside[1:]
    after[first[first > 0] - 1] = False
    return starts, np.flatnonzero(inside & ~after) + 1


def word_spans(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word."""
    return runs_of(~_SPACE[data], rows)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hash of the bytes of every span; spans may overlap as long as their starts and ends never step back."""
    table = _LOWER_BYTE if lower else _BYTE
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):  # pieces of about a megabyte keep the running sums small
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + PIECE, side="right")))
        lo, hi = starts[i], ends[j - 1]
        up, down = _power_tables(int(hi - lo))
        total = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(table[data[lo:hi]] * up[:hi - lo], out=total[1:])
        s, e = starts[i:j] - lo, ends[i:j] - lo
        hashes[i:j] = mix((total[e] - total[s]) * down[s] + (e - s).astype(np.uint64))
        i = j
    return hashes


def word_hashes(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word in order, index of each text's first word and the total).

    ``lower`` reads A-Z as a-z and leaves all other letters as they are.
    """
    data, rows = utf8_buffer(texts)
    starts, ends = word_spans(data, rows)
    return span_hashes(data, starts, ends, lower), np.searchsorted(starts, rows)


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` words, by its first word; empty where there are fewer."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    size = len(words) - n + 1
    out = np.zeros(size, np.uint64)
    for k in range(n):
        out = mix(out * np.uint64(0xD6E8FEB86659FD93) + words[k:k + size])
    return out


def rows_of(first: np.ndarray) -> np.ndarray:
    """For each word the index of its text, from the texts' first words."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def whole_runs(first: np.ndarray, n: int) -> np.ndarray:
    """Of the ``n``-word runs over the words of all texts, those that stay inside one text."""
    total = int(first[-1])
    if total < n:
        return np.zeros(0, bool)
    text = rows_of(first)
    return text[: total - n + 1] == text[n - 1:]


_LOWER_CASE = np.arange(256, dtype=np.uint8)
_LOWER_CASE[65:91] += 32
_LATIN = np.zeros(256, bool)
_LATIN[65:91] = _LATIN[97:123] = True


def lower_case(data: np.ndarray) -> np.ndarray:
    """The same UTF-8 bytes with A-Z read as a-z."""
    return _LOWER_CASE[data]


def letter_runs(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every run of the letters A-Z, a-z and U+00C0 to U+00FF (in UTF-8, C3 and one more byte)."""
    lead = data == 0xC3
    inside = _LATIN[data] | lead
    inside[1:] |= lead[:-1]
    return runs_of(inside, rows)


def char_starts(data: np.ndarray) -> np.ndarray:
    """The byte at which each character of UTF-8 text starts."""
    return np.flatnonzero((data & 0xC0) != 0x80)


def distinct_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """(text of every distinct span by its hash, index of each span's text)."""
    _, first, code = np.unique(hashes, return_index=True, return_inverse=True)
    raw = data.tobytes()
    return pa.array([raw[s:e].decode() for s, e in zip(starts[first].tolist(), ends[first].tolist())], pa.string()), code
