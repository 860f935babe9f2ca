"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

A word is a run of letters and digits; case is ignored, and every character
outside ASCII counts as a letter.  Hashes depend on the word alone, so equal
words match across documents, tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working memory of a task is some 20 times a slice.
BLOCK_BYTES = 1 << 18
SLICE_BYTES = 1 << 20
_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for b in range(128):
        if not chr(b).isalnum():
            values[b] = 0
    return values


BYTE_VALUES = _byte_values()
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``_STEP`` and its inverse to the powers 0..n-1, modulo 2^64."""
    size = max(BLOCK_BYTES, 1 << (n - 1).bit_length())
    if size not in _powers:
        _powers.clear()
        tables = []
        for base in (_STEP, _STEP_INVERSE):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            tables.append(np.cumprod(factors, dtype=np.uint64))
        _powers[size] = (tables[0], tables[1])
    return _powers[size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``max_bytes`` of text, one row at least."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start, done = 0, 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start, done = stop, int(ends[stop - 1])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and each text's start in them, plus the end."""
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def find_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in the bytes of texts that start at ``bounds``, and the place of each word."""
    values, starts, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while at < len(data):
        stop = min(len(data), at + BLOCK_BYTES)
        while stop < len(data) and BYTE_VALUES[data[stop]] and stop not in _near(bounds, stop):
            stop += 1  # a word stays whole
        block = data[at:stop]
        v = BYTE_VALUES[block]
        inside = v != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        cuts = bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, stop)] - at
        first[cuts] = inside[cuts]
        where = np.flatnonzero(first)
        if len(where):
            power, inverse = _power_tables(len(block))
            v *= power[: len(block)]
            values.append(mix(np.add.reduceat(v, where) * inverse[where]))
            starts.append(where + at)
        at = stop
    return np.concatenate(values), np.concatenate(starts)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each text's first word, plus the end."""
    data, bounds = text_bytes(pc.utf8_lower(texts))
    hashes, starts = find_words(data, bounds)
    return hashes, np.searchsorted(starts, bounds).astype(np.int64)


def _near(bounds: np.ndarray, at: int) -> np.ndarray:
    i = np.searchsorted(bounds, at)
    return bounds[i : i + 1]


def window_hashes(words: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """For every word, a hash of the words at ``offsets`` after it (past the end: nothing)."""
    padded = np.concatenate([words, np.zeros(max(offsets) + 1, np.uint64)])
    total = np.zeros(len(words), np.uint64)
    for place, offset in enumerate(offsets):
        total += padded[offset : offset + len(words)] * np.uint64((_STEP * (2 * place + 3)) % (1 << 64) | 1)
    return mix(total)


def shingles(texts: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and each text's first index, plus the end.

    A text with fewer words, but not none, has one shingle of all its words.
    """
    words, first = hash_words(texts)
    hashes = window_hashes(words, tuple(range(size)))
    counts = np.diff(first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    for i in short:
        hashes[first[i]] = window_hashes(words[first[i] : first[i + 1]], tuple(range(size)))[0]
    kept = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    place = np.arange(len(words)) - np.repeat(first[:-1], counts)
    return hashes[place < np.repeat(kept, counts)], np.concatenate([[0], np.cumsum(kept)])
