"""Integers in blocks of patched frames of reference.

All numbers are little-endian.  Layout::

    u32 values a block may hold    u32 blocks    u64 values in all
    u64 start of each block, from the end of this index
    for each block:
        u32 least value    u8 width in bits    u16 exceptions
        values less the least one, their low ``width`` bits packed
        u16 place of each exception    u32 what each exceeds, above ``width`` bits

The width holds ``PERCENTILE`` percent of a block's values; the others are exceptions.
"""

from __future__ import annotations

import struct

import numpy as np

BLOCK_VALUES = 4096
PERCENTILE = 95
_HEAD = struct.Struct("<IIQ")
_BLOCK = struct.Struct("<IBH")


def _pack_block(values: np.ndarray) -> bytes:
    least = int(values.min())
    rest = values - np.uint32(least)
    width = int(np.percentile(rest, PERCENTILE, method="higher")).bit_length()
    high = (rest.astype(np.uint64) >> np.uint64(width)).astype(np.uint32)
    places = np.flatnonzero(high)
    whole = -(-width // 8)
    rows = np.unpackbits(rest.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :whole], axis=1, bitorder="little")
    packed = np.packbits(rows[:, :width], bitorder="little")
    return b"".join(
        [_BLOCK.pack(least, width, len(places)), packed.tobytes(), places.astype("<u2").tobytes(), high[places].astype("<u4").tobytes()]
    )


def pack(values: np.ndarray) -> bytes:
    """Encode unsigned 32-bit integers."""
    values = np.asarray(values, np.uint32)
    blocks = [_pack_block(values[i : i + BLOCK_VALUES]) for i in range(0, len(values), BLOCK_VALUES)]
    starts = np.cumsum([0, *map(len, blocks)])[:-1]
    return b"".join([_HEAD.pack(BLOCK_VALUES, len(blocks), len(values)), starts.astype("<u8").tobytes(), *blocks])


def unpack(data: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The values from ``start`` to before ``stop``; only blocks that hold them are decoded."""
    per_block, blocks, total = _HEAD.unpack_from(data)
    stop = total if stop is None else min(stop, total)
    if start >= stop:
        return np.zeros(0, np.uint32)
    index = np.frombuffer(data, "<u8", blocks, _HEAD.size)
    body = _HEAD.size + 8 * blocks
    first, last = start // per_block, (stop - 1) // per_block
    out = []
    for b in range(first, last + 1):
        at, n = body + int(index[b]), min(per_block, total - b * per_block)
        least, width, exceptions = _BLOCK.unpack_from(data, at)
        at += _BLOCK.size
        size = -(-n * width // 8)
        rows = np.zeros((n, 32), np.uint8)
        rows[:, :width] = np.unpackbits(
            np.frombuffer(data, np.uint8, size, at), count=n * width, bitorder="little"
        ).reshape(n, width)
        values = np.packbits(rows, axis=1, bitorder="little").view("<u4").ravel().astype(np.uint32)
        places = np.frombuffer(data, "<u2", exceptions, at + size)
        values[places] += np.frombuffer(data, "<u4", exceptions, at + size + 2 * exceptions) << np.uint32(width)
        out.append(values + np.uint32(least))
    return np.concatenate(out)[start - first * per_block : stop - first * per_block]
