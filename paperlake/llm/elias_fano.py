"""Elias-Fano coding of rising integers, read by index from memory-mapped files.

The low bits of each value are stored as they are, in whole bytes, and none of
them where neighbours lie close together.  The rest are written in unary: a one
for each value, and a zero for each step of the prefix.
"""

from __future__ import annotations

import numpy as np


def encode(values: np.ndarray) -> dict[str, np.ndarray]:
    """``low``, ``high`` and ``ones`` (ones before each 64-bit word) of values that never fall."""
    gap = int(values[-1]) / len(values) if len(values) else 0
    kind = None if gap < 16 else np.dtype("u1") if gap < 4096 else np.dtype("<u2")
    bits = 8 * kind.itemsize if kind else 0
    prefix = values.astype(np.int64) >> bits
    size = int(prefix[-1]) + len(values) if len(values) else 1
    flags = np.zeros(-(-size // 64) * 64, bool)
    flags[prefix + np.arange(len(values))] = True
    high = np.packbits(flags, bitorder="little").view("<u8")
    ones = np.cumsum(np.concatenate([[0], np.bitwise_count(high).astype(np.int64)]))
    low = (values.astype(np.int64) & ((1 << bits) - 1)).astype(kind) if kind else np.zeros(0, np.uint8)
    return {"low": low, "high": high, "ones": ones.astype("<i8")}


def at(code: dict[str, np.ndarray], index: np.ndarray) -> np.ndarray:
    """The values at the given places."""
    word = np.searchsorted(code["ones"], index, "right") - 1
    left = index - code["ones"][word]
    bits = code["high"][word]
    place = word * 64 - index
    for width in (32, 16, 8, 4, 2, 1):
        part = bits & np.uint64((1 << width) - 1)
        ones = np.bitwise_count(part).astype(np.int64)
        on = left >= ones
        left -= np.where(on, ones, 0)
        place += np.where(on, width, 0)
        bits = np.where(on, bits >> np.uint64(width), part)
    low = code["low"]
    return (place << 8 * low.itemsize) + low[index] if len(low) else place
