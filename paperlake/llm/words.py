"""Word hashes of whole Arrow text columns, computed with numpy.

A word is a maximal run of bytes other than the six ASCII white-space
characters (0x09-0x0D and 0x20); A-Z count as a-z.  Hashing works on the
UTF-8 buffer of a column slice by slice, so that memory stays a small multiple
of the slice however long a text is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SLICE_BYTES = 1 << 20
_RNG = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODE = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
# Powers of an odd factor, repeated after 4,096 bytes of one word.
_POWERS = np.multiply.accumulate(np.full(4096, _STEP, np.uint64))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of SplitMix64)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offset of each text; null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _slices(data: np.ndarray, offsets: np.ndarray):
    """Cut the buffer after a white-space byte or a text's end, never inside a word."""
    start, n = 0, len(data)
    while start < n:
        end = start + _SLICE_BYTES
        if end >= n:
            yield start, n
            return
        k = int(np.searchsorted(offsets, end, "right")) - 1
        if offsets[k] > start:
            end = int(offsets[k])
        else:
            while end < n and end < offsets[k + 1] and not _SPACE[data[end]]:
                end += 1
        yield start, end
        start = end


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and where each text's words begin.

    The second array has one entry more than the column: the words of text
    ``i`` are ``hashes[first[i]:first[i + 1]]``.
    """
    data, offsets = text_bytes(texts)
    found, at = [], []
    for a, b in _slices(data, offsets):
        part = data[a:b]
        word = ~_SPACE[part]
        begins = word.copy()
        begins[1:] &= ~word[:-1]
        inner = offsets[np.searchsorted(offsets, a):np.searchsorted(offsets, b)] - a
        begins[inner] |= word[inner]
        starts = np.flatnonzero(begins)
        if not len(starts):
            continue
        lengths = np.diff(starts, append=len(part))
        place = np.arange(starts[0], len(part)) - np.repeat(starts, lengths)
        value = _BYTE_CODE[_LOWER[part[starts[0]:]]] * _POWERS[place & 4095]
        value[~word[starts[0]:]] = 0
        found.append(mix(np.add.reduceat(value, starts - starts[0])))
        at.append(starts + a)
    if not found:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(found), np.searchsorted(np.concatenate(at), offsets)


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` neighbouring words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _STEP + hashes[k:k + n]
    return mix(total)


def whole(hashes: np.ndarray) -> np.uint64:
    """One hash for a sequence of fewer words than a run."""
    return runs(hashes, len(hashes))[0] ^ np.uint64(len(hashes))
