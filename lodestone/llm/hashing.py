"""Vectorised 64-bit hashes of words and shingles over Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

#: Texts are hashed in slices of about this many bytes, which bounds the working arrays.
SLICE_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


@cache
def _byte_values() -> tuple[np.ndarray, np.ndarray]:
    """A random value per byte (0 for white space, capitals like small letters), and which bytes are in words."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[65:91] = values[97:123]
    space = [32, 9, 10, 11, 12, 13]
    values[space] = 0
    inside = np.ones(256, bool)
    inside[space] = False
    return values, inside


class _Powers:
    """Powers of the hash base and of its inverse modulo 2^64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up[:n], self.down[:n]


_powers = _Powers()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bounds of each text in bytes, and the UTF-8 bytes of all texts."""
    if not len(texts):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data else np.zeros(0, np.uint8)
    return bounds - bounds[0], data


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold up to about ``size`` bytes of text each, or one longer text."""
    bounds, _ = text_bytes(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
        yield at, to
        at = to


def in_words(data: np.ndarray) -> np.ndarray:
    """Which bytes are not ASCII white space."""
    return _byte_values()[1][data]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` (A-Z like a-z), and the bounds of each text's words among them.

    Null texts have no words. Give slices of a bounded size, as ``text_slices`` cuts them.
    """
    bounds, data = text_bytes(texts.fill_null("").cast(pa.string()))
    within = in_words(data)
    begins = within.copy()
    begins[1:] &= ~within[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    begins[edges] = within[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    up, down = _powers.to(len(data))
    return mix(np.add.reduceat(_byte_values()[0][data] * up, starts) * down[starts]), np.searchsorted(starts, bounds)


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words of one text; a shorter text is one run."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    out = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[i:len(hashes) - size + 1 + i]
    out = np.sort(mix(out))
    return out[np.concatenate(([True], out[1:] != out[:-1]))]
