"""Word hashes of whole text columns, computed on Arrow buffers.

The functions work on one Arrow batch at a time inside a task. Words are told
apart by their bytes: every byte of a non-ASCII UTF-8 character is 0x80 or
more, so a table of 256 flags says which bytes belong to words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK = 1 << 21  # bytes hashed at once; longer single words extend their chunk
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_MASK = (1 << 64) - 1


def letters_and_digits() -> np.ndarray:
    """Flags of the bytes of a word made of ASCII letters, digits and non-ASCII characters."""
    flags = np.zeros(256, dtype=bool)
    flags[0x30:0x3A] = flags[0x41:0x5B] = flags[0x61:0x7B] = flags[0x80:] = True
    return flags


def between_blanks() -> np.ndarray:
    """Flags of the bytes of a word made of everything but ASCII white space."""
    flags = np.ones(256, dtype=bool)
    flags[0x09:0x0E] = flags[0x20] = False
    return flags


def _byte_values() -> np.ndarray:
    """A random value for each byte, equal for both cases of A to Z."""
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[0x41:0x5B] = values[0x61:0x7B]
    return values


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


_VALUES = _byte_values()
_POWERS = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse."""
    size = _POWERS.get("size", 0)
    if size < n:
        size = max(n, _CHUNK + 4096)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base & _MASK, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
        _POWERS["size"] = size
    return _POWERS["up"], _POWERS["down"]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and the limits of each; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, limits, data = texts.buffers()
    limits = np.frombuffer(limits, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[limits[0] : limits[-1]], limits - limits[0]


@dataclass
class Words:
    """Words of several texts in a row; text i has the words limits[i] to limits[i + 1]."""

    hashes: np.ndarray
    limits: np.ndarray
    starts: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.limits)

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of runs of ``size`` words, by first word, and which lie within one text."""
        return grams(self.hashes, self.limits, size)


def grams(values: np.ndarray, limits: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    n = max(len(values) - size + 1, 0)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        total *= np.uint64(0xD6E8FEB86659FD93)
        total += values[i : i + n]
    inside = np.ones(len(values) + 1, dtype=bool)
    filled = limits[1:] > limits[:-1]
    firsts, ends = limits[:-1][filled], limits[1:][filled]
    for back in range(1, size):
        inside[np.maximum(ends - back, firsts)] = False
    return mix(total ^ np.uint64(size)), inside[:n]


def split_words(texts: pa.Array, word_bytes: np.ndarray, first_bytes: int | None = None) -> Words:
    """Hash every word of every text, A to Z counting as lower case.

    With ``first_bytes``, a longer word counts by its beginning only.

    Equal words have equal hashes; different words share one with a chance of
    about 2**-64. Memory beyond the texts stays near ten bytes for each byte of
    a chunk, however long a text is.
    """
    data, limits = text_bytes(texts)
    inside = word_bytes[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    edges = limits[(limits > 0) & (limits < len(data))]
    opens[edges] = inside[edges]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    if first_bytes:
        ends = np.minimum(ends, starts + first_bytes)
    hashes = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        at = starts[first]
        last = max(int(np.searchsorted(ends, at + _CHUNK, side="right")), first + 1)
        until = ends[last - 1]
        up, down = _powers(int(until - at) + 1)
        sums = np.zeros(until - at + 1, dtype=np.uint64)
        np.cumsum(_VALUES[data[at:until]] * up[: until - at], out=sums[1:])
        s, e = starts[first:last] - at, ends[first:last] - at
        hashes[first:last] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
        first = last
    return Words(hashes, np.searchsorted(starts, limits), starts)


def slices(batches: Iterator[pa.RecordBatch], place: int, limit: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts in column ``place`` of one part stay near ``limit`` bytes.

    A single longer text makes a part of its own. This keeps a task's memory
    alike whether rows hold ten words or a hundred thousand.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(place)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(int(np.searchsorted(ends, before + limit, side="right")), first + 1)
            yield batch.slice(first, last - first)
            first = last
