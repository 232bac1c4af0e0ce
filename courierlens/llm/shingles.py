"""Word hashing and word-shingle sets over Arrow text batches, in NumPy.

Words are maximal runs of bytes other than ASCII white space (0x20, 0x09-0x0D), with A-Z lower-cased.
A word, a shingle and a whole set are each identified by 64-bit hashes, so two different words or
shingles are taken for one with a probability of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
TEXTS_AT_ONCE = 256
_WHITE_SPACE = np.zeros(256, bool)
_WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    h = values ^ (values >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def _byte_codes() -> np.ndarray:
    """One random 64-bit code per byte; A-Z share the codes of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


_CODES = _byte_codes()


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


class WordHasher:
    """Hashes the words of text buffers; keeps its power tables between batches."""

    def __init__(self) -> None:
        self._up = _powers(_BASE, 1 << 16)
        self._down = _powers(_BASE_INVERSE, 1 << 16)

    def _chunk(self, data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of each word of one chunk; ``breaks`` also separate words."""
        n = len(data)
        if n > len(self._up):
            size = max(n, 2 * len(self._up))
            self._up, self._down = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
        solid = ~_WHITE_SPACE[data]
        first = solid.copy()
        first[1:] &= ~solid[:-1]
        last = solid.copy()
        last[:-1] &= ~solid[1:]
        if len(breaks):
            first[breaks] = solid[breaks]
            inner = breaks[breaks > 0]
            last[inner - 1] = solid[inner - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last)
        sums = np.cumsum(_CODES[data] * self._up[:n], dtype=np.uint64)
        before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
        lengths = (ends - starts + 1).astype(np.uint64)
        return starts, mix((sums[ends] - before) * self._down[starts] + lengths)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words of a string array, and the word offset at which each text begins.

        The offsets have one entry more than there are texts. Null texts have no words. Long
        buffers are hashed chunk by chunk, cut at white space, so memory stays bounded.
        """
        texts = texts.cast(pa.large_string())
        if texts.null_count:
            texts = texts.fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        if len(offsets) == 0 or offsets[-1] == offsets[0]:
            return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
        data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        starts, hashes, low = [], [], 0
        while low < len(data):
            high = self._cut(data, offsets, low)
            inside = offsets[np.searchsorted(offsets, low):np.searchsorted(offsets, high)] - low
            at, found = self._chunk(data[low:high], np.unique(inside))
            starts.append(at + low)
            hashes.append(found)
            low = high
        return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)

    @staticmethod
    def _cut(data: np.ndarray, offsets: np.ndarray, low: int) -> int:
        """End of the chunk from ``low``: white space or a text's end after the usual size."""
        high = low + CHUNK_BYTES
        if high >= len(data):
            return len(data)
        end = int(offsets[np.searchsorted(offsets, high)])
        while high < end:
            spaces = np.flatnonzero(_WHITE_SPACE[data[high:min(end, high + CHUNK_BYTES)]])
            if len(spaces):
                return high + int(spaces[0])
            high += CHUNK_BYTES
        return end


def shingle_sets(texts: pa.Array, width: int, hasher: WordHasher) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, ``width`` words to a shingle.

    A text with fewer words has its whole word sequence as its only shingle; a text without words,
    or a null, has the empty set.
    """
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        words, offsets = hasher(texts[at:at + TEXTS_AT_ONCE])
        for low, high in zip(offsets[:-1], offsets[1:], strict=True):
            size = min(int(high - low), width)
            h = np.full(high - low - size + 1 if size else 0, size, np.uint64)
            for k in range(size):
                h = mix(h * np.uint64(_BASE) + words[low + k:high - size + 1 + k])
            yield np.unique(h)


def set_key(members: np.ndarray) -> bytes:
    """A 128-bit key of a set: equal sets share it."""
    if len(members) == 0:
        return b""
    other = mix(members + np.uint64(_BASE))
    return np.array([members.sum(dtype=np.uint64), other.sum(dtype=np.uint64)], np.uint64).tobytes()
