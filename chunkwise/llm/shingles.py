"""Hashed word shingles of whole batches of texts, with numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Texts that are hashed at once, at most.
BATCH = 511

_BYTE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Scatters 64-bit numbers (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each begins (one more entry at the end)."""
    texts = pa.array(texts, pa.large_string()) if not isinstance(texts, pa.Array) else texts.cast(pa.large_string())
    texts = pa.concat_arrays([texts.fill_null("")])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]] if len(texts) else np.empty(0, np.uint8)
    return data, offsets - (offsets[0] if len(offsets) else 0)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, A-Z in lower case, and where the words of each text begin."""
    data, offsets = utf8(texts)
    inside = ~_SPACE[data]
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    before[offsets[:-1][offsets[:-1] < len(data)]] = False  # no word goes on into the next text
    starts = np.flatnonzero(inside & ~before)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    # Horner's rule by running sums: equal words have equal sums of byte * step ** place.
    values = np.where(inside, _BYTE[_LOWER[data]], np.uint64(0))
    length = np.add.reduceat(inside.astype(np.int64), starts)
    place = np.arange(len(data)) - np.repeat(starts, np.diff(starts, append=len(data))) if starts[0] == 0 else \
        np.concatenate([np.zeros(starts[0], np.int64),
                        np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))])
    powers = np.cumprod(np.full(int(length.max()) + 1, _STEP))
    sums = np.add.reduceat(values * powers[np.minimum(place, len(powers) - 1)], starts)
    return mix(sums + length.astype(np.uint64)), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, sorted, and where each text's begin.

    A text of fewer than ``width`` words has them as one shingle; one without words has none.
    Takes ``BATCH`` texts at most.  The lowest bits of a hash are lost to the number of its text.
    """
    words, first = word_hashes(texts)
    n = np.diff(first)
    count = np.where(n >= width, n - width + 1, (n > 0).astype(np.int64))
    owner = np.repeat(np.arange(len(n)), count)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + first[:-1][owner]
    hashes = np.repeat(np.minimum(n, width), count).astype(np.uint64)
    for k in range(width):
        inside = at + k < first[1:][owner]
        hashes = np.where(inside, mix(hashes * _STEP + words[np.minimum(at + k, len(words) - 1)]), hashes) if len(at) else hashes
    # One sort by text and hash: the text's number replaces the lowest bits, moved to the top.
    bits = np.uint64(BATCH.bit_length())
    keys = np.sort(owner.astype(np.uint64) << (np.uint64(64) - bits) | hashes >> bits)
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    return keys << bits, np.searchsorted(keys >> (np.uint64(64) - bits), np.arange(len(n) + 1).astype(np.uint64))
