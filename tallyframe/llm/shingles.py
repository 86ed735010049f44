"""Sets of word shingles, hashed for a whole block of texts at once."""

from __future__ import annotations

import numpy as np

from tallyframe.llm.byte_level import mix, run_hashes

#: Bits of a shingle's hash; the rest of a sorting key numbers the text within its block.
HASH_BITS = 48

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of the word shingles of every text, and the n + 1 bounds between texts.

    Words are runs of bytes other than blank, tab and line breaks, with A-Z in lower
    case. A text with fewer than ``size`` words has its whole sequence as one shingle.
    """
    data = _LOWER[data]
    solid = ~_BLANK[data]
    opens = solid.copy()
    opens[1:] &= ~solid[:-1]
    edges = np.zeros(len(data) + 1, bool)
    edges[offsets] = True
    opens |= solid & edges[:-1]
    closes = solid & np.append(opens[1:] | ~solid[1:], True)[: len(data)]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    words = run_hashes(data, starts, ends - starts) if len(starts) else np.zeros(0, np.uint64)
    first = np.searchsorted(starts, offsets)
    counts = np.diff(first)
    sums = np.zeros(len(words), np.uint64)
    left = np.repeat(first[1:], counts) - np.arange(len(words))  # words from here to the end of the text
    for i in range(size):
        later = words[i:] * np.uint64(2 * i + 0x9E3779B97F4A7C15)
        sums[: len(later)] += np.where(left[: len(later)] > i, mix(later), np.uint64(0))
    text = np.repeat(np.arange(len(counts)), counts)
    whole = np.repeat(counts, counts)
    used = (left >= size) | ((whole < size) & (left == whole))
    hashes = mix(sums[used] + np.minimum(whole[used], size).astype(np.uint64))
    keys = np.sort(text[used].astype(np.uint64) << np.uint64(HASH_BITS) | hashes >> np.uint64(64 - HASH_BITS))
    keys = keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]
    bounds = np.searchsorted(keys, np.arange(len(counts) + 1, dtype=np.uint64) << np.uint64(HASH_BITS))
    return keys & np.uint64((1 << HASH_BITS) - 1), bounds
