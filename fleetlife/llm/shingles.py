"""Hashed word shingles of many texts at once."""

from __future__ import annotations

import numpy as np

# Bytes that separate words: space, tab, line and page breaks.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, *range(9, 14)]] = True
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, A to Z lower-cased, and where each text's words begin.

    Words are hashed together: a running sum of byte values times powers of a base gives
    the hash of any stretch as a difference of two sums.
    """
    joined = b"\n".join([(t or b"") for t in texts]).lower() + b"\n"
    data = np.frombuffer(joined, np.uint8)
    space = IS_SPACE[data]
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    ends = np.flatnonzero(space & np.concatenate([[False], ~space[:-1]]))
    powers = np.full(len(data), BASE)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * np.cumprod(powers))])
    powers[:] = INVERSE
    hashes = mix((sums[ends] - sums[starts]) * np.cumprod(powers)[starts] + (ends - starts).astype(np.uint64))
    offsets = np.cumsum([0] + [len(t or b"") + 1 for t in texts])
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(texts: list[bytes | None], size: int = 5) -> list[np.ndarray]:
    """The distinct ``size``-word shingles of each text as sorted 64-bit hashes.

    A text of fewer words has its whole word sequence as its one shingle; a text without
    words has none.
    """
    words, first = word_hashes(texts)
    rolled = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for k in range(size):
        rolled = rolled * BASE + words[k:k + len(rolled)]
    rolled = mix(rolled)
    sets = []
    for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - start >= size:
            sets.append(np.unique(rolled[start:end - size + 1]))
        elif end > start:
            value = np.full(1, end - start, np.uint64)
            for word in words[start:end]:
                value = value * BASE + word
            sets.append(mix(value))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
