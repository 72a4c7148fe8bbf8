"""Subword ids of lower-case words, encoded once per distinct word."""

from __future__ import annotations

import base64
from functools import cache

import numpy as np

# Public split pattern of this vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The cache is emptied when it holds this many words (about 50 MB); common ones soon return.
CACHE_WORDS = 250_000
AT_ONCE = 50_000


class SubwordEncoder:
    """Byte-level subwords from a rank file, as unsigned 16-bit ids.

    Every word is encoded with a space before it, so the ids of a text tell where its words
    begin: at the ids that start with a space.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.end = len(ranks)  # an id of its own, for the end of a text
        self.size = self.end + 1
        self.begins_word = np.zeros(self.size, bool)
        self.begins_word[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True
        self.begins_word[self.end] = True
        self.cache: dict[bytes, bytes] = {}

    def _learn(self, words: list[bytes]) -> None:
        for at in range(0, len(words), AT_ONCE):
            part = words[at:at + AT_ONCE]
            ids = np.array(self.encoding.encode_ordinary((b" " + b" ".join(part)).decode()), np.uint16)
            starts = np.flatnonzero(self.begins_word[ids])
            if len(starts) == len(part):
                raw, cuts = ids.tobytes(), [*(2 * starts).tolist(), 2 * len(ids)]
                self.cache.update((w, raw[a:b]) for w, a, b in zip(part, cuts, cuts[1:]))
            else:
                self.cache.update((w, np.array(self.encoding.encode_ordinary(" " + w.decode()), np.uint16).tobytes())
                                  for w in part)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and how many each word has."""
        if len(self.cache) > CACHE_WORDS:
            self.cache.clear()
        self._learn(list(set(words) - self.cache.keys()))
        found = list(map(self.cache.__getitem__, words))
        return (np.frombuffer(b"".join(found), np.uint16),
                np.fromiter(map(len, found), np.int64, len(found)) // 2)


@cache
def shared_subwords(path: str) -> SubwordEncoder:
    """The encoder of this Python process, whose cache later tasks go on using."""
    return SubwordEncoder(path)
