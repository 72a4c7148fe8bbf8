"""Token ids of many texts, computed once per distinct word."""

from __future__ import annotations

import os
from functools import cache

import numpy as np

# The cache is emptied when it holds this many words (about 50 MB); common ones soon return.
CACHE_WORDS = 250_000
# What the tokenizer returns takes about a thousand bytes a word, until the ids are taken from it.
ENCODED_AT_ONCE = 10_000


class WordEncoder:
    """Encode texts with a tokenizer file of the ``tokenizers`` library.

    Ids are little-endian unsigned 32-bit integers in ``bytes``, without special tokens
    added.  When the tokenizer drops white space, a text's ids are those of its words one
    after the other, so each distinct word is encoded once and kept.  Otherwise whole
    texts are encoded.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        whole, *parts = self._encode([b"one two\nThree", b"one", b"two", b"Three"])
        self.by_word = whole == b"".join(parts)
        self.cache: dict[bytes, bytes] = {}

    def _encode(self, texts: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """The ids of each text; none for null."""
        if not self.by_word:
            return self._encode([t or b"" for t in texts])
        split = [(t or b"").split() for t in texts]
        if len(self.cache) > CACHE_WORDS:
            self.cache.clear()
        missing = list({w for words in split for w in words} - self.cache.keys())
        for at in range(0, len(missing), ENCODED_AT_ONCE):
            part = missing[at:at + ENCODED_AT_ONCE]
            self.cache.update(zip(part, self._encode(part)))
        return [b"".join(map(self.cache.__getitem__, words)) for words in split]


@cache
def shared_encoder(path: str) -> WordEncoder:
    """The encoder of this Python process, whose cache later tasks go on using."""
    return WordEncoder(path)
