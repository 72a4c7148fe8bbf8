"""Find and remove passages of benchmark items in documents.

The items' words are indexed in a generalised suffix automaton.  A document's words are
streamed through it, which gives at every word the longest match that ends there.  A
match of ``window`` words or more is a leaked passage; an item with fewer words counts
when it occurs whole.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField

from fleetlife.llm.frames import add_columns

WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


class ItemAutomaton:
    """Generalised suffix automaton over the words of benchmark items."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self._index_windows(items)

    def _new(self, length: int, moves: dict[bytes, int], link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state for ``state`` + ``word``, apart from longer strings in ``target``."""
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._new(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: bytes) -> int:
        target = self.next[last].get(word)
        if target is not None:
            return self._split(last, word, target)
        new = self._new(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, self.next[last][word])
        return new

    def _index_windows(self, items: list[tuple[str | None, list[bytes]]]) -> None:
        """Note which items hold each window, and which states end a short item."""
        size = len(self.next)
        # The state that stands for the last ``window`` words of each longer match.
        self.window_state = [-1] * size
        order = sorted(range(size), key=self.length.__getitem__)
        for v in order:
            if self.length[v] >= self.window:
                up = self.link[v]
                self.window_state[v] = v if self.length[up] < self.window else self.window_state[up]
        self.items_at: dict[int, set[str | None]] = {}
        own: dict[int, list[tuple[int, str | None]]] = {}
        for item, words in items:
            state = 0
            for count, word in enumerate(words, 1):
                state = self.next[state][word]
                if count >= self.window:
                    self.items_at.setdefault(self.window_state[state], set()).add(item)
            if 0 < len(words) < self.window:
                own.setdefault(state, []).append((len(words), item))
        # Short items that end in a state or in a shorter ending of it.
        self.short: list[tuple[tuple[int, str | None], ...]] = [()] * size
        for v in order[1:]:
            self.short[v] = (*own.get(v, ()), *self.short[self.link[v]])

    def scan(self, words: list[bytes]) -> tuple[list[list[int]], set[str | None]]:
        """Merged spans ``[first, last]`` of hit words, and the items found."""
        moves, link, length, window, short = self.next, self.link, self.length, self.window, self.short
        root = moves[0]
        spans: list[list[int]] = []
        found: set[str | None] = set()
        state = size = 0
        for i, word in enumerate(words):
            target = moves[state].get(word)
            if target is None:
                if state == 0 or word not in root:
                    state = size = 0
                    continue
                while word not in moves[state]:
                    state = link[state]
                size, target = length[state], moves[state][word]
            state = target
            size += 1
            if size >= window:
                found |= self.items_at[self.window_state[state]]
                _merge(spans, i - size + 1, i)
            for count, item in short[state]:
                if count <= size:
                    found.add(item)
                    _merge(spans, i - count + 1, i)
        return spans, found


def _merge(spans: list[list[int]], first: int, last: int) -> None:
    """Add a span that ends at or after all others; overlapping ones become one."""
    while spans and spans[-1][1] >= first:
        first = min(first, spans.pop()[0])
    spans.append([first, last])


def item_blocks(items: DataFrame, id_col: str, text_col: str,
                block_words: int) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """The items' words in blocks of about ``block_words`` words."""
    block, size = [], 0
    rows = items.select(F.col(id_col).cast("string"), F.col(text_col).cast("binary"))
    for item, text in rows.toLocalIterator():
        words = WORD.findall(bytes(text or b"").lower())
        if words:
            block.append((item, words))
            size += len(words)
        if size >= block_words:
            yield block
            block, size = [], 0
    if block:
        yield block


def _scanner(automaton) -> Callable:
    def start():
        index = automaton.value

        def scan(texts: list[bytes | None]) -> list[list]:
            counts, hits, items = [], [], []
            for text in texts:
                words = WORD.findall((text or b"").lower())
                spans, found = index.scan(words)
                counts.append(len(words))
                hits.append([i for first, last in spans for i in range(first, last + 1)])
                items.append(sorted(x for x in found if x is not None))
            return [counts, hits, items]
        return scan
    return start


def find_passages(docs: DataFrame, items: DataFrame, text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text",
                  window: int = 10, block_words: int = 200_000) -> DataFrame:
    """Mark the words of each document that lie inside an occurrence of an item's window.

    Words are runs of letters and digits (and any character beyond ASCII), A to Z
    lower-cased.  A window is ``window`` consecutive words of an item; an item with fewer
    words is one window.  Adds, replacing columns of those names:

    * ``n_words``: words of the whole text,
    * ``hit_words``: positions of the words inside matches, ascending,
    * ``hit_items``: ids (as strings, sorted) of the items with a window in the document.

    A null or empty text has no words; items without words match nothing; an item with a
    null id marks words but is not listed; an item id that comes twice is listed once.
    The items are indexed in blocks of about ``block_words`` words, one automaton per pass
    over the documents, so that any number of items fits in memory.
    """
    fields = [StructField("n_words", LongType()), StructField("hit_words", ArrayType(IntegerType())),
              StructField("hit_items", ArrayType(StringType()))]
    context = docs.sparkSession.sparkContext
    blocks = item_blocks(items, item_id_col, item_text_col, block_words)
    result = add_columns(docs, text_col, fields,
                         _scanner(context.broadcast(ItemAutomaton(next(blocks, []), window))))
    for block in blocks:
        earlier = result.withColumnsRenamed({"hit_words": "_hits", "hit_items": "_items"})
        found = add_columns(earlier, text_col, fields,
                            _scanner(context.broadcast(ItemAutomaton(block, window))))
        result = (found.withColumn("hit_words", F.array_sort(F.array_union("_hits", "hit_words")))
                  .withColumn("hit_items", F.array_sort(F.array_union("_items", "hit_items")))
                  .drop("_hits", "_items"))
    return result


def _remove(texts: list[bytes | None], hits: list[list[int]]) -> list[list[str | None]]:
    cleaned = []
    for text, positions in zip(texts, hits):
        if text is None or not positions:
            cleaned.append(None if text is None else text.decode())
            continue
        hit, kept, end = set(positions), [], 0
        for i, word in enumerate(WORD.finditer(text)):
            if i in hit:
                if i - 1 not in hit:
                    kept.append(text[end:word.start()])
                end = word.end()
        cleaned.append(b"".join([*kept, text[end:]]).decode())
    return [cleaned]


def remove_passages(docs: DataFrame, items: DataFrame, text_col: str = "text",
                    max_coverage: float = 0.5, **options) -> DataFrame:
    """Cut leaked passages out of the documents' texts.

    A run of hit words (see :func:`find_passages`, which takes the ``options``) is removed
    from its first to its last word.  A document of which more than ``max_coverage`` of
    the words are hit is dropped.  Documents without a hit stay as they are, null and
    empty texts included.  Returns the columns of ``docs``.
    """
    found = find_passages(docs, items, text_col, **options)
    kept = found.where((F.size("hit_words") <= max_coverage * F.col("n_words")))
    field = StructField("_clean", StringType())
    cleaned = add_columns(kept, text_col, [field], lambda: _remove, also=["hit_words"])
    return cleaned.select([F.col("_clean").alias(c) if c == text_col else F.col(f"`{c}`")
                           for c in docs.columns])
