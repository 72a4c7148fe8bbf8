"""Pack tokenised documents into training sequences of several lengths without padding.

Documents are routed to tiers by length: each tier packs sequences of one context size.
A sequence takes documents of its own tier while they fit, then fills the gap with whole
documents of shorter tiers, then with the first part of one more document, whose rest is
routed again.  Sequences of one tier form step groups with equal numbers of tokens.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from fleetlife.llm.frames import pieces, releasing
from fleetlife.llm.tokens import shared_encoder

TIERS = (256, 512, 1024, 2048)
FIELDS = [("start", LongType()), ("length", LongType()), ("ids", BinaryType()),
          ("doc_tokens", LongType()), ("sequence_id", LongType()), ("offset", LongType()),
          ("sequence_length", IntegerType()), ("step_id", LongType())]

Piece = tuple[int, int, int]  # document, first token, number of tokens


class TierPacker:
    """Packs pieces of documents, keeping at most about ``hold`` tokens back."""

    def __init__(self, tiers: Sequence[int], hold: int):
        self.tiers, self.hold = sorted(tiers), max(hold, max(tiers))
        self.pools: dict[int, deque[Piece]] = {t: deque() for t in self.tiers}
        self.held = dict.fromkeys(self.tiers, 0)

    def _put(self, piece: Piece) -> None:
        tier = next(t for t in self.tiers if piece[2] <= t)
        self.pools[tier].append(piece)
        self.held[tier] += piece[2]

    def _fill(self, size: int) -> list[Piece]:
        """A full sequence of ``size`` tokens; the pools must hold as many."""
        gap, taken = size, []
        for tier in reversed(self.tiers):
            pool = self.pools[tier]
            while gap and pool and pool[0][2] <= gap:
                taken.append(pool.popleft())
                self.held[tier] -= taken[-1][2]
                gap -= taken[-1][2]
        if gap:
            tier = next(t for t in self.tiers if self.pools[t])
            doc, start, length = self.pools[tier].popleft()
            self.held[tier] -= length
            taken.append((doc, start, gap))
            self._put((doc, start + gap, length - gap))
        return taken

    def add(self, doc: int, length: int) -> Iterator[list[Piece]]:
        """Take in a document; yields the sequences that are full."""
        longest, start = self.tiers[-1], 0
        while length - start >= longest:
            yield [(doc, start, longest)]
            start += longest
        if start < length:
            self._put((doc, start, length - start))
        while sum(self.held.values()) >= self.hold + longest:
            yield self._fill(max(self.tiers, key=self.held.__getitem__))

    def finish(self) -> Iterator[list[Piece]]:
        """Pack what is left; the last tokens go to sequences of a power of two each."""
        left = sum(self.held.values())
        while left:
            size = min(self.tiers[-1], 1 << (left.bit_length() - 1))
            yield self._fill(size)
            left -= size


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id",
                   text_col: str = "text", tiers: Sequence[int] = TIERS,
                   step_tokens: int = 65_536, hold: int = 131_072) -> DataFrame:
    """Tokenise whole texts with the file ``tokenizer`` and pack them into sequences.

    Each document is followed by ``end_id``.  Returns one row per piece: ``id_col``;
    ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit integers) of the
    piece; ``doc_tokens`` of its document; ``sequence_id``, the piece's ``offset`` in that
    sequence, the ``sequence_length``; and ``step_id``, which joins sequences of one
    length to groups of at most ``step_tokens`` tokens.  ``tiers`` are powers of two.

    Every sequence is full: only the last ones of a task are shorter than the shortest
    tier, and their lengths are powers of two as well.  Each task packs its own input
    rows, so nothing is shuffled; read ``docs`` from a table, so that a repeated task sees
    the same rows.  A null or empty text is the single id ``end_id``; repeated rows are
    packed one by one; an empty table gives no pieces; other columns are not returned.
    """
    id_field = docs.schema[id_col]
    schema = StructType([StructField(id_col, id_field.dataType),
                         *[StructField(n, t) for n, t in FIELDS if n.lower() != id_col.lower()]])
    source = docs.select(F.col(text_col).cast("binary").alias("text"), F.col(id_col).alias("id"))
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = shared_encoder(tokenizer), TierPacker(tiers, hold)
        first = TaskContext.get().partitionId() << 36
        waiting: dict[int, list] = {}  # id, token bytes, tokens not packed yet
        steps: dict[int, list[int]] = {}  # step id and sequences in it, by length
        sequences = opened = read = 0

        def rows(packed: Iterator[list[Piece]]) -> Iterator[tuple]:
            nonlocal sequences, opened
            for taken in packed:
                size = sum(length for _, _, length in taken)
                step = steps.get(size)
                if step is None or (step[1] + 1) * size > step_tokens:
                    step = steps[size] = [first + opened, 0]
                    opened += 1
                step[1] += 1
                offset = 0
                for doc, start, length in taken:
                    entry = waiting[doc]
                    yield (entry[0], start, length, entry[1][4 * start:4 * (start + length)],
                           len(entry[1]) // 4, first + sequences, offset, size, step[0])
                    offset += length
                    entry[2] -= length
                    if not entry[2]:
                        del waiting[doc]
                sequences += 1

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*found))
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], schema.names)

        for batch in batches:
            types = [batch.schema.field("id").type, pa.int64(), pa.int64(), pa.binary(), pa.int64(),
                     pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            for piece in pieces(batch, 0):
                found = []
                ids = piece.column(1).to_pylist()
                for key, tokens in zip(ids, encoder.encode(piece.column(0).to_pylist())):
                    tokens += end
                    waiting[read] = [key, tokens, len(tokens) // 4]
                    found.extend(rows(packer.add(read, len(tokens) // 4)))
                    read += 1
                if found:
                    yield batch_of(found)
        if found := list(rows(packer.finish())):
            yield batch_of(found)

    return source.mapInArrow(releasing(run), schema)
