"""Shared plumbing: running a function over Arrow batches and adding result columns."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

# Rows are handed to a function in pieces of at most this many bytes of text, so
# that a batch of very long documents does not need more memory than usual.
PIECE_BYTES = 4 << 20


def without(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """``df`` without the columns that a result column of the same name replaces."""
    taken = {n.lower() for n in names}
    return df.select([F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def pieces(batch: pa.RecordBatch, column: int, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into slices whose ``column`` holds about ``limit`` bytes at most."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start = size = 0
    for row, length in enumerate(lengths):
        if size and size + length > limit:
            yield batch.slice(start, row - start)
            start, size = row, 0
        size += length
    if start < batch.num_rows:
        yield batch.slice(start)


def releasing(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``run``, giving freed memory back to the system at the end of each task.

    Python workers live on from task to task.  What the C library keeps of large arrays would
    add up beside the memory of the JVM.
    """
    def released(batches: Iterator) -> Iterator:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
        if trim:
            trim(0)
    return released


def add_columns(df: DataFrame, text_col: str, fields: Sequence[StructField],
                compute: Callable[[], Callable[..., Sequence[Sequence]]],
                also: Sequence[str] = (), piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Add the columns ``fields``, computed from the UTF-8 bytes of ``text_col``.

    ``compute`` is called once in each task and returns a function that maps a list
    of texts (``None`` for null), and a list of values for each column of ``also``, to
    one sequence of values per field; it gets about ``piece_bytes`` at a time.  Columns of ``df`` with the same names as
    ``fields`` are replaced; all others pass unchanged.
    """
    schema = StructType([*without(df, [f.name for f in fields]).schema.fields, *fields])
    kept = [f.name for f in schema.fields[:-len(fields)]]
    first = 1 + len(also)
    raw = df.select(F.col(f"`{text_col}`").cast("binary").alias("_text_bytes"),
                    *[F.col(f"`{c}`").alias(f"_also_{i}") for i, c in enumerate(also)],
                    *[F.col(f"`{c}`") for c in kept])
    types = [to_arrow_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = compute()
        for batch in batches:
            for piece in pieces(batch, 0, piece_bytes):
                values = function(*[c.to_pylist() for c in piece.columns[:first]])
                yield pa.RecordBatch.from_arrays(
                    [*piece.columns[first:], *[pa.array(v, t) for v, t in zip(values, types)]],
                    [f.name for f in schema.fields])

    return raw.mapInArrow(releasing(run), schema)
