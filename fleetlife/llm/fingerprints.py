"""Fingerprints of documents that tell which paragraphs differ between two versions.

A fingerprint is an invertible Bloom lookup table.  Each paragraph piece is hashed to a
digest, and each digest is added to three cells: a cell holds the number of its digests,
their exclusive or, and the exclusive or of their check sums.  Subtracting two versions'
tables cell by cell cancels what they share.  Peeling recovers the rest: a cell with one
digest left gives that digest, which is taken out of its other cells, and so on.

Digests are spread over stripes, small tables of their own, so the work grows with the
length of a text and not with its square.  All functions take and return columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pieces are lines, cut after this many characters.
PIECE = r"[^\n]{1,128}"
PER_STRIPE = 4
# Cells in each of the three parts of a stripe; the second size is for failures.
SIZES = (6, 32)
ROUNDS = {6: 6, 32: 12}
CELL = "struct<n:int,key:bigint,sum:int>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def paragraph_digests(text: Column) -> Column:
    """The distinct 64-bit digests of a text's paragraph pieces; none for null or empty."""
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(0))
    return F.array_sort(F.array_distinct(F.transform(pieces, lambda p: F.xxhash64(p))))


def stripes(digests: Column) -> Column:
    """The number of stripes that suits so many digests: a power of two."""
    return F.pow(2.0, F.ceil(F.log2(F.greatest(F.lit(1.0), F.size(digests) / PER_STRIPE)))).cast("int")


def _split(digests: Column, count: Column) -> Column:
    """Deal digests to ``count`` stripes, in two steps so that few are looked at often."""
    first = F.pow(2.0, F.floor(F.log2(count) / 2)).cast("int")

    def deal(own: Column, parts: Column, shift: int) -> Column:
        return F.transform(F.sequence(F.lit(0), parts - 1), lambda s: F.filter(
            own, lambda d: F.shiftright(d, shift).bitwiseAND(parts.cast("long") - 1) == s))
    return F.flatten(F.transform(deal(digests, first, 0), lambda own: deal(own, (count / first).cast("int"), 24)))


def _entries(keys: Column, signs: Column | None, size: int) -> Column:
    """Digests with their sign, check sum and one cell in each part."""
    def entry(key: Column, at: Column) -> Column:
        sign = F.lit(1) if signs is None else F.element_at(signs, at + 1)
        return _let(F.xxhash64(key, F.lit(size)), lambda spread: F.struct(
            sign.alias("n"), key.alias("key"), F.hash(key).alias("sum"),
            *[F.pmod(F.shiftright(spread, 20 * j), F.lit(size)).cast("int").alias(f"cell{j}") for j in range(3)]))
    return F.transform(keys, entry)


def _add(parts: list[Column], entries: Column, sign: int) -> list[Column]:
    """Add entries to the cells of each part, or take them out with ``sign`` -1."""
    def put(name: str) -> Callable[[Column, Column], Column]:
        return lambda cell, at: F.aggregate(entries, cell, lambda total, e: F.when(e[name] == at, F.struct(
            (total["n"] + sign * e["n"]).alias("n"), total["key"].bitwiseXOR(e["key"]).alias("key"),
            total["sum"].bitwiseXOR(e["sum"]).alias("sum"))).otherwise(total))
    return [F.transform(part, put(f"cell{j}")) for j, part in enumerate(parts)]


def sketch(digests: Column, size: int = SIZES[0]) -> Column:
    """The table of one stripe's digests: three parts of ``size`` cells each."""
    empty = F.array_repeat(F.expr(f"cast(named_struct('n', 0, 'key', 0, 'sum', 0) as {CELL})"), size)
    return _let(_entries(digests, None, size), lambda e: F.array(*_add([empty] * 3, e, 1)))


def subtract(left: Column, right: Column) -> Column:
    """The difference of two tables of equal size."""
    return F.zip_with(left, right, lambda a, b: F.zip_with(a, b, lambda x, y: F.struct(
        (x["n"] - y["n"]).alias("n"), x["key"].bitwiseXOR(y["key"]).alias("key"),
        x["sum"].bitwiseXOR(y["sum"]).alias("sum"))))


def peel(difference: Column, size: int = SIZES[0]) -> Column:
    """The digests that only one of two tables holds; null if they are too many to recover."""
    def step(state: Column, _: Column) -> Column:
        alone = F.array_distinct(F.filter(F.flatten(state["parts"]), lambda c: (F.abs(c["n"]) == 1) & (F.hash(c["key"]) == c["sum"])))
        def take_out(pure: Column) -> Column:
            return _let(_entries(pure["key"], pure["n"], size), lambda e: F.struct(
                F.array(*_add([state["parts"][j] for j in range(3)], e, -1)).alias("parts"),
                F.concat(state["found"], pure["key"]).alias("found")))
        return _let(alone, lambda pure: F.when(F.size(pure) == 0, state).otherwise(take_out(pure)))
    start = F.struct(difference.alias("parts"), F.expr("cast(array() as array<bigint>)").alias("found"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS[size])), start, step, lambda end: F.when(
        ~F.exists(F.flatten(end["parts"]), lambda c: (c["n"] != 0) | (c["key"] != 0)), end["found"]))


def differing(left: Column, right: Column) -> Column:
    """The digests in one of two arrays only, recovered stripe by stripe from their tables.

    If peeling a stripe fails, larger tables are tried; what even those cannot recover is
    compared directly.
    """
    def recovered(pair: Column) -> Column:
        a, b = pair["a"], pair["b"]
        tries = [peel(subtract(sketch(a, size), sketch(b, size)), size) for size in SIZES]
        return F.when(a == b, F.expr("cast(array() as array<bigint>)")).otherwise(
            F.coalesce(*tries, F.concat(F.array_except(a, b), F.array_except(b, a))))
    return _let(F.greatest(stripes(left), stripes(right)), lambda count: F.flatten(F.transform(
        F.zip_with(_split(left, count), _split(right, count), lambda a, b: F.struct(a.alias("a"), b.alias("b"))),
        recovered)))


def likeness(left: Column, right: Column) -> Column:
    """Share of the paragraph pieces of either text that both hold, from 0 to 1; two texts
    without pieces are alike."""
    total = F.size(left) + F.size(right)
    return _let(F.size(differing(left, right)), lambda apart: F.when(total == 0, 1.0).otherwise(
        (total - apart) / (total + apart)))


def fingerprint(digests: Column) -> Column:
    """The table of a text's digests as a string: its stripes and cells in base64."""
    cells = F.flatten(F.flatten(F.transform(_split(digests, stripes(digests)), lambda d: sketch(d))))
    packed = F.array_join(F.transform(cells, lambda c: F.concat(
        F.lpad(F.hex(c["n"]), 2, "0"), F.lpad(F.hex(c["key"]), 16, "0"), F.lpad(F.hex(c["sum"].cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0"))), "")
    return F.base64(F.unhex(packed))
