"""Group documents whose word n-grams overlap, by Jaccard similarity.

The n-grams have one global order, that of their hashes, which is cut into fragments.
Overlaps are counted fragment by fragment and summed.

1. Documents with equal sets become one.
2. The first part of the order shows how many of a set's n-grams no other set holds.  At
   most a quarter of a set may be missing from a similar one, so sets with more lone
   n-grams than that are done.
3. Similar sets mostly share minimum hashes.  In each group with the same minimum every
   set is compared with one of them only.  This is done for one hash function after the
   other, each time with another partner and without the sets that are joined already, and
   it joins large groups of near copies.
4. In any order of the n-grams, two similar sets share one among the first quarter of each.
   Here rare n-grams come first.  Sets that meet there and are not yet in one component are
   compared as well, so no link is missed.  At the first n-gram that two sets share, all
   before it are missing from the other set.  Where that leaves too few, the pair is left out:
   heavily edited copies are done without being compared with all members of a large group.
   So is a pair whose sets' parities differ in more places than similar sets do in n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fleetlife.llm.components import connected_components
from fleetlife.llm.frames import add_columns, pieces, releasing
from fleetlife.llm.shingles import mix, shingle_sets
from fleetlife.session import cut_lineage

# Step 2 looks at this many eighths of the order.
FIRST_EIGHTHS = 3
# Hashing takes about thirty times the bytes of its texts.
PIECE_BYTES = 2 << 20
MINIMA = 6
PARTS = 4
# A set's n-grams fall into 64 places for each of these; a bit tells if their number is odd.
PARITIES = [f"parity{k}" for k in range(4)]
# N-grams that one task meets this often count as frequent.  At most FREQUENT of them are
# sorted behind the others; the result is the same with any list.
OFTEN = 4
FREQUENT = 500_000


def set_id(grams: np.ndarray) -> int | None:
    """One number for equal sets; None for an empty one."""
    if not len(grams):
        return None
    return int(mix(np.array([mix(grams).sum() + np.uint64(len(grams))])).view(np.int64)[0])


def in_first(grams: np.ndarray) -> np.ndarray:
    """The part of a sorted set that lies in the first fragments."""
    return grams[:np.searchsorted(grams, np.uint64(FIRST_EIGHTHS << 61))]


def _describe(size: int):
    def describe(texts: list[bytes | None]) -> list[list]:
        sets = shingle_sets(texts, size)
        return [[set_id(s) for s in sets], [len(s) for s in sets]]
    return lambda: describe


def _first_grams(size: int):
    """The n-grams of each distinct set of a piece that lie in the first fragments."""
    def first_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, 0, PIECE_BYTES):
                sets = {set_id(s): in_first(s) for s in shingle_sets(piece.column(0).to_pylist(), size) if len(s)}
                if sets:
                    owners = np.repeat(np.array(list(sets), np.int64), [len(s) for s in sets.values()])
                    grams = np.concatenate(list(sets.values())).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(owners), pa.array(grams)], ["set", "gram"])
    return first_grams


def lone_grams(grams: DataFrame) -> DataFrame:
    """How many of its n-grams each ``set`` has alone: ``set``, ``lone``.

    Rows are (``set``, ``gram``) and may repeat.  An n-gram's sets are merged before they are
    sent, so a frequent one takes a row for each task; sets without lone n-grams are left out.
    """
    return (grams.groupBy("gram").agg(F.min("set").alias("set"), F.max("set").alias("last"))
            .where("set = last").groupBy("set").agg(F.count("*").alias("lone")))


def _fragments(size: int):
    """Sets in parts along the global order, and their minima."""
    salts = mix(np.arange(1, MINIMA + 1, dtype=np.uint64))
    edges = np.array([(k << 64) // PARTS for k in range(1, PARTS)], np.uint64)

    def fragments(texts: list[bytes | None]) -> list[list]:
        sets = shingle_sets(texts, size)
        parts = [[p.view(np.int64) for p in np.split(s, np.searchsorted(s, edges))] for s in sets]
        minima = [[int(mix(s ^ salt).min().view(np.int64)) for salt in salts] for s in sets]
        return [[set_id(s) for s in sets], [len(s) for s in sets], parts, minima]
    return lambda: fragments


def _grams_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of a batch of sets, and the row of each."""
    parts = batch.column("parts")
    rows = np.repeat(np.arange(batch.num_rows), [sum(map(len, p)) for p in parts.to_pylist()])
    return parts.flatten().flatten().to_numpy(), rows


def _often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    grams = [_grams_of(b)[0] for b in batches]
    found, counts = np.unique(np.concatenate([np.zeros(0, np.int64), *grams]), return_counts=True)
    often = counts >= OFTEN
    yield pa.RecordBatch.from_arrays([pa.array(found[often]), pa.array(counts[often])], ["gram", "n"])


def _parities(grams: np.ndarray, rows: np.ndarray, sets: int) -> list[np.ndarray]:
    """One column of 64 bits for each name in PARITIES.

    An n-gram that only one of two sets holds changes one bit, so the bits in which two sets
    differ are never more than the n-grams in which they do.
    """
    places = 64 * len(PARITIES)
    odd = np.bincount(rows * places + (mix(grams.view(np.uint64)) % np.uint64(places)).astype(np.int64),
                      minlength=sets * places) % 2
    return list(np.packbits(odd.reshape(sets, places).astype(bool), axis=1).view(np.int64).T)


def _rarest(frequent, missing: int):
    """The first n-grams of each set, rare ones first: one more than may be missing from a
    similar set.  ``left`` counts an n-gram and all after it."""
    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed, level = frequent.value
        for batch in batches:
            grams, rows = _grams_of(batch)
            at = np.searchsorted(listed, grams)
            rank = np.where(listed[at] == grams, level[at], 0)
            order = np.lexsort((grams, rank, rows))
            sizes = batch.column("n").to_numpy()
            place = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            first = place <= (sizes * missing // 100)[rows]
            taken = order[first]
            of = rows[taken]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c).take(pa.array(of)) for c in ("set", "n")], pa.array(grams[taken]),
                 pa.array((sizes[rows] - place)[first]),
                 *[pa.array(p[of]) for p in _parities(grams, rows, len(sizes))]],
                ["set", "n", "gram", "left", *PARITIES])
    return rarest


def similar_sets(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets overlap enough, counted part by part."""
    parts = sets.select("set", "n", F.posexplode("parts").alias("part", "grams"))
    left = parts.select(F.col("set").alias("a"), F.col("n").alias("n_a"), "part", F.col("grams").alias("grams_a"))
    right = parts.select(F.col("set").alias("b"), F.col("n").alias("n_b"), "part", F.col("grams").alias("grams_b"))
    common = F.sum(F.size(F.array_intersect("grams_a", "grams_b")))
    return (pairs.join(left, "a").join(right, ["b", "part"]).groupBy("a", "b")
            .agg(common.alias("common"), (F.first("n_a") + F.first("n_b")).alias("total"))
            .where(100 * F.col("common") >= percent * (F.col("total") - F.col("common"))).select("a", "b"))


def _needed(n: Column, percent: int) -> Column:
    """The least overlap of a set of ``n`` with a similar one."""
    return F.ceil(n * percent / 100)


def join_near_copies(sets: DataFrame, percent: int) -> DataFrame:
    """Links of sets with one partner for each hash function: one with the same minimum.

    A set's label is the least partner that it is linked with, directly or through that
    partner's own label.  Sets with equal labels need no more links between them.
    """
    labels, found = sets.select("set", F.col("set").alias("label")), []
    for k in range(MINIMA):
        groups = (sets.select("set", F.col("minima")[k].alias("minimum")).join(labels, "set"))
        partner = groups.groupBy("minimum").agg(F.min_by(
            F.struct("set", "label"), F.xxhash64("set", F.lit(k))).alias("partner"))
        pairs = groups.join(partner, "minimum").where("label <> partner.label").select(
            F.col("set").alias("a"), F.col("partner.set").alias("b"))
        links = cut_lineage(similar_sets(pairs, sets, percent))
        found.append(links)
        met = (links.join(labels.withColumnsRenamed({"set": "b", "label": "met"}), "b")
               .groupBy(F.col("a").alias("set")).agg(F.min("met").alias("met")))
        labels = cut_lineage(labels.join(met, "set", "left").select("set", F.least("label", "met").alias("label")))
    return reduce(DataFrame.unionAll, found)


def join_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                 percent: int = 75) -> DataFrame:
    """Find the component of linked documents that each document belongs to.

    Words are split at white space, A to Z lower-cased.  A document's set holds its distinct
    ``size``-word shingles; a text with fewer words is one shingle.  Two documents are linked
    when their sets' intersection has at least ``percent`` hundredths of their union.
    Returns one row for each row of ``docs``:

    * ``id_col``, an integer,
    * ``n_shingles``: size of the set,
    * ``component_id``: the smallest ``id_col`` that links lead to, itself included.

    Texts that are null or without words have an empty set and link with nothing.  Equal sets
    belong together, whatever their ids; a null id is passed over when the smallest is taken.
    Sets and shingles are compared by 64-bit hashes.
    """
    fields = [StructField(n, LongType()) for n in ("set", "n")]
    slim = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = cut_lineage(add_columns(slim.withColumn("row", F.xxhash64("text")), "text", fields, _describe(size),
                                        piece_bytes=PIECE_BYTES).drop("text"))
    sets = described.where("set is not null").groupBy("set").agg(
        F.min(F.struct(F.col("id").isNull().alias("nameless"), "id", "row")).alias("first"), F.max("n").alias("n"))

    lone = lone_grams(docs.select(F.col(text_col).cast("binary")).mapInArrow(
        releasing(_first_grams(size)), "set long, gram long"))
    open_sets = (sets.join(lone, "set", "left")
                 .where(F.coalesce("lone", F.lit(0)) <= F.col("n") - _needed(F.col("n"), percent))
                 .select(F.col("first.id").alias("open_id"), F.col("first.row").alias("open_row")))
    texts = (slim.withColumn("row", F.xxhash64("text"))
             .join(open_sets, F.col("id").eqNullSafe(F.col("open_id")) & (F.col("row") == F.col("open_row")))
             .dropDuplicates(["id", "row"]).select("text"))
    kinds = "set long, n long, parts array<array<long>>, minima array<long>"
    cut = cut_lineage(add_columns(texts, "text", StructType.fromDDL(kinds).fields, _fragments(size),
                                  piece_bytes=PIECE_BYTES).drop("text"))

    links = join_near_copies(cut, percent)
    joined = connected_components(links)

    # All other pairs that share one of their first n-grams.
    often = (cut.select("parts").mapInArrow(_often, "gram long, n long").groupBy("gram")
             .agg(F.sum("n").alias("n")).orderBy(F.desc("n")).limit(FREQUENT).toPandas().sort_values("gram"))
    frequent = docs.sparkSession.sparkContext.broadcast((
        np.append(often.gram.to_numpy(np.int64), np.iinfo(np.int64).max),
        np.append(np.log2(often.n.to_numpy(float)).astype(np.int8), 0)))
    first = cut_lineage(
        cut.select("set", "n", "parts")
        .mapInArrow(_rarest(frequent, 100 - percent),
                    ", ".join(f"{c} long" for c in ("set", "n", "gram", "left", *PARITIES)))
        .join(joined.withColumnRenamed("node", "set"), "set", "left")
        .withColumn("component", F.coalesce("component", "set")))
    # Where an n-gram's sets are in several components, those outside its largest one look for
    # partners.
    met = (first.groupBy("gram", "component").agg(F.count("*").alias("sets")).groupBy("gram")
           .agg(F.max_by("component", F.struct("sets", "component")).alias("largest"), F.count("*").alias("components"))
           .where("components > 1").select("gram", "largest"))
    first = first.join(met, "gram")
    other = first.select("gram", *[F.col(c).alias(f"{c}_b") for c in ("set", "n", "left", "component", *PARITIES)])
    differing = reduce(Column.__add__, [F.bit_count(F.col(c).bitwiseXOR(F.col(f"{c}_b"))) for c in PARITIES])
    both = F.col("n") + F.col("n_b")
    pairs = (first.where("component <> largest").join(other, "gram")
             .where((F.col("component") != F.col("component_b"))
                    & (F.least("left", "left_b") * (100 + percent) >= both * percent)
                    & (differing * (100 + percent) <= both * (100 - percent)))
             .select(F.least("set", "set_b").alias("a"), F.greatest("set", "set_b").alias("b")).distinct())
    links = links.unionAll(similar_sets(pairs, cut, percent))

    groups = connected_components(links).withColumnRenamed("node", "set")
    least = (sets.select("set", F.col("first.id").alias("id")).join(groups, "set", "left")
             .withColumn("component", F.coalesce("component", "set")))
    smallest = least.groupBy("component").agg(F.min("id").alias("component_id"))
    of_set = least.join(smallest, "component").select("set", "component_id")
    return described.join(of_set, "set", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("set").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
