"""Find the nearest neighbours of vectors by cosine, with a graph for each shard of the index."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlife.llm.small_world import SmallWorld
from fleetlife.llm.vectors import all_below, as_matrix, of_usual_length
from fleetlife.session import cut_lineage

# A shard holds about this many times the square root of all vectors: shards grow along with
# their number, and with both the work of a search.
SHARD_ROOTS = 36
# Queries and vectors that are compared in one step.
QUERIES_AT_ONCE, VECTORS_AT_ONCE = 128, 1024
# Products of matrices round in another order than sums over one pair.
ROUNDING = 1e-12


def cosines(queries: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Cosine of each query with the vector found for it, in double precision."""
    lengths = np.sqrt((queries ** 2).sum(axis=-1)) * np.sqrt((found ** 2).sum(axis=-1))
    return (queries * found).sum(axis=-1) / lengths


def _first_of_each(*keys: np.ndarray) -> np.ndarray:
    """Whether a row of sorted keys differs from the row before."""
    changed = np.ones(len(keys[0]), bool)
    changed[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return changed


def _keep_nearest(query: np.ndarray, ids: np.ndarray, score: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """The ``count`` nearest ids of each query, every id once; of equally near ones the smaller."""
    order = np.lexsort((-score, ids, query))
    order = order[_first_of_each(query[order], ids[order])]
    order = order[np.lexsort((ids[order], -score[order], query[order]))]
    place = np.arange(len(order))
    begins = np.maximum.accumulate(np.where(_first_of_each(query[order]), place, 0))
    order = order[place - begins < count]
    return query[order], ids[order], score[order]


def _search_shard(count: int, links: int, insert_effort: int, effort: int):
    """The ``count`` nearest ids of one shard for each query.

    The graph finds near vectors.  Its last one sets a bound, and a comparison with the shard's
    vectors adds those above the bound that the graph has missed.
    """
    def search(index: pa.Table, queries: pa.Table) -> pa.Table:
        parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(index) and len(queries):
            index = index.sort_by("order").combine_chunks()
            vectors, wanted = as_matrix(index.column("vector")), as_matrix(queries.column("vector"))
            listed = index.column("ids").combine_chunks()
            ids, copies = listed.flatten().to_numpy(), listed.value_lengths().to_numpy()
            firsts = np.cumsum(copies) - copies
            units, asked = (m / np.linalg.norm(m, axis=1, keepdims=True) for m in (vectors, wanted))
            places, _ = SmallWorld(vectors, links, insert_effort).search(asked.astype(np.float32), effort)

            def with_ids(query: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, ...]:
                score, times = cosines(wanted[query], vectors[place]), copies[place]
                nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                return np.repeat(query, times), ids[np.repeat(firsts[place], times) + nth], np.repeat(score, times)

            for at in range(0, len(wanted), QUERIES_AT_ONCE):
                part = places[at:at + QUERIES_AT_ONCE]
                query, column = np.nonzero(part >= 0)
                best = _keep_nearest(*with_ids(query + at, part[query, column]), count)
                for low in range(0, len(units), VECTORS_AT_ONCE):
                    held = np.bincount(best[0] - at, minlength=len(part))
                    bound = np.full(len(part), np.inf)
                    np.minimum.at(bound, best[0] - at, best[2])
                    bound[held < count] = -np.inf
                    near = asked[at:at + QUERIES_AT_ONCE] @ units[low:low + VECTORS_AT_ONCE].T
                    query, place = np.nonzero(near >= bound[:, None] - ROUNDING)
                    more = with_ids(query + at, place + low)
                    best = _keep_nearest(*map(np.concatenate, zip(best, more)), count)
                parts.append(best)
        query, ids, score = map(np.concatenate, zip(*parts))
        return pa.table({"query_id": queries.column("query_id").take(pa.array(query)), "id": ids, "score": score})
    return search


def nearest_neighbours(df: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                       count: int = 5, links: int = 16, insert_effort: int = 64, effort: int = 160) -> DataFrame:
    """The ``count`` rows of ``df`` whose vectors have the largest cosine with each query's.

    Equal vectors are indexed once.  The others are dealt to shards at random; every query is
    searched in every shard and the results are merged.  What a shard's graph misses is added by
    comparing the query with the shard's vectors, so the result is exact on any vectors; ``links``,
    ``insert_effort`` and ``effort`` decide how much the graph finds by itself and how long it takes.
    Returns ``query_id``, ``rank`` (from 1), ``id_col`` and ``score``, the cosine in double
    precision; of equal ones the smaller id comes first.

    A query is not its own neighbour: rows with its id are passed over.  Vectors that are null,
    empty or zero, have null, infinite or NaN entries, or another length than most of ``df``
    take no part.  An id that has several vectors is listed once, with the nearest; as a query
    it has its smallest vector.  Other columns play no part.
    """
    def usable(rows: DataFrame) -> DataFrame:
        own = rows.select(F.col(f"`{id_col}`").cast("long").alias("id"),
                          F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
        return own.where(all_below(F.col("vector"), math.inf) & F.exists("vector", lambda c: c != 0))

    # Of a vector's copies, the smallest ids are enough for any query, even one among them.
    # Repeated rows share a place.
    smallest = Window.partitionBy("vector").orderBy("id")
    distinct = (of_usual_length(usable(df), "vector").withColumn("place", F.dense_rank().over(smallest))
                .where(F.col("place") <= count + 1).groupBy("vector").agg(F.collect_set("id").alias("ids")))
    distinct = cut_lineage(distinct.withColumn("order", F.xxhash64("vector")))
    first = distinct.select(F.size("vector").alias("length")).first()
    shards = max(1, round(math.sqrt(distinct.count()) / SHARD_ROOTS))
    index = distinct.withColumn("shard", F.pmod(F.xxhash64("order"), F.lit(shards)))
    asked = (usable(queries).where(F.size("vector") == (first.length if first else 0))
             .groupBy(F.col("id").alias("query_id")).agg(F.min("vector").alias("vector"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    found = index.groupBy("shard").cogroup(asked.groupBy("shard")).applyInArrow(
        _search_shard(count + 1, links, insert_effort, effort), "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    return (found.select("query_id", F.col("id").alias(id_col), "score").where(F.col(id_col) != F.col("query_id"))
            .groupBy("query_id", id_col).agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("query_id", "rank", id_col, "score"))
