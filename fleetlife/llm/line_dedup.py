"""Remove lines that an earlier document already holds.

Every line has a key: the line without white space at its ends, A to Z lower-cased.
The first document that holds a key keeps its lines; later documents lose theirs.
The digests of all keys seen so far live in *runs*: Parquet tables sorted by digest,
grouped in levels.  A new batch of documents is joined with the runs, and the digests
they lack become a run of level 0.  When a level has ``fanout`` runs they are merged
into one run of the next level, so that the number of runs to join stays logarithmic
in the number of batches.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.llm.frames import pieces, without
from fleetlife.session import cut_lineage, work_dir

WHITE = b" \t\n\x0b\x0c\r"
RESULTS = ("n_lines", "n_dropped", "kept_text")


class LineRuns:
    """Levelled sorted runs of line digests with the first document that holds each."""

    def __init__(self, spark: SparkSession, folder: str, fanout: int = 3):
        self.spark, self.folder, self.fanout = spark, folder, fanout
        self.levels: list[list[str]] = []
        self.written = 0

    def _write(self, keys: DataFrame, level: int) -> None:
        path = os.path.join(self.folder, f"level-{level}-run-{self.written}")
        self.written += 1
        keys.sortWithinPartitions("digest").write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def seen(self) -> DataFrame | None:
        """All digests of all runs (``digest``, ``holder``); None before the first batch."""
        runs = [self.spark.read.parquet(p) for level in self.levels for p in level]
        return reduce(DataFrame.unionAll, runs) if runs else None

    def add(self, lines: DataFrame) -> None:
        """Add the digests of a batch's lines (``digest``, ``id``) that no run holds yet."""
        fresh = lines.groupBy("digest").agg(F.min("id").alias("holder"))
        known = self.seen()
        if known is not None:
            fresh = fresh.join(known.hint("merge"), "digest", "left_anti")
        self._write(fresh, 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            merged = reduce(DataFrame.unionAll, [self.spark.read.parquet(p) for p in self.levels[level]])
            self._write(merged.repartition("digest"), level + 1)
            self.levels[level] = []
            level += 1


def line_digests(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """One row (``id``, ``row``, ``pos``, ``digest``) per line whose key has at least
    ``min_chars`` characters.  ``row`` tells apart different texts under one id."""
    ids = docs.schema[id_col].dataType
    source = docs.where(F.col(id_col).isNotNull()).select(
        F.col(text_col).cast("binary").alias("text"), F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, 0):
                rows, positions, digests = [], [], []
                for row, text in enumerate(piece.column(0).to_pylist()):
                    for pos, line in enumerate((text or b"").split(b"\n")):
                        key = line.strip(WHITE).lower()
                        # Few lines are so short that their characters must be counted.
                        if len(key) >= min_chars and (len(key) >= 4 * min_chars
                                                      or len(key.decode()) >= min_chars):
                            rows.append(row)
                            positions.append(pos)
                            digests.append(hashlib.blake2b(key, digest_size=16).digest())
                taken = piece.select(["id", "row"]).take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [*taken.columns, pa.array(positions, pa.int32()), pa.array(digests, pa.binary())],
                    ["id", "row", "pos", "digest"])

    return source.mapInArrow(run, f"id {ids.simpleString()}, row long, pos int, digest binary")


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                min_chars: int = 10, batches: int = 4, fanout: int = 3) -> DataFrame:
    """Drop every line whose key an earlier document (by ``id_col``) holds.

    Documents are taken in ``batches`` ranges of ascending numeric ``id_col``; every
    ``fanout`` runs of digests are merged into a larger one.  Adds
    ``n_lines`` (lines before dropping), ``n_dropped`` and ``kept_text``, replacing
    columns of those names.  Lines with keys under ``min_chars`` characters always stay.

    * A null or empty text is one empty line; its ``kept_text`` is empty.
    * A key repeated inside one document only stays, all its lines included.
    * Rows that share an id count as one document; rows with a null id stay as they are
      and hold no key.
    * An empty table gives an empty result.
    """
    spark = docs.sparkSession
    lines = cut_lineage(line_digests(docs, id_col, text_col, min_chars))
    edges = lines.approxQuantile("id", [i / batches for i in range(1, batches)], 0.01) if batches > 1 else []
    edges = sorted({int(e) for e in edges})
    runs = LineRuns(spark, work_dir(spark, "line_runs"), fanout)
    for low, high in zip([None, *edges], [*edges, None]):
        after = F.lit(True) if low is None else F.col("id") > low
        runs.add(lines.where(after if high is None else after & (F.col("id") <= high)))
    # The runs now name the first holder of every digest.
    dropped = (lines.join(runs.seen(), "digest").where("id > holder")
               .groupBy("id", "row").agg(F.sort_array(F.collect_set("pos")).alias("_cut"))
               .withColumnsRenamed({"id": "_id", "row": "_row"}))

    kept = without(docs, RESULTS)
    text = F.coalesce(F.col("_text"), F.lit(""))
    joined = (docs.select(F.col(text_col).alias("_text"), F.col(id_col).alias("_own_id"),
                          F.struct(*[F.col(f"`{c}`") for c in kept.columns]).alias("_doc"))
              .join(dropped, (F.col("_own_id") == F.col("_id")) & (F.xxhash64("_text") == F.col("_row")), "left")
              .withColumn("_lines", F.split(text, "\n", -1)))
    # The kept text is made of the slices of lines between the dropped positions.
    between = F.zip_with(
        F.concat(F.array(F.lit(-1)), F.col("_cut")),
        F.concat(F.col("_cut"), F.array(F.size("_lines"))),
        lambda a, b: F.slice(F.col("_lines"), a + 2, b - a - 1))
    return joined.select(
        "_doc.*",
        F.size("_lines").cast("long").alias("n_lines"),
        F.when(F.col("_cut").isNull(), 0).otherwise(F.size("_cut")).cast("long").alias("n_dropped"),
        F.when(F.col("_cut").isNull(), text)
        .otherwise(F.array_join(F.flatten(between), "\n")).alias("kept_text"))
