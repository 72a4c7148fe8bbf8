"""Stable, gap-free row numbers without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.session import cut_lineage


def number_rows(df: DataFrame, order: Sequence[Column | str], start: int = 0,
                name: str = "row_number") -> DataFrame:
    """Add ``name`` = ``start`` + the row's 0-based rank in ``order``.

    Rows are range-partitioned and sorted in parallel; each row's partition (the
    range it fell in) and its position inside it are recorded and written to the
    shared checkpoint folder, so both stay fixed.  Each partition's count (one
    row per partition, so bounded by the partition count) gives its offset.
    Equal rows may take either of their numbers.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = cut_lineage(ranged.withColumn("_pid", F.spark_partition_id())
                         .withColumn("_mid", F.monotonically_increasing_id()))
    per_part = sorted(tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n"),
                                                 F.min("_mid").alias("first")).collect())
    if not per_part:
        return tagged.drop("_pid", "_mid").withColumn(name, F.lit(None).cast("long"))
    offsets = [0] + list(accumulate(r["n"] for r in per_part))[:-1]
    base = F.create_map(*[x for r, off in zip(per_part, offsets)
                          for x in (F.lit(r["_pid"]), F.lit(start + off - r["first"]))])
    return (tagged.withColumn(name, (F.element_at(base, F.col("_pid")) + F.col("_mid")).cast("long"))
            .drop("_pid", "_mid"))
