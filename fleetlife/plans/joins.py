"""Joins that keep rows with null keys, and the restriction of readings to some engines."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_engines(facts: DataFrame, engines: DataFrame) -> DataFrame:
    """Rows of ``facts`` whose ``engine_id`` appears in ``engines``.

    A plain semi-join: adaptive execution broadcasts a short list of engines and splits
    the partition of an engine with a great many readings.
    """
    return facts.join(engines.select("engine_id").distinct(), "engine_id", "left_semi")


def join_groups(left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "left") -> DataFrame:
    """Join on the grouping columns ``by``, null matching null.

    Without columns both sides are single rows, which are joined with each other.
    """
    keys = [f"_{c}" for c in by] or ["_all"]
    right = right.withColumnsRenamed({c: f"_{c}" for c in by}) if by else right.withColumn("_all", F.lit(1))
    left = left if by else left.withColumn("_own", F.lit(1))
    match = reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[k]) for c, k in zip(by or ["_own"], keys)])
    return left.join(right, match, how).drop(*keys, "_own")
