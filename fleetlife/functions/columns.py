"""Column expressions: rounding, stage and alert bands, life buckets.

Two roundings are in use.  Labels computed in the cleaning stage round half to
even on the binary value (``rint(x * 10^n) / 10^n``); reports round half away
from zero (``F.round``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round to ``digits`` decimals, halves to even, on the binary value."""
    scale = float(10 ** digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def round_half_up(c: str | Column, digits: int) -> Column:
    """Round to ``digits`` decimals, halves away from zero."""
    return F.round(col(c).cast("double"), digits)


def mean_rounded(c: str | Column, digits: int) -> Column:
    """Mean rounded to ``digits`` decimals, halves away from zero, summed exactly.

    Values are averaged as decimals, so a mean that is exactly a half (common
    with fixed-decimal inputs) rounds the same way on any partitioning.
    """
    return F.round(F.avg(col(c).cast("decimal(38,10)")), digits).cast("double")


def nan_to_null(c: str | Column) -> Column:
    """NaN means missing: turn it into NULL so aggregates and fills skip it."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def health_stage(rul_capped: str | Column, edges: Sequence[int], labels: Sequence[str],
                 cap: int) -> Column:
    """Stage by capped remaining life; the last label is reserved for the cap itself."""
    r = col(rul_capped)
    expr = None
    for edge, label in zip(edges, labels):
        expr = F.when(r < edge, label) if expr is None else expr.when(r < edge, label)
    expr = expr.when(r < cap, labels[len(edges)])
    return expr.when(r.isNotNull(), labels[len(edges) + 1])


def alert_level(health: str | Column, edges: Sequence[float]) -> Column:
    """Healthy / Degrading / Alert below the edges, otherwise (null included) Critical."""
    h = col(health)
    return (F.when(h < edges[0], "Healthy")
            .when(h < edges[1], "Degrading")
            .when(h < edges[2], "Alert")
            .otherwise("Critical"))


def life_bucket(cycle_pct: str | Column, buckets: int = 20) -> Column:
    """Share of life elapsed, rounded to the nearest 1/buckets (halves away from zero)."""
    return (F.round(col(cycle_pct) * F.lit(float(buckets)), 0) / F.lit(float(buckets))).cast("double")
