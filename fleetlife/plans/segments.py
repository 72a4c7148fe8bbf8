"""Per-engine ordered work without sending a whole engine to one task.

A plain ``Window.partitionBy("engine_id")`` puts every reading of an engine in a
single task.  One long-running rig engine can hold a third of all rows, so every
operator that follows an engine's cycle order goes through this module instead.

Rows are grouped into *segments*: ``(engine_id, floor(cycle / segment_cycles))``.
A segment holds at most ``segment_cycles`` distinct cycles, so its size is
bounded no matter how long the engine runs.  Work that crosses segment
boundaries is carried over a small per-segment table (one row per segment):

* engine-wide statistics are computed by partial aggregation and joined back on
  ``(engine_id, segment)``, a key with no hot value;
* forward/backward fills carry each segment's last and first non-null value to
  the following segments with a window over the per-segment table (a parallel
  segmented scan);
* row-count frames (rolling windows, ``lag`` by rows) get their absolute row
  position from per-segment counts and copy the few rows they need from the
  preceding segments (a halo) before the window runs inside each segment.

Every result equals the one of a single window over the whole engine.

Rows that :func:`in_segments` has dealt to tasks keep their ``_seg`` column.  The functions
below then work on them where they are, and only the per-segment tables move.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEG = "_seg"
POS = "_pos"
HALO = "_halo"

_UNBOUNDED = Window.unboundedPreceding
_UNBOUNDED_AFTER = Window.unboundedFollowing


def segment_of(cycle: str, size: int) -> Column:
    """Segment number of a cycle value."""
    return F.floor(F.col(cycle) / F.lit(size)).cast("long")


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def in_segments(df: DataFrame, key: str | Sequence[str] = "engine_id", cycle: str = "cycle",
                size: int = 65536) -> DataFrame:
    """Deal the rows to tasks by key and segment, and add the segment as ``_seg``.

    Rows without a cycle count for the first segment.  As ``_seg`` is never null, joins on it add
    no filter to one of their sides, and both sides can read the same shuffle.
    """
    return df.withColumn(SEG, F.coalesce(segment_of(cycle, size), F.lit(0))).repartition(*_keys(key), SEG)


def _with_segment(df: DataFrame, cycle: str, size: int) -> DataFrame:
    return df if SEG in df.columns else df.withColumn(SEG, segment_of(cycle, size))


_MERGE = {"max": F.max, "min": F.min, "sum": F.sum, "count": F.sum}
_PARTIAL = {"max": F.max, "min": F.min, "sum": F.sum, "count": F.count}


def attach_engine_stats(df: DataFrame, stats: Mapping[str, tuple[str, str]],
                        key: str | Sequence[str] = "engine_id", cycle: str = "cycle",
                        size: int = 65536) -> DataFrame:
    """Add per-engine aggregates to every row.

    ``stats`` maps an output name to ``(kind, column)`` with kind one of
    ``max``, ``min``, ``sum`` or ``count``.  The aggregates are combined from
    per-segment partials, then joined back on ``(key, segment)``.  Key columns
    must be non-null.
    """
    keys = _keys(key)
    d = _with_segment(df, cycle, size)
    partial = d.groupBy(*keys, SEG).agg(
        *[_PARTIAL[kind](F.col(c)).alias(name) for name, (kind, c) in stats.items()])
    whole = Window.partitionBy(*keys)
    per_seg = partial.select(
        *keys, SEG,
        *[_MERGE[kind](F.col(name)).over(whole).alias(name) for name, (kind, _) in stats.items()])
    return d.join(per_seg, [*keys, SEG]).select(*df.columns, *stats)


def fill_forward_backward(df: DataFrame, cols: Sequence[str], key: str | Sequence[str] = "engine_id",
                          cycle: str = "cycle", size: int = 65536,
                          stats: Mapping[str, tuple[str, str]] | None = None) -> DataFrame:
    """Fill nulls of ``cols`` per engine: nearest earlier value, else nearest later.

    Rows are taken in cycle order; keys must be unique per (key, cycle) for the
    result to be well defined.  A column with no value for an engine stays null.

    ``stats`` adds per-engine aggregates of the rows as they came, as :func:`attach_engine_stats`
    does, from the same table of segments, so that the rows are gone over no more often.
    """
    keys, stats = _keys(key), stats or {}
    d = _with_segment(df, cycle, size)
    seg_aggs = [_PARTIAL[kind](F.col(c)).alias(name) for name, (kind, c) in stats.items()]
    for c in cols:
        has = F.when(F.col(c).isNotNull(), F.col(cycle))
        seg_aggs.append(F.max_by(F.col(c), has).alias(f"_last_{c}"))
        seg_aggs.append(F.min_by(F.col(c), has).alias(f"_first_{c}"))
    segs = d.groupBy(*keys, SEG).agg(*seg_aggs)
    ordered = Window.partitionBy(*keys).orderBy(SEG)
    before = ordered.rowsBetween(_UNBOUNDED, -1)
    everything = ordered.rowsBetween(_UNBOUNDED, _UNBOUNDED_AFTER)
    carry = segs.select(
        *keys, SEG,
        *[F.last(f"_last_{c}", ignorenulls=True).over(before).alias(f"_carry_{c}") for c in cols],
        *[F.first(f"_first_{c}", ignorenulls=True).over(everything).alias(f"_head_{c}") for c in cols],
        *[_MERGE[kind](F.col(name)).over(everything).alias(name) for name, (kind, _) in stats.items()],
    )
    d = d.join(carry, [*keys, SEG])
    running = Window.partitionBy(*keys, SEG).orderBy(cycle).rowsBetween(_UNBOUNDED, 0)
    filled = {
        c: F.coalesce(F.col(c), F.last(c, ignorenulls=True).over(running),
                      F.col(f"_carry_{c}"), F.col(f"_head_{c}"))
        for c in cols
    }
    return d.withColumns(filled).select(*df.columns, *stats)


def with_halo(df: DataFrame, halo: int, order: Sequence[Column | str],
              key: str | Sequence[str] = "engine_id", cycle: str = "cycle",
              size: int = 65536) -> tuple[DataFrame, Window]:
    """Prepare row-count frames reaching ``halo`` rows back within each key.

    Returns the rows tagged with their segment (``_seg``), their 0-based position
    in ``order`` within the key (``_pos``) and ``_halo = false``, together with
    copies (``_halo = true``) of the ``halo`` rows preceding each segment, and
    the window ``partitionBy(key, _seg).orderBy(_pos)``.  Evaluate frames over
    that window, then keep rows with ``~_halo``.  ``order`` must start with the
    cycle column.
    """
    keys = _keys(key)
    d = df.withColumn(SEG, segment_of(cycle, size))
    segs = d.groupBy(*keys, SEG).agg(F.count(F.lit(1)).alias("_n"))
    ordered = Window.partitionBy(*keys).orderBy(SEG)
    segs = segs.withColumn(
        "_start", F.coalesce(F.sum("_n").over(ordered.rowsBetween(_UNBOUNDED, -1)), F.lit(0)))
    segs = segs.withColumn(
        "_next", F.collect_list(F.struct(F.col(SEG).alias("seg"), F.col("_start").alias("start")))
        .over(ordered.rowsBetween(1, max(halo, 1))))
    d = d.join(segs, [*keys, SEG])
    local = Window.partitionBy(*keys, SEG).orderBy(*order)
    d = d.withColumn(POS, F.col("_start") + F.row_number().over(local) - 1)
    # Each row goes to its own segment and, when it is among the last ``halo``
    # rows before a later segment's start, to that segment as a halo copy.
    own = F.array(F.struct(F.col(SEG).alias("seg"), F.lit(False).alias("halo")))
    if halo > 0:
        near = F.filter("_next", lambda t: (t["start"] - F.col(POS)) <= halo)
        copies = F.transform(near, lambda t: F.struct(t["seg"].alias("seg"), F.lit(True).alias("halo")))
        targets = F.when(F.col(POS) >= F.col("_start") + F.col("_n") - halo, F.concat(own, copies)).otherwise(own)
    else:
        targets = own
    out = (d.withColumn("_t", F.explode(targets))
           .withColumn(SEG, F.col("_t.seg"))
           .withColumn(HALO, F.col("_t.halo"))
           .drop("_t", "_n", "_start", "_next"))
    return out, Window.partitionBy(*keys, SEG).orderBy(POS)


def lag_rows(df: DataFrame, outputs: Mapping[str, tuple[str, int]], order: Sequence[Column | str],
             key: str = "engine_id", cycle: str = "cycle", size: int = 65536) -> DataFrame:
    """Add ``name = lag(column, n)`` over each key's rows in ``order``."""
    reach = max(n for _, n in outputs.values())
    framed, window = with_halo(df, reach, order, key=key, cycle=cycle, size=size)
    lagged = framed.withColumns(
        {name: F.lag(c, n).over(window) for name, (c, n) in outputs.items()})
    return lagged.filter(~F.col(HALO)).drop(SEG, POS, HALO)
