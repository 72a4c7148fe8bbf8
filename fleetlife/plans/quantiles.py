"""Exact quantiles of many columns without sorting or holding all their values.

An exact percentile aggregate keeps every distinct value of a group in one task.  Here each
wanted rank is narrowed down instead.  A sample suggests two bounds around it, one pass counts
the values below, at and between the bounds, and only the few between them are sorted.  The
counts are exact, so the result is, too, however good the sample was.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The first bounds come from about this many values of each column.
SAMPLED = 20_000
# A task sorts at most about this many values between two bounds.
SORTED_AT_ONCE = 1_000_000
STEPS = 256
GRID = [k / STEPS for k in range(STEPS + 1)]

# A group and a column; a slot is one of the stretches between its bounds.
Key = tuple


def _ranks(count: int, probability: float) -> tuple[int, int, float]:
    """The two ranks around a quantile, and how far it lies from the first to the second."""
    position = (count - 1) * probability
    return math.floor(position), math.ceil(position), position - math.floor(position)


def _around(spread: list[float], share: float, margin: int) -> list[float]:
    """Two of the values in ``spread``, which are evenly spaced by rank, around a share of them."""
    step = math.floor(share * STEPS)
    return [spread[k] for k in (step - margin, step + margin + 1) if 0 <= k <= STEPS]


def exact_quantiles(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float], by: str | None = None,
                    sampled: int = SAMPLED, at_once: int = SORTED_AT_ONCE) -> dict[Key, list[float]]:
    """Quantiles of each column's non-null values, interpolated between the closest ranks.

    Returns ``{(group, column): [one value for each probability]}``, where the group is a value
    of ``by``, or None without it.  Columns without values have no entry.  Where more than
    ``at_once`` values lie between two bounds, closer bounds are set among them and counted
    again.  The driver holds a few hundred numbers for each group and column, so ``by`` should
    have few values.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in columns])
    group = F.col(by) if by else F.lit(None).cast("string")
    values = df.select(group.alias("group"), F.inline(pairs)).where("value is not null")
    sizes = df.groupBy(group.alias("group")).agg(*[F.count(c).alias(f"n{k}") for k, c in enumerate(columns)]).collect()
    counts = {(r["group"], c): r[f"n{k}"] for r in sizes for k, c in enumerate(columns) if r[f"n{k}"]}
    ranks = {key: {r for p in probabilities for r in _ranks(n, p)[:2]} for key, n in counts.items()}
    known: dict[Key, dict[int, float]] = {key: {} for key in counts}

    sample = df.sample(min(1.0, sampled / max(counts.values(), default=1)), seed=0)
    bounds: dict[Key, list[float]] = {key: [] for key in counts}
    for r in (sample.select(group.alias("group"), F.inline(pairs)).where("value is not null").groupBy("group", "name")
              .agg(F.percentile_approx("value", GRID).alias("spread")).collect() if counts else []):
        key = r["group"], r["name"]
        bounds[key] = sorted({b for rank in ranks[key] for b in _around(r["spread"], rank / counts[key], 3)})

    while bounds:
        bins = _count_bins(values, bounds)
        # Ranks at a bound are found; the others lie in a slot, with so many of its values before them.
        places: dict[tuple[Key, int], dict[int, int]] = {}
        for key in bounds:
            for rank in ranks[key] - known[key].keys():
                slot, at_bound, place = _locate(bins[key], rank)
                if at_bound:
                    known[key][rank] = bounds[key][slot]
                else:
                    places.setdefault((key, slot), {})[rank] = place
        sizes = {(key, slot): n for key in bounds for slot, at_bound, n in bins[key] if not at_bound}
        few = [s for s in places if sizes[s] <= at_once]
        many = [s for s in places if sizes[s] > at_once]
        for s, listed in _inside(values, bounds, few, F.sort_array(F.collect_list("value"))).items():
            known[s[0]].update({rank: listed[place] for rank, place in places[s].items()})
        closer: dict[Key, list[float]] = {}
        for s, spread in _inside(values, bounds, many, F.percentile_approx("value", GRID)).items():
            closer.setdefault(s[0], []).extend(
                b for place in places[s].values() for b in _around(spread, place / sizes[s], 1))
        bounds = {key: sorted({*bounds[key], *new}) for key, new in closer.items()}

    def interpolated(key: Key, probability: float) -> float:
        lower, upper, share = _ranks(counts[key], probability)
        a, b = known[key][lower], known[key][upper]
        return a if a == b else (1 - share) * a + share * b

    return {key: [interpolated(key, p) for p in probabilities] for key in counts}


def _locate(bins: list[tuple[int, bool, int]], rank: int) -> tuple[int, bool, int]:
    """The slot or bound that holds a rank, and the rank's place there."""
    for slot, at_bound, count in bins:
        if rank < count:
            return slot, at_bound, rank
        rank -= count
    raise ValueError("the values changed while their quantiles were sought")


def _placed(values: DataFrame, bounds: dict[Key, list[float]], slots: dict[Key, list[int]]) -> DataFrame:
    """Each value with its ``slot``, the number of bounds below it, and whether it equals the next."""
    kind = values.schema["group"].dataType.simpleString()
    table = values.sparkSession.createDataFrame(
        [(*key, bounds[key], slots.get(key, [])) for key in bounds],
        f"_group {kind}, _name string, bounds array<double>, slots array<int>")
    below = sum((F.when(F.get("bounds", F.lit(k)) < F.col("value"), 1).otherwise(0)
                 for k in range(max(map(len, bounds.values())))), F.lit(0))
    # The table has a row for each group and column, whose number the driver already holds.
    return (values.join(F.broadcast(table), F.col("group").eqNullSafe(F.col("_group")) & (F.col("name") == F.col("_name")))
            .select("group", "name", "value", "slots", below.alias("slot"),
                    F.array_contains("bounds", F.col("value")).alias("at_bound")))


def _count_bins(values: DataFrame, bounds: dict[Key, list[float]]) -> dict[Key, list[tuple[int, bool, int]]]:
    """How many values lie in each slot and at the bound after it, in order."""
    rows = _placed(values, bounds, {}).groupBy("group", "name", "slot", "at_bound").count().collect()
    bins: dict[Key, list[tuple[int, bool, int]]] = {key: [] for key in bounds}
    for r in sorted(rows, key=lambda r: (r["slot"], r["at_bound"])):
        bins[r["group"], r["name"]].append((r["slot"], r["at_bound"], r["count"]))
    return bins


def _inside(values: DataFrame, bounds: dict[Key, list[float]], wanted: list[tuple[Key, int]],
            aggregate: F.Column) -> dict[tuple[Key, int], list[float]]:
    """``aggregate`` over the values of each wanted slot."""
    if not wanted:
        return {}
    slots: dict[Key, list[int]] = {}
    for key, slot in wanted:
        slots.setdefault(key, []).append(slot)
    rows = (_placed(values, {key: bounds[key] for key in slots}, slots)
            .where(~F.col("at_bound") & F.array_contains("slots", F.col("slot")))
            .groupBy("group", "name", "slot").agg(aggregate.alias("found")).collect())
    return {((r["group"], r["name"]), r["slot"]): r["found"] for r in rows}
