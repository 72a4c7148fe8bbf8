"""Dashboard measures as grouped aggregates under a slicer selection.

A :class:`Selection` keeps the facts (readings), the engine dimension and the
slicers per column.  Dimension slicers narrow the facts through the engines they
keep; fact slicers narrow only the facts.  A measure that overrides a column (a
fixed predicate on it) drops any slicer on that column first.  ``by`` lists the
grouping columns; empty means one overall value.  A column that only the facts have
narrows the facts of each group, while the dimension stays whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.config import DEFAULT_CONFIG, FleetConfig
from fleetlife.plans.joins import join_groups, keep_engines
from fleetlife.operators.pipeline import with_engine_summary
from fleetlife.session import cut_lineage


@dataclass(frozen=True)
class Selection:
    """Facts, dimension and slicers (column -> allowed values)."""

    facts: DataFrame
    dim: DataFrame
    dim_filters: dict = field(default_factory=dict)
    fact_filters: dict = field(default_factory=dict)
    config: FleetConfig = DEFAULT_CONFIG

    def without(self, *columns: str) -> "Selection":
        """The same selection with the slicers on ``columns`` removed."""
        return replace(self,
                       dim_filters={k: v for k, v in self.dim_filters.items() if k not in columns},
                       fact_filters={k: v for k, v in self.fact_filters.items() if k not in columns})

    def dimension(self) -> DataFrame:
        out = self.dim
        for c, values in self.dim_filters.items():
            out = out.filter(F.col(c).isin(list(values)))
        return out

    def selected_facts(self) -> DataFrame:
        out = self.facts
        for c, values in self.fact_filters.items():
            out = out.filter(F.col(c).isin(list(values)))
        if self.dim_filters:
            out = keep_engines(out, self.dimension())
        return out


def select_fleet(readings: DataFrame, summary: DataFrame, dim_filters: dict | None = None,
                 fact_filters: dict | None = None, config: FleetConfig = DEFAULT_CONFIG) -> Selection:
    """Apply dashboard slicers, keeping each one separately."""
    return Selection(readings, summary, dict(dim_filters or {}), dict(fact_filters or {}), config)


def apply_role_filter(readings: DataFrame, summary: DataFrame, regime: str = "mid_lo",
                      config: FleetConfig = DEFAULT_CONFIG) -> Selection:
    """Restrict dimension and facts to engines of one primary regime, before any
    measure (including those that ignore slicers).  A row filter, not access control."""
    dim = summary.filter(F.col("primary_regime") == regime)
    facts = keep_engines(readings, dim)
    return Selection(facts, dim, config=config)


def _group(df: DataFrame, by: Sequence[str]):
    return df.groupBy(*by) if by else df.groupBy()


def _of_dimension(sel: Selection, by: Sequence[str], value, all_engines: bool = False) -> DataFrame:
    """An aggregate over the dimension for each group of the selected facts."""
    shared = [c for c in by if c in sel.dim.columns]
    found = _group(sel.dim if all_engines else sel.dimension(), shared).agg(value)
    if list(by) == shared:
        return found
    groups = sel.selected_facts().select(*by).distinct()
    if shared:
        return join_groups(groups, found, shared)
    return groups.withColumn(found.columns[0], F.lit(found.first()[0]))


def total_engines(sel: Selection, by: Sequence[str] = ()) -> DataFrame:
    """Distinct engines in the selected dimension; fact slicers never change it."""
    return _of_dimension(sel, by, F.count_distinct("engine_id").cast("long").alias("total_engines"))


def avg_rul(sel: Selection, by: Sequence[str] = ("op_regime",)) -> DataFrame:
    """Mean capped RUL of the selected readings."""
    return _group(sel.selected_facts(), by).agg(F.avg("rul_capped").alias("avg_rul"))


def _engines_where(sel: Selection, by, cond, name) -> DataFrame:
    return _group(sel.selected_facts(), by).agg(
        F.count_distinct(F.when(cond, F.col("engine_id"))).cast("long").alias(name))


def critical_engines(sel: Selection, by: Sequence[str] = ()) -> DataFrame:
    """Distinct engines with any Critical reading; overrides stage slicers."""
    s = sel.without("health_stage")
    return _engines_where(s, [b for b in by if b != "health_stage"],
                          F.col("health_stage") == "Critical", "critical_engines")


def fleet_health_score(sel: Selection, by: Sequence[str] = ()) -> DataFrame:
    """Mean health over readings (not the mean of engine means)."""
    return _group(sel.selected_facts(), by).agg(F.avg("health_index").alias("fleet_health_score"))


def engines_at_risk(sel: Selection, by: Sequence[str] = ()) -> DataFrame:
    """Distinct engines with any reading whose health is above the at-risk level."""
    s = sel.without("health_index")
    return _engines_where(s, [b for b in by if b != "health_index"],
                          F.col("health_index") > F.lit(sel.config.at_risk_health), "engines_at_risk")


def fleet_risk_pct(sel: Selection, by: Sequence[str] = ()) -> DataFrame:
    """Critical-or-Severe engines over total engines, as a fraction; 0 on an empty fleet."""
    s = sel.without("health_stage")
    by = [b for b in by if b != "health_stage"]
    risky = _engines_where(s, by, F.col("health_stage").isin("Critical", "Severe"), "_risky")
    share = F.try_divide(F.col("_risky").cast("double"), F.col("total_engines").cast("double"))
    return join_groups(risky, total_engines(s, by), by).select(
        *by, F.coalesce(share, F.lit(0.0)).alias("fleet_risk_pct"))


def _health_by_cycle(facts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group and cycle: sum and count of non-null health."""
    return facts.groupBy(*by, "cycle").agg(
        F.sum("health_index").alias("_sum"), F.count("health_index").alias("_n"))


def latest_degradation_rate(sel: Selection, by: Sequence[str] = ("engine_id",)) -> DataFrame:
    """Mean health at the group's last selected cycle minus mean health exactly ``lag``
    cycles before; null when that cycle has no health.  A null current counts as 0.

    The two cycles are read without any slicer on ``cycle``.  Works on a per-(group, cycle)
    table and joins on (group, cycle), a key with no hot value.
    """
    by, lag = list(by), sel.config.degradation_lag
    last = _group(sel.selected_facts(), by).agg(F.max("cycle").alias("cycle"))
    mean = F.try_divide(F.col("_sum"), F.col("_n").cast("double"))
    means = _health_by_cycle(sel.without("cycle").selected_facts(), by)
    now = join_groups(last, means.select(*by, "cycle", mean.alias("_now")), [*by, "cycle"])
    then = means.select(*by, (F.col("cycle") + lag).alias("cycle"), mean.alias("_then"))
    return join_groups(now, then, [*by, "cycle"]).select(
        *by, (F.coalesce("_now", F.lit(0.0)) - F.col("_then")).alias("latest_degradation_rate"))


def cycles_to_critical(sel: Selection, by: Sequence[str] = ("engine_id",)) -> DataFrame:
    """The dashboard's level-based projection: ``floor((0.75 - H) / (m / 20))``.

    ``H`` is the group's greatest health and ``m`` the mean health of its greatest engine id
    over the last ``lookback`` + 1 cycles of the group.  Null unless ``m > 0`` and
    ``H < 0.75``.  Not a real forecast: ``m`` is a level, not a rate.
    """
    by, cfg, facts = list(by), sel.config, sel.selected_facts()
    top = _group(facts, by).agg(F.max("cycle").alias("_last"), F.max("health_index").alias("_H"),
                                F.max("engine_id").alias("_engine"))
    recent = top.select(*by, F.col("_engine").alias("_id"), F.explode(F.sequence(
        F.col("_last") - cfg.projection_lookback, F.col("_last"))).alias("cycle"))
    # Renamed, so that grouping by engine does not name a column twice.
    cycles = _health_by_cycle(facts.withColumn("_id", F.col("engine_id")), [*by, "_id"])
    level = _group(join_groups(recent, cycles, [*by, "_id", "cycle"]), by).agg(
        F.try_divide(F.sum("_sum"), F.sum("_n").cast("double")).alias("_m"))
    ready = (F.col("_m") > 0) & (F.col("_H") < cfg.projection_health)
    steps = F.floor((F.lit(cfg.projection_health) - F.col("_H")) / (F.col("_m") / float(cfg.projection_lookback)))
    return join_groups(top, level, by).select(
        *by, F.when(ready, steps).cast("long").alias("cycles_to_critical"))


# Colour code of each health stage for conditional formatting; other values grey.
STAGE_COLORS = {
    "Critical": "#ef4444",
    "Severe": "#f97316",
    "Moderate": "#f59e0b",
    "Early": "#84cc16",
    "Healthy": "#22c55e",
}
DEFAULT_COLOR = "#94a3b8"


def health_stage_color(sel: Selection, by: Sequence[str] = ("engine_id",)) -> DataFrame:
    """Colour of the group's alphabetically greatest stage."""
    stage = F.col("stage")
    color = None
    for name, code in STAGE_COLORS.items():
        color = F.when(stage == name, code) if color is None else color.when(stage == name, code)
    return (_group(sel.selected_facts(), by).agg(F.max("health_stage").alias("stage"))
            .select(*by, "stage", color.otherwise(DEFAULT_COLOR).alias("color")))


def rul_vs_fleet_avg(sel: Selection, by: Sequence[str] = ("engine_id",)) -> DataFrame:
    """The group's greatest total RUL minus the mean over the whole dimension,
    which ignores every slicer (but not the role filter)."""
    fleet = sel.dim.agg(F.avg("total_rul")).first()[0]
    return _of_dimension(sel, by, F.max("total_rul").alias("_t")).select(
        *by, (F.col("_t") - F.lit(fleet).cast("double")).alias("rul_vs_fleet_avg"))


def life_elapsed_pct(sel: Selection, by: Sequence[str] = ("engine_id",)) -> DataFrame:
    """``100 * max(fact cycle) / max(max_cycle)`` per group; 0 when the divisor is
    0 or missing.  Facts and dimension are aggregated apart, then joined."""
    facts = _group(sel.selected_facts(), by).agg(F.max("cycle").alias("_c"))
    dim = _of_dimension(sel, by, F.max("max_cycle").alias("_m"))
    pct = F.coalesce(F.try_divide(F.lit(100.0) * F.col("_c"), F.col("_m").cast("double")), F.lit(0.0))
    return join_groups(facts, dim, by).select(*by, pct.alias("life_elapsed_pct"))


# The measures of a report, each with one value column for each group.
MEASURES = (total_engines, avg_rul, critical_engines, fleet_health_score, engines_at_risk, fleet_risk_pct,
            latest_degradation_rate, cycles_to_critical, health_stage_color, rul_vs_fleet_avg, life_elapsed_pct)


# These follow single cycles and need the readings themselves.
BY_CYCLE = (latest_degradation_rate, cycles_to_critical)


def condense(sel: Selection, groupings: Sequence[str | None]) -> Selection:
    """The selection with its facts added up for each engine, stage, group and slicer value.

    ``cycle`` and ``health_index`` become the greatest of their rows, which is all that counts
    of engines and greatest values ask for; sums and counts give the means.  The facts are read
    once and written in this form, so each further measure reads a small table.
    """
    keys = list(dict.fromkeys(["engine_id", "health_stage", *filter(None, groupings), *sel.fact_filters]))
    greatest = [F.max(c).alias(c) for c in ("cycle", "health_index") if c not in keys]
    return replace(sel, facts=cut_lineage(sel.facts.groupBy(*keys).agg(
        *greatest, F.count(F.lit(1)).alias("_rows"),
        F.sum("rul_capped").alias("_rul"), F.count("rul_capped").alias("_rul_rows"),
        F.sum("health_index").alias("_health"), F.count("health_index").alias("_health_rows"))))


def measures_by_grouping(sel: Selection, groupings: Sequence[str | None] = (None, "engine_id", "op_regime"),
                         ) -> DataFrame:
    """All measures for the whole selection (None) and for each value of the given columns.

    ``grouping`` is ``fleet`` or the column's name, ``group_value`` the value as text.
    """
    def mean(total: str, rows: str) -> Column:
        return F.try_divide(F.sum(total).cast("double"), F.sum(rows).cast("double"))

    sel = replace(sel, dim=cut_lineage(sel.dim))
    small, tables = condense(sel, groupings), []
    for column in groupings:
        by = [column] if column else []
        found = _group(small.selected_facts(), by).agg(
            F.sum("_rows").alias("_rows"), mean("_rul", "_rul_rows").alias("avg_rul"),
            mean("_health", "_health_rows").alias("fleet_health_score"))
        for measure in MEASURES:
            if measure in (avg_rul, fleet_health_score):
                continue
            values = measure(sel if measure in BY_CYCLE else small, by)
            if measure is health_stage_color:
                values = values.select(*by, F.col("color").alias("health_stage_color"))
            found = join_groups(found, values, by)
        value = F.col(column).cast("string") if column else F.lit(None).cast("string")
        tables.append(found.select(F.lit(column or "fleet").alias("grouping"), value.alias("group_value"),
                                   *[m.__name__ for m in MEASURES]))
    return reduce(DataFrame.unionByName, tables)


# Reference SQL (DuckDB) of each measure with no slicer set: the staged readings
# are the facts and the engine summary (CTE ``es``) is the dimension.
TOTAL_ENGINES_SQL = with_engine_summary(
    " SELECT CAST(count(DISTINCT engine_id) AS BIGINT) AS total_engines FROM es")

AVG_RUL_SQL = "SELECT op_regime, avg(rul_capped) AS avg_rul FROM reporting_readings GROUP BY op_regime"

CRITICAL_ENGINES_SQL = """
SELECT CAST(count(DISTINCT engine_id) FILTER (WHERE health_stage = 'Critical') AS BIGINT) AS critical_engines
FROM reporting_readings
"""

FLEET_HEALTH_SCORE_SQL = "SELECT avg(health_index) AS fleet_health_score FROM reporting_readings"

ENGINES_AT_RISK_SQL = """
SELECT CAST(count(DISTINCT engine_id) FILTER (WHERE health_index > 0.50) AS BIGINT) AS engines_at_risk
FROM reporting_readings
"""

FLEET_RISK_PCT_SQL = with_engine_summary("""
, r AS (SELECT count(DISTINCT engine_id) FILTER (WHERE health_stage IN ('Critical', 'Severe')) AS n
        FROM reporting_readings),
t AS (SELECT count(DISTINCT engine_id) AS n FROM es)
SELECT CASE WHEN t.n = 0 THEN 0.0 ELSE CAST(r.n AS DOUBLE) / t.n END AS fleet_risk_pct FROM r, t
""")

LATEST_DEGRADATION_RATE_SQL = """
WITH c AS (SELECT engine_id, cycle, avg(health_index) AS h FROM reporting_readings GROUP BY engine_id, cycle),
l AS (SELECT engine_id, max(cycle) AS mc FROM reporting_readings GROUP BY engine_id)
SELECT l.engine_id, coalesce(now.h, 0) - prev.h AS latest_degradation_rate
FROM l LEFT JOIN c now ON now.engine_id = l.engine_id AND now.cycle = l.mc
LEFT JOIN c prev ON prev.engine_id = l.engine_id AND prev.cycle = l.mc - 10
"""

CYCLES_TO_CRITICAL_SQL = """
WITH e AS (SELECT engine_id, max(cycle) AS mc, max(health_index) AS hmax FROM reporting_readings GROUP BY engine_id),
m AS (SELECT r.engine_id, avg(r.health_index) AS m FROM reporting_readings r JOIN e USING (engine_id)
      WHERE r.cycle >= e.mc - 20 GROUP BY r.engine_id)
SELECT e.engine_id,
       CAST(CASE WHEN m.m > 0 AND e.hmax < 0.75 THEN floor((0.75 - e.hmax) / (m.m / 20)) END AS BIGINT)
           AS cycles_to_critical
FROM e LEFT JOIN m USING (engine_id)
"""

HEALTH_STAGE_COLOR_SQL = """
SELECT engine_id, max(health_stage) AS stage,
       CASE max(health_stage) WHEN 'Critical' THEN '#ef4444' WHEN 'Severe' THEN '#f97316'
            WHEN 'Moderate' THEN '#f59e0b' WHEN 'Early' THEN '#84cc16' WHEN 'Healthy' THEN '#22c55e'
            ELSE '#94a3b8' END AS color
FROM reporting_readings GROUP BY engine_id
"""

RUL_VS_FLEET_AVG_SQL = with_engine_summary("""
SELECT engine_id, total_rul - (SELECT avg(total_rul) FROM es) AS rul_vs_fleet_avg FROM es
""")

LIFE_ELAPSED_PCT_SQL = with_engine_summary("""
, f AS (SELECT engine_id, max(cycle) AS c FROM reporting_readings GROUP BY engine_id)
SELECT f.engine_id, CASE WHEN es.max_cycle IS NULL OR es.max_cycle = 0 THEN 0.0
                         ELSE 100.0 * f.c / es.max_cycle END AS life_elapsed_pct
FROM f LEFT JOIN es USING (engine_id)
""")

SELECT_FLEET_SQL = with_engine_summary("""
SELECT r.* FROM reporting_readings r
WHERE r.engine_id IN (SELECT engine_id FROM es WHERE primary_regime = 'mid_lo')
  AND r.health_stage IN ('Critical', 'Severe')
""")

APPLY_ROLE_FILTER_SQL = with_engine_summary("""
SELECT r.* FROM reporting_readings r
WHERE r.engine_id IN (SELECT engine_id FROM es WHERE primary_regime = 'mid_lo')
""")
