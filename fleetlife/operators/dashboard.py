"""Datasets behind the dashboard's visuals, and a refresh of its model."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlife.config import DEFAULT_CONFIG, FleetConfig
from fleetlife.functions.columns import life_bucket
from fleetlife.operators import measures, reports, views
from fleetlife.operators.labels import min_max, normalized
from fleetlife.operators.pipeline import engine_summary, with_engine_summary
from fleetlife.plans.joins import keep_engines
from fleetlife.plans.quantiles import exact_quantiles
from fleetlife.session import cut_lineage


def fleet_health_over_life(readings: DataFrame, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean reading health per five-percent bucket of elapsed life."""
    return (readings.groupBy(life_bucket("cycle_pct", config.life_buckets).alias("life_pct_bucket"))
            .agg(F.avg("health_index").alias("fleet_health_score"))
            .orderBy("life_pct_bucket"))


def engine_risk_scatter(summary: DataFrame) -> DataFrame:
    """Per engine: total RUL against final health, with the failure stage."""
    return summary.select("engine_id", "total_rul", "final_health", "failure_stage")


def _default_engine(df: DataFrame, engine_id):
    if engine_id is not None:
        return engine_id
    return df.agg(F.min("engine_id")).first()[0]


def engine_health_trend(readings: DataFrame, engine_id: int | None = None,
                        config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """One engine's health by cycle with the alert line (smallest id by default)."""
    e = _default_engine(readings, engine_id)
    return (readings.filter(F.col("engine_id") == F.lit(e))
            .select("cycle", "health_index", F.lit(config.alert_line).alias("alert_line"))
            .orderBy("cycle"))


def sensor_series(readings: DataFrame, engine_id: int | None = None,
                  config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Long form: one row per reading and informative sensor, nulls kept."""
    df = readings if engine_id is None else readings.filter(F.col("engine_id") == F.lit(engine_id))
    pairs = F.array(*[F.struct(F.lit(c).alias("sensor"), F.col(c).cast("double").alias("value"))
                      for c in config.informative])
    return df.select("engine_id", "cycle", "cycle_pct", "rul_capped", "health_stage", F.inline(pairs))


def anomaly_timeline(log: DataFrame, readings: DataFrame, engine_id: int | None = None) -> DataFrame:
    """One engine's logged anomalies in cycle order.

    By default the smallest engine id of ``readings`` that has a row in the log: engines that
    only the log knows are retired and not shown.
    """
    e = _default_engine(keep_engines(log, readings), engine_id)
    return (log.filter(F.col("engine_id") == F.lit(e))
            .select("cycle", "anomaly_type", "severity")
            .orderBy("cycle", "anomaly_type"))


def sensor_heatmap(readings: DataFrame, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Engine by sensor matrix of mean min-max normalised values (not inverted)."""
    cols = list(config.informative)
    bounds = min_max(readings, cols)
    means = []
    for c in cols:
        lo, hi = bounds[c]
        expr = F.lit(None).cast("double") if lo is None else normalized(c, float(lo), float(hi))
        means.append(F.avg(expr).alias(c))
    return readings.groupBy("engine_id").agg(*means)


def sensor_boxplot(readings: DataFrame, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per health stage and informative sensor: count, extremes and interpolated
    quartiles of the non-null values."""
    kind = readings.schema["health_stage"].dataType.simpleString()
    found = exact_quantiles(readings, config.informative, [0.0, 0.25, 0.5, 0.75, 1.0], by="health_stage")
    quantiles = readings.sparkSession.createDataFrame(
        [(*key, *values) for key, values in found.items()],
        f"_stage {kind}, _sensor string, min_val double, q1 double, median double, q3 double, max_val double")
    counts = readings.groupBy("health_stage").agg(*[F.count(c).alias(c) for c in config.informative])
    long = counts.unpivot(["health_stage"], list(config.informative), "sensor", "n")
    return (long.join(quantiles, F.col("health_stage").eqNullSafe(F.col("_stage")) & (F.col("sensor") == F.col("_sensor")))
            .select("health_stage", "sensor", "n", "min_val", "q1", "median", "q3", "max_val"))


def maintenance_urgency(queue: DataFrame) -> DataFrame:
    """Engines in each maintenance window of the queue."""
    return queue.groupBy("maintenance_window").agg(F.count(F.lit(1)).cast("long").alias("engine_count"))


def stage_share_over_life(readings: DataFrame, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Share of engines in each stage per life bucket; an engine's state in a bucket
    is the stage of its latest reading there (alphabetically smallest on ties)."""
    bucket = life_bucket("cycle_pct", config.life_buckets).alias("life_pct_bucket")
    state = (readings.groupBy("engine_id", bucket)
             .agg(F.min(F.struct((-F.col("cycle")).alias("c"), F.col("health_stage").alias("s")))["s"]
                  .alias("health_stage")))
    counts = state.groupBy("life_pct_bucket", "health_stage").agg(
        F.count(F.lit(1)).cast("long").alias("engine_count"))
    in_bucket = F.sum("engine_count").over(Window.partitionBy("life_pct_bucket"))
    return counts.select("life_pct_bucket", "health_stage", "engine_count",
                         (F.lit(100.0) * F.col("engine_count") / in_bucket).alias("pct"))


def engines_nearing_failure(readings: DataFrame, summary: DataFrame, threshold: int = 50) -> DataFrame:
    """Engines with any reading below ``threshold`` capped RUL, by final health
    descending (nulls last), then id."""
    near = readings.filter(F.col("rul_capped") < threshold).select("engine_id").distinct()
    return (summary.join(near, "engine_id", "left_semi")
            .select("engine_id", "total_rul", "final_health", "failure_stage")
            .orderBy(F.desc_nulls_last("final_health"), "engine_id"))


def dashboard_visuals(readings: DataFrame, log: DataFrame, config: FleetConfig = DEFAULT_CONFIG,
                      summary: DataFrame | None = None) -> dict[tuple[str, str], DataFrame]:
    """The rows behind every visual, by page and name; cards are single numbers.

    ``summary`` is the engine dimension, that of ``readings`` by default.  The deep-dive page
    shows the smallest engine id of the readings.
    """
    summary = engine_summary(readings) if summary is None else summary
    sel = measures.select_fleet(readings, summary, config=config)
    engine = readings.agg(F.min("engine_id")).first()[0]
    one = measures.select_fleet(readings.where(F.col("engine_id") == F.lit(engine)), summary, config=config)
    queue = views.maintenance_queue(summary, log, config)
    pages = {
        "Fleet Overview": {
            "total_engines": measures.total_engines(sel), "critical_engines": measures.critical_engines(sel),
            "fleet_health_score": measures.fleet_health_score(sel), "avg_rul": measures.avg_rul(sel, ()),
            "stage_distribution": reports.stage_distribution(readings),
            "fleet_health_over_life": fleet_health_over_life(readings, config),
            "avg_rul_by_regime": measures.avg_rul(sel), "engine_risk_scatter": engine_risk_scatter(summary)},
        "Engine Deep Dive": {
            "avg_rul": measures.avg_rul(one, ()), "cycles_to_critical": measures.cycles_to_critical(one, ()),
            "engine_health_trend": engine_health_trend(readings, engine, config),
            "sensor_series": sensor_series(one.facts, config=config),
            "anomaly_timeline": log.where(F.col("engine_id") == F.lit(engine)),
            "sensor_rul_correlation": reports.sensor_rul_correlation(readings, config)},
        "Sensor Analytics": {
            "sensor_series": sensor_series(readings, config=config), "sensor_heatmap": sensor_heatmap(readings, config),
            "sensor_boxplot": sensor_boxplot(readings, config)},
        "Maintenance Scheduling": {
            "maintenance_queue": queue, "maintenance_urgency": maintenance_urgency(queue),
            "stage_share_over_life": stage_share_over_life(readings, config),
            "engines_nearing_failure": engines_nearing_failure(readings, summary)},
    }
    return {(page, visual): rows for page, found in pages.items() for visual, rows in found.items()}


CARDS = {("Fleet Overview", v) for v in ("total_engines", "critical_engines", "fleet_health_score", "avg_rul")} | {
    ("Engine Deep Dive", v) for v in ("avg_rul", "cycles_to_critical")}


@dataclass(frozen=True)
class Slicers:
    """What a report page is narrowed to: allowed values by column.

    ``engines`` has columns of the engine summary and keeps the readings and logged events of
    the engines that match; ``readings`` narrows only the readings.
    """

    engines: Mapping[str, Sequence] = field(default_factory=dict)
    readings: Mapping[str, Sequence] = field(default_factory=dict)


def _one_of(df: DataFrame, allowed: Mapping[str, Sequence]) -> DataFrame:
    for column, values in allowed.items():
        df = df.where(F.col(column).isin(list(values)))
    return df


def refresh_dashboard_model(readings: DataFrame, log: DataFrame, slicers: dict[str, Slicers | str | None] | None = None,
                            config: FleetConfig = DEFAULT_CONFIG, out_dir: str | None = None) -> DataFrame:
    """Evaluate every visual of the four pages, and all measures, under each slicer state.

    ``slicers`` names the states: None keeps all rows, a regime stands for the engines with that
    primary regime.  Returns ``(slicer, page, visual, row_count, value)``: cards have their number
    as value, other visuals the number of their rows.

    With ``out_dir``, the rows of each visual are written to ``{slicer}/{page}/{visual}`` there and
    all measures of the fleet and of each engine to ``{slicer}/measures``.  Each state's readings
    are written once and then read by all its visuals.
    """
    slicers = {"none": None, "mid_lo": "mid_lo"} if slicers is None else slicers
    results = []
    for name, chosen in slicers.items():
        if isinstance(chosen, str):
            chosen = Slicers({"primary_regime": [chosen]})
        own, events, summary = readings, log, engine_summary(readings)
        if chosen and chosen.engines:
            summary = cut_lineage(_one_of(summary, chosen.engines))
            own, events = keep_engines(readings, summary), keep_engines(log, summary)
        if chosen:
            own = cut_lineage(_one_of(own, chosen.readings))
        if out_dir:
            _written(measures.measures_by_grouping(measures.select_fleet(own, summary, config=config), (None, "engine_id")),
                     os.path.join(out_dir, name, "measures"))
        for (page, visual), rows in dashboard_visuals(own, events, config, summary).items():
            if out_dir:
                rows = _written(rows, os.path.join(out_dir, name, page.replace(" ", "_").lower(), visual))
            if (page, visual) in CARDS:
                count, value = F.lit(1).cast("long"), F.max(F.col(rows.columns[0]).cast("double"))
            else:
                count, value = F.count(F.lit(1)), F.lit(None).cast("double")
            results.append(rows.agg(count.alias("row_count"), value.alias("value")).select(
                F.lit(name).alias("slicer"), F.lit(page).alias("page"), F.lit(visual).alias("visual"),
                "row_count", "value"))
    return reduce(DataFrame.unionByName, results)


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


# Reference SQL (DuckDB) of the dashboard datasets over the staged readings.
FLEET_HEALTH_OVER_LIFE_SQL = """
SELECT round(cycle_pct * 20) / 20 AS life_pct_bucket, avg(health_index) AS fleet_health_score
FROM reporting_readings GROUP BY 1
"""

ENGINE_RISK_SCATTER_SQL = with_engine_summary(
    " SELECT engine_id, total_rul, final_health, failure_stage FROM es")

ENGINE_HEALTH_TREND_SQL = """
SELECT cycle, health_index, 0.60 AS alert_line FROM reporting_readings
WHERE engine_id = (SELECT min(engine_id) FROM reporting_readings) ORDER BY cycle
"""

ANOMALY_TIMELINE_SQL = """
SELECT cycle, anomaly_type, severity FROM anomaly_history
WHERE engine_id = (SELECT min(engine_id) FROM anomaly_history JOIN reporting_readings USING (engine_id))
ORDER BY cycle, anomaly_type
"""

SENSOR_SERIES_SQL = " UNION ALL ".join(
    f"SELECT engine_id, cycle, cycle_pct, rul_capped, health_stage, '{c}' AS sensor, "
    f"CAST({c} AS DOUBLE) AS value FROM reporting_readings" for c in DEFAULT_CONFIG.informative)

SENSOR_HEATMAP_SQL = "WITH b AS (SELECT " + ", ".join(
    f"min({c}) AS lo_{c}, CASE WHEN max({c}) = min({c}) THEN 1 ELSE max({c}) - min({c}) END AS sp_{c}"
    for c in DEFAULT_CONFIG.informative) + " FROM reporting_readings) SELECT engine_id, " + ", ".join(
    f"avg(({c} - lo_{c}) / sp_{c}) AS {c}" for c in DEFAULT_CONFIG.informative
) + " FROM reporting_readings, b GROUP BY engine_id"

SENSOR_BOXPLOT_SQL = "WITH l AS (" + " UNION ALL ".join(
    f"SELECT health_stage, '{c}' AS sensor, {c} AS value FROM reporting_readings WHERE {c} IS NOT NULL"
    for c in DEFAULT_CONFIG.informative) + """)
SELECT health_stage, sensor, CAST(count(*) AS BIGINT) AS n, min(value) AS min_val,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max_val
FROM l GROUP BY health_stage, sensor
"""

STAGE_SHARE_OVER_LIFE_SQL = """
WITH s AS (
    SELECT engine_id, round(cycle_pct * 20) / 20 AS life_pct_bucket,
           max(cycle) AS mc
    FROM reporting_readings GROUP BY 1, 2),
st AS (
    SELECT r.engine_id, round(r.cycle_pct * 20) / 20 AS life_pct_bucket, min(r.health_stage) AS health_stage
    FROM reporting_readings r JOIN s ON r.engine_id = s.engine_id
     AND round(r.cycle_pct * 20) / 20 = s.life_pct_bucket AND r.cycle = s.mc
    GROUP BY 1, 2),
c AS (SELECT life_pct_bucket, health_stage, count(*) AS engine_count FROM st GROUP BY 1, 2)
SELECT life_pct_bucket, health_stage, CAST(engine_count AS BIGINT) AS engine_count,
       100.0 * engine_count / sum(engine_count) OVER (PARTITION BY life_pct_bucket) AS pct
FROM c
"""

ENGINES_NEARING_FAILURE_SQL = with_engine_summary("""
SELECT engine_id, total_rul, final_health, failure_stage FROM es
WHERE engine_id IN (SELECT engine_id FROM reporting_readings WHERE rul_capped < 50)
ORDER BY final_health DESC NULLS LAST, engine_id
""")
