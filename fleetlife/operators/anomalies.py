"""Anomaly rules over staged readings and the append-only anomaly log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.config import DEFAULT_CONFIG, FleetConfig
from fleetlife.plans.numbering import number_rows

EVENT_COLUMNS = ("engine_id", "cycle", "anomaly_type", "severity", "detail")
CRITICAL_DETAIL = "Engine RUL below 25 cycles — immediate maintenance required"


def detect_rapid_degradation(readings: DataFrame, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Readings whose health rose by more than the warning step since the engine's
    reading exactly ``rapid_lag`` cycles earlier.

    An equi-join on ``(engine_id, cycle)`` against the same readings shifted by the
    lag: the key has no hot value, repeated rows pair up, and a missing cycle
    yields nothing.
    """
    h = F.col("health_index")
    base = readings.filter(h.isNotNull() & F.col("engine_id").isNotNull() & F.col("cycle").isNotNull())
    curr = base.select("engine_id", "cycle", h.alias("_now"))
    prev = base.select("engine_id", (F.col("cycle") + F.lit(config.rapid_lag)).alias("cycle"),
                       h.alias("_then"))
    rise = F.col("_now") - F.col("_then")
    pct = F.round(rise * F.lit(100.0), 1)
    return (curr.join(prev, ["engine_id", "cycle"])
            .filter(rise > F.lit(config.rapid_warn))
            .select("engine_id", "cycle",
                    F.lit("RAPID_DEGRADATION").alias("anomaly_type"),
                    F.when(rise > F.lit(config.rapid_crit), "CRITICAL").otherwise("WARNING").alias("severity"),
                    F.format_string(f"Health index rose %.1f%% within {config.rapid_lag} cycles", pct)
                    .alias("detail")))


def _covered(log: DataFrame) -> DataFrame:
    """Per engine, the earliest cycle the log already flags as critical RUL."""
    return (log.filter((F.col("anomaly_type") == "CRITICAL_RUL") & F.col("engine_id").isNotNull()
                       & F.col("cycle").isNotNull())
            .groupBy("engine_id").agg(F.min("cycle").alias("_covered_from")))


def detect_critical_rul(readings: DataFrame, log: DataFrame | None = None,
                        config: FleetConfig = DEFAULT_CONFIG, first_only: bool = False) -> DataFrame:
    """Readings with capped RUL below the critical threshold that the log does not
    cover at the same or an earlier cycle; judged against the log as given.

    Only the last cycles of an engine fall below the threshold, so the candidates
    are few per engine and the anti-join has no hot key.
    """
    cand = readings.filter(F.col("rul_capped") < F.lit(config.critical_rul)).select("engine_id", "cycle")
    if log is not None:
        cov = _covered(log)
        cand = cand.join(cov, (cand["engine_id"] == cov["engine_id"])
                         & (cov["_covered_from"] <= cand["cycle"]), "left_anti")
    if first_only:
        cand = cand.groupBy("engine_id").agg(F.min("cycle").alias("cycle"))
    return cand.select("engine_id", "cycle", F.lit("CRITICAL_RUL").alias("anomaly_type"),
                       F.lit("CRITICAL").alias("severity"), F.lit(CRITICAL_DETAIL).alias("detail"))


def detect_critical_rul_first(readings: DataFrame, log: DataFrame | None = None,
                              config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Only each engine's first uncovered reading in the critical zone."""
    return detect_critical_rul(readings, log, config, first_only=True)


def new_events(readings: DataFrame, log: DataFrame, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """This run's events: rapid degradation, then critical RUL judged against the
    log as it stood before the run."""
    rapid = detect_rapid_degradation(readings, config).withColumn("_rule", F.lit(0))
    critical = detect_critical_rul(readings, log, config).withColumn("_rule", F.lit(1))
    return rapid.unionByName(critical)


def assign_ids(events: DataFrame, log: DataFrame, detected_at: dt.datetime | None = None) -> DataFrame:
    """Give events ids after the log's largest id, in a stable order, and a
    detection time (the call time unless given)."""
    top = log.agg(F.max("anomaly_id")).first()[0]
    start = (int(top) + 1) if top is not None else 1
    when = detected_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    cols = list(EVENT_COLUMNS)
    order = ["_rule"] + cols if "_rule" in events.columns else cols
    numbered = number_rows(events, order, start=start, name="anomaly_id")
    return numbered.select("anomaly_id", *cols,
                           F.lit(when).cast("timestamp").alias("detected_at"))


def populate_anomaly_log(readings: DataFrame, log: DataFrame, config: FleetConfig = DEFAULT_CONFIG,
                         detected_at: dt.datetime | None = None) -> DataFrame:
    """The rows this run appends to the anomaly log, with ids and detection time."""
    return assign_ids(new_events(readings, log, config), log, detected_at).select(
        "anomaly_id", "engine_id", "cycle", "anomaly_type", "severity", "detail", "detected_at")


# Reference SQL (DuckDB) of the two anomaly rules.
RAPID_DEGRADATION_SQL = """
SELECT c.engine_id, c.cycle, 'RAPID_DEGRADATION' AS anomaly_type,
       CASE WHEN c.health_index - p.health_index > 0.20 THEN 'CRITICAL' ELSE 'WARNING' END AS severity,
       'Health index rose ' || printf('%.1f', round((c.health_index - p.health_index) * 100, 1))
           || '% within 5 cycles' AS detail
FROM reporting_readings c JOIN reporting_readings p
  ON c.engine_id = p.engine_id AND c.cycle = p.cycle + 5
WHERE c.health_index IS NOT NULL AND p.health_index IS NOT NULL
  AND c.health_index - p.health_index > 0.10
"""

CRITICAL_RUL_SQL = """
SELECT r.engine_id, r.cycle, 'CRITICAL_RUL' AS anomaly_type, 'CRITICAL' AS severity,
       'Engine RUL below 25 cycles — immediate maintenance required' AS detail
FROM reporting_readings r
WHERE r.rul_capped < 25 AND NOT EXISTS (
    SELECT 1 FROM anomaly_history a
    WHERE a.engine_id = r.engine_id AND a.anomaly_type = 'CRITICAL_RUL' AND a.cycle <= r.cycle)
"""

CRITICAL_RUL_FIRST_SQL = f"""
SELECT engine_id, min(cycle) AS cycle, 'CRITICAL_RUL' AS anomaly_type, 'CRITICAL' AS severity,
       'Engine RUL below 25 cycles — immediate maintenance required' AS detail
FROM ({CRITICAL_RUL_SQL}) c GROUP BY engine_id
"""

STREAM_EVENTS_SQL = f"{RAPID_DEGRADATION_SQL} UNION ALL {CRITICAL_RUL_SQL}"
