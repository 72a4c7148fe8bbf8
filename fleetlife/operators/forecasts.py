"""When engines will need maintenance, and whether earlier alerts left time to act."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.config import DEFAULT_CONFIG, FleetConfig
from fleetlife.operators.anomalies import RAPID_DEGRADATION_SQL, detect_rapid_degradation


def engine_failure_forecast(readings: DataFrame, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cycles until each engine enters the critical zone, from its recent health slope.

    ``zone_health`` is the fleet's mean health where engines enter the zone.  A least-squares
    line through an engine's health over its last ``projection_lookback`` + 1 cycles gives
    ``health_slope`` and ``fitted_health`` at its last cycle.  Engines in the zone have 0
    cycles left; engines whose health hardly rises have null.  Health outside 0 to 1 is
    passed over.
    """
    health = F.col("health_index")
    valid = readings.withColumn("health_index", F.when(~F.isnan(health) & health.between(0, 1), health))
    zone = valid.where(F.col("rul_capped") == config.critical_rul - 1).agg(F.avg("health_index")).first()[0]
    last = valid.groupBy("engine_id").agg(
        F.max("cycle").alias("last_cycle"), F.max(F.col("rul_capped") < config.critical_rul).alias("_in_zone"))
    # Sums per cycle first: (engine, cycle) has no hot value, unlike the engine alone.
    sums = valid.where("health_index is not null").groupBy("engine_id", "cycle").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("health_index").alias("_h"))
    recent = last.select("engine_id", "last_cycle", F.explode(F.sequence(
        F.col("last_cycle") - config.projection_lookback, F.col("last_cycle"))).alias("cycle"))
    x, n, h = F.col("cycle") - F.col("last_cycle"), F.col("_n"), F.col("_h")
    fit = recent.join(sums, ["engine_id", "cycle"]).groupBy("engine_id").agg(
        F.sum(n).alias("n"), F.sum(n * x).alias("x"), F.sum(n * x * x).alias("xx"),
        F.sum(h).alias("h"), F.sum(h * x).alias("xh"))
    spread = F.col("n") * F.col("xx") - F.col("x") * F.col("x")
    slope = F.when(spread > 0, (F.col("n") * F.col("xh") - F.col("x") * F.col("h")) / spread)
    fitted = (F.col("h") - F.col("health_slope") * F.col("x")) / F.col("n")
    left = (F.col("zone_health") - F.col("fitted_health")) / F.col("health_slope")
    return (last.join(fit, "engine_id", "left").withColumn("health_slope", slope)
            .withColumn("fitted_health", fitted).withColumn("zone_health", F.lit(zone).cast("double"))
            .select("engine_id", "last_cycle", "health_slope", "fitted_health", "zone_health",
                    F.when(F.col("_in_zone") | (F.col("fitted_health") >= F.col("zone_health")), 0.0)
                    .when(F.col("health_slope") > 1e-6, left).alias("cycles_to_zone")))


def alert_lead_time(readings: DataFrame, lead: int = 25, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """For each failed engine, how long before its failure it was first flagged.

    An engine has failed if a reading has no life left.  The first flag is its first health
    above the alert line or its first rapid degradation, whichever came earlier;
    ``flagged_in_time`` tells whether that left ``lead`` cycles.
    """
    high = (F.col("health_index") > config.alert_line) & (F.col("health_index") <= 1)
    engines = readings.groupBy("engine_id").agg(
        F.min(F.when(F.col("rul_capped") == 0, F.col("cycle"))).alias("failure_cycle"),
        F.min(F.when(high, F.col("cycle"))).alias("first_alert_cycle")).where("failure_cycle is not null")
    events = detect_rapid_degradation(readings, config).groupBy("engine_id").agg(
        F.min("cycle").alias("first_event_cycle"))
    lead_cycles = F.col("failure_cycle") - F.least("first_alert_cycle", "first_event_cycle")
    return (engines.join(events, "engine_id", "left").withColumn("lead_cycles", lead_cycles)
            .select("engine_id", "failure_cycle", "first_alert_cycle", "first_event_cycle", "lead_cycles",
                    F.coalesce(F.col("lead_cycles") >= lead, F.lit(False)).alias("flagged_in_time")))


# Reference SQL (DuckDB) of both jobs over the staged readings.
ENGINE_FAILURE_FORECAST_SQL = """
WITH v AS (
    SELECT engine_id, cycle, rul_capped,
           CASE WHEN NOT isnan(health_index) AND health_index BETWEEN 0 AND 1 THEN health_index END AS h
    FROM reporting_readings),
z AS (SELECT avg(h) AS zone_health FROM v WHERE rul_capped = 24),
l AS (SELECT engine_id, max(cycle) AS last_cycle, max(CAST(rul_capped < 25 AS INT)) AS in_zone FROM v GROUP BY engine_id),
f AS (
    SELECT v.engine_id, regr_slope(h, cycle - last_cycle) AS health_slope,
           regr_intercept(h, cycle - last_cycle) AS fitted_health, count(DISTINCT cycle) AS n
    FROM v JOIN l USING (engine_id) WHERE h IS NOT NULL AND cycle >= last_cycle - 20 GROUP BY v.engine_id),
g AS (
    SELECT l.*, CASE WHEN n > 1 THEN health_slope END AS health_slope,
           CASE WHEN n > 1 THEN fitted_health END AS fitted_health, zone_health
    FROM l LEFT JOIN f USING (engine_id) CROSS JOIN z)
SELECT engine_id, last_cycle, health_slope, fitted_health, zone_health,
       CASE WHEN in_zone = 1 OR fitted_health >= zone_health THEN 0
            WHEN health_slope > 0.000001 THEN (zone_health - fitted_health) / health_slope END AS cycles_to_zone
FROM g
"""

ALERT_LEAD_TIME_SQL = f"""
WITH f AS (
    SELECT engine_id, min(cycle) FILTER (WHERE rul_capped = 0) AS failure_cycle,
           min(cycle) FILTER (WHERE health_index > 0.60 AND health_index <= 1) AS first_alert_cycle
    FROM reporting_readings GROUP BY engine_id),
e AS (SELECT engine_id, min(cycle) AS first_event_cycle FROM ({RAPID_DEGRADATION_SQL}) r GROUP BY engine_id),
j AS (SELECT *, failure_cycle - least(first_alert_cycle, first_event_cycle) AS lead_cycles
      FROM f LEFT JOIN e USING (engine_id) WHERE failure_cycle IS NOT NULL)
SELECT engine_id, failure_cycle, first_alert_cycle, first_event_cycle, lead_cycles,
       coalesce(lead_cycles >= 25, false) AS flagged_in_time FROM j
"""
