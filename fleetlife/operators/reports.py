"""Validation reports and exploratory tables (the data behind the plots)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlife.config import DEFAULT_CONFIG, FleetConfig
from fleetlife.functions.columns import mean_rounded, round_half_up
from fleetlife.operators.pipeline import with_engine_summary


def stage_distribution(readings: DataFrame) -> DataFrame:
    """Readings per health stage, their share of all readings and mean capped RUL.

    The share uses a window over the aggregated result, one row per stage.
    """
    per_stage = readings.groupBy("health_stage").agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.avg("rul_capped").alias("_avg"))
    total = F.sum("row_count").over(Window.partitionBy())
    return (per_stage.select(
        "health_stage", "row_count",
        round_half_up(F.lit(100.0) * F.col("row_count") / total, 1).alias("pct_of_total"),
        round_half_up(F.col("_avg"), 1).alias("avg_rul"))
        .orderBy("avg_rul", "health_stage"))


def closest_to_failure(readings: DataFrame, summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` engines with the least capped RUL (ties by engine id)."""
    per_engine = readings.groupBy("engine_id").agg(
        F.max("cycle").alias("last_cycle"), F.min("rul_capped").alias("current_rul"),
        F.max("health_index").alias("peak_health_index"))
    return (per_engine.join(summary.select("engine_id", "failure_stage"), "engine_id")
            .select("engine_id", "last_cycle", "current_rul", "peak_health_index", "failure_stage")
            .orderBy("current_rul", "engine_id").limit(k))


def anomaly_summary(log: DataFrame) -> DataFrame:
    """Events and distinct engines per anomaly type and severity, most frequent first."""
    return (log.groupBy("anomaly_type", "severity").agg(
        F.count(F.lit(1)).cast("long").alias("occurrences"),
        F.count_distinct("engine_id").cast("long").alias("engines_affected"))
        .orderBy(F.desc("occurrences"), "anomaly_type", "severity"))


def sensor_statistics(readings: DataFrame, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Range, mean (2 dp) and sample std (3 dp) of key sensors, one row per sensor,
    from a single scan."""
    cols = list(config.sensor_stat_columns)
    stats = readings.agg(*[F.struct(
        F.lit(c).alias("sensor"), F.min(c).alias("min_val"), F.max(c).alias("max_val"),
        mean_rounded(c, 2).alias("avg_val"),
        round_half_up(F.stddev_samp(c), 3).alias("std_val")).alias(c) for c in cols])
    return stats.select(F.inline(F.array(*[F.col(c) for c in cols])))


def lifespan_histogram(readings: DataFrame, bins: int = 30) -> DataFrame:
    """Engines by total RUL in equal-width bins; left-closed, the last bin closed;
    empty bins kept."""
    totals = readings.groupBy("engine_id").agg(F.max("rul").alias("v"))
    lo, hi = totals.agg(F.min("v"), F.max("v")).first()
    spark = readings.sparkSession
    scaffold = spark.range(1, bins + 1).select(F.col("id").alias("bin"))
    if lo is None:
        return scaffold.select("bin", F.lit(None).cast("double").alias("bin_start"),
                               F.lit(None).cast("double").alias("bin_end"),
                               F.lit(0).cast("long").alias("engine_count"))
    lo, hi = float(lo), float(hi)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    v = F.col("v").cast("double")

    def start(b):
        return F.lit(lo) + (b - F.lit(1)).cast("double") * F.lit(width)

    guess = F.least(F.greatest(F.floor((v - F.lit(lo)) / F.lit(width)) + 1, F.lit(1)), F.lit(bins))
    # Correct the guess against the exact edges lo + (i - 1) * width.
    fixed = (F.when((guess > 1) & (v < start(guess)), guess - 1)
             .when((guess < bins) & (v >= start(guess + 1)), guess + 1)
             .otherwise(guess))
    counts = totals.groupBy(fixed.cast("long").alias("bin")).agg(
        F.count(F.lit(1)).alias("engine_count"))
    b = F.col("bin")
    return (scaffold.join(counts, "bin", "left")
            .select("bin", start(b).alias("bin_start"),
                    (F.lit(lo) + b.cast("double") * F.lit(width)).alias("bin_end"),
                    F.coalesce("engine_count", F.lit(0)).cast("long").alias("engine_count"))
            .orderBy("bin"))


def sample_trajectories(readings: DataFrame, n: int = 10) -> DataFrame:
    """Health against elapsed life for the ``n`` engines with the lowest ids.

    The sample holds at most ``n`` ids, so broadcasting it is safe.
    """
    ids = readings.select("engine_id").distinct().orderBy("engine_id").limit(n)
    return (readings.join(F.broadcast(ids), "engine_id", "left_semi")
            .select("engine_id", "cycle", "cycle_pct", "health_index"))


def sensor_rul_correlation(readings: DataFrame, config: FleetConfig = DEFAULT_CONFIG,
                           k: int = 14) -> DataFrame:
    """Pearson r of each informative sensor with capped RUL over complete pairs;
    the ``k`` strongest by absolute value, sign kept, ties by name."""
    y = F.col("rul_capped").cast("double")
    parts = []
    for c in config.informative:
        x = F.col(c)
        both = x.isNotNull() & y.isNotNull()
        xs, ys = F.when(both, x), F.when(both, y)
        r = F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))
        parts.append(F.struct(F.lit(c).alias("sensor"), r.alias("correlation")).alias(c))
    rows = readings.agg(*parts).select(F.inline(F.array(*[F.col(c) for c in config.informative])))
    rows = rows.filter(F.col("correlation").isNotNull() & ~F.isnan("correlation"))
    ranked = Window.orderBy(F.desc(F.abs("correlation")), "sensor")
    return (rows.withColumn("rank", F.row_number().over(ranked).cast("long"))
            .filter(F.col("rank") <= k))


def dataset_profile(readings: DataFrame, column_count: int | None = None) -> DataFrame:
    """Size, engines, RUL ranges and the spread of health, in one scan."""
    width = column_count if column_count is not None else len(readings.columns)
    return readings.agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.lit(width).cast("long").alias("column_count"),
        F.count_distinct("engine_id").cast("long").alias("engine_count"),
        F.min("rul").alias("min_rul"), F.max("rul").alias("max_rul"),
        F.min("rul_capped").alias("min_rul_capped"), F.max("rul_capped").alias("max_rul_capped"),
        F.avg("health_index").alias("health_mean"),
        F.stddev_samp("health_index").alias("health_std"))


def value_counts(readings: DataFrame, columns: Sequence[str] = ("op_regime", "health_stage")) -> DataFrame:
    """Frequency of each value of the given columns (null a value of its own),
    from one scan and one partially aggregated shuffle."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    return (readings.select(F.inline(pairs))
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("long").alias("count"))
            .orderBy("column_name", F.desc("count"), "value"))


# Reference SQL (DuckDB) of the reports over the staged readings.
STAGE_DISTRIBUTION_SQL = """
SELECT health_stage, CAST(count(*) AS BIGINT) AS row_count,
       round(CAST(100 AS DOUBLE) * count(*) / (SELECT count(*) FROM reporting_readings), 1) AS pct_of_total,
       round(avg(rul_capped), 1) AS avg_rul
FROM reporting_readings GROUP BY health_stage
"""

CLOSEST_TO_FAILURE_SQL = with_engine_summary("""
, p AS (SELECT engine_id, max(cycle) AS last_cycle, min(rul_capped) AS current_rul,
               max(health_index) AS peak_health_index FROM reporting_readings GROUP BY engine_id)
SELECT p.engine_id, p.last_cycle, p.current_rul, p.peak_health_index, es.failure_stage
FROM p JOIN es USING (engine_id) ORDER BY current_rul, engine_id LIMIT 10
""")

ANOMALY_SUMMARY_SQL = """
SELECT anomaly_type, severity, CAST(count(*) AS BIGINT) AS occurrences,
       CAST(count(DISTINCT engine_id) AS BIGINT) AS engines_affected
FROM anomaly_history GROUP BY anomaly_type, severity
"""

SENSOR_STATISTICS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS sensor, min({c}) AS min_val, max({c}) AS max_val, round(avg(CAST({c} AS DECIMAL(38,10))), 2) AS avg_val, "
    f"round(stddev_samp({c}), 3) AS std_val FROM reporting_readings"
    for c in DEFAULT_CONFIG.sensor_stat_columns)

DATASET_PROFILE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(25 AS BIGINT) AS column_count,
       CAST(count(DISTINCT engine_id) AS BIGINT) AS engine_count,
       min(rul) AS min_rul, max(rul) AS max_rul, min(rul_capped) AS min_rul_capped,
       max(rul_capped) AS max_rul_capped, avg(health_index) AS health_mean,
       stddev_samp(health_index) AS health_std
FROM reporting_readings
"""

LIFESPAN_HISTOGRAM_SQL = """
WITH t AS (SELECT engine_id, CAST(max(rul) AS DOUBLE) AS v FROM reporting_readings GROUP BY engine_id),
r AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM t),
b AS (SELECT i AS bin, lo + (i - 1) * ((hi - lo) / 30) AS bin_start, lo + i * ((hi - lo) / 30) AS bin_end, hi
      FROM r, range(1, 31) g(i))
SELECT CAST(b.bin AS BIGINT) AS bin, b.bin_start, b.bin_end, CAST(count(t.v) AS BIGINT) AS engine_count
FROM b LEFT JOIN t ON t.v >= b.bin_start AND (t.v < b.bin_end OR (b.bin = 30 AND t.v <= b.hi))
GROUP BY b.bin, b.bin_start, b.bin_end ORDER BY b.bin
"""

SAMPLE_TRAJECTORIES_SQL = """
SELECT engine_id, cycle, cycle_pct, health_index FROM reporting_readings
WHERE engine_id IN (SELECT DISTINCT engine_id FROM reporting_readings ORDER BY engine_id LIMIT 10)
"""

SENSOR_RUL_CORRELATION_SQL = "WITH c AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS sensor, corr({c}, CAST(rul_capped AS DOUBLE)) AS correlation FROM reporting_readings "
    f"WHERE {c} IS NOT NULL AND rul_capped IS NOT NULL"
    for c in DEFAULT_CONFIG.informative) + """)
SELECT sensor, correlation,
       CAST(row_number() OVER (ORDER BY abs(correlation) DESC, sensor) AS BIGINT) AS rank
FROM c WHERE correlation IS NOT NULL AND NOT isnan(correlation)
"""

VALUE_COUNTS_SQL = """
SELECT 'op_regime' AS column_name, op_regime AS value, CAST(count(*) AS BIGINT) AS count
FROM reporting_readings GROUP BY op_regime
UNION ALL
SELECT 'health_stage', health_stage, CAST(count(*) AS BIGINT) FROM reporting_readings GROUP BY health_stage
"""
