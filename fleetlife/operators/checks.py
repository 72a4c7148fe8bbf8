"""Integrity checks over staged readings; none of them changes data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.config import DEFAULT_CONFIG, FleetConfig
from fleetlife.plans.segments import lag_rows

NULL_CHECK_COLUMNS = ("engine_id", "cycle", "rul", "health_index", "sensor_02")


def check_duplicates(readings: DataFrame) -> DataFrame:
    """Keys seen on more than one row, with how often, most repeated first."""
    return (readings.groupBy("engine_id", "cycle")
            .agg(F.count(F.lit(1)).alias("duplicate_count"))
            .filter(F.col("duplicate_count") > 1)
            .orderBy(F.desc("duplicate_count"), "engine_id", "cycle"))


def check_cycle_gaps(readings: DataFrame, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Consecutive distinct cycles of an engine that differ by more than 1.

    ``missing_cycles`` is the difference itself, one more than the number of
    cycles missing.
    """
    cycles = readings.select("engine_id", "cycle").distinct()
    lagged = lag_rows(cycles, {"gap_after_cycle": ("cycle", 1)}, ["cycle"],
                      size=config.segment_cycles)
    return (lagged.filter(F.col("cycle") - F.col("gap_after_cycle") > 1)
            .select("engine_id", "gap_after_cycle",
                    F.col("cycle").alias("gap_before_cycle"),
                    (F.col("cycle") - F.col("gap_after_cycle")).alias("missing_cycles")))


def check_nulls(readings: DataFrame, columns: Sequence[str] = NULL_CHECK_COLUMNS) -> DataFrame:
    """One row of null counts; an empty input gives nulls, as a SQL SUM does."""
    return readings.agg(*[
        F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("long").alias(f"null_{c}")
        for c in columns])


def check_rul_monotonic(readings: DataFrame, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Readings whose RUL rose against the engine's previous reading.

    Rows are ordered by cycle, then RUL; ``rul_delta = prev_rul - rul`` is negative.
    """
    lagged = lag_rows(readings.select("engine_id", "cycle", "rul"), {"prev_rul": ("rul", 1)},
                      ["cycle", F.col("rul").asc_nulls_first()], size=config.segment_cycles)
    return (lagged.filter(F.col("rul") > F.col("prev_rul"))
            .select("engine_id", "cycle", "prev_rul", "rul",
                    (F.col("prev_rul") - F.col("rul")).alias("rul_delta")))


def check_health_range(readings: DataFrame, lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """Readings with health outside ``[lo, hi]``; null health passes."""
    h = F.col("health_index")
    return readings.filter((h < lo) | (h > hi)).select("engine_id", "cycle", "health_index")


def check_constraints(readings: DataFrame, not_null: Sequence[str] = ("engine_id", "cycle"),
                      unique: Sequence[str] = ("engine_id", "cycle")) -> DataFrame:
    """Violations of the store's NOT NULL and UNIQUE rules, one row per rule.

    UNIQUE counts rows with every key column non-null minus their distinct keys,
    so exact repeats count too.  Two passes: a row-level count and a keyed count.
    """
    complete = F.lit(True)
    for c in unique:
        complete = complete & F.col(c).isNotNull()
    totals = readings.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in not_null],
                          F.count_if(complete).alias("_complete"))
    distinct = (readings.filter(complete).groupBy(*unique).agg(F.lit(1).alias("_k"))
                .agg(F.count(F.lit(1)).alias("_distinct")))
    rules = [F.struct(F.lit(f"not_null_{c}").alias("rule"), F.col(c).cast("long").alias("violations"))
             for c in not_null]
    rules.append(F.struct(F.lit("unique_" + "_".join(unique)).alias("rule"),
                          (F.col("_complete") - F.col("_distinct")).cast("long").alias("violations")))
    # Both sides are single rows, so this join pairs exactly one row with one row.
    return (totals.withColumn("_one", F.lit(1))
            .join(distinct.withColumn("_one", F.lit(1)), "_one")
            .select(F.inline(F.array(*rules))))


def integrity_results(readings: DataFrame, config: FleetConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """Each of the five checks' own result rows, by check name."""
    return {
        "check_duplicates": check_duplicates(readings),
        "check_cycle_gaps": check_cycle_gaps(readings, config),
        "check_nulls": check_nulls(readings),
        "check_rul_monotonic": check_rul_monotonic(readings, config),
        "check_health_range": check_health_range(readings),
    }


def count_violations(results: dict[str, DataFrame]) -> DataFrame:
    """How many rows each check's result has; for the null check, the sum of its counts."""
    parts = []
    for name, df in results.items():
        if name == "check_nulls":
            total = sum((F.coalesce(F.col(c), F.lit(0)) for c in df.columns), F.lit(0))
            part = df.select(F.lit(name).alias("check_name"), total.cast("long").alias("violations"))
        else:
            part = df.agg(F.count(F.lit(1)).alias("violations")).select(
                F.lit(name).alias("check_name"), "violations")
        parts.append(part)
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB) of each check over the staged readings.
CHECK_DUPLICATES_SQL = """
SELECT engine_id, cycle, CAST(count(*) AS BIGINT) AS duplicate_count
FROM reporting_readings GROUP BY engine_id, cycle HAVING count(*) > 1
"""

CHECK_CYCLE_GAPS_SQL = """
WITH c AS (SELECT DISTINCT engine_id, cycle FROM reporting_readings),
l AS (SELECT engine_id, cycle, lag(cycle) OVER (PARTITION BY engine_id ORDER BY cycle) AS prev FROM c)
SELECT engine_id, prev AS gap_after_cycle, cycle AS gap_before_cycle, cycle - prev AS missing_cycles
FROM l WHERE cycle - prev > 1
"""

CHECK_NULLS_SQL = """
SELECT CAST(sum(CASE WHEN engine_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_engine_id,
       CAST(sum(CASE WHEN cycle IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_cycle,
       CAST(sum(CASE WHEN rul IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_rul,
       CAST(sum(CASE WHEN health_index IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_health_index,
       CAST(sum(CASE WHEN sensor_02 IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_sensor_02
FROM reporting_readings
"""

CHECK_RUL_MONOTONIC_SQL = """
WITH l AS (
    SELECT engine_id, cycle, rul,
           lag(rul) OVER (PARTITION BY engine_id ORDER BY cycle, rul NULLS FIRST) AS prev_rul
    FROM reporting_readings)
SELECT engine_id, cycle, prev_rul, rul, prev_rul - rul AS rul_delta FROM l WHERE rul > prev_rul
"""

CHECK_HEALTH_RANGE_SQL = """
SELECT engine_id, cycle, health_index FROM reporting_readings
WHERE health_index < 0 OR health_index > 1
"""

CHECK_CONSTRAINTS_SQL = """
SELECT 'not_null_engine_id' AS rule,
       CAST(count(*) FILTER (WHERE engine_id IS NULL) AS BIGINT) AS violations FROM reporting_readings
UNION ALL
SELECT 'not_null_cycle', CAST(count(*) FILTER (WHERE cycle IS NULL) AS BIGINT) FROM reporting_readings
UNION ALL
SELECT 'unique_engine_id_cycle', CAST(
    (SELECT count(*) FROM reporting_readings WHERE engine_id IS NOT NULL AND cycle IS NOT NULL)
  - (SELECT count(*) FROM (SELECT DISTINCT engine_id, cycle FROM reporting_readings
                           WHERE engine_id IS NOT NULL AND cycle IS NOT NULL) k) AS BIGINT)
"""

RUN_INTEGRITY_CHECKS_SQL = f"""
SELECT 'check_duplicates' AS check_name, CAST(count(*) AS BIGINT) AS violations FROM ({CHECK_DUPLICATES_SQL}) a
UNION ALL SELECT 'check_cycle_gaps', CAST(count(*) AS BIGINT) FROM ({CHECK_CYCLE_GAPS_SQL}) b
UNION ALL SELECT 'check_nulls', CAST(coalesce(null_engine_id, 0) + coalesce(null_cycle, 0)
    + coalesce(null_rul, 0) + coalesce(null_health_index, 0) + coalesce(null_sensor_02, 0) AS BIGINT)
    FROM ({CHECK_NULLS_SQL}) c
UNION ALL SELECT 'check_rul_monotonic', CAST(count(*) AS BIGINT) FROM ({CHECK_RUL_MONOTONIC_SQL}) d
UNION ALL SELECT 'check_health_range', CAST(count(*) AS BIGINT) FROM ({CHECK_HEALTH_RANGE_SQL}) e
"""
