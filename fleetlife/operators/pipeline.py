"""The cleaning pipeline from raw log to master table, and the marts drawn from it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.config import ALL_SENSORS, DEFAULT_CONFIG, FACT_COLUMNS, FleetConfig
from fleetlife.operators import cleaning, labels
from fleetlife.operators.features import rolling_sensor_features
from fleetlife.plans.quantiles import exact_quantiles
from fleetlife.schemas import MASTER_COLUMNS, TREND_COLUMNS


@dataclass(frozen=True)
class FleetStatistics:
    """What the cleaning of any readings takes from the training log.

    Learnt once by :func:`learn_statistics`; :meth:`score` then puts any readings with the same
    columns on the training fleet's scale.
    """

    kept: list[str]
    medians: dict[str, float | None]
    fences: dict[str, cleaning.Fences]
    sensor_ranges: dict[str, tuple]
    regime_ranges: dict[str, tuple]
    selection: DataFrame
    config: FleetConfig

    def clip(self, df: DataFrame, also: Sequence[str] = ()) -> DataFrame:
        """Sensors clamped to the fences; dropped ones become null.  Columns in ``also`` pass."""
        return cleaning.clip_outliers(df, self.kept, self.config, fences=self.fences, also=also)

    def score(self, clipped: DataFrame) -> DataFrame:
        """Add ``health_index``, outside 0 to 1 beyond the training fleet's range, and ``op_regime``."""
        return clipped.withColumns({
            "health_index": labels.health_index_column(self.kept, self.sensor_ranges, self.config),
            "op_regime": labels.operational_regime_column(self.regime_ranges)})


def learn_statistics(imputed: DataFrame, config: FleetConfig = DEFAULT_CONFIG) -> FleetStatistics:
    """Medians, kept sensors, fences and ranges of the imputed training log.

    Filling gaps with a sensor's median leaves the median as it was.
    """
    # One pass gives the variation profile, the sensors' range and the settings'
    # range.  Clipping is monotone, so a clipped sensor's range is its raw range
    # clipped to the fences.
    settings = ("op_setting_1", "op_setting_2")
    stats = cleaning.column_stats(imputed, ALL_SENSORS, settings)
    profile = imputed.sparkSession.createDataFrame(
        cleaning.profile_from_stats(stats, ALL_SENSORS, config),
        "sensor string, mean double, std double, cv double, low_variation boolean")
    selection = cleaning.select_sensors(profile, config)
    kept = cleaning.kept_informative(selection, config)
    if config.approx_quantiles:
        row = imputed.agg(*[F.percentile_approx(c, [0.25, 0.5, 0.75], config.quantile_accuracy).alias(c) for c in kept]).first()
        found = {c: row[c] or [None] * 3 for c in kept}
    else:
        exact = exact_quantiles(imputed, kept, [0.25, 0.5, 0.75])
        found = {c: exact.get((None, c), [None] * 3) for c in kept}
    fences = {c: cleaning.Fences(q[0], q[2]) for c, q in found.items()}
    return FleetStatistics(
        kept, {c: q[1] for c, q in found.items()}, fences,
        {c: _clipped_range(stats, c, fences[c], config) for c in kept},
        {c: (stats[f"min_{c}"], stats[f"max_{c}"]) for c in settings}, selection, config)


@dataclass
class MasterRun:
    """Everything one cleaning run produces."""

    master: DataFrame
    clipped: DataFrame
    validated: cleaning.ValidatedLog
    imputed: cleaning.ImputedLog
    statistics: FleetStatistics

    @property
    def rolling(self) -> DataFrame:
        """Rolling features of the master's readings.  Asking for them looks for long-lived engines
        among all readings, so runs that only need the master leave them out."""
        return rolling_sensor_features(self.clipped, self.statistics.config)

    @property
    def outliers(self) -> DataFrame:
        """Per kept sensor, the fences and how many values were clipped to them."""
        return cleaning.outlier_counts(self.imputed.readings, self.statistics.kept, self.statistics.config,
                                       fences=self.statistics.fences)


def build_master(raw: DataFrame, config: FleetConfig = DEFAULT_CONFIG,
                 checkpoint: bool = True, counted: bool = False) -> MasterRun:
    """Validate, impute, select sensors, clip, label, score and bin the raw log.

    Global statistics are taken over the whole validated table.  The imputed frame is read by
    several passes, so its lineage is cut in the shared checkpoint folder (when ``checkpoint``).
    Everything before that follows an engine's cycles and shares one shuffle of the readings, which
    is read twice: for the table of segments and for the readings themselves.
    With ``counted`` the validated frame is written as well, for callers that count its rows.
    """
    validated = cleaning.validate_readings(raw, checkpoint and counted, config)
    filled = cleaning.fill_gaps(validated.dealt, config=config, checkpoint=checkpoint, stats=labels.LAST_CYCLE)
    imputed = cleaning.ImputedLog(labels.label_from_last(filled.readings, config), filled.left)
    statistics = learn_statistics(imputed.readings, config)
    clipped = statistics.clip(imputed.readings, also=labels.LIFE_COLUMNS)
    master = statistics.score(clipped).select(*MASTER_COLUMNS)
    return MasterRun(master, clipped, validated, imputed, statistics)


REPORTED_REASONS = {"null_engine_id": "null_engine_id", "null_cycle": "null_cycle",
                    "non_positive_cycle": "cycle_not_positive", "exact_repeat": "exact_repeat",
                    "conflicting_resend": "conflicting_key"}


def cleaning_report(run: MasterRun) -> DataFrame:
    """What a cleaning run did to the training log: ``step``, ``item``, ``affected``.

    ``validate`` has the rows read, kept and dropped by reason; ``fill_from_engine`` and
    ``fill_from_median`` the gaps filled for each sensor; ``drop_sensor`` the rows that lost a
    dropped sensor; ``clip`` the values moved to a fence.  The rows are few, and all counts come
    from tables that the run has written.
    """
    dropped = {r.reason: r.rows for r in run.validated.drop_counts().collect()}
    readings = run.validated.readings
    gaps = readings.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in ALL_SENSORS]).first()
    kept, left = gaps["rows"], run.imputed.left
    # A sensor without any value has no median either.
    still = run.imputed.readings.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in ALL_SENSORS]).first()
    rows = [("validate", "rows_read", kept + sum(dropped.values())), ("validate", "rows_kept", kept)]
    rows += [("validate", item, dropped.get(reason, 0)) for reason, item in REPORTED_REASONS.items()]
    rows += [("fill_from_engine", c, gaps[c] - left[c]) for c in ALL_SENSORS]
    rows += [("fill_from_median", c, left[c] - still[c]) for c in ALL_SENSORS]
    rows += [("drop_sensor", r.sensor, kept) for r in run.statistics.selection.where("dropped").collect()]
    rows += [("clip", r.sensor, r.outliers) for r in run.outliers.collect()]
    return readings.sparkSession.createDataFrame(rows, "step string, item string, affected long")


def _clipped_range(stats: dict, c: str, fences, config: FleetConfig):
    lo, hi = stats[f"min_{c}"], stats[f"max_{c}"]
    f_lo, f_hi = fences.bounds(config.iqr_factor)
    if lo is None or f_lo is None:
        return lo, hi

    def clip(x):
        return f_lo if x < f_lo else f_hi if x > f_hi else x

    return clip(lo), clip(hi)


def cleaned_master(raw: DataFrame, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """The cleaned, labelled master table: one row per validated engine and cycle."""
    return build_master(raw, config).master


def readings_fact(master: DataFrame) -> DataFrame:
    """The dashboard's fact table of labelled readings."""
    return master.select(*FACT_COLUMNS)


def sensor_trends(master: DataFrame) -> DataFrame:
    """The sensor-trend extract: keys, life share, capped RUL and sensors."""
    return master.select(*TREND_COLUMNS)


def engine_summary(readings: DataFrame) -> DataFrame:
    """One row per engine: life, total RUL, final/lowest/mean health, dominant regime
    and failure stage.

    A single partially aggregated ``groupBy``: every aggregate merges map-side,
    so a long-lived engine costs one small buffer per task, not one big task.
    ``final_health`` is the health on the engine's greatest cycle that has one
    (largest value on ties); ``failure_stage`` is the stage on the greatest cycle
    (alphabetically smallest on ties); ``primary_regime`` is the most frequent
    non-null regime (alphabetically smallest on ties).
    """
    h = F.col("health_index")
    final = F.max(F.when(h.isNotNull(), F.struct(F.col("cycle").alias("c"), h.alias("h"))))
    stage = F.min(F.struct((-F.col("cycle")).alias("c"), F.col("health_stage").alias("s")))
    return readings.groupBy("engine_id").agg(
        F.max("cycle").cast("long").alias("max_cycle"),
        F.max("rul").cast("long").alias("total_rul"),
        final["h"].alias("final_health"),
        F.min(h).alias("min_health"),
        F.avg(h).alias("mean_health"),
        F.mode("op_regime", True).alias("primary_regime"),
        stage["s"].alias("failure_stage"),
    )



# Reference SQL (DuckDB) of the engine summary over the staged readings, as a
# CTE named ``es`` that other reference queries build on.
ENGINE_SUMMARY_CTE = """
es_base AS (
    SELECT engine_id, CAST(max(cycle) AS BIGINT) AS max_cycle, CAST(max(rul) AS BIGINT) AS total_rul,
           min(health_index) AS min_health, avg(health_index) AS mean_health
    FROM reporting_readings GROUP BY engine_id),
es_final AS (
    SELECT engine_id, max(health_index) AS final_health FROM (
        SELECT engine_id, cycle, health_index, max(cycle) OVER (PARTITION BY engine_id) AS mc
        FROM reporting_readings WHERE health_index IS NOT NULL) t
    WHERE cycle = mc GROUP BY engine_id),
es_stage AS (
    SELECT engine_id, min(health_stage) AS failure_stage FROM (
        SELECT engine_id, cycle, health_stage, max(cycle) OVER (PARTITION BY engine_id) AS mc
        FROM reporting_readings) t
    WHERE cycle = mc GROUP BY engine_id),
es_mode AS (
    SELECT engine_id, op_regime AS primary_regime FROM (
        SELECT engine_id, op_regime,
               row_number() OVER (PARTITION BY engine_id ORDER BY count(*) DESC, op_regime) AS rn
        FROM reporting_readings WHERE op_regime IS NOT NULL GROUP BY engine_id, op_regime) t
    WHERE rn = 1),
es AS (
    SELECT b.engine_id, b.max_cycle, b.total_rul, f.final_health, b.min_health, b.mean_health,
           m.primary_regime, s.failure_stage
    FROM es_base b LEFT JOIN es_final f USING (engine_id) LEFT JOIN es_mode m USING (engine_id)
    LEFT JOIN es_stage s USING (engine_id))
"""

ENGINE_SUMMARY_SQL = "WITH " + ENGINE_SUMMARY_CTE + " SELECT * FROM es"


def with_engine_summary(body: str) -> str:
    """Reference SQL that can use the engine summary as ``es``."""
    return "WITH " + ENGINE_SUMMARY_CTE + body


# Reference SQL (DuckDB) of the cleaning chain over the raw training log, one
# CTE per stage; each query's constant selects from the stage it computes.
def _cleaning_chain(cfg: FleetConfig = DEFAULT_CONFIG) -> str:
    from fleetlife.config import ALL_SENSORS, SETTING_COLUMNS
    values = SETTING_COLUMNS + ALL_SENSORS
    inf, flat, falling = cfg.informative, cfg.always_dropped, cfg.decreasing
    sets = ", ".join(SETTING_COLUMNS)
    nan_free = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in values)
    fills = ", ".join(
        f"coalesce({s}, last_value({s} IGNORE NULLS) OVER w1, first_value({s} IGNORE NULLS) OVER w2) AS {s}"
        for s in ALL_SENSORS)
    medians = ", ".join(f"median({s}) AS {s}" for s in ALL_SENSORS)
    imputed = ", ".join(f"coalesce(f.{s}, med.{s}) AS {s}" for s in ALL_SENSORS)
    prof = " UNION ALL ".join(
        f"SELECT '{s}' AS sensor, avg({s}) AS mean, stddev_samp({s}) AS std FROM imp" for s in ALL_SENSORS)
    flat_list = ", ".join(f"'{s}'" for s in flat)
    keep = ", ".join(f"max(CASE WHEN sensor = '{s}' AND NOT dropped THEN 1 ELSE 0 END) AS k_{s}" for s in inf)
    quart = ", ".join(f"quantile_cont({s}, 0.25) AS q1_{s}, quantile_cont({s}, 0.75) AS q3_{s}" for s in inf)
    k = cfg.iqr_factor
    fences = ", ".join(f"q1_{s} - {k} * (q3_{s} - q1_{s}) AS lo_{s}, q3_{s} + {k} * (q3_{s} - q1_{s}) AS hi_{s}"
                       for s in inf)
    clipped = ", ".join(
        f"CASE WHEN k_{s} = 0 THEN NULL WHEN {s} < lo_{s} THEN lo_{s} WHEN {s} > hi_{s} THEN hi_{s} "
        f"ELSE {s} END AS {s}" for s in inf)
    mm = ", ".join(f"min({s}) AS mn_{s}, max({s}) AS mx_{s}" for s in inf)

    def norm(s):
        n = f"(({s} - mn_{s}) / CASE WHEN mx_{s} = mn_{s} THEN 1 ELSE mx_{s} - mn_{s} END)"
        return f"(1 - {n})" if s in falling else n

    total = " + ".join(f"coalesce({norm(s)}, 0)" for s in inf)
    count = " + ".join(f"CASE WHEN {norm(s)} IS NULL THEN 0 ELSE 1 END" for s in inf)
    e1, e2, e3 = cfg.stage_edges
    st = cfg.stage_labels
    return f"""
v0 AS (SELECT engine_id, cycle, {nan_free} FROM engine_readings
       WHERE engine_id IS NOT NULL AND cycle IS NOT NULL AND cycle > 0),
vd AS (SELECT DISTINCT * FROM v0),
v AS (SELECT vd.* FROM vd JOIN (SELECT engine_id, cycle FROM vd GROUP BY engine_id, cycle
                                HAVING count(*) = 1) u USING (engine_id, cycle)),
f AS (SELECT engine_id, cycle, {sets}, {fills} FROM v
      WINDOW w1 AS (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             w2 AS (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
med AS (SELECT {medians} FROM f),
imp AS (SELECT f.engine_id, f.cycle, {", ".join("f." + c for c in SETTING_COLUMNS)}, {imputed} FROM f, med),
prof AS (SELECT sensor, mean, std, std / (abs(mean) + 1e-9) AS cv,
                coalesce(std / (abs(mean) + 1e-9) < {cfg.variation_threshold}, false) AS low_variation
         FROM ({prof}) p),
sel AS (SELECT sensor, sensor IN ({flat_list}) OR low_variation AS dropped,
               CASE WHEN sensor IN ({flat_list}) THEN 'fixed' WHEN low_variation THEN 'low_variation' END AS reason
        FROM prof),
kp AS (SELECT {keep} FROM sel),
fence AS (SELECT {fences} FROM (SELECT {quart} FROM imp) q),
clip AS (SELECT engine_id, cycle, {sets}, {clipped} FROM imp, fence, kp),
mm AS (SELECT {mm} FROM clip),
hi AS (SELECT engine_id, cycle,
              CASE WHEN ({count}) = 0 THEN NULL
                   ELSE round_even(({total}) / ({count}) * 10000, 0) / 10000 END AS health_index
       FROM clip, mm),
rb AS (SELECT min(op_setting_1) AS a1, max(op_setting_1) AS b1, min(op_setting_2) AS a2,
              max(op_setting_2) AS b2 FROM v),
rw AS (SELECT CASE WHEN a1 = b1 THEN a1 - CASE WHEN a1 = 0 THEN 0.001 ELSE 0.001 * abs(a1) END ELSE a1 END AS l1,
              CASE WHEN a1 = b1 THEN b1 + CASE WHEN a1 = 0 THEN 0.001 ELSE 0.001 * abs(a1) END ELSE b1 END AS h1,
              CASE WHEN a2 = b2 THEN a2 - CASE WHEN a2 = 0 THEN 0.001 ELSE 0.001 * abs(a2) END ELSE a2 END AS l2,
              CASE WHEN a2 = b2 THEN b2 + CASE WHEN a2 = 0 THEN 0.001 ELSE 0.001 * abs(a2) END ELSE b2 END AS h2
       FROM rb),
reg AS (SELECT engine_id, cycle,
               CASE WHEN op_setting_1 IS NULL THEN 'nan' WHEN op_setting_1 <= l1 + (h1 - l1) / 3 THEN 'lo'
                    WHEN op_setting_1 <= l1 + 2 * ((h1 - l1) / 3) THEN 'mid' ELSE 'hi' END
               || '_' ||
               CASE WHEN op_setting_2 IS NULL THEN 'nan' WHEN op_setting_2 <= l2 + (h2 - l2) / 2 THEN 'lo'
                    ELSE 'hi' END AS op_regime
        FROM v, rw),
lab AS (SELECT engine_id, cycle, CAST(last - cycle AS BIGINT) AS rul,
               CAST(least(last - cycle, {cfg.rul_cap}) AS BIGINT) AS rul_capped,
               CASE WHEN least(last - cycle, {cfg.rul_cap}) < {e1} THEN '{st[0]}'
                    WHEN least(last - cycle, {cfg.rul_cap}) < {e2} THEN '{st[1]}'
                    WHEN least(last - cycle, {cfg.rul_cap}) < {e3} THEN '{st[2]}'
                    WHEN least(last - cycle, {cfg.rul_cap}) < {cfg.rul_cap} THEN '{st[3]}'
                    ELSE '{st[4]}' END AS health_stage,
               round_even(CAST(cycle AS DOUBLE) / last * 10000, 0) / 10000 AS cycle_pct
        FROM (SELECT engine_id, cycle, max(cycle) OVER (PARTITION BY engine_id) AS last FROM v) t),
master AS (SELECT c.engine_id, c.cycle, {", ".join("c." + x for x in SETTING_COLUMNS)},
                  {", ".join("c." + s for s in inf)}, lab.rul, lab.rul_capped, lab.health_stage,
                  hi.health_index, reg.op_regime, lab.cycle_pct
           FROM clip c JOIN lab USING (engine_id, cycle) JOIN hi USING (engine_id, cycle)
           JOIN reg USING (engine_id, cycle))
"""


def _rolling_sql(cfg: FleetConfig = DEFAULT_CONFIG) -> str:
    parts = []
    for s in cfg.informative:
        for w in cfg.rolling_windows:
            frame = (f"OVER (PARTITION BY engine_id ORDER BY cycle ROWS BETWEEN {w - 1} PRECEDING "
                     f"AND CURRENT ROW)")
            parts.append(f"SELECT engine_id, cycle, '{s}' AS sensor, CAST({w} AS INTEGER) AS window_size, "
                         f"avg({s}) {frame} AS roll_mean, coalesce(stddev_samp({s}) {frame}, 0) AS roll_std "
                         f"FROM clip")
    return " UNION ALL ".join(parts)


def _null_profile_sql() -> str:
    from fleetlife.config import RAW_COLUMNS
    parts = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST(count(*) - count({c}) AS BIGINT) AS null_count, "
        f"100.0 * (count(*) - count({c})) / count(*) AS null_pct FROM v" for c in RAW_COLUMNS)
    return f"SELECT * FROM ({parts}) p WHERE null_count > 0"


_CHAIN = "WITH " + _cleaning_chain()
VALIDATE_READINGS_SQL = _CHAIN + " SELECT * FROM v"
NULL_PROFILE_SQL = _CHAIN + " " + _null_profile_sql()
IMPUTE_SENSORS_SQL = _CHAIN + " SELECT * FROM imp"
VARIATION_PROFILE_SQL = _CHAIN + " SELECT * FROM prof"
SELECT_SENSORS_SQL = _CHAIN + " SELECT * FROM sel"
CLIP_OUTLIERS_SQL = _CHAIN + " SELECT * FROM clip"
OUTLIER_COUNTS_SQL = _CHAIN + " " + " UNION ALL ".join(
    f"SELECT '{s}' AS sensor, lo_{s} AS lower_fence, hi_{s} AS upper_fence, "
    f"CAST(count(*) FILTER (WHERE imp.{s} < lo_{s} OR imp.{s} > hi_{s}) AS BIGINT) AS outliers "
    f"FROM imp, fence, kp WHERE k_{s} = 1 GROUP BY lo_{s}, hi_{s}"
    for s in DEFAULT_CONFIG.informative)
LABEL_RUL_SQL = _CHAIN + " SELECT * FROM lab"
ROLLING_SENSOR_FEATURES_SQL = _CHAIN + " " + _rolling_sql()
HEALTH_INDEX_SQL = _CHAIN + " SELECT * FROM hi"
OPERATIONAL_REGIME_SQL = _CHAIN + " SELECT * FROM reg"
CLEANED_MASTER_SQL = _CHAIN + " SELECT * FROM master"
READINGS_FACT_SQL = _CHAIN + " SELECT " + ", ".join(FACT_COLUMNS) + " FROM master"
SENSOR_TRENDS_SQL = _CHAIN + " SELECT " + ", ".join(TREND_COLUMNS) + " FROM master"
EXPORT_MARTS_SQL = (_CHAIN + ", " + ENGINE_SUMMARY_CTE.replace("reporting_readings", "master")
                    + " SELECT * FROM es")
