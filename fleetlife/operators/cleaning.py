"""Validation, null profile, imputation, sensor selection and outlier clipping.

Global statistics (medians, quartiles, means) are collected as one value per sensor, then
applied as literals, so what the driver holds does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlife.config import ALL_SENSORS, DEFAULT_CONFIG, KEY_COLUMNS, RAW_COLUMNS, SETTING_COLUMNS, FleetConfig
from fleetlife.functions.columns import nan_to_null
from fleetlife.plans.quantiles import exact_quantiles
from fleetlife.plans.segments import SEG, fill_forward_backward, in_segments
from fleetlife.session import cut_lineage

VALUE_COLUMNS = SETTING_COLUMNS + ALL_SENSORS


def enforce_types(df: DataFrame) -> DataFrame:
    """Keys to BIGINT (truncating, via double so '12.0' reads as 12), values to
    DOUBLE with NaN and unparsable text as NULL."""
    types = dict(df.dtypes)

    def as_long(c):
        if types.get(c) == "string":
            return F.col(c).try_cast("double").cast("long")
        return F.col(c).cast("long")

    def as_double(c):
        if c not in types:
            return F.lit(None).cast("double")
        src = F.col(c).try_cast("double") if types[c] == "string" else F.col(c).cast("double")
        return nan_to_null(src)

    return df.select(*[as_long(c).alias(c) for c in KEY_COLUMNS],
                     *[as_double(c).alias(c) for c in VALUE_COLUMNS])


@dataclass
class ValidatedLog:
    """Validated readings with the rows set aside and why.

    ``distinct`` has every usable row once, with its number of copies and of rows that share
    its key; readings and conflicting rows are drawn from it.
    """

    readings: DataFrame
    rejected: DataFrame
    distinct: DataFrame | None = None

    @property
    def dealt(self) -> DataFrame:
        """The readings with their segment, as they were dealt to tasks by engine and segment."""
        return self.distinct.where("_sharing = 1").select(SEG, *RAW_COLUMNS)

    def drop_counts(self) -> DataFrame:
        """Rows dropped by reason; all but one of equal usable rows are repeats."""
        counts = self.rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
        if self.distinct is None:
            return counts
        return counts.unionByName(self.distinct.agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("rows"))
                                  .select(F.lit("exact_repeat").alias("reason"), "rows"))


def _reject_reason() -> F.Column:
    return (F.when(F.col("engine_id").isNull(), "null_engine_id")
            .when(F.col("cycle").isNull(), "null_cycle")
            .when(F.col("cycle") <= 0, "non_positive_cycle"))


def resolve_keys(df: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Collapse exact repeats and split off keys that still carry several rows.

    One shuffle on the key: the rows are hash-partitioned by the key, which also
    satisfies the all-column de-duplication and the per-key count that follow.
    Returns ``(kept, conflicting)``; nulls match nulls when comparing rows.
    """
    distinct = df.repartition(*keys).dropDuplicates()
    counted = distinct.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    kept = counted.filter(F.col("_n") == 1).drop("_n")
    conflicting = counted.filter(F.col("_n") > 1).drop("_n")
    return kept.select(*df.columns), conflicting.select(*df.columns)


def drop_invalid_rows(df: DataFrame) -> ValidatedLog:
    """Split typed rows into those with a usable key and those without (null
    engine, null cycle, or a cycle of 0 or below), with the reason."""
    tagged = df.withColumn("_reason", _reject_reason())
    return ValidatedLog(tagged.filter(F.col("_reason").isNull()).drop("_reason"),
                        tagged.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason"))


def validate_readings(raw: DataFrame, checkpoint: bool = False, config: FleetConfig = DEFAULT_CONFIG) -> ValidatedLog:
    """Type the raw log, drop rows without a usable key, collapse exact repeats and
    quarantine keys re-sent with different values.  One row per remaining key.

    The rows are shuffled once, by engine and segment, so that work along an engine's cycles can
    go on with ``dealt`` in place.  With ``checkpoint`` they are written then, for callers that
    read the readings, the rejected rows and their counts.
    """
    usable = drop_invalid_rows(enforce_types(raw))
    distinct = (in_segments(usable.readings, size=config.segment_cycles)
                .groupBy(SEG, *RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
                .withColumn("_sharing", F.count(F.lit(1)).over(Window.partitionBy("engine_id", SEG, "cycle"))))
    if checkpoint:
        distinct = cut_lineage(distinct)
    conflicting = distinct.where("_sharing > 1").select(*RAW_COLUMNS, F.lit("conflicting_resend").alias("reason"))
    return ValidatedLog(distinct.where("_sharing = 1").select(*RAW_COLUMNS),
                        usable.rejected.unionByName(conflicting), distinct)


def null_profile(df: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Null count and percentage for each column that has at least one null."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = counts.unpivot(["_rows"], list(columns), "column_name", "null_count")
    return (long.filter(F.col("null_count") > 0)
            .select("column_name", F.col("null_count").cast("long"),
                    (F.lit(100.0) * F.col("null_count") / F.col("_rows")).alias("null_pct")))


@dataclass
class ImputedLog:
    """Readings without gaps, and how many gaps of each sensor its engine could not fill."""

    readings: DataFrame
    left: dict[str, int]


def fill_gaps(df: DataFrame, sensors: Sequence[str] = ALL_SENSORS, config: FleetConfig = DEFAULT_CONFIG,
              checkpoint: bool = True, stats: Mapping[str, tuple[str, str]] | None = None) -> ImputedLog:
    """Per engine, fill each sensor forward then backward in cycle order; then fill
    what is left with the sensor's global median taken after that step.

    The filled frame is read by two passes, so its lineage is cut first (when
    ``checkpoint``).  Medians are computed only for sensors that still have
    nulls, which after filling are those an engine never reported.  ``stats`` names per-engine
    aggregates to add on the way.
    """
    filled = fill_forward_backward(df, sensors, size=config.segment_cycles, stats=stats).drop(SEG)
    if checkpoint:
        filled = cut_lineage(filled)
    left = filled.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in sensors]).first().asDict()
    gaps = [c for c in sensors if left[c]]
    return ImputedLog(fill_median(filled, gaps, config.approx_quantiles, config.quantile_accuracy) if gaps else filled, left)


def impute_sensors(df: DataFrame, sensors: Sequence[str] = ALL_SENSORS,
                   config: FleetConfig = DEFAULT_CONFIG, checkpoint: bool = True) -> DataFrame:
    """The readings of :func:`fill_gaps`."""
    return fill_gaps(df, sensors, config, checkpoint).readings


def fill_median(df: DataFrame, cols: Sequence[str], approx: bool = False,
                accuracy: int = 10000) -> DataFrame:
    """Fill the nulls of each column with its global median: exact (mean of the two middle
    values on an even count) unless ``approx``.  A column without values stays null."""
    if approx:
        medians = df.agg(*[F.percentile_approx(c, 0.5, accuracy).alias(c) for c in cols]).first().asDict()
    else:
        medians = {c: m for (_, c), (m,) in exact_quantiles(df, cols, [0.5]).items()}
    return fill_with(df, {c: medians.get(c) for c in cols})


def fill_with(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    """Fill the nulls of each column with its value, if it has one."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast("double")) for c, v in values.items() if v is not None})


def variation_profile(df: DataFrame, sensors: Sequence[str] = ALL_SENSORS,
                      config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per sensor: mean, sample std, ``cv = std / (|mean| + 1e-9)`` and whether cv
    falls below the variation threshold."""
    stats = df.agg(*[F.struct(F.lit(c).alias("sensor"), F.avg(c).alias("mean"),
                              F.stddev_samp(c).alias("std")).alias(c) for c in sensors])
    rows = stats.select(F.inline(F.array(*[F.col(c) for c in sensors])))
    cv = F.col("std") / (F.abs(F.col("mean")) + F.lit(1e-9))
    return rows.select("sensor", "mean", "std", cv.alias("cv"),
                       F.coalesce(cv < F.lit(config.variation_threshold), F.lit(False)).alias("low_variation"))


def column_stats(df: DataFrame, sensors: Sequence[str], settings: Sequence[str]) -> dict:
    """Mean, sample std, min and max of each sensor and min/max of each setting,
    in one aggregate pass (one collected row)."""
    row = df.agg(*[F.avg(c).alias(f"mean_{c}") for c in sensors],
                 *[F.stddev_samp(c).alias(f"std_{c}") for c in sensors],
                 *[F.min(c).alias(f"min_{c}") for c in list(sensors) + list(settings)],
                 *[F.max(c).alias(f"max_{c}") for c in list(sensors) + list(settings)]).first()
    return row.asDict()


def profile_from_stats(stats: dict, sensors: Sequence[str], config: FleetConfig = DEFAULT_CONFIG) -> list[tuple]:
    """Variation profile rows ``(sensor, mean, std, cv, low_variation)`` from
    :func:`column_stats`, with the same arithmetic as :func:`variation_profile`."""
    rows = []
    for c in sensors:
        mean, std = stats[f"mean_{c}"], stats[f"std_{c}"]
        cv = None if std is None or mean is None else std / (abs(mean) + 1e-9)
        rows.append((c, mean, std, cv, cv is not None and cv < config.variation_threshold))
    return rows


def select_sensors(profile: DataFrame, config: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per sensor: dropped (fixed list or low variation) and the reason."""
    fixed = F.col("sensor").isin(list(config.always_dropped))
    reason = F.when(fixed, "fixed").when(F.col("low_variation"), "low_variation")
    return profile.select("sensor", reason.isNotNull().alias("dropped"), reason.alias("reason"))


def kept_informative(selection: DataFrame, config: FleetConfig = DEFAULT_CONFIG) -> list[str]:
    """Informative sensors the selection keeps (a collect of one row per sensor)."""
    kept = {r["sensor"] for r in selection.filter(~F.col("dropped")).select("sensor").collect()}
    return [s for s in config.informative if s in kept]


def drop_constant_sensors(df: DataFrame, selection: DataFrame) -> DataFrame:
    """Drop the sensors the selection marks as dropped; absent names are ignored.
    The selection has one row per sensor, so collecting it is cheap."""
    dropped = [r["sensor"] for r in selection.filter(F.col("dropped")).select("sensor").collect()]
    return df.drop(*[c for c in dropped if c in df.columns])


@dataclass(frozen=True)
class Fences:
    q1: float | None
    q3: float | None

    def bounds(self, k: float) -> tuple[float | None, float | None]:
        if self.q1 is None or self.q3 is None:
            return None, None
        iqr = self.q3 - self.q1
        return self.q1 - k * iqr, self.q3 + k * iqr


def quartiles(df: DataFrame, sensors: Sequence[str], approx: bool = False,
              accuracy: int = 10000) -> dict[str, Fences]:
    """Global lower and upper quartiles per sensor.

    Exact quartiles interpolate linearly between closest ranks; the approximate
    ones take one pass and keep a rank error below ``n / accuracy``.
    """
    if not sensors:
        return {}
    if approx:
        row = df.agg(*[F.percentile_approx(c, [0.25, 0.75], accuracy).alias(c) for c in sensors]).first()
        found = {c: row[c] for c in sensors if row[c]}
    else:
        found = {c: q for (_, c), q in exact_quantiles(df, sensors, [0.25, 0.75]).items()}
    return {c: Fences(*map(float, found[c])) if c in found else Fences(None, None) for c in sensors}


def clip_outliers(df: DataFrame, kept: Sequence[str], config: FleetConfig = DEFAULT_CONFIG,
                  fences: dict[str, Fences] | None = None, also: Sequence[str] = ()) -> DataFrame:
    """Clamp each kept informative sensor to ``[Q1 - k*IQR, Q3 + k*IQR]``.

    An informative sensor that was dropped comes back as a column of nulls; the
    flat sensors are left out.  Nulls stay null.  Other columns named in ``also`` pass.
    """
    if fences is None:
        fences = quartiles(df, kept, config.approx_quantiles, config.quantile_accuracy)
    out = []
    for c in config.informative:
        if c not in kept:
            out.append(F.lit(None).cast("double").alias(c))
            continue
        lo, hi = fences[c].bounds(config.iqr_factor)
        x = F.col(c)
        if lo is None:
            out.append(x.alias(c))
        else:
            out.append(F.when(x < F.lit(lo), F.lit(lo)).when(x > F.lit(hi), F.lit(hi))
                       .otherwise(x).alias(c))
    return df.select(*also, *KEY_COLUMNS, *SETTING_COLUMNS, *out)


def outlier_counts(df: DataFrame, kept: Sequence[str], config: FleetConfig = DEFAULT_CONFIG,
                   approx: bool = False, accuracy: int = 10000,
                   fences: dict[str, Fences] | None = None) -> DataFrame:
    """Per kept informative sensor: fences and values strictly outside them."""
    sensors = [c for c in config.informative if c in kept]
    if fences is None:
        fences = quartiles(df, sensors, approx=approx, accuracy=accuracy)
    spark = df.sparkSession
    fields = [("sensor", T.StringType()), ("q1", T.DoubleType()), ("q3", T.DoubleType()),
              ("lower_fence", T.DoubleType()), ("upper_fence", T.DoubleType())]
    schema = T.StructType([T.StructField(n, t) for n, t in fields]
                          + [T.StructField("outliers", T.LongType())])
    if not sensors:
        return spark.createDataFrame([], schema)
    counts = []
    for c in sensors:
        lo, hi = fences[c].bounds(config.iqr_factor)
        if lo is None:
            counts.append(F.lit(0).cast("long").alias(c))
        else:
            counts.append(F.count_if((F.col(c) < F.lit(lo)) | (F.col(c) > F.lit(hi))).alias(c))
    structs = []
    for c in sensors:
        lo, hi = fences[c].bounds(config.iqr_factor)
        structs.append(F.struct(
            F.lit(c).alias("sensor"),
            F.lit(fences[c].q1).cast("double").alias("q1"),
            F.lit(fences[c].q3).cast("double").alias("q3"),
            F.lit(lo).cast("double").alias("lower_fence"),
            F.lit(hi).cast("double").alias("upper_fence"),
            F.col(c).cast("long").alias("outliers")))
    return df.agg(*counts).select(F.inline(F.array(*structs)))
