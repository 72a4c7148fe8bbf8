"""Engines cut off before their failure: cleaned like the training fleet and compared with it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.config import ALL_SENSORS, SETTING_COLUMNS, FleetConfig
from fleetlife.operators.cleaning import fill_with, resolve_keys
from fleetlife.operators.labels import with_true_life
from fleetlife.operators.pipeline import FleetStatistics
from fleetlife.plans.segments import HALO, fill_forward_backward, with_halo
from fleetlife.session import cut_lineage

ENGINE = ("file_name", "engine_id")
# A prediction looks at the means of this many readings, which even out noise.
RECENT_READINGS = 5


def clean_test_split(readings: DataFrame, rul_labels: DataFrame, statistics: FleetStatistics) -> DataFrame:
    """Clean and label test readings with the training log's ``statistics``.

    ``readings`` are typed log lines with their file; ``rul_labels`` the engines' true remaining
    life.  Repeated lines count once, and a key with several different rows is dropped.  Gaps are
    filled within each engine, then with the training median; fences, kept sensors, health scale
    and regime edges are the training log's.  So an engine's rows never depend on other test
    engines, and their health may leave 0 to 1.  Engines without a label have no remaining life.
    """
    config, sensors = statistics.config, statistics.kept
    # All sensors count when rows are compared, also those that are dropped afterwards.
    own, _ = resolve_keys(readings.select(*ENGINE, "cycle", *SETTING_COLUMNS, *ALL_SENSORS), (*ENGINE, "cycle"))
    filled = fill_forward_backward(own.select(*ENGINE, "cycle", *SETTING_COLUMNS, *sensors), sensors,
                                   key=ENGINE, size=config.segment_cycles)
    clipped = statistics.clip(fill_with(filled, statistics.medians), also=("file_name",))
    labelled = with_true_life(statistics.score(clipped), readings, rul_labels, config)
    return labelled.select(*ENGINE, "cycle", *SETTING_COLUMNS, *config.informative, "rul", "rul_capped",
                           "health_stage", "health_index", "op_regime")


def _last_readings(cleaned: DataFrame, *columns: str) -> DataFrame:
    """Each engine's reading with the greatest cycle, as ``last_cycle`` and ``columns``."""
    return (cleaned.groupBy(*ENGINE).agg(F.max(F.struct("cycle", *columns)).alias("last"))
            .select(*ENGINE, F.col("last.cycle").alias("last_cycle"), *[f"last.{c}" for c in columns]))


def test_split_rul_accuracy(cleaned: DataFrame, master: DataFrame) -> DataFrame:
    """Each test engine's last health beside the training fleet's at the same capped remaining life.

    ``health_gap`` is above 0 where the engine looks more worn than the fleet did with as much
    life left.  An engine without a label has nothing to compare with.
    """
    fleet = master.groupBy("rul_capped").agg(F.avg("health_index").alias("fleet_health"))
    return (_last_readings(cleaned, "rul", "rul_capped", "health_index").join(fleet, "rul_capped", "left")
            .select(*ENGINE, "last_cycle", "rul", "rul_capped", "health_index", "fleet_health",
                    (F.col("health_index") - F.col("fleet_health")).alias("health_gap")))


def recent_means(readings: DataFrame, key: Sequence[str], columns: Sequence[str], also: Sequence[str],
                 config: FleetConfig) -> DataFrame:
    """The mean of each column over an engine's latest readings up to each one, as ``mean_*``."""
    framed, window = with_halo(readings.select(*key, "cycle", *columns, *also), RECENT_READINGS - 1, ["cycle"],
                               key=key, size=config.segment_cycles)
    latest = window.rowsBetween(1 - RECENT_READINGS, 0)
    return framed.select(*key, "cycle", *also, *[F.avg(c).over(latest).alias(f"mean_{c}") for c in columns],
                         HALO).where(~F.col(HALO)).drop(HALO)


def predict_remaining_life(cleaned: DataFrame, master: DataFrame, statistics: FleetStatistics) -> DataFrame:
    """Predict each test engine's capped remaining life at its last reading.

    A linear regression learns capped remaining life from all readings of the training log:
    from the recent means of the kept sensors and of health.  It never sees a label of the
    test split; ``rul_capped``, the true value, only stands beside the prediction.
    """
    config = statistics.config
    columns = [*statistics.kept, "health_index"]
    last = _last_readings(cleaned, "rul_capped").withColumnRenamed("last_cycle", "cycle")
    asked = recent_means(cleaned, ENGINE, columns, (), config).join(last, [*ENGINE, "cycle"])
    if statistics.kept:
        features = VectorAssembler(inputCols=[f"mean_{c}" for c in columns], outputCol="features", handleInvalid="skip")
        learner = LinearRegression(labelCol="rul_capped", solver="normal", regParam=0.01)
        # Fitting goes over its input several times.
        known = features.transform(cut_lineage(recent_means(master, ("engine_id",), columns, ("rul_capped",), config)))
        model = learner.fit(known.select("features", "rul_capped"))
        asked = model.transform(features.transform(asked))
    else:
        # Without a sensor that tells anything, every engine gets the mean.
        asked = asked.withColumn("prediction", F.lit(master.agg(F.avg("rul_capped")).first()[0]))
    return asked.select(*ENGINE, F.col("cycle").alias("last_cycle"), "rul_capped", F.greatest(
        F.lit(0.0), F.least(F.lit(float(config.rul_cap)), "prediction")).alias("predicted_rul"))
