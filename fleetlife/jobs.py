"""Job entry points: each reads the fleet tables from a folder and runs one job.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``engine_readings``, ``reporting_readings``, ``anomaly_history`` and
``log_lines`` as ``{name}.parquet``, and returns the job's result DataFrame.
Jobs that write (master, marts, store, anomaly log, stream) write under a new
folder in the shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.config import DEFAULT_CONFIG
from fleetlife.operators import (
    anomalies, checks, cleaning, dashboard, forecasts, held_out, labels, measures, pipeline, reports, views,
)
from fleetlife.operators.features import rolling_sensor_features as _rolling
from fleetlife.session import lasting_dir, read_table, work_dir
from fleetlife.sources import csv_io, store, text_logs

CFG = DEFAULT_CONFIG


def _staged(spark, d):
    return read_table(spark, d, "reporting_readings")


def _log(spark, d):
    return read_table(spark, d, "anomaly_history")


def _raw(spark, d):
    return read_table(spark, d, "engine_readings")


def _summary(spark, d):
    return pipeline.engine_summary(_staged(spark, d))


def _selection(spark, d):
    return measures.select_fleet(_staged(spark, d), _summary(spark, d))


def _validated(spark, d):
    return cleaning.validate_readings(_raw(spark, d)).readings


def _imputed(spark, d):
    return cleaning.impute_sensors(cleaning.validate_readings(_raw(spark, d)).dealt, config=CFG)


def _kept(imputed):
    return cleaning.kept_informative(
        cleaning.select_sensors(cleaning.variation_profile(imputed, config=CFG), CFG), CFG)


def _clipped(spark, d):
    imputed = _imputed(spark, d)
    return cleaning.clip_outliers(imputed, _kept(imputed), CFG), imputed


# --- integrity checks --------------------------------------------------------

def check_duplicates(spark: SparkSession, d: str) -> DataFrame:
    """Engine-cycle keys staged more than once, with their count."""
    return checks.check_duplicates(_staged(spark, d))


def check_cycle_gaps(spark: SparkSession, d: str) -> DataFrame:
    """Breaks in each engine's sequence of staged cycles."""
    return checks.check_cycle_gaps(_staged(spark, d), CFG)


def check_nulls(spark: SparkSession, d: str) -> DataFrame:
    """Missing keys, RUL, health and sensor_02 values among staged readings."""
    return checks.check_nulls(_staged(spark, d))


def check_rul_monotonic(spark: SparkSession, d: str) -> DataFrame:
    """Staged readings whose remaining life went up from the previous reading."""
    return checks.check_rul_monotonic(_staged(spark, d), CFG)


def check_health_range(spark: SparkSession, d: str) -> DataFrame:
    """Staged readings with a health index below 0 or above 1."""
    return checks.check_health_range(_staged(spark, d))


def check_constraints(spark: SparkSession, d: str) -> DataFrame:
    """Violations of the store's NOT NULL and UNIQUE key rules, checked before loading."""
    return checks.check_constraints(_staged(spark, d))


def run_integrity_checks(spark: SparkSession, d: str) -> DataFrame:
    """How many rows each of the five integrity checks flags; their rows are written beside it."""
    out = lasting_dir(spark, "integrity", d)
    written = {}
    for name, rows in checks.integrity_results(_staged(spark, d), CFG).items():
        rows.write.mode("overwrite").parquet(os.path.join(out, name))
        written[name] = spark.read.schema(rows.schema).parquet(os.path.join(out, name))
    return checks.count_violations(written)


# --- anomaly detection ---------------------------------------------------------

def detect_rapid_degradation(spark: SparkSession, d: str) -> DataFrame:
    """Readings whose health rose by more than 0.10 within exactly five cycles."""
    return anomalies.detect_rapid_degradation(_staged(spark, d), CFG)


def detect_critical_rul(spark: SparkSession, d: str) -> DataFrame:
    """Readings below 25 cycles of capped life that the anomaly log does not yet cover."""
    return anomalies.detect_critical_rul(_staged(spark, d), _log(spark, d), CFG)


def detect_critical_rul_first(spark: SparkSession, d: str) -> DataFrame:
    """Each engine's first uncovered reading in the critical-life zone."""
    return anomalies.detect_critical_rul_first(_staged(spark, d), _log(spark, d), CFG)


def populate_anomaly_log(spark: SparkSession, d: str, run_id: str | None = None) -> DataFrame:
    """Detect this run's events and append them to the lasting anomaly log.

    The log starts with the given history.  The store's journal tells which runs have finished:
    a job that was stopped and is started again goes on under its old ``run_id`` and replaces only
    its own events.
    """
    target = lasting_dir(spark, "anomaly_store", d)
    store.ensure_anomaly_log(spark, target, _log(spark, d))
    run_id = run_id or store.begin_run(spark, target)
    others = store.read_anomaly_log(spark, target, keep_run=True).where(F.col("run_id") != run_id)
    fresh = anomalies.new_events(_staged(spark, d), _log(spark, d), CFG)
    store.append_anomalies(anomalies.assign_ids(fresh, others), target, run_id)
    store.finish_run(spark, target, run_id)
    return (store.read_anomaly_log(spark, target, keep_run=True).where(F.col("run_id") == run_id).select(
        "anomaly_id", "engine_id", "cycle", "anomaly_type", "severity", "detail", "detected_at"))


def anomaly_summary(spark: SparkSession, d: str) -> DataFrame:
    """Logged events and affected engines per anomaly type and severity."""
    return reports.anomaly_summary(_log(spark, d))


def anomaly_timeline(spark: SparkSession, d: str) -> DataFrame:
    """One engine's logged anomalies in cycle order (lowest staged engine in the log by default)."""
    return dashboard.anomaly_timeline(_log(spark, d), _staged(spark, d))


# --- cleaning and features -------------------------------------------------------

def validate_readings(spark: SparkSession, d: str) -> DataFrame:
    """The raw training log typed and validated: one row per usable engine-cycle key.

    The rows set aside and their number by reason are written beside it.
    """
    found = cleaning.validate_readings(_raw(spark, d), checkpoint=True)
    out = lasting_dir(spark, "validation", d)
    found.rejected.write.mode("overwrite").parquet(os.path.join(out, "rejected"))
    found.drop_counts().write.mode("overwrite").parquet(os.path.join(out, "drop_counts"))
    return found.readings


def null_profile(spark: SparkSession, d: str) -> DataFrame:
    """Columns of the validated log that have missing values, with count and share."""
    return cleaning.null_profile(_validated(spark, d))


def impute_sensors(spark: SparkSession, d: str) -> DataFrame:
    """Validated readings with sensor gaps filled per engine, then by global medians."""
    return _imputed(spark, d)


def variation_profile(spark: SparkSession, d: str) -> DataFrame:
    """Mean, spread and coefficient of variation of each sensor after imputation."""
    return cleaning.variation_profile(_imputed(spark, d), config=CFG)


def select_sensors(spark: SparkSession, d: str) -> DataFrame:
    """Which sensors are dropped, as flat by design or for carrying no signal."""
    return cleaning.select_sensors(cleaning.variation_profile(_imputed(spark, d), config=CFG), CFG)


def clip_outliers(spark: SparkSession, d: str) -> DataFrame:
    """Kept informative sensors clamped to three IQRs beyond their quartiles."""
    return _clipped(spark, d)[0]


def outlier_counts(spark: SparkSession, d: str) -> DataFrame:
    """Per kept sensor, the clipping fences and how many values fall outside them."""
    imputed = _imputed(spark, d)
    return cleaning.outlier_counts(imputed, _kept(imputed), CFG).drop("q1", "q3")


def approx_outlier_fences(spark: SparkSession, d: str) -> DataFrame:
    """Clipping fences and outlier counts from bounded-memory approximate quartiles."""
    imputed = _imputed(spark, d)
    return cleaning.outlier_counts(imputed, _kept(imputed), CFG, approx=True)


def label_rul(spark: SparkSession, d: str) -> DataFrame:
    """Validated readings labelled with RUL, capped RUL, health stage and life share."""
    return labels.label_rul(_validated(spark, d).select("engine_id", "cycle"), CFG)


def rolling_sensor_features(spark: SparkSession, d: str) -> DataFrame:
    """Trailing 5/10/20-reading means and standard deviations of each informative sensor."""
    return _rolling(_clipped(spark, d)[0], CFG)


def health_index(spark: SparkSession, d: str) -> DataFrame:
    """Composite 0-to-1 health index of each validated reading."""
    clipped, imputed = _clipped(spark, d)
    return labels.health_index(clipped, _kept(imputed), CFG)


def operational_regime(spark: SparkSession, d: str) -> DataFrame:
    """Operating regime of each validated reading from its first two settings."""
    return labels.operational_regime(_validated(spark, d))


# --- pipeline and marts ------------------------------------------------------------

def _master_run(spark, d, counted=False):
    return pipeline.build_master(_raw(spark, d), CFG, counted=counted)


def cleaned_master(spark: SparkSession, d: str) -> DataFrame:
    """Run the whole cleaning pipeline; write the master and its rolling features; return the master.

    Reports of the latest run tell the rows dropped by reason, the sensors dropped and the
    values clipped.
    """
    run = _master_run(spark, d, counted=True)
    out = work_dir(spark, "cleaned_master")
    # Sorted by key inside each file, so row-group statistics prune engine lookups.  The
    # rolling rows already leave their window in engine and cycle order.
    run.master.sortWithinPartitions("engine_id", "cycle").write.parquet(os.path.join(out, "master"))
    run.rolling.write.parquet(os.path.join(out, "rolling_features"))
    reports_dir = lasting_dir(spark, "cleaning_reports", d)
    for name, rows in {"drop_counts": run.validated.drop_counts(), "sensor_selection": run.statistics.selection,
                       "values_clipped": run.outliers}.items():
        rows.write.mode("overwrite").parquet(os.path.join(reports_dir, name))
    return spark.read.parquet(os.path.join(out, "master"))


def cleaning_report(spark: SparkSession, d: str) -> DataFrame:
    """Rows dropped, gaps filled, sensors dropped and values clipped by cleaning the training log."""
    return pipeline.cleaning_report(_master_run(spark, d, counted=True))


def readings_fact(spark: SparkSession, d: str) -> DataFrame:
    """The dashboard fact table projected from the master."""
    return pipeline.readings_fact(_master_run(spark, d).master)


def sensor_trends(spark: SparkSession, d: str) -> DataFrame:
    """The sensor-trend extract projected from the master."""
    return pipeline.sensor_trends(_master_run(spark, d).master)


def export_marts(spark: SparkSession, d: str) -> DataFrame:
    """Write master, facts, summary and trends as CSV; return the engine summary."""
    return csv_io.export_marts(_master_run(spark, d).master, lasting_dir(spark, "marts", d))


def import_dashboard_exports(spark: SparkSession, d: str) -> DataFrame:
    """Export the marts, then read the fact file back with its declared types."""
    out = work_dir(spark, "marts")
    csv_io.export_marts(_master_run(spark, d).master, out)
    return csv_io.import_dashboard_exports(spark, out)


def engine_summary(spark: SparkSession, d: str) -> DataFrame:
    """One row per staged engine: life, RUL, health summary, regime and failure stage."""
    return _summary(spark, d)


def load_reporting_store(spark: SparkSession, d: str) -> DataFrame:
    """Load the staged readings into the store under its key rules; return the facts."""
    return store.load_reporting_store(_staged(spark, d), lasting_dir(spark, "store", d)).facts


def register_reporting_views(spark: SparkSession, d: str) -> DataFrame:
    """Load the store and publish its tables and six views to SQL; list them with row counts."""
    loaded = store.load_reporting_store(_staged(spark, d), lasting_dir(spark, "store", d))
    registered = views.register_views(loaded.facts, loaded.summary, _log(spark, d), CFG)
    return views.view_inventory(spark, list(registered))


# --- test split ------------------------------------------------------------------------

def ingest_test_logs(spark: SparkSession, d: str) -> DataFrame:
    """Parse raw test-split lines into typed readings, write them and the quarantine; return them.

    The numbers of lines read, blank, kept and quarantined are written beside them.
    """
    parsed = text_logs.parse_test_logs(read_table(spark, d, "log_lines"))
    out = work_dir(spark, "test_split")
    parsed.write(out)
    schema = parsed.tagged.schema.add("status", "string")
    stored = spark.read.schema(schema).parquet(out)
    text_logs.line_counts(stored).write.mode("overwrite").parquet(lasting_dir(spark, "test_split_counts", d))
    return stored.filter(F.col("status") == "kept").select(*parsed.readings.columns)


def read_rul_labels(spark: SparkSession, d: str) -> DataFrame:
    """True remaining life of each test engine from the remaining-life files."""
    return text_logs.read_rul_labels(read_table(spark, d, "log_lines"))


def _cleaned_test_split(spark, d, run):
    lines = read_table(spark, d, "log_lines")
    return held_out.clean_test_split(text_logs.ingest_test_logs(lines, checkpoint=True), text_logs.read_rul_labels(lines),
                                     run.statistics)


def clean_test_split(spark: SparkSession, d: str) -> DataFrame:
    """The test split cleaned and labelled with the training log's statistics."""
    return _cleaned_test_split(spark, d, _master_run(spark, d))


def test_split_rul_accuracy(spark: SparkSession, d: str) -> DataFrame:
    """Last health of each test engine against the training fleet's with as much life left."""
    run = _master_run(spark, d)
    return held_out.test_split_rul_accuracy(_cleaned_test_split(spark, d, run), run.master)


def predict_remaining_life(spark: SparkSession, d: str) -> DataFrame:
    """Predicted and true capped remaining life of each test engine at its last reading."""
    run = _master_run(spark, d)
    return held_out.predict_remaining_life(_cleaned_test_split(spark, d, run), run.master, run.statistics)


# --- views and reports -------------------------------------------------------------------

def fleet_kpis(spark: SparkSession, d: str) -> DataFrame:
    """One-row fleet summary from the engine dimension."""
    return views.fleet_kpis(_summary(spark, d))


def health_trajectory(spark: SparkSession, d: str) -> DataFrame:
    """Every staged reading's health path with its alert band."""
    return views.health_trajectory(_staged(spark, d), CFG)


def sensor_degradation(spark: SparkSession, d: str) -> DataFrame:
    """Key sensors and health averaged by five-percent buckets of elapsed life."""
    return views.sensor_degradation(_staged(spark, d), CFG)


def regime_analysis(spark: SparkSession, d: str) -> DataFrame:
    """Operating regimes compared by engines, capped RUL, health and critical readings."""
    return views.regime_analysis(_staged(spark, d))


def maintenance_queue(spark: SparkSession, d: str) -> DataFrame:
    """Engines ranked for maintenance by final health, with anomaly counts and a window."""
    return views.maintenance_queue(_summary(spark, d), _log(spark, d), CFG)


def maintenance_urgency(spark: SparkSession, d: str) -> DataFrame:
    """Engines per maintenance window of the queue."""
    return dashboard.maintenance_urgency(maintenance_queue(spark, d))


def degradation_rate(spark: SparkSession, d: str) -> DataFrame:
    """Health change over the previous ten readings, after leaving out the first ten cycles."""
    return views.degradation_rate(_staged(spark, d), CFG)


def stage_distribution(spark: SparkSession, d: str) -> DataFrame:
    """Staged readings per health stage, with share and mean capped RUL."""
    return reports.stage_distribution(_staged(spark, d))


def closest_to_failure(spark: SparkSession, d: str) -> DataFrame:
    """The ten engines with the least capped remaining life."""
    return reports.closest_to_failure(_staged(spark, d), _summary(spark, d))


def sensor_statistics(spark: SparkSession, d: str) -> DataFrame:
    """Range, mean and spread of five key sensors."""
    return reports.sensor_statistics(_staged(spark, d), CFG)


def dataset_profile(spark: SparkSession, d: str) -> DataFrame:
    """Size, engines, RUL ranges and health spread of the staged readings."""
    return reports.dataset_profile(_staged(spark, d))


def lifespan_histogram(spark: SparkSession, d: str) -> DataFrame:
    """Engines by total remaining life in 30 equal-width bins."""
    return reports.lifespan_histogram(_staged(spark, d))


def sample_trajectories(spark: SparkSession, d: str) -> DataFrame:
    """Health against elapsed life for the ten lowest engine ids."""
    return reports.sample_trajectories(_staged(spark, d))


def sensor_rul_correlation(spark: SparkSession, d: str) -> DataFrame:
    """Informative sensors ranked by their correlation with capped RUL."""
    return reports.sensor_rul_correlation(_staged(spark, d), CFG)


def value_counts(spark: SparkSession, d: str) -> DataFrame:
    """Frequencies of operating regime and health stage."""
    return reports.value_counts(_staged(spark, d))


# --- measures and dashboard ------------------------------------------------------------------

def total_engines(spark: SparkSession, d: str) -> DataFrame:
    """Fleet-size card: engines in the dimension."""
    return measures.total_engines(_selection(spark, d))


def avg_rul(spark: SparkSession, d: str) -> DataFrame:
    """Mean capped RUL of the readings per operating regime."""
    return measures.avg_rul(_selection(spark, d))


def critical_engines(spark: SparkSession, d: str) -> DataFrame:
    """Card: engines with any Critical reading."""
    return measures.critical_engines(_selection(spark, d))


def fleet_health_score(spark: SparkSession, d: str) -> DataFrame:
    """Gauge: mean health over all readings."""
    return measures.fleet_health_score(_selection(spark, d))


def engines_at_risk(spark: SparkSession, d: str) -> DataFrame:
    """Card: engines with any reading above 0.50 health."""
    return measures.engines_at_risk(_selection(spark, d))


def fleet_risk_pct(spark: SparkSession, d: str) -> DataFrame:
    """Share of engines with any Critical or Severe reading."""
    return measures.fleet_risk_pct(_selection(spark, d))


def latest_degradation_rate(spark: SparkSession, d: str) -> DataFrame:
    """Per engine, health at its last cycle minus health ten cycles before."""
    return measures.latest_degradation_rate(_selection(spark, d))


def cycles_to_critical(spark: SparkSession, d: str) -> DataFrame:
    """Per engine, the dashboard's level-based projection of cycles until health 0.75."""
    return measures.cycles_to_critical(_selection(spark, d))


def health_stage_color(spark: SparkSession, d: str) -> DataFrame:
    """Per engine, the colour code of its alphabetically greatest stage."""
    return measures.health_stage_color(_selection(spark, d))


def rul_vs_fleet_avg(spark: SparkSession, d: str) -> DataFrame:
    """Per engine, total RUL minus the unsliced fleet mean."""
    return measures.rul_vs_fleet_avg(_selection(spark, d))


def life_elapsed_pct(spark: SparkSession, d: str) -> DataFrame:
    """Per engine, the percentage of recorded life elapsed at its latest reading."""
    return measures.life_elapsed_pct(_selection(spark, d))


def select_fleet(spark: SparkSession, d: str) -> DataFrame:
    """Facts under a regime slicer on the dimension and a stage slicer on the facts."""
    sel = measures.select_fleet(_staged(spark, d), _summary(spark, d),
                                dim_filters={"primary_regime": ["mid_lo"]},
                                fact_filters={"health_stage": ["Critical", "Severe"]}, config=CFG)
    return sel.selected_facts()


def apply_role_filter(spark: SparkSession, d: str) -> DataFrame:
    """Facts of the engines whose primary regime is mid_lo."""
    return measures.apply_role_filter(_staged(spark, d), _summary(spark, d), "mid_lo", CFG).facts


def fleet_health_over_life(spark: SparkSession, d: str) -> DataFrame:
    """Mean reading health per five-percent life bucket."""
    return dashboard.fleet_health_over_life(_staged(spark, d), CFG)


def engine_risk_scatter(spark: SparkSession, d: str) -> DataFrame:
    """Per engine total RUL against final health, with failure stage."""
    return dashboard.engine_risk_scatter(_summary(spark, d))


def engine_health_trend(spark: SparkSession, d: str) -> DataFrame:
    """One engine's health by cycle with the 0.60 alert line."""
    return dashboard.engine_health_trend(_staged(spark, d), config=CFG)


def sensor_series(spark: SparkSession, d: str) -> DataFrame:
    """Long-form sensor values per reading for the sensor panels."""
    return dashboard.sensor_series(_staged(spark, d), config=CFG)


def sensor_heatmap(spark: SparkSession, d: str) -> DataFrame:
    """Engine by sensor matrix of mean normalised values."""
    return dashboard.sensor_heatmap(_staged(spark, d), CFG)


def sensor_boxplot(spark: SparkSession, d: str) -> DataFrame:
    """Distribution of each informative sensor within each health stage."""
    return dashboard.sensor_boxplot(_staged(spark, d), CFG)


def stage_share_over_life(spark: SparkSession, d: str) -> DataFrame:
    """Share of engines in each stage per life bucket."""
    return dashboard.stage_share_over_life(_staged(spark, d), CFG)


def engines_nearing_failure(spark: SparkSession, d: str) -> DataFrame:
    """Engines with any reading below 50 cycles of capped RUL, healthiest first."""
    return dashboard.engines_nearing_failure(_staged(spark, d), _summary(spark, d))


def refresh_dashboard_model(spark: SparkSession, d: str) -> DataFrame:
    """Every visual of the four report pages, for the whole fleet and for one regime.

    The rows of each visual and all measures are written beside it.
    """
    return dashboard.refresh_dashboard_model(_staged(spark, d), _log(spark, d), config=CFG,
                                             out_dir=lasting_dir(spark, "dashboard", d))


def measures_by_grouping(spark: SparkSession, d: str) -> DataFrame:
    """All eleven measures for the fleet, by engine and by operating regime."""
    return measures.measures_by_grouping(_selection(spark, d))


def engine_failure_forecast(spark: SparkSession, d: str) -> DataFrame:
    """Cycles until each engine enters the critical zone, from its recent health slope."""
    return forecasts.engine_failure_forecast(_staged(spark, d), CFG)


def alert_lead_time(spark: SparkSession, d: str) -> DataFrame:
    """How long before its failure each failed engine was first flagged."""
    return forecasts.alert_lead_time(_staged(spark, d), config=CFG)


def label_test_split(spark: SparkSession, d: str) -> DataFrame:
    """Test-split readings labelled with true RUL from the remaining-life files."""
    lines = read_table(spark, d, "log_lines")
    return labels.label_test_split(text_logs.ingest_test_logs(lines, checkpoint=True), text_logs.read_rul_labels(lines), CFG)
