"""Measures for any grouping and slicer, the dashboard refresh, the views and lasting outputs."""

import os

import pytest
from pyspark.sql import functions as F

from fleetlife import jobs
from fleetlife.operators.dashboard import refresh_dashboard_model
from fleetlife.operators.pipeline import engine_summary
from fleetlife.plans.joins import keep_engines
from fleetlife.session import lasting_dir


def test_facts_without_a_cycle_are_kept(spark):
    df = spark.createDataFrame([(1, None), (1, 5), (2, 6), (None, 7)], "engine_id long, cycle long")
    assert keep_engines(df, df.where("engine_id = 1")).count() == 2


def test_runs_of_the_anomaly_log_add_up(spark, small_dir):
    first = jobs.populate_anomaly_log(spark, small_dir, run_id="a").count()
    jobs.populate_anomaly_log(spark, small_dir, run_id="b")
    assert jobs.populate_anomaly_log(spark, small_dir, run_id="b").count() == first  # as after a stop
    log = spark.read.parquet(os.path.join(lasting_dir(spark, "anomaly_store", small_dir), "anomaly_log"))
    history = spark.read.parquet(f"{small_dir}/anomaly_history.parquet").count()
    assert log.count() == history + 2 * first
    assert log.select("anomaly_id").distinct().count() == log.count()


def test_a_stopped_run_is_taken_up_again(spark, odd_dir, monkeypatch):
    log = lambda: spark.read.parquet(os.path.join(lasting_dir(spark, "anomaly_store", odd_dir), "anomaly_log"))
    events = jobs.populate_anomaly_log(spark, odd_dir).count()
    before = log().count()
    with monkeypatch.context() as stop:
        stop.setattr(jobs.store, "finish_run", lambda *_: 1 / 0)  # stopped right after its write
        with pytest.raises(ZeroDivisionError):
            jobs.populate_anomaly_log(spark, odd_dir)
    assert jobs.populate_anomaly_log(spark, odd_dir).count() == events
    assert log().count() == before + events
    jobs.populate_anomaly_log(spark, odd_dir)
    assert log().count() == before + 2 * events


def test_validation_accounts_for_set_aside_rows(spark, small_dir):
    jobs.validate_readings(spark, small_dir)
    out = lasting_dir(spark, "validation", small_dir)
    counts = {r.reason: r.rows for r in spark.read.parquet(f"{out}/drop_counts").collect()}
    raw = spark.read.parquet(f"{small_dir}/engine_readings.parquet")
    assert sum(counts.values()) + jobs.validate_readings(spark, small_dir).count() == raw.count()


def test_line_counts_add_up(spark, small_dir):
    kept = jobs.ingest_test_logs(spark, small_dir).count()
    counts = {r.what: r.lines for r in spark.read.parquet(lasting_dir(spark, "test_split_counts", small_dir)).collect()}
    lines = spark.read.parquet(f"{small_dir}/log_lines.parquet").where("file_name like 'test!_%' escape '!'").count()
    assert counts["kept"] == kept and counts["read"] == lines
    assert counts["read"] == counts["kept"] + counts["quarantined"] + counts["blank"]


def test_cleaning_reports(spark, small_dir):
    rows = jobs.cleaned_master(spark, small_dir).count()
    out = lasting_dir(spark, "cleaning_reports", small_dir)
    dropped = spark.read.parquet(f"{out}/drop_counts").agg(F.sum("rows")).first()[0]
    assert rows + dropped == spark.read.parquet(f"{small_dir}/engine_readings.parquet").count()
    assert spark.read.parquet(f"{out}/sensor_selection").count() > 0
    assert spark.read.parquet(f"{out}/values_clipped").count() > 0
