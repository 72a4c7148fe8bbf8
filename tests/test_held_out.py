"""The test split cleaned with the training log's statistics, and what is drawn from it."""

import math

import pytest
from pyspark.sql import functions as F

from fleetlife import jobs
from fleetlife.config import ALL_SENSORS, DEFAULT_CONFIG, RAW_COLUMNS
from fleetlife.operators import held_out
from fleetlife.operators.pipeline import build_master, cleaning_report
from fleetlife.session import cut_lineage

LABELS = "test_file string, engine_id long, rul long"


@pytest.fixture(scope="module")
def run(spark, small_dir):
    return build_master(spark.read.parquet(f"{small_dir}/engine_readings.parquet"))


def made_up(spark, rows):
    """Made-up test readings from (file, engine, cycle, setting 1, sensor_02)."""
    df = spark.createDataFrame(rows, "file_name string, engine_id long, cycle long, op_setting_1 double, sensor_02 double")
    return df.select("file_name", *[(F.col(c) if c in df.columns else F.lit(None).cast("double")).alias(c) for c in RAW_COLUMNS])


def test_gaps_conflicts_and_settings_beyond_the_edges(spark, run):
    usual = run.statistics.medians["sensor_02"] + 0.01
    rows = made_up(spark, [("a", 1, 1, -1e9, None), ("a", 1, 2, 1e9, usual), ("a", 1, 2, 1e9, usual), ("a", 1, 3, None, None),
                           ("a", 1, 9, 0.0, 1.0), ("a", 1, 9, 0.0, 2.0), ("b", 1, 4, 0.0, None)])
    labels = spark.createDataFrame([("a", 1, 120)], LABELS)
    got = {(r.file_name, r.cycle): r for r in held_out.clean_test_split(rows, labels, run.statistics).collect()}
    assert set(got) == {("a", 1), ("a", 2), ("a", 3), ("b", 4)}
    assert [got["a", c].sensor_02 for c in (1, 2, 3)] == [usual] * 3
    assert [got["a", c].op_regime for c in (1, 2, 3)] == ["lo_nan", "hi_nan", "nan_nan"]
    assert got["b", 4].sensor_02 == run.statistics.medians["sensor_02"]
    # The conflicting cycle 9 was logged, so the engine had 120 cycles left there.
    assert [(got["a", c].rul, got["a", c].rul_capped, got["a", c].health_stage) for c in (1, 3)] == [
        (128, 125, "Healthy"), (126, 125, "Healthy")]
    assert (got["b", 4].rul, got["b", 4].rul_capped, got["b", 4].health_stage) == (None, None, None)
    dropped = set(DEFAULT_CONFIG.informative) - set(run.statistics.kept)
    assert all(got["a", 1][c] is None for c in dropped)


def test_last_health_against_the_fleet(spark):
    cleaned = spark.createDataFrame(
        [("a", 1, 5, 40, 40, 0.2), ("a", 1, 7, 38, 38, 0.5), ("a", 2, 3, 9, 9, 0.9), ("b", 1, 1, None, None, 0.1)],
        "file_name string, engine_id long, cycle long, rul long, rul_capped long, health_index double")
    master = spark.createDataFrame([(38, 0.2), (38, 0.4), (38, None), (40, 1.0)], "rul_capped long, health_index double")
    got = sorted(held_out.test_split_rul_accuracy(cleaned, master).collect())
    assert [tuple(r)[:6] for r in got] == [("a", 1, 7, 38, 38, 0.5), ("a", 2, 3, 9, 9, 0.9), ("b", 1, 1, None, None, 0.1)]
    assert got[0].fleet_health == pytest.approx(0.3) and got[0].health_gap == pytest.approx(0.2)
    assert got[1].fleet_health is got[1].health_gap is got[2].fleet_health is got[2].health_gap is None


def test_predictions_beat_the_mean_and_ignore_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    run = build_master(spark.read.parquet(f"{folder}/engine_readings.parquet"))
    lines = spark.read.parquet(f"{folder}/log_lines.parquet")
    readings, labels = jobs.text_logs.ingest_test_logs(lines), jobs.text_logs.read_rul_labels(lines)
    predict = lambda labels: {(r.file_name, r.engine_id): r for r in held_out.predict_remaining_life(
        held_out.clean_test_split(readings, labels, run.statistics), run.master, run.statistics).collect()}
    got, other = predict(labels), predict(labels.withColumn("rul", F.lit(3).cast("long")))
    assert {k: r.predicted_rul for k, r in got.items()} == {k: r.predicted_rul for k, r in other.items()}
    assert all(0 <= r.predicted_rul <= 125 for r in got.values())
    mean = run.master.agg(F.avg("rul_capped")).first()[0]
    true = [(r.predicted_rul, r.rul_capped) for r in got.values() if r.rul_capped is not None]
    error = lambda pairs: math.sqrt(sum((p - t) ** 2 for p, t in pairs) / len(true))
    assert len(true) >= 20 and error(true) <= 0.6 * error((mean, t) for _, t in true)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_cleaning_report_accounts_for_every_row(spark, data_root, which):
    raw = spark.read.parquet(f"{data_root}/{which}/engine_readings.parquet")
    got = {(r.step, r.item): r.affected for r in cleaning_report(build_master(raw)).collect()}
    rows = raw.toPandas()
    good = rows[rows.engine_id.notna() & (rows.cycle > 0)]
    distinct = good.drop_duplicates()
    kept = distinct.drop_duplicates(["engine_id", "cycle"], keep=False).sort_values(["engine_id", "cycle"])
    want = {"rows_read": len(rows), "rows_kept": len(kept), "null_engine_id": int(rows.engine_id.isna().sum()),
            "null_cycle": int((rows.engine_id.notna() & rows.cycle.isna()).sum()),
            "cycle_not_positive": int((rows.engine_id.notna() & (rows.cycle <= 0)).sum()),
            "exact_repeat": len(good) - len(distinct), "conflicting_key": len(distinct) - len(kept)}
    assert {item: n for (step, item), n in got.items() if step == "validate"} == want
    filled = kept.groupby("engine_id")[list(ALL_SENSORS)].transform(lambda c: c.ffill().bfill())
    for c in ALL_SENSORS:
        assert got["fill_from_engine", c] == kept[c].isna().sum() - filled[c].isna().sum()
        assert got["fill_from_median", c] == (filled[c].isna().sum() if filled[c].notna().any() else 0)
    assert {n for (step, _), n in got.items() if step == "drop_sensor"} == {len(kept)}
    clipped = {item: n for (step, item), n in got.items() if step == "clip"}
    assert len(clipped) + sum(step == "drop_sensor" for step, _ in got) == len(ALL_SENSORS)
    assert clipped and all(n >= 0 for n in clipped.values())


def test_means_to_learn_from_are_stored_once(spark, small_dir, monkeypatch):
    stored = []
    monkeypatch.setattr(held_out, "cut_lineage", lambda df: stored.append(df.columns) or cut_lineage(df))
    jobs.predict_remaining_life(spark, small_dir)
    assert len(stored) == 1 and {"rul_capped", "mean_health_index"} <= set(stored[0])
