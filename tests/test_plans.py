"""Physical-plan properties: built-in expressions only, keyed windows, pushed-down scans."""

import contextlib
import io
import re

import pytest

from fleetlife import jobs
from fleetlife.operators.cleaning import validate_readings

READING_WINDOW_JOBS = ["validate_readings", "label_rul", "rolling_sensor_features",
                       "degradation_rate", "check_rul_monotonic", "check_cycle_gaps", "read_rul_labels"]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", READING_WINDOW_JOBS)
def test_no_python_udf_and_every_window_is_keyed(spark, small_dir, name):
    if name == "validate_readings":  # the job returns what it has written
        df = validate_readings(spark.read.parquet(f"{small_dir}/engine_readings.parquet")).readings
    else:
        df = getattr(jobs, name)(spark, small_dir)
    plan = plan_of(df)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    windows = [line for line in plan.splitlines() if re.search(r"\bWindow \[", line)]
    assert windows
    for line in windows:
        assert not re.search(r"\], \[\], \[", line), line


def test_degradation_rate_prunes_and_pushes_down(spark, small_dir):
    plan = plan_of(jobs.degradation_rate(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans
    for line in scans:
        assert "GreaterThan(cycle,10)" in line
        schema = re.search(r"ReadSchema: struct<([^>]*)>", line).group(1)
        assert set(f.split(":")[0] for f in schema.split(",")) <= {"engine_id", "cycle", "health_index",
                                                                   "rul_capped"}


def test_fill_plan_is_keyed_by_segment(spark, small_dir):
    from fleetlife.config import ALL_SENSORS
    from fleetlife.plans.segments import fill_forward_backward
    readings = jobs.validate_readings(spark, small_dir)
    plan = plan_of(fill_forward_backward(readings, ALL_SENSORS))
    windows = [line for line in plan.splitlines() if re.search(r"\bWindow \[", line)]
    assert windows and all(not re.search(r"\], \[\], \[", line) for line in windows)
    assert "EvalPython" not in plan


def test_filling_goes_on_with_the_shuffle_of_validation(spark, small_dir):
    from fleetlife.config import ALL_SENSORS
    from fleetlife.plans.segments import fill_forward_backward
    filled = fill_forward_backward(validate_readings(spark.read.parquet(f"{small_dir}/engine_readings.parquet")).dealt, ALL_SENSORS)
    filled.collect()
    final = plan_of(filled).split("== Initial Plan ==")[0]
    shuffled = [line for line in final.splitlines() if "REPARTITION_BY_COL" in line]
    assert len([line for line in shuffled if "ReusedExchange" not in line]) == 1 and len(shuffled) == 2
    assert final.count("FileScan parquet") == 1


def test_a_master_alone_computes_no_rolling_features(spark, small_dir, monkeypatch):
    from fleetlife.operators import pipeline
    asked = []
    monkeypatch.setattr(pipeline, "rolling_sensor_features", lambda df, config: asked.append(df) or df)
    run = pipeline.build_master(spark.read.parquet(f"{small_dir}/engine_readings.parquet"))
    assert run.master.count() and not asked
    assert run.rolling.columns and len(asked) == 1
