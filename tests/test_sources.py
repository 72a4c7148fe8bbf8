"""Sources and sinks: round trips, clear failures, restarts that write once."""

import os

import pytest
from pyspark.sql import functions as F

from fleetlife.operators import cleaning
from fleetlife.operators.pipeline import build_master, readings_fact
from fleetlife.sources import  text_logs
from fleetlife.streaming.anomaly_stream import stream_anomaly_detection


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_approximate_fences_keep_the_rank_error(spark, small_dir):
    raw = spark.read.parquet(os.path.join(small_dir, "engine_readings.parquet"))
    imputed = cleaning.impute_sensors(cleaning.validate_readings(raw).readings)
    kept = ["sensor_02", "sensor_11"]
    approx = {r["sensor"]: r for r in cleaning.outlier_counts(imputed, kept, approx=True).collect()}
    for s in kept:
        values = sorted(r[0] for r in imputed.select(s).dropna().collect())
        n = len(values)
        for q, frac in ((approx[s]["q1"], 0.25), (approx[s]["q3"], 0.75)):
            lo = sum(v < q for v in values)
            hi = sum(v <= q for v in values)
            assert lo - 0.01 * n <= frac * n <= hi + 0.01 * n


def test_test_log_parsing_handles_dirty_lines(spark):
    # made-up log lines for the test: tabs, CR endings, junk tokens, short and blank lines
    lines = spark.createDataFrame([
        ("test_a.txt", 1, " 1\t2 0.5 1e-1 NaN " + " ".join(["1.0"] * 21) + "\r"),
        ("test_a.txt", 2, "   "),
        ("test_a.txt", 3, "2 0 1 1 1"),
        ("test_a.txt", 4, "bad 3 1"),
        ("test_a.txt", 5, "3 12.0 #VALUE! n/a --"),
        ("rul_a.txt", 1, " 112 \r"),
        ("rul_a.txt", 2, ""),
        ("rul_a.txt", 3, "98.7"),
    ], "file_name string, line_no long, line string")
    parsed = text_logs.parse_test_logs(lines)
    got = {r["line_no"]: r for r in parsed.readings.collect()}
    assert sorted(got) == [1, 5]
    assert (got[1]["engine_id"], got[1]["cycle"], got[1]["op_setting_2"], got[1]["op_setting_3"]) == (1, 2, 0.1, None)
    assert (got[5]["cycle"], got[5]["op_setting_1"], got[5]["sensor_21"]) == (12, None, None)
    reasons = {r["line_no"]: r["reason"] for r in parsed.quarantine.collect()}
    assert reasons == {3: "non_positive_cycle", 4: "no_engine_id"}
    labels_ = _rows(text_logs.read_rul_labels(lines))
    assert labels_ == [("test_a.txt", 1, 112), ("test_a.txt", 2, 98)]


def test_test_logs_are_parsed_once_for_several_passes(spark):
    parsed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(line):
        parsed.add(1)
        return line

    # Log lines made up for the test; the last two are set aside.
    lines = spark.createDataFrame([("test_1", k, line) for k, line in enumerate(["1 1 0.5", "1 2 0.5", "x 3", " "], 1)],
                                  "file_name string, line_no long, line string")
    readings = text_logs.ingest_test_logs(lines.withColumn("line", counted.asNondeterministic()("line")), checkpoint=True)
    assert [(r.engine_id, r.cycle) for r in readings.orderBy("line_no").collect()] == [(1, 1), (1, 2)]
    assert _rows(readings) == _rows(text_logs.ingest_test_logs(lines))
    assert parsed.value == 4


def test_text_files_keep_line_order(spark, scratch):
    # made-up raw files for the test, with CR line ends, blank lines and junk
    folder = os.path.join(scratch, "raw")
    os.makedirs(folder)
    with open(os.path.join(folder, "rul_x.txt"), "w", newline="") as fh:
        fh.write("112\r\n\r\n 98 \r\nbad\r\n")
    with open(os.path.join(folder, "test_x.txt"), "w") as fh:
        for cycle in range(1, 301):
            fh.write(f"1 {cycle} 0.1 0.2 100 " + " ".join(["1.5"] * 21) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")   # many blocks per file
    try:
        lines = text_logs.read_log_lines(spark, folder)
        test_lines = lines.filter("file_name = 'test_x.txt'").orderBy("line_no").collect()
        blocks = (spark.read.text(folder).select("_metadata.file_block_start").distinct().count())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert blocks > 3
    assert [r["line_no"] for r in test_lines] == list(range(1, 301))
    assert all(r["line"].split()[1] == str(r["line_no"]) for r in test_lines)
    assert _rows(text_logs.read_rul_file(spark, os.path.join(folder, "rul_x.txt"))) == [
        ("test_x.txt", 1, 112), ("test_x.txt", 2, 98), ("test_x.txt", 3, None)]
    readings = text_logs.read_sensor_log(spark, os.path.join(folder, "test_x.txt"))
    assert readings.count() == 300 and readings.agg({"cycle": "max"}).first()[0] == 300
