"""Hand-worked cases built from small made-up readings, including odd rows."""

import os

import pytest
from pyspark.sql import functions as F

from fleetlife.config import FleetConfig
from fleetlife.operators.pipeline import engine_summary


@pytest.mark.parametrize("n", [1, 7])
def test_number_rows_is_gap_free(spark, n):
    from fleetlife.plans.numbering import number_rows
    df = spark.range(0, 500).select((F.col("id") % 37).alias("k")).repartition(n)
    got = sorted(r["row_number"] for r in number_rows(df, ["k"], start=10).collect())
    assert got == list(range(10, 510))


def test_number_rows_follows_the_order(spark):
    from fleetlife.plans.numbering import number_rows
    df = spark.range(0, 3000).select(((F.col("id") * 7919) % 3000).alias("k")).repartition(5)
    got = [(r["k"], r["row_number"]) for r in number_rows(df, ["k"], start=1).collect()]
    assert sorted(got) == [(k, k + 1) for k in range(3000)]


def test_master_with_approximate_quantiles_keeps_every_row(spark, small_dir):
    from fleetlife.operators.pipeline import build_master
    raw = spark.read.parquet(os.path.join(small_dir, "engine_readings.parquet"))
    exact = build_master(raw).master
    approx = build_master(raw, FleetConfig(approx_quantiles=True)).master
    assert approx.count() == exact.count()
    assert approx.columns == exact.columns
