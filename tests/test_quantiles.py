"""Exact quantiles by narrowing down ranks, against Spark's percentile aggregate."""

import random

import pytest
from pyspark.sql import functions as F

from fleetlife.plans.quantiles import exact_quantiles

PROBABILITIES = [0.0, 0.25, 0.5, 0.77, 1.0]


@pytest.mark.parametrize(("sampled", "at_once"), [(1_000_000, 1_000_000), (100, 40)])
def test_equals_percentile(spark, sampled, at_once):
    rng = random.Random(11)
    rows = [(rng.choice(["x", "y", "y", None]), rng.gauss(0, 1), float(rng.choice([0, 0, 0, 1, -5])),
             rng.random() ** 9 * 1e9, None) for _ in range(6000)]
    rows += [("z", 1.5, 2.0, None, None), ("z", 2.5, 2.0, None, None)]
    df = spark.createDataFrame(rows, "stage string, a double, b double, c double, d double").repartition(6).cache()
    columns = ["a", "b", "c", "d"]
    for by in ("stage", None):
        got = exact_quantiles(df, columns, PROBABILITIES, by, sampled, at_once)
        groups = df.groupBy(by) if by else df.groupBy()
        want = {(r[by] if by else None, c): r[c] for r in groups.agg(
            *[F.percentile(c, PROBABILITIES).alias(c) for c in columns]).collect() for c in columns if r[c]}
        assert got == want


def test_no_values(spark):
    assert exact_quantiles(spark.createDataFrame([(None,)], "a double"), ["a"], [0.5]) == {}
