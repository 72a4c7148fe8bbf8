"""Segmented per-engine work must equal one window over the whole engine."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlife.plans.segments import attach_engine_stats, fill_forward_backward, lag_rows, with_halo


def _panel(spark, seed=7):
    rng = random.Random(seed)
    rows = []
    for engine in (1, 2, 3):
        cycles = sorted(rng.sample(range(1, 400), 120 if engine == 1 else 15))
        for c in cycles:
            v = None if rng.random() < 0.3 else rng.random()
            rows.append((engine, c, v))
    # an engine whose value is null throughout, and one with a single row
    rows += [(4, 5, None), (4, 6, None), (5, 9, 0.5)]
    return spark.createDataFrame(rows, "engine_id long, cycle long, v double")


def _sorted(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_engine_stats_match_window(spark):
    df = _panel(spark)
    got = attach_engine_stats(df, {"mx": ("max", "cycle"), "n": ("count", "v")}, size=16)
    w = Window.partitionBy("engine_id")
    want = df.withColumn("mx", F.max("cycle").over(w)).withColumn("n", F.count("v").over(w))
    cols = ["engine_id", "cycle", "mx", "n"]
    assert _sorted(got, cols) == _sorted(want, cols)


def test_fill_matches_whole_engine_window(spark):
    df = _panel(spark)
    got = fill_forward_backward(df, ["v"], size=8)
    w = Window.partitionBy("engine_id").orderBy("cycle")
    want = df.withColumn("v", F.coalesce(
        F.last("v", True).over(w.rowsBetween(Window.unboundedPreceding, 0)),
        F.first("v", True).over(w.rowsBetween(0, Window.unboundedFollowing))))
    cols = ["engine_id", "cycle", "v"]
    assert _sorted(got, cols) == _sorted(want, cols)


def test_fill_adds_engine_stats_with_one_join(spark):
    df = _panel(spark)
    got = fill_forward_backward(df, ["v"], size=8, stats={"mx": ("max", "cycle"), "n": ("count", "v")})
    want = attach_engine_stats(fill_forward_backward(df, ["v"], size=8), {"mx": ("max", "cycle")}, size=8)
    known = {r.engine_id: r.n for r in df.groupBy("engine_id").agg(F.count("v").alias("n")).collect()}
    cols = ["engine_id", "cycle", "v", "mx"]
    assert _sorted(got, cols) == _sorted(want, cols)
    assert all(r.n == known[r.engine_id] for r in got.collect())
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_rolling_and_lag_match_whole_engine_window(spark):
    df = _panel(spark)
    framed, win = with_halo(df, 19, ["cycle"], size=8)
    got = (framed.withColumn("m", F.avg("v").over(win.rowsBetween(-19, 0)))
           .withColumn("s", F.stddev_samp("v").over(win.rowsBetween(-4, 0)))
           .filter(~F.col("_halo")))
    w = Window.partitionBy("engine_id").orderBy("cycle")
    want = (df.withColumn("m", F.avg("v").over(w.rowsBetween(-19, 0)))
            .withColumn("s", F.stddev_samp("v").over(w.rowsBetween(-4, 0))))
    cols = ["engine_id", "cycle", "m", "s"]
    assert got.count() == df.count()
    a, b = _sorted(got, cols), _sorted(want, cols)
    for x, y in zip(a, b):
        assert x[:2] == y[:2]
        for p, q in zip(x[2:], y[2:]):
            assert (p is None and q is None) or abs(p - q) < 1e-12
    lagged = lag_rows(df, {"p": ("v", 10), "c1": ("cycle", 1)}, ["cycle"], size=8)
    want_lag = df.withColumn("p", F.lag("v", 10).over(w)).withColumn("c1", F.lag("cycle", 1).over(w))
    cols = ["engine_id", "cycle", "p", "c1"]
    assert _sorted(lagged, cols) == _sorted(want_lag, cols)
