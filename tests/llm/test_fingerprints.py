"""Recovered differences against plain sets of paragraph pieces."""

import random
import re

from pyspark.sql import functions as F

from fleetlife.llm import fingerprints as fp


def pieces(text):
    return set(re.findall(r"[^\n]{1,128}", text or ""))


def test_differences_equal_sets(spark):
    rng = random.Random(6)
    line = lambda: " ".join(rng.choice(["one", "two", "été", "four"]) + str(rng.randrange(999)) for _ in range(5))
    rows = [(None, None), ("", "a"), ("\n\n", ""), ("same\nsame", "same"), ("é" * 129, "é" * 128)]
    for n in (1, 5, 30, 400):
        for changed in (0, 1, n // 2, n):
            old = [line() for _ in range(n)]
            new = [line() for _ in range(changed)] + old[changed:]
            rows.append(("\n".join(old), "\n".join(new)))
    df = spark.createDataFrame(rows, "a string, b string").select(
        "a", "b", fp.paragraph_digests(F.col("a")).alias("x"), fp.paragraph_digests(F.col("b")).alias("y"))
    got = df.select("a", "b", "x", "y", fp.differing(F.col("x"), F.col("y")).alias("d"),
                    fp.likeness(F.col("x"), F.col("y")).alias("near"),
                    fp.fingerprint(F.col("x")).alias("f"), fp.fingerprint(F.col("y")).alias("g"),
                    fp.peel(fp.subtract(fp.sketch(F.col("x")), fp.sketch(F.col("y")))).alias("small"))
    for r in got.collect():
        a, b = pieces(r.a), pieces(r.b)
        assert sorted(r.d) == sorted(set(r.x) ^ set(r.y)) and len(r.d) == len(a ^ b)
        assert abs(r.near - (len(a & b) / len(a | b) if a | b else 1)) < 1e-12
        assert (r.f == r.g) == (a == b)
        # One small stripe recovers few differences and reports failure for many.
        assert r.small is None if len(a ^ b) > 18 else r.small is None or sorted(r.small) == sorted(r.d)
        assert r.small is not None or len(a ^ b) > 2
