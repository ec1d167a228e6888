"""Lake repair and repeat offenses against brute force, on rows made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from beatline.operators.recurrence import repeat_block_offenses


def test_repeats_on_a_block(spark):
    rng = random.Random(2)
    start, end = dt.datetime(2025, 1, 1), dt.datetime(2026, 10, 1)
    rows = [
        (rng.choice("ab"), rng.choice(["x", "y", "nan", None]), dt.datetime(2024, 11, 1) + dt.timedelta(days=rng.randrange(800)))
        for _ in range(400)
    ]
    df = spark.createDataFrame(rows, "offense string, _100_block_address string, at timestamp_ntz")
    found = repeat_block_offenses(df.select("offense", "_100_block_address", F.col("at").alias("report_datetime")), "2026-10-15")
    good = [r for r in rows if r[1] in ("x", "y") and r[2] < end]
    expected = {}
    for o, b, t in good:
        if start <= t < end - dt.timedelta(days=90):
            sums = expected.setdefault(o, [0, 0, 0, 0])
            sums[0] += 1
            for i, days in enumerate((7, 30, 90), 1):
                sums[i] += any(o == p and b == c and t < u <= t + dt.timedelta(days=days) for p, c, u in good)
    assert {r.offense: list(r)[1:] for r in found.collect()} == expected
