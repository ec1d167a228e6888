"""Labels and month arithmetic on hand-written rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from beatline.functions.classify import classify, classify_normalized
from beatline.functions.months import (
    month_labels,
    month_shift,
    month_truncate,
    parse_bound,
    parse_month,
    reporting_period,
)
from beatline.operators.transforms import month_range_filter


@pytest.mark.parametrize(
    "group, offense, expected",
    [
        ("ARSON", "Rape", "violent"),
        ("ROBBERY", "Burglary/Breaking & Entering", "violent"),
        ("robbery", "x", "other"),
        ("ROBBERY ", "x", "other"),
        (None, "Rape", "violent"),
        ("ARSON", None, "property"),
        (None, None, "other"),
        ("nan", "nan", "other"),
        ("HOMICIDE OFFENSES", None, "violent"),
        ("MOTOR VEHICLE THEFT", "x", "property"),
        ("LARCENY-THEFT", "Aggravated Assault", "violent"),
        (None, "Burglary/Breaking & Entering", "property"),
    ],
)
def test_classify_rules(spark, group, offense, expected):
    df = spark.createDataFrame([(group, offense)], "offense_parent_group string, offense string")
    assert df.select(classify().alias("l")).first().l == expected


def test_normalized_label_trims_and_ignores_case(spark):
    rows = [(" robbery ", "x"), ("arson", None), (None, " rape\t"), ("nan", "nan")]
    df = spark.createDataFrame(rows, "offense_parent_group string, offense string")
    got = [r.n for r in df.select(classify_normalized().alias("n")).collect()]
    assert got == ["violent", "property", "violent", "other"]


def test_month_bounds_half_open(spark):
    ts = [
        dt.datetime(2023, 3, 31, 23, 59, 59, 999000),
        dt.datetime(2023, 4, 1, 0, 0, 0),
        dt.datetime(2023, 4, 30, 23, 59, 59, 999000),
        dt.datetime(2023, 5, 1, 0, 0, 0),
        None,
    ]
    df = spark.createDataFrame([(t,) for t in ts], "report_datetime timestamp_ntz")
    kept = [r[0] for r in month_range_filter(df, "2023-04").collect()]
    assert sorted(kept) == [ts[1], ts[2]]


def test_truncate_is_zone_free(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        ts = [dt.datetime(2026, 3, 8, 2, 30), dt.datetime(2026, 3, 1, 0, 0), dt.datetime(2026, 3, 31, 23, 59, 59, 999000)]
        df = spark.createDataFrame([(t,) for t in ts] + [(None,)], "t timestamp_ntz")
        got = [r.m for r in df.select(month_truncate("t").alias("m")).collect()]
        assert got == [dt.date(2026, 3, 1)] * 3 + [None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_parse_bounds(spark):
    texts = ["2024-5", "2024-05", "2024-05-07", "2024-05-07T10:11:12", "2024-13", "2024-02-30", "junk", "2024-05-07 10:11:12"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.b for r in df.select(parse_bound("t").alias("b")).collect()]
    assert got == [
        dt.datetime(2024, 5, 1),
        dt.datetime(2024, 5, 1),
        dt.datetime(2024, 5, 7),
        dt.datetime(2024, 5, 7, 10, 11, 12),
        None,
        None,
        None,
        None,
    ]
    months = [r.m for r in df.select(parse_month("t").alias("m")).collect()]
    assert months[:2] == [dt.date(2024, 5, 1)] * 2 and months[2:] == [None] * 6


def test_shift_and_labels_cross_year(spark):
    df = spark.createDataFrame([(dt.date(2025, 12, 1),), (dt.date(2026, 1, 1),), (dt.date(2026, 11, 1),)], "m date")
    out = df.select(
        month_shift("m", -1).alias("p"), month_shift("m", 1).alias("n"), *[c.alias(k) for k, c in month_labels("m").items()]
    ).collect()
    assert out[0].n == dt.date(2026, 1, 1) and out[1].p == dt.date(2025, 12, 1)
    assert (out[2].year_month, out[2].month, out[2].month_unpadded) == ("2026-11", "11", "11")
    assert (out[1].month, out[1].month_unpadded, out[1].file_name) == ("01", "1", "offense_data/offenses_2026-01.parquet")


def test_reporting_period():
    assert reporting_period(dt.date(2026, 10, 15)) == (dt.date(2025, 1, 1), dt.date(2026, 10, 1))
    assert reporting_period("2026-01-01") == (dt.date(2025, 1, 1), dt.date(2026, 1, 1))


def test_lit_dates_push_down(spark, small_dir):
    from beatline import jobs

    plan = jobs.reporting_period_filter(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "report_datetime" in plan
    assert F is not None


def test_month_filter_and_ledger_times_ignore_session_zone(spark):
    from beatline.plans.ledger import commit_rows

    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        ts = [dt.datetime(2023, 3, 31, 23, 0), dt.datetime(2023, 4, 1, 0, 0), dt.datetime(2023, 4, 30, 23, 0), dt.datetime(2023, 5, 1, 0, 0)]
        df = spark.createDataFrame([(t,) for t in ts], "report_datetime timestamp_ntz")
        assert sorted(r[0] for r in month_range_filter(df, "2023-04").collect()) == ts[1:3]
        counts = spark.createDataFrame([(dt.date(2023, 4, 1), 5)], "report_month date, row_count bigint")
        row = commit_rows(counts, [dt.date(2023, 4, 1)], dt.datetime(2026, 10, 15, 10, 0)).first()
        assert row.loaded_at == dt.datetime(2026, 10, 15, 10, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_reporting_delay_has_no_daylight_saving_gap(spark):
    from beatline.operators.analytics import reporting_delay

    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = [(dt.datetime(2026, 3, 8, 1, 0), dt.datetime(2026, 3, 8, 4, 0)), (dt.datetime(2026, 11, 1, 0, 30), dt.datetime(2026, 11, 1, 2, 30))]
        df = spark.createDataFrame(rows, "offense_start_datetime timestamp_ntz, report_datetime timestamp_ntz")
        assert [r.delay_hours for r in reporting_delay(df).collect()] == [3.0, 2.0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_report_delay_by_area_is_exact_nearest_rank(spark):
    import math

    from beatline.operators.analytics import report_delay_by_area

    rows = (
        # a NULL area is one area of its own
        [(None, "violent", 5.0), (None, "violent", 1.0), (None, "violent", 1.0)]
        # a single row and a tie at the median
        + [("A", "violent", 7.5), ("A", "property", 2.0), ("A", "property", 2.0)]
        # a larger group that spreads over several range partitions
        + [("B", "property", float((i * 37) % 101)) for i in range(400)]
        + [("B", "property", 900.0), ("B", "property", 900.0)]
    )
    df = spark.createDataFrame(rows, "area string, violent_or_property_category string, delay_hours double")
    got = {(r.area, r.violent_or_property_category): r for r in report_delay_by_area(df, partitions=5).collect()}

    groups = {}
    for area, label, d in rows:
        groups.setdefault((area, label), []).append(d)
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        r = got[key]
        assert r.row_count == n
        assert r.median_delay_hours == values[math.ceil(0.5 * n) - 1]
        assert r.p90_delay_hours == values[math.ceil(0.9 * n) - 1]
        assert r.over_30_days == sum(v > 720.0 for v in values)
        assert r.max_delay_hours == values[-1]
