"""Queries without reference SQL, checked against exact or brute-force results."""

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from beatline import jobs
from beatline.functions.classify import PROPERTY, VIOLENT
from beatline.operators import analytics as A
from beatline.schema import LABEL


def test_approx_distinct_reports_within_error(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    approx = jobs.approx_distinct_reports(spark, data_dir)
    fact = jobs.reporting_period_filter(spark, data_dir)
    exact = fact.groupBy("report_month", "area").agg(F.count_distinct("report_number").alias("exact"))
    rows = approx.join(exact, [approx.report_month == exact.report_month, approx.area.eqNullSafe(exact.area)]).collect()
    assert len(rows) == approx.count() == exact.count()
    for r in rows:
        allowed = round(0.05 * r.exact) if r.exact >= 100 else 5
        assert abs(r.approx_reports - r.exact) <= allowed


def test_approx_delay_quantiles_rank_error(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    approx = {r[LABEL]: r for r in jobs.approx_delay_quantiles(spark, data_dir).collect()}
    delays = jobs._period_delays(spark, data_dir).select(LABEL, "delay_hours").toPandas()
    assert set(approx) == set(delays[LABEL])
    for label, group in delays.groupby(LABEL):
        values = np.sort(group["delay_hours"].to_numpy())
        n = len(values)
        assert approx[label].row_count == n
        for q, col in [(0.5, "p50_hours"), (0.9, "p90_hours"), (0.99, "p99_hours")]:
            v = approx[label][col]
            ranks = np.nonzero(values == v)[0] + 1
            assert len(ranks), f"{label} {col} is not one of the delays"
            lo, hi = math.floor(q * n - 0.01 * n), math.ceil(q * n + 0.01 * n)
            assert any(lo <= r <= hi for r in ranks)


def test_forecast_matches_brute_force(spark):
    rows = []
    # invented counts: area A grows by 2 per month, area B has gaps (empty months count 0)
    for k in range(14):
        month = dt.date(2025 + (7 + k) // 12, (7 + k) % 12 + 1, 1)
        for _ in range(3 + 2 * k):
            rows.append((month, "A", VIOLENT))
        if k % 3 == 0:
            for _ in range(k + 1):
                rows.append((month, "B", PROPERTY))
    fact = spark.createDataFrame(rows, f"report_month date, area string, {LABEL} string")
    as_of = dt.date(2026, 10, 15)
    got = {(r.area, r.horizon): r for r in A.monthly_count_forecast(fact, as_of, horizon=3, window_months=12).collect()}
    window = [dt.date(2025 + (9 + i) // 12, (9 + i) % 12 + 1, 1) for i in range(12)]
    for area in ["A", "B"]:
        y = np.array([sum(1 for m, a, _ in rows if a == area and m == month) for month in window], dtype=float)
        slope, _ = np.polyfit(np.arange(12.0), y, 1)
        expected = y.mean()
        for h in (1, 2, 3):
            assert abs(got[(area, h)].forecast_count - expected) < 1e-9
            assert abs(got[(area, h)].trend_per_month - slope) < 1e-9
    assert got[("A", 1)].forecast_month == dt.date(2026, 10, 1)
    assert got[("A", 3)].forecast_month == dt.date(2026, 12, 1)


def test_forecast_holds_up_on_held_out_months(spark, data_root):
    """Fit on the lake up to March 2026, score April to June 2026 per
    (area, label), and compare with repeating the last month's count."""
    data_dir = f"{data_root}/sf0.1"
    fact = jobs._all_fact(spark, data_dir).where(F.col(LABEL).isin(VIOLENT, PROPERTY))
    history = fact.where(F.col("report_month") < F.lit(dt.date(2026, 4, 1)))
    forecast = A.monthly_count_forecast(history, dt.date(2026, 4, 15))
    actual = fact.groupBy("area", LABEL, F.col("report_month").alias("forecast_month")).agg(
        F.count(F.lit(1)).alias("actual")
    )
    last = history.where(F.col("report_month") == F.lit(dt.date(2026, 3, 1))).groupBy("area", LABEL).agg(
        F.count(F.lit(1)).alias("persist")
    )
    scored = (
        forecast.join(actual, ["area", LABEL, "forecast_month"], "left")
        .fillna(0, ["actual"])
        .join(last, ["area", LABEL], "left")
        .fillna(0, ["persist"])
        .toPandas()
    )
    assert len(scored) > 0 and scored["actual"].sum() > 0
    wape = np.abs(scored["forecast_count"] - scored["actual"]).sum() / scored["actual"].sum()
    naive = np.abs(scored["persist"] - scored["actual"]).sum() / scored["actual"].sum()
    print(f"forecast error {wape:.3f}, last-month error {naive:.3f}")
    assert wape < 0.3
    assert wape < naive


def test_offense_latest_version_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    got = jobs.offense_latest_version(spark, data_dir).toPandas()
    assert got["offense_id"].is_unique
    assert not got["offense_id"].isin(["nan"]).any() and got["offense_id"].notna().all()
    from beatline.plans.refresh import winning_records

    feed = winning_records(spark.read.parquet(f"{data_dir}/feed_pages.parquet")).toPandas().set_index("offense_id")
    lake = spark.read.parquet(f"{data_dir}/offense_lake.parquet").toPandas()
    regular = lake[lake.lake_file.str.startswith("offense_data/offenses_") & lake.lake_file.str.endswith(".parquet")]
    regular = regular[regular.offense_id.notna() & (regular.offense_id != "nan")]
    ids = set(feed.index) | set(regular.offense_id)
    assert set(got.offense_id) == ids
    for _, row in got.iterrows():
        if row.source == "feed":
            assert row.offense_id in feed.index and not row.conflict
            assert row.mcpp == feed.loc[row.offense_id, "mcpp"] or (row.mcpp is None and feed.loc[row.offense_id, "mcpp"] is None)
        else:
            versions = regular[regular.offense_id == row.offense_id].drop(columns=["lake_file"]).astype(str).drop_duplicates()
            assert row.offense_id not in feed.index
            assert bool(row.conflict) == (len(versions) > 1)


def test_forecast_keeps_areas_without_recent_rows(spark):
    rows = [(dt.date(2024, 1, 1), "old", VIOLENT), (dt.date(2026, 3, 1), "new", VIOLENT)]
    fact = spark.createDataFrame(rows, f"report_month date, area string, {LABEL} string")
    got = {r.area: r for r in A.monthly_count_forecast(fact, dt.date(2026, 4, 15), horizon=1).collect()}
    assert (got["old"].forecast_count, got["old"].trend_per_month, got["old"].history_months) == (0, 0, 0)
    assert got["new"].forecast_count > 0 and got["new"].history_months == 1
