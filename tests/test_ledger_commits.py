"""Two runs that record the same months at the same time."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from beatline.plans import ledger as L
from beatline.plans import refresh as R
from beatline.plans import tables as TB

FIRST, SECOND = dt.datetime(2026, 10, 15, 10), dt.datetime(2026, 10, 15, 11)


def rows(spark, months, at):
    counts = spark.createDataFrame([(m, 7) for m in months], "report_month date, row_count bigint")
    return L.commit_rows(counts, months, at)


def test_appends_never_replace_each_other(spark, scratch):
    months = [dt.date(2025, m, 1) for m in range(1, 13)]
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda m: L.append_ledger(rows(spark, [m], FIRST), f"{scratch}/ledger"), months))
    L.append_ledger(rows(spark, months[:1], SECOND), f"{scratch}/ledger")
    state = {r.report_month: (r.loaded_at, r.loads) for r in L.ledger_current_state(L.read_ledger(spark, f"{scratch}/ledger")).collect()}
    assert state == {m: (FIRST, 1) for m in months[1:]} | {months[0]: (SECOND, 2)}


def test_a_month_loaded_by_two_runs_is_recorded_once(spark, small_dir, scratch, monkeypatch):
    pages = spark.read.parquet(f"{small_dir}/feed_pages.parquet")
    lake, ledger = f"{scratch}/lake", f"{scratch}/ledger"
    L.copy_ledger(L.read_ledger(spark, f"{small_dir}/load_ledger.parquet"), ledger)
    before, commit = L.read_ledger(spark, ledger).count(), L.append_ledger
    started = []

    def overtaken(new, path, **options):
        """Another run starts and ends while this one is about to record its months."""
        if not started:
            started.append(True)
            R.catch_up_load(pages, lake, ledger, "2026-10-15", "2022-01", SECOND)
        commit(new, path, **options)

    monkeypatch.setattr(L, "append_ledger", overtaken)
    months, _ = R.catch_up_load(pages, lake, ledger, "2026-10-15", "2022-01", FIRST)
    after = L.read_ledger(spark, ledger)
    assert after.count() == before + len(months) and len(months) == 5
    assert {r[0] for r in after.where(F.col("loaded_at") == F.lit(SECOND)).select("report_month").collect()} == set(months)
    assert TB.read_month_partitions(spark, lake).count() > 0
