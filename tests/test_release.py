"""Looking at a release, taking it over, and putting deleted lake months back."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from beatline.plans import ledger as L
from beatline.plans import refresh as R
from beatline.plans import tables as TB
from beatline.plans.recovery import restore_months
from beatline.plans.release import release_preview
from tests.helpers import rows_of
from tests.test_refresh import LOADED_AT, _setup


def test_promoted_release_is_the_one_that_was_shown(spark, small_dir, scratch):
    pages, lake_root, ledger_root = _setup(spark, small_dir, scratch)
    wh = TB.Warehouse(f"{scratch}/wh", suffix="_p1")
    before = rows_of(R.publish(spark, wh, lake_root).collect())
    stored = lambda target: rows_of(TB.stored_rows(spark, wh.model(TB.FACT_TABLE, target), TB.FACT_SCHEMA).collect())
    loads = L.read_ledger(spark, ledger_root).count()
    run = lambda promote: rows_of(
        release_preview(pages, wh, lake_root, ledger_root, "2026-10-15", "2022-01", LOADED_AT, promote).collect()
    )
    shown = run(False)
    assert shown and stored("prod") == before and L.read_ledger(spark, ledger_root).count() == loads
    released = stored("dev")
    assert run(True) == shown and stored("prod") == released != before
    assert run(False) == [] and L.read_ledger(spark, ledger_root).count() > loads


def test_deleted_months_come_back(spark, small_dir, scratch, monkeypatch):
    _, lake_root, _ = _setup(spark, small_dir, scratch)
    wh = TB.Warehouse(f"{scratch}/wh", suffix="_e1")
    R.publish(spark, wh, lake_root)
    staged, whole = wh.source(TB.STAGED_TABLE), TB.read_month_partitions(spark, lake_root)
    for name, left in (("part", whole.where(F.col("report_month") >= F.lit(dt.date(2025, 6, 1)))), ("gone", None)):
        root = f"{scratch}/{name}"
        if left is not None:
            TB.adopt_lake(left, root)
        restored = restore_months(spark, staged, root)
        assert None in restored and len(restored) > 30
        assert rows_of(TB.read_month_partitions(spark, root).collect()) == rows_of(whole.collect())
        assert restore_months(spark, staged, root) == []
    monkeypatch.setattr(TB, "write_month_partitions", lambda rows, root, months: TB.adopt_lake(rows.limit(5), root))
    with pytest.raises(RuntimeError, match="could not be restored"):
        restore_months(spark, staged, f"{scratch}/broken")
