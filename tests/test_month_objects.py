"""A lake of month objects is refreshed where it lies: objects of other months stay as they are."""

import datetime as dt
import hashlib
from pathlib import Path

from beatline.plans import ledger as L
from beatline.plans.month_objects import refresh_in_place, write_objects
from beatline.plans.tables import Warehouse
from tests.helpers import rows_of


def _files(root):
    found = (p for p in Path(root).rglob("*") if p.is_file())
    return {str(p.relative_to(root)): hashlib.sha256(p.read_bytes()).hexdigest() for p in found}


def test_only_missing_months_are_written_and_a_second_run_writes_nothing(spark, small_dir, scratch):
    lake = spark.read.parquet(f"{small_dir}/offense_lake.parquet")
    write_objects(lake, f"{scratch}/lake")
    before = {name: digest for name, digest in _files(f"{scratch}/lake").items() if not name.endswith(".crc")}
    assert {*before} == {r[0] for r in lake.select("lake_file").distinct().collect()}
    ledger = L.read_ledger(spark, f"{small_dir}/load_ledger.parquet")
    L.copy_ledger(ledger, f"{scratch}/ledger")
    pages = spark.read.parquet(f"{small_dir}/feed_pages.parquet")

    # no page reaches into 2027, so months up to then get objects without rows
    run = lambda: refresh_in_place(
        pages, Warehouse(f"{scratch}/wh", suffix="_objects"), f"{scratch}/lake", f"{scratch}/ledger",
        "2027-01-05", "2022-01", dt.datetime(2027, 1, 5), missing_text="nan",
    )
    first = run()
    months = L.missing_month_list(spark, ledger, "2027-01-05", "2022-01")
    loaded = {f"offense_data/offenses_{m:%Y-%m}.parquet" for m in months}
    after = {name: digest for name, digest in _files(f"{scratch}/lake").items() if not name.endswith(".crc")}
    assert {*after} == {*before} | loaded
    assert {name: after[name] for name in {*before} - loaded} == {name: before[name] for name in {*before} - loaded}
    new = first.where(first.lake_file.isin(*loaded))
    assert new.count() > 0 and new.where("area IS NULL").isEmpty()
    state = {r.report_month: r.row_count for r in L.ledger_current_state(L.read_ledger(spark, f"{scratch}/ledger")).collect()}
    assert sum(state[m] for m in months) == new.count() and state[dt.date(2026, 12, 1)] == 0

    files = _files(scratch)
    assert rows_of(run().collect()) == rows_of(first.collect())
    assert _files(scratch) == files


def test_object_names_with_special_characters(spark, small_dir, scratch):
    from pyspark.sql import functions as F

    from beatline.plans.month_objects import register_objects

    name = "offense_data/offenses_2024-01 (copy+1) 50%.parquet"
    rows = spark.read.parquet(f"{small_dir}/offense_lake.parquet").limit(5)
    write_objects(rows.withColumn("lake_file", F.lit(name)), f"{scratch}/a lake")
    warehouse = Warehouse(f"{scratch}/wh", suffix="_names")
    warehouse.create(spark)
    found = register_objects(spark, warehouse.source("objects"), f"{scratch}/a lake")
    assert [r.lake_file for r in found.collect()] == [name] * 5
