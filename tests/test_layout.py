"""Whole offense rows move rarely, and beside similar ones."""

import datetime as dt
import uuid
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from beatline.operators.history import offense_history
from beatline.operators.transforms import in_months
from beatline.plans import refresh as R
from beatline.plans import tables as TB
from beatline.plans.ledger import copy_ledger, read_ledger
from beatline.plans.month_objects import write_objects
from beatline.plans.recovery import restore_months
from beatline.plans.release import changed_groups
from beatline.sources.lake import regular_rows, staged_rows
from tests.helpers import rows_of


def _in_order(file) -> bool:
    rows = pq.ParquetFile(file).read(columns=[*TB.STAGED_CLUSTER_KEYS]).to_pylist()
    keys = [tuple((v is not None, v or "") for v in row.values()) for row in rows]
    return keys == sorted(keys)


def _moves_rows(spark, action) -> bool:
    """Whether a job that ``action`` runs has a shuffle, and so more than one stage."""
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "layout")
    action()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup(group)]
    assert jobs
    return any(len(job.stageIds) > 1 for job in jobs)


def _published(spark, small_dir, scratch, suffix):
    TB.adopt_lake(staged_rows(spark.read.parquet(f"{small_dir}/offense_lake.parquet")), f"{scratch}/lake")
    wh = TB.Warehouse(f"{scratch}/wh", suffix)
    return wh, R.publish(spark, wh, f"{scratch}/lake")


def test_the_fact_table_takes_over_the_staged_slices(spark, small_dir, scratch):
    wh, fact = _published(spark, small_dir, scratch, "_slices")
    view, name = wh.model(TB.STAGING_VIEW), wh.model(TB.FACT_TABLE)
    settings = spark.conf.get("spark.sql.files.openCostInBytes")
    before = rows_of(fact.collect())
    assert not _moves_rows(spark, lambda: TB.fact_table(spark, view, name, wh.path("fact_prod")))
    assert spark.conf.get("spark.sql.files.openCostInBytes") == settings
    again = TB.stored_rows(spark, name, TB.FACT_SCHEMA)
    assert rows_of(again.collect()) == before
    files = lambda rows: rows.select(F.input_file_name()).distinct().count()
    assert files(again) == files(TB.stored_rows(spark, wh.source(TB.STAGED_TABLE)))


def test_restored_months_are_stored_in_order(spark, small_dir, scratch):
    wh, _ = _published(spark, small_dir, scratch, "_restored")
    restore_months(spark, wh.source(TB.STAGED_TABLE), f"{scratch}/restored")
    files = [*Path(f"{scratch}/restored").rglob("*.parquet")]
    assert files and all(map(_in_order, files))


def test_corrected_months_are_staged_as_they_lie_in_the_lake(spark, small_dir, scratch):
    wh, _ = _published(spark, small_dir, scratch, "_staged")
    lake, months = f"{scratch}/lake", [dt.date(2025, 3, 1), dt.date(2025, 4, 1)]
    rows = TB.read_month_partitions(spark, lake).where(in_months("report_month", months)).checkpoint()
    TB.write_month_partitions(rows, lake, months)
    assert all(map(_in_order, Path(lake).glob("report_month=2025-0[34]-01/*.parquet")))
    assert not _moves_rows(spark, lambda: R.publish(spark, wh, lake, months=months, in_slices=True))
    staged = TB.stored_rows(spark, wh.source(TB.STAGED_TABLE))
    assert rows_of(staged.collect()) == rows_of(TB.read_month_partitions(spark, lake).collect())


def test_compared_tables_move_as_digests(spark, small_dir, scratch):
    _, fact = _published(spark, small_dir, scratch, "_digests")
    plan = changed_groups(fact, fact)._jdf.queryExecution().optimizedPlan().toString()
    keys = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert keys and not any("report_number" in line for line in keys)


def test_an_adopted_lake_is_stored_in_order(spark, small_dir, scratch):
    rows = staged_rows(spark.read.parquet(f"{small_dir}/offense_lake.parquet"))
    TB.adopt_lake(rows, f"{scratch}/lake")
    files = [*Path(f"{scratch}/lake").rglob("*.parquet")]
    assert files and all(map(_in_order, files))


def test_corrected_months_are_found_in_order(spark, small_dir, scratch):
    TB.adopt_lake(staged_rows(spark.read.parquet(f"{small_dir}/offense_lake.parquet")), f"{scratch}/lake")
    copy_ledger(read_ledger(spark, f"{small_dir}/load_ledger.parquet"), f"{scratch}/ledger")
    pages = spark.read.parquet(f"{small_dir}/feed_pages.parquet")
    found = R.corrections(pages, TB.Warehouse(f"{scratch}/wh", "_order"), f"{scratch}/lake", f"{scratch}/ledger", "2026-10-15", "2022-01")
    keys = ["report_month", *TB.STAGED_CLUSTER_KEYS]
    parts: dict = {}
    for part, *row in found.rows.select(F.spark_partition_id(), *keys).collect():
        parts.setdefault(part, []).append(tuple((v is not None, v or dt.date.min if k == 0 else v or "") for k, v in enumerate(row)))
    assert parts and all(rows == sorted(rows) for rows in parts.values())


def test_history_reads_and_moves_the_lake_once(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/feed_pages.parquet")
    rows = offense_history(pages, regular_rows(spark.read.parquet(f"{small_dir}/offense_lake.parquet")))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("StartsWith(lake_file") == 1


def test_month_objects_are_stored_in_order(spark, small_dir, scratch):
    write_objects(spark.read.parquet(f"{small_dir}/offense_lake.parquet"), f"{scratch}/lake")
    files = [f for f in Path(f"{scratch}/lake").rglob("offenses_*.parquet") if f.is_file()]
    assert files and all(map(_in_order, files))
