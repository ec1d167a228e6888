"""Load workflows: reruns change nothing, staged loads equal one load, and a
stopped run is repaired by running it again."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from beatline.operators import analytics as A
from beatline.operators.summaries import summarized
from beatline.plans import ledger as L
from beatline.plans import refresh as R
from beatline.plans import tables as TB
from beatline.sources.lake import staged_rows
from tests.helpers import rows_of

LOADED_AT = dt.datetime(2026, 10, 15, 10, 0)


def _setup(spark, small_dir, scratch):
    lake_root, ledger_root = f"{scratch}/lake", f"{scratch}/ledger"
    TB.adopt_lake(staged_rows(spark.read.parquet(f"{small_dir}/offense_lake.parquet")), lake_root)
    L.copy_ledger(L.read_ledger(spark, f"{small_dir}/load_ledger.parquet"), ledger_root)
    pages = spark.read.parquet(f"{small_dir}/feed_pages.parquet")
    return pages, lake_root, ledger_root


def test_second_refresh_writes_nothing(spark, small_dir, scratch):
    pages, lake_root, ledger_root = _setup(spark, small_dir, scratch)
    wh = TB.Warehouse(f"{scratch}/wh", suffix="_t1")
    first = R.monthly_refresh(pages, wh, lake_root, ledger_root, "2026-10-15", "2022-01", LOADED_AT)
    first_rows = rows_of(first.collect())
    ledger_after = L.read_ledger(spark, ledger_root).count()
    second = R.monthly_refresh(pages, wh, lake_root, ledger_root, "2026-10-15", "2022-01", LOADED_AT)
    assert rows_of(second.collect()) == first_rows
    assert L.read_ledger(spark, ledger_root).count() == ledger_after == 55 + 5
    assert first.where(F.col("report_month") >= F.lit(dt.date(2026, 10, 1))).count() == 0


def test_backfill_then_catch_up_equals_one_backfill(spark, small_dir, scratch):
    pages = spark.read.parquet(f"{small_dir}/feed_pages.parquet")
    a_lake, a_ledger = f"{scratch}/a/lake", f"{scratch}/a/ledger"
    R.historical_backfill(pages, a_lake, a_ledger, "2026-08-10", "2022-01", LOADED_AT)
    R.catch_up_load(pages, a_lake, a_ledger, "2026-10-15", "2022-01", LOADED_AT)
    b_lake, b_ledger = f"{scratch}/b/lake", f"{scratch}/b/ledger"
    R.historical_backfill(pages, b_lake, b_ledger, "2026-10-15", "2022-01", LOADED_AT)
    a = TB.read_month_partitions(spark, a_lake).collect()
    b = TB.read_month_partitions(spark, b_lake).collect()
    assert rows_of(a) == rows_of(b)
    months_a = sorted(r.report_month for r in L.ledger_current_state(L.read_ledger(spark, a_ledger)).collect())
    months_b = sorted(r.report_month for r in L.ledger_current_state(L.read_ledger(spark, b_ledger)).collect())
    assert months_a == months_b and len(months_b) == 57


def test_stopped_refresh_is_repaired_by_rerun(spark, small_dir, scratch):
    pages, lake_root, ledger_root = _setup(spark, small_dir, scratch)
    months = L.missing_month_list(spark, L.read_ledger(spark, ledger_root), "2026-10-15", "2022-01")
    # a run that stopped after writing two months, before the ledger append
    R.load_months(pages, months[:2], lake_root)
    # its rerun stopped too, after rewriting two other months and staging
    R.load_months(pages, months[1:3], lake_root)
    wh = TB.Warehouse(f"{scratch}/wh", suffix="_t3")
    R.publish(spark, wh, lake_root)
    repaired = R.monthly_refresh(pages, wh, lake_root, ledger_root, "2026-10-15", "2022-01", LOADED_AT)

    c_lake, c_ledger = f"{scratch}/c/lake", f"{scratch}/c/ledger"
    TB.adopt_lake(staged_rows(spark.read.parquet(f"{small_dir}/offense_lake.parquet")), c_lake)
    L.copy_ledger(L.read_ledger(spark, f"{small_dir}/load_ledger.parquet"), c_ledger)
    clean = R.monthly_refresh(pages, TB.Warehouse(f"{scratch}/wh2", suffix="_t3b"), c_lake, c_ledger, "2026-10-15", "2022-01", LOADED_AT)
    assert rows_of(repaired.collect()) == rows_of(clean.collect())
    new_rows = L.read_ledger(spark, ledger_root).where(F.col("loaded_at") == F.lit(LOADED_AT))
    assert sorted(r.report_month for r in new_rows.collect()) == months


def test_fact_files_sorted_by_area_and_plan_has_no_join(spark, small_dir, scratch):
    pages, lake_root, _ = _setup(spark, small_dir, scratch)
    wh = TB.Warehouse(f"{scratch}/wh", suffix="_t4")
    fact = R.publish(spark, wh, lake_root)
    files = TB.stored_rows(spark, wh.model(TB.FACT_TABLE), TB.FACT_SCHEMA).select(F.input_file_name().alias("f"), "area").collect()
    by_file = {}
    for r in files:
        by_file.setdefault(r.f, []).append(r.area)
    for areas in by_file.values():
        keyed = [(a is not None, a or "") for a in areas]
        assert keyed == sorted(keyed)
    from beatline.schema import FACT_COLUMNS

    assert spark.table(wh.model(TB.STAGING_VIEW)).columns == FACT_COLUMNS
    plan = spark.table(wh.model(TB.STAGING_VIEW))._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    pruned = fact.where(F.col("report_month") == F.lit(dt.date(2025, 3, 1)))
    assert "PartitionFilters: [isnotnull(report_month" in pruned._jdf.queryExecution().executedPlan().toString()


def test_incremental_refresh_equals_full_rebuild(spark, small_dir, scratch):
    pages, lake_root, ledger_root = _setup(spark, small_dir, scratch)
    wh = TB.Warehouse(f"{scratch}/wh", suffix="_t5")
    # build the tables once, as of an earlier run date
    R.monthly_refresh(pages, wh, lake_root, ledger_root, "2026-08-10", "2022-01", LOADED_AT)
    later = dt.datetime(2026, 10, 15, 11, 0)
    incremental = R.monthly_refresh(pages, wh, lake_root, ledger_root, "2026-10-15", "2022-01", later, incremental=True)
    inc_rows = rows_of(incremental.collect())

    f_lake, f_ledger = f"{scratch}/f/lake", f"{scratch}/f/ledger"
    TB.adopt_lake(staged_rows(spark.read.parquet(f"{small_dir}/offense_lake.parquet")), f_lake)
    L.copy_ledger(L.read_ledger(spark, f"{small_dir}/load_ledger.parquet"), f_ledger)
    full = R.monthly_refresh(pages, TB.Warehouse(f"{scratch}/wh6", suffix="_t6"), f_lake, f_ledger, "2026-10-15", "2022-01", later)
    assert inc_rows == rows_of(full.collect())
    staged = spark.table(wh.source(TB.STAGED_TABLE))
    assert staged.count() == TB.read_month_partitions(spark, f_lake).count()


def test_month_rewrite_clears_a_month_that_became_empty(spark, scratch):
    from beatline.schema import OFFENSE_COLUMNS, OFFENSE_SCHEMA

    jan, feb, mar = dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1)

    def month_rows(month, n):
        base = {c: None for c in OFFENSE_COLUMNS}
        return [
            {**base, "offense_id": f"{month}-{i}", "report_datetime": dt.datetime(month.year, month.month, 2)}
            for i in range(n)
        ]

    def frame(rows):
        df = spark.createDataFrame(rows, OFFENSE_SCHEMA)
        return df.withColumn("report_month", F.trunc(F.to_date("report_datetime"), "month"))

    def counts():
        return {r.report_month: r["count"] for r in TB.read_month_partitions(spark, root).groupBy("report_month").count().collect()}

    root = f"{scratch}/lake"
    TB.write_month_partitions(frame(month_rows(jan, 3) + month_rows(feb, 2) + month_rows(mar, 4)), root, [jan, feb, mar])
    assert counts() == {jan: 3, feb: 2, mar: 4}
    # February is rewritten with no rows: its old rows must go; March is not listed and stays
    TB.write_month_partitions(frame(month_rows(jan, 1)), root, [jan, feb])
    assert counts() == {jan: 1, mar: 4}
    # an input with no rows at all clears every listed month
    TB.write_month_partitions(frame(month_rows(jan, 1)).where(F.lit(False)), root, [jan])
    assert counts() == {mar: 4}


def test_refresh_from_nothing_and_after_a_backfill(spark, small_dir, scratch):
    pages = spark.read.parquet(f"{small_dir}/feed_pages.parquet")
    run = lambda name, *paths: R.monthly_refresh(
        pages, TB.Warehouse(f"{scratch}/{name}", suffix=f"_{name}"), *paths, "2026-10-15", "2022-01", LOADED_AT
    )
    first = rows_of(run("n1", f"{scratch}/n/lake", f"{scratch}/n/ledger").collect())
    R.historical_backfill(pages, f"{scratch}/b/lake", f"{scratch}/b/ledger", "2026-10-15", "2022-01", LOADED_AT)
    assert rows_of(run("n2", f"{scratch}/b/lake", f"{scratch}/b/ledger").collect()) == first and first


def test_incremental_refresh_takes_in_corrected_months(spark, small_dir, scratch):
    pages, lake_root, ledger_root = _setup(spark, small_dir, scratch)
    wh = TB.Warehouse(f"{scratch}/wh", suffix="_c1")
    R.monthly_refresh(pages, wh, lake_root, ledger_root, "2026-08-10", "2022-01", LOADED_AT)
    R.late_corrections_merge(pages, lake_root, ledger_root, scratch, dt.datetime(2026, 9, 1))
    later = dt.datetime(2026, 10, 15, 11, 0)
    found = R.monthly_refresh(pages, wh, lake_root, ledger_root, "2026-10-15", "2022-01", later, incremental=True)
    found = rows_of(found.collect())
    full = R.publish(spark, TB.Warehouse(f"{scratch}/wh2", suffix="_c2"), lake_root)
    assert found == rows_of(full.collect())


def test_corrected_refresh_rewrites_only_what_changed(spark, small_dir, scratch):
    pages, lake_root, ledger_root = _setup(spark, small_dir, scratch)
    wh = TB.Warehouse(f"{scratch}/wh", suffix="_r1")
    run = lambda: R.corrected_refresh(pages, wh, lake_root, ledger_root, "2026-10-15", "2022-01", LOADED_AT)
    R.publish(spark, wh, lake_root)
    files = lambda: {r[0] for r in TB.stored_rows(spark, wh.model(TB.FACT_TABLE), TB.FACT_SCHEMA).select(F.input_file_name()).distinct().collect()}
    before = files()
    found = rows_of(run().collect())
    assert before & files() and before - files()  # some months stay as they are, others are written anew
    full = R.publish(spark, TB.Warehouse(f"{scratch}/wh2", suffix="_r2"), lake_root)
    assert found == rows_of(full.collect())
    loads, after = L.read_ledger(spark, ledger_root).count(), files()
    assert rows_of(run().collect()) == found
    assert L.read_ledger(spark, ledger_root).count() == loads and files() == after


def test_refreshes_do_not_trust_tables_of_another_warehouse(spark, small_dir, scratch):
    """Two deployments use the same table names in one session."""
    pages = spark.read.parquet(f"{small_dir}/feed_pages.parquet")
    results = []
    for job in (R.corrected_refresh, R.monthly_refresh):
        for n, published_before in enumerate((False, True)):
            base = f"{scratch}/{job.__name__}{n}"
            _, lake_root, ledger_root = _setup(spark, small_dir, base)
            if published_before:
                other = f"{scratch}/{job.__name__}-other"
                TB.write_month_partitions(TB.read_month_partitions(spark, lake_root).limit(50), f"{other}/lake")
                R.publish(spark, TB.Warehouse(f"{other}/wh", suffix="_w"), f"{other}/lake")
            else:
                spark.sql("DROP DATABASE IF EXISTS offense_staging_w CASCADE")
                spark.sql("DROP DATABASE IF EXISTS offense_prod_w CASCADE")
            args = (pages, TB.Warehouse(f"{base}/wh", suffix="_w"), lake_root, ledger_root, "2026-10-15", "2022-01", LOADED_AT)
            results.append(rows_of(job(*args).collect()))
            assert rows_of(job(*args).collect()) == results[-1]  # nothing left to do
        assert results[-1] == results[-2] and len(results[-1]) > 1_000
    # the ledger is complete, but the tables of that name lie elsewhere
    R.publish(spark, TB.Warehouse(f"{other}/wh", suffix="_w"), f"{other}/lake")
    assert rows_of(R.monthly_refresh(*args).collect()) == results[-1]


def test_rebuild_that_stops_leaves_the_old_rows(spark, small_dir, scratch):
    _, lake_root, _ = _setup(spark, small_dir, scratch)
    wh = TB.Warehouse(f"{scratch}/wh", suffix="_s1")
    R.publish(spark, wh, lake_root)
    name = wh.model(TB.FACT_TABLE)
    before = rows_of(spark.table(name).collect())
    failing = TB.view_rows(spark, wh.model(TB.STAGING_VIEW)).withColumn(
        "longitude", F.when(F.col("report_month") == F.lit(dt.date(2025, 3, 1)), F.raise_error(F.lit("stopped"))).otherwise(F.col("longitude"))
    )
    with pytest.raises(Exception, match="stopped"):
        TB.rebuild_sorted_table(failing, name, wh.path("fact_prod"), TB.FACT_CLUSTER_KEYS)
    assert rows_of(spark.table(name).collect()) == before


def test_targets_are_refreshed_on_their_own(spark, small_dir, scratch):
    pages, lake_root, ledger_root = _setup(spark, small_dir, scratch)
    wh = TB.Warehouse(f"{scratch}/wh", suffix="_d1")
    run = lambda target: R.corrected_refresh(
        pages, wh, lake_root, ledger_root, "2026-10-15", "2022-01", LOADED_AT, target=target
    )
    R.publish(spark, wh, lake_root, "dev")
    prod = rows_of(run("prod").collect())
    assert rows_of(TB.stored_rows(spark, wh.model(TB.FACT_TABLE, "dev"), TB.FACT_SCHEMA).collect()) != prod
    assert rows_of(run("dev").collect()) == prod


def test_summaries_answer_the_dashboard_questions(spark, small_dir, scratch):
    pages, lake_root, ledger_root = _setup(spark, small_dir, scratch)
    wh = TB.Warehouse(f"{scratch}/wh", suffix="_m1")
    R.publish(spark, wh, lake_root, summaries=True)
    name = wh.model(TB.SUMMARY_TABLE)
    stored = lambda: TB.stored_rows(spark, name, TB.SUMMARY_SCHEMA)
    files = lambda: {r[0] for r in stored().select(F.input_file_name()).distinct().collect()}
    before = files()
    run = lambda: R.corrected_refresh(pages, wh, lake_root, ledger_root, "2026-10-15", "2022-01", LOADED_AT, summaries=True)
    fact = run()
    after = files()
    assert before & after and after - before  # only changed months are renewed
    assert rows_of(stored().collect()) == rows_of(summarized(fact).select(*stored().columns).collect())
    for question in (A.monthly_row_count, A.category_trend, A.top_areas, A.offense_breakdown):
        assert rows_of(question(stored(), rows="offense_count").collect()) == rows_of(question(fact).collect())
    run()
    assert files() == after
