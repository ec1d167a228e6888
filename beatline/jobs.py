"""Named jobs: one function per query, each taking ``(spark, data_dir)``.

``data_dir`` holds the three tables as Parquet: ``offense_lake`` (the lake
as read, with the object each row came from), ``feed_pages`` (landed feed
responses) and ``load_ledger``. Parameters come from the session
(``spark.beatline.asOf``, ``spark.beatline.loadedAt``) or the defaults in
``beatline.settings``. Jobs that write put their files in a fresh folder
under the session's shared work root and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline import settings as S
from beatline.operators import analytics as A
from beatline.operators import quality as Q
from beatline.operators import transforms as X
from beatline.operators.areas import with_area
from beatline.operators.history import offense_history as versions
from beatline.operators.migration import self_join_figures
from beatline.operators.occurrence import occurrence_trend as trend_by_occurrence
from beatline.operators.recurrence import repeat_block_offenses as repeats
from beatline.operators.repair import repaired
from beatline.operators.summaries import SUMMARY_KEYS
from beatline.plans import ledger as L
from beatline.plans import refresh as R
from beatline.plans import tables as TB
from beatline.plans.release import release_preview as preview
from beatline.plans.release_records import release_records
from beatline.schema import FACT_COLUMNS, LABEL, OFFENSE_COLUMNS
from beatline.sources import feed as FD
from beatline.sources import lake as LK


def _lake(spark: SparkSession, data_dir: str) -> DataFrame:
    return LK.read_lake(spark, f"{data_dir}/offense_lake.parquet")


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/feed_pages.parquet")


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.read_ledger(spark, f"{data_dir}/load_ledger.parquet")


def _staged(spark, data_dir) -> DataFrame:
    return LK.staged_rows(_lake(spark, data_dir))


def _all_fact(spark, data_dir) -> DataFrame:
    return X.fact_rows(_staged(spark, data_dir))


def _period_fact(spark, data_dir) -> DataFrame:
    return X.reporting_period_filter(_all_fact(spark, data_dir), S.as_of(spark))


def _period_delays(spark, data_dir, by_area: bool = False) -> DataFrame:
    staged = _staged(spark, data_dir)
    cols = [LABEL, "offense_start_datetime", "report_datetime", "report_month"]
    if by_area:
        cols.insert(0, F.col("mcpp").alias("area"))
    labelled = X.label_rows(staged).select(*cols)
    return A.reporting_delay(X.reporting_period_filter(labelled, S.as_of(spark)))


# Dashboard analytics ----------------------------------------------------------


def monthly_row_count(spark, data_dir):
    return A.monthly_row_count(_staged(spark, data_dir))


def category_trend(spark, data_dir):
    return A.category_trend(_period_fact(spark, data_dir))


def top_areas(spark, data_dir):
    return A.top_areas(_period_fact(spark, data_dir), n=10).select(LABEL, "area", "offense_count", F.col("rank").cast("int"))


def offense_breakdown(spark, data_dir):
    return A.offense_breakdown(_period_fact(spark, data_dir))


def category_share_by_area(spark, data_dir):
    return A.category_share_by_area(_period_fact(spark, data_dir))


def area_month_trend(spark, data_dir):
    return A.area_month_trend(_period_fact(spark, data_dir))


def precinct_rollup(spark, data_dir):
    staged = X.reporting_period_filter(_staged(spark, data_dir), S.as_of(spark))
    return A.precinct_rollup(staged)


def year_over_year_change(spark, data_dir):
    return A.year_over_year_change(_all_fact(spark, data_dir), S.as_of(spark))


def rolling_trend(spark, data_dir):
    return A.rolling_trend(_all_fact(spark, data_dir), S.as_of(spark))


def area_rank_movement(spark, data_dir):
    return A.area_rank_movement(_period_fact(spark, data_dir))


def hour_weekday_profile(spark, data_dir):
    return A.hour_weekday_profile(_period_fact(spark, data_dir))


def reporting_delay_stats(spark, data_dir):
    return A.reporting_delay_stats(_period_delays(spark, data_dir))


def report_delay_by_area(spark, data_dir):
    return A.report_delay_by_area(_period_delays(spark, data_dir, by_area=True))


def offenses_per_report(spark, data_dir):
    return A.offenses_per_report(_period_fact(spark, data_dir))


def grid_hotspots(spark, data_dir):
    return A.grid_hotspots(_period_fact(spark, data_dir), n=20)


def area_anomaly_months(spark, data_dir):
    return A.area_anomaly_months(_all_fact(spark, data_dir), S.as_of(spark))


def approx_distinct_reports(spark, data_dir):
    return A.approx_distinct_reports(_period_fact(spark, data_dir))


def approx_delay_quantiles(spark, data_dir):
    return A.approx_delay_quantiles(_period_delays(spark, data_dir))


def category_trend_slope(spark, data_dir):
    return A.category_trend_slope(_period_fact(spark, data_dir), S.as_of(spark))


def monthly_count_forecast(spark, data_dir):
    return A.monthly_count_forecast(_all_fact(spark, data_dir), S.as_of(spark))


def area_label_drift(spark, data_dir):
    return A.area_label_drift(_period_fact(spark, data_dir))


def block_hotspots(spark, data_dir):
    staged = X.reporting_period_filter(_staged(spark, data_dir), S.as_of(spark))
    labelled = X.label_rows(staged).withColumnRenamed("mcpp", "area")
    return A.block_hotspots(labelled, n=20)


# Row transforms ------------------------------------------------------------------


def classify_offense(spark, data_dir):
    return X.label_rows(LK.regular_rows(_lake(spark, data_dir)).select(*OFFENSE_COLUMNS))


def fact_projection(spark, data_dir):
    return X.fact_projection(X.label_rows(LK.regular_rows(_lake(spark, data_dir))))


def reporting_period_filter(spark, data_dir):
    return _period_fact(spark, data_dir)


def month_range_filter(spark, data_dir, month="2026-05"):
    month = spark.conf.get("spark.beatline.month", None) or month
    rows = LK.regular_rows(_lake(spark, data_dir)).select(*OFFENSE_COLUMNS, "lake_file")
    return X.month_range_filter(rows, S.to_date(month))


def category_self_join(spark, data_dir):
    return X.category_self_join(X.label_rows(LK.regular_rows(_lake(spark, data_dir))))


def report_time_sort(spark, data_dir):
    columns = ["offense_id", "report_number", "report_datetime", "report_month"]
    return X.report_time_positions(_staged(spark, data_dir).select(*columns))


def monthly_row_cap(spark, data_dir):
    n = int(spark.conf.get("spark.beatline.rowCap", str(S.DEFAULT_ROW_LIMIT)))
    return X.monthly_row_cap(_staged(spark, data_dir), n)


def cluster_sort(spark, data_dir):
    """Write each month's rows in cluster-key order; their places in the files
    written give their positions within the month."""
    run = S.new_run_dir(spark, "cluster_sort")
    # ties by all other columns, so that reruns number the rows alike
    keys = [*TB.STAGED_CLUSTER_KEYS, *(c for c in OFFENSE_COLUMNS if c not in TB.STAGED_CLUSTER_KEYS)]
    X.cluster_sort(_staged(spark, data_dir), keys).write.partitionBy("report_month").parquet(f"{run}/clustered")
    return TB.stored_positions(spark, f"{run}/clustered")


def monthly_union(spark, data_dir):
    return LK.regular_rows(_lake(spark, data_dir)).select(*OFFENSE_COLUMNS, "lake_file")


# Month functions -----------------------------------------------------------------


def month_parse(spark, data_dir):
    from beatline.functions.months import month_truncate, parse_bound

    pages = _pages(spark, data_dir)
    out = pages.select("page_id", parse_bound("requested_from").alias("from_ts"), parse_bound("requested_to").alias("to_ts"))
    return out.withColumn("from_month", month_truncate("from_ts"))


def month_shift(spark, data_dir):
    from beatline.functions.months import month_shift as shift

    months = L.ledger_months(_ledger(spark, data_dir))
    return months.select("report_month", shift("report_month", -1).alias("previous_month"), shift("report_month", 1).alias("next_month"))


def month_labels(spark, data_dir):
    from beatline.functions.months import month_labels as labels

    months = L.ledger_months(_ledger(spark, data_dir))
    return months.select("report_month", *[c.alias(k) for k, c in labels("report_month").items()])


def month_truncate(spark, data_dir):
    return _staged(spark, data_dir).select("offense_id", "report_datetime", "report_month")


# Audits --------------------------------------------------------------------------


def duplicate_offense_audit(spark, data_dir):
    return Q.duplicate_offense_audit(LK.regular_rows(_lake(spark, data_dir)))


def self_join_fanout_audit(spark, data_dir):
    return Q.self_join_fanout_audit(X.label_rows(LK.regular_rows(_lake(spark, data_dir))))


def lake_file_audit(spark, data_dir):
    return Q.lake_file_audit(_lake(spark, data_dir))


def lake_month_mismatch(spark, data_dir):
    return Q.lake_month_mismatch(LK.regular_rows(_lake(spark, data_dir)))


def column_null_profile(spark, data_dir):
    return Q.column_null_profile(_staged(spark, data_dir))


def coordinate_quality(spark, data_dir):
    return Q.coordinate_quality(_staged(spark, data_dir))


def label_normalization_audit(spark, data_dir):
    return Q.label_normalization_audit(X.label_rows(_staged(spark, data_dir)))


def offense_code_consistency(spark, data_dir):
    return Q.offense_code_consistency(_staged(spark, data_dir))


def report_consistency(spark, data_dir):
    return Q.report_consistency(_staged(spark, data_dir))


# Feed pages ----------------------------------------------------------------------


def payload_validation(spark, data_dir):
    verdicts = FD.with_verdict(_pages(spark, data_dir))
    quarantine = S.new_run_dir(spark, "payload_validation")
    verdicts.where(~F.col("verdict").isin(FD.VERDICT_OK, FD.VERDICT_EMPTY)).select(
        "page_id", "verdict", "http_status", "body"
    ).write.mode("errorifexists").parquet(f"{quarantine}/pages")
    return Q.payload_validation(verdicts)


def feed_month_coverage(spark, data_dir):
    from beatline.functions.months import month_calendar

    months = month_calendar(spark, S.DEFAULT_START_MONTH, S.as_of(spark))
    return Q.feed_month_coverage(FD.with_verdict(_pages(spark, data_dir)), months)


def truncated_page_check(spark, data_dir):
    return Q.truncated_pages(FD.with_verdict(_pages(spark, data_dir)))


def json_records_scan(spark, data_dir):
    return FD.decode_records(_pages(spark, data_dir))


def typed_cast(spark, data_dir):
    typed = FD.type_records(FD.decode_records(_pages(spark, data_dir)))
    quarantine = S.new_run_dir(spark, "typed_cast")
    FD.quarantined(typed).write.mode("errorifexists").parquet(f"{quarantine}/records")
    return FD.typed_good(typed)


def record_quarantine(spark, data_dir):
    return FD.quarantined(FD.type_records(FD.decode_records(_pages(spark, data_dir))))


def late_record_detection(spark, data_dir):
    from beatline.operators.incremental_audits import late_records

    return late_records(_pages(spark, data_dir), _ledger(spark, data_dir), LK.regular_rows(_lake(spark, data_dir)))


def offense_latest_version(spark, data_dir):
    from beatline.operators.incremental_audits import offense_latest_version as latest

    return latest(_pages(spark, data_dir), LK.regular_rows(_lake(spark, data_dir)))


# Ledger --------------------------------------------------------------------------


def missing_months(spark, data_dir):
    return L.missing_months(spark, _ledger(spark, data_dir), S.as_of(spark), S.DEFAULT_START_MONTH)


def watermark_read(spark, data_dir):
    return L.watermark_read(_ledger(spark, data_dir))


def freshness_check(spark, data_dir):
    return L.freshness_check(spark, _ledger(spark, data_dir), S.as_of(spark), S.DEFAULT_START_MONTH)


def ledger_current_state(spark, data_dir):
    return L.ledger_current_state(_ledger(spark, data_dir))


def ledger_reconciliation(spark, data_dir):
    return L.ledger_reconciliation(_ledger(spark, data_dir), _staged(spark, data_dir))


# Writing jobs --------------------------------------------------------------------


def _lake_copy(spark, data_dir, run: str) -> str:
    """Adopt the lake table's regular rows as a month-partitioned lake folder in ``run``."""
    root = f"{run}/lake"
    TB.adopt_lake(_staged(spark, data_dir), root)
    return root


def _ledger_copy(spark, data_dir, run: str) -> str:
    root = f"{run}/ledger"
    L.copy_ledger(_ledger(spark, data_dir), root)
    return root


def monthly_parquet_sink(spark, data_dir, rewrite_month="2026-08"):
    """Write the typed feed records to an empty month-partitioned folder, then
    rewrite one month on its own; returns the folder."""
    run = S.new_run_dir(spark, "monthly_parquet_sink")
    root = f"{run}/months"
    typed = FD.typed_good(FD.type_records(FD.decode_records(_pages(spark, data_dir))))
    rows = typed.where(F.col("report_datetime").isNotNull()).withColumn(
        "report_month", F.trunc(F.to_date("report_datetime"), "month")
    )
    rows = rows.checkpoint(eager=True)
    TB.write_month_partitions(rows, root)
    month = S.to_date(rewrite_month)
    TB.write_month_partitions(rows.where(F.col("report_month") == F.lit(month)), root)
    return TB.read_month_partitions(spark, root)


def external_table_scan(spark, data_dir):
    """The lake's regular rows, read by table name from the files where they lie."""
    wh = TB.Warehouse(f"{S.new_run_dir(spark, 'external_table_scan')}/warehouse")
    wh.create(spark)
    return TB.register_lake_files(spark, wh.source(TB.LAKE_VIEW), f"{data_dir}/offense_lake.parquet")


def _staged_run(spark, data_dir, job):
    run = S.new_run_dir(spark, job)
    wh = TB.Warehouse(f"{run}/warehouse")
    wh.create(spark)
    lake_name, staged_name = wh.source(TB.LAKE_VIEW), wh.source(TB.STAGED_TABLE)
    TB.register_lake_files(spark, lake_name, f"{data_dir}/offense_lake.parquet")
    TB.staged_table(spark, lake_name, staged_name, wh.path("staged"))
    return wh, staged_name


def staged_table_sink(spark, data_dir):
    _, staged_name = _staged_run(spark, data_dir, "staged_table_sink")
    return TB.stored_rows(spark, staged_name)


def lake_staging(spark, data_dir):
    _, staged_name = _staged_run(spark, data_dir, "lake_staging")
    return TB.stored_rows(spark, staged_name)


def staging_view(spark, data_dir):
    wh, staged_name = _staged_run(spark, data_dir, "staging_view")
    view = TB.publish_staging_view(spark, staged_name, wh.model(TB.STAGING_VIEW, "prod"))
    return view.select(*FACT_COLUMNS)


def fact_table_sink(spark, data_dir):
    wh, staged_name = _staged_run(spark, data_dir, "fact_table_sink")
    view, fact = wh.model(TB.STAGING_VIEW), wh.model(TB.FACT_TABLE)
    TB.publish_staging_view(spark, staged_name, view)
    TB.fact_table(spark, view, fact, wh.path("fact_prod"))
    return TB.stored_rows(spark, fact, TB.FACT_SCHEMA)


def fact_publish(spark, data_dir):
    run = S.new_run_dir(spark, "fact_publish")
    lake_root = _lake_copy(spark, data_dir, run)
    return R.publish(spark, TB.Warehouse(f"{run}/warehouse"), lake_root, "prod")


def catalog_table_scan(spark, data_dir, target=None):
    """Publish the fact model to both targets (dev from the current year's
    months only) and read it back by logical name."""
    target = target or spark.conf.get("spark.beatline.target", "prod")
    wh, staged_name = _staged_run(spark, data_dir, "catalog_table_scan")
    dev_year = S.as_of(spark).year
    for tgt in ("prod", "dev"):
        view = wh.model(TB.STAGING_VIEW, tgt)
        TB.publish_staging_view(spark, staged_name, view)
        src = TB.view_rows(spark, view)
        if tgt == "dev":
            src = src.where(F.year("report_month") == dev_year)
        TB.rebuild_sorted_table(src, wh.model(TB.FACT_TABLE, tgt), wh.path(f"fact_{tgt}"), TB.FACT_CLUSTER_KEYS)
    return TB.resolve(spark, wh, TB.FACT_TABLE, target)


def historical_backfill(spark, data_dir):
    run = S.new_run_dir(spark, "historical_backfill")
    return R.historical_backfill(
        _pages(spark, data_dir), f"{run}/lake", f"{run}/ledger", S.as_of(spark), S.DEFAULT_START_MONTH,
        S.loaded_at(spark), f"{run}/quarantine",
    )


def catch_up_load(spark, data_dir):
    run = S.new_run_dir(spark, "catch_up_load")
    ledger_root = _ledger_copy(spark, data_dir, run)
    _, rows = R.catch_up_load(
        _pages(spark, data_dir), f"{run}/lake", ledger_root, S.as_of(spark), S.DEFAULT_START_MONTH,
        S.loaded_at(spark), f"{run}/quarantine",
    )
    return rows


def watermark_commit(spark, data_dir):
    run = S.new_run_dir(spark, "watermark_commit")
    ledger_root = _ledger_copy(spark, data_dir, run)
    R.catch_up_load(
        _pages(spark, data_dir), f"{run}/lake", ledger_root, S.as_of(spark), S.DEFAULT_START_MONTH,
        S.loaded_at(spark), f"{run}/quarantine",
    )
    return L.read_ledger(spark, ledger_root)


def monthly_refresh(spark, data_dir):
    run = S.new_run_dir(spark, "monthly_refresh")
    lake_root = _lake_copy(spark, data_dir, run)
    ledger_root = _ledger_copy(spark, data_dir, run)
    wh = TB.Warehouse(f"{run}/warehouse")
    return R.monthly_refresh(
        _pages(spark, data_dir), wh, lake_root, ledger_root, S.as_of(spark), S.DEFAULT_START_MONTH, S.loaded_at(spark)
    )


def first_refresh(spark, data_dir):
    """The first run of an empty installation: load, stage, classify and publish every closed month."""
    run = S.new_run_dir(spark, "first_refresh")
    return R.monthly_refresh(
        _pages(spark, data_dir), TB.Warehouse(f"{run}/warehouse"), f"{run}/lake", f"{run}/ledger",
        S.as_of(spark), S.DEFAULT_START_MONTH, S.loaded_at(spark),
    )


def lake_repair(spark, data_dir):
    """A new lake by month, without the faults of the given one."""
    root = f"{S.new_run_dir(spark, 'lake_repair')}/lake"
    rows = LK.with_report_month(repaired(LK.regular_rows(_lake(spark, data_dir))))
    TB.write_month_partitions(rows, root)
    return TB.read_month_partitions(spark, root)


def repeat_block_offenses(spark, data_dir):
    """How often the same kind of offense is reported on a block again."""
    return repeats(offense_latest_version(spark, data_dir).where(~F.col("conflict")), S.as_of(spark))


def offense_history(spark, data_dir):
    """Every version of every offense, with the time span in which it held."""
    return versions(_pages(spark, data_dir), LK.regular_rows(_lake(spark, data_dir)))


def corrected_refresh(spark, data_dir):
    """The monthly run that also corrects loaded months; returns the fact table."""
    run = S.new_run_dir(spark, "corrected_refresh")
    lake_root = _lake_copy(spark, data_dir, run)
    ledger_root = _ledger_copy(spark, data_dir, run)
    return R.corrected_refresh(
        _pages(spark, data_dir), TB.Warehouse(f"{run}/warehouse"), lake_root, ledger_root,
        S.as_of(spark), S.DEFAULT_START_MONTH, S.loaded_at(spark),
    )


def quarantine_release(spark, data_dir):
    """The monthly run with corrections, then a release of set-aside records whose offense is found
    nowhere else; returns the released records."""
    run = S.new_run_dir(spark, "quarantine_release")
    lake_root, ledger_root = _lake_copy(spark, data_dir, run), _ledger_copy(spark, data_dir, run)
    pages, wh = _pages(spark, data_dir), TB.Warehouse(f"{run}/warehouse")
    loaded_at = S.loaded_at(spark)
    R.corrected_refresh(pages, wh, lake_root, ledger_root, S.as_of(spark), S.DEFAULT_START_MONTH, loaded_at)
    return release_records(pages, _staged(spark, data_dir), wh, lake_root, ledger_root, loaded_at)


def summary_refresh(spark, data_dir):
    """Monthly summaries of the published table, renewed by the run that corrects it."""
    run = S.new_run_dir(spark, "summary_refresh")
    lake_root, ledger_root = _lake_copy(spark, data_dir, run), _ledger_copy(spark, data_dir, run)
    wh = TB.Warehouse(f"{run}/warehouse")
    R.publish(spark, wh, lake_root, summaries=True)
    R.corrected_refresh(
        _pages(spark, data_dir), wh, lake_root, ledger_root,
        S.as_of(spark), S.DEFAULT_START_MONTH, S.loaded_at(spark), summaries=True,
    )
    return TB.stored_rows(spark, wh.model(TB.SUMMARY_TABLE), TB.SUMMARY_SCHEMA).select(*SUMMARY_KEYS, "offense_count")


def release_preview(spark, data_dir):
    """Which dashboard figures the next release would change; prod and ledger stay as they are."""
    run = S.new_run_dir(spark, "release_preview")
    lake_root, ledger_root = _lake_copy(spark, data_dir, run), _ledger_copy(spark, data_dir, run)
    wh = TB.Warehouse(f"{run}/warehouse")
    R.publish(spark, wh, lake_root)
    return preview(
        _pages(spark, data_dir), wh, lake_root, ledger_root, S.as_of(spark), S.DEFAULT_START_MONTH, S.loaded_at(spark)
    )


def _rows_after(spark, data_dir, rows):
    """Labelled lake rows as ``rows`` says a refresh leaves them."""
    args = (_pages(spark, data_dir), _staged(spark, data_dir), _ledger(spark, data_dir))
    return X.label_rows(rows(*args, S.as_of(spark), S.DEFAULT_START_MONTH))


def migration_check(spark, data_dir):
    """How figures of the old id self-join differ from the new ones, and why."""
    return self_join_figures(_rows_after(spark, data_dir, R.refreshed_rows))


def occurrence_trend(spark, data_dir):
    """Violent and property offenses by the month in which they happened."""
    return trend_by_occurrence(_rows_after(spark, data_dir, R.corrected_rows), S.as_of(spark), S.DEFAULT_START_MONTH)


def area_recovery(spark, data_dir):
    """The repaired lake rows, each with the best known area."""
    return with_area(LK.with_report_month(repaired(LK.regular_rows(_lake(spark, data_dir)))))


def late_corrections_merge(spark, data_dir):
    run = S.new_run_dir(spark, "late_corrections_merge")
    lake_root = _lake_copy(spark, data_dir, run)
    ledger_root = _ledger_copy(spark, data_dir, run)
    return R.late_corrections_merge(_pages(spark, data_dir), lake_root, ledger_root, run, S.loaded_at(spark))


# Streaming -----------------------------------------------------------------------


def _stream_run(spark, data_dir, job):
    """Pages land as files of the page table, which may be one file or a folder."""
    return f"{data_dir}/feed_pages.parquet", S.new_run_dir(spark, job)


def stream_pickup(spark, data_dir):
    from beatline.streaming.pickup import stream_pickup as pickup

    landing, run = _stream_run(spark, data_dir, "stream_pickup")
    args = (spark, landing, f"{run}/out", f"{run}/checkpoint", f"{run}/quarantine", S.as_of(spark))
    pickup(*args)
    # a restart over the same checkpoint finds no new pages and adds nothing
    return pickup(*args)


def _latest_table(spark, data_dir, job):
    from beatline.streaming.pickup import stream_latest

    landing, run = _stream_run(spark, data_dir, job)
    for _ in range(2):
        stream_latest(spark, landing, f"{run}/latest", f"{run}/checkpoint")
    return f"{run}/latest"


def stream_latest_version(spark, data_dir):
    from beatline.streaming.pickup import read_latest

    return read_latest(spark, _latest_table(spark, data_dir, "stream_latest_version"))


def stream_monthly_counts(spark, data_dir):
    from beatline.streaming.pickup import read_counts

    return read_counts(spark, _latest_table(spark, data_dir, "stream_monthly_counts"))
