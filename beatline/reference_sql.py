"""Index of the reference SQL kept beside each query's code.

Each value is DuckDB SQL over the tables ``offense_lake``, ``feed_pages`` and
``load_ledger`` with the default parameters; the tests run it and compare
its rows with the Spark job of the same name. Queries whose result is an
estimate, or where the order of tied rows is free, have no entry.
"""

from __future__ import annotations

from beatline.functions.months import MONTH_PARSE_SQL
from beatline.operators import analytics as A
from beatline.operators import incremental_audits as IA
from beatline.operators import quality as Q
from beatline.operators import transforms as X
from beatline.operators.history import OFFENSE_HISTORY_SQL
from beatline.plans import ledger as L
from beatline.plans import refresh as R
from beatline.plans.release import RELEASE_PREVIEW_SQL
from beatline.plans.release_records import QUARANTINE_RELEASE_SQL
from beatline.sources import feed as FD

REFERENCE_SQL = {
    "monthly_row_count": A.MONTHLY_ROW_COUNT_SQL,
    "category_trend": A.CATEGORY_TREND_SQL,
    "top_areas": A.TOP_AREAS_SQL,
    "offense_breakdown": A.OFFENSE_BREAKDOWN_SQL,
    "category_share_by_area": A.CATEGORY_SHARE_BY_AREA_SQL,
    "area_month_trend": A.AREA_MONTH_TREND_SQL,
    "precinct_rollup": A.PRECINCT_ROLLUP_SQL,
    "year_over_year_change": A.YEAR_OVER_YEAR_CHANGE_SQL,
    "rolling_trend": A.ROLLING_TREND_SQL,
    "area_rank_movement": A.AREA_RANK_MOVEMENT_SQL,
    "hour_weekday_profile": A.HOUR_WEEKDAY_PROFILE_SQL,
    "reporting_delay_stats": A.REPORTING_DELAY_STATS_SQL,
    "report_delay_by_area": A.REPORT_DELAY_BY_AREA_SQL,
    "offenses_per_report": A.OFFENSES_PER_REPORT_SQL,
    "grid_hotspots": A.GRID_HOTSPOTS_SQL,
    "area_anomaly_months": A.AREA_ANOMALY_MONTHS_SQL,
    "category_trend_slope": A.CATEGORY_TREND_SLOPE_SQL,
    "area_label_drift": A.AREA_LABEL_DRIFT_SQL,
    "block_hotspots": A.BLOCK_HOTSPOTS_SQL,
    "duplicate_offense_audit": Q.DUPLICATE_OFFENSE_AUDIT_SQL,
    "self_join_fanout_audit": Q.SELF_JOIN_FANOUT_AUDIT_SQL,
    "lake_file_audit": Q.LAKE_FILE_AUDIT_SQL,
    "lake_month_mismatch": Q.LAKE_MONTH_MISMATCH_SQL,
    "column_null_profile": Q.COLUMN_NULL_PROFILE_SQL,
    "coordinate_quality": Q.COORDINATE_QUALITY_SQL,
    "label_normalization_audit": Q.LABEL_NORMALIZATION_AUDIT_SQL,
    "offense_code_consistency": Q.OFFENSE_CODE_CONSISTENCY_SQL,
    "report_consistency": Q.REPORT_CONSISTENCY_SQL,
    "truncated_page_check": Q.TRUNCATED_PAGE_CHECK_SQL,
    "payload_validation": Q.PAYLOAD_VALIDATION_SQL,
    "classify_offense": X.CLASSIFY_OFFENSE_SQL,
    "fact_projection": X.FACT_PROJECTION_SQL,
    "reporting_period_filter": X.REPORTING_PERIOD_FILTER_SQL,
    "month_range_filter": X.MONTH_RANGE_FILTER_SQL,
    "monthly_union": X.MONTHLY_UNION_SQL,
    "month_truncate": X.MONTH_TRUNCATE_SQL,
    "category_self_join": X.CATEGORY_SELF_JOIN_SQL,
    "report_time_sort": X.REPORT_TIME_SORT_SQL,
    "monthly_row_cap": X.MONTHLY_ROW_CAP_SQL,
    "cluster_sort": X.CLUSTER_SORT_SQL,
    "external_table_scan": X.STAGED_ROWS_SQL,
    "lake_staging": X.STAGED_ROWS_SQL,
    "staged_table_sink": X.STAGED_ROWS_SQL,
    "staging_view": X.FACT_PROJECTION_SQL,
    "fact_table_sink": X.FACT_TABLE_SQL,
    "fact_publish": X.FACT_TABLE_SQL,
    "catalog_table_scan": X.FACT_TABLE_SQL,
    "missing_months": L.MISSING_MONTHS_SQL,
    "watermark_read": L.WATERMARK_READ_SQL,
    "freshness_check": L.FRESHNESS_CHECK_SQL,
    "ledger_current_state": L.LEDGER_CURRENT_STATE_SQL,
    "ledger_reconciliation": L.LEDGER_RECONCILIATION_SQL,
    "month_shift": L.MONTH_SHIFT_SQL,
    "month_labels": L.MONTH_LABELS_SQL,
    "month_parse": MONTH_PARSE_SQL,
    "json_records_scan": FD.JSON_RECORDS_SCAN_SQL,
    "typed_cast": FD.TYPED_CAST_SQL,
    "record_quarantine": FD.RECORD_QUARANTINE_SQL,
    "historical_backfill": R.HISTORICAL_BACKFILL_SQL,
    "catch_up_load": R.CATCH_UP_LOAD_SQL,
    "watermark_commit": R.WATERMARK_COMMIT_SQL,
    "monthly_refresh": R.MONTHLY_REFRESH_SQL,
    "corrected_refresh": R.CORRECTED_REFRESH_SQL,
    "quarantine_release": QUARANTINE_RELEASE_SQL,
    "summary_refresh": R.SUMMARY_REFRESH_SQL,
    "release_preview": RELEASE_PREVIEW_SQL,
    "migration_check": R.MIGRATION_CHECK_SQL,
    "occurrence_trend": R.OCCURRENCE_TREND_SQL,
    "offense_history": OFFENSE_HISTORY_SQL,
    "late_corrections_merge": R.LATE_CORRECTIONS_MERGE_SQL,
    "monthly_parquet_sink": R.MONTHLY_PARQUET_SINK_SQL,
    "late_record_detection": IA.LATE_RECORD_DETECTION_SQL,
    "stream_pickup": R.STREAM_PICKUP_SQL,
    "stream_latest_version": R.STREAM_LATEST_VERSION_SQL,
    "stream_monthly_counts": R.STREAM_MONTHLY_COUNTS_SQL,
}
