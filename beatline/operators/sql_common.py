"""Shared fragments of the reference SQL (DuckDB dialect) that the tests run
over the same tables to check the Spark plans. Defaults: run date 2026-10-15,
so the reporting period is 2025-01-01 up to 2026-10-01."""

from __future__ import annotations

from beatline.functions.classify import OFFENSE_RULES

# Regular rows of the lake table.
REGULAR_ROWS_SQL = (
    "SELECT * FROM offense_lake "
    "WHERE starts_with(lake_file, 'offense_data/offenses_') AND suffix(lake_file, '.parquet')"
)

# The offense label as one CASE expression over the rule list.
LABEL_CASE_SQL = (
    "CASE "
    + " ".join(f"WHEN {col} = '{val}' THEN '{label}'" for col, val, label in OFFENSE_RULES)
    + " ELSE 'other' END"
)

# Fact rows of every regular row, with the label and report month.
ALL_FACT_ROWS_SQL = (
    "SELECT report_number, offense_id, report_datetime, crime_against_category, "
    "offense_parent_group, offense, "
    f"{LABEL_CASE_SQL} AS violent_or_property_category, mcpp AS area, longitude, latitude, "
    "offense_start_datetime, precinct, sector, beat, "
    "CAST(date_trunc('month', report_datetime) AS DATE) AS report_month "
    f"FROM ({REGULAR_ROWS_SQL})"
)

# Fact rows in the default reporting period.
FACT_ROWS_SQL = (
    f"SELECT * FROM ({ALL_FACT_ROWS_SQL}) "
    "WHERE report_datetime >= TIMESTAMP '2025-01-01 00:00:00' "
    "AND report_datetime < TIMESTAMP '2026-10-01 00:00:00'"
)
