"""Every job with reference SQL returns exactly the rows DuckDB computes."""

import os

import pytest

from beatline import jobs
from beatline.reference_sql import REFERENCE_SQL
from tests.helpers import duck, rows_of


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, small_dir, name):
    got = getattr(jobs, name)(spark, small_dir).collect()
    expected = duck(small_dir).execute(REFERENCE_SQL[name]).fetchall()
    assert rows_of(got) == rows_of(expected)


@pytest.mark.parametrize(
    "name",
    ["category_trend", "top_areas", "duplicate_offense_audit", "typed_cast", "record_quarantine",
     "late_record_detection", "column_null_profile", "offense_code_consistency", "report_time_sort",
     "reporting_delay_stats", "report_delay_by_area"],
)
def test_job_matches_reference_sql_on_dirty_tables(spark, data_root, name):
    data_dir = f"{data_root}/odd"
    if not os.path.isdir(data_dir):
        pytest.skip("no dirty copy of the tables")
    got = getattr(jobs, name)(spark, data_dir).collect()
    expected = duck(data_dir).execute(REFERENCE_SQL[name]).fetchall()
    assert rows_of(got) == rows_of(expected)


def test_schema_types(spark, small_dir):
    assert jobs.top_areas(spark, small_dir).schema.simpleString() == (
        "struct<violent_or_property_category:string,area:string,offense_count:bigint,rank:int>"
    )
    assert jobs.category_trend(spark, small_dir).schema.simpleString() == (
        "struct<report_month:date,violent_or_property_category:string,offense_count:bigint>"
    )
