"""Column lists and Spark schemas of the offense record, fact record and ledger."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 columns of one offense record, in feed order.
OFFENSE_COLUMNS = [
    "report_number",
    "offense_id",
    "offense_start_datetime",
    "offense_end_datetime",
    "report_datetime",
    "group_a_b",
    "crime_against_category",
    "offense_parent_group",
    "offense",
    "offense_code",
    "precinct",
    "sector",
    "beat",
    "mcpp",
    "_100_block_address",
    "longitude",
    "latitude",
]

TIMESTAMP_COLUMNS = ["offense_start_datetime", "offense_end_datetime", "report_datetime"]
DOUBLE_COLUMNS = ["longitude", "latitude"]
STRING_COLUMNS = [c for c in OFFENSE_COLUMNS if c not in TIMESTAMP_COLUMNS + DOUBLE_COLUMNS]


def _type_of(name: str) -> T.DataType:
    if name in TIMESTAMP_COLUMNS:
        return T.TimestampNTZType()
    if name in DOUBLE_COLUMNS:
        return T.DoubleType()
    return T.StringType()


# A feed record as decoded from JSON: every declared key as text.
RAW_RECORD_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in OFFENSE_COLUMNS])

# The typed offense record.
OFFENSE_SCHEMA = T.StructType([T.StructField(c, _type_of(c), True) for c in OFFENSE_COLUMNS])

# The published fact record, in published order.
FACT_COLUMNS = [
    "report_number",
    "offense_id",
    "report_datetime",
    "crime_against_category",
    "offense_parent_group",
    "offense",
    "violent_or_property_category",
    "area",
    "longitude",
    "latitude",
]

LABEL = "violent_or_property_category"

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("report_month", T.DateType(), True),
        T.StructField("row_count", T.LongType(), True),
        T.StructField("loaded_at", T.TimestampNTZType(), True),
    ]
)

FEED_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType(), True),
        T.StructField("requested_from", T.StringType(), True),
        T.StructField("requested_to", T.StringType(), True),
        T.StructField("row_limit", T.IntegerType(), True),
        T.StructField("fetched_at", T.TimestampNTZType(), True),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)
