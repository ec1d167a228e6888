"""The offense lake: the union of monthly Parquet objects written by loads.

A lake table carries the 17 typed columns and ``lake_file``, the object each
row was read from. Only regular month objects count as lake content; backup
copies (``.bak``), scratch folders and hand-made fix files are not.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions.months import month_truncate
from beatline.schema import OFFENSE_COLUMNS, OFFENSE_SCHEMA

# Regular month objects: this prefix and suffix, compared case-sensitively.
REGULAR_PREFIX = "offense_data/offenses_"
REGULAR_SUFFIX = ".parquet"
# The month an object name refers to: the last YYYY-MM or YYYY-M after one of these stems.
_FILE_MONTH_RE = r"^.*(?:offenses_|manual_fix_)(\d{4}-\d{1,2})"


def read_lake(spark: SparkSession, path: str) -> DataFrame:
    """A lake table: the 17 columns and ``lake_file``."""
    return spark.read.parquet(path)


def read_lake_objects(spark: SparkSession, root: str, regular_only: bool = False) -> DataFrame:
    """The lake as a folder of Parquet objects: every object under ``root``
    with ``lake_file``, its path relative to ``root``. Objects inside folders
    whose names start with ``_`` or ``.`` (scratch copies) are never listed
    by Spark's file index, and none of them is a regular object.

    With ``regular_only`` the listing is first narrowed by a file-name glob
    (``offenses_*.parquet``), so backups and other objects are never opened;
    the exact prefix test then drops same-named objects in other folders.
    """
    reader = spark.read.schema(OFFENSE_SCHEMA).option("recursiveFileLookup", "true")
    if regular_only:
        reader = reader.option("pathGlobFilter", "offenses_*" + REGULAR_SUFFIX)
    # file paths come back as URIs; compare them without the scheme
    base = re.sub(r"^([a-zA-Z][\w+.-]*:)?/*", "", root.rstrip("/"))
    path = F.regexp_replace(F.col("_metadata.file_path"), r"^([a-zA-Z][\w+.-]*:)?/*", "")
    out = reader.parquet(root).select(*OFFENSE_COLUMNS, F.substring(path, len(base) + 2, 1 << 20).alias("lake_file"))
    return regular_rows(out) if regular_only else out


def is_regular_file(c: str | Column = "lake_file") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.startswith(REGULAR_PREFIX) & col.endswith(REGULAR_SUFFIX)


def regular_rows(lake: DataFrame) -> DataFrame:
    """Rows of regular month objects only; the implicit union of the month files."""
    return lake.where(is_regular_file("lake_file"))


def file_month(c: str | Column = "lake_file") -> Column:
    """First day of the month an object's name refers to, NULL if none."""
    col = F.col(c) if isinstance(c, str) else c
    text = F.regexp_extract(col, _FILE_MONTH_RE, 1)
    return F.when(text != "", F.call_function("try_to_date", text, F.lit("yyyy-M")))


def with_report_month(df: DataFrame) -> DataFrame:
    return df.withColumn("report_month", month_truncate("report_datetime"))


def staged_rows(lake: DataFrame) -> DataFrame:
    """Regular rows with the 17 typed columns and ``report_month``."""
    return with_report_month(regular_rows(lake).select(*OFFENSE_COLUMNS))
