"""Monthly summaries of the fact table, small enough to answer the dashboard's questions at once.

A summary row stands for all fact rows that are equal in month, area, parent group,
offense and label; ``offense_count`` says how many. The dashboard functions take
summaries in place of fact rows, with ``rows="offense_count"``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.schema import LABEL

SUMMARY_KEYS = ["report_month", "area", "offense_parent_group", "offense", LABEL]


def summarized(fact: DataFrame) -> DataFrame:
    """One row per group of equal fact rows. Text compares exactly, and NULL is a value of its own."""
    return fact.groupBy(*SUMMARY_KEYS).agg(F.count(F.lit(1)).alias("offense_count"))
