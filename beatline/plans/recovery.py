"""Putting back lake months that were deleted, from the staged table built before."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.operators.transforms import in_months
from beatline.plans import tables as TB


def _month_counts(rows: DataFrame) -> dict[dt.date | None, int]:
    return {r["report_month"]: r["count"] for r in rows.groupBy("report_month").count().collect()}


def restore_months(spark: SparkSession, staged_name: str, lake_root: str) -> list[dt.date | None]:
    """Write the months that the staged table has and the lake lacks back to the lake; returns them.

    Months still in the lake stay as they are, and the staged table is only read. If a restored month
    doesn't come back with all its rows, the job stops before any table is rebuilt from the lake. None
    stands for rows without a month.
    """
    staged = TB.stored_rows(spark, staged_name)
    try:
        left = _month_counts(TB.read_month_partitions(spark, lake_root))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        left = {}
    wanted = {month: n for month, n in _month_counts(staged).items() if month not in left}
    if wanted:
        months = [*wanted]
        TB.write_month_partitions(staged.where(in_months("report_month", months)), lake_root, months)
        restored = _month_counts(TB.read_month_partitions(spark, lake_root).where(in_months("report_month", months)))
        if restored != wanted:
            raise RuntimeError(f"lake months could not be restored in full: {wanted} rows wanted, {restored} found")
    return [*wanted]
