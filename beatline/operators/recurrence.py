"""How soon the same kind of offense is reported on the same block again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatline.functions.months import first_of_month, ntz
from beatline.settings import to_date

SPANS = (7, 30, 90)


def repeat_block_offenses(current: DataFrame, as_of) -> DataFrame:
    """Per offense, how many reports since last year's start were followed by a
    later one of the same kind on the same block within 7, 30 and 90 days.

    ``current`` holds one row per offense. Only reports with their full follow-up
    time before the open month count. Reports of one instant are summed up first,
    so the window only orders distinct instants.
    """
    as_of = to_date(as_of)
    end = dt.datetime.combine(first_of_month(as_of), dt.time())
    keys = ["offense", "_100_block_address"]
    usable = F.col("report_datetime") < ntz(end)
    for c in keys:
        usable = usable & F.col(c).isNotNull() & (F.col(c) != "nan")
    instants = current.where(usable).groupBy(*keys, "report_datetime").agg(F.count(F.lit(1)).alias("n"))
    later = F.lead("report_datetime").over(Window.partitionBy(*keys).orderBy("report_datetime"))
    rows = instants.withColumn("later", later).where(
        (F.col("report_datetime") >= ntz(dt.datetime(as_of.year - 1, 1, 1)))
        & (F.col("report_datetime") < ntz(end - dt.timedelta(days=max(SPANS))))
    )

    def again(days: int):
        soon = F.col("later") <= F.col("report_datetime") + F.expr(f"INTERVAL '{days}' DAY")
        return F.sum(F.when(soon, F.col("n")).otherwise(0)).alias(f"again_{days}")

    return rows.groupBy("offense").agg(F.sum("n").alias("base_count"), *map(again, SPANS))
