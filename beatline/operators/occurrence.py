"""Trends by the month in which offenses happened, with an estimate of those not yet reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatline.functions.months import add_months, first_of_month, month_calendar, month_truncate, reporting_period
from beatline.operators.analytics import TREND_LABELS
from beatline.schema import LABEL

# Reports count up to this many months after the offense.
LATEST = 12


def occurrence_trend(labeled: DataFrame, as_of, start_month) -> DataFrame:
    """Violent and property offenses per ``offense_month``, as reported so far and as estimated.

    Of an offense month's rows, those reported within k months are compared with those within k - 1,
    over all months old enough to tell. This growth, applied for each month of delay that is still open,
    gives ``estimated_count``. Rows reported before they happened or over a year later are
    left out. The rows are read once into one count per label, month and delay; all else works on those.
    """
    spark = labeled.sparkSession
    start, end = first_of_month(start_month), first_of_month(as_of)
    happened = month_truncate("offense_start_datetime")
    delay = F.months_between("report_month", happened).cast("int")
    rows = labeled.where(F.col(LABEL).isin(TREND_LABELS)).select(LABEL, happened.alias("offense_month"), delay.alias("delay"))
    rows = rows.where((F.col("offense_month") >= F.lit(start)) & F.col("delay").between(0, LATEST))
    counts = rows.groupBy(LABEL, "offense_month", "delay").agg(F.count(F.lit(1)).alias("n"))

    labels = F.explode(F.array(*map(F.lit, TREND_LABELS))).alias(LABEL)
    grid = month_calendar(spark, start, end).select(F.col("report_month").alias("offense_month"), labels)
    grid = grid.withColumn("delay", F.explode(F.sequence(F.lit(0), F.lit(LATEST))))
    so_far = Window.partitionBy(LABEL, "offense_month").orderBy("delay")
    reached = grid.join(counts, [LABEL, "offense_month", "delay"], "left").select(
        LABEL, "offense_month", "delay", F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("reported")
    )
    reached = reached.withColumn("earlier", F.lag("reported").over(so_far))

    age = F.months_between(F.lit(add_months(end, -1)), "offense_month").cast("int")
    growth = reached.where((F.col("delay") > 0) & (age >= F.col("delay"))).groupBy(LABEL, "delay").agg(
        F.coalesce(F.try_divide(F.sum("reported"), F.sum("earlier")), F.lit(1.0)).alias("growth")
    )
    shown = reached.where((F.col("delay") == F.least(age, F.lit(LATEST))) & (F.col("offense_month") >= F.lit(reporting_period(as_of)[0])))
    later = growth.select(F.col(LABEL).alias("_label"), F.col("delay").alias("_delay"), "growth")
    open_months = shown.join(later, (F.col(LABEL) == F.col("_label")) & (F.col("_delay") > F.col("delay")), "left")
    return open_months.groupBy("offense_month", LABEL).agg(
        F.max("reported").alias("reported_count"),
        (F.max("reported") * F.coalesce(F.product("growth"), F.lit(1.0))).alias("estimated_count"),
    )
