"""How dashboard figures made by an id self-join differ from one row per offense."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.schema import LABEL


def self_join_figures(labeled: DataFrame) -> DataFrame:
    """Per month and label, what an id self-join counts and where its surplus comes from.

    The join stores a missing id as the text ``nan`` and shows every row under
    the label of each row with its id. ``original_count`` are its rows, ``new_count`` those
    paired with themselves, ``missing_ids`` other pairs without an id and
    ``repeated_ids`` all others. Rows are counted per id, month and label before anything is
    joined, so an id on many rows meets itself as a few counts.
    """
    identity = F.coalesce("offense_id", F.lit("nan"))
    counts = labeled.groupBy(identity.alias("id"), "report_month", LABEL).agg(F.count(F.lit(1)).alias("n"))
    months = counts.groupBy("id", "report_month").agg(F.sum("n").alias("rows"))
    labels = counts.groupBy("id", LABEL).agg(F.sum("n").alias("labels"))
    pairs = months.join(labels, "id").withColumn("pairs", F.col("rows") * F.col("labels"))
    missing = F.col("id") == "nan"
    # pairs of each id, less each row's pair with itself
    figures = pairs.select("report_month", LABEL, missing.alias("missing"), "pairs", F.lit(0).cast("long").alias("own")).unionByName(
        counts.select("report_month", LABEL, missing.alias("missing"), F.lit(0).cast("long").alias("pairs"), F.col("n").alias("own"))
    )
    others = F.col("pairs") - F.col("own")
    return figures.groupBy("report_month", LABEL).agg(
        F.sum("pairs").alias("original_count"),
        F.sum("own").alias("new_count"),
        F.sum(F.when(F.col("missing"), others).otherwise(0)).alias("missing_ids"),
        F.sum(F.when(~F.col("missing"), others).otherwise(0)).alias("repeated_ids"),
    )
