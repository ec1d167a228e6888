"""Audits that compare landed feed records with the lake and the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.functions.months import month_truncate
from beatline.plans.ledger import ledger_current_state
from beatline.schema import OFFENSE_COLUMNS
from beatline.settings import ensure_checkpoint_dir
from beatline.operators.sql_common import REGULAR_ROWS_SQL
from beatline.sources.feed import GOOD_RECORDS_SQL, decode_records, latest_versions, type_records, typed_good


def _typed_feed(pages: DataFrame) -> DataFrame:
    decoded = decode_records(pages, keep=("page_id", "fetched_at"))
    typed = typed_good(type_records(decoded, keep=("page_id", "record_index")))
    return typed.withColumn("report_month", month_truncate("report_datetime"))


def late_records(pages: DataFrame, ledger: DataFrame, regular: DataFrame) -> DataFrame:
    """Feed records for months already loaded that arrived after the month's
    current load, each marked ``new``, ``same`` or ``changed`` against the lake.

    The ledger is reduced to one row per month before the join. The lake is
    reduced to the late ids first, then to their distinct ids and distinct rows
    (all 17 columns, NULL equal to NULL) and left-joined once each, so an id stored many times
    never multiplies records and the feed is decoded once.
    """
    current = ledger_current_state(ledger).select("report_month", F.col("loaded_at").alias("_loaded_at"))
    late = _typed_feed(pages).join(current, "report_month").where(F.col("fetched_at") > F.col("_loaded_at"))
    ensure_checkpoint_dir(pages.sparkSession)
    late = late.checkpoint(eager=True)  # few records, used twice
    asked = late.select("offense_id").where(F.col("offense_id").isNotNull()).distinct()
    lake = regular.select(*OFFENSE_COLUMNS).join(asked, "offense_id", "left_semi").select(*OFFENSE_COLUMNS)
    ids = lake.select(F.col("offense_id").alias("_id")).distinct().withColumn("_known", F.lit(True))
    versions = lake.distinct().select(*[F.col(c).alias(f"_v_{c}") for c in OFFENSE_COLUMNS]).withColumn(
        "_same", F.lit(True)
    )
    same_cond = None
    for c in OFFENSE_COLUMNS:
        part = F.col(c).eqNullSafe(F.col(f"_v_{c}"))
        same_cond = part if same_cond is None else same_cond & part
    # both lake sides are distinct on the join keys, so each record matches at most once
    out = late.join(ids, F.col("offense_id") == F.col("_id"), "left").join(versions, same_cond, "left")
    kind = (
        F.when(F.col("offense_id").isNull() | F.col("_known").isNull(), F.lit("new"))
        .when(F.col("_same"), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return out.select("page_id", "record_index", "offense_id", "report_month", kind.alias("kind"))


def offense_latest_version(pages: DataFrame, regular: DataFrame) -> DataFrame:
    """One current version per offense id (NULL and ``nan`` excluded): the
    feed's latest record when the id is in the feed, else one lake row, with
    ``conflict`` when the id's lake rows disagree."""
    usable = F.col("offense_id").isNotNull() & (F.col("offense_id") != "nan")
    feed = latest_versions(_typed_feed(pages).where(usable)).select(
        *OFFENSE_COLUMNS, "report_month", F.lit("feed").alias("source"), F.lit(False).alias("conflict")
    )
    rows = F.struct(*[F.col(c) for c in OFFENSE_COLUMNS])
    lake = (
        regular.where(usable)
        .join(feed.select("offense_id"), "offense_id", "left_anti")
        .groupBy("offense_id")
        .agg(F.max(rows).alias("_row"), (F.count_distinct(rows) > 1).alias("conflict"))
        .select(*[F.col(f"_row.{c}").alias(c) for c in OFFENSE_COLUMNS], "conflict")
        .withColumn("report_month", month_truncate("report_datetime"))
        .select(*OFFENSE_COLUMNS, "report_month", F.lit("lake").alias("source"), "conflict")
    )
    return feed.unionByName(lake)


LATE_RECORD_DETECTION_SQL = (
    "WITH cur AS (SELECT report_month, max(loaded_at) AS loaded_at FROM load_ledger GROUP BY 1), "
    f"lake AS (SELECT DISTINCT {', '.join(OFFENSE_COLUMNS)} FROM ({REGULAR_ROWS_SQL}) WHERE offense_id IS NOT NULL), "
    f"late AS (SELECT g.* FROM ({GOOD_RECORDS_SQL}) g JOIN cur ON g.report_month = cur.report_month "
    "WHERE g.fetched_at > cur.loaded_at) "
    "SELECT page_id, record_index, offense_id, report_month, CASE "
    "WHEN offense_id IS NULL OR NOT EXISTS (SELECT 1 FROM lake WHERE lake.offense_id = late.offense_id) THEN 'new' "
    "WHEN EXISTS (SELECT 1 FROM lake WHERE "
    + " AND ".join(f"lake.{c} IS NOT DISTINCT FROM late.{c}" for c in OFFENSE_COLUMNS)
    + ") THEN 'same' ELSE 'changed' END AS kind FROM late"
)
