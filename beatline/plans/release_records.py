"""Releasing feed records from quarantine.

A record with a bad coordinate or offense time is set aside as a whole, although its
offense, area and report time are fine. If no other record and no lake row has
the offense, the dashboard would lack it. Such records are loaded with their bad values left out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions.months import month_truncate, ntz
from beatline.operators.transforms import in_months
from beatline.plans import ledger as L
from beatline.plans import refresh as R
from beatline.plans import tables as TB
from beatline.plans.ledger import MISSING_MONTHS_SQL
from beatline.operators.sql_common import REGULAR_ROWS_SQL
from beatline.schema import OFFENSE_COLUMNS
from beatline.settings import ensure_checkpoint_dir
from beatline.sources.feed import TYPED_RECORDS_SQL, latest_versions


def releasable(typed: DataFrame, known: DataFrame, months: list[dt.date]) -> DataFrame:
    """The set-aside records to load: the latest per offense among those reported in ``months``
    whose offense neither a well-formed record nor ``known`` (a table with ``offense_id``) has."""
    month = month_truncate("report_datetime")
    bad = typed.where(F.size("failed_columns") > 0).withColumn("report_month", month).where(in_months("report_month", months))
    good = typed.where(F.size("failed_columns") == 0).select("offense_id")
    return latest_versions(bad).join(good.unionByName(known.select("offense_id")), "offense_id", "left_anti")


def release_records(
    pages: DataFrame, known: DataFrame, warehouse: TB.Warehouse, lake_root: str, ledger_root: str, loaded_at,
    partitions: int | None = None, target: str = "prod",
) -> DataFrame:
    """Add the releasable records of the ledger's months to the lake and republish those months.

    ``known`` has offenses that the lake held once, so that none comes back that a load replaced.
    Returns the released records. A second run finds none, since the lake has them; one that
    follows a stopped run republishes the months it left open. A well-formed record that lands
    later replaces the released one, like any lake row of its offense.
    """
    spark = pages.sparkSession
    ensure_checkpoint_dir(spark)
    months = [r[0] for r in L.ledger_months(L.read_ledger(spark, ledger_root)).collect()]
    lake = TB.read_month_partitions(spark, lake_root)
    typed = R.typed_records(pages)
    known = known.select("offense_id").unionByName(lake.select("offense_id"))
    # stored before the lake is written, which is read for it
    released = releasable(typed, known, months).checkpoint(eager=True)
    typed.unpersist()
    touched = [r[0] for r in released.select("report_month").distinct().collect()]
    changed = [*{*touched, *R.stopped_months(spark, warehouse)}]
    if changed:
        stamp = ntz(dt.datetime.now()).alias("released_at")
        released.select("page_id", "record_index", stamp).write.mode("append").parquet(warehouse.path("quarantine", "released"))
        columns = [*OFFENSE_COLUMNS, "report_month"]
        kept = lake.where(in_months("report_month", changed)).select(*columns)
        rows = kept.unionByName(released.select(*columns)).checkpoint(eager=True)
        R.apply_corrections(R.Corrections(changed, {*months}, rows), warehouse, lake_root, ledger_root, loaded_at, partitions, target)
    return released.select(*OFFENSE_COLUMNS, "report_month", "failed_columns")


def held_records(spark: SparkSession, warehouse: TB.Warehouse) -> DataFrame:
    """The records still in quarantine: set aside by a load and not released since."""
    records = spark.read.parquet(warehouse.path("quarantine", "records"))
    try:
        released = spark.read.parquet(warehouse.path("quarantine", "released"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return records
    return records.join(released, ["page_id", "record_index"], "left_anti")


# Reference SQL (DuckDB), defaults: run date 2026-10-15, start month 2022-01.
QUARANTINE_RELEASE_SQL = (
    f"WITH t AS ({TYPED_RECORDS_SQL}), "
    "q AS (SELECT *, CAST(date_trunc('month', report_datetime) AS DATE) AS report_month FROM t "
    "WHERE len(failed_columns) > 0 AND offense_id IS NOT NULL), "
    "c AS (SELECT *, row_number() OVER (PARTITION BY offense_id ORDER BY fetched_at DESC, page_id DESC, record_index DESC) AS rn "
    f"FROM q WHERE report_month IN (SELECT report_month FROM ({MISSING_MONTHS_SQL}) UNION SELECT report_month FROM load_ledger) "
    f"AND NOT EXISTS (SELECT 1 FROM ({REGULAR_ROWS_SQL}) l WHERE l.offense_id = q.offense_id) "
    "AND NOT EXISTS (SELECT 1 FROM t g WHERE len(g.failed_columns) = 0 AND g.offense_id = q.offense_id)) "
    f"SELECT {', '.join(OFFENSE_COLUMNS)}, report_month, failed_columns FROM c WHERE rn = 1"
)
