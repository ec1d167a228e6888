"""The load ledger: an append-only table with one row per load of a month.

It replaces a mutable "last loaded month" marker: the latest ``loaded_at``
of a month holds, gaps are visible, and reloads keep their history.
"""

from __future__ import annotations

import datetime as dt
import uuid

from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions.months import first_of_month, month_calendar, month_labels, ntz
from beatline.schema import LEDGER_SCHEMA
from beatline.settings import to_date


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger; without a folder at ``path`` nothing was loaded yet, and it is empty."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)


def ledger_months(ledger: DataFrame) -> DataFrame:
    return ledger.select("report_month").where(F.col("report_month").isNotNull()).distinct()


def missing_months(spark: SparkSession, ledger: DataFrame, as_of, start_month) -> DataFrame:
    """Closed months from ``start_month`` on that the ledger never recorded,
    interior gaps included. The calendar has one row per month, so the anti
    join broadcasts it or the ledger, whichever is smaller."""
    calendar = month_calendar(spark, first_of_month(start_month), first_of_month(as_of))
    return calendar.join(ledger_months(ledger), "report_month", "left_anti")


def missing_month_list(spark: SparkSession, ledger: DataFrame, as_of, start_month) -> list[dt.date]:
    """The missing months as a Python list: at most one entry per calendar month."""
    return sorted(r[0] for r in missing_months(spark, ledger, as_of, start_month).collect())


def watermark_read(ledger: DataFrame) -> DataFrame:
    """Whether a first load happened and the last loaded month."""
    last = F.max("report_month")
    return ledger.agg(
        (F.count(F.lit(1)) > 0).alias("initial_data_loaded"),
        last.alias("last_updated_month"),
    ).select("initial_data_loaded", "last_updated_month", month_labels("last_updated_month")["year_month"].alias("last_updated_label"))


def freshness_check(spark: SparkSession, ledger: DataFrame, as_of, start_month) -> DataFrame:
    """One status row: how many closed months are missing and the last loaded month.

    Missing months and ledger months are tagged and stacked, so one aggregate
    yields both figures."""
    missing = missing_months(spark, ledger, as_of, start_month).select("report_month", F.lit(True).alias("_missing"))
    loaded = ledger.select("report_month", F.lit(False).alias("_missing"))
    status = missing.unionByName(loaded).agg(
        F.count(F.when(F.col("_missing"), 1)).alias("missing_count"),
        F.max(F.when(~F.col("_missing"), F.col("report_month"))).alias("last_updated_month"),
    )
    return status.select(
        F.lit(to_date(as_of)).alias("as_of"),
        "missing_count",
        (F.col("missing_count") == 0).alias("up_to_date"),
        "last_updated_month",
    )


def ledger_current_state(ledger: DataFrame) -> DataFrame:
    """The load that holds per month (latest ``loaded_at``) and the number of loads."""
    out = ledger.groupBy("report_month").agg(
        F.max(F.struct("loaded_at", "row_count")).alias("_last"), F.count(F.lit(1)).alias("loads")
    )
    return out.select("report_month", "_last.row_count", "_last.loaded_at", "loads")


def ledger_reconciliation(ledger: DataFrame, staged: DataFrame) -> DataFrame:
    """Recorded count of each month's current load against the lake's rows now."""
    recorded = ledger_current_state(ledger).select("report_month", F.col("row_count").alias("recorded_count"))
    lake = (
        staged.where(F.col("report_month").isNotNull())
        .groupBy("report_month")
        .agg(F.count(F.lit(1)).alias("lake_count"))
    )
    out = recorded.join(lake, "report_month", "full_outer").fillna(0, ["lake_count"])
    return out.select(
        "report_month", "recorded_count", "lake_count", (F.col("lake_count") - F.col("recorded_count")).alias("difference")
    )


def commit_rows(counts: DataFrame, months: list[dt.date], loaded_at: dt.datetime) -> DataFrame:
    """Ledger rows for loaded months: each month's row count, 0 when empty."""
    spark = counts.sparkSession
    month_df = spark.createDataFrame([(m,) for m in months], "report_month date")
    return (
        month_df.join(counts, "report_month", "left")
        .fillna(0, ["row_count"])
        .select("report_month", F.col("row_count").cast("bigint"), ntz(loaded_at).alias("loaded_at"))
    )


def rename_file(jvm, source, target, overwrite: bool = False) -> bool:
    """Rename a file in one step; whether it was done. An existing target stays unless ``overwrite`` is set."""
    files = jvm.org.apache.hadoop.fs
    context = files.FileContext.getFileContext(target.toUri(), SparkContext._active_spark_context._jsc.hadoopConfiguration())
    rename = getattr(files, "Options$Rename")
    options = SparkContext._gateway.new_array(rename, int(overwrite))
    if overwrite:
        options[0] = rename.OVERWRITE
    try:
        context.rename(source, target, options)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" not in error.java_exception.getClass().getName():
            raise
        return False
    return True


def append_ledger(rows: DataFrame, path: str, only_missing: bool = False) -> None:
    """Append ledger rows; earlier rows are never rewritten.

    Every append is one numbered file that only one run can create. A run that finds its
    number taken reads the ledger again and takes the next one. With ``only_missing``, months that
    another run recorded in the meantime are left out, so two loads that run at
    the same time leave one row per month.
    """
    spark = rows.sparkSession
    jvm, rows = spark._jvm, rows.select("report_month", "row_count", "loaded_at")
    folder = jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    place = lambda name: jvm.org.apache.hadoop.fs.Path(folder, name)
    while True:
        taken = [f.getPath().getName() for f in store.globStatus(place("commit-*.parquet")) or []]
        number = 1 + max((int(name[len("commit-"):-len(".parquet")]) for name in taken), default=0)
        new = rows.join(ledger_months(read_ledger(spark, path)), "report_month", "left_anti") if only_missing else rows
        own = f"_new-{uuid.uuid4().hex}"
        new.select(*LEDGER_SCHEMA.names).coalesce(1).write.parquet(f"{path}/{own}")
        written = store.globStatus(place(f"{own}/part-*.parquet"))
        done = not written or rename_file(jvm, written[0].getPath(), place(f"commit-{number:08d}.parquet"))
        store.delete(place(own), True)
        if done:
            return


def copy_ledger(ledger: DataFrame, path: str) -> None:
    """Start a ledger at a new ``path`` from existing ledger rows."""
    ledger.select("report_month", "row_count", "loaded_at").write.mode("errorifexists").parquet(path)


# Reference SQL (DuckDB), default run date 2026-10-15 and start month 2022-01. ------

# Closed months from the start month on.
CLOSED_MONTHS_SQL = (
    "SELECT CAST(m AS DATE) AS report_month FROM (SELECT unnest(generate_series("
    "TIMESTAMP '2022-01-01', TIMESTAMP '2026-09-01', INTERVAL 1 MONTH)) AS m)"
)

MISSING_MONTHS_SQL = (
    f"SELECT report_month FROM ({CLOSED_MONTHS_SQL}) c "
    "WHERE NOT EXISTS (SELECT 1 FROM load_ledger l WHERE l.report_month = c.report_month)"
)

WATERMARK_READ_SQL = (
    "SELECT count(*) > 0 AS initial_data_loaded, max(report_month) AS last_updated_month, "
    "strftime(max(report_month), '%Y-%m') AS last_updated_label FROM load_ledger"
)

FRESHNESS_CHECK_SQL = (
    f"SELECT DATE '2026-10-15' AS as_of, (SELECT count(*) FROM ({MISSING_MONTHS_SQL})) AS missing_count, "
    f"(SELECT count(*) FROM ({MISSING_MONTHS_SQL})) = 0 AS up_to_date, "
    "(SELECT max(report_month) FROM load_ledger) AS last_updated_month"
)

LEDGER_CURRENT_STATE_SQL = (
    "SELECT report_month, arg_max(row_count, loaded_at) AS row_count, max(loaded_at) AS loaded_at, "
    "count(*) AS loads FROM load_ledger GROUP BY 1"
)

LEDGER_RECONCILIATION_SQL = (
    "WITH r AS (SELECT report_month, arg_max(row_count, loaded_at) AS recorded_count FROM load_ledger GROUP BY 1), "
    "l AS (SELECT CAST(date_trunc('month', report_datetime) AS DATE) AS report_month, count(*) AS lake_count "
    "FROM offense_lake WHERE starts_with(lake_file, 'offense_data/offenses_') AND suffix(lake_file, '.parquet') "
    "AND report_datetime IS NOT NULL GROUP BY 1) "
    "SELECT coalesce(r.report_month, l.report_month) AS report_month, r.recorded_count, "
    "coalesce(l.lake_count, 0) AS lake_count, coalesce(l.lake_count, 0) - r.recorded_count AS difference "
    "FROM r FULL OUTER JOIN l ON r.report_month = l.report_month"
)

MONTH_SHIFT_SQL = (
    "SELECT DISTINCT report_month, CAST(report_month - INTERVAL 1 MONTH AS DATE) AS previous_month, "
    "CAST(report_month + INTERVAL 1 MONTH AS DATE) AS next_month FROM load_ledger"
)

MONTH_LABELS_SQL = (
    "SELECT DISTINCT report_month, strftime(report_month, '%Y-%m') AS year_month, strftime(report_month, '%Y') AS year, "
    "strftime(report_month, '%m') AS month, CAST(month(report_month) AS VARCHAR) AS month_unpadded, "
    "'offense_data/offenses_' || strftime(report_month, '%Y-%m') || '.parquet' AS file_name FROM load_ledger"
)
