"""Load workflows: backfill, catch-up, the full monthly refresh and the
merge of late corrections.

Ordering makes every workflow safe to rerun: months to load are decided from
the ledger only; month writes replace whole partitions; the ledger is
appended last. A run stopped anywhere before the ledger append is repaired
by running it again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatline.functions.months import add_months, first_of_month, month_truncate, ntz
from beatline.operators.quality import short_digest
from beatline.operators.summaries import summarized
from beatline.operators.sql_common import LABEL_CASE_SQL, REGULAR_ROWS_SQL
from beatline.operators.transforms import in_months, month_order
from beatline.plans.ledger import MISSING_MONTHS_SQL
from beatline.sources.feed import GOOD_RECORDS_SQL, WINNING_RECORDS_SQL
from beatline.plans import ledger as L
from beatline.plans import tables as TB
from beatline.schema import FEED_PAGE_SCHEMA, OFFENSE_COLUMNS, STRING_COLUMNS
from beatline.settings import ensure_checkpoint_dir, to_date
from beatline.sources.live_feed import Feed, land_months
from beatline.sources.feed import decode_records, latest_versions, quarantined, type_records, typed_good, with_verdict

# Properties of published tables: the version of the staged table, and how often each month was loaded.
VERSION, LOADS = "beatline.version", "beatline.loads"


def month_range(start_month, as_of) -> list[dt.date]:
    """Closed months from ``start_month`` up to the month before ``as_of``'s month."""
    m, end = first_of_month(start_month), first_of_month(as_of)
    out = []
    while m < end:
        out.append(m)
        m = add_months(m, 1)
    return out


def typed_records(pages: DataFrame) -> DataFrame:
    """Every record of the feed's good pages with its types, failing columns and page; kept once computed.

    A load reads the records for its quarantine and for its months. Keeping them
    spares the second decoding; lost parts are computed again.
    """
    return type_records(decode_records(pages, keep=("page_id", "fetched_at"))).persist()


def write_quarantine(pages: DataFrame, typed: DataFrame, root: str) -> None:
    """Set aside rejected pages (with their verdict) and malformed records
    (with the failing columns), appended with the time of the run."""
    stamp = ntz(dt.datetime.now()).alias("quarantined_at")
    verdicts = with_verdict(pages)
    verdicts.where(~F.col("verdict").isin("ok", "empty")).select(
        "page_id", "requested_from", "requested_to", "fetched_at", "http_status", "verdict", "body", stamp
    ).write.mode("append").parquet(f"{root}/pages")
    quarantined(typed).select("*", stamp).write.mode("append").parquet(f"{root}/records")


def _winners(typed: DataFrame) -> DataFrame:
    return latest_versions(typed_good(typed).withColumn("report_month", month_truncate("report_datetime")))


def winning_records(pages: DataFrame) -> DataFrame:
    """Current version of each offense in the feed: well-formed records with
    an id, the latest page winning."""
    return _winners(type_records(decode_records(pages, keep=("page_id", "fetched_at"))))


def month_records(typed: DataFrame, months: list[dt.date], missing_text: str | None = None) -> DataFrame:
    """The winning ones of typed feed records in the given months, with missing text values as ``missing_text``."""
    records = _winners(typed).where(in_months("report_month", months))
    return records if missing_text is None else records.fillna(missing_text, STRING_COLUMNS)


def load_months(
    pages: DataFrame, months: list[dt.date], lake_root: str, quarantine_root: str | None = None, missing_text: str | None = None
) -> DataFrame:
    """Replace the given months of the lake with the feed's winning records
    for them and return the rows per month as written. Missing values of text
    columns are stored as ``missing_text``."""
    spark = pages.sparkSession
    if not months:
        return spark.createDataFrame([], "report_month date, row_count bigint")
    typed = typed_records(pages)
    if quarantine_root:
        write_quarantine(pages, typed, quarantine_root)
    records = month_records(typed, months, missing_text)
    TB.write_month_partitions(records.select(*OFFENSE_COLUMNS, "report_month"), lake_root, months)
    typed.unpersist()
    # counted at once, one row per month: a later run may replace the files
    written = TB.read_month_partitions(spark, lake_root).where(in_months("report_month", months))
    counts = written.groupBy("report_month").agg(F.count(F.lit(1)).alias("row_count")).collect()
    return spark.createDataFrame(counts, "report_month date, row_count bigint")


def historical_backfill(
    pages: DataFrame, lake_root: str, ledger_root: str, as_of, start_month, loaded_at, quarantine_root=None,
    missing_text: str | None = None,
) -> DataFrame:
    """First load: every closed month from ``start_month`` on, empty months
    included, then one ledger row per month. Returns the lake."""
    spark = pages.sparkSession
    months = month_range(start_month, as_of)
    counts = load_months(pages, months, lake_root, quarantine_root, missing_text)
    L.append_ledger(L.commit_rows(counts, months, loaded_at), ledger_root)
    return TB.read_month_partitions(spark, lake_root).where(in_months("report_month", months))


def catch_up_load(
    pages: DataFrame, lake_root: str, ledger_root: str, as_of, start_month, loaded_at, quarantine_root=None,
    missing_text: str | None = None,
) -> tuple[list[dt.date], DataFrame]:
    """Load only the months missing from the ledger; returns those months
    and their rows as written."""
    spark = pages.sparkSession
    months = L.missing_month_list(spark, L.read_ledger(spark, ledger_root), as_of, start_month)
    counts = load_months(pages, months, lake_root, quarantine_root, missing_text)
    if months:
        L.append_ledger(L.commit_rows(counts, months, loaded_at), ledger_root, only_missing=True)
    return months, TB.read_month_partitions(spark, lake_root).where(in_months("report_month", months))


def live_feed_load(
    spark: SparkSession, landing: str, lake_root: str, ledger_root: str, as_of, start_month, loaded_at,
    row_limit: int, feed: Feed, missing_text: str | None = None, quarantine_root: str | None = None,
) -> DataFrame:
    """Fetch the months missing from the ledger from the live feed and load them; returns their rows.

    Every response lands in a new folder under ``landing``, in the form of the
    feed pages. A response can hold tens of megabytes, so each gets a file of its own and
    no task holds several at once. Only when all months have landed whole does the load begin, so a
    feed that fails leaves lake and ledger as they were.
    """
    months = L.missing_month_list(spark, L.read_ledger(spark, ledger_root), as_of, start_month)
    if months:
        folder = f"{landing}/fetch-{uuid.uuid4().hex[:12]}"
        land_months(spark, months, row_limit, feed).select(
            F.monotonically_increasing_id().alias("page_id"), "*"
        ).write.option("maxRecordsPerFile", 1).parquet(folder)
        pages = spark.read.schema(FEED_PAGE_SCHEMA).parquet(folder)
        counts = load_months(pages, months, lake_root, quarantine_root, missing_text)
        L.append_ledger(L.commit_rows(counts, months, loaded_at), ledger_root, only_missing=True)
    return TB.read_month_partitions(spark, lake_root).where(in_months("report_month", months))


def is_current(spark: SparkSession, warehouse: TB.Warehouse, lake_root: str, target: str) -> bool:
    """Whether the fact table of ``target`` shows this warehouse's staged table as it is now."""
    staged = warehouse.holds(spark, warehouse.source(TB.STAGED_TABLE), lake_root)
    return bool(staged) and bool(warehouse.holds(spark, warehouse.model(TB.FACT_TABLE, target), staged[VERSION]))


def publish(
    spark: SparkSession,
    warehouse: TB.Warehouse,
    lake_root: str,
    target: str = "prod",
    partitions=None,
    months: list[dt.date | None] | None = None,
    summaries: bool = False,
    in_slices: bool = False,
) -> DataFrame:
    """Register the lake table, rebuild the staged table, publish the view and
    rebuild the fact table of ``target``, with its monthly ``summaries`` if asked for.
    Returns the fact table's rows.

    With ``months``, only those months are rewritten in each table that showed the
    same lake before. If they are all that changed since the last publication,
    the result equals a full rebuild at a fraction of the writes. Each change of the
    staged table gets a version, and the tables built from it note that version, so a
    table of the same name from elsewhere, or from a run that stopped, is never built upon.
    ``in_slices`` says that the lake's files of these months hold ordered slices, as
    ``write_month_partitions`` leaves them; the staged table then takes them over without a shuffle.
    """
    warehouse.create(spark)
    lake_name = warehouse.source(TB.LAKE_TABLE)
    staged_name = warehouse.source(TB.STAGED_TABLE)
    fact_name = warehouse.model(TB.FACT_TABLE, target)
    view = warehouse.model(TB.STAGING_VIEW, target)
    TB.register_external_table(spark, lake_name, lake_root)
    before, after = warehouse.holds(spark, staged_name, lake_root).get(VERSION), uuid.uuid4().hex
    if months and before:
        TB.set_properties(spark, staged_name, {VERSION: after})
        TB.replace_months(spark.table(lake_name), staged_name, TB.STAGED_CLUSTER_KEYS, months, partitions, in_slices)
    else:
        TB.staged_table(spark, lake_name, staged_name, warehouse.path("staged"), partitions, lake_root)
        TB.set_properties(spark, staged_name, {VERSION: after})
    TB.publish_staging_view(spark, staged_name, view)

    def built_upon(name: str) -> bool:
        return bool(months) and before is not None and bool(warehouse.holds(spark, name, before))

    if built_upon(fact_name):
        fact_rows = TB.staged_fact_rows(spark, staged_name, months)
        TB.replace_months(fact_rows, fact_name, TB.FACT_CLUSTER_KEYS, months, in_slices=True)
        TB.set_properties(spark, fact_name, {TB.BUILT_FROM: after})
    else:
        TB.fact_table(spark, view, fact_name, warehouse.path(f"fact_{target}"), after)
    fact = TB.stored_rows(spark, fact_name, TB.FACT_SCHEMA)
    if summaries:
        name = warehouse.model(TB.SUMMARY_TABLE, target)
        if built_upon(name):
            TB.replace_months(summarized(fact.where(in_months("report_month", months))), name, TB.FACT_CLUSTER_KEYS, months)
            TB.set_properties(spark, name, {TB.BUILT_FROM: after})
        else:
            TB.rebuild_sorted_table(
                summarized(fact), name, warehouse.path(f"summary_{target}"), TB.FACT_CLUSTER_KEYS, built_from=after
            )
    return fact


def monthly_refresh(
    pages: DataFrame,
    warehouse: TB.Warehouse,
    lake_root: str,
    ledger_root: str,
    as_of,
    start_month,
    loaded_at,
    partitions=None,
    incremental: bool = False,
    target: str = "prod",
    missing_text: str | None = None,
) -> DataFrame:
    """Bring lake, staged table and the fact table of ``target`` up to date, then commit the
    ledger. Without a ledger, every closed month is loaded. When no month is
    missing, the current fact rows are returned and nothing is written, unless
    the target's fact table doesn't show the staged table as it is.

    ``incremental`` rewrites only changed months of the staged and fact tables
    once they exist: those loaded now, and those that the ledger lists more
    often than at the last publication, such as months with late corrections.
    By default both tables are rebuilt in full.
    """
    spark = pages.sparkSession
    fact_name = warehouse.model(TB.FACT_TABLE, target)
    months = L.missing_month_list(spark, L.read_ledger(spark, ledger_root), as_of, start_month)
    if not months:
        if is_current(spark, warehouse, lake_root, target):
            return TB.stored_rows(spark, fact_name, TB.FACT_SCHEMA)
        fact = publish(spark, warehouse, lake_root, target, partitions)
        _note_loads(spark, ledger_root, fact_name)
        return fact
    ensure_checkpoint_dir(spark)
    counts = load_months(pages, months, lake_root, warehouse.path("quarantine"), missing_text)
    changed = None
    if incremental:
        changed = [*{*months, *_reloaded(spark, ledger_root, fact_name), *_resized(spark, lake_root, warehouse)}]
    fact = publish(spark, warehouse, lake_root, target, partitions, changed)
    L.append_ledger(L.commit_rows(counts, months, loaded_at), ledger_root, only_missing=True)
    _note_loads(spark, ledger_root, fact_name)
    return fact


def _loads(spark: SparkSession, ledger_root: str) -> dict[str, int]:
    """How often each month was loaded; one entry per month of the calendar."""
    state = L.ledger_current_state(L.read_ledger(spark, ledger_root)).where("report_month IS NOT NULL")
    return {r["report_month"].isoformat()[:7]: r["loads"] for r in state.collect()}


def _note_loads(spark: SparkSession, ledger_root: str, fact_name: str) -> None:
    """Note in the fact table's properties how often each month was loaded when it was published."""
    loads = _loads(spark, ledger_root)
    TB.set_properties(spark, fact_name, {LOADS: " ".join(f"{month}:{n}" for month, n in sorted(loads.items()))})


def _resized(spark: SparkSession, lake_root: str, warehouse: TB.Warehouse) -> list[dt.date | None]:
    """Months whose number of rows differs between the lake and the staged table,
    such as months outside the ledger that only lost rows to corrections."""
    name = warehouse.source(TB.STAGED_TABLE)
    if not warehouse.holds(spark, name, lake_root):
        return []
    lake = TB.read_month_partitions(spark, lake_root).select("report_month", F.lit(1).alias("n"))
    staged = spark.table(name).select("report_month", F.lit(-1).alias("n"))
    sums = lake.unionByName(staged).groupBy("report_month").agg(F.sum("n").alias("n"))
    return [r[0] for r in sums.where("n <> 0").select("report_month").collect()]


def _reloaded(spark: SparkSession, ledger_root: str, fact_name: str) -> list[dt.date]:
    """Months loaded again since the last publication; all of them if there is no note of one."""
    noted = dict(entry.split(":") for entry in TB.properties_of(spark, fact_name).get(LOADS, "").split())
    return [to_date(month) for month, n in _loads(spark, ledger_root).items() if n > int(noted.get(month, 0))]


def _open_corrections(spark: SparkSession, notes: str) -> dict[str, list[dt.date | None]]:
    """Months of each correcting run that noted its start but not its end."""
    try:
        rows = spark.read.schema("run string, report_month date, ended boolean").parquet(notes)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    runs = rows.groupBy("run").agg(
        F.max("ended").alias("ended"), F.collect_set("report_month").alias("months"), F.max(F.col("report_month").isNull()).alias("undated")
    )
    return {r.run: [*r.months, *([None] if r.undated else [])] for r in runs.where("NOT ended").collect()}


def stopped_months(spark: SparkSession, warehouse: TB.Warehouse) -> list[dt.date | None]:
    """Months that runs were changing when they stopped."""
    return [month for months in _open_corrections(spark, warehouse.path("corrections")).values() for month in months]


def _note_corrections(spark: SparkSession, notes: str, runs: dict[str, list[dt.date | None]], ended: bool) -> None:
    rows = [(run, month, ended) for run, months in runs.items() for month in months]
    spark.createDataFrame(rows, "run string, report_month date, ended boolean").coalesce(1).write.mode("append").parquet(notes)


@dataclass(frozen=True)
class Corrections:
    """What the feed changes in a lake: ``rows`` are the changed months as they should be."""

    changed: list[dt.date | None]
    recorded: set[dt.date]
    rows: DataFrame


def corrections(
    pages: DataFrame, warehouse: TB.Warehouse, lake_root: str, ledger_root: str, as_of, start_month
) -> Corrections | None:
    """The months that the feed loads or corrects, and their rows afterwards; None if nothing differs.

    In the ledger's and the missing months, the feed's winning records replace
    every lake row of their offense, in whichever month it lies. A month changed
    if its rows before and after differ, or if an earlier run stopped while changing it. Nothing but
    the quarantine is written.
    """
    spark = pages.sparkSession
    ensure_checkpoint_dir(spark)
    ledger = L.read_ledger(spark, ledger_root)
    missing = L.missing_month_list(spark, ledger, as_of, start_month)
    recorded = {*missing, *(r[0] for r in L.ledger_months(ledger).collect())}
    columns = [*OFFENSE_COLUMNS, "report_month"]
    typed = typed_records(pages)
    winners = _winners(typed).select(*columns).checkpoint(eager=True)
    fed = winners.where(in_months("report_month", [*recorded]))
    lake = TB.read_month_partitions(spark, lake_root).where(~in_months("report_month", missing))

    # rows are compared by digest, which moves a fraction of the bytes
    version = ["offense_id", "report_month", short_digest().alias("version")]
    replaced = lake.select(*version).join(winners.select("offense_id"), "offense_id", "left_semi").withColumn("n", F.lit(-1))
    added = fed.where(~in_months("report_month", missing)).select(*version).withColumn("n", F.lit(1))
    differing = added.unionByName(replaced).groupBy("offense_id", "report_month", "version").agg(F.sum("n").alias("n")).where("n <> 0")
    corrected = [r[0] for r in differing.select("report_month").distinct().collect()]
    changed = [*{*missing, *corrected, *stopped_months(spark, warehouse)}]
    if changed:
        write_quarantine(pages, typed, warehouse.path("quarantine"))
    typed.unpersist()
    if not changed:
        return None
    kept = lake.where(in_months("report_month", changed)).join(winners.select("offense_id"), "offense_id", "left_anti")
    rows = fed.where(in_months("report_month", changed)).unionByName(kept.select(*columns))
    # stored before the lake is written, which is read for it; similar rows side by side take less room when they move
    rows = rows.sortWithinPartitions(*month_order(TB.STAGED_CLUSTER_KEYS)).checkpoint(eager=True)
    return Corrections(changed, recorded, rows)


def corrected_refresh(
    pages: DataFrame, warehouse: TB.Warehouse, lake_root: str, ledger_root: str, as_of, start_month, loaded_at,
    partitions=None, target: str = "prod", summaries: bool = False,
) -> DataFrame:
    """Load the missing months, correct the loaded ones and republish every
    month that changed, with its ``summaries`` if asked for. Returns the fact table of ``target``.

    A second run finds nothing to do. The changed months are noted before the lake is written and the
    note is closed after the ledger; a run that stopped in between is made good by the next one.
    """
    spark = pages.sparkSession
    fact_name = warehouse.model(TB.FACT_TABLE, target)
    found = corrections(pages, warehouse, lake_root, ledger_root, as_of, start_month)
    if found is None:
        if is_current(spark, warehouse, lake_root, target):
            return TB.stored_rows(spark, fact_name, TB.FACT_SCHEMA)
        fact = publish(spark, warehouse, lake_root, target, partitions, summaries=summaries)
        _note_loads(spark, ledger_root, fact_name)
        return fact

    return apply_corrections(found, warehouse, lake_root, ledger_root, loaded_at, partitions, target, summaries)


def apply_corrections(
    found: Corrections, warehouse: TB.Warehouse, lake_root: str, ledger_root: str, loaded_at,
    partitions=None, target: str = "prod", summaries: bool = False,
) -> DataFrame:
    """Write the changed months to the lake, publish them in ``target`` and record them in the ledger.

    Returns the fact table. Runs that stopped before are taken as done: ``found`` has their months.
    """
    spark = found.rows.sparkSession
    notes, fact_name = warehouse.path("corrections"), warehouse.model(TB.FACT_TABLE, target)
    runs = {**_open_corrections(spark, notes), uuid.uuid4().hex: found.changed}
    _note_corrections(spark, notes, runs, ended=False)
    TB.write_month_partitions(found.rows, lake_root, found.changed, partitions)
    fact = publish(spark, warehouse, lake_root, target, partitions, found.changed, summaries, in_slices=True)
    counts = found.rows.groupBy("report_month").agg(F.count(F.lit(1)).alias("row_count"))
    L.append_ledger(L.commit_rows(counts, sorted(found.recorded & {*found.changed}), loaded_at), ledger_root)
    _note_loads(spark, ledger_root, fact_name)
    _note_corrections(spark, notes, runs, ended=True)
    return fact


def refreshed_rows(pages: DataFrame, lake: DataFrame, ledger: DataFrame, as_of, start_month) -> DataFrame:
    """The lake as ``monthly_refresh`` leaves it, with nothing written: the feed's records in the missing
    months, the lake's own rows in all others. Both carry ``report_month``."""
    missing = L.missing_month_list(lake.sparkSession, ledger, as_of, start_month)
    columns = [*OFFENSE_COLUMNS, "report_month"]
    loaded = winning_records(pages).where(in_months("report_month", missing)).select(*columns)
    return lake.where(~in_months("report_month", missing)).select(*columns).unionByName(loaded)


def corrected_rows(pages: DataFrame, lake: DataFrame, ledger: DataFrame, as_of, start_month) -> DataFrame:
    """The lake as ``corrected_refresh`` leaves it, with nothing written."""
    missing = L.missing_month_list(lake.sparkSession, ledger, as_of, start_month)
    recorded = [*{*missing, *(r[0] for r in L.ledger_months(ledger).collect())}]
    columns = [*OFFENSE_COLUMNS, "report_month"]
    winners = winning_records(pages).select(*columns)
    kept = lake.where(~in_months("report_month", missing)).join(winners.select("offense_id"), "offense_id", "left_anti")
    return winners.where(in_months("report_month", recorded)).unionByName(kept.select(*columns))


def late_corrections_merge(
    pages: DataFrame, lake_root: str, ledger_root: str, work_root: str, loaded_at
) -> DataFrame:
    """Upsert late and corrected feed records into months already loaded.

    Affected are ledger months holding a winning feed record, and all months
    (rows without one form a month, too) holding a lake row that such a record
    replaces. Each is rewritten as its winning records, if the ledger has it, plus
    its lake rows whose id has no winning record (NULL ids kept). The merged rows are staged
    first, so the lake partitions are never read and overwritten in one step.
    """
    spark = pages.sparkSession
    winners = winning_records(pages).select(*OFFENSE_COLUMNS, "report_month")
    loaded = L.ledger_months(L.read_ledger(spark, ledger_root))
    lake = TB.read_month_partitions(spark, lake_root)
    fed = winners.select("report_month").distinct().join(loaded, "report_month", "left_semi")
    fed = {r[0] for r in fed.collect()}
    replaced = lake.join(winners.select("offense_id"), "offense_id", "left_semi").select("report_month").distinct()
    months = [*fed, *({r[0] for r in replaced.collect()} - fed)]
    recorded = {r[0] for r in loaded.collect()} & set(months)
    kept = lake.where(in_months("report_month", months)).join(
        winners.select("offense_id"), "offense_id", "left_anti"
    )
    merged = winners.where(in_months("report_month", [*fed])).withColumn("source", F.lit("feed")).unionByName(
        kept.withColumn("source", F.lit("lake"))
    )
    stage = f"{work_root}/merge_stage-{uuid.uuid4().hex[:12]}"
    merged.write.mode("errorifexists").partitionBy("report_month").parquet(stage)
    staged = spark.read.schema(T.StructType(TB.LAKE_SCHEMA.fields + [T.StructField("source", T.StringType())])).parquet(stage)
    TB.write_month_partitions(staged.drop("source"), lake_root, months)
    counts = staged.groupBy("report_month").agg(F.count(F.lit(1)).alias("row_count"))
    L.append_ledger(L.commit_rows(counts, sorted(recorded), loaded_at), ledger_root)
    return staged.select(*OFFENSE_COLUMNS, "report_month", "source")



# Reference SQL (DuckDB), defaults: run date 2026-10-15, start month 2022-01,
# load time 2026-10-15 10:00. -------------------------------------------------------

_COLS = ", ".join(OFFENSE_COLUMNS)
_MONTH = "CAST(date_trunc('month', report_datetime) AS DATE)"

HISTORICAL_BACKFILL_SQL = (
    f"SELECT {_COLS}, report_month FROM ({WINNING_RECORDS_SQL}) "
    "WHERE report_month >= DATE '2022-01-01' AND report_month < DATE '2026-10-01'"
)

CATCH_UP_LOAD_SQL = (
    f"SELECT {_COLS}, report_month FROM ({WINNING_RECORDS_SQL}) "
    f"WHERE report_month IN (SELECT report_month FROM ({MISSING_MONTHS_SQL}))"
)

WATERMARK_COMMIT_SQL = (
    "SELECT report_month, row_count, loaded_at FROM load_ledger UNION ALL "
    "SELECT m.report_month, count(c.report_month) AS row_count, TIMESTAMP '2026-10-15 10:00:00' AS loaded_at "
    f"FROM ({MISSING_MONTHS_SQL}) m LEFT JOIN ({CATCH_UP_LOAD_SQL}) c ON c.report_month = m.report_month "
    "GROUP BY m.report_month"
)

# The lake's rows after a monthly refresh, and after one that corrects loaded months.
REFRESHED_ROWS_SQL = (
    f"SELECT {_COLS}, {_MONTH} AS report_month FROM ({REGULAR_ROWS_SQL}) "
    f"WHERE {_MONTH} IS NULL OR {_MONTH} NOT IN (SELECT report_month FROM ({MISSING_MONTHS_SQL})) "
    f"UNION ALL SELECT {_COLS}, report_month FROM ({CATCH_UP_LOAD_SQL})"
)

CORRECTED_ROWS_SQL = (
    f"WITH w AS ({WINNING_RECORDS_SQL}), m AS ({MISSING_MONTHS_SQL}) "
    f"SELECT {_COLS}, report_month FROM w WHERE report_month IN (SELECT report_month FROM m UNION SELECT report_month FROM load_ledger) "
    f"UNION ALL SELECT {_COLS}, {_MONTH} AS report_month FROM ({REGULAR_ROWS_SQL}) "
    "WHERE (offense_id IS NULL OR offense_id NOT IN (SELECT offense_id FROM w)) "
    f"AND ({_MONTH} IS NULL OR {_MONTH} NOT IN (SELECT report_month FROM m))"
)

_FACT = (
    "SELECT report_number, offense_id, report_datetime, crime_against_category, offense_parent_group, offense, "
    f"{LABEL_CASE_SQL} AS violent_or_property_category, mcpp AS area, longitude, latitude, report_month FROM "
)
MONTHLY_REFRESH_SQL = f"{_FACT}({REFRESHED_ROWS_SQL})"
CORRECTED_REFRESH_SQL = f"{_FACT}({CORRECTED_ROWS_SQL})"

SUMMARY_REFRESH_SQL = (
    "SELECT report_month, area, offense_parent_group, offense, violent_or_property_category, count(*) AS offense_count "
    f"FROM ({CORRECTED_REFRESH_SQL}) GROUP BY ALL"
)

LATE_CORRECTIONS_MERGE_SQL = (
    f"WITH w AS ({WINNING_RECORDS_SQL}), "
    "a AS (SELECT DISTINCT report_month FROM w WHERE report_month IN (SELECT report_month FROM load_ledger)), "
    f"b AS (SELECT DISTINCT {_MONTH} AS m FROM ({REGULAR_ROWS_SQL}) WHERE offense_id IN (SELECT offense_id FROM w)) "
    f"SELECT {_COLS}, report_month, 'feed' AS source FROM w WHERE report_month IN (SELECT report_month FROM a) "
    f"UNION ALL SELECT {_COLS}, {_MONTH} AS report_month, 'lake' AS source FROM ({REGULAR_ROWS_SQL}) l "
    f"WHERE ({_MONTH} IN (SELECT report_month FROM a) OR EXISTS (SELECT 1 FROM b WHERE b.m IS NOT DISTINCT FROM {_MONTH})) "
    "AND (l.offense_id IS NULL OR l.offense_id NOT IN (SELECT offense_id FROM w))"
)

MONTHLY_PARQUET_SINK_SQL = f"SELECT {_COLS}, report_month FROM ({GOOD_RECORDS_SQL}) WHERE report_datetime IS NOT NULL"

STREAM_PICKUP_SQL = (
    f"SELECT {_COLS}, report_month, page_id, record_index FROM ({GOOD_RECORDS_SQL}) "
    "WHERE report_datetime IS NOT NULL AND report_datetime < TIMESTAMP '2026-10-01 00:00:00'"
)

STREAM_LATEST_VERSION_SQL = f"SELECT {_COLS}, report_month, page_id, fetched_at FROM ({WINNING_RECORDS_SQL})"

STREAM_MONTHLY_COUNTS_SQL = (
    f"SELECT report_month, {LABEL_CASE_SQL} AS violent_or_property_category, count(*) AS offense_count "
    f"FROM ({WINNING_RECORDS_SQL}) GROUP BY 1, 2"
)

MIGRATION_CHECK_SQL = (
    f"WITH r AS (SELECT coalesce(offense_id, 'nan') AS id, row_number() OVER () AS k, report_month AS m, {LABEL_CASE_SQL} AS label "
    f"FROM ({REFRESHED_ROWS_SQL})) SELECT a.m AS report_month, b.label AS violent_or_property_category, count(*) AS original_count, "
    "count(*) FILTER (WHERE a.k = b.k) AS new_count, count(*) FILTER (WHERE a.k <> b.k AND a.id = 'nan') AS missing_ids, "
    "count(*) FILTER (WHERE a.k <> b.k AND a.id <> 'nan') AS repeated_ids FROM r a JOIN r b ON a.id = b.id GROUP BY 1, 2"
)

OCCURRENCE_TREND_SQL = (
    f"WITH r AS (SELECT {LABEL_CASE_SQL} AS label, CAST(date_trunc('month', offense_start_datetime) AS DATE) AS m, report_month "
    f"FROM ({CORRECTED_ROWS_SQL})), "
    "n AS (SELECT label, m, datediff('month', m, report_month) AS d FROM r WHERE label IN ('violent', 'property') "
    "AND m >= DATE '2022-01-01' AND datediff('month', m, report_month) BETWEEN 0 AND 12), "
    "months AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2026-09-01', INTERVAL 1 MONTH)) AS DATE) AS m), "
    "c AS (SELECT l.label, months.m, k.k, (SELECT count(*) FROM n WHERE n.label = l.label AND n.m = months.m AND n.d <= k.k) AS c, "
    "datediff('month', months.m, DATE '2026-09-01') AS age FROM months, (SELECT unnest(['violent', 'property']) AS label) l, "
    "(SELECT unnest(range(13)) AS k) k), "
    "g AS (SELECT a.label, a.k, CASE WHEN sum(b.c) = 0 THEN 1.0 ELSE sum(a.c) / sum(b.c) END AS g FROM c a JOIN c b "
    "ON a.label = b.label AND a.m = b.m AND b.k = a.k - 1 WHERE a.age >= a.k GROUP BY 1, 2) "
    "SELECT m AS offense_month, label AS violent_or_property_category, c AS reported_count, CAST(c * coalesce((SELECT product(g.g) "
    "FROM g WHERE g.label = c.label AND g.k > c.k), 1.0) AS DOUBLE) AS estimated_count FROM c "
    "WHERE k = least(age, 12) AND m >= DATE '2025-01-01'"
)
