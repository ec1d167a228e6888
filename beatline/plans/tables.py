"""Writers and catalog entries: the month-partitioned lake, the staged
table, the staging view and the fact table.

Layout: every stored table is Parquet partitioned by ``report_month``.
Writers that replace months use dynamic partition overwrite, so only the
months present in the written rows change. Sorted tables are range
partitioned on ``(report_month, *cluster keys)`` and sorted within tasks,
so each file holds one ordered slice of a month. A table built from one that lies
in this order takes over its slices file by file, without a shuffle.

A full rebuild writes to a folder of its own; the table's name moves there when all is
written, so a rebuild that stops halfway leaves the old rows readable. What a
table holds is noted in its own properties, never guessed from its name.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatline.functions.classify import OFFENSE_RULES
from beatline.functions.months import month_truncate
from beatline.operators.summaries import SUMMARY_KEYS
from beatline.operators.transforms import cluster_sort, in_months, month_order
from beatline.schema import FACT_COLUMNS, LABEL, OFFENSE_COLUMNS, OFFENSE_SCHEMA
from beatline.settings import analyze_size, file_by_file
from beatline.sources.lake import REGULAR_PREFIX, REGULAR_SUFFIX

STAGING_DB = "offense_staging"
TARGET_DATABASES = {"dev": "offense_dev", "prod": "offense_prod"}
LAKE_TABLE = "lake_offenses"
# The view over lake files registered where they lie; a table may hold the name above.
LAKE_VIEW = "regular_lake_offenses"
STAGED_TABLE = "offenses_partitioned_clustered"
STAGING_VIEW = "stg_offenses"
FACT_TABLE = "fact_offenses"
SUMMARY_TABLE = "offense_summaries"
STAGED_CLUSTER_KEYS = ("mcpp", "offense_parent_group")
FACT_CLUSTER_KEYS = ("area",)

# Properties of stored tables: the folder of their files, and the lake they were built from.
FOLDER, BUILT_FROM = "beatline.folder", "beatline.built_from"

MONTH_FIELD = T.StructField("report_month", T.DateType(), True)
LAKE_SCHEMA = T.StructType(OFFENSE_SCHEMA.fields + [MONTH_FIELD])
FACT_SCHEMA = T.StructType(
    [
        T.StructField(c, LAKE_SCHEMA[c if c != "area" else "mcpp"].dataType if c != LABEL else T.StringType(), True)
        for c in FACT_COLUMNS
    ]
    + [MONTH_FIELD]
)

SUMMARY_SCHEMA = T.StructType(
    [FACT_SCHEMA[c] for c in SUMMARY_KEYS if c != "report_month"] + [T.StructField("offense_count", T.LongType(), True), MONTH_FIELD]
)


def _ordered(df: DataFrame, keys, partitions: int | None, in_slices: bool) -> DataFrame:
    """Rows in the order of a sorted table. With ``in_slices`` they come from files that each hold
    an ordered slice of a month, and stay in the tasks that read them."""
    return df.sortWithinPartitions(*month_order(keys)) if in_slices else cluster_sort(df, keys, partitions)


def _observed_months(seen: Observation, rows: DataFrame) -> set:
    """Months the write job saw. When the plan of an empty input is pruned,
    the observed step never runs and no metrics arrive; that case is
    confirmed by checking the input is empty, so a write that did produce
    rows is never mistaken for an empty one."""
    try:
        return {*(seen.get["months"] or []), *([None] if seen.get["undated"] else [])}
    except Exception:
        if rows.isEmpty():
            return set()
        raise


def _overwrite_months(rows: DataFrame, layout, root: str, months: list[dt.date | None] | None) -> None:
    """Write ``rows``, placed by ``layout``, over the months present in them
    (dynamic partition overwrite), then empty every month of ``months`` that got none.

    The months that received rows are observed by the write job itself (a
    set of at most one entry per month), so the rows are computed once and
    the folder is not read back; a month's old files never count as rows of
    this write.
    """
    spark = rows.sparkSession
    seen = Observation("months_written")
    if months:
        rows = rows.observe(seen, F.collect_set("report_month").alias("months"), F.max(F.col("report_month").isNull()).alias("undated"))
    (
        layout(rows)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("report_month")
        .parquet(root)
    )
    if months:
        present = _observed_months(seen, rows)
        stored = T.StructType([f for f in rows.schema.fields if f.name != "report_month"])
        names = {m: m.isoformat() if m else "__HIVE_DEFAULT_PARTITION__" for m in months if m not in present}
        # one listing tells which of them hold files at all
        folders = {file.split("/report_month=")[-1].split("/")[0] for file in spark.read.schema(stored).parquet(root).inputFiles()}

        def reset(name: str) -> None:
            spark.createDataFrame([], stored).write.mode("overwrite").parquet(f"{root}/report_month={name}")

        # each reset is a tiny job; submit them concurrently
        with ThreadPoolExecutor(max_workers=8) as pool:
            list(pool.map(reset, folders & {*names.values()}))


def write_month_partitions(
    df: DataFrame, root: str, months: list[dt.date | None] | None = None, partitions: int | None = None
) -> None:
    """Write lake rows partitioned by ``report_month``, replacing only the months
    present in the rows and those listed in ``months``, which end up empty if
    they got no rows; None stands for rows without a month. The rows are stored in the order of the staged table."""
    rows = df.select(*OFFENSE_COLUMNS, "report_month")
    _overwrite_months(rows, lambda r: cluster_sort(r, STAGED_CLUSTER_KEYS, partitions), root, months)


def read_month_partitions(spark: SparkSession, root: str, schema: T.StructType = LAKE_SCHEMA) -> DataFrame:
    return spark.read.schema(schema).parquet(root)


def stored_positions(spark: SparkSession, root: str) -> DataFrame:
    """Lake rows that were written in order, with their ``position`` (from 1) within their month.

    Files of a month follow each other by name, and Parquet knows each row's place in its
    file. Only the number of rows per file is summed up; nothing is sorted again.
    """
    rows = read_month_partitions(spark, root).select("*", "_metadata.file_name", "_metadata.row_index")
    sizes = rows.groupBy("report_month", "file_name").agg(F.count(F.lit(1)).alias("size"))
    earlier = Window.partitionBy("report_month").orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("start", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    same = F.col("r.report_month").eqNullSafe(F.col("s.report_month")) & (F.col("r.file_name") == F.col("s.file_name"))
    placed = rows.alias("r").join(starts.alias("s"), same)
    return placed.select(*(f"r.{c}" for c in LAKE_SCHEMA.names), (F.col("start") + F.col("row_index") + 1).alias("position"))


def adopt_lake(lake_rows: DataFrame, root: str) -> None:
    """Store lake rows (17 columns and ``report_month``) as a new
    month-partitioned lake; the folder must not exist yet.

    Each task writes its own rows where it read them, a file per month, in the order of the
    staged table. Rows that lie beside similar ones take less room here and in every later shuffle.
    """
    (
        lake_rows.select(*OFFENSE_COLUMNS, "report_month")
        .sortWithinPartitions(*month_order(STAGED_CLUSTER_KEYS))
        .write.mode("errorifexists")
        .partitionBy("report_month")
        .parquet(root)
    )


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{loc}")


def _ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_external_table(spark: SparkSession, name: str, location: str, schema: T.StructType = LAKE_SCHEMA) -> DataFrame:
    """(Re)register a table over existing month-partitioned files without
    copying them, discover its partitions and return it."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({_ddl_columns(schema)}) USING parquet PARTITIONED BY (report_month) LOCATION '{location}'"
    )
    spark.catalog.recoverPartitions(name)
    analyze_size(spark, name)
    return spark.table(name)


def register_lake_files(spark: SparkSession, name: str, location: str) -> DataFrame:
    """(Re)register the lake's files where they lie, as the table ``<name>_files``,
    and its regular rows with their month as the view ``name``. Nothing is copied or changed."""
    path = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"DROP VIEW IF EXISTS {name}")
    spark.sql(f"DROP TABLE IF EXISTS {name}_files")
    spark.sql(f"CREATE TABLE {name}_files USING parquet LOCATION '{path}'")
    spark.sql(
        f"CREATE VIEW {name} AS SELECT {', '.join(OFFENSE_COLUMNS)}, CAST(trunc(report_datetime, 'month') AS DATE) AS report_month "
        f"FROM {name}_files WHERE startswith(lake_file, '{REGULAR_PREFIX}') AND endswith(lake_file, '{REGULAR_SUFFIX}')"
    )
    return spark.table(name)


def quoted(value: str) -> str:
    """A string literal in SQL."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def set_properties(spark: SparkSession, name: str, properties: dict[str, str]) -> None:
    pairs = ", ".join(f"{quoted(k)} = {quoted(v)}" for k, v in properties.items())
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({pairs})")


def properties_of(spark: SparkSession, name: str) -> dict[str, str]:
    """The table's properties; empty if there is no such table."""
    if not spark.catalog.tableExists(name):
        return {}
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}


def stored_rows(spark: SparkSession, name: str, schema: T.StructType = LAKE_SCHEMA) -> DataFrame:
    """The rows of a table built here, read from its files, so that a later build under the same name doesn't change them."""
    return read_month_partitions(spark, properties_of(spark, name)[FOLDER], schema)


def rebuild_sorted_table(
    df: DataFrame, name: str, location: str, keys, partitions: int | None = None, built_from: str = "", in_slices: bool = False
) -> None:
    """Replace a table in full: partitioned by month, rows of each month
    stored in order of ``keys`` (NULLs first).

    The rows go to a new folder below ``location`` and are registered under another
    name first; only then does ``name`` pass to them. Files of earlier builds are left
    to the storage's retention rules. ``in_slices`` says that the rows are read from a table in this order.
    """
    spark = df.sparkSession
    build = uuid.uuid4().hex[:12]
    folder, new = f"{location}/build-{build}", f"{name}_{build}"
    with file_by_file(spark) if in_slices else nullcontext():
        _ordered(df, keys, partitions, in_slices).write.partitionBy("report_month").parquet(folder)
    register_external_table(spark, new, folder, df.schema)
    set_properties(spark, new, {FOLDER: folder, BUILT_FROM: built_from})
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {new} RENAME TO {name}")


def replace_months(
    df: DataFrame, name: str, keys, months: list[dt.date | None], partitions: int | None = None, in_slices: bool = False
) -> None:
    """Rewrite only ``months`` of an existing sorted, month-partitioned table,
    also those without any rows left, then register any new
    partitions and refresh the table; other months are untouched. For ``in_slices`` see ``rebuild_sorted_table``."""
    spark = df.sparkSession
    rows = df.where(in_months("report_month", months)).select(*spark.table(name).columns)
    with file_by_file(spark) if in_slices else nullcontext():
        _overwrite_months(rows, lambda r: _ordered(r, keys, partitions, in_slices), properties_of(spark, name)[FOLDER], months)
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    analyze_size(spark, name)


def staged_table(
    spark: SparkSession, source: str, name: str, location: str, partitions: int | None = None, built_from: str = ""
) -> None:
    """Rebuild the staged table from the lake table: every row and column,
    clustered on ``mcpp, offense_parent_group``."""
    df = spark.table(source).select(*OFFENSE_COLUMNS, "report_month")
    rebuild_sorted_table(df, name, location, STAGED_CLUSTER_KEYS, partitions, built_from)


# The label CASE in Spark SQL, folded from the rule list.
_LABEL_CASE = (
    "CASE " + " ".join(f"WHEN {c} = '{v}' THEN '{lab}'" for c, v, lab in OFFENSE_RULES) + " ELSE 'other' END"
)


def view_columns_sql() -> str:
    """The staging view's select list: the ten fact columns, labelled from
    each row's own values."""
    return ", ".join(
        _LABEL_CASE + f" AS {LABEL}" if c == LABEL else ("mcpp AS area" if c == "area" else c) for c in FACT_COLUMNS
    )


def staging_view_sql(staged: str, extra: tuple[str, ...] = ()) -> str:
    """The ten-column staging view over the staged table, with ``extra`` columns of it if asked for."""
    return f"SELECT {', '.join([view_columns_sql(), *extra])} FROM {staged}"


def publish_staging_view(spark: SparkSession, staged: str, view: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Publish the labelled view over the staged table; it stores no rows."""
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {staging_view_sql(staged, extra)}")
    return spark.table(view)


def view_rows(spark: SparkSession, view: str) -> DataFrame:
    """The view's rows with their report month, the fact table's partition key."""
    return spark.table(view).withColumn("report_month", month_truncate("report_datetime"))


def staged_fact_rows(spark: SparkSession, staged: str, months: list[dt.date | None]) -> DataFrame:
    """The view's columns for some months, read from the staged table with its
    month partitions pruned (a filter through the view could not prune them)."""
    return spark.sql(f"SELECT {view_columns_sql()}, report_month FROM {staged}").where(in_months("report_month", months))


def fact_table(spark: SparkSession, view: str, name: str, location: str, built_from: str = "") -> None:
    """Rebuild the fact table from the staging view, partitioned by report
    month and clustered on ``area``, the staged table's first cluster key."""
    rebuild_sorted_table(view_rows(spark, view), name, location, FACT_CLUSTER_KEYS, built_from=built_from, in_slices=True)


class Warehouse:
    """Names and folders of one deployment: the staging namespace, the
    dev/prod model namespaces and the folder that holds their files."""

    def __init__(self, root: str, suffix: str = ""):
        self.root = root.rstrip("/")
        self.suffix = suffix
        self.staging_db = STAGING_DB + suffix
        self.targets = {k: v + suffix for k, v in TARGET_DATABASES.items()}

    def create(self, spark: SparkSession) -> None:
        ensure_database(spark, self.staging_db)
        for db in self.targets.values():
            ensure_database(spark, db)

    def source(self, name: str) -> str:
        """Fully qualified name of a staging source table."""
        return f"{self.staging_db}.{name}"

    def model(self, name: str, target: str = "prod") -> str:
        """Fully qualified name of a model in the namespace of ``target``."""
        if target not in self.targets:
            raise ValueError(f"unknown target {target!r}; expected one of {sorted(self.targets)}")
        return f"{self.targets[target]}.{name}"

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def holds(self, spark: SparkSession, name: str, built_from: str) -> dict[str, str]:
        """The properties of the table ``name`` if its files lie in this warehouse and come from the
        lake ``built_from``; otherwise empty. Another deployment may use the same names."""
        found = properties_of(spark, name)
        own = found.get(FOLDER, "").startswith(self.root + "/") and found.get(BUILT_FROM) == built_from
        return found if own else {}


def resolve(spark: SparkSession, warehouse: Warehouse, name: str, target: str = "prod") -> DataFrame:
    """Read a staging source or a model by logical name for a target."""
    sources = {LAKE_TABLE, STAGED_TABLE}
    qualified = warehouse.source(name) if name in sources else warehouse.model(name, target)
    return spark.table(qualified)
