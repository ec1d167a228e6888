"""A lake of one Parquet object per month, refreshed where it lies.

Loaders that write ``offense_data/offenses_YYYY-MM.parquet`` leave such a lake. Here a
table is put over its objects, missing months are added as further objects, and
the staged and fact tables are built from all of them. No other object is
copied, rewritten or removed. Rows count in whichever object they are stored.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatline.functions.months import month_labels
from beatline.plans import ledger as L
from beatline.plans import refresh as R
from beatline.plans import tables as TB
from beatline.schema import FACT_COLUMNS, OFFENSE_COLUMNS, OFFENSE_SCHEMA
from beatline.settings import ensure_checkpoint_dir
from beatline.sources.lake import REGULAR_PREFIX, REGULAR_SUFFIX

OBJECT_FIELD = T.StructField("lake_file", T.StringType(), True)
# Fact rows with the object that holds them.
FACT_SCHEMA = T.StructType([*TB.FACT_SCHEMA.fields[:-1], OBJECT_FIELD, TB.MONTH_FIELD])


def _month_object(month) -> str:
    """Name of the object that a load writes for a month."""
    return f"{REGULAR_PREFIX}{month:%Y-%m}{REGULAR_SUFFIX}"


def write_objects(rows: DataFrame, root: str, names: Iterable[str] = ()) -> None:
    """Write each row to the object below ``root`` that its ``lake_file`` names.

    An object of that name is replaced in one step, all others stay. Objects in ``names`` that
    get no rows are written without any. One task streams each object to a hidden
    folder first, so a run that stops leaves only whole objects. Rows are sorted where they
    were read: similar ones side by side take less room when they move, and in the objects.
    """
    spark = rows.sparkSession
    order = ["lake_file", *TB.STAGED_CLUSTER_KEYS]
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path
    new = path(path(root), f"_new-{uuid.uuid4().hex}")
    store = new.getFileSystem(spark._jsc.hadoopConfiguration())
    (
        rows.select(*OFFENSE_COLUMNS, "lake_file")
        .sortWithinPartitions(*order)
        .withColumn("_row", F.monotonically_increasing_id())  # without it, the optimizer drops the first sort
        .repartition("lake_file")
        .sortWithinPartitions(*order, "_row")
        .drop("_row")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy("lake_file")
        .parquet(f"{new}/rows")
    )
    written = {}
    for file in store.globStatus(path(new, "rows/lake_file=*/part-*")) or []:
        name = unquote(file.getPath().getParent().getName().removeprefix("lake_file="))
        if name in written:
            raise RuntimeError(f"the rows of {name} were written in several parts")
        written[name] = file.getPath()
    for i, name in enumerate(sorted({*names} - {*written})):
        spark.createDataFrame([], OFFENSE_SCHEMA).coalesce(1).write.parquet(f"{new}/empty-{i}")
        written[name] = store.globStatus(path(new, f"empty-{i}/part-*"))[0].getPath()
    for name, source in written.items():
        target = path(path(root), name)
        store.mkdirs(target.getParent())
        L.rename_file(jvm, source, target, overwrite=True)
    store.delete(new, True)


def register_objects(spark: SparkSession, name: str, root: str) -> DataFrame:
    """(Re)register the objects below ``root`` where they lie, as the table ``<name>_objects``, and
    the rows of its month objects with ``lake_file`` and ``report_month`` as the view ``name``.

    Backups and fixes have other names and are left out. Objects whose path has a part that
    starts with ``_`` or ``.`` are hidden from Spark.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    base = folder.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(folder).toUri().getPath()
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in OFFENSE_SCHEMA.fields)
    spark.sql(f"DROP VIEW IF EXISTS {name}")
    spark.sql(f"DROP TABLE IF EXISTS {name}_objects")
    spark.sql(
        f"CREATE TABLE {name}_objects ({columns}) USING parquet "
        f"OPTIONS (recursiveFileLookup 'true', pathGlobFilter '*{REGULAR_SUFFIX}') LOCATION {TB.quoted(root)}"
    )
    # file paths are URIs with escaped characters, and a plus sign stands for itself
    path = "url_decode(replace(regexp_replace(_metadata.file_path, '^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?', ''), '+', '%2B'))"
    spark.sql(
        f"CREATE VIEW {name} AS SELECT {', '.join(OFFENSE_COLUMNS)}, lake_file, CAST(trunc(report_datetime, 'month') AS DATE) "
        f"AS report_month FROM (SELECT *, substring({path}, {len(base) + 2}) AS lake_file FROM {name}_objects) "
        f"WHERE startswith(lake_file, '{REGULAR_PREFIX}') AND endswith(lake_file, '{REGULAR_SUFFIX}')"
    )
    return spark.table(name)


def refresh_in_place(
    pages: DataFrame, warehouse: TB.Warehouse, lake_root: str, ledger_root: str, as_of, start_month, loaded_at,
    missing_text: str | None = None, partitions: int | None = None, target: str = "prod",
) -> DataFrame:
    """Load the months missing from the ledger into objects of their own and rebuild the tables of
    ``target``; returns the fact rows with the object that holds them.

    The ledger is appended last, so a run that stopped is made good by the next one. When no
    month is missing and the fact table is current, nothing is written.
    """
    spark = pages.sparkSession
    staged, fact_name = warehouse.source(TB.STAGED_TABLE), warehouse.model(TB.FACT_TABLE, target)
    months = L.missing_month_list(spark, L.read_ledger(spark, ledger_root), as_of, start_month)
    columns = [*FACT_COLUMNS, "report_month", "lake_file"]
    if not months and R.is_current(spark, warehouse, lake_root, target):
        return TB.stored_rows(spark, fact_name, FACT_SCHEMA).select(*columns)

    ensure_checkpoint_dir(spark)
    warehouse.create(spark)
    names = [_month_object(month) for month in months]
    if months:
        typed = R.typed_records(pages)
        R.write_quarantine(pages, typed, warehouse.path("quarantine"))
        records = R.month_records(typed, months, missing_text)
        write_objects(records.withColumn("lake_file", month_labels("report_month")["file_name"]), lake_root, names)
        typed.unpersist()

    lake = register_objects(spark, warehouse.source(TB.LAKE_VIEW), lake_root)
    version, view = uuid.uuid4().hex, warehouse.model(TB.STAGING_VIEW, target)
    TB.rebuild_sorted_table(lake, staged, warehouse.path("staged"), TB.STAGED_CLUSTER_KEYS, partitions, lake_root)
    TB.set_properties(spark, staged, {R.VERSION: version})
    TB.publish_staging_view(spark, staged, view, ("lake_file",))
    TB.fact_table(spark, view, fact_name, warehouse.path(f"fact_{target}"), version)
    fact = TB.stored_rows(spark, fact_name, FACT_SCHEMA).select(*columns)
    if months:
        loaded = fact.where(F.col("lake_file").isin(names))
        counts = loaded.groupBy("report_month").agg(F.count(F.lit(1)).alias("row_count"))
        L.append_ledger(L.commit_rows(counts, months, loaded_at), ledger_root, only_missing=True)
    return fact
