"""Continuous pick-up of landed feed pages.

Pages land as Parquet files in a landing folder. A file stream reads only
files it has not seen (its checkpoint records them), so every trigger
processes exactly the pages landed since the last one, and a restart
resumes where the last committed batch ended.

Three outputs are kept:

* ``pickup``: every well-formed record of the closed months, appended to a
  month-partitioned folder by the exactly-once file sink.
* ``latest``: the current version of each offense. Each micro-batch writes
  its winning records into a change log under its own batch id (rewriting
  the batch after a retry replaces it, so retries never duplicate); the
  current table is the latest version per id over the log.
* ``counts``: offenses per (month, label), maintained as +1/-1 deltas per
  batch: when a newer version of an offense arrives, its previous version's
  group loses one and the new group gains one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatline.functions.classify import classify
from beatline.functions.months import first_of_month, month_truncate, ntz
from beatline.schema import FEED_PAGE_SCHEMA, LABEL, OFFENSE_COLUMNS, OFFENSE_SCHEMA
from beatline.settings import to_date
from beatline.sources.feed import decode_records, latest_versions, quarantined, type_records, typed_good, with_verdict

# Buckets of the change log; a batch's lookups only read the buckets of its ids.
CHANGE_BUCKETS = 64


def landed_pages(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Pages of every Parquet file below ``landing``: a folder, or one table's path."""
    reader = spark.readStream.schema(FEED_PAGE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def _records(pages: DataFrame) -> DataFrame:
    decoded = decode_records(pages, keep=("page_id", "fetched_at"))
    typed = type_records(decoded, keep=("page_id", "record_index"))
    return typed


PICKUP_SCHEMA = T.StructType(
    [*OFFENSE_SCHEMA.fields]
    + [T.StructField("report_month", T.DateType()), T.StructField("page_id", T.LongType()), T.StructField("record_index", T.IntegerType())]
)
# The change log as written, by batch and bucket; a batch may hold no row at all.
CHANGE_SCHEMA = T.StructType(
    [*PICKUP_SCHEMA.fields]
    + [T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("bucket", T.IntegerType()), T.StructField("batch_id", T.IntegerType())]
)
DELTA_SCHEMA = "report_month date, violent_or_property_category string, delta long, batch_id int"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_pickup(
    spark: SparkSession,
    landing: str,
    out_dir: str,
    checkpoint: str,
    quarantine_dir: str,
    as_of,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process the pages landed since the last run and return the output folder.

    Records of the open month or later and records without a report time are
    held back; malformed records and rejected pages go to the quarantine.
    """
    open_month = first_of_month(to_date(as_of))
    hi = dt.datetime.combine(open_month, dt.time())
    pages = landed_pages(spark, landing, max_files_per_trigger)
    typed = _records(pages)
    good = typed_good(typed).withColumn("report_month", month_truncate("report_datetime"))
    ready = good.where(F.col("report_datetime").isNotNull() & (F.col("report_datetime") < ntz(hi)))
    out = ready.select(*OFFENSE_COLUMNS, "report_month", "page_id", "record_index")
    records_q = (
        out.writeStream.format("parquet")
        .partitionBy("report_month")
        .option("checkpointLocation", f"{checkpoint}/pickup")
        .trigger(availableNow=True)
        .start(out_dir)
    )
    _run(records_q)

    def quarantine_batch(batch: DataFrame, batch_id: int) -> None:
        verdicts = with_verdict(batch)
        verdicts.where(~F.col("verdict").isin("ok", "empty")).select(
            "page_id", "fetched_at", "http_status", "verdict", "body"
        ).write.mode("overwrite").parquet(f"{quarantine_dir}/pages/batch_id={batch_id}")
        bad = quarantined(_records(batch))
        bad.write.mode("overwrite").parquet(f"{quarantine_dir}/records/batch_id={batch_id}")

    q = (
        landed_pages(spark, landing, max_files_per_trigger)
        .writeStream.foreachBatch(quarantine_batch)
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return read_pickup(spark, out_dir)


def read_pickup(spark: SparkSession, out_dir: str) -> DataFrame:
    df = spark.read.schema(PICKUP_SCHEMA).parquet(out_dir)
    return df.select(*OFFENSE_COLUMNS, F.col("report_month").cast("date"), "page_id", "record_index")


def _bucket(col: str = "offense_id"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(CHANGE_BUCKETS)).cast("int")


VERSION_COLUMNS = OFFENSE_COLUMNS + ["report_month", "page_id", "fetched_at", "record_index"]


def _committed(spark: SparkSession, root: str, key: str) -> list[int]:
    """Values of ``key=N`` sub-folders of ``root`` whose write completed
    (a ``_SUCCESS`` marker), from a listing of the folder only."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{key}=") and fs.exists(
            jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        ):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _base(spark: SparkSession, table: str, kind: str, before: int | None):
    """Newest complete snapshot of ``kind`` covering batches below ``before``."""
    done = [u for u in _committed(spark, f"{table}/snapshots/{kind}", "upto") if before is None or u < before]
    return done[-1] if done else None


def _versions(spark: SparkSession, table: str, before: int | None = None, buckets: list[int] | None = None):
    """Every stored version needed to know the latest one per id: the newest
    snapshot plus the change batches after it (and before ``before``)."""
    upto = _base(spark, table, "latest", before)
    batches = [b for b in _committed(spark, f"{table}/changes", "batch_id") if (upto is None or b > upto) and (before is None or b < before)]
    parts = []
    if upto is not None:
        snap = spark.read.schema(CHANGE_SCHEMA).parquet(f"{table}/snapshots/latest/upto={upto}")
        parts.append(snap if buckets is None else snap.where(F.col("bucket").isin(buckets)))
    if batches:
        changes = spark.read.schema(CHANGE_SCHEMA).parquet(f"{table}/changes").where(F.col("batch_id").isin(batches))
        parts.append(changes if buckets is None else changes.where(F.col("bucket").isin(buckets)))
    if not parts:
        return None
    out = parts[0].select(*VERSION_COLUMNS)
    for p in parts[1:]:
        out = out.unionByName(p.select(*VERSION_COLUMNS))
    return out


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """Current version of every offense: the newest snapshot plus later batches."""
    versions = _versions(spark, table)
    if versions is None:  # nothing has landed yet
        versions = spark.createDataFrame([], CHANGE_SCHEMA)
    return latest_versions(versions).select(
        *OFFENSE_COLUMNS, F.col("report_month").cast("date"), "page_id", "fetched_at"
    )


def _count_rows(spark: SparkSession, table: str) -> DataFrame:
    upto = _base(spark, table, "counts", None)
    batches = [b for b in _committed(spark, f"{table}/deltas", "batch_id") if upto is None or b > upto]
    cols = [F.col("report_month").cast("date").alias("report_month"), F.col(LABEL), F.col("delta").cast("bigint")]
    parts = []
    if upto is not None:
        parts.append(spark.read.parquet(f"{table}/snapshots/counts/upto={upto}").select(*cols))
    if batches:
        parts.append(spark.read.schema(DELTA_SCHEMA).parquet(f"{table}/deltas").where(F.col("batch_id").isin(batches)).select(*cols))
    out = spark.createDataFrame([], DELTA_SCHEMA).drop("batch_id")
    for p in parts:
        out = out.unionByName(p)
    return out


def read_counts(spark: SparkSession, table: str) -> DataFrame:
    """Offenses per (month, label): the counts snapshot plus later deltas."""
    out = _count_rows(spark, table).groupBy("report_month", LABEL).agg(F.sum("delta").cast("bigint").alias("offense_count"))
    return out.where(F.col("offense_count") > 0)


def compact(spark: SparkSession, table: str, upto: int) -> None:
    """Write snapshots of the latest versions and of the counts covering
    batches up to ``upto``. Earlier files stay; reads start from the newest
    complete snapshot."""
    versions = _versions(spark, table, before=upto + 1)
    if versions is None:
        return
    latest = latest_versions(versions).select(*VERSION_COLUMNS).withColumn("bucket", _bucket())
    latest.write.mode("overwrite").partitionBy("bucket").parquet(f"{table}/snapshots/latest/upto={upto}")
    done = [b for b in _committed(spark, f"{table}/deltas", "batch_id") if b <= upto]
    base = _base(spark, table, "counts", upto + 1)
    parts = [spark.read.schema(DELTA_SCHEMA).parquet(f"{table}/deltas").where(F.col("batch_id").isin([b for b in done if base is None or b > base]))]
    if base is not None:
        parts.append(spark.read.parquet(f"{table}/snapshots/counts/upto={base}"))
    counts = parts[0].select("report_month", LABEL, "delta")
    for p in parts[1:]:
        counts = counts.unionByName(p.select("report_month", LABEL, "delta"))
    summed = counts.groupBy("report_month", LABEL).agg(F.sum("delta").alias("delta"))
    summed.write.mode("overwrite").parquet(f"{table}/snapshots/counts/upto={upto}")


def upsert_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table: str, compact_every: int = 0) -> None:
    """Fold one micro-batch of pages into the change log and the count deltas.

    Idempotent: a retried batch reads only earlier batches and overwrites its
    own folders. Every ``compact_every`` batches the snapshots are renewed.
    """
    typed = typed_good(_records(batch)).withColumn("report_month", month_truncate("report_datetime"))
    new = latest_versions(typed.where(F.col("offense_id").isNotNull())).select(*VERSION_COLUMNS)
    new = new.withColumn("bucket", _bucket()).checkpoint(eager=True)
    order = ["fetched_at", "page_id", "record_index"]
    touched = [r[0] for r in new.select("bucket").distinct().collect()]
    earlier = _versions(spark, table, before=batch_id, buckets=touched)
    if earlier is None:
        prev = spark.createDataFrame([], new.drop("bucket").schema)
    else:
        prev = latest_versions(earlier.join(new.select("offense_id"), "offense_id", "left_semi"))
    p = prev.select("offense_id", F.struct(*order).alias("_pk"), "report_month", classify().alias(LABEL))
    n = new.select("offense_id", F.struct(*order).alias("_nk"), "report_month", classify().alias(LABEL))
    joined = n.alias("n").join(p.alias("p"), "offense_id", "left")
    wins = joined.where(F.col("p._pk").isNull() | (F.col("n._nk") > F.col("p._pk")))
    plus = wins.select(F.col("n.report_month").alias("report_month"), F.col(f"n.{LABEL}").alias(LABEL), F.lit(1).alias("delta"))
    minus = wins.where(F.col("p._pk").isNotNull()).select(
        F.col("p.report_month").alias("report_month"), F.col(f"p.{LABEL}").alias(LABEL), F.lit(-1).alias("delta")
    )
    deltas = plus.unionByName(minus).groupBy("report_month", LABEL).agg(F.sum("delta").alias("delta"))
    deltas.write.mode("overwrite").parquet(f"{table}/deltas/batch_id={batch_id}")
    new.write.mode("overwrite").partitionBy("bucket").parquet(f"{table}/changes/batch_id={batch_id}")
    if compact_every and batch_id % compact_every == compact_every - 1:
        compact(spark, table, batch_id)


def stream_latest(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    compact_every: int = 50,
) -> None:
    """Fold the pages landed since the last run into the latest-version table and counts."""
    from beatline.settings import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    q = (
        landed_pages(spark, landing, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, bid: upsert_batch(spark, df, bid, table, compact_every))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
