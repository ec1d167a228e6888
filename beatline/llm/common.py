"""Small pieces the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.settings import new_run_dir

# A word is a run of anything but the six ASCII white-space characters;
# bytes.split() without arguments cuts at exactly the same places.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    It cuts the lineage, survives lost executors, and gives the planner the
    real size, so that only tables measured as small are broadcast.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(text: str | Column) -> Column:
    """The text, a null one as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def utf8(text: str | Column) -> Column:
    """The bytes of the text, a null one as no bytes."""
    return whole_text(text).cast("binary")


def power_of_two(n: float, least: int) -> int:
    """The smallest power of two that is at least ``n`` and ``least``."""
    size = least
    while size < n:
        size *= 2
    return size


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int, text: str = "text") -> DataFrame:
    """``text`` and ``label`` of at most ``size`` labelled documents, spread evenly by a hash of their id.

    The sample's ids are few by construction, so they are broadcast and the
    documents are read once without a shuffle.
    """
    rows = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    rows = rows.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    picked = F.broadcast(rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size))
    return docs.select("doc_id", whole_text(text).alias("text")).join(picked, "doc_id").select("doc_id", "text", "label")
