"""Exact duplicates between an immutable snapshot and a batch of new documents.

Texts are summed up by their SHA-256. The snapshot's distinct digests are cut
into buckets, each with a static binary-fuse filter. Digests of the new batch
are first grouped among themselves, then screened by the filter of their
bucket; only those that pass are looked up in the snapshot's exact bucket, and
the texts found there are compared byte by byte.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatline.llm.binary_fuse import build_filter, may_contain
from beatline.llm.common import power_of_two, staged, utf8

# Distinct digests behind one filter.
DIGESTS_PER_BUCKET = 16_384
LEAST_BUCKETS = 512


def newer_half(doc_id: str = "doc_id") -> Column:
    """Deals documents evenly into a snapshot (false) and a new batch (true)."""
    return F.pmod(F.xxhash64(F.col(doc_id)), F.lit(2)) == 1


def equal_texts(digests: DataFrame) -> DataFrame:
    """One row per digest: its largest doc_id, how many rows carry that id, all rows.

    Two partial aggregations, so that a digest on a third of all rows moves
    as a few rows per task.
    """
    rows = digests.groupBy("digest", "doc_id").agg(F.count("*").alias("n"))
    last = F.max(F.struct("doc_id", "n"))
    return (
        rows.groupBy("digest")
        .agg(last.alias("last"), F.sum("n").alias("group_size"))
        .select("digest", F.col("last.doc_id").alias("last_id"), F.col("last.n").alias("last_rows"), "group_size")
    )


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int")


def _key() -> Column:
    return F.xxhash64("digest", F.lit("key"))


def _one_filter(group: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"bucket": group["bucket"].iloc[:1], "filter": [build_filter(group["key"].to_numpy())]})


def snapshot_filters(snapshot: DataFrame, buckets: int) -> DataFrame:
    """One binary-fuse filter per bucket of the snapshot's distinct digests."""
    keys = snapshot.select(_bucket(buckets).alias("bucket"), _key().alias("key"))
    return keys.groupBy("bucket").applyInPandas(_one_filter, "bucket int, filter binary")


def _screened(batch: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    if batch.empty or filters.empty:
        return pd.DataFrame({"digest": pd.Series([], dtype=object)})
    return batch.loc[may_contain(filters["filter"].iloc[0], batch["key"].to_numpy()), ["digest"]]


def screen(batch: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """Digests of the batch that the snapshot may hold; no true one is missing."""
    keys = batch.select(_bucket(buckets).alias("bucket"), _key().alias("key"), "digest")
    return keys.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInPandas(_screened, "digest string")


def _same_bytes(docs: DataFrame, pairs: DataFrame, text: str) -> DataFrame:
    """Digests whose two representatives hold equal bytes."""
    texts = docs.select(F.col("doc_id").alias("id"), utf8(text).alias("bytes"), F.sha2(utf8(text), 256).alias("sum"))
    # repeated ids may carry several texts: the digest picks the right one
    side = pairs.select("digest", F.explode(F.array("old_id", "new_id")).alias("id")).distinct()
    # never broadcast: the plan, and so the disk it needs, stay the same at every size
    side = side.hint("merge")
    found = texts.join(side, texts["id"].eqNullSafe(side["id"]) & (texts["sum"] == side["digest"]), "left_semi")
    both = found.groupBy("sum").agg(F.min("bytes").alias("low"), F.max("bytes").alias("high"))
    return both.where(F.col("low") == F.col("high")).select(F.col("sum").alias("digest"))


def find_copies(docs: DataFrame, text: str = "text", new: Column | None = None) -> DataFrame:
    """Every row of ``docs`` with the group of equal texts it belongs to.

    ``new`` marks the rows of the incoming batch; the others form the
    snapshot (by default the two halves of the id space). Returns ``doc_id``,
    ``keep_id`` (the largest id of the group), ``keep_rows`` (rows that carry
    that id), ``group_size``, ``kept`` and ``text_sha256``. A null text equals
    an empty one. A null id is smaller than any other; rows that repeat the
    id to keep are all marked as kept. An empty table gives an empty result;
    other columns are ignored.
    """
    new = newer_half() if new is None else new
    digests = staged(docs.select("doc_id", F.sha2(utf8(text), 256).alias("digest"), new.alias("new")), "text-digests")
    snapshot = staged(equal_texts(digests.where(~F.col("new"))), "snapshot-digests")
    batch = staged(equal_texts(digests.where("new")), "batch-digests")

    buckets = power_of_two(snapshot.count() / DIGESTS_PER_BUCKET, LEAST_BUCKETS)
    maybe = screen(batch, snapshot_filters(snapshot, buckets), buckets)
    old, fresh = snapshot.alias("old"), batch.alias("fresh")
    pairs = staged(
        maybe.join(old, "digest").join(fresh, "digest").select(
            "digest",
            F.col("old.last_id").alias("old_id"),
            F.col("fresh.last_id").alias("new_id"),
            F.struct(F.col("old.last_id").alias("id"), F.col("old.last_rows").alias("n")).alias("a"),
            F.struct(F.col("fresh.last_id").alias("id"), F.col("fresh.last_rows").alias("n")).alias("b"),
            (F.col("old.group_size") + F.col("fresh.group_size")).alias("all_rows"),
        ),
        "digest-pairs",
    )
    # greatest() takes the pair with the larger id; a shared id adds its rows up
    joint = pairs.join(_same_bytes(docs, pairs, text), "digest", "left_semi").select(
        "digest",
        F.greatest("a", "b").alias("last"),
        F.when(F.col("a.id").eqNullSafe(F.col("b.id")), F.least(F.col("a.n"), F.col("b.n"))).otherwise(0).alias("more"),
        "all_rows",
    )
    sides = snapshot.withColumn("new", F.lit(False)).unionByName(batch.withColumn("new", F.lit(True)))
    groups = staged(
        sides.join(joint, "digest", "left").select(
            "digest",
            "new",
            F.when(F.col("all_rows").isNull(), F.col("last_id")).otherwise(F.col("last.id")).alias("keep_id"),
            F.when(F.col("all_rows").isNull(), F.col("last_rows")).otherwise(F.col("last.n") + F.col("more")).alias("keep_rows"),
            F.coalesce("all_rows", "group_size").alias("group_size"),
        ),
        "text-groups",
    )
    return digests.join(groups, ["digest", "new"]).select(
        "doc_id",
        "keep_id",
        "keep_rows",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one row left of each group of equal texts, all columns unchanged.

    Null texts count as empty ones. It is the row with the largest ``doc_id``, a null one only if there is no
    other; of rows that repeat both id and text, any one stays. An empty table stays empty;
    other columns may have any names.
    """
    found = find_copies(docs, text).select("doc_id", "text_sha256", "kept", (F.col("keep_rows") > 1).alias("repeated"))
    # most documents stay: only those that do not are joined with the texts
    return leave_out(docs, staged(found.where(~F.col("kept") | F.col("repeated")).distinct(), "text-copies"), text)


def leave_out(docs: DataFrame, out: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` and ``text_sha256`` are in ``out``; one of each stays where ``kept`` holds."""
    out = out.hint("merge").alias("out")  # one plan at every size
    here = docs.alias("here")
    same = F.col("here.doc_id").eqNullSafe(F.col("out.doc_id")) & (
        F.sha2(utf8(F.col(f"here.{text}")), 256) == F.col("out.text_sha256")
    )
    once = here.join(out, same, "left_anti")
    repeated = out.where("kept")
    if repeated.isEmpty():
        return once
    # rows that repeat both id and text: any one of them stands for the others
    again = here.join(repeated, same, "left_semi").select(F.struct("*").alias("row"), "doc_id", F.sha2(utf8(F.col(text)), 256).alias("digest"))
    return once.unionByName(again.dropDuplicates(["doc_id", "digest"]).select("row.*"))
