"""The corpus operators over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.llm import pitman_yor, toxicity
from beatline.llm.common import read_table
from beatline.llm.exact_dedup import find_copies
from beatline.llm.mixing import mix
from beatline.llm.packing import pack
from beatline.llm.quality import SURE_SCORE, fit, quality_score
from beatline.llm.secret_scan import BASE_KINDS, find_secrets, span_list
from beatline.llm.simhash import near_duplicates
from beatline.llm.topk import top_k
from beatline.llm.warc import archive
from beatline.llm.whitening import whiten


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document lies in the given one of ``folds`` parts, dealt by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is good text; a quarter of the labels is held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    model = fit(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= SURE_SCORE).cast("int"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies, and which row of each group stays."""
    return find_copies(read_table(spark, data_dir, "documents")).drop("keep_rows")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the mix takes each document to meet its source's share."""
    return mix(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = pack(read_table(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by basic kind, all spans, and a digest of the basic ones."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    basic = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *counts, F.sha2(span_list(basic), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector on the four main axes of all distinct vectors, scaled to variance one."""
    return whiten(read_table(spark, data_dir, "embeddings"))


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the archive of all pages says about each page's record."""
    return archive(read_table(spark, data_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxic_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, with the offending spans; a third of the labels is held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = toxicity.score_texts(docs, model)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= toxicity.SURE_SCORE).cast("int").alias("predicted"),
        "span_starts",
        "span_ends",
    )


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a language model trained on four fifths of the documents predicts each text."""
    docs, held_out = read_table(spark, data_dir, "documents"), in_fold(5, 1)
    scored = pitman_yor.score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
