"""From raw documents to packed training sequences.

Each stage takes what the one before it left, and its result is written before
the next one starts, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatline.llm.common import read_table, staged
from beatline.llm.exact_dedup import drop_copies
from beatline.llm.mixing import mixed
from beatline.llm.packing import pack
from beatline.llm.quality import keep_good
from beatline.llm.queries import in_fold
from beatline.llm.simhash import drop_near_duplicates


def good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are likelier bad than good; the held-out labels stay unseen."""
    return keep_good(docs, read_table(spark, data_dir, "labels").where(~in_fold(4, 2)))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs, words=4, max_bits=4)


def to_target_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and sample documents until each source has its share."""
    return mixed(docs)


def into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the mix and pack it into training sequences."""
    return pack(docs)


STAGES = [
    ("quality classifier", good_text),
    ("exact dedup", without_copies),
    ("SimHash near-dedup", without_near_copies),
    ("mixing sources to target weights", to_target_weights),
    ("packing", into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), "corpus-stage")
    return docs
