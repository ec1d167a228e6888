"""Near duplicates by SimHash fingerprints, compared through pivot distance tables.

Documents with equal fingerprints form one class. The 64 bits are cut into
six blocks: two fingerprints that differ in at most four bits agree on at
least two whole blocks, so every link lies in one of the 15 groups by a pair of
blocks. Inside a group, the Hamming distances to fixed reference fingerprints
(pivots) are computed once per member; pairs whose distances to any pivot
differ by more than the limit cannot be linked (triangle inequality), and the
rest are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from beatline.llm.common import staged, utf8
from beatline.llm.components import components
from beatline.llm.exact_dedup import leave_out
from beatline.settings import partitions_for

HASH_SEED = 42
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 16, dtype=np.uint64)
# Members of a group compared in one task; larger groups are cut into such parts.
PART_ROWS = 2_048
# Shingle hashes counted at a time, which bounds the memory a long text takes.
CHUNK = 65_536


def fingerprint(text: bytes, words: int) -> int:
    """SimHash of the text's word shingles (ASCII letters in lower case)."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(words, len(tokens)) - 1
    spans = zip(starts[: len(tokens) - last].tolist(), ends[last:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64, len(tokens) - last)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[at : at + CHUNK].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int, text: str = "text", *others: Column) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a signed 64-bit integer, and ``others``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64)), *batch.columns[2:]], names)

    rows = docs.select("doc_id", utf8(text).alias("text"), *others)
    names = ["doc_id", "fp", *rows.columns[2:]]
    return rows.mapInArrow(run, StructType([rows.schema["doc_id"], StructField("fp", LongType()), *rows.schema[2:]]))


def _blocks(max_bits: int) -> list[int]:
    """Bit masks of max_bits + 2 blocks that cover the 64 bits."""
    edges = np.linspace(0, 64, max_bits + 3).round().astype(int)
    return [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")


def _grouped(prints: DataFrame, max_bits: int) -> DataFrame:
    """Each fingerprint once per pair of blocks: ``pair``, ``block_bits``, ``fp``."""
    masks = [a | b for a, b in combinations(_blocks(max_bits), 2)]
    keys = F.array(*(F.struct(F.lit(i).alias("pair"), F.col("fp").bitwiseAND(_signed(m)).alias("block_bits")) for i, m in enumerate(masks)))
    return prints.select("fp", F.explode(keys).alias("key")).select("key.pair", "key.block_bits", "fp")


def _links_in(group: np.ndarray, side: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all linked members of each run of equal ``group`` values.

    Only links that connect parts not yet joined are returned, fewer than
    there are members. Members on the same nonzero ``side`` are left to another task.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    root = np.arange(len(prints))
    links: list[tuple[int, int]] = []

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for step in range(1, len(prints)):
        at = np.flatnonzero(group[step:] == group[:-step])
        if not len(at):
            break
        other = at + step
        new = (root[at] != root[other]) & ((side[at] != side[other]) | (side[at] == 0))
        at, other = at[new], other[new]
        near = np.abs(table[at] - table[other]).max(axis=1, initial=0) <= max_bits
        at, other = at[near], other[near]
        close = np.bitwise_count(prints[at] ^ prints[other]) <= max_bits
        for a, b in zip(at[close].tolist(), other[close].tolist()):
            x, y = find(a), find(b)
            if x != y:
                root[max(x, y)] = min(x, y)
                links.append((a, b))
        while len(at) and (root != root[root]).any():
            root = root[root]
    ends = np.array(links, np.int64).reshape(-1, 2)
    return prints[ends[:, 0]], prints[ends[:, 1]]


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``fp``) that join
    everything within ``max_bits`` differing bits into the right components."""
    rows = _grouped(prints, max_bits)
    sizes = rows.groupBy("pair", "block_bits").agg(F.count("*").alias("members"))
    large = staged(sizes.where(F.col("members") > PART_ROWS), "simhash-large-groups")
    # a large group is cut into parts, and each pair of parts is a task's work of its own
    parts = F.ceil(F.coalesce("members", F.lit(0)) / PART_ROWS).cast("int")
    own = F.when(parts > 1, F.pmod(F.xxhash64("fp"), parts)).otherwise(0).cast("int")
    rows = rows.join(large, ["pair", "block_bits"], "left").select("pair", "block_bits", "fp", parts.alias("parts"), own.alias("own"))
    meets = F.when(F.col("parts") > 1, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(F.lit(0)))
    rows = rows.select("pair", "block_bits", "fp", "own", F.explode(meets).alias("other"))
    rows = rows.select(
        F.xxhash64("pair", "block_bits", F.least("own", "other"), F.greatest("own", "other")).alias("place"),
        # where two different parts meet, only pairs across them are compared
        F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side"),
        "fp",
    )

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            place = frame["place"].to_numpy()
            cut = int(np.searchsorted(place, place[-1]))  # the last group may go on
            rest = frame.iloc[cut:]
            yield linked(frame.iloc[:cut])
        if rest is not None:
            yield linked(rest)

    def linked(frame: pd.DataFrame) -> pd.DataFrame:
        prints = frame["fp"].to_numpy().view(np.uint64)
        a, b = _links_in(frame["place"].to_numpy(), frame["side"].to_numpy(), prints, max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    dealt = rows.repartition(partitions_for(rows), "place").sortWithinPartitions("place")
    return dealt.mapInPandas(run, "a long, b long")


def _named(prints: DataFrame, label: Column, max_bits: int) -> DataFrame:
    """Each ``fp`` with the smallest ``label`` of its component's rows (``name``)."""
    classes = staged(prints.groupBy("fp").agg(F.min(label).alias("first")), "simhash-classes")
    found = staged(components(near_links(classes, max_bits)), "simhash-components")
    joined = classes.join(found, classes["fp"] == found["node"], "left").select(
        "fp", F.coalesce("root", "fp").alias("root"), "first"
    )
    names = joined.groupBy("root").agg(F.min("first").alias("name"))
    return staged(joined.select("fp", "root").join(names, "root").select("fp", "name"), "simhash-named")


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4, text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Two documents are linked if their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest ``doc_id`` reachable over
    links, itself included. Null and blank texts have fingerprint zero and are
    linked like any other; texts shorter than a shingle are hashed whole. Null
    ids take part but never name a component, unless it has no other. Rows that
    repeat are all returned. Other columns are ignored.
    """
    prints = staged(fingerprints(docs, words, text), "simhash-fingerprints")
    named = _named(prints, F.col("doc_id"), max_bits).withColumnRenamed("name", "component_id")
    return prints.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4, text: str = "text") -> DataFrame:
    """``docs`` with one row left of each component, columns unchanged.

    It is the one with the smallest ``doc_id``; rows that share it, or have
    none, are told apart by a hash of their text. Null and blank texts are near
    copies of each other, so one of them stays. An empty table stays empty; other columns may have any names.
    """
    digest = F.sha2(utf8(text), 256).alias("text_sha256")
    prints = staged(fingerprints(docs, words, text, digest), "simhash-fingerprints")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_sha256")
    found = prints.join(_named(prints, place, max_bits), "fp").groupBy("doc_id", "text_sha256").agg(
        F.bool_or(place.eqNullSafe(F.col("name"))).alias("kept"), (F.count("*") > 1).alias("repeated")
    )
    return leave_out(docs, staged(found.where(~F.col("kept") | F.col("repeated")), "near-copies"), text)
