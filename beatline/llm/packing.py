"""Packing tokenized documents into fixed windows by multiway differencing.

Every document is cut into full windows and a rest; the rests are cut into
shorter parts of near-equal length and balanced over windows by
Karmarkar-Karp differencing: partial partitions with the largest differences
are merged first, the largest windows of one with the smallest of the other.
If a window would exceed its capacity, the group is balanced again over more
windows.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from beatline.llm.common import whole_text

WINDOW = 1_024
# Parts that a window holds at least; more parts pad less and cut more.
PARTS_PER_WINDOW = 5
# Documents whose rests are balanced together.
GROUP_DOCS = 2_000
END_ID = 0
# How byte-level vocabularies split text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def load_encoder(path: str):
    """``text -> token ids`` for a byte-level BPE vocabulary in a tokenizers JSON file.

    The vocabulary's ids are its merge ranks, so a rank encoder gives the ids of
    the ``tokenizers`` library, several times faster. It gives up on very long white
    space; the library itself encodes such texts.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    # printable bytes stand for themselves, the others follow from code point 256 on
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in set(plain)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    @cache
    def library() -> Tokenizer:
        return Tokenizer.from_file(path)

    def encode(text: str) -> np.ndarray:
        try:
            ids = encoding.encode(text, allowed_special="all")
        except ValueError:
            ids = library().encode(text, add_special_tokens=False).ids
        return np.asarray(ids, np.uint32)

    return encode


def balance(sizes: np.ndarray, windows: int) -> list[np.ndarray]:
    """Deal the items over ``windows`` with near-equal sums: item indices by layer.

    Element w of each layer is the item that window w gets from it, or -1.
    """
    order = np.argsort(-sizes, kind="stable")
    count = -(-len(sizes) // windows)
    items = np.full(count * windows, -1)
    items[: len(order)] = order
    parts = []
    for i, layer in enumerate(items.reshape(count, windows)):
        sums = np.where(layer >= 0, sizes[layer], 0)
        parts.append((int(sums[-1] - sums[0]), i, sums, [layer]))
    heapq.heapify(parts)
    while len(parts) > 1:
        _, _, a, under_a = heapq.heappop(parts)
        _, _, b, under_b = heapq.heappop(parts)
        sums = a + b[::-1]  # both run from the largest window to the smallest
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        layers = [x[order] for x in under_a] + [x[::-1][order] for x in under_b]
        count += 1
        heapq.heappush(parts, (int(sums[-1] - sums[0]), count, sums, layers))
    return parts[0][3]


def fill_windows(sizes: np.ndarray, window: int) -> list[list[int]]:
    """Items of each window, none over capacity."""
    windows = max(1, -(-int(sizes.sum()) // window))
    while True:
        layers = np.stack(balance(sizes, windows), axis=1)
        if np.where(layers >= 0, sizes[layers], 0).sum(axis=1).max() <= window:
            return [[int(i) for i in row if i >= 0] for row in layers]
        windows += 1


def _rests(length: int, window: int) -> list[tuple[int, int]]:
    """Start and length of the near-equal parts of what full windows leave over."""
    start, rest = length - length % window, length % window
    parts = -(-rest * PARTS_PER_WINDOW // window)
    edges = [start + rest * i // parts for i in range(parts)] + [length] if parts else []
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def pack(docs: DataFrame, tokenizer: str | None = None, text: str = "text", window: int = WINDOW) -> DataFrame:
    """Windows of at most ``window`` tokens that hold every document once.

    One row per piece: ``doc_id``, ``start`` (ids of its document before it),
    ``length``, ``ids`` (unsigned little-endian 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence. Each document ends with id 0,
    so an empty or null text is one token. Pieces of one sequence lie without
    gaps. A task packs the documents it reads, so nothing is shuffled and no
    group grows with the data; at most one window a task is left partly filled
    for want of documents. ``tokenizer`` is the vocabulary's path on every
    machine, by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``. Null ids and repeated rows are packed
    like others; an empty table gives no rows; other columns are ignored.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = docs.select("doc_id", whole_text(text).alias("text"))
    key = rows.schema["doc_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(path)
        sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []

        def pieces(found: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
            ids, starts, parts, totals, sequences, offsets = zip(*found)
            longs = lambda values: pa.array(values, pa.int64())
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, kind), longs(starts), longs([len(p) for p in parts]), pa.array([p.tobytes() for p in parts]),
                 longs(totals), longs(sequences), longs(offsets)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

        def packed() -> list[tuple]:
            nonlocal sequence
            found, sizes = [], np.array([len(w[2]) for w in waiting])
            for members in fill_windows(sizes, window):
                offset = 0
                for i in members:
                    found.append((*waiting[i], sequence, offset))
                    offset += len(waiting[i][2])
                sequence += bool(members)
            waiting.clear()
            return found

        seen, kind = 0, None
        for batch in batches:
            kind, found = batch.column(0).type, []
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(value.as_py()), END_ID).astype("<u4")
                for start in range(0, len(ids) - window + 1, window):
                    found.append((doc_id, start, ids[start : start + window], len(ids), sequence, 0))
                    sequence += 1
                waiting += [(doc_id, a, ids[a : a + n], len(ids)) for a, n in _rests(len(ids), window)]
                seen += 1
                if seen % GROUP_DOCS == 0 and waiting:
                    found += packed()
                if len(found) >= 4 * GROUP_DOCS:
                    yield pieces(found, kind)
                    found = []
            if found:
                yield pieces(found, kind)
        if waiting:
            yield pieces(packed(), kind)

    return rows.mapInArrow(
        run,
        f"doc_id {key.simpleString()}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )
