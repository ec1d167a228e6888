"""Passages of a text that repeat the same words over and over, found by suffix trees.

Ukkonen's algorithm builds suffix trees of the words and of their reversal. An
Euler tour of each answers in constant time how far two places agree, forwards
and backwards. Every maximal run has a Lyndon root: the longest Lyndon word that
starts at some position, under the order of the words or its inverse. So each position
gives two candidates, which are extended both ways.

A word that occurs too rarely in a stretch to recur through a run can't lie in one.
Texts are cut at such words first, again and again, which leaves nothing of ordinary prose.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from beatline.llm.common import utf8

# Words of different texts that are searched together; longer texts are searched whole.
WORDS_AT_ONCE = 200_000
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class SuffixTree:
    """Suffix tree of integers, each negative one of which occurs once; the last is negative."""

    def __init__(self, symbols: np.ndarray):
        self.size = len(symbols)
        self._build(symbols.tolist())
        self._tour()

    def _build(self, symbols: list[int]) -> None:
        """One symbol after the other; ``starts`` and ``ends`` mark the edge above each node."""
        end = self.size
        kids: list[dict[int, int] | None] = [{}]
        starts, ends, links = [0], [0], [0]
        suffix_of = [-1]  # where a leaf's suffix starts
        node = edge = length = waiting = leaves = 0
        for at, symbol in enumerate(symbols):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = at
                first = symbols[edge]
                below = kids[node].get(first)
                if below is None:
                    above = node
                else:
                    start = starts[below]
                    size = ends[below] - start
                    if length >= size:  # the place lies further down
                        edge += size
                        length -= size
                        node = below
                        continue
                    if symbols[start + length] == symbol:  # this and all shorter suffixes go on
                        length += 1
                        if unlinked:
                            links[unlinked] = node
                        break
                    above = len(starts)
                    starts.append(start)
                    ends.append(start + length)
                    links.append(0)
                    suffix_of.append(-1)
                    kids.append({symbols[start + length]: below})
                    kids[node][first] = above
                    starts[below] = start + length
                kids[above][symbol] = len(starts)
                starts.append(at)
                ends.append(end)
                links.append(0)
                suffix_of.append(leaves)
                kids.append(None)
                leaves += 1
                if unlinked:
                    links[unlinked] = above
                unlinked = above
                waiting -= 1
                if node:
                    node = links[node]
                elif length:
                    length -= 1
                    edge = at - waiting + 1
        self.kids, self.starts, self.ends, self.suffix_of = kids, starts, ends, suffix_of

    def _tour(self) -> None:
        """Lengths of the prefixes that a walk around the tree passes, ready for range minima."""
        kids, starts, ends = self.kids, self.starts, self.ends
        depth, walk, leaf_at = [0] * len(starts), [], np.empty(self.size, np.int64)
        stack = [0]
        while stack:
            node = stack.pop()
            if node < 0:  # back from a child
                walk.append(depth[~node])
                continue
            if self.suffix_of[node] >= 0:
                leaf_at[self.suffix_of[node]] = len(walk)
            walk.append(depth[node])
            for child in (kids[node] or {}).values():
                depth[child] = depth[node] + ends[child] - starts[child]
                stack += (~node, child)
        least = [np.array(walk, np.int32)]
        while 2 << (len(least) - 1) <= len(walk):
            last, half = least[-1], 1 << (len(least) - 1)
            least.append(last.copy())
            np.minimum(last[:-half], last[half:], out=least[-1][:-half])
        self.leaf_at, self.least = leaf_at, np.stack(least)

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many symbols agree from the different places ``i`` and ``j`` on."""
        a, b = self.leaf_at[i], self.leaf_at[j]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low + 1)[1] - 1
        return np.minimum(self.least[level, low], self.least[level, high + 1 - (1 << level)])

    def ranks(self, falling: bool) -> list[int]:
        """Place of each suffix in dictionary order; negative symbols always come first."""
        ranks, stack, rank = [0] * self.size, [0], 0
        while stack:
            node = stack.pop()
            if self.kids[node] is None:
                ranks[self.suffix_of[node]] = rank
                rank += 1
                continue
            order = sorted(self.kids[node].items())
            if falling:
                marks = sum(symbol < 0 for symbol, _ in order)
                order[marks:] = order[:marks - 1 if marks else None:-1]
            stack += [child for _, child in reversed(order)]
        return ranks


def lyndon_ends(ranks: list[int]) -> np.ndarray:
    """Where the longest Lyndon word from each place ends: at the next smaller suffix."""
    ends, larger = np.full(len(ranks), len(ranks)), []
    for at, rank in enumerate(ranks):
        while larger and ranks[larger[-1]] > rank:
            ends[larger.pop()] = at
        larger.append(at)
    return ends


def runs_between(symbols: np.ndarray, least_length: int, least_repeats: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run, by start, then period.

    ``symbols`` starts and ends with negative symbols, each of which occurs once.
    """
    forward, backward = SuffixTree(symbols), SuffixTree(symbols[::-1])
    found = []
    for falling in (False, True):
        ends = lyndon_ends(forward.ranks(falling))
        place = np.flatnonzero((symbols >= 0) & (ends < len(symbols)))
        other = ends[place]
        # the runs they lie in: as far as both places agree, to the right and to the left
        after = forward.common(place, other)
        before = backward.common(len(symbols) - place, len(symbols) - other)
        period, start = other - place, place - before
        length = period + before + after
        kept = length >= np.maximum(least_length, least_repeats * period)
        found.append(np.stack([start, period, length], axis=1)[kept])
    start, period, length = np.unique(np.concatenate(found), axis=0).T
    return start, length, period


def stretches(codes: np.ndarray, text_of: np.ndarray, least_length: int, least_repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that may lie in runs, and the number of the stretch each belongs to.

    A run holds each of its words at least ``least_repeats`` times. Words that are rarer
    within their stretch cut it, until no such word is left.
    """
    places, part = np.arange(len(codes)), text_of
    while True:
        key = part * (int(codes.max(initial=0)) + 1) + codes[places]
        _, inverse, counts = np.unique(key, return_inverse=True, return_counts=True)
        common = counts[inverse] >= least_repeats
        places, part = places[common], part[common]
        breaks = np.flatnonzero((np.diff(places) > 1) | (np.diff(part) > 0)) + 1
        sizes = np.diff(np.r_[0, breaks, len(places)])
        long = np.repeat(sizes >= least_length, sizes)
        numbers = np.repeat(np.arange(len(sizes)), sizes)
        if common.all() and long.all():
            return places, numbers
        places, part = places[long], numbers[long]


def find_runs(texts: list[list[bytes]], least_length: int, least_repeats: int) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of all runs of each text, given as its words."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    ids: defaultdict[bytes, int] = defaultdict(count().__next__)
    sizes = [len(words) for words in texts]
    codes = np.fromiter((ids[word] for words in texts for word in words), np.int64, sum(sizes))
    text_of, starts = np.repeat(np.arange(len(texts)), sizes), np.cumsum([0, *sizes])
    places, part = stretches(codes, text_of, least_length, least_repeats)
    if not len(places):
        return found
    # stretches side by side, with a mark of its own before, between and after them
    at = np.arange(len(places)) + part + 1
    symbols = np.full(len(places) + part[-1] + 2, -1)
    symbols[at] = codes[places]
    marks = symbols < 0
    symbols[marks] = -1 - np.arange(marks.sum())
    where = np.zeros(len(symbols), np.int64)
    where[at] = places
    for start, length, period in zip(*(x.tolist() for x in runs_between(symbols, least_length, least_repeats))):
        text = text_of[where[start]]
        found[text].append((int(where[start] - starts[text]), length, period))
    return found


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words but for those that repeat the first period of a run, joined by spaces."""
    dropped = np.zeros(len(words), bool)
    for start, length, period in runs:
        dropped[start + period : start + length] = True
    return b" ".join(word for word, drop in zip(words, dropped.tolist()) if not drop) if runs else b" ".join(words)


def periodic_runs(docs: DataFrame, text: str = "text", least_length: int = 6, least_repeats: int = 4) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every row.

    A run is a stretch of consecutive words in which words one period apart are
    equal, that can't be extended on either side, and that has ``least_length``
    words and ``least_repeats`` periods at least. ``runs`` lists ``start`` (word number
    from 0), ``length`` and ``period`` (the smallest) by start, then period. ``collapsed`` is the text
    with one period left of each run and single spaces between words.

    Null and blank texts have no runs and collapse to an empty text. Null ids and
    repeated rows are treated like others; an empty table gives no rows; other columns are
    ignored. Texts are searched whole where they lie, without a shuffle; memory grows
    with the longest stretch of frequent words in one text.
    """
    if least_repeats < 2:
        raise ValueError("a run repeats its period at least twice")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, held, first = [], 0, 0
            for at, value in enumerate(batch.column(1)):
                words.append(value.as_py().split())
                held += len(words[-1])
                if held >= WORDS_AT_ONCE or at == batch.num_rows - 1:
                    runs = find_runs(words, least_length, least_repeats)
                    rows = [[dict(zip(("start", "length", "period"), r)) for r in some] for some in runs]
                    collapsed = [without_repeats(w, r).decode() for w, r in zip(words, runs)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(first, len(words)), pa.array(rows, pa.list_(RUN)), pa.array(collapsed, pa.string())],
                        ["doc_id", "runs", "collapsed"],
                    )
                    words, held, first = [], 0, at + 1

    rows = docs.select("doc_id", utf8(text).alias("text"))
    key = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        run, f"doc_id {key}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )
