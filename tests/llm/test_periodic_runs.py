"""Periodic runs against a search over all periods, on texts made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from beatline.llm.periodic_runs import SuffixTree, find_runs, periodic_runs


def brute(words, least_length=6, least_repeats=4):
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            part = words[start : end + period]
            if end > start and length >= max(least_length, least_repeats * period):
                if all(part[q:] != part[:-q] for q in range(1, period)):  # no smaller period
                    found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_texts():
    rng = random.Random(5)
    for size in range(1, 200):
        letters = b"ab" if size % 3 else b"abcdef"
        words = [bytes([c]) for c in rng.choices(letters, k=size)]
        for _ in range(size % 4):  # some words repeated several times
            at, period = rng.randrange(size), rng.randint(1, 9)
            words[at:at] = words[at : at + period] * rng.randint(2, 9)
        yield words
    yield [b"a"] * 500
    yield [b"a", b"b", b"a"] * 100
    yield []


def test_all_runs_are_found():
    texts = list(made_texts())
    assert find_runs(texts, 6, 4) == [brute(words) for words in texts]
    assert find_runs(texts, 2, 2) == [brute(words, 2, 2) for words in texts]
    assert sum(map(len, find_runs(texts, 2, 2))) > 2_000


def test_common_prefixes():
    rng = np.random.default_rng(6)
    for size in (1, 2, 5, 40):
        symbols = np.r_[rng.integers(0, 2, size), -1]
        tree, texts = SuffixTree(symbols), symbols.tolist()
        i, j = (x.ravel() for x in np.meshgrid(*[np.arange(size + 1)] * 2))
        i, j = i[i != j], j[i != j]
        agree = [next(k for k, (a, b) in enumerate(zip(texts[x:], texts[y:])) if a != b) for x, y in zip(i, j)]
        assert tree.common(i, j).tolist() == agree
        for falling in (False, True):
            order = sorted(range(size + 1), key=lambda x: [(s >= 0, -s if falling else s) for s in texts[x:]])
            assert np.argsort(tree.ranks(falling)).tolist() == order


def test_runs_of_a_table(spark):
    chorus = "la la la la la la la end"
    long = " ".join(f"w{i % 7}" for i in range(30_000)) + " stop " + " ".join(f"u{i}" for i in range(30_000))
    texts = [None, "", " \t ", chorus, chorus, "so  it\tgoes " * 5 + "on\x1c", long, "no run here"]
    rows = [(i if i != 4 else None, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string")
    found = periodic_runs(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        text = texts[4 if row.doc_id is None else row.doc_id]
        words = (text or "").encode().split()
        runs = [tuple(r) for r in row.runs]
        assert runs == ([(0, 30_000, 7)] if text is long else brute(words))
        kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)]
        assert row.collapsed.encode() == b" ".join(kept)
    assert periodic_runs(docs.where(F.lit(False))).count() == 0
