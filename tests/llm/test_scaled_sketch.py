"""Threshold-scaled sketches against plain sets of shingles, on texts made up for the tests."""

import random

from pyspark.sql import functions as F

from beatline.llm.scaled_sketch import FRACTION, LEAST, as_text, containment, fingerprints, from_text, likeness, merged, sketch

LONG = " ".join(f"w{i * i % 9973}" for i in range(6_000))
TEXTS = [None, "", " \n ", "one", "one two", "a b c d e", "a b c d e f", LONG, LONG[: len(LONG) // 50], "x " * 500, "ü\x1cß 漢字  b\tc\x0bd e"]


def sketches(spark, texts):
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id int, text string, sketch string")
    return {r.doc_id: r.sketch for r in fingerprints(rows).collect()}


def expected(spark, texts):
    """All shingles hashed one by one, then cut at the threshold."""
    shingles = []
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        shingles += [(i, words[a : a + 5]) for a in range(max(1, len(words) - 4)) if words]
    hashed = spark.createDataFrame(shingles, "i int, words array<string>").select("i", F.xxhash64("words")).collect()
    found = {}
    for i in range(len(texts)):
        every = sorted({h for k, h in hashed if k == i})
        below = [h for h in every if h + 2**63 < 2**64 // FRACTION]
        found[i] = below if len(below) >= LEAST else every[:LEAST]
    return found


def test_sketch_keeps_every_small_hash(spark):
    assert sketches(spark, TEXTS) == expected(spark, TEXTS)
    rows = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, None)], "doc_id int, text string")
    assert fingerprints(rows).count() == 3 and fingerprints(rows.limit(0)).count() == 0


def compared(spark, one, other):
    row = spark.createDataFrame([(one, other)], "a string, b string").select(sketch("a").alias("a"), sketch("b").alias("b"))
    a, b = F.col("a"), F.col("b")
    return row.select(containment(a, b), containment(b, a), likeness(a, b), as_text(a), from_text(as_text(a)), a).first()


def test_containment_between_unequal_texts(spark):
    words = LONG.split()
    rng = random.Random(3)
    other = " ".join(f"other{rng.random()}" for _ in range(800))
    part = " ".join(words[100:900]) + " " + other  # half of it lies in the long text
    inside, around, like, digits, back, hashes = compared(spark, part, LONG)
    assert abs(inside - 0.5) < 0.15 and around < 0.25 and like == inside
    assert len(digits) == 16 * len(hashes) and back == hashes
    # a text too short for the threshold is still found
    assert compared(spark, " ".join(words[:60]), " ".join(words[:200]))[2] == 1
    assert compared(spark, LONG, LONG)[:3] == (1, 1, 1)
    assert compared(spark, None, "")[:3] == (1, 1, 1)
    assert compared(spark, "", "a b")[:3] == (0, 0, 0)


def test_merged_sketch_is_that_of_the_whole(spark):
    for cut in (10, 40, 3_000):
        words = LONG.split()[: 2 * cut]
        parts = [" ".join(words[: cut + 4]), " ".join(words[cut:])]  # every shingle lies in one of them
        row = spark.createDataFrame([(*parts, " ".join(words))], "a string, b string, whole string")
        both, whole = row.select(merged(sketch("a"), sketch("b")), sketch("whole")).first()
        assert both == whole
