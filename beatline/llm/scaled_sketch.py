"""Document fingerprints that tell how much of one text another one holds.

A sketch keeps every shingle hash below a fixed fraction of all hash values. As
the same hashes are kept in every document, the sketch of a short text can be
looked up in that of a very long one, and sketches of parts merge into exactly that of
the whole. Texts with too few such hashes keep their smallest ones up to a fixed
number, which keeps both properties. All of it is built-in functions, so it works
on any column in any plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatline.llm.common import whole_text

SHINGLE_WORDS = 5
# One of this many hash values is kept.
FRACTION = 8
# Hashes that a sketch holds at least, if the text has as many.
LEAST = 16
HEX_DIGITS = 16


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` repeats it in a loop."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _threshold(fraction: int) -> int:
    """Hashes below it, as signed numbers, are one in ``fraction``."""
    return (1 << 64) // fraction - (1 << 63)


def _kept(hashes: Column, fraction: int) -> Column:
    """What a sketch keeps of distinct hashes, sorted."""
    below = F.filter(hashes, lambda h: h < _threshold(fraction))
    return _with(
        below,
        lambda b: F.when(F.size(b) >= LEAST, F.array_sort(b)).otherwise(F.slice(F.array_sort(hashes), 1, LEAST)),
    )


def _complete_to(hashes: Column, fraction: int) -> Column:
    """Up to this value, a sketch holds every hash of its text."""
    largest = F.greatest(F.element_at(hashes, -1), F.lit(_threshold(fraction) - 1))
    return F.when(F.size(hashes) < LEAST, F.lit((1 << 63) - 1)).otherwise(largest)


def sketch(text: str | Column, words: int = SHINGLE_WORDS, fraction: int = FRACTION) -> Column:
    """The sketch of a text: sorted distinct hashes of its shingles of ``words`` words.

    One in ``fraction`` hash values is kept, and at least the ``LEAST`` smallest ones. Words
    end at white space, and a text with fewer words is one shingle. Null and blank texts
    have an empty sketch.
    """
    parts = F.array_remove(F.split(whole_text(text), r"[\x20\x09-\x0D]+"), "")

    def shingles(parts: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(parts) - (words - 1), F.lit(1)))
        return F.transform(starts, lambda at: F.xxhash64(F.slice(parts, at, words)))

    hashes = _with(parts, lambda p: F.when(F.size(p) > 0, shingles(p)).otherwise(F.array().cast("array<bigint>")))
    return _with(F.array_distinct(hashes), lambda h: _kept(h, fraction))


def merged(one: Column, other: Column, fraction: int = FRACTION) -> Column:
    """The sketch of two sets of shingles together, from their sketches."""
    return _with(F.array_union(one, other), lambda h: _kept(h, fraction))


def _compared(one: Column, other: Column, fraction: int, over) -> Column:
    """Shared hashes as a share of ``over(number in one, number in other)``.

    Only hashes in the range that both sketches hold completely are counted.
    """
    end = F.least(_complete_to(one, fraction), _complete_to(other, fraction))
    count = lambda hashes: _with(end, lambda e: F.size(F.filter(hashes, lambda h: h <= e)))
    whole = over(count(one), count(other))
    same = F.size(F.array_intersect(one, other))
    return F.when(whole > 0, same / whole).otherwise((F.size(one) + F.size(other) == 0).cast("double"))


def containment(one: Column, other: Column, fraction: int = FRACTION) -> Column:
    """The estimated share (0 to 1) of the shingles of ``one`` that ``other`` holds as well.

    An empty sketch lies wholly in another empty one and shares nothing with others.
    """
    return _compared(one, other, fraction, lambda a, b: a)


def likeness(one: Column, other: Column, fraction: int = FRACTION) -> Column:
    """How much (0 to 1) of the text with fewer shingles the other one holds, estimated."""
    return _compared(one, other, fraction, F.least)


def as_text(hashes: Column) -> Column:
    """The sketch as a string, 16 hex digits for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), HEX_DIGITS, "0")), "")


def from_text(digits: Column) -> Column:
    """The sketch that ``as_text`` turned into ``digits``."""
    parts = F.regexp_extract_all(digits, F.lit(f"[0-9a-f]{{{HEX_DIGITS}}}"), F.lit(0))
    halves = lambda p, at: F.conv(F.substring(p, at, HEX_DIGITS // 2), 16, 10).cast("long")
    return F.transform(parts, lambda p: F.shiftleft(halves(p, 1), 32).bitwiseOR(halves(p, 9)))


def fingerprints(docs: DataFrame, text: str = "text", words: int = SHINGLE_WORDS, fraction: int = FRACTION) -> DataFrame:
    """``doc_id`` and ``sketch`` of every row; other columns are ignored.

    Each text is read once and nothing is shuffled. Repeated rows and null ids are
    returned like others; an empty table gives no rows.
    """
    return docs.select("doc_id", sketch(text, words, fraction).alias("sketch"))
