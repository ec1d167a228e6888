"""Scoring texts with a hierarchical Pitman-Yor language model.

Each document is a context with a restaurant of its own, in which the words read so
far are seated. So a text soon predicts its own language and subject. A word that is
new there is predicted from the word before it: each preceding word has a restaurant
that seats the words following it in training texts. All of these share one parent,
the restaurant of words. Below it is the spelling model: restaurants of letters (UTF-8
bytes), one per context of up to five preceding letters, each sharing the restaurant
of the next shorter context as its parent, down to even chances. So a frequent word is
predicted by its count and a new one by its spelling.

Seatings are sampled by Gibbs sweeps: a word's or letter's number of tables is drawn
again, customer by customer, given its parent's prediction. The tables of a restaurant
are the customers of its parent. Predictions are averaged over the sweeps after the first
ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from beatline.llm.common import utf8
from beatline.settings import new_run_dir

# Discount and strength of the word restaurant and of each letter restaurant.
WORD_DISCOUNT, WORD_STRENGTH = 0.6, 10.0
LETTER_DISCOUNT, LETTER_STRENGTH = 0.5, 1.0
# The same for the restaurants of preceding words, and of a document.
PAIR_DISCOUNT, PAIR_STRENGTH = 0.75, 5.0
TEXT_DISCOUNT, TEXT_STRENGTH = 0.7, 500.0
# Preceding letters of the longest context.
ORDER = 5
SWEEPS, FIRST_KEPT = 6, 2
WORD_SWEEPS, FIRST_WORDS_KEPT = 3, 1
# Contexts up to so many letters are held by every task: three bytes with the letter, so their
# number has a bound. Longer ones are dealt out by their last LONG letters, whole restaurants each.
SHORT, LONG = 2, 3
# Every task holds the word pairs, and the letters in context, that are at least one in so many
# of all; there cannot be more of them than that. Rarer ones are looked up where they were counted.
HELD_PAIRS = 200_000
HELD_CONTEXTS = 2_000_000
# Letters of the texts that are read together.
BLOCK = 6_000_000
# Ends of a word's spelling and of a text; neither byte occurs in UTF-8.
WORD_END, TEXT_END = 0xFE, b"\xff"
# A word's hash is the sum of its letters' random numbers times rising powers of an odd number.
FACTOR = 0x9E3779B97F4A7C15
LETTERS = np.random.default_rng(11).integers(0, 1 << 64, 256, np.uint64)
STRETCH = 1 << 15
WHITE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# What texts need to know: of a pair its customers less discounts, of a word all of these.
VALUES = ["count", *(f"{c}_{k}" for c in ("chance", "tables") for k in range(FIRST_WORDS_KEPT, WORD_SWEEPS))]
# Customers seated one by one; those after them open the number of tables expected by the same rule.
SEATED = 200


# The folder of each table stored here, for as long as the table is in use.
FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    What was shuffled for it is removed at once, as nothing reads it again.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, job)
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(name, before)
    rows = spark.read.schema(df.schema).parquet(path)
    FOLDERS[rows] = path
    return rows


def _dropped(*tables: DataFrame) -> None:
    """Removes tables that were stored here and are no longer read."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(FOLDERS.pop(table))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _later_tables(customers: np.ndarray, found: np.ndarray, opens: np.ndarray, discount: float) -> np.ndarray:
    """Tables that customers after the first SEATED are expected to open.

    With m customers at t tables, the next one opens another with the chance
    ``opens / (opens + m - discount * t)``. Let x be that denominator less
    ``discount * opens``: then x + discount * opens * log(x) grows by one with each
    customer, and t by ``opens`` times the growth of log(x).
    """
    start = SEATED - discount * found + (1 - discount) * opens
    growth, share = customers - SEATED, discount * opens
    x = start.copy()
    for _ in range(30):  # Newton's method, from below
        x += (growth - (x - start) - share * np.log(x / start)) / (1 + share / x)
    return opens * np.log(x / start)


def tables(customers: np.ndarray, parent: np.ndarray, discount: float, strength: float, all_tables: np.ndarray, rng) -> np.ndarray:
    """Tables that ``customers`` of one dish take when they are seated one by one.

    ``all_tables`` is the number in the whole restaurant, ``parent`` the dish's
    probability in the parent restaurant. Each customer opens a new table with
    its Chinese-restaurant probability, otherwise joins one of the dish's own.
    """
    found = np.minimum(customers, 1).astype(np.float64)
    order = np.argsort(-customers)
    sizes = customers[order]
    opens = (strength + discount * all_tables) * parent
    for seated in range(1, int(min(customers.max(initial=0), SEATED))):
        n = int(np.searchsorted(-sizes, -seated, side="left"))  # dishes with more customers
        if not n:
            break
        at = order[:n]
        new = opens[at]
        found[at] += rng.random(n) * (new + seated - discount * found[at]) < new
    many = customers > SEATED
    found[many] += _later_tables(customers[many], found[many], opens[many], discount)
    return np.minimum(np.maximum(np.round(found), found > 0), customers)


def _last(codes: np.ndarray, letters: int) -> np.ndarray:
    return codes & np.uint64((1 << (8 * letters)) - 1)


def seat_letters(codes: np.ndarray, counts: np.ndarray, seed: int = 3, levels: range = range(ORDER + 1), under: dict | None = None) -> dict:
    """The letter restaurants' averaged predictions, for each length of context in ``levels``.

    ``codes`` are context bytes and a letter packed into one integer, the letter
    last; ``counts`` their customers. ``under`` holds the restaurants of shorter
    contexts; without it, the shortest fall back on even chances.
    """
    rng = np.random.default_rng(seed)
    first, last = levels[0], levels[-1]
    cells = {k: np.unique(_last(codes, k + 1)) for k in levels}
    up = {k: np.searchsorted(cells[k - 1], _last(cells[k], k)) for k in levels[1:]}
    rooms, room = {}, {}
    for k in levels:
        rooms[k], room[k] = np.unique(cells[k] >> np.uint64(8), return_inverse=True)
    per_room = lambda k, values: np.bincount(room[k], weights=values, minlength=len(rooms[k]))
    floor = 10.0 ** letter_log10(under, cells[first])
    parents = lambda k, values: values[k - 1][up[k]] if k > first else floor
    seats = {k: np.ones(len(cells[k])) for k in levels}
    now = {k: np.full(len(cells[k]), 1 / 256) for k in levels}
    chance = {k: np.zeros(len(cells[k])) for k in levels}
    customers = {last: np.bincount(np.searchsorted(cells[last], _last(codes, last + 1)), weights=counts, minlength=len(cells[last]))}
    for sweep in range(SWEEPS):
        # upwards: the tables of a restaurant are customers of its parent
        for k in reversed(levels):
            seats[k] = tables(customers[k], parents(k, now), LETTER_DISCOUNT, LETTER_STRENGTH, per_room(k, seats[k])[room[k]], rng)
            if k > first:
                customers[k - 1] = np.bincount(up[k], weights=seats[k], minlength=len(cells[k - 1]))
        # downwards: each prediction falls back on its parent's
        for k in levels:
            total = LETTER_STRENGTH + per_room(k, customers[k])
            back = (LETTER_STRENGTH + LETTER_DISCOUNT * per_room(k, seats[k])) / total
            now[k] = (customers[k] - LETTER_DISCOUNT * seats[k]) / total[room[k]] + back[room[k]] * parents(k, now)
            if sweep >= FIRST_KEPT:
                chance[k] += now[k] / (SWEEPS - FIRST_KEPT)
    # unseen letters share what the seen ones leave, in proportion to the parent's predictions
    back_off = {
        k: np.maximum(1 - per_room(k, chance[k]), 1e-12) / np.maximum(1 - per_room(k, parents(k, chance)), 1e-12)
        for k in levels
    }
    return {"levels": levels, "under": under, "cells": cells, "rooms": rooms, "chance": chance, "back_off": back_off, "seats": seats[first]}


def _found(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(sorted_keys, keys), max(0, len(sorted_keys) - 1))
    return at, (sorted_keys[at] == keys) if len(sorted_keys) else np.zeros(len(keys), bool)


def letter_log10(model: dict | None, codes: np.ndarray) -> np.ndarray:
    """Log-probability of each letter in its context, from the longest context that was seen."""
    if model is None:
        return np.full(len(codes), -np.log10(256))
    sums, rest = np.zeros(len(codes)), np.arange(len(codes))
    for k in reversed(model["levels"]):
        cell = _last(codes[rest], k + 1)
        at, here = _found(model["cells"][k], cell)
        sums[rest[here]] += np.log10(model["chance"][k][at[here]])
        rest, cell = rest[~here], cell[~here]
        at, known = _found(model["rooms"][k], cell >> np.uint64(8))
        sums[rest[known]] += np.log10(model["back_off"][k][at[known]])
    sums[rest] += letter_log10(model["under"], codes[rest])
    return sums


def spelling(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each letter of each word with its context, packed into one integer, and the word's position.

    A word starts and ends with WORD_END, so its length has a probability too.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    end = bytes([WORD_END])
    letters = np.frombuffer(end.join(words) + end if words else b"", np.uint8).astype(np.uint64)
    place = np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    codes = letters.copy()
    for k in range(1, ORDER + 1):
        before = np.roll(letters, k)
        codes |= np.where(place >= k, before, np.uint64(WORD_END)) << np.uint64(8 * k)
    return codes, np.repeat(np.arange(len(words)), lengths)


def _factors(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of FACTOR and of its inverse, modulo 2 ** 64."""
    both = (FACTOR, pow(FACTOR, -1, 1 << 64))
    return tuple(np.concatenate(([np.uint64(1)], np.cumprod(np.full(n - 1, f, np.uint64)))) for f in both)


def _mixed(keys: np.ndarray) -> np.ndarray:
    """Spreads 64-bit keys evenly, no two to the same place."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def word_ids(texts: list[bytes]) -> tuple[np.ndarray, bytes, np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of all texts, each followed by TEXT_END; and the bytes read, with each word's start and end.

    Letters A-Z count as lower case.
    """
    end = b" " + TEXT_END + b" "
    whole = (end.join(texts) + end).lower() if texts else b""
    letters = np.frombuffer(whole, np.uint8)
    white = WHITE[letters]
    edges = np.flatnonzero(np.diff(white, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    ids = np.empty(len(starts), np.uint64)
    powers, inverse = _factors(2 * STRETCH)
    done = 0
    while done < len(starts):  # words of about STRETCH letters at a time
        first = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, first + STRETCH)))
        here = letters[first : ends[upto - 1]]
        if len(here) > len(powers):
            powers, inverse = _factors(len(here))
        sums = np.zeros(len(here) + 1, np.uint64)
        np.cumsum(LETTERS[here] * powers[: len(here)], out=sums[1:])
        a, b = starts[done:upto] - first, ends[done:upto] - first
        ids[done:upto] = _mixed((sums[b] - sums[a]) * inverse[a] + (b - a).astype(np.uint64))
        done = upto
    return ids, whole, starts, ends


END_ID = word_ids([b""])[0][0]


def pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One 64-bit key for each word after the one before it."""
    return _mixed(before * np.uint64(FACTOR) + words)


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, where each is first, and the place of every key among them.

    Sorts the keys' upper bits with the position below them, which is much faster
    than sorting positions by key; keys that differ in their lower bits alone are put right after that.
    """
    low = np.uint64(len(keys).bit_length())
    order = (keys >> low << low) | np.arange(len(keys), dtype=np.uint64)
    order.sort()
    order = (order & ((np.uint64(1) << low) - np.uint64(1))).astype(np.int64)
    ranked = keys[order]
    if (ranked[1:] < ranked[:-1]).any():
        again = np.argsort(ranked, kind="stable")
        order, ranked = order[again], ranked[again]
    new = np.ones(len(keys), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(new) - 1
    return ranked[new], order[new], place


def _set(keys: np.ndarray) -> np.ndarray:
    """Distinct keys in order; sorting is faster here than the hashing of ``np.unique``."""
    ranked = np.sort(keys)
    new = np.ones(len(keys), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    return ranked[new]


def _in_texts(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of a block of texts, the keys of their pairs, and the text each is in.

    The first word of a text follows the end of another.
    """
    ids = word_ids(table["text"].to_pylist())[0]
    at_end = ids == END_ID
    return ids, pair_keys(np.concatenate(([END_ID], ids[:-1])), ids), np.cumsum(at_end) - at_end


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of texts in pieces of about BLOCK letters."""
    for batch in batches:
        step = 1 + BLOCK * len(batch) // max(1, batch.nbytes)
        for at in range(0, len(batch), step):
            yield batch.slice(at, step)


def word_counts(texts: DataFrame) -> DataFrame:
    """Every distinct ``word`` (bytes) of all texts with its hash (``id``) and how often training texts hold it (``n``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            ids, letters, starts, ends = word_ids(batch["text"].to_pylist())
            at_end = ids == END_ID
            learned = batch["learn"].to_numpy(zero_copy_only=False)[np.cumsum(at_end) - at_end]
            found, first, place = _distinct(ids)
            n = np.bincount(place, weights=learned, minlength=len(found)).astype(np.int64)
            words = [letters[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(words, pa.binary()), pa.array(n)], ["id", "word", "n"])

    rows = texts.select("text", "learn").mapInArrow(run, "id long, word binary, n long")
    return rows.repartition("id").groupBy("id", "word").agg(F.sum("n").alias("n"))


def _dealt(keys: np.ndarray, parts: int) -> list[slice]:
    """Where each of so many equal ranges of 64-bit keys lies in sorted ``keys``."""
    bounds = np.searchsorted(_part(keys, parts), np.arange(parts + 1))
    return [slice(a, b) for a, b in zip(bounds[:-1], bounds[1:])]


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _packed(parts: int, keys: np.ndarray, **columns: np.ndarray) -> dict[str, list]:
    """One row per range of sorted ``keys``, each column's values as bytes."""
    places = _dealt(keys, parts)
    every = {"key": keys, **columns}
    return {"part": list(range(parts)), **{name: [values[x].tobytes() for x in places] for name, values in every.items()}}


def _joined(column: pa.ChunkedArray, kind=np.uint64) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in column.to_pylist() if x), kind)


def _summed(keys: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys, where each is first, and the sums of their counts."""
    found, first, place = _distinct(keys)
    return found, first, *(np.bincount(place, weights=n, minlength=len(found)).astype(np.int64) for n in counts)


def _unpacked(packed: DataFrame, **columns: str) -> DataFrame:
    """Ordinary rows of packed columns of 64-bit integers, under new names."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(row[c], np.int64)) for c in columns.values()], list(columns))

    return packed.select(*columns.values()).mapInArrow(run, ", ".join(f"{c} long" for c in columns))


def pair_counts(texts: DataFrame, parts: int) -> DataFrame:
    """Counts every word after the one before it in training texts, for ``found_again`` and ``neighbours``.

    Pieces of about BLOCK letters send their distinct pairs packed, dealt out by key.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            ids, keys, _ = _in_texts(batch)
            keys, first, place = _distinct(keys)
            before = np.concatenate(([END_ID], ids[:-1]))[first]
            rows = _packed(parts, keys, before=before, word=ids[first], n=np.bincount(place).astype(np.int32))
            del rows["key"]  # it follows from the two words
            yield pa.RecordBatch.from_pydict(rows)

    def counted(table: pa.Table) -> pa.Table:
        before, word = _joined(table["before"]), _joined(table["word"])
        _, first, n = _summed(pair_keys(before, word), _joined(table["n"], np.int32))
        before, word = before[first], word[first]
        ones = np.ones(len(n))
        ids, _, contexts, followers = _summed(np.concatenate((word, before)), np.append(ones, 0 * ones), np.append(0 * ones, ones))
        rows = _packed(parts, ids, contexts=contexts, followers=followers)
        more = n > 1
        pairs = {"before": before[more], "word": word[more], "n": n[more]}
        return pa.table({**rows, **{c: [x.tobytes()] + [b""] * (parts - 1) for c, x in pairs.items()}})

    sent = texts.where("learn").select("text").mapInArrow(found, "part long, before binary, word binary, n binary")
    counts = sent.groupBy("part").applyInArrow(
        counted, "part long, key binary, contexts binary, followers binary, before binary, word binary, n binary"
    )
    return _stored(counts, "pair-counts")


def found_again(counts: DataFrame) -> DataFrame:
    """The pairs counted more than once: ``before``, ``word`` and ``n``."""
    return _unpacked(counts.where("length(n) > 0"), before="before", word="word", n="n")


def neighbours(counts: DataFrame) -> DataFrame:
    """How many different words were counted before each word (``contexts`` of ``id``) and after it (``followers``)."""

    def added(table: pa.Table) -> pa.Table:
        ids, _, contexts, followers = _summed(_joined(table["key"]), *(_joined(table[c], np.int64) for c in ("contexts", "followers")))
        return pa.table({"id": ids.view(np.int64), "contexts": contexts, "followers": followers})

    packed = counts.select("part", "key", "contexts", "followers")
    return packed.groupBy("part").applyInArrow(added, "id long, contexts long, followers long")


def _spelled(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Like ``spelling``; the end of a text counts as the empty word."""
    return spelling([b"" if w == TEXT_END else w for w in words])


def letter_counts(words: DataFrame) -> DataFrame:
    """Every letter in its longest context, in all words (``uses``) and in those of training texts (``n``).

    Each distinct word is one customer of the spelling model.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            codes, owner = _spelled(list(frame["word"]))
            learned = ((frame["n"] > 0) & (frame["word"] != TEXT_END)).to_numpy()[owner]
            found, place = np.unique(codes, return_inverse=True)
            n = np.bincount(place, weights=learned, minlength=len(found)).astype(np.int64)
            yield pd.DataFrame({"code": found.view(np.int64), "n": n, "uses": np.bincount(place, minlength=len(found))})

    rows = words.select("word", "n").mapInPandas(run, "code long, n long, uses long")
    return rows.groupBy("code").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))


def letter_scores(counted: DataFrame) -> DataFrame:
    """``code``, ``uses`` and log-probability (``chance``) of every letter in context.

    The restaurants of long contexts are seated where their rows lie, those of
    short ones on the driver, in turns: the tables of the long contexts are
    customers of the short ones, whose predictions the long ones fall back on.
    """
    spark = counted.sparkSession
    bits = lambda letters: F.lit((1 << (8 * letters)) - 1)
    cell = F.col("code").bitwiseAND(bits(LONG + 1))
    dealt = counted.repartition(F.shiftright("code", 8).bitwiseAND(bits(LONG)))

    def short(customers: DataFrame) -> dict:
        rows = customers.groupBy(F.col("code").bitwiseAND(bits(LONG)).alias("code")).agg(F.sum("n").alias("n")).orderBy("code").toPandas()
        return seat_letters(rows["code"].to_numpy(np.int64).view(np.uint64), rows["n"].to_numpy(np.float64), levels=range(SHORT + 1))

    def seated(under, scores: bool):
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            frames = list(frames)
            if not frames:
                return
            whole = pd.concat(frames, ignore_index=True)
            codes, n = whole["code"].to_numpy(np.int64).view(np.uint64), whole["n"].to_numpy(np.float64)
            model = seat_letters(codes[n > 0], n[n > 0], levels=range(LONG, ORDER + 1), under=under.value)
            if scores:
                yield whole[["code", "uses"]].assign(chance=letter_log10(model, codes))
            else:
                yield pd.DataFrame({"code": model["cells"][LONG].view(np.int64), "n": model["seats"].astype(np.int64)})

        return run

    # at first, each letter has one table in each long context
    model = short(counted.where("n > 0").select(cell.alias("code")).distinct().withColumn("n", F.lit(1)))
    model = short(dealt.mapInPandas(seated(spark.sparkContext.broadcast(model), False), "code long, n long"))
    return dealt.mapInPandas(seated(spark.sparkContext.broadcast(model), True), "code long, uses long, chance double")


def with_spelling(words: DataFrame) -> DataFrame:
    """``words`` (``word``, ``n`` and others) with the log-probability of each word's spelling (``spelled``)."""
    counts = _stored(letter_counts(words), "letter-counts")
    scores = _stored(letter_scores(counts), "letter-scores")
    uses = scores.agg(F.coalesce(F.sum("uses"), F.lit(0))).first()[0]
    often = scores.where(F.col("uses") * HELD_CONTEXTS >= uses).orderBy("code").toPandas()
    held = words.sparkSession.sparkContext.broadcast((often["code"].to_numpy(np.int64), np.append(often["chance"].to_numpy(np.float64), 0.0)))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        common, chance = held.value
        for frame in frames:
            codes, owner = _spelled(list(frame["word"]))
            at, here = _found(common, codes.view(np.int64))
            sums = np.bincount(owner, weights=np.where(here, chance[at], 0.0), minlength=len(frame))
            yield frame.assign(code=None, spelled=sums)
            if not here.all():
                rare = frame.iloc[owner[~here]]
                yield rare.assign(code=codes[~here].view(np.int64), spelled=0.0)

    kinds = StructType([*words.schema, StructField("code", LongType()), StructField("spelled", DoubleType())])
    rows = _stored(words.mapInPandas(run, kinds), "spelled-words")
    more = rows.where("code IS NOT NULL").select("word", "code").join(scores, "code").groupBy("word").agg(F.sum("chance").alias("more"))
    spelled = (F.col("spelled") + F.coalesce("more", F.lit(0.0))).alias("spelled")
    found = _stored(rows.where("code IS NULL").join(more, "word", "left").select(*words.columns, spelled), "words")
    _dropped(counts, scores, rows)
    return found


def _seated(rows: DataFrame, discount: float, strength: float, sweep: int) -> DataFrame:
    """Adds the tables (``seats``) drawn for each row's ``customers``.

    ``parent`` is the log-probability of the row's word in the parent restaurant,
    ``all_tables`` the number of tables in its own. Each ``sweep`` draws anew.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rng = np.random.default_rng([5, sweep, TaskContext.get().partitionId()])
        for frame in frames:
            customers, parent, all_tables = (frame[c].to_numpy(np.float64) for c in ("customers", "parent", "all_tables"))
            yield frame.assign(seats=tables(customers, 10.0**parent, discount, strength, all_tables, rng))

    return rows.mapInPandas(run, StructType([*rows.schema, StructField("seats", DoubleType())]))


def _log10_sum(own: Column, opens: Column, parent: Column) -> Column:
    """Logarithm of ``own + opens * 10 ** parent``, also where the power is too small for a double."""
    return F.when(own > 0, F.log10(own + opens * F.pow(F.lit(10.0), parent))).otherwise(F.log10(opens) + parent)


def _words_seated(words: DataFrame, more: DataFrame | None, all_tables: float, sweep: int) -> tuple[DataFrame, float, DataFrame]:
    """One sweep of the restaurant of words: ``words`` with their log-probability (``chance``), the number of tables, and the table stored for it.

    A word's customers are its tables in the restaurants of preceding words: one
    in each where it occurs (``contexts``), and those in ``more``.
    """
    columns = [c for c in words.columns if c != "chance"]
    customers = F.col("contexts")
    if more is not None:
        words = words.join(more, "word", "left")
        customers = customers + F.coalesce("more", F.lit(0.0))
    rows = words.select(*columns, customers.cast("double").alias("customers"), F.col("spelled").alias("parent"), F.lit(float(all_tables)).alias("all_tables"))
    seated = _stored(_seated(rows, WORD_DISCOUNT, WORD_STRENGTH, sweep).drop("parent", "all_tables"), "seated-words")
    served, found = seated.agg(F.coalesce(F.sum("customers"), F.lit(0.0)), F.coalesce(F.sum("seats"), F.lit(0.0))).first()
    own, opens = F.col("customers") - WORD_DISCOUNT * F.col("seats"), F.lit(WORD_STRENGTH + WORD_DISCOUNT * found)
    chance = _log10_sum(own, opens, F.col("spelled")) - F.log10(F.lit(WORD_STRENGTH + served))
    return seated.select(*columns, chance.alias("chance")), found, seated


def seatings(pairs: DataFrame, rooms: DataFrame, words: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Seats words after the ones before them, sweep by sweep.

    ``pairs`` are those found more than once; others have one table at most. ``rooms``
    has each preceding word's ``guests`` and, as ``all_tables``, different followers.
    Returns the pairs with their mean number of tables (``seats``), and of each kept
    sweep k the words' log-probabilities (``chance_k``) and the tables in each room (``tables_k``).
    """
    seated = pairs.withColumn("sum_seats", F.lit(0.0))
    words, found, stored = _words_seated(words, None, words.where("n > 0").count(), 0)
    now, kept_rooms = rooms, rooms
    kept = range(FIRST_WORDS_KEPT, WORD_SWEEPS)
    for sweep in range(WORD_SWEEPS):
        parents = words.select("word", F.col("chance").alias("parent")).hint("shuffle_hash")
        rows = seated.join(parents, "word").join(now.select("before", "all_tables").hint("shuffle_hash"), "before")
        rows = rows.select("before", "word", "n", "sum_seats", F.col("n").cast("double").alias("customers"), "parent", "all_tables")
        sum_seats = F.col("sum_seats") + F.col("seats") if sweep in kept else F.col("sum_seats")
        drawn = _seated(rows, PAIR_DISCOUNT, PAIR_STRENGTH, sweep + 1).select("before", "word", "n", "seats", sum_seats.alias("sum_seats"))
        seated = _stored(drawn, "seated-pairs")
        more = lambda side: seated.where("seats > 1").groupBy(side).agg(F.sum(F.col("seats") - 1).alias("more"))
        last = stored
        words, found, stored = _words_seated(words, more("word"), found, sweep + 1)
        _dropped(last)
        in_all = F.col("all_tables") + F.coalesce("more", F.lit(0.0))
        now = rooms.join(more("before"), "before", "left").select("before", in_all.alias("all_tables"))
        if sweep in kept:
            words = words.withColumn(f"chance_{sweep}", F.col("chance"))
            kept_rooms = kept_rooms.join(more("before"), "before", "left").withColumn(f"tables_{sweep}", in_all).drop("more")
    kept_words = words.select("word", F.col("n").alias("word_n"), *(f"chance_{k}" for k in kept))
    return seated.select("before", "word", "n", (F.col("sum_seats") / len(kept)).alias("seats")), kept_words, kept_rooms.drop("all_tables")


def predictions(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Log-probability (``chance``) of each word after the one ``before`` it, and the word's own count (``word_n``).

    The probability is the mean of those in the kept sweeps.
    """
    rooms = pairs.where("n > 0").groupBy("before").agg(F.sum("n").alias("guests"), F.count("*").cast("double").alias("all_tables"))
    seated, kept_words, kept_rooms = seatings(pairs.where("n > 1"), _stored(rooms, "preceding-words"), words)
    every = pairs.where("n <= 1").select("before", "word", "n", F.col("n").cast("double").alias("seats")).unionByName(seated)
    rows = every.join(kept_words, "word").join(kept_rooms, "before", "left")
    kept = range(FIRST_WORDS_KEPT, WORD_SWEEPS)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            of = lambda name: [frame[f"{name}_{k}"].fillna(0).to_numpy(np.float64) for k in kept]
            own = (frame["n"] - PAIR_DISCOUNT * frame["seats"]).to_numpy(np.float64)
            chance = pair_log10(own, of("chance"), of("tables"), frame["guests"].fillna(0).to_numpy(np.float64))
            yield frame[["before", "word", "n", "word_n"]].assign(chance=chance)

    kinds = [rows.schema[c] for c in ("before", "word", "n", "word_n")]
    return rows.mapInPandas(run, StructType([*kinds, StructField("chance", DoubleType())]))


def _log10_of_sum(own: np.ndarray, opens: np.ndarray, parent: np.ndarray) -> np.ndarray:
    """Logarithm of ``own + opens * 10 ** parent``, also where the power is too small for a double."""
    some = own > 0
    return np.where(some, np.log10(np.where(some, own + opens * 10.0**parent, 1.0)), np.log10(opens) + parent)


def pair_log10(own: np.ndarray, chances: list[np.ndarray], tables: list[np.ndarray], guests: np.ndarray) -> np.ndarray:
    """Log-probability of words after others, the mean over the kept sweeps.

    ``own`` are the customers of the pair less their discounts; ``chances`` and
    ``tables`` hold, for each sweep, the word's log-probability and the preceding
    word's tables.
    """
    parts = np.array([np.log10(PAIR_STRENGTH + PAIR_DISCOUNT * t) + c for t, c in zip(tables, chances)])
    most = parts.max(axis=0)
    parent = most + np.log10((10.0 ** (parts - most)).mean(axis=0))
    return _log10_of_sum(own, np.ones(len(own)), parent) - np.log10(PAIR_STRENGTH + guests)


def in_context(place: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word, how often it and how many different words came before in its text, and its number there.

    ``place`` tells words apart, ``text`` (rising) is the text each is in.
    """
    at = np.arange(len(place))
    order = np.sort((place.astype(np.uint64) << np.uint64(32)) | at.astype(np.uint64))
    word, order = order >> np.uint64(32), (order & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.ones(len(place), bool)
    first[1:] = (word[1:] != word[:-1]) | (text[order[1:]] != text[order[:-1]])
    earlier = np.empty(len(place), np.int64)
    earlier[order] = at - np.maximum.accumulate(np.where(first, at, 0))
    new = earlier == 0
    different = np.cumsum(new) - new
    start = np.maximum.accumulate(np.where(np.diff(text, prepend=-1) > 0, at, 0))
    return earlier, different - different[start], at - start


def _answers(texts: DataFrame, known: DataFrame, held, parts: int) -> DataFrame:
    """What each block of texts needs to know of its pairs and words, packed in the order of their keys.

    ``known`` has rows of five values by ``key``, in ranges (``part``): those of pairs first, then those of words.
    """

    def asked(key: tuple, table: pa.Table) -> pa.Table:
        ids, keys, text = _in_texts(table)
        pairs, learned = _set(keys), _set(keys[table["learn"].to_numpy()[text]])
        ask = ~_found(held.value[0], pairs)[1]
        of_pairs = _packed(parts, pairs[ask], learned=_found(learned, pairs[ask])[1])
        of_words = _packed(parts, _set(ids))
        return pa.table({
            "block": [key[0].as_py()] * (2 * parts),
            "part": [*of_pairs["part"], *(parts + p for p in of_words["part"])],
            "key": of_pairs["key"] + of_words["key"],
            "learned": of_pairs["learned"] + [b""] * parts,
        })

    def answered(asks: pa.Table, known: pa.Table) -> pa.Table:
        keys = known["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        keys, values = keys[order], np.stack([known[c].to_numpy()[order] for c in VALUES], axis=1)
        out, counts = [], [b""] * len(asks)
        if len(asks) and asks["part"][0].as_py() < parts:
            wanted = [np.frombuffer(x, np.uint64) for x in asks["key"].to_pylist()]
            learned = _set(_joined(asks["key"])[_joined(asks["learned"], bool)])
            for pairs in wanted:
                at, here = _found(keys, pairs)
                # a pair found once has one table
                own = np.where(_found(learned, pairs)[1], 1 - PAIR_DISCOUNT, 0.0)
                own[here] = values[at[here], 0]
                out.append(own.astype(np.float32).tobytes())
        else:
            places = [np.searchsorted(keys, np.frombuffer(x, np.uint64)) for x in asks["key"].to_pylist()]
            counts = [values[x, 0].tobytes() if len(x) else b"" for x in places]
            out = [values[x, 1:].astype(np.float32).tobytes() if len(x) else b"" for x in places]
        return pa.table({"block": asks["block"], "part": asks["part"], "counts": pa.array(counts, pa.binary()), "values": pa.array(out, pa.binary())})

    asks = texts.groupBy("block").applyInArrow(asked, "block long, part long, key binary, learned binary")
    return asks.groupBy("part").cogroup(known.groupBy("part")).applyInArrow(answered, "block long, part long, counts binary, values binary")


def score_texts(docs: DataFrame, train: Column, text: str = "text") -> DataFrame:
    """Log10 probabilities of every text under the model and under plain word frequencies.

    The model learns from all rows for which ``train`` holds. Returns ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (add-half word frequencies) and ``score``; ``-score / n_tokens`` is the log10 of
    the perplexity. Null texts are empty: one token, the end. Without training
    texts only even chances of letters remain. Repeated rows and null ids are
    scored like others; other columns are ignored.

    Texts are read in blocks of about BLOCK letters, chosen by a hash of their rows.
    """
    texts = docs.select("doc_id", utf8(text).alias("text"), F.coalesce(train, F.lit(False)).alias("learn"))
    size = texts.agg(F.sum(F.length("text") + 2)).first()[0] or 0
    parts = 1 + size // BLOCK
    texts = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)))

    pair_rows = pair_counts(texts, parts)
    repeated, around = found_again(pair_rows), neighbours(pair_rows)
    counted = word_counts(texts).join(around, "id", "left").select("id", "word", "n", F.coalesce("contexts", F.lit(0)).alias("contexts"), "followers")
    counted = _stored(counted, "word-counts")
    words = with_spelling(counted).drop("word").withColumnRenamed("id", "word")
    _dropped(counted)
    total, kinds = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # each word of a training text is followed by one other
    rooms = words.where("followers > 0").select(F.col("word").alias("before"), F.col("n").alias("guests"), F.col("followers").cast("double").alias("all_tables"))
    seated, kept_words, kept_rooms = seatings(repeated, rooms, words.drop("followers"))
    _dropped(pair_rows)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pair_keys(*(batch[c].to_numpy().view(np.uint64) for c in ("before", "word")))
            own = batch["n"].to_numpy() - PAIR_DISCOUNT * batch["seats"].to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(_part(keys, parts)), pa.array(keys.view(np.int64)), batch["n"], pa.array(own)], ["part", "key", "n", "own"])

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = parts + _part(batch["key"].to_numpy().view(np.uint64), parts)
            yield pa.RecordBatch.from_arrays([pa.array(part), *batch.columns], ["part", *batch.schema.names])

    pairs = seated.mapInArrow(keyed, "part long, key long, n long, own double")
    often = pairs.where(F.col("n") * HELD_PAIRS >= total).orderBy(F.col("key")).toPandas()
    keys = often["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    held = docs.sparkSession.sparkContext.broadcast((keys[order], often["own"].to_numpy(np.float64)[order]))
    kept = range(FIRST_WORDS_KEPT, WORD_SWEEPS)
    of_words = kept_words.join(kept_rooms.withColumnRenamed("before", "word"), "word", "left").select(
        F.col("word").alias("key"),
        F.col("word_n").cast("double").alias(VALUES[0]),
        *(F.coalesce(f"{c}_{k}", F.lit(0.0)).cast("float").alias(f"{c}_{k}") for c in ("chance", "tables") for k in kept),
    )
    of_words = of_words.mapInArrow(dealt, "part long, " + of_words.schema.simpleString()[7:-1].replace(":", " ").replace(",", ", "))
    of_pairs = pairs.select("part", "key", F.col("own").alias(VALUES[0]), *(F.lit(0.0).cast("float").alias(c) for c in VALUES[1:]))
    answers = _stored(_answers(texts, of_pairs.unionByName(of_words), held, parts), "answers")

    def scored(table: pa.Table, answers: pa.Table) -> pa.Table:
        ids, keys, text = _in_texts(table)
        words, _, place = _distinct(ids)
        pairs, first, pair = _distinct(keys)
        answers = answers.sort_by("part")
        is_pair = pc.less(answers["part"], parts)
        at, here = _found(held.value[0], pairs)
        own = np.empty(len(pairs))
        own[here] = held.value[1][at[here]]
        own[~here] = _joined(answers.filter(is_pair)["values"], np.float32)
        word_n = _joined(answers["counts"], np.float64)
        values = _joined(answers.filter(pc.invert(is_pair))["values"], np.float32).reshape(len(words), -1).T.astype(np.float64)
        chances, tables = values[: len(kept)], values[len(kept) :]
        word, before = place[first], np.append(place[-1], place[:-1])[first]  # the last word is an end, too
        chance = pair_log10(own, [x[word] for x in chances], [x[before] for x in tables], word_n[before])[pair]

        earlier, different, number = in_context(place, text)
        again = np.where(earlier > 0, earlier - TEXT_DISCOUNT, 0.0)
        score = _log10_of_sum(again, TEXT_STRENGTH + TEXT_DISCOUNT * different, chance) - np.log10(TEXT_STRENGTH + number)
        base = np.log10((word_n + 0.5) / (total + 0.5 * (kinds + 1)))[place]
        sums = lambda values: np.bincount(text, weights=values, minlength=len(table))
        return pa.table({
            "doc_id": table["doc_id"],
            "n_tokens": np.bincount(text, minlength=len(table)),
            "n_known": sums(word_n[place] > 0).astype(np.int64),
            "train_tokens": np.full(len(table), total, np.int64),
            "base_score": sums(base),
            "score": sums(score),
        })

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        scored, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
