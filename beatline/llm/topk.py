"""Exact top-k search by inner product with a three-phase uniform threshold.

Vectors are cut into slices; each slice gives every query a list of partial
scores, spread over blocks of vectors. First, the best entries of each list are
gathered and scored in full: the k-th best of them is a score that the answer
surely reaches. A vector whose partial scores all lie below that score divided by
the number of lists cannot reach it, so in the second phase each list only gives
the entries above this cutoff. In the third phase the vectors found are scored in full,
in the task that found them, and only the best of each query are sent on.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatline.llm.common import staged

# Lists of partial scores: slices of the vectors' components.
LISTS = 2
# Rows of a block of vectors and of a block of queries; a task compares one with the other.
VECTOR_BLOCK = 4_096
QUERY_BLOCK = 1_024
SCORED = "query_id long, vec_id long, score long"
# Up to this sum of products, doubles hold every integer score exactly.
EXACT = 2.0**53


def integer_vectors(vectors: DataFrame, vector: str = "embedding", scale: int = 256) -> DataFrame:
    """``vec_id`` and ``v``: floor(scale * x) of each component.

    Rows whose vector is null or holds a null, infinite or NaN component are left out.
    """
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col(vector).isNotNull() & ~F.coalesce(bad, F.lit(True)))
    return rows.select("vec_id", F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v"))


def _matrix(slices: pd.Series, width: int) -> np.ndarray:
    """Slices as rows; missing components count as zero."""
    rows = np.zeros((len(slices), width), np.int64)
    for row, values in zip(rows, slices):
        row[: len(values)] = values
    return rows


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    if not queries.size or not vectors.size:
        return np.zeros((len(queries), len(vectors)), np.int64)
    largest = float(np.abs(queries).max()) * float(np.abs(vectors).max()) * queries.shape[1]
    if largest < EXACT:  # the fast matrix product
        return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
    return queries @ vectors.T


def _placed(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
    """Rows with their block, repeated for every block of the other side."""
    rows = rows.withColumn(own, _block("vec_id", own_blocks))
    return rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))


def _block(vec_id: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(vec_id), F.lit(blocks)).cast("int")


def _sliced(rows: DataFrame) -> DataFrame:
    """``list`` and ``part``: each slice of the vectors."""
    width = F.ceil(F.col("components") / LISTS).cast("int")
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(LISTS - 1))).alias("list"))
    return rows.withColumn("part", F.slice("v", F.col("list") * width + 1, width)).drop("v")


def _listed(left: DataFrame, right: DataFrame, keep, schema: str) -> DataFrame:
    """``keep(queries, vectors, partial scores)`` for each list and pair of blocks."""

    def run(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if vectors.empty or queries.empty:
            return pd.DataFrame({"query_id": pd.Series([], dtype="int64"), "vec_id": pd.Series([], dtype="int64"), "part": pd.Series([], dtype="int64")})
        width = max(1, int(vectors["part"].map(len).max()), int(queries["part"].map(len).max()))
        scores = _scores(_matrix(queries["part"], width), _matrix(vectors["part"], width))
        rows, columns = keep(queries, vectors, scores)
        return pd.DataFrame({
            "query_id": queries["vec_id"].to_numpy()[rows],
            "vec_id": vectors["vec_id"].to_numpy()[columns],
            "part": scores[rows, columns],
        })

    keys = ["list", "across", "down"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(run, schema)


def _in_full(pairs: DataFrame, vectors: DataFrame, queries: DataFrame, across: int, down: int, k: int) -> DataFrame:
    """Whole scores of the (query, vector) pairs, the ``k`` best of each query and pair of blocks."""

    def run(pairs: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = pairs[["query_id", "vec_id"]].drop_duplicates()
        asked = rows["asks"].to_numpy(bool)
        width = max([1, *map(len, rows["v"])])
        score = np.zeros(len(found), np.int64)
        if len(found):
            sides = []
            for mine, ids in ((asked, found["query_id"]), (~asked, found["vec_id"])):
                part = rows[mine].sort_values("vec_id")
                sides.append((_matrix(part["v"], width), np.searchsorted(part["vec_id"].to_numpy(), ids.to_numpy())))
            (q, i), (v, j) = sides
            for at in range(0, len(found), 100_000):
                some = slice(at, at + 100_000)
                score[some] = (q[i[some]] * v[j[some]]).sum(axis=1)
        found = found.assign(score=score).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return found.groupby("query_id").head(k)

    pairs = pairs.select("query_id", "vec_id", _block("vec_id", across).alias("across"), _block("query_id", down).alias("down"))
    rows = _placed(vectors, "across", across, "down", down).withColumn("asks", F.lit(False))
    rows = rows.unionByName(_placed(queries, "down", down, "across", across).withColumn("asks", F.lit(True)))
    both = pairs.groupBy("across", "down").cogroup(rows.groupBy("across", "down"))
    return both.applyInPandas(run, SCORED)


def _reaching(k: int):
    """The ``k`` best of each query in a pair of blocks, among the vectors one of whose partial scores reaches the cutoff."""

    def run(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        width = max([1, *map(len, vectors["v"]), *map(len, queries["v"])])
        asked, known = _matrix(queries["v"], width), _matrix(vectors["v"], width)
        edges = [width * i // LISTS for i in range(LISTS + 1)]
        parts = [_scores(asked[:, a:b], known[:, a:b]) for a, b in zip(edges, edges[1:])]
        # partial * LISTS >= cutoff, in doubles rounded down to stay on the safe side
        floor = np.nextafter(queries["cutoff"].fillna(-np.inf).to_numpy(np.float64) / LISTS, -np.inf)[:, None]
        lines, columns = np.nonzero(np.any([part >= floor for part in parts], axis=0))
        query_ids, ids = queries["vec_id"].to_numpy()[lines], vectors["vec_id"].to_numpy()[columns]
        found = pd.DataFrame({"query_id": query_ids, "vec_id": ids, "score": sum(part[lines, columns] for part in parts)})
        found = found[query_ids != ids].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return found.groupby("query_id").head(k)

    return run


def _best(scored: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(
    vectors: DataFrame, is_query: Column, k: int = 5, vector: str = "embedding", scale: int = 256
) -> DataFrame:
    """The ``k`` best other vectors of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Components become integers (floor of ``scale`` times the value); scores are
    exact inner products, ties go to the smaller ``vec_id``. Queries are the
    rows of ``vectors`` for which ``is_query`` holds. Vectors that are null or hold
    null, NaN or infinite components take no part, nor do rows without an id;
    shorter vectors count as filled up with zeros. If ids repeat, one of their rows,
    the largest by its components, stands for them. Without queries or vectors
    the result is empty; other columns are ignored.
    """
    rows = integer_vectors(vectors.where(F.col("vec_id").isNotNull()), vector, scale)
    # a repeated id keeps one vector, so that a pair of ids has one score
    rows = rows.groupBy("vec_id").agg(F.max("v").alias("v"))
    sizes = rows.agg(F.max(F.size("v"))).first()[0] or 0
    rows = staged(rows.withColumn("components", F.lit(max(1, sizes))), "integer-vectors")
    queries = staged(rows.where(is_query), "query-vectors")
    across, down = -(-max(1, rows.count()) // VECTOR_BLOCK), -(-max(1, queries.count()) // QUERY_BLOCK)
    left = _placed(_sliced(rows), "across", across, "down", down)
    right = _placed(_sliced(queries), "down", down, "across", across)
    schema = "query_id long, vec_id long, part long"

    def best_partial(queries: pd.DataFrame, vectors: pd.DataFrame, scores: np.ndarray):
        own = queries["vec_id"].to_numpy()[:, None] == vectors["vec_id"].to_numpy()[None, :]
        ranked = np.where(own, np.iinfo(np.int64).min, scores)
        n = min(k, len(vectors))
        columns = np.argpartition(-ranked, n - 1, axis=1)[:, :n] if n < len(vectors) else np.tile(np.arange(n), (len(queries), 1))
        lines = np.repeat(np.arange(len(queries)), n)
        columns = columns.ravel()
        other = ~own[lines, columns]
        return lines[other], columns[other]

    # one: the best of each list, scored in full, give a score that k vectors reach
    listed = _listed(left, right, best_partial, schema)
    first = _best(listed.groupBy("query_id", "vec_id").agg(F.max("part").alias("score")), k * LISTS).select("query_id", "vec_id")
    known = _best(_in_full(first, rows, queries, across, down, k), k)
    reached = known.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n"))
    # fewer than k vectors found: every entry is needed
    cutoff = F.when(F.col("n") >= k, F.col("least"))
    cutoffs = staged(reached.select(F.col("query_id").alias("vec_id"), cutoff.alias("cutoff")), "score-cutoffs")

    # two: the cutoffs travel with the queries; three: what reaches one is scored in full on the spot
    asking = _placed(queries.join(cutoffs, "vec_id", "left"), "down", down, "across", across)
    blocks = _placed(rows, "across", across, "down", down).groupBy("across", "down")
    found = blocks.cogroup(asking.groupBy("across", "down")).applyInPandas(_reaching(k), SCORED)
    return _best(found, k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
