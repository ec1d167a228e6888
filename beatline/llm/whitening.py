"""Whitening of embedding vectors by an exact characteristic polynomial.

The scatter matrix of the distinct vectors is a matrix of integers, gathered by
Spark. Its characteristic polynomial is computed modulo many primes, one
Hessenberg reduction each, and put together by the Chinese remainder theorem, so
its coefficients are exact. Its roots, all real, are isolated by counting signs
and then narrowed down far beyond double precision; inverse iteration in
long decimals gives the null space at each root, a principal component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal, localcontext
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.llm.common import staged
from beatline.llm.topk import integer_vectors

# Sums travel as digits of this many bits, so that none overflows at any input size.
DIGIT_BITS = 32
# Up to this sum of products, doubles hold every integer exactly.
EXACT = 2**53
LONGEST = 2**63 - 1
# Correct leading bits of each root.
ROOT_BITS = 128


def _rows(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; missing components count as zero."""
    rows = np.zeros((len(vectors), width), np.int64)
    for row, values in zip(rows, vectors):
        row[: len(values)] = values
    return rows


def gram(rows: np.ndarray) -> np.ndarray:
    """Exact ``rows.T @ rows`` as Python integers."""
    largest = max(int(rows.max(initial=0)), -int(rows.min(initial=0)), 1)
    step = EXACT // largest**2
    if not step:
        wide = rows.astype(object)
        return wide.T @ wide
    total = np.zeros((rows.shape[1],) * 2, object)
    for at in range(0, len(rows), step):
        part = rows[at : at + step].astype(np.float64)
        total += (part.T @ part).astype(np.int64)
    return total


def moments(vectors: DataFrame, width: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of rows, sum of each component and of each product of two, exactly.

    Tasks add up their own rows first; what reaches the driver depends on the width alone.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width + 1, width + 1), object)
        for frame in frames:
            # a leading one makes the products hold the sums and the count as well
            rows = np.c_[np.ones(len(frame), np.int64), _rows(frame["v"], width)]
            total += gram(rows)
        cells = []
        for cell, amount in enumerate(total.ravel()):
            amount, digit = int(amount), 0
            while amount:
                low = amount % (1 << DIGIT_BITS) if abs(amount) >> DIGIT_BITS else amount
                cells.append((cell, digit, low))
                amount, digit = (amount - low) >> DIGIT_BITS, digit + 1
        yield pd.DataFrame(cells, columns=["cell", "digit", "amount"], dtype="int64")

    digits = vectors.mapInPandas(run, "cell long, digit long, amount long").groupBy("cell", "digit").agg(F.sum("amount"))
    total = np.zeros((width + 1) ** 2, object)
    for cell, digit, amount in digits.collect():
        total[cell] += amount << (digit * DIGIT_BITS)
    total = total.reshape(width + 1, width + 1)
    return int(total[0, 0]), total[0, 1:], total[1:, 1:]


def primes_below(limit: int, count: int) -> list[int]:
    """The ``count`` largest primes below ``limit``."""
    root = math.isqrt(limit)
    small = np.ones(root + 1, bool)
    small[:2] = False
    for n in range(2, math.isqrt(root) + 1):
        if small[n]:
            small[n * n :: n] = False
    divisors, found, n = np.flatnonzero(small), [], limit - 1
    while len(found) < count:
        if (n % divisors[divisors < n]).all():
            found.append(n)
        n -= 1
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo the prime ``p`` < 2^31, constant term first."""
    h = (matrix % p).astype(np.int64)
    size = len(h)
    for m in range(size - 2):
        pivots = np.flatnonzero(h[m + 1 :, m])
        if not len(pivots):
            continue
        first, other = m + 1, m + 1 + pivots[0]
        h[[first, other]] = h[[other, first]]
        h[:, [first, other]] = h[:, [other, first]]
        factors = h[first + 1 :, m] * pow(int(h[first, m]), -1, p) % p
        h[first + 1 :] = (h[first + 1 :] - factors[:, None] * h[first] % p) % p
        h[:, first] = (h[:, first] + (h[:, first + 1 :] * factors % p).sum(axis=1)) % p
    found = np.zeros((size + 1, size + 1), np.int64)  # row k: the polynomial of the leading k x k part
    found[0, 0] = 1
    for k in range(size):
        new = np.r_[0, found[k, :-1]] - h[k, k] * found[k] % p
        weights, below = [], 1
        for i in range(k - 1, -1, -1):
            below = below * int(h[i + 1, i]) % p
            weights.append(int(h[i, k]) * below % p)
        if weights:
            new = new - (np.array(weights)[:, None] * found[k - 1 :: -1][:k] % p).sum(axis=0)
        found[k + 1] = new % p
    return found[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(x - matrix), constant term first.

    ``matrix`` holds integers and has no negative eigenvalue. Each prime is a row of
    its own, so that wide matrices are reduced on all machines.
    """
    size = len(matrix)
    # eigenvalues that add up to the trace bound every coefficient by (1 + trace / size)^size
    bound = 2 * (2 + int(np.trace(matrix)) // size) ** size
    primes = primes_below(2**31, bound.bit_length() // 30 + 1)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rest = [polynomial_modulo(matrix, int(p)) for p in frame["p"]]
            yield pd.DataFrame({"p": frame["p"], "rest": rest})

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks)
    modulus, found = math.prod(primes), [0] * (size + 1)
    for p, rest in rows.mapInPandas(run, "p long, rest array<long>").collect():
        others = modulus // p
        weight = others * pow(others, -1, p)
        found = [a + weight * r for a, r in zip(found, rest)]
    found = [a % modulus for a in found]
    return [a - modulus if 2 * a > modulus else a for a in found]


def roots_above(coefficients: list[int], at: int) -> int:
    """How many roots exceed ``at``, repeated ones counted as often as they occur.

    All roots are real, so it is the number of sign changes among the
    coefficients of the polynomial moved by ``at``.
    """
    shifted, rest = [], coefficients[::-1]
    while rest:
        rest = list(accumulate(rest, lambda a, b: a * at + b))
        shifted.append(rest.pop())
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(coefficients: list[int], count: int) -> list[tuple[int, int]]:
    """The ``count`` largest positive roots, falling, as (n, s) for n / 2^s.

    There are fewer if other roots are zero; repeated roots are listed repeatedly.
    """
    size = len(coefficients) - 1
    top, found = 1 - coefficients[-2] if size else 0, []
    positive = roots_above(coefficients, 0)
    for k in range(1, min(count, positive) + 1):
        # low < root <= high, in units of 2^-scale
        low, high, scale, scaled = 0, top, 0, coefficients
        over, under = positive, 0  # roots above low, above high
        value_high = None
        while low.bit_length() <= ROOT_BITS or high - low > 1:
            if high - low == 1:
                scaled = [c << (32 * (size - i)) for i, c in enumerate(scaled)]
                low, high, scale = low << 32, high << 32, scale + 32
            middle = (low + high) // 2
            if over - under == 1:
                # a single root left: the sign at the middle tells its side
                value = 0
                for c in reversed(scaled):
                    value = value * middle + c
                if value_high is None:
                    value_high = -1 if under % 2 else 1
                above = value * value_high < 0
                count_middle = over if above else under
            else:
                count_middle = roots_above(scaled, middle)
                above = count_middle >= k
            if above:
                low, over = middle, count_middle
            else:
                high, under = middle, count_middle
        found.append((high, scale))
    return found


def null_vectors(matrix: np.ndarray, roots: list[tuple[int, int]]) -> np.ndarray:
    """Unit eigenvectors as rows, one for each root, right to double precision.

    Inverse iteration at a root leaves only its own null space; vectors of repeated
    roots are made orthogonal to each other. Their largest component is positive.
    """
    size, found = len(matrix), []
    with localcontext() as context:
        context.prec = 2 * len(str(np.trace(matrix))) + ROOT_BITS // 2
        context.Emin, context.Emax = -999_999, 999_999
        exact = np.vectorize(lambda x: Decimal(int(x)), otypes=[object])(matrix)
        tiny = Decimal(int(np.trace(matrix))).scaleb(-context.prec)
        draws = np.random.default_rng(11)

        def unit(x: np.ndarray) -> np.ndarray:
            for other in found:
                x = x - other * (other @ x)
            return x / (x @ x).sqrt()

        for n, scale in roots:
            upper = exact.copy()
            upper[np.diag_indices(size)] -= Decimal(n) / (1 << scale)
            steps = []
            for m in range(size):
                best = m + max(range(size - m), key=lambda i: abs(upper[m + i, m]))
                upper[[m, best]] = upper[[best, m]]
                if abs(upper[m, m]) < tiny:
                    upper[m, m] = tiny
                factors = upper[m + 1 :, m] / upper[m, m]
                upper[m + 1 :, m:] -= factors[:, None] * upper[m, m:]
                steps.append((best, factors))
            x = unit(np.array([Decimal(int(d)) for d in draws.integers(1, 1_000_000, size)], object))
            for _ in range(3):
                for m, (best, factors) in enumerate(steps):
                    x[[m, best]] = x[[best, m]]
                    x[m + 1 :] -= factors * x[m]
                for m in range(size - 1, -1, -1):
                    x[m] = (x[m] - upper[m, m + 1 :] @ x[m + 1 :] if m + 1 < size else x[m]) / upper[m, m]
                x = unit(x)
            found.append(x if max(x) >= -min(x) else -x)
    return np.array(found, np.float64).reshape(-1, size)


def _projected(rows: DataFrame, n: int, sums: np.ndarray, axes: np.ndarray, key: str | None) -> DataFrame:
    """``deviation`` and ``whitened`` of each row, with its ``key``.

    ``axes`` are divided by the root of their eigenvalue in the scatter matrix.
    """
    width = len(sums)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            x = _rows(frame["v"], width)
            largest = n * max(int(x.max(initial=0)), -int(x.min(initial=0))) + max(map(abs, sums))
            if width * largest**2 <= LONGEST:
                moved = n * x - sums.astype(np.int64)
                deviation = (moved * moved).sum(axis=1)
            else:
                moved = n * x.astype(object) - sums
                deviation = [d if d <= LONGEST else None for d in (moved * moved).sum(axis=1)]
            done = pd.DataFrame({"deviation": pd.array(deviation, "Int64")})
            done["whitened"] = list(moved.astype(np.float64) @ axes.T)
            if key:
                done.insert(0, key, frame[key].to_numpy())
            yield done

    kind = f"{key} {rows.schema[key].dataType.simpleString()}, " if key else ""
    return rows.mapInPandas(run, f"{kind}deviation long, whitened array<double>")


def _largest(values: list[Column]) -> Column:
    return F.greatest(*values) if len(values) > 1 else values[0]


def whiten(vectors: DataFrame, components: int = 4, vector: str = "embedding", scale: int = 256) -> DataFrame:
    """Every vector on the ``components`` main axes, each with variance one.

    Returns ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (distinct
    vectors), ``deviation`` (squared distance from the mean times n squared),
    ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the whitened distinct vectors' covariance is from the identity).

    Entries become integers (floor of ``scale`` times the value), and mean and
    covariance count each distinct integer vector once, so copies carry no
    weight. Vectors that are null or hold null, NaN or infinite entries are left
    out; shorter vectors count as filled up with zeros. Rows with null or
    repeated ids are all returned. Axes without variance can't be scaled and are
    left out, so an empty table or one distinct vector gives no rows. A deviation too
    large for a long is null. Other columns are ignored. The cost of the
    polynomial grows with the fourth power of the width, not with the rows.
    """
    spark = vectors.sparkSession
    rows = staged(integer_vectors(vectors, vector, scale), "whitening-vectors")
    width = rows.agg(F.max(F.size("v"))).first()[0] or 0
    filled = F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("v")))
    distinct = staged(rows.select(filled.alias("v")).distinct(), "whitening-distinct")
    n, sums, products = moments(distinct, width) if width else (0, None, None)
    scatter = n * products - np.outer(sums, sums) if n else np.zeros((0, 0), object)
    spread = int(np.trace(scatter))
    schema = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not spread:
        return spark.createDataFrame([], f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, {schema}")
    roots = largest_roots(characteristic_polynomial(spark, scatter), components)
    sizes = [value / (1 << bits) for value, bits in roots]
    axes = null_vectors(scatter, roots) / np.sqrt(sizes)[:, None]

    seen = _projected(distinct, n, sums, axes, None)
    part = [F.element_at("whitened", i + 1) for i in range(len(roots))]
    pairs = [(i, j) for i in range(len(roots)) for j in range(i + 1)]
    off = [F.abs(F.covar_pop(part[i], part[j]) - F.lit(float(i == j))) for i, j in pairs]
    error = seen.agg(_largest(off)).first()[0]

    each = _projected(rows, n, sums, axes, "vec_id").select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    explained = F.element_at(F.array(*(F.lit(s / spread) for s in sizes)), F.col("at") + 1)
    return each.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained.alias("explained"),
        F.lit(error).alias("identity_error"),
    )
