"""Whitening of integer vectors by their exact scatter matrix.

The scatter matrix of integer vectors is an integer matrix. Its characteristic
polynomial is found without rounding: modulo many primes, by reduction to
Hessenberg form, and put together by the Chinese remainder theorem. All its roots
are real, so the signs of shifted coefficients count the roots above any number,
which isolates each eigenvalue to as many digits as are asked for.
"""

from __future__ import annotations

import decimal
import random
from collections.abc import Iterator
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LIMB_BITS = 20
LIMB_ROWS = 4096        # products of two limbs of so many rows add up exactly in doubles
PRIME_BITS = 31
ROOT_BITS = 128         # significant bits of the largest eigenvalue
DIGITS = 90             # of the arithmetic that finds components
LARGEST = 1 << 62


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return batch["vector"].flatten().to_numpy().reshape(len(batch), -1)


def _limbs(x: np.ndarray) -> list[np.ndarray]:
    """x as doubles that hold 20 bits each, lowest first; the last one has the sign."""
    out = []
    while x.min(initial=0) < -(1 << LIMB_BITS) or x.max(initial=0) >= 1 << LIMB_BITS:
        out.append((x & ((1 << LIMB_BITS) - 1)).astype(float))
        x = x >> LIMB_BITS
    return [*out, x.astype(float)]


def exact_sums(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """How many integer vectors there are, their sums, and the sums of all products
    of two entries, as Python integers of any size."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = 0, 0
        for batch in batches:
            if not len(batch):
                continue
            rows = np.c_[_rows(batch), np.ones(len(batch), np.int64)]
            for a in range(0, len(rows), LIMB_ROWS):
                limbs = _limbs(rows[a:a + LIMB_ROWS])
                for i, x in enumerate(limbs):
                    for j, y in enumerate(limbs):
                        total = total + (x.T @ y).astype(np.int64).astype(object) * (1 << LIMB_BITS * (i + j))
            count += len(rows)
        if count:
            cells = [int(x) for x in total[np.triu_indices(len(total))]]
            # Two parts each, so that their sums fit into decimals.
            parts = [pa.array([Decimal(f(x)) for x in cells], pa.decimal128(38)) for f in (lambda x: x >> 62, lambda x: x & (1 << 62) - 1)]
            yield pa.record_batch([pa.array(range(len(cells)), pa.int32()), *parts], ["cell", "high", "low"])

    found = vectors.mapInArrow(add, "cell int, high decimal(38,0), low decimal(38,0)").groupBy("cell").agg(F.sum("high"), F.sum("low")).collect()
    if not found:
        return 0, np.zeros(0, object), np.zeros((0, 0), object)
    size = int((8 * len(found) + 1) ** 0.5 - 1) // 2
    whole = np.zeros((size, size), object)
    upper = np.triu_indices(size)
    for cell, high, low in found:
        whole[upper[0][cell], upper[1][cell]] = whole[upper[1][cell], upper[0][cell]] = (int(high) << 62) + int(low)
    return whole[-1, -1], whole[-1, :-1], whole[:-1, :-1]


def primes_below(limit: int, many: int) -> list[int]:
    """The largest odd primes below a limit of at most 32 bits."""
    def is_prime(n: int) -> bool:
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        for base in (2, 3, 5, 7):  # enough below 3,215,031,751
            x = pow(base, odd, n)
            if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
                return False
        return True

    out, n = [], limit - 1 | 1
    while len(out) < many:
        n -= 2
        if is_prime(n):
            out.append(n)
    return out


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of det(x - matrix) modulo a prime, lowest first."""
    h, d = (matrix % p).astype(np.int64), len(matrix)
    for k in range(d - 2):
        below = np.flatnonzero(h[k + 1:, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factor = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2:] = (h[k + 2:] - factor[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factor % p).sum(1)) % p
    found = np.zeros((d + 1, d + 1), np.int64)  # of the leading parts of h
    found[0, 0] = 1
    for k in range(d):
        factor, path = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            factor[i] = int(h[i, k]) * path % p
            path = path * int(h[i, i - 1]) % p if i else path
        found[k + 1, 1:] = found[k, :-1]
        found[k + 1] = (found[k + 1] - (factor[:, None] * found[:k + 1] % p).sum(0)) % p
    return found[d].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of det(x - matrix), lowest first, for a symmetric integer matrix
    without negative eigenvalues. The primes are dealt to the workers."""
    d = len(matrix)
    # Each coefficient is a sum of products of eigenvalues, and so at most (1 + trace / d) ** d.
    bits = d * (int(sum(matrix.diagonal())) // d + 2).bit_length() + 2
    primes = primes_below(1 << PRIME_BITS, bits // (PRIME_BITS - 1) + 1)
    sent = spark.sparkContext.broadcast(matrix)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo(sent.value, p) for p in batch["p"].to_pylist()]
            yield pa.record_batch([batch["p"], pa.array(found, pa.list_(pa.int64()))], ["p", "found"])

    dealt = spark.createDataFrame([(p,) for p in primes], "p long").repartition(min(len(primes), spark.sparkContext.defaultParallelism))
    residues = dealt.mapInArrow(reduce, "p long, found array<long>").collect()
    product, out = 1, [0] * (d + 1)
    for p in primes:
        product *= p
    for p, found in residues:
        rest = product // p
        unit = rest * pow(rest, -1, p)
        out = [(a + r * unit) % product for a, r in zip(out, found)]
    return [a - product if a > product // 2 else a for a in out]


def largest_roots(coefficients: list[int], many: int) -> list[Fraction]:
    """The largest roots of a polynomial whose roots are all real and not negative,
    repeated ones repeatedly, each cut to a multiple of the same small step."""
    d = len(coefficients) - 1
    bound = max(1, -coefficients[-2])  # the sum of all roots
    shift = max(0, ROOT_BITS - bound.bit_length())
    scaled = [c << shift * (d - i) for i, c in enumerate(coefficients)]

    def above(x: int) -> int:
        """Roots above x: the changes of sign in the polynomial moved by x."""
        moved = scaled[::-1]
        for end in range(d, 0, -1):
            for i in range(1, end + 1):
                moved[i] += moved[i - 1] * x
        signs = [c > 0 for c in moved if c]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    def at(x: int) -> int:
        value = 0
        for c in reversed(scaled):
            value = value * x + c
        return value

    out, high, over = [], bound << shift, 0
    for k in range(min(many, d)):
        low, under = -1, d
        while high - low > 1:
            middle = (low + high) // 2
            if under - over > 1:
                here = above(middle)
            else:  # one root between the two: the polynomial's sign tells its side
                here = under if at(middle) * (-1) ** under > 0 else over
            if here > k:
                low, under = middle, here
            else:
                high, over = middle, here
        out.append(Fraction(high, 1 << shift))
    return out


def components(matrix: np.ndarray, eigenvalues: list[Fraction]) -> np.ndarray:
    """Unit eigenvectors, one in each column: the null space of the matrix less an
    eigenvalue, found by inverse iteration. Those of equal eigenvalues are at right
    angles like all others."""
    with decimal.localcontext(decimal.Context(prec=DIGITS)):
        whole = np.array([[Decimal(int(x)) for x in row] for row in matrix], object).reshape(matrix.shape)
        size, draw, found = len(matrix), random.Random(5), []
        for value in eigenvalues:
            # A little beside the eigenvalue, so that the matrix can still be solved.
            near = Decimal(value.numerator) / Decimal(value.denominator)
            left = whole - np.diag([near * (1 + Decimal(10) ** (12 - DIGITS // 2))] * size)
            vectors = np.array([Decimal(draw.randint(-10**6, 10**6)) for _ in range(size)], object)
            factors = []
            for k in range(size):
                pivot = max(range(k, size), key=lambda i: abs(left[i, k]))
                left[[k, pivot]] = left[[pivot, k]]
                factor = left[k + 1:, k] / left[k, k]
                left[k + 1:, k:] = left[k + 1:, k:] - factor[:, None] * left[k, k:]
                factors.append((pivot, factor))
            for _ in range(4):
                for other in found:
                    vectors = vectors - other * (other @ vectors)
                for k, (pivot, factor) in enumerate(factors):
                    vectors[[k, pivot]] = vectors[[pivot, k]]
                    vectors[k + 1:] = vectors[k + 1:] - factor * vectors[k]
                for k in range(size - 1, -1, -1):
                    vectors[k] = (vectors[k] - (left[k, k + 1:] @ vectors[k + 1:] if k < size - 1 else 0)) / left[k, k]
                vectors = vectors / (vectors @ vectors).sqrt()
            for other in found:
                vectors = vectors - other * (other @ vectors)
            found.append(vectors / (vectors @ vectors).sqrt())
        return np.array(found, object).T.astype(float).reshape(size, len(found))


def whiten(vectors: DataFrame, column: str, most: int = 8) -> DataFrame:
    """Every vector's coordinates along the strongest components, scaled so that over
    all vectors they have variance 1 and no correlation.

    ``vectors`` has vec_id and ``column``, arrays of longs. Null and empty arrays,
    those with a null, with an entry beyond 2**62 or of another length than most have
    take no part. Repeated ids are rows like others; other columns are ignored.

    Returns a row per vector and component (numbered from 1, by falling eigenvalue
    of the covariance matrix): vec_id, ``component``, ``n`` (vectors), ``deviation``
    (the squared length of n times the vector less all vectors' sum; null beyond a
    long), ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error``, the largest difference between the results' covariance matrix
    and the identity. There are as many components as vary, at most ``most``: none if
    all vectors are equal. Suits up to a few hundred dimensions.
    """
    spark = vectors.sparkSession
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    whole = F.forall(column, lambda x: x.isNotNull() & x.between(-LARGEST, LARGEST))
    rows = vectors.where((F.size(column) > 0) & whole).select(F.col("vec_id").cast("long"), F.col(column).cast("array<long>").alias("vector"))
    length = rows.agg(F.mode(F.size("vector"), deterministic=True)).first()[0]
    if length is None:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == length)
    n, sums, products = exact_sums(rows)
    scatter = n * products - np.outer(sums, sums)  # n * n times the covariance matrix
    trace = int(scatter.trace())
    if trace == 0:
        return spark.createDataFrame([], schema)
    values = [v for v in largest_roots(characteristic_polynomial(spark, scatter), most) if v > Fraction(trace, 1 << 100)]
    scale = np.array([float(v / n**2) for v in values]) ** -0.5
    explained = [float(v / trace) for v in values]
    projection = components(scatter, values) * scale
    # Entries less a whole number near their mean, and the rest of the mean, lose no digits.
    near = np.array([int(s) // n for s in sums], np.int64)
    rest = np.array([float(Fraction(int(s) % n, n)) for s in sums])
    moved = np.array([int(s) % n for s in sums], np.int64)

    def project(batch: pa.RecordBatch) -> np.ndarray:
        return ((_rows(batch) - near).astype(float) - rest) @ projection

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(values) + 1, len(values) + 1))
        for batch in batches:
            found = np.c_[project(batch), np.ones(len(batch))] if len(batch) else total[:0]
            total += found.T @ found
        yield pa.record_batch([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["cell", "x"])

    found = dict(rows.mapInArrow(spread, "cell int, x double").groupBy("cell").agg(F.sum("x")).collect())
    found = np.array([found[i] for i in range(len(found))]).reshape(len(values) + 1, -1) / n
    error = float(np.abs(found[:-1, :-1] - np.outer(found[-1, :-1], found[-1, :-1]) - np.eye(len(values))).max())

    def output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            if not len(batch):
                continue
            away = n * (_rows(batch) - near) - moved  # exact up to multiples of 2**64, as is the sum of squares
            fits = ((float(n) * ((_rows(batch) - near).astype(float) - rest)) ** 2).sum(1) < 9.2e18
            deviation = pa.array(np.repeat((away * away).sum(1), k), mask=np.repeat(~fits, k))
            yield pa.record_batch([batch["vec_id"].take(pa.array(np.repeat(np.arange(len(batch)), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch))),
                                   pa.array(np.full(len(batch) * k, n, np.int64)), deviation, pa.array(project(batch).ravel()),
                                   pa.array(np.tile(explained, len(batch))), pa.array(np.full(len(batch) * k, error))],
                                  ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(output, schema)
