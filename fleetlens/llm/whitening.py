"""Whitening embeddings with components worked out from an exact covariance.

Entries become integers, so their scatter matrix is exact, and so is its characteristic polynomial: the matrix is brought
to Hessenberg form modulo many primes, each a row of a Spark job, and Chinese remaindering puts the coefficients together.
All roots of the polynomial are real. The signs of its coefficients, moved by t, then tell exactly how many roots lie above
t, repeated ones included, which isolates every eigenvalue to any precision. Inverse iteration gives its component.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCALE = 64
COMPONENTS = 32
ROOT_BITS = 70  # of an eigenvalue, more than a double or an 80-bit float keeps
EXACT = 1 << 53  # integers up to here are exact in doubles
PARTIALS = 64  # sums that reach the driver at most


def scaled_entries(vectors: np.ndarray) -> np.ndarray:
    """floor(SCALE * entry) as integers, of any size where 64 bits don't hold them."""
    scaled = np.floor(SCALE * vectors)
    if not scaled.size or np.abs(scaled).max() < 1 << 62:
        return scaled.astype(np.int64)
    return np.frompyfunc(int, 1, 1)(scaled)


def exact_sums(entries: np.ndarray) -> np.ndarray:
    """Rows' count, sums and products summed over rows, as one matrix of Python integers: [[n, S], [S, G]]."""
    rows = np.insert(entries, 0, 1, axis=1)
    most = int(np.abs(rows).max())
    if most * most * len(rows) < EXACT:
        doubles = rows.astype(np.float64)
        return (doubles.T @ doubles).astype(np.int64).astype(object)
    exact = rows.astype(object)
    return exact.T @ exact


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as a matrix of doubles."""
    if len(set(pc.list_value_length(column).to_pylist())) > 1:
        raise ValueError("embeddings differ in length")
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(column), -1)


def fit_sums(vectors: DataFrame) -> np.ndarray | None:
    """exact_sums over all vectors (embedding), or None where there are none.

    Each task sends one matrix, and a second step adds those up before the driver gets at most PARTIALS of them.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((exact_sums(scaled_entries(_matrix(b["embedding"]))) for b in batches if len(b)), 0)
        if not isinstance(total, int):
            yield pa.RecordBatch.from_pydict({"sums": [pickle.dumps(total)]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((pickle.loads(x) for b in batches for x in b["sums"].to_pylist()), 0)
        if not isinstance(total, int):
            yield pa.RecordBatch.from_pydict({"sums": [pickle.dumps(total)]})

    partial = vectors.select("embedding").mapInArrow(measure, "sums binary").repartition(PARTIALS).mapInArrow(add, "sums binary")
    found = [pickle.loads(row["sums"]) for row in partial.collect()]
    return sum(found[1:], found[0]) if found else None


def _is_prime(n: int) -> bool:
    """Miller-Rabin with bases that are enough below 3.2 billion."""
    if any(n % p == 0 for p in (2, 3, 5, 7)):
        return n in (2, 3, 5, 7)
    twos = ((n - 1) & (1 - n)).bit_length() - 1
    for base in (2, 3, 5, 7):
        x = pow(base, (n - 1) >> twos, n)
        if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def primes_above(product: int) -> list[int]:
    """The largest primes below 2**31, as many as it takes for their product to exceed the given one."""
    out, candidate = [], (1 << 31) - 1
    while product > 0:
        if _is_prime(candidate):
            out.append(candidate)
            product //= candidate
        candidate -= 2
    return out


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """The characteristic polynomial of an integer matrix modulo a prime, from the constant up."""
    h, size = (matrix % p).astype(np.int64), len(matrix)
    for k in range(size - 2):
        below = np.flatnonzero(h[k + 1 :, k])
        if not len(below):
            continue
        pivot = k + 1 + int(below[0])
        h[[k + 1, pivot]], h[:, [k + 1, pivot]] = h[[pivot, k + 1]], h[:, [pivot, k + 1]]
        factors = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2 :] = (h[k + 2 :] - factors[:, None] * h[k + 1] % p) % p
        # The matching change of columns keeps the matrix similar; products are reduced before they are added up.
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factors % p).sum(axis=1)) % p
    found = np.zeros((size + 1, size + 1), np.int64)
    found[0, 0] = 1
    for k in range(size):
        found[k + 1, 1:] = found[k, :-1]
        found[k + 1] = (found[k + 1] - h[k, k] * found[k] % p) % p
        chain = 1
        for above in range(k - 1, -1, -1):
            chain = chain * int(h[above + 1, above]) % p
            found[k + 1] = (found[k + 1] - chain * int(h[above, k]) % p * found[above] % p) % p
    return found[size].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """The exact characteristic polynomial of a symmetric integer matrix without negative eigenvalues, constant first.

    No coefficient exceeds (1 + trace / size) ** size. The primes whose product covers that are dealt out over Spark.
    """
    size = len(matrix)
    primes = primes_above(4 * (2 + int(np.trace(matrix)) // size) ** size)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo(matrix, p) for p in batch["prime"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["prime"], pa.array(found, pa.list_(pa.int64()))], ["prime", "residues"])

    tasks = min(len(primes), 4 * spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(tasks).mapInArrow(
        reduce, "prime long, residues array<long>").collect()
    total, out = math.prod(primes), [0] * (size + 1)
    for row in rows:
        others = total // row["prime"]
        share = others * pow(others, -1, row["prime"])
        out = [c + share * r for c, r in zip(out, row["residues"], strict=True)]
    return [c - total if 2 * c > total else c for c in (c % total for c in out)]


def roots_above(polynomial: list[int], t: Fraction) -> int:
    """How many roots of a polynomial with only real roots are greater than t, repeated ones counted as often."""
    top, bottom, size = t.numerator, t.denominator, len(polynomial) - 1
    # The coefficients of bottom ** size * polynomial(x / bottom), moved by top: their signs change once per root above t.
    moved = [c * bottom ** (size - k) for k, c in enumerate(polynomial)]
    for low in range(size):
        for k in range(size - 1, low - 1, -1):
            moved[k] += top * moved[k + 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs[:-1], signs[1:], strict=True))


def _value(polynomial: list[int], t: Fraction) -> int:
    """A number with the sign of polynomial(t)."""
    out, scale = 0, 1
    for c in reversed(polynomial):
        out, scale = out * t.numerator + c * scale, scale * t.denominator
    return out


def largest_roots(polynomial: list[int], count: int) -> list[Fraction]:
    """The largest positive roots of a polynomial with only real roots, falling, repeated ones as often as they count.

    Intervals are halved until they hold one root or are narrow, and those with one root further by the sign at their
    middle. Each root is right to ROOT_BITS bits.
    """
    out: list[Fraction] = []
    bound = Fraction(1 << max(1, -polynomial[-2]).bit_length())
    open_ones = [(Fraction(0), bound, roots_above(polynomial, Fraction(0)), 0)]
    while open_ones and len(out) < count:
        low, high, above_low, above_high = open_ones.pop()
        if above_low == above_high:
            continue
        single = above_low == above_high + 1
        sign = _value(polynomial, high) > 0 if single and _value(polynomial, high) else None
        while (high - low) * (1 << ROOT_BITS) > high:
            middle = (low + high) / 2
            if sign is None:
                between = roots_above(polynomial, middle)
                open_ones += [(low, middle, above_low, between), (middle, high, between, above_high)]
                break
            value = _value(polynomial, middle)
            low, high = (low, middle) if value == 0 or (value > 0) == sign else (middle, high)
        else:
            out += [(low + high) / 2] * (above_low - above_high)
    return out[:count]


def unit_components(matrix: np.ndarray, roots: list[Fraction]) -> np.ndarray:
    """Unit eigenvectors of a symmetric matrix for the given eigenvalues, one per row, by inverse iteration.

    The matrix less an eigenvalue has that component as its null space. Components of a repeated eigenvalue are any that
    stand at right angles to each other. Long floats keep close eigenvalues apart.
    """
    size, scale = len(matrix), Fraction(math.ceil(roots[0]))
    scaled = np.array([[_long(c / scale) for c in row] for row in matrix.tolist()])
    found = np.zeros((len(roots), size), np.longdouble)
    draw = np.random.default_rng(0)
    for at, root in enumerate(roots):
        rest = scaled.copy()
        np.fill_diagonal(rest, [_long((c - root) / scale) for c in matrix.diagonal().tolist()])
        vector = draw.standard_normal(size).astype(np.longdouble)
        for _ in range(4):
            vector -= found[:at].T @ (found[:at] @ vector)
            vector = _solve(rest, vector)
            vector -= found[:at].T @ (found[:at] @ vector)
            vector /= np.sqrt(vector @ vector)
        found[at] = vector
    return found


def _long(value: Fraction) -> np.longdouble:
    """A fraction as a long float: its double and what that leaves."""
    near = float(value)
    return np.longdouble(near) + np.longdouble(float(value - Fraction(near)))


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve a system in long floats by elimination; a pivot of zero counts as the smallest that matters."""
    a = np.column_stack([matrix, right])
    size, least = len(a), np.finfo(np.longdouble).eps * np.abs(matrix).max()
    for k in range(size):
        pivot = k + int(np.abs(a[k:, k]).argmax())
        a[[k, pivot]] = a[[pivot, k]]
        if abs(a[k, k]) < least:
            a[k, k] = least
        a[k + 1 :, k:] -= np.outer(a[k + 1 :, k] / a[k, k], a[k, k:])
    out = np.zeros(size, np.longdouble)
    for k in range(size - 1, -1, -1):
        out[k] = (a[k, -1] - a[k, k + 1 : -1] @ out[k + 1 :]) / a[k, k]
    return out


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Vectors (vec_id, embedding in doubles) that are neither null nor empty and hold finite entries only."""
    kept = "size(embedding) > 0 and forall(embedding, c -> c is not null and not isnan(c) and abs(c) < double('Infinity'))"
    return vectors.select(F.col("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where(
        f"embedding is not null and {kept}")


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whiten embeddings: (vec_id, component, n, deviation, whitened, explained, identity_error).

    vectors has vec_id and embedding; usable ones of different lengths are an error. Each entry c counts as the integer
    x = floor(64 * c); adding a constant to x changes nothing. Null and empty vectors and those with a null, NaN or
    infinite entry are left out; other rows give one row per component each, repeated ones too. Components are numbered
    by falling variance. Those without any variance can't be whitened and are left out, so vectors that are all equal, or
    an empty table, give no rows.
    deviation, the sum over dimensions of (n * x - sum of x) ** 2, is exact and null where 38 digits don't hold it.
    identity_error is how far the covariance of the whitened values is from the identity, as measured on all of them.
    """
    spark = vectors.sparkSession
    schema = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    kept = usable_vectors(vectors)
    sums = fit_sums(kept)
    if sums is None:
        return spark.createDataFrame([], schema)
    n, totals = int(sums[0, 0]), sums[0, 1:]
    scatter = n * sums[1:, 1:] - np.outer(totals, totals)  # n * n times the covariance
    polynomial = characteristic_polynomial(spark, scatter)
    roots = largest_roots(polynomial, components)
    if not roots:
        return spark.createDataFrame([], schema)
    found = unit_components(scatter, roots)
    explained = [float(root / int(np.trace(scatter))) for root in roots]
    spread = np.array([math.sqrt(root / (n * n)) for root in roots])
    weights, mean = (found / spread[:, None]).astype(np.float64), np.array([float(Fraction(int(t), n)) for t in totals])

    def project(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        entries = scaled_entries(_matrix(column))
        return entries, (entries.astype(np.float64) - mean) @ weights.T

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(roots), len(roots)))
        for batch in batches:
            _, values = project(batch["embedding"])
            total += values.T @ values
        a, b = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (a, b, total)], ["a", "b", "total"])

    pairs = kept.select("embedding").mapInArrow(products, "a long, b long, total double").groupBy("a", "b").agg(
        F.sum("total").alias("total"))
    error = pairs.agg(F.max(F.expr(f"abs(total / {n} - if(a = b, 1, 0))"))).first()[0]

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries, values = project(batch["embedding"])
            apart = n * entries.astype(object) - totals
            deviation = [d if d < 10**38 else None for d in (apart * apart).sum(axis=1).tolist()]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array(deviation, pa.decimal128(38, 0)), pa.array(list(values), pa.list_(pa.float64()))],
                ["vec_id", "deviation", "whitened"])

    shares = ", ".join(f"double('{share!r}')" for share in explained)
    rows = kept.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(
        emit, "vec_id long, deviation decimal(38,0), whitened array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", F.expr("at + 1").alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.expr(f"array({shares})[at]").alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The embeddings table whitened to 32 components; deviation is null where a long doesn't hold it."""
    return whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet")).withColumn("deviation", F.expr("try_cast(deviation as long)"))
