"""Whiten embeddings: decorrelate them and give every direction unit variance.

The covariance is gathered by the tasks, each centring its own rows; only one
matrix of the vectors' width reaches Spark's driver, whatever the number of
rows. Its leading eigenvectors come from a Householder tridiagonalisation,
bisection by Sturm counts and inverse iteration, and travel back to the tasks,
which project the rows.

Vectors are rounded down to whole multiples of 1/256 first, so that sums are
exact and equal vectors are recognised as such.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.functions.shipping import ship_by_value
from rankforge.functions.storage import stored
from rankforge.llm.tables import read_table

ship_by_value(sys.modules[__name__])

STEPS = 256
COMPONENTS = 4
# Steps that an entry may lie from 0; farther ones count as this far.
FARTHEST = 2**31
# Least share of the whole variance that a component needs to be told from rounding.
LEAST_SHARE = 1e-12
# Eigenvalues closer than this share of the largest one belong to one cluster.
CLUSTER = 1e-3
# Columns of a matrix shorter than this are zero but for rounding.
NOTHING = 1e-60


# --- Leading eigenvectors of a symmetric matrix -----------------------------


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, side diagonal and Householder vectors of a symmetric matrix whose
    largest entry is 1."""
    a, n, mirrors = np.array(matrix, float), len(matrix), []
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        v = v / size if size > NOTHING else np.zeros(len(v))
        block = a[k + 1 :, k + 1 :]
        w = block @ v
        w = 2 * (w - (v @ w) * v)
        block -= np.outer(v, w) + np.outer(w, v)
        a[k + 1 :, k] -= 2 * v * (v @ a[k + 1 :, k])
        mirrors.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def count_above(diagonal: np.ndarray, side: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each number in at, how many eigenvalues of the tridiagonal matrix
    exceed it: the positive pivots of the shifted matrix (a Sturm count)."""
    tiny = np.finfo(float).tiny
    pivot, count = diagonal[0] - at, np.zeros(len(at), int)
    count += pivot > 0
    for d, s in zip(diagonal[1:], side):
        pivot = d - at - s * (s / np.where(pivot == 0, -tiny, pivot))
        count += pivot > 0
    return count


def largest_eigenvalues(diagonal: np.ndarray, side: np.ndarray, most: int) -> np.ndarray:
    """The most largest eigenvalues, falling, each bisected until no double
    lies between its bounds."""
    reach = np.abs(np.append(side, 0)) + np.abs(np.append(0, side))
    low = np.full(most, (diagonal - reach).min())
    high = np.full(most, (diagonal + reach).max())
    rank = np.arange(most)
    while True:
        middle = low + (high - low) / 2
        if not ((low < middle) & (middle < high)).any():
            return middle
        above = count_above(diagonal, side, middle) > rank
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def solve_tridiagonal(
    diagonal: np.ndarray, side: np.ndarray, right: np.ndarray, least: float
) -> np.ndarray:
    """Solve by elimination with row exchanges; no pivot counts as less than least."""
    n = len(diagonal)
    rows = []
    d, s, b = float(diagonal[0]), float(side[0]) if n > 1 else 0.0, float(right[0])
    e = 0.0
    for k in range(n - 1):
        under, next_d = float(side[k]), float(diagonal[k + 1])
        next_s = float(side[k + 1]) if k + 2 < n else 0.0
        next_b = float(right[k + 1])
        if abs(under) > abs(d):
            rows.append((under, next_d, next_s, next_b))
            factor = d / under
            d, s, b = s - factor * next_d, e - factor * next_s, b - factor * next_b
        else:
            d = d if abs(d) > least else least
            rows.append((d, s, e, b))
            factor = under / d
            d, s, b = next_d - factor * s, next_s - factor * e, next_b - factor * b
        e = 0.0
    rows.append((d if abs(d) > least else least, 0.0, 0.0, b))
    x = np.zeros(n + 2)
    for k in range(n - 1, -1, -1):
        d, s, e, b = rows[k]
        x[k] = (b - s * x[k + 1] - e * x[k + 2]) / d
    return x[:n]


def leading_eigenvectors(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The most largest eigenvalues of a symmetric matrix, falling, and their
    unit eigenvectors as rows.

    Inverse iteration alone would find one direction again and again where
    eigenvalues lie close together, so each vector of such a cluster is kept
    orthogonal to the earlier ones. An eigenvector's largest entry is positive.
    """
    size = np.abs(matrix).max()
    if not size:
        return np.zeros(most), np.eye(most, len(matrix))
    diagonal, side, mirrors = tridiagonal(matrix / size)
    values = largest_eigenvalues(diagonal, side, most)
    least = np.finfo(float).eps * max(1.0, abs(values[0]))
    start = np.random.default_rng(0)
    vectors: list[np.ndarray] = []
    for k, value in enumerate(values):
        first = k
        while first and values[first - 1] - values[first] < CLUSTER * abs(values[0]):
            first -= 1
        vector = start.standard_normal(len(diagonal))
        for _ in range(5):
            vector = solve_tridiagonal(diagonal - value, side, vector / np.abs(vector).max(), least)
            vector /= np.abs(vector).max()
            for _ in range(2):
                for earlier in vectors[first:]:
                    vector = vector - (vector @ earlier) * earlier
            vector /= np.linalg.norm(vector)
        vectors.append(vector)
    found = np.array(vectors)
    for k in range(len(mirrors) - 1, -1, -1):
        part = found[:, k + 1 :]
        part -= 2 * np.outer(part @ mirrors[k], mirrors[k])
    heaviest = np.abs(found).argmax(axis=1)
    signs = np.sign(found[np.arange(most), heaviest])
    return values * size, found * signs[:, None]


# --- Moments gathered by the tasks ------------------------------------------


@dataclass
class Moments:
    """Number, exact sums and centred products of some rows."""

    n: int
    sums: np.ndarray
    products: np.ndarray

    @staticmethod
    def of(rows: np.ndarray) -> Moments:
        centred = rows - rows.mean(axis=0)
        return Moments(len(rows), rows.sum(axis=0), centred.T @ centred)

    def __add__(self, other: Moments) -> Moments:
        apart = other.sums / other.n - self.sums / self.n
        weight = self.n * other.n / (self.n + other.n)
        return Moments(
            self.n + other.n,
            self.sums + other.sums,
            self.products + other.products + weight * np.outer(apart, apart),
        )


def moments(rows: DataFrame, read: Callable[[pa.Array], np.ndarray], kind: str) -> Moments | None:
    """Moments of column ``steps`` as read turns it into a matrix; None without rows.

    Each task sends one row per line of its matrix. Those of one line meet in one
    task, which adds them up in the order of the sending tasks, so that reruns agree.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        parts = (Moments.of(read(b.column(0))) for b in batches if b.num_rows)
        total = next(parts, None)
        if total is not None:
            total = reduce(Moments.__add__, parts, total)
            width = len(total.sums)
            task = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pydict({
                "line": np.arange(width), "task": np.full(width, task), "n": np.full(width, total.n),
                "sums": [total.sums] * width, "products": list(total.products),
            })

    def merge(lines: pa.Table) -> pa.Table:
        lines = lines.sort_by("task")
        line = lines["line"][0].as_py()
        n, sums, products = 0, 0, 0.0
        for m, s, p in zip(lines["n"].to_pylist(), lines["sums"], lines["products"]):
            s, p = s.values.to_numpy(), p.values.to_numpy()
            if n:
                apart = s / m - sums / n
                p = p + n * m / (n + m) * apart[line] * apart
            n, sums, products = n + m, sums + s, products + p
        return pa.table({"line": [line], "n": [n], "sums": [sums], "products": [products]})

    columns = f"n long, sums array<{kind}>, products array<double>"
    sent = rows.select("steps").mapInArrow(gather, f"line long, task long, {columns}")
    lines = sent.groupBy("line").applyInArrow(merge, f"line long, {columns}").orderBy("line").collect()
    if not lines:
        return None
    return Moments(lines[0].n, np.array(lines[0].sums), np.array([line.products for line in lines]))


# --- Whitening ---------------------------------------------------------------


@dataclass
class Whitening:
    """What whitens a vector: the fitted rows' number and sums, and per component
    its eigenvector, eigenvalue and share of the whole variance. error is the
    largest entry by which the whitened rows' covariance misses the identity."""

    n: int
    sums: np.ndarray
    vectors: np.ndarray
    values: np.ndarray
    explained: np.ndarray
    error: float = 0.0

    def project(self, steps: np.ndarray) -> np.ndarray:
        return (steps - self.sums / self.n) @ self.vectors.T / np.sqrt(self.values)

    def deviation(self, steps: np.ndarray) -> list[int | None]:
        """Exact squared distance of n * steps from the sums; None beyond 64 bits."""
        apart = steps * self.n - self.sums
        if apart.size and np.abs(apart).max() >= (2**63 / apart.shape[1]) ** 0.5:
            apart = apart.astype(object)
        return [int(d) if d < 2**63 else None for d in (apart * apart).sum(axis=1)]


def in_steps(vector: Column) -> Column:
    """A vector's entries as whole steps; NULL if it is NULL or has an entry that
    is NULL, infinite or not a number."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    near = lambda c: F.greatest(F.least(F.floor(c.cast("double") * STEPS), F.lit(FARTHEST)), F.lit(-FARTHEST))
    safe = lambda c: F.greatest(F.least(c.cast("double"), F.lit(1e12)), F.lit(-1e12))
    return F.when(finite, F.transform(vector, lambda c: near(safe(c)).cast("long")))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _padded(rows: DataFrame, column: str) -> DataFrame:
    """rows with column ``steps``, filled up with zeros to one width."""
    steps = rows.withColumn("steps", in_steps(F.col(column))).where("steps is not null")
    sizes = steps.agg(F.min(F.size("steps")).alias("least"), F.max(F.size("steps")).alias("most")).first()
    if sizes.least == sizes.most:
        return steps
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(sizes.most) - F.size("steps"))
    return steps.withColumn("steps", F.concat("steps", zeros))


def fit(steps: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening from column ``steps``, each distinct vector counted once.

    Directions without variance can't be whitened and are left out, so there may
    be fewer components; None if there are none at all.
    """
    distinct = stored(steps.select("steps").distinct())
    total = moments(distinct, _matrix, "long")
    if total is None or not total.products.any():
        return None
    covariance = total.products / total.n
    trace = np.trace(covariance)
    values, vectors = leading_eigenvectors(
        (covariance + covariance.T) / 2, min(components, len(covariance))
    )
    real = values > LEAST_SHARE * trace
    model = Whitening(total.n, total.sums, vectors[real], values[real], values[real] / trace)
    white = moments(distinct, lambda column: model.project(_matrix(column)), "double")
    model.error = float(np.abs(white.products / white.n - np.eye(len(white.products))).max())
    return model


def whiten(
    rows: DataFrame, column: str = "embedding", components: int = COMPONENTS
) -> tuple[DataFrame, Whitening | None]:
    """Rows with column ``whitened`` (one number per component) and ``deviation``
    (see Whitening), and the model behind them.

    Rows whose vector is NULL or has an entry that is NULL, infinite or not a
    number are dropped. Vectors shorter than the longest are filled up with zeros.
    Repeated rows stay. Columns named whitened, deviation or steps are replaced.
    If nothing varies, as in an empty table, whitened is empty and deviation 0.
    """
    rows = rows.drop(*({"whitened", "deviation", "steps"} - {column}))
    steps = _padded(rows, column)
    model = fit(steps, components)
    keep = [c for c in rows.columns if c not in ("whitened", "deviation", "steps")]
    if model is None:
        none = F.array().cast("array<double>").alias("whitened")
        return steps.select(*keep, none, F.lit(0).cast("long").alias("deviation")), None

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            matrix = _matrix(batch.column("steps"))
            white = model.project(matrix)
            ends = np.arange(len(white) + 1, dtype="int32") * white.shape[1]
            columns = [batch.column(c) for c in keep]
            columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel())))
            columns.append(pa.array(model.deviation(matrix), pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, "whitened", "deviation"])

    sample = steps.select(*keep, F.array(F.lit(0.0)).alias("whitened"), F.lit(None).cast("long").alias("deviation"))
    return steps.select(*keep, "steps").mapInArrow(project, sample.schema), model


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding on the leading components, one row for each."""
    rows = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    white, model = whiten(rows)
    n, error, explained = (
        (model.n, model.error, model.explained.tolist()) if model else (0, 0.0, [])
    )
    shares = F.array(*map(F.lit, explained)).cast("array<double>")
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )
