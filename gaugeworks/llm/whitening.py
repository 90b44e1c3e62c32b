"""Whiten vectors along their directions of largest variance.

The directions come from Golub-Kahan-Lanczos bidiagonalisation, a block of
vectors at a time.  Spark multiplies the centred rows X by a block V and the
transposed rows by the result; both products take one reading of the table.  All
that reaches Spark's driver are sums as large as the vectors are long.  What X
does to the blocks found so far is a small block-bidiagonal matrix, and its
singular values and vectors give the components and their deviations.

A left vector is never stored, as it is X times a short one.  A block may hold
several directions of equal variance, which a single starting vector would merge.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.llm.storage import stored
from gaugeworks.session import ship_package

STEPS_PER_UNIT = 256
LARGEST = 2**31  # steps from zero; longer entries count as this
BLOCK = 8
CONVERGED = 1e-14  # of the largest singular value
NEGLIGIBLE = 1e-7  # of it; directions with less spread are none


def in_steps(vector: Column) -> Column:
    """Entries as whole numbers of 1/256, so that their sums are exact in any order."""
    steps = lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT)
    return F.transform(vector, lambda c: F.greatest(F.least(steps(c), F.lit(LARGEST)), F.lit(-LARGEST)).cast("long"))


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


_SUMS = "at long, total double"


def _multiplied(mean: np.ndarray, left: np.ndarray, block: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        x = _matrix(batch.column(0)) - mean
        product = x @ block
        total = total + np.concatenate([x @ left, product, x], axis=1).T @ product
    if np.ndim(total):
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "total"])


class Rows:
    """The centred rows X of a table of whole-number vectors, multiplied by Spark."""

    def __init__(self, rows: DataFrame, n: int, sums: list[int]):
        self.rows, self.n, self.mean = rows, n, np.array([s / n for s in sums])

    def multiply(self, block: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """With P = X block: the products of X left, of P and of X with P."""
        task = partial(_multiplied, self.mean, left, block)
        sums = self.rows.mapInArrow(task, _SUMS).groupBy("at").agg(F.sum("total").alias("total")).toPandas()
        out = np.zeros(len(sums))
        out[sums["at"]] = sums["total"]
        a, b = left.shape[1], block.shape[1]
        return np.split(out.reshape(a + b + len(self.mean), b), [a, a + b])

    def squares(self) -> float:
        """The sum of all squares in X."""
        mean = F.array(*(F.lit(float(m)) for m in self.mean))
        squares = F.aggregate(F.zip_with("x", mean, lambda x, m: (x - m) ** 2), F.lit(0.0), lambda a, b: a + b)
        return self.rows.agg(F.sum(squares)).first()[0]


def _orthonormal(block: np.ndarray, others: np.ndarray, least: float) -> np.ndarray:
    """Unit directions that the block has outside the others; what is no longer than ``least`` is left out."""
    for _ in range(2):
        block = block - others @ (others.T @ block)
    u, s, _ = np.linalg.svd(block, full_matrices=False)
    return np.linalg.qr(u[:, s > least] - others @ (others.T @ u[:, s > least]))[0]


def bidiagonalised(rows: Rows, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest singular values of X, falling, and their right vectors as columns."""
    d = len(rows.mean)
    right = short = images = np.zeros((d, 0))  # V, W and Xᵀ U, where U = X W has unit columns
    block = np.linalg.qr(np.random.default_rng(0).normal(size=(d, min(BLOCK, d))))[0]
    largest = None
    while True:
        right = np.concatenate([right, block], axis=1)
        new, least = block - short @ (images.T @ block), NEGLIGIBLE * (largest or 0)
        for _ in range(2):  # the second time removes what rounding left of the first
            shared, own, image = rows.multiply(new, short)
            new, image = new - short @ shared, image - images @ shared
            squares, turn = np.linalg.eigh(own - shared.T @ shared)
            if largest is None:
                largest = np.sqrt(max(squares[-1], 0))
                least = NEGLIGIBLE * largest
            kept = squares > least**2
            scale = turn[:, kept] / np.sqrt(squares[kept])
            new, image, least = new @ scale, image @ scale, 0
        short, images = np.concatenate([short, new], axis=1), np.concatenate([images, image], axis=1)
        p, sigma, q = np.linalg.svd(images.T @ right, full_matrices=False)
        if not len(sigma):
            return sigma, right[:, :0]
        open_ends = images @ p[:, :wanted]
        open_ends = np.linalg.norm(open_ends - right @ (right.T @ open_ends), axis=0)
        block = _orthonormal(image, right, CONVERGED * sigma[0])
        if not block.shape[1] or len(sigma) >= wanted and open_ends.max() <= CONVERGED * sigma[0]:
            kept = sigma[:wanted] > NEGLIGIBLE * sigma[0]
            return sigma[:wanted][kept], (right @ q.T)[:, :wanted][:, kept]


_WHITENED = "vec_id long, component int, deviation long, whitened double"


def _projected(n: int, sums: np.ndarray, mean: np.ndarray, directions: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    k = directions.shape[1]
    for batch in batches:
        x = _matrix(batch.column(1))
        apart = n * x - sums
        with np.errstate(over="ignore"):
            exact = (apart**2).sum(axis=1)  # modulo 2**64, so right wherever it fits
        fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 2.0**63
        whitened = (x - mean) @ directions
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(batch.column(0).to_numpy(zero_copy_only=False), k)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
             pa.array(np.repeat(exact, k), mask=np.repeat(~fits, k)), pa.array(whitened.ravel())],
            ["vec_id", "component", "deviation", "whitened"])


def whiten(vectors: DataFrame, components: int = 4, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Coordinates of each vector along the directions of largest variance, each with variance 1.

    Entries are taken in steps of 1/256, rounded down.  Equal vectors count once for
    mean and variance, and all their rows are returned.  Returns, per row and
    ``component`` (1 has the largest variance): ``vec_id``, ``n`` (distinct vectors),
    ``deviation`` (n squared times the squared distance to the mean, exact; NULL
    beyond 64 bits), ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the coordinates' covariances are from 0 and 1).

    Vectors that are NULL, empty, hold a NULL or non-finite entry or aren't of the most
    common length are left out; a NULL id stays.  Directions without variance are no
    components, so equal vectors and a table of one vector give no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    nothing = spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    usable = vectors.where(_usable(vectors[vector])).select(vectors[vec_id].cast("long").alias("vec_id"), in_steps(vectors[vector]).alias("x"))
    usable = stored(usable, "vectors-in-steps")
    length = usable.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if length is None:
        return nothing
    usable = usable.where(F.size("x") == length.d)
    distinct = stored(usable.select("x").distinct(), "distinct-vectors")
    total = distinct.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("sum"), F.count("*").alias("n")).orderBy("at").collect()
    n, sums = total[0].n, [r["sum"] for r in total]
    rows = Rows(distinct, n, sums)
    sigma, directions = bidiagonalised(rows, components)
    if not len(sigma):
        return nothing
    directions = directions * np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(len(sigma))])
    directions = directions * np.sqrt(n) / sigma
    _, covariances, _ = rows.multiply(directions, directions[:, :0])
    error = float(np.abs(covariances / n - np.eye(len(sigma))).max())
    share = F.get(F.array(*(F.lit(float(s)) for s in sigma**2 / rows.squares())), F.col("component") - 1)
    task = partial(_projected, n, np.array(sums), rows.mean, directions)
    return usable.mapInArrow(task, _WHITENED).select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", share.alias("explained"), F.lit(error).alias("identity_error"))
