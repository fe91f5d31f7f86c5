"""Whitening of vectors: centred, projected on their principal components and
scaled to unit variance.

The covariance matrix is never built. Each of its products with a few columns is
one distributed pass over the centred vectors. The leading eigenvectors come from
the Jacobi-Davidson method: the search space grows by solutions of the projected
correction equations, found by a few MINRES steps for all open columns at once;
a Rayleigh-Ritz step on the search space gives the next estimates; and estimates
whose residual is down to rounding error are locked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.session import cut_lineage

BLOCK_VALUES = 1 << 19
# Blocks are few and read in every pass: a task takes at least so many values.
TASK_VALUES = 1 << 19
INNER_STEPS = 5
# A residual this small beside the largest eigenvalue is rounding error.
RESIDUAL = 1000 * np.finfo(float).eps

Product = Callable[[np.ndarray], np.ndarray]


def _matrix(values: pa.ListArray) -> np.ndarray:
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors packed as bytes, with the number and the sum of each block's."""
    for batch in batches:
        vectors = _matrix(batch["value"]) if len(batch) else np.empty((0, 1), np.int64)
        for block in np.array_split(vectors, 1 + vectors.size // BLOCK_VALUES):
            if len(block):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([len(block)]), pa.array([block.tobytes()]), pa.array([block.sum(axis=0)], pa.list_(pa.int64()))],
                    ["n", "block", "sums"],
                )


def _partial_product(
    batches: Iterator[pa.RecordBatch], columns: np.ndarray, n: int, sums: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """This task's part of the scatter matrix times `columns`, and at the end
    its part of the trace."""
    total, trace = np.zeros_like(columns), 0.0
    for batch in batches:
        for block in batch["block"]:
            centred = (n * np.frombuffer(block.as_buffer(), np.int64).reshape(-1, len(sums)) - sums) / n
            total += centred.T @ (centred @ columns)
            trace += float((centred * centred).sum())
    yield pa.RecordBatch.from_arrays([pa.array([np.append(total, trace)], pa.list_(pa.float64()))], ["part"])


class Covariance:
    """The covariance of the distinct ones among integer vectors of one length,
    known by its products."""

    def __init__(self, vectors: DataFrame, column: str):
        distinct = vectors.select(F.col(column).alias("value")).distinct()
        self.blocks = cut_lineage(distinct.mapInArrow(_blocks, "n long, block binary, sums array<long>"))
        places = self.blocks.select("n", F.posexplode("sums").alias("place", "sum")).groupBy("place")
        found = places.agg(F.sum("n"), F.sum("sum")).orderBy("place").collect()
        self.n = found[0][1] if found else 0
        self.sums = np.array([row[2] for row in found], dtype=np.int64)
        tasks = 1 + self.n * len(self.sums) // TASK_VALUES
        self.blocks = self.blocks.select("block").coalesce(tasks)
        self.trace = 0.0

    def times(self, columns: np.ndarray) -> np.ndarray:
        """The covariance matrix times `columns`, by one pass over the vectors."""
        task = partial(_partial_product, columns=columns, n=self.n, sums=self.sums)
        parts = self.blocks.mapInArrow(task, "part array<double>")
        totals = parts.select(F.posexplode("part").alias("place", "value")).groupBy("place").agg(F.sum("value"))
        flat = np.empty(columns.size + 1)
        for place, value in totals.collect():
            flat[place] = value / self.n
        self.trace = flat[-1]
        return flat[:-1].reshape(columns.shape)


def _without(vectors: np.ndarray, space: np.ndarray) -> np.ndarray:
    """`vectors` made orthogonal to `space`, twice against rounding."""
    for _ in range(2):
        vectors = vectors - space @ (space.T @ vectors)
    return vectors


def _orthonormal(vectors: np.ndarray, space: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what `vectors` add to `space`."""
    lengths = np.linalg.norm(vectors, axis=0)
    vectors = _without(vectors[:, lengths > 0] / lengths[lengths > 0], space)
    basis, sizes, _ = np.linalg.svd(vectors, full_matrices=False)
    return np.linalg.qr(_without(basis[:, sizes > 1e-8], space))[0]


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions x of `product(x) = right`, column by column, by
    `steps` steps of the minimal-residual method."""
    size = np.linalg.norm(right, axis=0)
    v, v_old = np.divide(right, size, out=np.zeros_like(right), where=size > 0), np.zeros_like(right)
    w, w_old, x = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    beta = np.zeros_like(size)
    cos, cos_old, sin, sin_old = np.ones_like(size), np.ones_like(size), np.zeros_like(size), np.zeros_like(size)
    left = size
    for _ in range(steps):
        u = product(v)
        alpha = (u * v).sum(axis=0)
        u = u - alpha * v - beta * v_old
        beta_new = np.linalg.norm(u, axis=0)
        beta_new[beta_new < 1e-14 * np.abs(alpha).max(initial=0)] = 0
        diagonal = cos * alpha - cos_old * sin * beta
        turned = np.hypot(diagonal, beta_new)
        usable = turned > 0
        scale = np.divide(1, turned, out=np.zeros_like(turned), where=usable)
        w, w_old = (v - sin_old * beta * w_old - (sin * alpha + cos_old * cos * beta) * w) * scale, w
        cos, cos_old, sin, sin_old = diagonal * scale, cos, beta_new * scale, sin
        x = x + cos * left * w
        left = -sin * left
        v, v_old = np.divide(u, beta_new, out=np.zeros_like(u), where=beta_new > 0), v
        beta = beta_new
    return x


def largest_eigenpairs(product: Product, size: int, count: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues, falling, and eigenvectors of a symmetric
    matrix of `size` rows that has no negative ones."""
    count = min(count, size)
    most = max(6 * count, 32)
    locked, values = np.empty((size, 0)), np.empty(0)
    start = np.random.default_rng(seed).standard_normal((size, min(size, count + 4)))
    basis = _orthonormal(start, locked)
    image = product(basis)
    while True:
        small = basis.T @ image
        theta, turn = np.linalg.eigh((small + small.T) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        wanted = count - len(values)
        residuals = _without(image[:, :wanted] - basis[:, :wanted] * theta[:wanted], locked)
        limit = RESIDUAL * np.append(values, theta).max()
        done = np.linalg.norm(residuals, axis=0) <= limit
        ready = wanted if done.all() else int(np.argmin(done))
        locked, values = np.hstack([locked, basis[:, :ready]]), np.append(values, theta[:ready])
        if len(values) == count:
            order = np.argsort(-values)
            return values[order], locked[:, order]
        basis, image, theta, residuals = basis[:, ready:], image[:, ready:], theta[ready:], residuals[:, ready:]
        open_columns = ~done[ready:]
        shift = theta[: len(open_columns)][open_columns]
        known = np.hstack([locked, basis[:, : len(open_columns)]])

        def corrected(columns: np.ndarray, known: np.ndarray = known, shift: np.ndarray = shift) -> np.ndarray:
            return _without(product(columns) - columns * shift, known)

        steps = minres(corrected, _without(-residuals[:, open_columns], known), INNER_STEPS)
        if basis.shape[1] + steps.shape[1] > most:
            basis, image = basis[:, : 2 * count], image[:, : 2 * count]
        added = _orthonormal(steps, np.hstack([locked, basis]))
        if not added.shape[1]:
            added = _orthonormal(residuals, np.hstack([locked, basis]))
        if not added.shape[1]:
            raise ArithmeticError("the eigenvectors do not get more exact")
        basis, image = np.hstack([basis, added]), np.hstack([image, product(added)])


def _whiten(
    batches: Iterator[pa.RecordBatch], n: int, sums: np.ndarray, projection: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Whitened vectors, and the squares of their n-fold deviations summed in
    parts that stay exact: those of the high and low halves and their products."""
    for batch in batches:
        if not len(batch):
            continue
        deviations = n * _matrix(batch["value"]) - sums
        high, low = deviations >> 20, deviations & ((1 << 20) - 1)
        squares = [(high * high).sum(axis=1), (high * low).sum(axis=1), (low * low).sum(axis=1)]
        whitened = pa.array(list(deviations / n @ projection), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays(
            [batch["id"], *map(pa.array, squares), whitened], ["id", "high", "both", "low", "whitened"]
        )


def whiten_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 16
) -> DataFrame:
    """One row per vector and component: id, component, n, deviation, whitened,
    explained, identity_error.

    Vectors hold whole numbers, such as embeddings in fixed point, so that sums
    are exact in any order. The covariance is that of the `n` distinct vectors.
    `component` counts from 1 by falling variance; there are at most `components`,
    and none without variance. `whitened` is the centred vector's projection on
    it in units of standard deviation, `explained` the component's share of all
    variance. `deviation` is the exact sum of (n * x - sum)**2 over the vector.
    `identity_error` says how far the whitened covariance is from the identity
    at most. Vectors that are null, empty or hold a null give no rows, nor do those of
    another length than most (of equally frequent lengths, the longest counts).
    Repeated rows, and null ids, are whitened like all others; other columns are
    ignored.
    """
    value = F.col(vector_column).cast("array<long>")
    rows = vectors.select(F.col(id_column).alias("id"), value.alias("value"))
    rows = rows.where("size(value) > 0 and forall(value, x -> x is not null)")
    lengths = rows.groupBy(F.size("value").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.where(F.size("value") == (lengths["length"] if lengths else 0))
    covariance = Covariance(rows, "value")
    n, size = covariance.n, len(covariance.sums)
    values, directions = largest_eigenpairs(covariance.times, size, components) if n > 1 else (np.empty(0), np.empty((size, 0)))
    varied = values > 1e-12 * covariance.trace
    values, directions = values[varied], directions[:, varied]
    projection = directions / np.sqrt(values)
    error = float(np.abs(projection.T @ covariance.times(projection) - np.eye(len(values))).max()) if len(values) else 0.0
    whitened = rows.mapInArrow(
        partial(_whiten, n=n, sums=covariance.sums, projection=projection),
        f"id {rows.schema['id'].dataType.simpleString()}, high long, both long, low long, whitened array<double>",
    )
    high, both, low = (F.col(name).cast("decimal(19,0)") for name in ("high", "both", "low"))
    deviation = high * F.lit(1 << 40).cast("decimal(13,0)") + both * F.lit(1 << 21).cast("decimal(13,0)") + low
    explained = F.array(*[F.lit(float(share)) for share in values / (covariance.trace or 1)]).cast("array<double>")
    return whitened.select("id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened")).select(
        F.col("id").alias(id_column),
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
