"""Whitened embeddings: scores on the leading principal components, each with variance 1.

The components come from a block Jacobi-Davidson iteration. The covariance is
never formed: every step multiplies a few vectors with the centred rows, where
they lie, and adds up the products. Correction equations, projected away from the
current components, are solved by some steps of MINRES; Rayleigh-Ritz on the
collected directions gives new components, which are locked once their residuals
are down to rounding errors.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import stored

STEPS_PER_UNIT = 256  # entries are rounded down to multiples of 1/256
LARGEST_ENTRY = float(1 << 20)  # keeps sums of squares within a long
BLOCK_ROWS = 4_096
INNER_STEPS = 2  # of MINRES for each correction; more of them cost more passes over the rows than they save
MOST_DIRECTIONS = 48  # collected before the iteration restarts from its best ones
PRECISION = 16 * np.finfo(float).eps

Product = Callable[[np.ndarray], np.ndarray]


def minres(apply: Product, wanted: np.ndarray, steps: int) -> np.ndarray:
    """For each column of ``wanted``, the best solution of apply(x) = column in the Krylov space of a few steps.

    ``apply`` is linear and symmetric and takes all columns at once.
    """
    size = np.linalg.norm(wanted, axis=0)
    basis = [wanted / np.where(size > 0, size, 1)]
    tridiagonal = np.zeros((wanted.shape[1], steps + 1, steps))
    for k in range(steps):
        grown = apply(basis[k])
        if k:
            grown = grown - basis[k - 1] * tridiagonal[:, k, k - 1]
            tridiagonal[:, k - 1, k] = tridiagonal[:, k, k - 1]
        tridiagonal[:, k, k] = (grown * basis[k]).sum(0)
        grown = grown - basis[k] * tridiagonal[:, k, k]
        for known in basis:  # rounding would let the directions lean towards earlier ones
            grown = grown - known * (known * grown).sum(0)
        tridiagonal[:, k + 1, k] = length = np.linalg.norm(grown, axis=0)
        basis.append(grown / np.where(length > 0, length, 1))
    first = np.eye(steps + 1)[0]
    weights = np.stack([np.linalg.lstsq(t, first * s, rcond=1e-14)[0] for t, s in zip(tridiagonal, size)], axis=1)
    return sum(vectors * w for vectors, w in zip(basis, weights))


def outside(vectors: np.ndarray, *spaces: np.ndarray) -> np.ndarray:
    """Orthonormal directions of ``vectors`` that lie in none of the spaces (orthonormal columns); those inside vanish."""
    kept = np.empty((len(vectors), 0))
    for column in vectors.T:
        size = np.linalg.norm(column)
        for _ in range(3):
            for space in (*spaces, kept):
                column = column - space @ (space.T @ column)
        if np.linalg.norm(column) > 1e-10 * size:
            kept = np.column_stack([kept, column / np.linalg.norm(column)])
    return kept


def leading_components(multiply: Product, width: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The n largest eigenvalues of a symmetric matrix of ``width`` rows and their unit vectors as columns.

    ``multiply`` gives the matrix times some columns.
    """
    n = min(n, width)
    values, locked = np.empty(0), np.empty((width, 0))
    basis = outside(np.random.default_rng(5).standard_normal((width, n)))
    images = multiply(basis)
    best, waited = np.inf, 0
    while True:
        inner = basis.T @ images
        ritz, turned = np.linalg.eigh((inner + inner.T) / 2)
        ritz, turned = ritz[::-1], turned[:, ::-1]
        open_ = n - len(values)
        vectors, moved = basis @ turned[:, :open_], images @ turned[:, :open_]
        residuals = moved - vectors * ritz[:open_]
        residuals -= locked @ (locked.T @ residuals)
        sizes = np.linalg.norm(residuals, axis=0)
        scale = max([*np.abs(values), *np.abs(ritz), 1e-300])
        waited = 0 if sizes[0] < best / 2 else waited + 1
        best = min(best, sizes[0])
        complete = basis.shape[1] + len(values) == width  # nothing is left to add
        exact = complete or (waited > 3 and sizes[0] < 1e-11 * scale)  # what remains is the products' own rounding
        done = open_ if complete else next((i for i, s in enumerate(sizes) if s > PRECISION * np.sqrt(width) * scale and not (exact and i == 0)), open_)
        if done:
            values, locked = np.append(values, ritz[:done]), np.column_stack([locked, vectors[:, :done]])
            basis, images = basis @ turned[:, done:], images @ turned[:, done:]
            best, waited = np.inf, 0
            if len(values) == n:
                order = np.argsort(-values, kind="stable")
                return values[order], locked[:, order]
            vectors, residuals, ritz = vectors[:, done:], residuals[:, done:], ritz[done:]
        elif basis.shape[1] + open_ > MOST_DIRECTIONS:
            basis, images = basis @ turned[:, : MOST_DIRECTIONS // 2], images @ turned[:, : MOST_DIRECTIONS // 2]
        near = np.column_stack([locked, vectors])
        away = lambda x: x - near @ (near.T @ x)
        corrections = minres(lambda x: away(multiply(away(x)) - away(x) * ritz[: x.shape[1]]), -away(residuals), INNER_STEPS)
        added = outside(corrections, locked, basis)
        if not added.shape[1]:
            added = outside(np.random.default_rng(len(values)).standard_normal((width, 1)), locked, basis)
        basis, images = np.column_stack([basis, added]), np.column_stack([images, multiply(added)])


def integer_vectors(table: DataFrame) -> DataFrame:
    """vec_id and x, the entries in whole steps; without rows whose vector is null, of unusual length or holds null, non-finite or huge entries."""
    usable = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST_ENTRY))
    rows = table.select(F.col("vec_id"), F.col("embedding").cast("array<double>").alias("vector")).where(F.coalesce(usable, F.lit(False)))
    widths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    x = F.transform("vector", lambda c: F.floor(c * STEPS_PER_UNIT).cast("int"))
    return rows.where(F.size("vector") == (widths["width"] if widths else 0)).select("vec_id", x.alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of lists of equal length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _packed(vectors: DataFrame) -> DataFrame:
    """Blocks of rows as binary matrices, quick to read again and again."""

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                rows = _matrix(batch.column("x").slice(at, BLOCK_ROWS))
                yield pa.RecordBatch.from_arrays([pa.array([len(rows)]), pa.array([rows.astype("<i4").tobytes()])], ["n", "rows"])

    return stored(vectors.mapInArrow(run, "n long, rows binary"), "fit-vectors")


def _total(blocks: DataFrame, work: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of work(rows) over all blocks; each task sends one value for each place in the result."""

    def run(batches):
        total = None
        for batch in batches:
            for n, data in zip(batch.column("n").to_pylist(), batch.column("rows")):
                found = work(np.frombuffer(data.as_buffer(), "<i4").reshape(n, -1))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["place", "value"])

    rows = blocks.mapInArrow(run, f"place int, value {kind}").groupBy("place").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(rows)])


def whitened_vectors(table: DataFrame, components: int = 4) -> DataFrame:
    """Each vector's scores on the leading principal components, scaled to variance 1.

    ``table`` has vec_id and embedding. Entries are first rounded down to
    multiples of 1/256. Mean and covariance are those of the distinct rounded
    vectors, so copies weigh nothing. Rows whose vector is null, has another
    length than most, or holds null, non-finite or huge entries (2**20) are left
    out; repeated rows have results each; components without variance are left
    out, so an empty table or one distinct vector gives no rows. Columns: vec_id,
    component (from 1), n (distinct vectors), deviation (squared distance from the
    mean in steps of 1/256, times n squared: an exact decimal), whitened,
    explained (the component's share of all variance) and identity_error (largest
    deviation of the scores' covariance from the identity).
    """
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    rows = integer_vectors(table)
    blocks = _packed(rows.select("x").distinct())
    counted = _total(blocks, lambda x: np.append(x.sum(0, dtype=np.int64), len(x)), "long")
    if len(counted) < 2:
        return table.sparkSession.createDataFrame([], schema)
    sums, n = counted[:-1], int(counted[-1])
    mean = sums / n

    def multiply(columns: np.ndarray) -> np.ndarray:
        def work(x):
            centred = x - mean
            return (centred.T @ (centred @ columns)).ravel()

        return _total(blocks, work, "double").reshape(columns.shape) / n

    variance = float(_total(blocks, lambda x: np.array([np.square(x - mean).sum()]), "double")[0]) / n
    values, vectors = leading_components(multiply, len(mean), components) if variance else (np.empty(0), np.empty((len(mean), 0)))
    some = values > 1e-12 * variance
    values, vectors = values[some], vectors[:, some]
    if not len(values):
        return table.sparkSession.createDataFrame([], schema)
    vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(0), np.arange(len(values))])
    scaled = vectors / np.sqrt(values)
    error = float(np.abs(scaled.T @ multiply(scaled) - np.eye(len(values))).max())

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("x")).astype(np.int64)
                scores = pa.array(((x - mean) @ scaled).ravel())
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(values)), scores)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array((x * x).sum(1)), pa.array(x @ sums), lists], ["vec_id", "squares", "crossed", "scores"])

    exact = lambda x: F.lit(str(x)).cast("decimal(38,0)")
    total = exact(sum(int(s) ** 2 for s in sums))
    deviation = F.col("squares").cast("decimal(38,0)") * exact(n * n) - F.col("crossed").cast("decimal(38,0)") * exact(2 * n) + total
    found = rows.selectExpr("cast(vec_id as long) vec_id", "x").mapInArrow(run, "vec_id long, squares long, crossed long, scores array<double>")
    share = F.element_at(F.array(*(F.lit(float(v / variance)) for v in values)), F.col("component"))
    listed = found.select("vec_id", deviation.cast("decimal(38,0)").alias("deviation"), F.posexplode("scores").alias("place", "whitened"))
    return listed.withColumn("component", F.col("place") + 1).select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", share.alias("explained"), F.lit(error).alias("identity_error")
    )
