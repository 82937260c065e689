"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The principal components of centred vectors X are its right singular vectors.
They are found without a covariance matrix: products Xv and X'u, each summed up
over all blocks of vectors by Spark tasks, build two orthonormal bases in which
X is a small bidiagonal matrix, and the singular vectors of that give the
components and their deviations.  A left basis vector has an entry for every
embedding, so it is never gathered: it is kept as the short vector w that Xw
makes it from.  Both bases are made orthogonal anew at each step, twice on the
right.  When no direction is left to go on in, a new one starts, so that equal
deviations are all found.

Entries are taken as whole 256ths, so sums are exact, and each distinct vector
counts once in means and covariances.  Left out are null vectors, vectors with
null or infinite entries or none at all, and vectors of another length than most
(of two lengths equally common the larger).  Repeated rows each get their result.
Directions without any deviation give no component: equal vectors or an empty
table give no rows.  Only the two named columns are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.components import stored
from tributary.session import scratch_dir
from tributary.sources.tables import read_table

SCALE = 256
#: Vectors in a block.
BLOCK = 4096
#: Deviations below this part of the largest are rounding.
NOTHING = 1e-12
#: Whole numbers below this have exact sums of products in 64 bits.
LONG = 2 ** 63


@dataclass(frozen=True)
class Whitening:
    """Mean and components of ``count`` distinct vectors; ``variances`` fall, ``total`` is over all directions."""

    count: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    total: float

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - np.array(self.sums, float) / self.count) @ self.components.T / np.sqrt(self.variances)


def whole_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Id and ``x``, the vector in whole 256ths, of every row with a sound vector."""
    sound = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = rows.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & sound)
    common = rows.groupBy(F.size(vector_col).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    whole = F.transform(F.col(vector_col), lambda c: F.floor(c.cast("double") * SCALE).cast("long"))
    return rows.where(F.size(vector_col) == (common.n if common else 0)).select(F.col(id_col).alias("id"), whole.alias("x"))


def matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def as_blocks(vectors: DataFrame) -> DataFrame:
    """Distinct vectors as blocks of up to 4,096: ``n`` and the bytes of a matrix of long integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                block = matrix(batch.column(0).slice(start, BLOCK))
                yield pa.RecordBatch.from_pydict({"n": pa.array([len(block)], pa.int32()), "x": [block.astype("<i8").tobytes()]})

    return vectors.select("x").distinct().mapInArrow(run, "n int, x binary")


def summed(blocks: DataFrame, work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of what ``work`` makes of one; a task hands back one array."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for n, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                part = np.asarray(work(np.frombuffer(data.as_buffer(), "<i8").reshape(n, -1)), float)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"total": [total.ravel().tolist()]})

    return np.sum([row.total for row in blocks.mapInArrow(run, "total array<double>").collect()], axis=0)


def exact_sums(vectors: DataFrame, length: int) -> tuple[int, ...]:
    return tuple(int(s) for s in vectors.agg(*[F.sum(F.col("x")[i].cast("decimal(38,0)")) for i in range(length)]).first())


def orthogonal(v: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    for _ in range(2):  # the second time removes what rounding left
        for b in basis:
            v = v - (b @ v) * b
    return v


def bidiagonalised(blocks: DataFrame, mean: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The right basis V, a row for each vector, and the matrix B with X V = U B for some orthonormal U."""
    rng, length = np.random.default_rng(0), len(mean)
    right: list[np.ndarray] = []
    made_from: list[np.ndarray] = []  # w of every left vector Xw
    columns, scale = [], 0.0  # of B: what the earlier left vectors take part with, and the new one (none if null)
    v = rng.standard_normal(length)
    while len(right) < length:
        v = orthogonal(v, right)
        v = v / np.linalg.norm(v)
        right.append(v)
        w, parts = v, np.zeros(len(made_from))
        if made_from:
            left = np.array(made_from).T
            parts = summed(blocks, lambda x: ((x - mean) @ left).T @ ((x - mean) @ v))
            w = v - left @ parts

        def squares_and_back(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            u = centred @ w
            return np.append(u @ centred, u @ u)

        *back, square = summed(blocks, squares_and_back)
        alpha = np.sqrt(square)
        scale = max(scale, alpha, np.linalg.norm(parts))
        columns.append((parts, alpha))
        if alpha > NOTHING * scale:
            made_from.append(w / alpha)
            v = orthogonal(np.array(back) / alpha, right)
        else:
            columns[-1] = (parts, None)
        if alpha <= NOTHING * scale or np.linalg.norm(v) <= NOTHING * scale:
            v = rng.standard_normal(length)  # nothing leads on from here
    b = np.zeros((len(made_from), length))
    height = 0
    for column, (parts, alpha) in enumerate(columns):
        b[:len(parts), column] = parts
        if alpha is not None:
            b[height, column] = alpha
            height += 1
    return np.array(right), b


def fit(vectors: DataFrame, components: int) -> tuple[Whitening | None, float]:
    """The whitening of the distinct vectors among ``x``, and how far their whitened covariance is from the identity."""
    folder = scratch_dir(vectors.sparkSession, "whitening")
    distinct = stored(vectors.select("x").distinct(), f"{folder}/distinct")
    blocks = stored(as_blocks(distinct), f"{folder}/blocks")
    count = blocks.agg(F.sum("n")).first()[0]
    if not count:
        return None, 0.0
    sums = exact_sums(distinct, len(distinct.first().x))
    mean = np.array(sums, float) / count
    right, b = bidiagonalised(blocks, mean)
    _, deviations, turned = np.linalg.svd(b, full_matrices=False)
    deviations = deviations[deviations > NOTHING * deviations[:1].sum()]
    total = float((deviations ** 2).sum() / count)
    found = min(components, len(deviations))
    if not found:
        return None, 0.0
    model = Whitening(count, sums, turned[:found] @ right, deviations[:found] ** 2 / count, total)

    def moments(x: np.ndarray) -> np.ndarray:
        z = model.whiten(x)
        return np.append(z.T @ z, z.sum(0))

    sums_of_z = summed(blocks, moments)
    second, first = sums_of_z[:-found].reshape(found, found) / count, sums_of_z[-found:] / count
    return model, float(np.abs(second - np.outer(first, first) - np.eye(found)).max())


def exact_deviation(x: np.ndarray, count: int, sums: tuple[int, ...]) -> list[int | None]:
    """Per vector the sum of (count x - sums)^2; null if a 64-bit integer can't hold it."""
    largest = max(count * max(int(x.max()), -int(x.min())), 1) + max(map(abs, sums))
    if largest ** 2 * x.shape[1] < LONG:
        return ((count * x - np.array(sums)) ** 2).sum(1).tolist()
    found = ((count * x.astype(object) - np.array(sums, object)) ** 2).sum(1)
    return [int(d) if d < LONG else None for d in found]


def whitened(vectors: DataFrame, model: Whitening) -> DataFrame:
    """A row for each vector and component: ``id, component, deviation, whitened``."""
    id_type = vectors.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = len(model.variances)
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.slice(start, BLOCK)
                x = matrix(part.column("x"))
                rows = np.repeat(np.arange(len(part)), each)
                deviation = pa.array(exact_deviation(x, model.count, model.sums), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(rows)), pa.array(np.tile(np.arange(1, each + 1, dtype=np.int32), len(part))),
                     deviation.take(pa.array(rows)), pa.array(model.whiten(x).ravel())],
                    names=["id", "component", "deviation", "whitened"])

    return vectors.mapInArrow(run, f"id {id_type}, component int, deviation long, whitened double")


def whiten(rows: DataFrame, components: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each sound vector on the first ``components`` components, scaled to unit deviation.

    Columns: the id; ``component`` from 1; ``n``, the number of distinct
    vectors; ``deviation``, the exact sum over dimensions of (n x - S)^2, S
    being the sums over distinct vectors; ``whitened``; ``explained``, the
    component's part of the whole variance; ``identity_error``, the largest
    entry of the whitened covariance minus the identity.
    """
    vectors = whole_vectors(rows, id_col, vector_col)
    model, error = fit(vectors, components)
    if model is None:
        id_type = vectors.schema["id"].dataType.simpleString()
        return rows.sparkSession.createDataFrame([], f"`{id_col}` {id_type}, component int, n long, deviation long, whitened double, "
                                                 "explained double, identity_error double")
    explained = F.lit((model.variances / model.total).tolist())
    return whitened(vectors, model).select(
        F.col("id").alias(id_col), "component", F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("component") - 1].alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on their first four components."""
    return whiten(read_table(spark, root, "embeddings"), components=4)
