"""Whitening of vectors: uncorrelated components of unit variance, strongest first.

The covariance is summed up over all tasks in whole numbers. Its eigenvectors
are first worked out in single precision and then corrected by matrix products
in extended precision, after Ogita and Aishima; each turn about doubles the
number of right digits. Eigenvalues that lie too close together for that are
told apart by solving the small problem of their group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classlens.llm.groups import stored, tidy
from classlens.llm.text_arrays import SLICE_BYTES

#: A component c of a vector becomes the whole number floor(SCALE * c) + SHIFT.
SCALE = 1024
SHIFT = 100_000
#: Components beyond this size count as this size, so that sums stay in range.
LARGEST = 2.0**40
COMPONENTS = 8


def refined(matrix: np.ndarray, vectors: np.ndarray, turns: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of a symmetric matrix, largest first, from approximate eigenvectors.

    ``matrix`` should be in extended precision; so is the result.
    """
    matrix, x = matrix.astype(np.longdouble), vectors.astype(np.longdouble)
    size, one = np.abs(matrix).sum(1).max(), np.eye(len(matrix), dtype=np.longdouble)
    exact = np.finfo(np.longdouble).eps * len(matrix) * 4
    for _ in range(turns):
        off, seen = one - x.T @ x, x.T @ matrix @ x
        off, seen = (off + off.T) / 2, (seen + seen.T) / 2
        values = np.diag(seen) / (1 - np.diag(off))
        error = 2 * (np.linalg.norm((seen - np.diag(values)).astype(float), 2) + size * np.linalg.norm(off.astype(float), 2))
        error = max(error, exact * size)
        gaps = values[None] - values[:, None]
        apart = np.abs(gaps) > error
        # Half of ``off`` makes the vectors orthogonal, the other part only turns them; apart, rounding can't mix the two.
        turn = (seen + (values[None] + values[:, None]) / 2 * off) / np.where(apart, gaps, 1)
        step = off / 2 + np.where(apart, turn, 0)
        x = x + x @ step
        order = np.argsort(-values, kind="stable")
        x, values = x[:, order], values[order]
        # Neighbours that the error bound cannot tell apart form a group, which has a small problem of its own.
        ends = np.flatnonzero(np.append(values[:-1] - values[1:] > error, True)) + 1
        for start, end in zip([0, *ends[:-1]], ends):
            if end - start > 1:
                group = x[:, start:end]
                inner = group.T @ (matrix @ group - values[start:end].mean() * group)
                scale = np.abs(inner).max()
                if scale > exact * size:
                    x[:, start:end] = group @ np.linalg.eigh((inner / scale).astype(float))[1][:, ::-1]
        if np.abs(step).max() <= exact:
            break
    x = x / np.sqrt((x * x).sum(0))
    return (x * (matrix @ x)).sum(0), x


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors whose largest entry is positive."""
    scale = np.abs(matrix).max() or 1
    values, x = refined(matrix / scale, np.linalg.eigh((matrix / scale).astype(np.float32))[1])
    return values * scale, x * np.sign(x[np.abs(x).argmax(0), np.arange(x.shape[1])])


@dataclass
class Whitening:
    """What whitening needs to know of all vectors: how many, the sum of each dimension, and the components."""

    rows: int
    sums: list[int]
    variances: np.ndarray
    axes: np.ndarray
    total: float


def matrices(batch: pa.RecordBatch, dimensions: int) -> Iterator[tuple[slice, np.ndarray]]:
    """Row ranges of a batch and their vectors as whole numbers; shorter vectors are filled up with zeros."""
    lists = batch.column(batch.num_columns - 1).cast(pa.large_list(pa.float64()))
    ends = np.asarray(lists.offsets)
    entries = lists.values.to_numpy(zero_copy_only=False)
    step = max(1, SLICE_BYTES // (8 * dimensions))
    for start in range(0, len(lists), step):
        here = slice(start, min(start + step, len(lists)))
        edges = ends[here.start : here.stop + 1]
        lengths = np.diff(edges)
        rows = np.zeros((len(lengths), dimensions))
        places = np.arange(edges[0], edges[-1])
        rows[np.repeat(np.arange(len(lengths)), lengths), places - np.repeat(edges[:-1], lengths)] = entries[places]
        yield here, np.floor(SCALE * np.clip(rows, -LARGEST, LARGEST)).astype(np.int64) + SHIFT


def summed(vectors: DataFrame, dimensions: int, centre: list[int] | None) -> np.ndarray:
    """Sums over all vectors: of each dimension, or of the products of every two dimensions around ``centre``.

    Each task sends its own sums to those of the other tasks, so that the
    driver gets one number for each dimension or pair.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        upper = np.triu_indices(dimensions)
        total = np.zeros(dimensions if centre is None else len(upper[0]), np.int64 if centre is None else np.longdouble)
        for batch in batches:
            for _, x in matrices(batch, dimensions):
                if centre is None:
                    total += x.sum(0)
                else:
                    y = (x - np.array(centre)).astype(float)
                    total += (y.T @ y)[upper]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total.astype(np.int64 if centre is None else float))], names=["cell", "value"])

    kind = "decimal(38,0)" if centre is None else "double"
    cells = vectors.select("vector").mapInArrow(tidy(run), f"cell bigint, value {'bigint' if centre is None else 'double'}")
    found = cells.groupBy("cell").agg(F.sum(F.col("value").cast(kind)).alias("value")).orderBy("cell").collect()
    return np.array([int(r["value"]) if centre is None else r["value"] for r in found], object if centre is None else np.longdouble)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of all rows of ``vectors`` (a column ``vector``); none if there are no rows or no dimensions."""
    rows, dimensions = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not rows or not dimensions:
        return None
    sums = [int(s) for s in summed(vectors, dimensions, None)]
    centre = [round(s / rows) for s in sums]
    covariance = np.zeros((dimensions, dimensions), np.longdouble)
    covariance[np.triu_indices(dimensions)] = summed(vectors, dimensions, centre) / np.longdouble(rows)
    covariance = covariance + np.triu(covariance, 1).T
    # The centre is the mean rounded to a whole number; what it is off is taken out again.
    off = np.array([np.longdouble(s - c * rows) / rows for s, c in zip(sums, centre)])
    covariance -= off[:, None] * off[None]
    values, axes = eigenvectors(covariance)
    total = np.trace(covariance)
    kept = [i for i in range(min(components, dimensions)) if values[i] > total * 1e-13]
    return Whitening(rows, sums, values[kept].astype(float), axes[:, kept].astype(float), float(total))


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row for each vector and component: its id, ``component`` from 1, ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    Vectors that are null or hold null or non-finite entries are left out; all
    others, repeated ones too, make up the statistics. Entries become whole
    numbers x = floor(1024 c) + 100000. ``n`` is the number of vectors,
    ``deviation`` the sum of (n x - sum of x)^2 over all dimensions as an exact
    decimal, ``whitened`` the vector's coordinate on the component in standard
    deviations, ``explained`` the component's share of the variance.
    ``identity_error`` tells by how much the covariance of all whitened vectors
    is off the identity at most. Components without variance are left out, so
    equal vectors, or a single one, give no rows. A shorter vector counts as
    zero in the dimensions that it lacks.
    """
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector).cast("array<double>").alias("vector")).where("vector is not null").where(sound)
    model = fit_whitening(rows, components)
    kind = vectors.schema[id_column].dataType.simpleString()
    names = f"`{id_column}` {kind}, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], names)
    mean = np.array([s / model.rows for s in model.sums])
    # The means are far larger than the differences, so whole and broken parts are subtracted one after the other.
    whole = np.array([s // model.rows for s in model.sums])
    part = np.array([s % model.rows / model.rows for s in model.sums])
    scaled = model.axes / np.sqrt(model.variances)
    fits = model.rows * (2 * SCALE * LARGEST) < 2**62

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for here, x in matrices(batch, len(mean)):
                apart = model.rows * x.astype(object) - np.array(model.sums, object) if not fits else model.rows * x - np.array(model.sums)
                if not fits or len(mean) * float(np.abs(apart).max()) ** 2 >= 2**62:
                    apart = apart.astype(object)
                deviation = pa.array([int(d) for d in (apart * apart).sum(1)], pa.decimal128(38, 0))
                coordinates = pa.array(list(((x - whole) - part) @ scaled), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(0)[here.start : here.stop], deviation, coordinates], names=["id", "deviation", "whitened"])

    found = stored(rows.mapInArrow(tidy(project), f"id {kind}, deviation decimal(38,0), whitened array<double>"), "whitened-vectors")
    k = len(model.variances)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    at = lambda i: F.element_at("whitened", i + 1)
    means = found.agg(*[F.avg(at(i)) for i in range(k)]).first()
    products = found.agg(*[F.avg((at(i) - means[i]) * (at(j) - means[j])) for i, j in pairs]).first()
    error = max(abs(p - (i == j)) for p, (i, j) in zip(products, pairs))
    explained = F.array(*[F.lit(float(v / model.total)) for v in model.variances])
    return found.select("id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        F.col("id").alias(id_column),
        (F.col("place") + 1).alias("component"),
        F.lit(model.rows).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.element_at(explained, F.col("place") + 1).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )
