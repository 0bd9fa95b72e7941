"""Nearest neighbours by cross-polytope hashing.

A pseudo-random rotation (three rounds of random signs and a fast Hadamard
transform) turns each vector, and the signed axis nearest to it is its bucket.
Several rotations make several tables. A query looks into the buckets of the
axes nearest to it in every table; the vectors found are ranked by their exact
distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classlens.session import work_path

TABLES = 8
PROBES = 20
#: Vectors of a bucket, and queries to it, that one task compares at a time.
PART_ROWS = 8192


def rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """``vectors`` (rows, filled up to a power of two) after the rotation of ``table``."""
    size = 1 << max(vectors.shape[1] - 1, 0).bit_length()
    out = np.zeros((len(vectors), size))
    out[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, size))
    for turn in signs:
        out = out * turn
        step = 1
        while step < size:
            pairs = out.reshape(len(out), -1, 2, step)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(out), size)
            step *= 2
        out /= math.sqrt(size)
    return out


def nearest_axes(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """Numbers of the ``probes`` signed axes nearest to each vector, nearest first."""
    turned = rotated(vectors, table)
    both = np.concatenate([turned, -turned], 1)
    return np.argsort(-both, 1, kind="stable")[:, :probes]


def _hashed(rows: DataFrame, tables: int, probes: int) -> DataFrame:
    """A row for each vector, table and probed bucket."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, same in frame.groupby("size"):
                vectors = np.stack(same["vector"].to_numpy())
                for table in range(tables):
                    axes = nearest_axes(vectors, table, probes)
                    n = axes.shape[1]
                    yield pd.DataFrame(
                        {"size": size, "table": table, "axis": axes.ravel(), "id": np.repeat(same["id"].to_numpy(), n), "vector": [v for v in same["vector"] for _ in range(n)]}
                    )

    return rows.mapInPandas(run, "size int, table int, axis int, id bigint, vector array<double>")


def _compared(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest of ``vectors`` for each query, by exact distance, ties to the smaller id."""
    if not len(queries) or not len(vectors):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    vectors = vectors.sort_values("id")
    ids, matrix = vectors["id"].to_numpy(), np.stack(vectors["vector"].to_numpy())
    squares = np.einsum("ij,ij->i", matrix, matrix)
    found = []
    for query, vector in zip(queries["id"], queries["vector"]):
        rough = squares - 2 * (matrix @ vector) + vector @ vector
        rough[ids == query] = np.inf
        kth = np.partition(rough, k - 1)[k - 1] if len(rough) > k else np.inf
        # The rough figures lose digits; all that could still belong to the nearest are measured again.
        near = np.flatnonzero((rough <= kth + 1e-9 * (squares + vector @ vector + 1)) & (ids != query))
        exact = np.sqrt(((matrix[near] - vector) ** 2).sum(1))
        best = np.lexsort([ids[near], exact])[:k]
        found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": exact[best]}))
    return pd.concat(found)


def _search(queries: DataFrame, vectors: DataFrame, n: int, k: int, tables: int, probes: int) -> DataFrame:
    """Nearest vectors of each query within the buckets it probes, at most ``k`` from each bucket."""
    parts = lambda rows: F.sequence(F.lit(0), F.lit(max(0, rows // PART_ROWS)))
    side = lambda rows: F.pmod(F.xxhash64("id"), F.lit(max(0, rows // PART_ROWS) + 1)).cast("int")
    in_bucket, asking = n // 64, n // 512
    left = _hashed(queries, tables, probes).select("*", side(asking).alias("q"), F.explode(parts(in_bucket)).alias("v"))
    right = _hashed(vectors, tables, 1).select("*", side(in_bucket).alias("v"), F.explode(parts(asking)).alias("q"))
    keys = ["size", "table", "axis", "q", "v"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(lambda a, b: _compared(a, b, k), "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbours(
    vectors: DataFrame, is_query: str, k: int = 10, id_column: str = "vec_id", vector: str = "embedding", tables: int = TABLES, probes: int = PROBES
) -> DataFrame:
    """The ``k`` nearest vectors found for each row that meets the SQL condition ``is_query``.

    Returns query_id, rank from 1, vec_id and score, the Euclidean distance in
    double precision; ties go to the smaller id. A vector is never its own
    neighbour. Vectors that are null or zero or hold null or non-finite
    components take no part, nor do rows without an id; vectors are compared
    with those of their own length. Repeated rows count once.

    Of equal vectors only the ``k + 1`` smallest ids can be among a query's
    nearest, so only these are searched, however many copies there are. A
    query that finds fewer than ``k`` in its buckets looks into all buckets of
    one table, and so gets every vector if there are fewer than ``k``.
    """
    spark = vectors.sparkSession
    components = F.col("vector")
    sound = F.forall(components, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(components, lambda x: x != 0)
    rows = (
        vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.expr(f"coalesce({is_query}, false)").alias("asks"))
        .where("id is not null and vector is not null")
        .where(sound)
        .withColumn("size", F.size("vector"))
    )
    copies = Window.partitionBy("vector").orderBy("id")
    path = work_path(spark, "vectors")
    rows.select("id", "vector", "size").distinct().withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy").write.parquet(path)
    distinct = spark.read.parquet(path)
    n = distinct.count()
    queries = rows.where("asks").select("id", "vector", "size").distinct()
    path = work_path(spark, "neighbours")
    _search(queries, distinct, n, k, tables, probes).write.parquet(path)
    found = spark.read.parquet(path)
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = queries.join(full, "id", "left_anti")
    rest = _search(short, distinct, n, k, 1, 1 << 30)
    return found.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi").unionByName(rest).select("query_id", "rank", "vec_id", "score")
