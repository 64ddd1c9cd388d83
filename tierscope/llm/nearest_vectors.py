"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-rotation (three rounds of random signs and a fast Hadamard transform)
turns a unit vector, and the signed axis nearest to it names its bucket.
Several tables with rotations of their own index every vector.  A query looks
into the buckets of those signed axes, over all tables, that lie nearest to it.

Queries and vectors meet in cells of bounded size, one for each bucket or for
each two blocks of a large one, where candidates are compared exactly.  A cell
returns the nearest few of each of its queries, so pairs never become rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierscope.llm.ranking import leading, leading_rows
from tierscope.llm.tables import stored

NEAREST = 5
TABLES, PROBES = 4, 64
# Signed axes, of as many rotations, that together name a bucket.
ROTATIONS = 1
# Vectors, and queries, of a cell.
BLOCK = 8192
SEED = 11
# Products summed in another order differ by less.
ROUNDING = 1e-9


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of every row; their length is a power of two."""
    n, half = rows.shape[1], 1
    while half < n:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), n)
        half *= 2
    return rows / np.sqrt(n)


def axis_products(vectors: np.ndarray, table: int, rotation: int) -> np.ndarray:
    """Products of rotated unit vectors with all signed axes, first the positive ones."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    rng = np.random.default_rng([SEED, table, rotation, size])
    turned = np.pad(vectors, ((0, 0), (0, size - vectors.shape[1])))
    for _ in range(3):
        turned = hadamard(turned * rng.choice([-1.0, 1.0], size))
    return np.concatenate([turned, -turned], axis=1)


def probed_buckets(vectors: np.ndarray, probes: int, tables: int = TABLES, rotations: int = ROTATIONS) -> np.ndarray:
    """The buckets nearest to each unit vector, over all tables, nearest first."""
    found, nearness = [], []
    for table in range(tables):
        bucket, near = np.zeros((len(vectors), 1), np.int64), np.zeros((len(vectors), 1))
        for rotation in range(rotations):
            products = axis_products(vectors, table, rotation)
            axes = products.shape[1]
            near = (near[:, :, None] + products[:, None, :]).reshape(len(vectors), -1)
            bucket = (bucket[:, :, None] * axes + np.arange(axes)).reshape(len(vectors), -1)
            first = np.argsort(-near, axis=1, kind="stable")[:, :probes]
            near, bucket = np.take_along_axis(near, first, 1), np.take_along_axis(bucket, first, 1)
        found.append(bucket * tables + table)
        nearness.append(near)
    found, nearness = np.concatenate(found, axis=1), np.concatenate(nearness, axis=1)
    return np.take_along_axis(found, np.argsort(-nearness, axis=1, kind="stable")[:, :probes], 1)


def own_buckets(vectors: np.ndarray, tables: int = TABLES, rotations: int = ROTATIONS) -> np.ndarray:
    """The bucket of each unit vector in every table."""
    found = np.zeros((len(vectors), tables), np.int64)
    for table in range(tables):
        for rotation in range(rotations):
            products = axis_products(vectors, table, rotation)
            found[:, table] = found[:, table] * products.shape[1] + products.argmax(axis=1)
    return found * tables + np.arange(tables)


def _units(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; dividing by the largest component first keeps very long ones finite."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _usable(vector: Column) -> Column:
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def _hashed(vectors: DataFrame, probes: int | None, tables: int, rotations: int) -> DataFrame:
    """The vectors with their own ``buckets``, or those that a query looks into."""
    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, part in frame.groupby(frame.vector.map(len)):
                units = _units(np.stack(part.vector).astype(np.float64))
                found = probed_buckets(units, probes, tables, rotations) if probes else own_buckets(units, tables, rotations)
                yield part.assign(buckets=list(found))

    return vectors.mapInPandas(add, f"vec_id BIGINT, vector {vectors.schema['vector'].dataType.simpleString()}, "
                                    "buckets ARRAY<BIGINT>")


def _nearest_in_cell(vectors: pd.DataFrame, queries: pd.DataFrame, nearest: int) -> pd.DataFrame:
    """The nearest vectors to each query of a cell, compared exactly in double precision."""
    found = [np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)]
    if len(vectors) and len(queries):
        repeated = pd.DataFrame({"id": vectors.vec_id, "vector": vectors.vector.map(np.ndarray.tobytes)}).duplicated()
        vectors = vectors[~repeated]
        ids, units = vectors.vec_id.to_numpy(), _units(np.stack(vectors.vector).astype(np.float64))
        for start in range(0, len(queries), 256):
            part = queries.iloc[start:start + 256]
            own_ids, own = part.vec_id.to_numpy(), _units(np.stack(part.vector).astype(np.float64))
            scores = own @ units.T
            scores[own_ids[:, None] == ids] = -np.inf
            most = min(nearest, len(ids))
            least = np.partition(scores, len(ids) - most, axis=1)[:, len(ids) - most, None]
            query, at = np.nonzero((scores >= least - ROUNDING) & (scores > -np.inf))
            # One order of summation for all pairs, so that equal vectors tie.
            exact = np.concatenate([(own[query[i:i + 65536]] * units[at[i:i + 65536]]).sum(axis=1)
                                    for i in range(0, max(1, len(at)), 65536)])
            new = own_ids[query], exact, ids[at]
            kept = leading(*new, nearest)
            found = [np.concatenate([x, y[kept]]) for x, y in zip(found, new)]
    return pd.DataFrame(dict(zip(("query_id", "score", "vec_id"), found)))


def _nearest_in_cells(vectors: DataFrame, queries: DataFrame, nearest: int) -> DataFrame:
    """The nearest vectors to each query within every ``bucket`` that both are in.

    Buckets with more than ``BLOCK`` vectors or queries are dealt into blocks,
    and every block of vectors meets every block of queries.
    """
    sizes = vectors.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 1")
    query_sizes = queries.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).alias("query_blocks")).where("query_blocks > 1")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        blocks, others = F.coalesce(own, F.lit(1)), F.coalesce(other, F.lit(1))
        return (rows.join(sizes, "bucket", "left").join(query_sizes, "bucket", "left")
                .withColumn(own, F.pmod(F.xxhash64("vec_id"), blocks))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), others - 1)))
                .select("vec_id", "vector", F.xxhash64("bucket", "blocks", "query_blocks").alias("cell")))

    cells = dealt(vectors, "blocks", "query_blocks").groupBy("cell").cogroup(
        dealt(queries, "query_blocks", "blocks").groupBy("cell"))
    return cells.applyInPandas(lambda left, right: _nearest_in_cell(left, right, nearest),
                               "query_id BIGINT, score DOUBLE, vec_id BIGINT")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST, tables: int = TABLES,
                    probes: int = PROBES, rotations: int = ROTATIONS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (cosine) of the vectors nearest to each query.

    Both tables have ``vec_id`` and ``embedding``.  A query never finds its own
    id.  Equal scores rank by ascending ``vec_id``.  Rows without an id and
    vectors that are null, empty, zero or hold null or non-finite components
    take no part; vectors of different lengths never meet; repeated rows count
    once, and of several queries with one id only the least vector.  Queries
    whose buckets hold too few vectors are compared with all.

    With more ``rotations`` buckets are smaller, which suits larger tables and
    needs more ``probes``.
    """
    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select("vec_id", F.col("embedding").alias("vector"))
        return rows.where(F.col("vec_id").isNotNull() & _usable(F.col("vector")))

    length = F.size("vector").cast("long")
    index = stored(_hashed(usable(vectors), None, tables, rotations), "vector-index")
    asked = stored(_hashed(usable(queries).groupBy("vec_id").agg(F.min("vector").alias("vector")), probes, tables, rotations), "vector-queries")
    in_buckets = [rows.select("vec_id", "vector", F.explode("buckets").alias("bucket"), length.alias("length")).select(
        "vec_id", "vector", F.xxhash64("bucket", "length").alias("bucket")) for rows in (index, asked)]
    found = stored(_nearest_in_cells(*in_buckets, nearest).distinct(), "nearest")
    served = found.groupBy("query_id").agg(F.count("*").alias("n")).where(F.col("n") >= nearest)
    short = asked.join(served, F.col("vec_id") == F.col("query_id"), "left_anti")
    if not short.isEmpty():
        by_length = [rows.select("vec_id", "vector", length.alias("bucket")) for rows in (index, short)]
        found = found.union(_nearest_in_cells(*by_length, nearest)).distinct()
    return leading_rows(found, "query_id", "score", "vec_id", nearest).select("query_id", "rank", "vec_id", "score")
