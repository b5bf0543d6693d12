"""Approximate nearest neighbours that give up on far vectors early.

Vectors are dealt to lists by their nearest centroid, and a query probes the
lists nearest to it.  Inside a list, queries and vectors are rotated at random,
so every block of columns holds its share of a distance.  Distances grow block
by block; after each one a test on the part seen so far drops the vectors whose
whole distance would very likely exceed the best ones found.  What is left is
measured exactly on the original vectors.

Lists are cut into blocks of bounded size, and so are the queries, so neither a
list that holds a third of all vectors nor a large set of queries ends up in one
task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outlay.llm.sampling import bounded_sample
from outlay.sources import read_table
from outlay.sources.workspace import written

#: Vectors, and queries, that meet in one group.
VECTOR_BLOCK, QUERY_BLOCK = 4096, 1024
#: Lists that a query probes at least; a small table is so searched whole.
LEAST_LISTS = 64
#: Columns after which a candidate is tested, as shares of all columns.
TESTS = (0.125, 0.25, 0.5, 1.0)
#: Strictness of the test: larger values drop fewer vectors.
DOUBT = 2.1


def usable(vector: Column) -> Column:
    """True for vectors with finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of a list column as doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def gaps(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of two small matrices."""
    return np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0)


def fit_centroids(sample: np.ndarray, lists: int, steps: int = 8) -> np.ndarray:
    """Centroids by k-means."""
    centres = sample[np.random.default_rng(5).choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(steps):
        nearest = gaps(sample, centres).argmin(1)
        order = np.argsort(nearest, kind="stable")
        found, starts = np.unique(nearest[order], return_index=True)
        centres[found] = np.add.reduceat(sample[order], starts) / np.diff(np.r_[starts, len(order)])[:, None]
    return centres


def scan(queries: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) that may be among each query's ``k`` nearest, by early tests."""
    size = queries.shape[1]
    turn = np.linalg.qr(np.random.default_rng(6).normal(size=(size, size)))[0]
    q, v = queries @ turn, vectors @ turn
    # The first vectors are measured whole and set the distance to beat; one more
    # than k, since a query may meet itself.
    first = gaps(q, v[: max(64, k + 1)])
    beat = np.sort(first, 1)[:, min(k, first.shape[1] - 1)] if first.shape[1] > k else np.full(len(q), np.inf)
    stops = sorted({max(1, round(size * t)) for t in TESTS})
    seen = gaps(q[:, : stops[0]], v[:, : stops[0]])
    limit = lambda stop: beat * stop / size * (1 + DOUBT / np.sqrt(stop)) ** 2 + 1e-9
    i, j = np.nonzero(seen <= limit(stops[0])[:, None])
    part = seen[i, j]
    for start, stop in zip(stops, stops[1:]):
        part = part + ((q[i, start:stop] - v[j, start:stop]) ** 2).sum(1)
        alive = part <= limit(stop)[i]
        i, j, part = i[alive], j[alive], part[alive]
    return i, j


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, probed: float = 0.5, sample_rows: int = 20_000) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by Euclidean distance.

    Both tables have ``vec_id`` and ``embedding``.  A query never finds the row
    with its own ``vec_id``.  Vectors that are null, zero or have a null or
    non-finite component take no part, on either side.  All vectors must have the
    same length.

    Centroids are fitted on about ``sample_rows`` vectors, a documented bound;
    every vector is indexed.  There are as many lists as the square root of the
    number of vectors, at most an eighth of the sample.  ``probed`` is the share
    of lists a query looks at, at least 64: vectors without clusters need about
    half of them for a recall of nine tenths, clustered ones far fewer.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the exact
    distance in double precision; equal distances are ranked by ``vec_id``.
    """
    columns = [F.col("vec_id").cast("bigint").alias("vec_id"), "embedding"]
    vectors, queries = (t.select(*columns).where(usable(F.col("embedding"))) for t in (vectors, queries))
    count = vectors.count()
    lists = max(1, min(round(count**0.5), sample_rows // 8))
    sample = bounded_sample(vectors, "vec_id", sample_rows).select("embedding").toArrow()["embedding"]
    centres = fit_centroids(matrix(sample), lists) if len(sample) else np.zeros((1, 1))
    probes = max(LEAST_LISTS, round(len(centres) * probed))

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def nearest_lists(batch: pa.Array, number: pa.Array) -> pa.Array:
        if not len(batch):
            return pa.array([], pa.list_(pa.int32()))
        order = np.argsort(gaps(matrix(batch), centres), axis=1, kind="stable")[:, : number[0].as_py()]
        return pa.array(list(order.astype(np.int32)), pa.list_(pa.int32()))

    listed = written(vectors.withColumn("list", nearest_lists("embedding", F.lit(1))[0]), "vector-lists")
    # One row per list, at most an eighth of the sample.
    blocks = F.broadcast(listed.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / VECTOR_BLOCK).cast("int").alias("blocks")))
    parts = max(1, -(-queries.count() // QUERY_BLOCK))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), n).cast("int")
    stored = listed.join(blocks, "list").select(
        "list", dealt(F.col("blocks")).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
        "vec_id", "embedding",
    )
    asked = (
        queries.select("vec_id", "embedding", F.explode(nearest_lists("embedding", F.lit(probes))).alias("list"))
        .join(blocks, "list")
        .select("list", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), dealt(F.lit(parts)).alias("part"),
                "vec_id", "embedding")
    )

    def search(asking: pa.Table, there: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not asking.num_rows or not there.num_rows:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names)
        q, v = matrix(asking["embedding"]), matrix(there["embedding"])
        query_ids, vec_ids = asking["vec_id"].to_numpy(), there["vec_id"].to_numpy()
        i, j = scan(q, v, k)
        other = query_ids[i] != vec_ids[j]
        i, j = i[other], j[other]
        exact = np.sqrt(((q[i] - v[j]) ** 2).sum(1))
        order = np.lexsort((vec_ids[j], exact, i))
        i, j, exact = i[order], j[order], exact[order]
        best = np.arange(len(i)) - np.searchsorted(i, i) < k
        return pa.table([query_ids[i[best]], vec_ids[j[best]], exact[best]], names)

    keys = ["list", "block", "part"]
    found = asked.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInArrow(
        search, "query_id bigint, vec_id bigint, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth embedding among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))
