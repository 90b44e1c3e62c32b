"""Approximate nearest neighbours with a permutation index.

Close vectors see a set of pivots in nearly the same order.  Each vector is
posted in the inverted files of its nearest pivots; a query visits the files of
its own nearest pivots and ranks what it meets by the footrule distance between
the two orders.  What is close by that measure is ranked again by true distance.

How close is close enough is set per query: the footrule distance within which
``RERANK`` of a fixed sample of vectors lies, and at least k of them besides the
query.  So nothing is cut by number, equal
vectors always stay together, and large files are split into parts that separate
tasks search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.llm.storage import stored
from gaugeworks.session import ship_package

PIVOTS = 64
SAMPLE = 2000  # vectors that set the queries' radius
POSTED, VISITED = 8, 16  # files per vector, files per query
RERANK = 0.4
PART = 16_384  # vectors or queries of one file in one task
CHUNK = 64  # queries compared at once


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _places(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each vector the place of every pivot in its order, nearest first."""
    far = (pivots**2).sum(axis=1) - 2 * x @ pivots.T
    return np.argsort(np.argsort(far, axis=1, kind="stable"), axis=1).astype(np.int16)


def _footrule(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    total = np.zeros((len(a), len(b)), np.int32)
    for p in range(a.shape[1]):
        total += np.abs(a[:, p, None] - b[None, :, p])
    return total


def _closest(queries: pa.Table, vectors: pa.Table, file: int, pivots: np.ndarray, sample: np.ndarray, k: int) -> pa.Table:
    """The k nearest of one part of a file for each of the queries that visit it."""
    q_id, v_id = (t["id"].to_numpy() for t in (queries, vectors))
    q, v = _matrix(queries["vector"]), _matrix(vectors["vector"])
    q_place, v_place, s_place = (_places(x, pivots) for x in (q, v, sample))
    posted = (v_place < POSTED).astype(np.float32)
    found = []
    for lo in range(0, len(q), CHUNK):
        own = q_place[lo:lo + CHUNK]
        apart = np.sort(_footrule(own, s_place), axis=1)
        radius = np.maximum(np.quantile(apart, RERANK, axis=1), apart[:, k] if k < len(sample) else np.inf)
        # A pair that meets in several files is compared in the query's nearest of them.
        nearer = (own < own[:, file, None]).astype(np.float32) @ posted.T
        close = (_footrule(own, v_place) <= radius[:, None]) & (nearer == 0) & (q_id[lo:lo + CHUNK, None] != v_id)
        for i, row in enumerate(close, lo):
            at = np.flatnonzero(row)
            score = np.sqrt(((v[at] - q[i]) ** 2).sum(axis=1))
            best = np.lexsort((v_id[at], score))[:k]
            found.append((np.full(len(best), q_id[i]), v_id[at][best], score[best]))
    columns = [np.concatenate(c) for c in zip(*found)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def nearest_neighbours(vectors: DataFrame, is_query: Column, vec_id: str = "vec_id", vector: str = "embedding", k: int = 10) -> DataFrame:
    """For each row that ``is_query`` picks, its k nearest other rows by Euclidean distance.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to
    the smaller id.  Rows without an id, and vectors that are NULL, zero, not
    finite throughout or not of the most common length, take no part.  Rows that
    repeat an id are not neighbours of each other.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = vectors.where(vectors[vec_id].isNotNull() & _usable(vectors[vector])).select(
        vectors[vec_id].cast("long").alias("id"), vectors[vector].alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    answer = "query_id long, vec_id long, score double"
    length = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("vector") == length.n)
    chosen = usable.select("vector").distinct().orderBy(F.xxhash64("vector")).limit(PIVOTS + SAMPLE)
    chosen = np.array([r.vector for r in chosen.collect()], np.float64)
    pivots, sample = chosen[:PIVOTS], chosen[-SAMPLE:]

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            order = np.argsort(_places(_matrix(b.column(1)), pivots), axis=1)[:, :VISITED].astype(np.int32)
            files = pa.ListArray.from_arrays(np.arange(0, order.size + 1, order.shape[1], dtype=np.int32), np.ascontiguousarray(order).ravel())
            yield pa.RecordBatch.from_arrays([*b.columns, files], [*b.schema.names, "files"])

    kind = usable.schema["vector"].dataType.simpleString()
    posted = stored(usable.mapInArrow(post, f"id long, vector {kind}, asks boolean, files array<int>"), "postings")
    entries = posted.select("id", "vector", "asks", F.posexplode("files").alias("place", "file"))
    stocked, asked = entries.where(F.col("place") < POSTED), entries.where("asks")
    # One row per pivot comes to the driver.
    parts = {r.file: (r.stock // PART + 1, r.ask // PART + 1) for r in entries.groupBy("file").agg(
        F.count_if(F.col("place") < POSTED).alias("stock"), F.count_if("asks").alias("ask")).collect()}
    count = lambda side: F.get(F.array(*(F.lit(parts.get(f, (1, 1))[side]) for f in range(len(pivots)))), "file")
    own = lambda side: F.pmod(F.xxhash64("id"), count(side)).cast("int")
    every = lambda side: F.explode(F.sequence(F.lit(0), count(side).cast("int") - 1))
    stocked = stocked.select("id", "vector", "file", own(0).alias("part"), every(1).alias("ask_part"))
    asked = asked.select("id", "vector", "file", every(0).alias("part"), own(1).alias("ask_part"))

    def search(key: tuple[pa.Scalar, ...], queries: pa.Table, stock: pa.Table) -> pa.Table:
        if not len(queries) or not len(stock):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return _closest(queries, stock, key[0].as_py(), pivots, sample, k)

    keys = ("file", "part", "ask_part")
    found = asked.groupBy(*keys).cogroup(stocked.groupBy(*keys)).applyInArrow(search, answer)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
