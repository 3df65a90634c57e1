"""Exact top-k search by inner product with multi-resolution segment statistics.

A vector cut into segments is summed up by each segment's mean and deviation. For two vectors these
give a lower bound of their distance, and with their lengths an upper bound of their inner product.
One segment comes first, then finer cuts; only pairs whose bound still reaches the k-th best score
found so far are multiplied out. Blocks of queries meet blocks of all vectors, each as one packed row.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifelens.llm.frames import stored, table

QUERIES = 512
VECTORS = 4096
RESOLUTIONS = (1, 4, 16)


def packed(vectors: DataFrame, size: int) -> DataFrame:
    """Blocks (dim, ids, data) of about `size` vectors (vec_id, v: array<double>) of equal length."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[int, np.ndarray]]] = {}

        def block(dim: int) -> pa.RecordBatch:
            ids, data = zip(*held.pop(dim))
            return pa.RecordBatch.from_arrays([pa.array([dim], pa.int32()), pa.array([np.array(ids, np.int64).tobytes()]), pa.array([np.array(data).tobytes()])], names=["dim", "ids", "data"])

        for batch in batches:
            for i, v in zip(batch.column("vec_id").to_pylist(), batch.column("v")):
                v = v.values.to_numpy()
                held.setdefault(len(v), []).append((i, v))
                if len(held[len(v)]) == size:
                    yield block(len(v))
        for dim in list(held):
            yield block(dim)

    return vectors.mapInArrow(pack, "dim int, ids binary, data binary")


def statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of the segments, scaled so that the product of two rows bounds their inner product."""
    edges = np.linspace(0, x.shape[1], min(segments, x.shape[1]) + 1).astype(int)
    parts = []
    for a, b in zip(edges, edges[1:]):
        part = x[:, a:b]
        mean = part.mean(1)
        parts += [mean * np.sqrt(b - a), np.sqrt(((part - mean[:, None]) ** 2).sum(1))]
    return np.stack(parts, 1)


def best_of_block(q_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, x: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """The k best (query, id, score) of each query within the block; ties go to the smaller id."""
    order = np.argsort(ids, kind="stable")
    ids, x = ids[order], x[order]
    exact = float(np.abs(q).max()) * float(np.abs(x).max()) * x.shape[1] < 2**52
    stats = [(statistics(q, s), statistics(x, s)) for s in RESOLUTIONS]
    out = []
    coarse = stats[0][0] @ stats[0][1].T
    for i in range(len(q)):
        scores = (lambda rows, i=i: x[rows] @ q[i]) if exact else (lambda rows, i=i: np.array([sum(int(a) * int(b) for a, b in zip(x[r], q[i])) for r in rows], object))
        own = ids != q_ids[i]
        alive = np.flatnonzero(own)
        if len(alive) > k:
            probe = alive[np.argpartition(-(stats[-1][1][alive] @ stats[-1][0][i]), k)[:k]]  # likely good ones give the threshold
            least = float(min(scores(probe)))
            slack = 1e-9 * max(1.0, float(np.abs(coarse[i]).max()))
            alive = alive[coarse[i][alive] >= least - slack]
            for sq, sx in stats[1:]:
                alive = alive[sx[alive] @ sq[i] >= least - slack]
        got = scores(alive)
        for j in np.argsort(-got, kind="stable")[:k]:
            out.append((int(q_ids[i]), int(ids[alive[j]]), max(-(1 << 63), min((1 << 63) - 1, int(got[j])))))
    return out


def top_matches(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of vectors (vec_id, embedding) that is_query picks, its k
    best other rows by inner product of the components floor(scale * x).

    All candidates count if there are fewer than k. Ties go to the smaller vec_id. Vectors that are
    null, empty, or hold a null or non-finite component take no part, nor do rows without vec_id;
    vectors of different lengths are not compared. Scores beyond a long are cut to its range.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    usable = usable.select("vec_id", scaled.alias("v"), is_query.alias("asks"))
    blocks = stored(packed(usable.select("vec_id", "v"), VECTORS), "vectors")
    asked = packed(usable.where("asks").select("vec_id", "v").repartition("vec_id"), QUERIES).withColumnsRenamed({"ids": "q_ids", "data": "q_data"})

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                dim, q_ids, q, ids, x = (batch.column(c)[row].as_py() for c in ("dim", "q_ids", "q_data", "ids", "data"))
                q, x = (np.floor(np.frombuffer(b, np.float64)).reshape(-1, dim) for b in (q, x))
                best = best_of_block(np.frombuffer(q_ids, np.int64), q, np.frombuffer(ids, np.int64), x, k)
                if best:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*best)], names=["query_id", "vec_id", "score"])

    # Queries go to every lane and a block to one, so that blocks of one length spread over the tasks.
    lanes = max(1, blocks.count() // 4)
    blocks = blocks.withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes)))
    asked = asked.withColumn("lane", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long"))))
    found = blocks.join(asked, ["dim", "lane"]).select("dim", "q_ids", "q_data", "ids", "data").mapInArrow(meet, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def vector_search(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best matches of every vector whose id is divisible by 100 among all others."""
    return top_matches(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
