"""Exact top-k search by inner product with columnar branch-and-bound.

Vectors are packed into blocks that store one dimension after another.  For a
query, scores add up over a few dimensions at a time; by Cauchy-Schwarz the
rest can add at most the product of the remaining norms.  Candidates whose
best case is below the k-th best worst case are dropped and the survivors
compacted before the next dimensions are read, so the result stays exact.

A stated query set meets all rows in blocks, whose sizes alone decide how much
memory a task needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstat.llm.blocks import matrix, meet, pairs, same_height, usable_vectors
from wardstat.operators.materialize import materialize

#: Dimensions that are read before candidates are compacted.
STEP = 16
#: Sums of whole numbers below this are exact in 64-bit floats.
EXACT = float(1 << 52)
_LOW, _HIGH = -(1 << 63), (1 << 63) - 1


def integer_vectors(df: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """(key, vector): each component x as floor(scale * x); see ``usable_vectors``."""
    return usable_vectors(df, key, vector, scale=scale)


def _remaining(columns: np.ndarray) -> np.ndarray:
    """Per step and column, the norm of the dimensions from that step on."""
    squares = np.cumsum(columns[::-1] ** 2, axis=0)[::-1]
    return np.sqrt(np.vstack([squares[::STEP], np.zeros(columns.shape[1])]))


def best_of_block(query: np.ndarray, query_rest: np.ndarray, columns: np.ndarray, rest: np.ndarray,
                  alive: np.ndarray, k: int, floor: float) -> tuple[np.ndarray, np.ndarray]:
    """Columns that may be among the k best, with exact scores.

    ``alive`` are the columns to look at; scores under ``floor`` never count."""
    scores = np.zeros(len(alive))
    for step, start in enumerate(range(0, len(query), STEP)):
        part = columns[start:start + STEP]
        scores += query[start:start + STEP] @ (part if len(alive) == columns.shape[1] else part[:, alive])
        slack = query_rest[step + 1] * rest[step + 1, alive] * (1 + 1e-9) + 1e-6
        if len(alive) > k:
            floor = max(floor, np.partition(scores - slack, -k)[-k])
        keep = scores + slack >= floor
        alive, scores = alive[keep], scores[keep]
    return alive, scores.astype(np.int64)


def wide_scores(query: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Exact products of whole numbers of any size; those beyond 64 bits count as the nearest 64-bit number."""
    whole = [[int(x) for x in column] for column in columns.T]
    asked = [int(x) for x in query]
    return np.array([min(max(sum(x * y for x, y in zip(asked, column, strict=True)), _LOW), _HIGH) for column in whole], np.int64)


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): per query the k rows of ``vectors`` with
    the highest inner products, ties to the smaller key, itself excluded.

    Both tables are (key, vector) as ``integer_vectors`` returns them; missing
    dimensions count as 0.  Queries without any candidate have no rows."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors: dict[int, float] = {}
        for asked, rows in pairs(batches):
            query_keys, keys = asked["key"].to_numpy(), rows["key"].to_numpy()
            asked_for, columns = same_height(matrix(asked), matrix(rows))
            query_rest, rest = _remaining(asked_for), _remaining(columns)
            found = []
            for i, key in enumerate(query_keys):
                other, wide = keys != key, query_rest[0, i] * rest[0] >= EXACT
                at, scores = best_of_block(asked_for[:, i], query_rest[:, i], columns, rest,
                                           np.flatnonzero(other & ~wide), k, floors.get(key, -np.inf))
                if wide.any():
                    more = np.flatnonzero(other & wide)
                    at = np.concatenate([at, more])
                    scores = np.concatenate([scores, wide_scores(asked_for[:, i], columns[:, more])])
                top = np.lexsort((keys[at], ~scores))[:k]
                if len(top) == k:
                    floors[key] = max(floors.get(key, -np.inf), float(scores[top[-1]]))
                found.append((np.full(len(top), key), keys[at][top], scores[top]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)],
                                             ["query_id", "vec_id", "score"])

    found = meet(queries, vectors).mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    embeddings = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    vectors = materialize(integer_vectors(embeddings, "vec_id", "embedding", 1024), "vectors")
    return top_k(vectors, vectors.filter(F.col("key") % 100 == 0), 10)
