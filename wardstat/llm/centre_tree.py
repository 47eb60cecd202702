"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample: every node's vectors are split by
k-means until few are left.  Every row goes to the leaf whose centres are
nearest on the way down.  A query visits leaves best bin first: a priority
queue holds the branches seen so far, and the one whose centre has the highest
inner product with the query is opened next.

How many leaves a query visits isn't guessed: for a few queries the true
neighbours are found among all rows, and visits are widened until these
queries reach the wanted recall.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstat.llm.blocks import QUERIES, ROWS, matrix, meet, packed, pairs, same_height, usable_vectors
from wardstat.operators.materialize import materialize

#: Vectors that the tree is fitted on, about; branches of a node; sampled vectors in a leaf at most.
SAMPLE, BRANCHES, LEAF = 50_000, 8, 512
#: k-means passes at each node.
PASSES = 12
#: Rows in a run whose highest product stands for them, at most.
RUN = 32
#: Found rows that a task holds to merge them, at most; one row is some 24 bytes.
HELD = 1_000_000
#: Queries whose true neighbours set the number of visits, about, and the recall that they must reach.
CALIBRATION, RECALL = 300, 0.95


@dataclass
class Tree:
    """``centres`` of all nodes, the root first; the ``children`` of each, none for a leaf;
    the number of each leaf in ``leaves``, -1 for other nodes."""

    centres: np.ndarray
    children: list[np.ndarray]
    leaves: np.ndarray


def _split(points: np.ndarray) -> np.ndarray:
    """The branch of each point by k-means; the first centres are spread over the points' order along one axis."""
    axis = points @ (points[np.argmax(((points - points.mean(axis=0)) ** 2).sum(axis=1))] - points.mean(axis=0))
    centres = points[np.argsort(axis, kind="stable")[np.linspace(0, len(points) - 1, BRANCHES).astype(int)]]
    branch = np.zeros(len(points), np.int64)
    for _ in range(PASSES):
        branch = _nearest(points, centres)
        sizes = np.bincount(branch, minlength=len(centres))
        sums = (branch == np.arange(len(centres))[:, None]).astype(points.dtype) @ points
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return branch


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1)


def fit_tree(points: np.ndarray, leaf: int = LEAF) -> Tree:
    """Points that are all alike, or that k-means can't part, stay in one leaf."""
    centres, children, waiting = [points.mean(axis=0) if len(points) else np.zeros(points.shape[1])], [[]], [(0, points)]
    while waiting:
        node, own = waiting.pop()
        branch = _split(own) if len(own) > leaf else np.zeros(len(own), np.int64)
        parts = [own[branch == x] for x in np.unique(branch)]
        for part in parts if len(parts) > 1 else []:
            children[node].append(len(centres))
            waiting.append((len(centres), part))
            centres.append(part.mean(axis=0))
            children.append([])
    ends = np.array([not x for x in children])
    return Tree(np.array(centres), [np.array(x, np.int64) for x in children], np.where(ends, np.cumsum(ends) - 1, -1))


def leaf_of(tree: Tree, points: np.ndarray) -> np.ndarray:
    """The leaf of each point: at every node the branch with the nearest centre."""
    found, waiting = np.zeros(len(points), np.int64), [(0, np.arange(len(points)))]
    while waiting:
        node, rows = waiting.pop()
        branches = tree.children[node]
        if not len(branches):
            found[rows] = tree.leaves[node]
            continue
        branch = _nearest(points[rows], tree.centres[branches])
        waiting += [(child, rows[branch == i]) for i, child in enumerate(branches) if (branch == i).any()]
    return found


def best_bins(tree: Tree, query: np.ndarray, visits: int) -> list[int]:
    """The leaves that a query visits, in order: always the most promising branch seen so far."""
    near = tree.centres @ query
    queue, found = [(0.0, 0)], []
    while queue and len(found) < visits:
        node = heapq.heappop(queue)[1]
        if tree.leaves[node] >= 0:
            found.append(int(tree.leaves[node]))
        for child in tree.children[node]:
            heapq.heappush(queue, (-near[child], int(child)))
    return found


def _wide(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` components, cut or filled with 0."""
    found = matrix(pa.table({"vector": vectors})).T
    return np.pad(found[:, :width], ((0, 0), (0, max(0, width - found.shape[1]))))


def nearest_rows(asked: pa.Table, rows: pa.Table, k: int, extra: tuple[str, ...] = ()) -> pa.RecordBatch:
    """(query_id, vec_id, score, extra columns of the rows): the k best of a block for each query.

    Candidates come from one matrix product.  The rows are parted into runs, and
    the k best of the runs' highest products are products of k rows, so a row
    below all of these isn't among the k best.  The candidates' scores are added
    up anew in the same order for each, so equal vectors have equal scores."""
    one, other = same_height(matrix(asked), matrix(rows))
    query_keys, keys, asking, points = asked["key"].to_numpy(), rows["key"].to_numpy(), one.T.copy(), other.T.copy()
    slack = 1e-12 * np.sqrt((one ** 2).sum(axis=0)) * np.sqrt((other ** 2).sum(axis=0).max(initial=0))
    order = np.argsort(keys, kind="stable")
    own = order[np.minimum(np.searchsorted(keys, query_keys, sorter=order), len(keys) - 1)]
    runs = np.arange(0, len(keys), max(1, min(RUN, len(keys) // (4 * k))))
    found = []
    for start in range(0, len(query_keys), 128):
        products = asking[start:start + 128] @ other
        itself = np.flatnonzero(keys[own[start:start + 128]] == query_keys[start:start + 128])
        products[itself, own[start + itself]] = -np.inf
        highest = np.maximum.reduceat(products, runs, axis=1)
        least = np.partition(highest, -k, axis=1)[:, -k] if len(runs) > k else np.full(len(products), -np.inf)
        least = np.maximum(least - slack[start:start + 128], np.finfo(float).min)
        i, at = np.nonzero(products >= least[:, None])
        scores = (points[at] * asking[start + i]).sum(axis=1)
        best = np.lexsort((keys[at], -scores, i))
        best = best[np.arange(len(best)) - np.searchsorted(i, i) < k]
        found.append((query_keys[start + i[best]], at[best], scores[best]))
    ids, at, scores = (np.concatenate(x) for x in zip(*found, strict=True))
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(keys[at]), pa.array(scores), *(
        rows[x].combine_chunks().take(pa.array(at)) for x in extra)], ["query_id", "vec_id", "score", *extra])


def merged(found: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """(query_id, vec_id, score) without rows that aren't among the k best of their query in this task.

    If too many queries meet in a task to hold them all, it passes on what it has and begins anew."""
    held, size = [], 0
    for batch in found:
        held.append([x.to_numpy() for x in batch.columns])
        size += len(batch)
        if size > HELD:
            held = [_best_of_each(held, k)]
            size = len(held[0][0])
            if size > HELD // 2:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in held[0]], ["query_id", "vec_id", "score"])
                held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in _best_of_each(held, k)], ["query_id", "vec_id", "score"])


def _best_of_each(held: list[list[np.ndarray]], k: int) -> list[np.ndarray]:
    queries, keys, scores = (np.concatenate(x) for x in zip(*held, strict=True))
    order = np.lexsort((keys, -scores, queries))
    queries = queries[order]
    first = np.searchsorted(queries, queries)
    order = order[np.arange(len(order)) - first < k]
    return [np.concatenate(x)[order] for x in zip(*held, strict=True)]


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def calibrated_visits(tree: Tree, rows: DataFrame, queries: DataFrame, k: int, recall: float = RECALL) -> tuple[int, float]:
    """The fewest visits with which the queries find ``recall`` of their true k neighbours, and what they find.

    ``rows`` have their ``leaf``; the true neighbours are searched among all of them."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for asked, block in pairs(batches):
            yield nearest_rows(asked, block, k, ("leaf",))

    true = _ranked(meet(queries, rows).mapInArrow(search, "query_id long, vec_id long, score double, leaf long"), k) \
        .groupBy("query_id").agg(F.collect_list("leaf").alias("found")).withColumnRenamed("query_id", "key")
    table = queries.join(true, "key").select("vector", "found").toArrow()
    if not len(table):
        return 1, 1.0
    places = []
    for query, found in zip(_wide(table["vector"], tree.centres.shape[1]), table["found"].to_pylist(), strict=True):
        order = best_bins(tree, query, len(tree.leaves))
        place = dict(zip(order, range(1, len(order) + 1), strict=True))
        places += [place[x] for x in found]
    visits = int(np.sort(places)[math.ceil(recall * len(places)) - 1])
    return visits, float(np.mean(np.array(places) <= visits))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int, sample: int = SAMPLE, leaf: int = LEAF,
                       recall: float = RECALL) -> DataFrame:
    """(query_id, rank, vec_id, score, recall): per query about the k rows with the highest inner products.

    Both tables are (key, vector) as ``usable_vectors`` returns them.  Nearest
    first, ties to the smaller key, the query itself excluded; fewer rows where
    there are fewer candidates.  ``recall`` is what the calibrating queries
    reached.  Every row is in the index; only the tree's centres come from the
    sample.  Missing dimensions count as 0; an empty table gives no rows."""
    place = F.pmod(F.xxhash64("key", F.lit("tree")), F.lit(1 << 30)) / float(1 << 30)
    n_rows, n_queries = vectors.count(), queries.count()
    drawn = vectors.filter(place < sample / max(1, n_rows)).toArrow().sort_by("key")
    points = matrix(drawn).T if len(drawn) else np.zeros((0, 1))
    tree = fit_tree(points, leaf)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                leaves = leaf_of(tree, _wide(batch["vector"], tree.centres.shape[1]))
                yield pa.RecordBatch.from_arrays([batch["key"], batch["vector"], pa.array(leaves)], ["key", "vector", "leaf"])

    rows = materialize(vectors.select("key", "vector").mapInArrow(placed, "key long, vector array<double>, leaf long"), "leaves")
    asked = queries.select("key", "vector")
    visits, reached = calibrated_visits(tree, rows, asked.filter(place < CALIBRATION / max(1, n_queries)), k, recall)

    def visited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                bins = [best_bins(tree, x, visits) for x in _wide(batch["vector"], tree.centres.shape[1])]
                yield pa.RecordBatch.from_arrays([batch["key"], batch["vector"], pa.array(bins, pa.list_(pa.int64()))],
                                                 ["key", "vector", "leaves"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from merged((nearest_rows(one, other, k) for one, other in pairs(batches)), k)

    # A leaf's rows form blocks, and its queries groups, of bounded size: a large leaf is many tasks' work.
    sizes = F.broadcast(rows.groupBy("leaf").agg((F.ceil(F.count("*") / ROWS)).alias("_blocks")))
    blocks = packed(rows.join(sizes, "leaf").withColumn("block", F.pmod(F.xxhash64("key", F.lit("rows")), F.col("_blocks")))
                    .drop("_blocks"), ["leaf", "block"], "rows")
    groups = math.ceil(n_queries / QUERIES) or 1
    opened = asked.mapInArrow(visited, "key long, vector array<double>, leaves array<long>") \
        .select("key", "vector", F.explode("leaves").alias("leaf")).join(sizes, "leaf") \
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))).drop("_blocks") \
        .withColumn("group", F.pmod(F.xxhash64("key", F.lit("asked")), F.lit(groups)))
    met = packed(opened, ["leaf", "block", "group"], "asked").join(blocks, ["leaf", "block"]).select("asked", "rows")
    return _ranked(met.mapInArrow(search, "query_id long, vec_id long, score double"), k) \
        .select("query_id", "rank", "vec_id", "score", F.lit(reached).alias("recall"))


def neighbours_of_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty nearest of every twentieth embedding among all others."""
    embeddings = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    usable = usable_vectors(embeddings, "vec_id", "embedding").filter(F.exists("vector", lambda x: x != 0))
    vectors = materialize(usable, "vectors")
    return nearest_neighbours(vectors, vectors.filter(F.col("key") % 20 == 0), 20)
