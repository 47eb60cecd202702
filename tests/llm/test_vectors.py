"""Vector searches against brute force over small rows made up for the test."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wardstat.llm import blocks, centre_tree
from wardstat.llm.blocks import usable_vectors
from wardstat.llm.centre_tree import best_bins, fit_tree, leaf_of, nearest_neighbours
from wardstat.llm.negatives import exact_scores, hard_negatives
from wardstat.llm.topk import top_k

NAN, INF = float("nan"), float("inf")
UNUSABLE = [(1000, None, 1), (1001, [None] * 6, 1), (1002, [NAN] * 6, 1), (1003, [INF] * 6, 1), (None, [1.0] * 6, 1)]


def frame(spark, values, labels=None):
    labels = labels or [i % 3 for i in range(len(values))]
    rows = [(i, [float(x) for x in v], y) for i, (v, y) in enumerate(zip(values, labels, strict=True))]
    return spark.createDataFrame(rows + UNUSABLE, "vec_id long, embedding array<double>, label int") \
        .withColumn("rows", F.lit("extra"))


def products(values, scale):
    whole = [[int(np.floor(scale * x)) for x in v] for v in values]
    return [[min(max(sum(x * y for x, y in zip(a, b, strict=True)), -2**63), 2**63 - 1) for b in whole] for a in whole]


@pytest.fixture()
def tiny_blocks(monkeypatch):
    for module in (blocks, centre_tree):
        monkeypatch.setattr(module, "ROWS", 40)
        monkeypatch.setattr(module, "QUERIES", 7)


def made_up(large):
    values = np.round(np.random.default_rng(4).normal(size=(300, 6)), 1)
    values[50:60] = values[49]
    if large:
        values[7, 2], values[20, 2], values[31] = 20_000.0, -3e9, 3e30
    return values


@pytest.mark.parametrize("large", [False, True])
def test_top_k_over_many_blocks(spark, tiny_blocks, large):
    values = made_up(large)
    scores, wanted = products(values, 1024), []
    for query in range(0, 300, 10):
        best = sorted((i for i in range(300) if i != query), key=lambda i: (-scores[query][i], i))[:10]
        wanted += [(query, rank, i, scores[query][i]) for rank, i in enumerate(best, 1)]
    vectors = usable_vectors(frame(spark, values), "vec_id", "embedding", scale=1024)
    assert sorted(map(tuple, top_k(vectors, vectors.filter("key % 10 = 0"), 10).collect())) == wanted


@pytest.mark.parametrize("large", [False, True])
def test_hard_negatives_over_many_blocks(spark, tiny_blocks, large):
    values = made_up(large)
    labels = [None if i == 12 else i % 3 for i in range(300)]
    scores, wanted = products(values, 256), []
    for anchor in range(0, 300, 10):
        own = scores[anchor]
        ranked = sorted((i for i in range(300) if i not in (12, anchor)), key=lambda i: (-own[i], i))
        for positive in [i for i in ranked if labels[i] == labels[anchor]][:5]:
            fitting = [i for i in ranked if labels[i] != labels[anchor] and 30 * own[positive] <= 100 * own[i] <= 90 * own[positive]]
            wanted += [(anchor, positive, rank, i, own[positive], own[i]) for rank, i in enumerate(fitting[:10], 1)]
    vectors = usable_vectors(frame(spark, values, labels), "vec_id", "embedding", "label", scale=256)
    found = hard_negatives(vectors, vectors.filter("key % 10 = 0"))
    assert sorted(map(tuple, found.collect())) == sorted(wanted)
    assert hard_negatives(vectors.limit(0), vectors.limit(0)).count() == 0


def test_residues_give_exact_scores():
    draw = np.random.default_rng(5)
    one, other = (draw.integers(-2**24, 2**24, size=(600, n)).astype(float) for n in (5, 9))
    assert (exact_scores(one, other) == one.astype(np.int64).T @ other.astype(np.int64)).all()


def test_tree_finds_neighbours(spark, tiny_blocks):
    values = np.random.default_rng(6).normal(size=(600, 6))
    values[100:300] = values[100] + values[100:300] / 100
    values[300:340] = values[300]
    values[3] = 0
    vectors = usable_vectors(frame(spark, values), "vec_id", "embedding")
    found = nearest_neighbours(vectors, vectors.filter("key % 5 = 0"), 8, leaf=20).collect()
    hits = 0
    for query in range(0, 600, 5):
        own = [x for x in found if x["query_id"] == query]
        assert [x["rank"] for x in sorted(own, key=lambda x: (-x["score"], x["vec_id"]))] == list(range(1, 9))
        scores = values @ values[query]
        assert [x["score"] for x in own] == pytest.approx([scores[x["vec_id"]] for x in own], abs=1e-12)
        best = sorted((i for i in range(600) if i != query), key=lambda i: (-round(scores[i], 12), i))[:8]
        hits += len({x["vec_id"] for x in own} & set(best))
    assert hits / (120 * 8) >= 0.9
    few = vectors.filter("key < 3")
    assert nearest_neighbours(few, few, 8).count() == 6
    assert nearest_neighbours(few.limit(0), few.limit(0), 8).count() == 0


def test_tasks_pass_on_the_best_of_each_query(monkeypatch):
    draw = np.random.default_rng(8)
    rows = [(int(q), i, float(s)) for i, (q, s) in enumerate(zip(draw.integers(0, 9, 500), draw.integers(0, 40, 500), strict=True))]
    batches = [pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows[i:i + 30], strict=True)], ["query_id", "vec_id", "score"])
               for i in range(0, 500, 30)]

    def best(found):
        return {q: sorted((x[1:] for x in found if x[0] == q), key=lambda x: (-x[1], x[0]))[:4] for q in range(9)}

    for held in (10, 60, 10**6):
        monkeypatch.setattr(centre_tree, "HELD", held)
        found = [tuple(x.values()) for batch in centre_tree.merged(iter(batches), 4) for x in batch.to_pylist()]
        assert best(found) == best(rows) and (held < 10**6 or len(found) == 36)


def test_best_bins_come_in_order_and_once():
    points = np.random.default_rng(7).normal(size=(500, 4))
    tree = fit_tree(points, 10)
    order = best_bins(tree, points[0], 10**6)
    assert sorted(order) == list(range(tree.leaves.max() + 1))
    assert best_bins(tree, points[0], 5) == order[:5]
    assert set(leaf_of(tree, points)) == set(order)
    assert len(fit_tree(np.ones((100, 4)), 10).children) == 1
