"""Hard negatives by exact products in a residue number system.

Scores are inner products of whole numbers.  Both matrices are reduced modulo a
few small primes, so that products of the remainders are exact in 32-bit
floats, and the signed scores are put together again by Chinese remaindering
(a digit for each prime).  As many primes are taken as the largest possible
score needs.

An anchor's positives are its best matches with the same label.  A row with
another label is a hard negative of a positive if its score lies within a
window that the positive's score sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstat.llm.blocks import matrix, meet, pairs, same_height
from wardstat.operators.materialize import materialize

#: The primes from 509 down to 257.  Remainders are at most 254 from 0, so DEPTH products of them stay below 2^24.
PRIMES = [x for x in range(509, 256, -2) if all(x % y for y in range(3, 23, 2))]
DEPTH = 256
#: Anchors that are scored at once, which bounds a task's memory.
ANCHORS = 128
#: Two vectors with norms below this have a score below 2^60.
NARROW = float(1 << 30)
_LOW, _HIGH = -(1 << 63), (1 << 63) - 1


def _remainders(values: np.ndarray, prime: int) -> np.ndarray:
    """Remainders between -prime / 2 and prime / 2."""
    found = np.fmod(values, prime)
    return (found - prime * np.rint(found / prime)).astype(np.float32)


def _product(one: np.ndarray, other: np.ndarray, bound: float) -> np.ndarray:
    """The exact products of columns, none of which is further than ``bound`` from 0."""
    total, modulus = np.zeros((one.shape[1], other.shape[1]), np.int64), 1
    for prime in PRIMES:
        left, right = _remainders(one, prime).T.copy(), _remainders(other, prime)
        rest = np.zeros(total.shape, np.int64)
        for start in range(0, len(one), DEPTH):
            rest += (left[:, start:start + DEPTH] @ right[start:start + DEPTH]).astype(np.int64)
        if modulus * prime >= 1 << 62:
            total = total.astype(object)
        digit = (rest - (total % prime).astype(np.int64)) * pow(modulus, -1, prime) % prime
        total = total + modulus * (digit.astype(object) if total.dtype == object else digit)
        modulus *= prime
        if modulus > 2 * bound + 1:
            break
    total = np.where(total > modulus // 2, total - modulus, total)
    return np.clip(total, _LOW, _HIGH).astype(np.int64) if total.dtype == object else total


def exact_scores(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Inner products of the whole-numbered columns of ``one`` and ``other``.

    A score beyond 64 bits counts as the nearest 64-bit number."""
    sizes = [np.sqrt((x ** 2).sum(axis=0)) for x in (one, other)]
    scores = np.zeros((one.shape[1], other.shape[1]), np.int64)
    for left in (sizes[0] < NARROW, sizes[0] >= NARROW):
        for right in (sizes[1] < NARROW, sizes[1] >= NARROW):
            if left.any() and right.any():
                bound = sizes[0][left].max() * sizes[1][right].max() * (1 + 1e-9) + 1
                scores[np.ix_(left, right)] = _product(one[:, left], other[:, right], float(bound))
    return scores


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, pa.Table, np.ndarray]]:
    """Each anchor with a block of rows and their scores."""
    for asked, rows in pairs(batches):
        anchors, columns = same_height(matrix(asked), matrix(rows))
        about = asked.drop_columns("vector").to_pylist()
        for start in range(0, len(about), ANCHORS):
            scores = exact_scores(anchors[:, start:start + ANCHORS], columns)
            yield from ((anchor, rows, found) for anchor, found in zip(about[start:], scores, strict=False))


def _best(keys: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller key."""
    if len(scores) > k:
        among = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        among = np.arange(len(scores))
    return among[np.lexsort((keys[among], ~scores[among]))][:k]


def _found(search: Callable[[dict, np.ndarray, np.ndarray, np.ndarray], Iterator[tuple]], names: list[str]):
    """``search`` for every anchor and block, its rows in batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple] = []
        for anchor, rows, scores in _scored(batches):
            kept += search(anchor, rows["key"].to_numpy(), rows["label"].to_numpy(), scores)
            if len(kept) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*kept, strict=True)], names)
                kept = []
        if kept:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*kept, strict=True)], names)

    return run


def _ranked(df: DataFrame, group: list[str], score: str, key: str, k: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc(score), key)
    return df.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Both tables are (key, vector, label) with whole components, as
    ``usable_vectors`` returns them with a scale.  An anchor's positives are the
    ``positives`` other rows of its label with the highest scores; of the rows
    of other labels, those from ``low`` to ``high`` per cent of the positive's
    score are its negatives, of which the ``negatives`` highest are returned.
    Ties go to the smaller key.  Anchors without positives, positives without
    negatives and empty tables have no rows."""
    def of_label(anchor, keys, labels, scores):
        same = np.flatnonzero((labels == anchor["label"]) & (keys != anchor["key"]))
        at = same[_best(keys[same], scores[same], positives)]
        return [(anchor["key"], *x) for x in zip(keys[at].tolist(), scores[at].tolist(), strict=True)]

    def in_window(anchor, keys, labels, scores):
        windows = [(x["id"], x["score"], -(-low * x["score"] // 100), high * x["score"] // 100) for x in anchor["positives"]]
        fitting = (labels != anchor["label"]) & (scores >= min(x[2] for x in windows)) & (scores <= max(x[3] for x in windows))
        at = np.flatnonzero(fitting)
        at = at[np.lexsort((keys[at], ~scores[at]))]
        falling = ~scores[at]
        for positive, score, least, most in windows:
            start, end = np.searchsorted(falling, ~np.int64(most)), np.searchsorted(falling, ~np.int64(least), "right")
            for i in at[start:min(end, start + negatives)].tolist():
                yield anchor["key"], positive, score, int(keys[i]), int(scores[i])

    pulled = meet(anchors, vectors).mapInArrow(
        _found(of_label, ["anchor_id", "positive_id", "score"]), "anchor_id long, positive_id long, score long")
    chosen = _ranked(pulled, ["anchor_id"], "score", "positive_id", positives) \
        .groupBy(F.col("anchor_id").alias("key")) \
        .agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), "score")).alias("positives"))
    asked = materialize(anchors.join(chosen, "key"), "anchors")
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    pushed = meet(asked, vectors).mapInArrow(_found(in_window, names), ", ".join(f"{x} long" for x in names))
    return _ranked(pushed, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives) \
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
