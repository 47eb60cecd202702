"""K-Means with restarts, and silhouette scores, on Spark.

Lloyd iterations run for many fits at once.  A *fit* is one (k, restart)
pair; the centres of all fits (fits x k x d numbers) are shipped to the
tasks, so each iteration is one distributed aggregation over the points:
every task assigns its points to the nearest centre of every fit with NumPy
on Arrow batches and emits only per-(fit, cluster) partial sums, which are
combined by a small shuffle.  Only the centres travel to the driver, which
updates them - the same split as Spark MLlib's own K-Means.

Most points lie well inside their cluster and can't leave it while the centres
move a little.  So points are written with their nearest centre and how much
nearer it is than the next, and an iteration reads only those whose lead is
smaller than what the centres have moved since.  A fit that stands still takes
no part in later iterations.

Seeding is k-means||: a few rounds over all points pick candidates with a
probability that grows with their distance from those picked before, so the
number of candidates follows from k and the rounds.  Candidates are weighted
by the points nearest to them; every restart draws its seeds among them by
k-means++ and refines them locally, so the distributed iterations start near
a fixed point.

Silhouettes come in two forms.  With squared distances they follow from sums
per cluster, in one pass.  With plain Euclidean distances every scored point must
meet every other.  Scoring all points so costs the square of their number and
is kept for the job that asks for it; routine figures score a sample of each
cluster against all points, and come with their standard error.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstat.operators.materialize import write_stage

#: Rounds of k-means|| and the candidates expected from each, for one cluster.
ROUNDS, PER_CLUSTER = 5, 50
#: Iterations before points are placed with their leads, as centres move most at first, and between two placings.
UNPLACED, PLACED_FOR = 5, 10


@dataclass
class Fit:
    k: int
    restart: int
    centers: np.ndarray
    inertia: float
    sizes: np.ndarray
    iterations: int


def _literal(centers: list[np.ndarray]) -> Column:
    return F.array(*[F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in fit])
                     for fit in centers])


def _sq_dist(x: Column, c: Column) -> Column:
    return F.aggregate(F.zip_with(x, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                       lambda acc, v: acc + v)


def nearest(x: Column, centers: Column) -> Column:
    """Per fit: struct(j = index of the nearest centre (first on ties), d = its
    squared distance)."""
    def per_fit(cr):
        ds = F.transform(cr, lambda c: _sq_dist(x, c))
        return F.struct((F.array_position(ds, F.array_min(ds)) - 1).cast("int").alias("j"),
                        F.array_min(ds).alias("d"))
    return F.transform(centers, per_fit)


def _kmeanspp(cands: np.ndarray, weights: np.ndarray, k: int, rng: np.random.RandomState) -> np.ndarray:
    n = len(cands)
    first = rng.choice(n, p=weights / weights.sum())
    chosen = [cands[first]]
    d2 = ((cands - chosen[0]) ** 2).sum(axis=1)
    for _ in range(1, k):
        total = (weights * d2).sum()
        idx = rng.randint(n) if total <= 0 else rng.choice(n, p=weights * d2 / total)
        chosen.append(cands[idx])
        d2 = np.minimum(d2, ((cands - cands[idx]) ** 2).sum(axis=1))
    return np.array(chosen, dtype=float)


def _local_lloyd(cands: np.ndarray, weights: np.ndarray, centers: np.ndarray, max_iter: int = 100) -> np.ndarray:
    """Refine seeds on the weighted candidates before the distributed
    iterations, so those start near a fixed point."""
    c = centers.copy()
    xx = (cands * cands).sum(axis=1)
    for _ in range(max_iter):
        d = xx[:, None] + (c * c).sum(axis=1)[None, :] - 2.0 * (cands @ c.T)
        j = d.argmin(axis=1)
        new = c.copy()
        for jj in range(len(c)):
            m = j == jj
            if m.any():
                new[jj] = np.average(cands[m], axis=0, weights=weights[m])
        if np.array_equal(new, c):
            break
        c = new
    return c


def _candidates(points: DataFrame, k: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Candidates for seeds by k-means|| over all points, and how many points are nearest to each."""
    def near(cands: np.ndarray) -> DataFrame:
        def per_batch(batches):
            for pdf in batches:
                if not pdf.empty:
                    x = np.stack(pdf["_x"].to_numpy()).astype(float)
                    d = np.stack([((x - c) ** 2).sum(axis=1) for c in cands])
                    yield pd.DataFrame({"_id": pdf["_id"], "_x": pdf["_x"], "d": d.min(axis=0), "j": d.argmin(axis=0)})
        return points.select(F.col("_id").cast("string"), "_x").mapInPandas(
            per_batch, "_id string, _x array<double>, d double, j int")

    first = points.orderBy(F.xxhash64(F.col("_id"), F.lit(seed))).select("_x").first()
    if first is None:
        return np.zeros((0, 1)), np.zeros(0)
    cands = np.array([first["_x"]], dtype=float)
    for step in range(ROUNDS):
        total = near(cands).agg(F.sum("d")).first()[0]
        if not total:
            break
        place = F.pmod(F.xxhash64("_id", F.lit(seed), F.lit(step)), F.lit(1 << 30)) / float(1 << 30)
        picked = near(cands).where(place < F.col("d") * (k * PER_CLUSTER / total)).select("_id", "_x").collect()
        if picked:
            cands = np.vstack([cands, [r["_x"] for r in sorted(picked)]])
    weights = np.zeros(len(cands))
    for row in near(cands).groupBy("j").count().collect():
        weights[row["j"]] = row["count"]
    return cands[weights > 0], weights[weights > 0]


def _distances(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distances of all rows to all centres, in the dot-product form."""
    return np.maximum((x * x).sum(axis=1)[:, None] + (centers * centers).sum(axis=1) - 2.0 * (x @ centers.T), 0.0)


def _sums(clusters: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    return (clusters == np.arange(k)[:, None]).astype(float) @ rows


def _placed(points: DataFrame, centers: list[np.ndarray]) -> DataFrame:
    """Each point with its nearest centre of every fit, and that centre's lead
    over the next, less what rounding may have added."""
    def per_batch(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["_x"].to_numpy()).astype(float)
            reach = np.sqrt((x * x).sum(axis=1))
            near, lead = np.zeros((len(x), len(centers)), np.int32), np.full((len(x), len(centers)), np.inf)
            for f, c in enumerate(centers):
                d = _distances(x, c)
                near[:, f] = d.argmin(axis=1)
                if len(c) > 1:
                    first = np.partition(np.sqrt(d), 1, axis=1)
                    lead[:, f] = first[:, 1] - first[:, 0] - 1e-6 * (reach + np.sqrt((c * c).sum(axis=1)).max())
            yield pd.DataFrame({"_x": pdf["_x"], "_near": list(near), "_lead": list(lead)})

    return points.select("_x").mapInPandas(per_batch, "_x array<double>, _near array<int>, _lead array<double>")


def _changes(placed: DataFrame, fits: list[tuple[int, np.ndarray, np.ndarray | None, float]], dim: int) -> DataFrame:
    """Per (fit, cluster): how its points, their coordinate sums and squared
    lengths differ from those it was placed with, and how many points had
    another cluster with the centres before.

    A fit is (its place in the points' arrays, centres, centres before, the
    largest lead that its centres can have made up for).  With an infinite one
    the whole sums are returned instead of differences, and ``_x`` is enough."""
    whole = any(np.isinf(most) for *_, most in fits)

    def per_batch(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["_x"].to_numpy()).astype(float)
            x = np.column_stack([np.ones(len(x)), x, (x * x).sum(axis=1)])
            if not whole:
                near, lead = np.stack(pdf["_near"].to_numpy()), np.stack(pdf["_lead"].to_numpy())
            out = []
            for f, c, before, most in fits:
                own = x if whole else x[lead[:, f] <= most]
                now = _distances(own[:, 1:-1], c).argmin(axis=1)
                moved = np.ones(len(own), bool) if before is None else _distances(own[:, 1:-1], before).argmin(axis=1) != now
                sums = _sums(now, own, len(c))
                if not whole:
                    sums -= _sums(near[lead[:, f] <= most, f], own, len(c))
                moves = np.bincount(now[moved], minlength=len(c))
                out.append(np.column_stack([np.full(len(c), f), np.arange(len(c)), moves, sums])[(moves > 0) | sums.any(axis=1)])
            yield pd.DataFrame(np.concatenate(out), columns=names)

    names = ["f", "j", "moved", "n", *(f"s{i}" for i in range(dim + 1))]
    if whole:
        placed = placed.select("_x")
    else:
        # Written out for each fit, so that Spark drops the other points before they reach Python.
        placed = placed.where(reduce(or_, (F.col("_lead")[f] <= most for f, _, _, most in fits)))
    return placed.mapInPandas(per_batch, ", ".join(f"{x} double" for x in names)) \
        .groupBy("f", "j").agg(*(F.sum(x).alias(x) for x in names[2:]))


def _shift(one: np.ndarray, other: np.ndarray) -> float:
    return float(np.sqrt(((one - other) ** 2).sum(axis=1)).max())


def lloyd(points: DataFrame, seeds: list[tuple[int, int, np.ndarray]], max_iter: int = 300) -> list[Fit]:
    """Run Lloyd iterations for all seeded fits together.

    ``points`` has ``_x`` (array<double>); ``seeds`` lists (k, restart,
    initial centres).  Each iteration is one distributed aggregation.  A fit
    ends when none of its points changes its cluster; not getting there within
    ``max_iter`` passes is an error.  Squared distances use the dot-product
    form; ties go to the lower centre index.
    """
    centers = [s[2].astype(float).copy() for s in seeds]
    dim = centers[0].shape[1]
    before: list[np.ndarray | None] = [None] * len(seeds)
    done: dict[int, Fit] = {}
    placed, drop = points, None
    for step in range(max_iter):
        running = [i for i in range(len(seeds)) if i not in done]
        placing = step >= UNPLACED and (step - UNPLACED) % PLACED_FOR == 0
        whole = step < UNPLACED or placing
        if whole:
            order, at = running, list(centers)
            base = [np.zeros((len(c), dim + 2)) for c in centers]
        if placing:
            if drop:
                drop()
            placed, drop = write_stage(_placed(points, [centers[i] for i in order]), "placed")
        # Two centres may each have moved this far, one away from the point and one towards it.
        fits = [(order.index(i), centers[i], before[i], np.inf if whole else
                 2.0 * max(_shift(centers[i], at[i]), _shift(before[i], at[i]))) for i in running]
        sums, moved = [x.copy() for x in base], [0] * len(seeds)
        for r in _changes(placed, fits, dim).collect():
            i = order[int(r["f"])]
            sums[i][int(r["j"])] += r[3:]
            moved[i] += r["moved"]
        if whole:
            base = sums
        for i in running:
            n = sums[i][:, 0]
            means = sums[i][:, 1:-1] / np.maximum(n, 1)[:, None]
            before[i], centers[i] = centers[i], np.where(n[:, None] > 0, means, centers[i])
            if not moved[i]:
                inertia = max(0.0, float((sums[i][:, -1] - n * (means * means).sum(axis=1)).sum()))
                done[i] = Fit(seeds[i][0], seeds[i][1], centers[i], inertia, n, step + 1)
        if len(done) == len(seeds):
            if drop:
                drop()
            return [done[i] for i in range(len(seeds))]
    raise RuntimeError(f"points still change clusters after {max_iter} passes")


def fit_many(points: DataFrame, ks: list[int], restarts: int, seed: int = 42,
             max_iter: int = 300) -> dict[int, Fit]:
    """Best fit (lowest inertia with no empty cluster) for each k."""
    cands, weights = _candidates(points, max(ks), seed)
    n = len(cands)
    seeds = []
    for k in ks:
        if k > n:
            continue
        for r in range(restarts):
            rng = np.random.RandomState(seed + 1000 * k + r)
            seeds.append((k, r, _local_lloyd(cands, weights, _kmeanspp(cands, weights, k, rng))))
    if not seeds:
        return {}
    fits = lloyd(points, seeds, max_iter=max_iter)
    best: dict[int, Fit] = {}
    for fit in fits:
        if (fit.sizes > 0).all() and (fit.k not in best or fit.inertia < best[fit.k].inertia):
            best[fit.k] = fit
    return best


def assign(points: DataFrame, fit: Fit) -> Column:
    """Column with the index of the nearest centre of ``fit`` for ``_x``."""
    return nearest(F.col("_x"), _literal([fit.centers]))[0]["j"]


# --------------------------------------------------------------------------
# Silhouette


def squared_silhouette(points: DataFrame, label: Column) -> float:
    """Mean silhouette with squared Euclidean distances, which needs only sums
    per cluster and so one pass over the points.  Needs two clusters at least."""
    rows = points.select(array_to_vector("_x").alias("features"), label.cast("double").alias("prediction"))
    return ClusteringEvaluator(metricName="silhouette", distanceMeasure="squaredEuclidean").evaluate(rows)


def point_silhouettes(points: DataFrame, scored: DataFrame, labels: int, chunk_size: int = 4096) -> DataFrame:
    """(id, l, own, score): Euclidean silhouettes for each of ``labels`` labellings.

    ``points`` holds ``_x`` and ``_labels`` (array<int>) for every point;
    ``scored`` holds the same columns and ``_id`` for the points to score (all
    of them, or a sample); ``own`` is a point's cluster in labelling ``l``.

    Both sides are dealt into blocks of about ``chunk_size`` points, and every
    two blocks meet in a task that returns sums per scored point and cluster.
    """
    blocks = [max(1, -(-df.count() // chunk_size)) for df in (scored, points)]

    def dealt(df: DataFrame, own: str, other: str, n_own: int, n_other: int) -> DataFrame:
        # Of the same type as the numbers of the other side, else equal blocks go to different tasks.
        return df.withColumn(own, F.pmod(F.xxhash64("_x"), F.lit(n_own)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))

    # Columns of their own, as the scored points may come from the same table.
    left = dealt(scored.select(*(F.col(x).alias(x) for x in ("_id", "_x", "_labels"))), "q", "p", *blocks)
    right = dealt(points.select("_x", "_labels"), "p", "q", *reversed(blocks))

    def meet(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"id": [], "l": [], "own": [], "c": [], "s": [], "n": []}, dtype=object)]
        if len(a) and len(b):
            q, x = np.stack(a["_x"].to_numpy()), np.stack(b["_x"].to_numpy())
            sq = (q * q).sum(axis=1)[:, None] + (x * x).sum(axis=1)[None, :] - 2.0 * (q @ x.T)
            d = np.sqrt(np.maximum(sq, 0.0))
            own, lab = np.stack(a["_labels"].to_numpy()), np.stack(b["_labels"].to_numpy())
            for li in range(labels):
                for c in np.unique(lab[:, li]):
                    mask = lab[:, li] == c
                    out.append(pd.DataFrame({"id": a["_id"].astype(str), "l": li, "own": own[:, li], "c": c,
                                             "s": d[:, mask].sum(axis=1), "n": int(mask.sum())}))
        return pd.concat(out[1:] or out, ignore_index=True)

    sums = left.groupBy("q", "p").cogroup(right.groupBy("q", "p")).applyInPandas(
        meet, "id string, l int, own int, c int, s double, n long")
    sums = sums.groupBy("id", "l", "own", "c").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    inside = F.col("c") == F.col("own")
    per_point = sums.groupBy("id", "l", "own").agg(
        F.max(F.when(inside & (F.col("n") > 1), F.col("s") / (F.col("n") - 1))).alias("a"),
        F.min(F.when(~inside, F.col("s") / F.col("n"))).alias("b"))
    a, b = F.col("a"), F.col("b")
    score = F.when(F.greatest(a, b) > 0, (b - a) / F.greatest(a, b))
    score = F.when(a.isNull() | b.isNull(), F.lit(0.0)).otherwise(F.coalesce(score, F.lit(0.0)))
    return per_point.select("id", "l", "own", score.alias("score"))


def silhouette_scores(points: DataFrame, labels: int, chunk_size: int = 4096) -> list[float | None]:
    """The exact mean silhouette of each labelling; None without points."""
    means = point_silhouettes(points, points, labels, chunk_size).groupBy("l").agg(F.avg("score")).collect()
    return [dict(map(tuple, means)).get(i) for i in range(labels)]


@dataclass
class Estimate:
    value: float | None
    error: float | None
    scored: int


def sampled_silhouettes(points: DataFrame, labels: int, per_cluster: int = 200, seed: int = 42) -> list[Estimate]:
    """The mean silhouette of each labelling with its standard error.

    Of every cluster the ``per_cluster`` points (two at least) with the smallest
    hashes are scored against all points, and clusters count by their size.
    Clusters that are scored whole add no error, so small tables have exact
    values.  ``points`` as in ``point_silhouettes``, with ``_id``."""
    strata = points.select(F.col("_id").cast("string").alias("id"), F.posexplode("_labels").alias("l", "own"))
    first = F.row_number().over(Window.partitionBy("l", "own").orderBy(F.xxhash64("id", F.lit(seed)), "id"))
    drawn = strata.withColumn("_place", first).where(F.col("_place") <= max(2, per_cluster)).drop("_place")
    scored = points.join(drawn.select(F.col("id").alias("_id")).distinct(), "_id")
    found = point_silhouettes(points, scored, labels).join(drawn, ["id", "l", "own"]).groupBy("l", "own").agg(
        F.avg("score").alias("mean"), F.coalesce(F.var_samp("score"), F.lit(0.0)).alias("spread"), F.count("*").alias("m"))
    rows = found.join(strata.groupBy("l", "own").agg(F.count("*").alias("n")), ["l", "own"]).orderBy("l", "own").collect()
    estimates = []
    for i in range(labels):
        own = [r for r in rows if r["l"] == i]
        total = sum(r["n"] for r in own)
        value = sum(r["n"] / total * r["mean"] for r in own)
        error = sum((r["n"] / total) ** 2 * r["spread"] / r["m"] * (1 - r["m"] / r["n"]) for r in own) ** 0.5
        estimates.append(Estimate(value, error, sum(r["m"] for r in own)) if own else Estimate(None, None, 0))
    return estimates
