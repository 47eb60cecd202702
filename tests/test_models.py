"""Clustering, silhouettes, histograms and trend edge cases."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardstat import jobs
from wardstat.operators import clustering
from wardstat.operators.stats import equal_width_histogram
from wardstat.plans import models
from wardstat.sources.landed import Landed


def _points(spark, arr):
    rows = [(f"{i:05d}", [float(v) for v in x]) for i, x in enumerate(arr)]
    return spark.createDataFrame(rows, "_id string, _x array<double>")


def test_planted_clusters_are_recovered(spark):
    rng = np.random.RandomState(7)
    centers = np.array([[0, 0], [10, 0], [0, 10], [10, 10]], dtype=float)
    arr = np.vstack([c + rng.normal(scale=0.5, size=(30, 2)) for c in centers])
    pts = _points(spark, arr)
    fit = clustering.fit_many(pts, [4], restarts=5, seed=42)[4]
    found = sorted(map(tuple, np.round(fit.centers).astype(int)))
    assert found == [(0, 0), (0, 10), (10, 0), (10, 10)]
    assert sorted(fit.sizes.tolist()) == [30, 30, 30, 30]


def _brute_silhouette(x, labels, power=1):
    n = len(x)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)) ** power
    s = []
    for i in range(n):
        own = labels == labels[i]
        if own.sum() <= 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        s.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(s))


def test_silhouette_matches_brute_force(spark):
    rng = np.random.RandomState(3)
    arr = rng.normal(size=(40, 3))
    labels = (np.arange(40) % 3).astype(int)
    labels[0] = 3  # a singleton cluster scores 0
    pts = _points(spark, arr).withColumn(
        "_labels", F.array(F.element_at(F.array(*[F.lit(int(v)) for v in labels]),
                                        (F.col("_id").cast("int") + 1))))
    [value] = clustering.silhouette_scores(pts, 1, chunk_size=16)
    assert math.isclose(value, _brute_silhouette(arr, labels), rel_tol=1e-9)
    [sampled] = clustering.sampled_silhouettes(pts, 1)
    assert math.isclose(sampled.value, value, rel_tol=1e-9) and sampled.error == 0 and sampled.scored == 40
    squared = clustering.squared_silhouette(pts, F.col("_labels")[0])
    assert math.isclose(squared, _brute_silhouette(arr, labels, power=2), rel_tol=1e-9)


def test_silhouettes_meet_across_partitions(spark):
    rng = np.random.RandomState(5)
    arr, labels = rng.normal(size=(60, 2)), np.arange(60) % 2
    copies, own = np.repeat([[0.0, 0.0], [3.0, 1.0]], 20, axis=0), np.repeat([0, 1], 20)  # These leave blocks empty.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for x, y in ((arr, labels), (copies, own)):
            pts = spark.createDataFrame([(str(i), a.tolist(), [int(b)]) for i, (a, b) in enumerate(zip(x, y, strict=True))],
                                        "_id string, _x array<double>, _labels array<int>")
            [value] = clustering.silhouette_scores(pts, 1, chunk_size=8)
            assert math.isclose(value, _brute_silhouette(x, y), rel_tol=1e-8)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_sampled_silhouettes_are_within_their_error(spark):
    rng = np.random.RandomState(5)
    arr = np.vstack([rng.normal(size=(300, 2)), rng.normal(size=(100, 2)) + 2, [[9.0, 9.0]]])
    labels = np.stack([np.repeat([0, 1, 2], [300, 100, 1]), (arr[:, 0] > 1).astype(int)])
    rows = [(f"{i:05d}", [float(v) for v in x], [int(v) for v in labels[:, i]]) for i, x in enumerate(arr)]
    pts = spark.createDataFrame(rows, "_id string, _x array<double>, _labels array<int>")
    for own, found in zip(labels, clustering.sampled_silhouettes(pts, 2, per_cluster=40), strict=True):
        assert found.scored == sum(min(40, n) for n in np.bincount(own))
        assert 0 < found.error < 0.1
        assert abs(found.value - _brute_silhouette(arr, own)) < 4 * found.error
    none = clustering.sampled_silhouettes(pts.limit(0), 1)
    assert none == [clustering.Estimate(None, None, 0)] and clustering.silhouette_scores(pts.limit(0), 1) == [None]


def _plain_lloyd(x, centers):
    before = None
    while True:
        labels = ((x[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
        if before is not None and (labels == before).all():
            return centers, ((x - centers[labels]) ** 2).sum(), np.bincount(labels, minlength=len(centers))
        before = labels
        centers = np.array([x[labels == j].mean(axis=0) if (labels == j).any() else c for j, c in enumerate(centers)])


def test_skipping_points_by_their_lead_changes_no_cluster(spark, monkeypatch):
    """Poor seeds, so that fits take many passes and end at different ones; one centre stays without points."""
    monkeypatch.setattr(clustering, "UNPLACED", 1)
    monkeypatch.setattr(clustering, "PLACED_FOR", 4)
    rng = np.random.RandomState(11)
    x = np.vstack([rng.normal(size=(150, 2)) + c for c in ([0, 0], [3, 0], [0, 3])] + [np.zeros((20, 2))])
    seeds = [(k, r, x[rng.choice(150, k, replace=False)]) for k, r in ((1, 0), (3, 0), (3, 1), (6, 0))]
    seeds.append((2, 0, np.array([[0.0, 0.0], [500.0, 500.0]])))
    fits = clustering.lloyd(_points(spark, x), seeds)
    assert len({fit.iterations for fit in fits}) > 2 and max(fit.iterations for fit in fits) > 6
    for fit, (k, restart, start) in zip(fits, seeds, strict=True):
        centers, inertia, sizes = _plain_lloyd(x, start)
        assert (fit.k, fit.restart) == (k, restart)
        assert np.allclose(fit.centers, centers) and math.isclose(fit.inertia, inertia, rel_tol=1e-9)
        assert fit.sizes.tolist() == sizes.tolist()
    with pytest.raises(RuntimeError):
        clustering.lloyd(_points(spark, x), seeds, max_iter=2)


def test_cluster_reports_on_made_rows(spark):
    """Three units in two profiles, with a missing occupancy; figures worked out by hand."""
    rows = [("A", "p", 10.0, 80.0, 900), ("B", "p", 20.1, None, 90_000), ("C", "q", 30.0, 50.0, 9_000)]
    clusters = spark.createDataFrame(rows, "codigo string, perfil_cluster string, leitos_sus_10k_hab double, "
                                           "ocupacao_estimada_pct double, internacoes_12m bigint")
    got = [tuple(r) for r in models.cluster_summary(clusters).orderBy("ordem").collect()]
    assert got == [(1, "p", 2, 80.0, 15.1, 90_900), (2, "q", 1, 50.0, 30.0, 9_000)]
    got = {r.codigo: r for r in models.cluster_scatter(clusters).collect()}
    assert [(got[x].peso, got[x].tamanho_perfil) for x in "ABC"] == [(12.0, 2), (320.0, 2), (100.0, 1)]
    assert got["B"].y is None and got["C"].x == 30.0
    assert {(round(r.x_max, 6), r.y_max) for r in got.values()} == {(round(20.1 + 0.94 * 9.9, 6), 120.0)}


def test_k_sweep_has_both_silhouettes(spark, sf0001):
    got = jobs.cluster_k_sweep(spark, sf0001).collect()
    assert [r.k for r in got if r.escolhido] == [4]
    for r in got:
        assert -1 <= r.silhouette <= r.silhouette_quadratica <= 1 and r.erro_padrao == 0


def test_cluster_units_fixed_point(spark, sf001):
    landed = Landed(spark, sf001)
    eligible = jobs.eligible_of(landed)
    model = models.fit_clusters(eligible)
    z = models.standardized_features(eligible).toPandas().set_index("codigo")
    cl = model.clusters.toPandas().set_index("codigo")
    assert len(cl) == len(z) and set(cl["cluster"]) == {0, 1, 2, 3}
    feats = [c for c in z.columns if c.startswith("z_")]
    means = z.join(cl["cluster"]).groupby("cluster")[feats].mean()
    for code, row in z.iterrows():
        dist = ((means.values - row[feats].values.astype(float)) ** 2).sum(axis=1)
        assert int(np.argmin(dist)) == cl.loc[code, "cluster"]
    occ = cl.groupby("cluster")["ocupacao_estimada_pct"].mean().sort_index().tolist()
    assert occ == sorted(occ, reverse=True)
    assert cl.groupby("cluster")["perfil_cluster"].nunique().max() == 1
    assert cl["perfil_cluster"].nunique() == 4


def test_histogram_matches_numpy(spark, sf001):
    ind = jobs.indicators_of(Landed(spark, sf001)).toPandas()
    rows = ind[(ind.leitos_sus > 0) & (ind.internacoes_12m > 0)]
    got = jobs.occupancy_histogram(spark, sf001).toPandas()
    vals = rows["ocupacao_estimada_pct"].dropna().clip(0, 200).to_numpy()
    counts, edges = np.histogram(vals, bins=45, range=(vals.min(), vals.max()))
    assert got["unidades"].tolist() == counts.tolist()
    assert np.allclose(got["inicio"], edges[:-1]) and np.allclose(got["fim"], edges[1:])
    assert got["bin"].tolist() == list(range(1, 46))


def test_histogram_single_value_and_empty(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (None,)], "v double")
    got = equal_width_histogram(df, "v", 0, 30, 4).collect()
    assert [(r.inicio, r.fim, r.unidades) for r in got] == [(4.5, 4.75, 0), (4.75, 5.0, 0), (5.0, 5.25, 2),
                                                           (5.25, 5.5, 0)]
    empty = spark.createDataFrame([(None,)], "v double")
    assert equal_width_histogram(empty, "v", 0, 30, 4).count() == 0


def test_trend_edges(spark):
    """Constant series has R2 0; 5 points or 599 admissions do not qualify;
    a monthly growth exactly on a class edge takes the lower class."""
    rows = []
    for m in range(6):
        rows.append(("A", f"2025-{m + 1:02d}", 100))          # constant: qualifies
        rows.append(("C", f"2025-{m + 1:02d}", 100 if m < 5 else 99))  # 599 total
    rows += [("B", f"2025-{m + 1:02d}", 200) for m in range(5)]  # 5 points
    fact = spark.createDataFrame(rows, "codigo string, periodo string, internacoes bigint")
    ind = spark.createDataFrame([("A", "a", 1, 600, 1.0, "Adequado")],
                                "codigo string, municipio string, populacao bigint, internacoes_12m bigint, "
                                "ocupacao_estimada_pct double, alerta_capacidade string")
    got = {r.codigo: r for r in models.unit_trends(fact, ind).collect()}
    assert set(got) == {"A"}
    assert got["A"].r2 == 0.0 and got["A"].inclinacao_mes == 0.0 and got["A"].classificacao == "Estavel"


@pytest.mark.parametrize("pct,label", [(-1.0, "Queda forte"), (-0.25, "Queda"), (0.25, "Estavel"),
                                       (1.0, "Alta"), (1.01, "Alta forte")])
def test_trend_class_bins(spark, pct, label):
    p = models.TrendParams()
    e = p.edges
    cls = next((p.labels[i] for i, edge in enumerate(e) if pct <= edge), p.labels[-1])
    assert cls == label


def test_tabulations_fill_zero_cells(spark):
    from wardstat.plans.tabulation import tabulate_chapters, tabulate_measure

    dim = spark.createDataFrame([("A",), ("B",)], "codigo string")
    fact = spark.createDataFrame([("A", "2025-01", 5, 1.0), ("A", "2025-02", 7, 2.0), ("C", "2025-02", 1, 1.0)],
                                 "codigo string, periodo string, internacoes bigint, valor_total double")
    got = sorted(tuple(r) for r in tabulate_measure(fact, dim, n=1).collect())
    assert got == [("A", "2025-02", 7.0), ("B", "2025-02", 0.0)]
    got = sorted(tuple(r) for r in tabulate_measure(fact, dim, "valor_total", periods=["2025-01"]).collect())
    assert got == [("A", "2025-01", 1.0), ("B", "2025-01", 0.0)]
    cats = spark.createDataFrame([("A", "Cap 01", 3), ("B", "Cap 02", 4)], "codigo string, codigo_capitulo string, "
                                 "internacoes bigint")
    got = sorted(tuple(r) for r in tabulate_chapters(cats, dim, ["Cap 02"]).collect())
    assert got == [("A", "Cap 02", 0), ("B", "Cap 02", 4)]


def test_facility_mix_and_regional_occupancy_brute_force(spark, sf001):
    import calendar

    import pandas as pd

    landed = Landed(spark, sf001)
    fac = jobs.facilities_of(landed).toPandas()
    fac = fac[fac.codigo.notna()]
    got = jobs.facility_type_mix(spark, sf001).toPandas()
    assert got.estabelecimentos.sum() == len(fac)
    assert got.groupby("codigo").participacao.sum().round(9).eq(1.0).all()
    fact = jobs.fact_of(landed).toPandas()
    dim = jobs.dimension_of(landed).toPandas()
    dim = dim[dim.regiao_intermediaria.notna()]
    beds = dim.groupby("regiao_intermediaria").leitos_sus.sum()
    m = fact.merge(dim[["codigo", "regiao_intermediaria"]], on="codigo")
    m["pd"] = m.internacoes * m.media_permanencia.astype(float)
    agg = m.groupby(["regiao_intermediaria", "periodo"]).agg(n=("codigo", "size"), pd=("pd", "sum")).reset_index()
    occ = jobs.occupancy_by_region_month(spark, sf001).toPandas().set_index(["regiao", "periodo"])
    assert len(occ) == len(agg)
    for r in agg.itertuples():
        y, mo = map(int, r.periodo.split("-"))
        days = calendar.monthrange(y, mo)[1]
        b = beds[r.regiao_intermediaria]
        row = occ.loc[(r.regiao_intermediaria, r.periodo)]
        assert row.municipios == r.n and row.dias == days
        if b > 0:
            assert abs(row.ocupacao_estimada_pct - r.pd / (b * days) * 100) <= 0.05 + 1e-9
        else:
            assert pd.isna(row.ocupacao_estimada_pct)


def test_approx_quantiles_rank_error(spark, sf001):
    landed = Landed(spark, sf001)
    ind = jobs.indicators_of(landed).toPandas()
    rows = ind[(ind.leitos_sus > 0) & (ind.internacoes_12m > 0)]
    got = jobs.approx_indicator_quantiles(spark, sf001).toPandas().set_index("metrica")
    probs = {"p05": 0.05, "q1": 0.25, "mediana": 0.5, "q3": 0.75, "p95": 0.95}
    for metric, row in got.iterrows():
        values = np.sort(rows[metric].dropna().astype(float).to_numpy())
        n = len(values)
        assert row.n == n
        for col, p in probs.items():
            v = row[col]
            assert v in values
            ranks = np.nonzero(values == v)[0] + 1
            assert any(abs(r - p * n) <= 0.01 * n for r in ranks), (metric, col, v, ranks, p * n)


def test_fewer_units_than_clusters_all_get_one(spark, sf0001):
    from wardstat import jobs
    from wardstat.plans.models import fit_clusters

    eligible = jobs.model_eligible_units(spark, sf0001).orderBy("codigo")
    for n in (1, 2, 3):
        rows = fit_clusters(eligible.limit(n)).clusters.collect()
        assert sorted(r["cluster"] for r in rows) == list(range(n))
