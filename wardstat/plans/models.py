"""Demand models: eligibility, standardised features, clusters, criticality
ranking and per-unit trends.

Whole-population statistics (means, deviations, percentiles) are one-row
aggregates attached as scalar subqueries.  The exact percentile aggregate
keeps one counter per distinct value; the indicators are rounded to one or
two decimals, so distinct values are bounded by the value range, not the row
count.  ``approx_indicator_quantiles`` serves unbounded cases.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstat.functions.rounding import round_half_even
from wardstat.operators import clustering
from wardstat.operators.materialize import materialize
from wardstat.operators.ordering import global_row_number
from wardstat.plans.indicators import LONGA

CLUSTER_FEATURES = ["internacoes_mil_hab", "leitos_sus_10k_hab", "ocupacao_estimada_pct",
                    "media_permanencia", "custo_medio_internacao"]

ELIGIBLE_COLUMNS = ["codigo", "municipio", "populacao", "leitos_sus", "leitos_sus_10k_hab",
                    "internacoes_12m", "internacoes_mil_hab", "ocupacao_estimada_pct",
                    "media_permanencia", "custo_medio_internacao", "variacao_trimestral_pct",
                    "perfil_dominante", "alerta_capacidade"]


@dataclass(frozen=True)
class RankingWeights:
    """Weights of the criticality index; beds per 10k enter negated."""
    ocupacao_estimada_pct: float = 0.40
    internacoes_mil_hab: float = 0.25
    leitos_sus_10k_hab: float = 0.20
    variacao_trimestral_pct: float = 0.15
    lower: float = 0.05
    upper: float = 0.95


@dataclass(frozen=True)
class TrendParams:
    min_total: int = 600
    min_points: int = 6
    # Right-closed upper edges of the growth classes on the rounded monthly %.
    edges: tuple = (-1.0, -0.25, 0.25, 1.0)
    labels: tuple = ("Queda forte", "Queda", "Estavel", "Alta", "Alta forte")


@dataclass(frozen=True)
class ClusterParams:
    k: int = 4
    restarts: int = 25
    seed: int = 42
    max_iter: int = 300
    sweep: tuple = (2, 3, 4, 5, 6, 7)
    sweep_restarts: int = 10


# --------------------------------------------------------------------------
# Eligible units and standardised features


def model_eligible_units(ind: DataFrame) -> DataFrame:
    rows = ind.where((F.col("perfil_permanencia") != LONGA) & (F.col("leitos_sus") > 0)
                     & (F.col("internacoes_12m") > 0))
    return rows.select(*ELIGIBLE_COLUMNS)


def standardized_features(eligible: DataFrame, features: list[str] = CLUSTER_FEATURES) -> DataFrame:
    """z = (x - mean) / population deviation, 0 for a constant feature."""
    filled = eligible.select("codigo", *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f)
                                         for f in features])
    stats = filled.agg(F.struct(*[F.avg(f).alias(f"m_{f}") for f in features],
                                *[F.stddev_pop(f).alias(f"s_{f}") for f in features])).scalar()
    with_stats = filled.withColumn("_st", stats)
    out = [F.col("codigo")]
    for f in features:
        mean, sd = F.col(f"_st.m_{f}"), F.col(f"_st.s_{f}")
        out.append(F.when(sd > 0, (F.col(f) - mean) / sd).otherwise(F.lit(0.0)).alias(f"z_{f}"))
    return with_stats.select(*out)


# --------------------------------------------------------------------------
# Criticality ranking


def _filled(column: str) -> Column:
    return F.coalesce(F.col(column).cast("double"), F.lit(0.0))


def robust_bounds(df: DataFrame, columns: list[str], lower: float = 0.05, upper: float = 0.95) -> Column:
    """One scalar subquery: struct of exact [p_lower, p_upper] per column
    (NULL read as 0), linear interpolation."""
    return df.agg(F.struct(*[F.percentile(_filled(c), [lower, upper]).alias(c)
                             for c in columns])).scalar()


def robust_scale(column: str, bounds: str = "_rb") -> Column:
    """(x - p_lower) / (p_upper - p_lower) clipped to [0, 1]; 0 if the bounds
    are equal.  ``bounds`` names the struct column from ``robust_bounds``."""
    x = _filled(column)
    lo, hi = F.col(f"{bounds}.{column}")[0], F.col(f"{bounds}.{column}")[1]
    scaled = (x - lo) / (hi - lo)
    clipped = F.when(scaled < 0, F.lit(0.0)).when(scaled > 1, F.lit(1.0)).otherwise(scaled)
    return F.when(hi == lo, F.lit(0.0)).otherwise(clipped)


def criticality_ranking(eligible: DataFrame, w: RankingWeights = RankingWeights()) -> DataFrame:
    cols = ["ocupacao_estimada_pct", "internacoes_mil_hab", "leitos_sus_10k_hab",
            "variacao_trimestral_pct"]
    eligible = materialize(eligible, "eligible")
    eligible = eligible.withColumn("_rb", robust_bounds(eligible, cols, w.lower, w.upper))
    s_occ, s_dem, s_bed, s_var = [robust_scale(c) for c in cols]
    raw = (F.lit(w.ocupacao_estimada_pct) * s_occ + F.lit(w.internacoes_mil_hab) * s_dem
           + F.lit(w.leitos_sus_10k_hab) * (F.lit(1.0) - s_bed)
           + F.lit(w.variacao_trimestral_pct) * s_var)
    scored = eligible.withColumn("indice_criticidade", round_half_even(F.lit(100.0) * raw, 1)).drop("_rb")
    ranked = global_row_number(scored, [F.desc("indice_criticidade"), F.asc("codigo")], name="posicao")
    return ranked.select(
        F.col("posicao").cast("bigint").alias("posicao"), "codigo", "municipio", "indice_criticidade",
        "ocupacao_estimada_pct", "internacoes_mil_hab", "leitos_sus_10k_hab",
        "variacao_trimestral_pct", "internacoes_12m", "leitos_sus", "populacao", "perfil_dominante",
        "alerta_capacidade")


# --------------------------------------------------------------------------
# Trends


def fitted_trend(sums: DataFrame, keys: list, p: TrendParams = TrendParams()) -> DataFrame:
    """Slope, growth and fit of least-squares lines from their sums (n, sx, sy,
    sxy, sxx, syy), one row each, with the growth class."""
    n = F.col("n").cast("double")
    sxx_c = n * F.col("sxx") - F.col("sx") * F.col("sx")
    syy_c = n * F.col("syy") - F.col("sy") * F.col("sy")
    sxy_c = n * F.col("sxy") - F.col("sx") * F.col("sy")
    slope = F.when(sxx_c != 0, sxy_c.cast("double") / sxx_c).otherwise(F.lit(0.0))
    mean = F.col("sy") / n
    r2 = F.when((syy_c != 0) & (sxx_c != 0),
                (sxy_c.cast("double") * sxy_c) / (sxx_c.cast("double") * syy_c)).otherwise(F.lit(0.0))
    pct = slope / mean * F.lit(100.0)
    fitted = sums.select(*keys, round_half_even(mean, 1).alias("media_mensal"),
                         round_half_even(slope, 2).alias("inclinacao_mes"),
                         round_half_even(pct, 2).alias("variacao_mensal_pct"),
                         round_half_even(F.lit(12.0) * pct, 1).alias("variacao_anualizada_pct"),
                         round_half_even(r2, 3).alias("r2"))
    m = F.col("variacao_mensal_pct")
    e = p.edges
    label = (F.when(m <= e[0], F.lit(p.labels[0])).when(m <= e[1], F.lit(p.labels[1]))
             .when(m <= e[2], F.lit(p.labels[2])).when(m <= e[3], F.lit(p.labels[3]))
             .otherwise(F.lit(p.labels[4])))
    return fitted.withColumn("classificacao", label)


def unit_trends(fact: DataFrame, ind: DataFrame, p: TrendParams = TrendParams()) -> DataFrame:
    """Least-squares admissions trend per qualifying unit.

    x is the row position in month order within the unit (a window
    partitioned by unit, so bounded by its months).  Slope and R2 come from
    exact integer sums per unit.
    """
    pos = F.row_number().over(Window.partitionBy("codigo").orderBy("periodo")) - 1
    pts = fact.select("codigo", pos.cast("long").alias("x"), F.col("internacoes").alias("y"))
    sums = pts.groupBy("codigo").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"), F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("y") * F.col("y")).alias("syy"))
    q = sums.where((F.col("sy") >= p.min_total) & (F.col("n") >= p.min_points) & (F.col("sy") != 0))
    attrs = ind.select("codigo", "municipio", "populacao", "internacoes_12m",
                       "ocupacao_estimada_pct", "alerta_capacidade")
    return fitted_trend(q, ["codigo"], p).join(attrs, "codigo", "left").select(
        "codigo", "media_mensal", "inclinacao_mes", "variacao_mensal_pct", "variacao_anualizada_pct",
        "r2", "classificacao", "municipio", "populacao", "internacoes_12m", "ocupacao_estimada_pct",
        "alerta_capacidade")


def trend_class_counts(trends: DataFrame, p: TrendParams = TrendParams()) -> DataFrame:
    classes = trends.sparkSession.createDataFrame(
        [(i + 1, name) for i, name in enumerate(p.labels)], "ordem int, classificacao string")
    counts = trends.groupBy("classificacao").agg(
        F.count(F.lit(1)).alias("unidades"),
        F.count_if(F.col("inclinacao_mes") > 0).alias("com_inclinacao_positiva"))
    return F.broadcast(classes).join(counts, "classificacao", "left").select(
        "ordem", "classificacao",
        F.coalesce(F.col("unidades"), F.lit(0)).cast("bigint").alias("unidades"),
        F.coalesce(F.col("com_inclinacao_positiva"), F.lit(0)).cast("bigint")
        .alias("com_inclinacao_positiva")).orderBy("ordem")


# --------------------------------------------------------------------------
# Clusters


@dataclass
class ClusterModel:
    """Fitted clustering: unit assignment plus fit metrics."""
    clusters: DataFrame
    points: DataFrame
    inertia: float | None
    k: int
    sizes: dict = field(default_factory=dict)


def _point_frame(z: DataFrame) -> DataFrame:
    feats = [c for c in z.columns if c.startswith("z_")]
    return z.select(F.col("codigo").alias("_id"), F.array(*[F.col(c) for c in feats]).alias("_x"))


def _materialise(df: DataFrame) -> DataFrame:
    """Cut lineage before iterating: a table written under the folder named
    by spark.checkpoint.dir."""
    return materialize(df, "model")


def cluster_names(means: DataFrame, cut: Column) -> DataFrame:
    """Profile names from unscaled cluster means; repeats get ' (2)', ' (3)'
    in descending mean occupancy.  ``means`` has one row per cluster."""
    occ, beds = F.col("occ"), F.col("beds")
    base = (F.when(beds >= 50, F.lit("Sede de hospital regional"))
            .when((occ >= 70) & (beds >= cut), F.lit("Polo regional sob pressão"))
            .when(occ >= 70, F.lit("Rede local pressionada"))
            .when((occ < 45) & (beds >= cut), F.lit("Capacidade ociosa"))
            .when(occ < 45, F.lit("Rede com folga"))
            .otherwise(F.lit("Rede local equilibrada")))
    named = means.withColumn("_name", base)
    rn = F.row_number().over(Window.partitionBy("_name").orderBy(F.desc("occ"), F.asc("cluster")))
    return named.withColumn("_rn", rn).select(
        "cluster", F.when(F.col("_rn") > 1, F.concat(F.col("_name"), F.lit(" ("), F.col("_rn").cast("string"),
                                                     F.lit(")"))).otherwise(F.col("_name"))
        .alias("perfil_cluster"))


def fit_clusters(eligible: DataFrame, p: ClusterParams = ClusterParams()) -> ClusterModel:
    """K-Means on the standardised features, clusters renumbered 0..k-1 by
    descending mean occupancy and named from their unscaled means."""
    eligible = _materialise(eligible)
    z = standardized_features(eligible)
    points = _materialise(_point_frame(z))
    # With fewer distinct points than clusters, each point has a cluster of its own.
    k = min(p.k, max(1, points.select("_x").distinct().limit(p.k).count()))
    fit = clustering.fit_many(points, [k], p.restarts, p.seed, p.max_iter).get(k)
    base = eligible.select("codigo", "municipio", *CLUSTER_FEATURES, "internacoes_12m",
                           "leitos_sus", "populacao", "alerta_capacidade")
    if fit is None:
        empty = base.where(F.lit(False)).select(
            "codigo", "municipio", F.lit(None).cast("int").alias("cluster"),
            F.lit(None).cast("string").alias("perfil_cluster"), *CLUSTER_FEATURES,
            "internacoes_12m", "leitos_sus", "populacao", "alerta_capacidade")
        return ClusterModel(empty, points, None, p.k)
    raw = points.select(F.col("_id").alias("codigo"), clustering.assign(points, fit).alias("raw"))
    joined = base.join(raw, "codigo")
    means = joined.groupBy("raw").agg(
        F.avg(F.coalesce(F.col("ocupacao_estimada_pct"), F.lit(0.0))).alias("occ"),
        F.avg(F.coalesce(F.col("leitos_sus_10k_hab"), F.lit(0.0))).alias("beds"))
    order = F.row_number().over(Window.orderBy(F.desc("occ"), F.asc("raw"))) - 1
    means = means.select("raw", "occ", "beds", order.cast("int").alias("cluster"))
    median = eligible.agg(F.percentile(F.coalesce(F.col("leitos_sus_10k_hab"), F.lit(0.0)), 0.5)).scalar()
    means = means.withColumn("_cut", F.lit(1.6) * median)
    names = cluster_names(means, F.col("_cut"))
    labels = F.broadcast(means.join(names, "cluster").select("raw", "cluster", "perfil_cluster"))
    clusters = joined.join(labels, "raw").select(
        "codigo", "municipio", "cluster", "perfil_cluster", *CLUSTER_FEATURES,
        "internacoes_12m", "leitos_sus", "populacao", "alerta_capacidade")
    sizes = {int(j): int(n) for j, n in enumerate(fit.sizes)}
    return ClusterModel(clusters, points, float(fit.inertia), k, sizes)


def cluster_summary(clusters: DataFrame) -> DataFrame:
    from wardstat.functions.rounding import round_half_away

    per = clusters.groupBy("perfil_cluster").agg(
        F.count(F.lit(1)).alias("unidades"),
        round_half_away(F.avg("ocupacao_estimada_pct"), 1).alias("ocupacao_media"),
        round_half_away(F.avg("leitos_sus_10k_hab"), 1).alias("leitos_10k_medio"),
        F.sum("internacoes_12m").cast("bigint").alias("internacoes"))
    rn = F.row_number().over(Window.orderBy(F.desc("ocupacao_media"), F.asc("perfil_cluster")))
    return per.select(rn.cast("int").alias("ordem"), "perfil_cluster", "unidades", "ocupacao_media",
                      "leitos_10k_medio", "internacoes")


def cluster_scatter(clusters: DataFrame) -> DataFrame:
    x = F.col("leitos_sus_10k_hab").cast("double")
    y = F.col("ocupacao_estimada_pct").cast("double")
    x_max = clusters.agg(F.percentile(x, 0.97)).scalar()
    y_p99 = clusters.agg(F.percentile(y, 0.99)).scalar()
    sizes = clusters.groupBy("perfil_cluster").agg(F.count(F.lit(1)).alias("tamanho_perfil"))
    peso = F.col("internacoes_12m") / F.lit(90.0)
    peso = F.when(peso < 12, F.lit(12.0)).when(peso > 320, F.lit(320.0)).otherwise(peso)
    return clusters.join(F.broadcast(sizes), "perfil_cluster", "left").select(
        "codigo", "perfil_cluster", x.alias("x"), y.alias("y"), peso.alias("peso"),
        F.col("tamanho_perfil").cast("bigint").alias("tamanho_perfil"),
        x_max.alias("x_max"), F.greatest(F.lit(120.0), y_p99 + F.lit(8.0)).alias("y_max"))


def _labelled_points(model: ClusterModel) -> DataFrame:
    labels = model.clusters.select(F.col("codigo").alias("_id"), "cluster")
    return model.points.join(labels, "_id").select("_id", "_x", F.array(F.col("cluster")).alias("_labels"))


def silhouette(model: ClusterModel) -> tuple[float | None, int]:
    """(mean silhouette of all points rounded to 4 decimals, points)."""
    pts = _materialise(_labelled_points(model))
    [value] = clustering.silhouette_scores(pts, 1)
    return _rounded(value), pts.count()


def sampled_silhouette(model: ClusterModel, per_cluster: int = 200) -> tuple[clustering.Estimate, int]:
    """(mean silhouette estimated from ``per_cluster`` points of each cluster, points)."""
    pts = _materialise(_labelled_points(model))
    [found] = clustering.sampled_silhouettes(pts, 1, per_cluster)
    return found, pts.count()


def _rounded(value: float | None) -> float | None:
    return None if value is None else round(value, 4)


@dataclass(frozen=True)
class SweepStep:
    """The best fit for one k: silhouettes with squared and plain distances, the latter with its error."""
    k: int
    squared: float
    euclidean: float | None
    error: float | None
    inertia: float


def k_sweep(eligible: DataFrame, p: ClusterParams = ClusterParams()) -> list[SweepStep]:
    """Silhouettes of the best fit for each k of the sweep (k below the point
    count), all fits run together and all labellings scored together."""
    z = standardized_features(_materialise(eligible))
    points = _materialise(_point_frame(z))
    n = points.count()
    fits = clustering.fit_many(points, [k for k in p.sweep if k < n], p.sweep_restarts, p.seed, p.max_iter)
    if not fits:
        return []
    ks = sorted(fits)
    labelled = _materialise(points.withColumn("_labels", F.array(*(clustering.assign(points, fits[k]) for k in ks))))
    sampled = clustering.sampled_silhouettes(labelled, len(ks))
    return [SweepStep(k, round(clustering.squared_silhouette(labelled, F.col("_labels")[i]), 4),
                      _rounded(sampled[i].value), _rounded(sampled[i].error), float(fits[k].inertia))
            for i, k in enumerate(ks)]


def model_metrics(model: ClusterModel, clusters: DataFrame, eligible: DataFrame, ranking: DataFrame,
                  trends: DataFrame, w: RankingWeights = RankingWeights()) -> DataFrame:
    """Summary figures (modelo, metrica, valor) of the three models.  Silhouettes
    come with squared distances, and with plain ones from a sample beside their
    standard error."""
    sizes = clusters.groupBy("cluster", "perfil_cluster").count().collect()
    labels = clusters.select(F.col("codigo").alias("_id"), F.array("cluster").alias("_labels"))
    labelled = _materialise(model.points.join(labels, "_id"))
    squared = round(clustering.squared_silhouette(labelled, F.col("_labels")[0]), 4) if len(sizes) > 1 else None
    [sampled] = clustering.sampled_silhouettes(labelled, 1)
    rows = [("clusters", "k", float(model.k)), ("clusters", "silhouette_quadratica", squared),
            ("clusters", "silhouette", _rounded(sampled.value)), ("clusters", "silhouette_erro", _rounded(sampled.error)),
            ("clusters", "inercia", model.inertia)]
    for step in k_sweep(eligible):
        rows += [("clusters", f"silhouette_quadratica_k{step.k}", step.squared),
                 ("clusters", f"silhouette_k{step.k}", step.euclidean), ("clusters", f"silhouette_erro_k{step.k}", step.error)]
    rows += [("clusters", f"tamanho:{r['perfil_cluster']}", float(r["count"])) for r in sizes]
    rows += [("ranking", f"peso:{name}", float(getattr(w, name)))
             for name in ("ocupacao_estimada_pct", "internacoes_mil_hab", "leitos_sus_10k_hab",
                          "variacao_trimestral_pct")]
    rows.append(("ranking", "unidades", float(ranking.count())))
    t = trends.agg(
        F.count(F.lit(1)).alias("n"), F.median("r2").alias("med"),
        F.count_if(F.col("r2") >= 0.5).alias("n5"),
        F.median(F.when(F.col("r2") >= 0.5, F.col("r2"))).alias("med5")).first()
    rows += [("tendencia", "series", float(t["n"])), ("tendencia", "r2_mediana", t["med"]),
             ("tendencia", "r2_ge_0_5", float(t["n5"])), ("tendencia", "r2_ge_0_5_mediana", t["med5"])]
    return trends.sparkSession.createDataFrame(rows, "modelo string, metrica string, valor double")
