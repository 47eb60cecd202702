"""Descriptive statistics over the indicator table and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.operators.ranking import top_k
from wardstat.operators.stats import equal_width_histogram, to_long
from wardstat.plans.models import CLUSTER_FEATURES


def _with_beds_and_admissions(ind: DataFrame) -> DataFrame:
    return ind.where((F.col("leitos_sus") > 0) & (F.col("internacoes_12m") > 0))


def describe_indicators(ind: DataFrame, columns: list[str] = CLUSTER_FEATURES) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per metric,
    in one aggregation over the unpivoted values."""
    long = to_long(_with_beds_and_admissions(ind), columns).where(F.col("valor").isNotNull())
    agg = long.groupBy("metrica").agg(
        F.count(F.lit(1)).alias("n"), F.avg("valor").alias("media"),
        F.stddev_samp("valor").alias("desvio"), F.min("valor").alias("minimo"),
        F.percentile("valor", [0.25, 0.5, 0.75]).alias("q"), F.max("valor").alias("maximo"))
    return agg.select(
        "metrica", "n", "media", F.when(F.col("n") >= 2, F.col("desvio")).alias("desvio"), "minimo",
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("mediana"), F.col("q")[2].alias("q3"), "maximo")


APPROX_METRICS = CLUSTER_FEATURES + ["variacao_trimestral_pct"]


def approx_indicator_quantiles(ind: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate p05, quartiles and p95 per metric with Greenwald-Khanna
    sketches (``percentile_approx``), returning observed values.

    The sketch answers rank ceil(q x n) for a requested fraction q, within
    n / accuracy.  Requesting q = p - 0.5 / n aims at the rank nearest to
    p x n, so the returned rank stays within 0.01 x n of p x n for small and
    large n alike (accuracy 1000 adds at most n / 1000).  The counts per
    metric (six numbers) come from a first aggregate; the quantiles from a
    second single pass."""
    rows = _with_beds_and_admissions(ind).select(*[F.col(m).cast("double").alias(m) for m in APPROX_METRICS])
    counts = rows.agg(*[F.count(m).alias(m) for m in APPROX_METRICS]).first()
    probs = [0.05, 0.25, 0.5, 0.75, 0.95]
    aggs = []
    for m in APPROX_METRICS:
        n = counts[m] or 0
        adjusted = [min(1.0, max(0.0, p - 0.5 / n)) if n else p for p in probs]
        aggs.append(F.percentile_approx(m, adjusted, accuracy).alias(m))
    one = rows.agg(*aggs)
    names = ["p05", "q1", "mediana", "q3", "p95"]
    entries = [F.struct(F.lit(m).alias("metrica"), F.lit(int(counts[m] or 0)).cast("bigint").alias("n"),
                        *[F.col(m)[i].alias(nm) for i, nm in enumerate(names)]) for m in APPROX_METRICS]
    return one.select(F.inline(F.array(*entries)))


def occupancy_histogram(ind: DataFrame, bins: int = 45) -> DataFrame:
    rows = _with_beds_and_admissions(ind)
    return equal_width_histogram(rows, "ocupacao_estimada_pct", 0.0, 200.0, bins)


def stay_histogram(ind: DataFrame, bins: int = 60) -> DataFrame:
    rows = _with_beds_and_admissions(ind)
    return equal_width_histogram(rows, "media_permanencia", 0.0, 30.0, bins)


def threshold_counts(ind: DataFrame, trends: DataFrame) -> DataFrame:
    def block(df, conds):
        aggs = [F.count(F.lit(1)).alias("base")]
        aggs += [F.count_if(c).alias(name) for name, c in conds]
        one = df.agg(*aggs)
        names = [name for name, _ in conds]
        long = one.unpivot(["base"], names, "condicao", "unidades")
        return long.select("condicao", F.col("base").cast("bigint").alias("base"),
                           F.col("unidades").cast("bigint").alias("unidades"),
                           F.when(F.col("base") > 0, F.col("unidades") / F.col("base"))
                           .otherwise(F.lit(0.0)).alias("participacao"))
    a = block(ind, [("com_leitos_sus", F.col("leitos_sus") > 0),
                    ("com_internacoes", F.col("internacoes_12m") > 0),
                    ("permanencia_ge_8", F.col("media_permanencia") >= 8),
                    ("permanencia_ge_20", F.col("media_permanencia") >= 20)])
    b = block(trends, [("r2_ge_0_4", F.col("r2") >= 0.4), ("r2_ge_0_5", F.col("r2") >= 0.5)])
    return a.unionByName(b)


def supply_pressure_correlation(ind: DataFrame) -> DataFrame:
    rows = _with_beds_and_admissions(ind).where(
        F.col("leitos_sus_10k_hab").isNotNull() & F.col("ocupacao_estimada_pct").isNotNull())
    x, y = F.col("leitos_sus_10k_hab").cast("double"), F.col("ocupacao_estimada_pct").cast("double")
    agg = rows.agg(F.count(F.lit(1)).alias("n"), F.covar_pop(x, y).alias("c"),
                   F.stddev_pop(x).alias("sx"), F.stddev_pop(y).alias("sy"))
    corr = F.when((F.col("n") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0),
                  F.col("c") / (F.col("sx") * F.col("sy")))
    return agg.select(F.col("n").cast("bigint").alias("n"), corr.alias("correlacao"))


def unit_leaderboards(ranking: DataFrame, trends: DataFrame, ind: DataFrame) -> DataFrame:
    def board(name, df, value, k, order):
        ranked = top_k(df.select("codigo", "municipio", F.col(value).cast("double").alias("valor")),
                       order + [F.asc("codigo")], k)
        return ranked.select(F.lit(name).alias("quadro"), "posicao", "codigo", "municipio", "valor")
    boards = [
        top_k(ranking.select("codigo", "municipio", F.col("indice_criticidade").cast("double").alias("valor"),
                             F.col("posicao").alias("_rank")), [F.asc("_rank")], 15)
        .select(F.lit("criticidade").alias("quadro"), "posicao", "codigo", "municipio", "valor"),
        board("crescimento_mensal", trends, "variacao_mensal_pct", 12, [F.desc("valor")]),
        board("permanencia", _with_beds_and_admissions(ind), "media_permanencia", 6, [F.desc("valor")]),
        board("crescimento_anual", trends, "variacao_anualizada_pct", 5, [F.desc("valor")]),
        board("crescimento_anual_r2", trends.where(F.col("r2") >= 0.4), "variacao_anualizada_pct", 5,
              [F.desc("valor")]),
    ]
    out = boards[0]
    for b in boards[1:]:
        out = out.unionByName(b)
    return out
