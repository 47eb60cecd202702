"""Management reports over the indicator, chapter, state and trend tables.

Leaderboards are distributed top-k (``orderBy().limit(k)``); whole-table
figures are one-row aggregates; shares use a scalar total computed as a
scalar subquery (``DataFrame.scalar()``), which Spark runs once and inlines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstat.functions.rounding import round_half_away, round_half_even
from wardstat.functions.text import dotted_thousands, short_label
from wardstat.operators.materialize import materialize
from wardstat.operators.ordering import global_row_number, global_running_sum
from wardstat.operators.ranking import top_k
from wardstat.plans.indicators import (ADEQUADO, ATENCAO, CRITICO, LONGA)


def _with_total(df: DataFrame, value: str, name: str) -> DataFrame:
    """Attach the sum of ``value`` over all rows as column ``name``: a scalar
    subquery, never a window over the whole table."""
    return df.withColumn(name, df.agg(F.sum(value)).scalar())


# --------------------------------------------------------------------------
# Questions over the indicator table


def over_capacity_units(ind: DataFrame, k: int = 10) -> DataFrame:
    crit = ind.where(F.col("alerta_capacidade") == CRITICO)
    ranked = top_k(crit, [F.desc("ocupacao_estimada_pct"), F.asc("codigo")], k)
    return ranked.select("posicao", "codigo", "municipio", "leitos_sus", "internacoes_12m",
                         "ocupacao_estimada_pct")


def bed_scarcity_units(ind: DataFrame, k: int = 8, min_population: int = 100_000) -> DataFrame:
    rows = ind.where((F.col("leitos_sus") > 0) & (F.col("populacao") >= min_population)
                     & (F.col("perfil_permanencia") != LONGA))
    ranked = top_k(rows, [F.asc("leitos_sus_10k_hab"), F.asc("codigo")], k)
    return ranked.select("posicao", "codigo", "municipio", "populacao", "leitos_sus",
                         "leitos_sus_10k_hab", "ocupacao_estimada_pct", "alerta_capacidade")


def highest_cost_units(ind: DataFrame, k: int = 8, min_admissions: int = 2000) -> DataFrame:
    rows = ind.where(F.col("internacoes_12m") >= min_admissions)
    ranked = top_k(rows, [F.desc("custo_medio_internacao"), F.asc("codigo")], k)
    return ranked.select("posicao", "codigo", "municipio", "internacoes_12m",
                         round_half_away(F.col("valor_total_12m") / F.lit(1e6), 1)
                         .alias("recurso_milhoes"),
                         "custo_medio_internacao")


def fastest_growth_units(trends: DataFrame, k: int = 8, min_admissions: int = 600,
                         min_r2: float = 0.4) -> DataFrame:
    rows = trends.where((F.col("internacoes_12m") >= min_admissions)
                        & (F.col("variacao_anualizada_pct") > 0) & (F.col("r2") >= min_r2))
    ranked = top_k(rows, [F.desc("variacao_anualizada_pct"), F.asc("codigo")], k)
    return ranked.select("posicao", "codigo", "municipio", "internacoes_12m",
                         "variacao_anualizada_pct", "r2", "classificacao")


def regional_panel(ind: DataFrame) -> DataFrame:
    """Per intermediate region: sums and ratios of sums (half away from zero)."""
    rows = ind.where(F.col("regiao_intermediaria").isNotNull())
    agg = rows.groupBy(F.col("regiao_intermediaria").alias("regiao")).agg(
        F.count(F.lit(1)).alias("municipios"),
        F.sum("populacao").alias("populacao"),
        F.sum("leitos_sus").alias("leitos_sus"),
        F.sum("internacoes_12m").alias("internacoes_12m"),
        F.sum("valor_total_12m").alias("_valor"),
        F.count_if(F.col("alerta_capacidade") == CRITICO).alias("municipios_criticos"),
        F.count_if(F.col("alerta_capacidade") == ATENCAO).alias("municipios_atencao"))
    return agg.select(
        "regiao", "municipios", "populacao", "leitos_sus", "internacoes_12m",
        round_half_away(F.col("_valor") / F.lit(1e6), 1).alias("recurso_milhoes"),
        F.when(F.col("internacoes_12m") != 0,
               round_half_away(F.col("_valor") / F.col("internacoes_12m"), 2)).alias("custo_medio"),
        F.when(F.col("populacao") != 0,
               round_half_away(F.col("leitos_sus") / F.col("populacao") * F.lit(10000.0), 2))
        .alias("leitos_10k_hab"),
        "municipios_criticos", "municipios_atencao")


def critical_regions(panel: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k(panel, [F.desc("municipios_criticos"), F.desc("internacoes_12m"),
                           F.asc("regiao")], k)
    return ranked.select("posicao", *panel.columns)


def headline_kpis(ind: DataFrame) -> DataFrame:
    sums = ind.agg(
        F.sum("internacoes_12m").alias("internacoes"),
        F.sum("valor_total_12m").alias("valor_total"),
        F.sum("leitos_sus").alias("leitos_sus"),
        F.sum("leitos_existentes").alias("leitos_existentes"),
        F.sum("populacao").alias("populacao"),
        F.count(F.lit(1)).alias("municipios"),
        F.count_if(F.col("leitos_sus") > 0).alias("municipios_com_leitos_sus"),
        F.count_if(F.col("alerta_capacidade") == CRITICO).alias("criticos"),
        F.count_if(F.col("alerta_capacidade") == ATENCAO).alias("atencao"),
        F.count_if(F.col("alerta_capacidade") == ADEQUADO).alias("adequados"),
        F.sum(F.col("internacoes_12m") * F.col("media_permanencia")).alias("_peso"))
    adm = F.col("internacoes")
    return sums.select(
        adm.cast("bigint").alias("internacoes"),
        F.col("valor_total").cast("double").alias("valor_total"),
        F.when(adm != 0, round_half_even(F.col("valor_total") / adm, 2)).alias("custo_medio"),
        F.col("leitos_sus").cast("bigint").alias("leitos_sus"),
        F.col("leitos_existentes").cast("bigint").alias("leitos_existentes"),
        F.col("populacao").cast("bigint").alias("populacao"),
        "municipios", "municipios_com_leitos_sus", "criticos", "atencao", "adequados",
        F.when(adm != 0, round_half_even(F.col("_peso") / adm, 2)).alias("permanencia_media"),
        round_half_even(F.col("valor_total") / F.lit(1e9), 2).alias("valor_bilhoes"))


def alert_distribution(ind: DataFrame) -> DataFrame:
    """The three evaluated alert classes in severity order, zero-filled."""
    classes = ind.sparkSession.createDataFrame(
        [(1, CRITICO), (2, ATENCAO), (3, ADEQUADO)], "ordem int, alerta string")
    counts = (ind.where(F.col("alerta_capacidade").isin(CRITICO, ATENCAO, ADEQUADO))
              .groupBy(F.col("alerta_capacidade").alias("alerta"))
              .agg(F.count(F.lit(1)).alias("municipios")))
    joined = F.broadcast(classes).join(counts, "alerta", "left").select(
        "ordem", "alerta", F.coalesce(F.col("municipios"), F.lit(0)).cast("bigint").alias("municipios"))
    total = F.sum("municipios").over(Window.partitionBy(F.lit(0)))
    return joined.select(
        "ordem", "alerta", "municipios",
        F.when(total > 0, F.col("municipios") / total).otherwise(F.lit(0.0)).alias("participacao"))


def admission_concentration(ind: DataFrame, share: float = 0.5) -> DataFrame:
    """How many of the largest units reach ``share`` of all admissions.

    The running sum in descending order is computed with range buckets
    (``global_running_sum``), then counted in one aggregate."""
    adm = F.col("internacoes_12m").cast("double")
    ind = materialize(ind.select("codigo", "internacoes_12m"), "concentration")
    running = global_running_sum(ind, adm, [F.desc("internacoes_12m"), F.asc("codigo")],
                                 name="acumulado")
    totals = ind.agg(F.struct(F.sum("internacoes_12m").cast("double").alias("total"),
                              F.count(F.lit(1)).alias("units"))).scalar()
    within = (running.withColumn("_t", totals)
              .where(F.try_divide(F.col("acumulado"), F.col("_t.total")) <= share)
              .agg(F.count(F.lit(1)).alias("dentro"))
              .withColumn("_t", totals))
    total, units = F.col("_t.total"), F.col("_t.units")
    unidades = F.when(total > 0, F.col("dentro") + 1).otherwise(F.lit(0))
    return within.select(
        unidades.cast("bigint").alias("unidades"),
        units.cast("bigint").alias("total_unidades"),
        F.when(units > 0, unidades / units).otherwise(F.lit(0.0)).alias("participacao"))


def priority_units(ind: DataFrame, n: int = 45) -> DataFrame:
    """Alerted units first (by codigo), then the rest by admissions."""
    alerted = F.col("alerta_capacidade").isin(CRITICO, ATENCAO)
    tiered = ind.select("codigo", "internacoes_12m",
                        F.when(alerted, F.lit(1)).otherwise(F.lit(2)).alias("nivel"))
    order = [F.asc("nivel"),
             F.when(F.col("nivel") == 2, -F.col("internacoes_12m")).asc(),
             F.asc("codigo")]
    ranked = top_k(tiered, order, n, name="ordem")
    return ranked.select("ordem", "codigo", F.col("nivel").cast("int").alias("nivel"))


# --------------------------------------------------------------------------
# Chapter reports


def category_share(categories: DataFrame) -> DataFrame:
    per = categories.groupBy("codigo_capitulo", "capitulo_cid10").agg(
        F.sum("internacoes").alias("internacoes"))
    with_total = _with_total(per, "internacoes", "_total")
    return with_total.select(
        "codigo_capitulo", "capitulo_cid10", F.col("internacoes").cast("bigint").alias("internacoes"),
        F.when(F.col("_total") != 0,
               round_half_away(F.col("internacoes") / F.col("_total") * F.lit(100.0), 1)).alias("pct"))


def leading_categories(share: DataFrame, k: int = 6) -> DataFrame:
    ranked = top_k(share, [F.desc("internacoes"), F.asc("codigo_capitulo")], k)
    return ranked.select("posicao", "codigo_capitulo", "capitulo_cid10", "internacoes", "pct")


def top_categories_per_unit(categories: DataFrame, k: int = 5) -> DataFrame:
    rn = F.row_number().over(Window.partitionBy("codigo")
                             .orderBy(F.desc("internacoes"), F.asc("codigo_capitulo")))
    return (categories.withColumn("posicao", rn.cast("int")).where(F.col("posicao") <= k)
            .select("codigo", "posicao", "codigo_capitulo", "capitulo_cid10", "internacoes"))


def display_labels(share: DataFrame) -> DataFrame:
    return share.select("codigo_capitulo",
                        short_label(F.col("capitulo_cid10")).alias("rotulo"),
                        dotted_thousands(F.col("internacoes")).alias("internacoes_texto"))


# --------------------------------------------------------------------------
# Monthly and state reports


def monthly_series(fact: DataFrame) -> DataFrame:
    agg = fact.groupBy("periodo").agg(F.sum("internacoes").alias("internacoes"),
                                      F.sum("valor_total").alias("valor_total"))
    return agg.select(
        "periodo", F.col("internacoes").cast("bigint").alias("internacoes"),
        F.col("valor_total").cast("decimal(20,2)").alias("valor_total"),
        F.when(F.col("internacoes") != 0,
               round_half_away(F.col("valor_total").cast("double") / F.col("internacoes"), 2))
        .alias("custo_medio"))


def overall_trend_line(series: DataFrame) -> DataFrame:
    """OLS line through the monthly totals; x is the month's position.

    The series has one row per month, so a window over it is calendar-sized."""
    x = (F.row_number().over(Window.orderBy("periodo")) - 1).cast("int")
    pts = series.select("periodo", x.alias("x"), "internacoes")
    w = Window.partitionBy(F.lit(0))
    n = F.count(F.lit(1)).over(w)
    sx, sy = F.sum("x").over(w).cast("double"), F.sum("internacoes").over(w).cast("double")
    sxy = F.sum(F.col("x") * F.col("internacoes")).over(w).cast("double")
    sxx = F.sum(F.col("x") * F.col("x")).over(w).cast("double")
    den = n * sxx - sx * sx
    slope = F.when(den != 0, (n * sxy - sx * sy) / den).otherwise(F.lit(0.0))
    fitted = pts.select("periodo", "x", "internacoes", slope.alias("inclinacao"),
                        (sy / n).alias("_my"), (sx / n).alias("_mx"))
    icpt = F.col("_my") - F.col("inclinacao") * F.col("_mx")
    return fitted.select("periodo", "x", "internacoes", "inclinacao", icpt.alias("intercepto"),
                         (icpt + F.col("inclinacao") * F.col("x")).alias("ajustado"))


def state_ranking(state: DataFrame, k: int | None = None) -> DataFrame:
    """Admissions per state with national total and share (one row per state,
    so the ranking window is over the state list)."""
    per = state.groupBy("codigo", "uf").agg(F.sum("internacoes").alias("internacoes"))
    with_total = _with_total(per, "internacoes", "total_nacional")
    rn = F.row_number().over(Window.orderBy(F.desc("internacoes"), F.asc("codigo")))
    out = with_total.select(
        rn.cast("int").alias("posicao"), "codigo", "uf",
        F.col("internacoes").cast("bigint").alias("internacoes"),
        F.col("total_nacional").cast("bigint").alias("total_nacional"),
        F.when(F.col("total_nacional") != 0, F.col("internacoes") / F.col("total_nacional"))
        .otherwise(F.lit(0.0)).alias("participacao"))
    return out if k is None else out.where(F.col("posicao") <= k)


def table_profile(fact: DataFrame, categories: DataFrame, state: DataFrame) -> DataFrame:
    def profile(df, table, column):
        c = F.col(column)
        return df.agg(F.lit(table).alias("tabela"), F.lit(column).alias("coluna"),
                      F.count(F.lit(1)).alias("linhas"), F.count_distinct(c).alias("distintos"),
                      F.min(c).alias("minimo"), F.max(c).alias("maximo"))
    return (profile(fact, "fato_internacao_mes", "periodo")
            .unionByName(profile(categories, "fato_cid_capitulo", "codigo_capitulo"))
            .unionByName(profile(state, "fato_uf_mes", "uf")))


def orphan_keys(fact: DataFrame, categories: DataFrame, dim: DataFrame) -> DataFrame:
    keys = dim.select("codigo")

    def orphans(df, table):
        return (df.join(keys, "codigo", "left_anti").groupBy("codigo")
                .agg(F.count(F.lit(1)).alias("linhas"))
                .select(F.lit(table).alias("tabela"), "codigo", "linhas"))
    return orphans(fact, "fato_internacao_mes").unionByName(orphans(categories, "fato_cid_capitulo"))


def load_counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.lit(name).alias("tabela"), F.count(F.lit(1)).alias("linhas"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def search_units(profile: DataFrame, nome: str | None = None, regiao: str | None = None,
                 alerta: str | None = None, ordem: str = "ocupacao_estimada_pct",
                 descending: bool = True) -> DataFrame:
    """Filter unit profiles by name, region and alert (case- and
    accent-insensitive) and number them by any numeric column."""
    from wardstat.functions.text import fold_text

    rows = profile
    if nome is not None:
        rows = rows.where(F.contains(fold_text(F.col("municipio")), fold_text(F.lit(nome))))
    if regiao is not None:
        rows = rows.where(fold_text(F.col("regiao_intermediaria")) == fold_text(F.lit(regiao)))
    if alerta is not None:
        rows = rows.where(fold_text(F.col("alerta_capacidade")) == fold_text(F.lit(alerta)))
    value = F.col(ordem).cast("double")
    rows = rows.select("codigo", "municipio", "regiao_intermediaria", "alerta_capacidade",
                       value.alias("valor"))
    first = F.desc_nulls_last("valor") if descending else F.asc_nulls_last("valor")
    ranked = global_row_number(rows, [first, F.asc("codigo")], name="posicao")
    return ranked.select(F.col("posicao").cast("int").alias("posicao"), "codigo", "municipio",
                         "regiao_intermediaria", "alerta_capacidade", "valor")


def occupancy_by_region_month(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Estimated occupancy per intermediate region and month.

    Patient-days (admissions x mean stay) of the region's units in the month
    over the region's public beds times the days of that month, in percent,
    one decimal (half to even); NULL without beds.  Ratios are ratios of
    sums; beds count every unit of the region."""
    regions = dim.where(F.col("regiao_intermediaria").isNotNull()).select(
        "codigo", F.col("regiao_intermediaria").alias("regiao"), "leitos_sus")
    beds = regions.groupBy("regiao").agg(F.sum("leitos_sus").alias("leitos_sus"))
    days = F.dayofmonth(F.last_day(F.try_to_date(F.concat(F.col("periodo"), F.lit("-01")))))
    monthly = (fact.join(regions.select("codigo", "regiao"), "codigo")
               .groupBy("regiao", "periodo").agg(
                   F.count(F.lit(1)).alias("municipios"),
                   F.sum("internacoes").alias("internacoes"),
                   F.sum(F.col("internacoes") * F.col("media_permanencia")).alias("pacientes_dia")))
    out = monthly.join(beds, "regiao").withColumn("dias", days)
    occ = F.when(F.col("leitos_sus") > 0, round_half_even(
        F.col("pacientes_dia").cast("double") / (F.col("leitos_sus") * F.col("dias")) * F.lit(100.0), 1))
    return out.select("regiao", "periodo", "municipios", F.col("internacoes").cast("bigint").alias("internacoes"),
                      F.col("pacientes_dia").cast("double").alias("pacientes_dia"),
                      F.col("leitos_sus").cast("bigint").alias("leitos_sus"), "dias",
                      occ.alias("ocupacao_estimada_pct"))
