"""Serving tables and JSON documents for dashboards and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstat.functions.rounding import nan_to_null

PROFILE_COLUMNS = [
    "codigo", "municipio", "regiao_intermediaria", "populacao", "leitos_sus", "leitos_sus_10k_hab",
    "internacoes_12m", "valor_total_12m", "media_permanencia", "internacoes_mil_hab", "giro_leito_ano",
    "ocupacao_estimada_pct", "custo_medio_internacao", "variacao_trimestral_pct", "perfil_dominante",
    "perfil_permanencia", "alerta_capacidade", "cluster", "perfil_cluster", "posicao",
    "indice_criticidade", "variacao_anualizada_pct", "r2", "classificacao",
]

JSON_OPTIONS = {"ignoreNullFields": "false"}


def unit_profile(ind: DataFrame, clusters: DataFrame, ranking: DataFrame, trends: DataFrame) -> DataFrame:
    """Indicators left-joined to the three model outputs on codigo."""
    c = clusters.select("codigo", "cluster", "perfil_cluster")
    r = ranking.select("codigo", "posicao", "indice_criticidade")
    t = trends.select("codigo", "variacao_anualizada_pct", "r2", "classificacao")
    return ind.join(c, "codigo", "left").join(r, "codigo", "left").join(t, "codigo", "left") \
        .select(*PROFILE_COLUMNS)


def unit_series(fact: DataFrame) -> DataFrame:
    """Month-ordered admissions per unit with a positive total (a unit's
    months are bounded by the calendar, so the list is small)."""
    agg = fact.groupBy("codigo").agg(
        F.sort_array(F.collect_list(F.struct("periodo", "internacoes"))).alias("serie"),
        F.sum("internacoes").alias("total"))
    return agg.where(F.col("total") > 0).select(
        "codigo", F.col("serie").cast("array<struct<periodo:string,internacoes:bigint>>").alias("serie"),
        F.size("serie").cast("int").alias("meses"), F.col("total").cast("bigint").alias("total"))


def _json_safe(df: DataFrame) -> list:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(nan_to_null(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return cols


def serving_unit_documents(profile: DataFrame, series: DataFrame, top: DataFrame) -> DataFrame:
    """One JSON document per unit: profile fields, monthly series and top
    chapters; nulls kept as JSON null."""
    tops = top.groupBy("codigo").agg(
        F.sort_array(F.collect_list(F.struct("posicao", "capitulo_cid10", "internacoes"))).alias("t"))
    tops = tops.select("codigo", F.transform("t", lambda s: F.struct(
        s["capitulo_cid10"].alias("capitulo_cid10"), s["internacoes"].alias("internacoes"))).alias("top_capitulos"))
    ser = series.select("codigo", "serie")
    joined = profile.select(*_json_safe(profile)).join(ser, "codigo", "left").join(tops, "codigo", "left")
    empty_series = F.array().cast("array<struct<periodo:string,internacoes:bigint>>")
    empty_top = F.array().cast("array<struct<capitulo_cid10:string,internacoes:bigint>>")
    doc = F.struct(*[F.col(c) for c in profile.columns],
                   F.coalesce(F.col("serie"), empty_series).alias("serie"),
                   F.coalesce(F.col("top_capitulos"), empty_top).alias("top_capitulos"))
    return joined.select("codigo", F.to_json(doc, JSON_OPTIONS).alias("documento"))


def serving_summary_document(fact: DataFrame, kpis: DataFrame, series: DataFrame, shares: DataFrame,
                             states: DataFrame, metrics: DataFrame) -> DataFrame:
    """One summary document.  Each list is over a calendar- or lookup-sized
    table (months, chapters, states, model figures), gathered by a scalar
    subquery."""
    def listed(df, order):
        return df.agg(F.sort_array(F.collect_list(F.struct(*order, *[c for c in df.columns
                                                                      if c not in order])))).scalar()
    period = fact.agg(F.struct(F.min("periodo").alias("inicio"), F.max("periodo").alias("fim"))).scalar()
    kpi = kpis.select(F.struct(*_json_safe(kpis)).alias("k")).agg(F.first("k")).scalar()
    ranked_states = states.select(*_json_safe(states))
    doc = F.struct(period.alias("periodo"), kpi.alias("kpis"),
                   listed(series.select("periodo", "internacoes", F.col("valor_total").cast("double").alias("valor_total"),
                                        "custo_medio"), ["periodo"]).alias("serie_mensal"),
                   listed(shares.select(*_json_safe(shares)), ["codigo_capitulo"]).alias("capitulos"),
                   listed(ranked_states, ["posicao"]).alias("estados"),
                   listed(metrics.select(*_json_safe(metrics)), ["modelo", "metrica"]).alias("modelos"))
    spark = fact.sparkSession
    return spark.range(1).select(F.lit("resumo").alias("documento_id"), F.to_json(doc, JSON_OPTIONS).alias("documento"))
