"""Audits of the landed monthly rows: revisions, completeness and month
labels.  All are aggregations keyed by (codigo, periodo[, medida]) over the
long form built by ``star.landed_measure_rows``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.functions.periods import normalize_period
from wardstat.plans.star import values_in_force


def revision_audit(rows: DataFrame) -> DataFrame:
    """Keys landed again with a different value: first and final value,
    change, number of versions and lateness in whole days.

    Three hash aggregates, each combining map-side before its shuffle:
    distinct (time, value) pairs, then per landing instant (smallest and
    largest value, pair count), then per key (``min_by``/``max_by`` on the
    instant, the set of values, which a key's few revisions bound)."""
    keys = ["codigo", "periodo", "medida"]
    pairs = rows.groupBy(*keys, "extraido_em", "valor").agg(F.count(F.lit(1)).alias("_n"))
    instants = pairs.groupBy(*keys, "extraido_em").agg(
        F.min("valor").alias("lo"), F.max("valor").alias("hi"), F.count(F.lit(1)).alias("pares"),
        F.collect_set("valor").alias("valores"))
    agg = instants.groupBy(*keys).agg(
        F.min_by("lo", "extraido_em").alias("primeiro"), F.max_by("hi", "extraido_em").alias("final"),
        F.min("extraido_em").alias("t0"), F.max("extraido_em").alias("t1"),
        F.sum("pares").alias("versoes"),
        F.array_distinct(F.flatten(F.collect_list("valores"))).alias("valores"))
    changed = agg.where(F.size("valores") >= 2)
    first, final = F.col("primeiro"), F.col("final")
    micros = F.unix_micros(F.col("t1")) - F.unix_micros(F.col("t0"))
    return changed.select(
        *keys, first.alias("primeiro"), final.alias("final"),
        F.when(first != 0, (final / first - F.lit(1.0)) * F.lit(100.0)).alias("variacao_pct"),
        F.col("versoes").cast("int").alias("versoes"),
        F.floor(micros / F.lit(86_400_000_000)).cast("int").alias("dias_atraso"))


def unit_month_completeness(rows: DataFrame) -> DataFrame:
    agg = rows.groupBy("codigo", "periodo").agg(
        F.max(F.col("medida") == "internacoes").alias("tem_internacoes"),
        F.max(F.col("medida") == "valor_total").alias("tem_valor"),
        F.max(F.col("medida") == "media_permanencia").alias("tem_permanencia"))
    return agg.where(~(F.col("tem_internacoes") & F.col("tem_valor") & F.col("tem_permanencia")))


def period_normalization(tables: list[DataFrame]) -> DataFrame:
    """Every raw month text of the given tables with its ISO form."""
    raw = tables[0].select("periodo")
    for t in tables[1:]:
        raw = raw.unionByName(t.select("periodo"))
    counted = raw.groupBy("periodo").agg(F.count(F.lit(1)).alias("linhas"))
    return counted.select("periodo", normalize_period(F.col("periodo")).alias("periodo_iso"), "linhas")


def page_measure(html: Column) -> Column:
    """Measure named by a crosstab page's title (case and accents ignored)."""
    from wardstat.functions.text import fold_text

    title = fold_text(F.regexp_extract(html, r"(?is)<title>(.*?)</title>", 1))
    return (F.when(title.contains("intern"), F.lit("internacoes"))
            .when(title.contains("valor"), F.lit("valor_total"))
            .when(title.contains("perman"), F.lit("media_permanencia")))


def crosstab_fact_agreement(pages: DataFrame, cells: DataFrame, rows: DataFrame) -> DataFrame:
    """Each monthly cell printed on a crosstab page against the landed rows
    of the same unit, month and measure.

    ``cells`` are the parsed page rows, ``rows`` the long landed rows.
    situacao: 'igual' (the value in force), 'versao_anterior' (an earlier
    landed value), 'diferente' (no landed value matches) or 'sem_fato'
    (nothing landed for the cell)."""
    measures = pages.select("page_id", page_measure(F.decode(F.col("content"), "ISO-8859-1")).alias("medida"))
    monthly = cells.where(F.col("codigo") != "").join(measures.where(F.col("medida").isNotNull()), "page_id")
    monthly = monthly.select("page_id", "codigo", normalize_period(F.col("coluna")).alias("periodo"),
                             "medida", F.col("valor").alias("valor_pagina"))
    versions = rows.groupBy("codigo", "periodo", "medida").agg(F.collect_set("valor").alias("versoes"))
    landed = values_in_force(rows).select("codigo", "periodo", "medida", F.col("valor").alias("valor_fato")) \
        .join(versions, ["codigo", "periodo", "medida"])
    joined = monthly.join(landed, ["codigo", "periodo", "medida"], "left")
    status = (F.when(F.col("valor_fato").isNull(), F.lit("sem_fato"))
              .when(F.col("valor_pagina") == F.col("valor_fato"), F.lit("igual"))
              .when(F.array_contains(F.col("versoes"), F.col("valor_pagina")), F.lit("versao_anterior"))
              .otherwise(F.lit("diferente")))
    return joined.select("page_id", "codigo", "periodo", "medida", "valor_pagina", "valor_fato",
                         status.alias("situacao"))
