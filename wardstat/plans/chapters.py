"""Monthly admissions per ICD-10 chapter and their trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstat.functions.periods import normalize_period
from wardstat.plans.models import fitted_trend
from wardstat.plans.reference_sql import half_even, iso_month


def chapter_month_fact(rows: DataFrame, chapter_names: DataFrame) -> DataFrame:
    """Admissions per unit, chapter and month from the latest landed revision
    of each cell; a revision to 0 removes the cell.

    Same-instant ties take the larger value.  Both aggregates combine inside
    each task before their shuffle; the chapter names are a fixed lookup.
    """
    cells = rows.select(F.trim("codigo").alias("codigo"), F.trim("capitulo_cid10").alias("codigo_capitulo"),
                        normalize_period(F.col("periodo")).alias("periodo"), "internacoes", "extraido_em")
    cells = cells.where((F.col("codigo") != "") & F.col("internacoes").isNotNull() & ~F.isnan("internacoes")
                        & ~F.lower("codigo_capitulo").isin("total", "nan"))
    key = ["codigo", "codigo_capitulo", "periodo"]
    per_instant = cells.groupBy(*key, "extraido_em").agg(F.max("internacoes").alias("valor"))
    in_force = per_instant.groupBy(*key).agg(F.max_by("valor", "extraido_em").alias("valor")).where("valor > 0")
    names = F.broadcast(chapter_names.select("codigo_capitulo", F.col("capitulo_cid10").alias("nome")))
    return in_force.join(names, "codigo_capitulo", "left").select(
        *key, F.coalesce("nome", "codigo_capitulo").alias("capitulo_cid10"),
        F.col("valor").cast("bigint").alias("internacoes"))


def chapter_trends(fact: DataFrame) -> DataFrame:
    """Least-squares line through each chapter's monthly admissions over all
    units, with its growth class.  A month without admissions counts as 0, so
    it adds to the sums over x alone."""
    per_month = fact.groupBy("codigo_capitulo", "capitulo_cid10", "periodo").agg(
        F.sum("internacoes").cast("double").alias("y"))
    months = fact.select("periodo").distinct().select(
        "periodo", (F.row_number().over(Window.orderBy("periodo")) - 1).alias("x"))
    x, y = F.col("x"), F.col("y")
    axis = months.agg(F.struct(F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"),
                               F.sum(x * x).alias("sxx"))).scalar()
    sums = per_month.join(F.broadcast(months), "periodo").groupBy("codigo_capitulo", "capitulo_cid10").agg(
        F.sum("y").alias("sy"), F.sum(x * y).alias("sxy"), F.sum(y * y).alias("syy"))
    sums = sums.withColumn("axis", axis).select("*", "axis.*")
    return fitted_trend(sums, ["codigo_capitulo", "capitulo_cid10", F.col("sy").cast("bigint").alias("internacoes")])


CHAPTER_MONTH_FACT_SQL = f"""
WITH cells AS (
  SELECT trim(codigo) AS codigo, trim(capitulo_cid10) AS codigo_capitulo, {iso_month('periodo')} AS periodo,
         internacoes, extraido_em
  FROM admissions_chapter_month
  WHERE trim(codigo) <> '' AND internacoes IS NOT NULL AND NOT isnan(internacoes)
    AND lower(trim(capitulo_cid10)) NOT IN ('total', 'nan')
  QUALIFY row_number() OVER (PARTITION BY trim(codigo), trim(capitulo_cid10), {iso_month('periodo')}
                             ORDER BY extraido_em DESC, internacoes DESC) = 1
)
SELECT c.codigo, c.codigo_capitulo, c.periodo, coalesce(n.capitulo_cid10, c.codigo_capitulo) AS capitulo_cid10,
       CAST(trunc(c.internacoes) AS BIGINT) AS internacoes
FROM cells c LEFT JOIN chapter_names n ON n.codigo_capitulo = c.codigo_capitulo
WHERE c.internacoes > 0"""

CHAPTER_TRENDS_SQL = f"""
WITH f AS ({CHAPTER_MONTH_FACT_SQL}),
months AS (SELECT periodo, row_number() OVER (ORDER BY periodo) - 1 AS x FROM (SELECT DISTINCT periodo FROM f)),
chapters AS (SELECT DISTINCT codigo_capitulo, capitulo_cid10 FROM f),
totals AS (SELECT codigo_capitulo, periodo, sum(internacoes) AS y FROM f GROUP BY ALL),
series AS (
  SELECT c.codigo_capitulo, c.capitulo_cid10, m.x, CAST(coalesce(t.y, 0) AS DOUBLE) AS y
  FROM chapters c CROSS JOIN months m
  LEFT JOIN totals t ON t.codigo_capitulo = c.codigo_capitulo AND t.periodo = m.periodo
),
fit AS (
  SELECT codigo_capitulo, capitulo_cid10, CAST(sum(y) AS BIGINT) AS internacoes, avg(y) AS mean,
         CASE WHEN count(*) > 1 THEN regr_slope(y, x) ELSE 0 END AS slope,
         CASE WHEN count(*) > 1 AND min(y) < max(y) THEN regr_r2(y, x) ELSE 0 END AS r2
  FROM series GROUP BY codigo_capitulo, capitulo_cid10
),
rounded AS (
  SELECT codigo_capitulo, capitulo_cid10, internacoes, {half_even('mean', 1)} AS media_mensal,
         {half_even('slope', 2)} AS inclinacao_mes, {half_even('slope / mean * 100', 2)} AS variacao_mensal_pct,
         {half_even('slope / mean * 1200', 1)} AS variacao_anualizada_pct, {half_even('r2', 3)} AS r2
  FROM fit
)
SELECT *, CASE WHEN variacao_mensal_pct <= -1 THEN 'Queda forte' WHEN variacao_mensal_pct <= -0.25 THEN 'Queda'
               WHEN variacao_mensal_pct <= 0.25 THEN 'Estavel' WHEN variacao_mensal_pct <= 1 THEN 'Alta'
               ELSE 'Alta forte' END AS classificacao
FROM rounded"""
