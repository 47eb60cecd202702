"""Per-unit capacity indicators.

The monthly fact is reduced to one row per unit in a single aggregation
(annual totals and the first/last trimester sums together), the chapter fact
to its dominant chapter with ``min_by`` (map-side combinable), and both are
left-joined to the dimension on ``codigo``.  The edge months of the whole
fact are a tiny table (one row per distinct month) that is broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstat.functions.rounding import round_half_even
from wardstat.plans.star import DIMENSION_COLUMNS

SEM_INTERNACOES = "Sem internações"
LONGA = "Longa permanência"
ELEVADA = "Permanência elevada"
AGUDOS = "Agudos"
NAO_APLICAVEL = "Não aplicável"
CRITICO = "Crítico"
ATENCAO = "Atenção"
ADEQUADO = "Adequado"
SEM_LEITOS = "Sem leitos SUS"

# Declared label domains of the indicator table.
ALERT_LABELS = [CRITICO, ATENCAO, ADEQUADO, SEM_LEITOS, NAO_APLICAVEL]
STAY_LABELS = [SEM_INTERNACOES, LONGA, ELEVADA, AGUDOS]


@dataclass(frozen=True)
class IndicatorParams:
    days: int = 365
    long_stay: float = 20.0
    high_stay: float = 8.0
    critical: float = 100.0
    warning: float = 85.0
    edge_months: int = 3


INDICATOR_COLUMNS = DIMENSION_COLUMNS + [
    "internacoes_12m", "valor_total_12m", "media_permanencia", "internacoes_ult_trim",
    "internacoes_prim_trim", "variacao_trimestral_pct", "perfil_dominante",
    "internacoes_mil_hab", "giro_leito_ano", "ocupacao_estimada_pct",
    "custo_medio_internacao", "perfil_permanencia", "alerta_capacidade",
]


def edge_months(fact: DataFrame, n: int = 3) -> DataFrame:
    """The n smallest and n largest distinct months of the whole fact, with
    flags.  One row per distinct month, so the window runs over a calendar-
    sized table."""
    months = fact.select("periodo").distinct()
    asc = F.row_number().over(Window.orderBy("periodo"))
    desc = F.row_number().over(Window.orderBy(F.desc("periodo")))
    ranked = months.select("periodo", asc.alias("ra"), desc.alias("rd"))
    return ranked.select("periodo", (F.col("ra") <= n).alias("primeiro"),
                         (F.col("rd") <= n).alias("ultimo"))


def unit_rollup(fact: DataFrame, n_edge: int = 3) -> DataFrame:
    """Per unit: sums, exact stay mean and trimester sums in one aggregation.

    Columns: codigo, internacoes_12m, valor_total_12m (decimal, exact),
    soma_permanencia (decimal), meses, internacoes_prim_trim,
    internacoes_ult_trim.
    """
    edges = F.broadcast(edge_months(fact, n_edge))
    flagged = fact.join(edges, "periodo", "left")
    return flagged.groupBy("codigo").agg(
        F.sum("internacoes").alias("internacoes_12m"),
        F.sum("valor_total").alias("valor_total_12m"),
        F.sum("media_permanencia").alias("soma_permanencia"),
        F.count(F.lit(1)).alias("meses"),
        F.sum(F.when(F.col("primeiro"), F.col("internacoes")).otherwise(0)).alias("internacoes_prim_trim"),
        F.sum(F.when(F.col("ultimo"), F.col("internacoes")).otherwise(0)).alias("internacoes_ult_trim"),
    )


def mean_stay(rollup: DataFrame) -> Column:
    """Unweighted mean of the monthly stays: exact decimal sum over rows."""
    return rollup["soma_permanencia"].cast("double") / rollup["meses"]


def trimester_pct(prim: Column, ult: Column, rounder=round_half_even) -> Column:
    return F.when(prim > 0, rounder((ult / prim - F.lit(1.0)) * F.lit(100.0), 1))


def annual_totals(rollup: DataFrame) -> DataFrame:
    return rollup.select(
        "codigo", "internacoes_12m",
        F.col("valor_total_12m").cast("decimal(20,2)").alias("valor_total_12m"),
        mean_stay(rollup).alias("media_permanencia"),
        "meses")


def trimester_change(rollup: DataFrame) -> DataFrame:
    return rollup.select(
        "codigo", "internacoes_prim_trim", "internacoes_ult_trim",
        trimester_pct(F.col("internacoes_prim_trim"), F.col("internacoes_ult_trim"))
        .alias("variacao_trimestral_pct"))


def dominant_category(categories: DataFrame) -> DataFrame:
    """Chapter with most admissions per unit; ties to the smallest chapter code.

    ``row_number() = 1`` is group-limited by Spark inside each task before
    the shuffle."""
    rn = F.row_number().over(Window.partitionBy("codigo")
                             .orderBy(F.desc("internacoes"), F.asc("codigo_capitulo")))
    best = categories.withColumn("_rn", rn).where(F.col("_rn") == 1)
    return best.select("codigo", "codigo_capitulo", "capitulo_cid10", "internacoes")


def _unit_base(dim: DataFrame, fact: DataFrame, categories: DataFrame, n_edge: int) -> DataFrame:
    roll = unit_rollup(fact, n_edge)
    roll = roll.select("*", mean_stay(roll).alias("stay_mean"))
    dom = dominant_category(categories).select(
        "codigo", F.col("capitulo_cid10").alias("perfil_dominante"))
    return dim.join(roll, "codigo", "left").join(dom, "codigo", "left")


def indicator_table(dim: DataFrame, fact: DataFrame, categories: DataFrame,
                    params: IndicatorParams = IndicatorParams()) -> DataFrame:
    """The 25-column indicator table (half-to-even rounding, zero ratios for
    zero denominators, stay rounded before occupancy)."""
    p = params
    base = _unit_base(dim, fact, categories, p.edge_months)
    adm = F.coalesce(F.col("internacoes_12m"), F.lit(0)).cast("bigint")
    val = round_half_even(F.coalesce(F.col("valor_total_12m").cast("double"), F.lit(0.0)), 2)
    stay = round_half_even(F.coalesce(F.col("stay_mean"), F.lit(0.0)), 2)
    pop, sus = F.col("populacao"), F.col("leitos_sus")
    cols = base.select(
        *DIMENSION_COLUMNS,
        adm.alias("internacoes_12m"), val.alias("valor_total_12m"), stay.alias("media_permanencia"),
        F.col("internacoes_ult_trim"), F.col("internacoes_prim_trim"),
        trimester_pct(F.col("internacoes_prim_trim"), F.col("internacoes_ult_trim"))
        .alias("variacao_trimestral_pct"),
        F.col("perfil_dominante"))
    adm, val, stay = F.col("internacoes_12m"), F.col("valor_total_12m"), F.col("media_permanencia")
    occ = F.when(sus > 0, round_half_even(adm * stay / (sus * F.lit(p.days)) * F.lit(100.0), 1))
    with_ratios = cols.select(
        "*",
        F.when(pop > 0, round_half_even(adm / pop * F.lit(1000.0), 2)).otherwise(F.lit(0.0))
        .alias("internacoes_mil_hab"),
        F.when(sus > 0, round_half_even(adm / sus, 1)).alias("giro_leito_ano"),
        occ.alias("ocupacao_estimada_pct"),
        F.when(adm > 0, round_half_even(val / adm, 2)).otherwise(F.lit(0.0))
        .alias("custo_medio_internacao"),
        stay_class(adm, stay, p).alias("perfil_permanencia"))
    return with_ratios.select(
        "*", capacity_alert(F.col("perfil_permanencia"), F.col("ocupacao_estimada_pct"), p)
        .alias("alerta_capacidade"))


def stay_class(adm: Column, stay: Column, p: IndicatorParams = IndicatorParams()) -> Column:
    return (F.when(adm == 0, F.lit(SEM_INTERNACOES))
            .when(stay >= p.long_stay, F.lit(LONGA))
            .when(stay >= p.high_stay, F.lit(ELEVADA))
            .otherwise(F.lit(AGUDOS)))


def capacity_alert(stay_label: Column, occupancy: Column,
                   p: IndicatorParams = IndicatorParams()) -> Column:
    return (F.when(stay_label.isin(LONGA, SEM_INTERNACOES), F.lit(NAO_APLICAVEL))
            .when(occupancy >= p.critical, F.lit(CRITICO))
            .when(occupancy >= p.warning, F.lit(ATENCAO))
            .when(occupancy.isNotNull(), F.lit(ADEQUADO))
            .otherwise(F.lit(SEM_LEITOS)))


def _away(x: str, digits: int) -> str:
    """SQL that rounds half away from zero."""
    scale = f"{10 ** digits}D"
    return f"sign({x}) * floor(abs({x}) * {scale} + 0.5D) / {scale}"


#: The indicators as a SQL view over the star schema: NULL ratios for zero
#: denominators, unrounded stay in occupancy and stay class.  Names in braces
#: stand for the tables.
INDICATORS_VIEW = f"""
WITH meses AS (
  SELECT periodo, row_number() OVER (ORDER BY periodo) AS primeiro, row_number() OVER (ORDER BY periodo DESC) AS ultimo
  FROM (SELECT DISTINCT periodo FROM {{fato_internacao_mes}})
),
totais AS (
  SELECT codigo, sum(internacoes) AS n, CAST(sum(valor_total) AS DOUBLE) AS v,
         CAST(sum(media_permanencia) AS DOUBLE) / count(*) AS m,
         sum(CASE WHEN primeiro <= 3 THEN internacoes ELSE 0 END) AS antes,
         sum(CASE WHEN ultimo <= 3 THEN internacoes ELSE 0 END) AS depois
  FROM {{fato_internacao_mes}} JOIN meses USING (periodo) GROUP BY codigo
),
dominante AS (
  SELECT codigo, capitulo_cid10 FROM (
    SELECT *, row_number() OVER (PARTITION BY codigo ORDER BY internacoes DESC, codigo_capitulo) AS ordem
    FROM {{fato_cid_capitulo}})
  WHERE ordem = 1
),
base AS (
  SELECT u.*, coalesce(n, 0) AS n, coalesce(v, 0D) AS v, coalesce(m, 0D) AS m, antes, depois, capitulo_cid10
  FROM {{dim_municipio}} u LEFT JOIN totais USING (codigo) LEFT JOIN dominante USING (codigo)
),
taxas AS (SELECT *, CASE WHEN leitos_sus > 0 THEN n * m / (leitos_sus * 365) * 100D END AS ocupacao FROM base)
SELECT codigo, municipio, regiao_imediata, regiao_intermediaria, populacao, leitos_existentes, leitos_sus,
       leitos_sus_10k_hab, n AS internacoes_12m, v AS valor_total_12m, {_away('m', 2)} AS media_permanencia,
       capitulo_cid10 AS perfil_dominante,
       CASE WHEN populacao > 0 THEN {_away('(n / populacao * 1000D)', 2)} END AS internacoes_mil_hab,
       CASE WHEN leitos_sus > 0 THEN {_away('(n / leitos_sus)', 1)} END AS giro_leito_ano,
       {_away('ocupacao', 1)} AS ocupacao_estimada_pct,
       CASE WHEN n > 0 THEN {_away('(v / n)', 2)} END AS custo_medio_internacao,
       CASE WHEN antes > 0 THEN rint((depois / antes - 1D) * 100D * 10D) / 10D END AS variacao_trimestral_pct,
       CASE WHEN n = 0 THEN '{SEM_INTERNACOES}' WHEN m >= 20 THEN '{LONGA}' WHEN m >= 8 THEN '{ELEVADA}'
            ELSE '{AGUDOS}' END AS perfil_permanencia,
       CASE WHEN n = 0 OR m >= 20 THEN '{NAO_APLICAVEL}' WHEN leitos_sus = 0 THEN '{SEM_LEITOS}'
            WHEN ocupacao >= 100 THEN '{CRITICO}' WHEN ocupacao >= 85 THEN '{ATENCAO}'
            ELSE '{ADEQUADO}' END AS alerta_capacidade
FROM taxas"""


def indicators_view_frame(dim: DataFrame, fact: DataFrame, categories: DataFrame) -> DataFrame:
    """``INDICATORS_VIEW`` over the given star schema."""
    return dim.sparkSession.sql(INDICATORS_VIEW, dim_municipio=dim, fato_internacao_mes=fact,
                                fato_cid_capitulo=categories)


def alert_history(fact: DataFrame, dim: DataFrame, months: int = 12,
                  params: IndicatorParams = IndicatorParams()) -> DataFrame:
    """Capacity alert of each unit for every trailing window of ``months``
    calendar months that lies within the months of the fact.

    Within a window: admissions are summed, the stay is the unweighted mean
    of the unit's monthly stays present in the window, occupancy is
    admissions x stay / (public beds x days) x 100 with the same rounding
    and class rules as the indicator table.  Windows are a range frame over
    a month index, partitioned by unit, so each unit's months (bounded by
    the calendar) are ordered in one task and missing months are gaps, not
    shifted rows.
    """
    p = params
    idx = (F.substr(F.col("periodo"), F.lit(1), F.lit(4)).cast("int") * 12
           + F.substr(F.col("periodo"), F.lit(6), F.lit(2)).cast("int"))
    rows = fact.where(F.col("periodo").rlike(r"^[0-9]{4}-[0-9]{2}$")).select(
        "codigo", "periodo", idx.alias("_m"), "internacoes",
        F.col("media_permanencia").cast("double").alias("_stay"))
    first_full = rows.agg(F.min("_m") + (months - 1)).scalar()
    w = Window.partitionBy("codigo").orderBy("_m").rangeBetween(-(months - 1), 0)
    rolled = rows.select(
        "codigo", "_m", F.col("periodo").alias("fim"),
        F.sum("internacoes").over(w).alias("internacoes"),
        F.avg("_stay").over(w).alias("_stay"),
        F.count(F.lit(1)).over(w).alias("meses")).where(F.col("_m") >= first_full)
    beds = dim.select("codigo", "leitos_sus")
    joined = rolled.join(beds, "codigo")
    adm = F.col("internacoes").cast("bigint")
    stay = round_half_even(F.col("_stay"), 2)
    sus = F.col("leitos_sus")
    occ = F.when(sus > 0, round_half_even(adm * stay / (sus * F.lit(months * 365.0 / 12.0)) * F.lit(100.0), 1))
    out = joined.select("codigo", "fim", "meses", adm.alias("internacoes"), stay.alias("media_permanencia"),
                        occ.alias("ocupacao_estimada_pct"), stay_class(adm, stay, p).alias("perfil_permanencia"))
    return out.select("*", capacity_alert(F.col("perfil_permanencia"), F.col("ocupacao_estimada_pct"), p)
                      .alias("alerta_capacidade"))


def alert_transitions(history: DataFrame) -> DataFrame:
    """Months where a unit's trailing-window alert changed class, with the
    previous and the new class.  The window is partitioned by unit and
    ordered by month, so it holds one unit's months."""
    w = Window.partitionBy("codigo").orderBy("fim")
    prev = F.lag("alerta_capacidade").over(w)
    prev_end = F.lag("fim").over(w)
    rows = history.select("codigo", "fim", prev_end.alias("fim_anterior"), prev.alias("alerta_anterior"),
                          "alerta_capacidade", "ocupacao_estimada_pct")
    return rows.where(F.col("alerta_anterior").isNotNull()
                      & (F.col("alerta_anterior") != F.col("alerta_capacidade")))
