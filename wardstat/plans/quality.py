"""Data-quality checks over the star schema, indicators and model outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.operators.checks import check_row, check_rows, run_row, union_all, zero_violations
from wardstat.plans.indicators import (ALERT_LABELS, ATENCAO, CRITICO, LONGA, NAO_APLICAVEL, STAY_LABELS,
                                       indicator_table)
from wardstat.plans.models import TrendParams, model_eligible_units


def reconcile_totals(fact: DataFrame, state: DataFrame, ind: DataFrame, categories: DataFrame) -> DataFrame:
    f_total = fact.agg(F.coalesce(F.sum("internacoes"), F.lit(0)).alias("F"))
    prefixes = fact.select(F.substr(F.col("codigo"), F.lit(1), F.lit(2)).alias("codigo")).distinct()
    uf = state.join(prefixes, "codigo", "left_semi").agg(F.coalesce(F.sum("internacoes"), F.lit(0)).alias("U"))
    ind_total = ind.agg(F.coalesce(F.sum("internacoes_12m"), F.lit(0)).alias("I"))
    cat_total = categories.agg(F.coalesce(F.sum("internacoes"), F.lit(0)).alias("C"))
    # One-row frames side by side through scalar subqueries.
    totals = f_total.select("F", uf.scalar().alias("U"), ind_total.scalar().alias("I"),
                            cat_total.scalar().alias("C"))
    f, c = F.col("F"), F.col("C")
    within = F.when(f == 0, c == 0).otherwise(F.abs(c - f) < F.lit(0.001) * f)
    return check_rows(totals, [
        ("fato_vs_uf", "error", f, F.col("U")),
        ("fato_vs_indicadores", "error", f, F.col("I")),
        ("cid_vs_fato", "warning", c, f, within),
    ])


def check_indicator_rules(ind: DataFrame, dim: DataFrame) -> DataFrame:
    n_ind = ind.agg(F.count(F.lit(1)).alias("n"))
    units = check_row(n_ind.select("n", dim.agg(F.count(F.lit(1))).scalar().alias("d")),
                      "unidades", "error", F.col("n"), F.col("d"))
    rules = zero_violations(ind, [
        ("populacao_nao_negativa", "error", F.col("populacao") < 0),
        ("internacoes_nao_negativas", "error", F.col("internacoes_12m") < 0),
        ("leitos_sus_ate_existentes", "error", F.col("leitos_sus") > F.col("leitos_existentes")),
        ("ocupacao_sem_leitos", "error",
         F.col("ocupacao_estimada_pct").isNotNull() & (F.col("leitos_sus") == 0)),
        ("alerta_longa_permanencia", "error",
         (F.col("perfil_permanencia") == LONGA) & (F.col("alerta_capacidade") != NAO_APLICAVEL)),
        ("custo_plausivel", "warning",
         (F.col("internacoes_12m") >= 100)
         & ((F.col("custo_medio_internacao") < 100) | (F.col("custo_medio_internacao") > 50000))),
    ])
    return units.unionByName(rules)


def _duplicate_keys(df: DataFrame, name: str, keys: list[str]) -> DataFrame:
    dup = df.groupBy(*keys).count().agg(F.count_if(F.col("count") > 1).alias("x"))
    return check_row(dup, name, "error", F.col("x"), F.lit(0))


def _missing_fk(df: DataFrame, dim: DataFrame, name: str) -> DataFrame:
    missing = df.join(dim.select("codigo"), "codigo", "left_anti").agg(F.count(F.lit(1)).alias("x"))
    return check_row(missing, name, "error", F.col("x"), F.lit(0))


def _bad_length():
    return F.coalesce(F.length("codigo") != 6, F.lit(True))


def check_constraints(dim: DataFrame, fact: DataFrame, categories: DataFrame, state: DataFrame) -> DataFrame:
    def nulls(df, cols):
        cond = F.lit(False)
        for c in cols:
            cond = cond | F.col(c).isNull()
        return cond
    return union_all([
        _duplicate_keys(dim, "dim_municipio.pk", ["codigo"]),
        _duplicate_keys(fact, "fato_internacao_mes.pk", ["codigo", "periodo"]),
        _duplicate_keys(categories, "fato_cid_capitulo.pk", ["codigo", "codigo_capitulo"]),
        _duplicate_keys(state, "fato_uf_mes.pk", ["codigo", "periodo"]),
        zero_violations(dim, [("dim_municipio.not_null", "error", nulls(dim, ["codigo", "municipio", "populacao"])),
                              ("dim_municipio.length", "error", _bad_length())]),
        zero_violations(fact, [("fato_internacao_mes.not_null", "error",
                                nulls(fact, ["codigo", "periodo", "internacoes"])),
                               ("fato_internacao_mes.length", "error", _bad_length())]),
        _missing_fk(fact, dim, "fato_internacao_mes.fk"),
        _missing_fk(categories, dim, "fato_cid_capitulo.fk"),
    ])


def check_domains(ind: DataFrame, trends: DataFrame) -> DataFrame:
    """Observed label values with counts and whether each is declared."""
    spark = ind.sparkSession
    domains = [("alerta_capacidade", v) for v in ALERT_LABELS]
    domains += [("perfil_permanencia", v) for v in STAY_LABELS]
    domains += [("classificacao", v) for v in TrendParams().labels]
    declared = spark.createDataFrame(domains, "coluna string, valor string").withColumn("no_dominio", F.lit(True))
    observed = union_all([
        ind.groupBy(F.lit("alerta_capacidade").alias("coluna"), F.col("alerta_capacidade").alias("valor")).count(),
        ind.groupBy(F.lit("perfil_permanencia").alias("coluna"), F.col("perfil_permanencia").alias("valor")).count(),
        trends.groupBy(F.lit("classificacao").alias("coluna"), F.col("classificacao").alias("valor")).count(),
    ])
    joined = observed.join(F.broadcast(declared), ["coluna", "valor"], "left")
    return joined.select("coluna", "valor", F.col("count").cast("bigint").alias("linhas"),
                         F.coalesce(F.col("no_dominio"), F.lit(False)).alias("no_dominio"))


def domain_checks(domains: DataFrame) -> DataFrame:
    """Domain findings as check rows: undeclared values per column."""
    per = domains.groupBy("coluna").agg(F.sum(F.when(~F.col("no_dominio"), F.col("linhas")).otherwise(0)).alias("x"))
    return per.select(F.concat(F.lit("dominio."), F.col("coluna")).alias("check"), F.lit("error").alias("severity"),
                      (F.col("x") == 0).alias("passed"), F.col("x").cast("string").alias("observed"),
                      F.lit("0").alias("expected"))


def quality_report(reconcile: DataFrame, rules: DataFrame, constraints: DataFrame,
                   domains: DataFrame) -> DataFrame:
    body = union_all([reconcile, rules, constraints, domain_checks(domains)])
    return body.unionByName(run_row(body))


#: Control figures of a published summary document.
CONTROL_FIGURES = ("internacoes bigint, valor_total decimal(22,2), leitos_sus bigint, leitos_existentes bigint, "
                   "populacao bigint, municipios bigint, criticos bigint, atencao bigint")


def published_figures(summary: DataFrame) -> DataFrame:
    """The control figures in a summary document (one row, column ``value``)."""
    schema = f"kpis struct<{CONTROL_FIGURES.replace(' ', ':').replace(',:', ', ')}>, " \
             "modelos array<struct<metrica:string, valor:double>>"
    doc = summary.select(F.from_json("value", schema).alias("d")).select("d.*")
    sizes = F.filter("modelos", lambda m: m["metrica"].startswith("tamanho:"))
    clustered = F.aggregate(sizes, F.lit(0.0), lambda a, m: a + m["valor"]).cast("bigint")
    return doc.select("kpis.*", clustered.alias("unidades_cluster"))


def recomputed_figures(fact: DataFrame, dim: DataFrame, categories: DataFrame) -> DataFrame:
    """The control figures worked out anew from the star schema."""
    inside = fact.join(dim.select("codigo"), "codigo", "left_semi").agg(
        F.sum("internacoes").cast("bigint").alias("internacoes"),
        F.sum("valor_total").cast("decimal(22,2)").alias("valor_total"))
    units = dim.agg(F.struct(F.sum("leitos_sus").cast("bigint").alias("leitos_sus"),
                             F.sum("leitos_existentes").cast("bigint").alias("leitos_existentes"),
                             F.sum("populacao").cast("bigint").alias("populacao"),
                             F.count(F.lit(1)).alias("municipios"))).scalar()
    ind = indicator_table(dim, fact, categories)
    alerts = ind.agg(F.struct(F.count_if(F.col("alerta_capacidade") == CRITICO).alias("criticos"),
                              F.count_if(F.col("alerta_capacidade") == ATENCAO).alias("atencao"))).scalar()
    clustered = model_eligible_units(ind).agg(F.count(F.lit(1))).scalar()
    return inside.select("*", units.alias("u"), alerts.alias("a"), clustered.alias("unidades_cluster")).select(
        "internacoes", "valor_total", "u.*", "a.*", "unidades_cluster")


def check_control_totals(published: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Published figures against recomputed ones, both one-row frames with
    the same numeric columns; passed only on equality."""
    joined = published.select(F.struct(*published.columns).alias("p")).select(
        "p", recomputed.select(F.struct(*recomputed.columns)).scalar().alias("r"))
    return check_rows(joined, [(c, "error", F.col(f"p.{c}"), F.col(f"r.{c}")) for c in published.columns])
