"""Each check catches one injected fault; warnings never fail the run."""

from __future__ import annotations

from pyspark.sql import functions as F

from wardstat import jobs
from wardstat.operators.checks import QualityFailure, assert_passed
from wardstat.plans import quality
from wardstat.sources.landed import Landed


def _by_check(df):
    return {r["check"]: r for r in df.collect()}


def test_indicator_rules_catch_faults(spark, sf001):
    landed = Landed(spark, sf001)
    ind, dim = jobs.indicators_of(landed), jobs.dimension_of(landed)
    clean = _by_check(quality.check_indicator_rules(ind, dim))
    first = ind.agg(F.min("codigo")).first()[0]
    bad = ind.withColumn("populacao", F.when(F.col("codigo") == first, F.lit(-1)).otherwise(F.col("populacao")))
    bad = bad.withColumn("alerta_capacidade", F.when(F.col("codigo") == first, F.lit("Crítico"))
                         .otherwise(F.col("alerta_capacidade")))
    bad = bad.withColumn("perfil_permanencia", F.when(F.col("codigo") == first, F.lit("Longa permanência"))
                         .otherwise(F.col("perfil_permanencia")))
    got = _by_check(quality.check_indicator_rules(bad.unionByName(bad.where(F.col("codigo") == first)), dim))
    assert got["populacao_nao_negativa"]["observed"] == "2" and not got["populacao_nao_negativa"]["passed"]
    assert not got["alerta_longa_permanencia"]["passed"]
    assert not got["unidades"]["passed"] and clean["unidades"]["passed"]


def test_constraints_catch_duplicates_and_orphans(spark, sf001):
    landed = Landed(spark, sf001)
    dim, fact, cats = jobs.dimension_of(landed), jobs.fact_of(landed), jobs.categories_of(landed)
    state = jobs.state_of(landed)
    dup_dim = dim.unionByName(dim.limit(1))
    orphan = fact.unionByName(fact.limit(1).withColumn("codigo", F.lit("999999")))
    got = _by_check(quality.check_constraints(dup_dim, orphan, cats, state))
    assert got["dim_municipio.pk"]["observed"] == "1"
    assert got["fato_internacao_mes.fk"]["observed"] == "1"
    assert got["dim_municipio.length"]["passed"]


def test_reconcile_warning_edge(spark):
    """A chapter total exactly 0.1% away from the fact total warns."""
    fact = spark.createDataFrame([("350001", "2025-01", 1000)], "codigo string, periodo string, internacoes bigint")
    cats = spark.createDataFrame([("350001", 1001)], "codigo string, internacoes bigint")
    state = spark.createDataFrame([("35", 1000)], "codigo string, internacoes bigint")
    ind = spark.createDataFrame([("350001", 1000)], "codigo string, internacoes_12m bigint")
    got = _by_check(quality.reconcile_totals(fact, state, ind, cats))
    assert got["fato_vs_uf"]["passed"] and got["fato_vs_indicadores"]["passed"]
    assert not got["cid_vs_fato"]["passed"] and got["cid_vs_fato"]["severity"] == "warning"
    cats_ok = spark.createDataFrame([("350001", 1000)], "codigo string, internacoes bigint")
    assert _by_check(quality.reconcile_totals(fact, state, ind, cats_ok))["cid_vs_fato"]["passed"]


def test_report_run_row(spark, sf001):
    report = jobs.quality_report(spark, sf001)
    rows = _by_check(report)
    failed_errors = [c for c, r in rows.items() if c != "run" and r["severity"] == "error" and not r["passed"]]
    assert rows["run"]["observed"] == str(len(failed_errors))
    assert rows["run"]["passed"] == (not failed_errors)
    try:
        assert_passed(report)
        assert not failed_errors
    except QualityFailure:
        assert failed_errors


def test_domains_flag_undeclared(spark, sf001):
    landed = Landed(spark, sf001)
    ind = jobs.indicators_of(landed)
    trends = jobs.trends_of(landed)
    odd = ind.withColumn("alerta_capacidade", F.lit("Estável"))
    got = {(r.coluna, r.valor): r for r in quality.check_domains(odd, trends).collect()}
    assert not got[("alerta_capacidade", "Estável")].no_dominio
    assert all(r.no_dominio for (c, _), r in got.items() if c == "classificacao")
