"""The whole refresh and catalog publishing on the smallest scale."""

from __future__ import annotations

import json
import os

from wardstat import jobs
from wardstat.plans import quality
from wardstat.plans.refresh import run_refresh
from wardstat.sources.landed import Landed


def test_refresh_writes_every_stage(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    summary = {r.tabela: r.linhas for r in run_refresh(spark, sf0001, out).collect()}
    landed = Landed(spark, sf0001)
    assert summary["dim_municipio"] == jobs.dimension_of(landed).count()
    assert summary["mv_indicadores_municipio"] == summary["dim_municipio"]
    assert summary["documentos_municipio"] == summary["mv_indicadores_municipio"]
    assert summary["documento_resumo"] == 1
    assert summary["mv_clusters_municipio"] == summary["modelo_elegiveis"]
    assert summary["cnes_estabelecimentos"] == jobs.land_facility_documents(spark, sf0001).count()
    assert summary["cnes_documentos_json"] == landed.facility_docs().count()
    archive, documents = os.path.join(out, "cnes_documentos_json"), [r["documento"] for r in landed.facility_docs().collect()]
    assert sorted(r[0] for r in spark.read.text(archive).collect()) == sorted(documents)
    assert sum(f.stat().st_size for f in os.scandir(archive)) < sum(map(len, documents)) / 3
    assert summary["populacao"] + summary["populacao_rejeitada"] == landed.population_records().count()
    assert summary["paginas_tabuladas"] == jobs.extract_crosstab_pages(spark, sf0001).count()
    report = {r["check"]: r for r in spark.read.parquet(os.path.join(out, "relatorio_qualidade")).collect()}
    assert "run" in report
    doc = json.loads(spark.read.text(os.path.join(out, "documento_resumo")).first()[0])
    assert set(doc) == {"periodo", "kpis", "serie_mensal", "capitulos", "estados", "modelos"}
    # Months are partitions of the fact.
    assert any(name.startswith("periodo=") for name in os.listdir(os.path.join(out, "fato_internacao_mes")))


def test_catalog_views_answer_in_sql(spark, sf0001, scratch_dir):
    listing = {r.objeto: r for r in jobs.publish_catalog(spark, sf0001, database="wardstat_test",
                                                         location=os.path.join(scratch_dir, "cat")).collect()}
    assert {"dim_municipio", "mv_indicadores_municipio", "vw_painel_regional"} <= set(listing)
    assert listing["dim_municipio"].comentario
    panel = spark.sql("SELECT * FROM wardstat_test.vw_painel_regional").count()
    assert panel == jobs.regional_panel(spark, sf0001).count()
    for name in listing:
        uncommented = [c.name for c in spark.catalog.listColumns(f"wardstat_test.{name}") if not c.description]
        assert not uncommented, (name, uncommented)
    for view, job in (("vw_indicadores_municipio", jobs.indicators_sql_view), ("vw_capacidade_rede", jobs.network_capacity)):
        published, expected = spark.table(f"wardstat_test.{view}"), job(spark, sf0001)
        assert published.columns == expected.columns
        assert sorted(map(repr, published.collect())) == sorted(map(repr, expected.collect()))
    crit = spark.sql("SELECT count(*) FROM wardstat_test.vw_municipios_criticos").first()[0]
    ind = jobs.build_indicator_table(spark, sf0001)
    assert crit == ind.where("alerta_capacidade = 'Crítico'").count()


def test_each_changed_figure_fails_its_own_control(spark, sf0001, scratch_dir):
    path = os.path.join(scratch_dir, "summary")
    document = jobs.serving_summary_document(spark, sf0001).first()["documento"]
    os.makedirs(path)

    def failed(text: str) -> list[str]:
        with open(os.path.join(path, "summary.json"), "w", encoding="utf-8") as f:
            f.write(text)
        return [r["check"] for r in quality.check_control_totals(
            quality.published_figures(spark.read.text(path)), recomputed).where("NOT passed").collect()]

    stages = jobs.Stages(Landed(spark, sf0001))
    recomputed = quality.recomputed_figures(stages.fact, stages.dim, stages.cats)
    recomputed = spark.createDataFrame(recomputed.collect(), recomputed.schema)
    assert failed(document) == []
    for figure in ("internacoes", "valor_total", "leitos_sus", "leitos_existentes", "populacao", "municipios",
                   "criticos", "atencao"):
        changed = json.loads(document)
        changed["kpis"][figure] += 1
        assert failed(json.dumps(changed)) == [figure]
    changed = json.loads(document)
    next(m for m in changed["modelos"] if m["metrica"].startswith("tamanho:"))["valor"] += 1
    assert failed(json.dumps(changed)) == ["unidades_cluster"]
