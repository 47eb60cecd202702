"""The whole batch refresh: landed files to star schema, indicators, models,
quality report and serving documents, overwriting outputs.

Each stage is written as Parquet and the next stage reads what was written,
so every stage starts from materialised tables: lineage stays short, a lost
executor only recomputes the current stage, and no stage repeats the work
of the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.operators.checks import assert_passed
from wardstat.plans import facilities as fac
from wardstat.plans import indicators as ind_plans
from wardstat.plans import models, quality, reports, serving, star
from wardstat.sources.landed import Landed
from wardstat.sources.sinks import archive_text_documents, write_table, write_text_documents
from wardstat.sources.documents import load_population, quarantine
from wardstat.sources.pages import crosstab_rows


def run_refresh(spark: SparkSession, base_dir: str, out_dir: str, fail_on_error: bool = False) -> DataFrame:
    """Run every stage; returns (tabela, linhas, caminho) for the outputs."""
    landed = Landed(spark, base_dir)
    out = out_dir.rstrip("/")
    written: dict[str, str] = {}

    def save(name: str, df: DataFrame, partition_by=None) -> DataFrame:
        path = f"{out}/{name}"
        write_table(df, path, partition_by)
        written[name] = path
        return spark.read.parquet(path)

    rows = star.landed_measure_rows({"admissions_month": landed.admissions_month(),
                                     "amount_month": landed.amount_month(),
                                     "stay_month": landed.stay_month()})
    fact = save("fato_internacao_mes", star.monthly_fact(rows), ["periodo"])
    cats = save("fato_cid_capitulo", star.category_fact(landed.admissions_chapter(), landed.chapter_names()))
    state = save("fato_uf_mes", star.state_fact(landed.admissions_state()))
    dim = save("dim_municipio", star.unit_dimension(landed.municipality_docs(), landed.population_records(),
                                                    landed.bed_counts()))
    save("municipios_ilegiveis", star.unreadable_hierarchy_docs(landed.municipality_docs()))
    ind = save("mv_indicadores_municipio", ind_plans.indicator_table(dim, fact, cats))

    load_population(landed.population_records(), out)
    written |= {name: f"{out}/{name}" for name in ("populacao", "populacao_rejeitada")}
    save("paginas_tabuladas", crosstab_rows(landed.tab_pages()))

    docs = landed.facility_docs()
    facilities = save("cnes_estabelecimentos", fac.landed_facilities(docs))
    save("cnes_quarentena", quarantine(docs))
    archive_text_documents(docs, "documento", f"{out}/cnes_documentos_json")
    written["cnes_documentos_json"] = f"{out}/cnes_documentos_json"

    eligible = save("modelo_elegiveis", models.model_eligible_units(ind))
    model = models.fit_clusters(eligible)
    clusters = save("mv_clusters_municipio", model.clusters)
    ranking = save("mv_ranking_criticidade", models.criticality_ranking(eligible))
    trends = save("mv_tendencia_municipio", models.unit_trends(fact, ind))
    metrics = save("modelo_metricas", models.model_metrics(model, clusters, eligible, ranking, trends))

    report = save("relatorio_qualidade", quality.quality_report(
        quality.reconcile_totals(fact, state, ind, cats), quality.check_indicator_rules(ind, dim),
        quality.check_constraints(dim, fact, cats, state), quality.check_domains(ind, trends)))
    save("rede_hospitalar", fac.network_capacity(ind, facilities.drop("doc_seq")))

    profile = save("perfil_municipio", serving.unit_profile(ind, clusters, ranking, trends))
    unit_docs = serving.serving_unit_documents(profile, serving.unit_series(fact),
                                               reports.top_categories_per_unit(cats))
    write_text_documents(unit_docs, "documento", f"{out}/documentos_municipio")
    written["documentos_municipio"] = f"{out}/documentos_municipio"
    summary = serving.serving_summary_document(fact, reports.headline_kpis(ind), reports.monthly_series(fact),
                                               reports.category_share(cats), reports.state_ranking(state), metrics)
    write_text_documents(summary, "documento", f"{out}/documento_resumo")
    written["documento_resumo"] = f"{out}/documento_resumo"

    if fail_on_error:
        assert_passed(report)
    counts = []
    for name, path in written.items():
        reader = spark.read.text(path) if name.startswith("documento") or name.endswith("_json") \
            else spark.read.parquet(path)
        counts.append(reader.agg(F.lit(name).alias("tabela"), F.count(F.lit(1)).alias("linhas"),
                                 F.lit(path).alias("caminho")))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def main(argv=None) -> int:
    import argparse

    from wardstat.operators.checks import QualityFailure
    from wardstat.session import build_session

    parser = argparse.ArgumentParser(description="Run the whole refresh from landed tables.")
    parser.add_argument("--input", required=True, help="folder with the landed Parquet tables")
    parser.add_argument("--output", required=True, help="folder for the outputs (overwritten)")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    try:
        run_refresh(spark, args.input, args.output, fail_on_error=True).show(truncate=False)
    except QualityFailure as exc:
        print(exc)
        return 1
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
