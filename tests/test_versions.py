"""Dated versions of facilities, label matching and unit profiles on rows made up here."""

from __future__ import annotations

import json
from datetime import datetime
from itertools import groupby

from pyspark.sql import functions as F

from wardstat import jobs
from wardstat.plans import facilities, labels, serving
from wardstat.sources.documents import FACILITY_COLUMNS, project_facilities
from wardstat.sources.landed import Landed


def _day(number: int) -> datetime:
    return datetime(2025, 1, number)


def test_versions_of_made_up_documents(spark, scratch_dir):
    """A change and a return to earlier values, a change in another field only, nulls, and an unreadable document."""
    docs = [(1, 1, {"nome_fantasia": "a"}), (2, 2, {"nome_fantasia": "a", "data_atualizacao": "2025-01-02"}),
            (4, 3, {"nome_fantasia": "b"}), (3, 4, {"nome_fantasia": "a"}), (5, 5, {"nome_fantasia": None}), (6, 6, {})]
    rows = [(seq, _day(day), json.dumps({"codigo_cnes": 7, **body})) for seq, day, body in docs]
    rows += [(8, _day(1), '{"codigo_cnes": 8, "nome_fantasia": "later"}'), (7, _day(1), '{"codigo_cnes": 8}'), (9, _day(1), "{")]
    table = spark.createDataFrame(rows, "doc_seq bigint, buscado_em timestamp, documento string")
    versions = facilities.write_facility_versions(table, scratch_dir + "/out")
    got = [(r.codigo_cnes, r.versao, r.valido_de, r.valido_ate, r.nome_fantasia) for r in versions.collect()]
    assert sorted(got, key=lambda x: x[:2]) == [
        (7, 1, _day(1), _day(3), "a"), (7, 2, _day(3), _day(4), "b"), (7, 3, _day(4), _day(5), "a"), (7, 4, _day(5), None, None),
        (8, 1, _day(1), _day(1), None), (8, 2, _day(1), None, "later")]
    then = facilities.facilities_at(versions, F.lit(_day(3))).select("codigo_cnes", "versao").collect()
    assert sorted(map(tuple, then)) == [(7, 2), (8, 2)]
    assert [r.doc_seq for r in spark.read.parquet(scratch_dir + "/out/quarentena").collect()] == [9]


def test_versions_equal_a_plain_walk(spark, odd):
    docs = project_facilities(Landed(spark, odd).facility_docs(), keep=("doc_seq", "buscado_em")).where("legivel").collect()
    expected = []
    for code, own in groupby(sorted(docs, key=lambda r: (r.codigo_cnes, r.buscado_em, r.doc_seq)), lambda r: r.codigo_cnes):
        runs = [(values, next(run).buscado_em) for values, run in groupby(own, lambda r: tuple(r[x] for x in FACILITY_COLUMNS[1:]))]
        ends = [start for _, start in runs[1:]] + [None]
        expected += [(code, i, start, end, *values) for i, ((values, start), end) in enumerate(zip(runs, ends, strict=True), 1)]
    got = jobs.facility_versions(spark, odd).collect()
    assert sorted(map(tuple, got), key=lambda x: x[:2]) == expected and max(x[1] for x in expected) > 1


def test_labels_match_first_equal_then_containing_options(spark):
    requests = spark.createDataFrame([("1", "Doenças do Ouvido"), ("2", "Gravidez"), ("3", "Nada")],
                                     "codigo_capitulo string, capitulo_cid10 string")
    options = spark.createDataFrame(
        [("p", "S", 1, "II. doencas do ouvido", "filtro"), ("p", "S", 2, "DOENÇAS, do-ouvido", "filtro"),
         ("p", "S", 4, "XV. Gravidez e parto", "filtro"), ("p", "S", 3, "Gravidez, parto", "filtro"), ("a", "L", 1, "Gravidez", "linha")],
        "page_id string, lista string, posicao int, opcao string, papel string")
    got = {r.codigo_capitulo: (r.posicao, r.exato) for r in labels.resolve_option_labels(requests, options).collect()}
    assert got == {"1": (2, True), "2": (3, False), "3": (None, None)}


def test_profiles_keep_units_without_models(spark, sf0001):
    ind = jobs.build_indicator_table(spark, sf0001).limit(2)
    one, other = sorted(r.codigo for r in ind.collect())
    clusters = spark.createDataFrame([(one, 2, "p")], "codigo string, cluster int, perfil_cluster string")
    ranking = spark.createDataFrame([(one, 5, 0.5)], "codigo string, posicao int, indice_criticidade double")
    trends = spark.createDataFrame([(other, 1.5, 0.9, "Alta")],
                                   "codigo string, variacao_anualizada_pct double, r2 double, classificacao string")
    got = {r.codigo: (r.cluster, r.posicao, r.classificacao) for r in serving.unit_profile(ind, clusters, ranking, trends).collect()}
    assert got == {one: (2, 5, None), other: (None, None, "Alta")}
