"""Free tabulations on a small made-up fact."""

from __future__ import annotations

import pytest

from wardstat.plans.tabulation import Tabulation, tabulate

ROWS = [("1", "A", "2025-01", 3), ("1", "B", "2025-02", 4), ("2", "A", "2025-02", 5), ("2", "A", "2025-03", 0), ("3", "C", "2024-12", 7)]


@pytest.fixture()
def fact(spark):
    return spark.createDataFrame(ROWS, "codigo string, codigo_capitulo string, periodo string, internacoes long")


def answer(fact, *request, **options):
    return {(x["linha"], x["coluna"]): x["valor"] for x in tabulate(fact, Tabulation("internacoes", *request, **options)).collect()}


def test_cells_and_totals(fact):
    wanted = {("1", "A"): 3, ("1", "B"): 4, ("1", None): 7, ("2", "A"): 5, ("2", "B"): 0, ("2", None): 5,
              (None, "A"): 8, (None, "B"): 4, (None, None): 12}
    assert answer(fact, "codigo", "codigo_capitulo", months=3) == wanted
    assert answer(fact, "codigo_capitulo", "codigo", months=3) == {(b, a): x for (a, b), x in wanted.items()}


def test_filters_and_listed_months(fact):
    assert answer(fact, "periodo", filters={"codigo": ["2", "9"]}) == {("2025-02", None): 5, ("2025-03", None): 0, (None, None): 5}
    assert answer(fact, "codigo", months=["2025-01", "2020-01"]) == {("1", None): 3, (None, None): 3}
    assert answer(fact, "codigo", "periodo", filters={"codigo_capitulo": ["Z"]}) == {}
    assert answer(fact, "codigo", filters={"codigo_capitulo": ["Z"]}) == {}


@pytest.mark.parametrize("request_", [("media", "codigo"), ("internacoes", "uf"), ("valor_total", "codigo_capitulo"),
                                      ("internacoes", "codigo", "codigo"), ("valor_total", "codigo", None, None, {"sexo": ["F"]})])
def test_unknown_names_are_refused(request_):
    with pytest.raises(ValueError):
        Tabulation(*request_)
