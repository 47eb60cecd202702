"""Indicator and trend formulas on hand-built units with published answers,
plus the edges of the stay and alert classes."""

from __future__ import annotations

from decimal import Decimal

import pytest

from wardstat.plans.indicators import indicator_table, indicators_view_frame
from wardstat.plans.models import unit_trends

DIM_SCHEMA = ("codigo string, codigo_ibge string, municipio string, regiao_imediata string, "
              "regiao_intermediaria string, mesorregiao string, populacao bigint, ano int, "
              "leitos_existentes bigint, leitos_sus bigint, leitos_sus_10k_hab double, tem_rede_hospitalar boolean")
FACT_SCHEMA = ("codigo string, periodo string, internacoes bigint, valor_total decimal(16,2), "
               "media_permanencia decimal(8,2), custo_medio_internacao double")
CAT_SCHEMA = "codigo string, codigo_capitulo string, capitulo_cid10 string, internacoes bigint"

MONTHS = [f"2025-{m:02d}" if m <= 12 else f"2026-{m - 12:02d}" for m in range(7, 19)]

# A unit with 12 months of admissions and stays (published sample figures).
ADMISSIONS = [477, 441, 470, 485, 420, 425, 454, 417, 426, 435, 455, 455]
STAYS = ["8.6", "9.0", "8.8", "8.5", "9.4", "9.1", "8.4", "8.8", "9.6", "8.6", "8.5", "8.3"]


def _dim_row(code, pop, beds):
    return (code, code + "0", f"U{code}", "r", "R", "m", pop, 2025, beds, beds,
            round(beds / pop * 10000, 2) if pop else 0.0, beds > 0)


def _frames(spark):
    dims = [_dim_row("100001", 35673, 133), _dim_row("100002", 1000, 0), _dim_row("100003", 0, 10),
            _dim_row("100004", 50000, 443), _dim_row("100005", 9000, 10)]
    fact = []
    amount = Decimal("8103843.44")
    per = (amount / 12).quantize(Decimal("0.01"))
    for i, (m, a, s) in enumerate(zip(MONTHS, ADMISSIONS, STAYS)):
        v = per if i < 11 else amount - per * 11
        fact.append(("100001", m, a, v, Decimal(s), 0.0))
    # Unit with missing months: 3, -, 7, 5, 1, -, 5, 2, 5, 6, 5, 6.
    for m, a in zip(MONTHS, [3, None, 7, 5, 1, None, 5, 2, 5, 6, 5, 6]):
        if a is not None:
            fact.append(("100005", m, a, Decimal("100.00"), Decimal("3.00"), 0.0))
    # Critical unit: 43,991 admissions with a mean stay of 3.86.
    fact.append(("100004", MONTHS[0], 43991, Decimal("1000.00"), Decimal("3.86"), 0.0))
    # Admissions with population 0.
    fact.append(("100003", MONTHS[0], 100, Decimal("10.00"), Decimal("20.00"), 0.0))
    return (spark.createDataFrame(dims, DIM_SCHEMA), spark.createDataFrame(fact, FACT_SCHEMA),
            spark.createDataFrame([("100001", "Cap 15", "XV", 10)], CAT_SCHEMA))


@pytest.fixture(scope="module")
def indicators(spark):
    dim, fact, cats = _frames(spark)
    return {r.codigo: r for r in indicator_table(dim, fact, cats).collect()}


def test_published_indicator_row(indicators):
    r = indicators["100001"]
    assert (r.internacoes_12m, r.media_permanencia, r.variacao_trimestral_pct) == (5360, 8.8, -3.1)
    assert (r.internacoes_mil_hab, r.leitos_sus_10k_hab, r.giro_leito_ano) == (150.25, 37.28, 40.3)
    assert (r.ocupacao_estimada_pct, r.custo_medio_internacao) == (97.2, 1511.91)
    assert (r.perfil_permanencia, r.alerta_capacidade, r.perfil_dominante) == ("Permanência elevada", "Atenção", "XV")


def test_unit_without_facts_and_beds(indicators):
    r = indicators["100002"]
    assert (r.internacoes_12m, r.valor_total_12m, r.media_permanencia, r.custo_medio_internacao) == (0, 0.0, 0.0, 0.0)
    assert r.internacoes_prim_trim is None and r.giro_leito_ano is None and r.ocupacao_estimada_pct is None
    assert (r.perfil_permanencia, r.alerta_capacidade) == ("Sem internações", "Não aplicável")


def test_missing_months_and_critical(indicators):
    r = indicators["100005"]
    assert (r.internacoes_prim_trim, r.internacoes_ult_trim, r.variacao_trimestral_pct) == (10, 17, 70.0)
    c = indicators["100004"]
    assert (c.ocupacao_estimada_pct, c.alerta_capacidade) == (105.0, "Crítico")


def test_zero_population_and_long_stay(indicators, spark):
    r = indicators["100003"]
    assert r.internacoes_mil_hab == 0.0 and r.perfil_permanencia == "Longa permanência"
    assert r.alerta_capacidade == "Não aplicável"
    dim, fact, cats = _frames(spark)
    view = {v.codigo: v for v in indicators_view_frame(dim, fact, cats).collect()}
    assert view["100003"].internacoes_mil_hab is None
    assert view["100002"].custo_medio_internacao is None and view["100002"].alerta_capacidade == "Não aplicável"


@pytest.mark.parametrize("stay,label", [("7.99", "Agudos"), ("8.00", "Permanência elevada"),
                                        ("19.99", "Permanência elevada"), ("20.00", "Longa permanência")])
def test_stay_class_edges(spark, stay, label):
    dim = spark.createDataFrame([_dim_row("200001", 1000, 10)], DIM_SCHEMA)
    fact = spark.createDataFrame([("200001", MONTHS[0], 10, Decimal("1.00"), Decimal(stay), 0.0)], FACT_SCHEMA)
    cats = spark.createDataFrame([], CAT_SCHEMA)
    [r] = indicator_table(dim, fact, cats).collect()
    assert r.perfil_permanencia == label


def test_occupancy_rounding_decides_alert(spark):
    """99.96 rounds to 100.0 (critical) in the indicator table but stays
    below 100 (warning) in the SQL form; 84.96 likewise for the warning."""
    # 365 beds, stay 1.00: occupancy = admissions / 365 / 365 * 100.
    rows = [("300001", 133177), ("300002", 113189)]  # 99.96..., 84.96...
    dim = spark.createDataFrame([_dim_row(c, 100000, 365) for c, _ in rows], DIM_SCHEMA)
    fact = spark.createDataFrame([(c, MONTHS[0], a, Decimal("1.00"), Decimal("1.00"), 0.0) for c, a in rows],
                                 FACT_SCHEMA)
    cats = spark.createDataFrame([], CAT_SCHEMA)
    table = {r.codigo: r for r in indicator_table(dim, fact, cats).collect()}
    view = {r.codigo: r for r in indicators_view_frame(dim, fact, cats).collect()}
    assert (table["300001"].ocupacao_estimada_pct, table["300001"].alerta_capacidade) == (100.0, "Crítico")
    assert view["300001"].alerta_capacidade == "Atenção"
    assert (table["300002"].ocupacao_estimada_pct, table["300002"].alerta_capacidade) == (85.0, "Atenção")
    assert view["300002"].alerta_capacidade == "Adequado"


def test_published_trend(spark):
    dim, fact, cats = _frames(spark)
    ind = indicator_table(dim, fact, cats)
    r = {t.codigo: t for t in unit_trends(fact.where("codigo = '100001'"), ind).collect()}["100001"]
    assert (r.media_mensal, r.inclinacao_mes, r.variacao_mensal_pct) == (446.7, -2.22, -0.5)
    assert (r.variacao_anualizada_pct, r.r2, r.classificacao) == (-6.0, 0.122, "Queda")


def test_alert_history_brute_force(spark, sf001):
    import pandas as pd

    from wardstat import jobs
    from wardstat.sources.landed import Landed

    landed = Landed(spark, sf001)
    fact = jobs.fact_of(landed).toPandas()
    dim = jobs.dimension_of(landed).toPandas().set_index("codigo")
    got = jobs.alert_history(spark, sf001).toPandas().set_index(["codigo", "fim"])
    fact["m"] = fact.periodo.str[:4].astype(int) * 12 + fact.periodo.str[5:7].astype(int)
    fact = fact[fact.codigo.isin(dim.index)]
    whole = fact[fact.m >= fact.m.min() + 11]  # windows that lie within the months of the fact
    assert len(got) == len(whole)
    for r in whole.sample(60, random_state=1).itertuples():
        win = fact[(fact.codigo == r.codigo) & (fact.m > r.m - 12) & (fact.m <= r.m)]
        adm = int(win.internacoes.sum())
        stay = round(float(win.media_permanencia.astype(float).mean()) + 0.0, 6)
        row = got.loc[(r.codigo, r.periodo)]
        assert row.internacoes == adm and row.meses == len(win)
        assert abs(row.media_permanencia - stay) <= 0.005 + 1e-9
        beds = dim.loc[r.codigo, "leitos_sus"]
        if beds > 0:
            occ = adm * row.media_permanencia / (beds * 365) * 100
            assert abs(row.ocupacao_estimada_pct - occ) <= 0.05 + 1e-9
        else:
            assert pd.isna(row.ocupacao_estimada_pct)


def test_alert_transitions(spark):
    from wardstat.plans.indicators import alert_transitions

    hist = spark.createDataFrame([
        ("A", "2025-01", "Adequado", 80.0), ("A", "2025-02", "Atenção", 86.0), ("A", "2025-04", "Atenção", 90.0),
        ("A", "2025-05", "Crítico", 101.0), ("B", "2025-01", "Crítico", 120.0), ("B", "2025-02", "Crítico", 121.0),
    ], "codigo string, fim string, alerta_capacidade string, ocupacao_estimada_pct double")
    got = [tuple(r) for r in alert_transitions(hist).orderBy("codigo", "fim").collect()]
    assert got == [("A", "2025-02", "2025-01", "Adequado", "Atenção", 86.0),
                   ("A", "2025-05", "2025-04", "Atenção", "Crítico", 101.0)]
