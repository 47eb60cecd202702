"""Reference SQL (DuckDB dialect) that states what the core jobs return.

Tests run these statements in DuckDB over the same landed Parquet tables
(registered as views under their table names) and compare the results with
the Spark jobs.  The statements are written independently of the Spark
plans: window functions and ``QUALIFY`` instead of aggregates, joins in
plain SQL.  Rounding uses the same rules: half to even is
``round_even(x * 10^d, 0) / 10^d``; half away from zero is
``sign(x) * floor(abs(x) * 10^d + 0.5) / 10^d``.
"""

from __future__ import annotations


def iso_month(col: str) -> str:
    months = ["jan", "fev", "mar", "abr", "mai", "jun", "jul", "ago", "set", "out", "nov", "dez"]
    cases = " ".join(f"WHEN '{m}' THEN '{i:02d}'" for i, m in enumerate(months, 1))
    return (f"CASE WHEN strpos({col}, '/') > 0 THEN split_part({col}, '/', 1) || '-' || "
            f"coalesce(CASE lower(left(trim(substr({col}, strpos({col}, '/') + 1)), 3)) {cases} END, '01') "
            f"ELSE {col} END")


def half_even(x: str, d: int) -> str:
    return f"(round_even(({x}) * {10 ** d}.0, 0) / {10 ** d}.0)"


def half_away(x: str, d: int) -> str:
    return f"(sign({x}) * floor(abs({x}) * {10 ** d}.0 + 0.5) / {10 ** d}.0)"


LANDED_ROWS_CTE = f"""
landed AS (
  SELECT trim(codigo) AS codigo, {iso_month('periodo')} AS periodo, periodo AS periodo_bruto,
         'internacoes' AS medida, internacoes AS valor, extraido_em
  FROM admissions_month WHERE trim(codigo) <> '' AND internacoes IS NOT NULL
  UNION ALL
  SELECT trim(codigo), {iso_month('periodo')}, periodo, 'valor_total', valor_total, extraido_em
  FROM amount_month WHERE trim(codigo) <> '' AND valor_total IS NOT NULL
  UNION ALL
  SELECT trim(codigo), {iso_month('periodo')}, periodo, 'media_permanencia', media_permanencia, extraido_em
  FROM stay_month WHERE trim(codigo) <> '' AND media_permanencia IS NOT NULL
),
in_force AS (
  SELECT codigo, periodo, medida, valor, extraido_em FROM landed
  QUALIFY row_number() OVER (PARTITION BY codigo, periodo, medida
                             ORDER BY extraido_em DESC, valor DESC) = 1
)"""

MONTHLY_FACT_CTE = LANDED_ROWS_CTE + f""",
fact_raw AS (
  SELECT codigo, periodo,
         CAST(trunc(coalesce(max(valor) FILTER (WHERE medida = 'internacoes'), 0)) AS BIGINT) AS internacoes,
         {half_even("coalesce(max(valor) FILTER (WHERE medida = 'valor_total'), 0)", 2)} AS val,
         {half_even("coalesce(max(valor) FILTER (WHERE medida = 'media_permanencia'), 0)", 2)} AS stay
  FROM in_force GROUP BY codigo, periodo
),
fact AS (
  SELECT codigo, periodo, internacoes,
         CAST(val AS DECIMAL(16,2)) AS valor_total,
         CAST(stay AS DECIMAL(8,2)) AS media_permanencia,
         CASE WHEN internacoes > 0 THEN {half_even('val / internacoes', 2)} ELSE 0.0 END AS custo_medio_internacao
  FROM fact_raw
)"""

CATEGORY_FACT_CTE = """
cat_rows AS (
  SELECT DISTINCT trim(codigo) AS codigo, municipio, trim(capitulo_cid10) AS codigo_capitulo, internacoes
  FROM admissions_chapter
  WHERE trim(codigo) <> '' AND lower(trim(capitulo_cid10)) NOT IN ('total', 'nan')
),
cat_sum AS (
  SELECT codigo, codigo_capitulo, sum(coalesce(internacoes, 0)) AS n FROM cat_rows GROUP BY ALL
),
categories AS (
  SELECT s.codigo, s.codigo_capitulo, coalesce(c.capitulo_cid10, s.codigo_capitulo) AS capitulo_cid10,
         CAST(s.n AS BIGINT) AS internacoes
  FROM cat_sum s LEFT JOIN chapter_names c ON c.codigo_capitulo = s.codigo_capitulo
  WHERE s.n > 0
)"""

STATE_FACT_CTE = f"""
state AS (
  SELECT codigo, uf, {iso_month('periodo')} AS periodo,
         CAST(trunc(coalesce(internacoes, 0)) AS BIGINT) AS internacoes
  FROM admissions_state
)"""


def _jstr(path: str) -> str:
    return (f"CASE WHEN json_type(body, '{path}') = 'VARCHAR' "
            f"THEN json_extract_string(body, '{path}') END")


HIERARCHY_CTE = f"""
docs AS (
  SELECT line_no, body FROM municipality_docs WHERE json_valid(body)
),
flat AS (
  SELECT line_no,
         left(CAST(CAST(json_extract(body, '$.id') AS BIGINT) AS VARCHAR), 6) AS codigo,
         CAST(CAST(json_extract(body, '$.id') AS BIGINT) AS VARCHAR) AS codigo_ibge,
         trim({_jstr('$.nome')}) AS municipio,
         {_jstr('$."regiao-imediata".nome')} AS regiao_imediata,
         {_jstr('$."regiao-imediata"."regiao-intermediaria".nome')} AS regiao_intermediaria,
         {_jstr('$.microrregiao.mesorregiao.nome')} AS mesorregiao
  FROM docs WHERE json_type(body, '$.id') IN ('UBIGINT', 'BIGINT')
)"""

UNIT_DIMENSION_CTE = HIERARCHY_CTE + f""",
units AS (
  SELECT * FROM flat QUALIFY row_number() OVER (PARTITION BY codigo ORDER BY line_no) = 1
),
pop AS (
  SELECT left(d1c, 6) AS codigo, CAST(v AS BIGINT) AS populacao, TRY_CAST(d3n AS INTEGER) AS ano
  FROM population_records WHERE position > 0 AND regexp_full_match(v, '[0-9]+')
  QUALIFY row_number() OVER (PARTITION BY left(d1c, 6) ORDER BY response_id DESC, position DESC) = 1
),
beds AS (
  SELECT codigo, max(coalesce(leitos_existentes, 0)) AS leitos_existentes,
         max(coalesce(leitos_sus, 0)) AS leitos_sus
  FROM bed_counts GROUP BY codigo
),
dim AS (
  SELECT u.codigo, u.codigo_ibge, u.municipio, u.regiao_imediata, u.regiao_intermediaria, u.mesorregiao,
         coalesce(p.populacao, 0) AS populacao, p.ano,
         CAST(coalesce(b.leitos_existentes, 0) AS BIGINT) AS leitos_existentes,
         CAST(coalesce(b.leitos_sus, 0) AS BIGINT) AS leitos_sus,
         CASE WHEN coalesce(p.populacao, 0) > 0
              THEN {half_even('coalesce(b.leitos_sus, 0) / p.populacao * 10000', 2)} ELSE 0.0 END AS leitos_sus_10k_hab,
         coalesce(b.leitos_existentes, 0) > 0 AS tem_rede_hospitalar
  FROM units u LEFT JOIN pop p ON p.codigo = u.codigo LEFT JOIN beds b ON b.codigo = u.codigo
)"""

UNIT_ROLLUP_CTE = """
months AS (SELECT DISTINCT periodo FROM fact),
edges AS (
  SELECT periodo,
         row_number() OVER (ORDER BY periodo) <= 3 AS primeiro,
         row_number() OVER (ORDER BY periodo DESC) <= 3 AS ultimo
  FROM months
),
rollup AS (
  SELECT f.codigo, sum(f.internacoes) AS internacoes_12m, sum(f.valor_total) AS valor_total_12m,
         CAST(sum(f.media_permanencia) AS DOUBLE) / count(*) AS stay_mean, count(*) AS meses,
         sum(CASE WHEN e.primeiro THEN f.internacoes ELSE 0 END) AS internacoes_prim_trim,
         sum(CASE WHEN e.ultimo THEN f.internacoes ELSE 0 END) AS internacoes_ult_trim
  FROM fact f JOIN edges e USING (periodo) GROUP BY f.codigo
),
dominant AS (
  SELECT codigo, codigo_capitulo, capitulo_cid10, internacoes FROM categories
  QUALIFY row_number() OVER (PARTITION BY codigo ORDER BY internacoes DESC, codigo_capitulo) = 1
)"""

INDICATOR_CTE = f"""
ind_base AS (
  SELECT d.*,
         CAST(coalesce(r.internacoes_12m, 0) AS BIGINT) AS adm,
         {half_even('coalesce(CAST(r.valor_total_12m AS DOUBLE), 0)', 2)} AS val,
         {half_even('coalesce(r.stay_mean, 0)', 2)} AS stay,
         r.internacoes_ult_trim, r.internacoes_prim_trim,
         CASE WHEN r.internacoes_prim_trim > 0
              THEN {half_even('(r.internacoes_ult_trim / r.internacoes_prim_trim - 1.0) * 100.0', 1)} END
           AS variacao_trimestral_pct,
         dm.capitulo_cid10 AS perfil_dominante
  FROM dim d LEFT JOIN rollup r ON r.codigo = d.codigo LEFT JOIN dominant dm ON dm.codigo = d.codigo
),
ind_ratios AS (
  SELECT *,
         CASE WHEN populacao > 0 THEN {half_even('adm / populacao * 1000.0', 2)} ELSE 0.0 END AS internacoes_mil_hab,
         CASE WHEN leitos_sus > 0 THEN {half_even('adm / leitos_sus', 1)} END AS giro_leito_ano,
         CASE WHEN leitos_sus > 0 THEN {half_even('adm * stay / (leitos_sus * 365) * 100.0', 1)} END AS ocupacao_estimada_pct,
         CASE WHEN adm > 0 THEN {half_even('val / adm', 2)} ELSE 0.0 END AS custo_medio_internacao,
         CASE WHEN adm = 0 THEN 'Sem internações' WHEN stay >= 20 THEN 'Longa permanência'
              WHEN stay >= 8 THEN 'Permanência elevada' ELSE 'Agudos' END AS perfil_permanencia
  FROM ind_base
),
ind AS (
  SELECT codigo, codigo_ibge, municipio, regiao_imediata, regiao_intermediaria, mesorregiao,
         populacao, ano, leitos_existentes, leitos_sus, leitos_sus_10k_hab, tem_rede_hospitalar,
         adm AS internacoes_12m, val AS valor_total_12m, stay AS media_permanencia,
         internacoes_ult_trim, internacoes_prim_trim, variacao_trimestral_pct, perfil_dominante,
         internacoes_mil_hab, giro_leito_ano, ocupacao_estimada_pct, custo_medio_internacao,
         perfil_permanencia,
         CASE WHEN perfil_permanencia IN ('Longa permanência', 'Sem internações') THEN 'Não aplicável'
              WHEN ocupacao_estimada_pct >= 100 THEN 'Crítico'
              WHEN ocupacao_estimada_pct >= 85 THEN 'Atenção'
              WHEN ocupacao_estimada_pct IS NOT NULL THEN 'Adequado'
              ELSE 'Sem leitos SUS' END AS alerta_capacidade
  FROM ind_ratios
)"""

_ALL_CTES = ",".join([MONTHLY_FACT_CTE, CATEGORY_FACT_CTE, UNIT_DIMENSION_CTE,
                      UNIT_ROLLUP_CTE, INDICATOR_CTE])
_INDICATOR_WITH = "WITH " + _ALL_CTES

MONTHLY_FACT_SQL = "WITH " + MONTHLY_FACT_CTE + "\nSELECT * FROM fact"
CATEGORY_FACT_SQL = "WITH " + CATEGORY_FACT_CTE + "\nSELECT * FROM categories"
STATE_FACT_SQL = "WITH " + STATE_FACT_CTE + "\nSELECT * FROM state"
UNIT_DIMENSION_SQL = "WITH " + UNIT_DIMENSION_CTE + "\nSELECT * FROM dim"
INDICATOR_TABLE_SQL = _INDICATOR_WITH + "\nSELECT * FROM ind"

UNIT_ANNUAL_TOTALS_SQL = ("WITH " + MONTHLY_FACT_CTE + "," + CATEGORY_FACT_CTE + "," + UNIT_ROLLUP_CTE +
                          """
SELECT codigo, CAST(internacoes_12m AS BIGINT) AS internacoes_12m,
       CAST(valor_total_12m AS DECIMAL(20,2)) AS valor_total_12m, stay_mean AS media_permanencia, meses
FROM rollup""")

TRIMESTER_CHANGE_SQL = ("WITH " + MONTHLY_FACT_CTE + "," + CATEGORY_FACT_CTE + "," + UNIT_ROLLUP_CTE +
                        f"""
SELECT codigo, CAST(internacoes_prim_trim AS BIGINT) AS internacoes_prim_trim,
       CAST(internacoes_ult_trim AS BIGINT) AS internacoes_ult_trim,
       CASE WHEN internacoes_prim_trim > 0
            THEN {half_even('(internacoes_ult_trim / internacoes_prim_trim - 1.0) * 100.0', 1)} END
         AS variacao_trimestral_pct
FROM rollup""")

DOMINANT_CATEGORY_SQL = "WITH " + CATEGORY_FACT_CTE + """
SELECT codigo, codigo_capitulo, capitulo_cid10, internacoes FROM categories
QUALIFY row_number() OVER (PARTITION BY codigo ORDER BY internacoes DESC, codigo_capitulo) = 1"""

INDICATORS_SQL_VIEW_SQL = _INDICATOR_WITH + f""",
v AS (
  SELECT d.*, CAST(coalesce(r.internacoes_12m, 0) AS BIGINT) AS adm,
         coalesce(CAST(r.valor_total_12m AS DOUBLE), 0) AS val, coalesce(r.stay_mean, 0) AS m,
         r.internacoes_prim_trim, r.internacoes_ult_trim, dm.capitulo_cid10 AS perfil_dominante
  FROM dim d LEFT JOIN rollup r ON r.codigo = d.codigo LEFT JOIN dominant dm ON dm.codigo = d.codigo
),
v2 AS (
  SELECT *, CASE WHEN leitos_sus > 0 THEN adm * m / (leitos_sus * 365) * 100.0 END AS occ FROM v
)
SELECT codigo, municipio, regiao_imediata, regiao_intermediaria, populacao, leitos_existentes, leitos_sus,
       leitos_sus_10k_hab, adm AS internacoes_12m, val AS valor_total_12m, {half_away('m', 2)} AS media_permanencia,
       perfil_dominante,
       CASE WHEN populacao > 0 THEN {half_away('adm / populacao * 1000.0', 2)} END AS internacoes_mil_hab,
       CASE WHEN leitos_sus > 0 THEN {half_away('adm / leitos_sus', 1)} END AS giro_leito_ano,
       {half_away('occ', 1)} AS ocupacao_estimada_pct,
       CASE WHEN adm > 0 THEN {half_away('val / adm', 2)} END AS custo_medio_internacao,
       CASE WHEN internacoes_prim_trim > 0
            THEN {half_even('(internacoes_ult_trim / internacoes_prim_trim - 1.0) * 100.0', 1)} END
         AS variacao_trimestral_pct,
       CASE WHEN adm = 0 THEN 'Sem internações' WHEN m >= 20 THEN 'Longa permanência'
            WHEN m >= 8 THEN 'Permanência elevada' ELSE 'Agudos' END AS perfil_permanencia,
       CASE WHEN adm = 0 OR m >= 20 THEN 'Não aplicável' WHEN leitos_sus = 0 THEN 'Sem leitos SUS'
            WHEN occ >= 100 THEN 'Crítico' WHEN occ >= 85 THEN 'Atenção' ELSE 'Adequado' END
         AS alerta_capacidade
FROM v2"""

OVER_CAPACITY_UNITS_SQL = _INDICATOR_WITH + """
SELECT CAST(row_number() OVER (ORDER BY ocupacao_estimada_pct DESC, codigo) AS INTEGER) AS posicao,
       codigo, municipio, leitos_sus, internacoes_12m, ocupacao_estimada_pct
FROM ind WHERE alerta_capacidade = 'Crítico'
ORDER BY posicao LIMIT 10"""

BED_SCARCITY_UNITS_SQL = _INDICATOR_WITH + """
SELECT CAST(row_number() OVER (ORDER BY leitos_sus_10k_hab, codigo) AS INTEGER) AS posicao,
       codigo, municipio, populacao, leitos_sus, leitos_sus_10k_hab, ocupacao_estimada_pct, alerta_capacidade
FROM ind WHERE leitos_sus > 0 AND populacao >= 100000 AND perfil_permanencia <> 'Longa permanência'
ORDER BY posicao LIMIT 8"""

HIGHEST_COST_UNITS_SQL = _INDICATOR_WITH + f"""
SELECT CAST(row_number() OVER (ORDER BY custo_medio_internacao DESC, codigo) AS INTEGER) AS posicao,
       codigo, municipio, internacoes_12m, {half_away('valor_total_12m / 1000000.0', 1)} AS recurso_milhoes,
       custo_medio_internacao
FROM ind WHERE internacoes_12m >= 2000
ORDER BY posicao LIMIT 8"""

REGIONAL_PANEL_CTE = f""",
panel AS (
  SELECT regiao_intermediaria AS regiao, count(*) AS municipios, sum(populacao) AS populacao,
         sum(leitos_sus) AS leitos_sus, sum(internacoes_12m) AS internacoes_12m,
         {half_away('sum(valor_total_12m) / 1000000.0', 1)} AS recurso_milhoes,
         CASE WHEN sum(internacoes_12m) <> 0 THEN {half_away('sum(valor_total_12m) / sum(internacoes_12m)', 2)} END
           AS custo_medio,
         CASE WHEN sum(populacao) <> 0 THEN {half_away('sum(leitos_sus) / sum(populacao) * 10000.0', 2)} END
           AS leitos_10k_hab,
         count(*) FILTER (WHERE alerta_capacidade = 'Crítico') AS municipios_criticos,
         count(*) FILTER (WHERE alerta_capacidade = 'Atenção') AS municipios_atencao
  FROM ind WHERE regiao_intermediaria IS NOT NULL GROUP BY regiao_intermediaria
)"""

REGIONAL_PANEL_SQL = _INDICATOR_WITH + REGIONAL_PANEL_CTE + "\nSELECT * FROM panel"

CRITICAL_REGIONS_SQL = _INDICATOR_WITH + REGIONAL_PANEL_CTE + """
SELECT CAST(row_number() OVER (ORDER BY municipios_criticos DESC, internacoes_12m DESC, regiao) AS INTEGER)
         AS posicao, *
FROM panel ORDER BY posicao LIMIT 10"""

HEADLINE_KPIS_SQL = _INDICATOR_WITH + f"""
SELECT CAST(sum(internacoes_12m) AS BIGINT) AS internacoes, sum(valor_total_12m) AS valor_total,
       CASE WHEN sum(internacoes_12m) <> 0 THEN {half_even('sum(valor_total_12m) / sum(internacoes_12m)', 2)} END
         AS custo_medio,
       CAST(sum(leitos_sus) AS BIGINT) AS leitos_sus, CAST(sum(leitos_existentes) AS BIGINT) AS leitos_existentes,
       CAST(sum(populacao) AS BIGINT) AS populacao, count(*) AS municipios,
       count(*) FILTER (WHERE leitos_sus > 0) AS municipios_com_leitos_sus,
       count(*) FILTER (WHERE alerta_capacidade = 'Crítico') AS criticos,
       count(*) FILTER (WHERE alerta_capacidade = 'Atenção') AS atencao,
       count(*) FILTER (WHERE alerta_capacidade = 'Adequado') AS adequados,
       CASE WHEN sum(internacoes_12m) <> 0
            THEN {half_even('sum(internacoes_12m * media_permanencia) / sum(internacoes_12m)', 2)} END
         AS permanencia_media,
       {half_even('sum(valor_total_12m) / 1000000000.0', 2)} AS valor_bilhoes
FROM ind"""

ALERT_DISTRIBUTION_SQL = _INDICATOR_WITH + """,
classes AS (SELECT * FROM (VALUES (1, 'Crítico'), (2, 'Atenção'), (3, 'Adequado')) t(ordem, alerta)),
counts AS (
  SELECT c.ordem, c.alerta, count(i.codigo) AS municipios
  FROM classes c LEFT JOIN ind i ON i.alerta_capacidade = c.alerta GROUP BY c.ordem, c.alerta
)
SELECT CAST(ordem AS INTEGER) AS ordem, alerta, municipios,
       CASE WHEN sum(municipios) OVER () > 0 THEN municipios / sum(municipios) OVER () ELSE 0.0 END
         AS participacao
FROM counts"""

ADMISSION_CONCENTRATION_SQL = _INDICATOR_WITH + """,
cum AS (
  SELECT internacoes_12m,
         sum(internacoes_12m) OVER (ORDER BY internacoes_12m DESC, codigo ROWS UNBOUNDED PRECEDING) AS acc,
         sum(internacoes_12m) OVER () AS total
  FROM ind
)
SELECT CAST(CASE WHEN max(total) > 0 THEN count(*) FILTER (WHERE acc / total <= 0.5) + 1 ELSE 0 END AS BIGINT)
         AS unidades,
       count(*) AS total_unidades,
       CASE WHEN count(*) > 0
            THEN (CASE WHEN max(total) > 0 THEN count(*) FILTER (WHERE acc / total <= 0.5) + 1 ELSE 0 END)
                 / count(*) ELSE 0.0 END AS participacao
FROM cum"""

PRIORITY_UNITS_SQL = _INDICATOR_WITH + """,
tiered AS (
  SELECT codigo, internacoes_12m,
         CASE WHEN alerta_capacidade IN ('Crítico', 'Atenção') THEN 1 ELSE 2 END AS nivel
  FROM ind
)
SELECT CAST(row_number() OVER (ORDER BY nivel, CASE WHEN nivel = 2 THEN -internacoes_12m END, codigo)
            AS INTEGER) AS ordem,
       codigo, CAST(nivel AS INTEGER) AS nivel
FROM tiered ORDER BY ordem LIMIT 45"""

CATEGORY_SHARE_CTE = f""",
share AS (
  SELECT codigo_capitulo, capitulo_cid10, CAST(sum(internacoes) AS BIGINT) AS internacoes,
         {half_away('sum(internacoes) / sum(sum(internacoes)) OVER () * 100.0', 1)} AS pct
  FROM categories GROUP BY codigo_capitulo, capitulo_cid10
)"""

CATEGORY_SHARE_SQL = "WITH " + CATEGORY_FACT_CTE + CATEGORY_SHARE_CTE + "\nSELECT * FROM share"

LEADING_CATEGORIES_SQL = "WITH " + CATEGORY_FACT_CTE + CATEGORY_SHARE_CTE + """
SELECT CAST(row_number() OVER (ORDER BY internacoes DESC, codigo_capitulo) AS INTEGER) AS posicao, *
FROM share ORDER BY posicao LIMIT 6"""

TOP_CATEGORIES_PER_UNIT_SQL = "WITH " + CATEGORY_FACT_CTE + """
SELECT codigo,
       CAST(row_number() OVER (PARTITION BY codigo ORDER BY internacoes DESC, codigo_capitulo) AS INTEGER)
         AS posicao,
       codigo_capitulo, capitulo_cid10, internacoes
FROM categories QUALIFY posicao <= 5"""

MONTHLY_SERIES_SQL = "WITH " + MONTHLY_FACT_CTE + f"""
SELECT periodo, CAST(sum(internacoes) AS BIGINT) AS internacoes,
       CAST(sum(valor_total) AS DECIMAL(20,2)) AS valor_total,
       CASE WHEN sum(internacoes) <> 0
            THEN {half_away('CAST(sum(valor_total) AS DOUBLE) / sum(internacoes)', 2)} END AS custo_medio
FROM fact GROUP BY periodo"""

STATE_RANKING_SQL = "WITH " + STATE_FACT_CTE + """,
per AS (SELECT codigo, uf, sum(internacoes) AS internacoes FROM state GROUP BY codigo, uf)
SELECT CAST(row_number() OVER (ORDER BY internacoes DESC, codigo) AS INTEGER) AS posicao,
       codigo, uf, CAST(internacoes AS BIGINT) AS internacoes,
       CAST(sum(internacoes) OVER () AS BIGINT) AS total_nacional,
       CASE WHEN sum(internacoes) OVER () <> 0 THEN internacoes / sum(internacoes) OVER () ELSE 0.0 END
         AS participacao
FROM per"""

TABLE_PROFILE_SQL = ("WITH " + MONTHLY_FACT_CTE + "," + CATEGORY_FACT_CTE + "," + STATE_FACT_CTE + """
SELECT 'fato_internacao_mes' AS tabela, 'periodo' AS coluna, count(*) AS linhas,
       count(DISTINCT periodo) AS distintos, min(periodo) AS minimo, max(periodo) AS maximo FROM fact
UNION ALL
SELECT 'fato_cid_capitulo', 'codigo_capitulo', count(*), count(DISTINCT codigo_capitulo),
       min(codigo_capitulo), max(codigo_capitulo) FROM categories
UNION ALL
SELECT 'fato_uf_mes', 'uf', count(*), count(DISTINCT uf), min(uf), max(uf) FROM state""")

ORPHAN_KEYS_SQL = ("WITH " + MONTHLY_FACT_CTE + "," + CATEGORY_FACT_CTE + "," + UNIT_DIMENSION_CTE + """
SELECT 'fato_internacao_mes' AS tabela, codigo, count(*) AS linhas FROM fact
WHERE codigo NOT IN (SELECT codigo FROM dim) GROUP BY codigo
UNION ALL
SELECT 'fato_cid_capitulo', codigo, count(*) FROM categories
WHERE codigo NOT IN (SELECT codigo FROM dim) GROUP BY codigo""")


# --------------------------------------------------------------------------
# Models and statistics

ELIGIBLE_CTE = """,
eligible AS (
  SELECT codigo, municipio, populacao, leitos_sus, leitos_sus_10k_hab, internacoes_12m, internacoes_mil_hab,
         ocupacao_estimada_pct, media_permanencia, custo_medio_internacao, variacao_trimestral_pct,
         perfil_dominante, alerta_capacidade
  FROM ind WHERE perfil_permanencia <> 'Longa permanência' AND leitos_sus > 0 AND internacoes_12m > 0
)"""

MODEL_ELIGIBLE_UNITS_SQL = _INDICATOR_WITH + ELIGIBLE_CTE + "\nSELECT * FROM eligible"

_Z = ["internacoes_mil_hab", "leitos_sus_10k_hab", "ocupacao_estimada_pct", "media_permanencia",
      "custo_medio_internacao"]

STANDARDIZED_FEATURES_SQL = _INDICATOR_WITH + ELIGIBLE_CTE + """,
filled AS (SELECT codigo, """ + ", ".join(f"coalesce(CAST({c} AS DOUBLE), 0) AS {c}" for c in _Z) + """ FROM eligible),
st AS (SELECT """ + ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in _Z) + """ FROM filled)
SELECT codigo, """ + ", ".join(
    f"CASE WHEN s_{c} > 0 THEN ({c} - m_{c}) / s_{c} ELSE 0.0 END AS z_{c}" for c in _Z) + """
FROM filled, st"""

_R = ["ocupacao_estimada_pct", "internacoes_mil_hab", "leitos_sus_10k_hab", "variacao_trimestral_pct"]


def _scaled(c: str) -> str:
    x = f"coalesce(CAST(e.{c} AS DOUBLE), 0)"
    raw = f"(({x} - b.lo_{c}) / (b.hi_{c} - b.lo_{c}))"
    return (f"CASE WHEN b.hi_{c} = b.lo_{c} THEN 0.0 WHEN {raw} < 0 THEN 0.0 WHEN {raw} > 1 THEN 1.0 "
            f"ELSE {raw} END")


CRITICALITY_CTE = """,
b AS (SELECT """ + ", ".join(
    f"quantile_cont(coalesce(CAST({c} AS DOUBLE), 0), 0.05) AS lo_{c}, "
    f"quantile_cont(coalesce(CAST({c} AS DOUBLE), 0), 0.95) AS hi_{c}" for c in _R) + """ FROM eligible),
scored AS (
  SELECT e.*, """ + half_even(
    f"100.0 * (0.4 * ({_scaled('ocupacao_estimada_pct')}) + 0.25 * ({_scaled('internacoes_mil_hab')})"
    f" + 0.2 * (1.0 - ({_scaled('leitos_sus_10k_hab')})) + 0.15 * ({_scaled('variacao_trimestral_pct')}))", 1) + """
    AS indice_criticidade
  FROM eligible e, b
),
ranking AS (
  SELECT row_number() OVER (ORDER BY indice_criticidade DESC, codigo) AS posicao, codigo, municipio,
         indice_criticidade, ocupacao_estimada_pct, internacoes_mil_hab, leitos_sus_10k_hab, variacao_trimestral_pct,
         internacoes_12m, leitos_sus, populacao, perfil_dominante, alerta_capacidade
  FROM scored
)"""

CRITICALITY_RANKING_SQL = _INDICATOR_WITH + ELIGIBLE_CTE + CRITICALITY_CTE + "\nSELECT * FROM ranking"

TRENDS_CTE = f""",
pts AS (
  SELECT codigo, row_number() OVER (PARTITION BY codigo ORDER BY periodo) - 1 AS x, internacoes AS y FROM fact
),
sums AS (
  SELECT codigo, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x * y) AS sxy, sum(x * x) AS sxx,
         sum(y * y) AS syy
  FROM pts GROUP BY codigo
  HAVING sum(y) >= 600 AND count(*) >= 6 AND sum(y) <> 0
),
fit AS (
  SELECT codigo, sy / n AS mean,
         CASE WHEN n * sxx - sx * sx <> 0
              THEN CAST(n * sxy - sx * sy AS DOUBLE) / (n * sxx - sx * sx) ELSE 0.0 END AS slope,
         CASE WHEN n * syy - sy * sy <> 0 AND n * sxx - sx * sx <> 0
              THEN CAST(n * sxy - sx * sy AS DOUBLE) * (n * sxy - sx * sy)
                   / (CAST(n * sxx - sx * sx AS DOUBLE) * (n * syy - sy * sy)) ELSE 0.0 END AS r2
  FROM sums
),
trend AS (
  SELECT f.codigo, {half_even('mean', 1)} AS media_mensal, {half_even('slope', 2)} AS inclinacao_mes,
         {half_even('slope / mean * 100.0', 2)} AS variacao_mensal_pct,
         {half_even('12.0 * (slope / mean * 100.0)', 1)} AS variacao_anualizada_pct,
         {half_even('r2', 3)} AS r2
  FROM fit f
),
trends AS (
  SELECT t.*, CASE WHEN variacao_mensal_pct <= -1 THEN 'Queda forte' WHEN variacao_mensal_pct <= -0.25 THEN 'Queda'
                   WHEN variacao_mensal_pct <= 0.25 THEN 'Estavel' WHEN variacao_mensal_pct <= 1 THEN 'Alta'
                   ELSE 'Alta forte' END AS classificacao,
         i.municipio, i.populacao, i.internacoes_12m, i.ocupacao_estimada_pct, i.alerta_capacidade
  FROM trend t LEFT JOIN ind i ON i.codigo = t.codigo
)"""

UNIT_TRENDS_SQL = _INDICATOR_WITH + TRENDS_CTE + "\nSELECT * FROM trends"

TREND_CLASS_COUNTS_SQL = _INDICATOR_WITH + TRENDS_CTE + """,
classes AS (SELECT * FROM (VALUES (1, 'Queda forte'), (2, 'Queda'), (3, 'Estavel'), (4, 'Alta'), (5, 'Alta forte'))
            t(ordem, classificacao))
SELECT CAST(c.ordem AS INTEGER) AS ordem, c.classificacao, count(t.codigo) AS unidades,
       count(t.codigo) FILTER (WHERE t.inclinacao_mes > 0) AS com_inclinacao_positiva
FROM classes c LEFT JOIN trends t ON t.classificacao = c.classificacao GROUP BY c.ordem, c.classificacao"""

FASTEST_GROWTH_UNITS_SQL = _INDICATOR_WITH + TRENDS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY variacao_anualizada_pct DESC, codigo) AS INTEGER) AS posicao,
       codigo, municipio, internacoes_12m, variacao_anualizada_pct, r2, classificacao
FROM trends WHERE internacoes_12m >= 600 AND variacao_anualizada_pct > 0 AND r2 >= 0.4
ORDER BY posicao LIMIT 8"""

_BA = "FROM ind WHERE leitos_sus > 0 AND internacoes_12m > 0"

DESCRIBE_INDICATORS_SQL = _INDICATOR_WITH + """,
long AS (
  UNPIVOT (SELECT """ + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _Z) + " " + _BA + """)
  ON """ + ", ".join(_Z) + """ INTO NAME metrica VALUE valor
)
SELECT metrica, count(*) AS n, avg(valor) AS media,
       CASE WHEN count(*) >= 2 THEN stddev_samp(valor) END AS desvio, min(valor) AS minimo,
       quantile_cont(valor, 0.25) AS q1, quantile_cont(valor, 0.5) AS mediana, quantile_cont(valor, 0.75) AS q3,
       max(valor) AS maximo
FROM long WHERE valor IS NOT NULL GROUP BY metrica"""

THRESHOLD_COUNTS_SQL = _INDICATOR_WITH + TRENDS_CTE + """,
a AS (SELECT count(*) AS base,
             count(*) FILTER (WHERE leitos_sus > 0) AS com_leitos_sus,
             count(*) FILTER (WHERE internacoes_12m > 0) AS com_internacoes,
             count(*) FILTER (WHERE media_permanencia >= 8) AS permanencia_ge_8,
             count(*) FILTER (WHERE media_permanencia >= 20) AS permanencia_ge_20 FROM ind),
b AS (SELECT count(*) AS base, count(*) FILTER (WHERE r2 >= 0.4) AS r2_ge_0_4,
             count(*) FILTER (WHERE r2 >= 0.5) AS r2_ge_0_5 FROM trends),
rows AS (
  SELECT 'com_leitos_sus' AS condicao, base, com_leitos_sus AS unidades FROM a
  UNION ALL SELECT 'com_internacoes', base, com_internacoes FROM a
  UNION ALL SELECT 'permanencia_ge_8', base, permanencia_ge_8 FROM a
  UNION ALL SELECT 'permanencia_ge_20', base, permanencia_ge_20 FROM a
  UNION ALL SELECT 'r2_ge_0_4', base, r2_ge_0_4 FROM b
  UNION ALL SELECT 'r2_ge_0_5', base, r2_ge_0_5 FROM b
)
SELECT condicao, base, unidades, CASE WHEN base > 0 THEN unidades / base ELSE 0.0 END AS participacao FROM rows"""

SUPPLY_PRESSURE_CORRELATION_SQL = _INDICATOR_WITH + """,
p AS (SELECT CAST(leitos_sus_10k_hab AS DOUBLE) AS x, CAST(ocupacao_estimada_pct AS DOUBLE) AS y
      """ + _BA + """ AND leitos_sus_10k_hab IS NOT NULL AND ocupacao_estimada_pct IS NOT NULL)
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND stddev_pop(x) > 0 AND stddev_pop(y) > 0
            THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS correlacao
FROM p"""

TABULATE_MEASURE_SQL = ("WITH " + MONTHLY_FACT_CTE + "," + UNIT_DIMENSION_CTE + """,
chosen AS (SELECT DISTINCT periodo FROM fact ORDER BY periodo DESC LIMIT 12),
cells AS (SELECT codigo, periodo, sum(CAST(internacoes AS DOUBLE)) AS v FROM fact GROUP BY ALL)
SELECT d.codigo, c.periodo, coalesce(x.v, 0.0) AS valor
FROM dim d CROSS JOIN chosen c LEFT JOIN cells x ON x.codigo = d.codigo AND x.periodo = c.periodo""")

# --------------------------------------------------------------------------
# Landing audits

REVISION_AUDIT_SQL = "WITH " + LANDED_ROWS_CTE + """,
k AS (
  SELECT codigo, periodo, medida, count(DISTINCT valor) AS valores,
         arg_min(valor, extraido_em) AS primeiro_raw, min(extraido_em) AS t0, max(extraido_em) AS t1,
         count(DISTINCT (extraido_em, valor)) AS versoes
  FROM landed GROUP BY ALL
),
firsts AS (
  SELECT codigo, periodo, medida, valor AS primeiro FROM landed
  QUALIFY row_number() OVER (PARTITION BY codigo, periodo, medida ORDER BY extraido_em, valor) = 1
)
SELECT k.codigo, k.periodo, k.medida, f.primeiro, i.valor AS final,
       CASE WHEN f.primeiro <> 0 THEN (i.valor / f.primeiro - 1.0) * 100.0 END AS variacao_pct,
       CAST(k.versoes AS INTEGER) AS versoes,
       CAST(floor((epoch_us(k.t1) - epoch_us(k.t0)) / 86400000000.0) AS INTEGER) AS dias_atraso
FROM k JOIN firsts f USING (codigo, periodo, medida) JOIN in_force i USING (codigo, periodo, medida)
WHERE k.valores >= 2"""

UNIT_MONTH_COMPLETENESS_SQL = "WITH " + LANDED_ROWS_CTE + """
SELECT codigo, periodo, bool_or(medida = 'internacoes') AS tem_internacoes,
       bool_or(medida = 'valor_total') AS tem_valor, bool_or(medida = 'media_permanencia') AS tem_permanencia
FROM landed GROUP BY codigo, periodo
HAVING NOT (bool_or(medida = 'internacoes') AND bool_or(medida = 'valor_total')
            AND bool_or(medida = 'media_permanencia'))"""

PERIOD_NORMALIZATION_SQL = f"""
WITH raw AS (
  SELECT periodo FROM admissions_month UNION ALL SELECT periodo FROM amount_month
  UNION ALL SELECT periodo FROM stay_month UNION ALL SELECT periodo FROM admissions_state
)
SELECT periodo, {iso_month('periodo')} AS periodo_iso, count(*) AS linhas FROM raw GROUP BY periodo"""

# --------------------------------------------------------------------------
# Documents

FLATTEN_MUNICIPALITY_DOCS_SQL = "WITH " + HIERARCHY_CTE + """
SELECT line_no, codigo, codigo_ibge, municipio, regiao_imediata, regiao_intermediaria, mesorregiao FROM flat"""

LOAD_POPULATION_WITH_REJECTS_SQL = """
WITH r AS (
  SELECT *, CASE WHEN position = 0 THEN 'header'
                 WHEN NOT regexp_full_match(d1c, '[0-9]{7}') THEN 'bad_code'
                 WHEN NOT regexp_full_match(v, '[0-9]+') THEN 'bad_value'
                 WHEN NOT regexp_full_match(d3n, '[0-9]{4}') THEN 'bad_year' END AS motivo
  FROM population_records
)
SELECT response_id, position, motivo IS NULL AS aceito, motivo,
       CASE WHEN motivo IS NULL THEN left(d1c, 6) END AS codigo,
       CASE WHEN motivo IS NULL THEN trim(CASE WHEN strpos(d1n, ' (') > 0 THEN left(d1n, strpos(d1n, ' (') - 1)
                                               ELSE d1n END) END AS municipio,
       CASE WHEN motivo IS NULL THEN TRY_CAST(v AS BIGINT) END AS populacao,
       CASE WHEN motivo IS NULL THEN TRY_CAST(d3n AS INTEGER) END AS ano
FROM r"""


def _fint(path: str) -> str:
    return (f"CASE WHEN json_type(documento, '{path}') IN ('UBIGINT', 'BIGINT') "
            f"THEN CAST(json_extract(documento, '{path}') AS BIGINT) END")


def _fnum(path: str) -> str:
    return (f"CASE WHEN json_type(documento, '{path}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract(documento, '{path}') AS DOUBLE) END")


def _fstr(path: str) -> str:
    return (f"CASE WHEN json_type(documento, '{path}') = 'VARCHAR' "
            f"THEN json_extract_string(documento, '{path}') END")


FACILITIES_CTE = f"""
fdocs AS (SELECT doc_seq, buscado_em, documento FROM facility_docs WHERE json_valid(documento)),
fproj AS (
  SELECT doc_seq, {_fint('$.codigo_cnes')} AS codigo_cnes, {_fint('$.codigo_tipo_unidade')} AS codigo_tipo_unidade,
         {_fstr('$.nome_fantasia')} AS nome_fantasia, {_fstr('$.nome_razao_social')} AS razao_social,
         CAST({_fint('$.codigo_municipio')} AS VARCHAR) AS codigo,
         {_fstr('$.descricao_turno_atendimento')} AS turno_atendimento,
         {_fstr('$.descricao_esfera_administrativa')} AS esfera_administrativa,
         CAST({_fint('$.estabelecimento_possui_centro_cirurgico')} AS INTEGER) AS tem_centro_cirurgico,
         CAST({_fint('$.estabelecimento_possui_centro_obstetrico')} AS INTEGER) AS tem_centro_obstetrico,
         CAST({_fint('$.estabelecimento_possui_centro_neonatal')} AS INTEGER) AS tem_centro_neonatal,
         CAST({_fint('$.estabelecimento_possui_atendimento_hospitalar')} AS INTEGER) AS tem_atend_hospitalar,
         {_fnum('$.latitude_estabelecimento_decimo_grau')} AS latitude,
         {_fnum('$.longitude_estabelecimento_decimo_grau')} AS longitude
  FROM fdocs
),
facilities AS (
  SELECT * FROM fproj WHERE codigo_cnes IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY codigo_cnes ORDER BY doc_seq) = 1
)"""

LAND_FACILITY_DOCUMENTS_SQL = "WITH " + FACILITIES_CTE + """
SELECT codigo_cnes, codigo_tipo_unidade, nome_fantasia, razao_social, codigo, turno_atendimento,
       esfera_administrativa, tem_centro_cirurgico, tem_centro_obstetrico, tem_centro_neonatal,
       tem_atend_hospitalar, latitude, longitude
FROM facilities"""

FACILITY_SNAPSHOT_HISTORY_SQL = f"""
WITH d AS (
  SELECT doc_seq, buscado_em, documento, {_fint('$.codigo_cnes')} AS codigo_cnes,
         CAST({_fint('$.codigo_municipio')} AS VARCHAR) AS codigo,
         CASE WHEN regexp_full_match({_fstr('$.data_atualizacao')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                   AND TRY_CAST({_fstr('$.data_atualizacao')} AS DATE) IS NOT NULL
              THEN {_fstr('$.data_atualizacao')} END AS atualizacao
  FROM facility_docs WHERE json_valid(documento)
)
SELECT codigo_cnes, arg_max(codigo, doc_seq) AS codigo, count(*) AS documentos,
       count(DISTINCT documento) AS versoes, min(buscado_em) AS primeiro_em, max(buscado_em) AS ultimo_em,
       max(atualizacao) AS ultima_atualizacao
FROM d WHERE codigo_cnes IS NOT NULL GROUP BY codigo_cnes"""

NETWORK_CAPACITY_CTE = """,
per_unit AS (
  SELECT codigo, count(*) AS n, sum(coalesce(tem_centro_cirurgico, 0)) AS cir,
         sum(coalesce(tem_centro_obstetrico, 0)) AS obs, sum(coalesce(tem_centro_neonatal, 0)) AS neo
  FROM facilities WHERE codigo_tipo_unidade IN (5, 7, 20, 21, 73) GROUP BY codigo
),
network AS (
  SELECT i.codigo, i.municipio, i.regiao_intermediaria, i.populacao, i.leitos_sus, i.ocupacao_estimada_pct,
         i.alerta_capacidade, CAST(coalesce(p.n, 0) AS BIGINT) AS estabelecimentos_hospitalares,
         CAST(coalesce(p.cir, 0) AS BIGINT) AS unidades_com_centro_cirurgico,
         CAST(coalesce(p.obs, 0) AS BIGINT) AS unidades_com_centro_obstetrico,
         CAST(coalesce(p.neo, 0) AS BIGINT) AS unidades_com_centro_neonatal
  FROM ind i LEFT JOIN per_unit p ON p.codigo = i.codigo
)"""

NETWORK_CAPACITY_SQL = _INDICATOR_WITH + "," + FACILITIES_CTE + NETWORK_CAPACITY_CTE + "\nSELECT * FROM network"

STRAINED_NETWORKS_SQL = _INDICATOR_WITH + "," + FACILITIES_CTE + NETWORK_CAPACITY_CTE + """
SELECT CAST(row_number() OVER (ORDER BY ocupacao_estimada_pct DESC, codigo) AS INTEGER) AS posicao, *
FROM network WHERE alerta_capacidade IN ('Crítico', 'Atenção') ORDER BY posicao LIMIT 15"""

# --------------------------------------------------------------------------
# Checks

RECONCILE_TOTALS_SQL = _INDICATOR_WITH + "," + STATE_FACT_CTE + """,
t AS (
  SELECT (SELECT coalesce(sum(internacoes), 0) FROM fact) AS f,
         (SELECT coalesce(sum(internacoes), 0) FROM state
          WHERE codigo IN (SELECT DISTINCT left(codigo, 2) FROM fact)) AS u,
         (SELECT coalesce(sum(internacoes_12m), 0) FROM ind) AS i,
         (SELECT coalesce(sum(internacoes), 0) FROM categories) AS c
)
SELECT 'fato_vs_uf' AS "check", 'error' AS severity, f = u AS passed, CAST(f AS VARCHAR) AS observed,
       CAST(u AS VARCHAR) AS expected FROM t
UNION ALL SELECT 'fato_vs_indicadores', 'error', f = i, CAST(f AS VARCHAR), CAST(i AS VARCHAR) FROM t
UNION ALL SELECT 'cid_vs_fato', 'warning', CASE WHEN f = 0 THEN c = 0 ELSE abs(c - f) < 0.001 * f END,
                 CAST(c AS VARCHAR), CAST(f AS VARCHAR) FROM t"""

CHECK_INDICATOR_RULES_SQL = _INDICATOR_WITH + """,
v AS (
  SELECT 'populacao_nao_negativa' AS "check", 'error' AS severity, count(*) FILTER (WHERE populacao < 0) AS x FROM ind
  UNION ALL SELECT 'internacoes_nao_negativas', 'error', count(*) FILTER (WHERE internacoes_12m < 0) FROM ind
  UNION ALL SELECT 'leitos_sus_ate_existentes', 'error', count(*) FILTER (WHERE leitos_sus > leitos_existentes) FROM ind
  UNION ALL SELECT 'ocupacao_sem_leitos', 'error',
                   count(*) FILTER (WHERE ocupacao_estimada_pct IS NOT NULL AND leitos_sus = 0) FROM ind
  UNION ALL SELECT 'alerta_longa_permanencia', 'error',
                   count(*) FILTER (WHERE perfil_permanencia = 'Longa permanência'
                                    AND alerta_capacidade <> 'Não aplicável') FROM ind
  UNION ALL SELECT 'custo_plausivel', 'warning',
                   count(*) FILTER (WHERE internacoes_12m >= 100
                                    AND (custo_medio_internacao < 100 OR custo_medio_internacao > 50000)) FROM ind
)
SELECT 'unidades' AS "check", 'error' AS severity,
       (SELECT count(*) FROM ind) = (SELECT count(*) FROM dim) AS passed,
       CAST((SELECT count(*) FROM ind) AS VARCHAR) AS observed, CAST((SELECT count(*) FROM dim) AS VARCHAR) AS expected
UNION ALL
SELECT "check", severity, x = 0, CAST(x AS VARCHAR), '0' FROM v"""

CHECK_CONSTRAINTS_SQL = _INDICATOR_WITH + "," + STATE_FACT_CTE + """,
v AS (
  SELECT 'dim_municipio.pk' AS "check", (SELECT count(*) FROM (SELECT codigo FROM dim GROUP BY codigo HAVING count(*) > 1)) AS x
  UNION ALL SELECT 'fato_internacao_mes.pk',
         (SELECT count(*) FROM (SELECT codigo, periodo FROM fact GROUP BY ALL HAVING count(*) > 1))
  UNION ALL SELECT 'fato_cid_capitulo.pk',
         (SELECT count(*) FROM (SELECT codigo, codigo_capitulo FROM categories GROUP BY ALL HAVING count(*) > 1))
  UNION ALL SELECT 'fato_uf_mes.pk',
         (SELECT count(*) FROM (SELECT codigo, periodo FROM state GROUP BY ALL HAVING count(*) > 1))
  UNION ALL SELECT 'dim_municipio.not_null',
         (SELECT count(*) FROM dim WHERE codigo IS NULL OR municipio IS NULL OR populacao IS NULL)
  UNION ALL SELECT 'dim_municipio.length', (SELECT count(*) FROM dim WHERE coalesce(length(codigo) <> 6, true))
  UNION ALL SELECT 'fato_internacao_mes.not_null',
         (SELECT count(*) FROM fact WHERE codigo IS NULL OR periodo IS NULL OR internacoes IS NULL)
  UNION ALL SELECT 'fato_internacao_mes.length', (SELECT count(*) FROM fact WHERE coalesce(length(codigo) <> 6, true))
  UNION ALL SELECT 'fato_internacao_mes.fk', (SELECT count(*) FROM fact WHERE codigo NOT IN (SELECT codigo FROM dim))
  UNION ALL SELECT 'fato_cid_capitulo.fk',
         (SELECT count(*) FROM categories WHERE codigo NOT IN (SELECT codigo FROM dim))
)
SELECT "check", 'error' AS severity, x = 0 AS passed, CAST(x AS VARCHAR) AS observed, '0' AS expected FROM v"""

CHECK_DOMAINS_SQL = _INDICATOR_WITH + TRENDS_CTE + """,
obs AS (
  SELECT 'alerta_capacidade' AS coluna, alerta_capacidade AS valor, count(*) AS linhas FROM ind GROUP BY 2
  UNION ALL SELECT 'perfil_permanencia', perfil_permanencia, count(*) FROM ind GROUP BY 2
  UNION ALL SELECT 'classificacao', classificacao, count(*) FROM trends GROUP BY 2
)
SELECT coluna, valor, linhas,
       coalesce(CASE coluna
         WHEN 'alerta_capacidade' THEN valor IN ('Crítico', 'Atenção', 'Adequado', 'Sem leitos SUS', 'Não aplicável')
         WHEN 'perfil_permanencia' THEN valor IN ('Sem internações', 'Longa permanência', 'Permanência elevada', 'Agudos')
         ELSE valor IN ('Queda forte', 'Queda', 'Estavel', 'Alta', 'Alta forte') END, false) AS no_dominio
FROM obs"""

DISPLAY_LABELS_SQL = "WITH " + CATEGORY_FACT_CTE + CATEGORY_SHARE_CTE + """
SELECT codigo_capitulo,
       left(CASE WHEN strpos(capitulo_cid10, '. ') > 0 THEN substr(capitulo_cid10, strpos(capitulo_cid10, '. ') + 2)
                 ELSE capitulo_cid10 END, 44) AS rotulo,
       replace(format('{:,}', internacoes), ',', '.') AS internacoes_texto
FROM share"""


PRIORITY_FACILITY_SELECTION_SQL = _INDICATOR_WITH + "," + FACILITIES_CTE + """,
tiered AS (
  SELECT codigo, internacoes_12m,
         CASE WHEN alerta_capacidade IN ('Crítico', 'Atenção') THEN 1 ELSE 2 END AS nivel
  FROM ind
),
prio AS (
  SELECT codigo FROM tiered
  ORDER BY nivel, CASE WHEN nivel = 2 THEN -internacoes_12m END, codigo LIMIT 45
)
SELECT codigo_cnes, codigo, codigo_tipo_unidade, doc_seq FROM facilities
WHERE codigo IN (SELECT codigo FROM prio) AND codigo_tipo_unidade IN (5, 7, 20, 21, 73)
QUALIFY row_number() OVER (PARTITION BY codigo, codigo_tipo_unidade ORDER BY doc_seq) <= 400"""

SEARCH_UNITS_SQL = _INDICATOR_WITH + """
SELECT CAST(row_number() OVER (ORDER BY ocupacao_estimada_pct DESC NULLS LAST, codigo) AS INTEGER) AS posicao,
       codigo, municipio, regiao_intermediaria, alerta_capacidade, CAST(ocupacao_estimada_pct AS DOUBLE) AS valor
FROM ind"""

LOAD_COUNTS_SQL = _INDICATOR_WITH + "," + STATE_FACT_CTE + "," + FACILITIES_CTE + ELIGIBLE_CTE + TRENDS_CTE + """
SELECT 'dim_municipio' AS tabela, count(*) AS linhas FROM dim
UNION ALL SELECT 'fato_internacao_mes', count(*) FROM fact
UNION ALL SELECT 'fato_cid_capitulo', count(*) FROM categories
UNION ALL SELECT 'fato_uf_mes', count(*) FROM state
UNION ALL SELECT 'mv_indicadores_municipio', count(*) FROM ind
UNION ALL SELECT 'mv_clusters_municipio', count(*) FROM eligible
UNION ALL SELECT 'mv_ranking_criticidade', count(*) FROM eligible
UNION ALL SELECT 'mv_tendencia_municipio', count(*) FROM trends
UNION ALL SELECT 'cnes_estabelecimentos', count(*) FROM facilities"""

OVERALL_TREND_LINE_SQL = "WITH " + MONTHLY_FACT_CTE + """,
s AS (SELECT periodo, sum(internacoes) AS internacoes FROM fact GROUP BY periodo),
p AS (SELECT periodo, CAST(row_number() OVER (ORDER BY periodo) - 1 AS INTEGER) AS x,
             CAST(internacoes AS BIGINT) AS internacoes FROM s),
f AS (SELECT coalesce(regr_slope(internacoes, x), 0.0) AS slope, avg(x) AS mx, avg(internacoes) AS my FROM p)
SELECT periodo, x, internacoes, slope AS inclinacao, my - slope * mx AS intercepto,
       (my - slope * mx) + slope * x AS ajustado
FROM p, f"""

TABULATE_CHAPTERS_SQL = "WITH " + CATEGORY_FACT_CTE + "," + UNIT_DIMENSION_CTE + """,
chapters AS (SELECT DISTINCT codigo_capitulo FROM categories)
SELECT d.codigo, c.codigo_capitulo, CAST(coalesce(sum(x.internacoes), 0) AS BIGINT) AS internacoes
FROM dim d CROSS JOIN chapters c
LEFT JOIN categories x ON x.codigo = d.codigo AND x.codigo_capitulo = c.codigo_capitulo
GROUP BY d.codigo, c.codigo_capitulo"""

UNIT_SERIES_SQL = "WITH " + MONTHLY_FACT_CTE + """
SELECT codigo, list({'periodo': periodo, 'internacoes': internacoes} ORDER BY periodo) AS serie,
       CAST(count(*) AS INTEGER) AS meses, CAST(sum(internacoes) AS BIGINT) AS total
FROM fact GROUP BY codigo HAVING sum(internacoes) > 0"""


def _board(name: str, source: str, value: str, k: int, order: str) -> str:
    return (f"SELECT * FROM (SELECT '{name}' AS quadro, CAST(row_number() OVER (ORDER BY {order}, codigo) AS INTEGER)"
            f" AS posicao, codigo, municipio, CAST({value} AS DOUBLE) AS valor FROM {source}) WHERE posicao <= {k}")


UNIT_LEADERBOARDS_SQL = _INDICATOR_WITH + ELIGIBLE_CTE + CRITICALITY_CTE + TRENDS_CTE + """,
acute AS (SELECT * FROM ind WHERE leitos_sus > 0 AND internacoes_12m > 0),
fitted AS (SELECT * FROM trends WHERE r2 >= 0.4)
""" + "\nUNION ALL\n".join([
    _board("criticidade", "ranking", "indice_criticidade", 15, "posicao"),
    _board("crescimento_mensal", "trends", "variacao_mensal_pct", 12, "variacao_mensal_pct DESC"),
    _board("permanencia", "acute", "media_permanencia", 6, "media_permanencia DESC"),
    _board("crescimento_anual", "trends", "variacao_anualizada_pct", 5, "variacao_anualizada_pct DESC"),
    _board("crescimento_anual_r2", "fitted", "variacao_anualizada_pct", 5, "variacao_anualizada_pct DESC"),
])

QUALITY_REPORT_SQL = f"""
WITH body AS (
  SELECT * FROM ({RECONCILE_TOTALS_SQL})
  UNION ALL SELECT * FROM ({CHECK_INDICATOR_RULES_SQL})
  UNION ALL SELECT * FROM ({CHECK_CONSTRAINTS_SQL})
  UNION ALL
  SELECT 'dominio.' || coluna, 'error', x = 0, CAST(x AS VARCHAR), '0'
  FROM (SELECT coluna, sum(CASE WHEN NOT no_dominio THEN linhas ELSE 0 END) AS x
        FROM ({CHECK_DOMAINS_SQL}) GROUP BY coluna)
)
SELECT * FROM body
UNION ALL
SELECT 'run', 'error', count(*) FILTER (WHERE severity = 'error' AND NOT passed) = 0,
       CAST(count(*) FILTER (WHERE severity = 'error' AND NOT passed) AS VARCHAR), '0'
FROM body"""


def _control_row(name: str) -> str:
    return (f"SELECT '{name}' AS \"check\", 'error' AS severity, coalesce(p.{name} = r.{name}, false) AS passed, "
            f"CAST(CAST(p.{name} AS DECIMAL(38,0)) AS VARCHAR) AS observed, "
            f"CAST(CAST(r.{name} AS DECIMAL(38,0)) AS VARCHAR) AS expected FROM p, r")


_CONTROL = ["internacoes", "valor_total", "leitos_sus", "leitos_existentes", "populacao", "municipios",
            "criticos", "atencao", "unidades_cluster"]

CHECK_CONTROL_TOTALS_SQL = _INDICATOR_WITH + ELIGIBLE_CTE + """,
p AS (
  SELECT sum(internacoes_12m) AS internacoes, CAST(sum(valor_total_12m) AS DECIMAL(22,2)) AS valor_total,
         sum(leitos_sus) AS leitos_sus, sum(leitos_existentes) AS leitos_existentes, sum(populacao) AS populacao,
         count(*) AS municipios, count(*) FILTER (WHERE alerta_capacidade = 'Crítico') AS criticos,
         count(*) FILTER (WHERE alerta_capacidade = 'Atenção') AS atencao,
         (SELECT count(*) FROM eligible) AS unidades_cluster
  FROM ind
),
inside AS (SELECT * FROM fact WHERE codigo IN (SELECT codigo FROM dim)),
r AS (
  SELECT (SELECT sum(internacoes) FROM inside) AS internacoes,
         (SELECT CAST(sum(valor_total) AS DECIMAL(22,2)) FROM inside) AS valor_total,
         (SELECT sum(leitos_sus) FROM dim) AS leitos_sus, (SELECT sum(leitos_existentes) FROM dim) AS leitos_existentes,
         (SELECT sum(populacao) FROM dim) AS populacao, (SELECT count(*) FROM dim) AS municipios,
         (SELECT count(*) FROM ind WHERE alerta_capacidade = 'Crítico') AS criticos,
         (SELECT count(*) FROM ind WHERE alerta_capacidade = 'Atenção') AS atencao,
         (SELECT count(*) FROM eligible) AS unidades_cluster
)
""" + "\nUNION ALL\n".join(_control_row(n) for n in _CONTROL)
