"""Publish tables and analytic views to a Spark catalog, with comments.

Tables are written as external Parquet tables under a caller-given
location and registered with ``saveAsTable``; views are Spark SQL over
those tables, so SQL users query the star schema directly.  CSV exports can
be exposed in place as external CSV tables: the table reads the files at
query time, so replacing a file (and refreshing the table) changes results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardstat.plans.facilities import NETWORK_VIEW
from wardstat.plans.indicators import INDICATORS_VIEW
from wardstat.sources.sinks import CSV_FORMAT

TABLE_COMMENTS = {
    "dim_municipio": "Unit dimension: one row per municipality with region hierarchy, population and beds",
    "fato_internacao_mes": "Monthly fact per unit: admissions, amount paid, mean stay and mean cost",
    "fato_cid_capitulo": "Admissions per unit and ICD-10 chapter",
    "fato_uf_mes": "National admissions per state and month",
    "mv_indicadores_municipio": "Capacity indicators per unit: demand, turnover, occupancy, cost and alerts",
    "mv_clusters_municipio": "Pressure profile (K-Means cluster) of each eligible unit",
    "mv_ranking_criticidade": "Composite criticality index and rank of eligible units",
    "mv_tendencia_municipio": "Least-squares admissions trend and growth class per unit",
    "cnes_estabelecimentos": "Health facilities, first document seen per facility",
}

COLUMN_COMMENTS = {
    "codigo": "Unit code, 6 digits, text",
    "codigo_ibge": "Unit code with its check digit, 7 digits, text",
    "municipio": "Name of the municipality",
    "regiao_imediata": "Immediate region",
    "regiao_intermediaria": "Intermediate region",
    "regiao": "Intermediate region",
    "mesorregiao": "Meso region",
    "uf": "State",
    "periodo": "Month, YYYY-MM",
    "ano": "Year of the population figure",
    "populacao": "Population",
    "leitos_existentes": "All beds",
    "leitos_sus": "Public beds",
    "leitos_sus_10k_hab": "Public beds per 10,000 inhabitants",
    "leitos_10k_hab": "Public beds per 10,000 inhabitants",
    "tem_rede_hospitalar": "Whether the unit has any beds",
    "internacoes": "Admissions",
    "internacoes_12m": "Admissions over all months of the fact",
    "internacoes_prim_trim": "Admissions in the first three months of the fact",
    "internacoes_ult_trim": "Admissions in the last three months of the fact",
    "internacoes_mil_hab": "Admissions per 1,000 inhabitants",
    "valor_total": "Amount paid",
    "valor_total_12m": "Amount paid over all months of the fact",
    "recurso_milhoes": "Amount paid, in millions",
    "media_permanencia": "Mean stay in days",
    "custo_medio": "Amount paid per admission",
    "custo_medio_internacao": "Amount paid per admission",
    "giro_leito_ano": "Admissions per public bed",
    "ocupacao_estimada_pct": "Estimated occupancy of public beds, percent",
    "variacao_trimestral_pct": "Change from the first to the last three months, percent",
    "perfil_dominante": "ICD-10 chapter with the most admissions",
    "perfil_permanencia": "Stay class: Sem internações, Longa permanência, Permanência elevada, Agudos",
    "alerta_capacidade": "Capacity alert: Crítico, Atenção, Adequado, Sem leitos SUS, Não aplicável",
    "codigo_capitulo": "ICD-10 chapter, Cap 01 to Cap 21",
    "capitulo_cid10": "Name of the ICD-10 chapter",
    "pct": "Share of all admissions, percent",
    "cluster": "Pressure profile, numbered by descending mean occupancy",
    "perfil_cluster": "Name of the pressure profile",
    "posicao": "Rank, 1 is the most critical",
    "indice_criticidade": "Composite criticality index, 0 to 100",
    "media_mensal": "Mean admissions per month",
    "inclinacao_mes": "Slope of the trend line, admissions per month",
    "variacao_mensal_pct": "Slope as a share of the monthly mean, percent",
    "variacao_anualizada_pct": "Twelve times the monthly growth, percent",
    "r2": "Coefficient of determination of the trend line",
    "classificacao": "Growth class: Queda forte, Queda, Estavel, Alta, Alta forte",
    "codigo_cnes": "Facility number",
    "codigo_tipo_unidade": "Facility type",
    "nome_fantasia": "Trade name of the facility",
    "razao_social": "Legal name of the facility",
    "turno_atendimento": "Opening hours",
    "esfera_administrativa": "Administrative sphere",
    "tem_centro_cirurgico": "1 if the facility has a surgical centre",
    "tem_centro_obstetrico": "1 if the facility has an obstetric centre",
    "tem_centro_neonatal": "1 if the facility has a neonatal centre",
    "tem_atend_hospitalar": "1 if the facility offers inpatient care",
    "latitude": "Latitude in decimal degrees",
    "longitude": "Longitude in decimal degrees",
    "municipios": "Number of units",
    "municipios_criticos": "Units in critical state",
    "municipios_atencao": "Units in warning state",
    "estabelecimentos_hospitalares": "Facilities with inpatient care",
    "unidades_com_centro_cirurgico": "Inpatient facilities with a surgical centre",
    "unidades_com_centro_obstetrico": "Inpatient facilities with an obstetric centre",
    "unidades_com_centro_neonatal": "Inpatient facilities with a neonatal centre",
}

VIEWS = {
    "vw_indicadores_municipio": ("Capacity indicators per unit, computed from the star schema", INDICATORS_VIEW),
    "vw_capacidade_rede": ("Inpatient facilities per unit beside its beds, occupancy and alert", NETWORK_VIEW),
    "vw_serie_mensal": (
        "Admissions, amount and mean cost per month",
        """SELECT periodo, sum(internacoes) AS internacoes, sum(valor_total) AS valor_total,
                  round(try_divide(CAST(sum(valor_total) AS DOUBLE), sum(internacoes)), 2) AS custo_medio
           FROM {fato_internacao_mes} GROUP BY periodo"""),
    "vw_participacao_cid": (
        "Admissions per ICD-10 chapter and share of the total",
        """SELECT codigo_capitulo, capitulo_cid10, sum(internacoes) AS internacoes,
                  round(sum(internacoes) * 100.0 / sum(sum(internacoes)) OVER (), 1) AS pct
           FROM {fato_cid_capitulo} GROUP BY codigo_capitulo, capitulo_cid10"""),
    "vw_painel_regional": (
        "Regional panel per intermediate region",
        """SELECT regiao_intermediaria AS regiao, count(*) AS municipios, sum(populacao) AS populacao,
                  sum(leitos_sus) AS leitos_sus, sum(internacoes_12m) AS internacoes_12m,
                  round(sum(valor_total_12m) / 1e6, 1) AS recurso_milhoes,
                  round(try_divide(sum(valor_total_12m), sum(internacoes_12m)), 2) AS custo_medio,
                  round(try_divide(sum(leitos_sus) * 10000.0, sum(populacao)), 2) AS leitos_10k_hab,
                  count_if(alerta_capacidade = 'Crítico') AS municipios_criticos,
                  count_if(alerta_capacidade = 'Atenção') AS municipios_atencao
           FROM {mv_indicadores_municipio} WHERE regiao_intermediaria IS NOT NULL
           GROUP BY regiao_intermediaria"""),
    "vw_municipios_criticos": (
        "Units in critical state by estimated occupancy",
        """SELECT codigo, municipio, leitos_sus, internacoes_12m, ocupacao_estimada_pct
           FROM {mv_indicadores_municipio} WHERE alerta_capacidade = 'Crítico'"""),
}


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def publish_catalog(spark: SparkSession, tables: dict[str, DataFrame], database: str,
                    location: str) -> DataFrame:
    """Recreate ``tables`` and the analytic views in ``database``; returns
    the catalog listing (objeto, tipo, comentario)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{_quote(location)}'")
    for name, df in tables.items():
        full = f"{database}.{name}"
        spark.sql(f"DROP TABLE IF EXISTS {full}")
        df.write.mode("overwrite").format("parquet").option("path", f"{location}/{name}").saveAsTable(full)
        if name in TABLE_COMMENTS:
            spark.sql(f"COMMENT ON TABLE {full} IS '{_quote(TABLE_COMMENTS[name])}'")
        for col in df.columns:
            if col in COLUMN_COMMENTS:
                spark.sql(f"ALTER TABLE {full} ALTER COLUMN {col} COMMENT '{_quote(COLUMN_COMMENTS[col])}'")
    for name, (comment, sql) in VIEWS.items():
        sql = sql.format(**{table: f"{database}.{table}" for table in tables})
        columns = ", ".join(f"{c} COMMENT '{_quote(COLUMN_COMMENTS[c])}'" for c in spark.sql(sql).columns)
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} ({columns}) COMMENT '{_quote(comment)}' AS {sql}")
    rows = []
    for t in spark.catalog.listTables(database):
        rows.append((t.name, t.tableType, t.description))
    return spark.createDataFrame(rows, "objeto string, tipo string, comentario string")


def external_csv_table(spark: SparkSession, name: str, path: str, schema: str) -> DataFrame:
    """Register CSV files at ``path`` as table ``name``, read in place at query
    time.  They have a header and the format in which ``write_csv_table`` writes."""
    options = ", ".join(f"{key} '{_quote(value)}'" for key, value in {**CSV_FORMAT, "multiLine": "true", "path": path}.items())
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({schema}) USING csv OPTIONS ({options})")
    return spark.table(name)


def refresh(spark: SparkSession, name: str) -> DataFrame:
    """Pick up replaced files of an external table."""
    spark.catalog.refreshTable(name)
    return spark.table(name)
