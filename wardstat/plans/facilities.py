"""Facility documents: landing, snapshot history, network capacity and the
selection of facilities for priority units.

All facility work is keyed by ``codigo_cnes`` (many snapshots of one
facility) or by unit ``codigo``.  The biggest unit holds a large share of all
documents, so per-unit work is written as combinable aggregates (partial
aggregation before the shuffle) and the per-(unit, type) cap as a
``row_number`` filter, which Spark turns into a per-task group limit before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstat.operators.nearest import nearest_places
from wardstat.operators.ranking import top_k
from wardstat.plans.indicators import ATENCAO, CRITICO
from wardstat.sources.documents import (FACILITY_COLUMNS, first_document_per_facility,
                                        json_integer, json_string, project_facilities, quarantine)

# Facility types with inpatient care.
INPATIENT_TYPES = [5, 7, 20, 21, 73]


def landed_facilities(docs: DataFrame) -> DataFrame:
    """First readable document per facility, 13 typed fields plus doc_seq."""
    return first_document_per_facility(project_facilities(docs))


def facility_table(docs: DataFrame) -> DataFrame:
    return landed_facilities(docs).select(*FACILITY_COLUMNS)


def facility_snapshot_history(docs: DataFrame) -> DataFrame:
    v = F.col("v")
    parsed = docs.select("doc_seq", "buscado_em", F.sha2("documento", 256).alias("_digest"),
                         F.try_parse_json(F.col("documento")).alias("v"))
    upd = json_string(v, "$.data_atualizacao")
    valid = upd.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_timestamp(upd, F.lit("yyyy-MM-dd")).isNotNull()
    fields = F.struct(
        json_integer(v, "$.codigo_cnes").alias("codigo_cnes"),
        json_integer(v, "$.codigo_municipio").cast("string").alias("codigo"),
        F.when(valid, upd).alias("atualizacao"))
    # Fields come out of a generator so the filter below cannot re-parse.
    rows = parsed.select("doc_seq", "buscado_em", "_digest", F.inline(F.array(fields)))
    rows = rows.where(F.col("codigo_cnes").isNotNull())
    return rows.groupBy("codigo_cnes").agg(
        F.max_by("codigo", "doc_seq").alias("codigo"),
        F.count(F.lit(1)).alias("documentos"),
        F.count_distinct("_digest").alias("versoes"),
        F.min("buscado_em").alias("primeiro_em"),
        F.max("buscado_em").alias("ultimo_em"),
        F.max("atualizacao").alias("ultima_atualizacao"))


def facility_versions(docs: DataFrame) -> DataFrame:
    """Dated versions of each facility: runs of documents, by fetch time and then
    doc_seq, that agree in all fields but the code, two nulls being equal.

    A version holds from its first document until the next version's, exclusive;
    the latest one has no end.  Earlier values that return are a new version.
    The windows hold one facility's snapshots."""
    own = FACILITY_COLUMNS[1:]
    in_order = Window.partitionBy("codigo_cnes").orderBy("buscado_em", "doc_seq")
    rows = project_facilities(docs, keep=("doc_seq", "buscado_em")).where("legivel")
    firsts = rows.withColumn("_before", F.lag(F.struct(*own)).over(in_order)) \
        .where(~F.struct(*own).eqNullSafe(F.col("_before")))
    return firsts.select(
        "codigo_cnes", F.row_number().over(in_order).alias("versao"), F.col("buscado_em").alias("valido_de"),
        F.lead("buscado_em").over(in_order).alias("valido_ate"), *own)


def facilities_at(versions: DataFrame, moment: Column) -> DataFrame:
    """The version of each facility that was valid at ``moment``; none before its first document."""
    return versions.where((F.col("valido_de") <= moment) & (F.col("valido_ate").isNull() | (moment < F.col("valido_ate"))))


def write_facility_versions(docs: DataFrame, root: str) -> DataFrame:
    """Write the versions and, apart from them, the unreadable documents under ``root``; returns the written versions."""
    versions = facility_versions(docs)
    versions.write.parquet(f"{root}/versoes")
    quarantine(docs).write.parquet(f"{root}/quarentena")
    return docs.sparkSession.read.schema(versions.schema).parquet(f"{root}/versoes")


def _inpatient(facilities: DataFrame) -> DataFrame:
    return facilities.where(F.col("codigo_tipo_unidade").isin(*INPATIENT_TYPES))


def network_capacity(ind: DataFrame, facilities: DataFrame) -> DataFrame:
    per_unit = _inpatient(facilities).groupBy("codigo").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.coalesce(F.col("tem_centro_cirurgico"), F.lit(0))).alias("cir"),
        F.sum(F.coalesce(F.col("tem_centro_obstetrico"), F.lit(0))).alias("obs"),
        F.sum(F.coalesce(F.col("tem_centro_neonatal"), F.lit(0))).alias("neo"))
    base = ind.select("codigo", "municipio", "regiao_intermediaria", "populacao", "leitos_sus",
                      "ocupacao_estimada_pct", "alerta_capacidade")
    joined = base.join(per_unit, "codigo", "left")
    zero = F.lit(0)
    return joined.select(
        *base.columns,
        F.coalesce(F.col("n"), zero).cast("bigint").alias("estabelecimentos_hospitalares"),
        F.coalesce(F.col("cir"), zero).cast("bigint").alias("unidades_com_centro_cirurgico"),
        F.coalesce(F.col("obs"), zero).cast("bigint").alias("unidades_com_centro_obstetrico"),
        F.coalesce(F.col("neo"), zero).cast("bigint").alias("unidades_com_centro_neonatal"))


#: ``network_capacity`` as a SQL view; names in braces stand for the tables.
NETWORK_VIEW = f"""
WITH rede AS (
  SELECT codigo, count(*) AS n, sum(coalesce(tem_centro_cirurgico, 0)) AS cirurgico,
         sum(coalesce(tem_centro_obstetrico, 0)) AS obstetrico, sum(coalesce(tem_centro_neonatal, 0)) AS neonatal
  FROM {{cnes_estabelecimentos}} WHERE codigo_tipo_unidade IN ({', '.join(map(str, INPATIENT_TYPES))})
  GROUP BY codigo
)
SELECT codigo, municipio, regiao_intermediaria, populacao, leitos_sus, ocupacao_estimada_pct, alerta_capacidade,
       coalesce(n, 0) AS estabelecimentos_hospitalares, coalesce(cirurgico, 0) AS unidades_com_centro_cirurgico,
       coalesce(obstetrico, 0) AS unidades_com_centro_obstetrico,
       coalesce(neonatal, 0) AS unidades_com_centro_neonatal
FROM {{mv_indicadores_municipio}} LEFT JOIN rede USING (codigo)"""


def strained_networks(capacity: DataFrame, k: int = 15) -> DataFrame:
    rows = capacity.where(F.col("alerta_capacidade").isin(CRITICO, ATENCAO))
    ranked = top_k(rows, [F.desc("ocupacao_estimada_pct"), F.asc("codigo")], k)
    return ranked.select("posicao", *capacity.columns)


def priority_facility_selection(priority: DataFrame, facilities: DataFrame, cap: int = 400) -> DataFrame:
    """Inpatient facilities of the priority units, at most ``cap`` per unit
    and type by lowest doc_seq.  The priority list has at most n rows, so it
    is broadcast for the semi join."""
    units = F.broadcast(priority.select("codigo"))
    rows = _inpatient(facilities).join(units, "codigo", "left_semi")
    rn = F.row_number().over(Window.partitionBy("codigo", "codigo_tipo_unidade").orderBy("doc_seq"))
    kept = rows.withColumn("_rn", rn).where(F.col("_rn") <= cap)
    return kept.select("codigo_cnes", "codigo", "codigo_tipo_unidade", "doc_seq")


def facility_type_mix(facilities: DataFrame) -> DataFrame:
    """Facilities per unit by type and administrative sphere, with each
    combination's share of the unit's facilities and whether the type
    offers inpatient care.  Per-unit totals come from a second aggregate
    (one row per unit) joined back, not from a window over the unit's
    facilities."""
    rows = facilities.where(F.col("codigo").isNotNull())
    mix = rows.groupBy("codigo", "codigo_tipo_unidade", "esfera_administrativa").agg(
        F.count(F.lit(1)).alias("estabelecimentos"))
    totals = rows.groupBy("codigo").agg(F.count(F.lit(1)).alias("_total"))
    return mix.join(totals, "codigo").select(
        "codigo", "codigo_tipo_unidade", "esfera_administrativa", "estabelecimentos",
        F.coalesce(F.col("codigo_tipo_unidade").isin(*INPATIENT_TYPES), F.lit(False)).alias("internacao"),
        (F.col("estabelecimentos") / F.col("_total")).alias("participacao"))


def neonatal_transfers(facilities: DataFrame) -> DataFrame:
    """For each facility with an obstetric but no neonatal centre, the nearest
    one that has a neonatal centre; nulls where it can't be told."""
    def has(flag: str):
        return F.coalesce(F.col(flag), F.lit(0)) == 1

    place = [F.col("codigo_cnes").alias("id"), "latitude", "longitude"]
    neonatal = facilities.where(has("tem_centro_neonatal"))
    births = facilities.where(has("tem_centro_obstetrico") & (F.coalesce("tem_centro_neonatal", F.lit(0)) == 0))
    nearest = nearest_places(births.select(*place), neonatal.select(*place))
    units = neonatal.select(F.col("codigo_cnes").alias("destino_cnes"), F.col("codigo").alias("destino_codigo"))
    return births.select("codigo_cnes", "codigo").join(nearest.withColumnRenamed("id", "codigo_cnes"), "codigo_cnes") \
        .withColumnRenamed("target", "destino_cnes").join(units, "destino_cnes", "left") \
        .select("codigo_cnes", "codigo", "destino_cnes", "destino_codigo", F.col("km").alias("distancia_km"))
