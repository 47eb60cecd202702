"""JSON document landing: territorial hierarchy, facilities and population.

Documents are parsed once into a VARIANT (``try_parse_json``); unreadable text
gives NULL instead of failing the job.  Field projection checks the JSON type
of each value with ``schema_of_variant`` so that a string where a number is
expected (or the reverse) becomes NULL rather than being coerced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstat.sources.sinks import write_table


def _json_type(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def json_integer(v: Column, path: str) -> Column:
    """Value at ``path`` when it is a JSON integer, else NULL."""
    return F.when(_json_type(v, path) == "BIGINT", F.try_variant_get(v, path, "bigint"))


def json_number(v: Column, path: str) -> Column:
    """Value at ``path`` when it is any JSON number, as double, else NULL."""
    t = _json_type(v, path)
    is_number = t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(v, path, "double"))


def json_string(v: Column, path: str) -> Column:
    """Value at ``path`` when it is a JSON string, else NULL."""
    return F.when(_json_type(v, path) == "STRING", F.try_variant_get(v, path, "string"))


# --------------------------------------------------------------------------
# Territorial hierarchy documents


def flatten_hierarchy(docs: DataFrame) -> DataFrame:
    """One row per readable hierarchy document with a numeric id.

    Columns: line_no, codigo, codigo_ibge, municipio, regiao_imediata,
    regiao_intermediaria, mesorregiao.  A missing or null level gives NULL.
    """
    parsed = docs.select("line_no", F.try_parse_json(F.col("body")).alias("v"))
    v = F.col("v")
    ibge = json_integer(v, "$.id").cast("string")
    fields = F.struct(
        F.substr(ibge, F.lit(1), F.lit(6)).alias("codigo"),
        ibge.alias("codigo_ibge"),
        F.trim(json_string(v, "$.nome")).alias("municipio"),
        json_string(v, "$['regiao-imediata'].nome").alias("regiao_imediata"),
        json_string(v, "$['regiao-imediata']['regiao-intermediaria'].nome").alias("regiao_intermediaria"),
        json_string(v, "$.microrregiao.mesorregiao.nome").alias("mesorregiao"),
    )
    # Fields come out of a generator so the filter below cannot re-parse.
    out = parsed.select("line_no", F.inline(F.array(fields)))
    return out.where(F.col("codigo_ibge").isNotNull())


# --------------------------------------------------------------------------
# Facility documents

FACILITY_COLUMNS = [
    "codigo_cnes", "codigo_tipo_unidade", "nome_fantasia", "razao_social", "codigo",
    "turno_atendimento", "esfera_administrativa", "tem_centro_cirurgico",
    "tem_centro_obstetrico", "tem_centro_neonatal", "tem_atend_hospitalar",
    "latitude", "longitude",
]


def _flag(v: Column, field: str) -> Column:
    return json_integer(v, f"$.{field}").try_cast("int")


def project_facilities(docs: DataFrame, keep: tuple[str, ...] = ("doc_seq",)) -> DataFrame:
    """Parse facility documents and project the 13 typed fields.

    Adds ``legivel``: true when the document parses and has an integer
    ``codigo_cnes``.  Columns named in ``keep`` are carried along.  The
    fields come out of a generator (``inline`` of a one-element array), so
    a later filter on them cannot be pushed below the parse and re-parse
    every document.
    """
    v = F.col("v")
    parsed = docs.select(*keep, F.try_parse_json(F.col("documento")).alias("v"))
    cnes = json_integer(v, "$.codigo_cnes")
    fields = F.struct(
        cnes.isNotNull().alias("legivel"),
        cnes.alias("codigo_cnes"),
        json_integer(v, "$.codigo_tipo_unidade").alias("codigo_tipo_unidade"),
        json_string(v, "$.nome_fantasia").alias("nome_fantasia"),
        json_string(v, "$.nome_razao_social").alias("razao_social"),
        json_integer(v, "$.codigo_municipio").cast("string").alias("codigo"),
        json_string(v, "$.descricao_turno_atendimento").alias("turno_atendimento"),
        json_string(v, "$.descricao_esfera_administrativa").alias("esfera_administrativa"),
        _flag(v, "estabelecimento_possui_centro_cirurgico").alias("tem_centro_cirurgico"),
        _flag(v, "estabelecimento_possui_centro_obstetrico").alias("tem_centro_obstetrico"),
        _flag(v, "estabelecimento_possui_centro_neonatal").alias("tem_centro_neonatal"),
        _flag(v, "estabelecimento_possui_atendimento_hospitalar").alias("tem_atend_hospitalar"),
        json_number(v, "$.latitude_estabelecimento_decimo_grau").alias("latitude"),
        json_number(v, "$.longitude_estabelecimento_decimo_grau").alias("longitude"),
    )
    return parsed.select(*keep, F.inline(F.array(fields)))


def first_document_per_facility(projected: DataFrame) -> DataFrame:
    """Keep the readable document with the lowest doc_seq per codigo_cnes.

    ``row_number() = 1`` lets Spark keep only each task's first document per
    facility before the shuffle, so a facility repeated in many snapshots
    never gathers its copies in one task.
    """
    rn = F.row_number().over(Window.partitionBy("codigo_cnes").orderBy("doc_seq"))
    first = projected.where("legivel").withColumn("_rn", rn).where(F.col("_rn") == 1)
    return first.select(*FACILITY_COLUMNS, "doc_seq")


def quarantine(docs: DataFrame) -> DataFrame:
    """Unreadable facility documents, with doc_seq and the raw text."""
    raw = ("doc_seq", "buscado_em", "documento")
    return project_facilities(docs, keep=raw).where(~F.col("legivel")).select(*raw)


# --------------------------------------------------------------------------
# Population records


def population_with_rejects(records: DataFrame) -> DataFrame:
    """Check each population record; give a reject reason or typed values.

    Reasons, first failure wins: header, bad_code, bad_value, bad_year.  A
    missing field fails its check.
    """
    def unlike(name: str, pattern: str) -> Column:
        return ~F.coalesce(F.col(name).rlike(pattern), F.lit(False))

    reason = (F.when(F.col("position") == 0, F.lit("header"))
              .when(unlike("d1c", r"^[0-9]{7}$"), F.lit("bad_code"))
              .when(unlike("v", r"^[0-9]+$"), F.lit("bad_value"))
              .when(unlike("d3n", r"^[0-9]{4}$"), F.lit("bad_year")))
    ok = reason.isNull()
    cut = F.instr(F.col("d1n"), " (")
    name = F.trim(F.when(cut > 0, F.substr(F.col("d1n"), F.lit(1), cut - 1)).otherwise(F.col("d1n")))
    return records.select(
        "response_id", "position",
        ok.alias("aceito"),
        reason.alias("motivo"),
        F.when(ok, F.substr(F.col("d1c"), F.lit(1), F.lit(6))).alias("codigo"),
        F.when(ok, name).alias("municipio"),
        F.when(ok, F.col("v").try_cast("bigint")).alias("populacao"),
        F.when(ok, F.col("d3n").try_cast("int")).alias("ano"),
    )


def load_population(records: DataFrame, root: str) -> DataFrame:
    """Write accepted records as a typed table and the others, with their
    reason, to a reject log; both are new folders under ``root``.  Returns every
    record as read back."""
    checked = population_with_rejects(records)
    key = ["response_id", "position"]
    write_table(checked.where("aceito").drop("aceito", "motivo"), f"{root}/populacao")
    write_table(checked.where("NOT aceito").select(*key, "motivo"), f"{root}/populacao_rejeitada")
    spark = records.sparkSession
    accepted = spark.read.parquet(f"{root}/populacao").withColumn("aceito", F.lit(True))
    rejected = spark.read.parquet(f"{root}/populacao_rejeitada").withColumn("aceito", F.lit(False))
    return accepted.unionByName(rejected, allowMissingColumns=True).select(*checked.columns)
