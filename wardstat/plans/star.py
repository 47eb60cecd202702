"""Star schema: unit dimension and the monthly, chapter and state facts.

Each builder is a DataFrame -> DataFrame function.  They aggregate before
joining and every shuffle is preceded by map-side partial aggregation, so a
key holding a large share of the rows is reduced in each task before it
moves: the three monthly measures are unioned and folded by aggregates
instead of two full outer joins, and all unit-keyed inputs of the dimension
are reduced by ``codigo`` so the joins between them reuse that
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstat.functions.periods import normalize_period
from wardstat.functions.rounding import round_half_even
from wardstat.sources.documents import flatten_hierarchy
from wardstat.sources.landed import MONTHLY_MEASURES

DIMENSION_COLUMNS = [
    "codigo", "codigo_ibge", "municipio", "regiao_imediata", "regiao_intermediaria",
    "mesorregiao", "populacao", "ano", "leitos_existentes", "leitos_sus",
    "leitos_sus_10k_hab", "tem_rede_hospitalar",
]


# --------------------------------------------------------------------------
# Landed monthly rows


def landed_measure_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Union of the landed monthly tables in long form.

    ``tables`` maps a landed table name (see ``MONTHLY_MEASURES``) to its
    DataFrame.  Rows with an empty trimmed codigo or a null value are dropped;
    the month is normalised.  Columns: codigo, periodo, periodo_bruto, medida,
    valor, extraido_em.
    """
    parts = []
    for name, df in tables.items():
        measure = MONTHLY_MEASURES[name]
        parts.append(
            df.where((F.trim(F.col("codigo")) != "") & F.col(measure).isNotNull())
            .select(F.trim(F.col("codigo")).alias("codigo"),
                    normalize_period(F.col("periodo")).alias("periodo"),
                    F.col("periodo").alias("periodo_bruto"),
                    F.lit(measure).alias("medida"),
                    F.col(measure).cast("double").alias("valor"),
                    F.col("extraido_em")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def values_in_force(rows: DataFrame) -> DataFrame:
    """Value in force per (codigo, periodo, medida): the latest extraido_em,
    ties at the same instant to the larger value.

    A first aggregate resolves same-instant ties and a second takes
    ``max_by`` on the landing time - hash aggregates with partial
    aggregation before each shuffle, no sort.  Columns: codigo, periodo,
    medida, valor, atualizado_em.
    """
    per_instant = (rows.groupBy("codigo", "periodo", "medida", "extraido_em")
                   .agg(F.max("valor").alias("valor")))
    return per_instant.groupBy("codigo", "periodo", "medida").agg(
        F.max_by("valor", "extraido_em").alias("valor"), F.max("extraido_em").alias("atualizado_em"))


def monthly_fact(rows: DataFrame) -> DataFrame:
    """Unit-by-month fact from landed measure rows (see ``landed_measure_rows``).

    Same-instant ties are resolved per (codigo, periodo, medida, instant);
    then one aggregate per (codigo, periodo) takes each measure's latest
    landing with ``max_by``.  Both are hash aggregates that combine
    map-side before their shuffle.  Missing measures are 0; amount and stay
    are rounded to 2 decimals (half to even) and mean cost is derived from
    the rounded amount.
    """
    per_instant = (rows.groupBy("codigo", "periodo", "medida", "extraido_em")
                   .agg(F.max("valor").alias("valor")))

    def latest(measure):
        m = F.col("medida") == measure
        return F.max_by(F.when(m, F.col("valor")), F.when(m, F.col("extraido_em")))

    folded = per_instant.groupBy("codigo", "periodo").agg(
        latest("internacoes").alias("adm"),
        latest("valor_total").alias("val"),
        latest("media_permanencia").alias("stay"))
    adm = F.coalesce(F.col("adm"), F.lit(0.0)).cast("bigint")
    val = round_half_even(F.coalesce(F.col("val"), F.lit(0.0)), 2)
    stay = round_half_even(F.coalesce(F.col("stay"), F.lit(0.0)), 2)
    return folded.select(
        "codigo", "periodo",
        adm.alias("internacoes"),
        val.cast("decimal(16,2)").alias("valor_total"),
        stay.cast("decimal(8,2)").alias("media_permanencia"),
        F.when(adm > 0, round_half_even(val / adm, 2)).otherwise(F.lit(0.0))
        .alias("custo_medio_internacao"),
    )


# --------------------------------------------------------------------------
# Chapter fact


def category_fact(chapter_rows: DataFrame, chapter_names: DataFrame) -> DataFrame:
    """Admissions per unit and ICD-10 chapter with display names.

    Exact repeats (after trimming code and chapter) count once: a first
    aggregate over whole rows drops them (combining map-side), a second sums
    per (codigo, chapter).  ``chapter_names`` is a fixed 21-row lookup, so
    it is broadcast.
    """
    trimmed = chapter_rows.select(
        F.trim(F.col("codigo")).alias("codigo"),
        F.col("municipio"),
        F.trim(F.col("capitulo_cid10")).alias("codigo_capitulo"),
        F.col("internacoes"))
    kept = trimmed.where((F.col("codigo") != "")
                         & ~F.lower(F.col("codigo_capitulo")).isin("total", "nan"))
    distinct_rows = kept.groupBy("codigo", "municipio", "codigo_capitulo", "internacoes").agg(
        F.count(F.lit(1)).alias("_copias"))
    summed = (distinct_rows.groupBy("codigo", "codigo_capitulo")
              .agg(F.sum(F.coalesce(F.col("internacoes"), F.lit(0.0))).alias("n")))
    names = F.broadcast(chapter_names.select(
        F.col("codigo_capitulo").alias("cap"), F.col("capitulo_cid10").alias("nome")))
    joined = summed.join(names, summed.codigo_capitulo == names.cap, "left")
    return joined.where(F.col("n") > 0).select(
        "codigo", "codigo_capitulo",
        F.coalesce(F.col("nome"), F.col("codigo_capitulo")).alias("capitulo_cid10"),
        F.col("n").cast("bigint").alias("internacoes"))


# --------------------------------------------------------------------------
# State fact


def state_fact(state_rows: DataFrame) -> DataFrame:
    """National state-by-month admissions with ISO months and integer counts."""
    return state_rows.select(
        "codigo", "uf",
        normalize_period(F.col("periodo")).alias("periodo"),
        F.coalesce(F.col("internacoes"), F.lit(0.0)).cast("bigint").alias("internacoes"))


# --------------------------------------------------------------------------
# Unit dimension


def accepted_population(records: DataFrame) -> DataFrame:
    """Population per unit code: data records with an all-digit value; the
    highest (response_id, position) wins for a repeated code (a
    group-limited ``row_number``)."""
    ok = records.where((F.col("position") > 0) & F.col("v").rlike(r"^[0-9]+$")).select(
        F.substr(F.col("d1c"), F.lit(1), F.lit(6)).alias("codigo"), "response_id", "position",
        F.col("v").try_cast("bigint").alias("populacao"), F.col("d3n").try_cast("int").alias("ano"))
    rn = F.row_number().over(Window.partitionBy("codigo").orderBy(F.desc("response_id"), F.desc("position")))
    return ok.withColumn("_rn", rn).where(F.col("_rn") == 1).select("codigo", "populacao", "ano")


def unit_beds(bed_rows: DataFrame) -> DataFrame:
    """Beds per unit code; repeated rows are copies, a null count is 0."""
    return (bed_rows.groupBy("codigo")
            .agg(F.max(F.coalesce(F.col("leitos_existentes"), F.lit(0))).alias("leitos_existentes"),
                 F.max(F.coalesce(F.col("leitos_sus"), F.lit(0))).alias("leitos_sus")))


def unit_dimension(hierarchy_docs: DataFrame, population_records: DataFrame,
                   bed_rows: DataFrame) -> DataFrame:
    """One row per distinct unit of the hierarchy documents (lowest line_no
    wins, a group-limited ``row_number``), with population, beds and public
    beds per 10,000 inhabitants."""
    flat = flatten_hierarchy(hierarchy_docs)
    rn = F.row_number().over(Window.partitionBy("codigo").orderBy("line_no"))
    units = flat.withColumn("_rn", rn).where(F.col("_rn") == 1).drop("_rn", "line_no")
    dim = (units.join(accepted_population(population_records), "codigo", "left")
           .join(unit_beds(bed_rows), "codigo", "left"))
    pop = F.coalesce(F.col("populacao"), F.lit(0)).cast("bigint")
    sus = F.coalesce(F.col("leitos_sus"), F.lit(0)).cast("bigint")
    beds = F.coalesce(F.col("leitos_existentes"), F.lit(0)).cast("bigint")
    return dim.select(
        "codigo", "codigo_ibge", "municipio", "regiao_imediata", "regiao_intermediaria",
        "mesorregiao",
        pop.alias("populacao"),
        F.when(F.col("populacao").isNotNull(), F.col("ano")).cast("int").alias("ano"),
        beds.alias("leitos_existentes"),
        sus.alias("leitos_sus"),
        F.when(pop > 0, round_half_even(sus / pop * F.lit(10000), 2)).otherwise(F.lit(0.0))
        .alias("leitos_sus_10k_hab"),
        (beds > 0).alias("tem_rede_hospitalar"),
    )


def unreadable_hierarchy_docs(hierarchy_docs: DataFrame) -> DataFrame:
    """Hierarchy lines that are not JSON objects with a numeric id."""
    good = flatten_hierarchy(hierarchy_docs).select("line_no")
    return hierarchy_docs.join(good, "line_no", "left_anti")
