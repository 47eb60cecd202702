"""Crosstabs of a measure by unit and month or by unit and chapter (the
tabulations a crosstab source answers), in long form with zero cells shown.

The column members (months or chapters) are bounded lists - a calendar or
the chapter lookup - gathered by a scalar subquery that each unit row
explodes, so the grid needs no join of two tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.operators.materialize import materialize


def _grid(dim: DataFrame, members: DataFrame, column: str) -> DataFrame:
    chosen = members.agg(F.collect_list(column)).scalar()
    return dim.select("codigo", F.explode(chosen).alias(column))


def tabulate_measure(fact: DataFrame, dim: DataFrame, medida: str = "internacoes", n: int = 12,
                     periods: list[str] | None = None) -> DataFrame:
    """Every dimension unit x each chosen month: the ``periods`` given, or
    the n latest months of the fact.  Missing cells are 0."""
    if medida not in ("internacoes", "valor_total", "media_permanencia"):
        raise ValueError(f"unknown measure: {medida}")
    months = fact.select("periodo").distinct()
    if periods is not None:
        months = months.where(F.col("periodo").isin(*periods))
    else:
        months = months.orderBy(F.desc("periodo")).limit(n)
    cells = (fact.join(F.broadcast(months), "periodo", "left_semi")
             .groupBy("codigo", "periodo").agg(F.sum(F.col(medida).cast("double")).alias("v")))
    return _grid(dim, months, "periodo").join(cells, ["codigo", "periodo"], "left").select(
        "codigo", "periodo", F.coalesce(F.col("v"), F.lit(0.0)).alias("valor"))


def tabulate_chapters(categories: DataFrame, dim: DataFrame, chapters: list[str] | None = None) -> DataFrame:
    """Every dimension unit x each chapter (optionally only ``chapters``):
    admissions, 0 where the unit has none."""
    names = categories.select("codigo_capitulo").distinct()
    if chapters is not None:
        names = names.where(F.col("codigo_capitulo").isin(*chapters))
    cells = (categories.join(F.broadcast(names), "codigo_capitulo", "left_semi")
             .groupBy("codigo", "codigo_capitulo").agg(F.sum("internacoes").alias("v")))
    return _grid(dim, names, "codigo_capitulo").join(cells, ["codigo", "codigo_capitulo"], "left").select(
        "codigo", "codigo_capitulo", F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("internacoes"))


#: The dimensions of each measure's fact.  All but the units are short lists.
DIMENSIONS = {"internacoes": ("codigo", "codigo_capitulo", "periodo"), "valor_total": ("codigo", "periodo")}


@dataclass(frozen=True)
class Tabulation:
    """A measure summed by ``row`` and, if given, by ``column``.

    ``months`` lists months, or is the number of latest months of the whole
    fact; without it all count.  ``filters`` has the values to keep by dimension."""

    measure: str
    row: str
    column: str | None = None
    months: int | Sequence[str] | None = None
    filters: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def __post_init__(self):
        if self.measure not in DIMENSIONS:
            raise ValueError(f"unknown measure: {self.measure}")
        for name in (self.row, *([self.column] if self.column else []), *self.filters):
            if name not in DIMENSIONS[self.measure]:
                raise ValueError(f"{self.measure} has no dimension {name}")
        if self.row == self.column:
            raise ValueError(f"rows and columns are both {self.row}")


DEFAULT_TABULATIONS = [
    Tabulation("internacoes", "codigo", "codigo_capitulo"),
    Tabulation("internacoes", "codigo_capitulo", "periodo", months=6),
    Tabulation("internacoes", "periodo", filters={"codigo_capitulo": ["Cap 15"]}),
    Tabulation("valor_total", "codigo", "periodo", months=6),
]


def tabulate(fact: DataFrame, request: Tabulation) -> DataFrame:
    """(linha, coluna, valor): every pair of members, 0 where the fact has none.

    A null linha or coluna marks the total over that dimension.  Members are the
    values left after months and filters, so a request that matches nothing has
    no rows.  Cells and all totals come from one aggregation over the fact; the
    shorter of the two lists of members is then laid out along the other."""
    rows = fact
    if isinstance(request.months, int):
        latest = fact.select("periodo").distinct().orderBy(F.desc("periodo")).limit(request.months)
        rows = rows.join(F.broadcast(latest), "periodo", "left_semi")
    elif request.months is not None:
        rows = rows.where(F.col("periodo").isin(*request.months))
    for name, values in request.filters.items():
        rows = rows.where(F.col(name).isin(*values))
    value = F.sum(F.col(request.measure).cast("double")).alias("valor")
    if request.column is None:
        sums = rows.rollup(F.col(request.row).alias("linha")).agg(value)
        return sums.select("linha", F.lit(None).cast("string").alias("coluna"), F.coalesce("valor", F.lit(0.0)).alias("valor"))
    long, short = ("coluna", "linha") if request.column == "codigo" else ("linha", "coluna")
    sums = materialize(rows.cube(F.col(request.row).alias("linha"), F.col(request.column).alias("coluna")).agg(value),
                       "tabulation")
    members = sums.where(F.col(long).isNull()).agg(F.collect_list(F.struct(short))).scalar()
    # The total's null can't be a map's key, so each member stands in a list of its own.
    known = F.map_from_entries(F.collect_list(F.struct(F.array(short), F.coalesce("valor", F.lit(0.0)))))
    cells = sums.groupBy(long).agg(known.alias("known")).withColumn("member", F.explode(members))
    return cells.select(long, F.col(f"member.{short}").alias(short),
                        F.coalesce(F.try_element_at("known", F.array(f"member.{short}")), F.lit(0.0)).alias("valor")) \
        .select("linha", "coluna", "valor")


def tabulations(facts: Mapping[str, DataFrame], requests: Sequence[Tabulation]) -> DataFrame:
    """The answers to all requests, numbered from 1 in ``pedido``; ``facts`` has the fact of each measure."""
    answers = [tabulate(facts[x.measure], x).select(F.lit(i).alias("pedido"), "*") for i, x in enumerate(requests, 1)]
    return reduce(DataFrame.unionByName, answers)
