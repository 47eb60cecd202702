"""Distribution summaries as Spark aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.operators.materialize import materialize


def to_long(df: DataFrame, columns: list[str], name: str = "metrica", value: str = "valor") -> DataFrame:
    """Unpivot ``columns`` to (name, value) rows, values as double."""
    cast = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    return cast.unpivot([], columns, name, value)


def equal_width_histogram(values: DataFrame, column: str, lo: float, hi: float, bins: int) -> DataFrame:
    """Clip to [lo, hi]; ``bins`` equal-width bins between the observed min
    and max of the clipped values (v - 0.5 .. v + 0.5 if they are equal).
    Left-closed bins, the last closed on both sides; empty bins are listed.
    """
    v = F.col(column).cast("double")
    # One column of the input, written once: the range and the binning both
    # read it instead of recomputing the input.
    clipped = materialize(values.where(v.isNotNull()).select(
        F.when(v < lo, F.lit(float(lo))).when(v > hi, F.lit(float(hi))).otherwise(v).alias("v")), "histogram")
    # One scalar subquery with the observed range, attached once as a column.
    bounds = clipped.agg(F.struct(F.min("v").alias("mn"), F.max("v").alias("mx"),
                                  F.count(F.lit(1)).alias("n")).alias("b")).scalar()
    mn0, mx0 = F.col("_b.mn"), F.col("_b.mx")
    mn = F.when(mn0 == mx0, mn0 - F.lit(0.5)).otherwise(mn0)
    mx = F.when(mn0 == mx0, mx0 + F.lit(0.5)).otherwise(mx0)
    width = (mx - mn) / F.lit(float(bins))

    def edge(i):
        return mn + i * width

    raw = F.floor((F.col("v") - mn) / width)
    idx = F.when(raw < 0, F.lit(0)).when(raw > bins - 1, F.lit(bins - 1)).otherwise(raw)
    idx = (F.when((idx > 0) & (F.col("v") < edge(idx)), idx - 1)
           .when((idx < bins - 1) & (F.col("v") >= edge(idx + 1)), idx + 1).otherwise(idx))
    counts = (clipped.withColumn("_b", bounds)
              .groupBy((idx + 1).cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("unidades")))
    spark = values.sparkSession
    frame = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"), bounds.alias("_b"))
    edges = frame.where(F.col("_b.n") > 0).select(
        "bin", edge(F.col("bin") - 1).alias("inicio"),
        F.when(F.col("bin") == bins, mx).otherwise(edge(F.col("bin"))).alias("fim"))
    out = edges.join(counts, "bin", "left").select(
        "bin", "inicio", "fim", F.coalesce(F.col("unidades"), F.lit(0)).cast("bigint").alias("unidades"))
    return out.orderBy("bin")
