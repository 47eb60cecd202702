"""Global numbering and running sums against a single-task reference,
including a leading value shared by a third of the rows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from wardstat.operators.ordering import global_row_number, global_running_sum


def _frame(spark):
    rows = [(f"u{i:05d}", 7.0 if i % 3 == 0 else float(i % 97), i % 11) for i in range(3000)]
    rows.append(("z99999", None, 1))
    return spark.createDataFrame(rows, "codigo string, v double, w int")


def test_row_number_matches_window(spark):
    df = _frame(spark)
    order = [F.desc_nulls_last("v"), F.asc("codigo")]
    got = global_row_number(df, order, partitions=7)
    ref = df.withColumn("posicao", F.row_number().over(Window.orderBy(*order)))
    assert sorted(map(tuple, got.select("codigo", "posicao").collect())) == \
        sorted(map(tuple, ref.select("codigo", "posicao").collect()))


def test_running_sum_matches_window(spark):
    df = _frame(spark)
    order = [F.asc("v"), F.asc("codigo")]
    got = global_running_sum(df, F.col("w"), order, partitions=5)
    ref = df.withColumn("acumulado", F.sum("w").over(Window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0)))
    assert sorted(map(tuple, got.select("codigo", "acumulado").collect())) == \
        sorted(map(tuple, ref.select("codigo", "acumulado").collect()))


def test_ranks_of_many_files_have_no_gaps(spark, scratch_dir):
    """All columns are kept, so sizes and ranks need the same boundaries."""
    path = f"{scratch_dir}/many"
    spark.range(60000).select(F.format_string("u%06d", "id").alias("codigo"), (F.hash("id") % 500).alias("v"),
                              F.sha2(F.col("id").cast("string"), 256).alias("more")) \
        .repartition(16).write.parquet(path)
    rows = global_row_number(spark.read.parquet(path), [F.desc("v"), F.asc("codigo")], partitions=11).collect()
    assert [r["posicao"] for r in sorted(rows, key=lambda r: (-r["v"], r["codigo"]))] == list(range(1, 60001))
