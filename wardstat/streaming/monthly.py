"""Per-unit admission totals maintained by Structured Streaming.

Landed admission rows are read as a file stream.  Its state holds, per unit and
month, the value in force (latest extraido_em, ties to the larger value).  No
row is too late: a revision of any age replaces the value it revises, so there
is no watermark and the state is bounded by units and calendar months.  Each
micro-batch writes the cells it changed under its batch id, so a batch replayed
after a restart overwrites its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions.periods import normalize_period

def admission_rows(stream: DataFrame) -> DataFrame:
    return stream.where((F.trim(F.col("codigo")) != "") & F.col("internacoes").isNotNull()).select(
        F.trim(F.col("codigo")).alias("codigo"), normalize_period(F.col("periodo")).alias("periodo"),
        F.col("internacoes").cast("double").alias("valor"), "extraido_em")


def cells_in_force(rows: DataFrame) -> DataFrame:
    return rows.groupBy("codigo", "periodo").agg(F.max(F.struct("extraido_em", "valor")).alias("atual"))


def run_monthly_stream(spark: SparkSession, source: str, schema, root: str,
                       max_files_per_trigger: int | None = None, file_filter: str | None = None) -> None:
    """Process everything available in ``source`` (a folder of Parquet
    files, optionally narrowed by the file-name glob ``file_filter``),
    checkpointing under ``root``; returns when done."""
    reader = spark.readStream.schema(schema)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    out = cells_in_force(admission_rows(reader.parquet(source)))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select("codigo", "periodo", "atual.*").write.mode("overwrite").parquet(f"{root}/updates/batch_id={batch_id}")

    query = (out.writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def unit_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals per unit over the latest value of each of its months."""
    schema = "codigo string, periodo string, extraido_em timestamp, valor double"
    cells = cells_in_force(spark.read.schema(schema).parquet(f"{root}/updates/*"))
    return cells.groupBy("codigo").agg(
        F.sum(F.col("atual.valor").cast("bigint")).alias("internacoes"), F.count(F.lit(1)).cast("int").alias("meses"),
        F.max("periodo").alias("ultimo_periodo"), F.max("atual.extraido_em").alias("atualizado_em"))
