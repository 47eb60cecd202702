"""Incremental ingestion of landed crosstab pages.

Pages are read as a file stream, whose checkpoint knows the files that earlier
runs have read.  Each batch parses the pages that no batch before it has seen and
writes their rows and ids under its own number, so a batch that is repeated after
a stop replaces its output, and a page delivered again adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.sources.landed import Landed
from wardstat.sources.pages import CROSSTAB_COLUMNS, crosstab_rows

ROW_SCHEMA = "page_id string, codigo string, municipio string, coluna string, valor double, batch_id long"
ID_SCHEMA = "page_id string, batch_id long"


def landed_rows(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(ROW_SCHEMA).parquet(f"{root}/rows").select(*CROSSTAB_COLUMNS)


def seen_pages(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(ID_SCHEMA).parquet(f"{root}/ids")


def ingest_new_pages(landed: Landed, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Parse the pages that are new since the last run under ``root``; returns the rows of all runs."""
    spark = landed.spark
    folder, files = landed.stream_source("tab_pages")
    reader = spark.readStream.schema(landed.tab_pages().schema).option("pathGlobFilter", files)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def apply(batch: DataFrame, number: int) -> None:
        if number:
            before = seen_pages(batch.sparkSession, root).where(F.col("batch_id") < number)
            batch = batch.join(before, "page_id", "left_anti")
        crosstab_rows(batch).write.mode("overwrite").parquet(f"{root}/rows/batch_id={number}")
        batch.select("page_id").distinct().write.mode("overwrite").parquet(f"{root}/ids/batch_id={number}")

    reader.parquet(folder).writeStream.foreachBatch(apply).option("checkpointLocation", f"{root}/checkpoint") \
        .trigger(availableNow=True).start().awaitTermination()
    return landed_rows(spark, root)
