"""JSON Lines files loaded into a collection that keeps every document's text."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def reason_to_reject(line: str) -> str | None:
    def refuse(name: str):
        raise ValueError(name)

    if not line.strip():
        return "blank"
    try:
        # Numbers are only checked, so they stay text whatever their length.
        value = json.loads(line, parse_constant=refuse, parse_int=str, parse_float=str)
    except (ValueError, RecursionError):
        return "invalid"
    return None if isinstance(value, dict) else "not_an_object"


@F.pandas_udf(T.StringType())
def reject_reason(lines: pd.Series) -> pd.Series:
    """Why a line is no JSON object: blank, invalid or not_an_object; else null."""
    return lines.map(reason_to_reject)


def load_document_collection(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Load the JSON Lines at ``path`` (plain or gzipped) into a collection under
    ``root`` and return its documents (id, documento).

    Each document keeps its text as delivered, repeated ones included, and gets
    an identifier of its own.  Other lines go to the reject log, the partition
    ``aceito=false``, with their reason; the file is read and checked once.
    """
    lines = spark.read.text(path).select(F.expr("uuid()").alias("id"), F.col("value").alias("documento"),
                                         reject_reason("value").alias("motivo"))
    lines.withColumn("aceito", F.col("motivo").isNull()).write.mode("overwrite").partitionBy("aceito").parquet(root)
    return rows(spark, root).where("aceito").select("id", "documento")


def rows(spark: SparkSession, root: str) -> DataFrame:
    """Accepted and rejected lines of a collection."""
    return spark.read.schema("id string, documento string, motivo string, aceito boolean").parquet(root)
