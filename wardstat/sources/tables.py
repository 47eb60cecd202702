"""Generic readers: schema'd CSV, typed bulk load with a reject log, and
JSON documents (JSON lines or arrays, optionally gzipped)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstat.sources.sinks import CSV_FORMAT


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """All fields of a UTF-8 CSV table as text, named by its header.

    Quoted fields keep commas, doubled quotes, backslashes, line breaks and
    outer spaces.  Files of one table must agree on the order of their columns."""
    return spark.read.options(**CSV_FORMAT, multiLine="true", enforceSchema="false").csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """A CSV table in the types of ``schema``, its fields matched by header name.

    Codes declared as strings stay text; blank fields and absent columns are
    null.  A value that doesn't fit its type is an error; ``load_table`` over
    ``read_csv_text`` logs such rows instead."""
    fields = (schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)).fields
    raw = read_csv_text(spark, path)
    return raw.select(*(_field(raw, x)[0].cast(x.dataType).alias(x.name) for x in fields))


def _field(raw: DataFrame, field: T.StructField) -> tuple[Column, Column]:
    """A column's text, null where it is blank or absent, and whether it is.  Only text keeps its outer spaces."""
    if field.name not in raw.columns:
        return F.lit(None).cast("string"), F.lit(True)
    text = F.col(f"`{field.name}`").cast("string")
    blank = text.isNull() | ~text.rlike(r"\S")
    return F.when(~blank, text if isinstance(field.dataType, T.StringType) else F.trim(text)), blank


def load_table(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """Typed load of text columns into ``schema`` with a reason per reject.

    Columns are matched by name; a column absent from ``raw`` (a missing
    trailing field) loads as NULL; blank text is NULL, other text keeps its spaces.  A row is rejected
    with reason ``tipo_invalido:<column>`` for its first non-blank value
    that does not convert.  Adds ``aceito`` and ``motivo``.
    """
    typed, reason = [], F.lit(None).cast("string")
    for field in reversed(schema.fields):
        text, blank = _field(raw, field)
        value = text.try_cast(field.dataType)
        reason = F.when(~blank & value.isNull(), F.lit(f"tipo_invalido:{field.name}")).otherwise(reason)
        typed.insert(0, value.cast(field.dataType).alias(field.name))
    out = raw.select(*typed, reason.alias("motivo"))
    return out.select(*[F.when(F.col("motivo").isNull(), F.col(f.name)).alias(f.name) for f in schema.fields],
                      F.col("motivo").isNull().alias("aceito"), "motivo")


def read_documents(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """JSON documents as (id, documento).

    JSON lines by default (one document per line); with ``multiline`` each
    file holds a JSON array whose elements are the documents.  Gzipped files
    are read transparently.  ``id`` is a SHA-256 of the document text, so it
    is stable across reloads; unreadable text gives ``documento`` NULL with
    the raw text kept in ``bruto``.
    """
    if not multiline:
        lines = spark.read.text(path).where(F.trim(F.col("value")) != "")
        parsed = lines.select(F.col("value").alias("bruto"), F.try_parse_json("value").alias("v"))
        docs = parsed.select(F.when(F.col("v").isNull(), F.col("bruto")).alias("bruto"),
                             F.to_json("v").alias("documento"))
    else:
        files = spark.read.option("wholetext", "true").text(path)
        parsed = files.select(F.col("value").alias("bruto"), F.try_parse_json("value").alias("v"))
        elements = F.try_variant_get(F.col("v"), "$", "array<variant>")
        docs = parsed.select(F.when(elements.isNull(), F.col("bruto")).alias("bruto"),
                             F.explode_outer(elements).alias("e"))
        docs = docs.select("bruto", F.to_json("e").alias("documento"))
    return docs.select(F.sha2(F.coalesce(F.col("documento"), F.col("bruto")), 256).alias("id"),
                       "documento", "bruto")
