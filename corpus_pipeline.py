"""Prepare a corpus of documents for training a language model.

Each stage takes (spark, docs, base_dir), where docs has the columns of the
documents table, and returns what it keeps.  Stages are written as Parquet and
read again in between, so each starts from a table and not from a long plan:

    from corpus_pipeline import run
    run(spark, "/data/landed").write.parquet("/data/tokens")

All stages accept nulls in any column, empty tables and extra columns, which
stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.language import UNKNOWN, identify, train
from wardstat.llm.mixing import calibrate, describe, fit_topics, sample_mix
from wardstat.llm.near_duplicates import group_near_duplicates
from wardstat.llm.personal import mask_personal_data
from wardstat.llm.tokens import decode, default_ranks, encode
from wardstat.operators.materialize import materialize

#: Documents whose language is less certain than this go.
LEAST_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose language can be told; a missing ``lang`` is filled in.

    Those without letters or of no certain language go.  Without any labelled
    document no language can be told, and all that have letters stay."""
    model = train(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = identify(docs, model, into="_language")
    known = found.filter((F.col("_language.lang") != UNKNOWN) & (F.col("_language.score") >= LEAST_SCORE))
    return known.withColumn("lang", F.coalesce("lang", "_language.lang")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id.

    Of rows that repeat both doc_id and text one stays; unlike texts with the
    same doc_id are documents of their own.  Rows without a doc_id all stay."""
    content = F.sha2(F.coalesce("text", F.lit("")), 256)
    own = docs.filter(F.col("doc_id").isNotNull()).withColumn("_content", content) \
        .dropDuplicates(["doc_id", "_content"]).withColumn("_key", F.monotonically_increasing_id())
    own = materialize(own, "distinct-documents")
    first = group_near_duplicates(own, "_key").join(own.select("_key", "doc_id", "_content"), "_key") \
        .groupBy("component_id").agg(F.min(F.struct("doc_id", "_content", "_key")).alias("first"))
    return own.join(first.select("first._key"), "_key").select(docs.columns) \
        .union(docs.filter(F.col("doc_id").isNull()))


def mask_persons(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with a tag in place of each piece of personal data."""
    masked = mask_personal_data(docs.withColumn("_before", F.col("text")))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    same = F.col("text").eqNullSafe(F.col("_before"))
    return masked.withColumn("n_chars", F.when(same, F.col("n_chars")).otherwise(length)).select(docs.columns)


def sample_target_mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """A sample whose tokens are spread more evenly over sources, languages and topics."""
    described = describe(docs, fit_topics(docs), topic="_topic", tokens="_tokens")
    probabilities = calibrate(described, ["source", "lang", "_topic"], "_tokens")
    return sample_mix(described, probabilities, into="_kept").filter("_kept").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents with ``token_ids``, ``n_tokens``, and whether the ids decode to the text."""
    ranks = default_ranks()
    coded = decode(encode(docs, ranks), ranks, into="_decoded")
    whole = F.col("_decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return coded.withColumns({"n_tokens": F.size("token_ids"), "decodes": whole}).drop("_decoded")


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", mask_persons),
    ("source mixing", sample_target_mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
