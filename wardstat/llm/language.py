"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased and every run of characters other than letters becomes
one space.  All n-grams of one to four characters are hashed into buckets.
Training adds up bucket counts per language in Spark; the matrix of smoothed
log-probabilities (buckets x languages) is broadcast, and a batch of texts is
scored as a sparse row matrix times that matrix: a gather of the n-grams' rows
and a sum per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 16
SIZES = (1, 2, 3, 4)
#: About how many documents of each language the model is fitted on.
PER_LANGUAGE = 2000
#: Characters that are scored in one step.
STEP = 1 << 19
UNKNOWN = "und"
_PRIMES = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


@dataclass
class LanguageModel:
    """``log_probs`` has a row per bucket and a column per language."""

    languages: list[str]
    log_probs: np.ndarray


@cache
def _folded() -> np.ndarray:
    """For each code point of the basic plane its lower-case letter, or a space."""
    chars = [chr(x) if not 0xD800 <= x < 0xE000 else " " for x in range(0x10000)]
    return np.array([ord(x.lower()[0]) if x.isalpha() else 32 for x in chars], np.uint32)


def _parts(texts: pa.Array) -> Iterator[tuple[list[int], list[str]]]:
    """Rows and their texts, about STEP characters at a time; long texts in parts."""
    rows, parts, size = [], [], 0
    for row, value in enumerate(texts):
        text = value.as_py() or ""
        for start in range(0, len(text), STEP):
            rows.append(row)
            parts.append(text[start:start + STEP])
            size += len(parts[-1])
            if size >= STEP:
                yield rows, parts
                rows, parts, size = [], [], 0
    if rows:
        yield rows, parts


def hashed_ngrams(texts: pa.Array) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Row numbers, the buckets of all their n-grams of one size, and where each row's begin."""
    for rows, parts in _parts(texts):
        codes = np.frombuffer(" ".join(["", *parts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = _folded()[np.minimum(codes, 0xFFFF)]
        keep = np.ones(len(letters), bool)
        keep[1:] = (letters[1:] != 32) | (letters[:-1] != 32)
        starts = np.cumsum([0, *(len(part) + 1 for part in parts)])[:-1]
        starts = np.cumsum(keep)[starts] - 1
        letters = letters[keep]
        for size in SIZES:
            count = len(letters) - size + 1
            if count <= 0:
                continue
            mixed = np.full(count, size, np.uint32)
            for i in range(size):
                mixed = (mixed ^ letters[i:i + count]) * _PRIMES[i]
                mixed ^= mixed >> np.uint32(15)
            yield rows, mixed % np.uint32(BUCKETS), np.minimum(starts, count - 1)


def train(df: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
          per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Fit the model on about ``per_language`` rows of each value of ``lang``.

    Rows are chosen by a hash of ``key``; a language with fewer rows gives
    all.  Rows whose text or language is null take no part.  Without any
    labelled row the model knows no language and predicts ``und``."""
    labelled = df.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(key).alias("key")) \
        .filter(F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    shares = F.create_map(*(F.lit(x) for name in languages for x in (name, min(1.0, per_language / counts[name]))))
    place = F.pmod(F.xxhash64("key", F.lit("train")), F.lit(1 << 30)) / float(1 << 30)
    chosen = labelled.filter(place < shares[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), BUCKETS), np.int64)
        column = {name: i for i, name in enumerate(languages)}
        for batch in batches:
            own = np.array([column[x] for x in batch["lang"].to_pylist()], np.int64)
            for rows, buckets, starts in hashed_ngrams(batch["text"]):
                sizes = np.diff(np.append(starts, len(buckets)))
                cells = np.repeat(own[rows], sizes) * BUCKETS + buckets
                total += np.bincount(cells, minlength=total.size).reshape(total.shape)
        at, buckets = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(buckets), pa.array(total[at, buckets])],
                                         ["language", "bucket", "n"])

    sums = chosen.select("lang", "text").mapInArrow(count, "language long, bucket long, n long") \
        .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow()
    matrix = np.full((BUCKETS, len(languages)), 0.5)
    matrix[sums["bucket"].to_numpy(), sums["language"].to_numpy()] += sums["n"].to_numpy()
    return LanguageModel(languages, np.log(matrix / matrix.sum(axis=0)).astype(np.float32))


def identify(df: DataFrame, model: LanguageModel, text: str = "text", into: str = "language") -> DataFrame:
    """Add struct<lang, score>: the likeliest language of each whole text and
    its posterior probability under equal priors.

    A text that is null or has no letter is ``und`` with score 0; ties go to
    the first language in order.  A column already named ``into`` is replaced."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang string, score double>")
    def predict(texts: pa.Array) -> pa.Array:
        known = shared.value
        sums = np.zeros((len(texts), len(known.languages)))
        for rows, buckets, starts in hashed_ngrams(texts):
            values = known.log_probs[buckets]
            np.add.at(sums, rows, np.add.reduceat(values, starts, axis=0, dtype=np.float64))
        best = sums.argmax(axis=1)
        odds = np.exp(sums - sums.max(axis=1, keepdims=True))
        names = pa.array(known.languages, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(1.0 / odds.sum(axis=1))], ["lang", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return df.withColumn(into, unknown)
    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    # Marked as nondeterministic, so that a filter on the result doesn't score every text again.
    found = df.withColumn(into, predict.asNondeterministic()(F.col(text)))
    return found.withColumn(into, F.when(has_letter, F.col(into)).otherwise(unknown))


def held_out(key: Column) -> Column:
    """Whether a row is in the quarter kept for testing, by the CRC-32 of its key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from three quarters of them."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    model = train(docs.filter(~held_out(F.col("doc_id"))))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"),
        F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))
