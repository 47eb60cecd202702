"""Mix documents so that their tokens meet target shares.

Every document belongs to a cell: its values of a few dimensions, such as
source, language and topic.  Iterative proportional fitting rakes the tokens
expected from each cell until every dimension's shares meet their targets,
never expecting more than a cell holds.  A document then stays with its cell's
probability, decided by a hash of its key.

Every value of a dimension has a target of its own.  Up to LOCAL_CELLS cells
are raked on the driver, more of them by the same steps as Spark aggregations.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.words import mix, word_hashes
from wardstat.operators.materialize import materialize, write_stage

LOCAL_CELLS = 500_000
#: Raking ends when no probability moves by more than this in a pass, or after so many passes.
STILL, PASSES = 1e-9, 1000
#: Targets are the corpus's own shares to this power, scaled to add up to 1.
POWER = 0.7
#: The part of all tokens that the mix keeps.
SHARE = 0.6
TOPICS, FEATURES, TOPIC_SAMPLE = 8, 512, 4000
#: k-means over the sample has so many starts, of which the best goes on over all rows.
STARTS = 16
#: k-means over the sample ends after so many passes; over all rows, after so many in a row without a gain.
SEED_PASSES, IDLE_PASSES = 100, 3
#: Feature vectors in a stored row, and those added up at once: sums of so many components stay below 2^24.
BUNDLE, BLOCK = 8, 4096
#: The length of feature vectors and centres, whose components are whole: an inner
#: product stays below 2^24, so 32-bit floats hold it exactly in any order of adding.
LENGTH = 4000


def rake(tokens: np.ndarray, cells: list[np.ndarray], targets: list[np.ndarray], share: float) -> np.ndarray:
    """The probability of each cell for which the expected tokens are ``share``
    of all and each dimension's shares meet ``targets``.

    ``cells`` has for each dimension the value number of every cell.  A value
    whose target is out of reach keeps all it has; a cell without tokens has
    the probability of its full neighbours' last correction."""
    kept = np.full(len(tokens), share)
    wanted = share * tokens.sum()
    for _ in range(PASSES):
        before = kept.copy()
        for values, target in zip(cells, targets, strict=True):
            now = np.bincount(values, tokens * kept, len(target))
            kept = np.minimum(1.0, kept * (wanted * target / np.where(now > 0, now, 1.0))[values])
        if np.abs(kept - before).max(initial=0) < STILL:
            break
    return kept


def rake_table(cells: DataFrame, targets: dict[str, DataFrame], share: float) -> DataFrame:
    """``rake`` for a table of cells (dimensions, tokens) of any size.

    ``targets`` has for each dimension a table of its values and their ``_target``."""
    wanted = share * (cells.agg(F.sum("tokens")).first()[0] or 0)
    state, discard = write_stage(cells.withColumn("_kept", F.lit(float(share))), "raking")
    for _ in range(PASSES):
        state = state.withColumn("_before", F.col("_kept"))
        for name, target in targets.items():
            now = F.sum(F.col("tokens") * F.col("_kept"))
            factors = state.groupBy(name).agg(F.when(now > 0, now).otherwise(1.0).alias("_now")).join(target, name) \
                .select(name, (wanted * F.col("_target") / F.col("_now")).alias("_factor"))
            raked = state.join(factors, name) \
                .withColumn("_kept", F.least(F.lit(1.0), F.col("_kept") * F.col("_factor"))).drop("_factor")
            last, (state, discard) = discard, write_stage(raked, "raking")
            last()
        if (state.agg(F.max(F.abs(F.col("_kept") - F.col("_before")))).first()[0] or 0) < STILL:
            break
    return state.select(*targets, F.col("_kept").alias("probability"))


def tempered(tokens: np.ndarray, power: float = POWER) -> np.ndarray:
    """Shares of the given token counts, evened out by a power below 1."""
    scaled = np.asarray(tokens, float) ** power
    return scaled / max(scaled.sum(), 1e-300)


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text the vector of its hashed words' damped counts, and the number of words."""
    words, bounds = word_hashes(texts)
    counts = np.zeros((len(texts), FEATURES), np.float32)
    for row, (low, high) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        counts[row] = np.bincount((mix(words[low:high]) % np.uint64(FEATURES)).astype(np.int64), minlength=FEATURES)
    return _scaled(np.log1p(counts)), np.diff(bounds)


def _scaled(vectors: np.ndarray) -> np.ndarray:
    norms = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return np.rint(vectors * (LENGTH / norms)).astype(np.float32)


def _topic_sums(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Per centre the sum of the points nearest to it, for up to BLOCK points."""
    nearest = (points @ centres.T).argmax(axis=1)
    return (nearest == np.arange(len(centres))[:, None]).astype(np.float32) @ points


def _moved(centres: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Centres in the direction of their sums; one without points stays."""
    return np.where(sums.any(axis=1, keepdims=True), _scaled(sums), centres)


def fit_topics(df: DataFrame, text: str = "text", key: str = "doc_id", sample: int = TOPIC_SAMPLE) -> np.ndarray:
    """Topic centres by spherical k-means over all rows.

    The first centres are the best of up to STARTS fits to about ``sample`` rows,
    chosen by a hash of ``key``: from a poor start, many passes over all rows would
    go by before topics find their place.  Then every pass sums up all rows.  It
    ends when no centre moves, or when rows no longer get more similar to their
    centres: as centres are rounded to whole numbers, they may otherwise go on in
    circles."""
    def bundled(values: np.ndarray) -> pa.Array:
        return pa.array([values[i:i + BUNDLE].tobytes() for i in range(0, len(values), BUNDLE)], pa.binary())

    def features(batches):
        for batch in batches:
            found = word_features(batch["text"])[0].astype(np.int16)
            yield pa.RecordBatch.from_arrays([bundled(batch["place"].to_numpy()), bundled(found)], ["places", "features"])

    def joined(column: pa.Array, kind: type) -> np.ndarray:
        ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
        return np.frombuffer(column.buffers()[2], np.uint8)[ends[0]:ends[-1]].view(kind) if len(column) else np.zeros(0, kind)

    place = F.pmod(F.xxhash64(key, F.lit("topics")), F.lit(1 << 30)) / float(1 << 30)
    bundles = materialize(df.select(place.alias("place"), F.col(text).alias("text"))
                          .mapInArrow(features, "places binary, features binary"), "features")
    chosen = sample / max(1, df.count())

    def drawn(batches):
        for batch in batches:
            places, found = joined(batch["places"], np.float64), joined(batch["features"], np.int16).reshape(-1, FEATURES)
            at = np.flatnonzero(places < chosen)
            yield pa.RecordBatch.from_arrays([pa.array(places[at]), pa.array([x.tobytes() for x in found[at]], pa.binary())],
                                             ["place", "features"])

    first = bundles.mapInArrow(drawn, "place double, features binary").toArrow() \
        .sort_by([("place", "ascending"), ("features", "ascending")])
    seeds = np.frombuffer(b"".join(first["features"].to_pylist()), np.int16).reshape(-1, FEATURES).astype(np.float32)
    seeds = seeds[seeds.any(axis=1)]
    if not len(seeds):
        return np.zeros((1, FEATURES), np.float32)

    def sampled(centres: np.ndarray) -> np.ndarray:
        return sum(_topic_sums(seeds[i:i + BLOCK], centres).astype(np.float64) for i in range(0, len(seeds), BLOCK))

    def settled(centres: np.ndarray) -> tuple[float, np.ndarray]:
        """How similar the sample is to its centres in the last pass, and where they end."""
        for _ in range(SEED_PASSES):
            before, total = centres, sampled(centres)
            centres = _moved(before, total)
            if np.array_equal(before, centres):
                break
        return float((before * total).sum()), centres

    step = math.ceil(len(seeds) / TOPICS)
    centres = max((settled(seeds[i::step]) for i in range(min(STARTS, step))), key=lambda fit: fit[0])[1]

    def sums(batches):
        total = np.zeros(centres.shape)
        for batch in batches:
            found = joined(batch["features"], np.int16).reshape(-1, FEATURES)
            for start in range(0, len(found), BLOCK):
                total += _topic_sums(found[start:start + BLOCK].astype(np.float32), centres)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.flat[at].astype(np.int64))], ["at", "total"])

    best, most, idle = centres, -1.0, 0
    while idle < IDLE_PASSES:
        found = bundles.select("features").mapInArrow(sums, "at long, total long") \
            .groupBy("at").agg(F.sum("total").alias("total")).toArrow()
        total = np.zeros(centres.shape)
        total.flat[found["at"].to_numpy()] = found["total"].to_numpy()
        similarity = float((centres * total).sum())
        best, most, idle = (centres, similarity, 0) if similarity > most else (best, most, idle + 1)
        before, centres = centres, _moved(centres, total)
        if np.array_equal(before, centres):
            return centres
    return best


def describe(df: DataFrame, centres: np.ndarray, text: str = "text", topic: str = "topic",
             tokens: str = "n_tokens") -> DataFrame:
    """Add ``topic``, the number of the nearest centre, and ``tokens``, the
    number of words; a null or empty text has topic 0 and no words.  Columns
    of these names are replaced."""
    @F.arrow_udf("struct<topic string, n_tokens long>")
    def of(texts: pa.Array) -> pa.Array:
        found, sizes = word_features(texts)
        topics = pa.array((found @ centres.T).argmax(axis=1)).cast(pa.string())
        return pa.StructArray.from_arrays([topics, pa.array(sizes.astype(np.int64))], ["topic", "n_tokens"])

    # Marked as nondeterministic, so that a filter on the result doesn't describe every text again.
    return df.withColumn("_described", of.asNondeterministic()(F.col(text))) \
        .withColumns({topic: F.col("_described.topic"), tokens: F.col("_described.n_tokens")}) \
        .drop("_described")


def calibrate(df: DataFrame, dimensions: list[str], tokens: str = "n_tokens", share: float = SHARE,
              targets: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """The probability of each cell: a small table of (dimensions, probability).

    ``targets`` gives shares by dimension and value; a dimension without any
    gets its own shares, evened out.  Null values count as one value named '',
    a null number of tokens as 0."""
    cells = materialize(df.groupBy(*(F.coalesce(F.col(x).cast("string"), F.lit("")).alias(x) for x in dimensions))
                        .agg(F.coalesce(F.sum(tokens), F.lit(0)).alias("tokens")), "cells")
    if cells.count() > LOCAL_CELLS:
        return rake_table(cells, {x: _target_table(cells, x, (targets or {}).get(x)) for x in dimensions}, share)
    found = cells.toArrow().sort_by([(x, "ascending") for x in dimensions])
    sizes, numbers, wanted = found["tokens"].to_numpy().astype(float), [], []
    for name in dimensions:
        values, number = np.unique(found[name].to_numpy().astype(str), return_inverse=True)
        given = (targets or {}).get(name)
        own = tempered(np.bincount(number, sizes, len(values)))
        numbers.append(number)
        wanted.append(np.array([given.get(x, 0.0) for x in values]) if given else own)
    raked = found.select(dimensions).append_column("probability", pa.array(rake(sizes, numbers, wanted, share)))
    schema = ", ".join([*(f"`{x}` string" for x in dimensions), "probability double"])
    return materialize(df.sparkSession.createDataFrame(raked, schema), "probabilities")


def _target_table(cells: DataFrame, name: str, given: dict[str, float] | None) -> DataFrame:
    """The target share of each value of a dimension: the given one, or its own, evened out."""
    sizes = cells.groupBy(name).agg(F.pow(F.sum("tokens").cast("double"), F.lit(POWER)).alias("_target"))
    if given:
        shares = cells.sparkSession.createDataFrame([(x, float(y)) for x, y in given.items()],
                                                    f"`{name}` string, _target double")
        sizes = sizes.select(name).join(shares, name, "left").fillna(0.0, ["_target"])
    else:
        total = sizes.agg(F.sum("_target")).first()[0] or 1.0
        sizes = sizes.withColumn("_target", F.col("_target") / total)
    return materialize(sizes, "targets")


def sample_mix(df: DataFrame, probabilities: DataFrame, key: str = "doc_id", into: str = "kept") -> DataFrame:
    """Add ``probability`` of each row's cell and ``into``, its calibrated draw.

    The draw depends on ``key`` alone, so repeated rows share their fate.
    Columns of these names are replaced."""
    dimensions = [x for x in probabilities.columns if x != "probability"]
    own = df.drop("probability", into) \
        .withColumns({f"_cell_{x}": F.coalesce(F.col(x).cast("string"), F.lit("")) for x in dimensions})
    cell = probabilities.withColumnsRenamed({x: f"_cell_{x}" for x in dimensions})
    place = F.pmod(F.xxhash64(key, F.lit("mix")), F.lit(1 << 30)) / float(1 << 30)
    return own.join(cell, [f"_cell_{x}" for x in dimensions], "left") \
        .drop(*(f"_cell_{x}" for x in dimensions)) \
        .withColumn(into, place < F.col("probability"))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rake all documents to evened-out source, language and topic shares and draw the mix."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    centres = fit_topics(docs)
    described = materialize(describe(docs, centres).select("doc_id", "source", "lang", "topic", "n_tokens"), "mix")
    return sample_mix(described, calibrate(described, ["source", "lang", "topic"]))
