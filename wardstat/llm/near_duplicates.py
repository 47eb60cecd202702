"""Near-duplicate documents from bottom-k sketches of their word shingles.

One hash function orders all shingles; a document's sketch is its K smallest
distinct hashes.  Documents with equal shingle sets are one class and go on as
one.  Then

1. inverted lists are kept for every two neighbouring values of a sketch.
   Classes that share at least four fifths of their shingles meet in many of
   these lists, while a common phrase alone rarely fills one;
2. within a list, the k smallest values of two sketches' union estimate their
   similarity; far too unlike classes are filtered out, the others form
   families;
3. within a family, full shingle sets confirm every link exactly.

Both comparisons count overlaps through inverted lists and return one link to
the smallest key for each member of a group, never all pairs.  Groups over a
set weight are divided into parts, and every two parts meet in a task of their
own, so no task holds an unbounded group and no pair is left out.  At exactly
the similarity of 0.8 about one pair in a million shares fewer than SHARED of
the K values and escapes; sets of at most K shingles never do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.components import connected_components
from wardstat.llm.words import mix, shingle_sets
from wardstat.operators.materialize import materialize

K = 32
#: The part of a union sketch that both classes must hold to stay candidates.
SHARED = 12 / K
#: Elements of all sets in one part of a list or family.
LIST_WEIGHT, FAMILY_WEIGHT = 1 << 17, 1 << 19
_PAD = np.uint32(0xFFFFFFFF)


def sketches(df: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """(key, n_shingles, set_id, sketch) of each row; the sketch is sorted."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, found = [], [], []
            for shingles in shingle_sets(batch["text"], width):
                sizes.append(len(shingles))
                ids.append(np.array([shingles.sum(), mix(shingles).sum()], np.uint64).tobytes())
                found.append((shingles[:2 * K] >> np.uint64(32)).astype(np.uint32))
            rows = [np.unique(x)[:K].astype(np.int64) for x in found]
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()),
                 pa.array(rows, pa.list_(pa.int64()))], ["key", "n_shingles", "set_id", "sketch"])

    rows = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).filter("key is not null")
    return rows.mapInArrow(of, "key long, n_shingles long, set_id binary, sketch array<long>")


def spanning_links(values: np.ndarray, sizes: np.ndarray, keys: np.ndarray,
                   alike: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """For each connected group of sets, links from its members to its smallest key.

    ``values`` holds the sets one after another.  ``alike(i, others, overlaps)``
    tells which of the others are linked to set i, given their common values."""
    count = len(sizes)
    terms = np.unique(values, return_inverse=True)[1]
    order = np.argsort(terms, kind="stable")
    owners = np.repeat(np.arange(count), sizes)[order]
    ends = np.cumsum(np.bincount(terms))
    starts = np.concatenate([[0], ends[:-1]])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    waiting, links = np.ones(count, bool), []
    for root in range(count):
        if not waiting[root]:
            continue
        waiting[root], group, at = False, [root], 0
        while at < len(group) and waiting.any():
            own = terms[bounds[group[at]]:bounds[group[at] + 1]]
            own = own[ends[own] - starts[own] > 1]
            if len(own):
                meet = np.concatenate([owners[a:b] for a, b in zip(starts[own], ends[own], strict=True)])
                overlaps = np.bincount(meet, minlength=count)
                others = np.flatnonzero(waiting & (overlaps > 0))
                others = others[alike(group[at], others, overlaps[others])] if len(others) else others
                waiting[others] = False
                group += others.tolist()
            at += 1
        if len(group) > 1:
            low = keys[group].min()
            links += [(int(x), int(low)) for x in keys[group] if x != low]
    return links


def union_estimate(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The estimated similarity of a padded sketch and each row of ``others``:
    the shared part of the k smallest values of their union."""
    both = np.sort(np.concatenate([np.broadcast_to(sketch, others.shape), others], axis=1), axis=1)
    twice = (both[:, 1:] == both[:, :-1]) & (both[:, 1:] != _PAD)
    first = np.concatenate([np.ones((len(both), 1), bool), both[:, 1:] != both[:, :-1]], axis=1) & (both != _PAD)
    number = np.cumsum(first, axis=1)
    return (twice & (number[:, 1:] <= K)).sum(axis=1) / np.clip(number[:, -1], 1, K)


def _links(batches: Iterator[pa.RecordBatch], group: list[str], sets: Callable[[pa.RecordBatch], list[np.ndarray]],
           compare: Callable[[list[np.ndarray]], Callable]) -> Iterator[pa.RecordBatch]:
    """Spanning links of every group; rows arrive sorted by the group's columns."""
    def done(keys: list[int], members: list[np.ndarray]) -> list[tuple[int, int]]:
        if len(keys) < 2:
            return []
        return spanning_links(np.concatenate(members), np.array([len(x) for x in members]), np.array(keys),
                              compare(members))

    now, keys, members = None, [], []
    for batch in batches:
        links = []
        names = zip(*(batch[x].to_pylist() for x in group), strict=True)
        for name, key, values in zip(names, batch["key"].to_pylist(), sets(batch), strict=True):
            if name != now:
                links += done(keys, members)
                now, keys, members = name, [], []
            keys.append(key)
            members.append(values)
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])
    links = done(keys, members)
    yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])


def _met(rows: DataFrame, group: str, weight: str, limit: int) -> DataFrame:
    """Rows by group and pair of parts, sorted, each group in as many parts as its weight asks for."""
    parts = F.ceil(F.col(weight) / limit).cast("int")
    own = F.pmod(F.hash("key"), parts)
    pairs = F.transform(F.sequence(F.lit(0), parts - 1),
                        lambda x: F.struct(F.least(x, own).alias("one"), F.greatest(x, own).alias("two")))
    return rows.withColumn("pair", F.explode(pairs)).drop(weight) \
        .withColumns({"one": F.col("pair.one"), "two": F.col("pair.two")}).drop("pair") \
        .repartition(group, "one", "two").sortWithinPartitions(group, "one", "two")


def _family_links(classes: DataFrame) -> DataFrame:
    """Links between classes whose sketches are alike, one for each member of a list."""
    def likely(members: list[np.ndarray]) -> Callable:
        padded = np.full((len(members), K), _PAD)
        for row, values in enumerate(members):
            padded[row, :len(values)] = values
        return lambda i, others, _: union_estimate(padded[i], padded[others]) >= SHARED

    def link(batches):
        def sets(batch):
            lists = batch["sketch"]
            values, ends = lists.flatten().to_numpy().astype(np.uint32), lists.offsets.to_numpy()
            ends = ends - ends[0]
            return [values[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        return _links(batches, ["list", "one", "two"], sets, likely)

    neighbours = F.zip_with(F.slice("sketch", 1, F.size("sketch") - 1), F.slice("sketch", 2, F.size("sketch")),
                            lambda x, y: F.shiftleft(x, 32).bitwiseOR(y))
    lists = classes.filter(F.size("sketch") > 1).select("key", F.explode(neighbours).alias("list"))
    sizes = lists.groupBy("list").agg((F.count("key") * K).alias("weight")).filter(F.col("weight") > K)
    rows = lists.join(sizes, "list").join(classes.select("key", "sketch"), "key")
    return _met(rows, "list", "weight", LIST_WEIGHT).mapInArrow(link, "a long, b long")


def _exact_links(texts: DataFrame, families: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between classes of a family that full shingle sets confirm."""
    def confirmed(members: list[np.ndarray]) -> Callable:
        sizes = np.array([len(x) for x in members])
        return lambda i, others, common: 100 * common >= percent * (sizes[i] + sizes[others] - common)

    def link(batches):
        return _links(batches, ["family", "one", "two"], lambda batch: list(shingle_sets(batch["text"], width)),
                      confirmed)

    return _met(texts.join(families, "key"), "family", "weight", FAMILY_WEIGHT).mapInArrow(link, "a long, b long")


def group_near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                          percent: int = 80) -> DataFrame:
    """(key, n_shingles, component_id, kept) for each distinct key of ``df``.

    Rows are linked if their sets of ``width``-word shingles share at least
    ``percent`` of their union; a component is named by its smallest key, whose
    row is kept.  A text with fewer words is one shingle.  A null or empty text
    has none and is linked with nothing.  Rows that repeat a key count as one
    document, and rows whose key is null are left out."""
    found = materialize(sketches(df, key, text, width), "sketches")
    full = found.filter("n_shingles > 0")
    classes = materialize(full.groupBy("set_id").agg(F.min("key").alias("key"), F.first("sketch").alias("sketch"),
                                                     F.first("n_shingles").alias("n_shingles")), "classes")
    families = connected_components(_family_links(classes))
    members = classes.select("key", "n_shingles").join(families.withColumnRenamed("node", "key"), "key")
    weights = members.groupBy("component").agg(F.sum("n_shingles").alias("weight"))
    members = members.join(weights, "component").select("key", F.col("component").alias("family"), "weight").distinct()
    texts = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    links = connected_components(_exact_links(texts, members, width, percent)).withColumnRenamed("node", "class_key")
    named = classes.select("set_id", F.col("key").alias("class_key")).join(links, "class_key", "left") \
        .select("set_id", F.coalesce("component", "class_key").alias("component_id"))
    return found.select("key", "n_shingles", "set_id").join(named, "set_id", "left") \
        .groupBy("key").agg(F.max("n_shingles").alias("n_shingles"), F.min("component_id").alias("component_id")) \
        .select(F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id"),
                (F.coalesce("component_id", "key") == F.col("key")).alias("kept"))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate component of every document, on shingles of two words."""
    return group_near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"), width=2)
