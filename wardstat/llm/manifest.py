"""A Merkle manifest of a dataset: one root hash, and a proof for every row.

Each row is a leaf.  The leaves of a group, in order, are hashed in runs of FAN
to parents until one node, the group's subroot, is left; the subroots in turn
give the root.  A row's proof is the siblings met on its way up: with them the
root follows from the row alone, so a copy of a row can be checked without
reading any other.

Leaves are numbered within their group and climb LEVELS levels at a time, in
parts of FAN ** LEVELS leaves.  On each level lag and lead columns at a fixed
distance give a node its siblings, masked by its slot in the run and by the
run's length, and the first row of each run hashes the parent.  No window sees
more than one part, whatever a group's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstat.operators.materialize import materialize

FAN, LEVELS = 3, 7
PART = FAN ** LEVELS


def leaf_hash(columns: list[str]) -> Column:
    """SHA-256 of the columns' values, each ``-`` if null, else its size in UTF-8 bytes, ``:`` and itself."""
    def field(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*(field(x) for x in columns)), 256)


def proof_hash(path: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf up, left to right."""
    return F.sha2(F.concat_ws("", F.transform(path, lambda x: F.concat(x["before"], x["after"]))), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(path, leaf, lambda node, x: F.sha2(F.concat(x["before"], node, x["after"]), 256))


def _numbered(df: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, the number of each row within its ``tree`` from 0, and ``size``, the tree's rows.

    Rows are sorted in ranges over all trees, so a tree of any size is dealt over many tasks."""
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(partitions, "tree", *order).sortWithinPartitions("tree", *order)
                         .withColumns({"_at": F.monotonically_increasing_id(), "_range": F.spark_partition_id()}), "ranges")
    before = Window.partitionBy("tree").orderBy("_range")
    starts = ranged.groupBy("tree", "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows")) \
        .withColumns({"_start": F.sum("_rows").over(before) - F.col("_rows"),
                      "size": F.sum("_rows").over(Window.partitionBy("tree"))}).drop("_rows")
    return ranged.join(starts, ["tree", "_range"]) \
        .withColumn("place", F.col("_at") - F.col("_first") + F.col("_start")).drop("_at", "_range", "_first", "_start")


def _climbed(nodes: DataFrame) -> DataFrame:
    """Add ``_top``, the hash of each node's part after LEVELS levels, and ``path``, the siblings on the way."""
    found = nodes.withColumns({"_part": F.floor(F.col("place") / PART), "_top": F.col("node")})
    order = Window.partitionBy("tree", "_part").orderBy("place")
    place, size, top = F.col("place"), F.col("size"), F.col("_top")

    def from_first(at_first: Column, value: Column) -> Column:
        """``value`` of the last row so far where ``at_first`` holds."""
        return F.last(F.when(at_first, value), ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))

    for level in range(LEVELS):
        width = FAN ** level
        number = F.floor(place / width)
        slot = number % FAN
        run = F.least(F.lit(FAN), F.ceil(size / width) - number + slot)
        before = [F.when(slot >= x, F.lag("_top", x * width).over(order)) for x in range(FAN - 1, 0, -1)]
        after = [F.when(slot + x < run, F.lead("_top", x * width).over(order)) for x in range(1, FAN)]
        siblings = F.struct(F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after"))
        # Above the leaves only a node's first row sees its siblings' first rows.
        found = found.withColumn("_siblings", siblings)
        if level:
            found = found.withColumn("_siblings", from_first(place % width == 0, F.col("_siblings")))
        parent = from_first(place % (width * FAN) == 0, F.sha2(F.concat(top, F.col("_siblings.after")), 256))
        found = found.withColumns({f"_{level}": F.when(size > width, F.col("_siblings")),
                                   "_top": F.when(size > width, parent).otherwise(top)})
    steps = [f"_{level}" for level in range(LEVELS)]
    return found.withColumn("path", F.filter(F.array(*steps), lambda x: x.isNotNull())).drop("_siblings", *steps)


def _proven(nodes: DataFrame, trees_too: bool) -> DataFrame:
    """Add ``path``, ``subroot`` and ``root`` to nodes numbered within their trees."""
    if (nodes.agg(F.max("size")).first()[0] or 0) <= 1:
        found = nodes.withColumn("subroot", F.col("node"))
        if not trees_too:
            return found.withColumns({"path": F.expr("cast(array() as array<struct<before string, after string>>)"),
                                      "root": F.col("node")})
        crown = nodes.select(F.lit("").alias("tree"), F.col("tree").alias("_tree"), "node")
        above = _proven(_numbered(crown, ["_tree"]), False).select(F.col("_tree").alias("tree"), "path", "root")
        return found.join(above, "tree")
    climbed = _climbed(nodes)
    tops = climbed.filter(F.col("place") % PART == 0) \
        .select("tree", F.col("_part").alias("place"), F.ceil(F.col("size") / PART).alias("size"), F.col("_top").alias("node"))
    above = _proven(materialize(tops, "parts"), trees_too) \
        .select("tree", F.col("place").alias("_part"), F.col("path").alias("_above"), "subroot", "root")
    return climbed.join(above, ["tree", "_part"]).withColumn("path", F.concat("path", "_above")).drop("_part", "_top", "_above")


def with_proofs(df: DataFrame, leaf: str, group: str, order: list[str]) -> DataFrame:
    """Add ``path`` (the siblings before and after the row's node on each level), ``subroot`` and ``root``.

    Rows of a group are leaves in the order of ``order`` and then of ``leaf``;
    groups follow each other in the order of their UTF-8 bytes, null first.
    Repeated rows are leaves of their own.  Columns of these three names are
    replaced.  An empty table stays empty."""
    rows = df.drop("path", "subroot", "root").select(F.struct("*").alias("_row"))
    # A prefix keeps null and the empty text apart, and the order as it is.
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"_row.{group}").cast("string")), F.lit(""))
    keys = {f"_order{i}": F.col(f"_row.{x}") for i, x in enumerate(order)}
    leaves = rows.withColumns({"tree": tree, "node": F.col(f"_row.{leaf}"), **keys})
    return _proven(_numbered(leaves, [*keys, "node"]), True).select("_row.*", "path", "subroot", "root")
