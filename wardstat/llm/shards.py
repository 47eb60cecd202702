"""Pack documents into shards of near-equal size by best-fit-decreasing.

Documents with equal texts form a group that stays in one shard.  Groups enter
by falling size the shard with the least room that still takes them, found in
a balanced tree over the shards' free room; the capacity is the smallest for
which the given number of shards is enough.

The packing sees a bounded number of items, whatever the input: groups of at
least 1/FINE of a shard are items of their own, and all smaller ones are first
gathered by hash into FINE bundles a shard.  Only a group larger than a whole
shard is cut, as no shard could take it.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstat.operators.materialize import materialize

#: Bundles of small groups for each shard.
FINE = 128
#: Parts in which the rows of a shard are numbered.
PARTS = 256


class RoomTree:
    """A perfectly balanced binary tree with a leaf for each amount of free room.

    Nodes are numbered like a heap's and count the bins below them."""

    def __init__(self, capacity: int):
        self.first = 1 << capacity.bit_length()
        self.below: dict[int, int] = defaultdict(int)
        self.bins: dict[int, list[int]] = defaultdict(list)

    def _count(self, room: int, change: int) -> None:
        node = self.first + room
        while node:
            self.below[node] += change
            node >>= 1

    def add(self, room: int, bin_: int) -> None:
        self.bins[room].append(bin_)
        self._count(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, bin) with the least room of at least ``size``."""
        node = self.first + size
        if not self.below.get(node):
            while node > 1 and (node & 1 or not self.below.get(node + 1)):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.first:
                node = 2 * node + (not self.below.get(2 * node))
        room = node - self.first
        self._count(room, -1)
        return room, self.bins[room].pop()


def best_fit(sizes: list[int], capacity: int) -> tuple[list[int], int]:
    """The bin of each size, in the given order, and how many bins it took."""
    tree, bins, placed = RoomTree(capacity), 0, []
    for size in sizes:
        found = tree.take(size)
        if found is None:
            found, bins = (capacity, bins), bins + 1
        tree.add(found[0] - size, found[1])
        placed.append(found[1])
    return placed, bins


def pack(sizes: list[int], bins: int) -> list[int]:
    """The bin of each size, for the smallest capacity found that needs at most ``bins``."""
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    falling = [sizes[i] for i in order]
    low = max([-(-sum(sizes) // bins), *falling[:1]])
    high = 2 * low
    while high - low > max(1, low // 5000):
        middle = (low + high) // 2
        low, high = (low, middle) if best_fit(falling, middle)[1] <= bins else (middle + 1, high)
    placed = [0] * len(sizes)
    for i, bin_ in zip(order, best_fit(falling, high)[0], strict=True):
        placed[i] = bin_
    return placed


def assign_shards(df: DataFrame, group: str, size: str, shards: int) -> DataFrame:
    """Add ``shard`` and ``slot``, its gapless position in the shard from 0.

    ``df`` should be a written table, as it is read several times.  Rows with
    equal ``group`` (null is one value) share a shard.  ``shard`` and ``slot``
    replace columns of those names; repeated rows each get a slot."""
    rows = df.withColumns({"_group": F.xxhash64(group), "_size": F.coalesce(F.col(size), F.lit(0)).cast("long"),
                           "_row": F.xxhash64(*df.columns)})
    groups = rows.groupBy("_group").agg(F.sum("_size").alias("_bytes"))
    total = groups.agg(F.sum("_bytes")).first()[0] or 1
    share, fine = -(-total // shards), shards * FINE
    large = groups.filter(F.col("_bytes") * fine >= total) \
        .select("_group", F.ceil(F.col("_bytes") / F.lit(share)).alias("_pieces"))
    piece = F.pmod("_row", "_pieces")
    items = rows.join(F.broadcast(large), "_group", "left") \
        .withColumn("_piece", F.coalesce(piece, F.lit(-1))) \
        .withColumn("_item", F.when(F.col("_piece") < 0, F.pmod("_group", F.lit(fine))).otherwise(F.col("_group"))) \
        .drop("_pieces")
    sizes = items.groupBy("_item", "_piece").agg(F.sum("_size").alias("_bytes")).orderBy("_item", "_piece").collect()
    placed = pack([x["_bytes"] for x in sizes], shards)
    table = df.sparkSession.createDataFrame(
        [(x["_item"], x["_piece"], bin_) for x, bin_ in zip(sizes, placed, strict=True)],
        "_item long, _piece long, shard int")
    out = items.drop("shard", "slot").join(F.broadcast(table), ["_item", "_piece"]) \
        .withColumn("_part", F.pmod("_row", F.lit(PARTS)))
    sums = out.groupBy("shard", "_part").count().withColumn(
        "_before", F.sum("count").over(Window.partitionBy("shard").orderBy("_part")) - F.col("count")).drop("count")
    order = Window.partitionBy("shard", "_part").orderBy("_row")
    return out.withColumn("_place", F.row_number().over(order) - 1).join(F.broadcast(sums), ["shard", "_part"]) \
        .withColumn("slot", F.col("_before") + F.col("_place")) \
        .select(*(x for x in df.columns if x not in ("shard", "slot")), "shard", "slot")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes, equal texts together."""
    raw = F.coalesce("text", F.lit("")).cast("binary")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(raw) + 8).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"),
        F.sha2(raw, 256).alias("text_sha256"))
    return assign_shards(materialize(docs, "documents"), "text_sha256", "size", 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
