"""Global order over large tables without a single-task window.

An unpartitioned window (``row_number().over(Window.orderBy(...))``) moves
every row into one task.  Here the rows are range-partitioned on the whole
sort key (``repartitionByRange`` samples the key, so a leading value shared
by many rows is split across partitions by the tie-breaking columns), sorted
within each partition, and numbered locally: ``monotonically_increasing_id``
holds the partition id in its upper bits and the position inside the
sorted partition in its lower 33 bits.  Partition sizes (or sums) become
offsets with a window over the partitions - one row each - that is
broadcast back.  The numbered rows are written once and read back for both,
because every new run of a range repartition may draw other boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstat.operators.materialize import materialize

_LOW_BITS = (1 << 33) - 1


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def _ranged(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    n = _partitions(df, partitions)
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    mono = F.monotonically_increasing_id()
    return materialize(ordered.withColumn("_mono", mono).select(
        "*", F.shiftright(F.col("_mono"), 33).alias("_pid"),
        F.col("_mono").bitwiseAND(F.lit(_LOW_BITS)).alias("_local")).drop("_mono"), "ordered")


def global_row_number(df: DataFrame, order: list[Column], name: str = "posicao",
                      partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n in the total order given by ``order`` (which must
    end with a unique key)."""
    ranged = _ranged(df, order, partitions)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)).alias("_off"))
    out = ranged.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_local") + F.col("_off") + 1)
    return out.drop("_pid", "_local", "_off")


def global_running_sum(df: DataFrame, value: Column, order: list[Column],
                       name: str = "acumulado", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = running sum of ``value`` in the total order ``order``.

    Within a range partition the running sum is a window over that
    partition's rows (balanced by the range partitioner); partition totals
    give the offsets."""
    ranged = _ranged(df.withColumn("_v", value), order, partitions)
    sums = ranged.groupBy("_pid").agg(F.sum("_v").alias("_s"))
    offsets = sums.select(
        "_pid", F.coalesce(F.sum("_s").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)).alias("_off"))
    local = F.sum("_v").over(Window.partitionBy("_pid").orderBy("_local")
                             .rowsBetween(Window.unboundedPreceding, 0))
    out = ranged.withColumn("_run", local).join(F.broadcast(offsets), "_pid") \
        .withColumn(name, F.col("_run") + F.col("_off"))
    return out.drop("_pid", "_local", "_off", "_v", "_run")
