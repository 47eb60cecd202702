"""Vectors in blocks, so that a stated query set can meet all of them.

Rows are dealt into blocks of bounded size, each one binary value that a task
reads as a whole.  ``meet`` puts every block of queries beside every block of
rows: the cells of a grid are dealt over the tasks, and the grid is as wide as
moves the fewest bytes, so the larger table is copied for a few bands of
queries and not for every block of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows in a block, and queries in a block of queries, about.
ROWS, QUERIES = 8192, 1024
#: The largest 32-bit float; components beyond it count as this one.
LARGEST = 3.4028234663852886e38


def usable_vectors(df: DataFrame, key: str, vector: str, *others: str, scale: int | None = None) -> DataFrame:
    """(key, vector array<double>, others): one row for each key.

    With ``scale`` each component x becomes floor(scale * x).  Rows take no
    part if the key, the vector or one of ``others`` is null, or if a component
    is null or not finite.  Of rows with the same key the one with the smallest
    vector counts, then the one with the smallest others."""
    def component(x):
        x = F.greatest(F.least(x.cast("double"), F.lit(LARGEST)), F.lit(-LARGEST))
        if scale is None:
            return x
        x = x * scale
        return F.when(F.abs(x) < F.lit(float(1 << 53)), F.floor(x).cast("double")).otherwise(x)

    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(math.inf), F.lit(False)))
    row = F.struct(F.transform(vector, component).alias("vector"), *others)
    return df.filter(finite & F.col(key).isNotNull()).dropna(subset=list(others) or [key]) \
        .groupBy(F.col(key).alias("key")).agg(F.min(row).alias("row")).select("key", "row.*")


def packed(df: DataFrame, cell: list[str], into: str) -> DataFrame:
    """One row for each value of the columns ``cell``: these, and all other columns as one block."""
    names = [x for x in df.columns if x not in cell]

    def pack(group: pa.Table) -> pa.Table:
        sink = pa.BufferOutputStream()
        rows = group.select(names).combine_chunks()
        with pa.ipc.new_stream(sink, rows.schema) as stream:
            stream.write_table(rows)
        return pa.table({**{x: group[x][:1] for x in cell}, into: pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    kinds = dict(df.dtypes)
    return df.groupBy(*cell).applyInArrow(pack, ", ".join([*(f"`{x}` {kinds[x]}" for x in cell), f"`{into}` binary"]))


def pairs(batches: Iterator[pa.RecordBatch], left: str = "asked", right: str = "rows") -> Iterator[tuple[pa.Table, pa.Table]]:
    """The two blocks of each row."""
    for batch in batches:
        for one, other in zip(batch[left], batch[right], strict=True):
            yield tuple(pa.ipc.open_stream(x.as_buffer()).read_all() for x in (one, other))


def matrix(block: pa.Table) -> np.ndarray:
    """The block's vectors in vertical layout, a row for each dimension; missing dimensions are 0."""
    lists = block["vector"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    found = np.zeros((int(sizes.max(initial=0)), len(sizes)))
    columns = np.repeat(np.arange(len(sizes)), sizes)
    found[np.arange(len(columns)) - np.repeat(np.cumsum(sizes) - sizes, sizes), columns] = lists.flatten()
    return found


def same_height(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both without the dimensions that only one of them has: they add nothing to a product."""
    height = min(len(one), len(other))
    return one[:height], other[:height]


def meet(asked: DataFrame, rows: DataFrame) -> DataFrame:
    """(asked, rows): every block of ``asked`` beside every block of ``rows``.

    Both tables have a ``key`` and are read more than once."""
    n_asked, n_rows = asked.count(), rows.count()
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks, groups = math.ceil(n_rows / ROWS) or 1, math.ceil(n_asked / QUERIES) or 1
    bands = min(groups, max(round(math.sqrt(tasks * n_asked / max(n_rows, 1))), math.ceil(tasks / blocks)))
    shares = min(blocks, math.ceil(tasks / bands))

    def dealt(df: DataFrame, count: int, into: str) -> DataFrame:
        return packed(df.withColumn("_block", F.pmod(F.xxhash64("key", F.lit(into)), F.lit(count))), ["_block"], into)

    def every(count: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    left = dealt(asked, groups, "asked").withColumn("_band", F.col("_block") % bands).withColumn("_share", every(shares))
    right = dealt(rows, blocks, "rows").withColumn("_share", F.col("_block") % shares).withColumn("_band", every(bands))
    return right.drop("_block").join(left.drop("_block"), ["_band", "_share"]).select("asked", "rows")
