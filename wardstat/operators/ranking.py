"""Top-k reports.

``top_k`` keeps the k first rows of a total order.  Spark plans
``orderBy(...).limit(k)`` as a distributed top-k (each task keeps k rows,
then one merge of k x tasks rows), so the final numbering runs over at most
k rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "posicao") -> DataFrame:
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    name: str = "posicao") -> DataFrame:
    """k first rows of each group (Spark applies a per-task group limit
    before the shuffle when the filter is on ``row_number``)."""
    rn = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn(name, rn.cast("int")).where(F.col(name) <= k)
