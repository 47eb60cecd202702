"""Cut lineage by writing a stage to the shared checkpoint folder.

Used where a stage feeds several statistics or an iterative loop: the
stage is computed once, written as Parquet under ``spark.checkpoint.dir``
and read back, so later jobs (and recomputation after a lost executor)
start from the written table instead of the landed inputs.  Spark's own
process deletes the stage when it ends.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from wardstat.session import checkpoint_dir


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    return write_stage(df, name)[0]


def write_stage(df: DataFrame, name: str) -> tuple[DataFrame, Callable[[], object]]:
    """The written stage, and a function that deletes it early, for loops that
    replace their state in each pass."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/materialized/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    files.deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path), lambda: files.delete(folder, True)
