"""Documents delivered as JSON arrays, read piece by piece.

A file may be larger than a task's memory: it is read as a stream, and only the
element at hand is held.  Each element keeps its text as it stands in the file.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.sources.collection import reason_to_reject

#: Bytes read at once, and bytes of documents in a batch, about.
PIECE, BATCH = 1 << 20, 8 << 20
_INSIDE, _OUTSIDE = re.compile(rb'["\\]'), re.compile(rb'["\[\]{},]')
COLUMNS = "arquivo string, posicao bigint, documento string, motivo string"


def array_elements(pieces: Iterable[bytes]) -> Iterator[tuple[bytes, str | None]]:
    """The elements of a JSON array, each with null or with what is wrong.

    The rest of an array that was cut off is ``incomplete``; text that doesn't
    begin with a bracket, of which only the start is returned, or none at all is
    ``not_an_array``.  What follows the array is left out."""
    held, start, at, depth, quoted = b"", 0, 0, 0, False
    for piece in pieces:
        held, at, start = held[start:] + piece, at - start, 0
        if not depth:
            held = held.lstrip()
            if held and held[:1] != b"[":
                yield held.rstrip(), "not_an_array"
                return
            depth = start = at = len(held[:1])
        while mark := (_INSIDE if quoted else _OUTSIDE).search(held, at):
            sign, at = mark[0], mark.end()
            if quoted and sign == b"\\":
                if at == len(held):  # What it escapes is in the next piece.
                    at -= 1
                    break
                at += 1
            elif sign == b'"':
                quoted = not quoted
            elif sign in b"[{":
                depth += 1
            elif sign in b"]}" or depth == 1:
                depth -= sign != b","
                if depth <= 1:
                    if text := held[start:at - (sign == b"," or not depth)].strip():
                        yield text, None
                    start = at
                if not depth:
                    return
        else:
            at = len(held)
    yield held[start:].strip(), "incomplete" if depth else "not_an_array"


def load_document_arrays(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Load the JSON arrays at ``path``, a task for each file, into a collection
    under ``root`` and return its documents (arquivo, posicao, documento).

    ``arquivo`` is the file's name without its ending, ``posicao`` the element's
    place in the file from 0.  Elements that are no JSON object and the rest of a
    file that was cut off are kept with ``aceito`` false and a ``motivo``.  Both lie
    in one table, as partitions would have each task sort its whole file first."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            files, name = pyarrow.fs.FileSystem.from_uri(uri)
            stem, rows, size = re.split(r"[/.]", name.rsplit("/", 1)[-1])[0], [], 0
            with files.open_input_stream(name) as file:
                for place, (text, reason) in enumerate(array_elements(iter(lambda f=file: f.read(PIECE), b""))):
                    text = text.decode("utf-8", "replace")
                    rows.append((stem, place, text, reason or reason_to_reject(text)))
                    size += len(text)
                    if size >= BATCH:
                        yield _batch(rows)
                        rows, size = [], 0
            yield _batch(rows)

    paths = spark.read.format("binaryFile").load(path).select("path")
    rows = paths.repartition(max(1, paths.count())).mapInArrow(read, COLUMNS)
    rows.withColumn("aceito", F.col("motivo").isNull()).write.mode("overwrite").parquet(root)
    return array_rows(spark, root).where("aceito").select("arquivo", "posicao", "documento")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.string(), pa.int64(), pa.string(), pa.string())
    columns = zip(*rows, strict=True) if rows else ([],) * 4
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)],
                                      ["arquivo", "posicao", "documento", "motivo"])


def array_rows(spark: SparkSession, root: str) -> DataFrame:
    """Accepted and rejected elements of a collection."""
    return spark.read.schema(f"{COLUMNS}, aceito boolean").parquet(root)
