"""Byte-level BPE encoding and decoding with a local rank file.

The ``tiktoken`` library merges the bytes of every match of the split pattern
by rank.  Texts over ``LONG`` characters are first cut where a match always
ends: behind a character that is no white space and before white space, or
between a letter or digit and a punctuation mark, as texts in some scripts have
no white space.  No alternative of the pattern reaches over such a place or looks
back, so the pieces give the same tokens as the whole text, with bounded work for
each call.  Decoding joins the bytes of the tokens and never interprets them.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG = 100_000
_EDGE = re.compile(r"(?<=\S)(?=[ \n\t\r])|(?<=[^\W_])(?=[!-/:-@\[-`{-~、。，！？；：])")


def read_ranks(path: str) -> bytes:
    """The content of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("local", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def pieces(text: str, long: int = LONG) -> Iterator[str]:
    """Cut a text at safe places into pieces of about ``long`` characters."""
    start = 0
    while len(text) - start > long:
        edge = _EDGE.search(text, start + long)
        if not edge:
            break
        yield text[start:edge.start()]
        start = edge.start()
    yield text[start:]


def encode(df: DataFrame, ranks_path: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text as array<int>.

    Strings of special tokens are ordinary text.  A null or empty text has no
    tokens.  A column that is already named ``into`` is replaced; all other
    columns and repeated rows stay as they are."""
    ranks = df.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        encoding = _encoding(ranks.value)
        ids, ends = [np.zeros(0, np.int32)], [0]
        for value in texts:
            found = [np.array(encoding.encode_ordinary(part), np.int32) for part in pieces(value.as_py() or "")]
            ids += found
            ends.append(ends[-1] + sum(map(len, found)))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))

    return df.withColumn(into, ids_of(F.col(text)))


def decode(df: DataFrame, ranks_path: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the bytes that each row's token ids stand for, as binary.

    Null or no ids give no bytes; an id that the rank file lacks is an error."""
    ranks = df.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    @F.arrow_udf("binary")
    def bytes_of(rows: pa.Array) -> pa.Array:
        encoding = _encoding(ranks.value)
        return pa.array([encoding.decode_bytes(row.as_py() or []) for row in rows], pa.binary())

    return df.withColumn(into, bytes_of(F.col(ids)))


def ids_digest(ids: Column) -> Column:
    """SHA-256 of the decimal ids joined by commas."""
    return F.sha2(F.concat_ws(",", ids.cast("array<string>")).cast("binary"), 256)


def default_ranks() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document and decode it again: token count and digests."""
    ranks = default_ranks()
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    coded = decode(encode(docs, ranks), ranks)
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        ids_digest(F.col("token_ids")).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
