"""Generic readers on small files written by the test (made-up rows)."""

from __future__ import annotations

import gzip
import json
import os

from pyspark.sql import types as T

from wardstat.sources.tables import load_table, read_csv_table, read_documents


def test_read_csv_keeps_codes_as_text(spark, scratch_dir):
    path = os.path.join(scratch_dir, "beds.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('codigo,municipio,leitos\n"035001","São Paulo, Capital",10\n000123,x,\n')
    rows = read_csv_table(spark, path, "codigo string, municipio string, leitos bigint").collect()
    assert [tuple(r) for r in rows] == [("035001", "São Paulo, Capital", 10), ("000123", "x", None)]


def test_load_table_rejects_with_reason(spark):
    raw = spark.createDataFrame([("1", "2025", " "), ("x", "2025", "3"), ("2", "20a5", "4"), ("3", None, "5")],
                                "a string, b string, c string")
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.IntegerType()),
                           T.StructField("c", T.LongType()), T.StructField("d", T.StringType())])
    got = [tuple(r) for r in load_table(raw, schema).collect()]
    assert got == [(1, 2025, None, None, True, None), (None, None, None, None, False, "tipo_invalido:a"),
                   (None, None, None, None, False, "tipo_invalido:b"), (3, None, 5, None, True, None)]


def test_read_documents_lines_arrays_and_gzip(spark, scratch_dir):
    lines = os.path.join(scratch_dir, "docs.jsonl.gz")
    with gzip.open(lines, "wt", encoding="utf-8") as fh:
        fh.write('{"id": 1, "nome": "S\\u00e3o"}\n{"id": 2\n\n{"id": 3}\n')
    got = read_documents(spark, lines).collect()
    assert len(got) == 3
    assert sorted(r.documento for r in got if r.documento) == ['{"id":1,"nome":"São"}', '{"id":3}']
    assert [r.bruto for r in got if r.documento is None] == ['{"id": 2']
    arrays = os.path.join(scratch_dir, "arr.json")
    with open(arrays, "w", encoding="utf-8") as fh:
        json.dump([{"id": 1}, {"id": 2, "x": None}], fh)
    docs = read_documents(spark, arrays, multiline=True).collect()
    assert sorted(r.documento for r in docs) == ['{"id":1}', '{"id":2,"x":null}']
    assert len({r.id for r in docs}) == 2
