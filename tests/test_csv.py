"""CSV tables keep every value; all rows are made up for the test."""

from __future__ import annotations

import datetime
import os

import pytest
from wardstat.sources.tables import read_csv_table

SCHEMA = "codigo string, nome string, leitos bigint, taxa double, ativo boolean, visto timestamp"
SEEN = datetime.datetime(2025, 3, 1, 12, 30, 15, 123456)
TEXTS = ['a "quoted" word', '"', 'back\\slash\\', 'two\nlines', 'carriage\r\nreturn', '  outer spaces  ', 'a,b;c', 'São Paulo',
         "it's", '\\"', "a\ttab", '#x', "'"]


def test_fields_match_by_name(spark, scratch_dir):
    path = os.path.join(scratch_dir, "beds.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.write('leitos,extra,codigo\n 10 ,x,"001"\n,y,002\n')
    found = read_csv_table(spark, path, "codigo string, municipio string, leitos bigint").collect()
    assert [tuple(x) for x in found] == [("001", None, 10), ("002", None, None)]


def test_values_of_another_type_are_an_error(spark, scratch_dir):
    path = os.path.join(scratch_dir, "beds.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.write("codigo,leitos\n001,many\n")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        read_csv_table(spark, path, "codigo string, leitos bigint").collect()
