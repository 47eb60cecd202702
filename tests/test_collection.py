"""Loading JSON Lines into a document collection."""

from __future__ import annotations

import gzip
import os

import pytest

from wardstat.sources.collection import load_document_collection, rows
from wardstat.sources.documents import population_with_rejects

# Invented lines: four documents (one repeated), then five that are none.
GOOD = ['{"b": 1,  "a": null}', '{"a":"\\u00e7 ç", "a": 2}', '{}', '{}']
BAD = ['', '   ', '{"a": 1', '{"a": 1} x', '[1]', '3', '{"a": NaN}']


@pytest.mark.parametrize("opened,name", [(open, "docs.jsonl"), (gzip.open, "docs.jsonl.gz")])
def test_collection_keeps_text_and_logs_rejects(spark, scratch_dir, opened, name):
    path, root = os.path.join(scratch_dir, name), os.path.join(scratch_dir, "collection")
    with opened(path, "wt", encoding="utf-8") as f:
        f.write("\n".join(GOOD + BAD) + "\n")
    got = load_document_collection(spark, path, root).collect()
    assert sorted(r.documento for r in got) == sorted(GOOD)
    assert len({r.id for r in got}) == len(GOOD)
    rejected = {r.documento: r.motivo for r in rows(spark, root).where("NOT aceito").collect()}
    assert rejected == {'': "blank", '   ': "blank", '{"a": 1': "invalid", '{"a": 1} x': "invalid", '[1]': "not_an_object",
                        '3': "not_an_object", '{"a": NaN}': "invalid"}


def test_population_without_a_field_is_rejected(spark):
    rows = [(1, 1, None, "A (XX)", "2025", "10"), (1, 2, "1000017", "A (XX)", None, "10"), (1, 3, "1000017", "A (XX)", "2025", None),
            (1, 4, "1000017", None, "2025", "10")]
    frame = spark.createDataFrame(rows, "response_id long, position int, d1c string, d1n string, d3n string, v string")
    found = {x["position"]: x["motivo"] for x in population_with_rejects(frame).collect()}
    assert found == {1: "bad_code", 2: "bad_year", 3: "bad_value", 4: None}
