"""JSON arrays read piece by piece; all documents are made up for the test."""

from __future__ import annotations

import os

import pytest

from wardstat.sources import arrays
from wardstat.sources.arrays import array_elements, array_rows, load_document_arrays

DOCUMENTS = ['{"a": "]},{[ \\" \\\\", "b": [1, {"c": []}]}', '{ }', '{"é":\n  "ç"}', '{ }', '{"x": "\\u00e7"}']


@pytest.mark.parametrize("size", [1, 2, 3, 7, 1000])
def test_elements_do_not_depend_on_pieces(size):
    def split(text):
        data = text.encode()
        return [(x.decode(), reason) for x, reason in array_elements(data[i:i + size] for i in range(0, len(data), size))]

    whole = " [ " + " ,\n".join(DOCUMENTS) + " ]\n"
    assert split(whole) == [(x, None) for x in DOCUMENTS]
    assert split("[]") == split(" [\n] ") == []
    assert split("") == [("", "not_an_array")]
    (start, reason), = split('{"a": 1}')
    assert reason == "not_an_array" and start and '{"a": 1}'.startswith(start)
    assert split("[1, [2, 3], {}]") == [("1", None), ("[2, 3]", None), ("{}", None)]
    assert split('[{}, {"a": "x') == [("{}", None), ('{"a": "x', "incomplete")]
    assert split("[{}") == [("{}", None), ("", "incomplete")]


def test_arrays_load_with_a_log_of_the_rest(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(arrays, "PIECE", 5)
    monkeypatch.setattr(arrays, "BATCH", 20)
    texts = {"2025-01": "[" + ",".join(DOCUMENTS) + "]", "2025-02": "[" + ",\n".join(DOCUMENTS) + ', {"cut', "2025-03": '[{"a": nope}, 7]'}
    os.mkdir(f"{scratch_dir}/in")
    for name, text in texts.items():
        with open(f"{scratch_dir}/in/{name}.json", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    found = load_document_arrays(spark, f"{scratch_dir}/in", f"{scratch_dir}/out").collect()
    assert sorted(map(tuple, found)) == [(name, i, x) for name in ("2025-01", "2025-02") for i, x in enumerate(DOCUMENTS)]
    rejected = array_rows(spark, f"{scratch_dir}/out").where("NOT aceito").collect()
    assert sorted((x["arquivo"], x["documento"], x["motivo"]) for x in rejected) \
        == [("2025-02", '{"cut', "incomplete"), ("2025-03", "7", "not_an_object"), ("2025-03", '{"a": nope}', "invalid")]
    # Partitions by acceptance would make each task sort its whole file.
    assert not [name for name in os.listdir(f"{scratch_dir}/out") if "=" in name]
