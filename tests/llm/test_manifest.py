"""The dataset manifest against a plain tree over rows made up for the test."""

import hashlib

import pytest
from pyspark.sql import functions as F

from wardstat.llm import manifest
from wardstat.llm.manifest import folded, leaf_hash, proof_hash, with_proofs


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[str]]:
    """The root, and the siblings of each leaf joined."""
    proofs, places = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(places):
            run = place - place % 3
            proofs[leaf] += "".join(x for i, x in enumerate(nodes[run:run + 3], run) if i != place)
        places = [x // 3 for x in places]
        nodes = [sha("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "PART", 3 ** levels)
    sizes = {None: 4, "": 1, "a": 100, "Z": 28, "é": 2, "b": 9, "c": 10}
    rows = [(i, source, f"text\n{i}" if i % 5 else None) for source, n in sizes.items() for i in range(n)]
    rows += [(None, "a", "x"), (7, "b", "again"), (7, "b", "again")]
    frame = spark.createDataFrame(rows, "id long, source string, text string").repartition(5) \
        .withColumns({"leaf": leaf_hash(["id", "text"]), "root": F.lit("old"), "size": F.lit(1)})
    found = with_proofs(frame, "leaf", "source", ["id"]) \
        .withColumns({"proof": proof_hash(F.col("path")), "folded": folded(F.col("leaf"), F.col("path"))}).collect()

    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    trees = {}
    for source in sorted(sizes, key=lambda x: (x is not None, (x or "").encode())):
        own = sorted(((i is not None, i or 0, sha(field(i) + field(text))) for i, s, text in rows if s == source))
        trees[source] = [x[2] for x in own]
    subroots = [climb(leaves)[0] for leaves in trees.values()]
    root, above = climb(subroots)
    wanted = [(leaf, subroots[n], sha(proof + above[n])) for n, leaves in enumerate(trees.values())
              for leaf, proof in zip(leaves, climb(leaves)[1], strict=True)]
    assert sorted((x["leaf"], x["subroot"], x["proof"]) for x in found) == sorted(wanted)
    assert {x["root"] for x in found} == {x["folded"] for x in found} == {root}
    assert with_proofs(frame.limit(0), "leaf", "source", ["id"]).count() == 0


def test_sizes_keep_fields_apart(spark):
    rows = [("a", "b:c"), ("a1:b", "c"), (None, "-"), ("-", None), ("", None)]
    leaves = spark.createDataFrame(rows, "x string, y string").select(leaf_hash(["x", "y"])).collect()
    assert len(set(leaves)) == len(rows)
