"""Operators on whole tables, against brute force over small rows.

All rows are made up for the tests."""

import base64
import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wardstat.llm import components, mixing, near_duplicates, shards, warc
from wardstat.llm.components import connected_components
from wardstat.llm.mixing import calibrate, rake, sample_mix


def edited(words: list[str], changes: int, draw: random.Random) -> str:
    words = list(words)
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"n{draw.randrange(10**6)}"
    return " ".join(words)


def test_near_duplicates_equal_brute_force(spark):
    draw, texts = random.Random(2), [None, "", "one", "One", "one two", "a b c d e", "a b c d e f"]
    for size in (8, 40, 300):
        for _ in range(4):
            words = [f"w{draw.randrange(10**5)}" for _ in range(size)]
            texts += [edited(words, draw.randrange(1 + size // 9), draw) for _ in range(15)]
    rows = list(enumerate(texts, 10))
    draw.shuffle(rows)
    frame = spark.createDataFrame([*rows, (None, "one two")], "doc_id long, text string")
    sets = {}
    for key, text in rows:
        words = (text or "").lower().split()
        sets[key] = {tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))} if words else set()
    group = {key: key for key in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {key: low if value == high else value for key, value in group.items()}
    found = near_duplicates.group_near_duplicates(frame, width=2).collect()
    assert {x["doc_id"]: (x["n_shingles"], x["component_id"], x["kept"]) for x in found} \
        == {key: (len(sets[key]), group[key], group[key] == key) for key in sets}
    assert near_duplicates.group_near_duplicates(frame.limit(0)).count() == 0


def test_large_groups_meet_in_parts(spark, monkeypatch):
    """With tiny parts, every two members of a group still meet."""
    monkeypatch.setattr(near_duplicates, "LIST_WEIGHT", 200)
    monkeypatch.setattr(near_duplicates, "FAMILY_WEIGHT", 500)
    draw = random.Random(3)
    words = [f"w{i}" for i in range(100)]
    frame = spark.createDataFrame([(i, edited(words, 2, draw)) for i in range(60)], "doc_id long, text string")
    assert {x["component_id"] for x in near_duplicates.group_near_duplicates(frame, width=2).collect()} == {0}


@pytest.mark.parametrize("share", [components.HUB, 0.2, 1.0])
def test_components_of_chains_and_stars(spark, monkeypatch, share):
    """With all nodes treated as hubs, only the star's centre, or none."""
    monkeypatch.setattr(components, "HUB", share)
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (101, 100)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted((x["node"], x["component"]) for x in found) \
        == [(i, 1) for i in range(1, 41)] + [(i, 100) for i in range(100, 130)]


def test_archives_round_trip(spark, scratch_dir):
    html = ["<p>é</p>", "<p>é</p>", "", None, "x" * 100_000, "<p>é</p>", *(f"<html><b>page {i}</b></html>" for i in range(60))]
    rows = spark.createDataFrame([(i, None if i % 7 == 3 else f"http://example.org/a b\r\n{i}", x) for i, x in enumerate(html)],
                                 "page_id long, url string, html string").repartition(2)
    pages = rows.withColumn("payload", F.coalesce("html", F.lit("")).cast("binary"))
    found = {x["page_id"]: x for x in warc.read_archives(warc.write_archives(warc.find_revisits(pages), scratch_dir)).collect()}
    first = {}
    for i, text in enumerate(html):
        data = (text or "").encode()
        response = first.setdefault(data, i)
        assert found[i]["refers_to"] == (None if response == i else response)
        assert found[i]["record_type"] == ("response" if response == i else "revisit")
        assert found[i]["payload_bytes"] == len(data)
        assert found[i]["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert found[i]["payload"] == (data if response == i else None)
    assert warc.find_revisits(pages.withColumn("refers_to", F.lit(999))).filter("refers_to = 999").count() == 0
    empty = warc.write_archives(warc.find_revisits(pages.limit(0)), scratch_dir)
    assert warc.read_archives(empty).count() == 0


def test_best_fit_takes_the_tightest_bin():
    draw = random.Random(6)
    sizes = sorted((draw.randrange(1, 60) for _ in range(300)), reverse=True)
    rooms, wanted = [], []
    for size in sizes:
        fitting = [room for room in rooms if room >= size]
        room = min(fitting, default=100)
        if fitting:
            rooms.remove(room)
        rooms.append(room - size)
        wanted.append(room - size)
    placed, bins = shards.best_fit(sizes, 100)
    filled = Counter()
    for size, bin_, left in zip(sizes, placed, wanted, strict=True):
        filled[bin_] += size
        assert 100 - filled[bin_] == left
    assert bins == len(rooms)


def test_shards_are_even_and_keep_groups(spark):
    draw = random.Random(7)
    rows = [(i, f"g{draw.randrange(400)}") for i in range(3000)] + [(None, None), (5, "g1"), (5, "g1")]
    frame = spark.createDataFrame(rows, "doc_id long, name string").withColumn("size", F.lit(10)).withColumn("slot", F.lit("old"))
    found = shards.assign_shards(frame, "name", "size", 6).collect()
    assert len(found) == len(rows)
    slots, names = defaultdict(list), defaultdict(set)
    for row in found:
        slots[row["shard"]].append(row["slot"])
        names[row["name"]].add(row["shard"])
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert all(len(x) == 1 for x in names.values())
    assert len(slots) == 6 and max(map(len, slots.values())) - min(map(len, slots.values())) < 40
    assert shards.assign_shards(frame.limit(0), "name", "size", 6).count() == 0


def test_raking_meets_reachable_targets():
    tokens = np.array([400.0, 100, 100, 400])
    cells = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    kept = rake(tokens, cells, [np.array([0.6, 0.4]), np.array([0.5, 0.5])], 0.5)
    assert np.bincount(cells[0], tokens * kept) == pytest.approx([300, 200])
    assert np.bincount(cells[1], tokens * kept) == pytest.approx([250, 250])
    assert rake(tokens, cells[:1], [np.array([0.1, 0.9])], 0.9)[2:] == pytest.approx([1, 1])


def test_mix_draws_by_cell(spark):
    rows = [(i, ["a", "b", None][i % 3], 10) for i in range(6000)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, n_tokens long")
    cells = calibrate(frame, ["source"], share=0.5, targets={"source": {"a": 0.5, "b": 0.3, "": 0.2}})
    found = sample_mix(frame, cells).groupBy("source").agg(F.avg(F.col("kept").cast("int")).alias("part")).collect()
    assert {x["source"]: x["part"] for x in found} == pytest.approx({"a": 0.75, "b": 0.45, None: 0.3}, abs=0.05)
    assert calibrate(frame.limit(0), ["source"]).count() == 0


def test_missing_token_counts_are_zero(spark):
    rows = [("a", None), ("a", None), ("b", 10), ("c", 10)]
    frame = spark.createDataFrame(rows, "source string, n_tokens long")
    found = {x["source"]: x["probability"] for x in calibrate(frame, ["source"], share=0.5).collect()}
    assert found == pytest.approx({"a": found["a"], "b": 0.5, "c": 0.5}) and 0 <= found["a"] <= 1


def test_every_value_has_its_own_target(spark, monkeypatch):
    """Many small sources, raked on the driver and as a table."""
    rows = [(f"s{i % 300}", "x" if i % 300 < 100 else "y", 10) for i in range(600)]
    frame = spark.createDataFrame(rows, "source string, lang string, n_tokens long")
    few = {"source": {"s7": 0.001, "s299": 0.002}}
    for cells in (mixing.LOCAL_CELLS, 0):
        monkeypatch.setattr(mixing, "LOCAL_CELLS", cells)
        found = {x["source"]: x["probability"] for x in calibrate(frame, ["source"], share=0.5).collect()}
        assert found == pytest.approx({f"s{i}": 0.5 for i in range(300)})
        found = {x["source"]: x["probability"] for x in calibrate(frame, ["source"], share=0.5, targets=few).collect()}
        assert {x: y for x, y in found.items() if y} == pytest.approx({"s7": 0.15, "s299": 0.3})
        found = calibrate(frame, ["source", "lang"], share=0.5, targets={"lang": {"x": 0.5, "y": 0.5}}).collect()
        assert {(x["lang"], round(x["probability"], 6)) for x in found} == {("x", 0.75), ("y", 0.375)}


def test_topic_centres_are_the_means_of_all_rows(spark):
    draw = random.Random(6)
    texts = [" ".join(f"w{draw.randrange(40) + 25 * (i % 8)}" for _ in range(30)) for i in range(600)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    centres = mixing.fit_topics(frame, sample=60)
    points = mixing.word_features(pa.array(texts))[0]
    nearest = (points @ centres.T).argmax(axis=1)
    assert len(set(nearest)) > 4
    for topic in set(nearest):
        mean = points[nearest == topic].mean(axis=0)
        assert centres[topic] / mixing.LENGTH == pytest.approx(mean / np.linalg.norm(mean), abs=1e-3)


def test_rare_topics_have_centres_of_their_own(spark):
    draw = random.Random(3)
    groups = [max(0, i % 20 - 15) for i in range(800)]
    texts = [" ".join(f"g{group}w{draw.randrange(30)}" for _ in range(40)) for group in groups]
    centres = mixing.fit_topics(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    nearest = (mixing.word_features(pa.array(texts))[0] @ centres.T).argmax(axis=1)
    found = [{int(x) for x, y in zip(nearest, groups, strict=True) if y == group} for group in range(5)]
    assert len(set.union(*found)) == sum(map(len, found))


def test_pipeline_stages_accept_odd_tables(spark):
    text = "the quick brown fox jumps over the lazy dog and calls +1 (389) 555-5010 at noon"
    rows = [(1, text, "en", "s", 80), (2, text, None, None, None), (3, None, "en", "s", 0), (3, "", None, "s", 0),
            (None, "plain words without an id", "en", None, None), (4, "hola a todos los amigos", "es", "t", 23)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .withColumn("kept", F.lit("extra"))
    for frame in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:4]:
            assert stage(spark, frame, "").columns == docs.columns
            assert stage(spark, frame, "").count() <= frame.count()
    stages = dict(corpus_pipeline.STAGES)
    assert sorted(str(x["doc_id"]) for x in stages["language identification"](spark, docs, "").collect()) \
        == ["1", "2", "4", "None"]
    assert sorted(str(x["doc_id"]) for x in stages["near duplicates"](spark, docs, "").collect()) == ["1", "3", "4", "None"]
    masked = {x["doc_id"]: x for x in stages["personal data"](spark, docs, "").collect()}
    assert masked[1]["text"].endswith("calls [PHONE] at noon") and masked[1]["n_chars"] == len(masked[1]["text"])
    assert masked[4]["text"] == "hola a todos los amigos"
    assert all(x["decodes"] for x in stages["tokens"](spark, docs, "").collect())


def test_unlabelled_documents_stay(spark):
    rows = [(1, "plain words", None), (2, "1 2 !", None), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert [x["doc_id"] for x in corpus_pipeline.keep_known_languages(spark, docs, "").collect()] == [1]


def test_unlike_texts_with_one_id_both_count(spark):
    rows = [(1, "a b c d e f g"), (2, "a b c d e f g"), (2, "h i j k l m n"), (2, "h i j k l m n"), (3, "o p q r s t u")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, kept)) == [rows[0], rows[2], rows[4]]
