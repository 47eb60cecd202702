"""Operators on single texts, against plain implementations of their rules.

All texts here, with the personal data in them, are made up for the tests."""

import random
import re

import pyarrow as pa
import pytest
import xxhash
import tiktoken
from pyspark.sql import functions as F

from wardstat.llm import licenses, personal, tokens
from wardstat.llm.fingerprints import fingerprint, likeness, positions_of
from wardstat.llm.language import identify, train
from wardstat.llm.words import shingle_sets

ODD = [None, "", " ", "\n\t", "a", "x" * 200_000, "é" * 50, "word " * 30_000, "　\x00|"]


def drawn(pieces: list[str], count: int) -> list[str]:
    draw = random.Random(5)
    return ["".join(draw.choice(pieces) for _ in range(draw.randint(0, 40))) for _ in range(count)]


def test_phrases_are_found_like_word_by_word():
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for text in drawn(["mit", " ", "License", " ", "-", "Apache", "General Public ", "é", "\n", "2.0", "|"], 3000):
        words = word.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text))
        wanted = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        n_words, found = licenses.detections(text)
        assert n_words == len(words)
        assert sorted((x["first"], x["label"]) for x in found if x["kind"] == "phrase") == sorted(wanted)


@pytest.mark.parametrize(("text", "kind", "label"), [
    ("Licensed under the Apache License, Version 2.0.", "grant", "apache-2.0"),
    ("SPDX-License-Identifier: GPL-3.0-or-later", "tag", "gpl-3.0"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this to deal", "sentence", "mit"),
    ("under the Mozilla Public License 2.0", "name", "mpl-2.0"),
])
def test_the_strongest_rule_suppresses_what_it_contains(text, kind, label):
    found = [x for x in licenses.detections(text)[1] if x["kind"] != "phrase"]
    assert [(x["kind"], x["label"]) for x in found] == [(kind, label)]


@pytest.mark.parametrize(("label", "name"), [
    ("bsd-2-clause", "Simplified BSD License"), ("cc-by-sa", "Creative Commons Attribution-ShareAlike 4.0"),
    ("lgpl-2.1", "GNU Lesser General Public License v2.1"), ("gpl-3.0", "GPLv3"), ("wtfpl", "WTFPL"),
    ("epl-2.0", "Eclipse Public License - v 2.0"), ("mit-0", "MIT No Attribution"), ("isc", "ISC License"),
])
def test_names_pass_their_keyword(label, name):
    assert len(licenses.RULES) > 200
    assert label in {x["label"] for x in licenses.detections(f"This is {name}, they say.")[1]}


@pytest.mark.parametrize(("text", "label"), [
    ("GNU GPL v3", "gpl-3.0"), ("GPL-3.0", "gpl-3.0"), ("GPLv2+", "gpl-2.0"), ("LGPL", "lgpl"), ("LGPL-2.1", "lgpl-2.1"),
    ("AGPL-3.0", "agpl-3.0"), ("MPL 2.0", "mpl-2.0"), ("licensed under Apache 2.0", "apache-2.0"),
    ("BSD 0-Clause License", "0bsd"), ("BSD-3-Clause", "bsd-3-clause"), ("released under MIT", "mit"),
    ("MIT Licence", "mit"), ("CC BY-SA", "cc-by-sa"), ("http://www.apache.org/licenses/LICENSE-2.0", "apache-2.0"),
    ("the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1", "lgpl-2.1"),
    ("under the terms of version 2 of the GNU General Public License", "gpl-2.0"),
])
def test_usual_spellings_have_one_label(text, label):
    assert {x["label"] for x in licenses.detections(f"Code, {text}.")[1] if x["kind"] != "phrase"} == {label}


def spelled(parts, draw: random.Random) -> str:
    """A random text that a parsed regular expression matches."""
    out = ""
    for kind, value in parts:
        match str(kind):
            case "LITERAL":
                out += chr(value)
            case "IN":
                out += "1" if str(value[0][0]) == "CATEGORY" else chr(draw.choice(value)[1])
            case "BRANCH":
                out += spelled(draw.choice(value[1]), draw)
            case "SUBPATTERN":
                out += spelled(value[3], draw)
            case "MAX_REPEAT" | "MIN_REPEAT":
                out += "".join(spelled(value[2], draw) for _ in range(draw.randint(value[0], min(value[1], 1))))
            case "ANY":
                out += " "
    return out


def test_every_spelling_of_a_rule_holds_its_keyword():
    draw = random.Random(4)
    for rule in licenses.RULES:
        for _ in range(40):
            text = spelled(re._parser.parse(rule.pattern.pattern.decode()), draw)
            assert rule.pattern.fullmatch(text.encode()), (rule, text)
            assert rule.keyword.decode() in text.split(), (rule, text)
        assert max(x["score"] for x in licenses.detections(text)[1]) >= licenses.KINDS[rule.kind], (rule, text)


def test_personal_data_equals_plain_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
                "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def confirmed(kind: str, value: str) -> bool:
        digits = re.sub("[^0-9]", "", value)
        return {"email": lambda: True, "ip": lambda: all(int(x) <= 255 for x in value.split(".")),
                "card": lambda: 16 <= len(digits) <= 19 and personal.luhn(digits),
                "phone": lambda: 8 <= len(digits) <= 15}[kind]()

    for text in drawn(["a", "@", ".", "1", "25", "0", "+", " ", "-", "(", "x_", "4111111111111111", "é", "b.c"], 5000):
        wanted = [(kind, *x.span()) for kind, pattern in patterns.items() for x in re.finditer(pattern, text)
                  if confirmed(kind, x[0])]
        assert [(x["kind"], x["start"], x["end"]) for x in personal.spans(text) if x["kind"] in patterns] == wanted


def test_checksums_context_and_masks():
    text = "My IBAN is GB82 WEST 1234 5698 7654 32, not GB83 WEST 1234 5698 7654 32; mail jo@example.org"
    assert [(x["kind"], x["score"]) for x in personal.spans(text)] == [("email", 0.8), ("iban", 1.0)]
    assert personal.masked(text, personal.spans(text)).startswith("My IBAN is [IBAN], not GB83")
    assert personal.masked(text, personal.spans(text)).endswith("mail [EMAIL]")


@pytest.mark.parametrize(("text", "left"), [
    ("DE89370400440532013000 BIC COBADEFFXXX", "[IBAN] BIC COBADEFFXXX"),
    ("DE89 3704 0044 0532 0130 00 EUR 2024", "[IBAN] EUR 2024"),
    ("AB12 3456 GB82 WEST 1234 5698 7654 32 NL91ABNA0417164300 X", "AB12 3456 [IBAN] [IBAN] X"),
    ("XX57 1234 5678 9012 345 EUR", "[IBAN] EUR"), ("DE89370400440532013000X", "DE89370400440532013000X"),
])
def test_words_behind_an_iban_are_not_its_part(text, left):
    """Account numbers made up for the test, or from the standard's examples."""
    ibans = [x for x in personal.spans(text) if x["kind"] == "iban"]
    assert personal.masked(text, ibans) == left


def test_long_texts_give_the_tokens_of_whole_texts():
    encoding: tiktoken.Encoding = tokens._encoding(tokens.read_ranks(tokens.default_ranks()))
    for text in drawn(["a", " ", "  ", "\n", "'s", "1", "é", "!", "　", "\t"], 2000):
        whole = encoding.encode_ordinary(text)
        assert [x for part in tokens.pieces(text, 3) for x in encoding.encode_ordinary(part)] == whole


def test_long_texts_without_white_space_are_cut():
    encoding: tiktoken.Encoding = tokens._encoding(tokens.read_ranks(tokens.default_ranks()))
    for text in ("数据很大，需要分片。" * 50, "it's,we'll'sa1'st_x²!e\u0301,é.?a" * 50, *drawn(["数", "，", "。", "'s", "a", "1", "²", "_", "!", "\u0301", " "], 300)):
        parts = list(tokens.pieces(text, 3))
        assert "".join(parts) == text and (len(text) < 200 or max(map(len, parts)) < 20)
        assert [x for part in parts for x in encoding.encode_ordinary(part)] == encoding.encode_ordinary(text)


def test_shingle_sets_equal_plain_sets():
    texts = [x for x in ODD if x is None or len(x) < 60_000] + drawn(["a", "b", "B", " ", " ", "\n", "cé"], 300)
    for width in (2, 5):
        for text, found in zip(texts, shingle_sets(pa.array(texts), width), strict=True):
            words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
            plain = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
            assert len(found) == len(plain)


@pytest.fixture(scope="module")
def odd_rows(spark):
    rows = [(i // 2, text, None if i % 3 else "x") for i, text in enumerate(ODD + ODD[:3])]
    return spark.createDataFrame(rows, "doc_id long, text string, licenses string")


def test_odd_rows_keep_their_place(spark, odd_rows):
    """Null, empty, repeated and very long texts, and columns with the results' names."""
    ranks = tokens.default_ranks()
    for rows in (odd_rows, odd_rows.limit(0)):
        found = tokens.decode(tokens.encode(fingerprint(licenses.scan_licenses(
            personal.find_personal_data(rows, into="doc_id"))), ranks), ranks).collect()
        assert len(found) == rows.count()
        for row in found:
            assert bytes(row["decoded"]) == (row["text"] or "").encode()
            assert row["licenses"]["detections"] == row["doc_id"] == []
            assert bool(row["fingerprint"]) == bool(re.search(r"\w", row["text"] or ""))


def test_winnowing_keeps_the_smallest_of_every_window(spark):
    words = " ".join(str(random.Random(i).randint(0, 30)) for i in range(300))
    shared = " ".join(f"w{i}" for i in range(20))
    rows = spark.createDataFrame([(words + " " + shared, "Q. " + shared.upper() + " z"), ("", ""), ("a", "b")],
                                 "one string, two string")
    found = fingerprint(fingerprint(rows, "one", "a"), "two", "b") \
        .select("a", "b", likeness(F.col("a"), F.col("b")).alias("near"), positions_of(F.col("a")).alias("at")).collect()
    assert [row["near"] > 0 for row in found] == [True, True, False]
    assert found[1]["near"] == 1.0
    places = [x["position"] for x in found[0]["at"]]
    assert places == sorted(set(places))
    assert max(b - a for a, b in zip([-1, *places], [*places, 316], strict=True)) <= 16


@pytest.mark.parametrize("text", ["All rights reserved.", "Sent to all, CC by mail", "the EPL 2.0 goals per match"])
def test_everyday_words_are_no_licence(text):
    assert licenses.detections(text)[1] == []


def test_ambiguous_short_names_count_beside_a_licence_word():
    for text, label in (("CC BY license", "cc-by"), ("licensed under CC BY", "cc-by"), ("License: EPL 2.0", "epl-2.0")):
        assert label in {x["label"] for x in licenses.detections(text)[1]}


def test_winnowing_equals_a_plain_loop(spark):
    """Hashes and positions, also of repeated hashes, where the rightmost counts."""
    draw = random.Random(9)
    texts = [" ".join(draw.choice("ab") for _ in range(n)) for n in (1, 4, 5, 6, 19, 20, 21, 90)]
    texts += [" ".join(str(draw.randrange(50)) for _ in range(n)) for n in (15, 40, 400)] + ["a " * 60]
    found = fingerprint(spark.createDataFrame([(x,) for x in texts], "text string")) \
        .select("text", positions_of(F.col("fingerprint")).alias("at")).collect()
    for text, places in found:
        words = [xxhash.xxh64(x.encode(), seed=42).intdigest() for x in text.split()]
        words += [0] * (5 - len(words))
        runs = []
        for i in range(len(words) - 4):
            rolled = 0
            for word in words[i:i + 5]:
                rolled = rolled >> 1 ^ word
            runs.append(rolled & 0xFFFFFFFF)
        kept = []
        for i in range(max(1, len(runs) - 15)):
            window = runs[i:i + 16]
            place = max(j for j, x in enumerate(window, i) if x == min(window))
            if (runs[place], place) not in kept:
                kept.append((runs[place], place))
        assert [tuple(x) for x in places] == kept


def test_languages_of_held_out_texts(spark):
    """Two invented languages with words of their own letters."""
    draw = random.Random(1)
    made = [(i, " ".join("".join(draw.choices("abcde" if i % 2 else "defgh", k=5)) for _ in range(8)),
             "one" if i % 2 else "two") for i in range(200)]
    rows = spark.createDataFrame([*made, (900, None, "one"), (901, "1 2 !", None)], "doc_id long, text string, lang string")
    model = train(rows.filter("doc_id < 100 or doc_id >= 900"))
    found = {x["doc_id"]: x["language"] for x in identify(rows, model).collect()}
    assert all(found[i]["lang"] == lang and 0.5 <= found[i]["score"] <= 1 for i, _, lang in made)
    assert found[900]["lang"] == found[901]["lang"] == "und"
    assert {x["language"]["lang"] for x in identify(rows, train(rows.limit(0))).collect()} == {"und"}
