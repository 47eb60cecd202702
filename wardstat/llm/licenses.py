"""Find licence notices in texts with ordered signature rules.

A text is reduced to its lower-case words, joined by single spaces; rules are
regular expressions over that form, so punctuation, line breaks and case never
matter.  A rule runs only on texts that hold its keyword.  Rules have a kind
with a priority; a detection that lies inside one of a higher priority, or
inside a longer one of the same priority, is suppressed.  Plain phrases are
evidence in their own right: all their places are kept.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DETECTIONS = ("struct<n_words bigint, detections array<struct<"
              "label string, kind string, first int, last int, score double>>>")

#: Phrases that name a licence family, and the family's label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Licences: label, a word that each spelling of the name holds, and the name's regular expression.
_VERSION = r"(?:version |ver |v ?)?"
LICENSES = [
    ("0bsd", "0bsd", r"0bsd(?: license)?"),
    ("afl-3.0", "academic", rf"academic free license {_VERSION}3(?: 0)?"),
    ("agpl-3.0", "affero", rf"(?:gnu )?affero general public license {_VERSION}3(?: 0)?"),
    ("agpl", "affero", r"(?:gnu )?affero general public license"),
    ("apache-1.0", "apache", rf"apache (?:software )?license {_VERSION}1 0"),
    ("apache-1.1", "apache", rf"apache (?:software )?license {_VERSION}1 1"),
    ("apache-2.0", "apache", rf"apache (?:software )?license {_VERSION}2(?: 0)?|apache 2 0 license"),
    ("artistic-1.0", "artistic", rf"artistic license {_VERSION}1 0"),
    ("artistic-2.0", "artistic", rf"artistic license {_VERSION}2(?: 0)?"),
    ("bsd-2-clause", "bsd", r"(?:simplified bsd|bsd 2 clause|2 clause bsd|two clause bsd) license"),
    ("bsd-3-clause", "bsd", r"(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd|three clause bsd) license"),
    ("bsd-4-clause", "bsd", r"(?:original bsd|bsd 4 clause|4 clause bsd|four clause bsd) license"),
    ("bsd", "bsd", r"bsd (?:style )?license"),
    ("bsl-1.0", "boost", rf"boost software license(?: {_VERSION}1 0)?"),
    ("busl-1.1", "business", rf"business source license(?: {_VERSION}1 1)?"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-3.0", "cc", r"cc by 3 0"),
    ("cc-by-4.0", "cc", r"cc by 4 0"),
    ("cc-by-nc-3.0", "cc", r"cc by nc 3 0"),
    ("cc-by-nc-4.0", "cc", r"cc by nc 4 0"),
    ("cc-by-nc-nd-4.0", "cc", r"cc by nc nd 4 0"),
    ("cc-by-nc-sa-4.0", "cc", r"cc by nc sa 4 0"),
    ("cc-by-nd-4.0", "cc", r"cc by nd 4 0"),
    ("cc-by-sa-3.0", "cc", r"cc by sa 3 0"),
    ("cc-by-sa-4.0", "cc", r"cc by sa 4 0"),
    ("cc-by", "creative", r"creative commons attribution(?: \d 0)?(?: international| unported)?(?: license)?"),
    ("cc-by-nc", "creative", r"creative commons attribution non ?commercial(?: \d 0)?(?: international| unported)?"),
    ("cc-by-nd", "creative", r"creative commons attribution no ?deriv(?:ative|ative work)s(?: \d 0)?"),
    ("cc-by-sa", "creative", r"creative commons attribution share ?alike(?: \d 0)?(?: international| unported)?"),
    ("cddl-1.0", "cddl", r"cddl(?: 1 0)?"),
    ("cddl", "common", r"common development and distribution license"),
    ("cecill-2.1", "cecill", rf"cecill(?: license)?(?: {_VERSION}2 1)?"),
    ("cpl-1.0", "common", rf"common public license(?: {_VERSION}1 0)?"),
    ("ecl-2.0", "educational", rf"educational community license(?: {_VERSION}2(?: 0)?)?"),
    ("efl-2.0", "eiffel", rf"eiffel forum license(?: {_VERSION}2)?"),
    ("elastic-2.0", "elastic", rf"elastic license(?: {_VERSION}2(?: 0)?)?"),
    ("epl-1.0", "eclipse", rf"eclipse public license {_VERSION}1 0"),
    ("epl-2.0", "eclipse", rf"eclipse public license {_VERSION}2(?: 0)?"),
    ("eupl-1.2", "european", rf"european union public licen[cs]e(?: {_VERSION}1 2)?"),
    ("gfdl", "documentation", rf"gnu free documentation license(?: {_VERSION}1 \d)?"),
    ("gpl-1.0", "general", rf"(?:gnu )?general public license {_VERSION}1(?: 0)?"),
    ("gpl-2.0", "general", rf"(?:gnu )?general public license {_VERSION}2(?: 0)?"),
    ("gpl-3.0", "general", rf"(?:gnu )?general public license {_VERSION}3(?: 0)?"),
    ("gpl-2.0", "gplv2", r"(?:gnu )?gplv2"),
    ("gpl-3.0", "gplv3", r"(?:gnu )?gplv3"),
    ("hpnd", "historical", r"historical permission notice and disclaimer"),
    ("intel", "intel", r"intel open source license"),
    ("ipl-1.0", "ibm", rf"ibm public license(?: {_VERSION}1 0)?"),
    ("isc", "isc", r"isc license"),
    ("lgpl-2.0", "library", rf"(?:gnu )?library general public license(?: {_VERSION}2(?: 0)?)?"),
    ("lgpl-2.1", "lesser", rf"(?:gnu )?lesser general public license {_VERSION}2 1"),
    ("lgpl-3.0", "lesser", rf"(?:gnu )?lesser general public license {_VERSION}3(?: 0)?"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public license"),
    ("lppl-1.3c", "latex", rf"latex project public license(?: {_VERSION}1 3c?)?"),
    ("mit", "mit", r"mit license|mit licence|mit x11 license|x11 mit license"),
    ("mit-0", "mit", r"mit no attribution(?: license)?"),
    ("mpl-1.1", "mozilla", rf"mozilla public license {_VERSION}1 1"),
    ("mpl-2.0", "mozilla", rf"mozilla public license {_VERSION}2(?: 0)?"),
    ("ms-pl", "microsoft", r"microsoft public license"),
    ("ms-rl", "microsoft", r"microsoft reciprocal license"),
    ("mulanpsl-2.0", "mulan", rf"mulan permissive software license(?: {_VERSION}2)?"),
    ("ncsa", "illinois", r"university of illinois ncsa open source license"),
    ("odbl-1.0", "database", rf"open database license(?: {_VERSION}1 0)?"),
    ("ofl-1.1", "sil", rf"sil open font license(?: {_VERSION}1 1)?"),
    ("openssl", "openssl", r"openssl license"),
    ("osl-3.0", "open", rf"open software license(?: {_VERSION}3(?: 0)?)?"),
    ("postgresql", "postgresql", r"postgresql license"),
    ("psf-2.0", "python", r"python software foundation license(?: version 2)?"),
    ("ruby", "ruby", r"ruby license"),
    ("sspl-1.0", "server", rf"server side public license(?: {_VERSION}1)?"),
    ("unlicense", "unlicense", r"unlicense"),
    ("upl-1.0", "universal", rf"universal permissive license(?: {_VERSION}1 0)?"),
    ("vim", "vim", r"vim license"),
    ("w3c", "w3c", r"w3c software (?:notice and )?license"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("x11", "x11", r"x11 license"),
    ("zlib", "zlib", r"zlib(?: libpng)? license"),
    ("zpl-2.1", "zope", rf"zope public license(?: {_VERSION}2 1)?"),
]

#: Short names and other usual spellings, in the same form.
SHORT_NAMES = [
    ("0bsd", "bsd", r"(?:bsd 0 clause|0 clause bsd|zero clause bsd)(?: license)?"),
    ("afl-3.0", "afl", rf"afl {_VERSION}3 0"),
    ("agpl", "agpl", r"(?:gnu )?agpl"),
    ("agpl", "affero", r"(?:gnu )?affero gpl"),
    ("agpl-3.0", "agpl", rf"(?:gnu )?agpl {_VERSION}3(?: 0)?"),
    ("agpl-3.0", "agplv3", r"(?:gnu )?agplv3(?: 0)?"),
    ("agpl-3.0", "agpl3", r"(?:gnu )?agpl3"),
    ("agpl-3.0", "affero", rf"(?:gnu )?affero gpl {_VERSION}3(?: 0)?"),
    ("agpl-3.0", "affero", r"version 3(?: 0)? of the (?:gnu )?affero general public license"),
    ("apache-1.1", "apache", rf"apache {_VERSION}1 1"),
    ("apache-2.0", "apache", rf"apache (?:{_VERSION}2 0|(?:version |ver |v ?)2(?! \d))(?: license)?"),
    ("apache-2.0", "apache", r"version 2(?: 0)? of the apache license"),
    ("apache-2.0", "apache2", r"apache2(?: 0)? license"),
    ("apache-2.0", "apachev2", r"apachev2(?: 0)?(?: license)?"),
    ("apache-2.0", "asl", rf"asl {_VERSION}2 0"),
    ("artistic-2.0", "artistic", rf"artistic {_VERSION}2 0"),
    ("artistic", "artistic", r"(?:perl )?artistic license"),
    ("bsd-2-clause", "bsd", r"bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd|freebsd style bsd|bsd 2"),
    ("bsd-2-clause", "freebsd", r"freebsd license"),
    ("bsd-3-clause", "bsd", r"bsd 3 clause|3 clause bsd|three clause bsd|new bsd|modified bsd|revised bsd|bsd 3"),
    ("bsd-4-clause", "bsd", r"bsd 4 clause|4 clause bsd|four clause bsd|original bsd"),
    ("bsd", "bsd", r"bsd licensed|bsd type license|berkeley bsd license"),
    ("bsl-1.0", "bsl", rf"bsl {_VERSION}1 0"),
    ("bsl-1.0", "boost", r"boost license(?: 1 0)?"),
    ("busl-1.1", "busl", rf"busl(?: {_VERSION}1 1)?"),
    ("busl-1.1", "bsl", rf"bsl {_VERSION}1 1"),
    ("cc0-1.0", "creative", r"creative commons (?:zero|public domain dedication)"),
    ("cc-by", "cc", r"cc by"),
    ("cc-by-nc", "cc", r"cc by nc"),
    ("cc-by-nc-nd", "cc", r"cc by nc nd"),
    ("cc-by-nc-sa", "cc", r"cc by nc sa"),
    ("cc-by-nc-sa", "creative", r"creative commons attribution non ?commercial share ?alike(?: \d 0)?"),
    ("cc-by-nc-nd", "creative", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: \d 0)?"),
    ("cc-by-nd", "cc", r"cc by nd"),
    ("cc-by-sa", "cc", r"cc by sa"),
    ("cddl-1.1", "cddl", rf"cddl {_VERSION}1 1"),
    ("cpl-1.0", "cpl", rf"cpl {_VERSION}1 0"),
    ("ecl-2.0", "ecl", rf"ecl {_VERSION}2 0"),
    ("elastic-2.0", "elv2", r"elv2"),
    ("epl-1.0", "epl", rf"epl {_VERSION}1 0"),
    ("epl-2.0", "epl", rf"epl (?:{_VERSION}2 0|v ?2)"),
    ("epl", "eclipse", r"eclipse public license"),
    ("eupl-1.1", "eupl", rf"eupl {_VERSION}1 1"),
    ("eupl-1.2", "eupl", rf"eupl {_VERSION}1 2"),
    ("eupl", "eupl", r"eupl"),
    ("gfdl", "gfdl", r"(?:gnu )?gfdl(?: 1 \d)?"),
    ("gfdl", "fdl", rf"gnu fdl(?: {_VERSION}1 \d)?"),
    ("gpl", "gpl", r"(?:gnu )?gpl"),
    ("gpl-1.0", "gpl", rf"(?:gnu )?gpl {_VERSION}1(?: 0)?"),
    ("gpl-2.0", "gpl", rf"(?:gnu )?gpl {_VERSION}2(?: 0)?"),
    ("gpl-3.0", "gpl", rf"(?:gnu )?gpl {_VERSION}3(?: 0)?"),
    ("gpl-2.0", "gpl2", r"(?:gnu )?gpl2"),
    ("gpl-3.0", "gpl3", r"(?:gnu )?gpl3"),
    ("gpl-2.0", "general", rf"(?:gnu )?general public license gpl {_VERSION}2(?: 0)?"),
    ("gpl-3.0", "general", rf"(?:gnu )?general public license gpl {_VERSION}3(?: 0)?"),
    ("gpl-2.0", "general", r"version 2(?: 0)? of the (?:gnu )?general public license"),
    ("gpl-3.0", "general", r"version 3(?: 0)? of the (?:gnu )?general public license"),
    ("isc", "isc", r"isc licensed|isc style license"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl"),
    ("lgpl", "lesser", r"(?:gnu )?lesser gpl"),
    ("lgpl-2.0", "lgpl", rf"(?:gnu )?lgpl {_VERSION}2(?: 0)?"),
    ("lgpl-2.1", "lgpl", rf"(?:gnu )?lgpl {_VERSION}2 1"),
    ("lgpl-3.0", "lgpl", rf"(?:gnu )?lgpl {_VERSION}3(?: 0)?"),
    ("lgpl-2.0", "lgplv2", r"(?:gnu )?lgplv2(?: 0)?"),
    ("lgpl-2.1", "lgplv2", r"(?:gnu )?lgplv2 1"),
    ("lgpl-3.0", "lgplv3", r"(?:gnu )?lgplv3(?: 0)?"),
    ("lgpl-3.0", "lgpl3", r"(?:gnu )?lgpl3"),
    ("lgpl-2.1", "lesser", r"version 2 1 of the (?:gnu )?lesser general public license"),
    ("lgpl-3.0", "lesser", r"version 3(?: 0)? of the (?:gnu )?lesser general public license"),
    ("lppl-1.3c", "lppl", rf"lppl(?: {_VERSION}1 3c?)?"),
    ("mit", "mit", r"mit licensed|mit style license|mit expat(?: license)?"),
    ("mit", "expat", r"expat license"),
    ("mit-0", "mit", r"mit 0"),
    ("mpl-1.1", "mpl", rf"mpl {_VERSION}1 1"),
    ("mpl-2.0", "mpl", rf"mpl (?:{_VERSION}2 0|v ?2)"),
    ("mpl-2.0", "mplv2", r"mplv2(?: 0)?"),
    ("mpl-2.0", "mpl2", r"mpl2"),
    ("mpl", "mozilla", r"mozilla public license"),
    ("ms-pl", "ms", r"ms pl"),
    ("ms-rl", "ms", r"ms rl"),
    ("mulanpsl-2.0", "mulan", rf"mulan psl {_VERSION}2(?: 0)?"),
    ("ncsa", "ncsa", r"ncsa (?:open source )?license"),
    ("odbl-1.0", "odbl", rf"odbl(?: {_VERSION}1 0)?"),
    ("ofl-1.1", "ofl", rf"(?:sil )?ofl(?: {_VERSION}1 1)?"),
    ("ofl-1.1", "font", rf"open font license(?: {_VERSION}1 1)?"),
    ("osl-3.0", "osl", rf"osl {_VERSION}3 0"),
    ("psf-2.0", "psf", r"psf license(?: 2 0)?|psf 2 0"),
    ("psf-2.0", "python", r"python license"),
    ("sspl-1.0", "sspl", rf"sspl(?: {_VERSION}1(?: 0)?)?"),
    ("upl-1.0", "upl", rf"upl {_VERSION}1 0"),
    ("w3c", "w3c", r"w3c license"),
    ("zpl-2.1", "zpl", rf"zpl {_VERSION}2 1"),
]

#: Names that mean a licence only where something is licensed under them.
GRANTED = {"apache": "apache", "apache2": "apache-2.0", "boost": "bsl-1.0", "bsd": "bsd", "isc": "isc", "mit": "mit",
           "x11": "x11", "zlib": "zlib"}

#: Sentences of licence texts and of the notices that point to them.
_FSF = "as published by the free software foundation (?:either )?"
SENTENCES = [
    ("agpl", "affero", r"(?:received a copy of|see) the gnu affero general public license"),
    ("agpl-3.0", "affero", rf"gnu affero general public license {_FSF}version 3"),
    ("apache-1.1", "apache", r"this product includes software developed by the apache software foundation"),
    ("apache-2.0", "governing", r"see the license for the specific language governing permissions and limitations"),
    ("apache-2.0", "compliance", r"you may not use this file except in compliance with the license"),
    ("apache-2.0", "apache", r"apache org licenses license 2 0"),
    ("beerware", "stuff", r"you can do whatever you want with this stuff"),
    ("bsd", "redistributions", r"redistributions of source code must retain the above copyright notice"),
    ("bsd", "redistributions", r"redistributions in binary form must reproduce the above copyright notice"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification"),
    ("bsd", "bsd", r"governed by a bsd style license"),
    ("bsd-3-clause", "endorse", r"may be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software"),
    ("bsl-1.0", "organization", r"free of charge to any person or organization obtaining a copy of the software"),
    ("bsl-1.0", "boost", r"boost org license 1 0 txt"),
    ("cc0-1.0", "waived", r"waived all copyright and related or neighboring rights"),
    ("cc0-1.0", "creativecommons", r"creativecommons org publicdomain zero 1 0"),
    ("cc-by", "creativecommons", r"creativecommons org licenses by \d \d"),
    ("cc-by-nc", "creativecommons", r"creativecommons org licenses by nc \d \d"),
    ("cc-by-nc-nd", "creativecommons", r"creativecommons org licenses by nc nd \d \d"),
    ("cc-by-nc-sa", "creativecommons", r"creativecommons org licenses by nc sa \d \d"),
    ("cc-by-nd", "creativecommons", r"creativecommons org licenses by nd \d \d"),
    ("cc-by-sa", "creativecommons", r"creativecommons org licenses by sa \d \d"),
    ("gfdl", "documentation", r"modify this document under the terms of the gnu free documentation license"),
    ("gpl", "redistribute", r"free software you can redistribute it and or modify it"),
    ("gpl", "gnu", r"(?:received a copy of|see) the gnu general public license"),
    ("gpl-2.0", "gnu", rf"gnu general public license {_FSF}version 2"),
    ("gpl-3.0", "gnu", rf"gnu general public license {_FSF}version 3"),
    ("hpnd", "documentation", r"copy modify and distribute this software and its documentation for any purpose"),
    ("isc", "fee", r"permission to use copy modify and or distribute this software for any purpose .{0,20}?fee"),
    ("isc", "disclaims", r"the author disclaims all warranties with regard to this software"),
    ("json", "evil", r"the software shall be used for good not evil"),
    ("lgpl", "lesser", r"(?:received a copy of|see) the gnu lesser general public license"),
    ("lgpl-2.0", "library", rf"gnu library general public license {_FSF}version 2"),
    ("lgpl-2.1", "lesser", rf"gnu lesser general public license {_FSF}version 2 1"),
    ("lgpl-3.0", "lesser", rf"gnu lesser general public license {_FSF}version 3"),
    ("mit", "deal", r"permission is hereby granted free of charge to any person obtaining a copy(?: .{0,80}?)? to deal"),
    ("mit", "sublicense", r"use copy modify merge publish distribute sublicense and or sell copies of the software"),
    ("mit", "portions", r"this permission notice shall be included in all copies or substantial portions"),
    ("mpl-1.1", "mozilla", r"contents of this file are subject to the mozilla public license version 1 1"),
    ("mpl-2.0", "mozilla", r"subject to the terms of the mozilla public license"),
    ("mpl-2.0", "mpl", r"if a copy of the mpl was not distributed with this file"),
    ("ms-pl", "accept", r"if you do not accept the license do not use the software"),
    ("openssl", "openssl", r"software developed by the openssl project for use in the openssl toolkit"),
    ("perl", "perl", r"under the same terms as (?:the )?perl(?: 5)?(?: programming language system)? itself"),
    ("public-domain", "domain", r"(?:released|dedicated|placed) (?:in|in to|into|to) the public domain"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("unlicense", "compile", r"free to copy modify publish use compile sell or distribute this software"),
    ("wtfpl", "fuck", r"do what the fuck you want to"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
    ("zlib", "altered", r"altered source versions must be plainly marked as such"),
]

#: Short names that other texts use as well; alone they count only beside the word license.
AMBIGUOUS = {"cc by", rf"epl {_VERSION}1 0", rf"epl (?:{_VERSION}2 0|v ?2)", rf"ecl {_VERSION}2 0", rf"cpl {_VERSION}1 0"}

#: Kinds of rules by falling priority, with the score of their detections.
KINDS = {"tag": 1.0, "grant": 0.95, "sentence": 0.9, "name": 0.8, "phrase": 0.7}
_GRANT = (r"(?:licensed|released|distributed|available|published|provided|covered) (?:under|by) (?:the )?"
          r"(?:terms of )?(?:the )?(?:gnu )?")


class Rule(NamedTuple):
    kind: str
    label: str
    keyword: bytes
    pattern: re.Pattern


def _rule(kind: str, label: str, keyword: str, pattern: str) -> Rule:
    return Rule(kind, label, keyword.encode(), re.compile(rf"(?<![^ ])(?:{pattern})(?![^ ])".encode()))


def build_rules() -> list[Rule]:
    """All rules: an identifier tag for each licence, a grant and the bare name
    for each of its names, the sentences, and the phrases."""
    names = [(label, keyword, re.sub(r"\blicense\b", "licen[cs]e", name))
             for label, keyword, name in LICENSES + SHORT_NAMES]
    rules = []
    for label in dict.fromkeys(label for label, _, _ in names):
        words = " ".join(re.findall(r"[a-z0-9]+", label))
        rules.append(_rule("tag", label, "spdx", rf"spdx license identifier {words}(?: only| or later)?"))
    for label, keyword, name in names:
        alone = f"(?:{name}) licen[cs]e|licen[cs]e (?:is )?(?:{name})" if name in AMBIGUOUS else name
        rules += [_rule("grant", label, keyword, f"{_GRANT}(?:{name})"), _rule("name", label, keyword, alone)]
    under = _GRANT.replace("(?:under|by)", "under")
    rules += [_rule("grant", label, name, under + name) for name, label in GRANTED.items()]
    rules += [_rule("sentence", *sentence) for sentence in SENTENCES]
    return rules + [_rule("phrase", label, phrase.split()[0], phrase) for phrase, label in PHRASES.items()]


RULES = build_rules()
_KEYWORDS = frozenset(rule.keyword for rule in RULES)
#: Maps A-Z to a-z and every other ASCII character that is no digit or letter to a space.
_WORDS = bytes(x if x >= 128 or chr(x).isalnum() else 32 for x in range(256)).lower()


def _unsuppressed(found: list[tuple]) -> list[tuple]:
    """Detections (priority, start, end, ...) that no kept one of a higher
    priority and no longer one of the same priority contains."""
    kept, starts, reach = [], [], []
    for _, level in groupby(sorted(found, key=lambda x: (x[0], x[1], -x[2])), key=lambda x: x[0]):
        new, end = [], -1
        for item in level:
            at = bisect_right(starts, item[1]) - 1
            if item[2] > end and not (at >= 0 and reach[at] >= item[2]):
                new.append(item)
                end = item[2]
        kept = sorted(kept + new, key=lambda x: x[1])
        starts, reach = [x[1] for x in kept], []
        for item in kept:
            reach.append(max(item[2], reach[-1] if reach else 0))
    return kept


def detections(text: str | None) -> tuple[int, list[dict]]:
    """The number of words of a text, and its detections by first word."""
    words = (text or "").encode().translate(_WORDS).split(b" ")
    words = [word for word in words if word]
    present = _KEYWORDS.intersection(words)
    if not present:
        return len(words), []
    joined, order, found = b" ".join(words), list(KINDS), []
    for rule in RULES:
        if rule.keyword in present:
            found += [(order.index(rule.kind), *match.span(), rule) for match in rule.pattern.finditer(joined)]
    phrases = [x for x in found if x[3].kind == "phrase"]
    kept = sorted(_unsuppressed([x for x in found if x[3].kind != "phrase"]) + phrases, key=lambda x: (x[1], x[0]))
    out, word, seen = [], 0, 0
    for _, start, end, rule in kept:
        word, seen = word + joined.count(b" ", seen, start), start
        out.append({"label": rule.label, "kind": rule.kind, "first": word,
                    "last": word + joined.count(b" ", start, end), "score": KINDS[rule.kind]})
    return len(words), out


def scan_licenses(df: DataFrame, text: str = "text", into: str = "licenses") -> DataFrame:
    """Add the word count and the licence detections of each whole text.

    Words are counted from 0.  A null or empty text has no words and no
    detections.  A column already named ``into`` is replaced; other columns
    and repeated rows stay as they are."""
    @F.arrow_udf(DETECTIONS)
    def scan(texts: pa.Array) -> pa.Array:
        item = pa.struct({"label": pa.string(), "kind": pa.string(), "first": pa.int32(), "last": pa.int32(),
                          "score": pa.float64()})
        rows = [dict(zip(("n_words", "detections"), detections(value.as_py()), strict=True)) for value in texts]
        return pa.array(rows, pa.struct({"n_words": pa.int64(), "detections": pa.list_(item)}))

    return df.withColumn(into, scan(F.col(text)))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices of every document: places of the phrases, and all labels."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    found = F.col("licenses.detections")
    phrases = F.filter(found, lambda x: x["kind"] == "phrase")

    def labels(items):
        return F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(items, lambda x: x["label"]))))

    first = F.transform(phrases, lambda x: x["first"].cast("long"))
    return scan_licenses(docs).select(
        "doc_id", F.col("licenses.n_words").alias("n_words"), F.size(phrases).cast("long").alias("n_base"),
        F.array_min(first).alias("first_word"), F.array_max(first).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(found).alias("labels"),
        F.coalesce(F.array_max(F.transform(found, lambda x: x["score"])), F.lit(0.0)).alias("score"))
