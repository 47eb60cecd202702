"""Find and mask personal data in texts.

Regular expressions propose spans, validators confirm them (Luhn for card
numbers, mod-97 for IBANs, value ranges for addresses and numbers), and words
near a span raise its score.  Each kind is matched leftmost and without
overlaps in one pass over the text; spans of different kinds may overlap.
Positions are code points, the end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPANS = "array<struct<kind string, start int, end int, score double>>"
KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
#: The score of a confirmed span without and with a word of its context near.
BASE_SCORE, CONTEXT_SCORE = 0.8, 1.0
#: Characters on either side of a span in which its context words count.
NEAR = 60
CONTEXT = {
    "email": re.compile(r"(?i)\b(?:e-?mail|contact|write|correo|courriel)\b"),
    "ip": re.compile(r"(?i)\b(?:ip|address|host|server|client)\b"),
    "card": re.compile(r"(?i)\b(?:card|visa|mastercard|credit|debit|karte|carte|tarjeta)\b"),
    "phone": re.compile(r"(?i)\b(?:phone|call|tel|mobile|fax|telefon|téléphone|teléfono)\b"),
    "iban": re.compile(r"(?i)\b(?:iban|account|bank|konto|compte|cuenta)\b"),
    "ssn": re.compile(r"(?i)\b(?:ssn|social security)\b"),
}

_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?= ?[A-Z0-9])")
#: The characters of an IBAN by country.
_IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
#: What follows the first four characters, by the IBAN's length from the longest.
_IBAN_RESTS = {length: re.compile(rf"(?: ?[A-Z0-9]){{{length - 4}}}(?![A-Za-z0-9])") for length in range(34, 14, -1)}
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    """Whether a digit string passes the Luhn checksum."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return total % 10 == 0


def mod97(code: str) -> bool:
    """Whether an IBAN without spaces passes the ISO 7064 mod 97-10 checksum."""
    return int("".join(str(int(x, 36)) for x in code[4:] + code[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Local parts are read backwards from each @, so long words cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        found = start < at and _DOMAIN.match(text, at)
        free = found.end() if found else at + 1
        if found:
            yield start, free
        at = text.find("@", free)


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """Every four numbers in a row of a dotted run are one proposal."""
    for run in _DOTTED.finditer(text):
        if run[0].count(".") >= 3:
            start, parts = run.start(), run[0].split(".")
            for i in range(0, len(parts) - 3, 4):
                end = start + sum(map(len, parts[i:i + 4])) + 3
                if all(len(x.lstrip("0")) <= 3 and int(x[-3:]) <= 255 for x in parts[i:i + 4]):
                    yield start, end
                start = end + 1


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """The country gives the length, so words behind an IBAN don't count as its
    part; for an unlisted country every end of a word is tried."""
    free = 0
    for head in _IBAN.finditer(text):
        length = _IBAN_LENGTHS.get(head[0][:2])
        for rest in [_IBAN_RESTS[length]] if length else _IBAN_RESTS.values():
            found = head.start() >= free and rest.match(text, head.end())
            if found and mod97((head[0] + found[0]).replace(" ", "")):
                free = found.end()
                yield head.start(), free
                break


def _matches(pattern: re.Pattern, confirmed: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    return lambda text: (found.span() for found in pattern.finditer(text) if confirmed(found[0]))


def _card(value: str) -> bool:
    digits = _NOT_DIGIT.sub("", value)
    return 16 <= len(digits) <= 19 and luhn(digits)


_FINDERS = {
    "email": _emails,
    "ip": _addresses,
    "card": _matches(_CARD, _card),
    "phone": _matches(_PHONE, lambda value: 8 <= len(_NOT_DIGIT.sub("", value)) <= 15),
    "iban": _ibans,
    "ssn": _matches(_SSN, lambda value: True),
}
_ANY_DIGIT = re.compile(r"[0-9]")


def spans(text: str | None) -> list[dict]:
    """All confirmed spans by kind in the order of KINDS, then by start."""
    if not text or "@" not in text and not _ANY_DIGIT.search(text):
        return []
    found = []
    for kind in KINDS:
        for start, end in _FINDERS[kind](text):
            near = CONTEXT[kind].search(text[max(0, start - NEAR):start]) or CONTEXT[kind].search(text[end:end + NEAR])
            found.append({"kind": kind, "start": start, "end": end, "score": CONTEXT_SCORE if near else BASE_SCORE})
    return found


def masked(text: str, found: list[dict]) -> str:
    """The text with a tag such as [EMAIL] in place of each span; of spans that
    overlap, the first and longest names the tag and all are covered."""
    out, free = [], 0
    for span in sorted(found, key=lambda x: (x["start"], -x["end"])):
        if span["start"] >= free:
            out += [text[free:span["start"]], f"[{span['kind'].upper()}]"]
        free = max(free, span["end"])
    return "".join(out) + text[free:]


def find_personal_data(df: DataFrame, text: str = "text", into: str = "personal_data") -> DataFrame:
    """Add the spans of personal data in each whole text.

    A null or empty text has none.  A column already named ``into`` is
    replaced; other columns and repeated rows stay as they are."""
    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "score": pa.float64()})
        return pa.array([spans(value.as_py()) for value in texts], pa.list_(kind))

    return df.withColumn(into, find(F.col(text)))


def mask_personal_data(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace every span of personal data in ``text`` by a tag of its kind.

    Texts without personal data, null and empty ones stay as they are."""
    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        values = texts.to_pylist()
        return pa.array([value and masked(value, spans(value)) for value in values], pa.string())

    return df.withColumn(text, mask(F.col(text)))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all span positions."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs)

    def of(*kinds: str):
        return F.filter("personal_data", lambda x: x["kind"].isin(*kinds))

    def listed(items):
        return F.concat_ws(",", F.transform(items, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))

    base = KINDS[:4]
    return found.select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(listed(of(*base)).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("personal_data")).alias("spans"),
        F.coalesce(F.array_max(F.transform("personal_data", lambda x: x["score"])), F.lit(0.0)).alias("score"))
