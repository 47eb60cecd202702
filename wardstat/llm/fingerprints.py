"""Document fingerprints by winnowing, in Spark's own column functions.

A text's lower-case words are hashed, every run of K words gets a rolling
(cyclic polynomial) hash, and of every WINDOW consecutive hashes the smallest
is kept, the rightmost of equals, with its position.  So any passage of at
least K + WINDOW - 1 words that two texts share leaves a common hash in both
fingerprints, and no shared passage under K words does.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K, WINDOW = 5, 16
#: Low bits that hold a run's position, counted down so that the rightmost of equal hashes is the smallest.
_POSITION_BITS = 31
_LAST = (1 << _POSITION_BITS) - 1


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _merged(items: Column, gap: int, merge: Callable[[Column, Column], Column]) -> Column:
    """Each item merged with the one ``gap`` places on; the last ``gap`` meet null."""
    return F.zip_with(items, F.slice(items, gap + 1, F.size(items)), merge)


def _rolled(hashes: Column) -> Column:
    """The rolling hash of every run of K = 5 word hashes: each word shifted by
    its distance from the end.  Runs of two and four words are shared."""
    def shifted(bits: int) -> Callable[[Column, Column], Column]:
        return lambda x, y: F.shiftrightunsigned(x, bits).bitwiseXOR(y)

    filled = F.concat(hashes, F.array_repeat(F.lit(0).cast("long"), F.greatest(F.lit(K) - F.size(hashes), F.lit(0))))
    return _named(filled, lambda one: _named(_merged(one, 1, shifted(1)), lambda two: _named(
        _merged(two, 2, shifted(2)), lambda four: F.slice(
            F.zip_with(four, F.slice(one, K, F.size(one)), shifted(1)), 1, F.size(one) - (K - 1)))))


def _smallest(packed: Column) -> Column:
    """The smallest of every WINDOW = 16 consecutive numbers, by doubling; of fewer, the smallest of all."""
    def doubled(gap: int) -> Callable[[Column], Column]:
        return lambda items: _merged(items, gap, lambda x, y: F.least(x, y))

    found = packed
    for gap in (1, 2, 4, 8):
        found = _named(found, doubled(gap))
    return F.slice(found, 1, F.greatest(F.size(packed) - (WINDOW - 1), F.lit(1)))


def winnowed(text: Column) -> Column:
    """array<bigint> of the kept (hash, position) pairs, each packed into one number.

    A text with fewer than K words has one run of all its words; one without
    words, an empty or a null one has an empty fingerprint."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda x: x != "")

    def packed(value: Column, position: Column) -> Column:
        high = F.shiftleft(value.bitwiseAND(F.lit(0xFFFFFFFF)), _POSITION_BITS)
        return high.bitwiseOR(F.lit(_LAST).cast("long") - position)

    def kept(hashes: Column) -> Column:
        runs = F.transform(_rolled(hashes), packed)
        return F.when(F.size(hashes) > 0, F.array_distinct(_named(runs, _smallest))) \
            .otherwise(F.array().cast("array<bigint>"))

    return _named(F.transform(words, lambda x: F.xxhash64(x)), kept)


def hashes_of(fingerprint: Column) -> Column:
    """The distinct hashes of a packed fingerprint."""
    return F.array_distinct(F.transform(fingerprint, lambda x: F.shiftright(x, _POSITION_BITS)))


def positions_of(fingerprint: Column) -> Column:
    """array<struct<hash, position>>: kept runs with the number of their first word, from 0."""
    return F.transform(fingerprint, lambda x: F.struct(
        F.shiftright(x, _POSITION_BITS).alias("hash"), (F.lit(_LAST) - x.bitwiseAND(F.lit(_LAST))).alias("position")))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as text: the packed pairs in hexadecimal, joined by spaces."""
    return F.concat_ws(" ", F.transform(fingerprint, lambda x: F.hex(x)))


def likeness(one: Column, other: Column) -> Column:
    """The part of two fingerprints' distinct hashes that both hold, 0 to 1; 1 if both are empty."""
    one, other = hashes_of(one), hashes_of(other)
    return F.get(F.transform(F.array(F.struct(one.alias("a"), other.alias("b"))), lambda x: F.when(
        F.size(x["a"]) + F.size(x["b"]) == 0, F.lit(1.0)).otherwise(
        F.size(F.array_intersect(x["a"], x["b"])) / F.size(F.array_union(x["a"], x["b"])))), F.lit(0))


def fingerprint(df: DataFrame, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """Add the packed fingerprint of each whole text.

    A column already named ``into`` is replaced; other columns and repeated
    rows stay as they are.  Equal texts have equal fingerprints."""
    return df.withColumn(into, winnowed(F.col(text)))
