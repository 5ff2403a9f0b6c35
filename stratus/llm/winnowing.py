"""Document fingerprints by winnowing, in Spark's own functions only.

Every run of ``GRAM`` words is hashed; of every ``WINDOW`` neighbouring hashes the smallest
is kept, the rightmost if there are several. Texts that share ``GRAM + WINDOW - 1`` words
in a row therefore share a kept hash. A kept value holds its position in the low 32 bits
(counted down from the largest, so that the minimum prefers the right one).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM = 4
WINDOW = 8
MODULUS = (1 << 31) - 1  # hashes fit into 31 bits, and their products into 63
BASE = 1_000_003
LAST_POSITION = (1 << 32) - 1


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _pairs(values: Column, apart: int, combine: Callable[[Column, Column], Column]) -> Column:
    """Combine each element with the one ``apart`` places on; the last ``apart`` have none."""
    rest = F.size(values) - apart
    return F.zip_with(F.slice(values, 1, rest), F.slice(values, apart + 1, rest), combine)


def gram_hashes(text: Column) -> Column:
    """A rolling hash of the ``GRAM`` words from each word on; the text's end counts as zeros."""
    words = F.array_remove(F.split(text, r"[\x20\t-\r]+"), "")
    hashes = F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(MODULUS)))
    padded = F.concat(hashes, F.array_repeat(F.lit(0).cast("long"), GRAM - 1))

    def roll(factor: int):
        return lambda a, b: (a * factor + b) % MODULUS

    twos = let(padded, lambda h: _pairs(h, 1, roll(BASE)))
    return let(twos, lambda h: _pairs(h, 2, roll(BASE * BASE % MODULUS)))


def winnow(text: Column) -> Column:
    """The kept values in text order; none for a null text or one without words."""
    placed = F.transform(
        gram_hashes(text), lambda h, i: F.shiftleft(h, 32) + (F.lit(LAST_POSITION) - i)
    )

    def smaller(values: Column, apart: int) -> Column:
        return let(values, lambda v: _pairs(v, apart, lambda a, b: F.least(a, b)))

    def smallest(values: Column) -> Column:
        # minima of 2, then 4, then 8 neighbours
        return F.array_distinct(smaller(smaller(smaller(values, 1), 2), 4))

    kept = let(
        placed,
        lambda v: F.when(F.size(v) >= WINDOW, smallest(v))
        .when(F.size(v) > 0, F.array(F.array_min(v)))
        .otherwise(F.slice(v, 1, 1)),
    )
    return F.coalesce(kept, F.array().cast("array<long>"))


def kept_hashes(kept: Column) -> Column:
    """The distinct hashes among kept values, without their positions."""
    return F.array_distinct(F.transform(kept, lambda v: F.shiftright(v, 32)))


def kept_positions(kept: Column) -> Column:
    """The word positions, from 0, at which the kept hashes' words begin."""
    return F.transform(kept, lambda v: F.lit(LAST_POSITION) - v.bitwiseAND(F.lit(LAST_POSITION)))


def likeness(a: Column, b: Column) -> Column:
    """The share of hashes that two sets from ``kept_hashes`` have in common; 1 if both are empty."""
    common = F.size(F.array_intersect(a, b))
    together = F.size(a) + F.size(b) - common
    return F.when(together == 0, 1.0).otherwise(common / F.greatest(together, F.lit(1)))


def fingerprint_text(kept: Column) -> Column:
    """A short name for kept values; equal for equal texts."""
    return F.md5(F.array_join(F.transform(kept, lambda v: v.cast("string")), ",").cast("binary"))
