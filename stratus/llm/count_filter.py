"""Counts of many keys in a small Bloom filter.

A key enters the filter once for each level of its count's logarithm. Asking for level after
level until one is missing gives the count back, rounded to its level. A key that is not there
is taken for one only by chance, about once in a hundred times.

Only keys with at least ``least`` occurrences enter. If ``least`` is a fixed share of all
occurrences, the filter's size is bounded however many there are.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVEL = 1.25  # a level's counts span this factor
BITS_PER_ENTRY = 16
BITS_SET = 5  # by each entry, all in one 64-bit word
SEGMENTS = 64  # parts of a filter that are built apart


def scrambled(keys: np.ndarray) -> np.ndarray:
    """64-bit keys with all bits mixed."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def places(keys: np.ndarray, levels: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For entries: the word in a segment of ``sizes`` words, and the bits that they set in it."""
    mixed = scrambled(keys + levels.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    bits = scrambled(mixed)
    mask = np.zeros(len(keys), dtype=np.uint64)
    for i in range(BITS_SET):
        mask |= np.uint64(1) << ((bits >> np.uint64(6 * i)) & np.uint64(63))
    return mixed % sizes, mask


class CountFilter(NamedTuple):
    words: np.ndarray
    starts: np.ndarray  # of each segment in ``words``
    sizes: np.ndarray
    means: np.ndarray  # the mean count of the keys at each level; the first is 0
    keys: int
    total: float  # the sum of all their counts

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """The approximate counts of unsigned 64-bit keys, 0 for those that are not there."""
        distinct, back = np.unique(keys, return_inverse=True)
        segment = (distinct % np.uint64(SEGMENTS)).astype(int)
        starts, sizes = self.starts[segment], self.sizes[segment]
        level = np.zeros(len(distinct), dtype=int)
        asked = np.flatnonzero(sizes)
        for next_level in range(1, len(self.means)):
            word, mask = places(distinct[asked], np.full(len(asked), next_level), sizes[asked])
            there = (self.words[starts[asked] + word] & mask) == mask
            asked = asked[there]
            if not len(asked):
                break
            level[asked] = next_level
        return self.means[level][back]


def build_count_filter(counted: DataFrame, least: float) -> CountFilter:
    """The filter of ``(key bigint, count numeric)`` rows, whose keys differ. Rows with a
    smaller count than ``least`` or without a key are left out."""

    def fill(rows: pa.Table) -> pa.Table:
        keys = rows.column("key").to_numpy().view(np.uint64)
        counts = rows.column("count").to_numpy()
        levels = 1 + np.floor(np.log(counts / least) / np.log(LEVEL)).astype(int)
        size = max(1, int(levels.sum()) * BITS_PER_ENTRY // 64)
        words = np.zeros(size, dtype=np.uint64)
        entry = np.concatenate([np.arange(1, n + 1) for n in levels])
        word, mask = places(np.repeat(keys, levels), entry, np.uint64(size))
        np.bitwise_or.at(words, word, mask)
        return pa.table(
            {
                "segment": rows.column("segment")[:1],
                "words": pa.array([words.tobytes()], pa.binary()),
                "keys": [np.bincount(levels).tolist()],
                "totals": [np.bincount(levels, counts).tolist()],
            }
        )

    segment = F.pmod("key", F.lit(SEGMENTS)).cast("int")  # of the unsigned key: 64 divides 2^64
    parts = (
        counted.where((F.col("count") >= least) & F.col("key").isNotNull())
        .select(segment.alias("segment"), "key", "count")
        .groupBy("segment")
        .applyInArrow(fill, "segment int, words binary, keys array<bigint>, totals array<double>")
        .collect()  # bounded, see above
    )
    sizes = np.zeros(SEGMENTS, dtype=np.uint64)
    depth = max((len(part["keys"]) for part in parts), default=1)
    keys, totals = np.zeros(depth), np.zeros(depth)
    for part in parts:
        sizes[part["segment"]] = len(part["words"]) // 8
        keys[: len(part["keys"])] += part["keys"]
        totals[: len(part["totals"])] += part["totals"]
    words = b"".join(part["words"] for part in sorted(parts))
    return CountFilter(
        words=np.frombuffer(words, dtype=np.uint64),
        starts=np.cumsum(sizes) - sizes,
        sizes=sizes,
        means=totals / np.maximum(keys, 1),
        keys=int(keys.sum()),
        total=float(totals.sum()),
    )
