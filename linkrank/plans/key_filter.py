"""A Bloom filter that drops most non-matching rows of a large table before a shuffle join."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from linkrank.plans.skew import fits_broadcast
from linkrank.plans.storage import materialize

# Maximum number of 64-bit words in the filter, which bounds its broadcast size.
_NUM_WORDS = 500_000

_WORD_INDEX_SQL = f"pmod(_hash, {_NUM_WORDS})"
_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (40, 46, 52)
)


@dataclass(frozen=True)
class KeyBloomFilter:
    """A Bloom filter on ``keys``. ``words`` holds its bits, or None if too large to broadcast."""

    keys: Sequence[Column]
    words: DataFrame | None

    @classmethod
    def of(cls, build_df: DataFrame, keys: Sequence[Column]) -> KeyBloomFilter:
        """Build a filter from the keys of ``build_df``. More keys raise the false positive rate."""
        if not fits_broadcast(build_df.sparkSession, _NUM_WORDS):
            return cls(keys, None)
        hashes = build_df.select(xxhash64(*keys).alias("_hash"))
        words = hashes.groupBy(expr(f"{_WORD_INDEX_SQL} AS _word")).agg(
            expr(f"bit_or({_BIT_MASK_SQL}) AS _set")
        )
        return cls(keys, broadcast(materialize(words)))

    def keep(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to rows with a matching key, without a shuffle. False positives remain."""
        if self.words is None:
            return df
        hashed = df.withColumn("_hash", xxhash64(*self.keys))
        might_contain = expr(
            f"{_WORD_INDEX_SQL} = _word AND (({_BIT_MASK_SQL}) & ~_set) = 0"
        )
        return hashed.join(self.words, might_contain, "left_semi").drop("_hash")
