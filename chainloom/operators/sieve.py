"""A size-bounded broadcast Bloom filter that splits rows by hash membership without a shuffle."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.functions.sql import aliased_columns

MOST_WORDS = 2**20

_HASHES_PER_WORD = 8
_BITMASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (40, 46, 52, 58)
)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter on the 64-bit column `_hash`, stored as a table of at most `size` 64-bit words.

    It has no false negatives and a false positive rate of a few percent. Beyond eight million
    hashes its size is capped and the false positive rate rises.
    """

    words: DataFrame
    size: int

    @classmethod
    def of(cls, hashes: DataFrame, count: int) -> BloomFilter:
        """Build a Bloom filter from `hashes`, sized for `count` items."""
        size = min(count // _HASHES_PER_WORD + 1, MOST_WORDS)
        by_word = hashes.groupBy(*aliased_columns(_word=f"pmod(_hash, {size})"))
        return cls(by_word.agg(*aliased_columns(_bits=f"bit_or({_BITMASK_SQL})")), size)

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose hash may be in the filter."""
        return self._joined(df, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose hash is definitely not in the filter."""
        return self._joined(df, "left_anti")

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        might_contain = (
            f"_word = pmod(_hash, {self.size}) AND (({_BITMASK_SQL}) & ~_bits) = 0"
        )
        return df.join(F.broadcast(self.words), F.expr(might_contain), how)
