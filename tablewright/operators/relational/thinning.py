"""Prefilter a large table before the shuffle, dropping rows that cannot match a batch's keys."""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tablewright.functions.columns import (
    ColumnNames,
    as_list,
    col,
    named,
    quote_identifier,
    quote_identifiers,
)

# Maximum number of 64-bit words in the Bloom filter (8 MB including their indices). The false
# positive rate stays under 1% for up to two million keys and rises gradually beyond that.
BLOOM_WORDS = 1 << 19
_BITS_PER_KEY = 4


class KeyFilter:
    """A join key filter combining a min/max range for file skipping with a blocked Bloom filter."""

    def __init__(self, df: DataFrame, key: ColumnNames) -> None:
        self._keys = df.select(*quote_identifiers(key))
        self._leading = as_list(key)[0]

    def thin(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, plus a few false positives."""
        word_index, mask = self._bits()
        bloom_df = self._keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        might_contain = (word_index == F.col("_word")) & (
            mask.bitwiseAND(F.col("_bits")) == mask
        )
        in_range = col(self._leading).between(*map(F.lit, self._range))
        return df.where(in_range).join(
            F.broadcast(bloom_df), might_contain, "left_semi"
        )

    @cached_property
    def _range(self) -> Row:
        bounds = named(
            low=F.min(quote_identifier(self._leading)),
            high=F.max(quote_identifier(self._leading)),
        )
        return self._keys.agg(*bounds).first()

    def _bits(self) -> tuple[Column, Column]:
        """Return a key's word index and bit mask in the Bloom filter.

        Hashes are type-dependent, so keys are cast to the types the filter was built from.
        """
        key_hash = F.xxhash64(
            *(col(field.name).try_cast(field.dataType) for field in self._keys.schema)
        )
        bit_offsets = (
            F.shiftrightunsigned(key_hash, 58 - 6 * i) % 64
            for i in range(_BITS_PER_KEY)
        )
        one = F.lit(1).cast("bigint")
        bit_masks = (
            F.call_function("shiftleft", one, offset.cast("int"))
            for offset in bit_offsets
        )
        return F.pmod(key_hash, F.lit(BLOOM_WORDS)), reduce(
            lambda a, b: a.bitwiseOR(b), bit_masks
        )
