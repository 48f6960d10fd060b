"""A blocked Bloom filter in Spark SQL that drops rows before a shuffle without broadcasting keys.

All bits for a key fall in one 64-bit slot, so the filter is a table of slots and a probe is a
single lookup. It has at most ``SLOTS`` rows regardless of key count. The false positive rate is
about 1% at ten million keys and grows with more, adding work for the downstream exact join.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 2**21

_BITS_PER_KEY = 4


def apply_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, key: Column, num_slots: int = SLOTS
) -> DataFrame:
    """Add a ``passes`` column to ``probe_df`` marking rows whose key may be in ``build_df``.

    False positives are possible, but false negatives are not. ``key`` must be a non-null 64-bit
    hash of columns present in both DataFrames.
    """
    slot = (F.shiftrightunsigned(key, 32) % num_slots).alias("_slot")
    mask = _bit_mask(key)
    bloom_filter = build_df.groupBy(slot).agg(F.bit_or(mask).alias("_set_bits"))
    return (
        probe_df.select("*", slot)
        .join(F.broadcast(bloom_filter), "_slot", "left")
        .withColumn(
            "passes", F.col("_set_bits").isNotNull() & _has_all_bits("_set_bits", mask)
        )
        .drop("_slot", "_set_bits")
    )


def _bit_mask(key: Column) -> Column:
    bit_positions = (
        F.shiftrightunsigned(key, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


def _has_all_bits(column: str, mask: Column) -> Column:
    return F.col(column).bitwiseAND(mask) == mask
