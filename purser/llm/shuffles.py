"""Bloom filters and prefix sums that reduce shuffle volume and skew, using only DataFrame operations."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from purser.operators.skew import get_shuffle_partitions

# Default Bloom filter size in 64-bit words. The filter is broadcast with one row per non-zero word.
FILTER_WORDS = 2**18

# Bits set per key, all within one word. At four keys per word, the false positive rate is about 1 in 200.
BITS_PER_KEY = 4


def _with_bloom_filter_flag(
    rows: DataFrame, keys_df: DataFrame, key: str, words: int
) -> DataFrame:
    """Add `_probable`, which is true if the row's key matches a blocked Bloom filter built from `keys_df`."""
    key_hash = xxhash64(key)
    word_index = pmod(key_hash, lit(words))
    bit_positions = (
        shiftrightunsigned(key_hash, 58 - 6 * n).bitwiseAND(63).cast("int")
        for n in range(BITS_PER_KEY)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", expr("1L"), pos) for pos in bit_positions),
    )
    inverted_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bitwise_not(bit_or(mask)).alias("_unset")
    )
    joined = rows.join(broadcast(inverted_filter), word_index == col("_word"), "left")
    return joined.withColumn(
        "_probable", col("_unset").bitwiseAND(mask).eqNullSafe(0)
    ).drop("_word", "_unset")


def bloom_filter_rows(
    rows: DataFrame, keys_df: DataFrame, key: str, words: int = FILTER_WORDS
) -> DataFrame:
    """Keep the rows whose key may be in `keys_df`, without shuffling `rows`. Must be followed by an exact join.

    The filter has at most `words` rows. At tens of keys per word the false positive rate climbs, which increases
    shuffle volume but never drops a true match.
    """
    return (
        _with_bloom_filter_flag(rows, keys_df, key, words)
        .filter("_probable")
        .drop("_probable")
    )


def flag_bloom_matches(
    rows: DataFrame, keys_df: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Flag the rows that `bloom_filter_rows` would keep. False guarantees that the key is not in `keys_df`."""
    return _with_bloom_filter_flag(rows, keys_df, key, FILTER_WORDS).withColumnRenamed(
        "_probable", output_col
    )


def bloom_anti_join(
    rows: DataFrame, excluded_df: DataFrame, key: str, words: int = FILTER_WORDS
) -> DataFrame:
    """Return rows whose key is not in `excluded_df`. Reads both inputs twice to shuffle only the Bloom filter hits."""
    flagged = _with_bloom_filter_flag(rows, excluded_df, key, words)
    false_positives = flagged.filter("_probable").join(excluded_df, key, "left_anti")
    return (
        flagged.filter("NOT _probable").unionByName(false_positives).drop("_probable")
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order: Sequence[str],
    order_bits: int = 64,
) -> DataFrame:
    """Add `output_col`, the sum of `value` over the preceding rows with the same key. Reads `df` twice.

    The first `order` column must be an integer uniformly distributed over `order_bits` bits, such as a hash. Its high
    bits split each key into a few ranges per shuffle partition. Each range computes a local prefix sum and is offset
    by the total of the preceding ranges, so no task has to sort all rows of a key.
    """
    range_bits = (2 * get_shuffle_partitions(df.sparkSession)).bit_length()
    bucketed = df.withColumns(
        {
            "_range": shiftright(order[0], max(order_bits - range_bits, 0)),
            "_value": value,
        }
    )

    def exclusive_sum(partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("_value").over(window) - col("_value")

    range_keys = [*keys, "_range"]
    totals = bucketed.groupBy(*range_keys).agg(F.sum("_value").alias("_value"))
    with_offsets = bucketed.join(
        totals.select(*range_keys, exclusive_sum(keys, ["_range"]).alias("_shift")),
        range_keys,
    )
    return with_offsets.withColumn(
        output_col, col("_shift") + exclusive_sum(range_keys, order)
    ).drop("_range", "_value", "_shift")
