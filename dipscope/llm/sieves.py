"""Per-group Bloom filters, stored as arrays of longs so Spark built-in functions can query them."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Filter bits per word. The higher bits store the word's index, so sorting puts words in order.
_WORD_BITS = 46
_MAX_WORDS = 1 << 63 - _WORD_BITS

# These values give a false positive rate of about 5%.
_WORD_HASHES = 6
_HASH_BITS = 3


def bloom_filter_size(num_items: Column) -> Column:
    """Return the Bloom filter length, in words, for the given number of items."""
    return F.least(F.ceil(num_items / _WORD_HASHES), F.lit(_MAX_WORDS)).cast("int")


def build_bloom_filters(df: DataFrame, group_col: str) -> DataFrame:
    """Build a Bloom filter (``sieve``) of length ``words`` over each group's 64-bit ``hash``."""
    hash_value = F.col("hash")
    num_words = F.col("words")

    def make_empty_word(index: Column) -> Column:
        return F.shiftleft(index.cast("bigint"), _WORD_BITS)

    unused = F.array_except(F.sequence(F.lit(0), num_words - 1), F.collect_list("word"))
    bloom_filter = F.sort_array(
        F.concat(F.collect_list("bits"), F.transform(unused, make_empty_word))
    )
    return (
        df.groupBy(
            group_col, num_words, _word_index(hash_value, num_words).alias("word")
        )
        .agg(F.bit_or(_bit_mask(hash_value)).alias("bits"))
        .withColumn("bits", make_empty_word(F.col("word")).bitwiseOR(F.col("bits")))
        .groupBy(group_col, num_words)
        .agg(bloom_filter.alias("sieve"))
        .drop("words")
    )


def might_contain(bloom_filter: Column, hash_value: Column) -> Column:
    """Test a hash for membership. False positives are possible, but false negatives are not."""
    return (
        F.bitwise_not(
            bloom_filter[_word_index(hash_value, F.size(bloom_filter))]
        ).bitwiseAND(_bit_mask(hash_value))
        == 0
    )


def _word_index(hash_value: Column, num_words: Column) -> Column:
    return F.shiftrightunsigned(hash_value, 33).cast("int") % num_words


def _bit_mask(hash_value: Column) -> Column:
    """Build a hash's bit mask using modulo, since Spark checks each multiplication for overflow."""
    chunks = [
        F.shiftright(hash_value, 10 * n).bitwiseAND(1023).cast("int")
        for n in range(_HASH_BITS)
    ]
    one = F.lit(1).cast("bigint")
    bits = [F.call_function("shiftleft", one, chunk % _WORD_BITS) for chunk in chunks]
    return reduce(Column.bitwiseOR, bits)
