"""A Bloom filter that prunes most rows of a large table before a shuffle join with a batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    flatten,
    floor,
    get,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

# Up to this many keys, Spark broadcasts automatically, so there is no shuffle to reduce.
FEW_KEYS = 5_000

# Each key sets a few bits in one 64-bit word, giving a false positive rate of about 1 in 200.
BITS_PER_KEY = 4
KEYS_PER_WORD = 4

# The filter is capped at 32 MB. Beyond 16 million keys, the false positive rate increases.
MAX_WORDS = 1 << 22
WORDS_PER_PAGE = 1 << 12


def bloom_filter_condition(keys_df: DataFrame, count: int | None = None) -> Column:
    """Build a non-null predicate for membership in `keys_df`, with false positives but no false negatives.

    The filtered rows must have the columns of `keys_df`. Matching is null-safe. Follow it with an exact join.
    If `count` is omitted, `keys_df` is counted eagerly and scanned again later, so it should be cheap to read.
    """
    count = keys_df.count() if count is None else count
    if count <= FEW_KEYS:
        return lit(True)
    size = min(count // KEYS_PER_WORD + 1, MAX_WORDS)
    word_index, mask = _word_index_and_mask(keys_df, size)
    zero_words_df = keys_df.sparkSession.range(size).select(
        col("id").cast("int"), lit(0)
    )
    masks_df = keys_df.select(word_index.alias("word"), mask.alias("bits")).union(
        zero_words_df
    )
    words_df = (
        masks_df.withColumn("page", floor(col("word") / WORDS_PER_PAGE))
        .repartition("page")
        .groupBy("page", "word")
        .agg(bit_or("bits").alias("bits"))
    )
    pages_df = words_df.groupBy("page").agg(_collect_sorted_bits("word").alias("bits"))
    return (
        get(
            pages_df.agg(flatten(_collect_sorted_bits("page"))).scalar(), word_index
        ).bitwiseAND(mask)
        == mask
    )


def _word_index_and_mask(keys_df: DataFrame, size: int) -> tuple[Column, Column]:
    """Return a key's word index and bitmask in a filter of `size` words."""
    key_hash = xxhash64(*(col(name).try_cast(dtype) for name, dtype in keys_df.dtypes))
    mask = lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        bit_index = shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    return (shiftrightunsigned(key_hash, 32) % size).cast("int"), mask


def _collect_sorted_bits(position: str) -> Column:
    return sort_array(collect_list(struct(position, "bits")))["bits"]
