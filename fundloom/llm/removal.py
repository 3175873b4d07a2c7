"""Document removal by ID that avoids shuffling the text of most retained documents.

The excluded IDs are hashed into a fixed-size, single-hash Bloom filter. Rows that miss the filter
skip the shuffle, and only possible matches go through an exact anti join. A more saturated filter
sends more false positives through the join but never changes the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    col,
    collect_list,
    conv,
    getbit,
    lit,
    map_from_entries,
    pmod,
    shiftright,
    shiftrightunsigned,
    struct,
    substring,
    xxhash64,
)

from fundloom.llm.staging import materialize

# Number of Spark bitmaps in the filter (4 MB total). Most rows skip the join for up to 20 million excluded IDs.
FILTER_BITMAPS = 1024
BITMAP_BITS = 32_768


def exclude_ids(
    docs: DataFrame, excluded_ids: DataFrame, filter_bitmaps: int = FILTER_BITMAPS
) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is not in `excluded_ids`, unchanged.

    ID matching is null-safe, duplicate rows are kept or dropped together, and either input may be empty.
    """
    doc_id = col("doc_id").cast("long")
    ids = materialize(excluded_ids.select(doc_id.alias("unwanted")).distinct())
    maybe_excluded = _might_contain(doc_id, ids, filter_bitmaps)
    false_positives = docs.filter(maybe_excluded).join(
        ids, doc_id.eqNullSafe(ids["unwanted"]), "anti"
    )
    return docs.filter(~maybe_excluded).union(false_positives)


def _might_contain(doc_id: Column, ids: DataFrame, n_bitmaps: int) -> Column:
    def get_bit_position(key: Column) -> tuple[Column, Column]:
        return shiftrightunsigned(xxhash64(key), 32) % n_bitmaps, pmod(
            xxhash64(key), lit(BITMAP_BITS)
        )

    bitmap_index, bit_index = get_bit_position(col("unwanted"))
    bitmaps = ids.groupBy(bitmap_index.alias("number")).agg(
        bitmap_construct_agg(bit_index).alias("bitmap")
    )
    bloom_filter = bitmaps.agg(
        map_from_entries(collect_list(struct("number", "bitmap")))
    ).scalar()

    bitmap_index, bit_index = get_bit_position(doc_id)
    byte = substring(bloom_filter[bitmap_index], shiftright(bit_index, 3) + 1, 1)
    return getbit(conv(F.hex(byte), 16, 10).cast("int"), bit_index % 8).eqNullSafe(1)
