"""Partition a corpus into blocks of a few megabytes and shuffle their keys as arrays instead of individual rows.

Deduplication generates roughly one key per word. As Spark rows, these would be several times larger
than the text, so each block emits one row of arrays per *shard* of the key space. Keys are also
pre-aggregated within each block, so a shard receives even a hot key only once per block.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from fundloom.llm.arrays import run_starts

BLOCK_BYTES = 4 << 20

# Per-row overhead, so that empty documents also count toward the block size.
ROW_BYTES = 64


class DocumentBlocks:
    """Rows with `doc_id` and `text`, hash-partitioned by `block` into groups of about `block_bytes`.

    Block assignment depends only on row content, so it is stable across task retries. Duplicate texts
    are spread across blocks. All uses within one query plan reuse a single shuffle of the texts.
    """

    def __init__(self, rows: DataFrame, block_bytes: int = BLOCK_BYTES):
        row_size = coalesce(octet_length("text"), lit(0)).cast("long") + ROW_BYTES
        total_bytes = rows.agg(F.sum(row_size)).first()[0] or 0
        self.count = max(
            total_bytes // block_bytes + 1,
            2 * rows.sparkSession.sparkContext.defaultParallelism,
        )
        block_id = pmod(xxhash64("doc_id", "text"), lit(self.count))
        self.rows = rows.withColumn("block", block_id).repartition("block")

    def shared_keys(self, extract_keys: Callable[[pa.Table], np.ndarray]) -> DataFrame:
        """Find each block's keys that occur in multiple documents of the corpus; see `document_frequencies`.

        `extract_keys` returns the distinct 64-bit keys of each document in a block.
        """
        num_shards = self.count

        def count_in_block(block: pa.Table) -> pa.Table:
            encoded_keys, counts = np.unique(
                _encode_shard_keys(extract_keys(block), num_shards), return_counts=True
            )
            count_columns = {
                "tag": encoded_keys.astype(np.int32),
                "documents": counts.astype(np.int32),
            }
            return group_into_lists(
                "shard", encoded_keys >> 32, count_columns, block=block["block"][0]
            )

        counts_ddl = "tag array<int>, documents array<int>"
        block_counts_df = self.rows.groupBy("block").applyInArrow(
            count_in_block, f"shard long, block long, {counts_ddl}"
        )
        return block_counts_df.groupBy("shard").applyInArrow(
            _count_in_shard, f"block long, shard long, {counts_ddl}"
        )

    def apply(
        self,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        packed_df: DataFrame,
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup with `packed_df` by `block` and call `func` with each block's documents and exploded lists."""
        cogrouped = self.rows.groupBy("block").cogroup(packed_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, packed: func(block, explode_lists(packed)), schema
        )


def document_frequencies(
    keys: np.ndarray, shared_keys: pa.Table, num_shards: int
) -> np.ndarray:
    """Look up each key's document frequency in the block's output from `DocumentBlocks.shared_keys`.

    Keys are encoded as a shard ID plus a 32-bit tag, so a rare collision can overestimate a count.
    Counts are never underestimated, and a key has the same count in every block.
    """
    lookup_keys = shared_keys["shard"].to_numpy() << 32 | shared_keys[
        "tag"
    ].to_numpy().view(np.uint32)
    indices = pc.index_in(
        pa.array(_encode_shard_keys(keys, num_shards)), pa.array(lookup_keys)
    )
    return shared_keys["documents"].take(indices).fill_null(1).to_numpy()


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard ID of each 64-bit key."""
    return (keys >> 32).astype(np.int64) * num_shards >> 32


def group_into_lists(
    key_column: str,
    group_keys: np.ndarray,
    columns: dict[str, np.ndarray | pa.Array],
    **constants: pa.Scalar,
) -> pa.Table:
    """Group by `group_keys`, storing the key in `key_column` and collecting each column's values into a list."""
    order = np.argsort(group_keys, kind="stable")
    starts = run_starts(group_keys[order])
    offsets = np.append(starts, len(order)).astype(np.int32)
    return pa.table(
        {
            key_column: group_keys[order[starts]],
            **{
                name: pa.repeat(value, len(starts)) for name, value in constants.items()
            },
            **{
                name: pa.ListArray.from_arrays(offsets, pc.take(values, order))
                for name, values in columns.items()
            },
        }
    )


def explode_lists(packed: pa.Table) -> pa.Table:
    """Explode list columns into one row per element; the inverse of `group_into_lists`."""
    list_columns = [
        field.name for field in packed.schema if pa.types.is_list(field.type)
    ]
    parent_indices = np.repeat(
        np.arange(packed.num_rows),
        pc.list_value_length(packed[list_columns[0]]).to_numpy(),
    )
    columns = zip(packed.column_names, packed.columns, strict=True)
    return pa.table(
        {
            name: (
                pc.list_flatten(column)
                if name in list_columns
                else column.take(parent_indices)
            )
            for name, column in columns
        }
    )


def _encode_shard_keys(keys: np.ndarray, num_shards: int) -> np.ndarray:
    return assign_shards(keys, num_shards) << 32 | keys.astype(np.uint32)


def _count_in_shard(packed: pa.Table) -> pa.Table:
    rows = explode_lists(packed)
    tags = rows["tag"].to_numpy()
    tag_ids = pa.array(tags).dictionary_encode().indices.to_numpy()
    totals = (
        np.bincount(tag_ids, rows["documents"].to_numpy())
        .clip(max=np.iinfo(np.int32).max)
        .astype(np.int32)[tag_ids]
    )
    is_shared = totals > 1
    count_columns = {"tag": tags[is_shared], "documents": totals[is_shared]}
    return group_into_lists(
        "block",
        rows["block"].to_numpy()[is_shared],
        count_columns,
        shard=packed["shard"][0],
    )
