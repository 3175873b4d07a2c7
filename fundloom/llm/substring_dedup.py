"""Exact substring deduplication across documents using suffix arrays.

A *window* is a substring of the minimum duplicate length. Its *anchor* is its minimizer: the short
substring with the smallest hash. Equal windows have equal anchors, so the corpus suffixes can be
sharded by anchor and each shard's suffix array built independently:

1. Compute each anchor's document frequency. An anchor found in only one document cannot start a duplicate.
2. Send consecutive windows with the same shared anchor to its shard as one *piece* of text. To avoid
   skew, windows with a hot anchor are hash-partitioned across all shards by their full content.
3. Sort the suffixes of each shard's pieces bucket by bucket (`suffix_sort`), making equal windows
   adjacent. Occurrences outside the earliest document are sent back to their blocks as spans.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, left, length, lit, struct, when
from pyspark.sql.types import StructType

from fundloom.llm import arrays
from fundloom.llm.arrays import RaggedArray, Runs, concat_ranges
from fundloom.llm.blocks import (
    BLOCK_BYTES,
    DocumentBlocks,
    document_frequencies,
    group_into_lists,
    assign_shards,
    explode_lists,
)
from fundloom.llm.columns import columns_except
from fundloom.llm.suffix_sort import SuffixSorter

MIN_REPEAT_BYTES = 50

# Anchors with a higher document frequency are hot keys that would overload a single shard.
HOT_KEY_DOCUMENTS = 100_000

MAX_DOC_ID = np.iinfo(np.int64).max
PIECES_SCHEMA = "shard long, block long, doc_id array<long>, start array<int>, stop array<int>, piece array<binary>"
SPANS_SCHEMA = "block long, start array<int>, stop array<int>"
RESULT_SCHEMA = (
    "n_bytes long, removed array<struct<start: long, stop: long>>, kept binary"
)


def find_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    whole_characters: bool = False,
    block_bytes: int = BLOCK_BYTES,
    crowded_documents: int = HOT_KEY_DOCUMENTS,
) -> DataFrame:
    """Find all UTF-8 bytes covered by a `min_bytes` substring that also occurs under a smaller `doc_id`.

    Returns `docs` with `text` replaced by `n_bytes`, `removed` (maximal duplicate byte ranges,
    zero-based and end-exclusive) and `kept` (the remaining bytes), overwriting columns with those names.
    The result is exact. With `whole_characters`, ranges are expanded so that `kept` is valid UTF-8.

    Null text is treated as empty. Duplicates within a document or between rows with the same `doc_id`
    are retained, so duplicate rows get identical results. A null `doc_id` sorts last. Empty input
    produces empty output. Texts are never truncated. Each task holds one block and one shard;
    `block_bytes` and the hot-key threshold `crowded_documents` only affect partitioning.
    """
    if min_bytes < 8:
        raise ValueError("a repeat must be at least 8 bytes long")
    passthrough = struct(*columns_except(docs, "text", "n_bytes", "removed", "kept"))
    doc_id = coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))
    rows = docs.select(
        doc_id.alias("doc_id"), col("text").cast("binary"), passthrough.alias("carried")
    )
    blocks = DocumentBlocks(rows, block_bytes)

    shared_anchors = blocks.shared_keys(partial(_distinct_anchors, min_bytes))
    pieces = blocks.apply(
        partial(_shard_pieces, min_bytes, blocks.count, crowded_documents),
        shared_anchors,
        PIECES_SCHEMA,
    )
    spans = pieces.groupBy("shard").applyInArrow(
        lambda shard: _find_duplicate_spans(min_bytes, explode_lists(shard)),
        SPANS_SCHEMA,
    )
    schema = StructType([rows.schema["carried"], *StructType.fromDDL(RESULT_SCHEMA)])
    result = blocks.apply(partial(_remove_spans, whole_characters), spans, schema)
    return result.select("carried.*", "n_bytes", "removed", "kept")


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Remove the spans found by `find_duplicate_substrings`, aligned to character boundaries.

    Fully duplicated documents are dropped. Other columns and null or empty texts are unchanged.
    """
    row_template = struct(*columns_except(docs)).withField(
        "text", left(col("text"), lit(0))
    )
    deduplicated = find_duplicate_substrings(
        docs.select("doc_id", "text", row_template.alias("row")),
        min_bytes,
        whole_characters=True,
    )
    remaining = deduplicated.filter((length("kept") > 0) | (col("n_bytes") == 0))
    text = when(col("row.text").isNotNull(), col("kept").cast("string"))
    return remaining.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block so that byte offsets into its texts are independent of input row order."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _anchor_runs(window: int, texts: RaggedArray) -> Runs:
    anchor_length = max(8, 2 * window // 5)
    uint64_view = arrays.sliding_uint64(texts.values)

    def hash_anchors(start: int, stop: int) -> np.ndarray:
        mixed = arrays.mix64(uint64_view[start : stop + anchor_length - 8].copy())
        return arrays.combine(
            mixed[offset:][: stop - start]
            for offset in [*range(0, anchor_length - 8, 8), anchor_length - 8]
        )

    return arrays.winnow(hash_anchors, texts.offsets, anchor_length, window)


def _distinct_anchors(window: int, block: pa.Table) -> np.ndarray:
    runs = _anchor_runs(window, arrays.to_utf8_bytes(block["text"]))
    anchors_by_doc = RaggedArray(
        runs.fingerprint, np.searchsorted(runs.owner, np.arange(block.num_rows + 1))
    )
    return arrays.unique_per_sequence(anchors_by_doc).values


def _shard_pieces(
    window: int, shards: int, crowded_documents: int, block: pa.Table, shared: pa.Table
) -> pa.Table:
    """Route each piece with a shared anchor to its shard, using the block's earliest document containing it.

    Later copies in the block are known duplicates. They are sent as spans without text to the shard
    matching the block ID, so even a passage found in a third of the corpus causes no shard skew.
    """
    block = _sort_block(block)
    texts = arrays.to_utf8_bytes(block["text"])
    block_id = block["block"][0]
    runs = _anchor_runs(window, texts)
    doc_freqs = document_frequencies(runs.fingerprint, shared, shards)
    doc_ids = block["doc_id"].to_numpy()

    def split_duplicates(candidates: Runs) -> tuple[Runs, Runs]:
        pieces = arrays.extract_slices(
            texts.values, candidates.start, candidates.windows + window - 1
        )
        _, inverse, min_doc_ids = _deduplicate_pieces(pieces, doc_ids[candidates.owner])
        is_first = min_doc_ids[inverse] == doc_ids[candidates.owner]
        return candidates.only(is_first), candidates.only(~is_first)

    first_runs, duplicate_runs = split_duplicates(runs.only(doc_freqs > 1))
    is_hot_key = (
        document_frequencies(first_runs.fingerprint, shared, shards) > crowded_documents
    )
    first_windows, duplicate_windows = split_duplicates(
        _split_runs_into_windows(window, texts, first_runs.only(is_hot_key))
    )
    runs_to_check = Runs.joined([first_runs.only(~is_hot_key), first_windows])

    output_runs = Runs.joined([runs_to_check, duplicate_runs, duplicate_windows])
    lengths = output_runs.windows + window - 1
    has_text = np.arange(len(output_runs.start)) < len(runs_to_check.start)
    columns = {
        "doc_id": doc_ids[output_runs.owner],
        "start": output_runs.start.astype(np.int32),
        "stop": (output_runs.start + lengths).astype(np.int32),
        "piece": pc.if_else(
            has_text,
            arrays.extract_slices(texts.values, output_runs.start, lengths * has_text),
            None,
        ),
    }
    return group_into_lists(
        "shard",
        np.where(
            has_text, assign_shards(output_runs.fingerprint, shards), block_id.as_py()
        ),
        columns,
        block=block_id,
    )


def _split_runs_into_windows(window: int, texts: RaggedArray, runs: Runs) -> Runs:
    """Split runs into single-window runs, each fingerprinted by a hash of its full content."""
    starts = concat_ranges(runs.start, runs.windows)
    fingerprints = arrays.hash_slices(
        texts.values, starts, np.full_like(starts, window)
    )
    return Runs(
        np.repeat(runs.owner, runs.windows), starts, np.ones_like(starts), fingerprints
    )


def _deduplicate_pieces(
    pieces: pa.Array, doc_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct pieces, the inverse indices and the minimum document ID per distinct piece."""
    encoded = pieces.dictionary_encode()
    inverse = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), MAX_DOC_ID)
    np.minimum.at(min_doc_ids, inverse, doc_ids)
    return encoded.dictionary, inverse, min_doc_ids


def _find_duplicate_spans(window: int, shard: pa.Table) -> pa.Table:
    """Return the spans of this shard's windows that also occur in an earlier document, grouped by block."""
    has_text = shard["piece"].is_valid().to_numpy()
    doc_ids = shard["doc_id"].to_numpy()[has_text]
    pieces, inverse, min_doc_ids = _deduplicate_pieces(
        shard["piece"].drop_null().combine_chunks(), doc_ids
    )
    text = arrays.to_utf8_bytes(pieces)
    window_counts = text.lengths - window + 1

    min_doc_id_at = np.repeat(min_doc_ids, text.lengths)
    sorter = SuffixSorter(text.values)
    for bucket in sorter.buckets(concat_ranges(text.offsets[:-1], window_counts)):
        is_group_start = np.append(True, ~sorter.agree(bucket[:-1], bucket[1:], window))
        min_doc_id_at[bucket] = np.minimum.reduceat(
            min_doc_id_at[bucket], np.flatnonzero(is_group_start)
        )[np.cumsum(is_group_start) - 1]
    is_duplicate = min_doc_id_at[
        concat_ranges(text.offsets[inverse], window_counts[inverse])
    ] < np.repeat(doc_ids, window_counts[inverse])

    starts, stops = (
        shard["block"].to_numpy() << 32 | shard[bound].to_numpy()
        for bound in ("start", "stop")
    )
    duplicate_starts = concat_ranges(starts[has_text], window_counts[inverse])[
        is_duplicate
    ]
    # Merge on inclusive ends, since adjacent spans may belong to different documents.
    starts, inclusive_ends = _merge_spans(
        np.append(starts[~has_text], duplicate_starts),
        np.append(stops[~has_text], duplicate_starts + window) - 1,
    )
    return group_into_lists(
        "block",
        starts >> 32,
        {
            "start": starts.astype(np.int32),
            "stop": (inclusive_ends + 1).astype(np.int32),
        },
    )


def _merge_spans(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge spans that overlap or share an endpoint, and return them in sorted order."""
    starts, stops = np.sort(starts), np.sort(stops)
    gaps = np.flatnonzero(starts[1:] > stops[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(stops[gaps], stops[-1:])


def _remove_spans(whole_characters: bool, block: pa.Table, spans: pa.Table) -> pa.Table:
    block = _sort_block(block)
    data, offsets = texts = arrays.to_utf8_bytes(block["text"])
    starts, stops = (
        spans[bound].to_numpy().astype(np.int64) for bound in ("start", "stop")
    )
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    if whole_characters:
        is_continuation_byte = np.append(data >> 6 == 0b10, False)
        is_continuation_byte[offsets] = False
        for _ in range(3):
            starts = starts - is_continuation_byte[starts]
            stops = stops + is_continuation_byte[stops]

    # Pack the row index into the high bits to avoid merging spans across adjacent texts.
    starts, stops = _merge_spans(row_indices << 32 | starts, row_indices << 32 | stops)
    row_indices = starts >> 32
    starts = starts & 0xFFFFFFFF
    stops = stops & 0xFFFFFFFF
    span_offsets = np.searchsorted(row_indices, np.arange(block.num_rows + 1))
    removed = pa.StructArray.from_arrays(
        [starts - offsets[row_indices], stops - offsets[row_indices]], ["start", "stop"]
    )

    kept_offsets = offsets - arrays.lengths_to_offsets(stops - starts)[span_offsets]
    kept_data = np.delete(data, concat_ranges(starts, stops - starts))
    return pa.table(
        {
            "carried": block["carried"],
            "n_bytes": texts.lengths,
            "removed": pa.ListArray.from_arrays(span_offsets.astype(np.int32), removed),
            "kept": arrays.to_binary_array(RaggedArray(kept_data, kept_offsets)),
        }
    )
