"""Near-duplicate clustering with an exact Jaccard similarity join on word shingles.

Shingles are sorted by ascending document frequency. Two similar documents must share one of their
rarest shingles, the *prefix* (Xiao et al., "Efficient similarity joins for near duplicate
detection", 2008), so documents with no shared prefix shingle are filtered out. The remaining
candidates are assigned to *tiles* of bounded size, and a signature tree finds the similar pairs in
each tile. Clustering runs in two passes:

1. Bucket documents by two MinHash values. This merges nearly all duplicates in linear time,
   regardless of cluster size.
2. For each prefix shingle that still spans multiple groups, compare all of its documents, skipping
   pairs within the largest group. This pass guarantees that there are no false negatives.
"""

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from fundloom.llm import arrays
from fundloom.llm.arrays import RaggedArray
from fundloom.llm.blocks import BLOCK_BYTES, DocumentBlocks, document_frequencies
from fundloom.llm.removal import exclude_ids
from fundloom.llm.signature_tree import Link, Member, SignatureTree
from fundloom.llm.staging import materialize
from fundloom.operators.components import connected_components
from fundloom.operators.joins import skew_safe_join
from fundloom.sources.scratch import ScratchDir

SHINGLE_WORDS = 5
THRESHOLD = 0.75
WHITE_SPACE = b" \t\n\v\f\r"

# A tile consists of one or two chunks. Target shingles per chunk, and max/min documents per chunk.
CHUNK_SHINGLES = 500_000
CHUNK_DOCUMENTS = 512
MIN_CHUNK_DOCUMENTS = 8

# Document roles in the second pass. Only ANY_PARTNER documents need to be compared within their own role.
IN_LARGEST_GROUP, LARGER_PARTNER_ONLY, ANY_PARTNER = range(3)

PROFILES_SCHEMA = (
    "doc_id long, n_shingles long, shared array<long>, prefix array<long>, short_prefix long,"
    " min_hashes array<struct<shingle: long, documents: long>>"
)
LINKS_PER_BATCH = 10_000


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
    chunk_documents: int = CHUNK_DOCUMENTS,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (the minimum `doc_id` in its connected component).

    Each document is represented by its set of distinct shingles. Text is split on ASCII whitespace
    with A-Z lowercased; a text shorter than `shingle_words` yields one shingle. Two documents are
    connected if their Jaccard similarity is at least `threshold`. The result is exact, except that
    shingles are compared by 64-bit hash.

    Text that is null or has no words yields an empty set and no matches. Rows with the same `doc_id`
    keep their own shingle counts and share one component. A null `doc_id` has no matches and a null
    component. Other columns are ignored, text is never truncated, and empty input returns an empty
    DataFrame. `block_bytes` and `chunk_documents` affect only partitioning, not the result.
    """
    ratio = _to_fraction(threshold)
    with ScratchDir(docs.sparkSession) as scratch:
        profiles = materialize(
            _build_profiles(docs, shingle_words, ratio, block_bytes), scratch
        )
        candidates = _select_candidates(profiles, chunk_documents)

        def find_components(tiles: DataFrame) -> DataFrame:
            return connected_components(
                materialize(
                    _search_tiles(tiles, ratio, SignatureTree.links).drop("similarity"),
                    scratch,
                )
            )

        min_hash_components = find_components(_min_hash_tiles(candidates))
        prefix_components = find_components(
            _prefix_tiles(
                _relabel_groups(candidates, min_hash_components), profiles, scratch
            )
        )

        groups = materialize(
            _relabel_groups(
                _relabel_groups(
                    candidates.select("doc_id", "group").distinct(), min_hash_components
                ),
                prefix_components,
            ),
            scratch,
        )
        min_ids = skew_safe_join(
            groups, groups.groupBy("group").agg(F.min("doc_id").alias("least")), "group"
        )
        labelled = skew_safe_join(
            profiles.select("doc_id", "n_shingles"), min_ids.drop("group"), "doc_id"
        )
        return materialize(
            labelled.select(
                "doc_id",
                "n_shingles",
                coalesce("least", "doc_id").alias("component_id"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Deduplicate `docs`, keeping the minimum `doc_id` per `near_duplicate_groups` group and rows with a null ID."""
    groups = near_duplicate_groups(docs, shingle_words, threshold)
    return exclude_ids(docs, groups.filter(col("doc_id") != col("component_id")))


def similar_pairs(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    chunk_documents: int = CHUNK_DOCUMENTS,
) -> DataFrame:
    """Return similar pairs as (`doc_id`, `other_id`, `similarity`), with the smaller ID first.

    Matching follows `near_duplicate_groups`. Documents with identical shingle sets are paired only
    with the one that has the minimum ID, which represents them in all other pairs. Every match
    between distinct sets is returned, so n near duplicates produce up to n^2/2 rows. Use
    `near_duplicate_groups` for deduplication.
    """
    ratio = _to_fraction(threshold)
    with ScratchDir(docs.sparkSession) as scratch:
        profiles = materialize(
            _build_profiles(docs, shingle_words, ratio, BLOCK_BYTES), scratch
        )
        content_hash = when(
            F.size("shared") == col("n_shingles"), xxhash64("shared")
        ).otherwise(xxhash64("doc_id"))
        candidates = _select_candidates(profiles, chunk_documents).withColumn(
            "content", content_hash
        )
        canonical_ids = materialize(
            candidates.groupBy("content").agg(F.min("doc_id").alias("first")), scratch
        )
        with_canonical = materialize(
            skew_safe_join(candidates.drop("shared"), canonical_ids, "content"), scratch
        )

        exact_pairs = with_canonical.filter(col("doc_id") != col("first")).select(
            "first", "doc_id", lit(1.0)
        )
        tiles = _prefix_tiles(
            with_canonical.filter(col("doc_id") == col("first")), profiles, scratch
        )
        pairs = (
            _search_tiles(tiles, ratio, SignatureTree.pairs)
            .union(exact_pairs)
            .toDF("doc_id", "other_id", "similarity")
        )
        return materialize(
            pairs.groupBy("doc_id", "other_id").agg(
                F.max("similarity").alias("similarity")
            )
        )


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _build_profiles(
    docs: DataFrame, shingle_words: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs a word")
    blocks = DocumentBlocks(
        docs.select(col("doc_id").cast("long"), col("text").cast("binary")), block_bytes
    )
    shared = blocks.shared_keys(
        lambda block: _shingle_sets(shingle_words, block).values
    )
    return blocks.apply(
        partial(_profile_block, shingle_words, threshold, blocks.count),
        shared,
        PROFILES_SCHEMA,
    )


def _select_candidates(profiles: DataFrame, chunk_documents: int) -> DataFrame:
    """Select candidate documents, adding a singleton `group` and the fraction of a chunk that each occupies."""
    chunk_share = greatest(col("n_shingles") / CHUNK_SHINGLES, lit(1 / chunk_documents))
    return profiles.filter(
        col("doc_id").isNotNull() & col("prefix").isNotNull()
    ).withColumns(
        {
            "group": col("doc_id"),
            "chunk_share": least(chunk_share, lit(1 / MIN_CHUNK_DOCUMENTS)),
        }
    )


def _shingle_sets(shingle_words: int, block: pa.Table) -> RaggedArray:
    words = arrays.tokenize_lowercase(
        arrays.to_utf8_bytes(block["text"]), WHITE_SPACE
    ).hashes
    # Zero-pad short texts to the length of one shingle.
    pad_lengths = np.where(
        words.lengths > 0, np.maximum(shingle_words - words.lengths, 0), 0
    )
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
    counts = np.maximum(words.lengths + pad_lengths - shingle_words + 1, 0)
    starts = arrays.concat_ranges(
        arrays.lengths_to_offsets(words.lengths + pad_lengths)[:-1], counts
    )
    shingles = arrays.mix64(
        arrays.combine(padded[offset:][starts] for offset in range(shingle_words))
    )
    return arrays.unique_per_sequence(
        RaggedArray(shingles, arrays.lengths_to_offsets(counts))
    )


def _profile_block(
    words: int, threshold: Fraction, shards: int, block: pa.Table, counted: pa.Table
) -> pa.Table:
    """Compute each document's shingle count and, for candidates, the shingles shared with other documents.

    The smaller document in a similar pair must share one of its first `short_prefix` prefix shingles.
    Shingles unique to a document sort first, so they count toward both prefixes but are not stored.
    """
    shingle_sets = _shingle_sets(words, block)
    doc_freqs = document_frequencies(shingle_sets.values, counted, shards)
    shared_indices = np.flatnonzero(doc_freqs > 1)
    shingles, doc_freqs, offsets = (
        shingle_sets.values[shared_indices],
        doc_freqs[shared_indices],
        np.searchsorted(shared_indices, shingle_sets.offsets),
    )
    numerator, denominator = threshold.as_integer_ratio()
    prefix_lengths = (
        np.diff(offsets) + 1 - _ceil_div(numerator * shingle_sets.lengths, denominator)
    )
    short_prefix_lengths = (
        np.diff(offsets)
        + 1
        - _ceil_div(2 * numerator * shingle_sets.lengths, numerator + denominator)
    )

    shared, prefixes, min_hashes = ([None] * block.num_rows for _ in range(3))
    for row in np.flatnonzero((prefix_lengths > 0) & (shingle_sets.lengths > 0)):
        row_shingles, row_freqs = (
            values[offsets[row] : offsets[row + 1]] for values in (shingles, doc_freqs)
        )
        shared[row] = row_shingles.view(np.int64)
        prefixes[row] = shared[row][
            np.argsort(row_freqs, kind="stable")[: prefix_lengths[row]]
        ]
        min_hashes[row] = [(shared[row][i], row_freqs[i]) for i in (0, -1)]
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_shingles": shingle_sets.lengths,
            "shared": pa.array(shared, pa.list_(pa.int64())),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "short_prefix": short_prefix_lengths,
            "min_hashes": pa.array(
                min_hashes,
                pa.list_(pa.struct({"shingle": pa.int64(), "documents": pa.int64()})),
            ),
        }
    )


def _ceil_div(numerators: np.ndarray, denominator: int) -> np.ndarray:
    return -(-numerators // denominator)


def _min_hash_tiles(candidates: DataFrame) -> DataFrame:
    """Assign each document to two tiles, keyed by its minimum and maximum shared shingle hashes.

    Frequent shingles are salted across many tiles. The two keys are salted independently, so the
    tiles of a large duplicate cluster overlap and the cluster stays connected.
    """
    keyed = candidates.select("*", inline("min_hashes"))
    chunk = _assign_chunk(col("documents") * col("chunk_share"), "doc_id", "shingle")
    return keyed.withColumn("tile", xxhash64("shingle", chunk))


def _prefix_tiles(
    candidates: DataFrame, profiles: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Build tiles covering all document pairs that share a prefix shingle and may be in different groups.

    Shingles with the same largest group are combined into one *pool*, which limits redundant
    comparisons between documents that share many shingles.
    """
    shingle_sets = profiles.select("doc_id", "n_shingles", "shared").dropna()
    postings = candidates.select("*", posexplode("prefix").alias("place", "shingle"))
    postings = postings.withColumn("early", col("place") < col("short_prefix"))
    by_group = postings.groupBy("shingle", "group").agg(
        count("*").alias("size"), F.max("early").alias("early")
    )
    pools = (
        by_group.groupBy("shingle")
        .agg(
            F.max(struct("size", "group"))["group"].alias("pool"),
            ((count("*") > 1) & F.max("early")).alias("undecided"),
        )
        .filter("undecided")
    )
    role = (
        when(col("group") == col("pool"), IN_LARGEST_GROUP)
        .when(F.max("early"), ANY_PARTNER)
        .otherwise(LARGER_PARTNER_ONLY)
    )
    pooled = skew_safe_join(
        postings,
        materialize(pools.select("shingle", "pool"), scratch),
        "shingle",
        "inner",
    )
    members = pooled.groupBy("pool", "doc_id", "group").agg(
        role.alias("role"), F.max("chunk_share").alias("share")
    )
    tiles = _pair_chunks(materialize(members, scratch), scratch)
    return shingle_sets.join(tiles, "doc_id").withColumn("tile", explode("tiles"))


def _pair_chunks(members: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Split each (pool, role) into chunks and return, per member, the `tiles` that pair its chunk with others."""
    chunk_counts = members.groupBy("pool", "role").agg(
        ceil(F.sum("share")).alias("chunks")
    )
    pool_chunks = chunk_counts.groupBy("pool").agg(
        map_from_entries(collect_list(struct("role", "chunks"))).alias("chunks")
    )
    chunk_key = xxhash64(
        "role", _assign_chunk(col("chunks")[col("role")], "doc_id", "pool")
    )

    def build_role_tiles(entry: Column) -> Column:
        other_keys = transform(
            sequence(lit(0), entry["value"] - 1),
            lambda chunk: xxhash64(entry["key"], chunk),
        )
        return transform(
            other_keys,
            lambda other_key: xxhash64(
                "pool", least(chunk_key, other_key), greatest(chunk_key, other_key)
            ),
        )

    roles_to_compare = map_filter(
        "chunks", lambda role, _: (role != col("role")) | (role == ANY_PARTNER)
    )
    tiles = flatten(transform(map_entries(roles_to_compare), build_role_tiles))
    return skew_safe_join(members, materialize(pool_chunks, scratch), "pool").select(
        "doc_id", "group", tiles.alias("tiles")
    )


def _assign_chunk(n_chunks: Column, *keys: str) -> Column:
    """Hash `keys` to a deterministic chunk index in [0, ceil(`n_chunks`))."""
    return pmod(xxhash64(*keys), ceil(n_chunks))


def _search_tiles(
    members: DataFrame,
    threshold: Fraction,
    find_links: Callable[[SignatureTree], Iterator[Link]],
) -> DataFrame:
    """Build a signature tree for each `tile` and return the links produced by `find_links`."""

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = (
            [member for _, member in rows]
            for _, rows in groupby(_iter_tile_members(batches), itemgetter(0))
        )
        links = chain.from_iterable(
            find_links(SignatureTree(tile, threshold))
            for tile in tiles
            if len(tile) > 1
        )
        while link_batch := list(islice(links, LINKS_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*link_batch, strict=True)],
                list(Link._fields),
            )

    by_tile = (
        members.select("tile", "group", "n_shingles", "shared")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return by_tile.mapInArrow(
        search_partition, "group long, other long, similarity double"
    )


def _iter_tile_members(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Member]]:
    for batch in batches:
        shingles = batch["shared"].values.to_numpy()
        offsets = batch["shared"].offsets.to_pylist()
        rows = zip(
            *(batch[name].to_pylist() for name in ("tile", "group", "n_shingles")),
            strict=True,
        )
        for row, (tile, group, size) in enumerate(rows):
            yield tile, Member(group, size, shingles[offsets[row] : offsets[row + 1]])


def _relabel_groups(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = skew_safe_join(df, components.toDF("group", "leader"), "group")
    return joined.withColumn("group", coalesce("leader", "group")).drop("leader")
