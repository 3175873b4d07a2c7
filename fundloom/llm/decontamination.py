"""Detect benchmark contamination in training documents using winnowing fingerprints.

Documents and benchmark items keep only the minimum k-gram hash of each window of words, so any shared
window yields a shared fingerprint. The two sides are joined on fingerprint, and each candidate is
expanded to the windows that selected it. These are compared as text, so there are no false positives
or false negatives.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bit_or,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
)

from fundloom.llm import arrays
from fundloom.llm.arrays import Runs, TokenizedTexts
from fundloom.llm.removal import exclude_ids
from fundloom.llm.staging import materialize
from fundloom.operators.joins import skew_safe_join

WINDOW_WORDS = 10

# After A-Z is lowercased, every non-alphanumeric ASCII byte is a word separator.
SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

# Size of the Bloom filter that prunes most fingerprints before the join. Fixed at 2 MB regardless of benchmark size.
FILTER_BITS = 1 << 24

PASSAGES = "passages array<struct<fingerprint: long, window: long, first: long, words: array<binary>>>"


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Report the overlap between each row of `docs` and the items (`item_id`, `text`) in `benchmark`.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter.
    Returns `doc_id`, `n_words`, `matches` (zero-based word ranges that match a window), `n_hit`
    (the number of words they cover), `item_ids` (sorted as strings) and `contaminated`.

    Null texts have no words, and items without words have no windows. Duplicate items count once.
    Items with a null id still match but are omitted from `item_ids`. Each row of `docs` is checked
    independently on its full text, even if its id is null or duplicated. Other columns are ignored.
    An empty benchmark flags nothing, and empty `docs` returns an empty DataFrame.
    """
    if window_words < 1:
        raise ValueError("a window needs a word")
    item_passages = materialize(_item_passages(benchmark, window_words))
    doc_passages = materialize(
        _document_passages(docs, item_passages).withColumn(
            "row", monotonically_increasing_id()
        )
    )

    candidates = skew_safe_join(
        doc_passages.select("row", inline("passages")),
        item_passages.select("fingerprint"),
        "fingerprint",
        "semi",
    )
    item_windows = (
        _explode_windows(item_passages, "item_id")
        .select("fingerprint", "phrase", "item_id")
        .distinct()
    )
    matches_by_row = (
        skew_safe_join(
            _explode_windows(candidates, "row"),
            item_windows,
            ["fingerprint", "phrase"],
            "inner",
        )
        .groupBy("row")
        .agg(
            sort_array(collect_set(struct("start", "stop"))).alias("matches"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    reports = doc_passages.drop("passages").join(matches_by_row, "row", "left")
    reports = reports.withColumns(
        {name: coalesce(name, array()) for name in ("matches", "item_ids")}
    )
    coverage = aggregate(
        "matches",
        struct(lit(0).cast("long").alias("words"), lit(0).cast("long").alias("reach")),
        lambda acc, match: struct(
            (
                acc.words
                + greatest(match.stop - greatest(match.start, acc.reach), lit(0))
            ).alias("words"),
            greatest(match.stop, acc.reach).alias("reach"),
        ),
    )
    contaminated = (size("matches") > 0).alias("contaminated")
    return reports.select(
        "doc_id",
        "n_words",
        "matches",
        coverage.words.alias("n_hit"),
        "item_ids",
        contaminated,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows of `docs` whose id `find_overlaps` flags as contaminated. Null ids are treated as one id."""
    return exclude_ids(
        docs, find_overlaps(docs, benchmark, window_words).filter("contaminated")
    )


def _item_passages(benchmark: DataFrame, window_words: int) -> DataFrame:
    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            words = arrays.tokenize_lowercase(
                arrays.to_utf8_bytes(batch["text"]), SEPARATORS
            )
            window_sizes = np.minimum(words.hashes.lengths, window_words)
            runs_by_window = {
                window: _winnow(words, window)
                for window in np.unique(window_sizes[window_sizes > 0]).tolist()
            }
            selected_runs = {
                window: runs.only(window_sizes[runs.owner] == window)
                for window, runs in runs_by_window.items()
            }
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "passages": _build_passages(words, selected_runs),
                }
            )

    texts = benchmark.select(col("item_id").cast("string"), col("text").cast("binary"))
    return texts.mapInArrow(fingerprint_batches, f"item_id string, {PASSAGES}").select(
        "item_id", inline("passages")
    )


def _document_passages(docs: DataFrame, item_passages: DataFrame) -> DataFrame:
    """Return each document's word count and the passages whose fingerprint passes the benchmark's Bloom filter."""
    window_sizes = [
        row.window for row in item_passages.select("window").distinct().collect()
    ]
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_passages)
    )

    def might_contain(fingerprints: np.ndarray) -> np.ndarray:
        return (
            bloom_filter.value[fingerprints % FILTER_BITS // 64] >> fingerprints % 64
            & 1
            == 1
        )

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            words = arrays.tokenize_lowercase(
                arrays.to_utf8_bytes(batch["text"]), SEPARATORS
            )
            runs_by_window = {window: _winnow(words, window) for window in window_sizes}
            candidate_runs = {
                window: runs.only(might_contain(runs.fingerprint))
                for window, runs in runs_by_window.items()
            }
            columns = {
                "n_words": words.hashes.lengths,
                "passages": _build_passages(words, candidate_runs),
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    texts = docs.select(col("doc_id").cast("long"), col("text").cast("binary"))
    return texts.mapInArrow(
        fingerprint_batches, f"doc_id long, n_words long, {PASSAGES}"
    )


def _build_bloom_filter(item_passages: DataFrame) -> np.ndarray:
    bit_positions = item_passages.select(
        pmod("fingerprint", lit(FILTER_BITS)).cast("int").alias("place")
    )
    bitmask = bit_or(expr("shiftleft(1L, place % 64)"))
    cells = (
        bit_positions.groupBy(expr("place div 64").alias("cell"))
        .agg(bitmask.alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(FILTER_BITS // 64, np.int64)
    bloom_filter[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bloom_filter.view(np.uint64)


def _winnow(words: TokenizedTexts, window: int) -> Runs:
    kgram_size = window - window // 3
    hashes = words.hashes.values

    def hash_kgrams(start: int, stop: int) -> np.ndarray:
        return arrays.combine(
            hashes[start + offset : stop + offset] for offset in range(kgram_size)
        )

    return arrays.winnow(hash_kgrams, words.hashes.offsets, kgram_size, window)


def _build_passages(
    words: TokenizedTexts, runs_by_window: dict[int, Runs]
) -> pa.ListArray:
    """Convert each text's runs to passages, each with a fingerprint and the words of all windows that selected it."""
    runs = Runs.joined(runs_by_window.values())
    window_sizes = np.repeat(
        np.int64(list(runs_by_window)),
        [len(group.owner) for group in runs_by_window.values()],
    )
    order = np.argsort(runs.owner, kind="stable")
    runs = runs.only(order)
    window_sizes = window_sizes[order]
    lengths = runs.windows + window_sizes - 1
    word_indices = arrays.concat_ranges(runs.start, lengths)
    tokens = arrays.extract_slices(
        words.data, words.starts[word_indices], words.lengths[word_indices]
    )
    fields = {
        "fingerprint": runs.fingerprint.view(np.int64),
        "window": window_sizes,
        "first": runs.start - words.hashes.offsets[runs.owner],
        "words": pa.ListArray.from_arrays(arrays.lengths_to_offsets(lengths), tokens),
    }
    passage_offsets = np.searchsorted(runs.owner, np.arange(len(words.hashes.offsets)))
    return pa.ListArray.from_arrays(
        passage_offsets, pa.StructArray.from_arrays(fields.values(), list(fields))
    )


def _explode_windows(passages: DataFrame, id_col: str) -> DataFrame:
    """Explode passages into one row per window, with its `phrase` and word range."""
    exploded = passages.withColumn(
        "step", explode(sequence(lit(0), size("words") - col("window")))
    )
    words = F.slice("words", col("step") + 1, col("window")).cast("array<string>")
    start = col("first") + col("step")
    return exploded.select(
        id_col,
        "fingerprint",
        array_join(words, " ").alias("phrase"),
        start.alias("start"),
        (start + col("window")).alias("stop"),
    )
