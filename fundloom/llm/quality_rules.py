"""Quality filtering by heuristic rules and similarity to trusted text, using only native Spark expressions.

Unigrams and bigrams are hashed into buckets and counted separately for the trusted documents and the
full corpus. A document's score is the mean log-likelihood ratio of its n-grams under those two
multinomials. See Xie et al., "Data selection for language models via importance resampling" (2023).
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fundloom.llm.columns import (
    array_literal,
    let,
    columns_except,
    total,
    with_struct_fields,
    split_words,
)
from fundloom.llm.examples import MAX_EXAMPLES, sample_labels

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = "#*$%&|<>"

NUM_BUCKETS = 1 << 15

# Typical corpus text scores near 0. At this threshold, the average n-gram is 6% less likely in trusted text.
MIN_LOG_RATIO = -0.065

# Pseudocount added to each bucket's observed and expected trusted counts to limit the influence of rare buckets.
SMOOTHING = 20


def learn_log_ratios(
    docs: DataFrame,
    trusted: DataFrame,
    buckets: int = NUM_BUCKETS,
    max_examples: int = MAX_EXAMPLES,
) -> list[float]:
    """Estimate each bucket's log-likelihood ratio between the documents listed in `trusted` and all of `docs`.

    Corpus counts use every document; trusted counts use at most `max_examples` documents. If the
    trusted documents contain no words, all log ratios are 0.
    """
    trusted_sample = broadcast(
        sample_labels(
            docs, trusted.select("doc_id", lit(1).alias("label")), max_examples
        )
    )
    ngrams = let(
        _word_hashes(split_words(col("text"))),
        lambda unigrams: concat(unigrams, _pair_hashes(unigrams, 1)),
    )
    counts = (
        docs.select("doc_id", "text")
        .join(trusted_sample, "doc_id", "left")
        .select("label", explode(ngrams).alias("gram"))
        .groupBy(pmod("gram", lit(buckets)).alias("bucket"))
        .agg(F.count("*").alias("raw"), F.count("label").alias("trusted"))
        .collect()
    )
    raw_total = sum(row.raw for row in counts)
    trusted_total = sum(row.trusted for row in counts)
    log_ratios = [0.0] * buckets
    for bucket, raw_count, trusted_count in counts:
        ratio = (trusted_count + SMOOTHING) / (
            raw_count / raw_total * trusted_total + SMOOTHING
        )
        log_ratios[bucket] = round(math.log(ratio), 4)
    return log_ratios


def assess_quality(
    docs: DataFrame, log_ratios: Sequence[float], min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add full-text quality metrics and filter flags to `docs`, replacing existing columns with the same names.

    - `n_words`, `word_chars`: number of words (split on ASCII whitespace) and their total code points.
    - `n_symbols`: number of characters that appear in `SYMBOLS`.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words covered by a repeated 8-gram, compared by 64-bit hash.
    - `base_failed`: the text has fewer than 20 words or more than 30% repeated words.
    - `log_ratio`: the quality score.
    - `kept`: the base rules pass and the score is at least `min_log_ratio`.

    Text that is null or has no words scores 0 and fails. Each row is evaluated on its text alone, so
    IDs may be null or duplicated. Empty input returns an empty DataFrame.
    """
    return with_struct_fields(
        docs, _quality_assessment(coalesce("text", lit("")), log_ratios, min_log_ratio)
    )


def filter_by_quality(
    docs: DataFrame, log_ratios: Sequence[float], min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return the rows of `docs` that pass `assess_quality`, unchanged."""
    rows = docs.select("text", struct(*columns_except(docs)).alias("row"))
    return (
        assess_quality(rows, log_ratios, min_log_ratio).filter("kept").select("row.*")
    )


def _quality_assessment(
    text: Column, log_ratios: Sequence[float], min_log_ratio: float
) -> Column:
    weights = array_literal(log_ratios)

    def get_weight(ngram: Column) -> Column:
        return weights[pmod(ngram, lit(len(log_ratios)))]

    def compute_metrics(words: Column, unigrams: Column, bigrams: Column) -> Column:
        ngram_count = greatest(size(unigrams) + size(bigrams), lit(1))
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": octet_length(regexp_replace(text, f"[^{SYMBOLS}]+", "")),
            "n_dup_lines": _count_repeated_lines(text),
            "n_repeat_words": _count_repeated_words(bigrams),
        }
        log_ratio = (
            total(unigrams, get_weight, "double") + total(bigrams, get_weight, "double")
        ) / ngram_count
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            log_ratio.alias("log_ratio"),
        )

    def apply_thresholds(metrics: Column) -> Column:
        failed = (metrics.n_words < MIN_WORDS) | (
            100 * metrics.n_repeat_words > MAX_REPEAT_PERCENT * metrics.n_words
        )
        return metrics.withField("base_failed", failed).withField(
            "kept", ~failed & (metrics.log_ratio >= min_log_ratio)
        )

    def analyze_words(words: Column) -> Column:
        return let(
            _word_hashes(words),
            lambda unigrams: let(
                _pair_hashes(unigrams, 1), partial(compute_metrics, words, unigrams)
            ),
        )

    return let(let(split_words(text), analyze_words), apply_thresholds)


def _word_hashes(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word))


def _pair_hashes(hashes: Column, ngram_size: int) -> Column:
    """Combine hashes of `ngram_size`-word n-grams into hashes of n-grams twice as long."""
    shifted = F.slice(hashes, ngram_size + 1, size(hashes))
    return transform(shifted, lambda right_hash, i: xxhash64(hashes[i], right_hash))


def _count_repeated_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    return let(non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _count_repeated_words(bigrams: Column) -> Column:
    def is_duplicate(sorted_windows: Column, window: Column, i: Column) -> Column:
        return window.hash.isin(
            get(sorted_windows, i - 1).hash, get(sorted_windows, i + 1).hash
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: get(starts, i + 1) - start)
        return total(gaps, lambda gap: least(gap, lit(REPEAT_WINDOW)))

    def count_from_windows(windows: Column) -> Column:
        indexed = transform(
            windows,
            lambda window, start: struct(window.alias("hash"), start.alias("start")),
        )
        duplicates = let(
            sort_array(indexed),
            lambda sorted_windows: F.filter(
                sorted_windows, partial(is_duplicate, sorted_windows)
            ),
        )
        all_distinct = size(array_distinct(windows)) == size(windows)
        return when(all_distinct, 0).otherwise(
            let(sort_array(duplicates.start), count_covered_words)
        )

    return let(
        _pair_hashes(bigrams, 2),
        lambda four_grams: let(_pair_hashes(four_grams, 4), count_from_windows),
    )
