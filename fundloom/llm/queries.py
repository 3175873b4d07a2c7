"""Predefined corpus reports. Each takes a SparkSession and a folder of Parquet tables and returns a DataFrame.

The tables are `documents` (doc_id, text, source), `labels` (doc_id, quality, toxic), `benchmark`
(item_id, text), `pages` (page_id, url, html) and `conversations` (conv_id, turn, role, text).
Each report applies one operator to a full table and replaces long text outputs with hash digests.

The `*_SQL` constants are DuckDB reference queries for the same columns, written for clarity rather than scale.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from fundloom.llm import (
    chat,
    compression_quality,
    decontamination,
    html_extraction,
    jaccard_join,
    mixing,
    quality_rules,
    substring_dedup,
    toxicity,
    url_filter,
)

URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.3

LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table from `folder`."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the IDs of documents labelled as high quality."""
    return read(spark, folder, "labels").filter(col("quality") == 1).select("doc_id")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rules, falling back to a model trained on the seed examples."""
    model = url_filter.train(url_filter.load_seed_examples(spark))
    classified = url_filter.classify_urls(
        read(spark, folder, "pages").select("page_id", "url"), model, URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_chance"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read(spark, folder, "pages").select("page_id", "url", "html")
    return html_extraction.extract_text(pages).withColumn(
        "n_chars", length("text").cast("long")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's spans of 50+ bytes that duplicate an earlier document, and hash the remaining text."""
    return substring_dedup.find_duplicate_substrings(
        read(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = """
WITH bytes AS (
    SELECT doc_id, unnest(pairs) AS byte, generate_subscripts(pairs, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(hex(text), '..') AS pairs FROM documents)
),
windows AS (
    SELECT *, string_agg(byte, '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS content
    FROM bytes
),
starts AS (SELECT *, length(content) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY content) AS seen FROM windows),
covered AS (
    SELECT doc_id, byte, place, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM starts
),
runs AS (SELECT *, removed > lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id) GROUP BY doc_id
"""


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format conversations, parse the output, and summarize the messages and the text covered by the loss mask."""
    parsed = chat.format_conversations(messages).withColumns(
        {
            "messages": chat.parse_messages(col("formatted")),
            "loss_text": chat.extract_loss_text(col("formatted"), col("loss_mask")),
        }
    )
    lines = transform(
        "messages",
        lambda message: concat(message.role, lit("\n"), message.text, lit("\n")),
    )
    return parsed.select(
        "conv_id",
        size("messages").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
        "n_merged_turns",
    )


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and hash the matching item IDs."""
    overlaps = decontamination.find_overlaps(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_OVERLAPS_SQL = rf"""
WITH texts AS (
    SELECT * EXCLUDE (text), regexp_extract_all({LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text, true AS is_doc FROM documents UNION ALL BY NAME SELECT *, false AS is_doc FROM benchmark)
),
items AS (SELECT item_id::VARCHAR AS item, words, least(len(words), 10) AS n FROM texts WHERE NOT is_doc AND n > 0),
item_windows AS (SELECT item, unnest([words[i + 1:i + n] FOR i IN range(len(words) - n + 1)]) AS phrase FROM items),
doc_windows AS (
    SELECT doc_id, n, unnest(range(len(words) - n + 1)) AS start,
           unnest([words[i + 1:i + n] FOR i IN range(len(words) - n + 1)]) AS phrase
    FROM texts, (SELECT DISTINCT n FROM items) WHERE is_doc
),
hits AS (
    SELECT doc_id, item, unnest(range(start, start + n)) AS place FROM doc_windows JOIN item_windows USING (phrase)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE is_doc GROUP BY doc_id, n_words
"""


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out a third of the labels for evaluation."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    held_out = _assign_fold(3) == 1
    labels = (
        read(spark, folder, "labels")
        .filter(~held_out)
        .select("doc_id", col("quality").alias("label"))
    )
    return _select_predictions(
        compression_quality.train(docs, labels).score(docs), held_out, QUALITY_THRESHOLD
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is toxic, holding out a quarter of the labels for evaluation."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    held_out = _assign_fold(4) == 2
    labels = (
        read(spark, folder, "labels")
        .filter(~held_out)
        .select("doc_id", col("toxic").alias("label"))
    )
    return _select_predictions(
        toxicity.train(docs, labels).score(docs), held_out, TOXICITY_THRESHOLD
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return jaccard_join.near_duplicate_groups(read(spark, folder, "documents"))


NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i + 1:i + 5], ' ') FOR i IN range(greatest(len(words) - 4, sign(len(words))))
    ]) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents)
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets UNION SELECT r.doc_id, l.other FROM reach r JOIN links l ON l.doc_id = r.other
)
SELECT doc_id, len(shingles) AS n_shingles, min(other) AS component_id FROM sets JOIN reach USING (doc_id) GROUP BY ALL
"""


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number of words sampled from each document for a mix 1.5 times the size of the corpus."""
    docs = read(spark, folder, "documents")
    plan = mixing.plan_mix(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality metrics, similarity to trusted documents, and whether it passes the filter."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    assessed = quality_rules.assess_quality(
        docs, quality_rules.learn_log_ratios(docs, trusted_ids(spark, folder))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return assessed.select("doc_id", *count_cols, "base_failed", "kept", "log_ratio")


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
