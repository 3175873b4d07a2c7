"""Tests for quality metrics against a Python reference and verdicts against labels. Low-quality texts are synthetic."""

import math
import random
import re
from collections import Counter

import pytest

from fundloom.llm import queries
from fundloom.llm.quality_rules import (
    assess_quality,
    filter_by_quality,
    learn_log_ratios,
)
from tests.llm.corpus import (
    make_documents,
    generate_text,
    query_sample_rows,
    with_conflicting_columns,
)
from tests.support import as_tuples, assert_same_rows, data_dir

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile("[^ \t-\r]+")


def compute_expected_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_for_edge_case_rows(spark):
    rng = random.Random(0)
    phrase = generate_text(9, "twice")
    texts = [
        None,
        "",
        " \n \n",
        "a\n\na\na \n\r\na",
        "🌱é\xa0x\x0b#*$%&|<>^",
        "x " * 8,
        "x " * 9,
        generate_text(60_000, 0) * 2,
    ]
    texts += [
        generate_text(19, 0),
        generate_text(20, 0),
        f"{phrase} {generate_text(42, 0)} {phrase}",
        f"{phrase} {generate_text(41, 0)} {phrase}",
    ]
    texts += ["".join(rng.choices(["a ", "b\n"], k=size)) for size in range(60)]
    rows = [*enumerate(texts), (None, "no id"), (1, "")]
    assessed_df = assess_quality(
        with_conflicting_columns(make_documents(spark, rows), "n_words", "Kept"), [0.0]
    )
    expected = [
        (doc_id, *compute_expected_metrics(text or "")) for doc_id, text in rows
    ]
    assert_same_rows(
        assessed_df.select("doc_id", *METRIC_COLUMNS, "kept"),
        [(*row, not row[-1]) for row in expected],
    )


def test_score_is_mean_log_ratio_of_smoothed_multinomials(spark):
    docs = make_documents(spark, [(1, "a b"), (2, "a c"), (3, None)])
    log_ratios = learn_log_ratios(docs, docs.filter("doc_id = 1"), buckets=1000)
    trusted_log_ratio = math.log(21 / 20.5)
    raw_log_ratio = math.log(20 / 20.5)
    scores = dict(
        as_tuples(assess_quality(docs, log_ratios).select("doc_id", "log_ratio"))
    )
    assert scores == pytest.approx(
        {1: 2 * trusted_log_ratio / 3, 2: 2 * raw_log_ratio / 3, 3: 0}, abs=5e-5
    )


def test_applies_only_base_rules_without_trusted_documents(spark):
    docs = with_conflicting_columns(
        make_documents(
            spark,
            [
                (1, generate_text(30, 1)),
                (1, generate_text(30, 1)),
                (2, "short"),
                (3, None),
            ],
        ),
        "kept",
    )
    assert_same_rows(
        filter_by_quality(docs, learn_log_ratios(docs, docs.limit(0))),
        docs.filter("doc_id = 1"),
    )
    assert filter_by_quality(
        docs.limit(0), learn_log_ratios(docs.limit(0), docs)
    ).isEmpty()


def test_keeps_high_quality_and_drops_low_quality_held_out_documents(spark):
    folder = data_dir("sf0.01")
    docs = queries.read(spark, folder, "documents").repartition(4)
    log_ratios = learn_log_ratios(
        docs, queries.trusted_ids(spark, folder).filter("doc_id % 3 > 0")
    )
    kept_by_id = dict(
        as_tuples(
            assess_quality(docs, log_ratios)
            .filter("NOT base_failed")
            .select("doc_id", "kept")
        )
    )
    labels = query_sample_rows(
        "sf0.01",
        "SELECT doc_id, quality FROM labels WHERE doc_id % 3 = 0 OR quality = 0",
    )
    confusion_matrix = Counter(
        (quality, kept_by_id[doc_id])
        for doc_id, quality in labels
        if doc_id in kept_by_id
    )
    assert confusion_matrix[1, False] == 0 < confusion_matrix[1, True]
    assert confusion_matrix[0, False] > 4 * confusion_matrix[0, True]


def test_report_computes_metrics_for_every_sample_document(spark):
    rows = query_sample_rows("sf0.001", "SELECT doc_id, text FROM documents")
    verdicts = queries.quality_verdicts(spark, data_dir("sf0.001")).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert_same_rows(
        verdicts, [(doc_id, *compute_expected_metrics(text)) for doc_id, text in rows]
    )
