"""Tests for benchmark overlap detection against a brute-force n-gram lookup. The benchmark items are synthetic."""

import random
import re

import pytest

from fundloom.llm import decontamination
from fundloom.llm.decontamination import drop_contaminated, find_overlaps
from tests.llm.corpus import (
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import as_tuples, assert_same_rows


def make_benchmark(spark, rows):
    return table(spark, "item_id long, text string", rows)


def words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_overlaps(rows, items, ngram_size=10):
    ngram_index = {}
    for item_id, tokens in ((item_id, words(text)) for item_id, text in items):
        for start in range(max(len(tokens) - ngram_size + 1, bool(tokens))):
            ngram_index.setdefault(tokens[start : start + ngram_size], set()).add(
                item_id
            )
    sizes = sorted({len(ngram) for ngram in ngram_index})
    for doc_id, tokens in ((doc_id, words(text)) for doc_id, text in rows):
        spans = (
            (start, start + size)
            for start in range(len(tokens))
            for size in sizes
            if start + size <= len(tokens)
        )
        matches = [
            (start, stop) for start, stop in spans if tokens[start:stop] in ngram_index
        ]
        matched_ids = {
            str(matched_id)
            for start, stop in matches
            for matched_id in ngram_index[tokens[start:stop]]
            if matched_id is not None
        }
        yield doc_id, len(tokens), matches, len(
            {position for span in matches for position in range(*span)}
        ), sorted(matched_ids), bool(matches)


def collect_overlaps(overlaps):
    return [
        (*row[:2], [tuple(span.values()) for span in row[2]], *row[3:])
        for row in as_tuples(overlaps)
    ]


@pytest.mark.parametrize(
    ("length", "filter_bits"), [(10, decontamination.FILTER_BITS), (6, 64)]
)
def test_matches_brute_force_on_tiny_vocabulary_even_with_saturated_filter(
    spark, monkeypatch, length, filter_bits
):
    monkeypatch.setattr(decontamination, "FILTER_BITS", filter_bits)
    rng = random.Random(length)

    def make_text(num_words):
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice([" ", "_", ",\n"])
            for _ in range(num_words)
        )

    items = [(item_id, make_text(5 + item_id)) for item_id in range(12)]
    rows = [(doc_id, make_text(doc_id)) for doc_id in range(120)]
    overlaps = find_overlaps(
        make_documents(spark, rows), make_benchmark(spark, items), length
    )
    assert_same_rows(
        collect_overlaps(overlaps), brute_force_overlaps(rows, items, length)
    )


def test_handles_edge_case_rows(spark):
    benchmark_words = generate_text(14, "item").split()
    items = [
        (10, " ".join(benchmark_words)),
        (9, " ".join(benchmark_words[2:])),
        (9, "Solo"),
        (9, "Solo"),
    ]
    items += [(None, "no id"), (3, None), (4, "?")]
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, " ".join(benchmark_words[:9])),
            (4, " ".join(benchmark_words[9:])),
            (5, "-".join(benchmark_words[3:13])),
        ],
        *[
            (6, "solo"),
            (6, "solo"),
            (6, "solos"),
            (None, "NO: ID"),
            (7, f"{generate_text(80_000, 0)} {' '.join(benchmark_words)}"),
        ],
    ]
    overlaps = find_overlaps(
        with_conflicting_columns(make_documents(spark, rows), "item_id"),
        with_conflicting_columns(make_benchmark(spark, items)),
    )
    assert_same_rows(collect_overlaps(overlaps), brute_force_overlaps(rows, items))


def test_drops_contaminated_documents_and_leaves_others_unchanged(spark):
    rows = [
        (1, "the secret answer"),
        (2, "a secret"),
        (3, None),
        (None, "secret answer"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    assert_same_rows(
        drop_contaminated(docs, make_benchmark(spark, [(1, "secret answer")])),
        docs.filter("doc_id > 1"),
    )


def test_handles_empty_tables(spark):
    assert collect_overlaps(
        find_overlaps(make_documents(spark, [(1, "a b")]), make_benchmark(spark, []))
    ) == [(1, 2, [], 0, [], False)]
    assert find_overlaps(
        make_documents(spark, []), make_benchmark(spark, [(1, "a b")])
    ).isEmpty()
