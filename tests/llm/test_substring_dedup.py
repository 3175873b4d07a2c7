"""Tests for substring deduplication against a brute-force reference that tracks all earlier byte windows."""

import random
import re
from itertools import groupby

import pytest

from fundloom.llm.substring_dedup import (
    find_duplicate_substrings,
    remove_duplicate_substrings,
)
from tests.llm.corpus import make_documents, generate_text, with_conflicting_columns
from tests.support import as_tuples, assert_same_rows


def brute_force_duplicate_spans(rows, length=50):
    seen_windows = set()
    for doc_id, doc_rows in groupby(
        sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)), lambda row: row[0]
    ):
        doc_windows = set()
        for _, text in doc_rows:
            data = (text or "").encode()
            duplicate_mask = bytearray(len(data))
            for start in range(len(data) - length + 1):
                doc_windows.add(data[start : start + length])
                if data[start : start + length] in seen_windows:
                    duplicate_mask[start : start + length] = b"x" * length
            kept_bytes = bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
                if not is_duplicate
            )
            yield doc_id, len(data), [
                match.span() for match in re.finditer(b"x+", duplicate_mask)
            ], kept_bytes
        seen_windows |= doc_windows


def collect_duplicate_spans(duplicates):
    rows = as_tuples(duplicates.select("doc_id", "n_bytes", "removed", "kept"))
    return [
        (doc_id, n_bytes, [tuple(span.values()) for span in spans], kept_bytes)
        for doc_id, n_bytes, spans, kept_bytes in rows
    ]


@pytest.mark.parametrize(
    ("length", "crowded_documents"), [(50, 10**6), (50, 3), (8, 20), (131, 3)]
)
def test_matches_brute_force_on_shared_and_periodic_substrings(
    spark, length, crowded_documents
):
    rng = random.Random(length)
    base_texts = [
        generate_text(60, "a"),
        generate_text(60, "b"),
        "ab" * 200,
        "\0" * 300,
        "é🌱" * 80,
    ]

    def sample_substring():
        start = rng.randrange(100)
        return rng.choice([*base_texts, generate_text(9, rng.random())])[
            start : start + rng.randrange(200)
        ]

    rows = [
        (doc_id, "".join(sample_substring() for _ in range(4)))
        for doc_id in rng.sample(range(-500, 500), 150)
    ]
    duplicates = find_duplicate_substrings(
        make_documents(spark, rows),
        length,
        block_bytes=3000,
        crowded_documents=crowded_documents,
    )
    assert_same_rows(
        collect_duplicate_spans(duplicates), brute_force_duplicate_spans(rows, length)
    )


def test_handles_edge_case_rows(spark):
    passage = "".join(map(chr, range(33, 127)))
    long_text = generate_text(40_000, "long")
    rows = [
        *[
            (1, passage),
            (1, passage),
            (2, passage[:49]),
            (3, passage[:50]),
            (None, passage),
            (None, passage),
        ],
        *[
            (4, None),
            (5, ""),
            (6, "x" * 30),
            (7, "x" * 30),
            (8, "x" * 500),
            (9, passage[40:] + passage[:60]),
        ],
        *[(10, long_text), (11, "new " + long_text[1000:] + " end")],
    ]
    duplicates = find_duplicate_substrings(
        with_conflicting_columns(make_documents(spark, rows), "KEPT", "removed")
    )
    assert_same_rows(
        collect_duplicate_spans(duplicates), brute_force_duplicate_spans(rows)
    )


def test_handles_empty_table_and_rejects_length_below_minimum(spark):
    assert remove_duplicate_substrings(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="8 bytes"):
        find_duplicate_substrings(make_documents(spark, []), 7)


def test_removal_respects_character_boundaries_and_preserves_other_columns(spark):
    # The characters on either side of the shared text differ between documents 1 and 2 in only one of two UTF-8 bytes.
    shared_text = generate_text(20, 0)
    rows = [
        (1, f"é{shared_text}é"),
        (2, f"oneĩ{shared_text}ütwo"),
        (3, shared_text),
        (4, None),
        (5, ""),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows), "kept", "n_bytes")
    expected = with_conflicting_columns(
        make_documents(spark, [rows[0], (2, "onetwo"), *rows[3:]]), "kept", "n_bytes"
    )
    assert remove_duplicate_substrings(docs).columns == docs.columns
    assert_same_rows(remove_duplicate_substrings(docs), expected)
