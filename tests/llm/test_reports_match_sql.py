"""Tests that the corpus reports match their reference SQL in DuckDB."""

import pytest

from fundloom.llm import queries
from tests.support import assert_matches_sql, data_dir


@pytest.mark.parametrize(
    ("report", "sql", "scale"),
    [
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL, "sf0.001"),
        (queries.benchmark_overlaps, queries.BENCHMARK_OVERLAPS_SQL, "sf0.01"),
        (queries.near_duplicates, queries.NEAR_DUPLICATES_SQL, "sf0.01"),
    ],
    ids=["repeated_passages", "benchmark_overlaps", "near_duplicates"],
)
def test_corpus_report_matches_sql(spark, report, sql, scale):
    assert_matches_sql(report(spark, data_dir(scale)).toArrow(), data_dir(scale), sql)
