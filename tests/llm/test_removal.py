"""Tests for excluding documents by ID, checked against exact membership in Python."""

import pytest
from pyspark.sql.functions import col

from fundloom.llm.removal import FILTER_BITMAPS, _might_contain, exclude_ids
from tests.llm.corpus import make_documents, table, with_conflicting_columns
from tests.support import assert_same_rows


@pytest.mark.parametrize("filter_bitmaps", [1, FILTER_BITMAPS])
def test_result_is_exact_regardless_of_filter_saturation(spark, filter_bitmaps):
    docs = spark.range(-50_000, 50_000, numPartitions=2).toDF("doc_id")
    remaining_df = exclude_ids(docs, docs.filter("doc_id % 100 <> 0"), filter_bitmaps)
    assert_same_rows(
        remaining_df, [(doc_id,) for doc_id in range(-50_000, 50_000, 100)]
    )


def test_join_prefilter_has_few_false_positives(spark):
    is_candidate = _might_contain(
        col("id"), spark.range(10_000).toDF("unwanted"), FILTER_BITMAPS
    )
    assert 10_000 <= spark.range(100_000).filter(is_candidate).count() < 10_100


@pytest.mark.parametrize("ids", [[], [None], [1, 1, -3, 99]])
def test_handles_edge_case_rows(spark, ids):
    rows = [(1, "a"), (1, "a"), (2, None), (2, None), (-3, ""), (None, "no id")]
    docs = with_conflicting_columns(make_documents(spark, rows), "number")
    ids_df = table(spark, "doc_id int", zip(ids))
    expected = with_conflicting_columns(
        make_documents(spark, [row for row in rows if row[0] not in ids]), "number"
    )
    assert_same_rows(exclude_ids(docs, ids_df), expected)
    assert exclude_ids(docs.limit(0), ids_df).isEmpty()
