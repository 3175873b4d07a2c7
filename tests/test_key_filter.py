"""Tests that the Bloom filter has no false negatives and a low false positive rate."""

import pytest

from fundloom.functions import key_filter


@pytest.mark.parametrize(
    ("max_words", "most_passed"), [(key_filter.MAX_WORDS, 21_000), (7, 100_000)]
)
def test_no_false_negatives_with_null_keys_or_saturated_filter(
    spark, monkeypatch, max_words, most_passed
):
    monkeypatch.setattr(key_filter, "MAX_WORDS", max_words)
    df = spark.range(100_000).selectExpr(
        "id", "nullif(string(id), '0') AS code", "int(id % 3) AS part"
    )
    keys = df.filter("id % 5 = 0").selectExpr("code", "bigint(part) AS part")
    might_contain = key_filter.bloom_filter_condition(keys)
    passed_count = df.filter(might_contain).count()
    assert df.filter(might_contain).filter("id % 5 = 0").count() == 20_000
    assert passed_count <= most_passed
    assert df.filter(~might_contain).count() == 100_000 - passed_count
