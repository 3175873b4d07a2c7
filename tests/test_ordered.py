"""Test that block-partitioned windows match a standard window and split large groups."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, least

from fundloom.operators import ordered
from fundloom.operators.ordered import Measure, OrderedGroups, max_of, sum_of
from tests.support import assert_same_rows


def make_reference_window():
    return Window.partitionBy("key").orderBy("time", "id")


@pytest.fixture
def rows(spark):
    """Return skewed data with long runs of nulls, where a third of the rows share one key and time."""
    return spark.range(3000).selectExpr(
        "id",
        "IF(id % 3 = 0, 'hot', CAST(id % 41 AS STRING)) AS key",
        "IF(id % 3 = 0, 0, id * 7919 % 100) AS time",
        "IF(id % 500 < 200, NULL, id * 104729 % 201 - 100) AS value",
    )


@pytest.mark.parametrize("rows_per_block", [1, 20, 10**9])
def test_running_aggregates_match_standard_window(rows, rows_per_block):
    groups = OrderedGroups(["key"], ["time", "id"], rows_per_block)
    value = col("value")
    measures = {
        "total": sum_of(value),
        "low": Measure(value, F.min, least),
        "high": max_of(value),
    }
    assert_same_rows(
        groups.running(groups.split(rows), **measures).select("id", *measures),
        rows.select(
            "id",
            *(
                aggregate(value).over(make_reference_window())
                for aggregate in (F.sum, F.min, F.max)
            )
        ),
    )


def test_lag_and_lead_cross_block_boundaries(rows):
    groups = OrderedGroups(["key"], ["time", "id"], 7)
    cols = ["id", "value"]
    result = groups.with_next(groups.with_previous(groups.split(rows), cols), cols)
    assert_same_rows(
        result.select("id", "previous.*", "next.*"),
        rows.select(
            "id",
            *(
                shift(name).over(make_reference_window())
                for shift in (lag, lead)
                for name in cols
            )
        ),
    )


def test_hot_key_with_tied_times_is_split_into_small_blocks(rows):
    groups = OrderedGroups(["key"], ["time", "id"], 20)
    assert (
        groups.split(rows)
        .groupBy(groups.block_keys)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 200
    )


def test_block_boundary_count_is_capped(rows, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_CUTS", 30)
    groups = OrderedGroups(["key"], ["time", "id"], 1)
    assert (
        3
        <= groups.split(rows)
        .filter("block > 0")
        .select(groups.block_keys)
        .distinct()
        .count()
        <= 30
    )
