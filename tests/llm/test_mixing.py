"""Tests for source mixing against hand-computed targets and a sequential weighted fair queuing simulation."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import desc

from fundloom.llm.mixing import (
    assign_round_robin_weights,
    mix,
    plan_mix,
    with_running_total,
)
from fundloom.sources.scratch import ScratchDir
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import as_tuples, assert_same_rows


def make_documents(spark, rows):
    return table(spark, "doc_id long, source string, text string", rows)


def weights(spark, **source_weights):
    return table(spark, "source string, weight double", source_weights.items())


def simulate_fair_queuing(plan, budget):
    """Return each document's offsets when its copies are scheduled by earliest virtual finish time."""
    queue = []
    source_totals = Counter()
    offsets = {row.doc_id: [] for row in plan}
    next_offset = 0
    for row in sorted(plan, key=lambda row: row.key) * 2:
        source_totals[row.source] += row.size
        queue.append(
            (source_totals[row.source] / row.target, row.source, row.doc_id, row.size)
        )
    for _, _, doc_id, size in sorted(queue):
        if next_offset + size > budget:
            break
        offsets[doc_id].append(next_offset)
        next_offset += size
    return offsets


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    docs = make_documents(
        spark,
        [(1, source, "") for source in ("é", None, "b", "src10", "src2", "B", "b")],
    )
    expected = [("B", 5), ("b", 2), ("src10", 1), ("src2", 5), ("é", 2), (None, 1)]
    assert_same_rows(
        assign_round_robin_weights(docs, (5, 2, 1)),
        [(source, float(weight)) for source, weight in expected],
    )


def test_running_totals_continue_across_range_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        totals = with_running_total(
            spark.range(1000), [desc("id")], "id", "total", ScratchDir(spark)
        )
        assert [row.total for row in totals.orderBy(desc("id")).collect()] == list(
            accumulate(range(999, -1, -1))
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_redistributes_budget_from_capped_sources_and_matches_fair_queuing(spark):
    # Of the 4,500-word budget, "a" is capped at 400. Redistributing its excess caps "b", leaving 2,900 for "c".
    sizes = [
        (source, size)
        for source, n_pairs in {"a": 10, "b": 30, "c": 110}.items()
        for size in [3, 17] * n_pairs
    ]
    rows = [
        (doc_id, source, "word\t" * size) for doc_id, (source, size) in enumerate(sizes)
    ]
    source_weights = weights(spark, a=5, b=2, c=1)
    plan = plan_mix(make_documents(spark, rows), source_weights).collect()
    targets = {(row.source, row.source_size, row.target) for row in plan}
    assert targets == {("a", 200, 400), ("b", 600, 1200), ("c", 2200, 2900)}
    assert {row.doc_id: row.offsets for row in plan} == simulate_fair_queuing(
        plan, 4500
    )
    for source, _, target in targets:
        assert sum(row.taken for row in plan if row.source == source) == pytest.approx(
            target, abs=17
        )

    random.Random(0).shuffle(rows)
    assert sorted(
        plan_mix(make_documents(spark, rows).repartition(5), source_weights).collect()
    ) == sorted(plan)


def test_handles_edge_case_rows(spark):
    long_text = "word " * 100_000
    eligible_rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (1, "a", "z"),
        (None, "a", "z"),
        (2, None, long_text),
    ]
    docs = with_conflicting_columns(
        make_documents(
            spark,
            [*eligible_rows, (3, "a", None), (4, "empty", " "), (5, "unweighted", "z")],
        ),
        "offset",
    )
    source_weights = table(
        spark,
        "source string, weight double",
        [("a", 1), ("a", 1), (None, 1), ("empty", 9), ("b", None)],
    )
    mixed_df = mix(
        docs, with_conflicting_columns(source_weights), budget_share=3
    ).orderBy("offset")
    assert_same_rows(
        mixed_df.select("doc_id", "source", "text", "key"),
        [(*row, "key") for row in eligible_rows] * 2,
    )
    assert (
        mixed_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
        <= 2
    )
    sizes, offsets = zip(*as_tuples(mixed_df.select("size", "offset")), strict=True)
    assert list(offsets) == list(accumulate(sizes[:-1], initial=0))


def test_handles_empty_table_and_null_text(spark):
    empty_df = make_documents(spark, [])
    assert mix(empty_df, assign_round_robin_weights(empty_df, [1])).isEmpty()
    plan = plan_mix(make_documents(spark, [(1, "a", None)]), weights(spark, a=1))
    assert_same_rows(plan.drop("key"), [(1, "a", 0, 0, 0.0, 0, [])])
