"""Tests that a merge shuffles the incoming batch rather than the target table."""

import pytest

from fundloom.functions import key_filter
from fundloom.operators import joins, merge
from fundloom.operators.quality import validate_records
from fundloom.plans.deliveries import find_changes, load_delivery
from fundloom.schemas import INCOMING_TICKS, INCOMING_TXNS, LEDGER, PRICE_TYPE, TICKS
from fundloom.sources.scratch import materialize
from tests.costs import stages_run
from tests.large_samples import (
    BATCH_ROWS,
    LEDGER_ROWS,
    make_purchases,
    store_large_ledger,
)
from tests.samples import RUN_TIME, sample, store_samples
from tests.support import assert_same_rows, make_table


def test_updates_too_large_to_broadcast_do_not_shuffle_ledger(spark, root):
    store_large_ledger(spark, root)
    with stages_run(spark) as stages:
        ledger = load_delivery(
            make_purchases(spark, BATCH_ROWS, 2), root, LEDGER, RUN_TIME
        )
    assert max(stage.rows_shuffled for stage in stages) < 2 * BATCH_ROWS
    assert_same_rows(
        ledger.groupBy("total_amount").count(),
        [(1, LEDGER_ROWS - BATCH_ROWS), (2, BATCH_ROWS)],
    )


def make_hourly_prices(spark, start_hour, end_hour):
    """Generate synthetic hourly prices for one fund, with the columns of both the stored and incoming tick schemas."""
    prices = spark.range(start_hour, end_hour).selectExpr(
        "id AS record_id",
        "'120503' AS schema_code",
        "TIMESTAMP_NTZ '2020-01-01' + make_dt_interval(0, int(id)) AS tick_date",
        f"CAST(10 AS {PRICE_TYPE}) AS tick_value",
        *(
            f"TIMESTAMP_NTZ '2021-01-01' AS {name}"
            for name in ("fetched_at", "created_at", "updated_at")
        ),
    )
    return materialize(prices)


def resend_latest_prices(spark, root):
    """Compare 500 existing and 200 new prices with 8,000 stored prices from the same year and return stage metrics."""
    warehouse = store_samples(spark, root)
    batch = merge.with_arrival_order(
        make_hourly_prices(spark, 7_500, 8_200), "record_id"
    )
    warehouse.replace(TICKS, make_hourly_prices(spark, 0, 8_000))
    with stages_run(spark) as stages:
        changes = materialize(find_changes(warehouse, TICKS, batch, RUN_TIME))
    assert_same_rows(
        changes.select("tick_date"),
        make_hourly_prices(spark, 8_000, 8_200).select("tick_date"),
    )
    return stages


def test_incoming_prices_are_shuffled_once_and_other_months_are_pruned(
    spark, root, monkeypatch
):
    monkeypatch.setattr(key_filter, "FEW_KEYS", 0)
    shuffled_row_counts = [
        stage.rows_shuffled for stage in resend_latest_prices(spark, root)
    ]
    assert max(shuffled_row_counts) < 1_000
    assert shuffled_row_counts.count(700) == 1


def test_price_comparison_task_count_scales_with_batch_size(spark, root, monkeypatch):
    monkeypatch.setattr(merge, "PRICES_PER_TASK", 10)
    assert (
        max(
            stage.tasks
            for stage in resend_latest_prices(spark, root)
            if stage.rows_received >= 700
        )
        >= 70
    )


def test_incoming_prices_are_scanned_once_during_planning(spark, root):
    warehouse = store_samples(spark, root)
    batch = merge.with_arrival_order(make_hourly_prices(spark, 0, 700), "record_id")
    with stages_run(spark) as stages:
        find_changes(warehouse, TICKS, batch, RUN_TIME)
    assert sum(stage.rows_read for stage in stages) < 2 * 700


# Synthetic records covering existing, duplicate, corrected and new rows, with and without a fund code.
EDGE_CASE_RECORDS = {
    LEDGER: [
        (
            1,
            "2022-04-01",
            "F1",
            "T1",
            "120503",
            "PURCHASE",
            "2019-03-27",
            40,
            100,
            4000,
        ),
        (2, "2022-04-01", "F1", "T8", "120503", "REDEEM", "2021-03-01", 10, 7, 71),
        *[(3, "2022-04-01", "F1", "N1", None, "PURCHASE", "2022-01-03", 1, 1, 1)] * 2,
    ],
    TICKS: [
        (1, "2022-04-01", "120503", "2019-04-02", 43),
        *[(2, "2022-04-01", "120503", "2019-04-02", 44)] * 2,
        *[(3, "2022-04-01", None, "2019-04-02", 43)] * 2,
    ],
}


@pytest.mark.parametrize(
    ("table", "delivery", "n_new"),
    [(LEDGER, INCOMING_TXNS, 1), (TICKS, INCOMING_TICKS, 2)],
)
def test_large_batch_merge_matches_small_batch_with_one_fewer_semi_join(
    spark, root, monkeypatch, table, delivery, n_new
):
    small_batch_warehouse = store_samples(spark, f"{root}/small")
    large_batch_warehouse = store_samples(spark, f"{root}/large")
    incoming = make_table(spark, delivery, EDGE_CASE_RECORDS[table])
    records = merge.with_arrival_order(validate_records(incoming, table), "record_id")

    def count_semi_joins():
        changes = find_changes(large_batch_warehouse, table, records, RUN_TIME)
        return (
            changes._jdf.queryExecution().optimizedPlan().toString().count("LeftSemi")
        )

    expected = load_delivery(incoming, small_batch_warehouse.root, table, RUN_TIME)
    small_batch_join_count = count_semi_joins()
    monkeypatch.setattr(joins, "LARGE_BATCH_ROWS", 0)
    assert count_semi_joins() == small_batch_join_count - 1
    assert expected.count() == sample(spark, table).count() + n_new
    for batch in (incoming, incoming.limit(0)):
        assert_same_rows(
            load_delivery(batch, large_batch_warehouse.root, table, RUN_TIME), expected
        )
