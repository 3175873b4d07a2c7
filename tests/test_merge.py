"""Tests for the three merge conflict rules, idempotency, and independence from batching and input order."""

from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fundloom.plans.deliveries import load_delivery
from fundloom.schemas import INCOMING_TABLES, FUNDS, LEDGER, STORED_TABLES, TICKS
from fundloom.sources.warehouse import Warehouse
from tests.samples import RUN_TIME, STORED_AT, TICK_ROWS, sample, store_samples
from tests.support import as_tuples, assert_same_rows, parse_timestamp, make_table

EARLY, LATE = "2022-04-01", "2022-05-01"


def merge_and_read(spark, root, table, rows, run_time=RUN_TIME):
    """Merge `rows` into the warehouse at `root` and return the table, first seeding a new warehouse with samples."""
    if not Warehouse(spark, root).version:
        store_samples(spark, root, *{FUNDS, table})
    return load_delivery(
        make_table(spark, INCOMING_TABLES[table], rows).coalesce(1),
        root,
        table,
        run_time,
    )


def make_incoming_record(record_id, fetched_at, txn_id, code, txn_type, amount):
    return (
        record_id,
        fetched_at,
        "F",
        txn_id,
        code,
        txn_type,
        "2019-03-27",
        40,
        100,
        amount,
    )


def test_fund_upsert_keeps_latest_record_and_sets_updated_at_only_on_change(
    spark, root
):
    rows = [
        (2, EARLY, "300001", "Superseded", "debt", "0.2", 1),
        (1, LATE, "300001", "Gamma Liquid", "stocks-mf", "0.2", 101),
        (3, LATE, "400001", "Omega Index", "index", "0.10004", 15),
        (4, LATE, "500001", "New", "debt", 1, 1),
    ]
    assert_same_rows(
        merge_and_read(spark, root, FUNDS, rows)
        .filter("schema_code > '3'")
        .drop("expense_ratio"),
        [
            (
                "300001",
                "Gamma Liquid",
                "stocks-mf",
                101,
                parse_timestamp(STORED_AT),
                RUN_TIME,
            ),
            ("400001", "Omega Index", "index", 15, None, None),
            ("500001", "New", "debt", 1, RUN_TIME, RUN_TIME),
        ],
    )


def test_transaction_upsert_updates_amount_but_not_fund_or_type(spark, root):
    rows = [
        make_incoming_record(1, EARLY, "T1", "200001", "REDEEM", 4100),
        make_incoming_record(2, EARLY, "T8", "120503", "PURCHASE", 71),
        make_incoming_record(4, EARLY, "new", "120503", "REDEEM", 20),
        make_incoming_record(3, EARLY, "new", None, "PURCHASE", 10),
    ]
    ledger = merge_and_read(spark, root, LEDGER, rows).filter("year(updated_at) = 2022")
    assert_same_rows(
        ledger.select("txn_id", "schema_code", "txn_type", "total_amount"),
        [
            ("T1", "120503", "PURCHASE", 4100),
            ("T8", None, "PURCHASE", 71),
            ("new", None, "PURCHASE", 20),
        ],
    )


def test_existing_prices_are_skipped_revisions_inserted_and_null_codes_never_conflict(
    spark, root
):
    prices = [
        (1, "120503", "42.47781"),
        (2, "120503", "42.5"),
        (3, "120503", "42.5"),
        (4, None, 1),
        (5, None, 1),
    ]
    rows = [
        (record_id, EARLY, code, "2019-03-27", value)
        for record_id, code, value in [*prices, prices[-1]]
    ]
    warehouse = store_samples(spark, root, FUNDS, TICKS)
    warehouse.append(TICKS, make_table(spark, TICKS, [(None, "2019-03-27", 1)]))
    warehouse.publish()
    ticks = merge_and_read(spark, root, TICKS, rows)
    inserted = ticks.filter("created_at IS NOT NULL").select(
        "schema_code", "tick_value"
    )
    assert_same_rows(inserted, [("120503", Decimal("42.5")), (None, 1), (None, 1)])
    assert merge_and_read(spark, root, TICKS, rows).count() == len(TICK_ROWS) + 4


@pytest.mark.parametrize("table", STORED_TABLES, ids=lambda table: table.name)
def test_empty_batch_is_noop(spark, root, table):
    assert_same_rows(merge_and_read(spark, root, table, []), sample(spark, table))


def test_only_partitions_with_updated_rows_are_rewritten(spark, root):
    original_paths = store_samples(spark, root, FUNDS, LEDGER).locations(LEDGER)
    unchanged = make_incoming_record(1, EARLY, "T1", "120503", "PURCHASE", 4000)
    new = make_incoming_record(2, EARLY, "new", None, "PURCHASE", 1)
    ledger = merge_and_read(
        spark,
        root,
        LEDGER,
        [unchanged, new, make_incoming_record(3, EARLY, "T4", None, "PURCHASE", 5)],
    )
    rewritten_paths = set(original_paths) - set(
        Warehouse(spark, root).locations(LEDGER)
    )
    assert [path.rpartition("/")[2] for path in rewritten_paths] == [
        "period=2020-01-01"
    ]
    assert_same_rows(
        ledger.filter("txn_id = 'T4'").select("txn_date", "total_amount"),
        [(parse_timestamp("2019-03-27"), 5)],
    )
    assert ledger.count() == 10


RECORDS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from([EARLY, LATE]),
        st.sampled_from(["T1", "T8", "new", "newer"]),
        st.sampled_from(["120503", "200001", None]),
        st.sampled_from(["PURCHASE", "REDEEM"]),
        st.sampled_from([4000, 1, 2]),
    ),
    min_size=8,
    max_size=16,
)


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)
@given(records=RECORDS_STRATEGY, data=st.data())
def test_merge_is_idempotent_and_independent_of_batching_and_order(
    spark, tmp_path_factory, records, data
):
    rows = data.draw(
        st.permutations(
            [
                make_incoming_record(record_id, *record)
                for record_id, record in enumerate(records)
            ]
        )
    )
    incremental_root, single_batch_root = (
        str(tmp_path_factory.mktemp(name)) for name in ("parts", "whole")
    )
    merge_and_read(spark, incremental_root, LEDGER, rows[:5])
    incremental = merge_and_read(spark, incremental_root, LEDGER, rows[3:])
    single_batch = merge_and_read(spark, single_batch_root, LEDGER, rows)
    assert_same_rows(
        incremental.select(LEDGER.data_columns),
        single_batch.select(LEDGER.data_columns),
    )
    replayed = merge_and_read(
        spark, incremental_root, LEDGER, rows, run_time="2023-01-01"
    )
    assert as_tuples(replayed.orderBy("txn_id")) == as_tuples(
        incremental.orderBy("txn_id")
    )
