"""Test streaming jobs with late, duplicate and replayed input. All records are synthetic."""

import os
from collections import defaultdict
from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from fundloom.plans.quarantine import RECORD_REJECTS
from fundloom.schemas import FUNDS, INCOMING_TICKS, INCOMING_TXNS, LEDGER, TICKS
from fundloom.sources.warehouse import Warehouse, read_table
from fundloom.streaming import alerts, loads, reports, trade_prices
from fundloom.streaming.backfill import backfill
from fundloom.streaming.job import StreamJob, read_parquet_stream
from tests.samples import (
    RUN_TIME,
    make_dashboard,
    make_price_history,
    order,
    make_transactions_page,
    store_samples,
)
from tests.support import assert_same_rows, parse_timestamp, make_table

EARLY, LATE = "2022-04-01", "2022-05-01"


class StreamInputDir:
    """A streaming source directory where a test writes input rows for one table."""

    def __init__(self, spark, parent, table):
        self.spark = spark
        self.table = table
        self.folder = parent / table.name
        self.folder.mkdir()

    def deliver(self, *rows):
        """Append the rows, if any, and return a streaming DataFrame over the whole directory."""
        if rows:
            make_table(self.spark, self.table, rows).coalesce(1).write.parquet(
                str(self.folder), mode="append"
            )
        return read_parquet_stream(self.spark, str(self.folder), self.table)


@pytest.fixture
def inbox(spark, tmp_path):
    return partial(StreamInputDir, spark, tmp_path)


@pytest.fixture
def output(tmp_path):
    """Return a separate output directory for a report."""
    return str(tmp_path / "report")


@pytest.fixture
def months_read(monkeypatch):
    """Record which month partitions are scanned, keyed by table name."""
    months_by_table = defaultdict(set)
    original_scan = Warehouse._scan

    def record_scan(warehouse, table, folders):
        months_by_table[table.name].update(
            folder.rpartition("=")[2][:7] for folder in folders
        )
        return original_scan(warehouse, table, folders)

    monkeypatch.setattr(Warehouse, "_scan", record_scan)
    return months_by_table


def crash_then_restart(run_job):
    """Fail after a batch is published but before it is committed to the checkpoint, so the restart replays it."""
    original_apply = StreamJob.apply

    def apply_and_crash(job, batch):
        original_apply(job, batch)
        raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(StreamJob, "apply", apply_and_crash)
        run_job()
    run_job()


def test_replayed_batch_does_not_duplicate_prices_or_rejects(spark, root, inbox):
    store_samples(spark, root, FUNDS)
    rows = [
        (1, EARLY, "120503", EARLY, 1),
        (2, EARLY, None, EARLY, 1),
        (3, EARLY, "unlisted", EARLY, 1),
    ]
    crash_then_restart(
        loads.delivery_job(
            inbox(INCOMING_TICKS).deliver(*rows), root, TICKS
        ).run_available
    )
    assert_same_rows(
        read_table(spark, root, TICKS).select("schema_code"), [("120503",), (None,)]
    )
    assert_same_rows(
        read_table(spark, root, RECORD_REJECTS).select("record_id", "reason"),
        [(3, "unknown_fund")],
    )


def test_redemption_is_included_after_purchase_arrives(spark, root, output, inbox):
    store_samples(spark, root, FUNDS)
    ledger = inbox(LEDGER)
    redemption_stream = ledger.deliver(("T1", "300001", "REDEEM", LATE, 1, 1, 30))
    reports.invested_by_type_job(redemption_stream, root, output).run_available()
    assert read_table(spark, output, reports.INVESTED_BY_TYPE).isEmpty()
    job = reports.invested_by_type_job(
        ledger.deliver(("T2", "300001", "PURCHASE", EARLY, 1, 1, 100)), root, output
    )
    crash_then_restart(job.run_available)
    assert_same_rows(
        read_table(spark, output, reports.INVESTED_BY_TYPE), [("debt", 70)]
    )


def test_backfilled_job_resumes_from_live_stream(spark, root, output, inbox):
    make_job = partial(reports.invested_by_type_job, tables=root, output=output)
    backfill(store_samples(spark, root, FUNDS, LEDGER), [LEDGER], make_job)
    make_job(
        inbox(LEDGER).deliver(("live", "300001", "PURCHASE", LATE, 1, 1, 600))
    ).run_available()
    expected_by_type = [
        ("stocks-elss", 3512.5),
        ("stocks-mf", 940),
        ("debt", 100),
        (None, 70),
    ]
    assert_same_rows(
        read_table(spark, output, reports.INVESTED_BY_TYPE), expected_by_type
    )


def test_row_arriving_years_late_updates_weekly_aggregate(spark, root, inbox):
    ledger = inbox(LEDGER)
    first_batch = [
        ("T1", None, "PURCHASE", "2017-01-02", 1, 1, 5),
        ("T2", None, "PURCHASE", "2022-01-03", 1, 1, 7),
    ]
    for rows in (first_batch, [("T3", None, "REDEEM", "2017-01-08 23:59", 1, 1, 2)]):
        reports.weekly_flows_job(ledger.deliver(*rows), root).run_available()
    assert_same_rows(
        read_table(spark, root, reports.WEEKLY_FLOWS),
        [(None, date(2017, 1, 2), 2, 5, 2), (None, date(2022, 1, 3), 1, 7, 0)],
    )


def test_new_file_with_old_modification_time_is_processed(spark, root, inbox):
    ledger = inbox(LEDGER)
    reports.weekly_flows_job(
        ledger.deliver(("T1", "A", "PURCHASE", "2022-01-03", 1, 1, 5)), root
    ).run_available()
    existing_files = set(ledger.folder.iterdir())
    stream = ledger.deliver(("T2", "A", "PURCHASE", "2022-01-03", 1, 1, 5))
    for path in set(ledger.folder.iterdir()) - existing_files:
        os.utime(path, (0, parse_timestamp("2001-01-01").timestamp()))
    reports.weekly_flows_job(stream, root).run_available()
    assert read_table(spark, root, reports.WEEKLY_FLOWS).first().txn_count == 2


def test_processing_time_trigger_handles_successive_deliveries(spark, root, inbox):
    ledger = inbox(LEDGER)
    query = reports.weekly_flows_job(ledger.deliver(), root).start(
        processingTime="1 second"
    )
    try:
        for txn_id in ("T1", "T2"):
            ledger.deliver((txn_id, "A", "PURCHASE", "2022-01-03", 1, 1, 5))
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        read_table(spark, root, reports.WEEKLY_FLOWS),
        [("A", date(2022, 1, 3), 2, 10, 0)],
    )


def test_out_of_order_price_does_not_overwrite_newer_price(spark, root, output, inbox):
    store_samples(spark, root, FUNDS, LEDGER)
    ticks = inbox(INCOMING_TICKS)
    invalid_rows = [
        (3, LATE, "200001", LATE, "0.00004"),
        (4, LATE, "200001", LATE, "999999.99995"),
    ]
    for rows in (
        [(1, EARLY, "120503", "2022-03-31", 2)],
        [(2, LATE, "120503", "2022-03-30", 9), *invalid_rows],
    ):
        reports.live_value_job(ticks.deliver(*rows), root, output).run_available()
    assert_same_rows(
        read_table(spark, output, reports.LIVE_VALUES).select(
            "schema_code", "price_time", "live_value"
        ),
        [
            ("120503", parse_timestamp("2022-03-31"), 181),
            ("200001", None, 1025),
            ("200002", None, 0),
        ],
    )


def test_alerts_prune_to_batch_months_and_compare_prices_across_gaps(
    spark, root, inbox, months_read
):
    def ingest_and_get_alerts(*prices):
        months_read.clear()
        alerts.nav_alerts_job(
            ticks.deliver(*((0, EARLY, "A", *price) for price in prices)), root
        ).run_available()
        return alerts.active_alerts(Warehouse(spark, root)).select(
            "previous_value", "tick_value"
        )

    ticks = inbox(INCOMING_TICKS)
    initial_prices = [
        ("2020-01-06", 98),
        ("2020-01-07", 99),
        ("2020-01-08", 100.5),
        ("2021-06-01", 104),
    ]
    assert_same_rows(ingest_and_get_alerts(*initial_prices), [(100.5, 104)])
    assert_same_rows(
        ingest_and_get_alerts(("2022-03-01", 110)), [(100.5, 104), (104, 110)]
    )
    assert months_read["watched_prices"] == {"2022-03"}
    assert_same_rows(ingest_and_get_alerts(("2020-09-01", 102)), [(104, 110)])
    assert months_read["watched_prices"] == {"2020-09"}


def test_trade_price_join_prunes_to_batch_months(spark, root, inbox, months_read):
    trades = inbox(INCOMING_TXNS)
    ticks = inbox(INCOMING_TICKS)
    days = ["2019-05-06", "2022-03-01"]
    stream = trades.deliver(
        *((i, EARLY, "F", "T", "A", "PURCHASE", day, 10) for i, day in enumerate(days))
    )
    trade_prices.trade_prices_job(
        stream, ticks.deliver((0, EARLY, "A", "2020-01-06", 7)), root
    ).run_available()
    for day in days:
        months_read.clear()
        trade_prices.trade_prices_job(
            stream, ticks.deliver((1, LATE, "A", day, 9)), root
        ).run_available()
        assert months_read["seen_trades"] == months_read["seen_prices"] == {day[:7]}
    assert_same_rows(
        read_table(spark, root, trade_prices.TRADE_PRICES).select("record_id"),
        [(0,), (1,)],
    )


def test_late_and_corrected_prices_update_alerts(spark, root, inbox):
    def deliver_and_make_job(fetched_at, *prices):
        rows = [(0, fetched_at, "A", f"2022-03-0{day}", value) for day, value in prices]
        return alerts.nav_alerts_job(ticks.deliver(*rows), root)

    def get_active_alerts():
        return alerts.active_alerts(Warehouse(spark, root)).select(
            "previous_value", "tick_value"
        )

    ticks = inbox(INCOMING_TICKS)
    deliver_and_make_job(
        EARLY, (1, 100), (3, 104), (4, 1040), (5, 105), (7, 107)
    ).run_available()
    assert_same_rows(get_active_alerts(), [(100, 104), (104, 1040), (1040, 105)])
    deliver_and_make_job("2022-03-31", (5, 1))
    crash_then_restart(
        deliver_and_make_job(LATE, (2, 102), (4, 104), (6, 110)).run_available
    )
    assert_same_rows(get_active_alerts(), [(105, 110), (110, 107)])


def test_trades_join_to_prices_regardless_of_arrival_order(spark, root, inbox):
    def make_trade(record_id, day):
        return record_id, EARLY, "F", "T", "A", "PURCHASE", f"{day} 11:00", 10

    trades = inbox(INCOMING_TXNS)
    ticks = inbox(INCOMING_TICKS)
    streams = trades.deliver(make_trade(1, EARLY)), ticks.deliver(
        (1, EARLY, "A", LATE, 8)
    )
    trade_prices.trade_prices_job(*streams, root).run_available()
    assert read_table(spark, root, trade_prices.TRADE_PRICES).isEmpty()
    prices = [
        (2, LATE, "A", EARLY, 9),
        (3, LATE, "A", f"{LATE} 15:00", 8),
        (4, LATE, "A", LATE, 7),
    ]
    streams = trades.deliver(make_trade(1, EARLY), make_trade(2, LATE)), ticks.deliver(
        *prices
    )
    crash_then_restart(trade_prices.trade_prices_job(*streams, root).run_available)
    joined_df = read_table(spark, root, trade_prices.TRADE_PRICES).select(
        "record_id", "tick_value", "price_gap"
    )
    assert_same_rows(joined_df, [(1, 9, 1), (2, 8, 2), (2, 7, 3)])
