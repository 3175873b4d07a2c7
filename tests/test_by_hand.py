"""Tests for reports against hand-computed values. All funds, accounts and payloads are synthetic."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from fundloom.operators import (
    audits,
    closes,
    estimates,
    folios,
    growth,
    holdings,
    portfolio,
)
from fundloom.operators.index_comparison import value_vs_index
from fundloom.plans.net_worth import household_net_worth
from fundloom.queries.catalog import REPORTS
from fundloom.schemas import FUNDS, INCOMING_TXNS, LEDGER, PAYLOADS, TICKS
from tests.samples import (
    RUN_TIME,
    make_dashboard,
    make_fund_details,
    make_payloads,
    order,
    make_transactions_page,
    sample,
    store_samples,
)
from tests.support import as_tuples, assert_same_rows, parse_timestamp, make_table


@pytest.fixture
def funds(spark):
    return sample(spark, FUNDS)


@pytest.fixture
def ledger(spark):
    return sample(spark, LEDGER)


@pytest.fixture
def ticks(spark):
    return sample(spark, TICKS)


def test_asset_summary(ledger, funds, ticks):
    assert_same_rows(
        growth.asset_summary(ledger, funds, ticks, "2019-03-27").drop("name", "type"),
        [
            ("120503", 3512.5, 4525, 1012.5, 0.09),
            ("200001", 1000, 1025, 25, None),
            ("200002", -60, 0, 60, None),
        ],
    )


def test_cagr_since_first_tick_and_nav_trend(spark):
    prices = [
        ("A", date(2000, 1, 1) + timedelta(1461 * step), 16**step) for step in range(3)
    ]
    ticks = make_table(
        spark, TICKS, [*prices, ("B", "2021-01-01", 1), ("B", "2021-12-31", 2)]
    )
    assert_same_rows(
        growth.cagr_since_first_tick(ticks).select("schema_code", "cagr"),
        [("A", 1.0), ("B", None)],
    )
    assert_same_rows(growth.nav_trend(ticks, min_closes=3), [("A", 3, 2.0, 256.0, 1.0)])


def test_daily_returns_and_moving_averages(spark):
    ticks = make_table(
        spark,
        TICKS,
        [("A", date(2021, 1, 1) + timedelta(2 * nav), nav) for nav in range(1, 202)],
    )
    assert_same_rows(
        closes.daily_returns(ticks)
        .filter("nav IN (1, 50, 201)")
        .drop("schema_code", "day", "previous_day"),
        [(1, None, None, None), (50, 1 / 49, 25.5, None), (201, 0.005, 176.5, 101.5)],
    )


def test_folio_positions_and_corrections_handle_redelivered_records(
    spark, ledger, funds
):
    records = [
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
        (
            2,
            "2022-05-01",
            "F1",
            "T1",
            "120503",
            "PURCHASE",
            "2019-03-27",
            40,
            110,
            4400,
        ),
        (3, "2022-04-01", "F1", "T4", "120503", "REDEEM", "2020-01-10", 20, 50, 1000),
        (4, "2022-04-01", "F2", "U1", "120503", "REDEEM", "2020-01-10", 1, 1, 1),
    ]
    incoming_txns = make_table(spark, INCOMING_TXNS, records)
    assert_same_rows(
        folios.folio_positions(incoming_txns, funds),
        [("F1", "120503", 2, 60, 3400, 3000.0)],
    )
    corrections = audits.ledger_corrections(ledger, incoming_txns, funds).select(
        "txn_id", "code_conflict", "type_conflict"
    )
    assert_same_rows(corrections, [("T1", False, False), ("T4", True, True)])


def test_detects_stale_and_revised_navs(funds, ticks, ledger):
    assert_same_rows(
        audits.stale_nav_check(funds, ticks, ledger)
        .filter("schema_code < '4'")
        .select("status", "value_gap"),
        [
            ("differs", Decimal("-335.4292")),
            ("differs", -75),
            ("differs", 0),
            ("no_ticks", None),
        ],
    )
    assert_same_rows(
        audits.nav_revisions(ticks),
        [
            (
                "200002",
                parse_timestamp("2019-03-27"),
                2,
                9,
                Decimal("9.1"),
                Decimal("9.1"),
            )
        ],
    )


def test_gross_flows_and_heavy_hitter_funds(ledger):
    fund_txns = ledger.filter("schema_code = '120503'")
    expected_flows = [
        ("120503", "PURCHASE", 2, 4472.5, 110.5),
        ("120503", "REDEEM", 1, 960, 20),
    ]
    assert_same_rows(portfolio.gross_flows(fund_txns), expected_flows)
    assert_same_rows(
        portfolio.gross_amounts(fund_txns),
        [("120503", "PURCHASE", 4472.5), ("120503", "REDEEM", 960)],
    )
    assert_same_rows(
        portfolio.gross_units(fund_txns),
        [("120503", "PURCHASE", 110.5), ("120503", "REDEEM", 20)],
    )
    assert_same_rows(
        estimates.get_heavy_hitter_funds(ledger, 0.25),
        [("120503", 3, 7), ("200002", 2, 7)],
    )


def test_reconciles_only_latest_dashboards_with_ledger(spark, ledger):
    account_holdings = [
        ("a", "200001"),
        ("a", "120503"),
        ("b", "120503"),
        ("c", "200002"),
    ]
    payloads = make_payloads(
        spark,
        *(
            make_dashboard(account, ("s", "F", code))
            for account, code in account_holdings
        )
    )
    assert_same_rows(
        holdings.holdings_vs_ledger(payloads, ledger),
        [
            ("120503", 2, 90.5, "both"),
            ("200001", 0, 50, "owned_only"),
            ("200002", 1, 0, "listed_only"),
        ],
    )


def test_reports_support_fund_and_column_selection(spark, root):
    warehouse = store_samples(spark, root)
    payloads = (
        make_dashboard("acct", ("alpha", "F1", "A"), ("alpha", "F2", "A")),
        make_fund_details("alpha", "A"),
        make_fund_details("x", "X"),
    )
    warehouse.replace(PAYLOADS, make_payloads(spark, *payloads))
    warehouse.publish()

    def run_report(name, **options):
        return REPORTS[name].run(spark, root, **options)

    assert_same_rows(
        run_report("fund_cagr", codes=["120503"]).select("schema_code", "cagr"),
        [("120503", 0.09)],
    )
    first_tick_dates = run_report("first_tick_date", codes=["400001", "none"]).select(
        "schema_code", "first_day"
    )
    assert_same_rows(first_tick_dates, [("400001", "2020-02-29"), ("none", None)])
    assert_same_rows(run_report("holding_keys"), [("F1", "A"), ("F2", "A")])
    assert_same_rows(run_report("holding_keys", columns=["search_id"]), [("alpha",)])
    assert as_tuples(run_report("held_payloads").select("body")) == [payloads[1][-1:]]


def test_household_net_worth_deduplicates_joint_folios_and_redelivered_transactions(
    spark, root
):
    store_samples(spark, root, FUNDS)
    payloads = make_payloads(
        spark,
        make_dashboard("b", ("s", "joint", "300001"), ("t", "own", "N")),
        make_dashboard("a", ("s", "joint", "300001")),
        make_fund_details("t", "N", nav=3),
        make_transactions_page(
            "300001",
            "joint",
            order("T", "300001"),
            order("R", "300001", "REDEEM", 30, units=4),
        ),
        make_transactions_page("300001", "joint", order("T", "N", "REDEEM", 120)),
        make_transactions_page(
            "N", "own", order("U", "N"), order("V", "unlisted"), order("W", None)
        ),
    )
    assert_same_rows(
        household_net_worth(payloads, root),
        [("a", "debt", 1, 90, 600), ("a", "stocks-mf", 1, 100, 30)],
    )


def test_cash_flows_compound_at_median_index_return_from_next_day(spark):
    # On 3 January one index fund quadruples and the other has no close, so the median growth factor is 2.
    prices = [
        ("I", "2021-01-01", 1),
        ("I", "2021-01-03", 4),
        ("J", "2021-01-02", 5),
        ("J", "2021-01-04", 15),
    ]
    trades = [
        ("T1", "A", "PURCHASE", "2020-06-01", 1, 10, 100),
        ("T2", "A", "REDEEM", "2021-01-03 09:00", 1, 2, 50),
    ]
    funds = make_table(
        spark,
        FUNDS,
        [("A", "", "debt", 0, 60), ("I", "", "index", 0, 1), ("J", "", "index", 0, 1)],
    )
    ledger = make_table(spark, LEDGER, trades)
    ticks = make_table(spark, TICKS, prices)
    assert_same_rows(
        value_vs_index(ledger, funds, ticks), [("A", 50, 480, 450.0, 30.0)]
    )
    assert_same_rows(
        value_vs_index(ledger, funds.filter("type = 'debt'"), ticks),
        [("A", 50, 480, 50.0, 430.0)],
    )
