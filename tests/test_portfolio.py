"""Test portfolio netting and valuation against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from fundloom.operators import portfolio
from fundloom.schemas import FUNDS, LEDGER
from tests.samples import sample
from tests.support import as_tuples, assert_same_rows, make_table


@pytest.fixture
def ledger(spark):
    return sample(spark, LEDGER)


@pytest.fixture
def funds(spark):
    return sample(spark, FUNDS)


def test_positions_require_purchase_and_may_be_closed_or_negative(ledger, funds):
    assert_same_rows(
        portfolio.fund_positions(ledger, funds),
        [
            ("120503", Decimal("3512.5"), Decimal("90.5"), 50, 4525),
            ("200001", 1000, 50, Decimal("20.5"), 1025),
            ("200002", -60, 0, 12, 0),
            (None, 70, 7, None, None),
        ],
    )


def test_invested_by_type_and_portfolio_totals(ledger, funds):
    expected_by_type = [
        ("stocks-elss", Decimal("3512.5")),
        ("stocks-mf", 940),
        (None, 70),
    ]
    assert_same_rows(portfolio.invested_by_type(ledger, funds), expected_by_type)
    assert_same_rows(portfolio.invested_value(ledger), [(Decimal("4522.5"),)])
    assert_same_rows(portfolio.current_value(ledger, funds), [(5550,)])


def test_empty_ledger_has_null_totals_and_no_type_breakdown(ledger, funds):
    empty_ledger = ledger.limit(0)
    assert_same_rows(portfolio.invested_by_type(empty_ledger, funds), [])
    assert_same_rows(portfolio.invested_value(empty_ledger), [(None,)])
    assert_same_rows(portfolio.current_value(empty_ledger, funds), [(None,)])
    assert_same_rows(
        portfolio.dashboard_totals(empty_ledger, funds), [(True, None, None, None)]
    )


def test_unknown_fund_counts_as_invested_but_has_no_type_or_value(spark, funds):
    ledger = make_table(
        spark, LEDGER, [("T1", "0120503", "PURCHASE", "2020-01-01", 1, 5, 5)]
    )
    assert_same_rows(
        portfolio.dashboard_totals(ledger, funds),
        [(False, None, 5, None), (True, None, 5, None)],
    )
    assert_same_rows(portfolio.allocation_by_type(ledger, funds), [])


def test_traded_fund_names_include_closed_and_redemption_only_funds(ledger, funds):
    expected = [("Alpha Tax Saver",), ("Beta Growth",), ("Gamma Liquid",), (None,)]
    assert_same_rows(portfolio.traded_fund_names(ledger, funds), expected)


def test_fund_info_is_sorted_and_ignores_duplicate_or_unknown_codes(funds):
    result = portfolio.fund_info(funds, ["400001", "120503", "400001", "missing"])
    assert [row[0] for row in as_tuples(result)] == ["120503", "400001"]
    assert portfolio.fund_info(funds, "120503").count() == 1


def test_unknown_transaction_type_raises(ledger):
    with pytest.raises(ValueError, match="purchase"):
        portfolio.transactions_of_type(ledger, "purchase")


def test_allocation_share_is_null_when_total_value_is_zero(ledger, funds):
    closed_position_txns = ledger.filter("schema_code = '200002'")
    assert_same_rows(
        portfolio.allocation_by_type(closed_position_txns, funds),
        [("stocks-mf", 1, 0, None, 0.0)],
    )


def test_monthly_cash_flows_include_redemption_before_first_purchase(spark, funds):
    rows = [
        ("T1", "300001", "REDEEM", "2020-01-31 23:59", 1, 1, 30),
        ("T2", "300001", "PURCHASE", "2020-03-01", 1, 1, 100),
        ("T3", "400001", "REDEEM", "2020-03-01", 1, 1, 7),
    ]
    assert_same_rows(
        portfolio.monthly_cash_flows(make_table(spark, LEDGER, rows), funds),
        [
            ("debt", date(2020, 1, 1), 0, 30, -30, -30),
            ("debt", date(2020, 3, 1), 100, 0, 100, 70),
        ],
    )
