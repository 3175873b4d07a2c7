"""Test portfolio value, returns and risk against hand-calculated results."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import median
from fundloom.operators import performance, risk
from fundloom.schemas import FUNDS, LEDGER, TICKS
from tests.support import as_tuples, assert_same_rows, make_table


def make_daily_prices(code, navs):
    return [
        (code, date(2021, 1, 1) + timedelta(day_offset), nav)
        for day_offset, nav in enumerate(navs)
    ]


def test_value_history_includes_fund_from_first_purchase_at_latest_close(spark):
    trades = [
        ("T1", "A", "REDEEM", "2021-01-01", 1, 1, 5),
        ("T2", "A", "PURCHASE", "2021-01-02 15:00", 1, 3, 30),
        ("T3", "B", "PURCHASE", "2021-01-04", 1, 1, 7),
        ("T4", None, "PURCHASE", "2021-02-01", 1, 1, 1),
    ]
    ticks = make_table(
        spark,
        TICKS,
        [("A", "2019-01-01", 10), ("A", "2021-01-03", 11), ("B", "2021-01-05", 9)],
    )
    assert_same_rows(
        performance.portfolio_value_history(make_table(spark, LEDGER, trades), ticks),
        [
            (date(2021, 1, 1), 0, 0, 0, 0),
            (date(2021, 1, 2), 1, 0, 20, 25),
            (date(2021, 1, 3), 1, 0, 22, 25),
            (date(2021, 1, 4), 1, 1, 22, 32),
        ],
    )


def test_time_weighted_return_is_independent_of_cash_flows(spark):
    trades = [
        ("T1", "A", "PURCHASE", "2021-01-10", 1, 1, 1),
        ("T2", "A", "PURCHASE", "2021-03-01", 1, 1000, 1),
    ]
    closes = {
        "2021-01-05": 5,
        "2021-01-10": 10,
        "2021-01-20": 12,
        "2021-03-01": 6,
        "2021-03-31": 9,
        "2021-04-01": 1,
    }
    ticks = make_table(spark, TICKS, [("A", day, nav) for day, nav in closes.items()])
    assert_same_rows(
        performance.time_weighted_return(make_table(spark, LEDGER, trades), ticks),
        [
            (date(2021, 1, 1), 1.2, 1.2),
            (date(2021, 2, 1), 1.0, 1.2),
            (date(2021, 3, 1), 0.75, 0.9),
        ],
    )


def test_drawdown_breaks_ties_by_earliest_trough_and_latest_peak(spark):
    rows = (
        make_daily_prices("ties", [10, 8, 10, 5, 9, 20, 10])
        + make_daily_prices("rising", [1, 1, 2])
        + make_daily_prices("sunk", [4, 3])
    )
    assert_same_rows(
        risk.max_drawdown(make_table(spark, TICKS, rows)),
        [
            ("ties", 0.5, date(2021, 1, 3), date(2021, 1, 4), date(2021, 1, 6)),
            ("rising", 0.0, None, None, None),
            ("sunk", 0.25, date(2021, 1, 1), date(2021, 1, 2), None),
        ],
    )


def test_block_partitioned_median_is_exact(spark):
    returns = spark.range(1001).selectExpr(
        "CAST(id AS STRING) AS schema_code",
        "id % 4 AS day",
        "id * 7919 % 331 / 100 AS log_return",
    )
    assert_same_rows(
        risk.daily_median_return(returns, 10),
        returns.groupBy("day").agg(median("log_return")),
    )


def test_beta_and_correlation_are_null_for_constant_series(spark):
    ticks = make_table(
        spark,
        TICKS,
        make_daily_prices("flat", [10] * 40)
        + make_daily_prices("moving", [10, 11] * 20),
    )
    funds = make_table(
        spark, FUNDS, [("flat", "", "index", 0, 1), ("moving", "", "debt", 0, 1)]
    )
    ledger = make_table(
        spark,
        LEDGER,
        [
            (code, code, "PURCHASE", "2021-01-01", 1, 1, 1)
            for code in ("flat", "moving")
        ],
    )
    flat_risk, moving_risk = as_tuples(
        risk.fund_risk(ticks, funds).orderBy("schema_code")
    )
    assert flat_risk == ("flat", 39, 0.0, None)
    assert moving_risk == ("moving", 39, pytest.approx(1.532, abs=1e-3), None)
    assert_same_rows(
        risk.top_holding_correlations(ledger, funds, ticks),
        [("flat", "moving", 39, None)],
    )
