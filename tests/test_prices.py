"""Test exact price lookups and the rules for deriving closing prices from ticks."""

from datetime import date
from decimal import Decimal

import pytest

from fundloom.operators import closes, prices
from fundloom.schemas import FUNDS, TICKS
from tests.samples import sample
from tests.support import as_tuples, assert_same_rows, parse_timestamp, make_table


@pytest.fixture
def ticks(spark):
    return sample(spark, TICKS)


def test_ticks_on_matches_only_exact_timestamp(ticks):
    assert_same_rows(
        prices.ticks_on(ticks, "2019-03-27", 6),
        [("120503", parse_timestamp("2019-04-02"), 43)],
    )
    assert_same_rows(
        prices.ticks_on(ticks, date(2020, 3, 27)).select("schema_code"),
        [("120503",), ("200002",)],
    )


def test_endpoint_prices_are_sorted_oldest_first(ticks):
    rows = as_tuples(prices.endpoint_prices(ticks, "2019-03-27", 1, ["120503"]))
    assert [row[2] for row in rows] == [Decimal("42.4778"), Decimal("46.2936")]


def test_trailing_history_bounds_are_inclusive(ticks):
    assert prices.trailing_history(ticks, "2021-02-28", 12).count() == 5
    assert prices.trailing_history(ticks, "2020-03-27", 12).count() == 8
    assert prices.trailing_history(ticks, "2069-03-27").count() == 10


def test_nav_series_is_sorted_by_time_then_name_with_nulls_last(spark):
    rows = [
        ("unknown", "2020-01-01", 1),
        ("400001", "2020-01-01", 1),
        ("120503", "2020-01-02", 1),
    ]
    ticks = make_table(
        spark, TICKS, [*rows, ("200001", "2020-01-01", 1), (None, "2019-01-01", 1)]
    )
    series = as_tuples(prices.nav_series(ticks, sample(spark, FUNDS)))
    assert [row[2] for row in series] == [
        "Beta Growth",
        "Omega Index",
        None,
        "Alpha Tax Saver",
    ]


def test_first_tick_is_null_for_fund_without_ticks(ticks):
    assert_same_rows(
        prices.first_tick_date(ticks, ["120503", "300001"]),
        [
            (
                "120503",
                parse_timestamp("2019-03-27"),
                "2019-03-27",
                parse_timestamp("2019-03-28"),
            ),
            ("300001", None, None, None),
        ],
    )


def test_close_is_last_positive_price_by_tick_time_then_load_time_then_value(spark):
    ticks = make_table(
        spark,
        TICKS,
        [
            ("time", "2021-03-14 02:30", 1, "2021-04-01"),
            ("time", "2021-03-14 00:00", 2, "2021-05-01"),
            ("time", "2021-03-14 23:00", 0, "2021-05-01"),
            ("stored", "2021-03-14", 3, "2021-04-01 00:00:00.000001"),
            ("stored", "2021-03-14", 4, "2021-04-01"),
            ("stored", "2021-03-14", 5, None),
            ("value", "2021-03-14", 6, None),
            ("value", "2021-03-14", 7, None),
            ("value", "2021-03-14", 7, None),
            ("negative", "2021-03-14", -1),
            (None, "2021-03-14", 8),
        ],
    )
    expected = [("time", 1), ("stored", 3), ("value", 7)]
    assert_same_rows(closes.daily_closes(ticks).drop("day"), expected)
    endpoint_closes = closes.first_and_last_closes(ticks).drop("first_day", "last_day")
    assert_same_rows(endpoint_closes, [(code, nav, nav) for code, nav in expected])


def test_close_is_forward_filled_for_one_week_and_never_backfilled(spark):
    ticks = make_table(spark, TICKS, [("A", "2021-01-10", 1), ("A", "2021-01-12", 2)])
    days = spark.createDataFrame(
        [("A", date(2021, 1, day)) for day in (9, 11, 12, 19, 20)],
        ["schema_code", "day"],
    )
    navs = as_tuples(closes.with_recent_close(days, ticks).orderBy("day").select("nav"))
    assert navs == [(None,), (1,), (2,), (2,), (None,)]


def test_returns_skip_gaps_of_more_than_five_days(spark):
    ticks = make_table(
        spark,
        TICKS,
        [("A", "2021-01-01", 1), ("A", "2021-01-06", 1), ("A", "2021-01-12", 2)],
    )
    assert_same_rows(closes.log_returns(ticks), [("A", date(2021, 1, 6), 0.0)])


def test_monthly_return_is_null_after_missing_month(spark):
    ticks = make_table(
        spark,
        TICKS,
        [("A", "2020-12-31", 2), ("A", "2021-01-05", 3), ("A", "2021-03-01", 4)],
    )
    bars = closes.monthly_nav_bars(ticks).orderBy("month").select("month_return")
    assert as_tuples(bars) == [(None,), (0.5,), (None,)]
