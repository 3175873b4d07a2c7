"""Tests for the CAGR formula, its rounding, and cases where the rate is undefined."""

import random
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql.functions import col

from fundloom.functions.rates import cagr, rounded_ratio
from fundloom.operators import growth
from fundloom.schemas import CAGR_REQUESTS, FUNDS, PRICE_TYPE, TICKS, Table
from tests.samples import TICK_ROWS, sample
from tests.support import as_tuples, assert_same_rows, make_table

PRICE_PAIRS = Table("pairs", {"start": PRICE_TYPE, "end": PRICE_TYPE, "years": "int"})


def test_cagr_matches_known_values(spark):
    cases = {
        (10000, 100000, 5): 0.5848931925,
        ("42.4778", "46.2936", 1): 0.09,
        (1, "1.0005", 1): 0.001,
        (1, "12.3456", 1): 11.35,
        (10, 20, 3): 0.2599210499,
        (10, 0, 1): -1,
    }
    rates = make_table(spark, PRICE_PAIRS, cases).select(
        cagr(col("start"), col("end"), col("years"))
    )
    assert [rate for (rate,) in as_tuples(rates)] == pytest.approx(
        list(cases.values()), abs=1e-9
    )


@pytest.mark.parametrize("digits", [1, 4, 8])
def test_rounded_ratio_matches_decimal_division(spark, digits):
    rng = random.Random(digits)
    random_pairs = [
        (rng.randint(1, 10 ** rng.randint(1, 10) - 1), rng.randint(0, 10**9))
        for _ in range(3000)
    ]
    ties = [
        (2000 * factor, factor * odd)
        for factor in (1, 3, 77, 4999)
        for odd in range(2001, 19999, 26)
    ]
    extremes = [(1, 10**10 - 1), (10**10 - 1, 1), (1000, 1), (10**10 - 1, 10**10 - 2)]
    pairs = [
        (Decimal(start).scaleb(-4), Decimal(end).scaleb(-4))
        for start, end in random_pairs + ties + extremes
    ]
    ratios = make_table(spark, PRICE_PAIRS, pairs).select(
        rounded_ratio(col("end"), col("start"), digits)
    )
    decimal_context = Context(prec=digits, rounding=ROUND_HALF_UP)
    assert as_tuples(ratios) == [
        (float(decimal_context.divide(end, start)),) for start, end in pairs
    ]


def test_fund_cagr_returns_rate_or_failure_status(spark):
    ticks = make_table(
        spark,
        TICKS,
        [*TICK_ROWS, *TICK_ROWS, ("zero", "2019-03-27", 0), ("zero", "2020-03-27", 5)],
    )
    assert_same_rows(
        growth.fund_cagr(ticks, "2019-03-27", 1),
        [
            ("120503", Decimal("42.4778"), Decimal("46.2936"), 0.09, "ok"),
            ("200001", 18, None, None, "missing"),
            ("200002", None, 11, None, "ambiguous"),
            ("zero", 0, 5, None, "invalid"),
        ],
    )


def test_rounding_can_be_disabled(spark):
    rates = growth.fund_cagr(
        sample(spark, TICKS), "2019-03-27", 1, ratio_digits=None
    ).filter("status = 'ok'")
    assert rates.first().cagr == pytest.approx(0.0898304526)


def test_rejects_period_under_one_year(spark):
    with pytest.raises(ValueError, match="years"):
        growth.fund_cagr(sample(spark, TICKS), "2019-03-27", 0)


def test_requests_with_leap_days_nulls_and_out_of_range_periods(spark):
    requests = [
        (1, "400001", "2020-02-29", 1),
        (2, "400001", "2020-02-29", 7979),
        (3, "400001", "2020-02-29", 7980),
        (4, "400001", "2020-02-29", 2**31 - 1),
        (5, "400001", "2020-02-29", 0),
        (6, "400001", "2020-02-29", None),
        (7, "400001", None, 1),
        (8, None, "2020-02-29", 1),
    ]
    assert_same_rows(
        growth.cagr_for_requests(
            make_table(spark, CAGR_REQUESTS, requests), sample(spark, TICKS)
        ),
        [(1, 10, 11, 0.1, "ok"), (2, 10, None, None, "missing")]
        + [(request_id, None, None, None, "bad_request") for request_id in range(3, 9)],
    )


def test_rolling_windows_require_exact_anniversary_date(spark):
    nav_by_date = {
        "2020-02-28": 10,
        "2020-02-29": 20,
        "2020-03-02": 5,
        "2021-02-28": 15,
        "2021-03-01": 7,
        "2024-02-29": 320,
    }
    ticks = make_table(
        spark, TICKS, [("A", day, nav) for day, nav in nav_by_date.items()]
    )
    assert_same_rows(
        growth.rolling_cagr(ticks, spans=(1, 4)),
        [("A", 1, 2, 1, -0.25, -0.25, 0.5), ("A", 4, 1, 0, 1.0, 1.0, 1.0)],
    )


def test_funds_with_equal_rounded_ratios_share_a_rank(spark):
    end_navs = {"A": "12.0001", "B": "12.0002", "C": "11"}
    rows = [(code, "2022-03-31 18:00", nav) for code, nav in end_navs.items()] + [
        (c, "2021-03-24", 10) for c in end_navs
    ]
    ticks = make_table(
        spark, TICKS, [*rows, ("stale", "2021-03-23", 10), ("stale", "2022-03-31", 99)]
    )
    funds = make_table(
        spark, FUNDS, [(code, code, "debt") for code in [*end_navs, "stale"]]
    )
    assert_same_rows(
        growth.trailing_cagr_ranks(ticks, funds, "2022-03-31"),
        [
            ("A", 1, "debt", 0.2, 1, 3),
            ("B", 1, "debt", 0.2, 1, 3),
            ("C", 1, "debt", 0.1, 3, 3),
        ],
    )
