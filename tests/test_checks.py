"""Boundary tests for column validation, key checks and audits, using synthetic invalid records."""

from datetime import date
from decimal import Decimal

from fundloom.operators import audits, folios, quality
from fundloom.operators.versions import fund_versions
from fundloom.schemas import (
    FUNDS,
    INCOMING_FUNDS,
    INCOMING_TICKS,
    INCOMING_TXNS,
    LEDGER,
    TICKS,
)
from tests.samples import LEDGER_ROWS, sample
from tests.support import assert_same_rows, parse_timestamp, make_table

FETCHED_AT = "2022-04-01"


def test_each_violation_is_reported_once(spark):
    invalid_fund = (2, FETCHED_AT, "c" * 21, "n" * 51, "Debt", None, "999999.99995")
    new_funds = [
        (1, FETCHED_AT, "", "🌱" * 50, "debt", "-1", "999999.999949"),
        invalid_fund,
        invalid_fund,
    ]
    violations = quality.delivery_violations(
        make_table(spark, INCOMING_FUNDS, new_funds),
        make_table(
            spark,
            INCOMING_TXNS,
            [
                (
                    3,
                    FETCHED_AT,
                    None,
                    "T",
                    None,
                    "SWITCH",
                    FETCHED_AT,
                    0,
                    "9999999.9995",
                    0,
                )
            ],
        ),
        make_table(spark, INCOMING_TICKS, [(4, FETCHED_AT, None, None, 0)]),
    )
    assert_same_rows(
        violations.drop("table_name"),
        [
            (2, "schema_code", "too_long"),
            (2, "name", "too_long"),
            (2, "type", "not_allowed"),
            (2, "expense_ratio", "required"),
            (2, "nav", "overflow"),
            (3, "txn_type", "not_allowed"),
            (3, "qty", "overflow"),
            (4, "tick_date", "required"),
        ],
    )


def test_validation_reports_first_matching_rejection_reason(spark):
    records = [
        (1, FETCHED_AT, "F", "x" * 21, "nobody", "SWITCH", None, 1, 1, 1),
        (2, FETCHED_AT, "F", "x" * 21, "nobody", "SWITCH", FETCHED_AT, 1, 1, 1),
        (3, FETCHED_AT, "F", "T", "nobody", "SWITCH", FETCHED_AT, 1, 1, 1),
        (4, FETCHED_AT, "F", "T", " 120503", "REDEEM", FETCHED_AT, 1, 1, 1),
        (5, FETCHED_AT, "F", "T", None, "REDEEM", FETCHED_AT, 1, 1, 1),
    ]
    validated = quality.validate_records(
        make_table(spark, INCOMING_TXNS, records), LEDGER, sample(spark, FUNDS)
    )
    reasons = ["bad_value", "too_long", "bad_type", "unknown_fund", None]
    assert_same_rows(validated.select("record_id", "reason"), enumerate(reasons, 1))


def test_null_keys_are_not_duplicates_or_orphans(spark):
    ledger = make_table(
        spark, LEDGER, [*LEDGER_ROWS, LEDGER_ROWS[0], (None, "999999"), (None, None)]
    )
    assert_same_rows(quality.duplicate_keys(ledger, ["txn_id"]), [("T1", 2)])
    assert_same_rows(
        quality.orphan_rows(ledger, sample(spark, FUNDS)).select("schema_code"),
        [("999999",)],
    )


def test_ledger_audit(spark):
    rows = [
        ("standing 1", "A", "PURCHASE", "2021-01-05", 10, 100, 1010),
        ("standing 2", "A", "PURCHASE", "2021-01-05", 10, 100, 1010),
        ("twin 1", "A", "PURCHASE", "2021-01-05 10:00", 1, 1, 2),
        ("twin 2", "A", "PURCHASE", "2021-01-05 10:00", 1, 1, 2),
        ("off", "B", "REDEEM", "2021-01-06", 10, 100, "1010.01"),
        ("blank", None, "REDEEM", "2021-01-06", 0, 1, 0),
    ]
    assert_same_rows(
        audits.ledger_audit(make_table(spark, LEDGER, rows)).select("txn_id", "issue"),
        [
            ("twin 2", "double_booking"),
            ("off", "never_purchased"),
            ("off", "amount_mismatch"),
            ("blank", "no_code"),
            ("blank", "not_positive"),
        ],
    )


def test_price_check_allows_exactly_one_percent_deviation(spark):
    trades = {
        "exact": ("2021-01-08", "10.1"),
        "over": ("2021-01-01", "9.8999"),
        "late": ("2021-01-09", "10"),
    }
    ledger = make_table(
        spark,
        LEDGER,
        [(txn_id, "A", "PURCHASE", *trade) for txn_id, trade in trades.items()],
    )
    issues = audits.trade_price_check(
        ledger, make_table(spark, TICKS, [("A", "2021-01-01 18:30", 10)])
    )
    assert_same_rows(
        issues.select("txn_id", "nav", "issue"),
        [("over", 10, "off_price"), ("late", None, "no_price")],
    )


def test_detects_nav_gaps_and_stale_histories(spark):
    fund_dates = [
        ("A", "2021-01-01"),
        ("A", "2021-01-08"),
        ("A", "2021-01-16"),
        ("B", "2021-01-08"),
        (None, "2022-01-01"),
    ]
    assert_same_rows(
        audits.nav_gaps(
            make_table(spark, TICKS, [(*fund_date, 0) for fund_date in fund_dates])
        ),
        [
            ("A", date(2021, 1, 8), date(2021, 1, 16), 8),
            ("B", date(2021, 1, 8), None, 8),
        ],
    )


def test_reverting_to_earlier_values_creates_new_version(spark):
    name_history = [
        (1, 1, "old"),
        (2, 2, "old"),
        (3, 3, "lost"),
        (4, 3, "new"),
        (5, 4, None),
        (6, 5, "old"),
    ]
    rows = [
        (record_id, f"2022-04-0{day}", "A", name, "debt", 1, record_id)
        for record_id, day, name in name_history
    ]
    records = make_table(spark, INCOMING_FUNDS, rows)
    april_1, april_3, april_5 = (
        parse_timestamp(f"2022-04-0{day}") for day in (1, 3, 5)
    )
    assert_same_rows(
        fund_versions(records, rows_per_block=1).select(
            "version", "name", "valid_from", "valid_to"
        ),
        [
            (1, "old", april_1, april_3),
            (2, "new", april_3, april_5),
            (3, "old", april_5, None),
        ],
    )


def test_corrected_amount_ends_recurring_purchase_streak(spark):
    months = [
        "2020-11",
        "2020-12",
        "2021-01",
        "2021-01",
        "2021-02",
        "2021-03",
        "2021-04",
    ]
    rows = [
        (n, FETCHED_AT, "F", f"T{n}", "A", "PURCHASE", f"{month}-05", 1, 1, 500)
        for n, month in enumerate(months)
    ]
    correction = (
        9,
        FETCHED_AT,
        "G",
        "T4",
        "B",
        "REDEEM",
        "2021-02-05",
        1,
        1,
        "500.000001",
    )
    assert_same_rows(
        folios.recurring_purchases(
            make_table(spark, INCOMING_TXNS, [*rows, rows[0], correction])
        ),
        [("F", "A", Decimal(500), date(2020, 11, 1), date(2021, 1, 1), 3, 4)],
    )
