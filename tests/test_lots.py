"""Tests that compare cost basis accounting with a row-by-row reference implementation."""

import random
from collections import defaultdict, deque
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest

from fundloom.operators import lots
from fundloom.schemas import FUNDS, LEDGER
from tests.support import assert_same_rows, make_table

SMALL_BLOCK_SIZE = 8
NAV = Decimal("12.5")


@dataclass
class ReferenceLedger:
    """Reference model that tracks one fund's unit balance, cost basis and FIFO lots."""

    balance: Decimal = Decimal(0)
    cost_basis: Fraction = Fraction(0)
    was_purchased: bool = False
    open_lots: deque = field(default_factory=deque)
    balances: list = field(default_factory=list)
    sales: list = field(default_factory=list)

    @property
    def units(self):
        return sum(qty for _, _, qty in self.open_lots)

    @property
    def average_cost(self):
        return float(self.cost_basis) / float(self.units) if self.units else None

    def book(self, txn_id, txn_type, price, qty, amount):
        self.balance += qty if txn_type == "PURCHASE" else -qty
        self.balances.append(
            (txn_id, self.balance, txn_type == "REDEEM" and self.balance < 0)
        )
        if qty > 0 and txn_type == "PURCHASE":
            self.open_lots.append((txn_id, price, qty))
            self.cost_basis += Fraction(amount)
            self.was_purchased = True
        elif qty > 0:
            self.sell(txn_id, price, qty)

    def sell(self, txn_id, price, qty):
        if self.units:
            self.cost_basis *= 1 - Fraction(min(qty, self.units)) / Fraction(self.units)
        remaining_qty, cost, lot_count = qty, 0, 0
        while remaining_qty and self.open_lots:
            lot_id, lot_price, lot_qty = self.open_lots.popleft()
            matched_qty = min(remaining_qty, lot_qty)
            remaining_qty = remaining_qty - matched_qty
            cost = cost + matched_qty * lot_price
            lot_count = lot_count + 1
            if matched_qty < lot_qty:
                self.open_lots.appendleft((lot_id, lot_price, lot_qty - matched_qty))
        self.sales.append(
            (
                txn_id,
                qty - remaining_qty,
                remaining_qty,
                lot_count,
                cost,
                (qty - remaining_qty) * price - cost,
            )
        )


@pytest.fixture(scope="module")
def rows():
    """Generate rows with few distinct dates and quantities so that ties, full redemptions and oversells are common."""
    rng = random.Random(7)
    quantities = [
        Decimal(text) for text in ("-1", "0", "0.001", "1", "1", "2", "2", "3", "7.5")
    ]
    return [
        (
            f"T{rng.getrandbits(40)}",
            rng.choice(["hot"] * 6 + ["a", "b", "c", "unknown", None]),
            rng.choice(["PURCHASE", "REDEEM"]),
            f"2021-01-{rng.randint(1, 28):02d}",
            Decimal(rng.choice([0, rng.randint(1, 10**7)])).scaleb(-4),
            rng.choice(quantities),
            Decimal(rng.randint(-100, 10**5)).scaleb(-2),
        )
        for _ in range(500)
    ] + [("only", "sold", "REDEEM", "2021-01-01", Decimal(1), Decimal(1), Decimal(1))]


@pytest.fixture(scope="module")
def books(rows):
    reference_ledgers = defaultdict(ReferenceLedger)
    for txn_id, code, txn_type, _, *numeric_fields in sorted(
        rows, key=lambda row: (row[3], row[2] == "REDEEM", row[0])
    ):
        if code is not None:
            reference_ledgers[code].book(txn_id, txn_type, *numeric_fields)
    return reference_ledgers


@pytest.fixture
def ledger(spark, rows):
    return make_table(spark, LEDGER, rows)


def test_running_balances(ledger, books):
    balances = lots.running_balances(ledger, SMALL_BLOCK_SIZE).select(
        "txn_id", "units_after", "oversold"
    )
    assert_same_rows(
        balances, [row for fund in books.values() for row in fund.balances]
    )


def test_realized_gains(ledger, books):
    gains = lots.fifo_realized_gains(ledger, SMALL_BLOCK_SIZE).drop("schema_code")
    assert_same_rows(gains, [row for fund in books.values() for row in fund.sales])


def test_open_lots(spark, ledger, books):
    funds = make_table(
        spark,
        FUNDS,
        [(code, code, "debt", 1, NAV) for code in books if code != "unknown"],
    )
    assert_same_rows(
        lots.open_lots(ledger, funds, SMALL_BLOCK_SIZE).select(
            "txn_id", "open_qty", "unrealized_gain"
        ),
        [
            (txn_id, qty, None if code == "unknown" else qty * (NAV - price))
            for code, fund in books.items()
            for txn_id, price, qty in fund.open_lots
        ],
    )


def test_average_cost(ledger, books):
    assert_same_rows(
        lots.average_cost(ledger, SMALL_BLOCK_SIZE),
        [
            (code, fund.units, float(fund.cost_basis), fund.average_cost)
            for code, fund in books.items()
            if fund.was_purchased
        ],
    )


def test_capital_gains_are_split_by_holding_period_and_tax_year(spark):
    rows = [
        ("old", "A", "PURCHASE", "2020-03-30 15:00", 10, 2),
        ("a year to the day", "A", "PURCHASE", "2020-03-31", 20, 5),
        ("last day", "A", "REDEEM", "2021-03-31", 30, 3),
        ("first day", "A", "REDEEM", "2021-04-01", 15, 9),
    ]
    assert_same_rows(
        lots.capital_gains_by_year(make_table(spark, LEDGER, rows), rows_per_block=1),
        [
            ("A", date(2020, 4, 1), "long", 2, 20, 40),
            ("A", date(2020, 4, 1), "short", 1, 20, 10),
            ("A", date(2021, 4, 1), "long", 4, 80, -20),
        ],
    )


def test_elss_lock_in_ends_on_third_anniversary(spark):
    purchases = [("2019-03-31 15:00", 5), ("2019-04-01", 7), ("2022-04-01", 100)]
    rows = [
        (code + time, code, "PURCHASE", time, 1, qty)
        for time, qty in purchases
        for code in ("saver", "other")
    ]
    ledger = make_table(
        spark, LEDGER, [*rows, ("sale", "saver", "REDEEM", "2022-03-31", 1, 2)]
    )
    funds = make_table(
        spark, FUNDS, [("saver", "", "stocks-elss"), ("other", "", "debt")]
    )
    assert_same_rows(
        lots.locked_units(ledger, funds, "2022-03-31"),
        [("saver", 7, 3, date(2022, 4, 1))],
    )
