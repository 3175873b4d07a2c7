"""Tests for fetch requests, holdings changes and household grouping, using synthetic dashboards."""

import random
from itertools import pairwise

from pyspark.sql.functions import collect_list, sort_array

from fundloom.operators import holdings
from fundloom.operators.components import connected_components
from tests.samples import (
    make_dashboard,
    make_fund_details,
    make_price_history,
    make_payloads,
    order,
    make_transactions_page,
    with_body,
)
from tests.support import assert_same_rows, parse_timestamp


def test_fetch_list_counts_landed_and_valid_responses(spark):
    payloads = make_payloads(
        spark,
        make_dashboard("acct", ("s", "F1", "A"), ("s", None, "B"), (None, "F2", None)),
        make_fund_details("s", "A"),
        with_body(make_fund_details("s", "A"), "{cut"),
        make_transactions_page("A", "other folio"),
        ("history", "A", "stray folio", None, make_price_history("A")[-1]),
    )
    assert_same_rows(
        holdings.fetch_list(payloads),
        [
            ("details", "s", None, 2, 1, parse_timestamp("2022-04-01 10:02")),
            ("transactions", "A", "F1", 0, 0, None),
            ("history", "A", None, 1, 1, parse_timestamp("2022-04-01 10:05")),
            ("history", "B", None, 0, 0, None),
        ],
    )


def test_fetch_is_incomplete_when_page_is_missing_or_last_page_is_full(spark):
    full_page = [order("T", "A")] * holdings.PAGE_SIZE
    payloads = make_payloads(
        spark,
        make_transactions_page("A", "whole", *full_page),
        make_transactions_page("A", "whole", page_no=1),
        make_transactions_page("A", "cut short", *full_page),
        with_body(make_transactions_page("A", "cut short", page_no=1), ""),
        make_transactions_page("A", "holed", page_no=3),
        make_transactions_page("A", "holed", page_no=3),
        make_transactions_page("A", "holed", *full_page, page_no=1),
    )
    fetches = holdings.incomplete_fetches(
        payloads.withColumn("fetched_at", payloads.fetched_at.cast("date"))
    )
    assert_same_rows(
        fetches.drop("request_key", "fetched_at"),
        [("cut short", 0, 0, True), ("holed", 3, 2, False)],
    )


def test_changes_skip_malformed_dashboards_and_treat_null_folios_as_equal(spark):
    payloads = make_payloads(
        spark,
        make_dashboard("acct", ("s", None, "A"), ("s", "F1", "B")),
        with_body(make_dashboard("acct"), "<html>"),
        make_dashboard(
            "acct",
            ("t", "F2", "B"),
            ("t", "F2", "B"),
            ("t", None, "A"),
            ("t", "F3", None),
        ),
        make_dashboard("acct"),
        make_dashboard("other", ("s", "F1", "C")),
    )
    assert_same_rows(
        holdings.holdings_changes(payloads, rows_per_block=1).drop(
            "account", "fetched_at"
        ),
        [
            (3, "F2", "B", "added"),
            (3, "F1", "B", "removed"),
            (4, "F2", "B", "removed"),
            (4, None, "A", "removed"),
        ],
    )


def test_detects_changes_in_large_account(spark):
    holding_rows = [("s", f"F{i}" if i % 2 else None, f"C{i}") for i in range(60_001)]
    payloads = make_payloads(
        spark,
        make_dashboard("acct", *holding_rows[:-1]),
        make_dashboard("acct", *reversed(holding_rows[1:])),
    )
    assert_same_rows(
        holdings.holdings_changes(payloads).select(
            "folio_number", "scheme_code", "change"
        ),
        [(None, "C0", "removed"), (None, "C60000", "added")],
    )


def test_accounts_are_linked_by_shared_non_empty_folios(spark):
    folios_by_account = {
        "c": ["F1"],
        "b": ["F1", "F2", ""],
        "a": ["F2", "F3"],
        "d": ["", None],
        "e": [],
        None: ["F3", "F4"],
    }
    payloads = make_payloads(
        spark,
        *(
            make_dashboard(account, *(("s", folio, "A") for folio in folios))
            for account, folios in folios_by_account.items()
        ),
    )
    assert_same_rows(
        holdings.linked_accounts(payloads),
        [(account, "a", 3, 3) for account in "abc"]
        + [(account, account, 1, 0) for account in "de"],
    )


def test_connected_components_of_chain_star_and_pair(spark):
    chain = [f"c{i:03d}" for i in range(300)]
    random.Random(1).shuffle(chain)
    star = [f"s{i:03d}" for i in range(200)]
    edges = [
        *pairwise(chain),
        *(("s100", leaf) for leaf in star),
        ("y", "x"),
        ("x", "y"),
        ("z", "z"),
        ("z", None),
    ]
    components = connected_components(
        spark.createDataFrame(edges, "a string, b string")
    )
    members = (
        components.groupBy("leader")
        .agg(sort_array(collect_list("node")))
        .drop("leader")
    )
    assert_same_rows(members, [(sorted(chain),), (star,), (["x", "y"],)])
