"""Tests for JSON document parsing. The malformed bodies and values are synthetic."""

import json
from decimal import Decimal

import pytest
from pyspark.sql.functions import array_size, col
from fundloom.operators.normalize import (
    normalize_ticks,
    normalize_transactions,
    type_changes,
)
from fundloom.queries import documents as reports
from fundloom.schemas import FUNDS, TYPE_OVERRIDES, Table
from fundloom.sources import documents
from tests.samples import (
    JSON_INJECTION_SUFFIXES,
    SHORT_TIMESTAMP_CASES,
    make_dashboard,
    make_fund_details,
    make_price_history,
    make_payloads,
    order,
    make_transactions_page,
    sample,
    with_body,
)
from tests.support import (
    as_tuples,
    assert_same_rows,
    parse_timestamp,
    data_dir,
    make_table,
    run_sql,
)

TEXTS = Table("texts", {"text": "string"})


def parse_texts(spark, parser, texts):
    return dict(
        as_tuples(
            make_table(spark, TEXTS, zip(texts)).select("text", parser(col("text")))
        )
    )


def test_detects_malformed_documents(spark):
    valid = '{"folio": {"data": [[1, 2]]}}'
    expected_sizes = {
        valid: 1,
        f"\n {valid}\n": 1,
        '{"folio": {"data": []}}': 0,
        '{"x": 1, "x": 2, "folio": {"data": [5]}}': 1,
    }
    malformed = [
        None,
        "",
        "null",
        "<html>",
        valid[:-1],
        valid + " x",
        valid + "}",
        valid * 2,
        f"{valid},{valid}",
        f"[{valid}]",
    ]
    wrong_schema = [
        '{"error": 1}',
        '{"folio": null}',
        '{"folio": {"data": {}}}',
        '{"folio": {"data": "[]"}}',
    ]
    expected_sizes |= dict.fromkeys(
        valid + suffix
        for suffix in (
            *JSON_INJECTION_SUFFIXES,
            f'],"roots":[{valid},{valid}',
            f",{valid}]}}",
        )
    )
    expected_sizes |= dict.fromkeys(
        valid.replace("2", number)
        for number in ("02", "2.", "+2", "2e", "2.5.1", "{2.5: 1}")
    )
    expected_sizes |= dict.fromkeys(
        [*malformed, *wrong_schema, valid.replace('"', "'"), valid.replace("2", "NaN")]
    )
    payloads = make_payloads(
        spark, *(with_body(make_price_history("A"), body) for body in expected_sizes)
    )
    actual = documents.parse_documents(payloads, documents.HISTORY).select(
        "body", array_size("entries")
    )
    assert dict(as_tuples(actual)) == expected_sizes


def test_fund_details_accept_only_json_objects(spark):
    payloads = make_payloads(
        spark,
        *(
            with_body(make_fund_details("s", "A"), body)
            for body in ("{}", "[]", '"text"', "null", "7")
        ),
    )
    assert_same_rows(
        documents.read_fund_details(payloads).select("payload_id", "scheme_code"),
        [(1, None)],
    )


def test_malformed_nav_pair_does_not_affect_other_pairs(spark):
    body = '{"folio": {"data": [null, [], [0], 7, {"a": 1}, ["0", "2.5", 9], [0, 1.00004999999999999999]]}}'
    ticks = normalize_ticks(
        documents.read_nav_history(
            make_payloads(spark, with_body(make_price_history("007"), body))
        )
    )
    epoch = parse_timestamp("1970-01-01")
    assert as_tuples(ticks.orderBy("position").select("tick_date", "tick_value")) == [
        *[(None, None)] * 2,
        (epoch, None),
        *[(None, None)] * 2,
        (epoch, Decimal("2.5")),
        (epoch, 1),
    ]


def test_quoted_and_unquoted_numbers_preserve_text_and_parse_identically(spark):
    numbers = {
        "1.00004999999999999999e0": 1,
        "10.50": Decimal("10.5"),
        "1e3": 1000,
        "-0": 0,
        "1e999": None,
    }
    pairs = ", ".join(f'[0, {number}], [0, "{number}"]' for number in numbers)
    raw = documents.read_nav_history(
        make_payloads(
            spark,
            with_body(make_price_history("A"), f'{{"folio": {{"data": [{pairs}]}}}}'),
        )
    )
    assert_same_rows(raw.select("nav"), [*zip(numbers)] * 2)
    assert_same_rows(
        normalize_ticks(raw).select("tick_value"), [*zip(numbers.values())] * 2
    )


def test_parses_transactions_with_duplicate_fields_and_short_timestamps(spark):
    document = make_transactions_page(
        "A",
        "F",
        *(
            order(f"T{n}", "A", transaction_time=time)
            for n, time in enumerate(SHORT_TIMESTAMP_CASES)
        ),
    )
    body = document[-1].replace('"units"', '"note": 1, "note": 2, "units": 7, "units"')
    normalized = normalize_transactions(
        documents.read_transactions(make_payloads(spark, with_body(document, body)))
    )
    assert_same_rows(
        normalized.select("txn_date", "qty"),
        [(parse_timestamp(time), 10) for time in SHORT_TIMESTAMP_CASES.values()],
    )


def test_double_encoded_json_is_not_parsed_as_record(spark):
    payloads = make_payloads(
        spark,
        make_transactions_page("A", "F", json.dumps(order("T", "A"))),
        make_price_history("A", "[0, 1]"),
    )
    assert_same_rows(
        documents.read_transactions(payloads).select("transaction_id"), [(None,)]
    )
    assert_same_rows(documents.read_nav_history(payloads).select("nav"), [(None,)])


def test_tick_timestamps_use_configured_time_zone(spark):
    raw = documents.read_nav_history(
        make_payloads(
            spark, make_price_history("007", [1490553000000, 1], [253402300799999, 1])
        )
    )
    local_ticks = normalize_ticks(raw, "Asia/Kolkata").select(
        "schema_code", "tick_date"
    )
    assert_same_rows(
        local_ticks, [("007", parse_timestamp("2017-03-27")), ("007", None)]
    )


def test_reads_all_pages_and_parses_integer_codes_as_strings(spark):
    pages = make_transactions_page(
        "A", "F/1", *[order("T", 120503)] * 50
    ), make_transactions_page("A", "F/1", order("U", None, amount="1e9"), page_no=1)
    normalized = normalize_transactions(
        documents.read_transactions(make_payloads(spark, *pages))
    )
    actual = normalized.select("folio_number", "schema_code", "total_amount")
    assert_same_rows(actual, [("F/1", "120503", 100)] * 50 + [("F/1", None, None)])


def test_holding_fields_are_not_trimmed(spark):
    holdings = documents.read_holdings(
        make_payloads(
            spark, make_dashboard(None, (" a ", None, 7)), make_dashboard("empty")
        )
    )
    assert_same_rows(holdings.drop("fetched_at"), [(1, 0, None, " a ", None, "7")])


def test_strings_preserve_quotes_escapes_and_unicode(spark):
    names = [
        '"Quoted"',
        "back\\slash",
        "two\nlines",
        "Sécurité 🌱",
        "null",
        "",
        " ",
        "=1",
        '{"a":1.0}',
        "[1.0]",
    ]
    payloads = make_payloads(
        spark, *(make_fund_details("s", "A", name) for name in names)
    )
    assert_same_rows(
        documents.read_fund_details(payloads).select("scheme_name"), zip(names)
    )


def test_fund_type_precedence_is_override_then_built_in_then_default(spark):
    funds = sample(spark, FUNDS).filter("schema_code IN ('120503', '300001')")
    for overrides, expected in (
        ([], ("stocks-elss", False, True)),
        ([("120503", "Debt")], ("Debt", True, False)),
    ):
        assert_same_rows(
            type_changes(funds, make_table(spark, TYPE_OVERRIDES, overrides)).drop(
                "old_type"
            ),
            [("120503", *expected), ("300001", "stocks-mf", True, True)],
        )


def parse_expected_records(kind, body):
    """Parse a document with Python's json module to get the expected records."""
    try:
        node = json.loads(body, parse_float=str, parse_int=str)
        for key in documents.LIST_PATHS[kind]:
            node = node[key]
    except (ValueError, TypeError, KeyError):
        return []
    if kind == documents.HISTORY:
        return [
            dict(zip(documents.RECORD_FIELDS[kind], pair or [], strict=False))
            for pair in node
        ]
    return [node] if kind == documents.DETAILS else node


@pytest.mark.parametrize(
    ("kind", "report"),
    [
        (documents.DETAILS, reports.read_fund_details),
        (documents.TRANSACTIONS, reports.read_transactions),
        (documents.HISTORY, reports.read_nav_history),
    ],
)
def test_raw_fields_match_python_json_parser(spark, kind, report):
    data_path = data_dir("sf0.01")
    fields = documents.RECORD_FIELDS[kind]
    bodies = as_tuples(
        run_sql(
            data_path, f"SELECT payload_id, body FROM payloads WHERE kind = '{kind}'"
        )
    )
    expected = {
        (key, index): record
        for key, body in bodies
        for index, record in enumerate(parse_expected_records(kind, body))
    }
    actual = as_tuples(
        report(spark, data_path).select("payload_id", "position", *fields)
    )
    assert len(actual) == len(expected)
    for payload_id, position, *raw_values in actual:
        assert raw_values == [
            expected[payload_id, position].get(name) for name in fields
        ]
