"""Tests that approximate aggregations stay within their documented error bounds."""

import numpy as np

from fundloom.operators.estimates import approx_folios_per_fund
from fundloom.queries import estimates
from fundloom.queries.shared_sql import RETURNS_CTE
from fundloom.schemas import INCOMING_TXNS
from tests.support import as_tuples, assert_same_rows, data_dir, make_table, run_sql


def assert_quantiles_hold(result, sorted_groups_sql, probabilities):
    groups = {
        (a, b): np.array(values)
        for a, b, values in as_tuples(run_sql(data_dir("sf0.01"), sorted_groups_sql))
    }
    rows = as_tuples(result)
    assert len(rows) == len(groups)
    for first_key, second_key, count, *quantiles in rows:
        values = groups[first_key, second_key]
        assert count == len(values)
        for probability, quantile in zip(probabilities, quantiles, strict=True):
            ranks = np.flatnonzero(abs(values - float(quantile)) < 1e-9) + 1
            assert abs(ranks - probability * count).min() <= 0.001 * count + 1


def test_amount_quantiles(spark):
    exact_sql = """
        SELECT type, txn_type, list_sort(list(total_amount::DOUBLE))
        FROM ledger LEFT JOIN funds USING (schema_code) GROUP BY ALL"""
    assert_quantiles_hold(
        estimates.approx_amount_quantiles(spark, data_dir("sf0.01")),
        exact_sql,
        [0.5, 0.9, 0.99],
    )


def test_value_at_risk(spark):
    exact_sql = f"""
        WITH {RETURNS_CTE}
        SELECT type, year(day), list_sort(list(r)) FROM returns JOIN funds USING (schema_code) GROUP BY ALL"""
    assert_quantiles_hold(
        estimates.approx_value_at_risk(spark, data_dir("sf0.01")),
        exact_sql,
        [0.01, 0.05],
    )


def test_folio_counts(spark):
    exact_sql = """
        SELECT schema_code, count(DISTINCT folio_number) FROM incoming_txns
        WHERE schema_code IS NOT NULL AND folio_number IS NOT NULL GROUP BY ROLLUP (schema_code)"""
    exact_counts = dict(as_tuples(run_sql(data_dir("sf0.1"), exact_sql)))
    approx_counts = dict(
        as_tuples(estimates.approx_folios_per_fund(spark, data_dir("sf0.1")))
    )
    assert approx_counts.keys() == exact_counts.keys()
    assert all(
        abs(approx_counts[code] - count) <= 0.03 * count
        for code, count in exact_counts.items()
    )


def test_empty_string_folio_is_counted_and_empty_input_totals_zero(spark):
    records = make_table(
        spark,
        INCOMING_TXNS,
        [(1, None, folio, "T", "A") for folio in ("", "", "1", "01", None)],
    )
    assert_same_rows(approx_folios_per_fund(records), [("A", 3), (None, 3)])
    assert_same_rows(approx_folios_per_fund(records.limit(0)), [(None, 0)])
