"""Test the ML models against brute-force results, held-out data and synthetic cases."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc

from fundloom.models.fund_types import predict_fund_type
from fundloom.models.inflows import forecast_inflows
from fundloom.models.nav_forecast import forecast_nav_range
from fundloom.models.peer_groups import assign_peer_groups
from fundloom.models.similar_funds import similar_funds
from fundloom.models.suggestions import suggest_funds
from fundloom.models.unusual import SCORE_COMPONENTS, unusual_transactions
from fundloom.operators.closes import filled_daily_nav
from fundloom.operators.holdings import current_holdings
from fundloom.operators.neighbours import nearest_neighbours
from fundloom.queries import models
from fundloom.queries.shared_sql import CLOSES_CTE, RETURNS_CTE
from fundloom.schemas import (
    FUNDS,
    INCOMING_TXNS,
    LEDGER,
    PAYLOADS,
    TICKS,
    TYPE_OVERRIDES,
)
from fundloom.sources.scratch import materialize
from fundloom.sources.warehouse import read_table, read_tables
from tests.support import as_tuples, assert_same_rows, data_dir, make_table, run_sql


def assert_nearest_neighbours(neighbours_df, ids, similarities, k=5):
    """Assert that similarities are exact, ranks follow similarity, and nearly all neighbours are in the true top k."""
    index = {point_id: i for i, point_id in enumerate(ids)}
    np.fill_diagonal(similarities, -np.inf)
    thresholds = np.sort(similarities)[:, -k] - 0.01
    rows = sorted(as_tuples(neighbours_df))
    assert [row[:2] for row in rows] == [
        (point_id, rank) for point_id in sorted(ids) for rank in range(1, k + 1)
    ]
    assert len(
        {(point_id, neighbour_id) for point_id, _, neighbour_id, _ in rows}
    ) == len(rows)
    assert [row[3] for row in rows] == pytest.approx(
        [similarities[index[a], index[b]] for a, _, b, _ in rows]
    )
    assert (np.diff(np.reshape([row[3] for row in rows], (-1, k))) <= 0).all()
    assert (
        np.mean(
            [
                similarity >= thresholds[index[point_id]]
                for point_id, _, _, similarity in rows
            ]
        )
        >= 0.97
    )


def test_nearest_neighbours_handles_many_duplicate_points(spark, monkeypatch):
    monkeypatch.setattr("fundloom.operators.neighbours.VISITORS_PER_PART", 200)
    vectors = np.random.default_rng(0).normal(size=(1500, 12))
    vectors[:500] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = [f"p{i}" for i in range(len(vectors))]
    points = spark.createDataFrame(
        list(zip(ids, vectors.tolist(), strict=True)), ["id", "vector"]
    )
    assert_nearest_neighbours(nearest_neighbours(points, 5), ids, vectors @ vectors.T)


def test_similar_funds_approximates_brute_force_search(spark):
    month_end_sql = f"""
        WITH {CLOSES_CTE}
        SELECT schema_code, list(nav::DOUBLE ORDER BY month) FROM (
            SELECT schema_code, date_trunc('month', day) AS month, arg_max(nav, day) AS nav FROM closes
            WHERE day BETWEEN '2021-03-01' AND '2022-03-31' GROUP BY ALL)
        GROUP BY ALL HAVING count(*) = 13"""
    codes, prices = zip(
        *as_tuples(run_sql(data_dir("sf0.1"), month_end_sql)), strict=True
    )
    correlations = np.corrcoef(np.array(prices)[:, 1:] / np.array(prices)[:, :-1])
    assert_nearest_neighbours(
        models.approx_similar_funds(spark, data_dir("sf0.1")), codes, correlations
    )


def test_similar_funds_excludes_funds_with_constant_returns_or_missing_months(spark):
    months = [
        f"{2021 + (month + 2) // 12}-{(month + 2) % 12 + 1:02d}-15"
        for month in range(13)
    ]
    navs = {
        "a": range(10, 23),
        "b": range(30, 17, -1),
        "steady": [2**n for n in range(13)],
        "short": range(1, 13),
    }
    rows = [
        (code, month, nav)
        for code in navs
        for month, nav in zip(months, navs[code], strict=False)
    ]
    result = similar_funds(make_table(spark, TICKS, rows), "2022-03-01")
    assert_same_rows(result.drop("correlation"), [("a", 1, "b"), ("b", 1, "a")])


def test_fund_type_predictions_meet_held_out_accuracy_threshold(spark):
    predictions = models.predict_fund_type(spark, data_dir("sf0.1")).toPandas()
    labelled = predictions.dropna(subset="label")
    assert (labelled.label == labelled.predicted_type).mean() > 0.8
    assert predictions.confidence.between(0.2, 1).all()
    assert len(labelled) < len(predictions)


def test_fund_type_prediction_has_no_label_leakage(spark):
    funds, ticks, overrides = read_tables(
        spark, data_dir("sf0.01"), FUNDS, TICKS, TYPE_OVERRIDES
    )
    before = (
        predict_fund_type(funds, ticks, overrides)
        .dropna()
        .orderBy("confidence")
        .first()
    )
    is_target = col("schema_code") == before.schema_code
    after = (
        predict_fund_type(funds.drop("type"), ticks, overrides.where(~is_target))
        .where(is_target)
        .first()
    )
    assert (after.label, after.predicted_type, after.confidence) == (
        None,
        before.predicted_type,
        before.confidence,
    )


def test_peer_groups_are_converged_compact_and_ordered(spark):
    features_sql = f"""
        WITH {RETURNS_CTE}
        SELECT schema_code, avg(r) * 252, stddev_samp(r) * sqrt(252) FROM returns GROUP BY ALL HAVING count(*) >= 30"""
    rows = as_tuples(models.cluster_funds(spark, data_dir("sf0.01")))
    assert_same_rows(
        [row[:3] for row in rows], as_tuples(run_sql(data_dir("sf0.01"), features_sql))
    )
    points, clusters = np.array([row[1:3] for row in rows]), np.array(
        [row[3] for row in rows]
    )
    points /= points.std(axis=0)
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == clusters).all()
    assert distances.min(axis=1).sum() < ((points - points.mean(axis=0)) ** 2).sum() / 4
    assert (np.diff(centroids[:, 1]) > 0).all()


def test_peer_groups_handle_fewer_distinct_points_than_clusters(spark):
    rows = [("a", 0.1, 0.3), ("b", 0.1, 0.3), ("c", 0.1, 0.2)]
    profiles = spark.createDataFrame(rows, ["schema_code", "mean_return", "volatility"])
    assert_same_rows(
        assign_peer_groups(profiles).select("schema_code", "cluster"),
        [("a", 1), ("b", 1), ("c", 0)],
    )


def test_inflow_forecast_beats_baseline_without_lookahead(spark):
    expected_sql = """
        SELECT schema_code, sum(if(txn_date >= '2022-01-01', total_amount, 0)),
               sum(total_amount) FILTER (txn_date < '2022-01-01') / date_diff('month', min(txn_date), DATE '2022-01-01')
        FROM ledger
        WHERE txn_type = 'PURCHASE' AND total_amount > 0 AND schema_code IS NOT NULL AND txn_date < '2022-02-01'
        GROUP BY ALL HAVING min(txn_date) < '2022-01-01'"""
    ledger = read_table(spark, data_dir("sf0.01"), LEDGER)
    rows = sorted(as_tuples(forecast_inflows(ledger, "2022-01-01")))
    assert_same_rows(
        [row[:3] for row in rows], as_tuples(run_sql(data_dir("sf0.01"), expected_sql))
    )
    actual, baseline, forecast = np.array([row[1:] for row in rows], dtype=float).T
    assert abs(forecast - actual).sum() < 0.9 * abs(baseline - actual).sum()
    past_only_forecasts = forecast_inflows(
        ledger.where("txn_date < '2022-01-01'").repartition(3), "2022-01-01"
    )
    assert [
        row[3] for row in sorted(as_tuples(past_only_forecasts))
    ] == forecast.tolist()


def test_march_inflow_forecast_beats_baseline_on_largest_sample(spark):
    forecasts = models.forecast_inflows(spark, data_dir("sf0.1")).drop("schema_code")
    actual, baseline, forecast = np.array(as_tuples(forecasts), dtype=float).T
    assert len(actual) >= 500
    assert abs(forecast - actual).sum() < 0.8 * abs(baseline - actual).sum()


def test_inflow_forecast_repeats_single_month_of_history(spark):
    rows = [
        ("T1", "A", "PURCHASE", "2022-02-05", 1, 1, 500),
        ("T2", "A", "PURCHASE", "2022-02-28 10:00", 1, 1, 70),
    ]
    ignored = [
        ("T3", "A", "PURCHASE", "2021-01-01", 1, 1, -5),
        ("T4", "B", "PURCHASE", "2022-03-01", 1, 1, 9),
    ]
    ledger = make_table(spark, LEDGER, rows + ignored)
    assert_same_rows(forecast_inflows(ledger, "2022-03-01"), [("A", 0, 570.0, 570.0)])


def test_nav_prediction_interval_covers_about_80_percent_of_held_out_data(spark):
    ticks = read_table(spark, data_dir("sf0.1"), TICKS)
    actuals = materialize(
        filled_daily_nav(ticks).withColumnRenamed("day", "forecast_day")
    )

    def compute_coverage(cutoff):
        forecasts = forecast_nav_range(ticks.where(f"tick_date < '{cutoff}'"))
        is_covered = col("nav").between(col("low_nav"), col("high_nav"))
        return (
            forecasts.join(actuals, ["schema_code", "forecast_day"])
            .agg(avg(is_covered.cast("int")))
            .first()[0]
        )

    # Funds are correlated, so coverage for a single month needs a wider tolerance than the mean across months.
    coverages = [
        compute_coverage(cutoff)
        for cutoff in ("2021-04-01", "2021-07-01", "2021-10-01", "2022-01-01")
    ]
    assert coverages[-1] == pytest.approx(0.8, abs=0.07)
    assert coverages == pytest.approx([0.8] * 4, abs=0.1)
    assert np.mean(coverages) == pytest.approx(0.8, abs=0.04)


def test_nav_forecast_extrapolates_steady_trend_despite_outlier(spark):
    navs = {
        "steady": [round(100 * 1.001**day, 4) for day in range(60)] + [1060],
        "flat": [5] * 20,
        "new": [7],
    }
    rows = [
        (code, date(2021, 1, 1) + timedelta(day), nav)
        for code in navs
        for day, nav in enumerate(navs[code])
    ]
    forecasts = {
        row[0]: row[4:7]
        for row in as_tuples(forecast_nav_range(make_table(spark, TICKS, rows)))
    }
    assert forecasts["steady"] == pytest.approx([100 * 1.001**89] * 3, rel=1e-4)
    assert forecasts["flat"] == (5, 5, 5)
    assert forecasts["new"] == (None, None, None)


def test_nav_forecast_treats_trailing_jump_as_outlier_unless_it_persists(spark):
    normal = [100 + day % 3 for day in range(60)]
    navs = {
        "usual": normal,
        "misprints": [*normal, 1000, 1010],
        "fall": [*normal, 60],
        "lasting": normal + [60] * 7,
    }
    rows = [
        (code, date(2021, 1, 1) + timedelta(day), nav)
        for code in navs
        for day, nav in enumerate(navs[code])
    ]
    forecasts = forecast_nav_range(make_table(spark, TICKS, rows))
    assert_same_rows(
        forecasts.select(
            "schema_code",
            "last_nav",
            "doubted_nav",
            F.round("forecast_nav").cast("int"),
        ),
        [
            ("usual", 102, None, 102),
            ("misprints", 102, 1010, 102),
            ("fall", 102, 60, 102),
            ("lasting", 60, None, 60),
        ],
    )


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    mondays = [date(2021, 1, 4) + timedelta(weeks=week) for week in range(30)]
    trades = {
        f"usual {day}": (f"{day} 10:00", 10, 1, 500 + day.day) for day in mondays
    } | {
        "size": ("2021-03-01 10:00", 10, 1, 90000),
        "price": ("2021-03-01 10:00", 11, 1, 500),
        "timing": ("2021-03-07 03:00", 10, 1, 500),
    }
    rows = [
        (1, "2022-04-01", "F", txn_id, "A", "PURCHASE", *trade)
        for txn_id, trade in trades.items()
    ]
    unpriced_txn = (
        2,
        "2022-04-01",
        "G",
        "lone",
        "unpriced",
        "REDEEM",
        "2021-03-01",
        0,
        1,
        -5,
    )
    ticks = make_table(spark, TICKS, [("A", day, 10) for day in mondays])
    scored = unusual_transactions(
        make_table(spark, INCOMING_TXNS, [*rows, unpriced_txn, unpriced_txn]), ticks
    )
    ranking = scored.orderBy(desc("score")).collect()
    assert {(row.txn_id, row.main_reason) for row in ranking[:3]} == {
        (name, name) for name in SCORE_COMPONENTS
    }
    assert [
        (row.size_score, row.price_score) for row in ranking if row.txn_id == "lone"
    ] == [(0, None)]


def test_suggestions_beat_popularity_baseline_on_held_out_holdings(spark):
    payloads, funds = read_tables(spark, data_dir("sf0.1"), PAYLOADS, FUNDS)
    holdings = current_holdings(payloads).orderBy("account", "schema_code").toPandas()
    holdout = (
        holdings[holdings.duplicated("account", keep=False)]
        .groupby("account")
        .sample(random_state=0)
    )
    train = holdings.drop(holdout.index)
    suggestions = suggest_funds(spark.createDataFrame(train), funds).toPandas()
    popular_codes = train.schema_code.value_counts().index
    held_codes = train.groupby("account").schema_code.agg(list)
    baseline_hits = sum(
        code in popular_codes.drop(held_codes[account])[:5]
        for account, code in holdout.values
    )
    assert len(suggestions.merge(holdout)) > 1.25 * baseline_hits
    assert suggestions.merge(train).empty
    assert (suggestions.groupby("account").size().reindex(held_codes.index) == 5).all()


def test_suggestions_exclude_unknown_and_already_held_funds(spark):
    holdings = [
        ("both", "A"),
        ("both", "B"),
        ("both", "gone"),
        ("one", "A"),
        ("stranger", "other"),
    ]
    funds = make_table(spark, FUNDS, [("A",), ("B",), ("held by nobody",)])
    suggestions = suggest_funds(
        spark.createDataFrame(holdings, ["account", "schema_code"]), funds
    )
    expected = [("one", 1, "B"), ("stranger", 1, "A"), ("stranger", 2, "B")]
    assert_same_rows(suggestions.select("account", "place", "schema_code"), expected)
