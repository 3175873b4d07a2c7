"""Test physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from fundloom.operators.joins import skew_safe_join
from fundloom.queries.catalog import REPORTS
from fundloom.sources import warehouse
from tests.samples import RUN_TIME, make_dashboard, order, make_transactions_page
from tests.support import data_dir


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def set_conf(spark):
    """Override Spark session config for one test."""
    overridden_keys = []

    def override_conf(key, value):
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield override_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def report_plan(spark, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "1000")
    return lambda name, **kwargs: get_executed_plan(
        REPORTS[name].run(spark, data_dir("sf0.001"), **kwargs)
    )


@pytest.mark.parametrize(
    "name",
    ["invested_by_type", "current_value", "fund_positions", "monthly_cash_flows"],
)
def test_netting_scans_ledger_once_and_prunes_txn_id(report_plan, name):
    plan = report_plan(name)
    assert plan.count("ledger.parquet") == 1
    assert "txn_id" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "ticks_on",
        "endpoint_prices",
        "trailing_history",
        "fund_cagr",
        "trailing_cagr_ranks",
    ],
)
def test_time_filters_are_pushed_down(report_plan, name):
    assert re.search(r"PushedFilters: .*\(tick_date, ?\[?20", report_plan(name))


def test_fund_code_filter_is_pushed_down(report_plan):
    assert "EqualTo(schema_code,120503)" in report_plan("nav_series", codes=["120503"])


@pytest.mark.parametrize(
    "name",
    [
        "read_holdings",
        "normalize_transactions",
        "normalize_ticks",
        "incomplete_fetches",
    ],
)
def test_documents_are_parsed_once_without_python_udfs(report_plan, name):
    plan = report_plan(name)
    assert plan.count("from_json(StructField(roots") == 1
    assert "Python" not in plan


def test_documents_are_repartitioned_before_parsing_only_if_scan_parallelism_is_low(
    report_plan, monkeypatch
):
    assert "hashpartitioning(payload_id" in report_plan("normalize_ticks")
    assert "EqualTo(kind,history)" in report_plan("normalize_ticks")
    monkeypatch.setattr(warehouse, "ROW_GROUP_BYTES", 1)
    assert "Exchange" not in report_plan("normalize_ticks")


def test_skew_safe_join_splits_hot_key_between_two_aggregations(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(50_000, numPartitions=8).selectExpr(
        "id", "IF(id % 20 = 0, id, 1) AS key"
    )
    joined_df = skew_safe_join(
        skewed_df, skewed_df.groupBy("key").agg(F.min("id").alias("first")), "key"
    ).distinct()
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in get_executed_plan(joined_df)
