"""Test the shuffle cost of reloads. All documents, including malformed ones, are synthetic."""

import pytest
from pyspark.sql.functions import spark_partition_id
from fundloom.plans.checking import validate_dashboards
from fundloom.queries import trial
from fundloom.schemas import FUNDS, LEDGER, PAYLOADS, STORED_TABLES, TICKS
from fundloom.sources.scratch import ScratchDir
from fundloom.sources.warehouse import Warehouse, read_table
from fundloom.streaming import loads
from tests import samples
from tests.costs import stages_run
from tests.large_samples import BATCH_ROWS, LEDGER_ROWS, store_large_ledger
from tests.support import make_table

DASHBOARD_DOCUMENT = samples.make_dashboard("acct", ("alpha", "F1", "120503"))


def make_payloads(spark, *documents):
    """Build a payloads DataFrame from the documents, with IDs starting at 1 and the same fetch time."""
    rows = [
        (payload_id, *request, "2022-04-01", body)
        for payload_id, (*request, body) in enumerate(documents, 1)
    ]
    return make_table(spark, PAYLOADS, rows)


def make_correction_payloads(spark):
    """Build payloads that update the amount of the first `BATCH_ROWS` stored purchases to 2."""
    orders = [
        samples.order(f"T{i}", "120503", "PURCHASE", 2) for i in range(BATCH_ROWS)
    ]
    pages = (
        samples.make_transactions_page("120503", "F1", *orders[start : start + 50])
        for start in range(0, BATCH_ROWS, 50)
    )
    return make_payloads(spark, DASHBOARD_DOCUMENT, *pages)


def test_incremental_reload_shuffles_documents_once_to_match_holdings(spark, root):
    matched_pages = [samples.make_transactions_page("120503", "F1") for _ in range(100)]
    unmatched_pages = [
        samples.make_transactions_page("120503", "F2") for _ in range(11)
    ]
    batch = make_payloads(spark, DASHBOARD_DOCUMENT, *matched_pages, *unmatched_pages)
    with stages_run(spark) as stages:
        loads.reload_job(batch, root, samples.RUN_TIME).apply(batch)
    assert [stage.rows_shuffled for stage in stages].count(
        len(matched_pages + unmatched_pages)
    ) == 1
    assert read_table(spark, root, loads.DEFERRED_DOCUMENTS).count() == len(
        unmatched_pages
    )


def test_released_documents_are_materialized_once_and_pruned_by_kind(spark, root):
    warehouse = Warehouse(spark, root)
    pages = [samples.make_transactions_page("120503", "F1")] * 100
    with ScratchDir(spark) as scratch:
        for batch in (
            make_payloads(spark, *pages, samples.make_price_history("120503")),
            make_payloads(spark, DASHBOARD_DOCUMENT),
        ):
            matched_df = loads._route_documents(
                warehouse, batch, validate_dashboards(batch, scratch), scratch
            )
        with stages_run(spark) as stages:
            assert len(matched_df.filter("kind = 'history'").collect()) == 1
        assert [(stage.rows_read, stage.rows_shuffled) for stage in stages] == [(1, 0)]
        assert matched_df.count() == len(pages) + 1


def test_copy_to_sandbox_does_not_shuffle(spark, root):
    store_large_ledger(spark, root)
    with stages_run(spark) as stages:
        sandbox_root = trial.copy_to_sandbox(spark, root)
    assert max(stage.rows_shuffled for stage in stages) == 0
    assert read_table(spark, sandbox_root, LEDGER).count() == LEDGER_ROWS


def store_payloads(spark, folder, *dfs):
    """Append `dfs` to the payloads table, one file per partition, and return the table."""
    for df in dfs:
        df.write.parquet(f"{folder}/{PAYLOADS.name}.parquet", mode="append")
    return read_table(spark, str(folder), PAYLOADS)


def test_pages_are_balanced_across_partitions_despite_file_skew(spark, tmp_path):
    dashboards = make_payloads(spark, *[DASHBOARD_DOCUMENT] * 100).repartition(
        spark.sparkContext.defaultParallelism
    )
    payloads = store_payloads(
        spark, tmp_path, dashboards, make_correction_payloads(spark).coalesce(1)
    )
    sizes = (
        payloads.filter("kind = 'transactions'")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert max(size for _, size in sizes) <= 4 * sum(size for _, size in sizes) / min(
        len(payloads.inputFiles()), 8
    )
