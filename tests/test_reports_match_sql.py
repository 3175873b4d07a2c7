"""Test that every report runs on typical, edge-case and empty tables and matches its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fundloom.queries.catalog import REPORTS
from tests.awkward_tables import write_edge_case_tables
from tests.support import INPUT_TABLES, assert_matches_sql, data_dir, make_table

# Query planning dominates the runtime of small jobs, so run several concurrently.
MAX_CONCURRENT_REPORTS = 6


@pytest.fixture(scope="module", params=["ordinary", "awkward", "empty"])
def folder(request, spark, tmp_path_factory):
    if request.param == "ordinary":
        return data_dir("sf0.01")
    path = tmp_path_factory.mktemp(request.param)
    if request.param == "awkward":
        write_edge_case_tables(spark, path)
    else:
        for table in INPUT_TABLES:
            make_table(spark, table, []).write.parquet(
                str(path / f"{table.name}.parquet")
            )
    return str(path)


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Submit each report selected for testing and yield the futures, keyed by report name."""
    selected = {
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    }
    pool = ThreadPoolExecutor(MAX_CONCURRENT_REPORTS)
    yield {
        name: pool.submit(
            lambda run_report: run_report(spark, folder).toArrow(), report.run
        )
        for name, report in REPORTS.items()
        if name in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql(folder, results, name):
    result = results[name].result()
    if REPORTS[name].sql:
        assert_matches_sql(result, folder, REPORTS[name].sql)
