"""Check each query that has a reference SQL statement against it, including on edge-case rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from debtlens.queries import catalog
from debtlens.queries.cross_checks import has_statement
from tests.comparison import assert_same_rows, run_cross_check

QUERIES = catalog()


@pytest.fixture(scope="module")
def results(spark, odd_folder, request):
    """Return a future per selected query. Queries run concurrently as planning dominates runtime."""

    def run_query(name):
        return QUERIES[name](spark, odd_folder).toArrow()

    selected_tests = (
        item for item in request.session.items if "results" in item.fixturenames
    )
    query_names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in reversed(query_names)}


@pytest.mark.parametrize("name", [name for name in QUERIES if has_statement(name)])
def test_query_matches_reference_sql(results, odd_folder, name):
    expected = run_cross_check(name, odd_folder)
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)


@pytest.mark.parametrize(
    "name",
    [
        "ledger_quarantine",
        "validate_sheets",
        "creditor_rollup",
        "best_offers",
        "signed_loan_service",
        "forecast_errors",
        "analysis_lineage",
        "incremental_reanalysis",
    ],
)
def test_query_matches_reference_sql_without_broadcast_joins(
    spark, odd_folder, no_broadcasts, name
):
    assert_same_rows(
        QUERIES[name](spark, odd_folder), run_cross_check(name, odd_folder)
    )
