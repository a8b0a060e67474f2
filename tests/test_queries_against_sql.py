"""Test that every query with equivalent SQL returns the same schema and rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import assert_same_table, run_sql
from touchline.queries.catalogue import QUERIES, get_equivalent_sql

WITH_SQL = [name for name in QUERIES if get_equivalent_sql(name)]


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    """Yield futures for the selected queries, run concurrently because small queries are latency-bound."""
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == "test_query_agrees_with_its_sql"
    }

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_query, name)
            for name in WITH_SQL
            if name in selected_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_agrees_with_its_sql(results, data_dir, name):
    assert_same_table(
        results[name].result(), run_sql(data_dir, get_equivalent_sql(name))
    )


def test_every_query_returns_rows_on_edge_case_data(awkward_dir):
    assert [
        name
        for name in WITH_SQL
        if not len(run_sql(awkward_dir, get_equivalent_sql(name)))
    ] == []
