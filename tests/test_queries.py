"""Tests for every built-in query against its reference SQL on typical, edge-case and empty data.

The edge-case data runs through the large-table code paths.
"""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.awkward_data import generate_edge_case_rows, write_datasets
from tests.support import LARGE_DATA_CONF, assert_matches_reference_sql, settings
from tiermart.queries.registry import get_all_queries
from tiermart.queries.sql import list_sql_queries

QUERIES = get_all_queries()


@pytest.fixture(scope="module", params=["ordinary", "awkward", "empty"])
def data(request, spark, small_data, tmp_path_factory):
    if request.param == "ordinary":
        yield small_data
    elif request.param == "empty":
        yield write_datasets(tmp_path_factory.mktemp("empty"), {})
    else:
        with settings(spark, LARGE_DATA_CONF):
            yield write_datasets(
                tmp_path_factory.mktemp("awkward"), generate_edge_case_rows(seed=1)
            )


@pytest.fixture(scope="module")
def comparisons(request, spark, data):
    """Run the selected comparisons in a thread pool, since each mostly waits on query planning."""

    def compare_to_reference(name):
        assert_matches_reference_sql(QUERIES[name](spark, data), name, data)

    tests = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    query_names = sorted({item.callspec.params["name"] for item in tests})
    pool = ThreadPoolExecutor(5)
    yield {name: pool.submit(compare_to_reference, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


def test_every_query_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs/queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"| `{name}` |" not in docs_text] == []


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
