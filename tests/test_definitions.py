"""Test the built-in queries against their reference SQL definitions.

Stage scheduling dominates the runtime on data this small, so the selected queries of each test
class run concurrently.
"""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tallyhouse.definitions import load_definition, find_definition_files
from tallyhouse.queries import discover_queries
from tallyhouse.session import override_settings
from tests.support import collect_sorted_rows, sql

QUERIES = discover_queries()
DEFINED_QUERIES = [name for name in QUERIES if name in find_definition_files()]

# Expected row counts for queries that return a fixed set of rows even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "history_cell_profile": 19,
    "open_order_backlog": 1173,
    "order_calendar": 1826,
    "source_constraint_audit": 34,
    "staging_column_profile": 22,
    "warehouse_assertions": 32,
}


@pytest.fixture(scope="class")
def folder(request):
    return request.getfixturevalue(request.cls.dataset)


@pytest.fixture(scope="class")
def running(request, spark, folder):
    """Submit the class's selected queries and yield their (columns, rows) futures by name."""

    def run_query(name):
        result_df = QUERIES[name](spark, folder)
        return result_df.columns, collect_sorted_rows(result_df)

    tests = [test for test in request.session.items if test.cls is request.cls]
    query_names = [test.callspec.params["name"] for test in tests]
    with override_settings(spark, request.cls.planning):
        pool = ThreadPoolExecutor(4)
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"| `{name}` |" not in docs] == []


class TestNoData:
    dataset = "empty"
    planning = {}

    @pytest.mark.parametrize("name", QUERIES)
    def test_query_handles_empty_input(self, running, name):
        _, rows = running[name].result()
        assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
