"""Test that every built-in query handles empty input tables."""

import pytest

from footfall.catalog import discover_queries

EMPTY_INPUT_ROW_COUNTS = {"checkout_funnel": 4, "forecast_request_load": 1440}


@pytest.fixture(scope="module")
def results(run, selected_queries, empty_dir):
    return {query: run.start(query, empty_dir) for query in selected_queries}


@pytest.mark.parametrize("query", discover_queries().values())
def test_query_handles_empty_input_and_preserves_column_types(results, query):
    result = results[query].result()
    assert result.num_rows == EMPTY_INPUT_ROW_COUNTS.get(query.__name__, 0)
    assert "null" not in map(str, result.schema.types)
