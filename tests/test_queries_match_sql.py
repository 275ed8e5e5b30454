"""Tests that every query with an exact expected result matches its reference SQL statement."""

import importlib
import pkgutil
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from unittest import mock

import pytest

import dockcast.queries
from dockcast.sources import scratch
from tests.support import (
    assert_tables_equal,
    get_data_dir,
    open_duckdb,
    session_settings,
)

# These queries round to 6 decimals and need a wider tolerance, because ties can round either way.
ROUNDED_QUERIES = {"evaluate_submissions", "evaluate_saved_models"}
NON_SCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
]


def discover_sql_statements():
    for module_info in pkgutil.iter_modules(
        dockcast.queries.__path__, "dockcast.queries."
    ):
        if module_info.name.endswith("_sql") and not module_info.name.endswith(
            "shared_sql"
        ):
            sql_namespace = vars(importlib.import_module(module_info.name))
            query_module = importlib.import_module(
                module_info.name.removesuffix("_sql")
            )
            for name, query in vars(query_module).items():
                if (
                    name.upper() in sql_namespace
                    and getattr(query, "__module__", None) == query_module.__name__
                ):
                    yield pytest.param(query, sql_namespace[name.upper()], id=name)


def run_selected_queries(request, spark, data_dir) -> dict[Callable, Future]:
    """Run the queries of all tests that use this fixture concurrently, since a single query leaves most cores idle."""

    def run_query(query):
        result_df = query(spark, data_dir)
        return result_df, result_df.toArrow()

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(run_query, query)
            for query in (test.callspec.params["query"] for test in tests)
        }


@pytest.fixture(scope="module")
def on_sample_data(request, spark):
    return run_selected_queries(request, spark, get_data_dir("sf0.01"))


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_dir):
    disable_broadcast_hints = mock.patch.object(scratch, "BROADCAST_LIMIT_BYTES", -1)
    with disable_broadcast_hints, session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        return run_selected_queries(request, spark, odd_dir)


def assert_matches_sql(query, actual, sql, data_dir):
    expected = open_duckdb(data_dir).sql(sql).to_arrow_table()
    assert expected.num_rows > 0
    assert_tables_equal(
        actual, expected, 1.1e-6 if query.__name__ in ROUNDED_QUERIES else 1e-9
    )


@pytest.mark.parametrize(("query", "sql"), list(discover_sql_statements()))
def test_matches_sql_on_sample_data(query, sql, on_sample_data):
    _, actual = on_sample_data[query].result()
    assert_matches_sql(query, actual, sql, get_data_dir("sf0.01"))


@pytest.mark.parametrize(("query", "sql"), list(discover_sql_statements()))
def test_matches_sql_on_edge_cases_with_shuffle_joins(
    query, sql, on_odd_rows, odd_dir, capsys
):
    result_df, actual = on_odd_rows[query].result()
    assert_matches_sql(query, actual, sql, odd_dir)
    result_df.explain()
    plan = capsys.readouterr().out
    assert not [operator for operator in NON_SCALABLE_OPERATORS if operator in plan]
