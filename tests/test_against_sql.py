"""Compare commands with their reference SQL, where defined, on realistic, messy and empty data."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql, get_reference_sql
from tracktill.cli import discover_commands

COMMANDS_WITH_SQL = {
    name: function
    for name, function in discover_commands().items()
    if get_reference_sql(function)
}


def compare(spark, function, folder) -> int:
    database_kwargs = {"database": function.__name__}
    kwargs = (
        database_kwargs if "database" in inspect.signature(function).parameters else {}
    )
    return assert_matches_sql(
        function(spark, folder, **kwargs), folder, get_reference_sql(function)
    )


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def comparisons(request, spark):
    """Run the selected comparisons on one store concurrently, as each alone underutilizes Spark."""
    folder = request.getfixturevalue(request.param)
    selected_tests = {item.name for item in request.session.items}
    with ThreadPoolExecutor(6) as pool:
        yield request.param, {
            name: pool.submit(compare, spark, function, folder)
            for name, function in COMMANDS_WITH_SQL.items()
            if f"test_matches_sql[{request.param}-{name}]" in selected_tests
        }


@pytest.mark.parametrize("name", COMMANDS_WITH_SQL)
def test_matches_sql(comparisons, name):
    store_name, futures = comparisons
    row_count = futures[name].result()
    if store_name == "sample":
        assert row_count > 0, "two empty results agree without proving anything"
