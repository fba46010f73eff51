"""Check queries that have a SQL equivalent against that SQL and their documented columns."""

import re
from pathlib import Path

import pytest

from tapsift.queries import get_query_catalogue, get_sql_statement
from tests.support import assert_matches_sql, connect_duckdb, get_physical_plan

QUERY_DOCS = (Path(__file__).parents[1] / "docs/queries.md").read_text()
DOCUMENTED_COLUMNS = {
    name: re.findall(r"`(\w+)`", columns)
    for name, columns in re.findall(
        r"### `(\w+)`.*?- Returns:([^#]*)", QUERY_DOCS, re.DOTALL
    )
}


def test_every_query_is_documented():
    assert list(DOCUMENTED_COLUMNS) == list(get_query_catalogue())


@pytest.mark.parametrize(
    "name", [name for name in get_query_catalogue() if get_sql_statement(name)]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    result = get_query_catalogue()[name](spark, data_dir)
    assert result.columns == DOCUMENTED_COLUMNS[name]
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
    )
    assert_matches_sql(result, connect_duckdb(data_dir), get_sql_statement(name))
