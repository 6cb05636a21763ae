"""Parity tests comparing each Spark query with its same-named DuckDB statement, if one exists."""

import re
from importlib import import_module

import pytest
from tests.support import assert_same_rows, run_sql

PACKAGES = (
    "preparation",
    "cohorts",
    "features",
    "exploration",
    "scoring",
    "evaluation",
    "modeling",
    "monitoring",
    "plans",
)

QUERIES_WITH_SQL = {
    name: (query, statement)
    for package in PACKAGES
    for name, query in vars(import_module(f"ebbtide.{package}.queries")).items()
    if getattr(query, "__module__", None) == f"ebbtide.{package}.queries"
    and (
        statement := getattr(
            import_module(f"ebbtide.{package}.sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("dataset", ["odd_data", "data"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, capsys, name, dataset):
    query, statement = QUERIES_WITH_SQL[name]
    data_dir = request.getfixturevalue(dataset)
    result = query(spark, data_dir)
    assert_same_rows(result, run_sql(statement, data_dir))
    result.explain()
    assert not re.search("CartesianProduct|NestedLoopJoin", capsys.readouterr().out)
