"""Check that every query with a SQL equivalent matches DuckDB's result for that SQL."""

import pytest

from farelens.catalog import TABLE_JOBS
from farelens.plans import equivalent_sql
from tests.support.compare import assert_declared_types, assert_matches_sql

SQL_BY_QUERY = equivalent_sql()


@pytest.mark.parametrize("name", sorted(SQL_BY_QUERY))
@pytest.mark.parametrize("dataset", ["small", "empty"])
def test_query_matches_sql(spark, datasets, dataset, name):
    result = TABLE_JOBS[name](spark, datasets[dataset])
    assert_declared_types(result, name)
    assert_matches_sql(result, SQL_BY_QUERY[name], datasets[dataset])


@pytest.mark.parametrize("name", sorted(SQL_BY_QUERY))
def test_query_matches_sql_on_edge_cases_with_many_partitions(
    spark, datasets, many_tasks, name
):
    input_dir = datasets["awkward"]
    assert_matches_sql(
        TABLE_JOBS[name](spark, input_dir), SQL_BY_QUERY[name], input_dir
    )
