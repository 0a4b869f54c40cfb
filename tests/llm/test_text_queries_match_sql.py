"""Check the text queries against equivalent brute-force DuckDB SQL on full tables."""

import pytest

from farelens.llm import equivalent_sql, queries
from tests.support.compare import assert_matches_sql

SQL_BY_QUERY = {
    queries.url_verdicts: equivalent_sql.URL_VERDICTS_SQL,
    queries.deduplicated_lines: equivalent_sql.DEDUPLICATED_LINES_SQL,
    queries.benchmark_contamination: equivalent_sql.BENCHMARK_CONTAMINATION_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, datasets, query):
    data_dir = datasets["medium"]
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)
