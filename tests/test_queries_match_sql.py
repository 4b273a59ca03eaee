"""Check that each query with reference SQL returns the same rows as that SQL run in DuckDB."""

import pytest

from hiremill.queries.catalog import all_queries, get_reference_sql
from tests.support import assert_same_rows, run_sql

QUERIES = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql_without_cartesian_join(
    spark, data_dir, name, capsys
):
    columns, expected = run_sql(data_dir, get_reference_sql(QUERIES[name]))
    result_df = QUERIES[name](spark, data_dir)

    assert expected
    assert result_df.columns == columns
    assert_same_rows(result_df, expected)

    result_df.explain()
    plan = capsys.readouterr().out
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if operator in plan
    ]
