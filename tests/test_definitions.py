"""Check that every query with a reference SQL definition returns exactly the same rows."""

import pytest

from tests.comparison import assert_same_rows, get_queries_with_sql, run_sql

QUERIES_WITH_SQL = get_queries_with_sql()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize(
    "register", ["awkward_register", "sample_register"], indirect=True
)
def test_query_matches_reference_sql(register, name, outcome):
    _, sql = QUERIES_WITH_SQL[name]
    assert_same_rows(outcome.rows, run_sql(sql, register))
