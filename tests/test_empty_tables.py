"""Tests that queries on an empty register return no rows or zero counts instead of failing."""

import pytest

from lifeledger import queries
from tests.documented import load_documented_schemas

FIXED_ROW_COUNTS = {
    "missing_dates_report": 1,
    "mortality_report": 2,
    "full_run": 2,
    "deaths_profile": 9,
}


@pytest.mark.parametrize("name", queries.get_queries())
@pytest.mark.parametrize("register", ["empty_register"], indirect=True)
def test_query_on_empty_tables(register, name, outcome):
    assert outcome.rows.num_rows == FIXED_ROW_COUNTS.get(name, 0)
    assert outcome.dtypes == load_documented_schemas()[name].columns
