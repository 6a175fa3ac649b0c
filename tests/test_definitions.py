"""Check that each query with a SQL definition returns exactly the same result as that SQL."""

import pytest

from depotflow import plans
from depotflow.plans.definitions import has_definition
from tests.support import assert_same_table

PLANS_WITH_DEFINITIONS = [name for name in plans.__all__ if has_definition(name)]


@pytest.mark.parametrize("name", PLANS_WITH_DEFINITIONS)
def test_query_matches_sql_definition(dataset, name):
    assert_same_table(dataset.result(name), dataset.defined(name))
