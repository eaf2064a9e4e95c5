"""Every query with reference SQL returns exactly the rows DuckDB computes."""

import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same, has_reference_sql, reference_sql
from tests.queries import ORDERED, QUERIES

NAMES = sorted(n for n in QUERIES if has_reference_sql(n))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, folder):
    root = data_dir(folder)
    df = QUERIES[name](spark, root)
    assert_same(df, root, reference_sql(name), ordered=name in ORDERED)
