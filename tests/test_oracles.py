"""Every query with a DuckDB statement returns exactly the rows DuckDB computes."""

import os

import pytest

from barsmith import entrypoints
from barsmith.oracles import ORACLE_SQL
from tests.helpers import assert_same_rows, duck_rows

FOLDERS = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_duckdb(spark, data_root, name, folder):
    path = os.path.join(data_root, folder)
    df = getattr(entrypoints, name)(spark, path)
    cols, expected = duck_rows(path, ORACLE_SQL[name])
    assert df.columns == cols
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected)
