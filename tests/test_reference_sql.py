"""Each query that has a DuckDB statement returns exactly its rows."""

import os

import pytest

from heatnet import api
from heatnet.sql import ORACLES
from tests.helpers import duckdb_rows, same_rows


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, small_dir, name):
    expected = duckdb_rows(ORACLES[name], small_dir)
    same_rows(getattr(api, name)(spark, small_dir), expected)
