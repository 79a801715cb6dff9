"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
from types import SimpleNamespace

import duckdb
import pandas as pd

from heatnet.sources.layers import SCHEMAS

TABLES = (
    "pipe_sections", "isolation_devices", "network_components", "service_points", "installations",
    "erp_valve_records", "erp_service_records", "failure_requests", "export_requests",
)


def made_tables(spark, **rows):
    """Input tables holding the given rows (dicts; missing columns are null); tables not given are empty."""
    def table(name):
        schema = spark.createDataFrame([], SCHEMAS[name]).schema
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows.get(name, [])], schema)

    return SimpleNamespace(**{name: table(name) for name in SCHEMAS})


def duckdb_rows(sql: str, base: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x) for x in list(v))
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def as_multiset(rows, columns) -> list:
    out = [tuple(_norm(r[c]) for c in columns) for r in rows]
    return sorted(out, key=repr)


def same_rows(spark_df, expected: pd.DataFrame) -> None:
    columns = list(expected.columns)
    got = as_multiset([r.asDict() for r in spark_df.select(*columns).collect()], columns)
    want = as_multiset(expected.to_dict("records"), columns)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
