"""Readers for the asset layers, ERP tables and request logs."""

from heatnet.sources.layers import SCHEMAS, Tables, load_tables, read_table

__all__ = ["SCHEMAS", "Tables", "load_tables", "read_table"]
