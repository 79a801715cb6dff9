"""Explicit schemas and readers for every input table.

Layers are read with declared schemas instead of inferred ones, so a column
that changes type upstream fails loudly at the scan instead of somewhere in a
join.  Only the columns a plan selects reach the Parquet reader (Catalyst
prunes the rest), and filters on plain columns are pushed into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
LINE = T.ArrayType(POINT)

SCHEMAS: dict[str, T.StructType] = {
    "pipe_sections": T.StructType(
        [
            T.StructField("fid", T.LongType(), False),
            T.StructField("pts", LINE),
            T.StructField("id_tipo_verso", T.IntegerType()),
            T.StructField("street_name", T.StringType()),
            T.StructField("codice_sap", T.StringType()),
            T.StructField("id_diametro_value", T.StringType()),
            T.StructField("id_materiale_value", T.StringType()),
            T.StructField("profondita", T.StringType()),
        ]
    ),
    "isolation_devices": T.StructType(
        [
            T.StructField("fid", T.LongType(), False),
            T.StructField("x", T.DoubleType()),
            T.StructField("y", T.DoubleType()),
            T.StructField("id_tipologia", T.IntegerType()),
            T.StructField("id_stato", T.IntegerType()),
            T.StructField("codice_sap", T.StringType()),
            T.StructField("codice_oggetto", T.StringType()),
        ]
    ),
    "network_components": T.StructType(
        [
            T.StructField("fid", T.LongType(), False),
            T.StructField("x", T.DoubleType()),
            T.StructField("y", T.DoubleType()),
            T.StructField("gtype_id", T.IntegerType()),
            T.StructField("id_tipologia", T.IntegerType()),
            T.StructField("id_stato", T.IntegerType()),
            T.StructField("codice_sap", T.StringType()),
        ]
    ),
    "service_points": T.StructType(
        [
            T.StructField("fid", T.LongType(), False),
            T.StructField("x", T.DoubleType()),
            T.StructField("y", T.DoubleType()),
            T.StructField("id_tipologia", T.IntegerType()),
            T.StructField("id_stato", T.IntegerType()),
            T.StructField("codice_sap", T.StringType()),
        ]
    ),
    "installations": T.StructType(
        [
            T.StructField("fid", T.LongType(), False),
            T.StructField("x", T.DoubleType()),
            T.StructField("y", T.DoubleType()),
            T.StructField("gtype_id", T.IntegerType()),
            T.StructField("id_stato", T.IntegerType()),
            T.StructField("street_name", T.StringType()),
            T.StructField("nomeasset", T.StringType()),
            T.StructField("descrizione", T.StringType()),
        ]
    ),
    "erp_valve_records": T.StructType(
        [
            T.StructField("sap_id", T.StringType()),
            T.StructField("sap_indirizzo", T.StringType()),
            T.StructField("sap_id_valvola", T.StringType()),
        ]
    ),
    "erp_service_records": T.StructType(
        [
            T.StructField("sap_id", T.StringType()),
            T.StructField("sap_num_sst", T.StringType()),
            T.StructField("sap_indirizzo", T.StringType()),
            T.StructField("sap_cout", T.StringType()),
            T.StructField("sap_pot", T.DoubleType()),
            T.StructField("sap_vol", T.DoubleType()),
            T.StructField("sap_cod_utz", T.StringType()),
            T.StructField("sap_cod_forn", T.StringType()),
            T.StructField("sap_cod_cesp", T.StringType()),
            T.StructField("sap_cod_ucr", T.StringType()),
        ]
    ),
    "failure_requests": T.StructType(
        [
            T.StructField("req_id", T.LongType()),
            T.StructField("requested_at", T.TimestampType()),
            T.StructField("received_at", T.TimestampType()),
            T.StructField("x", T.DoubleType()),
            T.StructField("y", T.DoubleType()),
            T.StructField("srs", T.StringType()),
            T.StructField("distance", T.DoubleType()),
            T.StructField("exclude", T.ArrayType(T.LongType())),
            T.StructField("barriers", LINE),
        ]
    ),
    "export_requests": T.StructType(
        [
            T.StructField("export_id", T.LongType()),
            T.StructField("req_id", T.LongType()),
            T.StructField("operation", T.IntegerType()),
            T.StructField("posted_at", T.TimestampType()),
            T.StructField("payload", T.StringType()),
        ]
    ),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table from ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


@dataclass
class Tables:
    """Lazily opened input tables of one data folder."""

    spark: SparkSession
    base: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]


def load_tables(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)
