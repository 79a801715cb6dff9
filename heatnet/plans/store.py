"""Materialised intermediate tables in the shared checkpoint folder.

Plans that reuse a result many times (the network, the zone labels) or that
depend on ids that must not change between two evaluations write it once as
Parquet under ``spark.checkpoint.dir`` and read it back.  The written table
cuts lineage, survives the loss of executors, and gives Catalyst real size
statistics for its join choices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from heatnet.session import scratch_path


def materialize(df: DataFrame, name: str) -> DataFrame:
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
