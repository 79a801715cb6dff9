"""Unique ids that follow a total order, without a single-partition window.

Rows are range-partitioned and sorted on the order columns; the id of a row is
``monotonically_increasing_id`` (partition index in the high bits, position in
the low bits), so ids grow with the order across the whole table.  The result
must be materialised before it is joined twice, since a recomputation could
sample different range bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ordered_ids(df: DataFrame, order: list[str], id_col: str, partitions: int | None = None) -> DataFrame:
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(id_col, F.monotonically_increasing_id())
    )
