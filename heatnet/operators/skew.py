"""Equi-joins that stay balanced when one key holds a large share of the rows.

An isolation zone without inner valves can hold a large part of a network,
and a burst makes many requests hit that one zone.  A plain equi-join on the
zone sends all of the zone's arcs and all of its requests to one task.  Here
the large side is spread over ``salts`` buckets by a hash of its own row key
and the other side is repeated once per bucket, so a hot key is joined by
``salts`` tasks; every output row is produced exactly once.

Both sides are always shuffled.  Spark's estimate of the repeated side leaves out
that it is repeated, so a large one would be taken for small and sent through
the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 16


def salted_join(
    big: DataFrame, small: DataFrame, keys: list[str], spread_by: list[str], salts: int = SALTS, how: str = "inner"
) -> DataFrame:
    """``big`` joined with ``small`` on ``keys``; ``spread_by`` columns of ``big`` pick the bucket.

    ``small`` is repeated ``salts`` times, so it should be the side with fewer
    rows per key (requests per zone against arcs per zone).
    """
    b = big.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), F.lit(salts)))
    s = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return b.join(s.hint("merge"), [*keys, "_salt"], how).drop("_salt")
