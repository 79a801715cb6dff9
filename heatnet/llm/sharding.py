"""Shards of bounded size by extendible hashing.

Documents are addressed by the bits of a hash of their key.  All start in one
bucket; a bucket over the byte limit is split in two on the next bit, and only
such buckets are split.  Sizes are summed for ``STEP`` bits at a time, so a
few rounds settle any number of shards, and what a round sums is bounded by
the buckets still too large, not by the documents in them.

Rows with equal keys share all bits of that hash, so a hot key would never
split; their addresses go on with the bits of a hash of the row itself.  A
document larger than the limit gets a shard of its own.

Null keys are a key like any other, null texts have no bytes, and repeated
rows are placed one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatnet.llm.common import ROW_KEY, with_row_key
from heatnet.plans.store import materialize

STEP = 10
FOLDER = "__shard"


def assign_shards(docs: DataFrame, max_bytes: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(row key, key, n_bytes, shard, shard_bytes)`` of every row; a shard is named by its hash prefix."""
    waiting = with_row_key(docs).select(
        ROW_KEY,
        F.col(key).alias("key"),
        F.coalesce(F.octet_length(F.col(text).cast("string")), F.lit(0)).cast("long").alias("n_bytes"),
        F.lit("").alias("bucket"),
    )
    waiting, settled, step = materialize(waiting, "shard-rows"), None, 0
    while settled is None or not waiting.isEmpty():
        word, low = divmod(step, 64 // STEP)
        # the key's hash first, then hashes of the row
        address = F.xxhash64("key") if word == 0 else F.xxhash64(F.lit(word), ROW_KEY)
        bits = F.lpad(F.bin(F.shiftrightunsigned(address, 64 - STEP * (low + 1)).bitwiseAND(F.lit(2**STEP - 1))), STEP, "0")
        rows = waiting.withColumn("bits", bits)
        cells = rows.groupBy("bucket", "bits").agg(F.sum("n_bytes").alias("bytes"), F.count(F.lit(1)).alias("rows"))
        prefix = Window.partitionBy("bucket", "taken", F.expr("substring(bits, 1, taken)"))
        splits = (
            cells.withColumn("taken", F.explode(F.sequence(F.lit(0), F.lit(STEP))))
            .withColumns({"total": F.sum("bytes").over(prefix), "held": F.sum("rows").over(prefix)})
            .where((F.col("total") <= max_bytes) | (F.col("held") == 1))
            .groupBy("bucket", "bits")
            .agg(F.min(F.struct("taken", "total")).alias("fit"))
        )
        splits = materialize(splits, "shard-splits")
        placed = materialize(rows.join(splits, ["bucket", "bits"], "left"), "shard-places")
        done = placed.where(F.col("fit").isNotNull()).select(
            ROW_KEY,
            "key",
            "n_bytes",
            F.concat("bucket", F.expr("substring(bits, 1, fit.taken)")).alias("shard"),
            F.col("fit.total").alias("shard_bytes"),
        )
        settled = done if settled is None else settled.unionByName(done)
        waiting = placed.where(F.col("fit").isNull()).select(ROW_KEY, "key", "n_bytes", F.concat("bucket", "bits").alias("bucket"))
        step += 1
    return settled.withColumnRenamed("key", key)


def write_shards(docs: DataFrame, path: str, max_bytes: int, key: str = "doc_id", text: str = "text") -> None:
    """Write ``docs`` as Parquet into one folder for each shard, named by the column ``FOLDER``."""
    docs = with_row_key(docs)
    shards = assign_shards(docs, max_bytes, key, text).select(ROW_KEY, F.col("shard").alias(FOLDER))
    docs.join(shards, ROW_KEY).drop(ROW_KEY).repartition(FOLDER).write.partitionBy(FOLDER).parquet(path)
