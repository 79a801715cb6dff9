"""Posted report requests parsed into elements as they arrive.

Each micro-batch is parsed with the batch parser and written to folders named
by batch id (elements and quarantined payloads), so a replayed batch after a
restart rewrites its own output: every export is processed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heatnet.plans import reports
from heatnet.session import scratch_path
from heatnet.sources.layers import SCHEMAS


def export_stream(spark: SparkSession, base: str, files_per_batch: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(SCHEMAS["export_requests"])
        .option("maxFilesPerTrigger", files_per_batch)
        .option("basePath", base)
        .parquet(f"{base.rstrip('/')}/export_requests*.parquet")
    )


def parse_stream(stream: DataFrame, out_root: str):
    def parse(batch: DataFrame, batch_id: int) -> None:
        reports.parse_export_payload(batch).write.mode("overwrite").parquet(f"{out_root}/items/batch={batch_id}")
        reports.quarantined_payloads(batch).write.mode("overwrite").parquet(f"{out_root}/rejected/batch={batch_id}")

    return (
        stream.writeStream.foreachBatch(parse)
        .option("checkpointLocation", f"{out_root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def export_items_stream(spark: SparkSession, base: str) -> DataFrame:
    out = scratch_path(spark, "export-stream")
    q = parse_stream(export_stream(spark, base), out)
    q.awaitTermination()
    return spark.read.parquet(f"{out}/items").drop("batch")
