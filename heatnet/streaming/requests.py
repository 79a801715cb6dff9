"""Failure requests answered as they arrive, and the daily request load.

The request log is read as a file stream.  A request counts once, whenever its
retries or the request itself arrive: the stream remembers the ids it has
seen, one number for each request, and no row is too late.  Each micro-batch is answered
against the stored network and written to a folder named by its batch id, so
a batch replayed after a restart overwrites its own output and nothing is
answered twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatnet.plans import zones as Z
from heatnet.functions.dates import utc_day
from heatnet.functions.text import known_srs, normalise_srs
from heatnet.plans.failure import answer_requests
from heatnet.session import exists, scratch_path
from heatnet.sources.layers import SCHEMAS

TRACE = "req_id long, id_elemento long, piece int, da_tipo string, a_tipo string, seed_class string"


BATCH_BYTES = 256 << 20


def request_stream(spark: SparkSession, base: str, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """The request log as a stream; a micro-batch takes many small files at once, as each costs the same rounds of work."""
    return (
        spark.readStream.schema(SCHEMAS["failure_requests"])
        .option("maxBytesPerTrigger", bytes_per_batch)
        .option("basePath", base)
        .parquet(f"{base.rstrip('/')}/failure_requests*.parquet")
    )


def answer_stream(spark: SparkSession, stream: DataFrame, z: Z.Zones, out_root: str):
    """Start the answering query; returns the StreamingQuery (trigger: all available data)."""
    unique = stream.dropDuplicates(["req_id"])

    def answer(batch: DataFrame, batch_id: int) -> None:
        # a stream's own session doesn't adapt plans to the data, so the requests are stored and answered in ours
        requests = f"{out_root}/requests/batch={batch_id}"
        batch.write.mode("overwrite").parquet(requests)
        a = answer_requests(spark.read.parquet(requests), z)
        a.classed_trace().write.mode("overwrite").parquet(f"{out_root}/trace/batch={batch_id}")
        a.cleaned.where(F.col("status") == "rejected").select("req_id", "srs", "reason").write.mode(
            "overwrite"
        ).parquet(f"{out_root}/rejected/batch={batch_id}")

    return (
        unique.writeStream.foreachBatch(answer)
        .option("checkpointLocation", f"{out_root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def failure_answer_stream(spark: SparkSession, base: str) -> DataFrame:
    """Answer the whole request log as a stream; returns all trace rows written."""
    out = scratch_path(spark, "answer-stream")
    q = answer_stream(spark, request_stream(spark, base), Z.zones_for(spark, base), out)
    q.awaitTermination()
    if not exists(spark, f"{out}/trace"):  # the log held no request
        return spark.createDataFrame([], TRACE)
    return spark.read.schema(TRACE).parquet(f"{out}/trace").select("req_id", "id_elemento", "piece", "da_tipo", "a_tipo", "seed_class")


def daily_load_stream(stream: DataFrame, out_root: str):
    """Per day of requested_at: distinct requests, late ones (> 1 h) and rejected ones."""
    unique = stream.dropDuplicates(["req_id"])
    c = unique
    srs = normalise_srs(F.col("srs"))
    finite = lambda col: F.col(col).isNotNull() & ~F.isnan(col) & (F.abs(col) != float("inf"))
    rejected = ~(finite("x") & finite("y")) | ~known_srs(srs) | F.col("distance").isNull() | F.isnan("distance") | (F.col("distance") <= 0)
    late = (F.col("received_at").cast("double") - F.col("requested_at").cast("double")) > 3600
    agg = c.groupBy(utc_day("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(late.cast("long")).alias("late"),
        F.sum(rejected.cast("long")).alias("rejected"),
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_root}/daily/batch={batch_id:08d}")

    return (
        agg.writeStream.outputMode("complete").foreachBatch(store)
        .option("checkpointLocation", f"{out_root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def request_daily_load(spark: SparkSession, base: str) -> DataFrame:
    """Daily request load counted from the log read as a stream; the final complete result."""
    out = scratch_path(spark, "daily-load")
    q = daily_load_stream(request_stream(spark, base), out)
    q.awaitTermination()
    all_batches = spark.read.parquet(f"{out}/daily")
    last = all_batches.agg(F.max("batch")).collect()[0][0]
    return all_batches.where(F.col("batch") == last).drop("batch")


def stream_hits_latency(spark: SparkSession, base: str) -> DataFrame:
    """Per micro-batch of the answering stream: seconds from asking to storing, each request at its first storing."""
    out = scratch_path(spark, "answer-log")
    schema = "answer_id long, batch_id long, req_id long, stored_at timestamp"
    stored = spark.readStream.schema(schema).parquet(f"{base.rstrip('/')}/answer_log*.parquet").where("stored_at IS NOT NULL")
    log = stored.writeStream.option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start(f"{out}/log")
    log.awaitTermination()
    first = spark.read.schema(schema).parquet(f"{out}/log").groupBy("req_id").agg(F.min(F.struct("stored_at", "batch_id")).alias("first"))
    asked = spark.read.parquet(f"{base}/failure_requests.parquet").groupBy("req_id").agg(F.min("requested_at").alias("requested_at"))
    delay = (F.unix_micros("first.stored_at") - F.unix_micros("requested_at")) / 1e6
    each = first.join(asked, "req_id").select("first.batch_id", delay.alias("delay"))
    return each.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("answers"), F.min("delay").alias("min_delay"), F.avg("delay").alias("avg_delay"), F.max("delay").alias("max_delay")
    )
