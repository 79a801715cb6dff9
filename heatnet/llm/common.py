"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatnet.plans.store import materialize

ROW_KEY = "__row_key"
BROADCAST_ROWS = 1_000_000
BATCH_BYTES = 8 << 20

_LOWER_ASCII = bytes.maketrans(bytes(range(0x41, 0x5B)), bytes(range(0x61, 0x7B)))


def lower_words(text: str | None) -> list[bytes]:
    """UTF-8 words between blanks (space, tab to carriage return), A-Z in lower case; null has none."""
    return text.encode("utf-8", "replace").translate(_LOWER_ASCII).split() if text else []


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut evenly so that ``column`` holds about ``max_bytes`` at most in each (one value may exceed it)."""
    for batch in batches:
        rows = max(1, -(-batch.num_rows // max(1, round(batch.column(column).nbytes / max_bytes))))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
            pa.default_memory_pool().release_unused()


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add a key that tells every stored row apart, repeated rows too.

    The key is a hash of a row's file and its place there, so it stays the
    same however often and in whatever partitions the rows are read.  Rows
    that do not come from files are written to the shared folder first.
    """
    try:
        place = docs.metadataColumn("_metadata")
        return docs.withColumn(ROW_KEY, F.xxhash64(place["file_path"], place["row_index"]))
    except AnalysisException:
        return with_row_key(materialize(docs, "rows"))


def in_small_batches(rows: DataFrame) -> DataFrame:
    """``rows``, which functions on Arrow batches then get about ``BATCH_BYTES`` at a time.

    Spark's own limit of 64 MB, twice over while a batch grows, in every
    running task takes much of a small executor.  The limit is lowered for the
    session, as Spark reads it when the rows are computed.
    """
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return rows


def text_rows(docs: DataFrame) -> DataFrame:
    """Row key, ``doc_id`` and text of ``docs`` (from ``with_row_key``), in small batches."""
    return in_small_batches(docs.select(ROW_KEY, F.col("doc_id").cast("long"), F.col("text").cast("string")))


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` (from ``with_row_key``) less the rows whose keys are in ``dropped``.

    A list of at most ``BROADCAST_ROWS`` keys (8 MB) is sent to every executor,
    so that texts stay where they are; a longer one is joined by a shuffle.
    """
    dropped = materialize(dropped.select(ROW_KEY), "dropped")
    if dropped.count() <= BROADCAST_ROWS:
        dropped = F.broadcast(dropped)
    return docs.join(dropped, ROW_KEY, "left_anti").drop(ROW_KEY)


def held_out(doc_id: Column, parts: int, part: int = 2) -> Column:
    """Whether a document is kept from training: one of ``parts`` by its id's checksum; a null id counts as empty."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts == part
