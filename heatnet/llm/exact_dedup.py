"""Exact duplicates by sorting documents on their content.

Texts are equal when they are identical without their blanks.  Sampled
splitters deal the normalised texts into ranges, each range is sorted (on disk
where it does not fit in memory), and equal texts stand next to each other,
where comparing neighbours finds them.  Splitters are held by the driver, so
they are short: the first ``SPLITTER_CHARS`` characters of a text and a hash,
which deals out texts that begin alike.  Neighbours are compared in full.

The sort key ends in a cell number derived from the row, so the copies of one
text, be they a third of the corpus, spread over several ranges.  Each range
reports what it found per text and cell; at most ``CELLS`` such reports of a
text are then put together by its SHA-256, without moving any text again.

Null texts count as empty, and all empty texts are equal.  Repeated rows are
copies like any other; of rows that tie in length and ``doc_id`` one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatnet.llm.common import ROW_KEY, with_row_key
from heatnet.plans.store import materialize

BLANKS = " \t\n\x0b\f\r"
CELLS = 64
SPLITTER_CHARS = 16


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Per row ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the most code points in its original text
    stays, then the one with the smallest ``doc_id`` (nulls last).
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = with_row_key(docs).select(
        F.col(ROW_KEY).alias("row"),
        F.col("doc_id").cast("long"),
        F.char_length(text).alias("length"),
        F.translate(text, BLANKS, "").alias("content"),
        F.pmod(F.col(ROW_KEY), F.lit(CELLS)).cast("int").alias("cell"),
    )
    rank = F.struct((-F.col("length")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    splitter = ["start", "hash", "cell"]
    rows = rows.withColumns({"start": F.substring("content", 1, SPLITTER_CHARS), "hash": F.xxhash64("content")})
    neighbours = Window.partitionBy(*splitter, "content")
    sorted_rows = (
        rows.repartitionByRange(*splitter)
        .select("row", "doc_id", "content", *splitter, rank.alias("rank"))
        .select(
            "row",
            "doc_id",
            "cell",
            F.sha2(F.col("content").cast("binary"), 256).alias("text_sha256"),
            F.min("rank").over(neighbours).alias("best"),
            F.count(F.lit(1)).over(neighbours).alias("copies"),
        )
    )
    found = materialize(sorted_rows, "content-sort")
    reports = found.groupBy("text_sha256", "cell").agg(F.first("best").alias("best"), F.first("copies").alias("copies"))
    same_text = Window.partitionBy("text_sha256")
    groups = materialize(
        reports.select(
            "text_sha256",
            "cell",
            F.min("best").over(same_text).alias("keep"),
            F.sum("copies").over(same_text).alias("group_size"),
        ),
        "equal-texts",
    )
    return found.join(groups, ["text_sha256", "cell"]).select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "text_sha256",
    )
