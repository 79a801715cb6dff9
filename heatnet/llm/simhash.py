"""Near-duplicate documents by SimHash and deletion-variant signatures.

A document's 64-bit fingerprint is the bitwise majority of the hashes of its
word shingles.  Fingerprints that differ in at most ``max_bits`` bits are
linked.  To find the links without comparing all pairs, a fingerprint is cut
into ``max_bits // 2 + 1`` segments: of any linked pair, at least one segment
then differs in one bit at most.  Every segment is indexed under each of its
variants with one bit deleted, so such a pair shares a variant and an equality
join finds it; the whole fingerprints are compared afterwards.

Equal fingerprints are reduced to one before the join, so a large group of
copies adds one row to the index.

Null and empty texts have no words and the fingerprint zero, which links like
any other.  Repeated rows each get a row; a component is named by the smallest
``doc_id`` in it, nulls aside.  Such a name can be null or shared by several
components, so they are told apart by ``label``, their smallest fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatnet.llm.common import ROW_KEY, lower_words, slices, text_rows, with_row_key, without_rows
from heatnet.operators.components import connected_components
from heatnet.plans.store import materialize

SEED = 42


def shingles(words: list[bytes], width: int) -> list[bytes]:
    """All runs of ``width`` words, repeats included; fewer words make one shingle, none make none."""
    if not words:
        return []
    joined = b" ".join(words)
    if len(words) <= width:
        return [joined]
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32).tolist()
    starts = [0, *(g + 1 for g in gaps)]
    return [joined[a:b] for a, b in zip(starts, [*gaps[width - 1 :], len(joined)])]


def fingerprint(text: str | None, width: int = 3) -> int:
    """Bitwise majority of the shingles' XXH64 hashes; a bit needs more than half of them."""
    parts = shingles(lower_words(text), width)
    if not parts:
        return 0
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(p, SEED) for p in parts], dtype="<u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 255 * 64):
        bits = np.unpackbits(hashes[start : start + 255 * 64].view(np.uint8), bitorder="little").reshape(-1, 64)
        for low in range(0, len(bits), 255):  # sums of 255 bits fit one byte, which numpy adds fastest
            votes += bits[low : low + 255].sum(0, dtype=np.uint8)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """``(row key, doc_id, fingerprint)`` of every row, the fingerprint as a signed long."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = np.array([fingerprint(t.as_py(), width) for t in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(ROW_KEY), batch.column("doc_id"), pa.array(prints.view(np.int64))],
                names=[ROW_KEY, "doc_id", "fingerprint"],
            )

    return text_rows(with_row_key(docs)).mapInArrow(run, f"{ROW_KEY} long, doc_id long, fingerprint long")


def links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``(src, dst)`` of distinct fingerprints in ``prints`` that differ in at most ``max_bits`` bits."""
    segments = max_bits // 2 + 1
    cuts = [64 * i // segments for i in range(segments + 1)]
    masks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(cuts, cuts[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    segment = F.element_at(F.array(*[F.lit(m) for m in signed]), F.col("segment") + 1)
    segment_of_bit = F.lit(0)
    for cut in cuts[1:-1]:
        segment_of_bit = segment_of_bit + (F.col("bit") >= cut).cast("int")
    variants = (
        prints.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit"))
        .withColumn("segment", segment_of_bit)
        .select(
            "fingerprint",
            "bit",
            F.col("fingerprint").bitwiseAND(segment).bitwiseAND(F.bitwise_not(F.expr("shiftleft(1L, bit)"))).alias("rest"),
        )
    )
    a = variants.withColumnRenamed("fingerprint", "src")
    b = variants.withColumnRenamed("fingerprint", "dst")
    differing = F.col("src").bitwiseXOR(F.col("dst"))
    # Spark takes the 64 variants of a fingerprint for one row, and would send a large table of them through the driver
    return (
        a.join(b.hint("merge"), ["bit", "rest"])
        .where((F.col("src") < F.col("dst")) & (F.bit_count(differing) <= max_bits))
        .select("src", "dst")
        .distinct()
    )


def near_duplicates(docs: DataFrame, width: int = 3, max_bits: int = 2) -> DataFrame:
    """``(row key, doc_id, fingerprint, component_id, label)`` of every row of ``docs``."""
    rows = materialize(fingerprints(docs, width), "fingerprints")
    distinct = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    labels = connected_components(links(distinct, max_bits)).withColumnRenamed("v", "fingerprint")
    # tables as long as the fingerprints are never broadcast, as they would pass through the driver
    linked = distinct.join(labels.hint("merge"), "fingerprint")
    smallest = linked.groupBy("label").agg(F.min("first_id").alias("component_id"))
    named = linked.join(smallest.hint("merge"), "label").select("fingerprint", "component_id", "label")
    classes = materialize(
        distinct.join(named.hint("merge"), "fingerprint", "left").select(
            "fingerprint", F.coalesce("component_id", "first_id").alias("component_id"), F.coalesce("label", "fingerprint").alias("label")
        ),
        "fingerprint-classes",
    )
    return rows.join(classes.hint("merge"), "fingerprint").select(ROW_KEY, "doc_id", "fingerprint", "component_id", "label")


def keep_one_of_each(docs: DataFrame, width: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the group's smallest ``doc_id``, nulls last."""
    docs = with_row_key(docs)
    rows = materialize(near_duplicates(docs, width, max_bits), "near-duplicates")
    stays = rows.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("label").agg(F.min(ROW_KEY).alias(ROW_KEY))
    return without_rows(docs, rows.select(ROW_KEY).join(stays.select(ROW_KEY), ROW_KEY, "left_anti"))
