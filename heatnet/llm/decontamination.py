"""Benchmark decontamination with a distributed positional inverted index.

The corpus is indexed in segments of a few thousand documents.  A segment is
one row: for every indexed term its sorted word positions, counted through the
segment with an empty place after each document, so no phrase runs from one
document into the next.  A phrase is searched segment by segment: starting
from its rarest term in the whole corpus, the position lists of the other
terms, each shifted by its place in the phrase, are intersected until none or
whole matches are left.  Segments are searched where they are read.

Test items are taken in blocks of at most ``BLOCK_WORDS`` words, so what is
held on the driver and sent to the tasks has a fixed bound; the index of a
block stores the terms that its items use.

Words are runs of digits, ASCII letters (lower-cased) and non-ASCII
characters.  Null texts have no words; a document without words is clean, an
item without words matches nothing.  Repeated items match like one; repeated
documents each get a row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatnet.llm.common import ROW_KEY, slices, text_rows, with_row_key, without_rows
from heatnet.plans.store import materialize

BLOCK_WORDS = 2_000_000
SEGMENT_BYTES = 8 << 20
INDEX = (
    f"keys array<long>, doc_ids array<long>, n_words array<int>, "
    "terms array<int>, counts array<int>, positions array<int>"
)
MATCHES = f"{ROW_KEY} long, item int, first_word int, end_word int"

_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256)
)


def words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(_WORD_BYTES).split() if text else []


def build_index(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """The stored positional index of ``docs`` (from ``with_row_key``) for the terms of ``vocabulary``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=SEGMENT_BYTES):
            ids, sizes = [], []
            for text in batch.column("text"):
                found = words(text.as_py())
                ids += [np.fromiter(map(vocabulary.get, found, repeat(-1)), np.int32, len(found)), [-1]]
                sizes.append(len(found))
            ids = np.concatenate(ids).astype(np.int32) if ids else np.empty(0, np.int32)
            places = np.flatnonzero(ids >= 0).astype(np.int32)
            places = places[np.argsort(ids[places], kind="stable")]
            terms, counts = np.unique(ids[places], return_counts=True)
            row = [batch.column(ROW_KEY), batch.column("doc_id"), sizes, terms, counts, places]
            kinds = [pa.int64(), pa.int64(), *[pa.int32()] * 4]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v).cast(kind))
                    for v, kind in zip(row, kinds)
                ],
                names=["keys", "doc_ids", "n_words", "terms", "counts", "positions"],
            )

    return materialize(text_rows(docs).mapInArrow(run, INDEX), "positional-index")


def _frequencies(index: DataFrame, size: int) -> np.ndarray:
    """How often the corpus has each term of the vocabulary."""
    total = np.zeros(size, np.int64)
    pairs = index.select(F.explode(F.arrays_zip("terms", "counts")).alias("t"))
    for term, n in pairs.groupBy("t.terms").agg(F.sum("t.counts")).collect():
        total[term] = n
    return total


def exact_starts(lists: dict[int, np.ndarray], phrase: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Sorted positions at which the words of ``phrase`` follow one another."""
    order = np.argsort(rarity[phrase], kind="stable")
    starts = lists[phrase[order[0]]] - order[0]
    for k in order[1:]:
        if not len(starts):
            break
        there = lists[phrase[k]]
        at = np.searchsorted(there, starts + k)
        at[at == len(there)] = 0
        starts = starts[there[at] == starts + k]
    return starts


def proximity_spans(
    lists: dict[int, np.ndarray], phrase: np.ndarray, rarity: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of places with the words of ``phrase`` in order and at most ``slop`` others between them."""
    width = len(phrase) + slop
    rare = lists[phrase[np.argmin(rarity[phrase])]]
    starts = lists[phrase[0]]
    near = np.searchsorted(rare, starts)
    starts = starts[(near < len(rare)) & (rare[np.minimum(near, len(rare) - 1)] < starts + width)]
    last = starts
    for term in phrase[1:]:
        there = lists[term]
        at = np.searchsorted(there, last, "right")
        fits = at < len(there)
        starts, last = starts[fits], there[at[fits]]
        fits = last < starts + width
        starts, last = starts[fits], last[fits]
    return starts, last + 1


def _search(index: DataFrame, items: list[np.ndarray], window: int, slop: int, rarity: np.ndarray) -> DataFrame:
    """Matches of every window of every item: row key, item number, first word and end of each matched stretch."""
    phrases = [
        (number, item[k : k + window]) for number, item in enumerate(items) for k in range(max(1, len(item) - window + 1))
    ]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                keys, _, sizes, terms, counts, positions = (c[row].values.to_numpy(zero_copy_only=False) for c in batch.columns)
                lists = dict(zip(terms.tolist(), np.split(positions, np.cumsum(counts)[:-1]))) if len(terms) else {}
                here = np.zeros(len(rarity), bool)
                here[terms] = True
                found: list[tuple[int, np.ndarray, np.ndarray]] = []
                for number, phrase in phrases:
                    if not here[phrase].all():
                        continue
                    if slop:
                        starts, ends = proximity_spans(lists, phrase, rarity, slop)
                    else:
                        starts = exact_starts(lists, phrase, rarity)
                        ends = starts + len(phrase)
                    if len(starts):
                        found.append((number, starts, ends))
                if not found:
                    continue
                item = np.repeat([n for n, s, _ in found], [len(s) for _, s, _ in found])
                starts, ends = (np.concatenate([f[k] for f in found]).astype(np.int64) for k in (1, 2))
                order = np.lexsort((starts, item))
                item, starts, ends = item[order], starts[order], ends[order]
                base = np.concatenate([[0], np.cumsum(sizes.astype(np.int64) + 1)])
                doc = np.searchsorted(base, starts, "right") - 1
                # windows of an item that overlap in a document become one stretch
                reach = np.maximum.accumulate(ends + (item.astype(np.int64) << 33))
                new = np.ones(len(item), bool)
                new[1:] = (starts[1:] + (item[1:].astype(np.int64) << 33) > reach[:-1]) | (doc[1:] != doc[:-1])
                first = np.flatnonzero(new)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys[doc[first]], pa.int64()),
                        pa.array(item[first].astype(np.int32)),
                        pa.array((starts[first] - base[doc[first]]).astype(np.int32)),
                        pa.array((np.maximum.reduceat(ends, first) - base[doc[first]]).astype(np.int32)),
                    ],
                    names=[ROW_KEY, "item", "first_word", "end_word"],
                )

    return index.mapInArrow(run, MATCHES)


def _blocks(items: DataFrame) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    block, size = [], 0
    for item_id, text in items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator():
        if found := words(text):
            block.append((item_id, found))
            size += len(found)
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    yield block


def phrase_matches(docs: DataFrame, items: DataFrame, window: int = 13, slop: int = 0) -> tuple[DataFrame, DataFrame]:
    """``(lengths, matches)`` of ``docs`` (from ``with_row_key``) against all ``items``.

    ``lengths`` has the row key, ``doc_id`` and ``n_words`` of every document,
    ``matches`` the row key, ``item_id`` and the words ``first_word`` to
    ``end_word`` (exclusive) of every stretch that windows of an item cover.  A
    window is ``window`` consecutive words, or all words of a shorter item.
    With ``slop`` its words may have up to that many others between them.
    """
    lengths = matches = None
    for block in _blocks(items):
        vocabulary: dict[bytes, int] = {}
        coded = [np.array([vocabulary.setdefault(w, len(vocabulary)) for w in found]) for _, found in block]
        index = build_index(docs, vocabulary)
        if lengths is None:
            each = F.explode(F.arrays_zip("keys", "doc_ids", "n_words")).alias("d")
            lengths = index.select(each).select(F.col("d.keys").alias(ROW_KEY), F.col("d.doc_ids").alias("doc_id"), "d.n_words")
        names = docs.sparkSession.createDataFrame([(n, i) for n, (i, _) in enumerate(block)], "item int, item_id string")
        found = _search(index, coded, window, slop, _frequencies(index, len(vocabulary)))
        found = found.join(F.broadcast(names), "item").select(ROW_KEY, "item_id", "first_word", "end_word")
        matches = found if matches is None else matches.unionByName(found)
    return lengths, materialize(matches, "phrase-matches")


def contamination(docs: DataFrame, items: DataFrame, window: int = 13, least_share: float = 0.05) -> DataFrame:
    """Per row of ``docs``: how many of its words lie in passages of ``items``, and from how many items.

    A document is contaminated when the words hit are at least ``least_share`` of its words.
    """
    lengths, matches = phrase_matches(with_row_key(docs), items, window)
    before = Window.partitionBy(ROW_KEY).orderBy("first_word", "end_word").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("end_word").over(before), F.lit(0))
    hits = (
        matches.withColumn("new_words", F.greatest(F.lit(0), F.col("end_word") - F.greatest("first_word", reached)))
        .groupBy(ROW_KEY)
        .agg(F.sum("new_words").alias("n_hit"), F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    n_hit, ids = F.coalesce("n_hit", F.lit(0)), F.coalesce("items", F.array().cast("array<string>"))
    return lengths.join(hits, ROW_KEY, "left").select(
        ROW_KEY,
        "doc_id",
        F.col("n_words").cast("long"),
        n_hit.cast("long").alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", ids).cast("binary"), 256).alias("items_sha256"),
        ((n_hit > 0) & (n_hit >= F.lit(least_share) * F.col("n_words"))).alias("contaminated"),
    )


def without_contaminated(docs: DataFrame, items: DataFrame, window: int = 13, least_share: float = 0.05) -> DataFrame:
    """``docs`` less the contaminated rows."""
    docs = with_row_key(docs)
    return without_rows(docs, contamination(docs, items, window, least_share).where("contaminated"))
