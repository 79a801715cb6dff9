"""Tokenised documents packed into training sequences by best-two-fit.

A sequence is filled greedily, always with the longest document that fits.
When none fits, its smallest document is exchanged for the two unpacked
documents that fill the widened gap best, if they fill it better than the one
did.

Only lengths matter for packing, so the texts stay where they are read: each
task writes the lengths of its pieces, and groups of about ``GROUP_PIECES``
pieces are packed independently.  A group wastes at most about one sequence,
under one in a thousand, and needs a few MB whatever the corpus holds.

Null and empty texts have just the closing token.  Repeated rows are packed
like any others.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from heatnet.llm.common import ROW_KEY, slices, text_rows, with_row_key
from heatnet.plans.store import materialize

GROUP_PIECES = 20_000
CACHED_WORDS = 300_000
CACHED_STRETCHES = 200_000
PIECES = f"{ROW_KEY} long, doc_id long, piece int, start long, length long, ids_crc32 long"


class WordIds(dict):
    """Token ids (little-endian 32-bit) of each stretch of text between blanks, encoded once and remembered.

    The tokenizer drops blanks and never joins text across them, so a text's
    ids are those of its stretches in turn.  Plain words, which are nearly all,
    go straight to the tokenizer's model; any other stretch takes its whole way.
    """

    PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?|]*)")

    def __init__(self, tokenizer: Tokenizer):
        super().__init__({"": b""})
        self.tokenizer, self.model, self.words = tokenizer, tokenizer.model, {}
        self.spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def __missing__(self, stretch: str) -> bytes:
        if len(self) > CACHED_STRETCHES:
            self.forget_stretches()
        if plain := self.PLAIN.fullmatch(stretch):
            ids = self._word(plain[1].lower()) + (self[plain[2]] if plain[1] else b"")
        else:
            ids = _bytes(self.tokenizer.encode(stretch, add_special_tokens=False).ids)
        self[stretch] = ids
        return ids

    def forget_stretches(self) -> None:
        self.clear()
        self[""] = b""

    def _word(self, word: str) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            if len(self.words) > CACHED_WORDS:
                self.words.clear()
            spelled = word if word.isascii() else self.spell(word)[0][0]
            ids = self.words[word] = _bytes([t.id for t in self.model.tokenize(spelled)])
        return ids

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))) if text else b""


def _bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def _word_ids(tokenizer: str) -> WordIds:
    """The ids of ``tokenizer``; a worker keeps them from one task to the next, with the words it has met."""
    return WordIds(Tokenizer.from_str(tokenizer))


def pieces(docs: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 1) -> DataFrame:
    """Every document's token ids, closed by ``end_id`` and cut into pieces of at most ``size``; ``tokenizer`` is its JSON text."""
    end = _bytes([end_id])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _word_ids(tokenizer)
        for batch in slices(batches):
            rows = []
            for key, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = ids_of.encode(text) + end
                for n, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    rows.append((key, doc_id, n, at // 4, len(part) // 4, zlib.crc32(part)))
            schema = pa.schema(
                [(ROW_KEY, pa.int64()), ("doc_id", pa.int64()), ("piece", pa.int32())]
                + [(n, pa.int64()) for n in ("start", "length", "ids_crc32")]
            )
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
        ids_of.forget_stretches()

    return text_rows(with_row_key(docs)).mapInArrow(run, PIECES)


def best_two_fit(lengths: list[int], size: int) -> tuple[list[int], list[int]]:
    """The sequence number and the place in it of every piece."""
    waiting = defaultdict(list)
    for row, length in enumerate(lengths):
        waiting[length].append(row)
    sizes = sorted(waiting)
    counts = [len(waiting[s]) for s in sizes]
    sequence, offset = [0] * len(lengths), [0] * len(lengths)

    def take(at: int) -> int:
        length = sizes[at]
        counts[at] -= 1
        if not counts[at]:
            del sizes[at], counts[at]
        return length

    def put_back(length: int) -> None:
        at = bisect_left(sizes, length)
        if at < len(sizes) and sizes[at] == length:
            counts[at] += 1
        else:
            sizes.insert(at, length)
            counts.insert(at, 1)

    number = 0
    while sizes:
        held, gap = [], size
        while (at := bisect_right(sizes, gap) - 1) >= 0:
            held.append(take(at))
            gap -= held[-1]
        if gap and sizes and (pair := _two_for(held[-1], gap, sizes, counts)):
            small = held.pop()
            held += [take(bisect_left(sizes, length)) for length in pair]
            put_back(small)
        place = 0
        for length in held:
            row = waiting[length].pop()
            sequence[row], offset[row] = number, place
            place += length
        number += 1
    return sequence, offset


def _two_for(small: int, gap: int, sizes: list[int], counts: list[int]) -> tuple[int, int] | None:
    """The two waiting lengths that fill ``gap + small`` best, if they fill more than ``small`` did."""
    room = gap + small
    fit = bisect_left(sizes, room)
    if not fit or 2 * sizes[0] > room:
        return None
    larger = np.array(sizes[:fit])
    partner = np.minimum(np.searchsorted(larger, room - larger, "right") - 1, np.arange(fit))
    partner -= (partner == np.arange(fit)) & (np.array(counts[:fit]) < 2)
    total = np.where(partner >= 0, larger + larger[partner], 0)
    best = int(np.argmax(total))
    return (sizes[best], sizes[int(partner[best])]) if total[best] > small else None


def pack(parts: DataFrame, size: int = 4096) -> DataFrame:
    """``parts`` (from ``pieces``) with the ``sequence_id`` and ``offset`` of each."""
    parts = materialize(parts, "pieces")
    groups = parts.count() // GROUP_PIECES + 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).combine_chunks() if (batches := list(batches)) else None
        if rows is not None and rows.num_rows:
            sequence, offset = best_two_fit(rows.column("length").to_pylist(), size)
            ids = np.array(sequence, np.int64) + (TaskContext.get().partitionId() << 32)
            rows = rows.append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offset, pa.int64()))
            yield from rows.to_batches()

    return parts.repartition(groups, ROW_KEY, "piece").mapInArrow(run, f"{PIECES}, sequence_id long, offset long").drop(ROW_KEY)


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, size: int = 4096, end_id: int = 1) -> DataFrame:
    """Every piece of ``docs`` with its place in a training sequence.

    ``tokenizer_file`` is read on the driver and sent to the tasks; by default
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return pack(pieces(docs, file.read(), size, end_id), size)
