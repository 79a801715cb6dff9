"""Language identification with error-correcting output codes.

Every language gets a codeword of plus and minus ones.  For each place of the
codewords a binary classifier tells the languages with a plus from those with
a minus by the byte trigrams of a text: their log odds, averaged over the
text.  The nearest codeword wins, where a place counts by how surely its
classifier reads that language's own training text, and by the loss of the
classifier's answer.  A text about as near to a second codeword is ambiguous.

Trigram counts are summed over all training texts; a model holds
``2**HASH_BITS`` numbers per place, however many texts it has seen.

Null texts and texts without a letter are ``und``, with score 0.  With no
training language every text is ``und``; with one, every text with a letter is
in it.  Repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatnet.llm.common import ROW_KEY, in_small_batches, slices, text_rows, with_row_key, without_rows

UNDETERMINED = "und"
HASH_BITS = 16
AMBIGUOUS = 0.1
_LETTERS_ONLY = bytes(b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))
_CHUNK = 1 << 20
# a text takes some hundred times its size while its trigrams are looked up, in every running task
SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class Model:
    """``codewords`` and ``weights``: languages x places; ``log_odds``: hashed trigrams x places."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    log_odds: np.ndarray


def _trigrams(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of all texts in one array, and where each text's begin; blanks keep texts apart."""
    parts = [b"  " + t.lower().encode("utf-8", "replace").translate(_LETTERS_ONLY) if t else b"  " for t in texts]
    starts = np.cumsum([0, *map(len, parts)])[:-1]
    data = np.frombuffer(b"".join([*parts, b"  "]), np.uint8).astype(np.uint32)
    codes = data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]
    return (codes * np.uint32(2654435761) >> np.uint32(32 - HASH_BITS)).astype(np.int32), starts


def codebook(n: int) -> np.ndarray:
    """Codewords of +1 and -1 for ``n`` languages: every split in two for up to 6, else the best spread of many drawn ones."""
    if n <= 6:
        splits = range(1, 2 ** (n - 1))
        return np.array([[1 if s >> k & 1 else -1 for s in splits] for k in range(n)]).reshape(n, -1)
    rng, best = np.random.default_rng(0), (-1, None)
    for _ in range(200):
        book = rng.choice([-1, 1], (n, 8 * int(np.ceil(np.log2(n)))))
        agreement = book @ book.T - 2 * book.shape[1] * np.eye(n)
        if abs(book.sum(0)).max() < n and (spread := -agreement.max()) > best[0] or best[1] is None:
            best = (spread, book)
    return best[1]


def fit(docs: DataFrame, language: str = "lang") -> Model:
    """A model of the texts whose ``language`` is not null."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches, max_bytes=SLICE_BYTES):
            names = np.array(batch.column("language").to_pylist(), dtype=object)
            texts = np.array(batch.column("text").to_pylist(), dtype=object)
            for name in set(names):
                codes, _ = _trigrams(texts[names == name])
                totals[name] = totals.get(name, 0) + np.bincount(codes, minlength=1 << HASH_BITS)
        for name, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(counts[used])],
                names=["language", "code", "n"],
            )

    rows = docs.select(F.col(language).cast("string").alias("language"), F.col("text").cast("string")).dropna()
    counted = in_small_batches(rows).mapInArrow(run, "language string, code int, n long").groupBy("language", "code").agg(F.sum("n").alias("n"))
    table = counted.toPandas()
    languages = sorted(table["language"].unique())
    counts = np.full((len(languages), 1 << HASH_BITS), 0.5)
    counts[np.searchsorted(languages, table["language"]) if languages else [], table["code"]] += table["n"]
    share = counts / counts.sum(1, keepdims=True)
    codewords = codebook(len(languages)) if languages else np.empty((0, 0), int)
    log_odds = np.empty((1 << HASH_BITS, codewords.shape[1]), np.float32)
    for place, signs in enumerate(codewords.T):
        log_odds[:, place] = np.log(share[signs > 0].mean(0)) - np.log(share[signs < 0].mean(0))
    sure = np.maximum(codewords * (share @ log_odds), 1e-6)
    return Model(languages, codewords, sure / sure.sum(1, keepdims=True), log_odds)


def _margins(model: Model, texts: list[str | None]) -> np.ndarray:
    codes, starts = _trigrams(texts)
    sums = np.zeros((len(texts), model.log_odds.shape[1]))
    for at in range(0, len(codes), _CHUNK):
        low, high = np.searchsorted(starts, [at, at + _CHUNK])
        first = max(low - (low == len(starts) or starts[low] > at), 0)
        cuts = np.maximum(starts[first:high], at) - at
        sums[first:high] += np.add.reduceat(model.log_odds[codes[at : at + _CHUNK]], cuts, axis=0)
    return sums / np.diff([*starts, len(codes)])[:, None]


def decode(model: Model, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest language's number, a score from 0 to 1 and whether the text is ambiguous, for each row of ``margins``."""
    if len(model.languages) < 2:
        return np.zeros(len(margins), int), np.ones(len(margins)), np.zeros(len(margins), bool)
    loss = np.stack([np.exp(-4 * code * margins) @ weight for code, weight in zip(model.codewords, model.weights)], 1)
    nearness = 1 / loss
    order = np.argsort(loss, axis=1, kind="stable")
    rows = np.arange(len(loss))
    first, second = loss[rows, order[:, 0]], loss[rows, order[:, 1]]
    return order[:, 0], nearness.max(1) / nearness.sum(1), second - first < AMBIGUOUS * second


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``(row key, doc_id, lang_pred, score, ambiguous)`` of every row; only ``text`` is looked at."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=SLICE_BYTES):
            texts = batch.column("text").to_pylist()
            known = np.array([bool(model.languages and t and next(filter(str.isalpha, t), "")) for t in texts], bool)
            best, score, ambiguous = decode(model, _margins(model, texts))
            names = np.array([*model.languages, UNDETERMINED], dtype=object)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(ROW_KEY),
                    batch.column("doc_id"),
                    pa.array(names[np.where(known, best, len(model.languages))], pa.string()),
                    pa.array(np.where(known, score, 0.0)),
                    pa.array(known & ambiguous),
                ],
                names=[ROW_KEY, "doc_id", "lang_pred", "score", "ambiguous"],
            )

    return text_rows(with_row_key(docs)).mapInArrow(run, f"{ROW_KEY} long, doc_id long, lang_pred string, score double, ambiguous boolean")


def in_known_language(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` less the undetermined rows.

    An ambiguous text stays, and so does one in a language that was not
    learned, as it counts as the nearest of the learned ones.
    """
    docs = with_row_key(docs)
    return without_rows(docs, identify(docs, model).where(F.col("lang_pred") == UNDETERMINED))
