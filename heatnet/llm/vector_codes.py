"""Compress vectors to one byte for each of their parts.

Components become integers, and vectors are cut into parts.  Each part has a
codebook of a few entries, fitted to all vectors in rounds: every part goes to
its nearest entry, then every entry moves to the mean of its parts.

Vectors are stored once in blocks.  A block holds, for each dimension, the
distinct integers that occur there and each vector's place among them.  In each
round the squared differences of every distinct integer to all entries are
tabulated, so that distances are looked up and added.  All of it is exact.

Blocks report sums and counts per entry, which Spark adds up, so a round brings
``parts * entries`` rows to the driver however many vectors there are.

Vectors that are null or hold a null, a NaN or an infinity are left out, and so
are those of another length than the vector with the smallest ``vec_id``.
Components count as at most ``LARGEST`` in size, which keeps sums exact.  Where
the length isn't a multiple of ``parts``, parts differ by one in length.  Fewer
vectors than entries make a smaller codebook.  Ties go to the first entry.
Repeated rows are vectors like any other; null ids come last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatnet.llm.common import in_small_batches
from heatnet.operators.skew import salted_join
from heatnet.plans.store import materialize

LARGEST = 2**27
BLOCKS = "ids array<long>, labels array<long>, values array<binary>, places array<binary>"
SUMS = "part int, entry int, position int, total long"
CODES = "vec_id long, label long, code string, error long"


def integer_vectors(vectors: DataFrame, scale: int = 4096) -> DataFrame:
    """``(vec_id, label, v)`` of the usable rows of ``vectors`` (``vec_id, embedding, label``)."""
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform(v, lambda x: F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), x * scale))).cast("int"))
    return vectors.where(v.isNotNull() & finite & (F.size(v) > 0)).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("v")
    )


def _blocks(vectors: DataFrame) -> DataFrame:
    """Batches of ``vectors`` with a dictionary for each dimension."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                matrix = batch.column("v").flatten().to_numpy().reshape(batch.num_rows, -1)
                values, places = zip(*(np.unique(column, return_inverse=True) for column in matrix.T))
                dictionaries = [v.tobytes() for v in values], [p.astype(np.int32).tobytes() for p in places]
                whole = [0, batch.num_rows]
                columns = [pa.ListArray.from_arrays(whole, batch.column(c)) for c in ("vec_id", "label")]
                columns += [pa.array([d], pa.list_(pa.binary())) for d in dictionaries]
                yield pa.RecordBatch.from_arrays(columns, names=["ids", "labels", "values", "places"])

    return in_small_batches(vectors.select("vec_id", "label", "v")).mapInArrow(encode, BLOCKS)


def _nearest(row: dict, codebook: np.ndarray, edges: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray, list]]:
    """For each part: its number, each vector's nearest entry, the distance, and the dimensions' ``(values, places)``."""
    for part, (start, end) in enumerate(zip(edges, edges[1:])):
        distances, dimensions = 0, []
        for d in range(start, end):
            values = np.frombuffer(row["values"][d], np.int32).astype(np.int64)
            places = np.frombuffer(row["places"][d], np.int32)
            differences = (values[:, None] - codebook[None, :, d]) ** 2
            distances = distances + differences[places]
            dimensions.append((values, places))
        entries = distances.argmin(axis=1)
        yield part, entries, distances[np.arange(len(entries)), entries], dimensions


def fit_codebooks(blocks: DataFrame, codebook: np.ndarray, edges: list[int], rounds: int) -> np.ndarray:
    """``codebook`` (an entry of all parts in each row) after so many rounds over ``blocks``."""

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(codebook), edges[-1]), np.int64)
        counts = np.zeros((len(codebook), len(edges) - 1), np.int64)
        for batch in batches:
            for row in batch.select(["values", "places"]).to_pylist():
                for part, entries, _, dimensions in _nearest(row, codebook, edges):
                    counts[:, part] += np.bincount(entries, minlength=len(codebook))
                    for d, (values, places) in enumerate(dimensions, edges[part]):
                        np.add.at(totals[:, d], entries, values[places])
        rows = [(p, e, -1, int(counts[e, p])) for e, p in np.argwhere(counts)]
        rows += [(p, e, d, int(totals[e, d])) for p, e, n, _ in rows for d in range(edges[p], edges[p + 1])]
        columns = zip(*rows) if rows else [[]] * 4
        types = [pa.int32(), pa.int32(), pa.int32(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["part", "entry", "position", "total"])

    for _ in range(rounds):
        total = blocks.mapInArrow(sums, SUMS).groupBy("part", "entry", "position").agg(F.sum("total").alias("total"))
        found = {(r.part, r.entry, r.position): r.total for r in total.collect()}
        codebook = codebook.copy()
        for (part, entry, position), total in found.items():
            if position >= 0:
                codebook[entry, position] = total // found[part, entry, -1]
    return codebook


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (``vec_id, embedding, label``), and the codebook, with an entry of all parts in each row.

    The codes are ``(vec_id, label, code, error)``: two hexadecimal digits for
    each part, and the squared distance to the entries in integers.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a part's code is one byte, so a codebook has 1 to 256 entries")
    usable = integer_vectors(vectors, scale)
    by_id = F.col("vec_id").asc_nulls_last(), F.col("v")
    first = usable.orderBy(*by_id).select("v").first()
    length = len(first["v"]) if first else 0
    usable = usable.where(F.size("v") == length)
    lowest = [r["v"] for r in usable.orderBy(*by_id).limit(entries).collect()]
    start = np.array(lowest, np.int64).reshape(len(lowest), length)
    edges = [length * p // parts for p in range(parts + 1)]
    blocks = materialize(_blocks(usable), "vector-blocks")
    codebook = fit_codebooks(blocks, start, edges, rounds) if first else start

    def codes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, row in enumerate(batch.select(["values", "places"]).to_pylist()):
                ids, labels = (batch.column(c)[n].values for c in ("ids", "labels"))
                code, error = np.zeros((len(ids), parts), np.uint8), np.zeros(len(ids), np.int64)
                for part, nearest, distance, _ in _nearest(row, codebook, edges):
                    code[:, part], error = nearest, error + distance
                text = code.tobytes().hex()
                names = [text[at : at + 2 * parts] for at in range(0, len(text), 2 * parts)]
                yield pa.RecordBatch.from_arrays([ids, labels, pa.array(names, pa.string()), pa.array(error)], names=["vec_id", "label", "code", "error"])

    return blocks.mapInArrow(codes, CODES), codebook


def decompress(codes: DataFrame, codebook: np.ndarray, parts: int = 8, scale: int = 4096) -> DataFrame:
    """``codes`` with the vector that each stands for, as ``embedding``."""
    edges = [codebook.shape[1] * p // parts for p in range(parts + 1)]
    vectors = []
    for part, (start, end) in enumerate(zip(edges, edges[1:])):
        entry = F.conv(F.substring("code", 2 * part + 1, 2), 16, 10).cast("int")
        entries = F.array(*(F.array(*(F.lit(float(x) / scale) for x in e[start:end])).cast("array<double>") for e in codebook))
        vectors.append(F.element_at(entries, entry + 1))
    return codes.withColumn("embedding", F.concat(*vectors))


def with_label_error(codes: DataFrame) -> DataFrame:
    """``codes`` with the error of all vectors of the same label; those without a label count together."""
    key = F.struct(F.col("label").isNull().alias("none"), F.coalesce("label", F.lit(0)).alias("label"))
    keyed = materialize(codes.withColumn("key", key), "vector-codes")
    totals = keyed.groupBy("key").agg(F.sum("error").alias("label_error"))
    return salted_join(keyed, totals, ["key"], ["vec_id"]).drop("key")


def codebook_digest(codebook: np.ndarray, parts: int = 8) -> str:
    """SHA-256 of all numbers of the codebook, by part, entry and position, joined by commas."""
    edges = [codebook.shape[1] * p // parts for p in range(parts + 1)]
    numbers = [str(x) for start, end in zip(edges, edges[1:]) for entry in codebook for x in entry[start:end]]
    return hashlib.sha256(",".join(numbers).encode()).hexdigest()
