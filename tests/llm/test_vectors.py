"""Vector codes against a plain version of the same rounds; all vectors are made up for the tests."""

import math
import random

from heatnet.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, key int, v string"


def _plain(rows, parts, entries, rounds):
    """Codes and errors by id, and the codebook, without numpy, dictionaries or Spark."""
    kept = [(i, [math.floor(4096 * x) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    kept = sorted(kept, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    kept = [r for r in kept if len(r[1]) == len(kept[0][1])]
    size = len(kept[0][1]) // parts
    codes, errors, books = [""] * len(kept), [0] * len(kept), []
    for p in range(parts):
        vectors = [v[p * size : (p + 1) * size] for _, v in kept]
        book = [list(v) for v in vectors[:entries]]
        for last in [False] * rounds + [True]:
            nearest = [min((sum((a - b) ** 2 for a, b in zip(v, e)), n) for n, e in enumerate(book)) for v in vectors]
            for n in range(len(book)):
                own = [v for v, (_, m) in zip(vectors, nearest) if m == n]
                if own and not last:
                    book[n] = [sum(c) // len(own) for c in zip(*own)]
        codes = [c + f"{n:02x}" for c, (_, n) in zip(codes, nearest)]
        errors = [e + d for e, (d, _) in zip(errors, nearest)]
        books.append(book)
    return sorted(zip((i is None for i, _ in kept), (i or 0 for i, _ in kept), codes, errors)), books


def _frame(spark, rows):
    return spark.createDataFrame([(i, v, label, "c", 1, "v") for i, v, label in rows], SCHEMA)


def test_codes_equal_the_plain_version(spark):
    rng = random.Random(2)
    centres = [[rng.uniform(-1, 1) for _ in range(16)] for _ in range(6)]
    rows = [(i, [rng.choice(centres)[d] + rng.choice([0, 0.25, -0.5, 1 / 3]) for d in range(16)]) for i in range(400, 0, -1)]
    rows = [(i, [float(f"{x:.3f}") * 8 // 1 / 8 for x in v]) for i, v in rows]  # exact as 32-bit numbers
    rows += [(7, rows[0][1]), (7, rows[0][1]), (None, rows[5][1]), (3, rows[9][1])]
    rows += [(0, None), (-1, [None] * 16), (-2, [float("nan")] * 16), (-3, [1.0] * 15 + [float("inf")]), (-4, []), (900, [1.0, 2.0])]
    vectors = _frame(spark, [(i, v, [None, 1, 2][n % 3]) for n, (i, v) in enumerate(rows)]).repartition(5)
    codes, book = vector_codes.compress(vectors, parts=4, entries=5, rounds=3)
    expected, books = _plain(rows, 4, 5, 3)
    found = vector_codes.with_label_error(codes).collect()
    assert sorted((r.vec_id is None, r.vec_id or 0, r.code, r.error) for r in found) == expected
    assert [[list(e[p * 4 : p * 4 + 4]) for e in book] for p in range(4)] == books
    by_label = {label: sum(r.error for r in found if r.label == label) for label in (None, 1, 2)}
    assert all(r.label_error == by_label[r.label] for r in found)
    back = {r.code: r.embedding for r in vector_codes.decompress(codes, book, parts=4).collect()}
    assert all(v == [x / 4096 for p in range(4) for x in books[p][int(c[2 * p : 2 * p + 2], 16)]] for c, v in back.items())


def test_few_large_and_no_vectors(spark):
    few = _frame(spark, [(1, [3e38, -3e38, 0.5], None), (2, [1.0, 2.0, 3.0], 4)])
    codes, book = vector_codes.compress(few, parts=2)
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == {1: ("0000", 0), 2: ("0101", 0)} and book.shape == (2, 3)
    codes, book = vector_codes.compress(_frame(spark, []))
    assert vector_codes.with_label_error(codes).count() == 0 and vector_codes.codebook_digest(book)
