"""Rows with nulls, repeats, ties, very long texts and clashing column names; all texts are made up for the tests."""

from __future__ import annotations

import random

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "fingerprint string, component_id string, cell int, content string, row string, kept int, term string, shard int"
)


def made_up_text(rng: random.Random, n_words: int) -> str:
    parts = ["ka", "lo", "mi", "ter", "san", "du", "é", "Vo", "ri"]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words))


def odd_texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(5)
    base = made_up_text(rng, 400)
    long_text = made_up_text(rng, 60_000)
    changed = base.split(" ")
    changed[200] = "other"
    rows: list[tuple[int | None, str | None]] = [
        (9, base), (4, base), (4, base), (12, base + " \n"), (3, " ".join(changed)),
        (None, base), (None, None), (1, None), (2, ""), (5, " \t\r\n"), (6, "one"), (7, "One two"), (8, "\x1c \x85"),
        (20, long_text), (21, long_text + " x"), (22, "İstanbul ΣΑΣ é l'été 's 12,5 <|endoftext|> \U0001f600"),
    ]
    rows += [(100 + n, made_up_text(rng, rng.randint(1, 60))) for n in range(40)]
    return rows


def odd_documents(spark, texts=None):
    rows = odd_texts() if texts is None else texts
    return spark.createDataFrame([(i, t, "de", None, 1, "x", "y", 1, "z", "r", 0, "t", 2) for i, t in rows], SCHEMA)
