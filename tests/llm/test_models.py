"""Learned operators: exact parts against brute force, learned parts by held-out results."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from heatnet.llm import language, secret_scan
from heatnet.llm.common import held_out
from tests.llm.odd import made_up_text, odd_documents, odd_texts

SYLLABLES = {"aa": "ka lo mi ter san du".split(), "bb": "sch ein ung ü der zu".split(), "cc": "eau oi é re tion ç".split()}


def _labelled(spark, n=150):
    """Texts made up of the syllables of three languages that don't exist."""
    rng, rows = random.Random(2), []
    for k in range(n):
        lang = "aabbcc"[k % 3 * 2 :][:2]
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(30)]
        rows.append((k, " ".join(words), lang))
    return spark.createDataFrame([*rows, (None, None, "aa"), (n, "?!", None), (n + 1, "ter", None)], "doc_id long, text string, lang string")


def test_held_out_languages_are_told(spark):
    docs = _labelled(spark)
    apart = held_out(F.col("doc_id"), 4)
    assert {r.doc_id for r in docs.where(apart).collect()} == {k for k in range(152) if zlib.crc32(str(k).encode()) % 4 == 2}
    model = language.fit(docs.where(~apart))
    found = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert all(found[r.doc_id].lang_pred == r.lang for r in docs.where("lang IS NOT NULL AND text IS NOT NULL").collect())
    assert (found[None].lang_pred, found[150].lang_pred, found[151].lang_pred) == ("und", "und", "aa")
    assert all(0 <= r.score <= 1 for r in found.values())
    kept = language.in_known_language(docs, model)
    assert kept.columns == docs.columns and kept.count() == 151


def test_language_of_odd_rows(spark):
    docs = odd_documents(spark)
    model = language.fit(docs)
    expected = Counter("de" if any(map(str.isalpha, t or "")) else "und" for _, t in odd_texts())
    assert Counter(r.lang_pred for r in language.identify(docs, model).collect()) == expected
    nothing = language.fit(odd_documents(spark, []))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}


def test_long_texts_are_summed_in_chunks(spark, monkeypatch):
    model = language.fit(_labelled(spark))
    texts = [None, "ka lo", "", "ein ung zu " * 50, "é", "tion " * 9]
    whole = language._margins(model, texts)
    monkeypatch.setattr(language, "_CHUNK", 7)
    assert np.allclose(whole, language._margins(model, texts))
    assert np.allclose(whole[3], language._margins(model, [texts[3]])[0])


def test_codewords_of_many_languages_differ():
    for n in (2, 3, 6, 7, 40):
        assert len({tuple(row) for row in language.codebook(n)}) == n


def _plain_spans(text):
    assign = r"(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(found))


def test_known_secrets_and_learned_formats(spark):
    # all credentials here are made up
    rng, rows = random.Random(8), []
    for k in range(300):
        key = "AKIA" + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=16))
        secret = "".join(rng.choices("0123456789abcdef", k=20))
        rows.append((k, f"é {made_up_text(rng, 5)} {key} apiKey = '{secret}' password: abc token=token: a1b2c3d4 {'e' * 3}{secret}{secret} mail{k % 9}.example-host.com"))
    bare = "".join(rng.choices("0123456789abcdef", k=20))
    rows += [(1000, f"left over: {bare} in a text"), (1001, "thisisjustaverylongword in a text of mail3.example-host.com"), (1002, None), (1003, "")]
    found = {r.doc_id: r for r in secret_scan.find_secrets(odd_documents(spark, rows)).collect()}
    for doc_id, text in rows:
        assert found[doc_id].base_sha256 == hashlib.sha256(_plain_spans(text or "").encode()).hexdigest(), text
    assert found[1000].spans == "format:11:31"
    assert [found[k].spans for k in (1001, 1002, 1003)] == ["", "", ""]
    assert secret_scan.find_secrets(odd_documents(spark, [])).count() == 0
