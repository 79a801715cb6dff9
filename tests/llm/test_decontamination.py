"""Phrase search against a search through every window of every document."""

import hashlib
import re

from heatnet.llm import decontamination as dc
from tests.llm.odd import odd_documents, odd_texts


def _words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _items():
    texts = [t for _, t in odd_texts() if t]
    long_words = texts[0].split(" ")
    return [
        (1, " ".join(long_words[50:90])),
        (10, " ".join(long_words[80:100]).upper().replace("É", "é")),
        (2, "one TWO"),
        (3, "one"),
        (4, None),
        (5, "..."),
        (6, "words that nowhere occur " * 5),
        (6, "words that nowhere occur " * 5),
        (None, " ".join(long_words[200:212])),
    ]


def _expected(width=13):
    out = []
    for doc_id, text in odd_texts():
        words, hit, items = _words(text), set(), set()
        for item_id, item in _items():
            item = _words(item)
            for k in range(max(1, len(item) - width + 1)) if item else ():
                window = item[k : k + width]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        items |= {item_id} - {None}
        ids = ",".join(sorted(map(str, items)))
        out.append((doc_id, len(words), len(hit), len(items), hashlib.sha256(ids.encode()).hexdigest(), 0 < len(hit) >= 0.05 * len(words)))
    return sorted(out, key=str)


def test_contamination_equals_a_full_search(spark, monkeypatch):
    items = spark.createDataFrame(_items(), "item_id long, text string")
    columns = ("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert sorted((tuple(r) for r in dc.contamination(odd_documents(spark), items).select(*columns).collect()), key=str) == _expected()
    monkeypatch.setattr(dc, "BLOCK_WORDS", 30)  # several blocks of items give the same result
    assert sorted((tuple(r) for r in dc.contamination(odd_documents(spark), items).select(*columns).collect()), key=str) == _expected()


def test_clean_documents_stay(spark):
    docs = odd_documents(spark)
    items = spark.createDataFrame(_items(), "item_id long, text string")
    clean = dc.without_contaminated(docs, items)
    assert clean.columns == docs.columns
    assert clean.count() == sum(not r[-1] for r in _expected())


def test_proximity_allows_words_between(spark):
    docs = odd_documents(spark, [(1, "alpha x beta y gamma"), (2, "alpha x y z beta gamma"), (3, "gamma beta alpha")])
    items = spark.createDataFrame([(1, "alpha beta gamma")], "item_id long, text string")
    lengths, found = dc.phrase_matches(dc.with_row_key(docs), items, slop=2)
    assert [(r.doc_id, r.first_word, r.end_word) for r in found.join(lengths, dc.ROW_KEY).collect()] == [(1, 0, 5)]


def test_empty_tables(spark):
    items = spark.createDataFrame([], "item_id long, text string")
    assert dc.contamination(odd_documents(spark, []), items).count() == 0
    assert dc.contamination(odd_documents(spark), items).where("n_hit > 0").count() == 0
