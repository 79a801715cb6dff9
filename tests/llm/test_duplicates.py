"""Exact and near duplicates against brute-force versions."""

import hashlib
import re
from collections import defaultdict

import xxhash
from pyspark.sql import functions as F

from heatnet.llm import exact_dedup, simhash
from heatnet.plans.store import materialize
from tests.llm.odd import odd_documents, odd_texts


def _key(row):
    return tuple((v is None, v) for v in row)


def test_exact_duplicates_equal_grouping_by_text(spark):
    groups = defaultdict(list)
    for doc_id, text in odd_texts():
        groups[re.sub("[\x20\x09-\x0d]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id))
    expected = []
    for text, members in groups.items():
        keep = min(members, key=lambda m: (m[0], m[1], m[2] or 0))
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [(doc_id, keep[2], len(members), digest) for _, _, doc_id in members]
    found = exact_dedup.exact_duplicates(odd_documents(spark)).collect()
    assert sorted((tuple(r[c] for c in ("doc_id", "keep_id", "group_size", "text_sha256")) for r in found), key=_key) == sorted(expected, key=_key)
    assert sum(r.kept for r in found) == len(groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_exact_duplicates_of_an_empty_table(spark):
    assert exact_dedup.exact_duplicates(odd_documents(spark, [])).count() == 0


def test_copies_in_many_cells_form_one_group(spark):
    rows = [(n, "same text") for n in range(500)] + [(n, f"text {n}") for n in range(500, 600)]
    found = exact_dedup.exact_duplicates(odd_documents(spark, rows)).where("group_size > 1").collect()
    assert len(found) == 500 and {(r.keep_id, r.group_size) for r in found} == {(0, 500)}


def _plain_fingerprint(text):
    words = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    parts = [words[k : k + 3] for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(p).encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(rows):
    """Smallest id reachable over fingerprints that differ in two bits at most."""
    left, out = set(range(len(rows))), [None] * len(rows)
    while left:
        group, todo = set(), [left.pop()]
        while todo:
            at = todo.pop()
            group.add(at)
            near = {b for b in left if (rows[at][1] ^ rows[b][1]).bit_count() <= 2}
            left -= near
            todo += near
        ids = [rows[k][0] for k in group if rows[k][0] is not None]
        for k in group:
            out[k] = min(ids, default=None)
    return out


def test_near_duplicates_equal_comparing_all_pairs(spark):
    rows = [(doc_id, _plain_fingerprint(text)) for doc_id, text in odd_texts()]
    expected = [(i, f, c) for (i, f), c in zip(rows, _components(rows))]
    found = simhash.near_duplicates(odd_documents(spark)).collect()
    assert sorted(((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found), key=_key) == sorted(expected, key=_key)


def test_links_find_every_pair_within_the_distance(spark):
    base = 0x0123456789ABCDEF
    prints = [base, base ^ 1, base ^ 3, base ^ (1 << 63), base ^ (1 << 31) ^ (1 << 32), base ^ 7, base ^ (7 << 40), 0, 1 << 63, 5, 7]
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    frame = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    for bits in (1, 2, 3, 4):
        expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= bits}
        assert {tuple(r) for r in simhash.links(frame, bits).collect()} == expected


def test_one_row_of_each_group_stays(spark):
    docs = odd_documents(spark)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    rows = [(doc_id, _plain_fingerprint(text)) for doc_id, text in odd_texts()]
    assert sorted(((r.doc_id,) for r in kept.collect()), key=_key) == sorted({(c,) for c in _components(rows)}, key=_key)


def test_different_texts_without_or_with_equal_ids_stay(spark):
    texts = ["one two three four", "quite another text of it", "a third one about pipes"]
    rows = [(doc_id, text + f" {doc_id}") for doc_id in (None, 7) for text in texts]
    kept = simhash.keep_one_of_each(odd_documents(spark, rows + rows)).collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=_key) == sorted(rows, key=_key)


def test_near_duplicates_of_an_empty_table(spark):
    assert simhash.keep_one_of_each(odd_documents(spark, [])).count() == 0


def test_variants_of_fingerprints_are_not_broadcast(spark):
    stored = materialize(spark.range(1000).select(F.xxhash64("id").alias("fingerprint")), "test-fingerprints")
    plan = simhash.links(stored)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_classes_of_fingerprints_are_not_broadcast(spark):
    plan = simhash.near_duplicates(odd_documents(spark))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
