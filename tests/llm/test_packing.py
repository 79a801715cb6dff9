"""Packing: exact tokens, gapless sequences, and few of them."""

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from heatnet.llm import packing
from tests.llm.odd import odd_documents, odd_texts

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_pieces_hold_the_tokenizer_ids_in_order(spark):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = []
    for doc_id, text in odd_texts():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for n, at in enumerate(range(0, len(ids), 512)):
            part = ids[at : at + 512]
            expected.append((doc_id, n, at, len(part), zlib.crc32(part.tobytes())))
    found = packing.pack_documents(odd_documents(spark), TOKENIZER, size=512).collect()
    key = lambda r: str(r)
    assert sorted((tuple(r)[:5] for r in found), key=key) == sorted(expected, key=key)
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for held in sequences.values():
        held.sort()
        assert [o for o, _ in held] == [sum(n for _, n in held[:k]) for k in range(len(held))]
        assert sum(n for _, n in held) <= 512


def test_two_documents_replace_a_smaller_one():
    # 60 + 30 leave a gap of 10; 20 + 19 fill it better than the 30 alone
    sequence, _ = packing.best_two_fit([60, 30, 20, 19, 45], 100)
    assert len(set(sequence)) == 2


def test_packing_wastes_little():
    rng = np.random.default_rng(3)
    lengths = np.minimum(4096, rng.lognormal(6, 1.2, 20_000).astype(int) + 1).tolist()
    sequence, _ = packing.best_two_fit(lengths, 4096)
    assert max(sequence) + 1 <= 1.002 * sum(lengths) / 4096 + 1


def test_no_documents(spark):
    assert packing.pack_documents(odd_documents(spark, []), TOKENIZER).count() == 0
