"""Byte-level BPE and sequence packing against the tokenizer libraries."""

from __future__ import annotations

import base64
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken

from faultline.llm import bpe, sequence_packing


def encoding(path):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, bpe.read_ranks(path).splitlines())}
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("name", ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"])
def test_encoding_makes_the_exact_merges(tokenizers, name):
    path = os.path.join(tokenizers, name)
    codec, known, r = bpe.BytePairCodec(bpe.read_ranks(path)), encoding(path), random.Random(3)
    parts = ["a", "b", "ab", "the", " ", "\n", "é", "日本", "🎉", "1", "'s", "--", "\t", "привет", "aaaa", "=", "ing", "\u0000"]
    texts = ["".join(r.choice(parts) for _ in range(r.randrange(80))) for _ in range(1500)]
    for text in [*texts, "", "a" * 50_000, "=" * 50_000, "ab" * 20_000]:
        ids = codec.encode(text)
        assert ids.tolist() == known.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_encode_and_decode_tables(spark, odd_docs, odd_rows, no_docs, tokenizers):
    ranks = bpe.read_ranks(os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken"))
    rows = bpe.decode(bpe.encode(odd_docs, ranks), ranks).collect()
    assert sorted((r.doc_id or 0, bytes(r.decoded)) for r in rows) == sorted((k or 0, (t or "").encode()) for k, t, *_ in odd_rows)
    assert bpe.encode(no_docs, ranks).count() == 0


def check_packing(rows, length):
    """Sequences have no gap, no overlap and no more than ``length`` tokens."""
    held = defaultdict(list)
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length))
    for parts in held.values():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at
            at += size
        assert at <= length
    return len(held)


def test_packed_documents(odd_docs, odd_rows, no_docs, tokenizers):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    ranks = bpe.read_ranks(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"))
    rows = sequence_packing.pack_documents(odd_docs, ranks, 2048).collect()
    check_packing(rows, 2048)
    expected = []
    for key, text, *_ in odd_rows:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        cuts = [0, *range(len(ids) % 2048 or 2048, len(ids) + 1, 2048)]
        expected += [(key or 0, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted((r.doc_id or 0, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(expected)
    assert sequence_packing.pack_documents(no_docs, ranks).count() == 0


def test_packing_uses_few_sequences(spark, monkeypatch):
    monkeypatch.setattr(sequence_packing, "PROBLEM", 300)
    r = random.Random(4)
    sizes = [r.choice([r.randint(1, 300), r.randint(300, 1000)]) for _ in range(1500)]
    rows = sequence_packing.pack(spark.createDataFrame(list(enumerate(sizes)), "key long, size long"), 1000).collect()
    held = defaultdict(int)
    for row in rows:
        held[row.sequence_id] += row["size"]
    assert sorted(r.key for r in rows) == list(range(1500)) and max(held.values()) <= 1000
    assert len(held) <= 1.01 * sum(sizes) / 1000 + 1


def test_crossover_keeps_every_document_once():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 700, 200)
    one = sequence_packing.best_fit(sizes, list(range(200)), [], 1000)
    other = [[int(i)] for i in rng.permutation(200)]
    child = sequence_packing.cross(sizes, one, other, 1000, rng)
    assert sorted(i for b in child for i in b) == list(range(200)) and max(sizes[b].sum() for b in child) <= 1000
