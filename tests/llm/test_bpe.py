"""Encoding against the tokenizer library that defines the format, and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import tiktoken

from faregrid.llm import bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def reference():
    return tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=bpe.read_ranks(RANKS), special_tokens={})


def made_up_texts() -> list[str]:
    """Invented texts: words, one long match without a break, repeated letters, other scripts, emoji and white space."""
    rng = random.Random(3)
    kinds = ["ab", "a", "the in", "aeiounst", "é中a", "=-_", "12 ", " \n\t", "😀👍🏽x", "<|endoftext|>"]
    return ["".join(rng.choice(rng.choice(kinds)) if rng.random() < 0.1 else rng.choice(kind) for _ in range(size))
            for kind in kinds for size in (1, 7, 66, 300, 3000)] + ["", "<|endoftext|>", "a" * 20_000]


def test_ids_equal_the_reference_and_decode_to_the_text(reference):
    own = bpe.codec(RANKS)
    for text in made_up_texts():
        ids = own.encode(text)
        assert ids == reference.encode_ordinary(text)
        assert own.decode(ids) == text.encode()


def test_tables_of_ids_and_digests(spark, reference):
    texts = [*made_up_texts(), None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    expected = {i: reference.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: r.token_ids for r in bpe.tokenize(docs, RANKS).collect()} == expected
    for r in bpe.token_digests(docs, RANKS).collect():
        ids = expected[r.doc_id]
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
    assert bpe.tokenize(docs.limit(0), RANKS).count() == 0
