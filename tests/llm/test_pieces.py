"""Encoding by pieces against the library that defines the format."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece

from faregrid.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def reference():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def made_up_texts() -> list[str]:
    """Invented texts: words, runs of spaces, other scripts, characters without a piece, and names of special pieces."""
    rng = random.Random(6)
    kinds = ["ab", "eiounstrl the in", " \n\t", "é中日本語ñüß", "😀👍🏽x\x00", "=-_#*.,", "0123456789 ", "<s></s>▁ <0x41>"]
    texts = ["".join(rng.choice(kind if rng.random() < 0.9 else rng.choice(kinds)) for _ in range(size))
             for kind in kinds for size in (1, 2, 9, 60, 700) for _ in range(6)]
    runs = [before + " " * n + after for n in range(1, 40) for before in ("", "x", "\n") for after in ("", "the", ".")]
    return texts + runs + ["", "a" * 20_000, "abcde" * 5_000, "a" + " " * 9_000 + "b"]


def test_ids_and_decoded_text_equal_the_reference(reference, monkeypatch):
    monkeypatch.setattr(pieces, "STRETCH", 50)
    own = pieces.PieceCodec(MODEL)
    for text in made_up_texts():
        ids = own.encode(text)
        assert ids.tolist() == reference.encode(text)
        assert own.decode(ids) == reference.decode(ids.tolist())


def test_steps_back_where_the_longest_piece_fails(reference):
    own, stepped = pieces.PieceCodec(MODEL), 0
    for text in made_up_texts():
        word = "▁" + text[:40].replace(" ", "▁")
        found = own.split(word)
        assert "".join(found) == word
        longest = [own._sizes(word[sum(map(len, found[:i])):], 0)[0][-1] for i in range(len(found))]
        stepped += longest != [len(piece) for piece in found]
    assert stepped > 0


def test_tables_of_ids_and_digests(spark, reference):
    texts = [*made_up_texts()[:200], "", None, None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    expected = {i: [1, *reference.encode(t or ""), 2] for i, t in enumerate(texts)}
    assert {r.doc_id: r.token_ids for r in pieces.tokenize(docs, MODEL, ends=True).collect()} == expected
    for r in pieces.piece_digests(docs, MODEL).collect():
        ids = expected[r.doc_id]
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(reference.decode(ids).encode()).hexdigest()
    assert pieces.tokenize(docs.limit(0), MODEL).count() == pieces.piece_digests(docs.limit(0), MODEL).count() == 0
