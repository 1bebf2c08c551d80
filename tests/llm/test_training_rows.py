"""Packed rows hold every token once; preference pairs split where the conversations part."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from faregrid.llm import bpe, packing, preferences


def test_best_fit_equals_a_plain_search():
    rng = random.Random(2)
    for capacity in (1, 7, 64, 100):
        sizes = [rng.randint(1, capacity) for _ in range(200)]
        rooms = []
        for size in sorted(sizes, reverse=True):
            fits = [r for r in rooms if r >= size]
            room = min(fits) if fits else capacity
            if fits:
                rooms.remove(room)
            rooms.append(room - size)
        rows = packing.best_fit(sizes, capacity)
        assert sorted(i for row in rows for i in row) == list(range(200))
        assert sorted(capacity - sum(sizes[i] for i in row) for row in rows) == sorted(rooms)


def test_packs_hold_every_token_once(spark):
    rng = random.Random(8)
    docs = {i: [rng.randint(0, 99) for _ in range(rng.choice([0, 1, 5, 16, 40]))] for i in range(80)}
    rows = spark.createDataFrame([*docs.items(), (900, None)], "doc_id long, token_ids array<int>").repartition(3)
    found: dict = {}
    packs = packing.pack(rows, length=16, padding=-1).collect()
    for r in sorted(packs, key=lambda r: r.pack):
        assert len(r.input_ids) == len(r.positions) == 16 and r.input_ids[r.ends[-1]:] == [-1] * (16 - r.ends[-1])
        for doc, a, b in zip(r.doc_ids, r.ends, r.ends[1:]):
            assert r.positions[a:b] == list(range(b - a))
            found.setdefault(doc, []).append(tuple(r.input_ids[a:b]))
    expected = {i: sorted(tuple(ids[a:a + 16]) for a in range(0, len(ids), 16)) for i, ids in docs.items() if ids}
    assert {i: sorted(pieces) for i, pieces in found.items()} == expected
    assert packing.pack(rows.limit(0)).count() == 0


def test_texts_pack_like_their_tokens(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    # The last text has more white space than the compiled encoder takes.
    texts = [None, "", "One two three", "née 東京 🎉" * 40, "x" * 5000, "a" + " " * 2_000_000 + "b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    packed = packing.pack_texts(docs, path, length=64).collect()
    found = {i: [] for i in range(len(texts))}
    for r in packed:
        for doc, a, b in zip(r.doc_ids, r.ends, r.ends[1:]):
            found[doc].append(r.input_ids[a:b])
    own = bpe.codec(path)
    for i, text in enumerate(texts):
        ids = own.encode(text or "")
        assert sorted(found[i]) == sorted(ids[a:a + 64] for a in range(0, len(ids), 64))
    assert len({r.pack for r in packed}) == len(packed)


def test_prompt_is_the_common_start(spark):
    # Chat turns made up for this test.
    a, b, c = ("user", "Hi"), ("assistant", "Hello"), ("assistant", None)
    rows = [(1, [a, b], [a, c]), (2, [a], [a]), (3, None, [b]), (4, [], []), (5, [a, b, a], [a, b])]
    turns = "array<struct<role:string,text:string>>"
    pairs = spark.createDataFrame(rows, f"id long, chosen {turns}, rejected {turns}").withColumns({"common": F.lit(1), "_common": F.lit(2)})
    assert preferences.format_pairs(pairs).columns == [*pairs.columns, "prompt"]
    found = {r.id: (r.prompt, [tuple(t) for t in r.chosen], [tuple(t) for t in r.rejected]) for r in preferences.format_pairs(pairs).collect()}
    hi, hello = "<|user|>\nHi<|end|>\n", "<|assistant|>\nHello<|end|>\n"
    assert found == {1: (hi, [(hello, True)], [("<|assistant|>\n<|end|>\n", True)]), 2: (hi, [], []),
                     3: ("", [], [(hello, True)]), 4: ("", [], []), 5: (hi + hello, [(hi, False)], [])}
