"""Repeated passages against a brute-force search over all strings."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from faregrid.llm import repeats


def brute(rows, length=50):
    """Expected (n_bytes, n_removed, n_spans, kept) by id, from a table of each string's smallest document."""
    data = [(np.iinfo(np.int64).max if i is None else i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, text in data:
        for at in range(len(text) - length + 1):
            s = text[at:at + length]
            first[s] = min(first.get(s, i), i)
    out = []
    for i, text in data:
        gone = bytearray(len(text))
        for at in range(len(text) - length + 1):
            if first[text[at:at + length]] < i:
                gone[at:at + length] = b"\x01" * length
        spans = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        out.append((len(text), sum(gone), spans, bytes(c for c, g in zip(text, gone) if not g)))
    return out


def made_up_rows(seed: int):
    """Invented texts that share passages at odd offsets, with copies, runs of one letter, and empty or null texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé中") for _ in range(rng.randint(1, 6)))
    shared = [" ".join(word() for _ in range(rng.randint(10, 40))) for _ in range(5)]
    texts = [" ".join(rng.choice(shared) if rng.random() < 0.2 else word() for _ in range(rng.randint(0, 60))) for _ in range(60)]
    texts += [texts[3], texts[3], texts[5][1:], "a" * 400, "a" * 49, "a" * 50, "b" + "a" * 70, "", None, texts[7] + texts[3]]
    ids = rng.sample(range(1000), len(texts) - 2)
    return list(zip([*ids, None, ids[0]], texts))


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("parts", [1, 7])
def test_removed_bytes_equal_brute_force(spark, seed, parts, monkeypatch):
    rows = made_up_rows(seed)
    docs = spark.createDataFrame([(i, t, n) for n, (i, t) in enumerate(rows)], "doc_id long, text string, kept int").withColumnRenamed("kept", "row")
    found = {r.row: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs.repartition(parts)).collect()}
    assert [found[n] for n in range(len(rows))] == brute(rows)


def test_split_buckets_remove_the_same_bytes(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CROWDED", 20)
    rows = made_up_rows(3)
    docs = spark.createDataFrame([(i, t, n) for n, (i, t) in enumerate(rows)], "doc_id long, text string, row int")
    found = {r.row: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs.repartition(7)).collect()}
    assert [found[n] for n in range(len(rows))] == brute(rows)


def test_text_around_a_common_passage_is_dealt_out():
    rng = random.Random(5)
    other = lambda: "".join(rng.choice("abcdefgh") for _ in range(60))
    # Made-up documents with one passage in common and different text around it.
    texts = [other() + "a passage that every document has in its midst" + other() for _ in range(500)]
    own = repeats.Stretches(pa.RecordBatch.from_pydict({"doc_id": list(range(500)), "text": texts}), 50, 5)
    sizes = own.sizes()
    assert sizes.max() > 2000
    own.keep(np.ones(len(sizes), bool), sizes > 2000)
    _, bucket = np.unique(own.text_bucket, return_inverse=True)
    assert np.bincount(bucket, [len(t) - 49 for t in own.texts]).max() <= 2000 and np.all(np.diff(own.text_group) >= 0)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, n_bytes int")
    result = repeats.remove_repeats(docs)
    assert result.columns == ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"] and result.count() == 0


def test_refined_buckets_are_equal_strings():
    data = b"abracadabra" * 12 + b"x" + b"abracadabra" * 9
    bucket = repeats.refine(data, 50)
    by = {}
    for at in range(len(data) - 49):
        assert by.setdefault(data[at:at + 50], bucket[at]) == bucket[at]
    assert len(set(by.values())) == len(by)


def test_groups_share_the_buckets_evenly():
    rng = random.Random(3)
    texts = ["".join(rng.choices("abcdefgh ", k=20_000)) for _ in range(20)]  # made up for the test
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    sizes = np.bincount(repeats.Stretches(batch, 50, 7).group, minlength=128)
    assert sizes.max() < 2 * sizes.mean()
