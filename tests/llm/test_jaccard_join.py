"""Near copies against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from faregrid.llm import jaccard_join


def brute(rows, words, percent):
    """Expected (n_shingles, component) of each row, by comparing every two sets."""
    sets = []
    for _, text in rows:
        found = (text or "").encode().lower().split()
        width = min(words, len(found))
        sets.append({tuple(found[i:i + width]) for i in range(len(found) - width + 1)} if found else set())
    component = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for a in range(len(rows)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and component[a] != component[b]:
                    component[a] = component[b] = min(component[a], component[b])
                    changed = True
    return {i: (len(s), c) for (i, _), s, c in zip(rows, sets, component)}


@pytest.mark.parametrize("words,percent", [(5, 80), (4, 85)])
def test_components_equal_brute_force(spark, words, percent, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PART_ROWS", 16)
    rng = random.Random(percent)  # invented words; chains of small edits around a few originals, and shared passages
    word = lambda: "".join(rng.choice("abcdeF") for _ in range(4))
    passage = [word() for _ in range(30)]
    texts = ["", None, "one two", "One TWO", "one two three", " \t", "x" * 5000]
    for _ in range(6):
        text = [word() for _ in range(rng.randint(20, 120))]
        for _ in range(25):
            text = list(text)
            text[rng.randrange(len(text))] = word()
            texts.append("\n".join(text if rng.random() < 0.8 else text + passage))
    texts += texts[20:30]
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, component_id int")
    found = jaccard_join.near_copies(docs, words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute(rows, words, percent)


def test_empty_table(spark):
    assert jaccard_join.near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
