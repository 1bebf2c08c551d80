"""Quality and toxicity on held-out texts, and source mixing by its sums."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from faregrid.llm import mixing, quality, toxicity


def made_up_documents(n: int = 400):
    """Invented prose; every fourth text is shouted junk, every fifth holds words from a made-up list of insults."""
    rng = random.Random(9)
    words = ["".join(rng.choice("aeiounstrl") for _ in range(rng.randint(2, 8))) for _ in range(300)]
    rows = []
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.randint(30, 90))]
        if i % 5 == 0:
            for _ in range(4):
                text.insert(rng.randrange(len(text)), rng.choice(["zorgblat", "kwimpfel", "grudgewok"]))
        rows.append((i, " ".join(w.upper() + "!!" for w in text) if i % 4 == 0 else " ".join(text) + ".", int(i % 4 > 0), int(i % 5 == 0)))
    return rows


def test_held_out_documents_are_told_apart(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([(i, t, "x") for i, t, _, _ in rows] + [(1000, None, "x"), (1001, "", None)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, q, t) for i, _, q, t in rows if i % 3] + [(2000, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int")
    measured = quality.with_statistics(docs)
    good = {r.doc_id: r.score for r in quality.score(measured, quality.fit(measured, labels)).collect()}
    bad = {r.doc_id: r.score for r in toxicity.with_toxicity(docs, toxicity.fit(docs, labels), "score").collect()}
    assert len(good) == len(bad) == len(rows) + 2 and all(0 <= s <= 1 for s in [*good.values(), *bad.values()])
    held = [r for r in rows if r[0] % 3 == 0]
    assert sum((good[i] >= 0.7) == q for i, _, q, _ in held) >= 0.95 * len(held)
    assert sum((bad[i] >= 0.7) == t for i, _, _, t in held) >= 0.9 * len(held)


def made_up_words(letters: str, count: int) -> list[str]:
    """Invented words of one made-up language."""
    rng = random.Random(letters)
    return ["".join(rng.choice(letters) for _ in range(9)) for _ in range(count)]


def made_up_texts(n: int, n_words: int, insults: list[str], seed: int) -> list[str]:
    """Invented prose, with four of ``insults`` in each text."""
    rng, words = random.Random(seed), made_up_words("aeiounstrl", 300)
    return [" ".join(rng.sample([rng.choice(words) for _ in range(n_words)] + [rng.choice(insults) for _ in range(4 * bool(insults))],
                                n_words + 4 * bool(insults))) for _ in range(n)]


def test_toxic_texts_of_a_rare_language_are_found(spark):
    common, rare = made_up_words("bdgkmz", 90), made_up_words("fhjpqvwxy", 6)
    toxic = made_up_texts(600, 60, common, 1) + made_up_texts(24, 60, rare, 2)
    random.Random(3).shuffle(toxic)
    model = toxicity.fit_texts(toxic, made_up_texts(600, 60, [], 4))
    assert any(word.encode() in model.toxic for word in rare)
    scores = toxicity.with_toxicity(spark.createDataFrame([(t,) for t in made_up_texts(50, 60, rare, 5)], "text string"), model)
    assert scores.where(toxicity.is_toxic(F.col("toxicity"))).count() >= 45


def test_length_alone_makes_no_text_toxic(spark):
    insults = made_up_words("bdgkmz", 10)
    model = toxicity.fit_texts(made_up_texts(300, 60, insults, 1), made_up_texts(300, 60, [], 2))
    # Made-up long texts: one with an insult every 1000 words, and one with a passage full of them.
    clean = made_up_texts(30, 1000, [], 3)
    sparse = " ".join(f"{text} {insults[0]}" for text in clean)
    passage = " ".join([*clean, *made_up_texts(30, 60, insults, 4), *clean])
    docs = spark.createDataFrame([("sparse", sparse), ("passage", passage)], "name string, text string")
    found = toxicity.with_toxicity(docs, model).where(toxicity.is_toxic(F.col("toxicity")))
    assert [r.name for r in found.collect()] == ["passage"]


def test_models_without_labels_give_one_score(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    measured = quality.with_statistics(docs)
    assert len({r.score for r in quality.score(measured, quality.fit(measured, none)).collect()}) == 1
    assert len({r.toxicity for r in toxicity.with_toxicity(docs, toxicity.fit(docs, none)).collect()}) == 1


def test_mix_meets_its_targets_and_repeats_itself(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "a", "a", "b", None]), rng.randint(0, 50), i) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, shard long")
    sizes = {s: sum(r[2] for r in rows if r[1] == s) for s in ("a", "b", None)}
    targets = mixing.spread_targets(sizes, mixing.source_weights(list(sizes)), sum(sizes.values()))
    assert abs(sum(targets.values()) - sum(sizes.values())) < 1e-6 and all(targets[s] <= 3 * sizes[s] + 1e-9 for s in sizes)
    mixed = mixing.mix(docs, targets, shards=8)
    for r in mixed.groupBy("source").agg(F.sum("size").alias("taken")).collect():
        assert abs(r.taken - targets[r.source]) <= 100
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).head()[0] <= 3
    rerun = mixing.mix(docs.repartition(5), targets, shards=8)
    assert sorted(map(tuple, mixed.select("doc_id", "shard", "place").collect())) == sorted(map(tuple, rerun.select("doc_id", "shard", "place").collect()))
    assert mixing.mix(docs.limit(0), targets).count() == 0
