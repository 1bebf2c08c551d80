"""The source mix takes as many words of each source as its target says, whatever the sizes of its texts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from faregrid.llm import mixing, queries


@pytest.mark.parametrize("first_id", [0, 1000, 2000, 3000, 4000, 5000])
def test_targets_are_met_beside_a_long_text(spark, tmp_path, first_id):
    # Invented sources: the last has a hundred texts of five words and one of a thousand, and a target of 500 words.
    texts = [("a", "w " * 15)] * 100 + [("b", "w " * 10)] * 100 + [("c", "w " * 5)] * 100 + [("c", "w " * 1000), (None, None), ("a", "")]
    rows = [(first_id + i, text, source, 0) for i, (source, text) in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, mix_source int").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.source_mix(spark, str(tmp_path)).groupBy("source_size", "target").agg(
        F.sum("taken").alias("taken"), F.max(F.try_divide("taken", "size")).alias("most")).collect()
    assert sorted(r.source_size for r in found) == [0, 1000, 1500, 1500]
    assert 500.0 in {r.target for r in found}
    assert all(abs(r.taken - r.target) <= 15 and (r.most or 0) <= 3 for r in found)


def test_columns_of_any_name_survive(spark):
    names = ["doc_id", "source", "size", "mix_source", "of", "drawn", "parts", "row", "block", "part", "draw", "id"]
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit(2).alias("size"), *[F.lit(7).alias(n) for n in names[3:]])
    mixed = mixing.mix(docs, {"s": 40})
    assert mixed.columns == [*names, "shard", "place"] and mixed.count() == 20
    # A plan too large to send to every executor is joined like any other table.
    limit, mixing.BROADCAST_ROWS = mixing.BROADCAST_ROWS, 0
    try:
        assert sorted(mixing.mix(docs, {"s": 40}).collect()) == sorted(mixed.collect())
    finally:
        mixing.BROADCAST_ROWS = limit
