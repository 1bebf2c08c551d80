"""Keyed upsert semantics: replace matched measures, insert new keys, delete nothing."""

from __future__ import annotations

import collections
import contextlib
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from faregrid.operators.upsert import DuplicateSourceKeyError, upsert
from tests.compare import assert_same_rows

SCHEMA = "k string, v bigint"


def frame(spark, rows, schema=SCHEMA):
    return spark.createDataFrame(rows, schema)


TARGET = [("a", 1), ("b", 2), ("c", 3), (None, 4)]
SOURCE = [("a", 10), ("b", None), ("d", 5), (None, 6)]


def test_plain_keys_never_match_null(spark):
    out = upsert(frame(spark, TARGET), frame(spark, SOURCE), ["k"])
    assert_same_rows(out.collect(), [("a", 10), ("b", None), ("c", 3), ("d", 5), (None, 4), (None, 6)])


def test_null_safe_keys_match_null(spark):
    out = upsert(frame(spark, TARGET), frame(spark, SOURCE), ["k"], null_safe=True)
    assert_same_rows(out.collect(), [("a", 10), ("b", None), ("c", 3), ("d", 5), (None, 6)])


def test_repeated_stored_keys_all_take_the_source_value(spark):
    target = frame(spark, [(None, 1), (None, 2), ("x", 3), ("x", 4)])
    out = upsert(target, frame(spark, [(None, 9), ("x", 8)]), ["k"], null_safe=True)
    assert_same_rows(out.collect(), [(None, 9), (None, 9), ("x", 8), ("x", 8)])


def test_text_keys_compare_exactly(spark):
    out = upsert(frame(spark, [("CMQ", 1)]), frame(spark, [("cmq", 2), ("CMQ ", 3)]), ["k"])
    assert_same_rows(out.collect(), [("CMQ", 1), ("cmq", 2), ("CMQ ", 3)])


def test_rows_outside_candidates_pass_through_untouched(spark):
    out = upsert(frame(spark, TARGET), frame(spark, SOURCE), ["k"], candidates=F.col("k") != "a")
    assert_same_rows(out.collect(), [("a", 1), ("a", 10), ("b", None), ("c", 3), ("d", 5), (None, 4), (None, 6)])


def test_multi_column_keys_and_column_order(spark):
    target = frame(spark, [(1, "x", 1.0), (1, "y", 2.0)], "a int, b string, m double")
    source = frame(spark, [("y", 7.0, 1), ("z", 8.0, 1)], "b string, m double, a int")
    out = upsert(target, source, ["a", "b"])
    assert out.columns == ["a", "b", "m"]
    assert_same_rows(out.collect(), [(1, "x", 1.0), (1, "y", 7.0), (1, "z", 8.0)])


def test_repeated_source_key_is_rejected(spark):
    with pytest.raises(DuplicateSourceKeyError):
        upsert(frame(spark, TARGET), frame(spark, [("a", 1), ("a", 2)]), ["k"])


keys = st.sampled_from(["a", "b", "c", None])
pairs = st.lists(st.tuples(keys, st.integers(-5, 5) | st.none()), max_size=6)


@settings(max_examples=15, deadline=None)
@given(target=pairs, source=pairs)
def test_matches_a_brute_force_merge(spark, target, source):
    source = list({k: (k, v) for k, v in source}.values())
    for null_safe in (False, True):
        def same(x, y):
            return x == y if null_safe else (x is not None and x == y)
        expected = [(k, next((sv for sk, sv in source if same(k, sk)), v)) for k, v in target]
        expected += [(sk, sv) for sk, sv in source if not any(same(k, sk) for k, _ in target)]
        out = upsert(frame(spark, target), frame(spark, source), ["k"], null_safe=null_safe)
        assert_same_rows(out.collect(), expected)
        if null_safe:
            again = upsert(frame(spark, [tuple(r) for r in out.collect()]), frame(spark, source), ["k"],
                           null_safe=True)
            assert_same_rows(again.collect(), expected)


def test_a_hot_stored_key_is_split_across_tasks(spark):
    """A third of the stored rows share the NULL key; adaptive execution splits that join partition."""
    settings_ = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                 "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                 "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
                 "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
                 "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings_}
    for key, value in settings_.items():
        spark.conf.set(key, value)
    try:
        key = F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise((F.col("id") % 100).cast("string"))
        target = spark.range(30000).select(key.alias("k"), F.col("id").alias("v"))
        source = spark.range(101).select(F.when(F.col("id") == 100, F.lit(None)).otherwise(
            F.col("id").cast("string")).alias("k"), (F.col("id") * 1000).alias("v"))
        merged = upsert(target, source, ["k"], null_safe=True, validate=False)
        rows = merged.collect()
        text = io.StringIO()
        with contextlib.redirect_stdout(text):
            merged.explain()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    assert "SortMergeJoin(skew=true)" in text.getvalue()
    expected = collections.Counter((None, 100000) if i % 3 == 0 else (str(i % 100), (i % 100) * 1000)
                                   for i in range(30000))
    assert collections.Counter(tuple(r) for r in rows) == expected
