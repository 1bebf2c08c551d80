"""Formatting pairs of conversations, one preferred to the other, for preference training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, turns)`` with each conversation's roles and texts in the order of ``turn``.

    A null turn comes first; turns of equal number are ordered by role and text, null first. Null roles and texts stay null,
    repeated rows repeated, and rows with a null ``conv_id`` are one conversation.
    """
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    return turns.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _rendered(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("unknown")), F.lit("|>\n"), F.coalesce(turn["text"], F.lit("")), F.lit("<|end|>\n"))


def common_turns(chosen: Column, rejected: Column) -> Column:
    """Number of turns that both conversations start with; null equals null."""
    shorter = F.least(F.size(chosen), F.size(rejected))
    places = F.when(shorter > 0, F.sequence(F.lit(1), shorter)).otherwise(F.array().cast("array<int>"))
    differ = F.filter(places, lambda i: ~F.get(chosen, i - 1).eqNullSafe(F.get(rejected, i - 1)))
    return F.coalesce(F.array_min(differ) - 1, shorter)


def format_pairs(pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``prompt``, ``chosen`` and ``rejected`` as text to train on.

    ``chosen`` and ``rejected`` come in as arrays of ``role`` and ``text``. The turns that both start with are rendered once,
    as the prompt. Each completion is a list of rendered turns with ``learn``, true for the assistant's: loss is masked on
    all others. Null or empty conversations give an empty completion. Other columns stay; ``prompt`` is replaced.
    """
    empty = F.array().cast("array<struct<role:string,text:string>>")
    columns = pairs.columns
    pairs = pairs.withColumns({side: F.coalesce(side, empty) for side in ("chosen", "rejected")})
    common = next(name for name in ("common", *(f"common_{i}" for i in range(len(columns) + 1))) if name not in columns)
    pairs = pairs.withColumn(common, common_turns(F.col("chosen"), F.col("rejected")))
    completion = lambda side: F.transform(F.slice(side, F.col(common) + 1, F.size(side)), lambda turn: F.struct(
        _rendered(turn).alias("text"), F.coalesce(turn["role"] == "assistant", F.lit(False)).alias("learn")))
    prompt = F.array_join(F.transform(F.slice("chosen", 1, F.col(common)), _rendered), "")
    return pairs.withColumns({"prompt": prompt, "chosen": completion("chosen"), "rejected": completion("rejected")}).drop(common)
