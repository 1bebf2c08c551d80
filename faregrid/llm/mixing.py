"""Mixing document sources to target weights.

Documents fall into hashed blocks, a fixed number for each source. A source's target says how many of its blocks the mix
takes, some of them several times. Blocks that no longer fit are passed over, and the smallest of them is cut to sub-blocks,
so the words taken come within about a small document of the target. These exact block quotas are then divided among output shards by a splitting tree: each node gives one half of
its shards a multivariate hypergeometric draw from its quotas. Every shard takes its quota from the source's permuted
blocks, disjoint from the other shards, and orders its documents at random.

The driver only plans with counts: at most ``BLOCKS`` sizes a source. Documents are handled by DataFrame functions alone.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks of each source, and sub-blocks of the block that is cut.
BLOCKS = 1024
#: Largest plan, in drawn blocks, that is sent to all executors; each takes some 50 bytes.
BROADCAST_ROWS = 1_000_000
#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def spread_targets(sizes: dict, weights: dict, total: float, most_repeats: float = 3.0) -> dict:
    """Share ``total`` by weight; what would exceed ``most_repeats`` times a source's size goes to the others by weight."""
    targets, open_sources, left = {}, {s for s in sizes if weights[s] > 0}, float(total)
    while open_sources:
        unit = left / sum(weights[s] for s in sorted(open_sources, key=str))
        full = {s for s in open_sources if unit * weights[s] > most_repeats * sizes[s]}
        for s in full or open_sources:
            targets[s] = most_repeats * sizes[s] if full else unit * weights[s]
        if not full:
            break
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return {s: targets.get(s, 0.0) for s in sizes}


def _split(quotas: np.ndarray, shards: range, rng: np.random.Generator, out: dict[int, np.ndarray]) -> None:
    """Divide block quotas (one count a source) among shards, halving the shards at each node."""
    if len(shards) == 1:
        out[shards[0]] = quotas
        return
    half = len(shards) // 2
    take = int(quotas.sum()) * half // len(shards)
    left = rng.multivariate_hypergeometric(quotas, take, method="marginals")
    _split(left, shards[:half], rng, out)
    _split(quotas - left, shards[half:], rng, out)


def _bucket(seed: int, column: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.col(column)), F.lit(BLOCKS)).cast("int")


def _fill(order: list[int], sizes: dict[int, int], words: float) -> tuple[list[int], int | None, float]:
    """Blocks in ``order`` that fit into ``words`` one after another, the smallest of the others, and what is left."""
    taken, others = [], []
    for block in order:
        fits = sizes[block] <= words
        (taken if fits else others).append(block)
        words -= sizes[block] * fits
    return taken, min(others, key=sizes.get, default=None), words


def mix(docs: DataFrame, targets: dict, shards: int = 16, seed: int = 0, id_column: str = "doc_id",
        source_column: str = "source", size_column: str = "size", sizes: DataFrame | None = None) -> DataFrame:
    """Rows of ``docs`` as often as the mix takes them, with ``shard`` and ``place`` (random order within the shard).

    ``targets`` gives the words wanted of each source; a source without a target is left out, null is a source like any
    other. No row is taken more than ``ceil(target / size of its source)`` times. The same input and seed give the same
    mix, however the rows are partitioned. Rows with equal ids go together. Columns named ``shard`` or ``place`` are
    replaced. An empty table gives an empty mix. ``sizes`` may hold the ids, sources and sizes of the same rows, where they
    are cheaper to read than from ``docs``, which then needs no sizes.
    """
    spark, rng = docs.sparkSession, np.random.default_rng(seed)
    sized = (docs if sizes is None else sizes).select(F.col(source_column).alias("source"), F.col(size_column).alias("size"),
                                                     _bucket(seed, id_column).alias("block"), _bucket(seed + 1, id_column).alias("part"))
    blocks: dict = {}
    for row in sized.groupBy("source", "block").agg(F.sum("size").alias("size")).collect():
        blocks.setdefault(row.source, {})[row.block] = int(row["size"] or 0)
    sources = sorted((s for s in blocks if targets.get(s, 0) > 0 and sum(blocks[s].values())), key=lambda s: (s is None, s or ""))
    drawn, cut, rest = {}, {}, {}
    for s in sources:
        size = sum(blocks[s].values())
        order = [int(b) for b in rng.permutation(sorted(blocks[s]))]
        copies = int(targets[s] // size)
        whole, cut[s], rest[s] = _fill(order, blocks[s], targets[s] - copies * size)
        drawn[s] = [(b, None) for b in order * copies + whole]
    at_cut = [(s, b) for s, b in cut.items() if b is not None and rest[s] > 0]
    if at_cut:
        parts: dict = {}
        wanted = F.broadcast(spark.createDataFrame(at_cut, "cut_source string, cut_block int"))
        inside = sized.join(wanted, F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("block") == F.col("cut_block")))
        for row in inside.groupBy("source", "part").agg(F.sum("size").alias("size")).collect():
            parts.setdefault(row.source, {})[row.part] = int(row["size"] or 0)
        for s, block in at_cut:
            taken, over, left = _fill([int(p) for p in rng.permutation(sorted(parts[s]))], parts[s], rest[s])
            taken = taken + [over] if over is not None and parts[s][over] < 2 * left else taken
            drawn[s] += [(block, taken)] if taken else []
    quotas: dict[int, np.ndarray] = {}
    if sources:
        _split(np.array([len(drawn[s]) for s in sources]), range(shards), rng, quotas)
    plan, used = [], dict.fromkeys(sources, 0)
    order = {s: rng.permutation(len(drawn[s])) for s in sources}
    for shard, counts in sorted(quotas.items()):
        for s, count in zip(sources, counts):
            for draw in order[s][used[s]:used[s] + int(count)]:
                plan.append((s, *drawn[s][draw], shard, int(draw)))
            used[s] += int(count)
    drawn_blocks = spark.createDataFrame(plan, "of string, drawn int, parts array<int>, shard int, draw int")
    drawn_blocks = F.broadcast(drawn_blocks) if len(plan) <= BROADCAST_ROWS else drawn_blocks
    rows = docs.select(F.struct(*[c for c in docs.columns if c not in ("shard", "place")]).alias("row"), F.col(source_column).alias("source"),
                       F.col(id_column).alias("id"), _bucket(seed, id_column).alias("block"), _bucket(seed + 1, id_column).alias("part"))
    hit = (F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("drawn"))
           & (F.col("parts").isNull() | F.array_contains("parts", F.col("part"))))
    return rows.join(drawn_blocks, hit).select("row.*", "shard", F.xxhash64(F.lit(seed), F.col("id"), F.col("draw")).alias("place"))


def in_shard_order(mixed: DataFrame, shards: int = 16) -> DataFrame:
    """The mix with each shard in one piece and in its random order, ready to be written."""
    return mixed.repartitionByRange(shards, "shard", "place").sortWithinPartitions("shard", "place")


def source_weights(sources: list, cycle: tuple[float, ...] = (5, 2, 1)) -> dict:
    """Weights that repeat along the sources in code point order, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}
