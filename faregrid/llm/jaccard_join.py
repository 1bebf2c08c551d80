"""Joining documents whose word shingles overlap, exactly, by pivots in the Jaccard metric.

Unrelated documents all lie at distance 1 from each other, so whole documents make poor pivots for a corpus. The first
regions therefore have single shingles as pivots: a document lies in the region of a shingle it contains. It is copied to
the regions of its rarest shingles, as many as the radius allows it to differ by, and one; then any two documents within
the radius share a region. Documents whose shingles are mostly found nowhere else can have no partner and drop out before.
Regions that share documents are joined to one, and within it documents are pivots. What lies within the radius of a pivot
is linked to it; by the triangle inequality only the rest and a boundary window of the linked ones can still have links
that matter, and these are joined by further pivots in the same way until none are left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.llm.blocks import by_group, group_of, in_blocks, in_order, pack_hashes, replies, unpack_hashes, unpacked
from faregrid.llm.components import components, local_roots
from faregrid.session import materialize

#: Documents of a region that one task compares with another such part.
PART_ROWS = 128
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; a shorter text is one shingle, an empty one has none.

    Only A-Z are lower-cased and only ASCII white space parts words.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    hashed = np.array(list(map(xxhash.xxh3_64_intdigest, found)), np.uint64)
    width = min(words, len(found))
    out = np.full(len(found) - width + 1, width, np.uint64)
    for i in range(width):
        out = (out ^ hashed[i:i + len(out)]) * _MIX
        out ^= out >> np.uint64(29)
    return np.unique(out * _MIX)


def link_region(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all sets whose similarity reaches ``percent``, directly or over others."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    elements = np.unique(np.concatenate(sets), return_inverse=True)[1]
    ends = np.cumsum(sizes)
    radius, active, pairs = 1 - percent / 100, np.arange(len(sets)), []
    marks, owner = np.zeros(int(elements.max()) + 1, bool), np.repeat(np.arange(len(sets)), sizes)
    while len(active) > 1:
        pivot = active[0]
        own = elements[ends[pivot] - sizes[pivot]:ends[pivot]]
        marks[own] = True
        common = np.bincount(owner, marks[elements], len(sets)).astype(np.int64)[active]
        marks[own] = False
        union = sizes[pivot] + sizes[active] - common
        near, distance = 100 * common >= percent * union, 1 - common / union
        pairs.append((np.full(near.sum() - 1, pivot), active[near][1:]))
        window = near & (distance >= distance[~near].min(initial=np.inf) - radius - 1e-9)
        window[0] = False
        active = active[~near | window]
    return tuple(np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*pairs) if pairs else ((), ())))


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(<id_column>, n_shingles, component_id)`` for every row of ``docs``.

    Documents link when ``100 * common shingles >= percent * shingles of either``; ``component_id`` is the smallest id that
    links reach. Null and empty texts have no shingles and link with nothing. Ids are integers; rows with a null id keep a
    null component. Documents with equal shingles are compared once.
    """
    blocks, bits = in_blocks(docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")))

    def opened(batches: Iterator[pa.RecordBatch]):
        for row, own in unpacked(batches):
            sets = [shingles(t, words) for t in own.column("text").to_pylist()]
            joined = np.concatenate([np.zeros(0, np.uint64), *sets])
            yield row, own, sets, *np.unique(joined, return_inverse=True, return_counts=True)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, _, _, hashes, _, count in opened(batches):
            several = np.minimum(count, 255).astype(np.uint8)
            for group, part in by_group(group_of(hashes, bits)):
                yield pa.RecordBatch.from_pydict({"group": [group], "block": [row["block"]], "hashes": [pack_hashes(hashes[part], bits)],
                                                  "counts": [zstandard.compress(several[part].tobytes(), 1)]})

    def answer(table: pa.Table) -> pa.Table:
        asked = [unpack_hashes(b) for b in table["hashes"].to_pylist()]
        counts = np.concatenate([np.frombuffer(zstandard.decompress(c), np.uint8) for c in table["counts"].to_pylist()])
        _, inverse = np.unique(np.concatenate(asked), return_inverse=True)
        level = np.log2(np.bincount(inverse, counts)).astype(np.uint8)[inverse]
        parts = np.split(level, np.cumsum([len(a) for a in asked])[:-1])
        return pa.table({"block": table["block"], "group": table["group"], "bits": [zstandard.compress(p.tobytes(), 1) for p in parts]})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, own, sets, _, inverse, _ in opened(batches):
            levels = np.frombuffer(b"".join(map(zstandard.decompress, in_order(row["levels"]))), np.uint8)[inverse]
            ids, out, at = own.column("id").to_pylist(), [], 0
            for i, hashes in zip(ids, sets):
                n, level = len(hashes), levels[at:at + len(hashes)]
                at += n
                shared = int((level > 0).sum())
                if not n or i is None or 100 * shared < percent * n:
                    out.append((i, n, None, None, None))
                    continue
                differ = n - -(-percent * n // 100) + 1
                rarest = np.lexsort((hashes, level))[:differ]
                pivots = hashes[rarest[level[rarest] > 0]].view(np.int64)
                data = hashes.tobytes()
                out.append((i, n, xxhash.xxh3_128_digest(data), data, pivots))
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*out), placed)], schema=placed)

    placed = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("twin", pa.binary()), ("hashes", pa.binary()), ("pivots", pa.list_(pa.int64()))])
    levels = replies(blocks.mapInArrow(ask, "group long, block long, hashes binary, counts binary")
                     .groupBy("group").applyInArrow(answer, "block long, group long, bits binary"), "levels")
    members = materialize(blocks.join(levels, "block", "left").select("block", "rows", "levels")
                          .mapInArrow(place, "id long, n long, twin binary, hashes binary, pivots array<long>"))
    twins = materialize(members.where("twin IS NOT NULL").groupBy("twin").agg(F.min("id").alias("class")))
    firsts = members.select("id", "twin", "pivots").join(twins, "twin").where(F.col("id") == F.col("class"))
    seats = materialize(firsts.select("class", F.explode("pivots").alias("pivot")).distinct())
    heads = seats.groupBy("pivot").agg(F.min("class").alias("head"), F.count("*").alias("n")).where("n > 1")
    regions = components(seats.join(heads, "pivot").where("class > head").select("class", "head"))
    regions = regions.select(F.col("node").alias("class"), F.col("component").alias("region"))
    crowds = materialize(regions.groupBy("region").agg(F.count("*").alias("n")))
    small = max(1, (crowds.where(F.col("n") <= PART_ROWS).agg(F.sum("n")).head()[0] or 0) // PART_ROWS)
    # Small regions share tasks; large ones are cut to parts, and every two parts meet in a task.
    seats = (regions.join(crowds, "region").withColumn("parts", F.ceil(F.col("n") / PART_ROWS).cast("int"))
             .withColumn("own", F.pmod(F.xxhash64("class"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("class", F.when(F.col("parts") == 1, F.pmod(F.xxhash64("region"), F.lit(small)))
                     .otherwise(F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other"))).alias("cell")))

    def compare(table: pa.Table) -> pa.Table:
        ids = table["class"].to_numpy()
        root = local_roots(len(ids), *link_region([np.frombuffer(h, np.uint64) for h in table["hashes"].to_pylist()], percent))
        linked = root != np.arange(len(ids))
        return pa.table({"a": ids[linked], "b": ids[root[linked]]})

    hashes = members.where("hashes IS NOT NULL").select(F.col("id").alias("class"), "hashes")
    links = seats.join(hashes, "class").groupBy("cell").applyInArrow(compare, "a long, b long")
    reached = components(links)
    by_twin = twins.join(reached, F.col("class") == F.col("node"), "left").select("twin", F.coalesce("component", "class").alias("component"))
    return (members.select("id", "n", "twin").join(by_twin, "twin", "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")))
