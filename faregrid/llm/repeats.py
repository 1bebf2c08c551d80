"""Removing passages that an earlier document already has, to the byte.

A passage counts as repeated when some string of ``length`` bytes also starts in a document with a smaller id. Suffixes are
sorted by refining buckets. First every window of ``length`` bytes goes into the bucket of one of its q-grams, the one with
the smallest hash, so that equal windows share a bucket wherever they stand. Buckets found in one place only are settled.
The windows of the others meet in Spark groups and are refined by the buckets of later offsets: what is equal over d bytes
and leads to equal buckets d bytes on is equal over 2 d bytes. Each pass reuses the buckets that the last one updated.

Documents travel in compressed blocks. A block asks about each bucket and each stretch of text once, however often it has
it, so text that is common everywhere makes one request a block. A bucket with much different text, such as that around
the edges of a passage that many documents have, is split: its windows meet one by one, each in the bucket of all its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from faregrid.llm.blocks import by_group, group_of, in_blocks, in_order, pack_hashes, replies, unpack_hashes, unpacked

GRAM = 16
#: Window positions handled at a time, so that intermediate arrays stay in the processor's cache.
STRIDE = 1 << 16
#: Text whose positions are sorted together, unless one bucket has more.
SORTED_BYTES = 1 << 20
#: Windows of different texts that a bucket may have before it is split.
CROWDED = 4 << 20
#: Texts are settled in finer groups than buckets, by this many bits.
TEXT_BITS = 3
LAST_ID = np.iinfo(np.int64).max


def _window_minima(data: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` bytes, its q-gram of smallest hash, as a hash of even spread.

    Smallest hashes themselves lie close to zero, so groups made of their leading bits would be very unequal.
    """
    words = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), strides=(1,))
    n = len(data) - GRAM + 1
    hashed = words[:n] * np.uint64(0x9E3779B97F4A7C15)
    hashed ^= hashed >> np.uint64(32)
    hashed += words[GRAM - 8:GRAM - 8 + n]
    hashed *= np.uint64(0xD6E8FEB86659FD93)
    hashed ^= hashed >> np.uint64(32)
    hashed *= np.uint64(0xD6E8FEB86659FD93)
    span, wanted = 1, width - GRAM + 1
    while span < wanted:
        step = min(span, wanted - span)
        hashed = np.minimum(hashed[:-step], hashed[step:])
        span += step
    return hashed * np.uint64(0x9E3779B97F4A7C15)


def _window_hashes(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Hash of all bytes of the windows of ``width`` bytes at ``starts``."""
    words = np.ndarray((max(0, len(data) - 7),), "<u8", np.ascontiguousarray(data), strides=(1,))
    hashed = np.zeros(len(starts), np.uint64)
    for at in [*range(0, width - 8, 8), width - 8]:
        hashed = (hashed ^ words[starts + at]) * np.uint64(0x9E3779B97F4A7C15)
        hashed ^= hashed >> np.uint64(32)
    return hashed * np.uint64(0xD6E8FEB86659FD93)


class Stretches:
    """The windows of a block's documents, as stretches that fall into the same first bucket."""

    def __init__(self, batch: pa.RecordBatch, length: int, bits: int):
        text = batch.column("text").cast(pa.large_binary()).fill_null(b"")
        self.offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
        body = text.buffers()[2]
        data = np.frombuffer(body, np.uint8) if body and body.size else np.zeros(0, np.uint8)
        self.data = data[self.offsets[0]:self.offsets[-1]]
        self.offsets = self.offsets - self.offsets[0]
        ids = batch.column("doc_id").cast(pa.int64()).fill_null(LAST_ID).to_numpy(zero_copy_only=False)
        self.length, self.bits, starts, values = length, bits, [], []
        for at in range(0, len(self.data) - length + 1, STRIDE):
            minima = _window_minima(self.data[at:at + STRIDE + length - 1], length)
            new = np.flatnonzero(np.concatenate([[True], minima[1:] != minima[:-1]]))
            starts.append(at + new)
            values.append(minima[new])
        start, value = (np.concatenate(x) if x else np.zeros(0, kind) for x, kind in ((starts, np.int64), (values, np.uint64)))
        # Cut stretches where a document ends; windows that reach over its end don't count.
        ends = self.offsets[1:] - length + 1
        cuts = np.unique(np.concatenate([self.offsets[:-1], np.maximum(ends, self.offsets[:-1])]))
        cuts = cuts[cuts < len(self.data) - length + 1]
        where = np.searchsorted(start, cuts, "right") - 1
        new = start[where] != cuts if len(start) else np.zeros(0, bool)
        start, value = np.concatenate([start, cuts[new]]), np.concatenate([value, value[where[new]] if len(start) else value])
        order = np.argsort(start, kind="stable")
        start, value = start[order], value[order]
        count = np.diff(np.append(start, max(0, len(self.data) - length + 1)))
        doc = np.searchsorted(self.offsets, start, "right") - 1
        inside = start < ends[doc] if len(start) else np.zeros(0, bool)
        self.start, self.count, self.value, self.doc = start[inside], count[inside], value[inside], doc[inside]
        self.ids = ids[self.doc]
        order = np.lexsort((self.doc, self.value))
        first = np.ones(len(order), bool)
        first[1:] = self.value[order][1:] != self.value[order][:-1]
        self.buckets = self.value[order][first]
        self.bucket = np.empty(len(order), np.int64)
        self.bucket[order] = np.cumsum(first) - 1
        at = np.flatnonzero(first)
        last = np.append(at[1:], len(order)) - 1
        self.several = self.doc[order][at] != self.doc[order][last] if len(order) else np.zeros(0, bool)
        self.group = group_of(self.buckets, bits)

    def sizes(self) -> np.ndarray:
        """Of each bucket, the windows of its different texts."""
        often = np.flatnonzero(np.bincount(self.bucket, minlength=len(self.buckets))[self.bucket] > 1)
        first, last = (_window_hashes(self.data, at[often], self.length) for at in (self.start, self.start + self.count - 1))
        texts = first * np.uint64(3) + last + self.count[often].astype(np.uint64)
        counted = np.ones(len(self.bucket), bool)
        counted[often] = False
        counted[often[np.unique(texts, return_index=True)[1]]] = True
        return np.bincount(self.bucket[counted], self.count[counted], len(self.buckets)).astype(np.int64)

    def keep(self, shared: np.ndarray, crowded: np.ndarray) -> None:
        """Keep stretches of shared buckets, those of crowded ones as single windows, and find the different texts among them.

        Texts are in the order of their groups.
        """
        kept = shared[self.bucket]
        start, count, ids, bucket = (x[kept] for x in (self.start, self.count, self.ids, self.bucket))
        key, split = self.buckets[bucket], crowded[bucket]
        if split.any():
            windows = _spread(np.arange(len(self.data)), start[split], count[split])
            key = np.concatenate([key[~split], _window_hashes(self.data, windows, self.length)])
            ids = np.concatenate([ids[~split], np.repeat(ids[split], count[split])])
            start, count = np.concatenate([start[~split], windows]), np.concatenate([count[~split], np.ones(len(windows), np.int64)])
        order = np.argsort(key, kind="stable")
        self.start, self.count, self.ids, key = (x[order] for x in (start, count, ids, key))
        body, seen = self.data.tobytes(), {}
        stops = (self.start + self.count + self.length - 1).tolist()
        self.text = np.fromiter((seen.setdefault(body[a:b], len(seen)) for a, b in zip(self.start.tolist(), stops)), np.int64, len(stops))
        self.texts = list(seen)
        self.least = np.full(len(seen), LAST_ID)
        np.minimum.at(self.least, self.text, self.ids)
        self.text_bucket = np.zeros(len(seen), np.uint64)
        self.text_bucket[self.text] = key
        self.text_group = group_of(self.text_bucket, self.bits + TEXT_BITS)


def refine(data: bytes, length: int) -> np.ndarray:
    """Bucket of every position of ``data``: equal for positions that start equal strings of ``length`` bytes.

    Positions with fewer than ``length`` bytes left have buckets of their own kind that mean nothing.
    """
    padded = np.frombuffer(data + bytes(length + 8), np.uint8)
    words = np.ndarray((len(data) + length,), "<u8", padded, strides=(1,))
    bucket = np.unique(words, return_inverse=True)[1].astype(np.int64)
    depth = 8
    while depth < length:
        step = min(depth, length - depth)
        size = np.bincount(bucket)
        open_ = np.flatnonzero(size[bucket[:len(bucket) - step]] > 1)
        pointers = bucket[open_] * np.int64(len(size)) + bucket[open_ + step]
        bucket[open_] = len(size) + np.unique(pointers, return_inverse=True)[1]
        bucket = np.unique(bucket, return_inverse=True)[1]
        depth += step
    return bucket[:len(data)]


def _spread(values: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Concatenate ``values[first:first + count]`` of every pair."""
    before = np.cumsum(count) - count
    return values[np.repeat(first - before, count) + np.arange(int(count.sum()))]


def later_windows(texts: list[bytes], ids: np.ndarray, buckets: np.ndarray, length: int) -> np.ndarray:
    """For each window of each text, in order, whether a text with a smaller id in the same bucket has it too."""
    seen: dict[bytes, int] = {}
    text = np.fromiter((seen.setdefault(t, len(seen)) for t in texts), np.int64, len(texts))
    least, bucket = np.full(len(seen), LAST_ID), np.zeros(len(seen), np.int64)
    np.minimum.at(least, text, ids)
    bucket[text] = buckets
    sizes = np.fromiter(map(len, seen), np.int64, len(seen))
    count = sizes - length + 1
    first = np.cumsum(count) - count
    later = np.zeros(int(count.sum()), bool)
    _, inverse, members = np.unique(bucket, return_inverse=True, return_counts=True)
    several = members[inverse] > 1
    own = np.flatnonzero(several)
    own = own[np.argsort(bucket[own], kind="stable")]
    unique = list(seen)
    # Whole buckets at a time, so that sorting takes little memory.
    new = np.diff(bucket[own], prepend=-1) != 0
    batch = np.maximum.accumulate(np.where(new, np.cumsum(sizes[own]) // SORTED_BYTES, 0))
    for _, part in by_group(batch):
        part = own[part]
        refined = refine(b"".join([unique[i] for i in part.tolist()]), length)
        refined = _spread(refined, np.cumsum(sizes[part]) - sizes[part], count[part])
        owner = np.repeat(least[part], count[part])
        earliest = np.full(int(refined.max()) + 1, LAST_ID)
        np.minimum.at(earliest, refined, owner)
        windows = np.repeat(first[part] - np.cumsum(count[part]) + count[part], count[part]) + np.arange(len(owner))
        later[windows] = earliest[refined] < owner
    return _spread(later, first[text], count[text]) | np.repeat(least[text] < ids, count[text])


def _bits(packed: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), count=n).astype(bool)


def remove_repeats(docs: DataFrame, length: int = 50, as_text: bool = False) -> DataFrame:
    """``docs`` with ``kept`` (the bytes left) for ``text``, and with ``n_bytes``, ``n_removed`` and ``n_spans``.

    Removed is each byte covered by a string of ``length`` bytes (at least 24) that also starts in a document with a smaller
    ``doc_id``, judged on the texts as given. ``n_spans`` counts the maximal runs removed. A null text is empty. A null id
    counts as larger than all others; documents with equal ids don't affect each other. Columns of the four new names are
    replaced, all others stay. With ``as_text``, ``kept`` is a string: of a character that a cut falls within, no byte stays.
    """
    new = ["kept", "n_bytes", "n_removed", "n_spans"]
    docs = docs.drop(*new)

    blocks, bits = in_blocks(docs)
    # Windows that can share a q-gram: what a block's text in a bucket has at most, unless there are several or it repeats itself.
    most, usual = CROWDED, length - GRAM + 1

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, pa.RecordBatch, Stretches]]:
        for row, own in unpacked(batches):
            stretches = Stretches(own, length, bits)
            if "shared" in row:
                stretches.keep(*np.concatenate([np.zeros((2, 0), bool)] + [
                    _bits(packed, 2 * (part.stop - part.start)).reshape(2, -1)
                    for packed, (_, part) in zip(in_order(row["shared"]), by_group(stretches.group))], axis=1))
            yield row, own, stretches

    def ask_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, _, own in opened(batches):
            sizes = own.sizes()
            for group, part in by_group(own.group):
                yield pa.RecordBatch.from_pydict({"group": [group], "block": [row["block"]], "buckets": [pack_hashes(own.buckets[part], bits)],
                                                  "several": [np.packbits(own.several[part]).tobytes()],
                                                  "large": [np.stack([large := np.flatnonzero(sizes[part] > usual), sizes[part][large]]).tobytes()]})

    def answer_buckets(table: pa.Table) -> pa.Table:
        asked = [unpack_hashes(b) for b in table["buckets"].to_pylist()]
        several = np.concatenate([_bits(s, len(a)) for s, a in zip(table["several"].to_pylist(), asked)])
        sizes = np.full(len(several), usual, np.int32)
        before = 0
        for own, large in zip(asked, table["large"].to_pylist()):
            where, size = np.frombuffer(large, np.int64).reshape(2, -1)
            sizes[before + where] = size
            before += len(own)
        hashes, shared, crowded = np.concatenate(asked), np.zeros(len(several), bool), np.zeros(len(several), bool)
        # An eighth of the buckets at a time, so that counting takes little memory.
        for eighth in range(8):
            part = np.flatnonzero(hashes >> np.uint32(29) == eighth)
            _, inverse, count = np.unique(hashes[part], return_inverse=True, return_counts=True)
            shared[part] = (count + np.bincount(inverse, several[part], len(count)) > 1)[inverse]
            crowded[part] = (np.bincount(inverse, sizes[part], len(count)) > most)[inverse]
        at = np.cumsum([len(a) for a in asked])[:-1]
        return pa.table({"block": table["block"], "group": table["group"],
                         "bits": [np.packbits(s).tobytes() for s in np.split(np.stack([shared, crowded]), at, axis=1)]})

    def ask_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, _, own in opened(batches):
            low = (own.text_bucket >> np.uint64(16)).astype(np.uint32)
            for group, part in by_group(own.text_group):
                texts = own.texts[part]
                yield pa.RecordBatch.from_pydict({
                    "group": [group], "block": [row["block"]], "texts": [zstandard.compress(b"".join(texts), 3)],
                    "sizes": [np.fromiter(map(len, texts), np.int32, len(texts)).tobytes()],
                    "ids": [own.least[part].tobytes()], "buckets": [low[part].tobytes()]})

    def answer_texts(table: pa.Table) -> pa.Table:
        texts, counts = [], []
        for packed, sizes in zip(table["texts"].to_pylist(), table["sizes"].to_pylist()):
            joined, sizes = zstandard.decompress(packed), np.frombuffer(sizes, np.int32).astype(np.int64)
            stops = np.cumsum(sizes)
            texts += [joined[a:b] for a, b in zip((stops - sizes).tolist(), stops.tolist())]
            counts.append(int((sizes - length + 1).sum()))
        ids, buckets = (np.concatenate([np.frombuffer(x, kind) for x in table[name].to_pylist()])
                        for name, kind in (("ids", np.int64), ("buckets", np.uint32)))
        later = later_windows(texts, ids, buckets, length)
        return pa.table({"block": table["block"], "group": table["group"],
                         "bits": [np.packbits(s).tobytes() for s in np.split(later, np.cumsum(counts)[:-1])]})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, batch, own in opened(batches):
            count = np.fromiter(map(len, own.texts), np.int64, len(own.texts)) - length + 1
            later = [_bits(packed, int(count[part].sum())) for packed, (_, part)
                     in zip(in_order(row["later"]), by_group(own.text_group))]
            later = np.concatenate([np.zeros(0, bool), *later])
            removed = _spread(later, (np.cumsum(count) - count)[own.text], own.count) | np.repeat(own.least[own.text] < own.ids, own.count)
            starts = _spread(np.arange(len(own.data)), own.start, own.count)[removed]
            edges = np.zeros(len(own.data) + 1, np.int8)  # a window starts and ends at most once at a place
            edges[starts] = 1
            edges[starts + length] -= 1
            gone = np.cumsum(edges, dtype=np.int32)[:-1] > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            heads = own.offsets[:-1][np.diff(own.offsets) > 0]
            begins[heads] = gone[heads]
            total = lambda marks: np.diff(np.append(np.int32(0), np.cumsum(marks, dtype=np.int32))[own.offsets]).astype(np.int64)
            n_bytes, n_removed = np.diff(own.offsets), total(gone)
            offsets = np.concatenate([[0], np.cumsum(n_bytes - n_removed)]).astype(np.int32)
            kept = pa.Array.from_buffers(pa.binary(), len(n_bytes), [None, pa.py_buffer(offsets), pa.py_buffer(own.data[~gone].tobytes())])
            if as_text:
                kept = pa.array([k.decode(errors="ignore") for k in kept.to_pylist()], pa.string())
            others = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in others), kept, *(pa.array(x, pa.int64()) for x in (n_bytes, n_removed, total(begins)))],
                                             names=[*others, *new])

    reply = "block long, group long, bits binary"
    shared = blocks.mapInArrow(ask_buckets, "group long, block long, buckets binary, several binary, large binary")
    shared = replies(shared.groupBy("group").applyInArrow(answer_buckets, reply), "shared")
    later = (blocks.join(shared, "block", "left").select("block", "rows", "shared")
             .mapInArrow(ask_texts, "group long, block long, texts binary, sizes binary, ids binary, buckets binary"))
    later = replies(later.groupBy("group").applyInArrow(answer_texts, reply), "later")
    schema = T.StructType([*docs.drop("text").schema.fields, T.StructField("kept", T.StringType() if as_text else T.BinaryType()),
                           *(T.StructField(name, T.LongType()) for name in new[1:])])
    return (blocks.join(shared, "block", "left").join(later, "block", "left").select("block", "rows", "shared", "later")
            .mapInArrow(cut, schema))
