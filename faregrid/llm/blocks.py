"""Documents in compressed blocks, and questions that blocks ask about hashes.

Operators that need the whole corpus to settle something about a document's pieces write the documents once as blocks. A
block asks about each hash once, packed by group; the answers come back to the block in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.session import materialize

#: Text of a block, and text of the corpus for each group that answers.
BLOCK_BYTES, GROUP_BYTES, LEAST_BITS = 2 << 20, 64 << 20, 5


def by_group(groups: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each group of a sorted array with the slice it takes."""
    at = np.flatnonzero(np.diff(groups, prepend=-1))
    for start, stop in zip(at.tolist(), [*at[1:].tolist(), len(groups)]):
        yield int(groups[start]), slice(start, stop)


def in_blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    """``docs`` as compressed blocks ``(block, size, rows)`` in the checkpoint folder, and the bits that number groups.

    ``docs`` has a string column ``text``. The number of groups grows with the text, so that one group stays small.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, options = TaskContext.get().partitionId() << 32, pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            for _, rows in by_group(sizes // BLOCK_BYTES):
                own, sink = batch.slice(rows.start, rows.stop - rows.start), pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, own.schema, options=options) as writer:
                    writer.write_batch(own)
                size = int(sizes[rows.stop - 1] - (sizes[rows.start - 1] if rows.start else 0))
                yield pa.RecordBatch.from_pydict({"block": [number], "size": [size], "rows": [sink.getvalue().to_pybytes()]})
                number += 1

    blocks = materialize(docs.mapInArrow(pack, "block long, size long, rows binary"))
    groups = (blocks.agg(F.sum("size")).head()[0] or 0) // GROUP_BYTES
    return blocks, max(LEAST_BITS, groups.bit_length())


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, pa.RecordBatch]]:
    """Each block's other columns as a dict, and its documents."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            for own in pa.ipc.open_stream(row.pop("rows")):
                yield row, own


def group_of(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Group of each hash: its leading bits."""
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def pack_hashes(hashes: np.ndarray, bits: int) -> bytes:
    """The 32 bits after the group's, of rising hashes of one group, as compressed differences."""
    rest = (hashes << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)
    steps = np.diff(rest, prepend=np.uint32(0))
    return zstandard.compress(steps.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpack_hashes(packed: bytes) -> np.ndarray:
    """Inverse of :func:`pack_hashes`, without the group's bits."""
    steps = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view(np.uint32).ravel(), dtype=np.uint32)


def replies(found: DataFrame, name: str) -> DataFrame:
    """Answers ``(block, group, bits)`` collected for each block in one column; a block has one answer a group."""
    return materialize(found.groupBy("block").agg(F.collect_list(F.struct("group", "bits")).alias(name)))


def in_order(parts: list | None) -> list[bytes]:
    """A block's answers in the order of their groups."""
    return [p["bits"] for p in sorted(parts or [], key=lambda p: p["group"])]
