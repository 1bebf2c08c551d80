"""Packing token ids into rows of equal length for training.

Documents longer than a row are cut into pieces without loss. The pieces of a batch are placed longest first, each into the
row with the least room that still fits it; a segment tree over the amounts of room finds that row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from faregrid.llm import bpe

#: Tokens whose pieces are placed together.
BATCH_TOKENS = 1 << 20
#: Rows written at a time.
BATCH_ROWS = 256

RESULT = "pack long, doc_ids array<long>, input_ids array<int>, ends array<int>, positions array<int>"


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Indices of pieces by row: best-fit decreasing; every size is between 1 and ``capacity``."""
    leaves = 1 << capacity.bit_length()
    open_rows, rows = [0] * (2 * leaves), []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def count(room: int, change: int) -> None:
        at = room + leaves
        while at:
            open_rows[at] += change
            at //= 2

    for piece in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        at = sizes[piece] + leaves
        while at > 1 and not open_rows[at]:  # the next subtree to the right that has a row
            while at > 1 and at % 2:
                at //= 2
            at = at + 1 if at > 1 else at
        if at > 1:
            while at < leaves:
                at = 2 * at if open_rows[2 * at] else 2 * at + 1
            room = at - leaves
            row = with_room[room].pop()
            count(room, -1)
        else:
            room, row = capacity, len(rows)
            rows.append([])
        rows[row].append(piece)
        with_room[room - sizes[piece]].append(row)
        count(room - sizes[piece], 1)
    return rows


def _matrix(pieces: list[tuple[int | None, np.ndarray]], number: int, length: int, padding: int) -> pa.RecordBatch:
    """The rows of ``pieces``, numbered from ``number``."""
    rows = best_fit([len(ids) for _, ids in pieces], length)
    counting = np.arange(length, dtype=np.int32)
    input_ids, positions = np.full((len(rows), length), padding, np.int32), np.empty((len(rows), length), np.int32)
    docs, ends = [], []
    for k, row in enumerate(rows):
        at = 0
        ends.append(0)
        for i in row:
            doc, ids = pieces[i]
            stop = at + len(ids)
            input_ids[k, at:stop], positions[k, at:stop] = ids, counting[:len(ids)]
            docs.append(doc)
            ends.append(stop)
            at = stop
        positions[k, at:] = counting[:length - at]
    starts, full = np.cumsum([0, *map(len, rows)], dtype=np.int32), np.arange(len(rows) + 1, dtype=np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(number + full[:-1].astype(np.int64)), pa.ListArray.from_arrays(starts, pa.array(docs, pa.int64())),
         pa.ListArray.from_arrays(full * length, input_ids.ravel()), pa.ListArray.from_arrays(starts + full, pa.array(ends, pa.int32())),
         pa.ListArray.from_arrays(full * length, positions.ravel())],
        names=["pack", "doc_ids", "input_ids", "ends", "positions"])


def _packed(documents: Iterator[tuple[int | None, np.ndarray]], length: int, padding: int) -> Iterator[pa.RecordBatch]:
    """Pack a task's documents, :data:`BATCH_TOKENS` or a little more at a time."""
    number, waiting, held = TaskContext.get().partitionId() << 32, [], 0

    def placed() -> Iterator[pa.RecordBatch]:
        found = _matrix(waiting, number, length, padding)
        return (found.slice(at, BATCH_ROWS) for at in range(0, found.num_rows, BATCH_ROWS))

    for doc, ids in documents:
        for at in range(0, len(ids), length):
            piece = ids[at:at + length]
            waiting.append((doc, piece))
            held += len(piece)
            if held >= BATCH_TOKENS:
                for rows in placed():
                    yield rows
                    number += rows.num_rows
                waiting, held = [], 0
    if waiting:
        yield from placed()


def pack(tokens: DataFrame, length: int = 2048, padding: int = 50256) -> DataFrame:
    """Rows ``(pack, doc_ids, input_ids, ends, positions)`` that hold every token of ``tokens`` once.

    ``tokens`` has ``doc_id`` and ``token_ids``. ``input_ids`` has ``length`` ids, ``padding`` after the last piece.
    ``ends`` has 0 and the end of each piece; ``positions`` start again at 0 with each piece and in the padding.
    Documents without ids, null included, take no room. Rows are packed where they are read; nothing is shuffled.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, np.ndarray]]:
        for batch in batches:
            ids = batch.column(1)
            for i, doc in enumerate(batch.column(0).to_pylist()):
                if ids[i].is_valid:
                    yield doc, ids[i].values.to_numpy(zero_copy_only=False).astype(np.int32)

    return tokens.select(tokens["doc_id"].cast(T.LongType()), "token_ids").mapInArrow(
        lambda batches: _packed(documents(batches), length, padding), RESULT)


def pack_texts(docs: DataFrame, rank_file: str, length: int = 2048, padding: int = 50256) -> DataFrame:
    """As :func:`pack`, from ``doc_id`` and ``text``: encoded and packed in one pass, so ids never travel between tasks.

    ``rank_file`` is the tokenizer's, found at the same path on every machine. Null and empty texts take no room.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, np.ndarray]]:
        encode = bpe.fast_encoder(rank_file)
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                yield doc, np.array(encode(text.as_py() or ""), np.int32)

    return docs.select(docs["doc_id"].cast(T.LongType()), "text").mapInArrow(
        lambda batches: _packed(documents(batches), length, padding), RESULT)
