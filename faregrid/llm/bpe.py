"""Byte-level BPE encoding and decoding of whole texts by tree reduction.

A text is cut by the tokenizer's split pattern and each match is encoded on its own. A long match is encoded as a
tree: both halves are encoded, then joined. Joining re-encodes only a window around the boundary and widens it until
the tokens next to the window are stable. That suffices because a token sequence is the encoding of its bytes exactly
when every pair of neighbours, taken alone, encodes to itself. Joining is associative, so any cut gives the same ids.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

#: Split pattern that belongs to the byte-level rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Up to this many bytes are merged directly; more are halved.
LEAF_BYTES = 6
#: Texts up to this many bytes are worth remembering.
SHORT_BYTES = 32
#: Encoded matches a worker remembers; the memory this takes does not depend on the input.
REMEMBERED = 200_000
#: The compiled encoder fails on runs of white space about ten times this long.
LONG_SPACE = 100_000

#: Texts whose ids are held at a time.
BATCH_ROWS = 256


class BytePairCodec:
    """Encodes and decodes bytes by a table of merge ranks (token bytes -> id)."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        self.split = regex.compile(pattern)
        self._merged: dict[bytes, tuple[bytes, ...]] = {}
        self._known: dict[str, str] = {}

    def merge(self, data: bytes) -> tuple[bytes, ...]:
        """Merge neighbours by rank, lowest rank first and leftmost among equals; short results are remembered."""
        found = self._merged.get(data)
        if found is None:
            found = (data,) if data in self.ranks else tuple(self._merge_parts(data))
            if len(data) <= SHORT_BYTES:
                if len(self._merged) >= REMEMBERED:
                    self._merged.clear()
                self._merged[data] = found
        return found

    def _merge_parts(self, data: bytes) -> list[bytes]:
        """Merges from single bytes, by a heap over linked parts."""
        n, ranks = len(data), self.ranks
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(data[i:i + 2])) is not None]
        heapify(heap)

        def offer(i: int) -> None:
            if i >= 0 and end[i] < n and (rank := ranks.get(data[i:end[end[i]]])) is not None:
                heappush(heap, (rank, i, end[end[i]]))

        while heap:
            _, i, stop = heappop(heap)
            j = end[i]
            if j <= i or j >= n or end[j] != stop:  # one of the two parts has been merged since
                continue
            end[i], end[j] = stop, -1
            if stop < n:
                before[stop] = i
            offer(i)
            offer(before[i])
        parts, i = [], 0
        while i < n:
            parts.append(data[i:end[i]])
            i = end[i]
        return parts

    def join(self, left: tuple[bytes, ...], right: tuple[bytes, ...]) -> tuple[bytes, ...]:
        """The encoding of two encoded neighbours' bytes, re-encoding only around the boundary."""
        merge, a, b = self.merge, 1, 1
        while True:
            a, b = min(a, len(left)), min(b, len(right))
            middle = merge(b"".join(left[-a:] + right[:b]))
            left_holds = a == len(left) or self._stable(left[-a - 1], middle[0])
            right_holds = b == len(right) or self._stable(middle[-1], right[b])
            if left_holds and right_holds:
                return left[:-a] + middle + right[b:]
            a, b = a if left_holds else 2 * a, b if right_holds else 2 * b

    def _stable(self, left: bytes, right: bytes) -> bool:
        """Whether two neighbouring tokens stay as they are when encoded together."""
        return self.merge(left + right) == (left, right)

    def encode_bytes(self, data: bytes) -> tuple[bytes, ...]:
        """Tokens of one match of the split pattern."""
        if len(data) <= LEAF_BYTES or data in self.ranks:
            return self.merge(data)
        half = len(data) // 2
        return self.join(self.encode_bytes(data[:half]), self.encode_bytes(data[half:]))

    def encode_joined(self, text: str) -> str:
        """Decimal ids of ``text`` joined by one space."""
        known, matches = self._known, self.split.findall(text)
        out = list(map(known.get, matches))
        if None in out:
            for i, joined in enumerate(out):
                if joined is None:
                    match = matches[i]
                    joined = known.get(match) or " ".join([str(self.ranks[t]) for t in self.encode_bytes(match.encode())])
                    out[i] = joined
                    if len(match) <= SHORT_BYTES:
                        known[match] = joined
            if len(known) > REMEMBERED:
                known.clear()
        return " ".join(out)

    def encode(self, text: str) -> list[int]:
        """Token ids of ``text``."""
        return [int(i) for i in self.encode_joined(text).split()]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: one base64 token and its id a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def codec(path: str) -> BytePairCodec:
    """The codec of a rank file, built once in each Python worker."""
    return BytePairCodec(read_ranks(path))


@lru_cache(maxsize=2)
def fast_encoder(path: str) -> Callable[[str], list[int]]:
    """A compiled encoder with the ids of :func:`codec`, which still takes the texts whose white space is too long for it."""
    compiled = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    long_space = regex.compile(rf"\s{{{LONG_SPACE}}}")

    def encode(text: str) -> list[int]:
        if len(text) >= LONG_SPACE and long_space.search(text):
            return codec(path).encode(text)
        return compiled.encode_ordinary(text)

    return encode


def tokenize(docs: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row ``(<id_column>, token_ids)`` per row of ``docs``; a null or empty text has no ids.

    ``rank_file`` is installed with the library's tokenizers on every machine. Rows are encoded where they are read:
    nothing is shuffled. Repeated rows stay repeated, other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(rank_file)
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(at, BATCH_ROWS)
                ids = [np.fromstring(own.encode_joined(t or ""), np.int32, sep=" ") for t in batch.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, np.concatenate(ids))],
                                                 names=[id_column, "token_ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(encode, f"`{id_column}` {kind}, token_ids array<int>")


def token_digests(docs: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode each text, decode its ids again, and return digests of both.

    Columns: ``<id_column>``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by one space) and
    ``decoded_sha256`` (of the decoded bytes). A null text counts as empty.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(rank_file)
        by_name = {str(i): token for i, token in own.tokens.items()}
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                joined = own.encode_joined(text or "")
                ids = joined.split()
                decoded = b"".join(map(by_name.__getitem__, ids))
                rows.append((len(ids), hashlib.sha256(joined.encode()).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            n, ids, decoded = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                names=[id_column, "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(
        digest, f"`{id_column}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
