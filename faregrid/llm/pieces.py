"""SentencePiece BPE encoding by backtracking, and decoding.

A sequence of pieces is the encoding of its text exactly when every piece, and every two neighbours, merge to themselves
again, and only one sequence does. The encoder therefore takes the longest piece that an Aho-Corasick automaton finds at a
place, provided it agrees with the piece before, then shorter ones, and steps back where none fits. Places from which no
sequence reaches the end are marked in a bitfield and never tried again, so the work grows with the text's length.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

#: The character that stands for a space in pieces.
SPACE = "▁"
#: Encoded words, and pairs of pieces, that a worker remembers. The memory this takes does not depend on the input.
REMEMBERED = 400_000
#: Score of what is no piece.
NONE = float("-inf")
#: Words up to this many characters are remembered.
SHORT = 32
#: Characters searched for pieces at a time, so that a very long word needs no list for all of its places.
STRETCH = 4096


class PieceCodec:
    """Encodes and decodes texts by a SentencePiece model of merge type with byte fallback."""

    def __init__(self, model_file: str):
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        if model.piece_to_id("<0x00>") == model.unk_id():
            raise ValueError(f"{model_file} has no pieces for single bytes")
        ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
        self.ids = {model.id_to_piece(i): i for i in ids}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.longest = max(map(len, self.ids))
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) > 1:  # a single character is always a choice
                self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        # No piece reaches over the start of a word or over a line end, if the vocabulary has none that does.
        crossing = any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in self.ids)
        self.words = re.compile(r"(?s).+" if crossing else f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+")
        #: Neighbouring characters that some piece holds; between any others, no piece reaches across.
        self.neighbours = {piece[i:i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        self._agree: dict[tuple[str, str], bool] = {}
        self._known: dict[str, bytes] = {}

    def merge(self, text: str) -> tuple[str, ...]:
        """Merge neighbours, best score first and leftmost among equals, until no two make a piece."""
        parts, score = list(text), self.scores.get
        scores = [score(a + b, NONE) for a, b in pairwise(text)]
        while scores and (best := max(scores)) > NONE:
            at = scores.index(best)
            parts[at:at + 2] = [merged := parts[at] + parts[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = score(parts[at - 1] + merged, NONE)
            if at < len(scores):
                scores[at] = score(merged + parts[at + 1], NONE)
        return tuple(parts)

    def agree(self, left: str, right: str) -> bool:
        """Whether merging two neighbouring pieces' text gives both again; the first piece has an empty ``left``."""
        found = self._agree.get((left, right))
        if found is None:
            if len(self._agree) >= REMEMBERED:
                self._agree.clear()
            found = self._agree[left, right] = self.merge(left + right) == ((left, right) if left else (right,))
        return found

    def _sizes(self, word: str, start: int) -> list[list[int]]:
        """For each place of a stretch of ``word``, the lengths of the pieces that begin there, ascending from 1."""
        count = min(STRETCH, len(word) - start)
        sizes = [[1] for _ in range(count)]
        for end, size in self.automaton.iter(word[start:start + STRETCH + self.longest - 1]):
            if (place := end - size + 1) < count:
                sizes[place].append(size)
        return sizes

    def split(self, word: str) -> list[str]:
        """The pieces of ``word``; a character without a piece stands alone."""
        end, failed = len(word), bytearray(len(word) // 8 + 1)
        pieces, choices, at = [""], [], 0
        start, sizes = 0, self._sizes(word, 0)
        choice = len(sizes[0]) - 1
        while at < end:
            if not start <= at < start + len(sizes):
                start = at // STRETCH * STRETCH
                sizes = self._sizes(word, start)
            here = sizes[at - start]
            choice = len(here) - 1 if choice is None else choice
            while choice >= 0:
                after = at + here[choice]
                if not failed[after >> 3] >> (after & 7) & 1 and self.agree(pieces[-1], word[at:after]):
                    break
                choice -= 1
            if choice >= 0:
                pieces.append(word[at:after])
                choices.append(choice)
                at, choice = after, None
            else:
                failed[at >> 3] |= 1 << (at & 7)
                at -= len(pieces.pop())
                choice = choices.pop() - 1
        return pieces[1:]

    def _word_ids(self, word: str) -> bytes:
        """Ids of ``word``, whose parts that no piece connects are encoded and remembered on their own."""
        known, neighbours, found, start = self._known, self.neighbours, [], 0
        for at in range(1, len(word) + 1):
            if word[at - 1:at + 1] in neighbours:
                continue
            part, start = word[start:at], at
            ids = known.get(part)
            if ids is None:
                ids = b"".join([self.ids[piece].to_bytes(4, "little") if piece in self.ids else
                                b"".join([self.byte_ids[b].to_bytes(4, "little") for b in piece.encode()]) for piece in self.split(part)])
                if len(part) <= SHORT:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[part] = ids
            found.append(ids)
        return b"".join(found)

    def encode(self, text: str, ends: bool = False) -> np.ndarray:
        """Ids of ``text``; ``ends`` adds the begin and end ids."""
        known, found = self._known, []
        for word in self.words.findall(self.model.normalize(text)):
            ids = known.get(word)
            found.append(self._word_ids(word) if ids is None else ids)
        ids = np.frombuffer(b"".join(found), "<u4")
        return np.concatenate([[self.model.bos_id()], ids, [self.model.eos_id()]]).astype("<u4") if ends else ids

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` stand for."""
        return self.model.decode(ids.tolist())


@lru_cache(maxsize=2)
def codec(model_file: str) -> PieceCodec:
    """The codec of a model file, built once in each Python worker."""
    return PieceCodec(model_file)


def tokenize(docs: DataFrame, model_file: str, ends: bool = False, id_column: str = "doc_id",
             text_column: str = "text") -> DataFrame:
    """One row ``(<id_column>, token_ids)`` per row of ``docs``.

    A null text counts as empty; an empty one has no ids but the begin and end ids that ``ends`` adds. ``model_file`` lies at
    the same path on every machine. Rows are encoded where they are read, without a shuffle. Repeated rows stay repeated,
    other columns are ignored, and an empty table gives an empty one.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model_file)
        for batch in batches:
            for at in range(batch.num_rows):
                ids = own.encode(batch.column(1)[at].as_py() or "", ends).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, 1), pa.ListArray.from_arrays([0, len(ids)], pa.array(ids))],
                                                 names=[id_column, "token_ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(encode, f"`{id_column}` {kind}, token_ids array<int>")


def piece_digests(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode each text with begin and end ids, decode the ids again, and return digests of both.

    Columns: ``<id_column>``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned 32-bit integers) and
    ``decoded_sha256`` (of the decoded text in UTF-8). Rows are treated as in :func:`tokenize`.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model_file)
        for batch in batches:
            n, of_ids, of_text = [], [], []
            for text in batch.column(1):
                ids = own.encode(text.as_py() or "", ends=True)
                n.append(len(ids))
                of_ids.append(hashlib.sha256(ids.tobytes()).hexdigest())
                of_text.append(hashlib.sha256(own.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                names=[id_column, "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(
        digest, f"`{id_column}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
