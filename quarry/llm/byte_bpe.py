"""Byte-level BPE encoding and decoding in linear time.

A text is split by the vocabulary's pattern and each piece is encoded on its
own.  The piece's bytes are read as Latin-1 characters, so that an Aho-Corasick
automaton over the vocabulary finds every token in the piece in one pass.  From
the left, the longest token is taken that may follow the one before; where none
fits, the last token is given up for a shorter one, and the place is marked so
that it is never tried again.

Two tokens may stand side by side if no merge would have crossed their border.  A row of tokens whose neighbours all pass is the one that the
merges give for the whole piece.  Answers are remembered, as are pieces.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.expressions import free_name

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Contractions, letters, digits, other signs (each with a blank in front at most), and blanks.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Remembered pieces and pairs of a worker; past it they are forgotten and worked out again.
MAX_REMEMBERED = 300_000
MAX_REMEMBERED_LENGTH = 64
NO_RANK = 1 << 40
DOUBLE_BLANK = re.compile(r" \s")
BLANK_START = re.compile(r" (?=\S)")


def read_ranks(path: str | None = None) -> bytes:
    """A rank file's content: the given file, or ``RANKS_FILE`` in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return f.read()


class BytePairCodec:
    """Encodes texts to packed ids (little-endian, 32 bits each) and back."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN):
        rows = (line.split() for line in ranks.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in rows}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.packed = {rank: rank.to_bytes(4, "little") for rank in self.tokens}
        self.split = regex.compile(pattern).findall
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token) - 1, rank))
        self.automaton.make_automaton()
        self.made_of: dict[int, tuple[int, int] | None] = {}
        self.shorter: dict[int, int | None] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.pieces: dict[str, bytes] = {}
        self.stretches: dict[str, bytes] = {}
        self.lengths = None

    def parts(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; none for a byte or a token no merge reaches."""
        if token not in self.made_of:
            whole = self.tokens[token]
            parts = [whole[i:i + 1] for i in range(len(whole))]
            while len(parts) > 2:
                ranked = [self.ranks.get(a + b, NO_RANK) for a, b in zip(parts, parts[1:])]
                if (lowest := min(ranked)) == NO_RANK:
                    break
                i = ranked.index(lowest)
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self.made_of[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self.made_of[token]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge crosses the border between two tokens.

        Merges are undone from the last back, so that the tokens at the border
        shrink.  A merge across it would have come first if its rank is lower
        than that of the merge just undone (or equal to one on the right, as
        the leftmost goes first).
        """
        if any(len(self.tokens[t]) > 1 and self.parts(t) is None for t in (left, right)):
            return False
        before = NO_RANK
        while True:
            if self.ranks.get(self.tokens[left] + self.tokens[right], NO_RANK) < before:
                return False
            left_parts, right_parts = self.parts(left), self.parts(right)
            if left_parts and (left > right or not right_parts):
                before, left = left, left_parts[1]
            elif right_parts:
                before, right = right + 1, right_parts[0]
            else:
                return True

    def compatible(self, left: int, right: int) -> bool:
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= MAX_REMEMBERED:
                self.pairs.clear()
            known = self.pairs[left, right] = self.stay_apart(left, right)
        return known

    def shorter_token(self, token: int) -> int | None:
        """The longest other token that ``token`` starts with."""
        if token not in self.shorter:
            whole = self.tokens[token]
            self.shorter[token] = next((self.ranks[whole[:n]] for n in range(len(whole) - 1, 0, -1)
                                        if whole[:n] in self.ranks), None)
        return self.shorter[token]

    def encode_piece(self, data: bytes) -> list[int]:
        if data in self.ranks:
            return [self.ranks[data]]
        longest: list[int | None] = [None] * len(data)
        for end, (back, token) in self.automaton.iter(data.decode("latin-1")):
            longest[end - back] = token  # matches at a place come shortest first
        longest.append(None)
        dead = bytearray(len(data) + 1)
        tokens, pairs, taken, at = self.tokens, self.pairs, [], 0
        token = longest[0]
        while at < len(data):
            while token is not None:
                end = at + len(tokens[token])
                if not dead[end] and (not taken or pairs.get(pair := (taken[-1], token))
                                      or pair not in pairs and self.compatible(*pair)):
                    taken.append(token)
                    at, token = end, longest[end]
                    break
                token = self.shorter_token(token)
            else:
                dead[at] = 1
                last = taken.pop()
                at -= len(tokens[last])
                token = self.shorter_token(last)
        return taken

    def encode(self, text: str) -> bytes:
        """Packed ids of a text.

        A blank before a non-blank always starts a piece, so the text falls
        apart there and each stretch is looked up whole before it is split.
        """
        first, *rest = BLANK_START.split(text) if DOUBLE_BLANK.search(text) else text.split(" ")
        known = self.stretches
        found = [known.get(x) or self._stretch(x) for x in rest]
        return self._pieces(first) + b"".join(found)

    def _stretch(self, text: str) -> bytes:
        ids = self._pieces(" " + text)
        if len(text) <= MAX_REMEMBERED_LENGTH:
            if len(self.stretches) >= MAX_REMEMBERED:
                self.stretches.clear()
            self.stretches[text] = ids
        return ids

    def _pieces(self, text: str) -> bytes:
        return b"".join([self._piece(x) for x in self.split(text)])

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            ids = b"".join(map(self.packed.__getitem__, self.encode_piece(piece.encode())))
            if len(piece) <= MAX_REMEMBERED_LENGTH:
                if len(self.pieces) >= MAX_REMEMBERED:
                    self.pieces.clear()
                self.pieces[piece] = ids
        return ids

    def encode_all(self, texts: pa.Array) -> pa.Array:
        return pa.array([self.encode(t) if t else b"" for t in texts.to_pylist()], pa.binary())

    def decode_all(self, packed: pa.Array) -> pa.Array:
        """The bytes of each row's ids, gathered from the vocabulary's joined tokens."""
        if self.lengths is None:
            whole = [self.tokens.get(i, b"") for i in range(max(self.tokens) + 1)]
            self.lengths = np.array([len(t) for t in whole])
            self.starts = np.cumsum(self.lengths) - self.lengths
            self.joined = np.frombuffer(b"".join(whole), np.uint8)
        rows = [x or b"" for x in packed.to_pylist()]
        ids = np.frombuffer(b"".join(rows), "<u4")
        lengths = self.lengths[ids]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        places = np.repeat(self.starts[ids] - ends[:-1], lengths) + np.arange(ends[-1])
        borders = ends[np.cumsum([0, *[len(x) // 4 for x in rows]])].tolist()
        data = self.joined[places].tobytes()
        return pa.array([data[a:b] for a, b in zip(borders, borders[1:])], pa.binary())


def _mapped(rows: DataFrame, source: str, target: str, ranks: bytes, step: str) -> DataFrame:
    """``rows`` with the binary column ``target`` made from ``source`` by a codec's method."""
    shared = rows.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary file, of fixed size
    at = rows.columns.index(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = getattr(BytePairCodec(shared.value), step)
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                yield pa.RecordBatch.from_arrays([*part.columns, apply(part.column(at))],
                                                 [*part.schema.names, target])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField(target, T.BinaryType())]))


def encode_documents(documents: DataFrame, ranks: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """The documents with their ids (packed, 4 bytes each, little-endian) in a new column.

    The ids are those of the vocabulary's own merges, without special tokens.
    Null and empty texts have no ids (empty, not null); all rows and columns
    stay as they are.  A column that already has the name ``ids`` is an error.
    """
    if free_name(documents.columns, ids) != ids:
        raise ValueError(f"the documents already have a column {ids}; name another")
    return _mapped(documents, text, ids, ranks, "encode_all")


def decode_documents(encoded: DataFrame, ranks: bytes, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """The rows with the bytes that their packed ids stand for in a new column."""
    if free_name(encoded.columns, decoded) != decoded:
        raise ValueError(f"the rows already have a column {decoded}; name another")
    return _mapped(encoded, ids, decoded, ranks, "decode_all")
