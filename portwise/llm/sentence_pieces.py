"""SentencePiece encoding and decoding over a lattice of pieces.

A text is cut before each space, and between a word and the mark behind it, into units, which no piece
crosses. All parts of a unit that are pieces are the edges of its lattice. The vocabulary merges pairs by
rank, so a step from one piece to the next is allowed unless a merge across their border would have come
first; exactly one path is left, the encoder's own. Characters without a piece become their UTF-8 bytes.

Each worker remembers the units it has encoded, within bounds, so texts are read once and never shuffled.
A NULL or empty text has no ids.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portwise.llm.tokens import part_marks

VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"
CUT = "\udcff"
NEVER = 2**31 - 1
#: Units of at most so many characters are remembered, up to so many at a time.
SHORT_UNIT = 32
MOST_UNITS = 400_000
BLOCK = 64
_NO_PIECE = (None, NEVER, [(1, NEVER)], [(1, NEVER)])


def _sides(piece: str, ranks: dict[str, int]) -> tuple[list, list]:
    """Prefixes and suffixes a piece is merged from, each with the rank of the merge that ends it."""
    parts = [(c, [(len(c), NEVER)], [(len(c), NEVER)]) for c in piece]
    while len(parts) > 1:
        rank, k = min((ranks.get(a[0] + b[0], NEVER), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == NEVER:
            break
        a, b = parts[k], parts[k + 1]
        cut = lambda side: [(n, min(until, rank)) for n, until in side]
        whole = (len(a[0] + b[0]), NEVER)
        parts[k : k + 2] = [(a[0] + b[0], [*cut(a[1]), whole], [*cut(b[2]), whole])]
    return parts[0][1], parts[-1][2]


def piece_table(model_file: str | None = None) -> list[tuple]:
    """Rows of the vocabulary: piece, id, rank of its merge, and its merged prefixes and suffixes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    by_rank = sorted(ids, key=lambda i: (-model.get_score(i), i))
    ranks = {model.id_to_piece(i): k for k, i in enumerate(by_rank)}
    return [(p := model.id_to_piece(i), i, ranks[p], *_sides(p, ranks)) for i in ids]


class UnitIds(dict):
    """Ids of units as 32-bit integers; a unit not met before is encoded when it is looked up."""

    def __init__(self, table: list[tuple]):
        super().__init__()
        self.pieces = {piece: row for piece, *row in table}
        self.longest = max(map(len, self.pieces))
        self.parted: dict[tuple[str, str], bool] = {}
        joined = {b for piece in self.pieces for a, b in zip(piece, piece[1:]) if a.isalpha()}
        self.marks = "".join(c for c in string.punctuation if c not in joined).encode()  # in no piece behind a letter

    def units(self, text: bytes) -> list[str]:
        """The text's units. Cuts are marked by a byte that no text holds."""
        parted = part_marks(b" " + text, self.marks, b"\xff").decode(errors="surrogateescape").replace(SPACE, " ")
        return parted.replace(" ", CUT + SPACE).replace(SPACE + CUT, SPACE).split(CUT)[1:]

    def __missing__(self, unit: str) -> bytes:
        ids = array("i", self.encode(unit)).tobytes()
        if len(unit) <= SHORT_UNIT:
            if len(self) >= MOST_UNITS:
                self.clear()
            self[unit] = ids
        return ids

    def _learn(self, left: str, right: str) -> bool:
        if len(self.parted) >= MOST_UNITS:
            self.parted.clear()
        return self.parted.setdefault((left, right), self._parted(left, right))

    def _parted(self, left: str, right: str) -> bool:
        """Whether two pieces can stand side by side: no merge across their border comes before their own."""
        if not left:
            return True
        get = self.pieces.get
        for before, until in get(left, _NO_PIECE)[3]:
            for after, until_after in get(right, _NO_PIECE)[2]:
                merged = get(left[-before:] + right[:after])
                if merged and merged[1] < until and merged[1] <= until_after:
                    return False
        return True

    def encode(self, unit: str) -> list[int]:
        """Ids along the one allowed path through the unit's lattice, looked for by the longest piece first.

        Only one allowed path leads to any place, so a place that no piece goes on from is given up for good.
        """
        pieces, longest, size, parted = self.pieces, self.longest, len(unit), self.parted
        path, last, lost = [], "", set()
        at, end = 0, min(size, longest)
        while at < size:
            while end > at:
                piece = unit[at:end]
                if (piece in pieces or end == at + 1) and end not in lost:
                    side = parted.get((last, piece))
                    if side is None:
                        side = self._learn(last, piece)
                    if side:
                        path.append(piece)
                        last, at, end = piece, end, min(size, end + longest)
                        break
                end -= 1
            else:
                lost.add(at)
                end = at - 1
                at -= len(path.pop())
                last = path[-1] if path else ""
        ids = []
        for piece in path:
            ids += [pieces[piece][0]] if piece in pieces else [byte + 3 for byte in piece.encode()]
        return ids


@cache
def _unit_ids(model_file: str | None) -> UnitIds:
    return UnitIds(piece_table(model_file))


def piece_ids(text: Column, model_file: str | None = None) -> Column:
    """The ids of a whole text. Each worker reads the vocabulary and keeps the ids of units it has met."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _unit_ids(model_file)
        for batch in batches:
            found = []
            for first in range(0, len(batch), BLOCK):
                for words in batch.slice(first, BLOCK).cast(pa.large_binary()).to_pylist():
                    found.append(b"".join(map(known.__getitem__, known.units(words) if words else [])))
            ends = np.cumsum([0, *(len(ids) // 4 for ids in found)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))

    return encode(text)


def spelt_text(ids: Column, model_file: str | None = None) -> Column:
    """The text that ids spell. No ids spell an empty text."""
    pieces = {token: piece.encode() for piece, token, *_ in piece_table(model_file)}

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spelt = {None: b"", **{byte + 3: bytes([byte]) for byte in range(256)}, **pieces}
        for batch in batches:
            texts = []
            for tokens in batch:
                data = b"".join(map(spelt.__getitem__, tokens.values.to_pylist() if tokens.is_valid else []))
                texts.append(data.decode().replace(SPACE, " ")[1:])
            yield pa.array(texts, pa.string())

    return decode(ids)


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model_file: str | None = None) -> DataFrame:
    """``id_col`` and the ``ids`` of each whole text."""
    return docs.select(id_col, piece_ids(F.col(text_col), model_file).alias("ids"))


def decode_ids(rows: DataFrame, id_col: str = "doc_id", ids_col: str = "ids", model_file: str | None = None) -> DataFrame:
    """``id_col`` and the ``text`` that each row's ids spell."""
    return rows.select(id_col, spelt_text(F.col(ids_col), model_file).alias("text"))
