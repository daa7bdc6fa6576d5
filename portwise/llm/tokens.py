"""Token ids of whole texts, in pieces that fit a training sequence.

The tokenizer splits at white space before it merges, so the ids of a text are those of its words.
Each worker keeps the ids of words it has met and asks the tokenizer only for new ones.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from functools import cache
from unicodedata import is_normalized
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

VOCABULARY = "word_bpe_49k.json"
SEPARATOR_ID = 0
#: Ids of words are remembered until they take about this many bytes, of which a word takes ENTRY besides its own.
MAX_KNOWN_BYTES = 40_000_000
ENTRY = 180
LONG_WORD = 64
GROUP = 64
BLOCK = 256
_LETTERS = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_ACCENTED = np.isin(np.arange(256), [*range(0x80, 0x97), *range(0x98, 0xB7), *range(0xB8, 0xC0)])  # behind the byte C3


def part_marks(text: bytes, marks: bytes, separator: bytes) -> bytes:
    """``text`` with ``separator`` between each Latin letter and one of the ASCII ``marks`` right behind it.

    Words then read the same with and without a mark, so far fewer different ones are left to encode.
    """
    codes = np.frombuffer(text, np.uint8)
    table = np.zeros(256, bool)
    table[list(marks)] = True
    at = np.flatnonzero(table[codes[1:]]) + 1
    before = codes[at - 1]
    at = at[_LETTERS[before] | (_ACCENTED[before] & (codes[at - 2] == 0xC3))]
    return np.insert(codes, at, ord(separator)).tobytes() if len(at) else text


class WordIds:
    """Ids of texts as little-endian unsigned 32-bit integers, with a bounded memory of words.

    For tokenizers that drop white space and split at it, whatever surrounds a word.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.for_letters = Tokenizer(self.tokenizer.model)  # shares the merges; lacks the steps letters don't need
        self.for_letters.normalizer = normalizers.Sequence([])
        self.for_letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[k for word, k in vocabulary.items() if word.endswith("</w>")]] = True
        # Letters are parted from marks behind them, but an apostrophe or an added token may take both.
        whole = {"'", *"".join(t.content for t in self.tokenizer.get_added_tokens_decoder().values())}
        self.marks = "".join(c for c in string.punctuation if c not in whole).encode()
        self.known: dict[bytes, bytes] = {}
        self.known_bytes = 0

    def _encode(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of each word. Lower-case words go in groups, as each ends with a word-end token."""
        found, alone, letters = {}, [], []
        for word in words:
            text = word.decode()
            simple = text.isalpha() and text.islower() and is_normalized("NFC", text)
            (letters if simple else alone).append(word)
        groups = [letters[i : i + GROUP] for i in range(0, len(letters), GROUP)]
        for group, ids in zip(groups, self._ids(self.for_letters, [b" ".join(g) for g in groups])):
            cuts = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
            if len(cuts) == len(group):
                ids = ids.tobytes()
                found.update((w, ids[i:k]) for w, i, k in zip(group, [0, *cuts], cuts))
            else:
                alone += group
        found.update((w, ids.tobytes()) for w, ids in zip(alone, self._ids(self.tokenizer, alone)))
        return found

    @staticmethod
    def _ids(tokenizer, texts: list[bytes]) -> list[np.ndarray]:
        found = tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [np.array(x.ids, "<u4") for x in found]

    def _learn(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Ids of new words."""
        found = self._encode(list(words))
        if self.known_bytes > MAX_KNOWN_BYTES:
            self.known.clear()
            self.known_bytes = 0
        short = {w: ids for w, ids in found.items() if len(w) <= LONG_WORD}
        self.known.update(short)
        self.known_bytes += sum(map(len, short)) + sum(map(len, short.values())) + ENTRY * len(short)
        return found

    def __call__(self, texts: list[bytes | None]) -> list[bytes]:
        parts, missing = [], []
        new: set[bytes] = set()
        for text in texts:
            words = part_marks(text or b"", self.marks, b" ").lower().split()
            ids = list(map(self.known.get, words))
            at = -1
            for _ in range(ids.count(None)):
                at = ids.index(None, at + 1)
                missing.append((ids, at, words[at]))
                new.add(words[at])
            parts.append(ids)
        if new:
            found = self._learn(new)
            for ids, at, word in missing:
                ids[at] = found[word]
        return [b"".join(ids) for ids in parts]


@cache
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def token_pieces(text: Column, max_tokens: int, tokenizer_file: str | None = None, checksums: bool = False) -> Column:
    """The text's ids and a closing 0, cut into pieces of at most ``max_tokens``.

    An array of ``piece`` (from 0), ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit
    integers), or with ``checksums`` their ``ids_crc32`` in place of ``ids``, which spares Spark the ids
    themselves. A NULL or empty text is the closing 0 alone. Without ``tokenizer_file`` the vocabulary
    is read from the folder that ``TOKENIZER_DIR`` names on each machine.
    """
    name, sort, stored = ("ids_crc32", "long", pa.int64()) if checksums else ("ids", "binary", pa.binary())
    kind = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), (name, stored)]))

    @F.arrow_udf(f"array<struct<piece: int, start: long, length: long, {name}: {sort}>>")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = _word_ids(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
        step = 4 * max_tokens
        for batch in batches:
            ends, number, starts, lengths, ids = [0], [], [], [], []
            for first in range(0, len(batch), BLOCK):
                for found in encode(batch.slice(first, BLOCK).cast(pa.large_binary()).to_pylist()):
                    found += SEPARATOR_ID.to_bytes(4, "little")
                    for k, at in enumerate(range(0, len(found), step)):
                        part = found[at : at + step]
                        number.append(k)
                        starts.append(at // 4)
                        lengths.append(len(part) // 4)
                        ids.append(crc32(part) if checksums else part)
                    ends.append(len(ids))
            values = pa.StructArray.from_arrays(
                [pa.array(number, pa.int32()), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.int64()), pa.array(ids, stored)],
                fields=list(kind.value_type),
            )
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    return pieces(text)
