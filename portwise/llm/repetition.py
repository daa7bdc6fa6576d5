"""Quality rules from the repetition inside one text, found with a suffix array over its words.

Words are runs of characters other than ASCII white space. Sorting all word suffixes of a text puts
repeated passages next to each other; the longest common prefix of neighbours is the length of the
longest repeat that starts at a word. The union of those spans is the repeated part of the text.
A text fails when too much of it is repeated, when one repeat is too long, or when it has almost no
words. Texts are independent of each other, so the work needs no shuffle.

NULL and empty texts have no words and fail; every other column is left alone.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_LONGEST_REPEAT = 50

#: Texts are profiled together up to this many words, which bounds the arrays of one step.
CHUNK_WORDS = 300_000

RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "longest_repeat long, base_failed boolean, kept boolean"
)
_FIELDS = pa.struct(
    [(n, pa.int64()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                               "n_repeat_words", "longest_repeat")]
    + [("base_failed", pa.bool_()), ("kept", pa.bool_())]
)
_SPACE = b" \t\n\r\x0b\x0c"


def repeat_lengths(words: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest passage from it that also starts elsewhere.

    ``words`` holds positive ids, below 2^31, that no two texts share; so passages never match
    across texts. Passages of one or two words count as 0.
    """
    n = len(words)
    padded = np.zeros(n + 3, np.int64)
    padded[:n] = words
    first, bits = padded[:n] << 21 | padded[1 : n + 1], 21
    if padded.max() >> 21:  # three such ids don't fit 63 bits, so the first two are numbered
        first, bits = np.unique(padded[:n] << 31 | padded[1 : n + 1], return_inverse=True)[1], 31
    key = first << bits | padded[2 : n + 2]
    order = np.argsort(key)
    new = np.ones(n, bool)
    new[1:] = key[order[1:]] != key[order[:-1]]
    rank = np.full(n + 1, -1, np.int32)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    levels, width = [rank.copy()], 3
    tied = ~new
    tied[:-1] |= ~new[1:]
    paired = np.flatnonzero(~new)  # slots whose neighbour before shares three words or more
    slots = np.flatnonzero(tied)
    while len(slots):
        at = order[slots]
        key = rank[at].astype(np.int64) << 32 | (rank[np.minimum(at + width, n)] + 1).astype(np.int64)
        by = np.argsort(key)
        at, key = at[by], key[by]
        order[slots] = at
        new = np.ones(len(slots), bool)
        new[1:] = key[1:] != key[:-1]
        rank[at] = np.maximum.accumulate(np.where(new, slots, 0))
        tied = ~new
        tied[:-1] |= ~new[1:]
        slots, width = slots[tied], 2 * width
        levels.append(rank.copy())
    left, right = order[paired - 1].copy(), order[paired].copy()
    common = np.zeros(len(paired), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        same = np.where(levels[k][left] == levels[k][right], 3 << k, 0)
        common += same
        left, right = np.minimum(left + same, n), np.minimum(right + same, n)
    for _ in range(2):
        same = (padded[left] == padded[right]) & (padded[left] > 0)
        same &= common > 0
        common += same
        left, right = left + same, right + same
    lengths = np.zeros(n, np.int64)
    np.maximum.at(lengths, order[paired - 1], common)
    np.maximum.at(lengths, order[paired], common)
    return lengths


def _covered(lengths: np.ndarray, least: int) -> np.ndarray:
    """Which words lie in a repeat of ``least`` words or more."""
    starts = np.flatnonzero(lengths >= least)
    edges = np.zeros(len(lengths) + 1, np.int64)
    edges[starts] += 1
    np.subtract.at(edges, starts + lengths[starts], 1)
    return np.cumsum(edges[:-1]) > 0


def _sums(flags: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[ends]
    return np.diff(total, prepend=0)


_WORD_CHAR = np.array([b & 0xC0 != 0x80 and b not in _SPACE for b in range(256)])
_SYMBOL = np.array([b in b"#*$%&|<>" for b in range(256)])


def _duplicate_lines(text: bytes) -> int:
    lines = text.split(b"\n")
    if len(set(lines)) == len(lines):
        return 0
    lines = [x for x in lines if x.strip()]
    return len(lines) - len(set(lines))


def _profile(texts: list[bytes], words: list[list[int]]) -> dict[str, np.ndarray]:
    data = np.frombuffer(b"".join(texts), np.uint8)
    bytes_to = np.cumsum([len(t) for t in texts])
    n_words = np.array([len(w) for w in words])
    words_to = np.cumsum(n_words)
    lengths = repeat_lengths(np.concatenate([np.asarray(w, np.int64) for w in words]))
    longest = np.zeros(len(texts), np.int64)
    some = n_words > 0
    if some.any():
        longest[some] = np.maximum.reduceat(lengths, (words_to - n_words)[some])
    return {
        "n_words": n_words,
        "word_chars": _sums(_WORD_CHAR[data], bytes_to),
        "n_symbols": _sums(_SYMBOL[data], bytes_to),
        "n_dup_lines": np.array([_duplicate_lines(t) for t in texts]),
        "n_repeat_words": _sums(_covered(lengths, WINDOW), words_to),
        "longest_repeat": longest,
    }


def profile(texts: list[bytes | None]) -> dict[str, np.ndarray]:
    """Counts for each text: words, their characters, symbols, duplicate lines and repeats."""
    parts, held, words, ids, size = [], [], [], count(1), 0
    for text in texts:
        text = text or b""
        found = text.split()
        if held and size + len(found) > CHUNK_WORDS:
            parts.append(_profile(held, words))
            held, words, ids, size = [], [], count(1), 0
        seen: dict[bytes, int] = defaultdict(ids.__next__)
        held.append(text)
        words.append([seen[w] for w in found])
        size += len(found)
    if held:
        parts.append(_profile(held, words))
    return {k: np.concatenate([p[k] for p in parts]) for k in parts[0]} if parts else {}


def repetition_rules(
    text: Column,
    max_repeated_percent: int = MAX_REPEATED_PERCENT,
    max_longest_repeat: int = MAX_LONGEST_REPEAT,
) -> Column:
    """The counts of a text and whether it is kept, as a struct (``RESULT``).

    ``base_failed``: fewer than 10 words, or more than a fifth of the words lie in repeated windows
    of five words. ``kept`` further needs the repeated share and the longest repeat within limits.
    """

    @F.arrow_udf(RESULT)
    def rules(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = profile(batch.cast(pa.large_binary()).to_pylist())
            if not found:
                yield pa.array([], _FIELDS)
                continue
            repeated, n = found["n_repeat_words"], found["n_words"]
            failed = (n < MIN_WORDS) | (100 * repeated > 20 * n)
            kept = ~failed & (100 * repeated <= max_repeated_percent * n)
            kept &= found["longest_repeat"] <= max_longest_repeat
            columns = [*found.values(), failed, kept]
            yield pa.StructArray.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, _FIELDS)], fields=list(_FIELDS)
            )

    return rules(text)
