"""Periodic runs of words in texts (a passage that repeats itself back to back), found by recompression.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are equal) of at least two
periods and ``MIN_WORDS`` words, which no neighbouring word extends. Repeated words are first joined
into blocks, then neighbouring symbols into pairs, again and again, until one symbol is left: a small
run-length grammar of the texts. Equal passages get equal symbols but for their ends, so two places are
compared by climbing the grammar while their symbols agree and then descending to the first difference.

Every run of period ``p`` holds a pair of equal words ``p`` apart at some place of a grid whose step grows
with ``p``; so the grids of all periods have about n log n places, and comparing the text around those
pairs, both ways, gives the exact ends of every run. Texts are independent, so nothing is shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from portwise.llm.shingles import mix

MIN_WORDS = 12

#: Texts are compressed together up to this many words, and grids looked at up to this many places.
CHUNK_WORDS = 300_000
CHUNK_PLACES = 4_000_000

RESULT = "runs array<struct<start: long, length: long, period: long>>, collapsed string"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Grammar:
    """Symbols of a word sequence on every level, with the way up and down between levels.

    ``levels[k]`` holds symbols, ``parent[k]`` where each goes on the next level, and ``first[k]`` the
    place of the first child of each symbol of that next level, closed by the length of the level.
    """

    def __init__(self, words: np.ndarray):
        self.levels, self.parent, self.first = [words], [], []
        self.names, self.rounds = int(words.max(initial=0)) + 1, 0
        while len(self.levels[-1]) > 1:
            self._compress(self._block_starts(self.levels[-1]))
            if len(self.levels[-1]) > 1:
                self._compress(self._pair_starts(self.levels[-1]))

    @staticmethod
    def _block_starts(symbols: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.concatenate([[True], symbols[1:] != symbols[:-1]]))

    def _pair_starts(self, symbols: np.ndarray) -> np.ndarray:
        """Pairs join a left symbol to a right one; each round scrambles anew which symbols are which."""
        self.rounds += 1
        side = mix(symbols.astype(np.uint64) + np.uint64(self.rounds << 40)) & np.uint64(1) == 1
        second = np.concatenate([[False], ~side[:-1] & side[1:]])
        return np.flatnonzero(~second)

    def _compress(self, starts: np.ndarray) -> None:
        """Adds a level on which the symbols from each start to the next are one symbol."""
        symbols = self.levels[-1]
        ends = np.append(starts, len(symbols))
        sizes = np.diff(ends)
        if len(starts) == len(symbols):
            return
        made = symbols[starts].copy()
        joined = np.flatnonzero(sizes > 1)
        # A block is named by its symbol and size, a pair by its two symbols.
        left, right = symbols[starts[joined]], symbols[starts[joined] + 1]
        right = np.where(left == right, -sizes[joined], right)
        order = np.lexsort((right, left))
        left, right = left[order], right[order]
        new = np.ones(len(joined), bool)
        new[1:] = (left[1:] != left[:-1]) | (right[1:] != right[:-1])
        made[joined[order]] = self.names - 1 + np.cumsum(new)
        self.names += int(new.sum())
        self.levels.append(made)
        self.first.append(ends)
        self.parent.append(np.repeat(np.arange(len(starts)), sizes))

    def common(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """How many words agree from places ``a`` and ``b`` on, to the right (``step`` 1) or left (-1).

        Every two different places must meet a difference, as they do where each text is closed by a
        symbol of its own.
        """
        x, y = a.copy(), b.copy()
        height = np.zeros(len(a), np.int64)
        going = np.arange(len(a))
        for k, (symbols, parent, first) in enumerate(zip(self.levels, self.parent, self.first)):
            u, v = x[going], y[going]
            same = symbols[u] == symbols[v]
            going, u, v = going[same], u[same], v[same]
            if not len(going):
                break
            # Places inside a parent have to leave it first; what is left of it are equal symbols.
            left_u, left_v = self._left(parent, first, u, step), self._left(parent, first, v, step)
            inside = (left_u[1] | left_v[1]).astype(bool)
            move = np.where(inside, np.minimum(left_u[0], left_v[0]), 0)
            u, v = u + step * move, v + step * move
            x[going], y[going] = u, v
            even = ~inside | (left_u[0] == left_v[0])
            going, u, v = going[even], u[even], v[even]
            up = symbols[u] == symbols[v]
            going = going[up]
            x[going], y[going] = parent[u[up]], parent[v[up]]
            height[going] = k + 1
        for k in range(int(height.max(initial=0)), 0, -1):
            at = np.flatnonzero(height >= k)
            symbols, first = self.levels[k - 1], self.first[k - 1]
            u, v = x[at], y[at]
            size = np.minimum(first[u + 1] - first[u], first[v + 1] - first[v])
            u, v = (first[u], first[v]) if step > 0 else (first[u + 1] - 1, first[v + 1] - 1)
            move = np.where(symbols[u] == symbols[v], size, 0)
            # Of two different pairs with an equal first symbol only that one agrees.
            paired = (move > 1) & (symbols[u + step * (move > 1)] != symbols[u])
            move[paired] = 1
            x[at], y[at] = u + step * move, v + step * move
        return np.abs(x - a)

    @staticmethod
    def _left(parent: np.ndarray, first: np.ndarray, at: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
        """Children of the parent from ``at`` on, and whether ``at`` isn't the first of them."""
        start, end = first[parent[at]], first[parent[at] + 1]
        return (end - at, at != start) if step > 0 else (at - start + 1, at != end - 1)


def _grid(starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods at which runs of the texts are looked for, in bounded chunks."""
    periods = np.where(sizes >= MIN_WORDS, sizes // 2, 0)
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    step = np.maximum(MIN_WORDS - period, period)
    places = -(-(sizes[text] - period) // step)
    ends = np.cumsum(places)
    at = 0
    while at < len(text):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] - places[at] + CHUNK_PLACES)))
        n = places[at:to]
        k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield np.repeat(starts[text[at:to]], n) + k * np.repeat(step[at:to], n), np.repeat(period[at:to], n)
        at = to


def find_runs(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Runs of the texts at ``starts`` in ``words`` as rows of start, end and period, by start.

    ``words`` has a symbol of its own before, between and after the texts.
    """
    grammar = Grammar(words)
    found = []
    for at, period in _grid(starts, sizes):
        equal = words[at] == words[at + period]
        at, period = at[equal], period[equal]
        ends = at + period + grammar.common(at, at + period, 1)
        begins = at + 1 - grammar.common(at, at + period, -1)
        long = ends - begins >= np.maximum(MIN_WORDS, 2 * period)
        found.append(np.stack([begins[long], ends[long], period[long]], 1))
    runs = np.concatenate([np.zeros((0, 3), np.int64), *found])
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    if len(runs):  # a stretch is found for multiples of its period too; the smallest comes first
        runs = runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(1)])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs_of(texts: list[list[bytes]]) -> Iterator[tuple[np.ndarray, bytes]]:
    """Runs of each text of words, and its words without the repeats."""
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes + 1) - sizes
    ids = defaultdict(count(len(texts) + 1).__next__)
    words = np.zeros(int(sizes.sum()) + len(texts) + 1, np.int64)
    for k, (text, start) in enumerate(zip(texts, starts.tolist())):
        words[start : start + len(text)] = [ids[w] for w in text]
        words[start + len(text)] = k + 1
    runs = find_runs(words, starts, sizes)
    repeated = np.zeros(len(words) + 1, np.int64)
    np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeated, runs[:, 1], -1)
    dropped = np.cumsum(repeated) > 0
    bounds = np.searchsorted(runs[:, 0], np.append(starts, len(words)))
    for k, (text, start) in enumerate(zip(texts, starts.tolist())):
        mine = runs[bounds[k] : bounds[k + 1]]
        if len(mine):
            kept = np.flatnonzero(~dropped[start : start + len(text)]).tolist()
            text = [text[i] for i in kept]
        yield np.stack([mine[:, 0] - start, mine[:, 1] - mine[:, 0], mine[:, 2]], 1), b" ".join(text)


def _chunks(texts: Iterator[bytes | None]) -> Iterator[list[list[bytes]]]:
    held, size = [], 0
    for text in texts:
        words = (text or b"").split()
        if held and size + len(words) > CHUNK_WORDS:
            yield held
            held, size = [], 0
        held.append(words)
        size += len(words)
    if held:
        yield held


def _run_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        runs, ends, collapsed = [np.zeros((0, 3), np.int64)], [0], []
        for chunk in _chunks(x.as_buffer().to_pybytes() if x.is_valid else None for x in batch.cast(pa.large_binary())):
            for found, text in _runs_of(chunk):
                runs.append(found)
                ends.append(ends[-1] + len(found))
                collapsed.append(text)
        rows = np.concatenate(runs)
        structs = pa.StructArray.from_arrays([pa.array(rows[:, k]) for k in range(3)], fields=list(_RUN))
        yield pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), structs),
             pa.array(collapsed, pa.binary()).cast(pa.string())],
            names=["runs", "collapsed"],
        )


def periodic_runs(text: Column) -> Column:
    """The text's ``runs`` by start, then period, and the text ``collapsed`` to one period of each.

    Words are what stands between ASCII white space, numbered from 0. ``collapsed`` joins by one space
    the words that no run holds after its first period. NULL and empty texts have no runs and collapse
    to an empty text; tables without rows stay without rows.
    """
    return F.arrow_udf(_run_batches, f"struct<{RESULT}>")(text)
