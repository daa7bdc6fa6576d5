"""Phrases whose words keep company: counted in burst tries, scored by how well their parts predict each other.

Every task counts phrases in a HAT-trie. Its shallow top level goes by word number: common words, which
are met first and so have small numbers, own a hash container each, and rare words share some. A container
that grows too large bursts into containers by second word. When the trie is full, its largest subtrees
leave as sorted runs, each cut by a hash of the first two words. Runs of the same prefixes meet in one
task, where their counts are summed. So memory is bounded, and no count is lost.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portwise.llm.components import stored
from portwise.llm.shingles import mix

MAX_WORDS = 3
MIN_COUNT = 10
MOST_PER_LANGUAGE = 2000
#: A phrase is left out when a longer one makes up this percentage of its occurrences.
COVERED_PERCENT = 50

#: Groups of prefixes, each merged in one task. Every run has a row for each, so rows grow with the corpus
#: alone; clusters that run more tasks at once take more.
PARTS = 1024

_BREAKS = re.compile(rb"[.,;:!?\n-\r]")
_BITS = 21  # of a word number; three fill 63 bits
_MASK = (1 << _BITS) - 1
_BLOCK = 150_000  # words counted at once
_HELD = 4_000_000  # bytes of text gathered for that
_OWN, _SHARED = 1024, 64  # containers of common and of rare words
_SLOTS = _OWN + _SHARED
_BURST = 50_000
_FULL = 300_000


class PhraseTrie:
    """Counts of word sequences that start somewhere, up to ``MAX_WORDS`` long, closed by 0 where less."""

    def __init__(self):
        self.containers: dict[int, dict[int, int]] = {}
        self.burst = np.zeros(_SLOTS, bool)
        self.size = 0

    @staticmethod
    def _slot(word: np.ndarray) -> np.ndarray:
        return np.where(word < _OWN, word, _OWN + word % _SHARED)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Adds distinct sequences with their counts."""
        first = self._slot(keys >> 2 * _BITS)
        place = first * (_SLOTS + 1) + np.where(self.burst[first], 1 + self._slot(keys >> _BITS & _MASK), 0)
        order = np.argsort(place, kind="stable")
        place, keys, counts = place[order], keys[order].tolist(), counts[order].tolist()
        cuts = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), len(keys)]
        for at, to in zip(cuts[:-1], cuts[1:]):
            if at == to:
                continue
            name = int(place[at])
            container = self.containers.setdefault(name, {})
            self.size -= len(container)
            if container:
                for key, n in zip(keys[at:to], counts[at:to]):
                    container[key] = container.get(key, 0) + n
            else:
                container.update(zip(keys[at:to], counts[at:to]))
            self.size += len(container)
            if len(container) > _BURST and name % (_SLOTS + 1) == 0:
                self.burst[name // (_SLOTS + 1)] = True
                self.add(*self._take([name]))

    def _take(self, names: list[int]) -> tuple[np.ndarray, np.ndarray]:
        taken = [self.containers.pop(name) for name in names]
        size = sum(map(len, taken))
        self.size -= size
        keys = np.fromiter((k for c in taken for k in c), np.int64, size)
        return keys, np.fromiter((n for c in taken for n in c.values()), np.int64, size)

    def spill(self, left: int) -> tuple[np.ndarray, np.ndarray]:
        """Takes out the largest subtrees until at most ``left`` sequences stay; sorted, with counts."""
        names, size = [], self.size
        for name in sorted(self.containers, key=lambda name: -len(self.containers[name])):
            if size <= left:
                break
            names.append(name)
            size -= len(self.containers[name])
        keys, counts = self._take(names)
        order = np.argsort(keys)
        return keys[order], counts[order]


class PhraseCounter:
    """One task's tries, one for each language, over one numbering of words."""

    def __init__(self, parts: int):
        self.parts = parts
        self._renumber()

    def _renumber(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.hashes = [0]
        self.tries: dict[str, PhraseTrie] = {}

    def count(self, language: str, words: list[bytes | None], new: int) -> Iterator[pa.RecordBatch]:
        """Counts the sequences that start in the first ``new`` words; None ends a piece of text."""
        if len(self.numbers) + len(words) >= _MASK:
            yield from self.rest()
            self._renumber()
        numbers = self.numbers
        ids = np.fromiter((0 if w is None else numbers.setdefault(w, len(numbers) + 1) for w in words), np.int64, len(words))
        ids = np.append(ids, np.zeros(MAX_WORDS, np.int64))
        keys, open_ = ids[:new].copy(), ids[:new] > 0
        for k in range(1, MAX_WORDS):
            open_ = open_ & (ids[k : k + new] > 0)
            keys = keys << _BITS | np.where(open_, ids[k : k + new], 0)
        trie = self.tries.setdefault(language, PhraseTrie())
        trie.add(*np.unique(keys[ids[:new] > 0], return_counts=True))
        if sum(t.size for t in self.tries.values()) > _FULL:
            largest = max(self.tries, key=lambda name: self.tries[name].size)
            yield from self._run(largest, _FULL // 4)

    def rest(self) -> Iterator[pa.RecordBatch]:
        for language in self.tries:
            yield from self._run(language, 0)

    def _run(self, language: str, left: int) -> Iterator[pa.RecordBatch]:
        """Counts of all phrases below the subtrees that leave, a row for each group of prefixes."""
        keys, counts = self.tries[language].spill(left)
        if not len(keys):
            return
        found = [(np.zeros(1, np.int64), counts.sum(keepdims=True))]  # the empty phrase counts all words
        for k in range(MAX_WORDS):  # a phrase occurs as often as all sequences that begin with it
            shift = _BITS * (MAX_WORDS - 1 - k)
            starts = np.flatnonzero(np.diff(keys >> shift, prepend=-1))
            sums, cut = np.add.reduceat(counts, starts), keys[starts] >> shift << shift
            whole = (cut >> shift & _MASK) > 0
            found.append((cut[whole], sums[whole]))
        keys, counts = (np.concatenate(x) for x in zip(*found))
        columns = [keys >> 2 * _BITS, keys >> _BITS & _MASK, keys & _MASK]
        self.hashes += map(crc32, islice(self.numbers, len(self.hashes) - 1, None))
        hashes = np.array(self.hashes, np.uint64)
        part = (mix(hashes[columns[0]] << np.uint64(32) | hashes[columns[1]]) % np.uint64(self.parts)).astype(np.int64)
        order = np.lexsort((keys, part))
        names = pa.array([None, *self.numbers], pa.binary())
        first, *others = [names.take(pa.array(c[order])) for c in columns]
        phrases = pc.binary_join_element_wise(pc.fill_null(first, b""), *others, pa.scalar(b" "), null_handling="skip")
        lines = pc.binary_join_element_wise(phrases, pa.array(counts[order]).cast(pa.string()).cast(pa.binary()), pa.scalar(b"\t"))
        part = part[order]
        cuts = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
        runs = pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), lines), pa.scalar(b"\n"))
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(runs)), pa.array(part[cuts[:-1]]), runs.cast(pa.string())], ["lang", "part", "run"]
        )


def _blocks(texts: list[bytes | None]) -> Iterator[tuple[list[bytes | None], int]]:
    """Words of the texts, lower-cased, with None between pieces; a block overlaps the next by a phrase."""
    words: list[bytes | None] = []
    for text in texts:
        for piece in _BREAKS.split((text or b"").lower()):
            # Only space and tab part words; the other white space that split() knows ends pieces.
            words += piece.split()
            words.append(None)
        while len(words) >= _BLOCK + MAX_WORDS:
            yield words[: _BLOCK + MAX_WORDS], _BLOCK
            words = words[_BLOCK:]
    yield words, len(words)


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list[bytes | None]]]:
    """Texts by language, from as many batches as hold ``_HELD`` bytes: every count costs a look at the trie."""
    held, size = defaultdict(list), 0
    for batch in batches:
        for name, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary()).to_pylist()):
            held[name].append(text)
            size += len(text or b"")
            if size >= _HELD:
                yield held
                held, size = defaultdict(list), 0
    yield held


def count_phrases(docs: DataFrame, text: Column, language: Column, parts: int = PARTS) -> DataFrame:
    """``lang``, ``phrase`` and ``f``, how often it occurs within pieces of text; '' counts all words.

    Phrases have 1 to ``MAX_WORDS`` words; those met less than ``MIN_COUNT`` times are left out.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PhraseCounter(parts)
        for by_language in _gathered(batches):
            for name, texts in by_language.items():
                for words, new in _blocks(texts):
                    yield from counter.count(name, words, new)
        yield from counter.rest()

    rows = docs.select(F.coalesce(language, F.lit("und")).alias("lang"), text.alias("text"))
    lines = rows.mapInArrow(runs, "lang string, part long, run string").repartition("part").select(
        "part", "lang", F.explode(F.split("run", "\n")).alias("line")
    )
    return lines.groupBy("part", "lang", F.substring_index("line", "\t", 1).alias("phrase")).agg(
        F.sum(F.substring_index("line", "\t", -1).cast("long")).alias("f")
    ).where((F.col("f") >= MIN_COUNT) | (F.col("phrase") == "")).drop("part")


def collocations(docs: DataFrame, text: Column, language: Column, most: int = MOST_PER_LANGUAGE) -> DataFrame:
    """The ``most`` best phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``a`` counts the phrase, ``n`` all words of the language. Cut in two at its weakest place, its parts
    occur ``l`` and ``r`` times, and ``score`` is floor(10^6 a^2 / (l r)). A phrase is left out when a longer
    one with as many occurrences as candidates need holds it and makes up ``COVERED_PERCENT`` of it. Ties go
    to the more frequent phrase, then by bytes. NULL languages count as ``und``, NULL texts as empty; a
    language without a phrase has no rows, and neither has an empty table.
    """
    counts = stored(count_phrases(docs, text, language), "phrases")
    words = F.split("phrase", " ")
    candidates = counts.where(F.instr("phrase", " ") > 0).withColumnRenamed("f", "a")
    part = lambda at, size: F.array_join(F.slice(words, at, size), " ")
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k")).select(
        "*", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size(words) - F.col("k")).alias("right")
    )
    of = lambda phrase, n: counts.select("lang", F.col("phrase").alias(phrase), F.col("f").alias(n))
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    scored = cuts.join(of("left", "l"), ["lang", "left"]).join(of("right", "r"), ["lang", "right"]).withColumns(
        {"squared": exact("a") * exact("a") * F.lit(1_000_000), "both": exact("l") * exact("r")}
    ).groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("squared div both").alias("score"), "k", "l", "r")).alias("cut"))
    inner = F.expr(
        "flatten(transform(sequence(2, greatest(size(words) - 1, 2)), "
        "m -> transform(sequence(1, size(words) - m + 1), i -> array_join(slice(words, i, m), ' '))))"
    )
    longer = candidates.withColumn("words", words).where(F.size("words") > 2).select(
        "lang", F.explode(inner).alias("phrase"), F.col("a").alias("f")
    ).groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    alone = scored.join(longer, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < COVERED_PERCENT * F.col("a"), F.lit(True))
    )
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= most)
    totals = counts.where("phrase = ''").select("lang", F.col("f").alias("n"))  # one row for each language
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
