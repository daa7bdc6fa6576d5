"""Secrets in whole texts: fixed patterns, and a conditional random field for what they miss.

Passwords and tokens with a name, access keys and long hexadecimal strings are found by pattern. A
linear-chain conditional random field then tags every word of a text as the beginning of a secret, its
continuation, or neither, from its shape, the words around it and the text as a whole; Viterbi decodes
the whole text as one sequence. It learns from the values of pattern matches in a bounded sample of
texts. Without an example to learn from it adds nothing.

A NULL text counts as empty.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portwise.llm.spans import SPANS

KINDS = ["assign", "access", "hex"]
LEARNT = "learnt"
SAMPLE = 400
RUN = 50
RUNS_PER_TEXT = 4
MARGIN = 1.0
IMPOSSIBLE = -1e9

#: Scores of words are remembered until the words have this many characters.
REMEMBERED = 1_000_000

_ASSIGN = re.compile(
    r"((?ai:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
_NAMES = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_WORD = re.compile(r"\S+")
_PARTING = "&,;{}\"=:"  # marks that part words like white space, so that each value stands alone
_SAMPLED = r"AKIA[A-Z0-9]{14}|[0-9a-f]{16}|(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]"
_FIELDS = [pa.field("kind", pa.string()), pa.field("start", pa.int32()), pa.field("end", pa.int32())]


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of ``KINDS`` by start, then kind as listed."""
    found = [("access", *m.span()) for m in _ACCESS.finditer(text)] if "AKIA" in text else []
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    low = text.lower()
    if any(name in low for name in _NAMES):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _spaced(text: str) -> str:
    """The text with a space for every parting mark; places stay the same."""
    for mark in _PARTING:
        text = text.replace(mark, " ")
    return text


def _core(word: str) -> tuple[int, int]:
    """Where a word begins and ends without quotes, brackets and closing marks."""
    start, end = 0, len(word)
    while start < end and word[start] in "\"'([{<":
        start += 1
    while end > start and word[end - 1] in "\"')]}>.,;:!?":
        end -= 1
    return start, end


def _form(word: str) -> tuple:
    """What the model sees of a word itself: size, kinds of characters, marks, changes, variety and turns."""
    left, right = _core(word[:4096])
    word = word[left:right]
    size, variety = min(6, len(word).bit_length()), min(12, len(set(word)))
    if word.isalpha() and word.islower():
        return size, "a", "", 0, variety, 0
    kinds = "".join(k for k, has in zip("9Aa", (str.isdigit, str.isupper, str.islower)) if any(map(has, word)))
    marks = "" if word.isalnum() else "".join(sorted({c for c in word if not c.isalnum()}))[:4]
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(word, word[1:])) if "9" in kinds else 0
    turns = 0 if word[1:].islower() else sum(a.islower() and b.isupper() for a, b in zip(word, word[1:]))
    return size, kinds, marks, min(8, changes), variety, min(4, turns)


def _shape(form: tuple) -> list[str]:
    size, kinds, marks, changes, variety, turns = form
    return [
        f"size {size}", f"kinds {kinds} {size}", f"marks {marks}", f"changes {changes}", f"mixed {kinds} {changes}",
        f"distinct {variety}", f"digit {'9' in kinds}", f"turns {turns}",
    ]


def _near(word: str) -> str:
    word = word[:20].lower()
    return word if word.isalpha() else re.sub("[0-9]", "9", word)


def _whole(text: str) -> str:
    return f"length {min(12, int(math.log2(len(text) + 1)))}"


def _features(before: str, word: str, after: str, whole: str) -> list[str]:
    return [*_shape(_form(word)), f"before {_near(before)}", f"after {_near(after)}", whole, "any"]


def examples(text: str) -> list[tuple[list[str], list[int]]]:
    """Runs of words, with one more word at both ends, and their tags by the fixed patterns.

    Tags are 0 outside, 1 beginning and 2 inside of a secret's value. Runs with a secret come first.
    """
    values = [m.span() for p in (_ACCESS, _HEX) for m in p.finditer(text)]
    values = sorted(values + [m.span(2) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12])
    words, tags, held, at = ["-"], [], None, 0
    for match in _WORD.finditer(_spaced(text)):
        while at < len(values) and values[at][1] <= match.start():
            at += 1
        value = values[at] if at < len(values) and values[at][0] < match.end() else None
        tags.append(0 if value is None else 2 if value == held else 1)
        words.append(match[0][:4096])
        held = value
    words.append("-")
    found = [(words[k : k + RUN + 2], tags[k : k + RUN]) for k in range(0, len(tags), RUN)]
    found.sort(key=lambda run: -max(run[1]))
    return found[:RUNS_PER_TEXT]


def best_tags(scores: np.ndarray, steps: np.ndarray) -> list[int]:
    """The best tags of a sequence (Viterbi), from each word's score per tag."""
    best, back = scores[0] + [0, 0, IMPOSSIBLE], []
    for own in scores[1:]:
        reach = best[:, None] + steps
        back.append(reach.argmax(axis=0))
        best = reach.max(axis=0) + own
    tags = [int(best.argmax())]
    for came in reversed(back):
        tags.append(int(came[tags[-1]]))
    return tags[::-1]


def secret_words(scores: np.ndarray, steps: np.ndarray) -> list[tuple[int, int]]:
    """Place and tag of the words that ``best_tags`` puts in secrets.

    A secret is in the best sequence only if it gains over leaving its words outside. Where no stretch of
    words around a place can gain, the place is outside, and only the stretches between are decoded.
    """
    gain = np.maximum(scores[:, 1] + steps[:, 1].max(), scores[:, 2] + steps[:, 2].max()) - scores[:, 0] - steps[0, 0]
    gain[0] = max(gain[0], scores[0, 1] - scores[0, 0])
    leave = max(0.0, steps[1:, 0].max() - steps[0, 0])

    def reached(gain: np.ndarray) -> np.ndarray:
        """The most that a stretch ending at each place gains."""
        total = np.cumsum(gain)
        return total - np.minimum.accumulate(total - gain)

    open_ = np.flatnonzero(reached(gain) + reached(gain[::-1])[::-1] - gain + leave > -1e-6)
    found, outside = [], np.array([[0, IMPOSSIBLE, IMPOSSIBLE]])
    for part in np.split(open_, np.flatnonzero(np.diff(open_) > 1) + 1) if len(open_) else []:
        first, last = int(part[0]), int(part[-1]) + 1
        ends = [outside[: first > 0], scores[first:last], outside[: last < len(scores)]]
        tags = best_tags(np.concatenate(ends), steps)[first > 0 :]
        found += [(first + k, tag) for k, tag in enumerate(tags[: last - first]) if tag]
    return found


@dataclass(frozen=True)
class Tagger:
    """Weights of features and of steps from tag to tag."""

    weights: dict[str, np.ndarray]
    steps: np.ndarray

    def scores(self, features: list[str]) -> np.ndarray:
        """Score of each tag for one word."""
        return sum((self.weights[f] for f in features if f in self.weights), np.zeros(3))


class WordScores(dict):
    """Rows of ``table`` by word: its scores as itself, before the next word and after the last one."""

    def __init__(self, model: Tagger):
        super().__init__()
        self.model, self.table, self.characters = model, np.zeros((1024, 9)), 0
        self.forms: dict[tuple, np.ndarray] = {}

    def __missing__(self, word: str) -> int:
        k, near, form = len(self), _near(word), _form(word)
        if k == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        if form not in self.forms:
            self.forms[form] = self.model.scores(_shape(form))
        row, weights = self.table[k], self.model.weights
        row[:3], row[3:6], row[6:] = self.forms[form], weights.get(f"before {near}", 0), weights.get(f"after {near}", 0)
        self[word] = k
        self.characters += len(word)
        return k

    def of(self, text: str) -> np.ndarray:
        """Score of each tag for every word of a text. A secret must win by ``MARGIN``."""
        if self.characters > REMEMBERED:
            self.clear()
            self.forms.clear()
            self.table = np.zeros((1024, 9))
            self.characters = 0
        words = ["-", *_spaced(text).split(), "-"]
        places = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        rows = self.table[places]
        return rows[1:-1, :3] + rows[:-2, 3:6] + rows[2:, 6:] + self.model.scores([_whole(text), "any"]) + [MARGIN, 0, 0]


def fit_tagger(
    runs: list[tuple[str, list[str], list[int]]], epochs: int = 12, rate: float = 0.2, batch: int = 32
) -> Tagger | None:
    """Fit on the likelihood of whole runs, given as a feature of the text, words and tags as in ``examples``.

    None without a secret to learn from. Short runs are filled up with words known to be outside.
    """
    if not any(tag for _, _, tags in runs for tag in tags):
        return None
    names: dict[str, int] = {}
    size = len(_features("", "", "", ""))
    places, wanted = np.zeros((len(runs), RUN, size), np.int64), np.zeros((len(runs), RUN), np.int64)
    for k, (whole, words, tags) in enumerate(runs):
        wanted[k, : len(tags)] = tags
        for i, around in enumerate(zip(words, words[1:], words[2:])):
            places[k, i] = [names.setdefault(f, len(names) + 1) for f in _features(*around, whole)]
    weights, steps = np.zeros((len(names) + 1, 3)), np.zeros((3, 3))
    steps[0, 2] = IMPOSSIBLE  # nothing continues a secret that hasn't begun
    seen, seen_steps, order = np.full_like(weights, 1e-8), np.full_like(steps, 1e-8), np.random.default_rng(3)
    for _ in range(epochs):
        turns = order.permutation(len(runs))
        for at in range(0, len(runs), batch):
            chosen = turns[at : at + batch]
            own = weights[places[chosen]].sum(axis=2)
            own[places[chosen][:, :, 0] == 0] = [0, IMPOSSIBLE, IMPOSSIBLE]
            own[:, 0, 2] = IMPOSSIBLE
            forward, backward = own.copy(), np.zeros_like(own)
            for i in range(1, RUN):
                forward[:, i] += np.logaddexp.reduce(forward[:, i - 1, :, None] + steps, axis=1)
            for i in range(RUN - 2, -1, -1):
                backward[:, i] = np.logaddexp.reduce(steps + (own[:, i + 1] + backward[:, i + 1])[:, None], axis=2)
            total = np.logaddexp.reduce(forward[:, -1], axis=1)[:, None, None]
            change = np.eye(3)[wanted[chosen]] - np.exp(forward + backward - total)
            used, where = np.unique(places[chosen], return_inverse=True)
            each = np.repeat(change.reshape(-1, 3), size, axis=0)
            slope = np.stack([np.bincount(where.ravel(), each[:, t], len(used)) for t in range(3)], axis=1)
            slope -= 1e-2 * weights[used]
            both = np.exp(forward[:, :-1, :, None] + steps + (own + backward)[:, 1:, None] - total[..., None])
            taken = np.zeros((3, 3))
            np.add.at(taken, (wanted[chosen][:, :-1], wanted[chosen][:, 1:]), 1)
            step = taken - both.sum(axis=(0, 1)) - 1e-2 * np.maximum(steps, -100)
            step[0, 2] = 0
            seen[used] += slope**2
            weights[used] += rate * slope / np.sqrt(seen[used])
            weights[0] = 0
            seen_steps += step**2
            steps += rate * step / np.sqrt(seen_steps)
    return Tagger({f: weights[k] for f, k in names.items()}, steps)


def learnt_spans(text: str, scores: WordScores, known: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Spans the model adds to those known."""
    own = scores.of(text)
    tagged = secret_words(own, scores.model.steps) if len(own) else []
    if not tagged:
        return []
    tags, found, known, at = dict(tagged), [], sorted(known, key=lambda s: s[1]), 0
    for k, match in enumerate(_WORD.finditer(_spaced(text))):
        if k not in tags:
            continue
        left, right = _core(match[0])
        if tags[k] == 2:
            found[-1][2] = match.start() + right
        else:
            found.append([LEARNT, match.start() + left, match.start() + right])
    kept = []
    for kind, start, end in found:
        while at < len(known) and known[at][2] <= start:
            at += 1
        if start < end and not any(s < end and start < e for _, s, e in known[at : at + 4]):
            kept.append((kind, start, end))
    return kept


def find_spans(text: str, scores: WordScores | None) -> list[tuple[str, int, int]]:
    """All secrets of a text."""
    spans = fixed_spans(text)
    return spans + (learnt_spans(text, scores, spans) if scores is not None else [])


def learn_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE) -> Tagger | None:
    """A model from at most ``sample`` texts with a likely secret and as many of all texts."""

    @F.arrow_udf("array<struct<whole: string, words: array<string>, tags: array<int>>>")
    def tagged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fields = [("whole", pa.string()), ("words", pa.list_(pa.string())), ("tags", pa.list_(pa.int32()))]
        for batch in batches:
            texts = [x.as_py() or "" for x in batch]
            rows = [[{"whole": _whole(x), "words": w, "tags": t} for w, t in examples(x)] for x in texts]
            yield pa.array(rows, pa.list_(pa.struct(fields)))

    rows = docs.select(F.xxhash64(id_col, text_col).alias("turn"), F.col(text_col).alias("text"))
    first = lambda rows: [r["turn"] for r in rows.select("turn").orderBy("turn").limit(sample).collect()]
    turns = {*first(rows.where(F.col("text").rlike(_SAMPLED))), *first(rows)}
    chosen = rows.where(F.col("turn").isin(*turns)).dropDuplicates(["turn"])
    found = chosen.select("turn", tagged("text").alias("runs")).collect()
    found.sort(key=lambda r: r["turn"])
    return fit_tagger([(run["whole"], run["words"], run["tags"]) for r in found for run in r["runs"]])


def find_secrets(text: Column, model: Tagger | None) -> Column:
    """Spans of the secrets in a text, those of kind ``learnt`` by the model."""

    @F.arrow_udf(SPANS)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scores = WordScores(model) if model else None
        for batch in batches:
            ends, found = [0], []
            for text in batch:
                found += find_spans(text.as_py() or "", scores)
                ends.append(len(found))
            kinds, starts, stops = zip(*found) if found else ((), (), ())
            values = pa.StructArray.from_arrays(
                [pa.array(kinds, pa.string()), pa.array(starts, pa.int32()), pa.array(stops, pa.int32())], fields=_FIELDS
            )
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    return spans(text)


def redact_secrets(text: Column, model: Tagger | None, mark: str = "[secret]") -> Column:
    """The text with every secret replaced; NULL stays NULL."""

    def clean(text: str | None, scores: WordScores | None) -> str | None:
        if not text:
            return text
        parts, at = [], 0
        for _, start, end in sorted(find_spans(text, scores), key=lambda s: s[1]):
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    @F.arrow_udf("string")
    def redacted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scores = WordScores(model) if model else None
        for batch in batches:
            yield pa.array([clean(text.as_py(), scores) for text in batch], pa.string())

    return redacted(text)
