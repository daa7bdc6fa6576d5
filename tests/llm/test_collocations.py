"""Phrases against plain counting, on made-up texts, with tries small enough to burst and spill."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import functions as F

from portwise.llm import collocations
from portwise.session import ship_package


def plain_phrases(rows, most):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + m]) for m in (1, 2, 3) for i in range(len(words) - m + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: n for p, n in f.items() if len(p) > 1 and n >= 10}
        scored = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * n >= 50 * a for q, n in candidates.items()):
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -score)
                  for i, (score, a, p, left, right) in enumerate(sorted(scored)[:most])]
    return sorted(found)


def rows_of(texts):
    draw = random.Random(3)
    return [(t, draw.choice(["en", "en", "de", None])) for t in texts]


def made_up(n):
    draw = random.Random(8)
    words = ["New", "York", "port", "of", "call", "the", "Ä", "é", "ship", "no\xa0break", "\x00", "x" * 30]
    join = lambda: draw.choice([" "] * 12 + ["\t", ", ", ". ", "\n", "\x0b", "  ", "!"])
    return ["".join(w + join() for w in draw.choices(words, k=draw.randint(0, 60))) for _ in range(n)]


def test_phrases_equal_plain_counting(spark):
    ship_package(spark)
    rows = rows_of([None, "", " ", ".", "a a a a a a a a a a a a", *made_up(300)])
    docs = spark.createDataFrame([(t, k, 1) for t, k in rows], "text string, lang string, rank int").repartition(5)
    for most in (7, 2000):
        found = collocations.collocations(docs, F.col("text"), F.col("lang"), most)
        assert sorted(map(tuple, found.collect())) == plain_phrases(rows, most)
    assert collocations.collocations(docs.where("rank < 0"), F.col("text"), F.col("lang")).count() == 0


def test_full_tries_lose_no_count(monkeypatch):
    for name, value in {"_BLOCK": 50, "_BURST": 20, "_FULL": 100, "_OWN": 4, "_SHARED": 2, "_SLOTS": 6}.items():
        monkeypatch.setattr(collocations, name, value)
    texts = made_up(200)
    counter, found = collocations.PhraseCounter(5), Counter()
    batches = [b for words, new in collocations._blocks([t.encode() for t in texts]) for b in counter.count("en", words, new)]
    assert batches and counter.tries["en"].burst.any()
    for batch in [*batches, *counter.rest()]:
        for run in batch.column("run").to_pylist():
            for line in run.split("\n"):
                phrase, n = line.split("\t")
                found[phrase] += int(n)
    wanted = Counter()
    for text in texts:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text)):
            words = re.findall("[^ \t]+", piece)
            wanted[""] += len(words)
            wanted.update(" ".join(words[i : i + m]) for m in (1, 2, 3) for i in range(len(words) - m + 1))
    assert found == wanted


def test_small_batches_are_counted_together(monkeypatch):
    monkeypatch.setattr(collocations, "_HELD", 1000)
    rows = [(random.Random(k).choice(["en", "de"]), text) for k, text in enumerate([None, *made_up(200)])]
    batches = [pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([text], pa.string())], ["lang", "text"]) for lang, text in rows]
    groups = list(collocations._gathered(iter(batches)))
    assert 1 < len(groups) <= 1 + sum(len((text or "").encode()) for _, text in rows) // 1000
    for name in ("en", "de"):
        assert [t for g in groups for t in g[name]] == [
            None if text is None else text.encode() for lang, text in rows if lang == name
        ]
