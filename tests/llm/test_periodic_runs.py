"""Periodic runs against a plain search over all periods, on small made-up texts."""

import random

from pyspark.sql import functions as F

from portwise.llm.periodic_runs import MIN_WORDS, periodic_runs
from portwise.session import ship_package


def plain_runs(words):
    """Longest stretches for every period, smallest period first, so a stretch counts once."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        at = 0
        while at + p < len(words):
            end = at
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            if end - at + p >= max(MIN_WORDS, 2 * p):
                found.setdefault((at, end + p), p)
            at = end + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def test_runs_equal_a_plain_search(spark):
    ship_package(spark)
    draw = random.Random(11)
    texts = [None, "", " \n\t", "one", "a " * 11, "a " * 12, "a b " * 12, "x" * 70_000, "ab " * 5000]
    texts += [" ".join(draw.choices("abc"[: draw.randint(1, 3)], k=draw.randint(1, 60))) for _ in range(400)]
    for _ in range(200):  # nested and touching repeats
        unit = draw.choices("abcdef", k=draw.randint(1, 9))
        inner = unit * draw.randint(1, 5) + draw.choices("abcdef", k=draw.randint(0, 3))
        texts.append(" ".join(draw.choices("abc", k=3) + inner * draw.randint(1, 4) + unit[: draw.randint(0, 4)]))
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = rows.repartition(3).select("doc_id", periodic_runs(F.col("text")).alias("r")).collect()
    assert len(found) == len(texts)
    for row in found:
        words = (texts[row.doc_id] or "").replace("\n", " ").replace("\t", " ").split(" ")
        words = [w for w in words if w]
        wanted = plain_runs(words)
        assert [tuple(r) for r in row.r.runs] == wanted, texts[row.doc_id]
        dropped = {i for start, length, p in wanted for i in range(start + p, start + length)}
        assert row.r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert rows.where("doc_id < 0").select(periodic_runs(F.col("text"))).count() == 0
