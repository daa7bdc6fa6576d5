"""Exact copies against plain grouping, on small made-up texts with one text in every third row."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from portwise.llm.exact_copies import exact_copies


@pytest.mark.parametrize("share", [0.001, 0.05, 0.9])
def test_groups_equal_plain_grouping(spark, share):
    draw = random.Random(5)
    texts = ["the same text"] * 300 + [None, "", "", "x" * 100_000, "x" * 100_000, "Same", "same", "same ", "é", "é"]
    texts += [f"text {draw.randint(0, 200)}" for _ in range(600)]
    draw.shuffle(texts)
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    rows += [rows[0], rows[5], (None, "without an id", "x"), (None, "same", "x")]
    groups = defaultdict(list)
    for i, t, _ in rows:
        groups[t or ""].append(i)
    wanted = []
    for i, t, _ in rows:
        ids = groups[t or ""]
        keep = max((x for x in ids if x is not None), default=None)
        wanted.append((i, keep, len(ids), i == keep, hashlib.sha256((t or "").encode()).hexdigest()))
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(7)
    found = exact_copies(docs, "doc_id", F.col("text"), share)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    key = lambda r: (r[0] is None, r[0], r[4])
    assert sorted(map(tuple, found.collect()), key=lambda r: str(key(r))) == sorted(wanted, key=lambda r: str(key(r)))
    assert exact_copies(docs.where("doc_id < 0"), "doc_id", F.col("text")).count() == 0
