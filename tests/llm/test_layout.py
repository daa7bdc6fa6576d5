"""Sharding, packing, archives and vector search on small made-up tables."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from portwise.llm.packing import best_plan, pack
from portwise.llm.sharding import shard_by_bytes
from portwise.llm.tokens import token_pieces
from portwise.llm.vector_search import nearest
from portwise.llm.web_archive import read_records, write_archive
from portwise.session import ship_package


@pytest.fixture(autouse=True)
def shipped(spark):
    ship_package(spark)


def test_shards_hold_nearly_equal_bytes(spark):
    draw = random.Random(1)
    rows = [(i, 7 if i % 3 == 0 else i, draw.randint(1, 50), 0) for i in range(3000)]  # a third are copies
    docs = spark.createDataFrame(rows, "doc_id long, hash long, size long, slot int")
    found = shard_by_bytes(docs, F.col("size"), F.col("hash"), shards=4).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == 3000 and sizes.max() - sizes.min() <= 2 * (0.002 * sizes.sum() / 4 + 50)
    assert all(sorted(s) == list(range(len(s))) for _, s in found.groupby("shard").slot)
    assert shard_by_bytes(docs.where("size < 0"), F.col("size"), F.col("hash")).count() == 0


def test_pieces_spell_the_texts_and_fill_sequences(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    draw = random.Random(3)
    texts = [" ".join(draw.choices(["Ships", "dock,", "at", "Ñandú.", "7", "port's", "\n"], k=draw.randint(0, 90))) for _ in range(120)]
    docs = spark.createDataFrame(list(enumerate([*texts, None])), "doc_id long, text string")
    pieces = docs.select("doc_id", F.explode(token_pieces(F.col("text"), 64)).alias("p")).select("doc_id", "p.*")
    found = pack(pieces, "length", ["doc_id", "piece"], 64).toPandas().sort_values(["doc_id", "piece"])
    for doc_id, own in found.groupby("doc_id"):
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == tokenizer.encode(docs_text(texts, doc_id), add_special_tokens=False).ids + [0]
    total = 0
    for _, own in found.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 64
        total += 1
    assert total <= -(-found.length.sum() // 64) + 1
    assert pack(pieces.where("length < 0"), "length", ["doc_id", "piece"], 64).count() == 0


def fewest(lengths, capacity):
    """Fewest sequences for a few pieces, by trying every order of filling over all subsets."""
    best = {0: (0, capacity)}  # pieces packed: full sequences before the open one, and the tokens in it
    for chosen in range(1, 1 << len(lengths)):
        options = []
        for i, length in enumerate(lengths):
            if chosen >> i & 1:
                full, used = best[chosen & ~(1 << i)]
                options.append((full, used + length) if used + length <= capacity else (full + 1, length))
        best[chosen] = min(options)
    return best[(1 << len(lengths)) - 1][0]


def test_plans_need_the_fewest_sequences():
    draw = random.Random(7)
    cases = [(20, [9, 8, 7, 6, 6, 6, 6, 5, 4, 3])]
    cases += [(c, [draw.randint(1, c) for _ in range(draw.randint(1, 10))]) for c in (12, 20, 50) for _ in range(60)]
    cases += [(c, [draw.randint(c // 5, c // 2) for _ in range(10)]) for c in (20, 50, 100) for _ in range(20)]
    for capacity, lengths in cases:
        plan = best_plan(Counter(lengths), capacity)
        assert Counter(x for filling, times in plan for x in filling * times) == Counter(lengths)
        assert all(sum(filling) <= capacity for filling, _ in plan)
        assert sum(times for _, times in plan) == fewest(lengths, capacity), (capacity, lengths)


def docs_text(texts, doc_id):
    return texts[doc_id] if doc_id < len(texts) else ""


def test_archive_gives_back_every_page(spark, tmp_path):
    pages = [(1, "http://a.example/ x", "é" * 90), (2, None, "é" * 90), (3, "u", "short"), (4, "u", "short"), (5, "u", None)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = write_archive(table, f"file://{tmp_path}/archive", "2024-01-01T00:00:00Z")
    found = {r.page_id: r for r in read_records(index, f"file://{tmp_path}/archive").collect()}
    for page_id, _, html in pages:
        data = (html or "").encode()
        row = found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert row.payload == (None if page_id == 2 else data)
    assert [(found[i].record_type, found[i].refers_to) for i in (1, 2, 4)] == [("response", None), ("revisit", 1), ("response", None)]
    assert read_records(index.where("page_id = 3"), f"file://{tmp_path}/archive").first().payload == b"short"


def test_vector_search_finds_the_nearest(spark):
    draw = np.random.default_rng(5)
    rows = [(i, [float(np.float32(x)) for x in draw.normal(size=8)]) for i in range(1200)]
    rows += [(1200 + i, [3.0] * 8) for i in range(60)]  # equal vectors
    bad = [(5000, None), (5020, []), (5040, [0.0] * 8), (5060, [float("nan")] * 8), (5080, [1.0, None] * 4)]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>")
    found = nearest(table, lambda i: i % 20 == 0, k=10, shard_rows=700).toPandas()
    all_vectors, hits = np.array([v for _, v in rows]), 0
    assert set(found.query_id) == {i for i, _ in rows if i % 20 == 0} and not set(found.vec_id) & {i for i, _ in bad}
    for query, own in found.groupby("query_id"):
        scores = all_vectors @ all_vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(len(rows)), -scores))[:10]) & set(own.vec_id))
        assert np.allclose(own.sort_values("rank").score, scores[own.sort_values("rank").vec_id])
    assert hits >= 0.95 * 10 * found.query_id.nunique()
