"""Near-duplicate texts by MinHash with tensored banding, confirmed on whole shingle sets.

A text has two small collections of minhash groups. Every pair of a group from the first and one from
the second is a table key, so 9 + 9 groups of two minhashes make 81 tables of four minhashes each;
computing those apart would take nine times as many. Two sets with a Jaccard similarity of 0.8 miss
each other in all 81 tables once in about 5,000 times, more similar ones hardly ever.

Texts with equal sets are one class from the start. In each table's buckets the classes are compared
with one of them, not all with all; what that links is one component. Buckets that still hold several
components are tried again, each with a class of its own choice to compare with, so a class meets many.
What is left is compared wherever two classes share one of their rarest shingles, as similar sets must.
Classes are linked only when their whole sets are similar enough.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portwise.llm.components import connected_components, stored
from portwise.llm.shingles import mix, shingle_chunks

GROUPS = 9
PER_GROUP = 2
PIVOT_ROUNDS = 2

_HASHES = np.random.default_rng(11).integers(1, 2**63, 2 * GROUPS * PER_GROUP, np.uint64) * np.uint64(2) + np.uint64(1)


def _table_keys(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Keys of all tables for each text, from its shingles between ``starts``."""
    groups = []
    for g in range(2 * GROUPS):
        group = np.full(len(starts), g + 1, np.uint64)
        for h in _HASHES[g * PER_GROUP : (g + 1) * PER_GROUP]:
            group = mix(group * np.uint64(31) + np.minimum.reduceat(mix(shingles * h), starts))
        groups.append(group)
    return np.stack(
        [mix(a * np.uint64(3) + b) for a in groups[:GROUPS] for b in groups[GROUPS:]], axis=1
    ).view(np.int64)


def sketch(text: Column, words: int) -> Column:
    """Struct of ``n_shingles``, ``set_id`` (equal for equal sets) and ``keys``; NULLs without words."""
    kind = pa.struct([("n_shingles", pa.int64()), ("set_id", pa.binary()), ("keys", pa.list_(pa.int64()))])

    @F.arrow_udf("n_shingles long, set_id binary, keys array<long>")
    def sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes, ids, keys = [], [], []
            for shingles, counts in shingle_chunks(batch.cast(pa.large_binary()).to_pylist(), words):
                ends = np.cumsum(counts)
                some = counts > 0
                tables = iter(_table_keys(shingles, (ends - counts)[some]) if some.any() else ())
                for start, end in zip(ends - counts, ends):
                    own = np.unique(shingles[start:end])
                    sizes.append(len(own))
                    ids.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
                    keys.append(next(tables) if len(own) else None)
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                fields=list(kind),
            )

    return sketches(text)


def shingle_set(text: Column, words: int) -> Column:
    """The distinct shingles of a text as 64-bit hashes."""

    @F.arrow_udf("array<long>")
    def sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = []
            for shingles, counts in shingle_chunks(batch.cast(pa.large_binary()).to_pylist(), words):
                ends = np.cumsum(counts)
                found += [np.unique(shingles[a:b]).view(np.int64) for a, b in zip(ends - counts, ends)]
            yield pa.array(found, pa.list_(pa.int64()))

    return sets(text)


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    return pairs.distinct().join(left, "a").join(right, "b").where(
        100 * common >= percent * (F.size("x") + F.size("y") - common)
    ).select("a", "b")


def _sharing_rare_shingles(classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Classes with every ``other`` of another component that may be similar enough.

    Order both sets from rare to common. The first shingle that they share lies early in each, else too
    few would be left for the similarity: within a fifth of the larger set and a ninth of the smaller
    one at 80 percent. What follows it in both sets bounds how much they can share.
    """
    shingles = classes.join(sets, "id").select("id", "n", "component", F.explode("shingles").alias("shingle"))
    common = shingles.groupBy("shingle").agg(F.count("*").alias("many"))
    place = F.row_number().over(Window.partitionBy("id").orderBy("many", "shingle"))
    first = stored(
        shingles.join(common, "shingle").withColumn("place", place)
        .where((100 * (F.col("place") - 1) <= (100 - percent) * F.col("n")) & (F.col("many") > 1))
        .select("shingle", "place", "id", "n", "component"),
        "rare",
    )
    smaller = first.where((100 + percent) * (F.col("place") - 1) <= (100 - percent) * F.col("n"))
    larger = first.select("shingle", F.struct("id", "n", "component", "place").alias("other"))
    in_order = F.struct("n", "id") < F.struct("other.n", "other.id")
    most = 1 + F.least(F.col("n") - F.col("place"), F.col("other.n") - F.col("other.place"))
    enough = (100 + percent) * most >= percent * (F.col("n") + F.col("other.n"))
    differ = F.col("component") != F.col("other.component")
    return smaller.join(larger, "shingle").where(in_order & differ & enough)


def _relabel(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with the components that ``links`` between them join."""
    of = members.select("id", "component").distinct()
    joined = links.join(of.toDF("a", "from"), "a").join(of.toDF("b", "to"), "b")
    found = connected_components(joined.select(F.col("from").alias("a"), F.col("to").alias("b")))
    relabelled = members.join(found.toDF("component", "label"), "component", "left")
    return stored(relabelled.select("key", "id", "n", F.coalesce("label", "component").alias("component")), "members")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id``, the smallest id linked to the text.

    Links need a Jaccard similarity of ``percent`` or more between the sets of ``words``-word
    shingles. Texts that are NULL or have no words are linked with nothing. Rows with the same id
    count as one document when their texts agree; rows without an id are left out.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    sketches = stored(docs.select("id", sketch(F.col("text"), words).alias("s")).select("id", "s.*"), "sketches")
    with_words = sketches.where("n_shingles > 0")
    classes = with_words.groupBy("set_id").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n"), F.first("keys").alias("keys")
    )
    entries = classes.select("id", "n", F.explode("keys").alias("key"))
    shared = entries.groupBy("key").agg(F.count("*").alias("many")).where("many > 1").select("key")
    members = stored(entries.join(shared, "key").select("key", "id", "n", F.col("id").alias("component")), "members")

    wanted = members.select("id").distinct()
    sets = stored(
        docs.join(wanted, "id").dropDuplicates(["id"]).select("id", shingle_set(F.col("text"), words).alias("shingles")),
        "shingles",
    )
    links = []
    for turn in range(PIVOT_ROUNDS + 1):
        pivot = F.min_by(F.struct("id", "n", "component"), F.xxhash64("id", F.col("key") if turn else F.lit(0)))
        mixed = members.groupBy("key").agg(
            F.min("component").alias("low"), F.max("component").alias("high"), pivot.alias("other")
        ).where("low < high")
        members = stored(members.join(mixed.select("key", "other"), "key"), "members")
        if members.isEmpty():
            break
        if turn == PIVOT_ROUNDS:
            members = _sharing_rare_shingles(members.select("id", "n", "component").distinct(), sets, percent)
        near = 100 * F.least("n", "other.n") >= percent * F.greatest("n", "other.n")
        pairs = members.where((F.col("component") != F.col("other.component")) & near).select(
            F.least("id", "other.id").alias("a"), F.greatest("id", "other.id").alias("b")
        )
        links.append(stored(_similar(pairs, sets, percent), "links"))
        if turn < PIVOT_ROUNDS:
            members = _relabel(members, links[-1])
    if not links:
        links = [members.select(F.col("id").alias("a"), F.col("id").alias("b"))]

    labels = connected_components(reduce(DataFrame.union, links))
    named = classes.select("set_id", "id").join(labels, "id", "left").select(
        "set_id", F.coalesce("label", "id").alias("component_id")
    )
    linked = with_words.select("id", "n_shingles", "set_id").join(named, "set_id").select("id", "n_shingles", "component_id")
    alone = sketches.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return linked.union(alone).withColumnRenamed("id", id_col)
